"""DuckDB SQL reference queries for the feed, topic and archive jobs."""

from tickloom.plans.common_sql import (
    FEED_ENVELOPES,
    FEED_ITEMS,
    FEED_TRADES,
    PUBLISHED_TRADES,
    TOPIC_TRADES,
    VALID_TRADES,
    with_windows,
)

# The next two queries omit msg_value because number formatting differs between JSON serializers.
PRODUCED_RECORD_FIELDS = f"""
SELECT message_seq, item_index, replace(product_id, '/', '-') AS msg_key, product_id, quantity, price, timestamp_ms
FROM {PUBLISHED_TRADES}
"""

REPUBLISHED_RECORD_FIELDS = f"""
SELECT *, replace(product_id, '/', '-') AS msg_key,
    row_number() OVER (PARTITION BY replace(product_id, '/', '-') ORDER BY arrival_seq) AS key_position
FROM {VALID_TRADES}
"""

FEED_DECODE_TRADES = f"""
SELECT message_seq, item_index, product_id, quantity, price, timestamp_ms,
    make_timestamp(time_us)::DATE AS trade_date, is_snapshot
FROM {FEED_TRADES}
"""

FEED_QUARANTINE = f"""
SELECT message_seq, item_index, producer_id, reason, payload FROM {FEED_ITEMS} WHERE reason IS NOT NULL
UNION ALL
SELECT message_seq, -1, producer_id, CASE WHEN is_object THEN 'no_data' ELSE 'unparsable' END, payload
FROM {FEED_ENVELOPES} WHERE NOT has_heartbeat AND NOT has_data
"""

FEED_DEDUPE_STREAM = f"""
SELECT message_seq, item_index, product_id, trade_id, quantity, price, timestamp_ms FROM {FEED_TRADES}
QUALIFY trade_id IS NULL
    OR row_number() OVER (PARTITION BY product_id, trade_id ORDER BY message_seq, item_index) = 1
"""

FEED_MESSAGE_CENSUS = f"""
SELECT producer_id, date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour,
    CASE WHEN has_heartbeat AND on_trade_channel THEN 'swallowed_trade'
        WHEN has_heartbeat THEN 'heartbeat'
        WHEN NOT is_object THEN 'unparsable'
        WHEN NOT on_trade_channel OR NOT has_data THEN 'control'
        WHEN is_snapshot THEN 'snapshot'
        ELSE 'update' END AS kind,
    count(*) AS messages,
    sum(coalesce(json_array_length(body, '$.data'), 0))::BIGINT AS data_items,
    sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes
FROM {FEED_ENVELOPES} GROUP BY ALL
"""

SUBSCRIPTION_COVERAGE = f"""
WITH traded AS (
    SELECT producer_id, product_id, count(*) AS trades, max(timestamp_ms) AS last_trade_ms
    FROM {FEED_TRADES} WHERE NOT is_snapshot GROUP BY ALL
), listed AS (SELECT DISTINCT producer_id, product_id, true AS is_listed FROM subscriptions)
SELECT producer_id, product_id, coalesce(trades, 0) AS trade_count, last_trade_ms,
    CASE WHEN trades IS NULL THEN 'silent' WHEN is_listed THEN 'active' ELSE 'unasked' END AS status
FROM traded FULL JOIN listed USING (producer_id, product_id)
"""

FEED_OUTAGES = """
SELECT producer_id, make_timestamp(from_us) AS silent_from, make_timestamp(until_us) AS silent_until,
    (until_us - from_us) / 1e6 AS silent_seconds
FROM (
    SELECT producer_id, epoch_us(received_at) AS until_us,
        lag(epoch_us(received_at)) OVER (PARTITION BY producer_id ORDER BY received_at) AS from_us
    FROM feed_messages
) WHERE until_us - from_us > 120000000
"""

FEED_TRADE_ID_GAPS = f"""
SELECT producer_id, product_id AS symbol, previous_id + 1 AS first_missing_id, trade_id - 1 AS last_missing_id,
    trade_id - previous_id - 1 AS missing_trades
FROM (
    SELECT *, lag(trade_id) OVER (PARTITION BY producer_id, product_id ORDER BY trade_id) AS previous_id
    FROM {FEED_TRADES} WHERE trade_id >= 0
) WHERE trade_id - previous_id > 1
"""

RESEND_VOLUME_IMPACT = f"""
WITH sightings AS (
    SELECT *, seen_ms < end_ms AS counted, trade_id IS NOT NULL
        AND row_number() OVER (PARTITION BY product_id, trade_id ORDER BY arrival_seq) > 1 AS resent
    FROM {with_windows(PUBLISHED_TRADES, 60)}
)
SELECT product_id AS symbol, make_timestamp(start_ms * 1000) AS time,
    count(*) FILTER (counted AND NOT resent) AS unique_trades, count(*) FILTER (counted AND resent) AS resent_trades,
    count(*) FILTER (resent AND NOT counted) AS dropped_resends,
    coalesce(sum(quantity) FILTER (counted AND NOT resent), 0) AS unique_volume,
    sum(quantity) FILTER (counted) AS counted_volume, sum(quantity) AS published_volume
FROM sightings WHERE end_ms <= final_ms GROUP BY ALL HAVING resent_trades > 0
"""

TRADES_VALIDATION = """
SELECT arrival_seq,
    CASE WHEN product_id IS NULL THEN 'bad_product'
        WHEN isfinite(quantity) IS NOT TRUE THEN 'bad_quantity'
        WHEN isfinite(price) IS NOT TRUE THEN 'bad_price'
        WHEN (timestamp_ms BETWEEN 0 AND 253402300799999) IS NOT TRUE THEN 'bad_timestamp'
        ELSE 'valid' END AS status,
    count(*) AS copies
FROM trades GROUP BY ALL
"""

TOPIC_TO_TRADES = f"""
SELECT log_partition, log_offset, msg_key, product_id, quantity, price, timestamp_ms,
    make_timestamp(timestamp_ms * 1000) AS event_time
FROM {TOPIC_TRADES}
"""

MESSAGE_KEY_AUDIT = f"""
SELECT expected_key, count(*) AS trade_count, count(DISTINCT product_id) AS product_count,
    count(*) FILTER (msg_key IS DISTINCT FROM expected_key) AS wrong_key_count,
    count(DISTINCT log_partition) AS partition_count,
    product_count = 1 AND partition_count = 1 AND wrong_key_count = 0 AS is_sound
FROM (SELECT *, replace(product_id, '/', '-') AS expected_key FROM {TOPIC_TRADES}) GROUP BY expected_key
"""

CANDLE_CLOSE_DELAY = f"""
WITH openings AS (
    SELECT product_id, time_frame, end_ms, arg_min(logged_us // 1000, arrival_seq) AS opened_ms
    FROM {with_windows(TOPIC_TRADES)} WHERE seen_ms < end_ms GROUP BY ALL
), delays AS (
    SELECT *, lead(opened_ms) OVER (PARTITION BY product_id, time_frame ORDER BY end_ms) - end_ms AS delay_ms
    FROM openings
)
SELECT product_id AS symbol, time_frame, count(*) AS closed_candles, avg(delay_ms) AS mean_delay_ms,
    max(delay_ms) AS max_delay_ms, count(*) FILTER (delay_ms >= time_frame * 1000) AS overdue_candles
FROM delays WHERE delay_ms IS NOT NULL GROUP BY ALL
"""

# Exact sorted lags, used to validate the approximate lag quantiles.
SORTED_LAGS_BY_DAY = f"""
SELECT make_timestamp(logged_us)::DATE AS day, list_sort(list(logged_us // 1000 - timestamp_ms)) AS sorted
FROM {TOPIC_TRADES} GROUP BY ALL
"""
