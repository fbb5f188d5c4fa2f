"""DuckDB reference queries for the batch jobs over the trade archive."""

from tickloom.plans.common_sql import (
    CANDLE_COLUMNS,
    VALID_TRADES,
    aggregate_candles,
    indicator_rows,
    service_candles,
    with_windows,
    with_indicators,
)

CANDLES_BATCH_1H = (
    f"SELECT * FROM {aggregate_candles(with_windows(VALID_TRADES, 3600))}"
)

CANDLES_REPLAY = f"SELECT * FROM {service_candles(VALID_TRADES, 60)}"

INDICATORS_REPLAY = f"SELECT * FROM {indicator_rows(service_candles(VALID_TRADES))}"

OPEN_CANDLES = f"SELECT {CANDLE_COLUMNS} FROM {aggregate_candles(with_windows(VALID_TRADES))} WHERE NOT is_closed"

LATE_TRADES = f"""
SELECT time_frame, arrival_seq, product_id, timestamp_ms, make_timestamp(start_ms * 1000) AS window_start,
    seen_ms, seen_ms - end_ms AS late_by_ms
FROM {with_windows(VALID_TRADES)} WHERE end_ms <= seen_ms
"""

LATE_TRADE_IMPACT = f"""
SELECT product_id AS symbol, make_timestamp(start_ms * 1000) AS time,
    count(*) FILTER (late) AS late_count, sum(quantity) FILTER (late) AS late_volume,
    count(*) FILTER (NOT late) AS kept_count,
    max(price) FILTER (NOT late) AS kept_high, min(price) FILTER (NOT late) AS kept_low,
    arg_max(price, arrival_seq) FILTER (NOT late) AS kept_close,
    max(price) AS full_high, min(price) AS full_low, arg_max(price, arrival_seq) AS full_close
FROM (SELECT *, end_ms <= seen_ms AS late FROM {with_windows(VALID_TRADES, 3600)})
GROUP BY product_id, start_ms HAVING bool_or(late)
"""

GRACE_PERIOD_SWEEP = f"""
WITH settings AS (
    SELECT *, unnest([0, 5, 60, 600, 3600]) AS grace_seconds
    FROM (SELECT unnest([60, 3600, 14400, 86400]) AS time_frame)
)
SELECT settings.time_frame, grace_seconds, (SELECT count(*) FROM {VALID_TRADES}) AS trade_count,
    count(arrival_seq) AS dropped_trades,
    count(DISTINCT (product_id, start_ms)) FILTER (arrival_seq IS NOT NULL) AS affected_windows,
    count(DISTINCT product_id) AS affected_products
FROM settings LEFT JOIN {with_windows(VALID_TRADES)} AS dropped
    ON dropped.time_frame = settings.time_frame AND grace_seconds * 1000 <= seen_ms - end_ms
GROUP BY settings.time_frame, grace_seconds
"""

CLOCK_JUMP_LOSSES = f"""
WITH clocked AS (
    SELECT *, timestamp_ms - greatest(seen_ms, lead(timestamp_ms) OVER by_arrival) AS ahead_by_ms
    FROM {with_windows(VALID_TRADES, 60)} WINDOW by_arrival AS (PARTITION BY product_id ORDER BY arrival_seq)
)
SELECT jump.product_id, jump.arrival_seq, make_timestamp(jump.timestamp_ms * 1000) AS clock_time, jump.ahead_by_ms,
    count(*) AS dropped_trades, sum(lost.quantity) AS dropped_volume,
    min(lost.arrival_seq) AS first_dropped_seq, max(lost.arrival_seq) AS last_dropped_seq
FROM clocked AS jump JOIN clocked AS lost ON lost.product_id = jump.product_id AND lost.seen_ms = jump.timestamp_ms
WHERE jump.ahead_by_ms >= 3600000 AND lost.end_ms <= lost.seen_ms
GROUP BY ALL HAVING count(*) >= 3 AND bool_or(lost.timestamp_ms >= jump.seen_ms)
"""

DAILY_MARKET_SUMMARY = f"""
WITH timed AS (
    SELECT *, date_trunc('minute', make_timestamp(timestamp_ms * 1000)) AS minute_start FROM {VALID_TRADES}
), counted AS (SELECT *, count(*) OVER (PARTITION BY product_id, minute_start) AS in_minute FROM timed)
SELECT product_id AS symbol, minute_start::DATE AS day, count(*) AS num_trades, sum(quantity) AS volume,
    sum(price * quantity) AS notional, sum(price * quantity) / nullif(sum(quantity), 0) AS vwap,
    count(DISTINCT minute_start)::INT AS active_minutes,
    first(minute_start ORDER BY in_minute DESC, minute_start) AS busiest_minute,
    max(in_minute) AS busiest_minute_trades
FROM counted GROUP BY ALL
"""

TRADE_ATR_OUTLIERS = f"""
WITH hourly AS {with_windows(VALID_TRADES, 3600)}
SELECT arrival_seq, product_id, price, base.time AS base_time, base.close AS base_close, atr_14,
    (price - base.close) / atr_14 AS atr_distance
FROM hourly ASOF JOIN {with_indicators(aggregate_candles("hourly"))} AS base
    ON product_id = base.symbol AND make_timestamp(start_ms * 1000) > base.time
WHERE atr_14 != 0 AND round(abs(atr_distance), 6) > 5
"""

# Exact results used to validate the approximate trade size quantiles and market breadth.
SORTED_SIZES_BY_PRODUCT = f"""
SELECT product_id, list_sort(list(price * quantity)) AS sorted FROM {VALID_TRADES} GROUP BY ALL
"""

EXACT_MARKET_BREADTH = f"""
WITH dated AS (SELECT *, make_timestamp(timestamp_ms * 1000)::DATE AS day FROM {VALID_TRADES})
SELECT day, count(*) AS trade_count, count(DISTINCT product_id) AS products,
    (SELECT count(DISTINCT product_id) FROM dated AS near WHERE near.day BETWEEN dated.day - 6 AND dated.day)
        AS products_7d,
    count(DISTINCT (product_id, timestamp_ms // 60000)) AS minute_candles
FROM dated GROUP BY day
"""
