"""DuckDB SQL fragments shared by the reference queries.

The SQL is deliberately simple, using full-series windows and joins, so that it checks the block-based and
streaming implementations independently instead of duplicating their logic. Timestamps are timezone-naive UTC.
"""

from tickloom.functions.clock import FIRST_EPOCH_MS

IS_VALID_TRADE = """
    product_id IS NOT NULL AND isfinite(quantity) AND isfinite(price)
    AND timestamp_ms BETWEEN 0 AND 253402300799999
"""

VALID_TRADES = f"(SELECT DISTINCT * FROM trades WHERE {IS_VALID_TRADE})"

# Valid trades parsed from the topic; arrival_seq numbers them in log order.
TOPIC_TRADES = f"""(
    WITH records AS (
        SELECT DISTINCT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS body FROM trade_topic
    ), typed AS (
        SELECT log_partition, log_offset, msg_key, epoch_us(logged_at) AS logged_us,
            CASE WHEN json_type(body, '$.product_id') = 'VARCHAR' THEN body ->> '$.product_id' END AS product_id,
            TRY_CAST((body -> '$.quantity')::VARCHAR AS DOUBLE) AS quantity,
            TRY_CAST((body -> '$.price')::VARCHAR AS DOUBLE) AS price,
            CASE WHEN json_type(body, '$.timestamp_ms') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(body ->> '$.timestamp_ms' AS BIGINT) END AS timestamp_ms
        FROM records
    )
    SELECT *, row_number() OVER (ORDER BY log_offset, log_partition) AS arrival_seq FROM typed WHERE {IS_VALID_TRADE}
)"""

FEED_ENVELOPES = """(
    SELECT *,
        coalesce(contains(payload, 'heartbeat'), false) AS has_heartbeat,
        coalesce(json_type(body) = 'OBJECT', false) AS is_object,
        coalesce(json_type(body, '$.data') = 'ARRAY', false) AS has_data,
        coalesce((body ->> '$.channel') = 'trade', false) AS on_trade_channel,
        coalesce((body ->> '$.type') = 'snapshot', false) AS is_snapshot
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM feed_messages)
)"""

_NUMBER_PATTERN = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z"

FEED_ITEMS = f"""(
    WITH items AS (
        SELECT message_seq, producer_id, payload, is_snapshot,
            unnest(range(json_array_length(body, '$.data')::BIGINT))::INT AS item_index,
            unnest(json_extract(body, '$.data[*]')) AS item
        FROM {FEED_ENVELOPES} WHERE has_data AND NOT has_heartbeat
    ), typed AS (
        SELECT * EXCLUDE (item),
            CASE WHEN json_type(item, '$.symbol') = 'VARCHAR' THEN item ->> '$.symbol' END AS product_id,
            CASE WHEN regexp_full_match(item ->> '$.qty', '{_NUMBER_PATTERN}')
                THEN TRY_CAST(item ->> '$.qty' AS DOUBLE) END AS quantity,
            CASE WHEN regexp_full_match(item ->> '$.price', '{_NUMBER_PATTERN}')
                THEN TRY_CAST(item ->> '$.price' AS DOUBLE) END AS price,
            CASE WHEN regexp_full_match(item ->> '$.timestamp', '{_TIMESTAMP_PATTERN}') AND (item ->> '$.timestamp') >= '0001'
                THEN epoch_us(TRY_CAST(rtrim(item ->> '$.timestamp', 'Z') AS TIMESTAMP)) END AS time_us,
            CASE WHEN json_type(item, '$.trade_id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(item ->> '$.trade_id' AS BIGINT) END AS trade_id
        FROM items
    )
    SELECT *, (time_us - (time_us % 1000 + 1000) % 1000) // 1000 AS timestamp_ms,
        CASE WHEN product_id IS NULL THEN 'bad_symbol'
            WHEN isfinite(price) IS NOT TRUE THEN 'bad_price'
            WHEN isfinite(quantity) IS NOT TRUE THEN 'bad_quantity'
            WHEN time_us IS NULL THEN 'bad_timestamp' END AS reason
    FROM typed
)"""

FEED_TRADES = f"(SELECT * FROM {FEED_ITEMS} WHERE reason IS NULL)"

PUBLISHED_TRADES = f"""(
    SELECT *, row_number() OVER (ORDER BY message_seq, item_index) AS arrival_seq
    FROM {FEED_TRADES} AS feed SEMI JOIN subscriptions USING (producer_id, product_id)
    WHERE NOT is_snapshot
)"""


def with_utc_time(table: str) -> str:
    """Build a subquery that converts a table's ``time`` column to a timezone-naive UTC timestamp."""
    return f"(SELECT * REPLACE (make_timestamp(epoch_us(time)) AS time) FROM {table})"


def month_of(column: str) -> str:
    """Build an expression that derives ``yyyymm`` from a date or timestamp column."""
    return f"(year({column}) * 100 + month({column}))::INT AS yyyymm"


CANDLE_COLUMNS = "symbol, time_frame, time, open, high, low, close, volume, num_trades"
INDICATOR_COLUMNS = "symbol, time_frame, time, atr_14, rsi_14, ema_14, sma_14, macd"
IS_FINITE_CANDLE = "(isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume))"
IS_STORABLE = (
    "(atr_14 != 0 AND rsi_14 != 0 AND ema_14 != 0 AND sma_14 != 0 AND macd != 0)"
)
BY_TIME = "PARTITION BY symbol, time_frame ORDER BY time"

FINITE_INSERTS = (
    f"(SELECT * FROM {with_utc_time('candle_inserts')} WHERE {IS_FINITE_CANDLE})"
)

STORED_CANDLES = f"""(
    SELECT * FROM {FINITE_INSERTS}
    QUALIFY row_number() OVER (PARTITION BY symbol, time_frame, time ORDER BY insert_seq DESC) = 1
)"""

HOURLY_CANDLES = f"(SELECT * FROM {STORED_CANDLES} WHERE time_frame = 3600)"


def with_windows(trades: str, time_frame: int | None = None) -> str:
    """Build a subquery that assigns trades to windows in one time frame, or all four by default.

    Each row also gets its product's watermark on arrival (``seen_ms``) and final watermark (``final_ms``).
    """
    return f"""(
        SELECT *, floor(timestamp_ms / (time_frame * 1000))::BIGINT * (time_frame * 1000) AS start_ms,
            start_ms + time_frame * 1000 AS end_ms
        FROM (
            SELECT *, {time_frame or "unnest([60, 3600, 14400, 86400])"} AS time_frame
            FROM (
                SELECT *, max(timestamp_ms) OVER (PARTITION BY product_id) AS final_ms,
                    coalesce(max(timestamp_ms) OVER (
                        PARTITION BY product_id ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
                    ), {FIRST_EPOCH_MS - 1}) AS seen_ms
                FROM {trades}
            )
        )
    )"""


def aggregate_candles(windowed_trades: str, condition: str = "true") -> str:
    """Build a subquery that aggregates matching trades into candles. ``is_closed`` assumes no grace period."""
    return f"""(
        SELECT product_id AS symbol, time_frame, make_timestamp(start_ms * 1000) AS time,
            arg_min(price, arrival_seq) AS open, max(price) AS high, min(price) AS low,
            arg_max(price, arrival_seq) AS close, sum(quantity) AS volume, count(*) AS num_trades,
            bool_and(end_ms <= final_ms) AS is_closed
        FROM {windowed_trades} WHERE {condition} GROUP BY product_id, time_frame, start_ms
    )"""


def service_candles(
    trades: str, time_frame: int | None = None, grace_ms: int = 0
) -> str:
    """Build a subquery for the candles a live service writes: closed windows only, excluding late trades."""
    emit_condition = (
        f"seen_ms < end_ms + {grace_ms} AND end_ms + {grace_ms} <= final_ms"
    )
    return f"(SELECT {CANDLE_COLUMNS} FROM {aggregate_candles(with_windows(trades, time_frame), emit_condition)})"


def zero_seeded_ema(periods: int | str, lookback: int | str) -> str:
    """Build an expression for the zero-seeded EMA of the last ``lookback`` values in the ``closes`` list."""
    alpha = f"(2 / ({periods} + 1))"
    return f"list_sum([{alpha} * pow(1 - {alpha}, age) * closes[-1 - age] FOR age IN range({lookback})])"


def with_price_changes(candles: str, partition_by: str = "symbol, time_frame") -> str:
    """Build a subquery that adds the per-series row number ``n``, previous close, true range, gain and loss."""
    return f"""(
        SELECT *,
            CASE WHEN n > 1 THEN greatest(high - low, abs(high - prev_close), abs(low - prev_close)) END AS true_range,
            greatest(close - prev_close, 0) AS gain, greatest(prev_close - close, 0) AS loss
        FROM (
            SELECT *, row_number() OVER w AS n, lag(close) OVER w AS prev_close
            FROM {candles} WINDOW w AS (PARTITION BY {partition_by} ORDER BY time)
        )
    )"""


def with_indicators(candles: str, partition_by: str = "symbol, time_frame") -> str:
    """Build a subquery that adds the five indicators. Values are null during warm-up, and zeros are preserved."""
    return f"""(
        SELECT *,
            CASE WHEN avg_loss = 0 THEN 100 ELSE 100 - 100 / (1 + avg_gain / avg_loss) END AS rsi_14,
            CASE WHEN n >= 15 THEN {zero_seeded_ema(14, 14)} END AS ema_14,
            CASE WHEN n >= 27 THEN {zero_seeded_ema(12, 26)} - {zero_seeded_ema(26, 26)} END AS macd
        FROM (
            SELECT *, list(close) OVER (w ROWS 25 PRECEDING) AS closes,
                CASE WHEN n >= 16 THEN avg(true_range) OVER (w ROWS 14 PRECEDING) END AS atr_14,
                CASE WHEN n >= 16 THEN avg(gain) OVER (w ROWS 14 PRECEDING) END AS avg_gain,
                CASE WHEN n >= 16 THEN avg(loss) OVER (w ROWS 14 PRECEDING) END AS avg_loss,
                CASE WHEN n >= 15 THEN avg(close) OVER (w ROWS 13 PRECEDING) END AS sma_14
            FROM {with_price_changes(candles, partition_by)} WINDOW w AS (PARTITION BY {partition_by} ORDER BY time)
        )
    )"""


def indicator_rows(candles: str) -> str:
    """Build a subquery that computes the indicator table rows for the given candles."""
    return f"(SELECT {INDICATOR_COLUMNS} FROM {with_indicators(candles)} WHERE {IS_STORABLE})"
