"""DuckDB reference queries for the jobs that read and audit stored candles."""

from tickloom.plans.common_sql import (
    BY_TIME,
    CANDLE_COLUMNS,
    FINITE_INSERTS,
    HOURLY_CANDLES,
    IS_FINITE_CANDLE,
    STORED_CANDLES,
    with_utc_time,
    with_price_changes,
)

_LONG_WINDOW = "time_bucket(to_seconds(long_frame), time, TIMESTAMP '1970-01-01')"

CANDLE_SERIES_SCAN = (
    f"SELECT {CANDLE_COLUMNS} FROM {HOURLY_CANDLES} WHERE symbol = 'BTC/USD'"
)

LATEST_CANDLES = f"""
SELECT symbol, time_frame, time, (row_number() OVER ({BY_TIME} DESC))::INT AS recency,
    open, high, low, close, volume, num_trades
FROM {STORED_CANDLES} QUALIFY recency <= 26
"""

CANDLE_HISTORY_GATES = f"""
SELECT symbol, time_frame, count(*) AS candle_count, min(time) AS first_time, max(time) AS last_time,
    max(time) FILTER (n = 15) AS averages_from, max(time) FILTER (n = 16) AS atr_rsi_from,
    max(time) FILTER (n = 27) AS macd_from, greatest(27 - count(*), 0)::INT AS candles_needed
FROM {with_price_changes(STORED_CANDLES)} GROUP BY ALL
"""

CANDLE_ROLLUP = f"""
SELECT symbol, long_frame AS time_frame, start AS time, arg_min(open, short_time) AS open, max(high) AS high,
    min(low) AS low, arg_max(close, short_time) AS close, sum(volume) AS volume,
    sum(num_trades)::BIGINT AS num_trades, count(*) AS source_candles
FROM (
    SELECT *, time AS short_time, {_LONG_WINDOW} AS start
    FROM (SELECT *, unnest([300, 900, 1800]) AS long_frame FROM {STORED_CANDLES} WHERE time_frame = 60)
) GROUP BY symbol, long_frame, start
"""

CANDLE_FRAME_RECONCILIATION = f"""
WITH candles AS {STORED_CANDLES}, summed AS (
    SELECT symbol, long_frame, {_LONG_WINDOW} AS start, count(*) AS short_candles, max(high) AS top,
        min(low) AS bottom, sum(volume) AS total, sum(num_trades)::BIGINT AS summed_trades
    FROM candles JOIN (VALUES (60, 3600), (3600, 14400), (14400, 86400)) AS pairs(time_frame, long_frame)
        USING (time_frame)
    GROUP BY ALL
)
SELECT summed.symbol, long_frame AS time_frame, start AS time, short_candles, summed_trades,
    num_trades AS stored_trades,
    CASE WHEN num_trades IS NULL THEN 'missing'
        WHEN high = top AND low = bottom AND num_trades = summed_trades
            AND abs(total - volume) <= 1e-6 * abs(volume) THEN 'match'
        ELSE 'differs' END AS status
FROM summed LEFT JOIN candles
    ON candles.symbol = summed.symbol AND candles.time_frame = long_frame AND candles.time = start
"""

CANDLE_GAPS = f"""
SELECT symbol, time_frame, last_time, time AS next_time,
    (ceil(seconds_apart / time_frame) - 1)::BIGINT AS missing_windows, close_before, open AS open_after
FROM (
    SELECT *, lag(time) OVER w AS last_time, lag(close) OVER w AS close_before,
        (epoch_us(time) - epoch_us(lag(time) OVER w)) / 1e6 AS seconds_apart
    FROM {STORED_CANDLES} WINDOW w AS ({BY_TIME})
) WHERE time_frame > 0 AND seconds_apart > time_frame
"""

CANDLE_INTEGRITY_AUDIT = f"""
SELECT insert_seq, rule, symbol, time_frame, time,
    insert_seq IN (SELECT insert_seq FROM {STORED_CANDLES}) AS is_current
FROM (
    SELECT *, unnest(CASE WHEN NOT {IS_FINITE_CANDLE} THEN ['non_finite'] ELSE [
        CASE WHEN open < low OR open > high OR close < low OR close > high THEN 'range' END,
        CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'price' END,
        CASE WHEN volume < 0 THEN 'volume' END,
        CASE WHEN num_trades < 1 THEN 'count' END,
        CASE WHEN time_frame NOT IN (60, 3600, 14400, 86400) THEN 'frame'
            WHEN time != time_bucket(to_seconds(time_frame), time, TIMESTAMP '1970-01-01') THEN 'grid' END
    ] END) AS rule
    FROM {with_utc_time("candle_inserts")}
) WHERE rule IS NOT NULL
"""

CANDLE_REWRITE_AUDIT = f"""
SELECT symbol, time_frame, time, count(*) AS insert_count,
    count(DISTINCT (open, high, low, close, volume, num_trades)) AS version_count,
    arg_min(close, insert_seq) AS first_close, arg_min(volume, insert_seq) AS first_volume,
    arg_max(close, insert_seq) AS current_close, arg_max(volume, insert_seq) AS current_volume,
    max(insert_seq) AS current_seq
FROM {FINITE_INSERTS} GROUP BY ALL HAVING count(*) > 1
"""
