"""DuckDB SQL reference queries for the candle services' output once all available input is processed."""

from tickloom.plans.common_sql import (
    CANDLE_COLUMNS,
    FINITE_INSERTS,
    HOURLY_CANDLES,
    IS_STORABLE,
    PUBLISHED_TRADES,
    TOPIC_TRADES,
    VALID_TRADES,
    aggregate_candles,
    indicator_rows,
    service_candles,
    with_windows,
    with_indicators,
)

CANDLE_SERVICE_1M = f"SELECT * FROM {service_candles(TOPIC_TRADES, 60)}"

CANDLE_SERVICE_ALL_FRAMES = f"SELECT * FROM {service_candles(TOPIC_TRADES)}"

CANDLES_STREAM_WITH_GRACE = (
    f"SELECT * FROM {service_candles(VALID_TRADES, 60, grace_ms=30000)}"
)

LIVE_CANDLES_STREAM = f"SELECT * FROM {aggregate_candles(with_windows(TOPIC_TRADES, 14400), 'seen_ms < end_ms')}"

INDICATOR_SERVICE_1H = (
    f"SELECT * FROM {indicator_rows(service_candles(TOPIC_TRADES, 3600))}"
)

FEED_TO_INDICATORS = f"""
WITH published AS {PUBLISHED_TRADES}
SELECT * FROM {indicator_rows(service_candles("published", 60))}
"""

INDICATOR_SERVICE_WARM_START = f"""
WITH closed AS {service_candles(TOPIC_TRADES, 3600)}, merged AS (
    SELECT * FROM closed
    UNION ALL
    SELECT {CANDLE_COLUMNS} FROM {HOURLY_CANDLES} AS earlier ANTI JOIN closed USING (symbol, time)
)
SELECT * FROM {indicator_rows("merged")} AS computed SEMI JOIN closed USING (symbol, time)
"""

# The global watermark advances between micro-batches, so no trade is late when the whole topic is one batch.
SHARED_CLOCK_CANDLES_OF_A_BACKLOG = f"""
WITH hourly AS {with_windows(TOPIC_TRADES, 3600)}
SELECT {CANDLE_COLUMNS} FROM {aggregate_candles("hourly", "end_ms <= (SELECT max(timestamp_ms) - 600000 FROM hourly)")}
"""

INDICATORS_ON_INSERT_STREAM = f"""
WITH versions AS (
    SELECT *, lead(insert_seq) OVER (PARTITION BY symbol, time_frame, time ORDER BY insert_seq) AS replaced_at
    FROM {FINITE_INSERTS}
), views AS (
    SELECT moment.insert_seq, moment.time AS inserted_time, symbol, time_frame,
        seen.time, seen.high, seen.low, seen.close
    FROM versions AS moment JOIN versions AS seen USING (symbol, time_frame)
    WHERE seen.insert_seq <= moment.insert_seq AND coalesce(seen.replaced_at > moment.insert_seq, true)
    QUALIFY row_number() OVER (PARTITION BY moment.insert_seq ORDER BY seen.time DESC) <= 27
)
SELECT insert_seq, symbol, time_frame, inserted_time AS time, computed.time AS newest_time,
    atr_14, rsi_14, ema_14, sma_14, macd
FROM {with_indicators("views", "insert_seq")} AS computed WHERE {IS_STORABLE}
"""
