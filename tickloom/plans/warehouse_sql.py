"""DuckDB SQL reference queries for the expected warehouse table contents after each job."""

from tickloom.plans.common_sql import (
    BY_TIME,
    CANDLE_COLUMNS,
    FINITE_INSERTS,
    INDICATOR_COLUMNS,
    IS_STORABLE,
    STORED_CANDLES,
    VALID_TRADES,
    aggregate_candles,
    with_utc_time,
    indicator_rows,
    month_of,
    with_windows,
    with_indicators,
)

CANDLES_TABLE_UPSERT = (
    f"SELECT {CANDLE_COLUMNS}, insert_seq, {month_of('time')} FROM {STORED_CANDLES}"
)

INDICATORS_TABLE_BACKFILL = (
    f"SELECT *, {month_of('time')} FROM {indicator_rows(STORED_CANDLES)}"
)

SIGNALS_TABLE_APPEND = (
    f"SELECT *, {month_of('time')} FROM {with_utc_time('signal_inserts')}"
)

EXECUTIONS_TABLE_APPEND = (
    f"SELECT *, {month_of('time')} FROM {with_utc_time('execution_inserts')}"
)

POSITIONS_TABLE_UPSERT = f"""
SELECT date, btc_qty, avg_cost, cash_usd, last_dca_anchor_px, insert_seq, {month_of("date")}
FROM position_inserts QUALIFY row_number() OVER (PARTITION BY date ORDER BY insert_seq DESC) = 1
"""

WAREHOUSE_BOOTSTRAP = f"""
WITH held AS (
    SELECT 'candles' AS table_name, yyyymm FROM ({CANDLES_TABLE_UPSERT})
    UNION ALL SELECT 'signals', yyyymm FROM ({SIGNALS_TABLE_APPEND})
    UNION ALL SELECT 'executions', yyyymm FROM ({EXECUTIONS_TABLE_APPEND})
    UNION ALL SELECT 'positions_daily', yyyymm FROM ({POSITIONS_TABLE_UPSERT})
    UNION ALL SELECT unnest(['candles', 'indicators', 'signals', 'executions', 'positions_daily']), NULL
)
SELECT table_name, count(yyyymm) AS row_count, count(DISTINCT yyyymm) AS month_count,
    min(yyyymm) AS first_month, max(yyyymm) AS last_month
FROM held GROUP BY table_name
"""

CANDLES_BACKFILL_MERGE = f"""
WITH versions AS (
    SELECT {CANDLE_COLUMNS}, true AS is_built FROM {aggregate_candles(with_windows(VALID_TRADES))} WHERE is_closed
    UNION ALL SELECT {CANDLE_COLUMNS}, false FROM {STORED_CANDLES}
)
SELECT {CANDLE_COLUMNS},
    CASE WHEN count(*) OVER same_key = 2 THEN 'replaced' WHEN is_built THEN 'added' ELSE 'kept' END AS origin
FROM versions WINDOW same_key AS (PARTITION BY symbol, time_frame, time)
QUALIFY is_built = bool_or(is_built) OVER same_key
"""

INDICATOR_REFRESH_AFTER_REWRITES = f"""
WITH candles AS (
    SELECT *, [high, low, close] != first([high, low, close]) OVER (same_key ORDER BY insert_seq) AS revised
    FROM {FINITE_INSERTS} WINDOW same_key AS (PARTITION BY symbol, time_frame, time)
    QUALIFY insert_seq = max(insert_seq) OVER same_key
)
SELECT {INDICATOR_COLUMNS}, CASE WHEN {IS_STORABLE} THEN 'upsert' ELSE 'delete' END AS action
FROM {with_indicators("candles")} QUALIFY n >= 27 AND bool_or(revised) OVER ({BY_TIME} ROWS 25 PRECEDING)
"""

DAILY_FRAME_REPAIR = f"""
SELECT symbol, 86400 AS time_frame, time, open, high, low, close, volume, num_trades,
    inserts.time_frame = 20864 AS relabelled
FROM {FINITE_INSERTS} AS inserts WHERE inserts.time_frame IN (86400, 20864)
QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY insert_seq DESC) = 1
"""
