"""Map each job whose full result can be expressed in SQL to its reference query."""

from tests.support import assert_same_rows, run_sql
from tickloom.plans import (
    archive,
    archive_sql,
    candles,
    candles_sql,
    indicators,
    indicators_sql,
    ingest,
    ingest_sql,
    services,
    services_sql,
    trading,
    trading_sql,
    warehouse,
    warehouse_sql,
)

_SQL_MODULES = {
    archive: archive_sql,
    candles: candles_sql,
    indicators: indicators_sql,
    ingest: ingest_sql,
    services: services_sql,
    trading: trading_sql,
    warehouse: warehouse_sql,
}

SQL_BY_JOB = {
    job: getattr(sql_module, name.upper())
    for module, sql_module in _SQL_MODULES.items()
    for name, job in vars(module).items()
    if getattr(job, "__module__", None) == module.__name__
    and name[0] != "_"
    and hasattr(sql_module, name.upper())
} | {
    ingest.trade_producer_stream: ingest_sql.PRODUCED_RECORD_FIELDS,
    ingest.trades_to_topic: ingest_sql.REPUBLISHED_RECORD_FIELDS,
    services.candles_stream_shared_clock: services_sql.SHARED_CLOCK_CANDLES_OF_A_BACKLOG,
}

# These jobs round to a fixed number of decimal places, so correct results may differ in the last digit.
_ABS_TOLERANCES = {
    indicators.ema_macd_full_history: 1e-10,
    trading.positions_from_executions: 1e-8,
}


def job_name(job) -> str:
    return job.__name__


def assert_matches_sql(job, result_df, data_dir) -> None:
    """Assert that a job's result matches its reference query. JSON payloads are compared by their parsed fields."""
    expected = run_sql(data_dir, SQL_BY_JOB[job])
    assert_same_rows(
        result_df.drop("msg_value"), expected, 1.5 * _ABS_TOLERANCES.get(job, 1e-12)
    )
