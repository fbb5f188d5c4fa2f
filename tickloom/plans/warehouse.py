"""Jobs that load and maintain the warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.checks import first_matching_label
from tickloom.operators.candles import (
    build_candles,
    mark_closed,
    get_product_watermarks,
)
from tickloom.operators.cuts import RangeBounds
from tickloom.operators.indicators import (
    build_indicator_rows,
    recompute_revised_indicators,
)
from tickloom.operators.time_blocks import Crowding
from tickloom.operators.trades import (
    filter_valid_deliveries,
    deduplicate_valid_trades,
    validate_trades,
)
from tickloom.operators.versions import keep_first_insert, is_finite_candle
from tickloom.plans.common import read_stored_series, open_warehouse
from tickloom.schemas import CANDLE, CANDLE_KEY, TIME_FRAMES
from tickloom.session import run_in_parallel, materialized
from tickloom.sources import layouts
from tickloom.sources.inputs import read_input, stream_input
from tickloom.streaming.landing import land_positions, land_signals
from tickloom.streaming.runner import await_queries


def split_into_loads(log: DataFrame, loads: int) -> list[DataFrame]:
    """Split an insert log into consecutive ``insert_seq`` ranges of similar size, each a retryable batch."""
    bounds = [
        int(bound)
        for bound in RangeBounds.measure(log, "insert_seq", loads).borders
        if abs(bound) < 2**63
    ]
    if not bounds:
        return [log]
    seq = col("insert_seq")
    inner_ranges = [(seq > low) & (seq <= high) for low, high in pairwise(bounds)]
    return [
        log.filter(predicate)
        for predicate in (
            seq <= bounds[0],
            *inner_ranges,
            (seq > bounds[-1]) | seq.isNull(),
        )
    ]


def warehouse_bootstrap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the warehouse, load it from the insert logs and return a summary of each table."""
    warehouse = open_warehouse(spark, out_dir)
    run_in_parallel(
        spark,
        lambda: warehouse.load_candles(read_input(spark, data_dir, "candle_inserts")),
        lambda: warehouse.signals.append(read_input(spark, data_dir, "signal_inserts")),
        lambda: warehouse.executions.append(
            read_input(spark, data_dir, "execution_inserts")
        ),
        lambda: warehouse.load_positions(
            read_input(spark, data_dir, "position_inserts")
        ),
    )
    return warehouse.summary()


def candles_table_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert the candle insert log into the candle table in batches."""
    warehouse = open_warehouse(spark, out_dir)
    for batch in split_into_loads(read_input(spark, data_dir, "candle_inserts"), loads):
        warehouse.load_candles(batch)
    return warehouse.candles.read()


def executions_table_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Append the fills to the execution table in batches."""
    executions = open_warehouse(spark, out_dir).executions
    for batch in split_into_loads(
        read_input(spark, data_dir, "execution_inserts"), loads
    ):
        executions.append(batch)
    return executions.read()


def signals_table_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream strategy signals into the signal table."""
    warehouse = open_warehouse(spark, out_dir)
    await_queries(
        land_signals(stream_input(spark, data_dir, "signal_inserts"), warehouse)
    )
    return warehouse.signals.read()


def positions_table_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a stream of position updates into the daily position table."""
    warehouse = open_warehouse(spark, out_dir)
    await_queries(
        land_positions(stream_input(spark, data_dir, "position_inserts"), warehouse)
    )
    return warehouse.positions_daily.read()


def candles_backfill_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_frames: Sequence[int] = TIME_FRAMES,
) -> DataFrame:
    """Rebuild closed candles from the trade archive, including late trades, and merge them into the table."""
    warehouse = open_warehouse(spark, out_dir)
    archive = read_input(spark, data_dir, "trades")
    candles = build_candles(deduplicate_valid_trades(archive), time_frames)
    closed = mark_closed(
        candles, get_product_watermarks(filter_valid_deliveries(archive)), time_frames
    ).filter("is_closed")
    quarantine = warehouse.side_table("quarantine/trades", layouts.TRADE_QUARANTINE)
    rebuilt, *_ = run_in_parallel(
        spark,
        lambda: materialized(closed, "built-candles"),
        lambda: warehouse.load_candles(read_input(spark, data_dir, "candle_inserts")),
        lambda: quarantine.append(
            validate_trades(archive).filter(col("status") != "valid")
        ),
    )
    warehouse.store_candles(rebuilt)
    # A rebuilt candle inherits the insert_seq of the row it replaces; a new candle has a null insert_seq.
    origin = first_matching_label(
        {"kept": col("is_closed").isNull(), "added": col("insert_seq").isNull()},
        "replaced",
    )
    merged = warehouse.candles.read().join(
        rebuilt.select(*CANDLE_KEY, "is_closed"), list(CANDLE_KEY), "left"
    )
    return merged.select(*CANDLE.names, origin.alias("origin"))


def indicators_table_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the indicator table with one row per eligible stored candle."""
    indicators = open_warehouse(spark, out_dir).indicators
    indicators.append(build_indicator_rows(read_stored_series(spark, data_dir)))
    return indicators.read()


def indicator_refresh_after_rewrites(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute the indicator rows that depend on a revised candle, then apply and return the revisions.

    If the indicator table is empty, it is first backfilled from the original version of each candle.
    """
    warehouse = open_warehouse(spark, out_dir)
    inserts = read_input(spark, data_dir, "candle_inserts")
    originals = keep_first_insert(inserts.filter(is_finite_candle()), CANDLE_KEY)

    def backfill_if_empty() -> None:
        if not warehouse.indicators.partitions():
            warehouse.indicators.append(
                build_indicator_rows(Crowding.measure(inserts).mark(originals))
            )

    revisions, _ = run_in_parallel(
        spark,
        lambda: materialized(recompute_revised_indicators(inserts), "revisions"),
        backfill_if_empty,
    )
    warehouse.revise_indicators(revisions)
    return revisions


def daily_frame_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the candles and merge daily candles whose ``time_frame`` was truncated to 16 bits into the daily series."""
    warehouse = open_warehouse(spark, out_dir)
    warehouse.load_candles(read_input(spark, data_dir, "candle_inserts"))
    return warehouse.repair_daily_frame().select(*CANDLE.names, "relabelled")
