"""Run the strategy as an incremental batch job that reads only the candles added since its last run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from tickloom.operators.candles import get_latest_candles
from tickloom.operators.strategy import (
    WARMUP_CANDLES,
    Strategy,
    apply_funding_limits,
    generate_candidate_signals,
)
from tickloom.operators.time_blocks import with_skew_splits
from tickloom.operators.versions import is_finite_candle, keep_last_insert
from tickloom.schemas import (
    CANDLE_KEY,
    DAY,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    make_schema,
)
from tickloom.session import staged
from tickloom.sources.layouts import filter_time_range
from tickloom.sources.tables import WriteResult
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.carry import StateStore

_BAR = make_schema(
    symbol=STRING,
    time_frame=INT,
    time=TIMESTAMP,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    insert_seq=LONG,
)


def written_at() -> Column:
    """Return the modification time of a row's file, which gives arrival order and lets scans skip whole files."""
    return unix_micros("_metadata.file_modification_time")


def run_strategy(
    warehouse: Warehouse,
    candles: DataFrame,
    arrival_seq: Column,
    positions: DataFrame,
    strategy: Strategy,
) -> WriteResult:
    """Evaluate every candle later than the last one evaluated in its series, and store the signals.

    ``arrival_seq`` must increase as rows are added to ``candles``. Only rows past the last run's high-water mark are
    read, along with each series' warm-up candles kept in state. Progress is tracked separately per config version.
    """
    work_dir = f"{warehouse.folder.path}/strategies/{strategy.version}"
    state_store = StateStore(
        warehouse.spark, work_dir, tails=_BAR, progress=make_schema(read_until=LONG)
    )
    batch_id = state_store.next_batch()
    state = state_store.load(batch_id)
    new_candles = candles.filter(
        (col("time_frame") == strategy.time_frame) & is_finite_candle()
    )
    for (high_water_mark,) in state["progress"].collect():
        new_candles = new_candles.filter(arrival_seq > high_water_mark)
    if new_candles.isEmpty():
        return WriteResult()
    bars = (
        new_candles.withColumn("insert_seq", arrival_seq)
        .select(*_BAR.names)
        .unionByName(state["tails"])
    )
    last_evaluated = (
        state["tails"].groupBy("symbol").agg(F.max("time").alias("decided_until"))
    )
    with staged(keep_last_insert(bars, CANDLE_KEY)) as deduplicated:
        candidates = generate_candidate_signals(
            with_skew_splits(deduplicated), positions, strategy
        ).join(last_evaluated, "symbol", "left")
        with staged(
            candidates.filter("decided_until IS NULL OR candle_time > decided_until")
        ) as new_candidates:
            first_us = new_candidates.agg(unix_micros(F.min("time"))).first()[0]
            write_result = WriteResult()
            if first_us is not None:
                stored_signals = filter_time_range(
                    warehouse.signals.read(), first_us - DAY * 1_000_000
                )
                prior_signals = stored_signals.filter(
                    col("config_version") == strategy.version
                )
                new_signals = new_candidates.join(
                    prior_signals, "signal_id", "left_anti"
                )
                write_result = warehouse.store_signals(
                    apply_funding_limits(new_signals, strategy, prior_signals)
                )
        progress = deduplicated.agg(F.max("insert_seq").alias("read_until"))
        state_store.save(
            batch_id,
            tails=get_latest_candles(deduplicated, WARMUP_CANDLES),
            progress=progress,
        )
    return write_result
