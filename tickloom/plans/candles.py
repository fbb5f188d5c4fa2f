"""Jobs that read and audit stored candles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.formulas import SLOW_PERIODS
from tickloom.operators import candle_health
from tickloom.operators.candles import get_latest_candles, filter_series, roll_up
from tickloom.operators.indicators import summarize_warmup
from tickloom.plans.common import read_stored_candles, read_stored_series
from tickloom.schemas import (
    CANDLE,
    CANDLE_KEY,
    CANDLE_VALUES,
    HOUR,
    LEAD_PRODUCT,
    MINUTE,
)
from tickloom.sources.inputs import read_input


def candle_series_scan(
    spark: SparkSession,
    data_dir: str,
    symbol: str = LEAD_PRODUCT,
    time_frame: int = HOUR,
) -> DataFrame:
    """Read the full candle history for one symbol and time frame."""
    return filter_series(
        read_stored_candles(spark, data_dir), symbol, time_frame
    ).select(*CANDLE.names)


def latest_candles(
    spark: SparkSession, data_dir: str, count: int = SLOW_PERIODS
) -> DataFrame:
    """Return the latest ``count`` candles per series. The default covers the longest indicator lookback."""
    return get_latest_candles(read_stored_candles(spark, data_dir), count).select(
        *CANDLE_KEY, "recency", *CANDLE_VALUES
    )


def candle_history_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candles in each series and report when each indicator completed its warm-up period."""
    return summarize_warmup(read_stored_candles(spark, data_dir))


def candle_rollup(
    spark: SparkSession, data_dir: str, time_frames: Sequence[int] = (300, 900, 1800)
) -> DataFrame:
    """Roll up stored minute candles into longer time frames without rereading trades."""
    return roll_up(read_stored_candles(spark, data_dir, MINUTE), time_frames)


def candle_frame_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored candles against a rollup of the next shorter time frame."""
    return candle_health.reconcile_frames(read_stored_candles(spark, data_dir))


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in candle series, which make indicator lookbacks span more time than their periods imply."""
    return candle_health.find_gaps(read_stored_series(spark, data_dir))


def candle_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the inserts that violate a candle integrity rule, and whether each is still the current version."""
    return candle_health.find_rule_violations(
        read_input(spark, data_dir, "candle_inserts")
    )


def candle_rewrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candles inserted more than once, distinguishing exact duplicates from updates."""
    return candle_health.find_rewritten_candles(
        read_input(spark, data_dir, "candle_inserts")
    )
