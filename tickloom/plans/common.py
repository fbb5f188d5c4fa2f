"""Input readers and output directory helpers shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.operators.time_blocks import Crowding
from tickloom.operators.versions import current_candles
from tickloom.session import new_scratch_path
from tickloom.sources.inputs import read_input
from tickloom.sources.warehouse import Warehouse


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return the job's output directory, defaulting to a new scratch path."""
    return str(out_dir or new_scratch_path(spark, "job"))


def open_warehouse(spark: SparkSession, out_dir: str | None) -> Warehouse:
    """Open the warehouse in the job's output directory."""
    return Warehouse(spark, resolve_output_dir(spark, out_dir))


def candle_inserts(
    spark: SparkSession, data_dir: str, time_frame: int | None = None
) -> DataFrame:
    """Read the candle insert log, optionally filtered to one time frame."""
    inserts = read_input(spark, data_dir, "candle_inserts")
    return (
        inserts
        if time_frame is None
        else inserts.filter(col("time_frame") == time_frame)
    )


def read_stored_candles(
    spark: SparkSession, data_dir: str, time_frame: int | None = None
) -> DataFrame:
    """Read the latest valid version of each candle from the insert log."""
    return current_candles(candle_inserts(spark, data_dir, time_frame))


def read_stored_series(
    spark: SparkSession, data_dir: str, time_frame: int | None = None
) -> DataFrame:
    """Read the same candles as ``read_stored_candles``, adding skew splits for time-ordered processing."""
    inserts = candle_inserts(spark, data_dir, time_frame)
    return Crowding.measure(inserts).mark(current_candles(inserts))
