"""Batch and streaming readers for the input tables in a data directory, using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.sources.folders import Folder

INPUT_SCHEMAS = {
    "feed_messages": schemas.FEED_MESSAGE,
    "subscriptions": schemas.SUBSCRIPTION,
    "trade_topic": schemas.TOPIC_RECORD,
    "trades": schemas.ARCHIVED_TRADE,
    "candle_inserts": schemas.CANDLE_INSERT,
    "signal_inserts": schemas.SIGNAL_INSERT,
    "execution_inserts": schemas.EXECUTION_INSERT,
    "position_inserts": schemas.POSITION_INSERT,
    "symbol_position_inserts": schemas.PRODUCT_POSITION_INSERT,
}


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(input_path(data_dir, table))


def stream_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a single file or a directory of incoming files as a stream.

    Each micro-batch reads all files added since the previous one. Rows may be in any order within
    those files, but files that arrive later must continue the sequence of the earlier ones.
    """
    if Folder(spark, path).is_file():
        # The file stream source requires a directory or a glob, so use a glob that matches only this file.
        parent, separator, filename = str(path).rpartition("/")
        path = f"{parent}{separator}{{{filename}}}"
    return spark.readStream.schema(schema).format(file_format).load(str(path))


def stream_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table as a streaming DataFrame."""
    return stream_files(spark, input_path(data_dir, table), INPUT_SCHEMAS[table])
