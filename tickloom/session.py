"""SparkSession setup, shared scratch storage and helpers for running Spark actions."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.sources.folders import Folder, OwnedFolder

T = TypeVar("T")

# These settings only improve performance; results never depend on them.
_STARTUP_CONF = {
    # A micro-batch uses more generated classes than the default codegen cache holds, and would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_PREFERRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # The default timestamp encoding has no Parquet statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    **ROCKSDB_STATE_CONF,
}


def build_session(
    app_name: str = "tickloom",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with ``conf``, applying any preferred SQL settings that are not already set."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _PREFERRED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def preferring(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Apply ``conf`` for the duration of the ``with`` block, skipping keys that the session has already set."""
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, conf[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path that every executor can reach, under ``spark.checkpoint.dir``."""
    return f"{_scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_scratch_root()


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="tickloom-")


def materialized(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back.

    This truncates the lineage and survives executor loss. It also gives the optimizer the actual size, so a
    join broadcasts the rows when they are below the broadcast threshold and shuffles them otherwise.
    """
    return _written(rows, new_scratch_path(rows.sparkSession, label), rows.sparkSession)


@contextmanager
def staged(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the ``with`` block, reading them back in ``spark`` if given."""
    spark = spark or rows.sparkSession
    staging_dir = OwnedFolder(Folder(spark, _scratch_root(spark)), "staged-")
    try:
        yield _written(rows, staging_dir.path, spark, partition_by)
    finally:
        staging_dir.remove()


def _written(
    rows: DataFrame, path: str, spark: SparkSession, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, wait for all of them and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
