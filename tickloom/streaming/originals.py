"""Streaming deduplication that keeps the first row per key, with no limit on how late duplicates arrive.

Spark's state store is the only index of seen keys. It holds each key and its first row's sort key, never the full row.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when
from pyspark.sql.streaming import StreamingQuery

from tickloom.session import ROCKSDB_STATE_CONF, preferring, staged
from tickloom.streaming import runner

_PLACE, _HAS_ID, _FIRST_PLACE = "_place", "_has_id", "_first_place"
_start_lock = threading.Lock()


def start_dedup_stream(
    stream: DataFrame,
    dedup_key: Column,
    sort_key: Column,
    write: Callable[[DataFrame, bool], object],
    work_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``write(deduplicated, may_be_replayed)`` for each batch. Only a run's first batch can be a replay.

    ``sort_key`` must be unique and increasing. Rows with a null ``dedup_key`` bypass deduplication. State grows with
    the number of keys, so it is kept on disk in RocksDB unless the session configures another state store.
    """
    spark, is_first_batch = stream.sparkSession, True
    # Repartition by all columns so both branches reuse one exchange and the source is read and decoded once.
    rows = stream.repartition(*stream.columns).withColumn(_PLACE, sort_key)
    keyed_rows = rows.select(
        explode(when(dedup_key.isNotNull(), array(dedup_key))).alias("id"), _PLACE
    )
    min_sort_keys = (
        keyed_rows.groupBy("id").agg(F.min(_PLACE).alias(_FIRST_PLACE)).drop("id")
    )
    combined = rows.withColumn(_HAS_ID, dedup_key.isNotNull()).unionByName(
        min_sort_keys, allowMissingColumns=True
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal is_first_batch
        with staged(batch, spark) as staged_batch:
            first_sort_keys = staged_batch.select(col(_FIRST_PLACE).alias(_PLACE))
            deduplicated = (
                staged_batch.filter(_HAS_ID)
                .join(first_sort_keys, _PLACE, "semi")
                .unionByName(staged_batch.filter(~col(_HAS_ID)))
            )
            write(deduplicated.select(*stream.columns), is_first_batch)
        is_first_batch = False

    with _start_lock, preferring(spark, ROCKSDB_STATE_CONF):
        return runner.start(combined, process_batch, work_dir, interval, "update")
