"""Start and await the services' streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.session import staged

BatchSink = Callable[[DataFrame, int], object]


def checkpoint_path(work_dir: str) -> str:
    """Return the checkpoint directory, which holds all of a query's progress."""
    return f"{work_dir}/checkpoint"


def start(
    stream: DataFrame,
    sink: BatchSink,
    work_dir: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``sink``, which must be idempotent as batches can be replayed.

    With an ``interval`` such as "10 seconds" the query keeps running. Otherwise it processes available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode).foreachBatch(sink).trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_path(work_dir)).start()


def make_stateful_sink(
    spark: SparkSession, write: Callable[[DataFrame], object]
) -> BatchSink:
    """Build a sink for stateful operators, which must be fully evaluated exactly once per batch.

    ``write`` receives a DataFrame bound to ``spark``, because a stateful query's own session has AQE disabled.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with staged(batch, spark) as staged_batch:
            if not staged_batch.isEmpty():
                write(staged_batch)

    return process_batch


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
