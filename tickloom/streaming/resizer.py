"""Migrate a topic to a new topic with a different partition count."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.cuts import RangeBounds
from tickloom.operators.ordered import OrderedGroups
from tickloom.operators.trades import partition_for_key
from tickloom.schemas import LOG_POSITION, SUBSCRIPTION
from tickloom.session import run_in_parallel, staged
from tickloom.settings import ResizeSettings
from tickloom.sources.folders import Folder
from tickloom.sources.topics import open_topic
from tickloom.streaming import runner
from tickloom.streaming.carry import StateStore
from tickloom.streaming.cursor import OFFSETS, LogCursor
from tickloom.streaming.producer import advance_end_offsets
from tickloom.streaming.steps import Step, make_stepwise_sink

_SOURCE_POSITION = {"log_offset": "source_offset", "log_partition": "source_partition"}
_IN_PARTITION = OrderedGroups(("log_partition",), tuple(_SOURCE_POSITION.values()))


class TopicResizer:
    """Republishes each record once, unchanged, with its original position in ``source_partition`` and ``source_offset``.

    Records are partitioned by key, as in the producer, and null-key records are distributed evenly. New offsets start
    at 0 and follow read order. The partition count is fixed on the first run, since changing it would remap keys.
    """

    def __init__(self, spark: SparkSession, settings: ResizeSettings):
        self.spark, self.settings = spark, settings
        self.source = open_topic(settings.source)
        self.target = open_topic(settings.target)
        checkpoint_dir = Folder(spark, runner.checkpoint_path(settings.work_dir))
        self.partitions = int(
            checkpoint_dir.settle(
                "partitions", str(settings.partitions or self._product_count())
            )
        )
        if settings.partitions not in (None, self.partitions):
            raise ValueError(
                f"{settings.target} was begun with {self.partitions} partitions"
            )
        self.target.claim(spark, checkpoint_dir.settle("resizer", uuid.uuid4().hex))
        self._cursor = LogCursor(spark, self.source, settings.work_dir)
        self._carry = StateStore(
            spark, settings.work_dir, offsets=OFFSETS, published=OFFSETS
        )

    def _product_count(self) -> int:
        subscriptions = self.spark.read.schema(SUBSCRIPTION).parquet(
            self.settings.subscriptions
        )
        return max(subscriptions.select("product_id").distinct().count(), 1)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the migration. Without an ``interval``, it stops after processing all available data."""
        sink = make_stepwise_sink(
            self._process, self._carry, "log_offset", self.settings.rows_per_step
        )
        return runner.start(
            self.source.stream(self.spark), sink, self.settings.work_dir, interval
        )

    def _process(self, step: Step) -> None:
        with staged(self._cursor.ahead(step).drop("logged_at").distinct()) as consumed:
            target_partition = partition_for_key(
                coalesce("msg_key", concat_ws(":", *_SOURCE_POSITION.values())),
                self.partitions,
            )
            records = consumed.withColumnsRenamed(_SOURCE_POSITION).withColumn(
                "log_partition", target_partition
            )
            blocks = RangeBounds.measure(
                records, "source_offset", count=step.size
            ).assign(records)
            numbered_records = _IN_PARTITION.numbered(
                blocks, "log_offset", step.carried["published"]
            )
            zero_based_records = numbered_records.withColumn(
                "log_offset", col("log_offset") - 1
            )
            segment = zero_based_records.select(
                *LOG_POSITION, "msg_key", "msg_value", *_SOURCE_POSITION.values()
            )
            run_in_parallel(
                self.spark,
                lambda: self.target.publish(segment, step.name),
                lambda: self._cursor.account_for(step, consumed),
            )
            end_offsets = advance_end_offsets(records, step.carried["published"])
            step.save(
                offsets=self._cursor.offsets_after(step, consumed),
                published=end_offsets,
            )
