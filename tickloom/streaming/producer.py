"""Trade producer that converts the raw exchange feed into validated, keyed trade records."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.cuts import RangeBounds
from tickloom.operators.feed import decode_messages, mark_subscribed
from tickloom.operators.ordered import OrderedGroups
from tickloom.operators.trades import filter_accepted, encode_trades, filter_rejected
from tickloom.schemas import FEED_MESSAGE, FEED_POSITION, LOG_POSITION, SUBSCRIPTION
from tickloom.session import cached, run_in_parallel
from tickloom.settings import ProducerSettings
from tickloom.sources import layouts
from tickloom.sources.folders import Folder
from tickloom.sources.inputs import stream_files
from tickloom.sources.tables import Table
from tickloom.sources.topics import open_topic
from tickloom.streaming import runner
from tickloom.streaming.carry import StateStore
from tickloom.streaming.cursor import OFFSETS
from tickloom.streaming.steps import Step, make_stepwise_sink

_IN_PARTITION = OrderedGroups(("log_partition",), FEED_POSITION)


def advance_end_offsets(records: DataFrame, end_offsets: DataFrame) -> DataFrame:
    """Return each partition's record count, as ``log_offset``, after adding ``records`` to ``end_offsets``."""
    counts = records.select("log_partition", lit(1).alias("log_offset")).unionByName(
        end_offsets
    )
    return counts.groupBy("log_partition").agg(F.sum("log_offset").alias("log_offset"))


class TradeProducer:
    """Publishes the feed's trades for subscribed products, partitioned by key and in arrival order.

    Heartbeats and snapshots are skipped. Invalid messages and elements go to ``quarantine`` without failing the query.
    """

    def __init__(self, spark: SparkSession, settings: ProducerSettings):
        self.spark, self.settings = spark, settings
        self.topic = open_topic(settings.topic)
        checkpoint_dir = Folder(spark, runner.checkpoint_path(settings.work_dir))
        self.topic.claim(spark, checkpoint_dir.settle("producer", uuid.uuid4().hex))
        self.quarantine = Table(
            spark, f"{settings.work_dir}/quarantine", layouts.FEED_QUARANTINE
        )
        self._carry = StateStore(spark, settings.work_dir, offsets=OFFSETS)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the producer. Without an ``interval``, it stops after processing all available data."""
        settings = self.settings
        feed = stream_files(
            self.spark, settings.source, FEED_MESSAGE, settings.source_format
        )
        sink = make_stepwise_sink(
            self._process, self._carry, "message_seq", settings.rows_per_step
        )
        return runner.start(feed, sink, settings.work_dir, interval)

    def _decode(self, messages: DataFrame) -> DataFrame:
        """Return rejected rows and trades to publish. Subscriptions are reloaded so products can be added at runtime."""
        products = self.settings.product_ids
        if products is None:
            products = self.spark.read.schema(SUBSCRIPTION).parquet(
                self.settings.subscriptions
            )
        decoded = mark_subscribed(
            decode_messages(messages).drop("trade_id", "received_at"), products
        )
        return decoded.filter("reason IS NOT NULL OR is_subscribed AND NOT is_snapshot")

    def _process(self, step: Step) -> None:
        end_offsets = step.carried["offsets"]
        with cached(self._decode(step.rows)) as decoded:
            records = encode_trades(filter_accepted(decoded), self.settings.partitions)
            bounds = RangeBounds.measure(decoded, "message_seq", count=step.size)
            numbered_records = _IN_PARTITION.numbered(
                bounds.assign(records), "log_offset", end_offsets
            )
            segment = numbered_records.select(
                *LOG_POSITION, "msg_key", "msg_value", *FEED_POSITION
            )
            run_in_parallel(
                self.spark,
                lambda: self.quarantine.append(filter_rejected(decoded)),
                lambda: self.topic.publish(segment, step.name),
            )
            step.save(offsets=advance_end_offsets(records, end_offsets))
