"""Topics: keyed, partitioned trade logs backed by a Kafka broker or by a directory that emulates one."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, now, struct, to_json, when

from tickloom.operators.trades import decode_records, message_key, rejection_reason
from tickloom.schemas import (
    ARCHIVED_TRADE,
    INT,
    LOG_POSITION,
    LONG,
    STRING,
    TIMESTAMP,
    TOPIC_RECORD,
    TRADE,
    make_schema,
)
from tickloom.sources.folders import Folder, OwnedFolder
from tickloom.sources.inputs import stream_files

_KAFKA_SCHEME = "kafka://"
_STAGING_DIR = "_drafts"


class TradeLog(ABC):
    """A source of trade records, each with a ``log_partition`` and an increasing ``log_offset``."""

    # Files may arrive in any order, whereas a broker guarantees ordering within each partition.
    delivers_in_order = False
    # Whether the records are already validated, deduplicated and tagged with their product's watermark, ``seen_ms``.
    is_clocked = False

    @abstractmethod
    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the records as a streaming DataFrame."""

    def decode(self, records: DataFrame, earliest_ms: int = 0) -> DataFrame:
        """Decode each record into trade columns, with a rejection ``reason`` if it is invalid."""
        return decode_records(records, earliest_ms)

    def with_text(self, records: DataFrame) -> DataFrame:
        """Return the records with the ``msg_key`` and ``msg_value`` columns that quarantine tables store."""
        return records


def _add_segment(writer: DataFrameWriter, folder: Folder, segment: str) -> None:
    """Write a segment atomically, skipping it if it already exists so that retries are idempotent."""
    target = folder / f"segment={segment}"
    if not target.exists():
        staging_dir = OwnedFolder(folder / _STAGING_DIR)
        writer.parquet(staging_dir.path)
        staging_dir.move_to(target)


class Topic(TradeLog):
    """A writable trade log."""

    def claim(self, spark: SparkSession, writer_id: str) -> None:
        """Register a writer. A no-op for broker topics, which admins provision and which allow multiple writers."""

    @abstractmethod
    def publish(self, records: DataFrame, segment: str) -> None:
        """Append records in ``log_offset`` order within each partition. ``segment`` identifies this write."""


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic stored as Parquet in ``segment=<name>/log_partition=<number>`` subdirectories.

    Extra columns are stored along with each record. This class can also read a plain Parquet dump of a topic.
    """

    path: str

    # Partition columns go last, matching where Spark puts them once partition directories exist.
    _FOLDERS = make_schema(segment=STRING, log_partition=INT)
    _FILES = make_schema(
        log_offset=LONG, msg_key=STRING, msg_value=STRING, logged_at=TIMESTAMP
    )

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_files(
            spark, self.path, make_schema(self._FILES, self._FOLDERS)
        ).select(*TOPIC_RECORD.names)

    def read(self, spark: SparkSession, **extra_fields) -> DataFrame:
        """Read all records published so far. ``extra_fields`` maps additional column names to their types."""
        return spark.read.schema(
            make_schema(self._FILES, make_schema(**extra_fields), self._FOLDERS)
        ).parquet(self.path)

    def claim(self, spark: SparkSession, writer_id: str) -> None:
        """Bind the topic permanently to one writer, since a second would duplicate offsets and segment names."""
        if (Folder(spark, self.path) / _STAGING_DIR).settle(
            "writer", writer_id
        ) != writer_id:
            raise ValueError(
                f"{self.path} was begun by another writer; resume that one, or use a new topic"
            )

    def publish(self, records: DataFrame, segment: str) -> None:
        """Write records without a shuffle, so a high-volume partition produces several files, each sorted."""
        timestamped_df = records.sortWithinPartitions(*LOG_POSITION).withColumn(
            "logged_at", now()
        )
        _add_segment(
            timestamped_df.write.partitionBy("log_partition"),
            Folder(records.sparkSession, self.path),
            segment,
        )


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Records are routed by key to the topic's actual partitions, and the broker assigns the offsets.
    Delivery is at least once: a retried batch is published again.
    """

    brokers: str
    name: str
    max_records_per_batch: int = 10_000_000

    delivers_in_order = True

    def stream(self, spark: SparkSession) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": self.max_records_per_batch,
            # Lets Spark split a hot partition's offset range across several tasks.
            "minPartitions": spark.sparkContext.defaultParallelism,
        }
        return self.from_broker(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, records: DataFrame, segment: str) -> None:
        writer = self.to_broker(records).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.brokers).option(
            "topic", self.name
        ).save()

    @staticmethod
    def from_broker(kafka_df: DataFrame) -> DataFrame:
        """Convert Kafka source rows to topic records."""
        return kafka_df.select(
            col("offset").alias("log_offset"),
            col("partition").alias("log_partition"),
            col("key").cast("string").alias("msg_key"),
            col("value").cast("string").alias("msg_value"),
            col("timestamp").alias("logged_at"),
        )

    @staticmethod
    def to_broker(records: DataFrame) -> DataFrame:
        """Convert records to Kafka sink rows. To preserve order, one task must send a key's entire batch."""
        return (
            records.repartition("log_partition", "msg_key")
            .sortWithinPartitions("log_offset")
            .selectExpr("msg_key AS key", "msg_value AS value")
        )


@dataclass(frozen=True)
class ArchiveLog(TradeLog):
    """A typed trade archive, read as a single-partition log with ``arrival_seq`` as the offset."""

    path: str

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_files(spark, self.path, ARCHIVED_TRADE).select(
            col("arrival_seq").alias("log_offset"),
            lit(0).alias("log_partition"),
            *TRADE.names,
        )

    def decode(self, records: DataFrame, earliest_ms: int = 0) -> DataFrame:
        validated_df = self.with_text(records).withColumn(
            "reason", rejection_reason(earliest_ms)
        )
        return validated_df.withColumn(
            "msg_value", when(col("reason").isNotNull(), col("msg_value"))
        )

    def with_text(self, records: DataFrame) -> DataFrame:
        return records.withColumns(
            {"msg_key": message_key(), "msg_value": to_json(struct(*TRADE.names))}
        )


@dataclass(frozen=True)
class LandedTrades(TradeLog):
    """A topic's valid trades with their log positions and watermarks, materialized once for multiple consumers."""

    path: str

    delivers_in_order = is_clocked = True
    _FILES = make_schema(
        make_schema(log_partition=INT, log_offset=LONG), TRADE, seen_ms=LONG
    )

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_files(
            spark, self.path, make_schema(self._FILES, segment=STRING)
        ).drop("segment")

    def publish(self, trades: DataFrame, segment: str) -> None:
        """Append trades, which must follow all previously published ones. ``segment`` identifies this write."""
        _add_segment(
            trades.select(*self._FILES.names).write,
            Folder(trades.sparkSession, self.path),
            segment,
        )


def open_topic(address: str) -> Topic:
    """Open a topic from a ``kafka://host:port[,host:port]/name`` URI or a directory path."""
    if not str(address).startswith(_KAFKA_SCHEME):
        return FolderTopic(str(address))
    brokers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not brokers or not name:
        raise ValueError(f"expected kafka://host:port/topic, not {address!r}")
    return KafkaTopic(brokers, name)
