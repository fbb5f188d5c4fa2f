"""Ingestion jobs and health reports for the exchange feed, the trade topic and the trade archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.operators import feed_health, lateness
from tickloom.operators.cuts import RangeBounds
from tickloom.operators.feed import (
    decode_messages,
    filter_live_trades,
    filter_subscribed,
)
from tickloom.operators.ordered import OrderedGroups
from tickloom.operators.trades import (
    filter_accepted,
    encode_trades,
    message_key,
    parse_values,
    filter_rejected,
    deduplicate_valid_trades,
    validate_trades,
)
from tickloom.plans.common import resolve_output_dir
from tickloom.schemas import (
    FEED_POSITION,
    INT,
    LOG_POSITION,
    LONG,
    MINUTE,
    TIME_FRAMES,
    TRADE,
)
from tickloom.session import run_in_parallel, materialized
from tickloom.settings import ProducerSettings, ResizeSettings
from tickloom.sources import layouts
from tickloom.sources.inputs import input_path, read_input, stream_input
from tickloom.sources.tables import Table
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.landing import land_topic, land_unique_trades
from tickloom.streaming.producer import TradeProducer
from tickloom.streaming.resizer import TopicResizer
from tickloom.streaming.runner import await_queries


def _read_decoded_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_messages(read_input(spark, data_dir, "feed_messages"))


def producer_settings(data_dir: str, out_dir: str) -> ProducerSettings:
    """Build producer settings to read the feed and subscriptions from ``data_dir`` and write a topic in ``out_dir``."""
    return ProducerSettings(
        source=input_path(data_dir, "feed_messages"),
        topic=f"{out_dir}/topic",
        work_dir=f"{out_dir}/producer",
        subscriptions=input_path(data_dir, "subscriptions"),
    )


def trade_producer_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the producer over the feed and return the published records with their parsed trade fields."""
    settings = producer_settings(data_dir, resolve_output_dir(spark, out_dir))
    await_queries(TradeProducer(spark, settings).start())
    records = FolderTopic(settings.topic).read(spark, message_seq=LONG, item_index=INT)
    return parse_values(records).select(
        *FEED_POSITION, "msg_key", "msg_value", *TRADE.names
    )


def feed_decode_trades(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode a captured feed into a date-partitioned trade table, including resends and unsubscribed products."""
    table = Table(
        spark, f"{resolve_output_dir(spark, out_dir)}/feed_trades", layouts.FEED_TRADES
    )
    table.append(filter_accepted(_read_decoded_feed(spark, data_dir)))
    return table.read().select(
        *FEED_POSITION, *TRADE.names, "trade_date", "is_snapshot"
    )


def feed_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every feed message and data item that fails validation, with the reason and the payload."""
    table = Table(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/quarantine/feed",
        layouts.FEED_QUARANTINE,
    )
    table.append(filter_rejected(_read_decoded_feed(spark, data_dir)))
    return table.read().select(*FEED_POSITION, "producer_id", "reason", "payload")


def feed_dedupe_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the feed into a table, deduplicating exchange trades across resends and snapshots."""
    out_dir = resolve_output_dir(spark, out_dir)
    table = Table(spark, f"{out_dir}/unique_trades", layouts.UNIQUE_FEED_TRADES)
    feed = stream_input(spark, data_dir, "feed_messages")
    await_queries(land_unique_trades(feed, table, f"{out_dir}/loaders/unique_trades"))
    return table.read().select(
        *FEED_POSITION, "product_id", "trade_id", "quantity", "price", "timestamp_ms"
    )


def feed_message_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed traffic by producer, hour and message type, including trades dropped by the heartbeat filter."""
    return feed_health.summarize_messages(read_input(spark, data_dir, "feed_messages"))


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each producer's subscriptions with the products it received from the feed."""
    trades = filter_live_trades(_read_decoded_feed(spark, data_dir))
    return feed_health.subscription_coverage(
        trades, read_input(spark, data_dir, "subscriptions")
    )


def feed_outages(
    spark: SparkSession, data_dir: str, longer_than_seconds: int = 120
) -> DataFrame:
    """Find the periods in which a producer received no messages, including heartbeats."""
    return feed_health.find_outages(
        read_input(spark, data_dir, "feed_messages"), longer_than_seconds
    )


def feed_trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing trades from gaps in the exchange's trade ID sequence."""
    return feed_health.find_trade_id_gaps(
        filter_accepted(_read_decoded_feed(spark, data_dir))
    )


def resend_volume_impact(
    spark: SparkSession, data_dir: str, time_frame: int = MINUTE
) -> DataFrame:
    """Measure how much resent trades published by the producer inflate the volume of closed candles."""
    published = filter_subscribed(
        filter_live_trades(_read_decoded_feed(spark, data_dir)),
        read_input(spark, data_dir, "subscriptions"),
    )
    projected = published.select(
        *FEED_POSITION, "product_id", "trade_id", "quantity", "timestamp_ms"
    )
    return feed_health.resend_impact(
        materialized(projected, "published-trades"), time_frame
    )


def trades_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the trade archive into valid and quarantine tables, counting the deliveries of each row."""
    out_dir = resolve_output_dir(spark, out_dir)
    valid_table = Table(spark, f"{out_dir}/valid_trades", layouts.VALID_TRADES)
    quarantine_table = Table(
        spark, f"{out_dir}/quarantine/trades", layouts.TRADE_QUARANTINE
    )
    is_valid = col("status") == "valid"
    # The filter is pushed down to the scan, so each row is shuffled only once across the two writes.
    validated = validate_trades(read_input(spark, data_dir, "trades"))
    run_in_parallel(
        spark,
        lambda: valid_table.append(validated.filter(is_valid)),
        lambda: quarantine_table.append(validated.filter(~is_valid)),
    )
    valid_rows = valid_table.read().select(
        "arrival_seq", lit("valid").alias("status"), "copies"
    )
    return valid_rows.unionByName(quarantine_table.read().select(*valid_rows.columns))


def trades_to_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, partitions: int = 16
) -> DataFrame:
    """Republish the trade archive as a topic that candle services can replay.

    The topic is a snapshot: once it is complete, rerunning with the same ``out_dir`` does not modify it.
    """
    archive = read_input(spark, data_dir, "trades")
    records = (
        RangeBounds.measure(archive, "arrival_seq")
        .assign(deduplicate_valid_trades(archive))
        .withColumn("msg_key", message_key())
    )
    numbered = OrderedGroups(("msg_key",), ("arrival_seq",)).numbered(
        records, "key_position"
    )
    encoded = encode_trades(numbered, partitions).withColumn(
        "log_offset", col("arrival_seq")
    )
    topic = FolderTopic(f"{resolve_output_dir(spark, out_dir)}/replay_topic")
    topic.claim(spark, "archive")
    topic.publish(
        encoded.select(*LOG_POSITION, "msg_key", "msg_value", "key_position"), "archive"
    )
    return parse_values(topic.read(spark, key_position=LONG)).select(
        col("log_offset").alias("arrival_seq"),
        "msg_key",
        "key_position",
        "msg_value",
        *TRADE.names,
    )


def topic_to_trades(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the trade topic into a typed archive partitioned by event date."""
    out_dir = resolve_output_dir(spark, out_dir)
    trades_table = Table(spark, f"{out_dir}/topic_trades", layouts.TOPIC_TRADES)
    quarantine_table = Table(
        spark, f"{out_dir}/quarantine/topic", layouts.TOPIC_QUARANTINE
    )
    topic = FolderTopic(input_path(data_dir, "trade_topic"))
    await_queries(
        land_topic(
            topic, trades_table, quarantine_table, f"{out_dir}/loaders/topic_trades"
        )
    )
    return trades_table.read().drop("trade_date")


def topic_resize_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Repartition the trade topic into a new topic, preserving per-key order (default: one partition per product)."""
    out_dir = resolve_output_dir(spark, out_dir)
    source, subscriptions = (
        input_path(data_dir, table) for table in ("trade_topic", "subscriptions")
    )
    settings = ResizeSettings(
        source,
        f"{out_dir}/resized_topic",
        f"{out_dir}/resizer",
        partitions,
        subscriptions,
    )
    resizer = TopicResizer(spark, settings)
    await_queries(resizer.start())
    repartitioned = FolderTopic(settings.target).read(
        spark, source_partition=INT, source_offset=LONG
    )
    return repartitioned.select(
        col("source_partition").alias("log_partition"),
        col("source_offset").alias("log_offset"),
        "msg_key",
        "msg_value",
        lit(resizer.partitions).alias("partition_count"),
        col("log_partition").alias("new_partition"),
        col("log_offset").alias("new_offset"),
    )


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key collisions between products, incorrectly keyed records and keys that span multiple partitions."""
    return feed_health.audit_message_keys(read_input(spark, data_dir, "trade_topic"))


def topic_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the trade topic's ingestion lag, to help choose a grace period."""
    return feed_health.lag_quantiles(read_input(spark, data_dir, "trade_topic"))


def candle_close_delay(
    spark: SparkSession, data_dir: str, time_frames: Sequence[int] = TIME_FRAMES
) -> DataFrame:
    """Measure the per-product delay between a candle's window end and the arrival of the trade that closes it."""
    records = filter_accepted(parse_values(read_input(spark, data_dir, "trade_topic")))
    trades = materialized(
        records.select(*LOG_POSITION, "product_id", "timestamp_ms", "logged_at"),
        "topic-trades",
    )
    watermarked = lateness.with_product_watermark(
        trades, RangeBounds.measure(trades, "log_offset"), "log_partition"
    )
    return lateness.close_delays(watermarked, time_frames)
