"""Delivery and data loss reports for the exchange feed and the trade topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    octet_length,
    percentile_approx,
    unix_micros,
    unix_millis,
    when,
)

from tickloom.functions.checks import first_matching_label
from tickloom.functions.clock import to_utc_date, floor_div, window_start
from tickloom.operators.cuts import RangeBounds
from tickloom.operators.feed import mark_resends, contains_heartbeat, with_envelope
from tickloom.operators.lateness import (
    is_in_closed_window,
    is_late,
    with_product_watermark,
)
from tickloom.operators.ordered import BLOCK, OrderedGroups
from tickloom.operators.trades import filter_accepted, message_key, parse_values
from tickloom.schemas import HOUR, LOG_POSITION


def summarize_messages(messages: DataFrame) -> DataFrame:
    """Count messages, data items and payload bytes per producer, hour received and message kind."""
    on_trade_channel = col("channel").eqNullSafe("trade")
    kind_rules = {
        "swallowed_trade": contains_heartbeat() & on_trade_channel,
        "heartbeat": contains_heartbeat(),
        "unparsable": ~col("is_object"),
        "control": ~on_trade_channel | col("data").isNull(),
        "snapshot": col("is_snapshot"),
    }
    hour = window_start(unix_millis("received_at"), HOUR)
    # Items are only counted, so they are cast to the cheapest type.
    return (
        with_envelope(messages, "boolean")
        .groupBy(
            "producer_id",
            hour.alias("hour"),
            first_matching_label(kind_rules, "update").alias("kind"),
        )
        .agg(
            count("*").alias("messages"),
            F.sum(coalesce(array_size("data"), lit(0))).alias("data_items"),
            F.sum(coalesce(octet_length("payload"), lit(0))).alias("payload_bytes"),
        )
    )


def subscription_coverage(trades: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Label each producer and product pair 'active', 'silent' (no trades) or 'unasked' (no subscription)."""
    group_keys = ["producer_id", "product_id"]
    combined = trades.select(*group_keys, "timestamp_ms").unionByName(
        subscriptions.select(*group_keys, lit(True).alias("listed")),
        allowMissingColumns=True,
    )
    status = first_matching_label(
        {"silent": count("timestamp_ms") == 0, "unasked": count("listed") == 0},
        "active",
    )
    return combined.groupBy(*group_keys).agg(
        count("timestamp_ms").alias("trade_count"),
        F.max("timestamp_ms").alias("last_trade_ms"),
        status.alias("status"),
    )


def find_outages(
    messages: DataFrame, threshold_seconds: int = 120, slots_per_block: int = 4096
) -> DataFrame:
    """Find periods longer than ``threshold_seconds`` in which a producer received no messages.

    An outage cannot fit inside a time slot of the threshold's length, so each slot is pre-aggregated to its
    earliest and latest message.
    """
    threshold_us = threshold_seconds * 1_000_000
    slot = floor_div(unix_micros("received_at"), threshold_us)
    slots = messages.groupBy("producer_id", slot.alias("slot")).agg(
        F.min("received_at").alias("silent_until"), F.max("received_at").alias("latest")
    )
    blocks = slots.withColumn(BLOCK, floor_div(col("slot"), slots_per_block))
    with_previous = OrderedGroups(("producer_id",), ("slot",)).earlier_max(
        blocks, "latest", "silent_from"
    )
    gap_us = unix_micros("silent_until") - unix_micros("silent_from")
    return with_previous.filter(gap_us > threshold_us).select(
        "producer_id",
        "silent_from",
        "silent_until",
        (gap_us / 1_000_000).alias("silent_seconds"),
    )


def find_trade_id_gaps(trades: DataFrame, ids_per_block: int = 65536) -> DataFrame:
    """Find ranges of missing exchange trade IDs per producer and symbol."""
    trade_ids = trades.filter(col("trade_id") >= 0).select(
        "producer_id", col("product_id").alias("symbol"), "trade_id"
    )
    by_id = OrderedGroups(("producer_id", "symbol"), ("trade_id",))
    # The blocks and their summaries reuse the same shuffle exchange, so the feed is decoded only once.
    blocks = trade_ids.distinct().withColumn(
        BLOCK, floor_div(col("trade_id"), ids_per_block)
    )
    with_previous = by_id.earlier_max(
        blocks.repartition(*by_id.block_key), "trade_id", "previous_id"
    )
    missing_count = col("trade_id") - col("previous_id") - 1
    return with_previous.filter(missing_count > 0).select(
        *by_id.keys,
        (col("previous_id") + 1).alias("first_missing_id"),
        (col("trade_id") - 1).alias("last_missing_id"),
        missing_count.alias("missing_trades"),
    )


def resend_impact(trades: DataFrame, time_frame: int) -> DataFrame:
    """Report closed candles that include a resent trade. Resends arriving after the window closes have no effect.

    ``published_volume`` covers all trades with an event time in the window. ``counted_volume`` is the on-time part,
    which the candle reports, and ``unique_volume`` also excludes resends. ``trades`` is scanned several times.
    """
    watermarked = with_product_watermark(
        mark_resends(trades), RangeBounds.measure(trades, "message_seq"), "item_index"
    )
    is_on_time = ~is_late(time_frame)
    is_resend = col("is_resend")
    quantity = col("quantity")
    candle_time = window_start(col("timestamp_ms"), time_frame)
    return (
        watermarked.filter(is_in_closed_window(time_frame))
        .groupBy(col("product_id").alias("symbol"), candle_time.alias("time"))
        .agg(
            count_if(is_on_time & ~is_resend).alias("unique_trades"),
            count_if(is_on_time & is_resend).alias("resent_trades"),
            count_if(~is_on_time & is_resend).alias("dropped_resends"),
            F.sum(when(is_on_time & ~is_resend, quantity).otherwise(0.0)).alias(
                "unique_volume"
            ),
            F.sum(when(is_on_time, quantity)).alias("counted_volume"),
            F.sum(quantity).alias("published_volume"),
        )
        .filter(col("resent_trades") > 0)
    )


def audit_message_keys(records: DataFrame) -> DataFrame:
    """Check that trades carry their expected message key and that each key maps to one product and one partition."""
    has_wrong_key = ~col("msg_key").eqNullSafe(message_key())
    trades = filter_accepted(parse_values(records)).select(
        *LOG_POSITION, "product_id", has_wrong_key.alias("wrong_key")
    )
    partition_counts = (
        trades.distinct()
        .groupBy("product_id", "log_partition")
        .agg(count("*").alias("trades"), count_if("wrong_key").alias("wrong_keys"))
    )
    audit = partition_counts.groupBy(message_key().alias("expected_key")).agg(
        F.sum("trades").alias("trade_count"),
        count_distinct("product_id").alias("product_count"),
        F.sum("wrong_keys").alias("wrong_key_count"),
        count_distinct("log_partition").alias("partition_count"),
    )
    is_valid = (
        (col("product_count") == 1)
        & (col("partition_count") == 1)
        & (col("wrong_key_count") == 0)
    )
    return audit.withColumn("is_sound", is_valid)


def lag_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Compute daily quantiles of trade-to-topic latency, with a relative rank error of at most ``1 / accuracy``."""
    lags = filter_accepted(parse_values(records)).select(
        *LOG_POSITION,
        to_utc_date("logged_at").alias("day"),
        (unix_millis("logged_at") - col("timestamp_ms")).alias("lag_ms"),
    )
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = percentile_approx("lag_ms", list(quantiles.values()), accuracy)
    return (
        lags.distinct()
        .groupBy("day")
        .agg(
            count("*").alias("trade_count"),
            F.max("lag_ms").alias("max_lag_ms"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )
