"""Decode the exchange's raw text messages into trades. Decoding needs no shuffle and supports streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, posexplode_outer, struct, when

from tickloom.functions.checks import first_matching_label, is_finite
from tickloom.functions.clock import iso_to_ms
from tickloom.functions.keys import composite_sort_key
from tickloom.functions.payloads import (
    as_integer,
    as_number,
    as_string,
    pushdown_barrier,
    get_field,
    is_object,
    parse_document,
)
from tickloom.operators.trades import filter_accepted
from tickloom.schemas import FEED_POSITION, TRADE

# Sentinel item_index for a rejection that applies to the whole message.
WHOLE_MESSAGE_INDEX = -1

# Numbers are read as strings because they may be quoted.
_ITEM_FIELDS = {
    "symbol": "binary",
    "price": "string",
    "qty": "string",
    "timestamp": "string",
    "trade_id": "variant",
}
_ITEM = (
    f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in _ITEM_FIELDS.items())}>"
)


def contains_heartbeat() -> Column:
    """Return whether the payload contains "heartbeat". Such messages are dropped unparsed, even if they hold trades."""
    return coalesce(col("payload").contains("heartbeat"), lit(False))


def with_envelope(messages: DataFrame, item_type: str) -> DataFrame:
    """Add ``is_object``, ``channel``, ``is_snapshot`` and ``data`` (an array of ``item_type``, or null)."""
    document = col("_document")
    parsed = parse_document(
        col("payload"), ["channel", "type"], "data", list(_ITEM_FIELDS)
    )
    return messages.select("*", pushdown_barrier(_document=parsed)).select(
        *messages.columns,
        is_object(document).alias("is_object"),
        get_field(document, "channel", "string").alias("channel"),
        get_field(document, "type", "string")
        .eqNullSafe("snapshot")
        .alias("is_snapshot"),
        get_field(document, "data", f"array<{item_type}>").alias("data"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode messages into one row per data item, or a single row if the whole message is invalid.

    ``reason`` is null for a valid trade. Rejected rows carry the reason and the message's ``payload``. An invalid
    item never affects other items in the same message.
    """
    envelopes = with_envelope(messages.filter(~contains_heartbeat()), _ITEM)
    flagged = envelopes.withColumn("has_data", col("data").isNotNull())
    exploded = flagged.select("*", posexplode_outer("data").alias("item_index", "item"))
    exploded = exploded.filter(col("item_index").isNotNull() | ~col("has_data"))
    item = col("item")
    typed = exploded.select(
        "*",
        pushdown_barrier(
            product_id=as_string(item["symbol"]),
            quantity=as_number(item["qty"]),
            price=as_number(item["price"]),
            timestamp_ms=iso_to_ms(item["timestamp"]),
        ),
    )
    reason = first_matching_label(
        {
            "unparsable": ~col("is_object"),
            "no_data": ~col("has_data"),
            "bad_symbol": col("product_id").isNull(),
            "bad_price": ~is_finite("price"),
            "bad_quantity": ~is_finite("quantity"),
            "bad_timestamp": col("timestamp_ms").isNull(),
        }
    )
    return typed.select(
        *[name for name in messages.columns if name != "payload"],
        coalesce("item_index", lit(WHOLE_MESSAGE_INDEX)).alias("item_index"),
        *TRADE.names,
        as_integer(item["trade_id"]).alias("trade_id"),
        "is_snapshot",
        reason.alias("reason"),
        when(reason.isNotNull(), col("payload")).alias("payload"),
    )


def filter_live_trades(decoded: DataFrame) -> DataFrame:
    """Return valid trades, excluding snapshots, which only repeat earlier trades after a reconnect."""
    return filter_accepted(decoded).filter(~col("is_snapshot"))


def mark_subscribed(
    trades: DataFrame, products: Sequence[str] | DataFrame
) -> DataFrame:
    """Add ``is_subscribed`` from a global product list or a table of ``producer_id`` and ``product_id``."""
    if isinstance(products, DataFrame):
        join_keys = ["producer_id", "product_id"]
        subscriptions = products.select(
            *join_keys, lit(True).alias("is_subscribed")
        ).distinct()
        return trades.join(subscriptions, join_keys, "left").fillna(
            {"is_subscribed": False}
        )
    return trades.withColumn("is_subscribed", col("product_id").isin(*products))


def filter_subscribed(
    trades: DataFrame, products: Sequence[str] | DataFrame
) -> DataFrame:
    """Return the trades for subscribed products."""
    return (
        mark_subscribed(trades, products).filter("is_subscribed").drop("is_subscribed")
    )


def feed_sort_key() -> Column:
    """Return a trade's feed position as a single numeric sort key."""
    return composite_sort_key(*FEED_POSITION)


def trade_dedup_key() -> Column:
    """Return the deduplication key. Trades without a ``trade_id`` get a null key and never count as duplicates."""
    return when(col("trade_id").isNotNull(), struct("product_id", "trade_id"))


def mark_resends(trades: DataFrame) -> DataFrame:
    """Add ``is_resend``: whether a trade with the same ``product_id`` and ``trade_id`` arrived earlier."""
    by_trade_id = trades.filter(col("trade_id").isNotNull()).groupBy(
        "product_id", "trade_id"
    )
    first_positions = by_trade_id.agg(
        F.min(feed_sort_key()).alias("first_place")
    ).select("first_place")
    is_resend = col("trade_id").isNotNull() & col("first_place").isNull()
    joined = trades.join(first_positions, feed_sort_key() == col("first_place"), "left")
    return joined.withColumn("is_resend", is_resend).drop("first_place")
