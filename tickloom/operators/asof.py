"""As-of joins: look up the latest value per symbol at or before a timestamp.

Both sides are unioned into one timeline and the values are forward-filled. This takes a single block-wise sort of
the two inputs and avoids the row pairs of a range join.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    struct,
    timestamp_millis,
    unix_seconds,
    when,
)

from tickloom.functions.clock import floor_div
from tickloom.functions.keys import composite_sort_key
from tickloom.operators.ordered import BLOCK, OrderedGroups
from tickloom.operators.time_blocks import Crowding, with_span_blocks
from tickloom.operators.trades import filter_valid_deliveries
from tickloom.schemas import HOUR
from tickloom.session import materialized

IS_PROBE_COLUMN = "_asks"

# On equal timestamps, value rows sort before probe rows, which makes the lookup inclusive.
_TIMELINE_ORDERING = OrderedGroups(("symbol",), ("at", IS_PROBE_COLUMN))


def forward_fill(
    timeline: DataFrame, columns: Collection[str], block_seconds: int
) -> DataFrame:
    """Forward-fill ``columns`` per symbol and return the rows flagged by ``IS_PROBE_COLUMN``."""
    blocks = with_span_blocks(timeline, "at", block_seconds)
    return (
        _TIMELINE_ORDERING.last_known(blocks, {name: name for name in columns})
        .filter(IS_PROBE_COLUMN)
        .drop(IS_PROBE_COLUMN, BLOCK)
    )


def asof_join(
    df: DataFrame,
    sources: Mapping[str, DataFrame],
    block_seconds: int,
    skew_splits: Crowding | None = None,
) -> DataFrame:
    """Add one struct column per source with the symbol's latest row at or before ``at``, with no lookback limit.

    Every input must have ``symbol`` and the timestamp ``at``, and each source must be unique on that key. A task
    sorts ``block_seconds`` of one symbol at a time, or less where ``skew_splits`` subdivides a block.
    """
    timeline = df.withColumn(IS_PROBE_COLUMN, lit(True))
    for name, source in sources.items():
        value_struct = struct(
            *[column for column in source.columns if column != "symbol"]
        )
        values_df = source.select(
            "symbol", "at", lit(False).alias(IS_PROBE_COLUMN), value_struct.alias(name)
        )
        timeline = timeline.unionByName(values_df, allowMissingColumns=True)
    return forward_fill(
        skew_splits.mark(timeline, col("at")) if skew_splits else timeline,
        sources,
        block_seconds,
    )


def asof_lookup(
    events: DataFrame,
    sources: Mapping[str, DataFrame],
    block_seconds: int,
    skew_splits: Crowding | None = None,
) -> DataFrame:
    """Apply ``asof_join`` to the distinct ``(symbol, at)`` keys, so any number of events can share a timestamp."""
    lookup_keys = events.select("symbol", "at").distinct()
    return events.join(
        asof_join(lookup_keys, sources, block_seconds, skew_splits),
        ["symbol", "at"],
        "left",
    )


def with_last_trade(
    events: DataFrame, archive: DataFrame, slot_seconds: int = 600
) -> DataFrame:
    """Add ``market``: the time (``at``) and ``price`` of the symbol's last trade at or before an event's ``at``.

    Ties within a millisecond resolve to the latest arrival. Trades far outnumber events, so they are pre-aggregated
    before the shuffle: in a time slot with no events, only the last trade can match.
    """
    slots = events.select(
        "symbol", floor_div(unix_seconds("at"), slot_seconds).alias("slot")
    ).distinct()
    event_slots = materialized(slots, "asked-slots").withColumn("is_asked", lit(True))
    time_ms = col("timestamp_ms")
    prices = (
        filter_valid_deliveries(archive)
        .withColumns(
            {
                "symbol": col("product_id"),
                "slot": floor_div(time_ms, slot_seconds * 1000),
            }
        )
        .join(event_slots, ["symbol", "slot"], "left")
        .groupBy(
            "symbol",
            when(col("is_asked"), time_ms).otherwise(col("slot") * slot_seconds * 1000),
        )
        .agg(
            timestamp_millis(F.max(time_ms)).alias("at"),
            max_by(
                "price",
                composite_sort_key("timestamp_ms", "arrival_seq", minor_bits=64),
            ).alias("price"),
        )
        .select("symbol", "at", "price")
    )
    return asof_lookup(events, {"market": prices}, HOUR)
