"""Detect late trades using per-product watermarks.

A product's watermark is its maximum event time so far. A window closes when the watermark reaches the window end
plus the grace period, and a trade that arrives for a closed window is late. One product never closes another's
windows, so Spark's built-in watermark, which is global to the query, cannot express this rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from tickloom.functions.clock import (
    seconds_to_ms,
    window_end_ms,
    window_start,
    window_start_ms,
)
from tickloom.operators.candles import (
    trades_to_partial_candles,
    explode_time_frames,
    merge_partial_candles,
)
from tickloom.operators.cuts import RangeBounds
from tickloom.operators.ordered import BLOCK, OrderedGroups
from tickloom.operators.trades import filter_valid_deliveries
from tickloom.schemas import CANDLE


def with_product_watermark(
    trades: DataFrame,
    bounds: RangeBounds,
    *tie_breakers: str,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Add ``seen_ms``: the product's watermark just before the trade arrived, or null for its first trade.

    Arrival order is given by ``bounds.column``, then ``tie_breakers``. ``last_seen_ms`` is the watermark after all
    trades. ``earlier`` holds the ``product_id`` and ``timestamp_ms`` of trades that arrived before these.
    Redeliveries, which share a position in the arrival order, are deduplicated.
    """
    by_arrival = OrderedGroups(("product_id",), (bounds.column, *tie_breakers))
    blocks = bounds.assign(bounds.thin_out(trades))
    return by_arrival.earlier_max(
        blocks, "timestamp_ms", "seen_ms", earlier, drop_copies=True
    ).drop(BLOCK)


def get_watermarked_trades(archive: DataFrame) -> DataFrame:
    """Return the archive's valid trades, deduplicated and with the ``seen_ms`` watermark."""
    return with_product_watermark(
        filter_valid_deliveries(archive), RangeBounds.measure(archive, "arrival_seq")
    )


def _has_closed(
    watermark_col: str, time_frame: Column | int, grace_seconds: int
) -> Column:
    return col(watermark_col) >= window_end_ms(
        col("timestamp_ms"), time_frame
    ) + seconds_to_ms(grace_seconds)


def is_late(time_frame: Column | int, grace_seconds: int = 0) -> Column:
    """Return whether a trade arrived after its window closed. Requires ``seen_ms``."""
    return coalesce(_has_closed("seen_ms", time_frame, grace_seconds), lit(False))


def is_in_closed_window(time_frame: Column | int, grace_seconds: int = 0) -> Column:
    """Return whether a trade's window is closed as of the product's final watermark."""
    return _has_closed("last_seen_ms", time_frame, grace_seconds)


def replay_candles(
    archive: DataFrame, time_frames: Sequence[int], grace_seconds: int = 0
) -> DataFrame:
    """Rebuild exactly the candles that live services would have written: closed windows, excluding late trades."""
    exploded = get_watermarked_trades(archive).select(
        "*", explode_time_frames(time_frames)
    )
    time_frame = col("time_frame")
    on_time_trades = exploded.filter(
        ~is_late(time_frame, grace_seconds)
        & is_in_closed_window(time_frame, grace_seconds)
    )
    return merge_partial_candles(
        trades_to_partial_candles(on_time_trades, "time_frame")
    ).select(*CANDLE.names)


def late_trades(watermarked: DataFrame, time_frames: Sequence[int]) -> DataFrame:
    """Return one row for each trade and time frame in which that trade is late."""
    time_frame = col("time_frame")
    out_of_order = watermarked.filter(col("seen_ms") > col("timestamp_ms"))
    return (
        out_of_order.select("*", explode_time_frames(time_frames))
        .filter(is_late(time_frame))
        .select(
            "time_frame",
            "arrival_seq",
            "product_id",
            "timestamp_ms",
            window_start(col("timestamp_ms"), time_frame).alias("window_start"),
            "seen_ms",
            (col("seen_ms") - window_end_ms(col("timestamp_ms"), time_frame)).alias(
                "late_by_ms"
            ),
        )
    )


def late_data_impact(watermarked: DataFrame, time_frame: int) -> DataFrame:
    """Compare each affected window's candle without late trades (``kept_*``) and with them (``full_*``)."""
    late, price = col("late"), col("price")
    candle_time = window_start(col("timestamp_ms"), time_frame)
    return (
        watermarked.withColumn("late", is_late(time_frame))
        .groupBy(col("product_id").alias("symbol"), candle_time.alias("time"))
        .agg(
            count_if(late).alias("late_count"),
            F.sum(when(late, col("quantity"))).alias("late_volume"),
            count_if(~late).alias("kept_count"),
            F.max(when(~late, price)).alias("kept_high"),
            F.min(when(~late, price)).alias("kept_low"),
            max_by(price, when(~late, col("arrival_seq"))).alias("kept_close"),
            F.max(price).alias("full_high"),
            F.min(price).alias("full_low"),
            max_by(price, "arrival_seq").alias("full_close"),
        )
        .filter(col("late_count") > 0)
    )


def sweep_grace_periods(
    watermarked: DataFrame, time_frames: Sequence[int], grace_periods: Sequence[int]
) -> DataFrame:
    """Count dropped trades and affected windows and products per time frame and grace period, in one pass.

    Counts are aggregated per window, then per product, then overall. Every combination gets a row, even with no trades.
    """
    time_frame = col("time_frame")
    # Trades that are on time for every grace period share a null window, so they are combined before the shuffle.
    window = when(
        is_late(time_frame, min(grace_periods)),
        window_start_ms(col("timestamp_ms"), time_frame),
    )
    window_counts = (
        watermarked.select("*", explode_time_frames(time_frames))
        .groupBy("product_id", "time_frame", window.alias("window"))
        .agg(
            count("*").alias("trades"),
            *[
                count_if(is_late(time_frame, grace)).alias(f"dropped_{grace}")
                for grace in grace_periods
            ],
        )
    )
    product_counts = window_counts.groupBy("product_id", "time_frame").agg(
        F.sum("trades").alias("trades"),
        *[
            F.sum(f"dropped_{grace}").alias(f"dropped_{grace}")
            for grace in grace_periods
        ],
        *[
            count_if(col(f"dropped_{grace}") > 0).alias(f"windows_{grace}")
            for grace in grace_periods
        ],
    )
    default_rows = watermarked.sparkSession.range(0, 1, numPartitions=1).select(
        explode_time_frames(time_frames)
    )
    grace_structs = [
        struct(
            lit(grace).alias("grace_seconds"),
            col(f"dropped_{grace}").alias("dropped"),
            col(f"windows_{grace}").alias("windows"),
        )
        for grace in grace_periods
    ]
    return (
        product_counts.unionByName(default_rows, allowMissingColumns=True)
        .fillna(0)
        .select("time_frame", "trades", inline(array(*grace_structs)))
        .groupBy("time_frame", "grace_seconds")
        .agg(
            F.sum("trades").alias("trade_count"),
            F.sum("dropped").alias("dropped_trades"),
            F.sum("windows").alias("affected_windows"),
            count_if(col("dropped") > 0).alias("affected_products"),
        )
    )


def find_watermark_jumps(
    watermarked: DataFrame, time_frame: int, min_dropped: int, min_ahead_seconds: int
) -> DataFrame:
    """Find future-dated trades that caused at least ``min_dropped`` other trades to be dropped as late.

    Such a trade is at least ``min_ahead_seconds`` ahead of both its product's watermark and the next arrival, and the
    dropped trades resume from the previous watermark. Neither holds for late arrivals after a correctly dated trade.
    """
    event_ms = col("timestamp_ms")
    watermark_ms = col("seen_ms")
    arrival_seq = col("arrival_seq")
    advances_watermark = watermark_ms.isNull() | (event_ms > watermark_ms)
    late = is_late(time_frame)
    watermark_stats = watermarked.groupBy(
        "product_id", greatest(watermark_ms, event_ms).alias("clock_ms")
    ).agg(
        F.min(arrival_seq).alias("arrival_seq"),
        F.max(when(advances_watermark, watermark_ms)).alias("before_ms"),
        min_by(event_ms, when(~advances_watermark, arrival_seq)).alias("next_ms"),
        F.max(when(late, event_ms)).alias("newest_dropped_ms"),
        count_if(late).alias("dropped_trades"),
        F.sum(when(late, col("quantity"))).alias("dropped_volume"),
        F.min(when(late, arrival_seq)).alias("first_dropped_seq"),
        F.max(when(late, arrival_seq)).alias("last_dropped_seq"),
    )
    return (
        watermark_stats.withColumn(
            "ahead_by_ms", col("clock_ms") - greatest("before_ms", "next_ms")
        )
        .filter(
            (col("ahead_by_ms") >= seconds_to_ms(min_ahead_seconds))
            & (col("dropped_trades") >= min_dropped)
        )
        .filter("before_ms IS NULL OR newest_dropped_ms >= before_ms")
        .withColumn("clock_time", timestamp_millis("clock_ms"))
        .drop("clock_ms", "before_ms", "next_ms", "newest_dropped_ms")
    )


def close_delays(watermarked: DataFrame, time_frames: Sequence[int]) -> DataFrame:
    """Summarize the delay from window end to candle close per symbol and time frame. Requires ``logged_at``.

    A candle closes only when its product trades in a later window, which may take hours for an illiquid product.
    """
    end_ms = window_end_ms(col("seen_ms"), col("time_frame"))
    delay_ms = unix_millis("logged_at") - end_ms
    return (
        watermarked.select("*", explode_time_frames(time_frames))
        .filter(col("timestamp_ms") >= end_ms)
        .groupBy(col("product_id").alias("symbol"), "time_frame")
        .agg(
            count("*").alias("closed_candles"),
            avg(delay_ms).alias("mean_delay_ms"),
            F.max(delay_ms).alias("max_delay_ms"),
            count_if(delay_ms >= seconds_to_ms(col("time_frame"))).alias(
                "overdue_candles"
            ),
        )
    )
