"""Aggregate trades into candles, and roll candles up into longer time frames.

Everything is built from *partial candles*, which also track their first and last arrival and their latest
trade time. A single trade is a partial candle, and merging within a window is associative and commutative. This lets
Spark aggregate before the shuffle, and lets a stream carry an unfinished candle across micro-batches.

Open and close follow *arrival order*, regardless of event time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    timestamp_millis,
    unix_millis,
)

from tickloom.functions.clock import seconds_to_ms, window_start, window_start_ms
from tickloom.operators.trades import filter_valid_deliveries
from tickloom.schemas import CANDLE, CANDLE_KEY, SERIES_KEY
from tickloom.session import materialized

_SALT_BUCKETS = 1024


def explode_time_frames(time_frames: Sequence[int]) -> Column:
    """Return a ``time_frame`` column that explodes each row into one row per time frame."""
    if (
        not time_frames
        or min(time_frames) < 1
        or len(set(time_frames)) < len(time_frames)
    ):
        raise ValueError(
            f"time frames must be distinct positive numbers of seconds, not {time_frames}"
        )
    frames = [lit(seconds) for seconds in time_frames]
    return (explode(array(*frames)) if len(frames) > 1 else frames[0]).alias(
        "time_frame"
    )


def trades_to_partial_candles(trades: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert each trade to a partial candle."""
    return trades.selectExpr(
        "product_id AS symbol",
        "price AS open",
        "price AS high",
        "price AS low",
        "price AS close",
        "quantity AS volume",
        "1L AS num_trades",
        "arrival_seq AS first_arrival",
        "arrival_seq AS last_arrival",
        "timestamp_ms AS newest_ms",
        *extra_columns,
    )


def partial_candles_to_trades(partial_candles: DataFrame) -> DataFrame:
    """Convert each partial candle to a single trade with its total volume, close price and latest trade time."""
    return partial_candles.withColumnsRenamed(
        {
            "symbol": "product_id",
            "volume": "quantity",
            "close": "price",
            "newest_ms": "timestamp_ms",
        }
    )


def candle_merge_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions that merge partial candles, keyed by column name."""
    return {
        "open": min_by("open", "first_arrival"),
        "high": F.max("high"),
        "low": F.min("low"),
        "close": max_by("close", "last_arrival"),
        "volume": F.sum("volume"),
        "num_trades": F.sum("num_trades"),
        "first_arrival": F.min("first_arrival"),
        "last_arrival": F.max("last_arrival"),
        "newest_ms": F.max("newest_ms"),
    }


def merge_partial_candles(
    partial_candles: DataFrame, *extra_aggs: Column, apart_by: Sequence[str] = ()
) -> DataFrame:
    """Merge partial candles, grouping by symbol, ``time_frame``, window and the ``apart_by`` columns."""
    time = window_start(col("newest_ms"), col("time_frame"))
    aggs = [agg.alias(name) for name, agg in candle_merge_aggregates().items()]
    return partial_candles.groupBy(*SERIES_KEY, time.alias("time"), *apart_by).agg(
        *aggs, *extra_aggs
    )


def build_candles(trades: DataFrame, time_frames: Sequence[int]) -> DataFrame:
    """Build a candle per product, time frame and window with trades, including late trades and unfinished windows.

    With multiple time frames, trades are aggregated once at the greatest common divisor and then rolled up.
    """
    frames = explode_time_frames(time_frames)
    partial_candles = trades_to_partial_candles(trades)
    if len(time_frames) > 1:
        base_frame_df = partial_candles.withColumn(
            "time_frame", lit(math.gcd(*time_frames))
        )
        partial_candles = merge_partial_candles(base_frame_df).drop(
            "time_frame", "time"
        )
    return merge_partial_candles(partial_candles.select("*", frames)).select(
        *CANDLE.names
    )


def roll_up(candles: DataFrame, time_frames: Sequence[int]) -> DataFrame:
    """Roll up candles of one time frame into longer ones, and count the ``source_candles`` of each."""
    order_columns = dict.fromkeys(["first_arrival", "last_arrival"], col("time"))
    partial_candles = candles.withColumns(
        {**order_columns, "newest_ms": unix_millis("time")}
    ).drop("time_frame", "time")
    merged_df = merge_partial_candles(
        partial_candles.select("*", explode_time_frames(time_frames)),
        F.count("*").alias("source_candles"),
    )
    return merged_df.select(*CANDLE.names, "source_candles")


def get_product_watermarks(trades: DataFrame) -> DataFrame:
    """Return each ``symbol`` with its watermark, ``clock_ms``: its maximum trade timestamp."""
    return trades.groupBy(col("product_id").alias("symbol")).agg(
        F.max("timestamp_ms").alias("clock_ms")
    )


def mark_closed(
    candles: DataFrame,
    watermarks: DataFrame,
    time_frames: Sequence[int],
    grace_seconds: int = 0,
) -> DataFrame:
    """Add ``is_closed``: whether the symbol's watermark has reached the window end plus the grace period.

    Each watermark is expanded into the few windows that are still open, so the join can use the full candle key.
    Joining on the symbol alone would cause skew for high-volume symbols.
    """
    frame = col("time_frame")
    watermark = col("clock_ms")
    window_starts = sequence(
        window_start_ms(watermark - seconds_to_ms(grace_seconds), frame),
        window_start_ms(watermark, frame),
        seconds_to_ms(frame),
    )
    open_windows = (
        watermarks.select("*", explode_time_frames(time_frames))
        .select(*SERIES_KEY, explode(window_starts).alias("start_ms"))
        .select(
            *SERIES_KEY,
            timestamp_millis("start_ms").alias("time"),
            lit(False).alias("is_closed"),
        )
    )
    return candles.join(open_windows, list(CANDLE_KEY), "left").fillna(
        {"is_closed": True}
    )


def build_open_candles(archive: DataFrame, time_frames: Sequence[int]) -> DataFrame:
    """Build the candle for the window containing each product's latest trade, per time frame.

    Trades are salted by arrival sequence, and each product's watermark is replicated to the salt buckets that have
    a recent trade. If the watermarks are small enough to broadcast, older trades are never shuffled; otherwise the
    salt spreads a high-volume product across many tasks.
    """
    deliveries = filter_valid_deliveries(archive).withColumn(
        "lane", pmod(F.hash("arrival_seq"), lit(_SALT_BUCKETS))
    )
    is_recent = col("clock_ms") - col("timestamp_ms") < seconds_to_ms(max(time_frames))
    latest_per_bucket = deliveries.groupBy("product_id", "lane").agg(
        F.max("timestamp_ms").alias("timestamp_ms")
    )
    salt_buckets = latest_per_bucket.withColumn(
        "clock_ms", F.max("timestamp_ms").over(Window.partitionBy("product_id"))
    )
    watermarks = materialized(
        salt_buckets.filter(is_recent).drop("timestamp_ms"), "clocks"
    )
    recent_trades = (
        deliveries.join(watermarks, ["product_id", "lane"]).filter(is_recent).distinct()
    )
    partial_candles = trades_to_partial_candles(recent_trades, "clock_ms").select(
        "*", explode_time_frames(time_frames)
    )
    in_latest_window = col("newest_ms") >= window_start_ms(
        col("clock_ms"), col("time_frame")
    )
    return merge_partial_candles(partial_candles.filter(in_latest_window)).select(
        *CANDLE.names
    )


def filter_series(candles: DataFrame, symbol: str, time_frame: int) -> DataFrame:
    """Filter to one symbol and time frame. Both are pushed down as literals, never interpolated into SQL."""
    return candles.filter(
        (col("symbol") == lit(symbol)) & (col("time_frame") == lit(time_frame))
    )


def get_latest_candles(candles: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` candles of each series, ranked by ``recency`` starting at 1.

    Spark applies the limit in every task before the shuffle, so a long series is never shuffled whole to one task.
    """
    recency = row_number().over(Window.partitionBy(*SERIES_KEY).orderBy(desc("time")))
    return candles.withColumn("recency", recency).filter(col("recency") <= count)
