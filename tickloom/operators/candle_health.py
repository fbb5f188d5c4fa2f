"""Data quality checks and repairs for stored candles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    unix_millis,
    when,
)

from tickloom.functions.checks import all_matching_labels, first_matching_label
from tickloom.functions.clock import (
    floor_div,
    is_window_aligned,
    seconds_to_ms,
    window_start,
)
from tickloom.operators.indicators import with_indicators
from tickloom.operators.versions import is_finite_candle, keep_last_insert
from tickloom.schemas import (
    CANDLE_KEY,
    CANDLE_VALUES,
    DAY,
    PRICES,
    SERIES_KEY,
    TIME_FRAMES,
)

# The number of seconds in a day after overflowing an unsigned 16-bit column.
UINT16_OVERFLOW_DAY = DAY & 0xFFFF


def find_rule_violations(
    inserts: DataFrame, time_frames: Sequence[int] = TIME_FRAMES
) -> DataFrame:
    """Return one row per insert and violated rule, flagging whether the insert is its key's current version."""
    is_finite = is_finite_candle()
    is_known_frame = col("time_frame").isin(*time_frames)
    rules = {
        "range": (least("open", "close") < col("low"))
        | (greatest("open", "close") > col("high")),
        "price": least(*PRICES) <= 0,
        "volume": col("volume") < 0,
        "count": col("num_trades") < 1,
        "frame": ~is_known_frame,
        "grid": is_known_frame & ~is_window_aligned(),
    }
    violated_rules = when(is_finite, all_matching_labels(rules)).otherwise(
        array(lit("non_finite"))
    )
    violations = inserts.select(
        "insert_seq", explode(violated_rules).alias("rule"), *CANDLE_KEY
    )
    current_inserts = (
        inserts.filter(is_finite)
        .groupBy(*CANDLE_KEY)
        .agg(F.max("insert_seq").alias("insert_seq"))
    )
    # Join on insert_seq to avoid skew from frequently rewritten candle keys.
    current_flags = current_inserts.select("insert_seq", lit(True).alias("is_current"))
    return violations.join(current_flags, "insert_seq", "left").fillna(
        {"is_current": False}
    )


def find_rewritten_candles(inserts: DataFrame) -> DataFrame:
    """Return the keys inserted more than once. A ``version_count`` of 1 indicates a harmless replay."""
    versions = (
        inserts.filter(is_finite_candle())
        .groupBy(*CANDLE_KEY, *CANDLE_VALUES)
        .agg(
            count("*").alias("inserts"),
            F.min("insert_seq").alias("first_seq"),
            F.max("insert_seq").alias("last_seq"),
        )
    )
    return (
        versions.groupBy(*CANDLE_KEY)
        .agg(
            F.sum("inserts").alias("insert_count"),
            count("*").alias("version_count"),
            min_by("close", "first_seq").alias("first_close"),
            min_by("volume", "first_seq").alias("first_volume"),
            max_by("close", "last_seq").alias("current_close"),
            max_by("volume", "last_seq").alias("current_volume"),
            F.max("last_seq").alias("current_seq"),
        )
        .filter(col("insert_count") > 1)
    )


def find_gaps(candles: DataFrame) -> DataFrame:
    """Return the gaps between consecutive candles in each series."""
    lagged_df = with_indicators(
        candles.filter(col("time_frame") > 0), {}, lagged=["time"]
    )
    elapsed_us = unix_micros("time") - unix_micros("prev_time")
    frame_us = seconds_to_ms(col("time_frame")) * 1000
    return lagged_df.filter(elapsed_us > frame_us).select(
        *SERIES_KEY,
        col("prev_time").alias("last_time"),
        col("time").alias("next_time"),
        floor_div(elapsed_us - 1, frame_us).alias("missing_windows"),
        col("prev_close").alias("close_before"),
        col("open").alias("open_after"),
    )


def reconcile_frames(
    candles: DataFrame,
    time_frames: Sequence[int] = TIME_FRAMES,
    volume_tolerance: float = 1e-6,
) -> DataFrame:
    """Reconcile each time frame's candles against a rollup of the next shorter time frame.

    Open and close are excluded because they depend on arrival order and can legitimately differ.
    """
    frames = sorted(time_frames)
    frame = col("time_frame")
    parent_frame = coalesce(
        *[when(frame == short, long) for short, long in zip(frames, frames[1:])]
    )
    parent_time = window_start(unix_millis("time"), parent_frame)
    window_keys = array(
        struct(
            parent_frame.alias("time_frame"),
            parent_time.alias("time"),
            lit(True).alias("is_part"),
        ),
        struct("time_frame", "time", lit(False).alias("is_part")),
    )
    exploded_df = candles.select(
        "symbol", "high", "low", "volume", "num_trades", inline(window_keys)
    )
    agg_funcs = {"high": F.max, "low": F.min, "volume": F.sum, "num_trades": F.sum}

    def aggregate_candles(is_part: bool) -> Column:
        condition = col("is_part") == is_part
        return struct(
            *[
                agg_func(when(condition, col(name))).alias(name)
                for name, agg_func in agg_funcs.items()
            ]
        )

    windows = (
        exploded_df.filter(frame.isin(*frames[1:]))
        .groupBy(*CANDLE_KEY)
        .agg(
            count_if("is_part").alias("short_candles"),
            aggregate_candles(True).alias("summed"),
            aggregate_candles(False).alias("stored"),
        )
    )
    summed, stored = col("summed"), col("stored")
    is_match = (summed.dropFields("volume") == stored.dropFields("volume")) & (
        F.abs(summed["volume"] - stored["volume"])
        <= volume_tolerance * F.abs(stored["volume"])
    )
    return windows.filter(col("short_candles") > 0).select(
        *CANDLE_KEY,
        "short_candles",
        summed["num_trades"].alias("summed_trades"),
        stored["num_trades"].alias("stored_trades"),
        first_matching_label(
            {"missing": stored["num_trades"].isNull(), "match": is_match}, "differs"
        ).alias("status"),
    )


def repair_daily_candles(candles: DataFrame) -> DataFrame:
    """Correct overflowed daily time frames, keeping the latest insert per symbol and time under either value."""
    daily_candles = keep_last_insert(
        candles.filter(col("time_frame").isin(DAY, UINT16_OVERFLOW_DAY)),
        ["symbol", "time"],
    )
    return daily_candles.withColumns(
        {"relabelled": col("time_frame") == UINT16_OVERFLOW_DAY, "time_frame": lit(DAY)}
    )
