"""Audit strategy signals against market data and subsequent fills."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    unix_seconds,
    when,
)

from tickloom.functions.checks import is_finite
from tickloom.functions.clock import candle_end, floor_div, add_seconds
from tickloom.functions.formulas import atr
from tickloom.operators.asof import asof_lookup, with_last_trade
from tickloom.operators.indicators import with_indicators
from tickloom.operators.time_blocks import Crowding
from tickloom.operators.versions import keep_first_insert
from tickloom.schemas import DAY


def deduplicate_signals(inserts: DataFrame) -> DataFrame:
    """Keep the first inserted row for each ``signal_id``."""
    return keep_first_insert(inserts, ["signal_id"])


def audit_signal_atr(
    signals: DataFrame, candles: DataFrame, skew_splits: Crowding
) -> DataFrame:
    """Compare each signal's logged ATR with that of the latest closed candle. Expects candles of one time frame.

    A signal is stale if a newer candle should have closed by the signal time.
    """
    closed_candles = with_indicators(
        skew_splits.mark(candles), {"atr_14": atr()}
    ).select("symbol", candle_end().alias("at"), "time", "time_frame", "atr_14")
    candle = col("candle")
    logged_atr = col("atr_at_signal")
    is_stale = add_seconds(candle["at"], candle["time_frame"]) <= col("time")
    return asof_lookup(
        signals.withColumn("at", col("time")),
        {"candle": closed_candles},
        DAY,
        skew_splits,
    ).select(
        "signal_id",
        "symbol",
        candle["time"].alias("candle_time"),
        candle["atr_14"].alias("atr_14"),
        when(is_finite(logged_atr), logged_atr / candle["atr_14"]).alias("atr_ratio"),
        coalesce(is_stale, lit(True)).alias("is_stale"),
    )


def compute_forward_returns(
    signals: DataFrame, archive: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """For each signal and horizon (in seconds), divide the last trade price in the horizon by the intended price."""
    signal_horizons = signals.withColumn(
        "horizon_seconds", explode(lit(list(horizons)))
    ).withColumn("at", add_seconds("time", col("horizon_seconds")))
    later_price = when(col("market.at") > col("time"), col("market.price"))
    intended_price = col("intended_price")
    return with_last_trade(signal_horizons, archive).select(
        "signal_id",
        "horizon_seconds",
        "symbol",
        "type",
        "config_version",
        later_price.alias("later_price"),
        when(
            is_finite(intended_price) & (intended_price > 0),
            later_price / intended_price,
        ).alias("growth"),
    )


def match_fills(signals: DataFrame, fills: DataFrame, within_seconds: int) -> DataFrame:
    """Aggregate the count, notional and first time of same-symbol fills in the ``within_seconds`` after each signal.

    Avoids a range join, which would explode when signals and fills burst together. Time is split into buckets of
    ``within_seconds``, so a signal's interval covers the end of one bucket and the start of the next, and both parts
    are running aggregates within a bucket.
    """
    fills_by_time = fills.groupBy("symbol", col("time").alias("at")).agg(
        count("*").alias("fill_count"),
        F.sum(col("fill_px") * col("fill_qty")).alias("filled_notional"),
        F.min("time").alias("first_fill_time"),
    )
    interval_bounds = explode(array(col("time"), add_seconds("time", within_seconds)))
    timeline = (
        signals.select("symbol", "time").distinct().withColumn("at", interval_bounds)
    )
    timeline = timeline.unionByName(fills_by_time, allowMissingColumns=True)
    bucket_window = Window.partitionBy("symbol", "slot")
    suffix_window = bucket_window.orderBy(desc("at"))
    prefix_window = bucket_window.orderBy("at")
    agg_funcs = {
        "fill_count": F.sum,
        "filled_notional": F.sum,
        "first_fill_time": F.min,
    }
    is_start = col("at") == col("time")
    partial_aggs = {
        name: when(is_start, agg_func(name).over(suffix_window)).otherwise(
            agg_func(name).over(prefix_window)
        )
        for name, agg_func in agg_funcs.items()
    }
    totals = (
        timeline.withColumn("slot", floor_div(unix_seconds("at"), within_seconds))
        .withColumns(partial_aggs)
        .filter(col("time").isNotNull())
        .groupBy("symbol", "time")
        .agg(*[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()])
    )
    matched = signals.join(totals, ["symbol", "time"], "left").select(
        "signal_id", "symbol", "time", *agg_funcs
    )
    return matched.fillna({"fill_count": 0, "filled_notional": 0.0})
