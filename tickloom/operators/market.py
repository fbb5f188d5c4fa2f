"""Trade-level statistics: turnover, size quantiles, market breadth and price outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    percentile_approx,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from tickloom.functions.clock import (
    utc_date_from_ms,
    floor_div,
    utc_start_of_day,
    add_seconds,
    window_start,
)
from tickloom.functions.formulas import atr
from tickloom.operators.candles import build_candles
from tickloom.operators.indicators import with_indicators
from tickloom.operators.trades import filter_valid_deliveries
from tickloom.schemas import DAY, MINUTE

_MINUTES_PER_DAY = DAY // MINUTE


def daily_summary(trades: DataFrame) -> DataFrame:
    """Aggregate turnover, VWAP, active minutes and the busiest minute per symbol and UTC day."""
    time_ms = col("timestamp_ms")
    minute_stats = trades.groupBy(
        col("product_id").alias("symbol"),
        utc_date_from_ms(time_ms).alias("day"),
        pmod(floor_div(time_ms, MINUTE * 1000), lit(_MINUTES_PER_DAY)).alias("minute"),
    ).agg(
        count("*").alias("trades"),
        F.sum("quantity").alias("volume"),
        F.sum(col("price") * col("quantity")).alias("notional"),
    )
    # A single sort key that ranks by trade count and breaks ties by the earliest minute.
    busiest_minute = max_by("minute", col("trades") * _MINUTES_PER_DAY - col("minute"))
    return minute_stats.groupBy("symbol", "day").agg(
        F.sum("trades").alias("num_trades"),
        F.sum("volume").alias("volume"),
        F.sum("notional").alias("notional"),
        try_divide(F.sum("notional"), F.sum("volume")).alias("vwap"),
        count("*").cast("int").alias("active_minutes"),
        add_seconds(utc_start_of_day("day"), busiest_minute * MINUTE).alias(
            "busiest_minute"
        ),
        F.max("trades").alias("busiest_minute_trades"),
    )


def size_quantiles(trades: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Approximate the quantiles of trade notional per product, with a relative rank error of ``1 / accuracy``."""
    notional = col("price") * col("quantity")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(notional, list(quantiles.values()), accuracy)
    return trades.groupBy("product_id").agg(
        count("*").alias("trade_count"),
        F.max(notional).alias("max_size"),
        *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
    )


def estimate_market_breadth(
    trades: DataFrame, trailing_days: int = 7, sketch_bits: int = 15
) -> DataFrame:
    """Compute daily trade counts and approximate distinct counts of products and minute candles.

    Each day's HyperLogLog product sketch is merged into every trailing window that includes it, so trades are read once.
    The standard error is about 0.6% at the default sketch size.
    """
    time_ms = col("timestamp_ms")
    candle_hash = xxhash64("product_id", floor_div(time_ms, MINUTE * 1000))
    daily_stats = trades.groupBy(utc_date_from_ms(time_ms).alias("day")).agg(
        count("*").alias("trade_count"),
        # Hash product IDs first: sketches skip empty strings, which are valid product IDs.
        hll_sketch_agg(xxhash64("product_id"), sketch_bits).alias("sketch"),
        hll_sketch_estimate(hll_sketch_agg(candle_hash, sketch_bits)).alias(
            "minute_candles"
        ),
    )
    exploded = daily_stats.withColumn(
        "products", hll_sketch_estimate("sketch")
    ).withColumn("age", explode(sequence(lit(0), lit(trailing_days - 1))))

    def get_current_day_value(name: str) -> Column:
        return F.max(when(col("age") == 0, col(name))).alias(name)

    return (
        exploded.groupBy(date_add("day", "age").alias("day"))
        .agg(
            get_current_day_value("trade_count"),
            get_current_day_value("products"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(
                f"products_{trailing_days}d"
            ),
            get_current_day_value("minute_candles"),
        )
        .filter(col("trade_count").isNotNull())
    )


def find_atr_outliers(
    archive: DataFrame, time_frame: int, threshold: float = 5
) -> DataFrame:
    """Find trades priced more than ``threshold`` ATRs from the close of their product's previous candle.

    Redeliveries do not affect the high, low or close, so only the output is deduplicated.
    Candles whose high and low are both within the threshold contain no outliers and are filtered before the join.
    """

    def compute_atr_distance(price_col: str) -> Column:
        return (col(price_col) - col("prev_close")) / col("prev_atr_14")

    def is_outlier(price_col: str) -> Column:
        return F.round(F.abs(compute_atr_distance(price_col)), 6) > threshold

    deliveries = filter_valid_deliveries(archive)
    candles = with_indicators(
        build_candles(deliveries, [time_frame]), {"atr_14": atr()}, ["time", "atr_14"]
    )
    outlier_candles = candles.filter(
        is_outlier("high") | is_outlier("low")
    ).withColumnRenamed("symbol", "product_id")
    return (
        deliveries.withColumn("time", window_start(col("timestamp_ms"), time_frame))
        .join(outlier_candles, ["product_id", "time"])
        .filter(is_outlier("price"))
        .select(
            "arrival_seq",
            "product_id",
            "price",
            col("prev_time").alias("base_time"),
            col("prev_close").alias("base_close"),
            col("prev_atr_14").alias("atr_14"),
            compute_atr_distance("price").alias("atr_distance"),
        )
        .distinct()
    )
