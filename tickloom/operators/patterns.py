"""Events, rankings and features derived from indicator series."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    lag,
    lit,
    log,
    max_by,
    posexplode,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from tickloom.functions.checks import first_matching_label
from tickloom.functions.clock import candle_end, to_utc_date
from tickloom.functions.formulas import PERIODS, atr, rsi, sma
from tickloom.operators.asof import IS_PROBE_COLUMN, forward_fill
from tickloom.operators.indicators import (
    BY_TIME,
    with_block_indicators,
    with_indicators,
)
from tickloom.operators.ordered import BLOCK
from tickloom.operators.time_blocks import WINDOWS_PER_BLOCK
from tickloom.schemas import CANDLE_KEY, SERIES_KEY
from tickloom.session import materialized

# Tolerance, relative to the close, within which a close counts as neither above nor below its SMA.
_SIDE_TOLERANCE = 1e-9


def find_sma_crossovers(
    candles: DataFrame, windows_per_block: int = WINDOWS_PER_BLOCK
) -> DataFrame:
    """Find candles where the close crosses the SMA, ignoring closes within tolerance of it."""
    with_sma = with_block_indicators(
        candles, {"sma_14": sma(keep_zero=True)}, windows_per_block=windows_per_block
    )
    deviation = col("close") - col("sma_14")
    tolerance = _SIDE_TOLERANCE * F.abs("close")
    direction = first_matching_label(
        {"up": deviation > tolerance, "down": -deviation > tolerance}
    )
    with_direction = with_sma.select(
        *CANDLE_KEY, direction.alias("direction"), "close", "sma_14", BLOCK
    )
    # Only a block's first non-null direction and its direction changes need to be compared across blocks.
    candidates = (
        with_direction.filter(col("direction").isNotNull())
        .withColumn("earlier", lag("direction").over(BY_TIME.in_block()))
        .filter("direction IS DISTINCT FROM earlier")
    )
    with_previous = BY_TIME.last_known(
        materialized(candidates, "turns"),
        {"earlier": "direction"},
        include_current=False,
    )
    return with_previous.filter("direction != earlier").select(
        *CANDLE_KEY, "direction", "close", "sma_14"
    )


def find_rsi_episodes(
    candles: DataFrame,
    oversold: float = 30,
    overbought: float = 70,
    windows_per_block: int = WINDOWS_PER_BLOCK,
) -> DataFrame:
    """Find runs of consecutive overbought or oversold candles. Time gaps do not end a run."""

    def classify_zone(column: str) -> Column:
        level = F.round(column, 6)
        return first_matching_label(
            {"overbought": level >= overbought, "oversold": level <= oversold}
        )

    with_rsi = with_block_indicators(
        candles, {"rsi_14": rsi()}, ["rsi_14"], windows_per_block
    )
    extreme_candles = with_rsi.withColumn("zone", classify_zone("rsi_14")).filter(
        col("zone").isNotNull()
    )
    episode_start = when(
        ~col("zone").eqNullSafe(classify_zone("prev_rsi_14")), col("time")
    )

    def get_extreme_rsi(column: str) -> Column:
        return (
            when(col("zone") == "overbought", F.max(column))
            .otherwise(F.min(column))
            .alias("extreme_rsi")
        )

    # Pre-aggregate runs within each block. A run that began in an earlier block has a null start time for now.
    partial_episodes = (
        extreme_candles.withColumn(
            "start_time", F.max(episode_start).over(BY_TIME.in_block())
        )
        .groupBy(*BY_TIME.block_key, "start_time", "zone")
        .agg(
            F.max("time").alias("time"),
            count("*").alias("candles"),
            get_extreme_rsi("rsi_14"),
        )
    )
    episodes = (
        BY_TIME.last_known(
            materialized(partial_episodes, "episodes"), {"start_time": "start_time"}
        )
        .groupBy(*SERIES_KEY, "start_time", "zone")
        .agg(
            F.max("time").alias("end_time"),
            F.sum("candles").alias("candle_count"),
            get_extreme_rsi("extreme_rsi"),
        )
    )
    latest_times = candles.groupBy(*SERIES_KEY).agg(
        F.max("time").alias("end_time"), lit(True).alias("is_ongoing")
    )
    return (
        episodes.join(latest_times, [*SERIES_KEY, "end_time"], "left")
        .fillna({"is_ongoing": False})
        .select(
            *SERIES_KEY,
            "start_time",
            "end_time",
            "zone",
            "candle_count",
            "extreme_rsi",
            "is_ongoing",
        )
    )


def rank_by_volatility(candles: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` symbols by ATR relative to price at their last candle. Expects one time frame."""
    end_of_day = (
        with_indicators(candles, {"atr_14": atr()})
        .groupBy(to_utc_date("time").alias("day"), "symbol")
        .agg(
            max_by("close", "time").alias("close"),
            max_by("atr_14", "time").alias("atr_14"),
        )
    )
    rank_window = Window.partitionBy("day").orderBy(
        F.round("atr_pct", 6).desc(), "symbol"
    )
    return (
        end_of_day.filter((col("atr_14") > 0) & (col("close") > 0))
        .withColumn("atr_pct", 100 * col("atr_14") / col("close"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("day", "place", "symbol", "close", "atr_14", "atr_pct")
    )


def rsi_across_frames(
    candles: DataFrame,
    base_frame: int,
    higher_frames: Mapping[str, int],
    windows_per_block: int = WINDOWS_PER_BLOCK,
) -> DataFrame:
    """Return each ``base_frame`` candle with its own ``rsi_14`` and the RSI of higher time frames as of its end.

    ``higher_frames`` maps each output column name to its time frame.
    """
    time_frame = col("time_frame")
    selected = candles.filter(time_frame.isin(base_frame, *higher_frames.values()))
    # Wrap the RSI in a struct so that the forward fill does not skip a null RSI.
    rsi_cols = {
        name: when(time_frame == seconds, struct("rsi_14"))
        for name, seconds in higher_frames.items()
    }
    timeline = with_block_indicators(
        selected, {"rsi_14": rsi()}, windows_per_block=windows_per_block
    ).withColumns(
        {"at": candle_end(), IS_PROBE_COLUMN: time_frame == base_frame, **rsi_cols}
    )
    # The forward fill reads its input twice, so materialize the indicators first.
    unused_cols = [
        "open",
        "high",
        "low",
        "volume",
        "num_trades",
        "insert_seq",
        "prev_close",
        "true_range",
        "gain",
        "loss",
    ]
    filled = forward_fill(
        materialized(timeline.drop(*unused_cols), "timeline"),
        higher_frames,
        base_frame * windows_per_block,
    )
    return filled.select(
        "symbol",
        "time",
        "close",
        "rsi_14",
        *[col(name)["rsi_14"].alias(name) for name in higher_frames],
    )


def compute_log_returns(candles: DataFrame) -> DataFrame:
    """Compute each candle's ``log_return`` against the candle exactly one window earlier, if both closes are positive."""
    # Key each candle by both its start and end time, so that it groups with the next candle. A lag would miss that
    # pair if an unaligned candle fell between them.
    exploded = candles.filter(col("close") > 0).select(
        *SERIES_KEY,
        "close",
        posexplode(array("time", candle_end())).alias("is_earlier", "time"),
    )
    close, prev_close = (
        F.max(when(col("is_earlier") == pos, col("close"))) for pos in (0, 1)
    )
    paired = (
        exploded.groupBy(*CANDLE_KEY)
        .agg(close.alias("close"), prev_close.alias("prev_close"))
        .dropna()
    )
    return paired.select(
        *CANDLE_KEY, log(col("close") / col("prev_close")).alias("log_return")
    )


def compute_betas(
    candles: DataFrame, benchmark_symbol: str, min_pairs: int = PERIODS
) -> DataFrame:
    """Compute the beta and correlation of each series' returns against the benchmark's returns at the same times."""
    benchmark = compute_log_returns(
        candles.filter(col("symbol") == lit(benchmark_symbol))
    )
    benchmark = benchmark.select(
        "time_frame", "time", col("log_return").alias("lead_return")
    )
    asset_ret = col("log_return")
    benchmark_ret = col("lead_return")
    is_estimable = (
        (count("*") >= min_pairs)
        & (F.min(asset_ret) < F.max(asset_ret))
        & (F.min(benchmark_ret) < F.max(benchmark_ret))
    )
    covariance = when(is_estimable, covar_pop(asset_ret, benchmark_ret))
    return (
        compute_log_returns(candles)
        .join(benchmark, ["time_frame", "time"])
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("pair_count"),
            try_divide(covariance, var_pop(benchmark_ret)).alias("beta"),
            try_divide(
                covariance, stddev_pop(asset_ret) * stddev_pop(benchmark_ret)
            ).alias("correlation"),
        )
    )
