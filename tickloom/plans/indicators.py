"""Jobs that compute technical indicators and derived analytics from stored candles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.formulas import (
    FAST_PERIODS,
    SLOW_PERIODS,
    Formula,
    atr,
    ema,
    macd,
    mean_move,
    rsi,
    sma,
)
from tickloom.operators import patterns, smoothing
from tickloom.operators.indicators import (
    latest_indicators,
    sweep_periods,
    series_indicators,
    count_skip_reasons,
    with_indicators,
)
from tickloom.plans.common import read_stored_candles, read_stored_series
from tickloom.schemas import CANDLE_KEY, DAY, FOUR_HOURS, HOUR, LEAD_PRODUCT, MINUTE

# (symbol, time frame, periods, fast periods, slow periods). Symbols are case-sensitive, so the last entry
# refers to a different product.
_WATCH_LIST = (
    (LEAD_PRODUCT, HOUR, 14, 12, 26),
    (LEAD_PRODUCT, MINUTE, 7, 5, 35),
    (LEAD_PRODUCT, DAY, 50, 8, 21),
    (LEAD_PRODUCT.lower(), HOUR, 14, 12, 26),
)


def _compute_indicator_series(
    spark: SparkSession, data_dir: str, wanted: Mapping[str, Formula], *inputs: str
) -> DataFrame:
    return with_indicators(read_stored_series(spark, data_dir), wanted).select(
        *CANDLE_KEY, *inputs, *wanted
    )


def indicators_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ATR, RSI, EMA, SMA and MACD for each series."""
    return latest_indicators(read_stored_candles(spark, data_dir))


def indicator_point_query(
    spark: SparkSession, data_dir: str, requests: Sequence[Sequence] = _WATCH_LIST
) -> DataFrame:
    """Return the latest indicators for the requested series, using each request's period settings."""
    candles = read_stored_candles(spark, data_dir)
    return reduce(
        DataFrame.union, [series_indicators(candles, *request) for request in requests]
    )


def atr_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute previous close, true range and ATR for every candle."""
    return _compute_indicator_series(
        spark, data_dir, {"atr_14": atr()}, "prev_close", "true_range"
    )


def rsi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average gain, average loss and RSI for every candle."""
    formulas = {
        "avg_gain": mean_move("gain"),
        "avg_loss": mean_move("loss"),
        "rsi_14": rsi(),
    }
    return _compute_indicator_series(spark, data_dir, formulas)


def sma_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the simple moving average for every candle."""
    return _compute_indicator_series(spark, data_dir, {"sma_14": sma()}, "close")


def ema_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the warehouse's EMA for every candle, plus a normalized EMA whose weights sum to one."""
    return _compute_indicator_series(
        spark, data_dir, {"ema_14": ema(), "ema_14_normalized": ema(normalized=True)}
    )


def macd_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MACD for every candle, with its fast and slow EMAs and its value at the lookback's oldest close."""
    formulas = {
        "fast_ema": ema(FAST_PERIODS, SLOW_PERIODS, keep_zero=True),
        "slow_ema": ema(SLOW_PERIODS, keep_zero=True),
        "macd": macd(),
        "macd_oldest": macd(anchor="oldest"),
    }
    return _compute_indicator_series(spark, data_dir, formulas)


def indicator_period_sweep(
    spark: SparkSession, data_dir: str, periods: Sequence[int] = (5, 14, 50, 200)
) -> DataFrame:
    """Compute hourly ATR, RSI, SMA and EMA under several period settings, for tuning."""
    sweep_results = sweep_periods(read_stored_series(spark, data_dir, HOUR), periods)
    return sweep_results.select("symbol", "periods", "time", "atr", "rsi", "sma", "ema")


def indicator_skip_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candles that produced no indicator row, by series and skip reason."""
    return count_skip_reasons(read_stored_series(spark, data_dir))


def ema_macd_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recursive EMAs, MACD and signal line over the full history of each series."""
    indicators = smoothing.recursive_macd(read_stored_series(spark, data_dir))
    return indicators.withColumns(
        {name: F.round(name, 10) for name in ("macd", "macd_signal")}
    )


def smoothed_atr_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recursively smoothed ATR and RSI that charting tools show."""
    return smoothing.smoothed_atr_rsi(read_stored_series(spark, data_dir))


def multi_frame_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each minute candle with the RSI of the longer time frames as of the candle's end time."""
    longer_time_frames = {"rsi_1h": HOUR, "rsi_4h": FOUR_HOURS, "rsi_1d": DAY}
    features = patterns.rsi_across_frames(
        read_stored_series(spark, data_dir), MINUTE, longer_time_frames
    )
    return features.withColumnRenamed("rsi_14", "rsi_1m")


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the candles at which the close crosses its simple moving average."""
    return patterns.find_sma_crossovers(read_stored_series(spark, data_dir))


def rsi_extreme_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive overbought or oversold candles."""
    return patterns.find_rsi_episodes(read_stored_series(spark, data_dir))


def volatility_screener(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank each day's most volatile symbols by hourly ATR relative to price."""
    return patterns.rank_by_volatility(
        read_stored_series(spark, data_dir, HOUR), places
    )


def lead_product_beta(
    spark: SparkSession, data_dir: str, lead_symbol: str = LEAD_PRODUCT
) -> DataFrame:
    """Compute the beta of each symbol's hourly returns against the benchmark ``lead_symbol``."""
    return patterns.compute_betas(
        read_stored_candles(spark, data_dir, HOUR), lead_symbol
    ).drop("time_frame")
