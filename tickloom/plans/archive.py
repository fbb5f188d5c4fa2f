"""Batch jobs over the trade archive: candles, late trades and market statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import candles, lateness, market
from tickloom.operators.indicators import build_indicator_rows
from tickloom.operators.trades import filter_valid_deliveries, deduplicate_valid_trades
from tickloom.schemas import HOUR, MINUTE, TIME_FRAMES
from tickloom.sources.inputs import read_input

GRACE_CHOICES = (0, 5, 60, 600, 3600)


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "trades")


def candles_batch_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all trades into hourly candles, including late trades and windows that are still open."""
    archive = _read_archive(spark, data_dir)
    hourly_candles = candles.build_candles(deduplicate_valid_trades(archive), [HOUR])
    return candles.mark_closed(
        hourly_candles,
        candles.get_product_watermarks(filter_valid_deliveries(archive)),
        [HOUR],
    )


def candles_replay(
    spark: SparkSession, data_dir: str, time_frames: Sequence[int] = (MINUTE,)
) -> DataFrame:
    """Reproduce the candles that the live service would have written for the archive."""
    return lateness.replay_candles(_read_archive(spark, data_dir), time_frames)


def indicators_replay(
    spark: SparkSession, data_dir: str, time_frames: Sequence[int] = TIME_FRAMES
) -> DataFrame:
    """Reproduce, in one batch, the indicator rows that the four live services would have written."""
    return build_indicator_rows(candles_replay(spark, data_dir, time_frames))


def open_candles(
    spark: SparkSession, data_dir: str, time_frames: Sequence[int] = TIME_FRAMES
) -> DataFrame:
    """Return the candle still open at the end of the archive for each product and time frame."""
    return candles.build_open_candles(_read_archive(spark, data_dir), time_frames)


def late_trades(
    spark: SparkSession, data_dir: str, time_frames: Sequence[int] = TIME_FRAMES
) -> DataFrame:
    """List the trades that each service drops because they arrived after their window closed."""
    return lateness.late_trades(
        lateness.get_watermarked_trades(_read_archive(spark, data_dir)), time_frames
    )


def late_trade_impact(
    spark: SparkSession, data_dir: str, time_frame: int = HOUR
) -> DataFrame:
    """Compare candles computed with and without late trades."""
    return lateness.late_data_impact(
        lateness.get_watermarked_trades(_read_archive(spark, data_dir)), time_frame
    )


def grace_period_sweep(
    spark: SparkSession,
    data_dir: str,
    time_frames: Sequence[int] = TIME_FRAMES,
    graces: Sequence[int] = GRACE_CHOICES,
) -> DataFrame:
    """Count the trades that would be dropped for each combination of time frame and grace period."""
    return lateness.sweep_grace_periods(
        lateness.get_watermarked_trades(_read_archive(spark, data_dir)),
        time_frames,
        graces,
    )


def clock_jump_losses(
    spark: SparkSession,
    data_dir: str,
    time_frame: int = MINUTE,
    min_dropped: int = 3,
    min_ahead_seconds: int = HOUR,
) -> DataFrame:
    """Find future-dated trades that advanced a product's watermark far enough to drop subsequent trades as late."""
    watermarked_trades = lateness.get_watermarked_trades(_read_archive(spark, data_dir))
    return lateness.find_watermark_jumps(
        watermarked_trades, time_frame, min_dropped, min_ahead_seconds
    )


def daily_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the turnover, VWAP, active minutes and busiest minute per product and day."""
    return market.daily_summary(
        deduplicate_valid_trades(_read_archive(spark, data_dir))
    )


def trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate trade size quantiles for each product."""
    return market.size_quantiles(
        deduplicate_valid_trades(_read_archive(spark, data_dir))
    )


def market_breadth_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily product and minute candle counts, and trailing-week product counts, for capacity planning."""
    return market.estimate_market_breadth(
        deduplicate_valid_trades(_read_archive(spark, data_dir))
    )


def trade_atr_outliers(
    spark: SparkSession, data_dir: str, limit: float = 5
) -> DataFrame:
    """Find trades priced more than ``limit`` ATRs from the close of the last completed hourly candle."""
    return market.find_atr_outliers(_read_archive(spark, data_dir), HOUR, limit)
