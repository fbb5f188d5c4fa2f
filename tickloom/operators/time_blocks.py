"""Assign the rows of each symbol's time series to time blocks.

A fixed time range holds a bounded number of candles, provided they are aligned to window boundaries. Candles built
by this package always are. Stored candles may be unaligned, so any number of them can fall into one range. Their
distribution is therefore measured, and skewed ranges are split further.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, unix_micros, unix_seconds

from tickloom.functions.clock import candle_end, floor_div, is_window_aligned
from tickloom.operators.cuts import RangeBounds, get_block_count
from tickloom.operators.ordered import BLOCK

# Block size in windows: about three days of minute candles, or half a year of hourly candles.
WINDOWS_PER_BLOCK = 4096

_CUT, _PLACE = "_cut", "_place"
_BUCKET_SPAN_MS = 2.0**42


def with_span_blocks(
    df: DataFrame, time_col: str, span_seconds: Column | int
) -> DataFrame:
    """Add a block ID per fixed time span, subdivided if the rows were marked by ``Crowding``."""
    span_index = floor_div(unix_seconds(time_col), span_seconds)
    return df.withColumn(
        BLOCK, span_index + col(_CUT) if _CUT in df.columns else span_index
    )


def with_time_blocks(
    candles: DataFrame, windows_per_block: int = WINDOWS_PER_BLOCK
) -> DataFrame:
    """Add a time block ID to each candle."""
    return with_span_blocks(
        candles, "time", greatest("time_frame", lit(1)).cast("long") * windows_per_block
    )


def drop_block_columns(df: DataFrame) -> DataFrame:
    """Drop the helper columns used for block assignment."""
    return df.drop(BLOCK, _CUT)


@dataclass(frozen=True)
class Crowding:
    """Split points for time ranges that are skewed by many unaligned candles.

    Symbols are hashed into buckets (``lanes``) that occupy consecutive ranges of the sort key, so a split affects
    few symbols other than the skewed one.
    """

    cuts: RangeBounds
    lanes: int

    @classmethod
    def measure(cls, candles: DataFrame, harmless: int = WINDOWS_PER_BLOCK) -> Crowding:
        """Compute split points by scanning the key columns of candles or their insert log.

        No splits are created if there are at most ``harmless`` unaligned candles.
        """
        num_buckets = 16 * get_block_count(candles.sparkSession)
        sort_keys = candles.filter(~is_window_aligned()).select(
            _bucketed_sort_key(candle_end(), num_buckets)
        )
        return cls(
            RangeBounds.measure(sort_keys, _PLACE, uncut_up_to=harmless), num_buckets
        )

    def mark(self, df: DataFrame, event_time: Column | None = None) -> DataFrame:
        """Add a split index by symbol and ``event_time`` (default: the candle end), if there are any splits."""
        if not self.cuts.borders:
            return df
        keyed = df.drop(_CUT).select(
            "*",
            _bucketed_sort_key(
                candle_end() if event_time is None else event_time, self.lanes
            ),
        )
        return self.cuts.assign(keyed, _CUT).drop(_PLACE)


def with_skew_splits(candles: DataFrame) -> DataFrame:
    """Compute and apply skew splits. The input is read twice, so it should be cheap to scan, such as a table."""
    return Crowding.measure(candles).mark(candles)


def _bucketed_sort_key(event_time: Column, num_buckets: int) -> Column:
    return (
        pmod(F.hash("symbol"), lit(num_buckets)) * _BUCKET_SPAN_MS
        + unix_micros(event_time) / 1000
    ).alias(_PLACE)
