"""UTC date and time arithmetic. Uses epoch values, so results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_millis,
    when,
    year,
)

from tickloom.schemas import DAY

# The first millisecond of the year 1 and the last of the year 9999.
FIRST_EPOCH_MS = -62_135_596_800_000
LAST_EPOCH_MS = 253_402_300_799_999

_UTC_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z\z"
)


def seconds_to_ms(seconds: Column | int) -> Column:
    """Convert a duration from seconds to milliseconds."""
    return lit(seconds).cast("long") * 1000


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding down even for negative values."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def window_start_ms(epoch_ms: Column, window_seconds: Column | int) -> Column:
    """Return the start, in epoch milliseconds, of the epoch-aligned tumbling window containing ``epoch_ms``."""
    return epoch_ms - pmod(epoch_ms, seconds_to_ms(window_seconds))


def window_end_ms(epoch_ms: Column, window_seconds: Column | int) -> Column:
    """Return the exclusive end, in epoch milliseconds, of the window containing ``epoch_ms``."""
    return window_start_ms(epoch_ms, window_seconds) + seconds_to_ms(window_seconds)


def window_start(epoch_ms: Column, window_seconds: Column | int) -> Column:
    """Return ``window_start_ms`` as a timestamp."""
    return timestamp_millis(window_start_ms(epoch_ms, window_seconds))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a number of seconds to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + seconds_to_ms(seconds) * 1000)


def candle_end() -> Column:
    """Return the end timestamp of a candle's window, when its values become known."""
    return add_seconds("time", col("time_frame"))


def is_window_aligned() -> Column:
    """Return true if a candle's ``time_frame`` is positive and its ``time`` falls on a window boundary."""
    time_frame = col("time_frame")
    return when(
        time_frame > 0, pmod(unix_micros("time"), seconds_to_ms(time_frame) * 1000) == 0
    ).otherwise(False)


def utc_date_from_ms(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor_div(epoch_ms, DAY * 1000).cast("int"))


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to a UTC date."""
    return utc_date_from_ms(unix_millis(timestamp))


def utc_start_of_day(date: Column | str) -> Column:
    """Return the timestamp for 00:00 UTC on the given date."""
    return timestamp_seconds(unix_date(date).cast("long") * DAY)


def yyyymm(date: Column | str) -> Column:
    """Return a date's year and month as an integer, e.g. 202502."""
    return year(date) * 100 + month(date)


def iso_to_ms(text: Column) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss[.fraction]Z`` to epoch milliseconds, truncating sub-millisecond digits.

    Return null for any other format and for invalid dates.
    """
    return when(
        text.rlike(_UTC_TIMESTAMP_PATTERN), unix_millis(text.try_cast("timestamp"))
    )
