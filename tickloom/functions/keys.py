"""Sort keys."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def composite_sort_key(major_col: str, minor_col: str, minor_bits: int = 32) -> Column:
    """Pack two integer columns into a decimal that sorts by ``major_col``, then ``minor_col``. Must fit in 38 digits.

    Unlike a struct, a numeric key lets ``min_by`` and ``max_by`` use hash aggregation.
    """
    return col(major_col).cast("decimal(19,0)") * lit(Decimal(2**minor_bits)) + col(
        minor_col
    )
