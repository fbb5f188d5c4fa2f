"""Deduplicate insert logs to one row per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by

from tickloom.functions.checks import is_finite
from tickloom.schemas import CANDLE_KEY, PRICES


def _deduplicate_by_key(
    inserts: DataFrame, keys: Sequence[str], agg_func: Callable[[str, str], Column]
) -> DataFrame:
    """Keep one row per key, aggregating rather than ranking so that duplicates are combined before the shuffle."""
    return inserts.groupBy(*keys).agg(
        *[
            agg_func(name, "insert_seq").alias(name)
            for name in inserts.columns
            if name not in keys
        ]
    )


def keep_last_insert(inserts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``insert_seq`` for each key, matching upsert semantics."""
    return _deduplicate_by_key(inserts, keys, max_by)


def keep_first_insert(inserts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the lowest ``insert_seq`` for each key, discarding later replays."""
    return _deduplicate_by_key(inserts, keys, min_by)


def is_finite_candle() -> Column:
    """Check that a candle's prices and volume are all finite. Only such candles are stored."""
    return is_finite(*PRICES, "volume")


def current_candles(inserts: DataFrame) -> DataFrame:
    """Return the latest valid version of each candle. Rejected inserts do not overwrite earlier versions."""
    return keep_last_insert(inserts.filter(is_finite_candle()), CANDLE_KEY)


def current_positions(inserts: DataFrame) -> DataFrame:
    """Return the latest position for each date, ignoring inserts with non-finite values."""
    is_valid = is_finite("btc_qty", "avg_cost", "cash_usd", "last_dca_anchor_px")
    return keep_last_insert(inserts.filter(is_valid), ["date"])


def current_product_positions(inserts: DataFrame) -> DataFrame:
    """Return the latest position for each symbol and date, ignoring inserts with non-finite values."""
    is_valid = is_finite("qty", "avg_cost", "cash_usd", "last_dca_anchor_px")
    return keep_last_insert(inserts.filter(is_valid), ["symbol", "date"])
