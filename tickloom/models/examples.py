"""Training examples for next-candle models, split chronologically to avoid look-ahead bias."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit

from tickloom.functions.formulas import Formula
from tickloom.operators.indicators import BY_TIME, with_block_indicators
from tickloom.operators.ordered import BLOCK
from tickloom.schemas import SERIES_KEY
from tickloom.session import materialized

# Default maximum absolute value of a feature or label. All of them are ratios that are normally below 10.
CLIP_LIMIT = 1e6


def build_next_candle_examples(
    candles: DataFrame,
    features: Mapping[str, Formula],
    condition: Column,
    training_pct: int = 80,
) -> DataFrame:
    """Build one example per candle that has a successor and satisfies ``condition``.

    Each row holds the candle's ``close`` and ``features``, the successor's ``next_close`` and ``next_true_range``,
    and ``is_training``, which is true for the first ``training_pct`` percent of each series' rows.
    """
    lagged_columns = ["time", "close", *features]
    examples = with_block_indicators(candles, features, lagged=lagged_columns).select(
        *SERIES_KEY,
        BLOCK,
        *[col(f"prev_{name}").alias(name) for name in lagged_columns],
        col("close").alias("next_close"),
        col("true_range").alias("next_true_range"),
    )
    # Row numbering reads its input twice, so materialize the indicators first.
    numbered = BY_TIME.numbered(
        materialized(examples.filter(col("time").isNotNull() & condition), "features"),
        "number",
    )
    is_training = col("number") * 100 <= col("last_number") * training_pct
    return numbered.withColumn("is_training", is_training).drop(
        BLOCK, "number", "last_number"
    )


def clip_feature(feature: Column, limit: float = CLIP_LIMIT) -> Column:
    """Clip a feature to ``[-limit, limit]`` so that a single price outlier cannot cause overflow during fitting."""
    return greatest(least(feature, lit(limit)), lit(-limit))
