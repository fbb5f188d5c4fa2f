"""Predict whether the next close is higher, using logistic regression on RSI and the last move across all symbols."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickloom.functions.formulas import Formula, atr, rsi
from tickloom.models.examples import (
    CLIP_LIMIT,
    clip_feature,
    build_next_candle_examples,
)

_FEATURES = ["strength", "move_in_atrs", "stood_still"]

# Keeps predicted probabilities away from exactly 0 and 1.
_LEAST_PROBABILITY = 1e-4


def examples(candles: DataFrame, clip_limit: float = CLIP_LIMIT) -> DataFrame:
    """Build features clipped to ``clip_limit`` and a ``rose`` label for candles with a positive ATR and a successor."""
    price_change = Formula(2, lambda recent: col("close") - col("prev_close"))
    formulas = {"atr_14": atr(), "rsi_14": rsi(), "move": price_change}
    return build_next_candle_examples(candles, formulas, col("atr_14") > 0).select(
        "symbol",
        "time",
        "is_training",
        (col("next_close") > col("close")).alias("rose"),
        clip_feature(col("rsi_14") / 100, clip_limit).alias("strength"),
        clip_feature(col("move") / col("atr_14"), clip_limit).alias("move_in_atrs"),
        (col("move") == 0).cast("double").alias("stood_still"),
    )


def fit(train_df: DataFrame) -> PipelineModel | None:
    """Fit the model, or return None if the training set is empty."""
    if train_df.isEmpty():
        return None
    stages = [
        VectorAssembler(inputCols=_FEATURES, outputCol="features"),
        LogisticRegression(regParam=1e-3, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("label", col("rose").cast("double"))
    )


def score(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add ``p_rise``, the probability of a higher next close. Falls back to 0.5 if ``model`` is None."""
    if model is None:
        return df.withColumn("p_rise", lit(0.5))
    p_rise = (
        _LEAST_PROBABILITY
        + (1 - 2 * _LEAST_PROBABILITY) * vector_to_array(col("probability"))[1]
    )
    return model.transform(df).select(*df.columns, p_rise.alias("p_rise"))
