"""Forecast the next candle's true range, using median regression on recent true ranges across all symbols.

All ranges are normalized by the close, which makes symbols comparable. True ranges are long-tailed, so the fit
minimizes the absolute error: least squares would be dominated by a few bad ticks and inflate all other forecasts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tickloom.functions.formulas import Formula, atr
from tickloom.models.examples import (
    CLIP_LIMIT,
    clip_feature,
    build_next_candle_examples,
)

_FEATURES = {
    "long_range": "atr_14",
    "short_range": "atr_3",
    "last_range": "last_true_range",
}


def examples(candles: DataFrame, clip_limit: float = CLIP_LIMIT) -> DataFrame:
    """Build ``baseline``, ``actual`` and features for candles with an ATR, a positive close and a successor.

    The features and the training ``label`` are clipped to ``clip_limit``; ``baseline`` and ``actual`` are not.
    """
    formulas = {
        "atr_14": atr(keep_zero=True),
        "atr_3": atr(3, keep_zero=True),
        "last_true_range": Formula(2, lambda recent: col("true_range")),
    }
    close = col("close")
    return build_next_candle_examples(
        candles, formulas, col("atr_14").isNotNull() & (close > 0)
    ).select(
        "symbol",
        "time",
        "is_training",
        (col("atr_14") / close).alias("baseline"),
        (col("next_true_range") / close).alias("actual"),
        clip_feature(col("next_true_range") / close, clip_limit).alias("label"),
        *[
            clip_feature(col(source) / close, clip_limit).alias(name)
            for name, source in _FEATURES.items()
        ],
    )


def fit(train_df: DataFrame, n_iterations: int = 6) -> PipelineModel | None:
    """Fit by iteratively reweighted least squares, weighting each row by the inverse of its last absolute residual.

    Returns None if no training example has both a positive ``baseline`` and a positive ``actual``.
    """
    if train_df.filter((col("baseline") > 0) & (col("actual") > 0)).isEmpty():
        return None
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    assembled = assembler.transform(train_df)
    regression = LinearRegression(
        weightCol="weight", fitIntercept=False, solver="normal"
    )
    baseline = col("long_range")
    predicted = baseline
    for iteration in range(n_iterations):
        # A residual floor, lowered on each iteration, keeps rows with near-zero residuals from dominating the fit.
        min_residual = baseline * 0.5 ** (iteration + 1) + 1e-9
        model = regression.fit(
            assembled.withColumn(
                "weight", 1 / greatest(F.abs(col("label") - predicted), min_residual)
            )
        )
        predicted = sum(
            col(name) * float(coef) for name, coef in zip(_FEATURES, model.coefficients)
        )
    return PipelineModel([assembler, model])


def score(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add a non-negative ``forecast``. Falls back to the clipped baseline if ``model`` is None."""
    if model is None:
        return df.withColumn("forecast", col("long_range"))
    return model.transform(df).select(
        *df.columns, greatest("prediction", lit(0.0)).alias("forecast")
    )
