"""Jobs that fit a model on the hourly candles, save it under ``out_dir`` and apply it.

A saved model is never overwritten: each fit needs a directory with no existing model. ``clip_at`` limits the
magnitude of features and labels, so that a price outlier cannot cause numeric overflow during training.
"""

from __future__ import annotations

from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import direction, ranges, regimes
from tickloom.models.examples import CLIP_LIMIT
from tickloom.plans.common import resolve_output_dir, read_stored_series
from tickloom.schemas import HOUR
from tickloom.session import materialized


def _fit_and_score(
    kind: ModuleType, candles: DataFrame, model_path: str, clip_at: float
) -> DataFrame:
    """Fit on the training examples, save the model and score the held-out examples."""
    examples = materialized(kind.examples(candles, clip_at), "examples")
    model = kind.fit(examples.filter("is_training"))
    if model:
        model.save(model_path)
    return kind.score(model, examples.filter("NOT is_training"))


def next_close_direction_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clip_at: float = CLIP_LIMIT,
) -> DataFrame:
    """Train a classifier to predict whether the next hourly close will be higher, and score the held-out candles."""
    model_path = f"{resolve_output_dir(spark, out_dir)}/direction_model"
    predictions = _fit_and_score(
        direction, read_stored_series(spark, data_dir, HOUR), model_path, clip_at
    )
    return predictions.select("symbol", "time", "rose", "p_rise")


def next_range_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clip_at: float = CLIP_LIMIT,
) -> DataFrame:
    """Forecast the next hourly true range for the held-out candles, with ATR as a baseline."""
    model_path = f"{resolve_output_dir(spark, out_dir)}/range_model"
    predictions = _fit_and_score(
        ranges, read_stored_series(spark, data_dir, HOUR), model_path, clip_at
    )
    return predictions.select("symbol", "time", "baseline", "actual", "forecast")


def market_regime_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster hourly candles into four regimes by momentum and volatility, and save the cluster centres."""
    features = materialized(
        regimes.build_regime_features(read_stored_series(spark, data_dir, HOUR)),
        "points",
    )
    centres = regimes.fit(features)
    regimes.save_centres(
        spark, centres, f"{resolve_output_dir(spark, out_dir)}/regime_centres"
    )
    return regimes.assign(features, centres)
