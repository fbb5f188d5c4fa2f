"""Evaluate the models on held-out candles against baselines fitted with NumPy."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import count_distinct

from tests.by_hand import make_candle_series
from tests.support import (
    assert_same_rows,
    append_input_file,
    make_dataframe,
    records,
    run_sql,
)
from tickloom.models import direction, ranges, regimes
from tickloom.plans import models, models_sql
from tickloom.plans.common import read_stored_candles
from tickloom.schemas import DOUBLE, HOUR, make_schema


def columns(result, *names: str) -> np.ndarray:
    return np.array(
        [[row[name] for name in names] for row in records(result)], float
    ).reshape(-1, len(names))


def log_loss(labels: np.ndarray, p_rise: np.ndarray) -> float:
    return -np.mean(np.log(np.where(labels == 1, p_rise, 1 - p_rise)))


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def k_means_cost(points: np.ndarray, seed: int) -> float:
    rng = np.random.default_rng(seed)
    centroids = rng.choice(points, 1)
    while len(centroids) < 4:
        weights = squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=weights / weights.sum())]
        )
    for _ in range(100):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[assignments == cluster].mean(axis=0) for cluster in range(4)]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def test_direction_model_scores_exactly_the_holdout_set(spark, data_dir):
    predictions_df = models.next_close_direction_model(spark, str(data_dir))
    holdout_sql = f"SELECT symbol, time, rose FROM ({models_sql.DIRECTION_EXAMPLES}) WHERE NOT is_training"
    assert_same_rows(predictions_df.drop("p_rise"), run_sql(data_dir, holdout_sql))
    assert all(0 < row["p_rise"] < 1 for row in records(predictions_df))


def test_range_model_scores_exactly_the_holdout_set(spark, data_dir):
    predictions_df = models.next_range_forecast(spark, str(data_dir))
    holdout_sql = f"SELECT * EXCLUDE (is_training) FROM ({models_sql.RANGE_EXAMPLES}) WHERE NOT is_training"
    assert_same_rows(predictions_df.drop("forecast"), run_sql(data_dir, holdout_sql))
    assert all(0 <= row["forecast"] < np.inf for row in records(predictions_df))


def test_direction_model_is_no_worse_than_logistic_regression_baseline(
    spark, data_root
):
    examples = run_sql(data_root / "sf0.1", models_sql.DIRECTION_EXAMPLES)
    is_training, labels, rsi, move = columns(
        examples, "is_training", "rose", "rsi_14", "move"
    ).T
    features = np.column_stack([np.ones_like(move), rsi, move])
    train_mask = is_training == 1
    weights = np.zeros(3)
    for _ in range(20):
        p_rise = 1 / (1 + np.exp(-features @ weights))
        hessian = (
            features[train_mask].T * (p_rise * (1 - p_rise))[train_mask]
        ) @ features[train_mask]
        weights += np.linalg.solve(
            hessian, features[train_mask].T @ (labels - p_rise)[train_mask]
        )
    predictions = columns(
        models.next_close_direction_model(spark, str(data_root / "sf0.1")),
        "rose",
        "p_rise",
    )
    assert log_loss(*predictions.T) <= log_loss(
        labels[~train_mask], p_rise[~train_mask]
    )


def test_range_model_beats_atr_baseline(spark, data_root):
    predictions_df = models.next_range_forecast(spark, str(data_root / "sf0.1"))
    actual, baseline, forecast = columns(
        predictions_df, "actual", "baseline", "forecast"
    ).T
    assert abs(forecast - actual).mean() < abs(baseline - actual).mean()


@pytest.mark.parametrize(
    ("job", "kind", "folder"),
    [
        (models.next_close_direction_model, direction, "direction_model"),
        (models.next_range_forecast, ranges, "range_model"),
    ],
    ids=["direction", "range"],
)
class TestFittedModels:
    def test_saved_model_reproduces_predictions(
        self, spark, odd_dir, tmp_path, job, kind, folder
    ):
        predictions_df = job(spark, str(odd_dir), str(tmp_path))
        holdout_df = kind.examples(
            read_stored_candles(spark, str(odd_dir), HOUR)
        ).filter("NOT is_training")
        saved_model = PipelineModel.load(str(tmp_path / folder))
        assert_same_rows(
            kind.score(saved_model, holdout_df).select(*predictions_df.columns),
            predictions_df,
        )

    def test_predictions_have_no_lookahead_bias(
        self, spark, tmp_path, job, kind, folder
    ):
        closes = [100 + i * 37 % 23 for i in range(116)]
        scores = []
        for scenario, final_closes in {
            "calm": closes[-10:],
            "wild": [900, 5] * 5,
        }.items():
            append_input_file(
                tmp_path / scenario,
                "candle_inserts",
                make_candle_series(closes[:-10] + final_closes, frame=HOUR),
            )
            scores.append(
                records(
                    job(spark, str(tmp_path / scenario))
                    .drop("rose", "actual")
                    .orderBy("time")
                )[:-9]
            )
        assert len(scores[0]) == 11
        assert_same_rows(*scores)

    @pytest.mark.parametrize(
        "closes",
        [range(1, 18), range(1, 60), [5] * 60],
        ids=["one example", "rising", "flat"],
    )
    def test_degenerate_histories_are_scored(
        self, spark, tmp_path, job, kind, folder, closes
    ):
        append_input_file(
            tmp_path, "candle_inserts", make_candle_series(closes, frame=HOUR)
        )
        predictions_df = job(spark, str(tmp_path))
        scores = columns(predictions_df, predictions_df.columns[-1])
        assert len(scores) and np.isfinite(scores).all() and (scores > 0).all()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_regime_clusters_converge_near_k_means_baseline_cost(
    spark, data_root, tmp_path, scale
):
    clusters_df = models.market_regime_clusters(
        spark, str(data_root / scale), str(tmp_path)
    )
    expected = run_sql(data_root / scale, models_sql.REGIME_FEATURES)
    assert_same_rows(clusters_df.select(*expected.column_names), expected)
    rows = columns(
        clusters_df,
        "regime",
        "momentum",
        "volatility",
        "centre_momentum",
        "centre_volatility",
    )
    assignments = rows[:, 0].astype(int)
    points = rows[:, 1:3]
    centroids = np.array(regimes.load_centres(spark, str(tmp_path / "regime_centres")))
    distances = squared_distances(points, centroids)
    assert (centroids[assignments] == rows[:, 3:]).all() and (
        np.diff(centroids[:, 1]) >= 0
    ).all()
    assert (distances.argmin(axis=1) == assignments).all()
    assert all(
        np.linalg.norm(points[assignments == cluster].mean(axis=0) - centroids[cluster])
        <= 0.02
        for cluster in range(4)
    )
    assert distances.min(axis=1).sum() <= 1.15 * min(
        k_means_cost(points, seed) for seed in range(10)
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 4])
def test_regime_count_matches_distinct_point_count(spark, distinct):
    points = [(1.0, i / 1000) for i in range(distinct)] * 5
    features_df = make_dataframe(
        spark, make_schema(momentum=DOUBLE, volatility=DOUBLE), points
    )
    assert (
        regimes.assign(features_df, regimes.fit(features_df))
        .agg(count_distinct("regime"))
        .first()[0]
        == distinct
    )


def test_fit_raises_when_centroids_do_not_converge(spark):
    features_df = make_dataframe(
        spark,
        make_schema(momentum=DOUBLE, volatility=DOUBLE),
        [(1.0, 1e-12 * i) for i in range(4)],
    )
    with pytest.raises(RuntimeError, match="not settled"):
        regimes.fit(features_df, restarts=1, max_passes=1)
