"""Market regimes: k-means clusters of candles by momentum and volatility.

k-means needs several restarts of many iterations each. These run on a grid of weighted cells, whose size depends on
the spread of the data rather than the row count. Only the final few iterations scan the full dataset.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    floor,
    get,
    hypot,
    inline,
    lit,
    log,
    max_by,
    stddev_pop,
    when,
)

from tickloom.functions.formulas import atr, rsi
from tickloom.models.examples import clip_feature
from tickloom.operators.indicators import with_indicators
from tickloom.session import run_in_parallel, staged

Centre = tuple[float, float]

_FEATURE_COLUMNS = ("momentum", "volatility")
_CENTRES_SCHEMA = "regime int, centre_momentum double, centre_volatility double"
# Grid cell width on both axes. Scaled down by the spread of the data when the spread is below 1.
_CELL_WIDTH = 0.05
_TOLERANCE = 0.01
_MAX_ITERATIONS = 200


def build_regime_features(candles: DataFrame) -> DataFrame:
    """Compute similarly scaled ``momentum`` and ``volatility`` for each candle with a positive ATR and close."""
    indicators_df = with_indicators(candles, {"atr_14": atr(), "rsi_14": rsi()})
    return indicators_df.filter((col("atr_14") > 0) & (col("close") > 0)).select(
        "symbol",
        "time",
        clip_feature(col("rsi_14") / 25).alias("momentum"),
        clip_feature(log("atr_14") - log("close")).alias("volatility"),
    )


def fit(
    df: DataFrame,
    num_regimes: int = 4,
    restarts: int = 12,
    max_passes: int = _MAX_ITERATIONS,
) -> list[Centre]:
    """Fit cluster centres, sorted by ascending volatility. Returns fewer if there are too few distinct points.

    Raises ``RuntimeError`` if the centres have not converged after ``max_passes`` passes over the full dataset.
    """
    count, *stddevs = df.agg(F.count("*"), *map(stddev_pop, _FEATURE_COLUMNS)).first()
    if not count:
        return []
    centres = _fit_grid_kmeans(
        df, num_regimes, restarts, _CELL_WIDTH * min(max(math.hypot(*stddevs), 1e-9), 1)
    )
    for _ in range(max_passes):
        new_centres, furthest_point = _run_lloyd_iteration(df, centres)
        if len(new_centres) < num_regimes and furthest_point:
            new_centres.append(furthest_point)
        elif (
            len(new_centres) == len(centres)
            and max(map(math.dist, centres, new_centres)) <= _TOLERANCE
        ):
            return sorted(centres, key=lambda centre: centre[::-1])
        centres = new_centres
    raise RuntimeError(
        f"the regimes' centres have not settled after {max_passes} passes"
    )


def _fit_grid_kmeans(
    df: DataFrame, num_regimes: int, restarts: int, cell_width: float
) -> list[Centre]:
    """Run k-means on the weighted grid cells with several seeds and return the lowest-cost centres."""
    cell_key = [floor(col(feature) / cell_width) for feature in _FEATURE_COLUMNS]
    cell_aggs = [
        array_to_vector(array(*map(avg, _FEATURE_COLUMNS))).alias("features"),
        F.count("*").alias("weight"),
    ]

    def fit_with_seed(seed: int) -> tuple[float, list[Centre]]:
        model = KMeans(
            k=num_regimes,
            seed=seed,
            weightCol="weight",
            tol=0.8 * _TOLERANCE,
            maxIter=_MAX_ITERATIONS,
        ).fit(cells)
        return model.summary.trainingCost, [
            tuple(centre.tolist()) for centre in model.clusterCenters()
        ]

    with staged(
        df.groupBy(*cell_key).agg(*cell_aggs).select("features", "weight")
    ) as cells:
        if len(first_cells := cells.take(num_regimes + 1)) <= num_regimes:
            # One centre per cell is the exact solution, and Spark's k-means fails on a single point.
            return [tuple(point.tolist()) for point, _ in first_cells]
        return min(
            run_in_parallel(
                df.sparkSession,
                *[partial(fit_with_seed, seed) for seed in range(restarts)],
            )
        )[1]


def _run_lloyd_iteration(
    df: DataFrame, centres: Sequence[Centre]
) -> tuple[list[Centre], Centre | None]:
    """Return each non-empty cluster's mean, and the point furthest from its centre among splittable clusters."""
    distance = hypot(
        *[col(feature) - col(f"centre_{feature}") for feature in _FEATURE_COLUMNS]
    )
    is_splittable = array(*map(F.min, _FEATURE_COLUMNS)) != array(
        *map(F.max, _FEATURE_COLUMNS)
    )
    candidate = when(
        is_splittable,
        array(
            F.max(distance),
            *[max_by(feature, distance) for feature in _FEATURE_COLUMNS],
        ),
    )
    clusters = sorted(
        assign(df, centres)
        .groupBy("regime")
        .agg(array(*map(avg, _FEATURE_COLUMNS)), candidate)
        .collect()
    )
    furthest = max(
        (candidate for _, _, candidate in clusters if candidate), default=None
    )
    return [tuple(mean) for _, mean, _ in clusters], furthest and tuple(furthest[1:])


def assign(df: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Add the ``regime`` of each point's nearest centre, along with that centre's coordinates."""
    if not centres:
        return df.select(
            "*", inline(lit(None).cast(f"array<struct<{_CENTRES_SCHEMA}>>"))
        )
    distances = array(
        *[hypot(col("momentum") - x, col("volatility") - y) for x, y in centres]
    )
    nearest = (array_position(distances, array_min(distances)) - 1).cast("int")
    coordinates = {
        f"centre_{feature}": get(lit(list(values)), "regime")
        for feature, values in zip(_FEATURE_COLUMNS, zip(*centres))
    }
    return df.withColumn("regime", nearest).withColumns(coordinates)


def save_centres(spark: SparkSession, centres: Sequence[Centre], path: str) -> None:
    """Write the centres as a Parquet table. The path must not already exist."""
    rows = [(regime, *centre) for regime, centre in enumerate(centres)]
    spark.createDataFrame(rows, _CENTRES_SCHEMA).repartition(1).write.parquet(path)


def load_centres(spark: SparkSession, path: str) -> list[Centre]:
    """Load saved centres so that ``assign`` can label new candles."""
    return [
        (x, y)
        for _, x, y in sorted(
            spark.read.schema(_CENTRES_SCHEMA).parquet(path).collect()
        )
    ]
