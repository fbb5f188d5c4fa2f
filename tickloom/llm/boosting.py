"""Gradient-boosted trees trained with Spark ML and scored as a plain SQL expression.

Compiling a model to SQL lets it score array elements without exploding them, and lets it be saved as a string.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble's margin as a SQL template over a ``{features}`` array, with a linear mapping to log odds."""

    margin: str
    slope: float = 2.0
    intercept: float = 0.0

    def margin_sql(self, features_sql: str) -> str:
        """Return SQL for the margin (the sum of the tree outputs), given SQL for the feature array."""
        return f"({self.margin.format(features=features_sql)})"

    def probability_sql(self, features_sql: str) -> str:
        """Return SQL for the probability of the positive class."""
        return f"1 / (1 + exp(-({self.slope!r}D * {self.margin_sql(features_sql)} + {self.intercept!r}D)))"


def _node_to_sql(lines: Iterator[str], weight: float) -> str:
    """Consume one node of a tree's debug string and return its SQL: a leaf, or a split, subtree, ``Else``, subtree."""
    line = next(lines).strip()
    if not (split := _SPLIT_PATTERN.fullmatch(line)):
        return f"{float(line.removeprefix('Predict: ')) * weight!r}D"
    left_sql = _node_to_sql(lines, weight)
    next(lines)
    return f"if({{features}}[{split[1]}] <= {split[2]}D, {left_sql}, {_node_to_sql(lines, weight)})"


def _count_classes(df: DataFrame) -> tuple[int, int]:
    return tuple(df.agg(count_if("label"), count_if(~col("label"))).first())


def _prepare_training_data(df: DataFrame, features_sql: str) -> DataFrame:
    return df.select(
        array_to_vector(expr(features_sql)).alias("features"),
        col("label").cast("double"),
    )


def fit_trees(
    train_df: DataFrame,
    n_trees: int = 20,
    max_depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Train gradient-boosted trees on ``features`` (an array of doubles) and a boolean ``label``.

    With only one class, the model always predicts the smoothed class prior. With no examples, it predicts 0.5.
    """
    n_positive, n_negative = _count_classes(train_df)
    if not n_positive or not n_negative:
        return BoostedTrees(
            "0D", intercept=math.log((n_positive + 1) / (n_negative + 1))
        )
    classifier = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=learning_rate,
        minInstancesPerNode=2,
        seed=0,
    )
    model = classifier.fit(_prepare_training_data(train_df, "features"))
    tree_lines = (iter(tree.toDebugString.splitlines()[1:]) for tree in model.trees)
    return BoostedTrees(" + ".join(map(_node_to_sql, tree_lines, model.treeWeights)))


def calibrate_trees(trees: BoostedTrees, holdout_df: DataFrame) -> BoostedTrees:
    """Calibrate the log odds on held-out data (Platt scaling). Has no effect unless both classes are present."""
    if not all(_count_classes(holdout_df)):
        return trees
    margins_df = _prepare_training_data(
        holdout_df, f"array({trees.margin_sql('features')})"
    )
    calibrator = LogisticRegression(maxIter=20, regParam=1e-3).fit(margins_df)
    return replace(
        trees,
        slope=float(calibrator.coefficients[0]),
        intercept=float(calibrator.intercept),
    )
