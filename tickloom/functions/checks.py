"""Column expressions for numeric validation and rule-based row labelling."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, coalesce, lit, when


def is_finite(*columns: Column | str) -> Column:
    """Return true if none of the columns is null, NaN or infinite, and false otherwise."""
    all_finite = reduce(
        operator.and_, [F.abs(column) < float("inf") for column in columns]
    )
    return coalesce(all_finite, lit(False))


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none match."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(default))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the labels of all true conditions."""
    return array_compact(
        array(*[when(condition, label) for label, condition in conditions.items()])
    )
