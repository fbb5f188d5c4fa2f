"""Range partitioning into roughly equal blocks by a non-calendar numeric column, such as an arrival sequence."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    percentile_approx,
    row_number,
    when,
)

from tickloom.operators.ordered import BLOCK

_MAX_BLOCKS = 32768
_SAMPLES_PER_BLOCK = 128


def get_block_count(spark: SparkSession) -> int:
    """Return the target number of blocks: one per task, capped at ``_MAX_BLOCKS``."""
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        4 * spark.sparkContext.defaultParallelism,
    )
    return min(num_tasks, _MAX_BLOCKS)


@dataclass(frozen=True)
class RangeBounds:
    """A column's block boundaries, and its hot keys (``crowded``): values that each fill at least one block."""

    column: str
    borders: Sequence[float]
    crowded: Sequence[float] = ()

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        column: str,
        num_blocks: int | None = None,
        uncut_up_to: int = 0,
        count: int | None = None,
    ) -> RangeBounds:
        """Estimate boundaries that split ``column`` evenly, unless there are at most ``uncut_up_to`` rows.

        Like Spark's range partitioning, this samples a bounded number of values, so the quantiles cost the same for
        any input. The sample only determines the boundaries; every row is still assigned a block. Pass an approximate
        row ``count`` to save a scan.
        """
        num_blocks, count = num_blocks or get_block_count(df.sparkSession), (
            df.count() if count is None else count
        )
        if count <= uncut_up_to or num_blocks < 2:
            return cls(column, [])
        sample_df = df.select(column).sample(
            min(1.0, _SAMPLES_PER_BLOCK * num_blocks / count), seed=0
        )
        percentiles = expr(
            f"array({', '.join(f'{step / num_blocks}D' for step in range(1, num_blocks))})"
        )
        [(boundaries,)] = sample_df.agg(
            percentile_approx(col(column).cast("double"), percentiles, 16 * num_blocks)
        ).collect()
        counts = Counter(boundaries or [])
        return cls(
            column,
            sorted(counts),
            [boundary for boundary, count in counts.items() if count > 1],
        )

    def thin_out(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows with hot keys so that their duplicates do not overload a single block."""
        if not self.crowded:
            return df
        is_hot_key = col(self.column).cast("double").isin(self.crowded).eqNullSafe(True)
        return df.filter(~is_hot_key).union(df.filter(is_hot_key).distinct())

    def assign(self, df: DataFrame, output_column: str = BLOCK) -> DataFrame:
        """Add each row's block ID. Boundaries are inclusive lower bounds."""
        splits = [float("-inf"), *(self.borders or [0.0]), float("inf")]
        bucketed_df = Bucketizer(
            splits=splits, inputCol=self.column, outputCol=output_column
        ).transform(df.drop(output_column))
        return bucketed_df.withColumn(
            output_column, coalesce(col(output_column).cast("long"), lit(0))
        )

    def assign_with_ties(self, df: DataFrame, tie_bounds: RangeBounds) -> DataFrame:
        """Add block IDs ordered by this column, which must hold integers, and then by the column of ``tie_bounds``.

        A value shared by too many rows for one block becomes a boundary, so only boundary values are split further.
        """
        num_tie_blocks = len(tie_bounds.borders) + 2
        value = col(self.column)
        boundary = when(
            value.cast("double").isin(self.borders), value.cast("double").cast("long")
        )
        sub_block = (
            when(value < boundary, 0)
            .when(value == boundary, col("_tie"))
            .otherwise(num_tie_blocks)
        )
        block = col(BLOCK) * (num_tie_blocks + 1) + sub_block
        return (
            tie_bounds.assign(self.assign(df), "_tie")
            .withColumn(BLOCK, block)
            .drop("_tie")
        )

    def row_numbers(
        self, df: DataFrame, output_column: str, *tie_breakers: str, after: int = 0
    ) -> DataFrame:
        """Add a global row number ordered by this column. Only the block sizes are collected to the driver."""
        blocks = self.assign(df)
        sizes = dict(blocks.groupBy(BLOCK).count().collect())
        offsets = accumulate(
            (sizes.get(block, 0) for block in range(len(self.borders) + 1)),
            initial=after,
        )
        row_in_block = row_number().over(
            Window.partitionBy(BLOCK).orderBy(self.column, *tie_breakers)
        )
        return blocks.withColumn(
            output_column,
            get(lit(np.fromiter(offsets, np.int64)), BLOCK) + row_in_block,
        ).drop(BLOCK)
