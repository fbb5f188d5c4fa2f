"""Join, sampling and intermediate table helpers shared by the corpus operators."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, shiftrightunsigned, struct, xxhash64

from tickloom.llm.columns import text_variant_hash
from tickloom.session import materialized, preferring, staged

NUM_SALTS = 1024


def unique_column_name(prefix: str, *dfs: DataFrame) -> str:
    """Generate a column name that does not collide with any column in the given DataFrames."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    return next(
        name
        for suffix in itertools.count()
        if (name := f"_{prefix}_{suffix}") not in existing_names
    )


def deterministic_salt(*salt_by: Column | str) -> Column:
    """Hash the columns to one of ``NUM_SALTS`` values. Depends only on row content, so is stable on task retry."""
    return pmod(xxhash64(*salt_by), lit(NUM_SALTS)).cast("int")


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Perform a salted inner or left join that tolerates heavy key skew in ``skewed_df``.

    Rows are salted by a hash of ``salt_by``. Each ``lookup_df`` row is replicated only to the salts that occur for its
    join key, so rare keys incur no extra cost and hot keys need not be known in advance.
    """
    salt_col = unique_column_name("salt", skewed_df, lookup_df)
    salted_df = skewed_df.withColumn(salt_col, deterministic_salt(*salt_by))
    replicated_df = (
        salted_df.select(*join_keys, salt_col)
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(replicated_df, [*join_keys, salt_col], how).drop(salt_col)


def join_document_results(
    docs_df: DataFrame,
    results_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``results_df`` to the documents on ``doc_id`` and ``variant``, and add columns derived from it.

    ``build_columns`` receives the matching row as a struct, or null if there is none. Results grow with the corpus, so
    they are never broadcast; a shuffle hash join avoids sorting the document texts.
    """
    result_col = unique_column_name("found", docs_df)
    result = col(result_col)
    join_condition = col("doc_id").eqNullSafe(result["doc_id"]) & (
        text_variant_hash() == result["variant"]
    )
    joined_df = docs_df.join(
        results_df.select(struct("*").alias(result_col)).hint("shuffle_hash"),
        join_condition,
        "left",
    )
    return joined_df.withColumns(build_columns(result)).drop(result_col)


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in ``[0, 1)``."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def sampling_fraction(max_rows: int, n_rows: int) -> float:
    """Return a sampling fraction that yields at least ``max_rows`` rows with very high probability."""
    return (max_rows + 6 * max_rows**0.5 + 20) / max(n_rows, 1)


def bounded_sample(
    df: DataFrame, key_cols: Sequence[Column | str], max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``key_cols``, prefiltering before they reach a single task."""
    return (
        df.filter(hash_uniform(*key_cols) < sampling_fraction(max_rows, df.count()))
        .orderBy(hash_uniform(*key_cols))
        .limit(max_rows)
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files as soon as a write finishes instead of waiting for garbage collection."""
    return preferring(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in shared scratch space. The table is retained because the returned DataFrame reads it."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialized(df, label)


class Workspace(ExitStack):
    """Context manager for intermediate tables in shared scratch space, which are deleted on exit."""

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to an intermediate table and read it back."""
        with eager_shuffle_cleanup(df.sparkSession):
            return self.enter_context(staged(df))
