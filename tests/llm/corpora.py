"""Helpers for building small synthetic corpora and computing expected results in plain Python."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import make_dataframe

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "variant",
    "start",
    "block",
    "seed",
    "path",
    "slot",
    "size",
    "features",
    "_found_0",
    "_salt_0",
    "a.b c",
)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return make_dataframe(spark, StructType.fromDDL(schema), rows)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id`` and ``text``, with extra columns to expose name collisions."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    ).repartition(3)


def preserves_extra_columns(rows: Sequence, but: Sequence[str] = ()) -> bool:
    return all(
        row[name] == "extra"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in but
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: random.Random, n_words: int, vocab_size: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def to_sorted_tuples(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def run_corpus_sql(data_dir: Path, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark", "labels"):
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        return connection.sql(query).to_arrow_table()
