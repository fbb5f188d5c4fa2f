"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.sources.inputs import INPUT_SCHEMAS, input_path

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return EPOCH + timedelta(seconds=seconds)


def make_arrow_table(schema: StructType, rows: Iterable[tuple | Mapping]) -> pa.Table:
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def append_input_file(
    data_dir: Path, table: str, rows: Iterable[tuple | Mapping] | pa.Table
) -> Path:
    """Atomically add a Parquet file to an input table, so a running stream never reads a partial file."""
    table_dir = Path(input_path(data_dir, table))
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(
        (
            rows
            if isinstance(rows, pa.Table)
            else make_arrow_table(INPUT_SCHEMAS[table], rows)
        ),
        table_dir / f".{name}",
    )
    return (table_dir / f".{name}").rename(table_dir / name)


def run_sql(data_dir: Path, statement: str) -> pa.Table:
    """Run DuckDB SQL against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(input_path(data_dir, table))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def records(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Convert a result to a list of dictionaries with timestamps in UTC."""
    if isinstance(result, list):
        return result
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_fields = [
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(utc_fields)).to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples, with nulls last."""
    rows = records(df.select(*columns))
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(value is None, value) for value in row],
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]


def _values_match(left: object, right: object, abs_tol: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=abs_tol)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected, abs_tol: float = 1e-12) -> None:
    """Assert that both results contain the same rows, ignoring order.

    Doubles are compared with a relative tolerance of 1e-9 because summation order can vary.
    """
    actual, expected = records(actual), records(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    columns = sorted(expected[0])
    assert sorted(actual[0]) == columns
    actual_rows, expected_rows = (
        sorted((tuple(row[name] for name in columns) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        differences = {
            name: pair
            for name, *pair in zip(columns, actual_row, expected_row)
            if not _values_match(*pair, abs_tol)
        }
        assert not differences, f"{differences} in {dict(zip(columns, expected_row))}"


def list_data_files(directory: Path | str) -> set[Path]:
    """Recursively list the non-hidden Parquet files under a directory."""
    root = Path(str(directory).removeprefix("file:"))
    relative_paths = (path.relative_to(root) for path in root.rglob("*.parquet"))
    return {
        root / path
        for path in relative_paths
        if not any(part[0] in "._" for part in path.parts)
    }
