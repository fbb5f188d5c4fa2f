"""Partitioned, sorted Parquet tables with one row per key and idempotent writes.

New keys are appended, so the cost of a typical load is proportional to its own size. A partition is rewritten
only when an existing row actually changes, using Spark's dynamic partition overwrite. The files are plain Parquet
and need no deduplication on read.

A table, or a single ``slice`` of it, supports only one writer at a time.
"""

from __future__ import annotations

import logging
import secrets
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    every,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from tickloom.schemas import BOOLEAN, TIMESTAMP, make_schema, require_schema
from tickloom.session import cached, empty_dataframe
from tickloom.sources.folders import Folder, OwnedFolder

_DELETE = "_delete"
_PARTITION = "_partition"
_STORED = "_stored"
_READY, _APPLIED = "_READY", "_APPLIED"
_WHOLE_TABLE = "all"

_log = logging.getLogger(__name__)


class WriteResult(NamedTuple):
    """Counts of the rows affected by a write."""

    added: int = 0
    replaced: int = 0
    deleted: int = 0


@dataclass(frozen=True)
class Layout:
    """A table's schema, key, partitioning and sort order.

    ``derived`` computes the columns of ``schema`` that the input does not supply. Rows with the same ``key`` must
    have the same values in ``partition_by`` and in ``range_column``, a timestamp or numeric column used to prune
    lookups of existing keys. If ``version`` is set, a row only replaces one with a lower version. ``hidden``
    columns are used only for partitioning and are dropped by ``Table.read``.
    """

    schema: StructType
    key: tuple[str, ...]
    partition_by: tuple[str, ...]
    sort_by: tuple[str, ...] = ()
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    range_column: str | None = None
    version: str | None = None
    hidden: tuple[str, ...] = ()

    @property
    def file_order(self) -> list[str]:
        """The sort columns within each file. The key columns are included to break ties."""
        return list(dict.fromkeys((*self.partition_by, *self.sort_by, *self.key)))

    def conform(self, df: DataFrame, *extra_cols: Column) -> DataFrame:
        """Validate the input schema and select the table's columns, followed by ``extra_cols``."""
        require_schema(
            df,
            StructType(
                [column for column in self.schema if column.name not in self.derived]
            ),
        )
        columns = [
            self.derived[name]().alias(name) if name in self.derived else name
            for name in self.schema.names
        ]
        return df.select(*columns, *extra_cols)

    def partition_name(self) -> Column:
        """Return a column with each row's relative partition path."""
        parts = [
            concat(lit(f"{name}="), col(name).cast("string"))
            for name in self.partition_by
        ]
        return concat_ws("/", *parts).alias(_PARTITION)


class Table:
    """A Parquet table whose directory is created if missing. New partitions are registered in ``catalog_name``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout,
        catalog_name: str | None = None,
        slice_value: object = None,
    ):
        self.spark = spark
        self.layout = layout
        self.catalog_name = catalog_name
        self.folder = Folder(spark, path).create()
        self._only = slice_value
        self._slice = (
            None if slice_value is None else f"{layout.partition_by[0]}={slice_value}"
        )

    def slice(self, value: object) -> Table:
        """Restrict the table to one value of the first partition column. Writes to different slices never conflict."""
        return Table(
            self.spark, self.folder.path, self.layout, self.catalog_name, value
        )

    def partitions(self) -> list[str]:
        """List the relative paths of the partition directories."""
        levels = [f"{name}=*" for name in self.layout.partition_by]
        return self.folder.find("/".join([self._slice or levels[0], *levels[1:]]))

    def read(self) -> DataFrame:
        """Read the table's current rows, without hidden columns."""
        return self._read_all().drop(*self.layout.hidden)

    def append(self, df: DataFrame, check_existing: bool = True) -> WriteResult:
        """Append the rows whose key is not in the table yet. Keys must be unique within ``df``.

        Set ``check_existing`` to False to skip the lookup when all keys are known to be new.
        """
        return self._load(df, self._unknown_keys if check_existing else None)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``. If interrupted, the call must be retried."""
        self._write(self.layout.conform(df), replace_partitions=True)

    def upsert(self, df: DataFrame, delete_when: Column | None = None) -> WriteResult:
        """Insert or update rows by key, and delete the keys of rows that match ``delete_when``.

        Keys must be unique within ``df``. A row with a null version replaces any existing row and inherits its
        version, so replaying old inserts does not revert the update.
        """
        if delete_when is not None and not self.catalog_name:
            raise ValueError("only a catalog table supports deletes")
        return self._load(df, self._differences, delete_when)

    def compact(self, small_file_bytes: int = 32 * 2**20) -> list[str]:
        """Compact the partitions where frequent loads have left multiple small files, and return their names."""
        self.recover()
        if not self.partitions():
            return []
        metadata = col("_metadata")
        small_files_df = self._read_all().filter(
            metadata["file_size"] < small_file_bytes
        )
        files = small_files_df.select(
            self.layout.partition_name(), metadata["file_name"]
        ).distinct()
        to_compact = sorted(
            row[_PARTITION]
            for row in files.groupBy(_PARTITION).count().filter("count > 1").collect()
        )
        if to_compact:
            self._complete(
                self._prepare(self._read(to_compact).withColumn(_DELETE, lit(False)))
            )
        return to_compact

    def recover(self) -> None:
        """Commit rewrites that an earlier run staged but did not finish. Runs before append, upsert and compact."""
        rewrites = self.folder / "_rewrites"
        pattern = (
            f"{{{_WHOLE_TABLE},{self._slice.replace('=', '-')}}}/*"
            if self._slice
            else "*/*"
        )
        for name in rewrites.marked(pattern, _READY):
            if not (rewrites / name / _APPLIED).exists():
                self._swap_in(rewrites / name)

    def _read_all(self) -> DataFrame:
        return self._read([self._slice or ""] if self.partitions() else [])

    def _read(self, partitions: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(self.layout.schema).option(
            "basePath", self.folder.path
        )
        if not partitions:
            return empty_dataframe(self.spark, self.layout.schema)
        return reader.parquet(
            *[f"{self.folder.path}/{name}" for name in partitions]
        ).select(*self.layout.schema.names)

    def _stored_near(self, source_df: DataFrame) -> DataFrame | None:
        """Return the existing rows that may share a key with ``source_df``, or None if ``source_df`` is empty."""
        column = self.layout.range_column
        is_timestamp = column and self.layout.schema[column].dataType == TIMESTAMP
        value = (
            unix_micros(column)
            if is_timestamp
            else col(column) if column else lit(None)
        )
        # Safe to collect: one row per partition, so the size depends on the date range, not on the input row count.
        stats_df = source_df.groupBy(self.layout.partition_name()).agg(
            F.min(value), F.max(value), every(value.isNotNull())
        )
        partition_stats = stats_df.collect()
        if not partition_stats:
            return None
        names, mins, maxes, non_null = zip(*partition_stats)
        target_df = self._read(sorted(set(names).intersection(self.partitions())))
        to_literal = (
            (lambda number: timestamp_micros(lit(number))) if is_timestamp else lit
        )
        return (
            target_df.filter(
                col(column).between(to_literal(min(mins)), to_literal(max(maxes)))
            )
            if all(non_null)
            else target_df
        )

    def _load(
        self,
        df: DataFrame,
        get_changes: Callable[[DataFrame, DataFrame], DataFrame] | None,
        delete_when: Column | None = None,
    ) -> WriteResult:
        """Apply the changes from ``get_changes(source_df, target_df)``, which flags those affecting existing rows."""
        self.recover()
        result, staging_dir = WriteResult(), None
        source_df = self.layout.conform(
            df, lit(delete_when).eqNullSafe(True).alias(_DELETE)
        )
        if not self.partitions():
            # Initial load: evaluate the input once by writing it directly, then count from the Parquet footers.
            self._write(source_df.filter(~col(_DELETE)))
            result = WriteResult(added=self.read().count())
        else:
            with cached(source_df):
                if get_changes is None:
                    result, staging_dir = self._apply(
                        source_df.withColumn(_STORED, lit(False))
                    )
                elif (target_df := self._stored_near(source_df)) is not None:
                    with cached(get_changes(source_df, target_df)) as changes:
                        result, staging_dir = self._apply(changes)
        self._complete(staging_dir)
        _log.info("%s: %s", self.folder.path, result)
        return result

    def _unknown_keys(self, source_df: DataFrame, target_df: DataFrame) -> DataFrame:
        join_condition = [
            source_df[name].eqNullSafe(target_df[name]) for name in self.layout.key
        ]
        return source_df.join(target_df, join_condition, "left_anti").withColumn(
            _STORED, lit(False)
        )

    def _differences(self, source_df: DataFrame, target_df: DataFrame) -> DataFrame:
        row = struct(*self.layout.schema.names)
        old_row = col(_STORED)
        version = self.layout.version
        joined = source_df.join(
            target_df.select(*self.layout.key, row.alias(_STORED)),
            list(self.layout.key),
            "left",
        )
        if version:
            joined = joined.filter(
                ~(col(version) <= old_row[version]).eqNullSafe(True) | col(_DELETE)
            )
            joined = joined.withColumn(version, coalesce(version, old_row[version]))
        is_changed = when(col(_DELETE), old_row.isNotNull()).otherwise(
            ~row.eqNullSafe(old_row)
        )
        return joined.filter(is_changed).withColumn(_STORED, old_row.isNotNull())

    def _apply(self, changes: DataFrame) -> tuple[WriteResult, OwnedFolder | None]:
        """Append to insert-only partitions, and stage a rewrite of those with updates or deletes."""
        partition = self.layout.partition_name()
        is_matched = col(_STORED)
        aggs = [
            count_if(condition)
            for condition in (~is_matched, is_matched & ~col(_DELETE), col(_DELETE))
        ]
        counts = {
            name: WriteResult(*values)
            for name, *values in changes.groupBy(partition).agg(*aggs).collect()
        }
        to_rewrite = sorted(
            name for name, count in counts.items() if count.replaced or count.deleted
        )
        staging_dir = None
        if to_rewrite:
            changed_df = changes.filter(partition.isin(to_rewrite))
            unchanged_df = self._read(to_rewrite).join(
                changed_df.filter(is_matched), list(self.layout.key), "left_anti"
            )
            staging_dir = self._prepare(
                unchanged_df.withColumn(_DELETE, lit(False)).unionByName(
                    changed_df.drop(_STORED)
                )
            )
        if len(to_rewrite) < len(counts):
            self._write(changes.filter(~partition.isin(to_rewrite)))
        return WriteResult(*map(sum, zip(*counts.values()))), staging_dir

    def _prepare(self, df: DataFrame) -> OwnedFolder:
        """Stage the new contents of whole partitions so that an interrupted overwrite can be recovered."""
        staging_dir = OwnedFolder(
            self.folder / "_rewrites" / (self._slice or _WHOLE_TABLE).replace("=", "-")
        )
        df.write.parquet(staging_dir.path)
        staging_dir.mark(_READY)
        return staging_dir

    def _complete(self, staging_dir: OwnedFolder | None) -> None:
        if staging_dir:
            self._swap_in(staging_dir)
            staging_dir.remove()

    def _swap_in(self, staging_dir: Folder) -> None:
        df = self.spark.read.schema(
            make_schema(self.layout.schema, **{_DELETE: BOOLEAN})
        ).parquet(staging_dir.path)
        self._write(df.filter(~col(_DELETE)), replace_partitions=True)
        if self.catalog_name:
            # Dynamic overwrite skips partitions with no remaining rows, so truncate those explicitly.
            delete_flags = df.groupBy(self.layout.partition_name()).agg(
                every(_DELETE).alias(_DELETE)
            )
            columns = ", ".join(
                name
                for name in self.layout.schema.names
                if name not in self.layout.partition_by
            )
            for name, _ in delete_flags.filter(_DELETE).collect():
                target = f"{self.catalog_name} PARTITION ({name.replace('/', ', ')})"
                self.spark.sql(
                    f"INSERT OVERWRITE {target} SELECT {columns} FROM {{none}}",
                    none=df.limit(0),
                )
        staging_dir.mark(_APPLIED)

    def _write(self, df: DataFrame, replace_partitions: bool = False) -> None:
        """Write sorted, evenly sized files, distributing even a single month or symbol across all tasks.

        Adaptive query execution sizes the files from shuffle statistics. Without it, range partitioning is used,
        which needs an extra sampling pass.
        """
        existing = set(self.partitions())
        target = self.folder
        partition_by = self.layout.partition_by
        sort_cols = self.layout.file_order
        df = df.select(*self.layout.schema.names)
        if self._slice:
            in_slice = col(partition_by[0]) == lit(self._only)
            df = df.filter(
                assert_true(in_slice, f"row outside of {self._slice}").isNull()
            ).drop(partition_by[0])
            target = self.folder / self._slice
            partition_by = partition_by[1:]
            sort_cols = sort_cols[1:]
        aqe_enabled = (
            df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
        )
        repartitioned_df = (
            df.hint("rebalance", *partition_by)
            if aqe_enabled
            else df.repartitionByRange(*sort_cols)
        )
        (
            repartitioned_df.sortWithinPartitions(*sort_cols)
            .write.mode("overwrite" if replace_partitions else "append")
            .option("partitionOverwriteMode", "dynamic")
            # Give each write its own temporary directory so it never commits files left by a killed job.
            .option("mapreduce.job.application.attempt.id", secrets.randbits(30))
            .partitionBy(*partition_by)
            .parquet(target.path)
        )
        if self.catalog_name:
            new_specs = [
                f"PARTITION ({name.replace('/', ', ')})"
                for name in self.partitions()
                if name not in existing
            ]
            if new_specs:
                self.spark.sql(
                    f"ALTER TABLE {self.catalog_name} ADD IF NOT EXISTS {' '.join(new_specs)}"
                )
            self.spark.catalog.refreshTable(self.catalog_name)
