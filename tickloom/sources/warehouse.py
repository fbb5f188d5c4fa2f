"""The warehouse: a database of five month-partitioned tables and the loads that populate them."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, unix_micros

from tickloom.functions.checks import first_matching_label
from tickloom.functions.formulas import FAST_PERIODS, PERIODS, SLOW_PERIODS
from tickloom.operators.candle_health import UINT16_OVERFLOW_DAY, repair_daily_candles
from tickloom.operators.cuts import RangeBounds
from tickloom.operators.indicators import build_indicator_rows, series_indicators
from tickloom.operators.time_blocks import with_skew_splits
from tickloom.operators.trades import filter_accepted, filter_rejected
from tickloom.operators.versions import is_finite_candle, keep_last_insert
from tickloom.schemas import (
    CANDLE,
    CANDLE_INSERT,
    CANDLE_KEY,
    DAY,
    SIGNAL,
    require_schema,
)
from tickloom.session import run_in_parallel, materialized, staged
from tickloom.sources import layouts
from tickloom.sources.folders import Folder
from tickloom.sources.tables import Layout, Table, WriteResult

TABLES = {
    "candles": layouts.CANDLES,
    "indicators": layouts.INDICATORS,
    "signals": layouts.SIGNALS,
    "executions": layouts.EXECUTIONS,
    "positions_daily": layouts.POSITIONS_DAILY,
}
# The large tables that receive updates.
_SUBPARTITIONED_TABLES = ("candles", "indicators")


class Warehouse:
    """Opens the warehouse at ``location``, creating the database and any missing tables.

    The tables are also registered in the session's catalog, as ``<database>.candles`` and so on. If ``database``
    is omitted, the name is derived from the location.

    ``parts`` subdivides the monthly partitions of candles and indicators. It is fixed when the warehouse is
    created; choose it so that a subpartition of the one-minute time frame holds a few gigabytes at most.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        parts: layouts.Parts | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.database = (
            database
            or "market_" + hashlib.sha256(self.folder.path.encode()).hexdigest()[:12]
        )
        self._create_database()
        self.parts = self._settle(parts)
        self._opening = uuid.uuid4().hex
        self.tables = {
            name: self._create_table(
                name,
                self.parts.divide(layout) if name in _SUBPARTITIONED_TABLES else layout,
            )
            for name, layout in TABLES.items()
        }
        (
            self.candles,
            self.indicators,
            self.signals,
            self.executions,
            self.positions_daily,
        ) = self.tables.values()

    def _create_database(self) -> None:
        if not re.fullmatch(r"\w+", self.database, re.ASCII):
            raise ValueError(
                f"a database name holds only letters, digits and '_', not {self.database!r}"
            )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quote_sql_literal(self.folder.path)}"
        )
        db_info = dict(self.spark.sql(f"DESCRIBE DATABASE {self.database}").collect())
        if Folder(self.spark, unquote(db_info["Location"])).path != self.folder.path:
            raise ValueError(
                f"database {self.database} already exists at {db_info['Location']}"
            )

    def _settle(self, requested: layouts.Parts | None) -> layouts.Parts:
        if not self.folder.find("_parts-*") and self.folder.find(
            f"{{{','.join(_SUBPARTITIONED_TABLES)}}}/*/*/*.parquet"
        ):
            raise ValueError(
                f"the months of {self.folder.path} have no parts; load its tables into a new warehouse"
            )
        candidate = requested or layouts.Parts()
        parts = layouts.Parts(
            *map(
                int,
                self.folder.settle(
                    "parts", f"{candidate.days}x{candidate.buckets}"
                ).split("x"),
            )
        )
        if requested not in (None, parts):
            raise ValueError(f"{self.folder.path} was created with {parts}")
        return parts

    def _create_table(self, name: str, layout: Layout) -> Table:
        table = Table(
            self.spark, f"{self.folder.path}/{name}", layout, f"{self.database}.{name}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table.catalog_name} ({layout.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({', '.join(layout.partition_by)}) LOCATION {_quote_sql_literal(table.folder.path)}"
        )
        if table.partitions():
            self.spark.catalog.recoverPartitions(table.catalog_name)
        return table

    def side_table(self, name: str, layout: Layout) -> Table:
        """Open an auxiliary, non-catalog table in the warehouse directory, such as a quarantine table."""
        return Table(self.spark, f"{self.folder.path}/{name}", layout)

    def _announce_write(
        self, time_frame: int | None = None, consumer: str | None = None
    ) -> None:
        """Create a marker file before modifying candles: one per load, or one per service run."""
        name = f"{consumer}.{self._opening}" if consumer else uuid.uuid4().hex
        (self.folder / "_candle_writes" / (time_frame or "all")).create().mark(name)

    def writes_by_others(self, time_frame: int, consumer: str) -> int:
        """Count other writers' markers. An increase means they may have changed this time frame's candles."""
        markers = (self.folder / "_candle_writes").find(f"{{all,{time_frame}}}/*")
        return sum(f"/{consumer}." not in marker for marker in markers)

    def current_indicators(
        self,
        symbol: str,
        time_frame: int,
        periods: int = PERIODS,
        fast: int = FAST_PERIODS,
        slow: int = SLOW_PERIODS,
    ) -> Row:
        """Return ``candle_count``, ``atr``, ``rsi``, ``sma``, ``ema`` and ``macd`` as of a series' latest candle."""
        candles = self.candles.slice(time_frame).read()
        return series_indicators(
            candles, symbol, time_frame, periods, fast, slow
        ).first()

    def load_candles(self, inserts: DataFrame) -> WriteResult:
        """Upsert a batch from the candle insert log. Incomplete and non-finite rows are quarantined."""
        require_schema(inserts, CANDLE_INSERT)
        has_nulls = expr(" OR ".join(f"{name} IS NULL" for name in CANDLE_INSERT.names))
        rejection_rules = {"incomplete": has_nulls, "non_finite": ~is_finite_candle()}
        validated_df = inserts.withColumn(
            "reason", first_matching_label(rejection_rules)
        )
        quarantine = self.side_table("quarantine/candles", layouts.CANDLE_QUARANTINE)
        self._announce_write()
        _, result = run_in_parallel(
            self.spark,
            lambda: quarantine.append(filter_rejected(validated_df)),
            lambda: self.candles.upsert(
                keep_last_insert(filter_accepted(validated_df), CANDLE_KEY)
            ),
        )
        return result

    def store_candles(
        self,
        candles: DataFrame,
        time_frame: int | None = None,
        consumer: str | None = None,
    ) -> WriteResult:
        """Upsert computed candles by key.

        Passing ``time_frame`` restricts the write to that time frame, so others can be written concurrently.
        A service passes its ``consumer`` to distinguish its own writes from those of other writers.
        """
        self._announce_write(time_frame, consumer)
        table = self.candles if time_frame is None else self.candles.slice(time_frame)
        return table.upsert(
            candles.select(*CANDLE.names, lit(None).cast("long").alias("insert_seq"))
        )

    def load_positions(self, inserts: DataFrame) -> WriteResult:
        """Upsert a batch from the position insert log, keeping the latest insert for each date."""
        return self.positions_daily.upsert(keep_last_insert(inserts, ["date"]))

    def store_signals(self, signals: DataFrame) -> WriteResult:
        """Append signals with a new ``signal_id``, continuing the existing ``insert_seq`` in time order."""
        existing_df = self.signals.read()
        new_df = signals.select(*SIGNAL.names).join(
            existing_df, "signal_id", "left_anti"
        )
        with staged(new_df.withColumn("time_us", unix_micros("time"))) as staged_df:
            max_seq = existing_df.agg(F.max("insert_seq")).first()[0] or 0
            bounds = RangeBounds.measure(staged_df, "time_us")
            return self.signals.append(
                bounds.row_numbers(staged_df, "insert_seq", "signal_id", after=max_seq)
            )

    def backfill_indicators(self) -> WriteResult:
        """Append the missing indicator rows for all eligible stored candles."""
        self.candles.recover()
        return self.indicators.append(
            build_indicator_rows(with_skew_splits(self.candles.read()))
        )

    def revise_indicators(self, revisions: DataFrame) -> WriteResult:
        """Apply revisions whose ``action`` is 'upsert' or 'delete', leaving other stored rows unchanged."""
        return self.indicators.upsert(revisions, delete_when=col("action") == "delete")

    def repair_daily_frame(self) -> DataFrame:
        """Relabel daily candles whose ``time_frame`` was truncated to 16 bits, and return all daily candles."""
        self.candles.recover()
        existing_df = (
            self.candles.slice(DAY)
            .read()
            .unionByName(self.candles.slice(UINT16_OVERFLOW_DAY).read())
        )
        daily_df = materialized(repair_daily_candles(existing_df), "repaired-days")
        is_mislabelled = col("time_frame") == UINT16_OVERFLOW_DAY
        changes = daily_df.filter("relabelled").unionByName(
            existing_df.filter(is_mislabelled), allowMissingColumns=True
        )
        self._announce_write()
        self.candles.upsert(changes, delete_when=is_mislabelled)
        return daily_df

    def summary(self, table_names: Sequence[str] = tuple(TABLES)) -> DataFrame:
        """Return each table's row count and month coverage."""
        summaries = [
            self.tables[name]
            .read()
            .groupBy("yyyymm")
            .count()
            .agg(
                lit(name).alias("table_name"),
                coalesce(F.sum("count"), lit(0)).alias("row_count"),
                count("*").alias("month_count"),
                F.min("yyyymm").alias("first_month"),
                F.max("yyyymm").alias("last_month"),
            )
            for name in table_names
        ]
        return reduce(DataFrame.unionByName, summaries)


def _quote_sql_literal(text: str) -> str:
    """Quote text as a SQL string literal, for clauses that do not support parameter markers."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
