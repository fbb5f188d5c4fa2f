"""Consume the signal and fill streams and maintain a table matching each signal to its subsequent fills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import floor_div
from tickloom.functions.keys import composite_sort_key
from tickloom.operators.fills import filter_valid_fills
from tickloom.operators.signals import match_fills
from tickloom.session import cached
from tickloom.sources import layouts
from tickloom.sources.tables import Table
from tickloom.streaming.originals import start_dedup_stream

_SIGNAL_COLUMNS = ["signal_id", "symbol", "time"]


class SignalFillMatcher:
    """Upserts ``matches`` by ``signal_id``, regardless of late data or how the streams interleave.

    A stream-stream join would need a watermark and would pair every signal with every nearby fill.
    Instead, fills are persisted and each batch recomputes only the signals close in time to its rows.
    """

    def __init__(
        self,
        signals: DataFrame,
        fills: DataFrame,
        work_dir: str,
        within_seconds: int = 300,
    ):
        self.spark = signals.sparkSession
        self.work_dir = work_dir
        self.within_seconds = within_seconds
        self._signal_stream = signals
        self._fill_stream = fills
        self.matches = Table(self.spark, f"{work_dir}/matches", layouts.SIGNAL_MATCHES)
        self._fills = Table(self.spark, f"{work_dir}/fills", layouts.VALID_FILLS)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Signals and fills are deduplicated, keeping the first insert of each."""
        signals = self._signal_stream.select(
            "insert_seq", *_SIGNAL_COLUMNS, lit(0).alias("stream")
        )
        fills = self._fill_stream.drop("order_id").withColumn("stream", lit(1))
        inserts = signals.unionByName(fills, allowMissingColumns=True)
        dedup_key = struct("signal_id", "exec_id")
        sort_key = composite_sort_key("insert_seq", "stream")
        return start_dedup_stream(
            inserts, dedup_key, sort_key, self._store, self.work_dir, interval
        )

    def _store(self, batch: DataFrame, may_be_replayed: bool) -> None:
        with cached(batch):
            self._fills.append(
                filter_valid_fills(batch.filter("exec_id IS NOT NULL")), may_be_replayed
            )
            self._update(batch)

    def _update(self, batch: DataFrame) -> None:
        first_us, last_us = batch.agg(
            unix_micros(F.min("time")), unix_micros(F.max("time"))
        ).first()
        if first_us is None:
            return
        window_us = self.within_seconds * 1_000_000
        time_bucket = floor_div(unix_micros("time"), window_us)
        affected_buckets = batch.select("symbol", time_bucket.alias("slot")).distinct()

        def read_nearby_rows(table: Table, buckets_ahead: int) -> DataFrame:
            """Read stored rows from one match window before the batch's rows to ``buckets_ahead`` windows after."""
            stored = layouts.filter_time_range(
                table.read(), first_us - window_us, last_us + buckets_ahead * window_us
            )
            buckets = affected_buckets.withColumn(
                "slot", explode(sequence(col("slot") - 1, col("slot") + buckets_ahead))
            )
            return stored.withColumn("slot", time_bucket).join(
                buckets, ["symbol", "slot"], "semi"
            )

        new_signals = batch.filter("signal_id IS NOT NULL").select(*_SIGNAL_COLUMNS)
        signals = (
            read_nearby_rows(self.matches, 0)
            .select(*_SIGNAL_COLUMNS)
            .unionByName(new_signals)
            .distinct()
        )
        self.matches.upsert(
            match_fills(signals, read_nearby_rows(self._fills, 1), self.within_seconds)
        )
