"""The candle service: aggregates a trade stream into closed candles and their indicator rows.

Each product has its own watermark (see ``tickloom.operators.lateness``). A micro-batch is aggregated with the same
operators as an archive and merged with the previous batch's open candles, so the output does not depend on batch
boundaries.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from tickloom.operators.candles import (
    trades_to_partial_candles,
    partial_candles_to_trades,
    mark_closed,
    merge_partial_candles,
    get_product_watermarks,
)
from tickloom.operators.lateness import is_late
from tickloom.operators.trades import log_sort_key
from tickloom.schemas import CANDLE, LOG_POSITION, LONG, make_schema
from tickloom.session import run_in_parallel, staged
from tickloom.settings import CandleSettings
from tickloom.sources import layouts
from tickloom.sources.tables import Table
from tickloom.sources.topics import TradeLog, open_topic
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import runner
from tickloom.streaming.carry import StateStore
from tickloom.streaming.cursor import OFFSETS, LogCursor
from tickloom.streaming.history import HISTORY_SCHEMAS, IndicatorWriter
from tickloom.streaming.steps import Step, make_stepwise_sink

_ARRIVAL_TYPE = DecimalType(31, 0)
# State schema for open candles. Each product's latest open candle also holds its watermark.
_OPEN_CANDLE = make_schema(
    CANDLE, first_arrival=_ARRIVAL_TYPE, last_arrival=_ARRIVAL_TYPE, newest_ms=LONG
)


class CandleService:
    """Aggregates a trade log into warehouse candles for a single time frame.

    Invalid records, and records that arrive behind the consumed offset, go to ``quarantine``. With
    ``divert_late``, trades that arrive for a closed window go to ``late_trades`` instead of being dropped. ``log``,
    ``warehouse`` and ``work_dir`` override the defaults derived from the settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: CandleSettings,
        log: TradeLog | None = None,
        divert_late: bool = False,
        warehouse: Warehouse | None = None,
        work_dir: str | None = None,
    ):
        time_frame = settings.window_seconds
        consumer = settings.consumer
        self.spark, self.settings = spark, settings
        self.log = log or open_topic(settings.topic)
        self.warehouse = warehouse or Warehouse(
            spark, settings.warehouse, settings.database
        )
        self.work_dir = work_dir = (
            work_dir
            or f"{self.warehouse.folder.path}/consumers/{consumer}/{time_frame}s"
        )
        self.late_trades = (
            Table(spark, f"{work_dir}/late", layouts.LATE_TRADES)
            if divert_late
            else None
        )
        self.indicators = (
            IndicatorWriter(self.warehouse, time_frame, consumer, work_dir)
            if settings.indicators
            else None
        )
        self._carry = StateStore(
            spark,
            work_dir,
            offsets=OFFSETS,
            forming=_OPEN_CANDLE,
            **(HISTORY_SCHEMAS if self.indicators else {}),
        )
        self._cursor = LogCursor(spark, self.log, work_dir)
        self.quarantine = self._cursor.quarantine

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger_interval``, it stops after processing the available data."""
        sink = make_stepwise_sink(
            self._process, self._carry, "log_offset", self.settings.rows_per_step
        )
        return runner.start(
            self.log.stream(self.spark), sink, self.work_dir, trigger_interval
        )

    def store(self, candles: DataFrame) -> None:
        """Write a batch's finalized (``is_closed``) candles to the warehouse."""
        self.warehouse.store_candles(
            candles.filter("is_closed"),
            self.settings.window_seconds,
            self.settings.consumer,
        )

    def _process(self, step: Step) -> None:
        """Process one step. Writes are idempotent and state is saved last, so a failed step is safe to retry."""
        open_candles = step.carried["forming"]
        prior_trades = partial_candles_to_trades(open_candles).select(
            "product_id", "timestamp_ms"
        )

        def aggregate_and_publish(
            trades: DataFrame, watermarked_trades: DataFrame
        ) -> dict[str, DataFrame]:
            watermarks = get_product_watermarks(
                trades.select(*prior_trades.columns).unionByName(prior_trades)
            )
            return self._publish(
                self._fold(watermarked_trades, watermarks, open_candles), step, stack
            )

        with ExitStack() as stack:
            self._cursor.take_trades(
                step, prior_trades, self.settings.earliest_ms, aggregate_and_publish
            )

    def _fold(
        self,
        watermarked_trades: DataFrame,
        watermarks: DataFrame,
        open_candles: DataFrame,
    ) -> DataFrame:
        """Aggregate a batch's trades, merge them with the open candles and add ``is_closed``.

        Late trades that are to be diverted go through the same aggregation, grouped by log position so that each
        remains a separate row. This avoids sorting the batch a second time.
        """
        time_frame = self.settings.window_seconds
        grace_seconds = self.settings.grace_seconds
        is_late_trade = is_late(time_frame, grace_seconds)
        trades = (
            (
                watermarked_trades
                if self.late_trades
                else watermarked_trades.filter(~is_late_trade)
            )
            .withColumns({"arrival_seq": log_sort_key(), "time_frame": lit(time_frame)})
            .withColumns(
                {name: when(is_late_trade, col(name)) for name in LOG_POSITION}
            )
        )
        partials = trades_to_partial_candles(
            trades, "time_frame", *LOG_POSITION
        ).unionByName(open_candles.drop("time"), True)
        return mark_closed(
            merge_partial_candles(partials, apart_by=LOG_POSITION),
            watermarks,
            [time_frame],
            grace_seconds,
        )

    def _publish(
        self, aggregated_df: DataFrame, step: Step, stack: ExitStack
    ) -> dict[str, DataFrame]:
        """Write candles before indicators so they survive an indicator failure, and return the updated state."""
        aggregated_df = stack.enter_context(staged(aggregated_df))
        candles = aggregated_df.filter("log_offset IS NULL")
        closed_candles = candles.filter("is_closed")
        history = self.indicators.recall(step.carried, stack) if self.indicators else {}
        writes = [lambda: self.store(candles)]
        if self.late_trades:
            writes.append(
                lambda: self.late_trades.append(
                    partial_candles_to_trades(
                        aggregated_df.filter("log_offset IS NOT NULL")
                    )
                )
            )
        if self.indicators:
            writes.append(
                lambda: self.indicators.closed_keys.add(
                    closed_candles, step.upper_bound
                )
            )
        run_in_parallel(self.spark, *writes)
        if self.indicators:
            history = self.indicators.update(closed_candles, history)
        return {"forming": candles.filter("NOT is_closed"), **history}


class LiveCandleService(CandleService):
    """A candle service that writes both open and closed candles to the ``live`` table."""

    def __init__(self, spark: SparkSession, settings: CandleSettings, **options):
        if settings.indicators:
            raise ValueError(
                "the live table has no indicators; set indicators to false"
            )
        super().__init__(spark, settings, **options)
        self.live = self.warehouse.side_table(
            "live_candles", layouts.LIVE_CANDLES
        ).slice(settings.window_seconds)

    def store(self, candles: DataFrame) -> None:
        """Append closed candles, which are immutable, and overwrite only the partition of open candles."""
        self.live.append(candles.filter("is_closed"))
        self.live.replace_partitions(candles.filter("NOT is_closed"))
