"""Candle services for multiple time frames that share a single read of their topic.

One stream parses the topic, quarantines invalid records and lands the trades in a directory with their per-product
watermarks. This is the only shuffle of the trades. Each time frame streams from that directory with its own checkpoint,
so it can be stopped, resumed or added later independently of the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.candles import get_product_watermarks
from tickloom.schemas import LONG, STRING, make_schema
from tickloom.settings import CandleSettings
from tickloom.sources.folders import Folder
from tickloom.sources.topics import LandedTrades, open_topic
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import runner
from tickloom.streaming.candle_service import CandleService
from tickloom.streaming.carry import StateStore
from tickloom.streaming.cursor import OFFSETS, LogCursor
from tickloom.streaming.steps import Step, make_stepwise_sink


class FrameServices:
    """Manages a consumer's landing stream and its candle services."""

    def __init__(self, spark: SparkSession, settings: CandleSettings):
        self.spark, self.settings = spark, settings
        self.warehouse = Warehouse(spark, settings.warehouse, settings.database)
        self._work_dir = (
            f"{self.warehouse.folder.path}/consumers/{settings.consumer}/landing"
        )
        self._topic = open_topic(settings.topic)
        self._trades = LandedTrades(
            Folder(spark, f"{self._work_dir}/trades").create().path
        )
        self._cursor = LogCursor(spark, self._topic, self._work_dir)
        self._carry = StateStore(
            spark,
            self._work_dir,
            offsets=OFFSETS,
            clocks=make_schema(product_id=STRING, timestamp_ms=LONG),
        )
        self.quarantine = self._cursor.quarantine

    def start_landing(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume reading the topic."""
        sink = make_stepwise_sink(
            self._land, self._carry, "log_offset", self.settings.rows_per_step
        )
        return runner.start(
            self._topic.stream(self.spark), sink, self._work_dir, interval
        )

    def start_frame(
        self, window_seconds: int, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the candle service for one time frame."""
        settings = replace(self.settings, window_seconds=window_seconds)
        work_dir = f"{self._work_dir}/{window_seconds}s"
        service = CandleService(
            self.spark,
            settings,
            self._trades,
            warehouse=self.warehouse,
            work_dir=work_dir,
        )
        return service.start(interval)

    def start(
        self, time_frames: Sequence[int], interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start all queries. Without an ``interval``, the landing stream finishes before the candle services start."""
        landing_query = self.start_landing(interval)
        if interval is None:
            runner.await_queries(landing_query)
        return [
            landing_query,
            *(self.start_frame(time_frame, interval) for time_frame in time_frames),
        ]

    def _land(self, step: Step) -> None:
        prior_watermarks = step.carried["clocks"]

        def publish(
            trades: DataFrame, watermarked_trades: DataFrame
        ) -> dict[str, DataFrame]:
            self._trades.publish(watermarked_trades, step.name)
            watermarks = get_product_watermarks(
                trades.select(*prior_watermarks.columns).unionByName(prior_watermarks)
            )
            return {"clocks": watermarks.toDF(*prior_watermarks.columns)}

        self._cursor.take_trades(
            step, prior_watermarks, self.settings.earliest_ms, publish
        )


def start_services(
    spark: SparkSession,
    settings: CandleSettings,
    time_frames: Sequence[int] | None,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start services for ``time_frames`` on a shared landing stream, or a single service from ``settings`` if None."""
    if time_frames is None:
        return [CandleService(spark, settings).start(interval)]
    return FrameServices(spark, settings).start(time_frames, interval)
