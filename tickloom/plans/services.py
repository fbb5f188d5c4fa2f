"""Jobs that run the streaming candle services until all available input is processed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.common import resolve_output_dir
from tickloom.plans.ingest import producer_settings
from tickloom.schemas import (
    CANDLE,
    FOUR_HOURS,
    HOUR,
    INDICATOR,
    INSERT_INDICATOR,
    MINUTE,
    TIME_FRAMES,
)
from tickloom.settings import CandleSettings
from tickloom.sources import layouts
from tickloom.sources.inputs import input_path, read_input, stream_input
from tickloom.sources.tables import Table
from tickloom.sources.topics import ArchiveLog
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.candle_service import CandleService, LiveCandleService
from tickloom.streaming.chain import run_pipeline
from tickloom.streaming.frames import FrameServices
from tickloom.streaming.insert_indicators import start_indicator_stream
from tickloom.streaming.runner import await_queries
from tickloom.streaming.shared_clock import start_global_watermark_service


def _topic_candle_settings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    consumer: str,
    window_seconds: int,
    **more,
) -> CandleSettings:
    topic_path = input_path(data_dir, "trade_topic")
    return CandleSettings(
        topic_path, consumer, window_seconds, resolve_output_dir(spark, out_dir), **more
    )


def candle_service_1m(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the trade topic into closed one-minute candles and store them."""
    service = CandleService(
        spark,
        _topic_candle_settings(
            spark, data_dir, out_dir, "candles", MINUTE, indicators=False
        ),
    )
    await_queries(service.start())
    return service.warehouse.candles.slice(MINUTE).read().select(*CANDLE.names)


def candle_service_all_frames(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_frames: Sequence[int] = TIME_FRAMES,
) -> DataFrame:
    """Run one candle service per time frame concurrently, sharing a source topic and an output table."""
    settings = _topic_candle_settings(
        spark, data_dir, out_dir, "candles", min(time_frames), indicators=False
    )
    services = FrameServices(spark, settings)
    await_queries(*services.start(time_frames))
    return services.warehouse.candles.read().select(*CANDLE.names)


def indicator_service_1h(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the trade topic into hourly candles and store them along with their indicator rows."""
    service = CandleService(
        spark, _topic_candle_settings(spark, data_dir, out_dir, "indicators", HOUR)
    )
    await_queries(service.start())
    return service.indicators.rows().select(*INDICATOR.names)


def indicator_service_warm_start(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the stored candles to seed the indicator history, then run the hourly service."""
    out_dir = resolve_output_dir(spark, out_dir)
    Warehouse(spark, out_dir).load_candles(
        read_input(spark, data_dir, "candle_inserts")
    )
    return indicator_service_1h(spark, data_dir, out_dir)


def feed_to_indicators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline: raw feed, trade topic, one-minute candles, indicator rows."""
    out_dir = resolve_output_dir(spark, out_dir)
    settings = producer_settings(data_dir, out_dir)
    run_pipeline(
        spark, settings, CandleSettings(settings.topic, "chain", MINUTE, out_dir)
    )
    return (
        Warehouse(spark, out_dir)
        .indicators.slice(MINUTE)
        .read()
        .select(*INDICATOR.names)
    )


def candles_stream_with_grace(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grace_seconds: int = 30,
) -> DataFrame:
    """Stream the archive into one-minute candles, routing trades that miss the grace period to a side output."""
    archive = ArchiveLog(input_path(data_dir, "trades"))
    settings = CandleSettings(
        archive.path,
        "grace",
        MINUTE,
        resolve_output_dir(spark, out_dir),
        grace_seconds=grace_seconds,
        indicators=False,
    )
    service = CandleService(spark, settings, log=archive, divert_late=True)
    await_queries(service.start())
    return service.warehouse.candles.slice(MINUTE).read().select(*CANDLE.names)


def candles_stream_shared_clock(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delay_seconds: int = 600,
) -> DataFrame:
    """Stream hourly candles with a global watermark, so that candles for idle products also close."""
    settings = _topic_candle_settings(
        spark,
        data_dir,
        out_dir,
        "candles",
        HOUR,
        grace_seconds=delay_seconds,
        indicators=False,
    )
    await_queries(start_global_watermark_service(spark, settings))
    return (
        Warehouse(spark, settings.warehouse)
        .candles.slice(HOUR)
        .read()
        .select(*CANDLE.names)
    )


def live_candles_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of four-hour candles, updating each product's open candle as trades arrive."""
    service = LiveCandleService(
        spark,
        _topic_candle_settings(
            spark, data_dir, out_dir, "live", FOUR_HOURS, indicators=False
        ),
    )
    await_queries(service.start())
    return service.live.read().select(*CANDLE.names, "is_closed")


def indicators_on_insert_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and store point-in-time indicators as of each candle insert."""
    out_dir = resolve_output_dir(spark, out_dir)
    table = Table(spark, f"{out_dir}/insert_indicators", layouts.INSERT_INDICATORS)
    inserts = stream_input(spark, data_dir, "candle_inserts")
    await_queries(
        start_indicator_stream(inserts, table, f"{out_dir}/loaders/insert_indicators")
    )
    return table.read().select(*INSERT_INDICATOR.names)
