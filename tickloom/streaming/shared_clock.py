"""Aggregate candles using Spark's global watermark, so that candles also close for inactive products.

The trade-off is that a product's trades are dropped if they lag the others by more than the allowed delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis, window
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.candles import (
    trades_to_partial_candles,
    candle_merge_aggregates,
)
from tickloom.operators.trades import filter_accepted, log_sort_key
from tickloom.schemas import CANDLE_VALUES
from tickloom.settings import CandleSettings
from tickloom.sources.topics import open_topic
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import runner


def watermarked_candles(
    trades: DataFrame, time_frame: int, delay_seconds: int
) -> DataFrame:
    """Aggregate a trade stream into candles, emitting each once the latest trade is ``delay_seconds`` past its end."""
    windowed = (
        trades.withColumn("event_time", timestamp_millis("timestamp_ms"))
        .withWatermark("event_time", f"{delay_seconds} seconds")
        .withColumn("window", window("event_time", f"{time_frame} seconds"))
    )
    aggregates = candle_merge_aggregates()
    # Deduplicate redeliveries by window: using event time would drop late trades for windows that are still open.
    return (
        trades_to_partial_candles(windowed, "window")
        .dropDuplicates(["window", "first_arrival"])
        .groupBy("symbol", "window")
        .agg(*[aggregates[name].alias(name) for name in CANDLE_VALUES])
        .select(
            "symbol",
            lit(time_frame).alias("time_frame"),
            col("window.start").alias("time"),
            *CANDLE_VALUES,
        )
    )


def start_global_watermark_service(
    spark: SparkSession, settings: CandleSettings, interval: str | None = None
) -> StreamingQuery:
    """Start or resume a service that stores watermarked candles. ``grace_seconds`` is the watermark delay."""
    if settings.indicators:
        raise ValueError(
            "this service writes no indicators; set indicators to false and backfill them"
        )
    topic = open_topic(settings.topic)
    time_frame = settings.window_seconds
    warehouse = Warehouse(spark, settings.warehouse, settings.database)
    trades = filter_accepted(
        topic.decode(topic.stream(spark), settings.earliest_ms)
    ).withColumn("arrival_seq", log_sort_key())
    writer_id = f"{settings.consumer}+shared-clock"
    return runner.start(
        watermarked_candles(trades, time_frame, settings.grace_seconds),
        runner.make_stateful_sink(
            spark,
            lambda candles: warehouse.store_candles(candles, time_frame, writer_id),
        ),
        f"{warehouse.folder.path}/consumers/{settings.consumer}/{time_frame}s-shared-clock",
        interval,
    )
