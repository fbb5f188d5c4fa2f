"""End-to-end pipeline that runs the producer and candle services, from the raw feed to stored indicator rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from tickloom.functions.clock import FIRST_EPOCH_MS
from tickloom.settings import CandleSettings, ProducerSettings
from tickloom.streaming.frames import start_services
from tickloom.streaming.producer import TradeProducer
from tickloom.streaming.runner import await_queries


def run_pipeline(
    spark: SparkSession,
    producer_settings: ProducerSettings,
    candle_settings: CandleSettings,
    time_frames: Sequence[int] | None = None,
    trigger_interval: str | None = None,
) -> None:
    """Run both stages concurrently if ``trigger_interval`` is set, otherwise sequentially over the available data.

    The stages share only the topic and checkpoint independently, so either can be stopped and resumed. The producer
    has already validated trade timestamps, so the services accept all of them, including those before 1970.
    """
    if producer_settings.topic != candle_settings.topic:
        raise ValueError(
            "the candle services must read the topic that the producer writes"
        )
    producer_query = TradeProducer(spark, producer_settings).start(trigger_interval)
    if trigger_interval is None:
        await_queries(producer_query)
    await_queries(
        producer_query,
        *start_services(
            spark,
            replace(candle_settings, earliest_ms=FIRST_EPOCH_MS),
            time_frames,
            trigger_interval,
        ),
    )
