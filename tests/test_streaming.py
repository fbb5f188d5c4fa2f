"""Streaming jobs produce the same tables regardless of batch boundaries, restarts and failures."""

import json
import os
import random
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import by_hand
from tests.jobs import assert_matches_sql, job_name
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    append_input_file,
    make_dataframe,
    records,
    run_sql,
    to_sorted_tuples,
)
from tickloom.functions.clock import FIRST_EPOCH_MS
from tickloom.plans import ingest, services, trading, warehouse
from tickloom.plans.common_sql import VALID_TRADES
from tickloom.schemas import CANDLE, FEED_POSITION, INT, LOG_POSITION, LONG, TRADE
from tickloom.settings import CandleSettings, ProducerSettings, ResizeSettings
from tickloom.sources.inputs import input_path
from tickloom.sources.tables import Table
from tickloom.sources.topics import FolderTopic
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.candle_service import CandleService
from tickloom.streaming.carry import StateStore
from tickloom.streaming.frames import FrameServices
from tickloom.streaming.producer import TradeProducer
from tickloom.streaming.resizer import TopicResizer
from tickloom.streaming.runner import await_queries

ARRIVAL_ORDER = {
    "feed_messages": ["message_seq"],
    "trade_topic": ["log_offset", "log_partition"],
    "trades": ["arrival_seq"],
}

# Maps each streaming job to its (streaming input tables, static input tables).
STREAMS = {
    ingest.trade_producer_stream: (["feed_messages"], ["subscriptions"]),
    ingest.feed_dedupe_stream: (["feed_messages"], []),
    ingest.topic_to_trades: (["trade_topic"], []),
    services.candle_service_1m: (["trade_topic"], []),
    services.candle_service_all_frames: (["trade_topic"], []),
    services.indicator_service_1h: (["trade_topic"], []),
    services.indicator_service_warm_start: (["trade_topic"], ["candle_inserts"]),
    services.feed_to_indicators: (["feed_messages"], ["subscriptions"]),
    services.candles_stream_with_grace: (["trades"], []),
    services.live_candles_stream: (["trade_topic"], []),
    services.indicators_on_insert_stream: (["candle_inserts"], []),
    trading.signal_fill_stream_match: (["signal_inserts", "execution_inserts"], []),
    warehouse.signals_table_append: (["signal_inserts"], []),
    warehouse.positions_table_upsert: (["position_inserts"], []),
}


def write_input_batches(source_dir: Path, data_dir: Path, job, cuts=(0.4, 0.75)):
    """Write a job's input in batches, yielding after each. Batches overlap for sources that can redeliver."""
    streaming_tables, static_tables = STREAMS[job]
    for table in static_tables:
        append_input_file(data_dir, table, pq.read_table(input_path(source_dir, table)))
    for start, end in zip((0, *cuts), (*cuts, 1)):
        for table in streaming_tables:
            sort_keys = [
                (name, "ascending") for name in ARRIVAL_ORDER.get(table, ["insert_seq"])
            ]
            rows = pq.read_table(input_path(source_dir, table)).sort_by(sort_keys)
            overlap = 20 if start and table in ("trades", "trade_topic") else 0
            indices = list(
                range(int(start * len(rows)) - overlap, int(end * len(rows)))
            )
            random.Random(0).shuffle(indices)
            append_input_file(data_dir, table, rows.take(indices))
        yield


def make_topic_records(*trades: tuple, first_offset: int = 0) -> list[tuple]:
    """Build topic records from (product, seconds, price) tuples."""
    payloads = [
        json.dumps(
            {
                "product_id": product,
                "quantity": 1,
                "price": price,
                "timestamp_ms": seconds * 1000,
            }
        )
        for product, seconds, price in trades
    ]
    return [
        (offset, 0, None, payload, at(0))
        for offset, payload in enumerate(payloads, first_offset)
    ]


@pytest.mark.parametrize("job", STREAMS, ids=job_name)
def test_restarts_between_batches_do_not_change_results(spark, odd_dir, tmp_path, job):
    for _ in write_input_batches(odd_dir, tmp_path / "in", job):
        result = job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_matches_sql(job, result, odd_dir)


@pytest.mark.parametrize(
    "saved",
    [False, True],
    ids=["before its state is saved", "after its state is saved"],
)
@pytest.mark.parametrize(
    "job",
    [
        ingest.trade_producer_stream,
        services.indicator_service_1h,
        services.indicators_on_insert_stream,
    ],
    ids=job_name,
)
def test_batch_that_fails_after_writing_is_replayed(
    spark, odd_dir, tmp_path, monkeypatch, job, saved
):
    original_save = StateStore.save

    def failing_save(*args, **tables):
        if saved:
            original_save(*args, **tables)
        raise OSError("made-up outage")

    def run_job():
        return job(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    batches = write_input_batches(odd_dir, tmp_path / "in", job)
    next(batches)
    run_job()
    next(batches)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        patch.setattr(StateStore, "save", failing_save)
        run_job()
    next(batches)
    assert_matches_sql(job, run_job(), odd_dir)


def test_failed_indicator_write_preserves_candles(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_upsert = Table.upsert

    def failing_upsert(table, df, **options):
        if table.folder.path.endswith("/indicators"):
            raise OSError("made-up outage")
        original_upsert(table, df, **options)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        patch.setattr(Table, "upsert", failing_upsert)
        services.indicator_service_1h(spark, str(odd_dir), str(tmp_path))
    candle_files = list_data_files(tmp_path / "candles")
    assert candle_files
    result = services.indicator_service_1h(spark, str(odd_dir), str(tmp_path))
    assert_matches_sql(services.indicator_service_1h, result, odd_dir)
    assert list_data_files(tmp_path / "candles") == candle_files


def test_running_service_closes_windows_per_product(spark, tmp_path):
    batches = [
        [("A", 5, 10), ("A", 50, 12), ("B", 6, 100), ("A", 70, 11)],
        [("A", 10, 99), ("B", 20, 101), ("A", 65, 9)],
        [("A", 130, 8), ("B", 30, 102)],
        [("B", 61, 103)],
    ]
    append_input_file(tmp_path, "trade_topic", [])
    service = CandleService(
        spark,
        CandleSettings(input_path(tmp_path, "trade_topic"), "test", 60, str(tmp_path)),
    )
    query = service.start("0 seconds")
    try:
        for batch_index, batch in enumerate(batches):
            append_input_file(
                tmp_path,
                "trade_topic",
                make_topic_records(*batch, first_offset=10 * batch_index),
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(
        service.warehouse.candles.read(),
        "symbol",
        "time",
        "open",
        "close",
        "num_trades",
    ) == [
        ("A", at(0), 10, 12, 2),
        ("A", at(60), 11, 9, 2),
        ("B", at(0), 100, 102, 3),
    ]
    assert len(list((tmp_path / "consumers/test/60s/checkpoint/carry").iterdir())) == 1


def test_unordered_backlog_is_processed_in_steps_and_resumes_after_failure(
    spark, odd_dir, tmp_path, monkeypatch
):
    rows = pq.read_table(input_path(odd_dir, "trade_topic"))
    for i in range(3):
        os.utime(
            append_input_file(
                tmp_path, "trade_topic", rows.take(list(range(i, len(rows), 3)))
            ),
            (i, i),
        )
    topic = input_path(tmp_path, "trade_topic")
    original_save = StateStore.save
    attempted_steps = []
    settings = CandleSettings(
        topic, "c", 60, str(tmp_path), indicators=False, rows_per_step=600
    )

    def flaky_save(state_store, batch_id, step, **tables):
        attempted_steps.append(step)
        if attempted_steps == [0, 1]:
            raise OSError("made-up outage")
        original_save(state_store, batch_id, step, **tables)

    monkeypatch.setattr(StateStore, "save", flaky_save)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        await_queries(CandleService(spark, settings).start())
    service = CandleService(spark, replace(settings, rows_per_step=10**6))
    await_queries(service.start())
    assert attempted_steps == [0, 1, 1, None]
    assert_matches_sql(
        services.candle_service_1m,
        service.warehouse.candles.read().select(*CANDLE.names),
        odd_dir,
    )


def test_topic_can_be_produced_and_consumed_in_steps(spark, odd_dir, tmp_path):
    producer_settings = replace(
        ingest.producer_settings(str(odd_dir), str(tmp_path)), rows_per_step=400
    )
    producer = TradeProducer(spark, producer_settings)
    await_queries(producer.start())
    assert len(list((tmp_path / "topic").glob("segment=*"))) > 1
    step_size = producer.topic.read(spark).count() // 2 + 1
    settings = CandleSettings(
        producer_settings.topic,
        "c",
        60,
        str(tmp_path),
        earliest_ms=FIRST_EPOCH_MS,
        rows_per_step=step_size,
    )
    service = CandleService(spark, settings)
    await_queries(service.start())
    assert_matches_sql(
        services.feed_to_indicators, service.indicators.rows().drop("yyyymm"), odd_dir
    )


def test_quarantines_out_of_order_records_but_not_redeliveries(spark, tmp_path):
    first, delayed, third, fourth = make_topic_records(
        ("A", 0, 1), ("A", 1, 2), ("A", 2, 3), ("A", 60, 4)
    )
    settings = CandleSettings(
        input_path(tmp_path, "trade_topic"), "c", 60, str(tmp_path), indicators=False
    )
    for batch in ([first, third], [first, delayed, delayed, third, fourth]):
        append_input_file(tmp_path, "trade_topic", batch)
        service = CandleService(spark, settings)
        await_queries(service.start())
    assert to_sorted_tuples(
        service.warehouse.candles.read(), "open", "close", "num_trades"
    ) == [(1, 3, 2)]
    assert to_sorted_tuples(
        service.quarantine.read(), "log_offset", "reason", "msg_value"
    ) == [(1, "out_of_order", delayed[3])]


def test_later_batch_with_many_short_series_does_not_scan_old_partitions(
    spark, tmp_path
):
    symbols = [f"S{i}" for i in range(1100)]
    march_start = 59 * 86400
    history = [
        candle
        for symbol in symbols
        for candle in by_hand.make_candle_series(range(10, 35), symbol, 3600)
    ]
    Warehouse(spark, str(tmp_path)).store_candles(
        make_dataframe(spark, CANDLE, history)
    )
    append_input_file(
        tmp_path, "trade_topic", make_topic_records(("OTHER", march_start, 1))
    )
    services.indicator_service_1h(spark, str(tmp_path), str(tmp_path))
    # Corrupt the files so that any scan of the January partitions fails.
    for path in list_data_files(tmp_path / "candles"):
        path.write_bytes(b"unreadable")
    trades = [
        (symbol, march_start + 3600 * hour, 35 + hour)
        for symbol in symbols
        for hour in range(3)
    ]
    append_input_file(
        tmp_path, "trade_topic", make_topic_records(*trades, first_offset=1)
    )
    result = services.indicator_service_1h(spark, str(tmp_path), str(tmp_path))
    assert to_sorted_tuples(result, "symbol", "time", "sma_14") == [
        (symbol, at(march_start + 3600), 29.5) for symbol in sorted(symbols)
    ]


def test_later_indicators_include_candles_loaded_between_batches(spark, tmp_path):
    append_input_file(
        tmp_path,
        "trade_topic",
        make_topic_records(("A", 25 * 3600, 35), ("A", 26 * 3600, 36)),
    )
    services.indicator_service_1h(spark, str(tmp_path), str(tmp_path))
    Warehouse(spark, str(tmp_path)).store_candles(
        make_dataframe(
            spark, CANDLE, by_hand.make_candle_series(range(10, 35), "A", 3600)
        )
    )
    append_input_file(
        tmp_path,
        "trade_topic",
        make_topic_records(("A", 27 * 3600, 37), first_offset=2),
    )
    assert to_sorted_tuples(
        services.indicator_service_1h(spark, str(tmp_path), str(tmp_path)), "sma_14"
    ) == [(29.5,)]


def test_warm_start_after_backfill_updates_indicators_for_replaced_candles(
    spark, sample_dir, tmp_path
):
    warehouse.indicators_table_backfill(spark, str(sample_dir), str(tmp_path))
    result = services.indicator_service_warm_start(
        spark, str(sample_dir), str(tmp_path)
    )
    assert_matches_sql(services.indicator_service_warm_start, result, sample_dir)


def test_service_handles_overlap_with_stored_candles_across_batches(
    spark, odd_dir, tmp_path
):
    warehouse.candles_table_upsert(spark, str(odd_dir), str(tmp_path), loads=1)
    for _ in write_input_batches(
        odd_dir, tmp_path / "in", services.indicator_service_1h, cuts=(0.02, 0.3)
    ):
        result = services.indicator_service_1h(
            spark, str(tmp_path / "in"), str(tmp_path)
        )
    assert_matches_sql(services.indicator_service_warm_start, result, odd_dir)


def test_pipeline_keeps_pre_epoch_trades(spark, tmp_path):
    items = [
        {
            "symbol": "A/B",
            "price": minute + 1,
            "qty": 1,
            "timestamp": f"1969-12-31T23:{minute:02d}:30Z",
        }
        for minute in range(40)
    ]
    append_input_file(
        tmp_path, "feed_messages", [(1, 1, at(0), json.dumps({"data": items}))]
    )
    append_input_file(tmp_path, "subscriptions", [(1, "A/B", at(0))])
    rows = to_sorted_tuples(
        services.feed_to_indicators(spark, str(tmp_path)), "time", "sma_14"
    )
    assert rows == [(at(60 * minute - 3600), minute - 5.5) for minute in range(26, 39)]


def test_deduplication_state_stores_only_trade_ids_and_first_positions(spark, tmp_path):
    item = {"symbol": "A/B", "price": 1, "qty": 1, "timestamp": "2025-01-01T00:00:00Z"}
    items = [item, item, item | {"trade_id": 7}, item | {"trade_id": 7, "price": 2}]
    append_input_file(
        tmp_path, "feed_messages", [(1, 1, at(0), json.dumps({"data": items}))]
    )
    assert to_sorted_tuples(
        ingest.feed_dedupe_stream(spark, str(tmp_path), str(tmp_path)), "item_index"
    ) == [(0,), (1,), (2,)]
    [state] = (
        spark.read.format("statestore")
        .load(str(tmp_path / "loaders/unique_trades/checkpoint"))
        .collect()
    )
    assert (tuple(state.key.id), len(state.value)) == (("A/B", 7), 1)


@pytest.mark.parametrize("partitions", [None, 1])
def test_resized_topic_has_each_record_once_and_each_key_in_one_partition(
    spark, odd_dir, tmp_path, partitions
):
    append_input_file(
        tmp_path, "subscriptions", [(1, product, at(0)) for product in "ABCAB"]
    )
    for _ in write_input_batches(odd_dir, tmp_path, ingest.topic_to_trades, cuts=[0.5]):
        resized = ingest.topic_resize_stream(
            spark, str(tmp_path), str(tmp_path / "out"), partitions
        )
    expected_sql = (
        "SELECT DISTINCT log_partition, log_offset, msg_key, msg_value FROM trade_topic"
    )
    assert_same_rows(
        resized.select(*LOG_POSITION, "msg_key", "msg_value"),
        run_sql(odd_dir, expected_sql),
    )
    rows = records(resized.orderBy("log_offset", "log_partition"))
    num_partitions = partitions or 3
    key_partitions = {
        (row["msg_key"], row["new_partition"])
        for row in rows
        if row["msg_key"] is not None
    }
    assert len(key_partitions) == len(dict(key_partitions))
    assert {(row["partition_count"], row["new_partition"]) for row in rows} == {
        (num_partitions, i) for i in range(num_partitions)
    }
    for partition in range(num_partitions):
        offsets = [
            row["new_offset"] for row in rows if row["new_partition"] == partition
        ]
        assert offsets == list(range(len(offsets)))


def test_resized_topic_rejects_partition_count_change(spark, empty_dir, tmp_path):
    assert ingest.topic_resize_stream(spark, str(empty_dir), str(tmp_path)).isEmpty()
    with pytest.raises(ValueError, match="begun with 1 partitions"):
        TopicResizer(
            spark,
            ResizeSettings(
                "source", f"{tmp_path}/resized_topic", f"{tmp_path}/resizer", 2
            ),
        )


def test_folder_topic_rejects_second_producer(spark, tmp_path):
    def make_producer(work_dir: str) -> TradeProducer:
        return TradeProducer(
            spark,
            ProducerSettings(
                "feed", str(tmp_path / "topic"), str(tmp_path / work_dir), []
            ),
        )

    make_producer("first")
    make_producer("first")
    with pytest.raises(ValueError, match="another writer"):
        make_producer("second")


def test_one_time_frame_stops_and_resumes_while_another_runs(spark, tmp_path):
    settings = CandleSettings(
        input_path(tmp_path, "trade_topic"),
        "test",
        60,
        str(tmp_path / "out"),
        indicators=False,
    )
    append_input_file(
        tmp_path, "trade_topic", make_topic_records(("A", 0, 1), ("A", 70, 2))
    )
    frame_services = FrameServices(spark, settings)
    landing_query, minute_query, hour_query = frame_services.start(
        [60, 3600], "0 seconds"
    )
    candles = frame_services.warehouse.candles
    try:
        landing_query.processAllAvailable()
        minute_query.processAllAvailable()
        minute_query.stop()
        append_input_file(
            tmp_path,
            "trade_topic",
            make_topic_records(("A", 80, 3), ("A", 3600, 4), first_offset=2),
        )
        landing_query.processAllAvailable()
        hour_query.processAllAvailable()
        assert to_sorted_tuples(candles.read(), "time_frame", "num_trades") == [
            (60, 1),
            (3600, 3),
        ]
        await_queries(frame_services.start_frame(60))
        assert hour_query.isActive
    finally:
        landing_query.stop()
        hour_query.stop()
    assert to_sorted_tuples(candles.read(), "time_frame", "num_trades") == [
        (60, 1),
        (60, 2),
        (3600, 3),
    ]


def test_global_watermark_closes_idle_product_windows_and_accepts_trades_in_open_windows(
    spark, tmp_path
):
    batches = [
        make_topic_records(("QUIET", 10, 1), ("BUSY", 3000, 2)),
        make_topic_records(
            ("BUSY", 3000, 2), ("BUSY", 20, 3), ("BUSY", 4199, 4), first_offset=1
        ),
        make_topic_records(("BUSY", 4200, 5), first_offset=4),
        make_topic_records(("QUIET", 30, 6), first_offset=5),
    ]
    snapshots = []
    for batch in batches:
        append_input_file(tmp_path, "trade_topic", batch)
        candles = services.candles_stream_shared_clock(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        snapshots.append(
            to_sorted_tuples(candles, "symbol", "open", "close", "num_trades")
        )
    first_hour = [("BUSY", 2, 3, 2), ("QUIET", 1, 1, 1)]
    assert snapshots == [[], [], first_hour, first_hour]


def test_late_fill_updates_old_signal_without_losing_existing_fills(spark, tmp_path):
    append_input_file(
        tmp_path,
        "signal_inserts",
        [(1, "signal", at(590), "A", "dip_buy", 1.0, 1.0, 0.0, 1.0, "v1")],
    )
    snapshots = []
    for seq, seconds in enumerate([595, 890, 599, 890.001]):
        append_input_file(
            tmp_path,
            "execution_inserts",
            [(seq, f"fill-{seq}", "order", at(seconds), "A", "buy", 2.0, 3.0, 0.0)],
        )
        matches = trading.signal_fill_stream_match(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        snapshots += to_sorted_tuples(
            matches, "fill_count", "filled_notional", "first_fill_time"
        )
    assert snapshots == [
        (1, 6, at(595)),
        (2, 12, at(595)),
        (3, 18, at(595)),
        (3, 18, at(595)),
    ]


def test_live_table_updates_in_progress_candle(spark, tmp_path):
    snapshots = []
    for offset, trade in enumerate(
        [("A", 0, 1), ("A", 5, 2), ("A", 14400, 3), ("A", 6, 4)]
    ):
        append_input_file(
            tmp_path, "trade_topic", make_topic_records(trade, first_offset=offset)
        )
        live_candles = services.live_candles_stream(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        snapshots.append(to_sorted_tuples(live_candles, "close", "is_closed"))
    assert snapshots == [
        [(1, False)],
        [(2, False)],
        [(2, True), (3, False)],
        [(2, True), (3, False)],
    ]


def test_trades_past_grace_period_are_routed_to_late_output(spark, odd_dir, tmp_path):
    for _ in write_input_batches(
        odd_dir, tmp_path / "in", services.candles_stream_with_grace, cuts=[0.5]
    ):
        candles = services.candles_stream_with_grace(
            spark, str(tmp_path / "in"), str(tmp_path), grace_seconds=200
        )
    trades = records(
        run_sql(odd_dir, f"SELECT * FROM {VALID_TRADES} ORDER BY arrival_seq")
    )
    expected_candles, expected_late = by_hand.simulate_candle_service(
        trades, 60, grace=200
    )
    assert_same_rows(candles, by_hand.get_closed_candles(expected_candles))
    late_trades = spark.read.parquet(str(tmp_path / "consumers/grace/60s/late"))
    assert to_sorted_tuples(late_trades, "log_offset") == [
        (trade["arrival_seq"],) for trade in expected_late
    ]


def test_every_record_is_parsed_as_trade_or_quarantined(spark, odd_dir, tmp_path):
    for _ in write_input_batches(
        odd_dir, tmp_path / "in", ingest.topic_to_trades, cuts=[0.5]
    ):
        trades = ingest.topic_to_trades(spark, str(tmp_path / "in"), str(tmp_path))
        services.candle_service_1m(spark, str(tmp_path / "in"), str(tmp_path))
    quarantine = spark.read.parquet(str(tmp_path / "quarantine/topic"))
    assert_same_rows(
        trades.select(*LOG_POSITION).union(quarantine.select(*LOG_POSITION)),
        run_sql(odd_dir, "SELECT DISTINCT log_partition, log_offset FROM trade_topic"),
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "consumers/candles/60s/quarantine")),
        quarantine,
    )


def test_producer_keeps_each_key_in_one_partition_in_arrival_order(
    spark, odd_dir, tmp_path
):
    for _ in write_input_batches(
        odd_dir, tmp_path / "in", ingest.trade_producer_stream, cuts=[0.5]
    ):
        ingest.trade_producer_stream(spark, str(tmp_path / "in"), str(tmp_path))
    topic = FolderTopic(str(tmp_path / "topic")).read(
        spark, message_seq=LONG, item_index=INT
    )
    published = records(topic.orderBy(*FEED_POSITION))
    key_partitions = {(row["msg_key"], row["log_partition"]) for row in published}
    assert len(key_partitions) == len(dict(key_partitions))
    for partition in {row["log_partition"] for row in published}:
        offsets = [
            row["log_offset"] for row in published if row["log_partition"] == partition
        ]
        assert offsets == list(range(1, len(offsets) + 1))
    assert {tuple(json.loads(row["msg_value"])) for row in published} == {
        tuple(TRADE.names)
    }
    assert_matches_sql(
        ingest.feed_quarantine,
        spark.read.parquet(str(tmp_path / "producer/quarantine")),
        odd_dir,
    )


def test_service_started_on_empty_topic_consumes_from_running_producer(spark, tmp_path):
    def make_message(seq: int, symbol: str, minute: int) -> tuple:
        item = {
            "symbol": symbol,
            "price": seq,
            "qty": 2,
            "timestamp": f"1970-01-01T00:0{minute}:00Z",
        }
        return seq, 1, at(0), json.dumps({"data": [item]})

    append_input_file(tmp_path, "feed_messages", [])
    feed = input_path(tmp_path, "feed_messages")
    topic = str(tmp_path / "topic")
    producer = TradeProducer(
        spark, ProducerSettings(feed, topic, str(tmp_path), ["A/B"])
    )
    service = CandleService(
        spark, CandleSettings(topic, "test", 60, str(tmp_path / "out"))
    )
    queries = [producer.start("0 seconds"), service.start("0 seconds")]
    try:
        trades = [("A/B", 0), ("A-B", 0), ("A/B", 0), ("A/B", 1), ("A-B", 1)]
        append_input_file(
            tmp_path,
            "feed_messages",
            [make_message(seq, *trade) for seq, trade in enumerate(trades, 1)],
        )
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert to_sorted_tuples(service.warehouse.candles.read(), *CANDLE.names) == [
        ("A/B", 60, at(0), 1, 3, 1, 3, 4, 2)
    ]
