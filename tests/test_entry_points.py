"""Tests for the CLI, service settings, topic addresses and scratch paths."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, now

from tests.jobs import assert_matches_sql
from tests.odd_tables import SYMBOLS
from tests.support import assert_same_rows, at, make_dataframe, run_sql
from tickloom.cli import find_jobs, main
from tickloom.operators.trades import (
    filter_accepted,
    encode_trades,
    deduplicate_valid_trades,
)
from tickloom.plans import archive, candles, ingest, services
from tickloom.plans.common_sql import CANDLE_COLUMNS, STORED_CANDLES
from tickloom.schemas import CANDLE, INDICATOR, POSITION_INSERT, TRADE
from tickloom.session import new_scratch_path
from tickloom.sources.inputs import input_path, read_input
from tickloom.sources.topics import FolderTopic, KafkaTopic, open_topic
from tickloom.sources.warehouse import Warehouse

CANDLES_ARGS = ["candles", "topic=t", "consumer=c", "warehouse=w"]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (
            [*CANDLES_ARGS, "window_seconds=60", "colour=red"],
            "unknown settings: colour",
        ),
        (
            [*CANDLES_ARGS, "--interval", "1 second", "colour=red"],
            "unknown settings: colour",
        ),
        (["strategy", "w", "dip_pct=deep"], "dip_pct must be a positive number"),
        (CANDLES_ARGS, "missing settings: window_seconds"),
        (
            [*CANDLES_ARGS, "window_seconds=[60, 0]"],
            "window_seconds must be a whole number",
        ),
        (
            [*CANDLES_ARGS, "window_seconds=60", "consumer=../c"],
            "consumer names a folder",
        ),
        (
            ["producer", "source=s", "topic=t", "work_dir=w"],
            "either a list of product_ids",
        ),
        (
            ["producer", "source=s", "topic=t", "work_dir=w", "product_ids=A/B"],
            "either a list of product_ids",
        ),
        (
            ["resize", "source=s", "target=t", "work_dir=w", "partitions=0"],
            "partitions must be a whole number",
        ),
        (
            ["run", "sma_series", "data", "colour=red"],
            "unexpected keyword argument 'colour'",
        ),
    ],
)
def test_invalid_settings_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Provide a function that runs the CLI with the test SparkSession and returns its stdout."""
    monkeypatch.setattr("tickloom.cli.build_session", lambda: spark)

    def run(*arguments) -> str:
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run


def test_chain_populates_warehouse_for_query_and_maintenance_commands(
    spark, odd_dir, tmp_path, command
):
    settings = {
        "source": input_path(odd_dir, "feed_messages"),
        "subscriptions": input_path(odd_dir, "subscriptions"),
        **{name: str(tmp_path / name) for name in ("topic", "work_dir", "warehouse")},
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    command(
        "chain",
        "consumer=all",
        "window_seconds=[60, 3600]",
        "--file",
        tmp_path / "settings.json",
    )
    assert "indicators" in command(
        "warehouse", settings["warehouse"], "--backfill-indicators", "--compact"
    )
    assert "BTC/USD" in command(
        "indicators", settings["warehouse"], "BTC/USD", 3600, "--periods", 2
    )
    positions_df = make_dataframe(
        spark, POSITION_INSERT, [(at(0).date(), 0.0, 0.0, 1000.0, 0.0, 1)]
    )
    Warehouse(spark, settings["warehouse"]).load_positions(positions_df)
    assert "202501" in command(
        "strategy", settings["warehouse"], "time_frame=60", "oversold=50"
    )
    stored_df = (
        Warehouse(spark, settings["warehouse"])
        .indicators.read()
        .select(*INDICATOR.names)
    )
    assert_matches_sql(services.feed_to_indicators, stored_df, odd_dir)


def test_republished_archive_replays_to_same_candles(spark, odd_dir, tmp_path, command):
    ingest.trades_to_topic(spark, str(odd_dir), str(tmp_path))
    command(
        "candles",
        f"topic={tmp_path}/replay_topic",
        "consumer=c",
        "window_seconds=60",
        f"warehouse={tmp_path}",
    )
    stored_df = Warehouse(spark, str(tmp_path)).candles.read().select(*CANDLE.names)
    assert_matches_sql(archive.candles_replay, stored_df, odd_dir)


def test_job_can_be_listed_run_and_saved(spark, odd_dir, tmp_path, command):
    assert "candle_gaps" in command("jobs")
    command("run", "candle_gaps", odd_dir, "--save", tmp_path / "gaps")
    assert_matches_sql(
        candles.candle_gaps, spark.read.parquet(str(tmp_path / "gaps")), odd_dir
    )


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "JOBS.md").read_text()
    assert [name for name in find_jobs() if f"`{name}`" not in jobs_doc] == []


def test_query_does_not_create_warehouse(tmp_path, command):
    with pytest.raises(SystemExit):
        command("indicators", tmp_path / "typo", "BTC/USD", 60)
    assert not (tmp_path / "typo").exists()


def test_symbol_filter_is_safe_from_sql_injection(spark, odd_dir):
    symbol_with_quote = next(symbol for symbol in SYMBOLS if "'" in symbol)
    expected_sql = f"SELECT {CANDLE_COLUMNS} FROM {STORED_CANDLES} WHERE symbol LIKE 'O%' AND time_frame = 60"
    assert_same_rows(
        candles.candle_series_scan(spark, str(odd_dir), symbol_with_quote, 60),
        run_sql(odd_dir, expected_sql),
    )
    assert candles.candle_series_scan(spark, str(odd_dir), "x' OR '1'='1").isEmpty()


def test_open_topic_parses_addresses():
    assert open_topic("kafka://one:9092,two:9092/trades") == KafkaTopic(
        "one:9092,two:9092", "trades"
    )
    assert open_topic("/data/topic") == FolderTopic("/data/topic")
    with pytest.raises(ValueError):
        open_topic("kafka://one:9092")


def test_trades_round_trip_through_kafka_row_format(spark, odd_dir):
    trades_df = deduplicate_valid_trades(read_input(spark, str(odd_dir), "trades"))
    produced_df = KafkaTopic.to_broker(
        encode_trades(trades_df, 4).withColumnRenamed("arrival_seq", "log_offset")
    )
    binary_columns = {
        "key": col("key").cast("binary"),
        "value": col("value").cast("binary"),
    }
    assert produced_df.columns == ["key", "value"]
    metadata_columns = {
        "partition": lit(0),
        "offset": lit(0).cast("long"),
        "timestamp": now(),
    }
    consumed_df = produced_df.withColumns(binary_columns | metadata_columns)
    topic = KafkaTopic("unused:9092", "trades")
    decoded_df = filter_accepted(topic.decode(topic.from_broker(consumed_df)))
    assert (
        decoded_df.select(*TRADE.names)
        .exceptAll(trades_df.select(*TRADE.names))
        .isEmpty()
    )
    assert decoded_df.count() == trades_df.count()


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "a").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "a")
