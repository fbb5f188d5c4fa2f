"""Check the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.jobs import job_name
from tickloom.cli import find_jobs
from tickloom.functions.formulas import standard_indicators
from tickloom.operators.indicators import with_indicators
from tickloom.operators.lateness import get_watermarked_trades
from tickloom.operators.time_blocks import with_skew_splits
from tickloom.plans import archive, candles, indicators, ingest, trading
from tickloom.session import preferring

READ_ONLY_JOBS = [
    job for job in find_jobs().values() if "out_dir" not in job.__annotations__
]
RECURRENCE_JOBS = {
    indicators.ema_macd_full_history,
    indicators.smoothed_atr_rsi,
    trading.anchor_drop_signals,
}


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job) -> str:
        job(spark, str(sample_dir)).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=job_name)
def test_plan_has_no_cross_join_single_partition_or_unnecessary_python_udf(
    plan_of, job
):
    plan = plan_of(job)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan
    )
    assert ("InArrow" in plan) == (job in RECURRENCE_JOBS)


def test_series_filters_are_pushed_down(plan_of):
    [pushed_filters] = re.findall(
        "PushedFilters:.*", plan_of(candles.candle_series_scan)
    )
    assert "EqualTo(symbol,BTC/USD), EqualTo(time_frame,3600)" in pushed_filters


def test_feed_outages_prunes_payload_column(plan_of):
    assert "payload" not in plan_of(ingest.feed_outages)


def test_json_is_parsed_once(plan_of):
    assert plan_of(ingest.message_key_audit).count("from_json(") == 1
    assert plan_of(ingest.subscription_coverage).count("parseJson") == 1


def test_latest_candles_applies_window_group_limit_before_shuffle(plan_of):
    assert "row_number(), 26, Partial" in plan_of(candles.latest_candles)


def test_trades_use_hash_aggregation(plan_of):
    assert "SortAggregate" not in plan_of(archive.indicators_replay)


def extract_shuffle_keys(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Arguments: hashpartitioning\((.*)\)", plan)
    ]


def test_replay_shuffles_trades_once(plan_of):
    """The extra scan and exchanges are for the per-block watermarks and the candles."""
    plan = plan_of(archive.candles_replay)
    assert plan.count("Location:") == 2
    assert len(extract_shuffle_keys(plan)) == 5
    assert not any("arrival_seq" in keys for keys in extract_shuffle_keys(plan))


def test_returns_are_computed_without_self_join(plan_of):
    assert plan_of(indicators.lead_product_beta).count("Location:") == 2


def test_multi_frame_features_are_evaluated_once(plan_of):
    assert "candle_inserts" not in plan_of(indicators.multi_frame_features)


def test_open_candles_never_shuffles_by_product_alone(spark, plan_of):
    with preferring(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_keys = extract_shuffle_keys(plan_of(archive.open_candles))
    assert ["product_id", "lane"] in shuffle_keys and all(
        len(columns) > 1 for columns in shuffle_keys
    )


class TestSingleProductSkew:
    @pytest.fixture(autouse=True)
    def without_coalescing(self, spark):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        yield
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    @staticmethod
    def largest_share(df, column: str) -> float:
        partition_counts = [
            count
            for _, count in df.groupBy(spark_partition_id())
            .agg(F.count(column))
            .collect()
        ]
        return max(partition_counts) / sum(partition_counts)

    def test_watermark_is_computed_across_partitions(self, spark):
        trades_df = spark.range(200_000).selectExpr(
            "id AS arrival_seq",
            "'A' || id DIV 1000000 AS product_id",
            "1D AS quantity",
            "1D AS price",
            "5L AS timestamp_ms",
        )
        assert self.largest_share(get_watermarked_trades(trades_df), "seen_ms") < 0.3

    @pytest.mark.parametrize(
        "step_ms", [60_000, 3], ids=["on the grid", "crowded into ten minutes"]
    )
    def test_indicators_are_computed_across_partitions(self, spark, step_ms):
        candles_df = spark.range(200_000).selectExpr(
            "'A' || id DIV 1000000 AS symbol",
            "60 AS time_frame",
            f"timestamp_millis(id * {step_ms}) AS time",
            "3D AS high",
            "1D AS low",
            "2D AS close",
        )
        assert (
            self.largest_share(
                with_indicators(with_skew_splits(candles_df), standard_indicators()),
                "macd",
            )
            < 0.3
        )
