"""Tests that block-partitioned operators match whole-key processing regardless of block boundaries."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    floor,
    last,
    lit,
    row_number,
    when,
)

from tests import by_hand
from tests.jobs import assert_matches_sql
from tests.support import assert_same_rows, make_dataframe, to_sorted_tuples
from tickloom.operators import feed_health, insert_views, patterns, signals, smoothing
from tickloom.operators.anchors import detect_anchor_drops
from tickloom.operators.cuts import RangeBounds
from tickloom.operators.indicators import (
    build_indicator_rows,
    recompute_revised_indicators,
)
from tickloom.operators.lateness import replay_candles
from tickloom.operators.ordered import BLOCK, IS_OVERLAP, OrderedGroups
from tickloom.operators.time_blocks import Crowding
from tickloom.plans import indicators, ingest, services, trading, warehouse
from tickloom.plans.common import read_stored_candles
from tickloom.schemas import ARCHIVED_TRADE, CANDLE, LONG, STRING, make_schema
from tickloom.sources import layouts
from tickloom.sources.inputs import read_input

ROW_SCHEMA = make_schema(key=STRING, place=LONG, value=LONG)
KEY_ORDERING = OrderedGroups(("key",), ("place",))


def unbounded_key_window(frame_end: int = 0):
    return (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


@pytest.fixture(params=[1, 9, 10**6], ids="blocks of {}".format)
def rows(spark, request):
    rng = random.Random(3)
    values = [
        (
            rng.choice("aaab "),
            position,
            rng.choice([None, None, None, rng.randrange(-500, 500)]),
        )
        for position in rng.sample(range(-300, 300), 250)
    ]
    return make_dataframe(spark, ROW_SCHEMA, values).withColumn(
        BLOCK, floor(col("place") / request.param)
    )


def test_max_over_preceding_rows(rows):
    expected = {
        "out": F.max("value").over(unbounded_key_window(-1)),
        "last_out": F.max("value").over(Window.partitionBy("key")),
    }
    assert_same_rows(
        KEY_ORDERING.earlier_max(rows, "value", "out"), rows.withColumns(expected)
    )


def test_row_numbers_continue_from_initial_offsets(spark, rows):
    initial_offsets = make_dataframe(
        spark, make_schema(key=STRING, n=LONG), [("a", 100), ("absent", 5)]
    )
    offset = when(col("key") == "a", 100).otherwise(0)
    expected = {
        "n": row_number().over(unbounded_key_window()),
        "last_n": count("*").over(Window.partitionBy("key")),
    }
    assert_same_rows(
        KEY_ORDERING.numbered(rows, "n", initial_offsets),
        rows.withColumns({name: offset + n for name, n in expected.items()}),
    )


@pytest.mark.parametrize("include_current", [True, False])
def test_forward_fill_spans_all_null_blocks(rows, include_current):
    expected = rows.withColumn(
        "out",
        last("value", True).over(unbounded_key_window(0 if include_current else -1)),
    )
    assert_same_rows(
        KEY_ORDERING.last_known(rows, {"out": "value"}, include_current), expected
    )


def test_overlap_rows_complete_trailing_window_frame(rows):
    def collect_trailing(window):
        return collect_list("place").over(window.rowsBetween(-5, 0))

    blocked = KEY_ORDERING.with_preceding(rows, 5).withColumn(
        "out", collect_trailing(KEY_ORDERING.in_block())
    )
    assert_same_rows(
        blocked.filter(~col(IS_OVERLAP)).drop(IS_OVERLAP),
        rows.withColumn("out", collect_trailing(unbounded_key_window())),
    )


def test_running_totals(rows):
    value = coalesce("value", lit(0))
    expected = {
        "out": F.sum(value).over(unbounded_key_window()),
        "last_out": F.sum(value).over(Window.partitionBy("key")),
    }
    assert_same_rows(
        KEY_ORDERING.running_totals(rows, {"out": value}), rows.withColumns(expected)
    )


def test_hot_key_is_deduplicated_before_block_shuffle(spark):
    df = spark.range(60_000).selectExpr("IF(id % 3 = 0, 30000, id) AS n")
    assert RangeBounds.measure(df, "n").thin_out(df).count() == 40_001


@pytest.mark.parametrize("drift", [1.001, 0.999, 0.99999, 1.0])
def test_anchor_drops_on_steady_trends_and_noise(spark, drift):
    rng = random.Random(4)
    closes = [
        100 * drift**i * (rng.uniform(0.97, 1.03) if drift == 1 else 1)
        for i in range(7000)
    ]
    anchor, expected = closes[0], []
    for close in closes:
        if is_drop := round(100 * (anchor - close) / anchor, 6) >= 3:
            expected.append((len(expected) + 1, anchor, close))
        anchor = close if is_drop else max(anchor, close)
    actual = detect_anchor_drops(
        make_dataframe(spark, CANDLE, by_hand.make_candle_series(closes)),
        windows_per_block=1000,
    )
    assert (
        to_sorted_tuples(actual, "signal_number", "anchor_px", "intended_price")
        == expected
    )


def test_range_bounds_balance_skewed_values(spark):
    df = spark.range(60_000).selectExpr(
        "IF(id < 59990, id, shiftleft(1L, 62) + id) AS n"
    )
    block_sizes = RangeBounds.measure(df, "n").assign(df).groupBy(BLOCK).count()
    assert block_sizes.agg(F.max("count")).first()[0] < 60_000 / 5


def test_tied_rows_are_split_by_secondary_sort_key(spark):
    df = spark.range(60_000).selectExpr(
        "IF(id % 2 = 0, 30001, id) AS time", "-id AS seq"
    )
    blocks = RangeBounds.measure(df, "time").assign_with_ties(
        df, RangeBounds.measure(df, "seq")
    )
    block_ids = blocks.orderBy("time", "seq").toArrow()[BLOCK].to_pylist()
    assert block_ids == sorted(block_ids)
    assert max(Counter(block_ids).values()) < 60_000 / 5


@pytest.fixture(scope="module")
def crowding(spark, odd_dir) -> Crowding:
    """Force skew splits at the few unaligned candles, which would normally be below the split threshold."""
    splits = Crowding.measure(read_input(spark, odd_dir, "candle_inserts"), harmless=0)
    assert splits.cuts.borders
    return splits


def test_lookups_span_skew_splits(spark, odd_dir, crowding):
    unique_signals = signals.deduplicate_signals(
        read_input(spark, odd_dir, "signal_inserts")
    )
    audit = signals.audit_signal_atr(
        unique_signals, read_stored_candles(spark, str(odd_dir), 3600), crowding
    )
    assert_matches_sql(trading.signal_atr_audit, audit, odd_dir)


@pytest.mark.parametrize("size", [1, 7, 40])
class TestSmallBlocks:
    """Run operators on the edge-case tables with block sizes below and slightly above their lookback periods."""

    @pytest.fixture
    def candles(self, spark, odd_dir, crowding):
        return crowding.mark(read_stored_candles(spark, str(odd_dir)))

    def test_indicator_rows(self, candles, odd_dir, size):
        indicator_rows = layouts.INDICATORS.conform(build_indicator_rows(candles, size))
        assert_matches_sql(warehouse.indicators_table_backfill, indicator_rows, odd_dir)

    def test_revised_indicators(self, spark, odd_dir, size):
        revised = recompute_revised_indicators(
            read_input(spark, odd_dir, "candle_inserts"), size
        )
        assert_matches_sql(warehouse.indicator_refresh_after_rewrites, revised, odd_dir)

    def test_crossovers(self, candles, odd_dir, size):
        assert_matches_sql(
            indicators.sma_crossovers,
            patterns.find_sma_crossovers(candles, size),
            odd_dir,
        )

    def test_episodes(self, candles, odd_dir, size):
        episodes = patterns.find_rsi_episodes(candles, windows_per_block=size)
        assert_matches_sql(indicators.rsi_extreme_episodes, episodes, odd_dir)

    def test_rsi_across_frames(self, candles, odd_dir, size):
        features = patterns.rsi_across_frames(
            candles, 60, {"rsi_1h": 3600, "rsi_4h": 14400, "rsi_1d": 86400}, size
        )
        assert_matches_sql(
            indicators.multi_frame_features,
            features.withColumnRenamed("rsi_14", "rsi_1m"),
            odd_dir,
        )

    def test_recursive_macd(self, candles, odd_dir, size):
        averages = smoothing.recursive_macd(candles, windows_per_block=size)
        assert_matches_sql(indicators.ema_macd_full_history, averages, odd_dir)

    def test_smoothed_atr_rsi(self, candles, odd_dir, size):
        smoothed = smoothing.smoothed_atr_rsi(candles, windows_per_block=size)
        assert_matches_sql(indicators.smoothed_atr_rsi, smoothed, odd_dir)

    def test_anchor_drops(self, candles, odd_dir, size):
        signals = detect_anchor_drops(
            candles.filter("time_frame = 3600"), windows_per_block=size
        )
        assert_matches_sql(
            trading.anchor_drop_signals, signals.drop("time_frame"), odd_dir
        )

    def test_indicators_after_each_insert(self, spark, odd_dir, size):
        inserts = read_input(spark, odd_dir, "candle_inserts")
        blocks = insert_views.build_insert_blocks(
            inserts, make_dataframe(spark, insert_views.KNOWN_CANDLE, []), size
        )
        indicators_per_insert = insert_views.indicators_after_each_insert(blocks)
        assert_matches_sql(
            services.indicators_on_insert_stream, indicators_per_insert, odd_dir
        )

    def test_outages(self, spark, odd_dir, size):
        outages = feed_health.find_outages(
            read_input(spark, odd_dir, "feed_messages"), slots_per_block=size
        )
        assert_matches_sql(ingest.feed_outages, outages, odd_dir)


_NEAR_BOUNDARY_MS = st.builds(
    lambda half_minutes, offset_ms: half_minutes * 30_000 + offset_ms,
    st.integers(1, 8),
    st.integers(-1, 1),
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    arrivals=st.lists(
        st.tuples(st.sampled_from("AB"), _NEAR_BOUNDARY_MS, st.integers(1, 9)),
        min_size=8,
        max_size=40,
    ),
    grace=st.sampled_from([0, 30, 150]),
)
def test_replay_matches_sequential_processing(spark, arrivals, grace):
    trades = [
        {
            "arrival_seq": seq,
            "product_id": product,
            "quantity": 0.5,
            "price": float(price),
            "timestamp_ms": time,
        }
        for seq, (product, time, price) in enumerate(arrivals)
    ]
    expected = [
        row
        for seconds in (60, 90)
        for row in by_hand.get_closed_candles(
            by_hand.simulate_candle_service(trades, seconds, grace)[0]
        )
    ]
    assert_same_rows(
        replay_candles(
            make_dataframe(spark, ARCHIVED_TRADE, trades[::-1] + trades[:3]),
            [60, 90],
            grace,
        ),
        expected,
    )
