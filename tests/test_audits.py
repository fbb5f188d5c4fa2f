"""Tests for the clock jump, resend and candle close delay audits on synthetic trades with known outcomes."""

import json

from tests.support import at, append_input_file, to_sorted_tuples
from tickloom.plans import archive, ingest
from tickloom.schemas import DAY


def test_only_future_dated_trades_are_flagged_as_clock_jumps(spark, tmp_path):
    scenarios = {
        "future": [50, 55, 2 * DAY, 57, 58, 70],
        "stragglers": [50, 55, 61, 57, 58, 59],
        "old stragglers after a lull": [50, 55, 2 * DAY, 1, 2, 3],
        "trading goes on after a lull": [50, 2 * DAY, 2 * DAY, 57, 58, 59],
    }
    arrivals = [
        (product, seconds) for product, times in scenarios.items() for seconds in times
    ]
    append_input_file(
        tmp_path,
        "trades",
        [
            (seq, name, 2.0, 1.0, time * 1000)
            for seq, (name, time) in enumerate(arrivals)
        ],
    )
    jumps = archive.clock_jump_losses(spark, str(tmp_path))
    columns = (
        "product_id",
        "arrival_seq",
        "ahead_by_ms",
        "dropped_trades",
        "dropped_volume",
    )
    assert to_sorted_tuples(jumps, *columns) == [
        ("future", 2, (2 * DAY - 57) * 1000, 3, 6)
    ]


def test_resend_after_window_close_is_excluded_from_candle_volume(spark, tmp_path):
    def make_trade(trade_id: int, minute: int, qty: int) -> dict:
        timestamp = f"1970-01-01T00:0{minute}:00Z"
        return {
            "symbol": "A",
            "trade_id": trade_id,
            "price": 1,
            "qty": qty,
            "timestamp": timestamp,
        }

    first = make_trade(1, 0, 1)
    second = make_trade(2, 0, 10)
    third = make_trade(3, 1, 100)
    last = make_trade(4, 2, 1000)
    items = [first, second, first, third, second, last, third, last]
    messages = [
        (seq, 1, at(0), json.dumps({"data": [item]})) for seq, item in enumerate(items)
    ]
    append_input_file(tmp_path, "feed_messages", messages)
    append_input_file(tmp_path, "subscriptions", [(1, "A", at(0))])
    columns = (
        "time",
        "resent_trades",
        "dropped_resends",
        "unique_volume",
        "counted_volume",
        "published_volume",
    )
    assert to_sorted_tuples(
        ingest.resend_volume_impact(spark, str(tmp_path)), *columns
    ) == [(at(0), 1, 1, 11, 12, 22)]


def test_candle_close_is_delayed_until_next_trade_for_product(spark, tmp_path):
    def make_topic_record(offset: int, seconds: int) -> tuple:
        value = {
            "product_id": "A",
            "quantity": 1,
            "price": 1,
            "timestamp_ms": seconds * 1000,
        }
        return offset, 0, "A", json.dumps(value), at(seconds + 1)

    append_input_file(
        tmp_path,
        "trade_topic",
        [
            make_topic_record(0, 5),
            make_topic_record(1, 63),
            make_topic_record(1, 63),
            make_topic_record(2, 70),
            make_topic_record(3, 319),
        ],
    )
    delays = ingest.candle_close_delay(spark, str(tmp_path), [60])
    columns = "closed_candles", "mean_delay_ms", "max_delay_ms", "overdue_candles"
    assert to_sorted_tuples(delays, *columns) == [(2, 102_000, 200_000, 1)]
