"""Tests for decoding individual messages and records. All payloads, including the malformed ones, are synthetic."""

import json

from tests.odd_tables import BAD_VALUES
from tests.support import make_dataframe, records, to_sorted_tuples
from tickloom.functions.clock import LAST_EPOCH_MS
from tickloom.operators.feed import (
    decode_messages,
    filter_live_trades,
    filter_subscribed,
)
from tickloom.operators.trades import encode_trades, parse_values
from tickloom.schemas import STRING, TRADE, make_schema
from tickloom.settings import ProducerSettings
from tickloom.streaming.producer import TradeProducer
from tickloom.streaming.runner import await_queries

VALID_TRADE = {
    "symbol": "A/B",
    "price": 2.5,
    "qty": 4,
    "timestamp": "1970-01-01T00:00:37.708999Z",
}


def make_trade_message(*overrides: dict, **envelope) -> str:
    return json.dumps(
        {
            "channel": "trade",
            **envelope,
            "data": [VALID_TRADE | override for override in overrides],
        }
    )


def decode(spark, *payloads: str | None):
    return decode_messages(
        make_dataframe(
            spark, make_schema(payload=STRING), [(payload,) for payload in payloads]
        )
    )


def test_decodes_plain_text_files(spark, tmp_path):
    (tmp_path / "feed.txt").write_text(
        '{"channel":"heartbeat"}\n'
        + make_trade_message({}, {"price": "1e2", "qty": "-0.5"})
    )
    trades = filter_live_trades(
        decode_messages(spark.read.text(str(tmp_path)).toDF("payload"))
    )
    assert to_sorted_tuples(trades, *TRADE.names) == [
        ("A/B", -0.5, 100, 37708),
        ("A/B", 4, 2.5, 37708),
    ]


def test_producer_reads_json_lines_capture(spark, tmp_path):
    message = {
        "message_seq": 1,
        "producer_id": 1,
        "received_at": "1970-01-01T00:01:00Z",
        "payload": make_trade_message({}),
    }
    (tmp_path / "feed.json").write_text(
        json.dumps(message) + "\n" + json.dumps(message)[:40]
    )
    paths = (str(tmp_path / name) for name in ("feed.json", "topic", "producer"))
    producer = TradeProducer(
        spark, ProducerSettings(*paths, product_ids=["A/B"], source_format="json")
    )
    await_queries(producer.start())
    assert to_sorted_tuples(
        parse_values(producer.topic.read(spark)), "msg_key", *TRADE.names
    ) == [("A-B", "A/B", 4, 2.5, 37708)]
    assert to_sorted_tuples(producer.quarantine.read(), "reason") == [("unparsable",)]


def test_each_item_gets_first_matching_rejection_reason(spark):
    overrides = [
        {"symbol": 1, "price": None},
        {"price": "NaN", "qty": None},
        {},
        {"qty": " 1"},
        {"timestamp": "soon"},
    ]
    assert [
        reason
        for _, reason in to_sorted_tuples(
            decode(spark, make_trade_message(*overrides)), "item_index", "reason"
        )
    ] == [
        "bad_symbol",
        "bad_price",
        None,
        "bad_quantity",
        "bad_timestamp",
    ]


def test_duplicate_json_keys_use_last_value_regardless_of_session_config(spark):
    strict_session = spark.newSession()
    strict_session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    valid_json = json.dumps(VALID_TRADE)
    double_encoded = json.dumps(json.dumps(VALID_TRADE))
    items = [
        valid_json[:-1] + ', "price": "7", "side": 1, "side": 2, "trade_id": 5}',
        "null",
        "[1]",
        double_encoded,
        valid_json,
    ]
    items += [
        json.dumps(VALID_TRADE | override)
        for override in ({"symbol": 1}, {"trade_id": "5"}, {"trade_id": 5.5})
    ]
    payload = '{"data": [], "extra": {"a": 1, "a": 2}, "type": "update", "type": "snapshot", "data": [%s]}'
    decoded = decode(strict_session, payload % ", ".join(items))
    assert to_sorted_tuples(decoded, "item_index", "reason", "price", "trade_id") == [
        (0, None, 7, 5),
        *[(index, "bad_symbol", None, None) for index in (1, 2, 3)],
        (4, None, 2.5, None),
        (5, "bad_symbol", 2.5, None),
        *[(index, None, 2.5, None) for index in (6, 7)],
    ]
    assert set(to_sorted_tuples(decoded, "is_snapshot")) == {(True,)}
    rejected = decode(
        strict_session,
        '{"a": 1, "a": 2}',
        '{"data": [], "data": 3}',
        '{"a": 1, "a": }',
        '{"a": 1, "a": 1}, {}',
    )
    assert (
        to_sorted_tuples(rejected, "reason")
        == [("no_data",)] * 2 + [("unparsable",)] * 2
    )


def test_oversized_ignored_field_does_not_drop_trades(spark):
    oversized_value = "x" * 21_000_000
    decoded = decode(
        spark,
        make_trade_message({}, note=oversized_value),
        make_trade_message({"note": oversized_value}),
    )
    assert to_sorted_tuples(decoded, "reason", "price") == [(None, 2.5)] * 2


def test_whole_messages_are_rejected_or_skipped(spark):
    decoded = decode(
        spark,
        None,
        '{"method":"subscribe"}',
        make_trade_message(),
        make_trade_message({"note": "after a heartbeat"}),
    )
    assert to_sorted_tuples(decoded, "item_index", "reason") == [
        (-1, "no_data"),
        (-1, "unparsable"),
    ]


def test_keeps_only_live_trades_for_subscribed_products(spark):
    decoded = decode(
        spark,
        make_trade_message({}, {"symbol": "a/b"}, {"symbol": "A/B "}),
        make_trade_message({}, type="snapshot"),
    )
    assert to_sorted_tuples(
        filter_subscribed(filter_live_trades(decoded), ["A/B"]), "product_id"
    ) == [("A/B",)]
    assert filter_subscribed(filter_live_trades(decoded), []).isEmpty()


def test_rejects_all_malformed_records(spark):
    parsed = parse_values(
        make_dataframe(
            spark, make_schema(msg_value=STRING), [(value,) for value in BAD_VALUES]
        )
    )
    assert [row["reason"] is None for row in records(parsed)] == [False] * len(
        BAD_VALUES
    )


def test_encoding_round_trip_is_lossless(spark):
    trades = [
        ('a/"b"/\\ \n\u03a9\U0001f4c8', 5e-324, 1.7976931348623157e308, 0),
        ("", 0.1 + 0.2, 2e23, LAST_EPOCH_MS),
    ]
    encoded = encode_trades(make_dataframe(spark, TRADE, trades), 4).select(
        "msg_key", "msg_value"
    )
    assert to_sorted_tuples(parse_values(encoded), *TRADE.names) == sorted(trades)
    assert to_sorted_tuples(encoded, "msg_key") == sorted(
        (trade[0].replace("/", "-"),) for trade in trades
    )
