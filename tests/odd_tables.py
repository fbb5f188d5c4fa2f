"""Small input tables covering edge cases. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta
from pathlib import Path

from tests.support import at, append_input_file

# Two days before the end of January 2025, so the data crosses both day and month boundaries.
START_EPOCH_SECONDS = 1_738_195_200
SYMBOLS = [
    "BTC/USD",
    "BTC/USD",
    "BTC/USD",
    "BTC-USD",
    "btc/usd",
    "BTC/USD ",
    "O'X\"\\/Ω",
    "",
]
NON_FINITE_VALUES = [math.nan, math.inf, -math.inf]

BAD_VALUES = [
    None,
    "",
    "null",
    "{}",
    "[1]",
    '{"product_id":"A","quantity":1,"price":1,"timestamp_ms":5',
    '{"product_id":"A","quantity":1,"price":1,"timestamp_ms":5} trailing',
    '{"product_id":"A","quantity":1,"price":1,"timestamp_ms":5}{}',
    '{"product_id":"A","quantity":1,"price":1,"timestamp_ms":5},{}',
    '{"product_id":"A","quantity":1,"price":1,"timestamp_ms":5,"more":{"a":1}',
    '[{"product_id":"A","quantity":1,"price":1,"timestamp_ms":5}]',
    "{'product_id':'A','quantity':1,'price':1,'timestamp_ms':5}",
    '{"product_id":7,"quantity":1,"price":1,"timestamp_ms":5}',
    '{"product_id":["A"],"quantity":1,"price":1,"timestamp_ms":5}',
    '{"PRODUCT_ID":"A","quantity":1,"price":1,"timestamp_ms":5}',
    '{"product_id":"A","quantity":"1","price":1,"timestamp_ms":5}',
    '{"product_id":"A","quantity":true,"price":1,"timestamp_ms":5}',
    '{"product_id":"A","quantity":{"quantity":1},"price":1,"timestamp_ms":5}',
    '{"product_id":"A","quantity":1,"price":"Infinity","timestamp_ms":5}',
    '{"product_id":"A","quantity":1,"price":1,"timestamp_ms":"5"}',
    '{"product_id":"A","quantity":1,"price":1,"timestamp_ms":5.5}',
    '{"product_id":"A","quantity":1,"price":1,"timestamp_ms":-1}',
    '{"product_id":"A","quantity":1,"price":1,"timestamp_ms":9223372036854775807}',
]

BAD_PAYLOADS = [
    None,
    "",
    "relay closed",
    "heartbeat",
    "{}",
    "17",
    '{"channel":"heartbeat"}',
    '{"channel":"trade","data":null}',
    '{"channel":"trade","data":{"symbol":"A"}}',
    '{"channel":"trade","data":"[1]"}',
    '{"channel":"trade","data":[]}',
    '{"channel":"trade","data":[]} trailing',
    '{"channel":"trade","data":[1]},{}',
    '{"channel":"trade","data":[1]},null,{}',
    '{"channel":"trade","data":[{"SYMBOL":"A","price":1,"qty":1,"timestamp":"2025-01-30T00:00:00Z"}]}',
    '{"channel":"trade","data":[{"symbol":"A"}',
    '[{"channel":"trade","data":[]}]',
    ' \n{"channel":"Trade","note":"Heartbeat","data":[null,3,"x",[],{}]}\t',
]

EDGE_CASE_FIELDS = {
    "symbol": [None, 404, ["BTC/USD"], "UNASKED/USD"],
    "price": [
        None,
        "NaN",
        "1.5",
        "-2e3",
        " 1",
        "1d",
        "0x10",
        "+1",
        ".5",
        "1e999",
        True,
        [1],
        0,
        -1,
        1e-7,
    ],
    "qty": [None, "n/a", "7", "", {"a": 1}, 10**25],
    "trade_id": [None, "12", 12.5, -3, 2**63 - 1, 2**63, 0],
    "timestamp": [
        None,
        1738195200,
        "2025-02-30T00:00:00Z",
        "2025-01-30T24:00:00Z",
        "2025-01-30T00:00:60Z",
        "2025-01-30 00:00:00Z",
        "2025-01-30T00:00:00",
        "2025-01-30T00:00:00+00:00",
        "2025-01-30T00:00:00.Z",
        "2025-01-30T00:00:00Z\n",
        "0000-01-01T00:00:00Z",
        "2025-01-30T00:00:00.999999999999Z",
        "2024-02-29T00:00:00.5Z",
        "1969-12-31T23:59:59.9995Z",
        "0001-01-01T00:00:00Z",
    ],
}


def _trades(rng: random.Random, count: int) -> list[dict]:
    """Generate trades in arrival order.

    Timestamps often tie or fall on a window boundary. Some trades are late, and one is far in the future.
    """
    trades = []
    now_ms = START_EPOCH_SECONDS * 1000
    price = 100.0
    for i in range(count):
        now_ms += rng.choice([0, 1, 29_999, 30_000, 60_000, 900_000])
        price = round(price * rng.uniform(0.99, 1.01), 2)
        timestamp_ms = rng.choice(
            [now_ms] * 5
            + [
                now_ms // 60_000 * 60_000,
                now_ms - rng.choice([1, 45_000, 10**7, 10**8]),
            ]
        )
        trades.append(
            {
                "product_id": rng.choice(SYMBOLS),
                "quantity": rng.choice([0.0, -1.0, 0.25, 3.0, 7.5]),
                "price": price * rng.choice([1] * 60 + [0, -1, 10]),
                "timestamp_ms": timestamp_ms + (10**7 if i == count // 2 else 0),
            }
        )
    return [
        *trades,
        {"product_id": "LONE/USD", "quantity": 0.0, "price": 1.0, "timestamp_ms": 0},
    ]


def _generate_archive(rng: random.Random) -> list[dict]:
    trades = _trades(rng, 1500)
    trades.append(
        {**trades[0], "product_id": "LAST/USD", "timestamp_ms": 253_402_300_799_999}
    )
    invalid_fields = [(name, None) for name in trades[0]]
    invalid_fields += [
        (name, bad) for name in ("price", "quantity") for bad in NON_FINITE_VALUES
    ]
    for name, value in invalid_fields + [
        ("timestamp_ms", bad) for bad in (-1, 253_402_300_800_000, 2**63 - 1, -(2**63))
    ]:
        trades.insert(rng.randrange(len(trades)), {**rng.choice(trades), name: value})
    rows = [{"arrival_seq": 7 * i - 100, **trade} for i, trade in enumerate(trades)]
    rows[-1]["arrival_seq"] = 2**63 - 1
    return rows + rng.choices(rows, k=100) + [rows[500]] * 300


def _topic(rng: random.Random) -> list[dict]:
    trades = _trades(rng, 1500)
    entries = [
        (
            trade["product_id"].replace("/", "-"),
            json.dumps(trade, indent=rng.choice([None, 1])),
        )
        for trade in trades
    ]
    for value in BAD_VALUES:
        entries.insert(rng.randrange(len(entries)), ("A", value))
    # Offsets repeat across partitions, and each product's records span all partitions.
    rows = [
        {
            "log_offset": i // 3,
            "log_partition": i % 3,
            "msg_key": rng.choice([key] * 200 + [None, "WRONG"]),
            "msg_value": value,
            "logged_at": at(START_EPOCH_SECONDS + i * 170.0007),
        }
        for i, (key, value) in enumerate(entries)
    ]
    return rows + rng.choices(rows, k=150)


def _generate_feed(rng: random.Random) -> list[dict]:
    payloads = []
    now = float(START_EPOCH_SECONDS)
    trade_ids = dict.fromkeys(SYMBOLS, 65_500)
    edge_cases = [
        (name, value) for name, values in EDGE_CASE_FIELDS.items() for value in values
    ]
    for _ in range(500):
        now += rng.choice([0, 0.0007, 20, 60])
        items = []
        for symbol in rng.choices(SYMBOLS, k=rng.choice([1, 1, 4])):
            trade_ids[symbol] += rng.choice([1] * 20 + [3, 200_000])
            timestamp = (
                at(now - rng.choice([0] * 9 + [100])).isoformat().replace("+00:00", "Z")
            )
            price = round(rng.uniform(90, 110), 2)
            items.append(
                {
                    "symbol": symbol,
                    "price": price,
                    "qty": 0.5,
                    "trade_id": trade_ids[symbol],
                    "timestamp": timestamp,
                }
            )
        if edge_cases and rng.random() < 0.3:
            items.insert(0, {**items[0], **dict([edge_cases.pop()])})
        body = {
            "channel": "trade",
            "type": rng.choice(["update"] * 20 + ["snapshot", None]),
            "data": items,
        }
        payloads.append(
            json.dumps(
                {**body, "note": "heartbeat"} if rng.random() < 0.02 else body,
                ensure_ascii=False,
            )
        )
    for payload in BAD_PAYLOADS + rng.choices(payloads, k=30):
        payloads.insert(rng.randrange(len(payloads) - 100, len(payloads)), payload)
    return [
        {
            "message_seq": 5 * i,
            "producer_id": rng.choice([1, 1, 1, 2]),
            "received_at": at(
                START_EPOCH_SECONDS + 30 * i + rng.choice([0, 0, 0.000001, -200])
            ),
            "payload": payload,
        }
        for i, payload in enumerate(payloads)
    ]


def _generate_subscriptions() -> list[tuple]:
    pairs = [(1, symbol) for symbol in SYMBOLS] + [
        (2, "BTC/USD"),
        (2, "SILENT/USD"),
        (3, "BTC/USD"),
    ]
    return [
        (*pair, at(START_EPOCH_SECONDS + repeat // 2))
        for pair in pairs
        for repeat in range(3)
    ]


def _generate_closes(rng: random.Random, count: int) -> list[float]:
    """Generate closing prices as a random walk with flat, strictly decreasing and all-zero runs."""
    closes = [100.0]
    while len(closes) < count:
        for _ in range(30):
            closes.append(round((closes[-1] or 100) * rng.uniform(0.975, 1.025), 2))
        last = closes[-1]
        closes += rng.choice(
            [
                [],
                [last] * 20,
                [last - 0.25 * step for step in range(18)],
                [0.0] * 28,
                [-last, last],
            ]
        )
    return closes[:count]


def _candles(rng: random.Random) -> list[dict]:
    rows = []
    series = [
        (symbol, time_frame, 130)
        for symbol in SYMBOLS[2:]
        for time_frame in (60, 3600, 14400, 86400)
    ]
    series += [(f"SHORT{count}", 3600, count) for count in (1, 14, 15, 16, 26, 27)]
    series += [("BTC/USD", 20864, 40), ("WRAPPED", 20864, 5)]
    series += [("NO-FRAME", 0, 30), ("NO-FRAME", -60, 30), ("LONG", 3600, 600)]
    for symbol, time_frame, count in series:
        step = 86400 if time_frame == 20864 else abs(time_frame) or 1
        time = START_EPOCH_SECONDS + 4 * 86400 - count * step
        for close in _generate_closes(rng, count):
            time += step * rng.choice([1] * 25 + [3])
            spread = (
                0.0
                if rows and rows[-1]["close"] == close
                else rng.choice([0.5, 1.0, 1.0, -0.25])
            )
            rows.append(
                {
                    "symbol": symbol,
                    "time_frame": time_frame,
                    "time": at(time + rng.choice([0] * 60 + [0.5])),
                    "open": close,
                    "high": close + spread,
                    "low": close - spread,
                    "close": close,
                    "volume": rng.choice([1.0] * 30 + [0.0, -0.0, -2.0]),
                    "num_trades": rng.choice([1] * 30 + [0]),
                }
            )
    rows.sort(key=lambda row: row["time"] + timedelta(days=rng.choice([0] * 30 + [2])))
    for override in [
        {},
        {"close": 55.5},
        {"high": 500.0},
        {"volume": 9.0},
        {"low": math.nan},
        {"open": math.inf},
    ] * 15:
        index = rng.randrange(len(rows))
        rows.insert(rng.randrange(index, len(rows)), {**rows[index], **override})
    return [{"insert_seq": 3 * i, **row} for i, row in enumerate(rows)]


def _random_timestamp(rng: random.Random):
    return at(
        START_EPOCH_SECONDS
        + rng.choice([-86400, 3600, 90000, 180000])
        + rng.choice([0, 150, 300, 300.001, 450, 7200])
    )


def _generate_signals(rng: random.Random) -> list[dict]:
    return [
        {
            "insert_seq": seq,
            "signal_id": f"id-{rng.randrange(150)}",
            "time": _random_timestamp(rng),
            "symbol": rng.choice([*SYMBOLS, "NO-MARKET"]),
            "type": rng.choice(["dca_buy", "STOP_LOSS", ""]),
            "intended_notional": 100.0,
            "intended_price": rng.choice([100.0, 100.0, 0.0, -1.0, *NON_FINITE_VALUES]),
            "drop_from_anchor_pct": 1.0,
            "atr_at_signal": rng.choice([2.0, 2.0, 0.0, *NON_FINITE_VALUES]),
            "config_version": " v1",
        }
        for seq in range(200)
    ]


def _fills(rng: random.Random) -> list[dict]:
    return [
        {
            "insert_seq": seq,
            "exec_id": f"id-{rng.randrange(500)}",
            "order_id": f"order-{rng.randrange(30)}",
            "time": _random_timestamp(rng),
            "symbol": rng.choice([*SYMBOLS, "NO-MARKET"]),
            "side": rng.choice(
                ["buy", "buy", "sell", "sell", " BUY ", "Sell", "", "\tbuy"]
            ),
            "fill_px": rng.choice([99.5, 100.1, 103.3, 0.0] * 5 + NON_FINITE_VALUES),
            "fill_qty": rng.choice([0.1, 0.2, 0.3, 5.0] * 5 + [0.0, -1.0, math.inf]),
            "fee_usd": rng.choice([0.01] * 20 + [-0.5, math.nan]),
        }
        for seq in range(600)
    ]


def _generate_positions(rng: random.Random) -> list[dict]:
    return [
        {
            "insert_seq": seq,
            "date": at(
                START_EPOCH_SECONDS + 86400 * rng.choice([-400, *range(-45, 20)])
            ).date(),
            "btc_qty": rng.choice([0.0, 1.0, 2.5]),
            "avg_cost": rng.choice([0.0, 95.0, 105.0, math.nan]),
            "cash_usd": rng.choice([0.0, 40.0, 1000.0, math.inf]),
            "last_dca_anchor_px": rng.choice([0.0, 100.0]),
        }
        for seq in range(300)
    ]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    """Write all input tables, with rows in arbitrary order."""
    rng = random.Random(seed)
    tables = {
        "trades": _generate_archive(rng),
        "trade_topic": _topic(rng),
        "feed_messages": _generate_feed(rng),
        "subscriptions": _generate_subscriptions(),
        "candle_inserts": _candles(rng),
        "signal_inserts": _generate_signals(rng),
        "execution_inserts": _fills(rng),
        "position_inserts": _generate_positions(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        append_input_file(data_dir, name, rows)
    symbol_positions = [
        row | {"symbol": rng.choice(SYMBOLS), "qty": row["btc_qty"]}
        for row in _generate_positions(rng)
    ]
    append_input_file(data_dir, "symbol_position_inserts", symbol_positions)
