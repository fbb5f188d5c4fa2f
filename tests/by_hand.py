"""Row-by-row reference implementations, written for clarity and used to verify the Spark operators."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

from tests.support import at


def simulate_candle_service(
    trades: Iterable[dict], window_seconds: int, grace: int = 0
) -> tuple[list[dict], list[dict]]:
    """Process trades in arrival order and return the candles, with an ``is_closed`` flag, and the late trades."""
    watermarks = defaultdict(int)
    trades_by_window = {}
    late_trades = []
    for trade in trades:
        symbol, price = trade["product_id"], trade["price"]
        start = trade["timestamp_ms"] // 1000 // window_seconds * window_seconds
        if watermarks[symbol] >= (start + window_seconds + grace) * 1000:
            late_trades.append(trade)
            continue
        watermarks[symbol] = max(watermarks[symbol], trade["timestamp_ms"])
        trades_by_window.setdefault((symbol, start), []).append(
            (price, trade["quantity"])
        )
    candles = [
        {
            "symbol": symbol,
            "time_frame": window_seconds,
            "time": at(start),
            "open": window_trades[0][0],
            "high": max(window_trades)[0],
            "low": min(window_trades)[0],
            "close": window_trades[-1][0],
            "volume": sum(quantity for _, quantity in window_trades),
            "num_trades": len(window_trades),
            "is_closed": watermarks[symbol] >= (start + window_seconds + grace) * 1000,
        }
        for (symbol, start), window_trades in trades_by_window.items()
    ]
    return candles, late_trades


def get_closed_candles(candles: Iterable[dict]) -> list[dict]:
    return [
        {name: row[name] for name in row if name != "is_closed"}
        for row in candles
        if row["is_closed"]
    ]


def make_candle_series(
    closes: Sequence[float],
    symbol: str = "A",
    frame: int = 60,
    spread: float = 1.0,
    start: int = 0,
) -> list[dict]:
    """Build consecutive candles from closing prices, with the high and low ``spread`` above and below each close."""
    return [
        {
            "symbol": symbol,
            "time_frame": frame,
            "time": at(start + index * frame),
            "open": float(close),
            "high": close + spread,
            "low": close - spread,
            "close": float(close),
            "volume": 1.0,
            "num_trades": 1,
            "insert_seq": index,
        }
        for index, close in enumerate(closes)
    ]
