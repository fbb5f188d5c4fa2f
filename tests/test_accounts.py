"""Tests for the position ledger, lot matching and backtesting against hand-computed results."""

import pytest

from tests.by_hand import make_candle_series
from tests.support import (
    assert_same_rows,
    at,
    append_input_file,
    make_dataframe,
    to_sorted_tuples,
)
from tickloom.operators.backtest import BacktestRules, simulate_fills
from tickloom.operators.fills import compute_daily_positions
from tickloom.plans import trading
from tickloom.plans.common import read_stored_candles
from tickloom.schemas import EXECUTION_INSERT, HOUR


def make_fills(symbol: str, *trades: tuple, first_seq: int = 0) -> list[tuple]:
    """Build execution inserts one second apart from (side, quantity, price[, fee]) tuples."""
    return [
        (
            seq,
            f"{symbol}{seq}",
            "order",
            at(seq),
            symbol,
            side,
            float(price),
            float(qty),
            float(sum(fee)),
        )
        for seq, (side, qty, price, *fee) in enumerate(trades, first_seq)
    ]


def test_large_oversell_preserves_precision_of_later_buys(spark):
    rows = [
        *make_fills("A", ("sell", 5e9, 1), ("buy", 0.12345678, 1)),
        *make_fills("B", ("sell", 1e17, 1), ("buy", 1, 2), ("buy", 1, 4), first_seq=2),
        *make_fills(
            "C",
            ("sell", 1e17, 1),
            ("buy", 1, 2),
            ("sell", 3, 1),
            ("buy", 5, 7),
            first_seq=5,
        ),
        # Pad the input so that the fills above land in the same block.
        *make_fills("D", *[("buy", 1, 1)] * 2000, first_seq=9),
        *make_fills("B", ("buy", 2, 5), first_seq=2009),
    ]
    positions = compute_daily_positions(
        make_dataframe(spark, EXECUTION_INSERT, rows)
    ).filter("symbol != 'D'")
    assert to_sorted_tuples(positions, "symbol", "qty", "avg_cost") == [
        ("A", 0.12345678, 1),
        ("B", 4, 4),
        ("C", 5, 7),
    ]


def test_sells_match_only_prior_lots_in_fifo_order(spark, tmp_path):
    trades = [
        ("sell", 9, 1),
        ("buy", 0.1, 10, 1),
        ("buy", 0.2, 20, 4),
        ("sell", 0.15, 30, 3),
        ("sell", 0.25, 40, 5),
    ]
    trades += [("buy", 1e-9, 1), ("buy", 2, 50), ("sell", 0.5, 45)]
    append_input_file(tmp_path, "execution_inserts", make_fills("A", *trades))
    gains = trading.realized_gains_by_lot(spark, str(tmp_path), str(tmp_path / "out"))
    assert to_sorted_tuples(
        gains, "sell_exec_id", "buy_exec_id", "qty", "fee_usd", "gain_usd"
    ) == [
        pytest.approx(("A3", "A1", 0.1, 1 + 2, 2 - 3)),
        pytest.approx(("A3", "A2", 0.05, 1 + 1, 0.5 - 2)),
        pytest.approx(("A4", "A2", 0.15, 3 + 3, 3 - 6)),
        pytest.approx(("A7", "A6", 0.5, 0, -2.5)),
    ]
    [lots_dir] = (tmp_path / "out/lots").iterdir()
    assert to_sorted_tuples(
        spark.read.parquet(f"{lots_dir}/open"), "exec_id", "unsold_qty"
    ) == [("A6", 1.5)]
    assert to_sorted_tuples(
        spark.read.parquet(f"{lots_dir}/uncovered"), "exec_id", "uncovered_qty"
    ) == [("A0", 9), ("A4", 0.1)]


def test_orders_fill_at_next_open_and_expire_on_insufficient_cash(spark, tmp_path):
    append_input_file(
        tmp_path,
        "candle_inserts",
        make_candle_series([7, 100, 80, 50, 20, 20, 80, 90, 10], frame=HOUR),
    )
    settings = {
        "thresholds_pct": [10],
        "stake_usd": 100,
        "fee_rate": 0.01,
        "starting_cash_usd": 250,
    }
    positions = trading.strategy_backtest(
        spark, str(tmp_path), str(tmp_path / "out"), **settings
    )
    [fills_dir] = (tmp_path / "out/backtests").glob("*/*/fills")
    assert to_sorted_tuples(
        spark.read.parquet(str(fills_dir)), "fill_count", "side", "fill_px", "fill_qty"
    ) == [
        (1, "buy", 100, 1),
        (2, "buy", 50, 2),
        (3, "sell", 90, 3),
        (4, "buy", 10, 10),
    ]
    [daily_position] = to_sorted_tuples(
        positions, "fill_count", "fees_usd", "qty", "avg_cost", "cash_usd", "equity_usd"
    )
    assert daily_position == pytest.approx((4, 5.7, 10, 10, 214.3, 314.3))


def test_backtest_fills_are_independent_of_batch_size(spark, odd_dir):
    candles = read_stored_candles(spark, str(odd_dir), HOUR).filter(
        "open > 0 AND close > 0"
    )
    batched_fills = simulate_fills(candles, BacktestRules(), candles_per_round=40)
    assert_same_rows(batched_fills, simulate_fills(candles, BacktestRules()))
