"""Test the strategy rules with price series constructed to trigger them."""

import pytest
from pyspark.sql.functions import col, lit

from tests.by_hand import make_candle_series
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    append_input_file,
    make_dataframe,
    records,
    to_sorted_tuples,
)
from tickloom.operators.strategy import Strategy, generate_signals
from tickloom.operators.versions import current_positions
from tickloom.plans import trading
from tickloom.plans.common import read_stored_candles
from tickloom.schemas import CANDLE, DAY, HOUR, POSITION
from tickloom.sources.inputs import read_input

LOW_VOLATILITY_CLOSES = [100, 100.5] * 9


def signals(
    spark, closes, units=2.0, cash=1000.0, symbol="BTC/USD", position_day=-1
) -> list[tuple]:
    candles_df = make_dataframe(spark, CANDLE, make_candle_series(closes, symbol, HOUR))
    positions_df = make_dataframe(
        spark, POSITION, [(at(position_day * DAY).date(), units, 100.0, cash, 100.0)]
    )
    return to_sorted_tuples(
        generate_signals(candles_df, positions_df, Strategy()),
        "time",
        "type",
        "intended_notional",
    )


def test_dca_buy_triggers_daily_and_is_capped_by_cash(spark):
    assert signals(spark, LOW_VOLATILITY_CLOSES * 3, cash=40.0) == [
        (at(25 * HOUR), "dca_buy", 40),
        (at(49 * HOUR), "dca_buy", 40),
    ]
    assert signals(spark, LOW_VOLATILITY_CLOSES * 3, cash=0.0) == []


def test_dip_buy_triggers_once_per_dip(spark):
    assert signals(spark, LOW_VOLATILITY_CLOSES + [94, 93.9, 93.8], units=0.0) == [
        (at(19 * HOUR), "dip_buy", 250)
    ]


def test_symbol_without_position_only_triggers_dip_buys(spark):
    assert signals(
        spark, LOW_VOLATILITY_CLOSES * 2 + [80, 130], symbol="OTHER/USD"
    ) == [(at(37 * HOUR), "dip_buy", 250)]


def test_crash_triggers_full_stop_loss_instead_of_dip_buy(spark):
    assert signals(spark, LOW_VOLATILITY_CLOSES + [80, 79]) == [
        (at(19 * HOUR), "stop_loss", 160)
    ]


def test_rally_takes_partial_profit_only_with_open_position(spark):
    assert signals(spark, LOW_VOLATILITY_CLOSES + [110, 111]) == [
        (at(19 * HOUR), "take_profit", 55)
    ]
    assert signals(spark, LOW_VOLATILITY_CLOSES + [110, 111], units=0.0) == []


def test_total_daily_sells_are_capped_by_position(spark):
    assert signals(spark, LOW_VOLATILITY_CLOSES + [80, 100, 60], units=0.7) == [
        (at(19 * HOUR), "stop_loss", 56)
    ]
    assert signals(spark, LOW_VOLATILITY_CLOSES + [110, 60]) == [
        (at(19 * HOUR), "take_profit", 55),
        (at(20 * HOUR), "stop_loss", 90),
    ]


def test_position_and_cash_are_tracked_per_product_across_runs(spark, tmp_path):
    accounts = [
        ("A", 0.0, 999.0),
        ("A", 0.0, 300.0),
        ("B", 0.0, 70.0),
        ("C", 2.0, 0.0),
        ("C", 9.0, float("nan")),
    ]
    positions = [
        (at(-DAY).date(), symbol, qty, 100.0, cash, 100.0, insert_seq)
        for insert_seq, (symbol, qty, cash) in enumerate(accounts)
    ]
    append_input_file(tmp_path, "symbol_position_inserts", positions)
    closes = {
        "A": LOW_VOLATILITY_CLOSES + [94, 94],
        "B": LOW_VOLATILITY_CLOSES + [100, 94],
        "C": LOW_VOLATILITY_CLOSES + [110, 60],
        "UNFUNDED": LOW_VOLATILITY_CLOSES + [94, 94],
    }
    candles = [
        row
        for symbol in closes
        for row in make_candle_series(closes[symbol], symbol, HOUR)
    ]
    inserts = [
        row | {"insert_seq": insert_seq}
        for insert_seq, row in enumerate(sorted(candles, key=lambda row: row["time"]))
    ]
    for batch in (inserts[:-4], inserts[-4:]):
        append_input_file(tmp_path, "candle_inserts", batch)
        stored_df = trading.product_signal_service(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    expected = [
        ("A", "dip_buy", 250),
        ("B", "dip_buy", 70),
        ("C", "stop_loss", 90),
        ("C", "take_profit", 55),
    ]
    assert (
        to_sorted_tuples(stored_df, "symbol", "type", "intended_notional") == expected
    )


def test_position_is_not_visible_until_end_of_day(spark):
    assert signals(spark, LOW_VOLATILITY_CLOSES + [110, 111], position_day=0) == []


def test_new_position_below_stop_price_triggers_only_stop_loss(spark):
    candles_df = make_dataframe(
        spark, CANDLE, make_candle_series(LOW_VOLATILITY_CLOSES * 3, "BTC/USD", HOUR)
    )
    flat_position = (at(-DAY).date(), 0.0, 0.0, 900.0, 0.0)
    open_position = (at(0).date(), 2.0, 150.0, 600.0, 0.0)
    positions_df = make_dataframe(spark, POSITION, [flat_position, open_position])
    actual = to_sorted_tuples(
        generate_signals(candles_df, positions_df, Strategy()),
        "time",
        "type",
        "intended_notional",
    )
    assert actual == [(at(DAY), "stop_loss", 201)]


def test_daily_cash_is_shared_across_symbols_and_incremental_runs(spark, tmp_path):
    append_input_file(
        tmp_path, "position_inserts", [(at(-DAY).date(), 0.0, 0.0, 300.0, 0.0, 1)]
    )
    closes = {
        "A": LOW_VOLATILITY_CLOSES + [94] * 3,
        "B": LOW_VOLATILITY_CLOSES + [100, 94, 94],
        "C": LOW_VOLATILITY_CLOSES + [100, 100, 94],
    }
    candles = [
        row
        for symbol in closes
        for row in make_candle_series(closes[symbol], symbol, HOUR)
    ]
    candles.sort(key=lambda row: row["time"])
    inserts = [
        row | {"insert_seq": insert_seq} for insert_seq, row in enumerate(candles)
    ]
    first_batch_file = append_input_file(tmp_path, "candle_inserts", inserts[:-6])
    trading.signal_generator_service(spark, str(tmp_path), str(tmp_path / "out"))
    first_batch_file.unlink()
    append_input_file(tmp_path, "candle_inserts", inserts[-6:])
    stored_df = trading.signal_generator_service(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert to_sorted_tuples(stored_df, "symbol", "type", "intended_notional") == [
        ("A", "dip_buy", 250),
        ("B", "dip_buy", 50),
    ]


def test_signals_have_no_lookahead_bias(spark, sample_dir):
    candles_df = read_stored_candles(spark, str(sample_dir))
    positions_df = current_positions(
        read_input(spark, str(sample_dir), "position_inserts")
    )
    all_signals_df = generate_signals(candles_df, positions_df, Strategy())
    times = to_sorted_tuples(all_signals_df, "time")
    [cutoff] = times[len(times) // 2]
    early_signals_df = generate_signals(
        candles_df.filter(col("time") < lit(cutoff)),
        positions_df.filter(col("date") < lit(cutoff.date())),
        Strategy(),
    )
    assert_same_rows(
        early_signals_df, all_signals_df.filter(col("time") <= lit(cutoff))
    )


def test_signal_service_is_idempotent_per_config_version(spark, sample_dir, tmp_path):
    initial_signals = records(
        trading.signal_generator_service(spark, str(sample_dir), str(tmp_path))
    )
    initial_files = list_data_files(tmp_path)
    trading.signal_generator_service(spark, str(sample_dir), str(tmp_path))
    assert initial_signals and list_data_files(tmp_path) == initial_files
    all_signals = records(
        trading.signal_generator_service(
            spark, str(sample_dir), str(tmp_path), dip_pct=1
        )
    )
    assert len({row["config_version"] for row in all_signals}) == 2
    assert sorted(row["insert_seq"] for row in all_signals) == list(
        range(1, len({row["signal_id"] for row in all_signals}) + 1)
    )


@pytest.mark.parametrize(
    "service", [trading.signal_generator_service, trading.product_signal_service]
)
def test_signals_have_positive_amounts_and_no_nulls(spark, data_dir, service):
    for row in records(service(spark, str(data_dir))):
        assert None not in row.values()
        assert (
            min(row["intended_notional"], row["intended_price"], row["atr_at_signal"])
            > 0
        )


@pytest.mark.parametrize("settings", [{"dip_pct": 0}, {"profit_share": 2}, {"dip": 3}])
def test_invalid_settings_are_rejected(spark, empty_dir, settings):
    with pytest.raises(ValueError):
        trading.signal_generator_service(spark, str(empty_dir), **settings)
