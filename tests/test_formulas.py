"""Check indicator formulas against hand-calculated values."""

import pytest

from tests.by_hand import make_candle_series
from tests.support import assert_same_rows, at, make_dataframe, records
from tickloom.functions.formulas import atr, ema, macd, rsi, sma, standard_indicators
from tickloom.operators.indicators import (
    build_indicator_rows,
    latest_indicators,
    sweep_periods,
    with_indicators,
)
from tickloom.operators.smoothing import recursive_macd
from tickloom.schemas import CANDLE, INDICATOR_VALUES


def get_latest_indicators(spark, candles, indicators=None) -> dict:
    [row] = records(
        latest_indicators(make_dataframe(spark, CANDLE, candles), indicators)
    )
    return row


def test_each_indicator_starts_after_its_warmup_period(spark):
    rows = records(
        with_indicators(
            make_dataframe(spark, CANDLE, make_candle_series(range(1, 31))),
            standard_indicators(),
        ).orderBy("time")
    )
    first_non_null_positions = {
        name: 1 + [row[name] is None for row in rows].index(False)
        for name in INDICATOR_VALUES
    }
    assert first_non_null_positions == {
        "sma_14": 15,
        "ema_14": 15,
        "atr_14": 16,
        "rsi_14": 16,
        "macd": 27,
    }


def test_flat_market_has_null_atr_and_unnormalized_averages(spark):
    row = get_latest_indicators(spark, make_candle_series([100] * 30, spread=0.0))
    assert (row["atr_14"], row["rsi_14"], row["sma_14"]) == (None, 100, 100)
    assert (row["ema_14"], row["macd"]) == pytest.approx((86.51256684, 12.22095651))


def test_normalized_weights_preserve_constant_series(spark):
    indicators = {
        "ema": ema(normalized=True),
        "macd": macd(normalized=True, keep_zero=True),
    }
    row = get_latest_indicators(spark, make_candle_series([100] * 30), indicators)
    assert (row["ema"], row["macd"]) == pytest.approx((100, 0), abs=1e-12)


def test_atr_and_rsi_average_periods_plus_one_values(spark):
    row = get_latest_indicators(
        spark,
        make_candle_series([500, 10, 40, 30, 32], spread=0.0),
        {"atr": atr(2), "rsi": rsi(2)},
    )
    assert (row["atr"], row["rsi"]) == pytest.approx(((30 + 10 + 2) / 3, 100 * 32 / 42))


def test_macd_anchored_at_oldest_close(spark):
    row = get_latest_indicators(
        spark, make_candle_series(range(1, 31)), {"macd": macd(anchor="oldest")}
    )
    assert row["macd"] == pytest.approx((2 / 13 - 2 / 27) * 5)


@pytest.mark.parametrize(
    ("candles", "expected_rsi", "rows"),
    [
        (make_candle_series([100] * 30, spread=0.0), 100, 0),
        (make_candle_series([100] * 30), 100, 4),
        (make_candle_series(range(100, 70, -1)), 0, 0),
        (make_candle_series(range(70, 100)), 100, 4),
    ],
    ids=["flat", "flat with a range", "only falling", "only rising"],
)
def test_rows_with_zero_indicator_are_dropped(spark, candles, expected_rsi, rows):
    assert get_latest_indicators(spark, candles)["rsi_14"] == expected_rsi
    assert build_indicator_rows(make_dataframe(spark, CANDLE, candles)).count() == rows


def test_indicators_are_unaffected_by_gaps_and_other_series(spark):
    contiguous_candles = make_candle_series([100 + i * 7 % 11 for i in range(40)])
    candles_with_gaps = [
        {**row, "time": at(i**2 * 100_000)} for i, row in enumerate(contiguous_candles)
    ]
    other_series = make_candle_series(range(40), symbol="a") + make_candle_series(
        range(40), frame=3600
    )
    actual_df = build_indicator_rows(
        make_dataframe(spark, CANDLE, candles_with_gaps + other_series)
    ).filter("symbol = 'A' AND time_frame = 60")
    assert_same_rows(
        actual_df.drop("time"),
        build_indicator_rows(make_dataframe(spark, CANDLE, contiguous_candles)).drop(
            "time"
        ),
    )


def test_averages_are_null_for_non_positive_periods(spark):
    row = get_latest_indicators(
        spark,
        make_candle_series(range(1, 31)),
        {"sma": sma(0), "ema": ema(-1), "macd": macd(slow=0)},
    )
    assert (row["sma"], row["ema"], row["macd"]) == (None, None, None)


@pytest.mark.parametrize(
    "build",
    [
        lambda: ema(1),
        lambda: macd(fast=1),
        lambda: macd(anchor="middle"),
        lambda: atr(0),
        lambda: rsi(0),
        lambda: sweep_periods(None, [14, 1]),
        lambda: recursive_macd(None, signal=12),
    ],
)
def test_invalid_parameters_are_rejected(build):
    with pytest.raises(ValueError):
        build()


def test_recursive_averages_are_exact_for_constant_series(spark):
    averages_df = recursive_macd(
        make_dataframe(spark, CANDLE, make_candle_series([54321.7] * 700))
    )
    assert averages_df.drop("symbol", "time_frame", "time").distinct().collect() == [
        (54321.7, 54321.7, 54321.7, 0, 0)
    ]
