"""Technical indicator formulas used by the warehouse, each computed over a fixed lookback of candles.

They intentionally differ from the textbook definitions so that stored indicator rows stay comparable:

* Periods count existing candles only; time gaps are ignored.
* ATR and RSI use simple means of ``periods + 1`` values.
* Exponential averages use a fixed number of closes, are seeded with zero, and do not normalize their
  weights. A constant close of 100 has an EMA(14) of 86.51 and a MACD of 12.22.
* SMA, EMA and MACD require one more warm-up candle than the calculation uses.
* Except for RSI, a result of 0 is reported as null unless ``keep_zero`` is set.

Pass ``normalized=True`` to normalize the weights. See ``tickloom.operators.smoothing`` for recursive textbook forms.
Evaluate formulas with ``tickloom.operators.indicators.with_indicators``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    exists,
    expr,
    get,
    greatest,
    lit,
    sequence,
    when,
)

# Default periods for ATR, RSI, SMA and EMA, and for the fast and slow MACD averages.
PERIODS, FAST_PERIODS, SLOW_PERIODS = 14, 12, 26

# Number of candles required before all five default indicators are available.
WARMUP_CANDLES = SLOW_PERIODS + 1


def candle_moves(get_column: Callable[[str], Column] = col) -> dict[str, Column]:
    """Return a candle's true range, gain and loss relative to ``prev_close``, or nulls if ``prev_close`` is null."""
    high, low, close, prev_close = map(
        get_column, ("high", "low", "close", "prev_close")
    )
    moves = {
        "true_range": greatest(
            high - low, F.abs(high - prev_close), F.abs(low - prev_close)
        ),
        "gain": greatest(close - prev_close, lit(0.0)),
        "loss": greatest(prev_close - close, lit(0.0)),
    }
    return {name: when(prev_close.isNotNull(), move) for name, move in moves.items()}


def ema_weights(periods: int, count: int, normalized: bool = False) -> list[float]:
    """Return the EMA weights for the last ``count`` closes, oldest first."""
    alpha = 2 / (periods + 1)
    normalizer = 1 - (1 - alpha) ** count if normalized else 1
    return [alpha * (1 - alpha) ** lag / normalizer for lag in reversed(range(count))]


def macd_weights(fast: int, slow: int, normalized: bool = False) -> list[float]:
    """Return the MACD weights (fast EMA minus slow EMA) for the last ``slow`` closes, oldest first."""
    weight_pairs = zip(
        ema_weights(fast, slow, normalized), ema_weights(slow, slow, normalized)
    )
    return [fast_weight - slow_weight for fast_weight, slow_weight in weight_pairs]


def relative_strength_index(gain: Column, loss: Column) -> Column:
    """Return gains as a percentage of total movement. Returns 100 if there are no losses, even in a flat market."""
    return when(loss == 0, 100.0).otherwise(100 * (gain / (gain + loss)))


class Recent:
    """Collects the window aggregates that formulas need over recent candles. Identical requests share one aggregate."""

    def __init__(self, window: WindowSpec):
        self._window = window
        self.aggregates: dict[str, Column] = {}

    def over_last(
        self, count: int, agg_func: Callable[[str], Column], column: str
    ) -> Column:
        """Register an aggregate of ``column`` over the last ``count`` candles, including the current one."""
        name = f"_{agg_func.__name__}_{column}_{count}"
        self.aggregates[name] = agg_func(column).over(
            self._window.rowsBetween(1 - count, 0)
        )
        return col(name)

    def mean(self, column: str, count: int) -> Column:
        """Return the mean of the last ``count`` values."""
        return self.over_last(count, F.sum, column) / count

    def weighted_close(self, weights: Sequence[float]) -> Column:
        """Return the weighted sum of the most recent closes, with weights ordered oldest first."""
        name = f"_closes_{len(weights)}"
        self.aggregates[name] = collect_list("close").over(
            self._window.rowsBetween(1 - len(weights), 0)
        )
        return _weighted_sum(name, weights)


class RecentInArrays:
    """Like ``Recent``, for rows that store their last ``count`` candles in price arrays, oldest first."""

    def __init__(self, count: int):
        self._count = count

    def mean(self, column: str, count: int) -> Column:
        """Return the mean of the last ``count`` values."""

        def accumulate(acc: Column, idx: Column) -> Column:
            prices = {name: get(name, idx) for name in ("high", "low", "close")}
            prices["prev_close"] = get("close", idx - 1)
            return acc + (prices | candle_moves(prices.get))[column]

        return (
            aggregate(
                sequence(lit(self._count - count), lit(self._count - 1)),
                lit(0.0),
                accumulate,
            )
            / count
        )

    def weighted_close(self, weights: Sequence[float]) -> Column:
        """Return the weighted sum of the most recent closes, with weights ordered oldest first."""
        return _weighted_sum("close", weights, first=self._count - len(weights))


def _weighted_sum(array_col: str, weights: Sequence[float], first: int = 0) -> Column:
    total = expr(
        _balanced_sum_sql(
            [
                f"get({array_col}, {idx}) * {weight!r}D"
                for idx, weight in enumerate(weights, first)
            ]
        )
    )
    # An unrolled sum is compiled, whereas a fold over the array would be interpreted. The short lambda excludes
    # the expression from whole-stage code generation, whose single method would grow too large for the JIT.
    return when(exists(array_col, lambda close: close != 0), total).otherwise(0.0)


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced binary tree, so the expression stays shallow even with many terms."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )


@dataclass(frozen=True)
class Formula:
    """An indicator that is defined from a series' ``first_candle`` onward and reads at most that many candles."""

    first_candle: int
    value: Callable[[Recent | RecentInArrays], Column]
    keep_zero: bool = True


_NULL_FORMULA = Formula(1, lambda lookback: lit(None).cast("double"))


def _validate_periods(minimum: int, **periods: int) -> None:
    for name, value in periods.items():
        if value < minimum:
            raise ValueError(f"{name} must be at least {minimum}, not {value}")


def mean_move(move_col: str, periods: int = PERIODS, keep_zero: bool = True) -> Formula:
    """Build a formula for the mean of the last ``periods + 1`` values of ``true_range``, ``gain`` or ``loss``."""
    _validate_periods(1, periods=periods)
    return Formula(
        periods + 2, lambda lookback: lookback.mean(move_col, periods + 1), keep_zero
    )


def atr(periods: int = PERIODS, keep_zero: bool = False) -> Formula:
    """Build the average true range (ATR) formula."""
    return mean_move("true_range", periods, keep_zero)


def rsi(periods: int = PERIODS) -> Formula:
    """Build the relative strength index (RSI) formula."""
    gain = mean_move("gain", periods)
    loss = mean_move("loss", periods)
    return Formula(
        gain.first_candle,
        lambda lookback: relative_strength_index(
            gain.value(lookback), loss.value(lookback)
        ),
    )


def sma(periods: int = PERIODS, keep_zero: bool = False) -> Formula:
    """Build the simple moving average (SMA) formula for the close. Evaluates to null if ``periods < 1``."""
    if periods < 1:
        return _NULL_FORMULA
    return Formula(
        periods + 1, lambda lookback: lookback.mean("close", periods), keep_zero
    )


def _weighted_close_formula(weights: Sequence[float], keep_zero: bool) -> Formula:
    return Formula(
        len(weights) + 1, lambda lookback: lookback.weighted_close(weights), keep_zero
    )


def ema(
    periods: int = PERIODS,
    closes: int | None = None,
    normalized: bool = False,
    keep_zero: bool = False,
) -> Formula:
    """Build the exponential moving average (EMA) formula over the last ``closes`` closes (default: ``periods``)."""
    if periods < 1:
        return _NULL_FORMULA
    _validate_periods(2, periods=periods)
    return _weighted_close_formula(
        ema_weights(periods, closes or periods, normalized), keep_zero
    )


def macd(
    fast: int = FAST_PERIODS,
    slow: int = SLOW_PERIODS,
    anchor: str = "latest",
    normalized: bool = False,
    keep_zero: bool = False,
) -> Formula:
    """Build the MACD formula: the fast EMA minus the slow EMA, both over the last ``slow`` closes.

    ``anchor="oldest"`` gives the difference after processing only the oldest of those closes.
    """
    if anchor not in ("latest", "oldest"):
        raise ValueError(f"anchor must be 'latest' or 'oldest', not {anchor!r}")
    if slow < 1:
        return _NULL_FORMULA
    _validate_periods(2, fast=fast, slow=slow)
    weights = macd_weights(fast, slow, normalized)
    return _weighted_close_formula(
        weights if anchor == "latest" else [weights[-1]] + [0.0] * (slow - 1), keep_zero
    )


def standard_indicators(keep_zero: bool = False) -> dict[str, Formula]:
    """Return the indicator table's formulas, keyed by column name."""
    return {
        "atr_14": atr(keep_zero=keep_zero),
        "rsi_14": rsi(),
        "ema_14": ema(keep_zero=keep_zero),
        "sma_14": sma(keep_zero=keep_zero),
        "macd": macd(keep_zero=keep_zero),
    }
