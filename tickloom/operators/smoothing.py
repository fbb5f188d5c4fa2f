"""Standard exponentially smoothed indicators, which depend on the full history of a series.

Each is a decayed sum, ``y = decay * previous y + x``. A block's effect on such a sum is a factor and an
offset, so blocks are summed independently and then adjusted by their initial state. History is never truncated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tickloom.functions.formulas import (
    FAST_PERIODS,
    PERIODS,
    SLOW_PERIODS,
    Formula,
    relative_strength_index,
)
from tickloom.operators.indicators import BY_TIME, with_block_indicators
from tickloom.operators.ordered import STEP
from tickloom.operators.time_blocks import WINDOWS_PER_BLOCK
from tickloom.schemas import CANDLE_KEY, DOUBLE, make_schema

SIGNAL_PERIODS = 9

# Within a chunk the sum is a running total of x / decay**step. Small chunks keep that far from overflow.
_ROWS_PER_CHUNK = 256


def decayed_sums(blocks: DataFrame, decays: Mapping[str, float]) -> DataFrame:
    """Replace each column in ``decays`` with its running decayed sum per series. Expects candles assigned to blocks."""
    chunks = BY_TIME.in_runs(blocks, _ROWS_PER_CHUNK)
    weights = {name: F.pow(lit(decay), STEP) for name, decay in decays.items()}
    totals = {name: F.sum(col(name) / weights[name]) for name in decays}
    summaries = chunks.groupBy(*BY_TIME.block_key).agg(
        count("*").alias("_rows"),
        *[total.alias(name) for name, total in totals.items()],
    )

    def update_state(state: dict, summary: dict) -> dict:
        return {
            name: (state[name] + summary[name]) * decay ** summary["_rows"]
            for name, decay in decays.items()
        }

    state_schema = make_schema(**dict.fromkeys(decays, DOUBLE))
    chunk_states = BY_TIME.fold_blocks(
        summaries, update_state, dict.fromkeys(decays, 0.0), state_schema
    )
    running_window = BY_TIME.in_block().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    chunk_local = chunks.withColumns(
        {name: total.over(running_window) for name, total in totals.items()}
    )
    sums = {name: (col("before")[name] + col(name)) * weights[name] for name in decays}
    return (
        BY_TIME.join_blocks(chunk_local, chunk_states)
        .withColumns(sums)
        .select(*blocks.columns)
    )


def recursive_macd(
    candles: DataFrame,
    fast: int = FAST_PERIODS,
    slow: int = SLOW_PERIODS,
    signal: int = SIGNAL_PERIODS,
    extra_ema_periods: Sequence[int] = (PERIODS,),
    windows_per_block: int = WINDOWS_PER_BLOCK,
) -> DataFrame:
    """Compute ``ema_<periods>``, ``macd`` and ``macd_signal`` per candle, seeding each EMA with its first value.

    The sums track each EMA's offset from the close rather than the EMA itself. This reproduces a constant close
    exactly and avoids catastrophic cancellation in MACD.
    """
    ema_periods = sorted({fast, slow, *extra_ema_periods})
    if min(*ema_periods, signal) < 2 or signal in (fast, slow):
        raise ValueError(
            "periods must be 2 or more, and the signal's must differ from the fast and slow ones"
        )
    decay = {periods: 1 - 2 / (periods + 1) for periods in (*ema_periods, signal)}
    offset = {periods: col(f"_trail_{periods}") for periods in decay}
    price_drop = coalesce(col("prev_close") - col("close"), lit(0.0))
    weighted_drops = with_block_indicators(
        candles, {}, windows_per_block=windows_per_block
    ).withColumns(
        {f"_trail_{periods}": price_drop * factor for periods, factor in decay.items()}
    )
    with_offsets = decayed_sums(
        weighted_drops,
        {f"_trail_{periods}": factor for periods, factor in decay.items()},
    )

    def apply_signal_ema(periods: int) -> Column:
        """Compute the offset of an EMA of an EMA as a linear combination of the two, avoiding a second pass."""
        weight = (1 - decay[signal]) * decay[periods] / (decay[periods] - decay[signal])
        return offset[signal] + weight * (offset[periods] - offset[signal])

    return with_offsets.select(
        *CANDLE_KEY,
        *[
            (col("close") + offset[periods]).alias(f"ema_{periods}")
            for periods in ema_periods
        ],
        (offset[fast] - offset[slow]).alias("macd"),
        (apply_signal_ema(fast) - apply_signal_ema(slow)).alias("macd_signal"),
    )


def smoothed_atr_rsi(
    candles: DataFrame,
    periods: int = PERIODS,
    windows_per_block: int = WINDOWS_PER_BLOCK,
) -> DataFrame:
    """Compute Wilder's ATR and RSI, seeded with the mean of the first ``periods`` values, with alpha ``1 / periods``."""
    if periods < 2:
        raise ValueError(f"periods must be 2 or more, not {periods}")
    source_cols = {"atr": "true_range", "avg_gain": "gain", "avg_loss": "loss"}
    formulas = {
        "_seeded": Formula(periods + 2, lambda lookback: lit(True)),
        **{
            name: Formula(
                periods + 1,
                lambda lookback, source_col=source_col: lookback.mean(
                    source_col, periods
                ),
            )
            for name, source_col in source_cols.items()
        },
    }
    seeded = with_block_indicators(
        candles, formulas, windows_per_block=windows_per_block
    ).filter("atr IS NOT NULL")
    increments = {
        name: when(col("_seeded"), col(source_col) / periods).otherwise(col(name))
        for name, source_col in source_cols.items()
    }
    smoothed = decayed_sums(
        seeded.withColumns(increments), dict.fromkeys(source_cols, 1 - 1 / periods)
    )
    return smoothed.select(
        *CANDLE_KEY,
        *source_cols,
        relative_strength_index(col("avg_gain"), col("avg_loss")).alias("rsi"),
    )
