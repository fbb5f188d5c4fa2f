"""Evaluate indicator formulas over candle series, either for every candle or for the latest one."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    nullif,
    struct,
    when,
)

from tickloom.functions import formulas
from tickloom.functions.checks import first_matching_label
from tickloom.functions.formulas import (
    WARMUP_CANDLES,
    Formula,
    Recent,
    candle_moves,
    standard_indicators,
)
from tickloom.operators.candles import get_latest_candles, filter_series
from tickloom.operators.ordered import BLOCK, IS_OVERLAP, OrderedGroups
from tickloom.operators.time_blocks import (
    WINDOWS_PER_BLOCK,
    Crowding,
    with_time_blocks,
    drop_block_columns,
)
from tickloom.operators.versions import is_finite_candle
from tickloom.schemas import CANDLE_KEY, INDICATOR, INDICATOR_VALUES, SERIES_KEY

BY_TIME = OrderedGroups(SERIES_KEY, ("time",))


def _evaluate_formulas(
    blocks: DataFrame, indicators: Mapping[str, Formula]
) -> DataFrame:
    """Add a column per formula, using only candles in the same block. All formulas share one sort."""
    window = BY_TIME.in_block()
    lookback = Recent(window)
    indicator_cols = {
        name: when(col("_candle") >= formula.first_candle, formula.value(lookback))
        for name, formula in indicators.items()
    }
    zero_to_null = {
        name: nullif(col(name), lit(0.0))
        for name in indicators
        if not indicators[name].keep_zero
    }
    return (
        blocks.withColumns(
            {
                "_candle": F.row_number().over(window),
                "prev_close": lag("close").over(window),
            }
        )
        .withColumns(candle_moves())
        .withColumns(lookback.aggregates)
        .withColumns(indicator_cols)
        .withColumns(zero_to_null)
        .drop("_candle", *lookback.aggregates)
    )


def with_indicators(
    candles: DataFrame, indicators: Mapping[str, Formula], lagged: Sequence[str] = ()
) -> DataFrame:
    """Add a column per formula, with no look-ahead. ``candles`` must be unique by key.

    Also adds ``prev_close``, ``true_range``, ``gain`` and ``loss``, plus ``prev_<name>`` with the previous
    candle's value for each column in ``lagged``.
    """
    return drop_block_columns(with_block_indicators(candles, indicators, lagged))


def with_block_indicators(
    candles: DataFrame,
    indicators: Mapping[str, Formula],
    lagged: Sequence[str] = (),
    windows_per_block: int = WINDOWS_PER_BLOCK,
    near: str | None = None,
) -> DataFrame:
    """Like ``with_indicators``, but keep the block columns so later ``BY_TIME`` steps avoid another shuffle.

    If ``near`` names a boolean column, blocks with no flagged candle (including overlap rows) are skipped.
    """
    overlap_rows = max(
        [2, *(formula.first_candle for formula in indicators.values())]
    ) - (0 if lagged else 1)
    blocks = BY_TIME.with_preceding(
        with_time_blocks(candles, windows_per_block), overlap_rows
    )
    if near:
        has_flag = F.max(near).over(Window.partitionBy(*BY_TIME.block_key))
        blocks = (
            blocks.withColumn("_has_flag", has_flag)
            .filter("_has_flag")
            .drop("_has_flag")
        )
    evaluated = _evaluate_formulas(blocks, indicators)
    lag_cols = {f"prev_{name}": lag(name).over(BY_TIME.in_block()) for name in lagged}
    return evaluated.withColumns(lag_cols).filter(~col(IS_OVERLAP)).drop(IS_OVERLAP)


def is_storable() -> Column:
    """Return whether all five indicators are non-null and non-zero, as required to store an indicator row."""
    return coalesce(
        expr(" AND ".join(f"{name} != 0" for name in INDICATOR_VALUES)), lit(False)
    )


def build_indicator_rows(
    candles: DataFrame, windows_per_block: int = WINDOWS_PER_BLOCK
) -> DataFrame:
    """Build the indicator table rows for the given candles."""
    evaluated = with_block_indicators(
        candles,
        standard_indicators(keep_zero=True),
        windows_per_block=windows_per_block,
    )
    return evaluated.filter(is_storable()).select(*INDICATOR.names)


def candle_counts(candles: DataFrame) -> DataFrame:
    """Return the candle count and the first and last time of each series."""
    return candles.groupBy(*SERIES_KEY).agg(
        count("*").alias("candle_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def latest_indicators(
    candles: DataFrame, indicators: Mapping[str, Formula] | None = None
) -> DataFrame:
    """Return each series' ``candle_count`` and the indicators at its latest candle (the standard five by default).

    Only the candles within the formulas' lookback are sorted by series.
    """
    indicators = indicators or standard_indicators()
    recent_candles = get_latest_candles(
        candles, max(formula.first_candle for formula in indicators.values())
    )
    latest = _evaluate_formulas(
        recent_candles.withColumn(BLOCK, lit(0)), indicators
    ).filter(col("recency") == 1)
    return latest.join(candle_counts(candles), list(SERIES_KEY)).select(
        *CANDLE_KEY, "candle_count", *indicators
    )


def series_indicators(
    candles: DataFrame,
    symbol: str,
    time_frame: int,
    periods: int = formulas.PERIODS,
    fast: int = formulas.FAST_PERIODS,
    slow: int = formulas.SLOW_PERIODS,
) -> DataFrame:
    """Return one row with the request parameters, ``candle_count`` and the five indicators at the latest candle.

    An indicator is null until the series has enough history, so an unknown series has a count of 0 and null values.
    """
    indicators = {
        factory.__name__: factory(periods)
        for factory in (formulas.atr, formulas.rsi, formulas.sma, formulas.ema)
    }
    indicators["macd"] = formulas.macd(fast, slow)
    default_row = candles.sparkSession.range(0, 1, numPartitions=1).select(
        lit(symbol).alias("symbol"),
        lit(time_frame).alias("time_frame"),
        col("id").alias("candle_count"),
    )
    latest = latest_indicators(filter_series(candles, symbol, time_frame), indicators)
    param_cols = [
        lit(value).alias(name)
        for name, value in {"periods": periods, "fast": fast, "slow": slow}.items()
    ]
    agg_cols = [F.max(name).alias(name) for name in ("candle_count", *indicators)]
    return (
        latest.unionByName(default_row, allowMissingColumns=True)
        .groupBy(*SERIES_KEY)
        .agg(*param_cols, *agg_cols)
    )


def summarize_warmup(candles: DataFrame) -> DataFrame:
    """Report, per series, when each indicator first had enough history and how many more candles are needed."""
    thresholds = {
        "averages_from": formulas.sma().first_candle,
        "atr_rsi_from": formulas.atr().first_candle,
        "macd_from": formulas.macd().first_candle,
    }
    row_number = col("number")
    ready_times = (
        candles.withColumn(
            "number",
            F.row_number().over(Window.partitionBy(*SERIES_KEY).orderBy("time")),
        )
        .filter(row_number <= WARMUP_CANDLES)
        .groupBy(*SERIES_KEY)
        .agg(
            *[
                F.max(when(row_number == threshold, col("time"))).alias(name)
                for name, threshold in thresholds.items()
            ]
        )
    )
    candles_needed = greatest(WARMUP_CANDLES - col("candle_count"), lit(0)).cast("int")
    return (
        candle_counts(candles)
        .join(ready_times, list(SERIES_KEY))
        .withColumn("candles_needed", candles_needed)
    )


def count_skip_reasons(candles: DataFrame) -> DataFrame:
    """Count candles per series and outcome: 'written' if they get an indicator row, otherwise the skip reason."""
    skip_reasons = {
        "short_history": col("macd").isNull(),
        "zero_atr": col("atr_14") == 0,
        "zero_rsi": col("rsi_14") == 0,
        "zero_average": ~is_storable(),
    }
    return (
        with_indicators(candles, standard_indicators(keep_zero=True))
        .groupBy(
            *SERIES_KEY, first_matching_label(skip_reasons, "written").alias("outcome")
        )
        .agg(
            count("*").alias("candle_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def sweep_periods(candles: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Compute ATR, RSI, SMA and EMA for each value in ``periods``, starting at the first candle that has an SMA."""
    if not periods or min(periods) < 2:
        raise ValueError(f"periods must be 2 or more, not {periods}")
    factories = {
        "atr": formulas.atr,
        "rsi": formulas.rsi,
        "sma": formulas.sma,
        "ema": formulas.ema,
    }
    indicators, period_structs = {}, []
    for period in dict.fromkeys(periods):
        indicators[f"periods_{period}"] = Formula(
            period + 1, lambda lookback, period=period: lit(period)
        )
        indicators |= {
            f"{name}_{period}": factory(period) for name, factory in factories.items()
        }
        period_structs.append(
            struct(
                *[
                    col(f"{name}_{period}").alias(name)
                    for name in ("periods", *factories)
                ]
            )
        )
    results = with_indicators(candles, indicators).select(
        *CANDLE_KEY, inline(array(*period_structs))
    )
    return results.filter(col("periods").isNotNull())


def recompute_revised_indicators(
    inserts: DataFrame, windows_per_block: int = WINDOWS_PER_BLOCK
) -> DataFrame:
    """Recompute the indicator rows that depend on a candle whose high, low or close was revised.

    ``action`` is 'upsert' if the stored row should be replaced, or 'delete' if it no longer qualifies for storage.
    """
    price_cols = ("high", "low", "close")
    first_prices, last_prices = (
        [agg_fn(name, "insert_seq").alias(name) for name in price_cols]
        for agg_fn in (min_by, max_by)
    )
    candles = (
        inserts.filter(is_finite_candle())
        .groupBy(*CANDLE_KEY)
        .agg(
            *last_prices,
            (struct(*first_prices) != struct(*last_prices)).alias("revised"),
        )
    )
    affected = Formula(
        WARMUP_CANDLES,
        lambda lookback: lookback.over_last(WARMUP_CANDLES - 1, F.max, "revised"),
    )
    indicators = {**standard_indicators(keep_zero=True), "affected": affected}
    skew_marked = Crowding.measure(inserts).mark(candles)
    return (
        with_block_indicators(
            skew_marked, indicators, windows_per_block=windows_per_block, near="revised"
        )
        .filter("affected")
        .select(
            *INDICATOR.names,
            when(is_storable(), "upsert").otherwise("delete").alias("action"),
        )
    )
