"""Jobs that process trading signals, fills and positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tickloom.operators import backtest, fills, lots, signals
from tickloom.operators.anchors import detect_anchor_drops
from tickloom.operators.candles import filter_series
from tickloom.operators.strategy import Strategy
from tickloom.operators.time_blocks import Crowding
from tickloom.operators.versions import (
    current_candles,
    current_positions,
    current_product_positions,
)
from tickloom.plans.common import (
    candle_inserts,
    resolve_output_dir,
    read_stored_candles,
    read_stored_series,
    open_warehouse,
)
from tickloom.schemas import DAY, FOUR_HOURS, HOUR, LEAD_PRODUCT, SIGNAL_INSERT
from tickloom.session import run_in_parallel, staged
from tickloom.settings import load_settings
from tickloom.sources import layouts
from tickloom.sources.inputs import read_input, stream_input
from tickloom.sources.tables import Table
from tickloom.streaming.matching import SignalFillMatcher
from tickloom.streaming.runner import await_queries
from tickloom.streaming.signal_service import run_strategy


def _read_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.deduplicate_signals(read_input(spark, data_dir, "signal_inserts"))


def _fills(spark: SparkSession, data_dir: str) -> DataFrame:
    return fills.deduplicate_fills(read_input(spark, data_dir, "execution_inserts"))


def _read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_positions(read_input(spark, data_dir, "position_inserts"))


def _snapshot_name(inserts: DataFrame) -> str:
    """Return a directory name that identifies an insert log snapshot by row count and maximum ``insert_seq``."""
    row_count, max_seq = inserts.agg(count("*"), F.max("insert_seq")).first()
    return f"{row_count}-inserts-to-{max_seq or 0}"


def signal_generator_service(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **settings
) -> DataFrame:
    """Run the strategy over candles and positions, and append its new signals to the signal table.

    ``settings`` accepts the fields of ``Strategy``.
    """
    strategy = load_settings(Strategy, settings)
    warehouse = open_warehouse(spark, out_dir)
    run_strategy(
        warehouse,
        candle_inserts(spark, data_dir),
        col("insert_seq"),
        _read_positions(spark, data_dir),
        strategy,
    )
    return warehouse.signals.read().select(*SIGNAL_INSERT.names)


def product_signal_service(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **settings
) -> DataFrame:
    """Run the strategy for each product using its own position and cash balance, and store the new signals.

    ``settings`` accepts the fields of ``Strategy`` except ``held_symbol``. Returns only this config version's signals.
    """
    if "held_symbol" in settings:
        raise ValueError("held_symbol does not apply, since every product is held")
    strategy = load_settings(Strategy, settings | {"held_symbol": None})
    warehouse = open_warehouse(spark, out_dir)
    positions = current_product_positions(
        read_input(spark, data_dir, "symbol_position_inserts")
    )
    run_strategy(
        warehouse,
        candle_inserts(spark, data_dir),
        col("insert_seq"),
        positions,
        strategy,
    )
    return (
        warehouse.signals.read()
        .filter(col("config_version") == strategy.version)
        .select(*SIGNAL_INSERT.names)
    )


def anchor_drop_signals(
    spark: SparkSession, data_dir: str, drop_pct: float = 3.0
) -> DataFrame:
    """Emit a buy signal when the hourly close drops ``drop_pct`` percent from an anchor price reset at each buy."""
    return detect_anchor_drops(
        read_stored_series(spark, data_dir, HOUR), drop_pct
    ).drop("time_frame")


def signal_atr_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each signal's logged ATR against the stored hourly candles as of the signal time."""
    inserts = candle_inserts(spark, data_dir, HOUR)
    return signals.audit_signal_atr(
        _read_signals(spark, data_dir),
        current_candles(inserts),
        Crowding.measure(inserts),
    )


def signal_forward_returns(
    spark: SparkSession,
    data_dir: str,
    horizons: Sequence[int] = (HOUR, FOUR_HOURS, DAY),
) -> DataFrame:
    """Compute each signal's forward return at every horizon from market trade prices."""
    return signals.compute_forward_returns(
        _read_signals(spark, data_dir), read_input(spark, data_dir, "trades"), horizons
    )


def signal_fill_stream_match(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    within_seconds: int = 300,
) -> DataFrame:
    """Join the signal and fill streams, matching signals to fills that follow within ``within_seconds``."""
    streams = (
        stream_input(spark, data_dir, table)
        for table in ("signal_inserts", "execution_inserts")
    )
    matcher = SignalFillMatcher(
        *streams, f"{resolve_output_dir(spark, out_dir)}/signal_fills", within_seconds
    )
    await_queries(matcher.start())
    return matcher.matches.read().drop("yyyymm")


def order_fill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fills by order: size, average price, fees and duration."""
    return fills.summarize_orders(_fills(spark, data_dir))


def execution_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fill's price with the last market trade before it."""
    return fills.compute_slippage(
        _fills(spark, data_dir), read_input(spark, data_dir, "trades")
    )


def positions_from_executions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild each symbol's daily position from the fills and upsert it into the positions table."""
    table = Table(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/symbol_positions",
        layouts.SYMBOL_POSITIONS,
    )
    table.upsert(
        fills.compute_daily_positions(read_input(spark, data_dir, "execution_inserts"))
    )
    return table.read().drop("yyyymm")


def positions_mark_to_market(
    spark: SparkSession, data_dir: str, symbol: str = LEAD_PRODUCT
) -> DataFrame:
    """Mark the account's position to market at each daily close and compute its drawdown."""
    daily_candles = filter_series(read_stored_candles(spark, data_dir), symbol, DAY)
    return fills.mark_to_market(_read_positions(spark, data_dir), daily_candles, symbol)


def realized_gains_by_lot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match sells to buys in FIFO order and return each lot's realized gain; store open lots and uncovered sells."""
    inserts = read_input(spark, data_dir, "execution_inserts")
    match_result = lots.match_lots(inserts)
    snapshot_dir = (
        f"{resolve_output_dir(spark, out_dir)}/lots/{_snapshot_name(inserts)}"
    )
    run_in_parallel(
        spark,
        lambda: Table(spark, f"{snapshot_dir}/open", layouts.OPEN_LOTS).append(
            match_result.open_lots
        ),
        lambda: Table(
            spark, f"{snapshot_dir}/uncovered", layouts.UNCOVERED_SELLS
        ).append(match_result.uncovered_sells),
    )
    return match_result.gains


def strategy_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **settings
) -> DataFrame:
    """Backtest dip buying and profit taking on each symbol's hourly candles, and store the fills and daily positions.

    ``settings`` accepts the fields of ``BacktestRules``.
    """
    rules = load_settings(backtest.BacktestRules, settings)
    snapshot = _snapshot_name(candle_inserts(spark, data_dir, HOUR))
    snapshot_dir = (
        f"{resolve_output_dir(spark, out_dir)}/backtests/{rules.version}/{snapshot}"
    )
    fills_table = Table(spark, f"{snapshot_dir}/fills", layouts.SIMULATED_FILLS)
    positions_table = Table(
        spark, f"{snapshot_dir}/positions", layouts.SIMULATED_POSITIONS
    )
    valid_candles = read_stored_series(spark, data_dir, HOUR).filter(
        "open > 0 AND close > 0"
    )
    with staged(
        valid_candles.drop("high", "low", "volume", "num_trades", "insert_seq")
    ) as candles:
        simulated_fills = backtest.simulate_fills(candles, rules)
        run_in_parallel(
            spark,
            lambda: fills_table.append(simulated_fills),
            lambda: positions_table.append(
                backtest.simulate_positions(candles, simulated_fills, rules)
            ),
        )
    has_int_thresholds = all(
        isinstance(threshold, int) for threshold in rules.thresholds_pct
    )
    threshold_col = col("threshold_pct").cast("int" if has_int_thresholds else "double")
    return (
        positions_table.read().drop("yyyymm").withColumn("threshold_pct", threshold_col)
    )
