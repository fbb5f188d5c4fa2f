"""A dollar-cost averaging (DCA) strategy with scheduled buys, dip buys, and stop-loss and take-profit exits.

Rules are evaluated at each candle's close, using that candle, its indicators and the position as of the last
completed day. There is no look-ahead, so a backtest produces the same signals as a live run.
"""

from __future__ import annotations

import hashlib
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_add,
    least,
    lit,
    unix_micros,
    unix_seconds,
    when,
)

from tickloom.functions.checks import first_matching_label
from tickloom.functions.clock import (
    candle_end,
    to_utc_date,
    floor_div,
    utc_start_of_day,
    add_seconds,
)
from tickloom.functions.formulas import atr, rsi, sma
from tickloom.operators.asof import asof_join
from tickloom.operators.indicators import with_indicators
from tickloom.schemas import (
    DAY,
    HOUR,
    LEAD_PRODUCT,
    PRODUCT_POSITION,
    SIGNAL,
    require_schema,
)

# Number of earlier candles needed to evaluate the rules, including the lookback of the previous candle's indicators.
WARMUP_CANDLES = atr().first_candle
# Anything below this fraction of a position is rounding residue from selling all of it.
_DUST_THRESHOLD = 1e-9


@dataclass(frozen=True)
class Strategy:
    """Strategy configuration. At most one rule fires per candle, in this order of priority:

    * ``stop_loss``: sell the whole position when the close falls ``stop_atrs`` ATRs below the average cost.
    * ``take_profit``: sell ``profit_share`` of the position when it is up ``profit_pct`` and overbought.
    * ``dip_buy``: buy ``dip_usd`` when the close is ``dip_pct`` below the anchor and oversold. The anchor is
      the last buy price for ``held_symbol``, and the SMA for a symbol that the account does not hold.
    * ``dca_buy``: buy ``dca_usd`` of ``held_symbol`` at its first candle in each ``dca_seconds`` interval, unless the
      price is below the stop.

    Price rules are edge-triggered: they fire only when a price or position change makes their condition become
    true. A day's buys draw in time order on the account's cash as of the last completed day, and its sells
    draw on the held quantity. Nothing is bought before the first position is known.

    By default a single account holds ``held_symbol``. If that is ``None``, each symbol has its own account, and
    positions must have a ``symbol`` column.
    """

    time_frame: int = HOUR
    held_symbol: str | None = LEAD_PRODUCT
    dca_seconds: int = DAY
    dca_usd: float = 100.0
    dip_pct: float = 3.0
    dip_usd: float = 250.0
    oversold: float = 30.0
    overbought: float = 70.0
    profit_pct: float = 5.0
    profit_share: float = 0.25
    stop_atrs: float = 3.0

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            if name != "held_symbol" and not (
                isinstance(value, int | float) and value > 0
            ):
                raise ValueError(f"{name} must be a positive number, not {value!r}")
        if self.profit_share > 1:
            raise ValueError(f"profit_share must be at most 1, not {self.profit_share}")

    @property
    def version(self) -> str:
        """A version ID derived from a hash of the settings."""
        settings = [
            value if isinstance(value, str | None) else float(value)
            for value in astuple(self)
        ]
        return "dca-" + hashlib.sha256(repr(settings).encode()).hexdigest()[:10]

    @property
    def account(self) -> Column:
        """The account that trades a row's ``symbol``, identified by the symbol it holds."""
        return col("symbol") if self.held_symbol is None else lit(self.held_symbol)


def _with_positions(
    df: DataFrame, candles: DataFrame, positions: DataFrame, strategy: Strategy
) -> DataFrame:
    """Add the account's ``position`` as of each candle's end, and ``prev_position`` for the previous candle."""
    if strategy.held_symbol is None:
        require_schema(positions, PRODUCT_POSITION)
    account_days = candles.select(
        strategy.account.alias("symbol"),
        utc_start_of_day(to_utc_date(candle_end())).alias("at"),
    ).distinct()
    eod_positions = positions.withColumns(
        {"symbol": strategy.account, "at": utc_start_of_day(date_add("date", 1))}
    )
    daily_positions = asof_join(
        account_days,
        {"position": eod_positions.withColumnRenamed("btc_qty", "qty")},
        366 * DAY,
    )
    join_keys = ["symbol", "at"] if strategy.held_symbol is None else ["at"]
    for prefix in ("", "prev_"):
        day_start = utc_start_of_day(
            to_utc_date(add_seconds(f"{prefix}time", col("time_frame")))
        )
        position_lookup = daily_positions.select(
            *join_keys, col("position").alias(f"{prefix}position")
        )
        df = df.withColumn("at", day_start).join(position_lookup, join_keys, "left")
    return df


def generate_candidate_signals(
    candles: DataFrame, positions: DataFrame, strategy: Strategy
) -> DataFrame:
    """Generate signals with their ``candle_time``, before capping them at the day's ``cash_usd`` and ``qty``."""
    formulas = {"atr_14": atr(), "rsi_14": rsi(), "sma_14": sma()}
    candles = candles.filter(col("time_frame") == strategy.time_frame)
    indicators = with_indicators(candles, formulas, ["time", *formulas])
    enriched = _with_positions(
        indicators.filter("close > 0 AND atr_14 IS NOT NULL"),
        candles,
        positions,
        strategy,
    )
    is_held = (
        lit(True) if strategy.held_symbol is None else col("symbol") == strategy.account
    )

    def get_position_field(prefix: str, name: str) -> Column:
        return when(is_held, col(f"{prefix}position")[name])

    def compute_drop_pct(prefix: str) -> Column:
        last_buy_price = get_position_field(prefix, "last_dca_anchor_px")
        anchor = when(last_buy_price > 0, last_buy_price).otherwise(
            col(f"{prefix}sma_14")
        )
        return when(
            anchor > 0, 100 * (anchor - col(f"{prefix}close")) / anchor
        ).otherwise(0.0)

    def build_price_rules(prefix: str) -> dict[str, Column]:
        close, atr_14, rsi_14 = (
            col(prefix + name) for name in ("close", "atr_14", "rsi_14")
        )
        avg_cost = when(
            get_position_field(prefix, "qty") > 0,
            get_position_field(prefix, "avg_cost"),
        )
        has_cash = col(f"{prefix}position")["cash_usd"] > 0
        return {
            "stop_loss": close <= avg_cost - strategy.stop_atrs * atr_14,
            "take_profit": (close >= avg_cost * (1 + strategy.profit_pct / 100))
            & (rsi_14 >= strategy.overbought),
            "dip_buy": has_cash
            & (compute_drop_pct(prefix) >= strategy.dip_pct)
            & (rsi_14 <= strategy.oversold),
        }

    def get_dca_period(time_col: str) -> Column:
        return floor_div(unix_seconds(time_col), strategy.dca_seconds)

    # A previous candle that could not be evaluated does not suppress any rule.
    prev_is_valid = (col("prev_close") > 0) & col("prev_atr_14").isNotNull()
    rules = build_price_rules("")
    prev_rules = build_price_rules("prev_")
    triggers = {
        name: condition & ~(prev_is_valid & prev_rules[name]).eqNullSafe(True)
        for name, condition in rules.items()
    }
    triggers["dca_buy"] = (
        is_held
        & (get_dca_period("time") > get_dca_period("prev_time"))
        & ~rules["stop_loss"].eqNullSafe(True)
    )
    position_value = get_position_field("", "qty") * col("close")
    notional_by_type = {
        "stop_loss": position_value,
        "take_profit": strategy.profit_share * position_value,
        "dip_buy": float(strategy.dip_usd),
        "dca_buy": float(strategy.dca_usd),
    }
    signal_type = col("type")
    version = lit(strategy.version)
    notional = coalesce(
        *[
            when(signal_type == name, notional)
            for name, notional in notional_by_type.items()
        ]
    )
    return (
        enriched.withColumn("type", first_matching_label(triggers))
        .filter(signal_type.isNotNull())
        .select(
            concat_ws(":", version, unix_micros(candle_end()), "symbol").alias(
                "signal_id"
            ),
            candle_end().alias("time"),
            "symbol",
            signal_type,
            notional.alias("intended_notional"),
            col("close").alias("intended_price"),
            compute_drop_pct("").alias("drop_from_anchor_pct"),
            col("atr_14").alias("atr_at_signal"),
            version.alias("config_version"),
            col("time").alias("candle_time"),
            "position.cash_usd",
            "position.qty",
        )
    )


def apply_funding_limits(
    candidates: DataFrame, strategy: Strategy, prior_signals: DataFrame | None = None
) -> DataFrame:
    """Cap each candidate at the cash or quantity left after that day's ``prior_signals`` and preceding candidates."""
    signals = (
        candidates
        if prior_signals is None
        else candidates.unionByName(
            prior_signals.select(*SIGNAL.names), allowMissingColumns=True
        )
    )
    is_new = col("candle_time").isNotNull()
    is_buy = col("type").endswith("_buy")
    notional = col("intended_notional")
    price = col("intended_price")
    account_day_window = Window.partitionBy(
        strategy.account, to_utc_date("time")
    ).orderBy(is_new, "time", "symbol")

    def compute_remaining(balance_col: str, debit: Column) -> Column:
        prior_debits = F.sum(debit).over(
            account_day_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(balance_col, lit(0.0)) - coalesce(prior_debits, lit(0.0))

    cash = compute_remaining("cash_usd", when(is_buy, notional))
    units = compute_remaining("qty", when(~is_buy, notional / price))
    max_notional = (
        when(is_buy, cash)
        .when(units > _DUST_THRESHOLD * col("qty"), units * price)
        .otherwise(0.0)
    )
    capped = signals.withColumn("intended_notional", least(notional, max_notional))
    return capped.filter(is_new & (notional > 0)).select(*SIGNAL.names)


def generate_signals(
    candles: DataFrame, positions: DataFrame, strategy: Strategy
) -> DataFrame:
    """Generate signals. ``signal_id`` depends only on settings, symbol and time, so it is stable across reruns."""
    return apply_funding_limits(
        generate_candidate_signals(candles, positions, strategy), strategy
    )
