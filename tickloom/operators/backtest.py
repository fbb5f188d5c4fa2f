"""Backtest a buy-the-dip, take-profit strategy with simulated fills, fees and limited cash.

An account's next order depends on all its earlier fills, so work is parallelized only across accounts: one per symbol
and threshold. Long histories are processed in rounds of a bounded number of candles, with fills materialized between
rounds. Within a round, NumPy searches for the next order, so Python iterates per fill rather than per candle. Daily
positions are then derived from the fills with ordinary lookups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    max_by,
    struct,
    year,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom.functions.clock import to_utc_date, floor_div
from tickloom.operators.indicators import BY_TIME
from tickloom.operators.ordered import BLOCK, OrderedGroups
from tickloom.operators.time_blocks import with_time_blocks
from tickloom.schemas import SIMULATED_FILL, SIMULATED_POSITION
from tickloom.session import materialized, register_module_by_value, staged

register_module_by_value(__name__)

_ACCOUNT_KEY = ("symbol", "threshold_pct")
_INITIAL_LOOKAHEAD = 32


@dataclass(frozen=True)
class BacktestRules:
    """Trading rules applied at each close. Sell the whole position if the close is at least the threshold above the
    average cost; otherwise buy ``stake_usd`` worth if flat or if the close is at least the threshold below the last buy.
    Orders fill at the next open and pay ``fee_rate`` on their notional value. Buys are skipped if cash is insufficient.
    """

    thresholds_pct: Sequence[float] = (1, 3, 5)
    stake_usd: float = 100.0
    fee_rate: float = 0.0025
    starting_cash_usd: float = 1000.0

    def __post_init__(self) -> None:
        if not min(self.thresholds_pct, default=0) > 0 or len(
            set(self.thresholds_pct)
        ) < len(self.thresholds_pct):
            raise ValueError(
                f"thresholds must be distinct positive percentages, not {self.thresholds_pct}"
            )
        if not (
            self.stake_usd > 0
            and 0 <= self.fee_rate < 1
            and self.starting_cash_usd >= 0
        ):
            raise ValueError(
                "the stake must be positive, the fee rate below 1, and neither fee nor cash negative"
            )

    @property
    def version(self) -> str:
        """A short hash that changes whenever a setting changes."""
        thresholds, *amounts = astuple(self)
        return hashlib.sha256(
            repr([*map(float, (*sorted(thresholds), *amounts))]).encode()
        ).hexdigest()[:10]

    def each_threshold(self) -> Column:
        """Return a ``threshold_pct`` column that explodes each row into one row per threshold."""
        return explode(
            lit([float(threshold) for threshold in self.thresholds_pct])
        ).alias("threshold_pct")


class _Account(NamedTuple):
    cash_usd: float
    qty: float = 0.0
    avg_cost: float | None = None
    last_buy_px: float | None = None
    fill_count: int = 0
    fees_usd: float = 0.0


def _fills(
    account: _Account,
    closes: np.ndarray,
    opens: np.ndarray,
    threshold: float,
    rules: BacktestRules,
) -> Iterator[dict]:
    """Yield each fill with the resulting account state. An order triggered by ``closes[i]`` fills at ``opens[i]``."""
    index = 0
    lookahead = _INITIAL_LOOKAHEAD
    stake = rules.stake_usd
    while index < len(closes):
        can_buy = account.cash_usd >= stake + stake * rules.fee_rate
        is_sell = False
        if account.avg_cost is not None:
            next_closes = closes[index : index + lookahead]
            sell_signals = (
                np.round(100 * (next_closes - account.avg_cost) / account.avg_cost, 6)
                >= threshold
            )
            buy_signals = (
                np.round(
                    100 * (account.last_buy_px - next_closes) / account.last_buy_px, 6
                )
                >= threshold
            )
            order_offsets = np.flatnonzero(sell_signals | buy_signals & can_buy)
            if not len(order_offsets):
                index = index + lookahead
                lookahead = 2 * lookahead
                continue
            index = index + order_offsets[0]
            is_sell = sell_signals[order_offsets[0]]
        elif not can_buy:
            return
        price = opens[index]
        fill_qty, notional = (
            (account.qty, account.qty * price) if is_sell else (stake / price, stake)
        )
        fee = notional * rules.fee_rate
        totals = {
            "fill_count": account.fill_count + 1,
            "fees_usd": account.fees_usd + fee,
        }
        if is_sell:
            account = _Account(account.cash_usd + notional - fee, **totals)
        else:
            position_qty = account.qty + fill_qty
            avg_cost = (account.qty * (account.avg_cost or 0) + notional) / position_qty
            account = _Account(
                account.cash_usd - notional - fee,
                position_qty,
                avg_cost,
                price,
                **totals,
            )
        fill = {
            "at": index,
            "side": "sell" if is_sell else "buy",
            "fill_px": price,
            "fill_qty": fill_qty,
            "fee_usd": fee,
        }
        yield fill | account._asdict()
        index, lookahead = index + 1, _INITIAL_LOOKAHEAD


def _latest_account_state() -> Column:
    return max_by(struct(*_Account._fields), "fill_count").alias("account")


def simulate_fills(
    candles: DataFrame, rules: BacktestRules, candles_per_round: int = 100_000
) -> DataFrame:
    """Simulate every account over candles of one time frame, returning each fill with the resulting account state."""
    schema = to_arrow_schema(SIMULATED_FILL)
    value_schema = pa.schema(
        [field for field in schema if field.name not in (*_ACCOUNT_KEY, "time")]
    )

    def simulate_accounts(table: pa.Table, spans: list[range]) -> pa.Table:
        opens = table["open"].to_numpy()
        closes = table["close"].to_numpy()
        first_rows = table.select(["threshold_pct", "account"]).take(
            [span.start for span in spans]
        )
        fill_indices = []
        fills = []
        for span, first_row in zip(spans, first_rows.to_pylist()):
            account = (
                _Account(**first_row["account"])
                if first_row["account"]
                else _Account(rules.starting_cash_usd)
            )
            prices = (
                closes[span.start : span.stop - 1],
                opens[span.start + 1 : span.stop],
            )
            for fill in _fills(account, *prices, first_row["threshold_pct"], rules):
                fill_indices.append(span.start + 1 + fill["at"])
                fills.append(fill)
        fill_keys = table.select([*_ACCOUNT_KEY, "time"]).take(
            pa.array(fill_indices, pa.int64())
        )
        return pa.table(
            [*fill_keys.columns, *pa.Table.from_pylist(fills, value_schema).columns],
            schema=schema,
        )

    numbered_df = BY_TIME.numbered(with_time_blocks(candles), "number")
    # Rounds overlap by one candle so that an order triggered by a round's last close fills in the next round.
    rounds = array_distinct(
        array(*[floor_div(col("number") - lag, candles_per_round) for lag in (0, 1)])
    )
    rounds_df = numbered_df.select(
        "symbol", "time", "open", "close", explode(rounds).alias("round")
    )
    with staged(rounds_df, partition_by=["round"]) as rounds_df:
        fills_by_round: list[DataFrame] = []
        for round_index in range((rounds_df.agg(F.max("round")).first()[0] or 0) + 1):
            df = rounds_df.where(col("round") == round_index).select(
                "*", rules.each_threshold(), lit(0).alias(BLOCK)
            )
            if fills_by_round:
                accounts = (
                    reduce(DataFrame.union, fills_by_round)
                    .groupBy(*_ACCOUNT_KEY)
                    .agg(_latest_account_state())
                )
                df = df.join(accounts, list(_ACCOUNT_KEY), "left")
            else:
                df = df.withColumn("account", lit(None))
            fills_by_round.append(
                materialized(
                    OrderedGroups(_ACCOUNT_KEY, ("time",)).map_blocks(
                        df, simulate_accounts, SIMULATED_FILL
                    ),
                    "fills",
                )
            )
    return reduce(DataFrame.union, fills_by_round)


def simulate_positions(
    candles: DataFrame, fills: DataFrame, rules: BacktestRules
) -> DataFrame:
    """Return each account's position at the last close of every UTC date on which its symbol has a candle."""
    date = to_utc_date("time").alias("date")
    daily_closes = candles.groupBy("symbol", date).agg(
        max_by("close", "time").alias("close")
    )
    daily_accounts = daily_closes.select(
        "*", rules.each_threshold(), year("date").alias(BLOCK)
    ).join(
        fills.groupBy(*_ACCOUNT_KEY, date).agg(_latest_account_state()),
        [*_ACCOUNT_KEY, "date"],
        "left",
    )
    forward_filled_df = (
        OrderedGroups(_ACCOUNT_KEY, ("date",))
        .last_known(daily_accounts, {"account": "account"})
        .select("*", "account.*")
    )
    positions = forward_filled_df.fillna(
        {
            "cash_usd": rules.starting_cash_usd,
            "qty": 0.0,
            "fill_count": 0,
            "fees_usd": 0.0,
        }
    )
    equity_df = positions.withColumn(
        "equity_usd", col("cash_usd") + col("qty") * col("close")
    )
    return equity_df.select(*SIMULATED_POSITION.names)
