"""Realized gains from FIFO lot matching, where each sell is matched to the oldest open buys.

Matching needs no queue. Each buy, and the covered part of each sell, maps to a range of cumulative quantity for its
symbol and side. A sell matches exactly the lots whose ranges overlap its own. The ranges come from running totals, and
a single sort by range start finds all overlaps, so only the pairs in the result are generated.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit, struct, when

from tickloom.operators.cuts import RangeBounds
from tickloom.operators.fills import BY_FILL_TIME, build_fill_blocks
from tickloom.operators.ordered import OrderedGroups
from tickloom.session import materialized, staged

# Quantities are scaled to integer units of 1e-8, so addition and subtraction are exact.
_QUANTITY_SCALE = 10**8
_BY_CUMULATIVE_QTY = OrderedGroups(("symbol",), ("start", "side"))


class LotMatching(NamedTuple):
    """Lot matching results: realized gains per matched sell and lot, open lots, and uncovered sells."""

    gains: DataFrame
    open_lots: DataFrame
    uncovered_sells: DataFrame


def _units_to_quantity(units: Column) -> Column:
    return units.cast("double") / _QUANTITY_SCALE


def _cumulative_qty_ranges(inserts: DataFrame) -> DataFrame:
    """Compute each fill's cumulative quantity range (``start``, ``end``) and its symbol's total ``sold`` units."""
    units = col("units")
    is_buy = col("side") == "buy"
    zero = lit(0)
    fills = build_fill_blocks(inserts).withColumn(
        "units",
        (col("fill_qty").cast("decimal(38,8)") * _QUANTITY_SCALE).cast("decimal(38,0)"),
    )
    amounts = {
        "bought": when(is_buy, units).otherwise(0),
        "offered": when(is_buy, 0).otherwise(units),
    }
    with staged(BY_FILL_TIME.running_totals(fills.drop("order_id"), amounts)) as totals:
        # The cumulative uncovered quantity is the running maximum of cumulative sells minus cumulative buys.
        with_excess = totals.withColumn("excess", col("offered") - col("bought"))
        uncovered = greatest("worst", zero)
        qty_ranges = BY_FILL_TIME.earlier_max(with_excess, "excess", "worst").select(
            *["symbol", "side", "exec_id", "time", "fill_px", "fee_usd", "units"],
            (
                when(is_buy, col("bought")).otherwise(col("offered") - uncovered)
                - units
            ).alias("start"),
            when(is_buy, col("bought"))
            .otherwise(least("bought", col("offered") - uncovered))
            .alias("end"),
            (col("last_offered") - greatest("last_worst", zero)).alias("sold"),
        )
        return materialized(qty_ranges, "lots")


def match_lots(inserts: DataFrame) -> LotMatching:
    """FIFO-match the valid fills of an insert log per symbol, ordered by time and then ``insert_seq``.

    Quantities are rounded to 8 decimals and must be below 1e24. Fees are prorated by quantity. Any sell quantity in
    excess of the open lots stays uncovered and is never matched to a later buy.
    """
    qty_ranges = _cumulative_qty_ranges(inserts)
    start = col("start")
    end = col("end")
    side = col("side")
    fill = struct(
        "exec_id",
        "time",
        "fill_px",
        (col("fee_usd") / _units_to_quantity(col("units"))).alias("unit_fee"),
        end,
    )
    boundaries = qty_ranges.filter(end > start).select(
        "symbol",
        start,
        side,
        *[when(side == name, fill).alias(name) for name in ("buy", "sell")],
    )
    active_fills = _BY_CUMULATIVE_QTY.last_known(
        RangeBounds.measure(boundaries, "start").assign(boundaries),
        {"buy": "buy", "sell": "sell"},
    )
    buy, sell = col("buy"), col("sell")
    qty = _units_to_quantity(least(buy["end"], sell["end"]) - start)
    fee = qty * buy["unit_fee"] + qty * sell["unit_fee"]
    gains = active_fills.filter((buy["end"] > start) & (sell["end"] > start)).select(
        "symbol",
        sell["exec_id"].alias("sell_exec_id"),
        buy["exec_id"].alias("buy_exec_id"),
        sell["time"].alias("sold_at"),
        buy["time"].alias("bought_at"),
        qty.alias("qty"),
        sell["fill_px"].alias("sell_px"),
        buy["fill_px"].alias("buy_px"),
        fee.alias("fee_usd"),
        (qty * (sell["fill_px"] - buy["fill_px"]) - fee).alias("gain_usd"),
    )

    def select_unmatched(fill_side: str, units: Column, qty_col: str) -> DataFrame:
        unmatched = qty_ranges.filter((side == fill_side) & (units > 0))
        return unmatched.select(
            "symbol",
            "exec_id",
            "time",
            "fill_px",
            _units_to_quantity(units).alias(qty_col),
        )

    return LotMatching(
        gains,
        select_unmatched("buy", end - greatest(start, "sold"), "unsold_qty"),
        select_unmatched("sell", col("units") - (end - start), "uncovered_qty"),
    )
