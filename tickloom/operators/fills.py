"""Derive order summaries, execution quality and positions from the account's fills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    greatest,
    lit,
    max_by,
    reverse,
    sort_array,
    struct,
    translate,
    trim,
    unix_date,
    unix_micros,
    unix_millis,
    when,
    year,
)

from tickloom.functions.checks import is_finite
from tickloom.functions.clock import to_utc_date, utc_start_of_day
from tickloom.operators.asof import asof_join, with_last_trade
from tickloom.operators.cuts import RangeBounds
from tickloom.operators.ordered import BLOCK, STEP, OrderedGroups
from tickloom.operators.versions import keep_first_insert
from tickloom.schemas import DATE, DAY, DOUBLE, HOLDING, make_schema
from tickloom.session import materialized

BY_FILL_TIME = OrderedGroups(("symbol",), ("time", "insert_seq"))

# Maximum chunk size. The fills in a chunk are aggregated sequentially inside the JVM.
_FILLS_PER_CHUNK = 4096


def filter_valid_fills(fills: DataFrame) -> DataFrame:
    """Normalize ``side`` and keep fills with finite values, a positive quantity and a valid side."""
    # Only these letters need lowercasing, and ``lower`` would make every executor spend seconds loading ICU.
    return fills.withColumn("side", translate(trim("side"), "BUYSEL", "buysel")).filter(
        is_finite("fill_px", "fill_qty", "fee_usd")
        & (col("fill_qty") > 0)
        & col("side").isin("buy", "sell")
    )


def deduplicate_fills(inserts: DataFrame) -> DataFrame:
    """Keep the first insert per ``exec_id`` if it is valid. A later duplicate never replaces an invalid original."""
    return filter_valid_fills(keep_first_insert(inserts, ["exec_id"]))


def summarize_orders(fills: DataFrame) -> DataFrame:
    """Compute the size, average price, fees and first and last fill time of each order."""
    notional = F.sum(col("fill_px") * col("fill_qty"))
    return fills.groupBy("order_id", "symbol", "side").agg(
        count("*").alias("fill_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.sum("fill_qty").alias("filled_qty"),
        notional.alias("notional"),
        (notional / F.sum("fill_qty")).alias("avg_px"),
        F.sum("fee_usd").alias("fee_usd"),
    )


def compute_slippage(fills: DataFrame, archive: DataFrame) -> DataFrame:
    """Compute slippage in basis points against the last market trade at or before each fill. Positive is worse."""
    market_px = col("market.price")
    slippage = when(col("side") == "buy", 1).otherwise(-1) * (
        col("fill_px") - market_px
    )
    return with_last_trade(
        fills.withColumn("at", col("time")), archive.filter(col("price") > 0)
    ).select(
        "exec_id",
        "symbol",
        "side",
        "fill_px",
        market_px.alias("market_px"),
        unix_millis("market.at").alias("market_ms"),
        (10000 * slippage / market_px).alias("slippage_bps"),
    )


def build_fill_blocks(inserts: DataFrame) -> DataFrame:
    """Assign deduplicated fills to ``BY_FILL_TIME`` blocks, splitting skewed timestamps by ``insert_seq``."""
    time_us = unix_micros("time").alias("time_us")
    time_bounds, seq_bounds = (
        RangeBounds.measure(inserts.select(time_us, "insert_seq"), name)
        for name in ("time_us", "insert_seq")
    )
    return time_bounds.assign_with_ties(
        deduplicate_fills(inserts).select("*", time_us), seq_bounds
    ).drop("time_us")


def _apply_fills(start_qty: Column) -> Column:
    """Return the ``qty`` after the row's ``fills`` and their effect on the average cost: ``cost * kept + added``."""

    def make_state(qty: Column, cost_scale: Column, cost_offset: Column) -> Column:
        return struct(
            qty.alias("qty"), cost_scale.alias("kept"), cost_offset.alias("added")
        )

    def apply_fill(acc: Column, fill: Column) -> Column:
        qty = acc["qty"]
        cost_scale = acc["kept"]
        cost_offset = acc["added"]
        new_qty = qty + fill["change"]
        buy_state = make_state(
            new_qty,
            cost_scale * (qty / new_qty),
            (qty * cost_offset + fill["change"] * fill["fill_px"]) / new_qty,
        )
        return when(fill["change"] > 0, buy_state).otherwise(
            make_state(greatest(new_qty, lit(0.0)), cost_scale, cost_offset)
        )

    return aggregate("fills", make_state(start_qty, lit(1.0), lit(0.0)), apply_fill)


def _max_shortfall() -> Column:
    """Return the maximum amount by which cumulative sells exceed cumulative buys in the row's ``fills``."""

    def update_shortfall(acc: Column, fill: Column) -> Column:
        return greatest(acc - fill["change"], lit(0.0))

    return aggregate(reverse("fills"), lit(0.0), update_shortfall)


def compute_daily_positions(inserts: DataFrame) -> DataFrame:
    """Compute the end-of-day quantity, average cost, cash and last buy price per symbol and day with fills.

    A sell never takes the quantity below 0 and leaves the average cost unchanged. Both rules look sequential, but a
    chunk of fills maps a quantity to ``max(qty - shortfall, 0) + from_zero``, where no term is a difference of large
    sums. The first pass computes each chunk's starting quantity, and the second its effect on the average cost.
    """
    is_buy = col("side") == "buy"
    price = col("fill_px")
    signed_qty = when(is_buy, 1).otherwise(-1) * col("fill_qty")
    dated_fills = build_fill_blocks(inserts).withColumn("date", to_utc_date("time"))
    # Block and date are both non-decreasing in fill order, so their sum starts a new block whenever either changes.
    chunks = BY_FILL_TIME.in_runs(
        dated_fills.withColumn(BLOCK, col(BLOCK) + unix_date("date")), _FILLS_PER_CHUNK
    )
    chunks = chunks.groupBy(*BY_FILL_TIME.block_key, "date").agg(
        sort_array(collect_list(struct(STEP, signed_qty.alias("change"), price))).alias(
            "fills"
        ),
        F.sum(signed_qty * price + col("fee_usd")).alias("spent"),
        max_by(price, when(is_buy, col(STEP))).alias("buy_px"),
    )
    chunks = materialized(chunks, "fill-runs")

    def update_qty(state: dict, chunk: dict) -> dict:
        return {"qty": max(state["qty"] - chunk["shortfall"], 0.0) + chunk["from_zero"]}

    def update_position(state: dict, chunk: dict) -> dict:
        return {
            "date": chunk["date"],
            "qty": chunk["effect"]["qty"],
            "avg_cost": state["avg_cost"] * chunk["effect"]["kept"]
            + chunk["effect"]["added"],
            "cash_usd": state["cash_usd"] - chunk["spent"],
            "last_buy_px": (
                state["last_buy_px"] if chunk["buy_px"] is None else chunk["buy_px"]
            ),
        }

    qty_effects = chunks.withColumns(
        {"shortfall": _max_shortfall(), "from_zero": _apply_fills(lit(0.0))["qty"]}
    )
    start_states = BY_FILL_TIME.fold_blocks(
        qty_effects.drop("fills"), update_qty, {"qty": 0.0}, make_schema(qty=DOUBLE)
    )
    effects = BY_FILL_TIME.join_blocks(chunks, start_states).withColumn(
        "effect", _apply_fills(col("before.qty"))
    )
    initial_state = {"qty": 0.0, "avg_cost": 0.0, "cash_usd": 0.0, "last_buy_px": None}
    return (
        BY_FILL_TIME.fold_blocks(
            effects.drop("fills"),
            update_position,
            initial_state,
            make_schema(HOLDING, date=DATE),
        )
        .groupBy("symbol", col("after.date").alias("date"))
        .agg(*[max_by(f"after.{name}", BLOCK).alias(name) for name in HOLDING.names])
        .withColumns({"qty": F.round("qty", 8), "cash_usd": F.round("cash_usd", 8)})
    )


def mark_to_market(
    positions: DataFrame, daily_candles: DataFrame, symbol: str
) -> DataFrame:
    """Value each day's position in ``symbol`` at the latest daily close as of that day, and compute the drawdown."""
    closes = daily_candles.groupBy(
        "symbol", utc_start_of_day(to_utc_date("time")).alias("at")
    ).agg(max_by("close", "time").alias("close"))
    daily_positions = positions.withColumns(
        {"symbol": lit(symbol), "at": utc_start_of_day("date")}
    )
    mark_px = col("candle.close")
    qty = col("btc_qty")
    valuations = asof_join(daily_positions, {"candle": closes}, 366 * DAY).select(
        "symbol",
        "date",
        mark_px.alias("mark_px"),
        (col("cash_usd") + qty * mark_px).alias("equity_usd"),
        (qty * (mark_px - col("avg_cost"))).alias("unrealized_usd"),
        year("date").alias(BLOCK),
    )
    return (
        OrderedGroups(("symbol",), ("date",))
        .earlier_max(valuations, "equity_usd", "peak_equity_usd")
        .withColumn("peak_equity_usd", greatest("peak_equity_usd", "equity_usd"))
        .withColumn("drawdown_usd", col("peak_equity_usd") - col("equity_usd"))
        .select(
            "date",
            "mark_px",
            "equity_usd",
            "unrealized_usd",
            "peak_equity_usd",
            "drawdown_usd",
        )
    )
