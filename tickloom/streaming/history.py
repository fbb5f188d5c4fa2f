"""Compute indicators for newly closed candles from a short lookback kept in the service's state.

The candle table is scanned once for the latest candles of each series, and rescanned only after an external write.
Otherwise it is read only for series whose new candles overlap the stored range, such as during a replay.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, unix_micros, when

from tickloom.functions.formulas import WARMUP_CANDLES, standard_indicators
from tickloom.operators.candles import get_latest_candles
from tickloom.operators.indicators import is_storable, with_indicators
from tickloom.operators.time_blocks import Crowding
from tickloom.schemas import (
    CANDLE_KEY,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    make_schema,
)
from tickloom.session import staged
from tickloom.sources.layouts import filter_time_range
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.carry import Journal

_KEY = make_schema(symbol=STRING, time_frame=INT, time=TIMESTAMP)
_BAR = make_schema(_KEY, high=DOUBLE, low=DOUBLE, close=DOUBLE)
_LOOKBACK = WARMUP_CANDLES - 1

HISTORY_SCHEMAS = {
    # Lookback candles per series, ending at the latest one this service closed, or else the latest one stored.
    "tails": _BAR,
    # Series with stored candles that the service has not yet advanced past.
    "horizons": make_schema(symbol=STRING, stored_until=TIMESTAMP),
    # Number of external writes reflected in the two tables above.
    "loads": make_schema(count=LONG),
}


class IndicatorWriter:
    """Keeps the indicator table in sync with the candles that one service closes."""

    def __init__(
        self, warehouse: Warehouse, time_frame: int, consumer: str, work_dir: str
    ):
        self._warehouse = warehouse
        self._time_frame = time_frame
        self._consumer = consumer
        self._candles = warehouse.candles.slice(time_frame)
        self._indicators = warehouse.indicators.slice(time_frame)
        self.closed_keys = Journal(warehouse.spark, f"{work_dir}/closed", _KEY)

    def rows(self) -> DataFrame:
        """Return the stored indicator rows for the candles this service has closed."""
        return self._indicators.read().join(
            self.closed_keys.read(), list(CANDLE_KEY), "semi"
        )

    def recall(
        self, state: dict[str, DataFrame], stack: ExitStack
    ) -> dict[str, DataFrame]:
        """Load the ``HISTORY_SCHEMAS`` tables, valid until ``stack`` closes. Call this before storing new candles."""
        external_writes = self._warehouse.writes_by_others(
            self._time_frame, self._consumer
        )
        if state["loads"].collect() == [(external_writes,)]:
            return {name: state[name] for name in HISTORY_SCHEMAS}
        lookback = get_latest_candles(self._candles.read(), _LOOKBACK).select(
            *_BAR.names
        )
        if self._candles.partitions():
            lookback = stack.enter_context(staged(lookback))
        return {
            "tails": lookback,
            "horizons": lookback.groupBy("symbol").agg(
                F.max("time").alias("stored_until")
            ),
            "loads": self._warehouse.spark.range(
                external_writes, external_writes + 1, numPartitions=1
            ).toDF("count"),
        }

    def update(
        self, closed_candles: DataFrame, history: dict[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Upsert indicators for the closed candles, replacing any stale rows, and return the updated history."""
        time_ranges = closed_candles.groupBy("symbol").agg(
            F.min("time").alias("first_new"), F.max("time").alias("last_new")
        )
        lookback = history["tails"].join(time_ranges, "symbol", "left")
        prior_candles = lookback.filter("time < last_new").select(*_BAR.names)
        if (
            stored_candles := self._not_carried(lookback, history["horizons"])
        ) is not None:
            prior_candles = prior_candles.unionByName(stored_candles).distinct()
        new_candles = closed_candles.select(*_BAR.names, lit(True).alias("is_new"))
        candles = new_candles.unionByName(
            prior_candles.join(closed_candles, list(CANDLE_KEY), "left_anti"),
            allowMissingColumns=True,
        )
        split_candles = (
            candles
            if stored_candles is None
            else Crowding.measure(stored_candles).mark(candles)
        )
        indicators = with_indicators(
            split_candles, standard_indicators(keep_zero=True)
        ).filter("is_new")
        self._indicators.upsert(indicators, delete_when=~is_storable())
        unchanged_lookback = lookback.filter("last_new IS NULL").select(*_BAR.names)
        high_water_marks = history["horizons"].join(time_ranges, "symbol", "left")
        return history | {
            "tails": get_latest_candles(candles, _LOOKBACK)
            .select(*_BAR.names)
            .unionByName(unchanged_lookback),
            "horizons": high_water_marks.filter(
                "last_new IS NULL OR last_new < stored_until"
            ),
        }

    def _not_carried(
        self, lookback: DataFrame, high_water_marks: DataFrame
    ) -> DataFrame | None:
        """Return required stored candles missing from the lookback, or None if there is no gap (the usual case)."""
        lookback_end = F.max("time")
        # A lookback is complete up to its end if it precedes the new candles or holds the series' entire history.
        is_complete = (lookback_end < col("first_new")) | (count("*") < _LOOKBACK)
        coverage = lookback.groupBy("symbol", "first_new", "last_new").agg(
            when(is_complete, lookback_end).alias("after")
        )
        gaps = coverage.join(high_water_marks, "symbol").filter(
            "last_new IS NOT NULL AND (after IS NULL OR after < least(stored_until, last_new))"
        )
        lower_bound = when(count("after") == count("*"), unix_micros(F.min("after")))
        first_us, last_us = gaps.agg(
            lower_bound, unix_micros(F.max(least("stored_until", "last_new")))
        ).first()
        if last_us is None:
            return None
        in_gap = expr(
            "symbol = own AND (after IS NULL OR time > after) AND time < last_new"
        )
        stored_candles = filter_time_range(
            self._candles.read(), first_us, last_us
        ).select(*_BAR.names)
        return stored_candles.join(
            gaps.withColumnRenamed("symbol", "own"), in_gap, "semi"
        )
