"""Compute point-in-time indicators from the state of the candle table after each insert.

An insert may update a candle or backfill a gap, so no window frame over the log yields the latest candles so far.
However, the latest candles of two log segments can be derived from the latest candles of each. Blocks of inserts
are therefore replayed independently, each seeded with the merged latest candles of the preceding blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    inline,
    lit,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import ArrayType

from tickloom.functions.clock import floor_div
from tickloom.functions.formulas import (
    WARMUP_CANDLES,
    RecentInArrays,
    standard_indicators,
)
from tickloom.functions.payloads import pushdown_barrier
from tickloom.operators.candles import get_latest_candles
from tickloom.operators.cuts import RangeBounds
from tickloom.operators.indicators import is_storable
from tickloom.operators.ordered import BLOCK, OrderedGroups
from tickloom.operators.versions import is_finite_candle, keep_last_insert
from tickloom.schemas import (
    CANDLE_KEY,
    DOUBLE,
    INSERT_INDICATOR,
    INT,
    LONG,
    SERIES_KEY,
    STRING,
    TIMESTAMP,
    make_schema,
)
from tickloom.session import register_module_by_value

register_module_by_value(__name__)

_INDICATOR_INPUT = make_schema(insert_seq=LONG, high=DOUBLE, low=DOUBLE, close=DOUBLE)
_PRICE_ARRAYS = dict.fromkeys(["high", "low", "close"], ArrayType(DOUBLE))
_INSERT = make_schema(insert_seq=LONG, symbol=STRING, time_frame=INT)
_BAR = make_schema(_INDICATOR_INPUT, time_us=LONG)

KNOWN_CANDLE = make_schema(
    _INDICATOR_INPUT, symbol=STRING, time_frame=INT, time=TIMESTAMP
)

_BY_INSERT = OrderedGroups(SERIES_KEY, ("insert_seq",))


def _merge_tails(state: dict, block: dict) -> dict:
    by_time = {bar["time_us"]: bar for bar in state["bars"] + block["bars"]}
    return {"bars": [by_time[time] for time in sorted(by_time)[-WARMUP_CANDLES:]]}


def _lookback_indices(times: np.ndarray, blocks: list[range]) -> np.ndarray:
    """Return the row indices of the latest candles after each insert, oldest first and left-padded with -1.

    The latest candle so far is a running maximum. Unless an insert updates that candle, the older of the two is
    passed to the next iteration, whose running maximum is the second-latest candle, and so on.
    """
    num_rows = len(times)
    block_ids = np.repeat(np.arange(len(blocks)), [len(rows) for rows in blocks])
    block_starts = np.searchsorted(block_ids, block_ids)
    candle_ranks = np.unique(
        block_ids * num_rows + np.unique(times, return_inverse=True)[1],
        return_inverse=True,
    )[1]
    # Encode each row as an integer that sorts by block, then candle time, then version.
    candidates = candle_ranks * num_rows + np.arange(num_rows)
    indices = []
    for _ in range(WARMUP_CANDLES):
        running_max = np.maximum.accumulate(candidates)
        indices.append(
            np.where(
                (running_max >= 0) & (running_max % num_rows >= block_starts),
                running_max % num_rows,
                -1,
            )
        )
        prev_max = np.append(-1, running_max[:-1])
        candidates = np.where(
            candidates // num_rows == prev_max // num_rows,
            -1,
            np.minimum(candidates, prev_max),
        )
    return np.stack(indices[::-1], axis=1)


def _replay_inserts(table: pa.Table, blocks: list[range]) -> pa.Table:
    """Return the prices of the latest candles after each new insert that has a full lookback."""
    times = table["time_us"].to_numpy()
    indices = _lookback_indices(times, blocks)
    output_mask = table["is_new"].to_numpy() & (indices[:, 0] >= 0)
    indices = indices[output_mask]
    offsets = np.arange(len(indices) + 1) * WARMUP_CANDLES
    prices = {
        name: pa.ListArray.from_arrays(offsets, table[name].to_numpy()[indices.ravel()])
        for name in _PRICE_ARRAYS
    }
    inserts = table.select([*_INSERT.names, "time_us"]).filter(pa.array(output_mask))
    return pa.table(
        {
            **dict(zip(inserts.column_names, inserts.columns)),
            "newest_us": times[indices[:, -1]],
            **prices,
        }
    )


def build_insert_blocks(
    inserts: DataFrame, retained_candles: DataFrame, inserts_per_block: int = 8192
) -> DataFrame:
    """Split each series' finite inserts into blocks, with ``retained_candles`` from earlier inserts as block -1."""
    inserts = inserts.filter(is_finite_candle()).select(*KNOWN_CANDLE.names)
    numbered = _BY_INSERT.numbered(
        RangeBounds.measure(inserts, "insert_seq").assign(inserts), "number"
    )
    blocks = numbered.select(
        *KNOWN_CANDLE.names, floor_div(col("number"), inserts_per_block).alias(BLOCK)
    )
    return blocks.unionByName(retained_candles.withColumn(BLOCK, lit(-1)))


def get_retained_candles(blocks: DataFrame) -> DataFrame:
    """Return the latest ``WARMUP_CANDLES`` candles of each series, which later inserts need as lookback."""
    return get_latest_candles(
        keep_last_insert(blocks, CANDLE_KEY), WARMUP_CANDLES
    ).select(*KNOWN_CANDLE.names)


def indicators_after_each_insert(blocks: DataFrame) -> DataFrame:
    """Compute the indicators at the series' latest candle as of each insert, keeping only storable rows."""
    block_key = _BY_INSERT.block_key
    bars = blocks.withColumn("time_us", unix_micros("time")).select(
        *block_key, *_BAR.names
    )
    recency = row_number().over(Window.partitionBy(*block_key).orderBy(desc("time_us")))
    latest_bars = (
        keep_last_insert(bars, [*block_key, "time_us"])
        .withColumn("recency", recency)
        .filter(col("recency") <= WARMUP_CANDLES)
        .groupBy(*block_key)
        .agg(collect_list(struct(*_BAR.names)).alias("bars"))
    )
    start_states = _BY_INSERT.fold_blocks(
        latest_bars, _merge_tails, {"bars": []}, make_schema(bars=ArrayType(_BAR))
    )
    seed_bars = start_states.select(
        *block_key, inline("before.bars"), lit(False).alias("is_new")
    )
    seeded = (
        bars.withColumn("is_new", lit(True))
        .unionByName(seed_bars)
        .filter(col(BLOCK) >= 0)
    )
    lookback = RecentInArrays(WARMUP_CANDLES)
    indicator_cols = {
        name: formula.value(lookback)
        for name, formula in standard_indicators(keep_zero=True).items()
    }
    return (
        _BY_INSERT.map_blocks(
            seeded,
            _replay_inserts,
            make_schema(_INSERT, time_us=LONG, newest_us=LONG, **_PRICE_ARRAYS),
        )
        .select("*", pushdown_barrier(**indicator_cols))
        .filter(is_storable())
        .withColumns(
            {
                "time": timestamp_micros("time_us"),
                "newest_time": timestamp_micros("newest_us"),
            }
        )
        .select(*INSERT_INDICATOR.names)
    )
