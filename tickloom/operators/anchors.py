"""Buy signals on drops from a trailing anchor price that follows new highs and resets at every signal.

The calculation is sequential, but a series can still be processed in blocks. After a block's first close, the anchor
is within one drop threshold of that close, whatever its incoming value. Once a close updates the anchor, later states
no longer depend on the incoming value. That first update must be one of the block's new highs or lows within this
narrow band, or the first outside it, so a block is summarised by the end state for each of those few candidates.

Within a batch of blocks, a vectorized binary search over range minima and maxima finds the next update for every close.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_micros, unix_micros
from pyspark.sql.types import ArrayType

from tickloom.functions.clock import candle_end
from tickloom.operators.ordered import BLOCK, OrderedGroups
from tickloom.operators.time_blocks import WINDOWS_PER_BLOCK, with_time_blocks
from tickloom.schemas import DOUBLE, LONG, SERIES_KEY, make_schema
from tickloom.session import register_module_by_value

register_module_by_value(__name__)

_END_TIME_ORDERING = OrderedGroups(SERIES_KEY, ("end_us",))
_SIGNAL_SCHEMA = make_schema(anchor_px=DOUBLE, signal_number=LONG)
_STATE_SCHEMA = make_schema(anchor=DOUBLE, signals=LONG)
_END_STATES_TYPE = ArrayType(make_schema(_STATE_SCHEMA, start=DOUBLE))


def _meets_drop_threshold(
    anchor: np.ndarray, close: np.ndarray, drop_pct: float
) -> np.ndarray:
    with np.errstate(over="ignore", divide="ignore"):
        return np.round(100 * (anchor - close) / anchor, 6) >= drop_pct


class _AnchorTransitions:
    """Anchor transitions for a batch of blocks. ``onward`` maps each anchor row to its next update, or itself if none."""

    def __init__(self, table: pa.Table, blocks: list[range], drop_pct: float):
        sizes = np.array([len(block) for block in blocks])
        self.closes = table["close"].to_numpy()
        self._drop_pct = drop_pct
        self.ends = np.cumsum(sizes)
        self.block = np.repeat(np.arange(len(blocks)), sizes)
        self.starts, self.rows = self.ends - sizes, np.arange(len(self.closes))
        # Sparse table: level k holds the max and min of the 2 ** k closes starting at each row.
        self._extremes = [(self.closes, self.closes)]
        for level in range(int(sizes.max()).bit_length() - 1):
            (highs, lows), step = self._extremes[-1], 1 << level
            self._extremes.append(
                (
                    np.maximum(highs[:-step], highs[step:]),
                    np.minimum(lows[:-step], lows[step:]),
                )
            )
        next_updates = self.first_move(
            self.closes, self.rows + 1, self.ends[self.block]
        )
        self.onward = np.where(
            next_updates < self.ends[self.block], next_updates, self.rows
        )

    def first_move(
        self, anchors: np.ndarray, positions: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Find the first row at or after ``positions`` that updates each anchor, or its end index if none does."""
        for level, (highs, lows) in reversed(list(enumerate(self._extremes))):
            clamped = np.minimum(positions, len(highs) - 1)
            no_update = (highs[clamped] < anchors) & ~_meets_drop_threshold(
                anchors, lows[clamped], self._drop_pct
            )
            positions = np.where(
                no_update & (positions + (1 << level) <= ends),
                positions + (1 << level),
                positions,
            )
        return positions

    def endings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's final anchor and the number of subsequent signals for an anchor set at each row."""
        last_rows = self.onward
        signal_counts = (self.closes[self.onward] < self.closes).astype(np.int64)
        for _ in self._extremes:
            last_rows, signal_counts = (
                last_rows[last_rows],
                signal_counts + signal_counts[last_rows],
            )
        return self.closes[last_rows], signal_counts

    def visited(self, start_rows: np.ndarray) -> np.ndarray:
        """Return the row indices of all anchor updates reachable from ``start_rows``, inclusive."""
        reachable = np.isin(self.rows, start_rows)
        jump = self.onward
        for _ in self._extremes:
            reachable[jump[reachable]] = True
            jump = jump[jump]
        return np.flatnonzero(reachable)

    def possible_first_moves(self) -> np.ndarray:
        """Return the indices of rows that could be the first in their block to update an incoming anchor."""
        rank = np.unique(self.closes, return_inverse=True)[1]
        block_offset = self.block * 2 * len(self.rows)
        new_high, new_low = (
            np.diff(
                np.maximum.accumulate(
                    [block_offset + rank, block_offset - rank], axis=1
                ),
                prepend=-np.inf,
            )
            > 0
        )
        first_close = self.closes[self.starts][self.block]
        # Double the threshold so that rounding cannot exclude a candidate.
        out_of_band = _meets_drop_threshold(
            np.maximum(first_close, self.closes),
            np.minimum(first_close, self.closes),
            2 * self._drop_pct,
        )
        prior_out_of_band = np.cumsum(out_of_band) - out_of_band
        return np.flatnonzero(
            (new_high | new_low)
            & (prior_out_of_band == prior_out_of_band[self.starts][self.block])
        )


def _summaries(table: pa.Table, blocks: list[range], drop_pct: float) -> pa.Array:
    """Return each block's end state for every candidate first anchor update."""
    transitions = _AnchorTransitions(table, blocks, drop_pct)
    candidate_rows = transitions.possible_first_moves()
    anchors, signal_counts = (
        values[candidate_rows] for values in transitions.endings()
    )
    block = transitions.block[candidate_rows]
    start = transitions.closes[candidate_rows]
    direction = np.sign(start - transitions.closes[transitions.starts][block])
    # Keep the last of consecutive highs (or lows) with the same end state: it updates every anchor the others would.
    keep_mask = np.append(
        np.any(
            [
                np.diff(values) != 0
                for values in (block, direction, anchors, signal_counts)
            ],
            axis=0,
        ),
        True,
    )
    end_states = pa.StructArray.from_arrays(
        [anchors, signal_counts, start], ["anchor", "signals", "start"]
    ).filter(keep_mask)
    return pa.ListArray.from_arrays(
        np.searchsorted(block[keep_mask], np.arange(len(blocks) + 1)), end_states
    )


def _extract_signals(table: pa.Table, blocks: list[range], drop_pct: float) -> pa.Table:
    """Return the signal rows with their previous anchor and signal number, given each block's ``before`` state."""
    transitions = _AnchorTransitions(table, blocks, drop_pct)
    incoming_anchors, prior_counts = (
        values.to_numpy()
        for values in table["before"].take(transitions.starts).flatten()
    )
    first_updates = transitions.first_move(
        incoming_anchors, transitions.starts, transitions.ends
    )
    rows = transitions.visited(first_updates[first_updates < transitions.ends])
    block = transitions.block[rows]
    prev_anchors = np.where(
        rows == first_updates[block],
        incoming_anchors[block],
        np.roll(transitions.closes[rows], 1),
    )
    is_signal = transitions.closes[rows] < prev_anchors
    block = block[is_signal]
    signal_numbers = (
        prior_counts[block] + np.arange(len(block)) - np.searchsorted(block, block) + 1
    )
    return (
        table.take(rows[is_signal])
        .append_column("anchor_px", [prev_anchors[is_signal]])
        .append_column("signal_number", [signal_numbers])
    )


def detect_anchor_drops(
    candles: DataFrame,
    drop_pct: float = 3.0,
    windows_per_block: int = WINDOWS_PER_BLOCK,
) -> DataFrame:
    """Emit a signal at the end of each candle that closes at least ``drop_pct`` percent below its series' anchor."""
    if not drop_pct > 0:
        raise ValueError(f"drop_pct must be positive, not {drop_pct}")
    block_key = _END_TIME_ORDERING.block_key
    valid_candles = with_time_blocks(
        candles.filter(col("close") > 0), windows_per_block
    )
    blocks = valid_candles.select(
        *block_key, unix_micros(candle_end()).alias("end_us"), "close"
    )
    output_schema = make_schema(blocks.drop(BLOCK).schema, _SIGNAL_SCHEMA)

    def summarize_blocks(table: pa.Table, spans: list[range]) -> pa.Table:
        keys = table.select(block_key).take([span.start for span in spans])
        return keys.append_column("endings", _summaries(table, spans, drop_pct))

    def advance_state(state: dict, summary: dict) -> dict:
        candidate_closes = np.array(
            [end_state["start"] for end_state in summary["endings"]]
        )
        updates_anchor = (candidate_closes >= state["anchor"]) | _meets_drop_threshold(
            state["anchor"], candidate_closes, drop_pct
        )
        if not updates_anchor.any():
            return state
        end_state = summary["endings"][updates_anchor.argmax()]
        signal_count = (
            state["signals"]
            + (end_state["start"] < state["anchor"])
            + end_state["signals"]
        )
        return {"anchor": end_state["anchor"], "signals": signal_count}

    def find_signals(table: pa.Table, spans: list[range]) -> pa.Table:
        return _extract_signals(table, spans, drop_pct).select(output_schema.names)

    summaries = _END_TIME_ORDERING.map_blocks(
        blocks,
        summarize_blocks,
        make_schema(blocks.select(*block_key).schema, endings=_END_STATES_TYPE),
    )
    # Every close is above an anchor of 0, so a series' first close becomes its first anchor.
    start_states = _END_TIME_ORDERING.fold_blocks(
        summaries, advance_state, {"anchor": 0.0, "signals": 0}, _STATE_SCHEMA
    ).drop("after")
    signals = _END_TIME_ORDERING.map_blocks(
        _END_TIME_ORDERING.join_blocks(blocks, start_states),
        find_signals,
        output_schema,
    )
    anchor = col("anchor_px")
    return signals.select(
        *SERIES_KEY,
        timestamp_micros("end_us").alias("time"),
        anchor,
        col("close").alias("intended_price"),
        (100 * (anchor - col("close")) / anchor).alias("drop_from_anchor_pct"),
        "signal_number",
    )
