"""Skew-resistant ordered operations on keyed rows, which never process a whole key in one task.

A plain window partitioned by product sends the hottest product, which may be a third of all rows, to a single
task. Here each key's rows are split into consecutive *blocks*. Window functions run within a block, and only a
summary of each block (a maximum, a count, its last few rows) is propagated to later blocks.

Callers add the ``BLOCK`` column, an integer that is non-decreasing in each key's sort order; see ``cuts`` and
``time_blocks``. Block boundaries do not affect results, apart from floating-point summation order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    pmod,
    rank,
    row_number,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickloom.functions.clock import floor_div
from tickloom.schemas import make_schema

BLOCK = "_block"
IS_OVERLAP = "_borrowed"
STEP = "_step"

_MIN_BLOCK_ID = -(2**63)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class OrderedGroups:
    """Block-wise operations on rows grouped by non-null ``keys`` and sorted by ``order`` within each group."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def block_key(self) -> list[str]:
        """The columns that identify one block of one key."""
        return [*self.keys, BLOCK]

    def in_block(self, reverse: bool = False) -> WindowSpec:
        """Return an ordered window spec partitioned by key and block."""
        order = [desc(name) for name in self.order] if reverse else self.order
        return Window.partitionBy(*self.block_key).orderBy(*order)

    def in_runs(self, df: DataFrame, chunk_size: int) -> DataFrame:
        """Split blocks into chunks of at most ``chunk_size`` rows, numbering each chunk's rows from 1 in ``STEP``."""
        row_index = col(STEP)
        chunk_id = col(BLOCK) * (2**31 // chunk_size + 1) + floor_div(
            row_index, chunk_size
        )
        indexed = df.withColumn(STEP, row_number().over(self.in_block()) - 1)
        return indexed.withColumns(
            {BLOCK: chunk_id, STEP: pmod(row_index, lit(chunk_size)) + 1}
        )

    def with_preceding(self, df: DataFrame, lookback: int) -> DataFrame:
        """Copy into each block the ``lookback`` rows that precede it, flagged with ``IS_OVERLAP``.

        A frame over ``in_block`` with ``lookback`` preceding rows then gives the same result as over the whole
        key. The overlap rows may come from several earlier blocks.
        """
        original_rows = df.withColumn(IS_OVERLAP, lit(False))
        reverse_row_number = row_number().over(self.in_block(reverse=True))
        tails = (
            df.withColumn("_from_end", reverse_row_number)
            .where(col("_from_end") <= lookback)
            .drop("_from_end")
        )
        following_window = (
            Window.partitionBy(*self.keys).orderBy(*self.order).rowsBetween(1, lookback)
        )
        with_targets = tails.withColumn(
            "_to", array_remove(collect_set(BLOCK).over(following_window), col(BLOCK))
        )
        overlap_rows = with_targets.withColumn(BLOCK, explode("_to")).drop("_to")
        return original_rows.unionByName(overlap_rows.withColumn(IS_OVERLAP, lit(True)))

    def earlier_max(
        self,
        df: DataFrame,
        column: str,
        name: str,
        initial: DataFrame | None = None,
        drop_copies: bool = False,
    ) -> DataFrame:
        """Add ``name``: the maximum of ``column`` over the key's preceding rows, or null if there are none.

        ``last_<name>`` is the maximum over the whole key. ``initial`` holds keys and seed values of ``column`` that are
        treated as preceding all rows. ``drop_copies`` deduplicates rows that tie on the sort columns; they are
        adjacent within their block, so this needs no extra shuffle.
        """
        summaries = self._summaries(df, initial, F.max(column).alias("_max"))
        block_local = df.withColumn(
            name, F.max(column).over(self.in_block().rowsBetween(*_PRECEDING_FRAME))
        )
        if drop_copies:
            is_first = rank().over(self.in_block()) == row_number().over(
                self.in_block()
            )
            block_local = (
                block_local.withColumn("_is_first", is_first)
                .where("_is_first")
                .drop("_is_first")
            )
        maxima = {
            "_carried": F.max("_max").over(self._earlier_blocks()),
            f"last_{name}": F.max("_max").over(Window.partitionBy(*self.keys)),
        }
        joined = self._carry(block_local, summaries, **maxima)
        return joined.withColumn(name, greatest("_carried", name)).drop("_carried")

    def numbered(
        self, df: DataFrame, name: str, initial: DataFrame | None = None
    ) -> DataFrame:
        """Add ``name``, a 1-based row number per key, and ``last_<name>``, the key's final row number.

        ``initial`` holds keys and, in column ``name``, the offset after which each key's numbering resumes.
        """
        summaries = self._summaries(
            df.withColumn(name, lit(1)), initial, F.sum(name).alias("_rows")
        )
        totals = {
            "_carried": F.sum("_rows").over(self._earlier_blocks()),
            f"last_{name}": F.sum("_rows").over(Window.partitionBy(*self.keys)),
        }
        joined = self._carry(
            df.withColumn(name, row_number().over(self.in_block())), summaries, **totals
        )
        return joined.withColumn(name, coalesce("_carried", lit(0)) + col(name)).drop(
            "_carried"
        )

    def running_totals(self, df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        """For each ``name: value``, add the key's inclusive running total as ``name`` and its total as ``last_<name>``."""
        summaries = df.groupBy(*self.block_key).agg(
            *[F.sum(value).alias(name) for name, value in columns.items()]
        )
        running_window = self.in_block().rowsBetween(*_CUMULATIVE_FRAME)
        key_window = Window.partitionBy(*self.keys)
        block_local = df.withColumns(
            {name: F.sum(value).over(running_window) for name, value in columns.items()}
        )
        offsets = {
            f"_carried_{name}": F.sum(name).over(self._earlier_blocks())
            for name in columns
        }
        key_totals = {f"last_{name}": F.sum(name).over(key_window) for name in columns}
        running_sums = {
            name: coalesce(f"_carried_{name}", lit(0)) + col(name) for name in columns
        }
        return (
            self._carry(block_local, summaries, **offsets, **key_totals)
            .withColumns(running_sums)
            .drop(*offsets)
        )

    def last_known(
        self, df: DataFrame, columns: Mapping[str, str], include_current: bool = True
    ) -> DataFrame:
        """For each ``name: column``, forward-fill the key's latest non-null value of ``column`` into ``name``.

        Within a key, rows with a non-null value must be unique on the first sort column.
        """
        latest_values = [
            max_by(column, when(col(column).isNotNull(), col(self.order[0]))).alias(
                name
            )
            for name, column in columns.items()
        ]
        carry_exprs = {
            f"_carried_{name}": last(name, True).over(self._earlier_blocks())
            for name in columns
        }
        window = self.in_block().rowsBetween(
            *(_CUMULATIVE_FRAME if include_current else _PRECEDING_FRAME)
        )
        block_local = df.withColumns(
            {name: last(column, True).over(window) for name, column in columns.items()}
        )
        joined = self._carry(
            block_local, df.groupBy(*self.block_key).agg(*latest_values), **carry_exprs
        )
        return joined.withColumns(
            {name: coalesce(name, f"_carried_{name}") for name in columns}
        ).drop(*carry_exprs)

    def map_blocks(
        self,
        df: DataFrame,
        kernel: Callable[[pa.Table, list[range]], pa.Table],
        output_schema: StructType,
    ) -> DataFrame:
        """Run ``kernel(table, blocks)`` over sorted rows, where ``blocks`` are the row ranges of complete blocks.

        Blocks are batched, as the overhead of one call per block would exceed the work on a short series.
        """

        def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffered: list[pa.RecordBatch] = []
            for batch in batches:
                table = pa.Table.from_batches([*buffered, batch])
                boundaries = [
                    0,
                    *(np.flatnonzero(table["_ends_block"].to_numpy()) + 1).tolist(),
                ]
                buffered = table.slice(boundaries[-1]).to_batches()
                if boundaries[-1]:
                    blocks = [range(*span) for span in pairwise(boundaries)]
                    yield from kernel(
                        table.slice(0, boundaries[-1]), blocks
                    ).to_batches()

        is_block_end = lead(BLOCK).over(self.in_block()).isNull()
        return df.withColumn("_ends_block", is_block_end).mapInArrow(
            apply_kernel, output_schema
        )

    def fold_blocks(
        self,
        summaries: DataFrame,
        update_state: Callable[[dict, dict], dict],
        initial: dict,
        state_schema: StructType,
    ) -> DataFrame:
        """Fold over each key's block summaries, for recurrences that cannot be expressed as an aggregate.

        ``update_state(state, summary)`` returns the state after a block. The result has the block key and the state
        structs ``before`` and ``after``. Only one summary row per block passes through Python, never the source rows.
        """
        block_key = self.block_key
        arrow_state_type = to_arrow_type(state_schema)

        def fold_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            state = initial
            for batch in batches:
                states_before, states_after = [], []
                for summary in batch.drop_columns(block_key).to_pylist():
                    states_before.append(initial if summary["_starts_key"] else state)
                    state = update_state(states_before[-1], summary)
                    states_after.append(state)
                output = batch.select(block_key).append_column(
                    "before", pa.array(states_before, arrow_state_type)
                )
                yield output.append_column(
                    "after", pa.array(states_after, arrow_state_type)
                )

        is_first_block = (
            lag(BLOCK).over(Window.partitionBy(*self.keys).orderBy(BLOCK)).isNull()
        )
        output_schema = make_schema(
            summaries.select(*block_key).schema, before=state_schema, after=state_schema
        )
        return summaries.withColumn("_starts_key", is_first_block).mapInArrow(
            fold_partition, output_schema
        )

    def join_blocks(self, df: DataFrame, block_states: DataFrame) -> DataFrame:
        """Join each row to its block's ``fold_blocks`` result, reusing the partitioning of ``in_block``.

        An inner join would push null filters down on the row side but not below the fold, preventing shuffle reuse.
        """
        return df.join(block_states.hint("merge"), self.block_key, "left")

    def _earlier_blocks(self) -> WindowSpec:
        return (
            Window.partitionBy(*self.keys).orderBy(BLOCK).rowsBetween(*_PRECEDING_FRAME)
        )

    def _summaries(
        self, df: DataFrame, initial: DataFrame | None, agg_expr: Column
    ) -> DataFrame:
        summaries = df.groupBy(*self.block_key).agg(agg_expr)
        if initial is None:
            return summaries
        return summaries.union(
            initial.groupBy(*self.keys, lit(_MIN_BLOCK_ID).alias(BLOCK)).agg(agg_expr)
        )

    def _carry(
        self, df: DataFrame, summaries: DataFrame, **carry_exprs: Column
    ) -> DataFrame:
        carry_cols = [expr.alias(name) for name, expr in carry_exprs.items()]
        return df.join(
            summaries.select(*self.block_key, *carry_cols).hint("merge"), self.block_key
        )
