"""Process a backlog in steps of bounded size.

A file source can limit a micro-batch only by file age, which does not reflect row order. Each micro-batch therefore
reads all available files and is split here into ranges of its sequence column. Progress is checkpointed after
each step.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tickloom.operators.cuts import RangeBounds
from tickloom.session import staged
from tickloom.sources.folders import Folder, OwnedFolder
from tickloom.streaming.carry import StateStore
from tickloom.streaming.runner import BatchSink

_STEP = "backlog_step"


@dataclass(frozen=True)
class Step:
    """One range of a micro-batch. Its ``name`` and ``rows`` are stable across retries.

    ``size`` is the approximate row count, and no row has a sequence number above ``upper_bound``. ``save`` persists
    the state tables for the next step and commits this one.
    """

    name: str
    rows: DataFrame
    size: int
    upper_bound: int
    carried: dict[str, DataFrame]
    save: Callable[..., None]


def _load_or_compute_bounds(
    batch: DataFrame, column: str, num_steps: int, parent_dir: Folder, name: str
) -> RangeBounds:
    """Return the step boundaries. They are sampled, so the first result is persisted and reused on retries."""
    bounds_dir = parent_dir / name
    if num_steps > 1 and not bounds_dir.exists():
        staging_dir = OwnedFolder(parent_dir, "_")
        staging_dir.create()
        for boundary in RangeBounds.measure(batch, column, num_steps).borders:
            staging_dir.mark(repr(boundary))
        staging_dir.move_to(bounds_dir)
    return RangeBounds(column, sorted(map(float, bounds_dir.find("*"))))


@contextmanager
def _split_batch(
    batch: DataFrame, cuts: RangeBounds
) -> Iterator[Callable[[int], DataFrame]]:
    """Yield a function that returns a step's rows. The batch is staged partitioned by step to avoid full scans."""
    if not cuts.borders:
        yield lambda step_index: batch
        return
    with staged(cuts.assign(batch, _STEP), partition_by=[_STEP]) as partitioned:
        yield lambda step_index: partitioned.filter(col(_STEP) == step_index).drop(
            _STEP
        )


def make_stepwise_sink(
    process_step: Callable[[Step], None],
    state_store: StateStore,
    column: str,
    rows_per_step: int,
) -> BatchSink:
    """Build a sink that calls ``process_step`` with about ``rows_per_step`` rows at a time, in ``column`` order."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if state_store.is_done(batch_id):
            return
        row_count, max_seq = batch.agg(count("*"), F.max(column)).first()
        bounds = _load_or_compute_bounds(
            batch,
            column,
            math.ceil(row_count / rows_per_step),
            state_store.folder,
            f"steps_of_{batch_id}",
        )
        upper_bounds = [*map(int, bounds.borders), max_seq or 0]
        step_size = math.ceil(row_count / len(upper_bounds))
        with _split_batch(batch, bounds) as get_step_rows:
            for step_index in range(state_store.next_step(batch_id), len(upper_bounds)):
                save = partial(
                    state_store.save,
                    batch_id,
                    step_index if step_index < len(bounds.borders) else None,
                )
                name = f"batch-{batch_id:09d}-{step_index:06d}"
                process_step(
                    Step(
                        name,
                        get_step_rows(step_index),
                        step_size,
                        upper_bounds[step_index],
                        state_store.load(batch_id, step_index),
                        save,
                    )
                )

    return process_batch
