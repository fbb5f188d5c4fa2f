"""Stream the candle insert log and record the indicator values as of each insert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.insert_views import (
    KNOWN_CANDLE,
    indicators_after_each_insert,
    build_insert_blocks,
    get_retained_candles,
)
from tickloom.session import staged
from tickloom.sources.tables import Table
from tickloom.streaming import runner
from tickloom.streaming.carry import StateStore


def start_indicator_stream(
    inserts: DataFrame, target: Table, work_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start or resume the query. Only the latest few candles of each series are kept in state between batches."""
    state_store = StateStore(target.spark, work_dir, known=KNOWN_CANDLE)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if state_store.is_done(batch_id):
            return
        with staged(
            build_insert_blocks(batch, state_store.load(batch_id)["known"])
        ) as blocks:
            target.append(indicators_after_each_insert(blocks))
            state_store.save(batch_id, known=get_retained_candles(blocks))

    return runner.start(inserts, process_batch, work_dir, interval)
