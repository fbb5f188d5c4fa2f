"""Streaming ingestion of trades (from the topic or the feed), signals and positions into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.feed import decode_messages, feed_sort_key, trade_dedup_key
from tickloom.operators.trades import filter_accepted, filter_rejected
from tickloom.schemas import FEED_POSITION, TRADE
from tickloom.session import cached, run_in_parallel
from tickloom.sources.tables import Table
from tickloom.sources.topics import TradeLog
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import runner
from tickloom.streaming.originals import start_dedup_stream


def land_topic(
    topic: TradeLog,
    trades: Table,
    quarantine: Table,
    work_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Archive each topic record once, either as a typed trade with its ``event_time`` or in the quarantine table."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(topic.decode(batch).distinct()) as decoded:
            valid_trades = filter_accepted(decoded).withColumn(
                "event_time", timestamp_millis("timestamp_ms")
            )
            run_in_parallel(
                trades.spark,
                lambda: trades.append(valid_trades),
                lambda: quarantine.append(filter_rejected(decoded)),
            )

    return runner.start(topic.stream(trades.spark), process_batch, work_dir, interval)


def land_unique_trades(
    feed: DataFrame, trades: Table, work_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Archive each exchange trade once, dropping duplicates from resends and snapshots however late they arrive."""
    valid_trades = filter_accepted(decode_messages(feed)).select(
        *FEED_POSITION, *TRADE.names, "trade_id"
    )
    return start_dedup_stream(
        valid_trades,
        trade_dedup_key(),
        feed_sort_key(),
        trades.append,
        work_dir,
        interval,
    )


def land_signals(
    inserts: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append every signal insert to the signal table."""
    return runner.start(
        inserts,
        lambda batch, batch_id: warehouse.signals.append(batch),
        f"{warehouse.folder.path}/loaders/signals",
        interval,
    )


def land_positions(
    inserts: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert into the daily position table, keeping the latest insert per date however late it arrives."""
    return runner.start(
        inserts,
        lambda batch, batch_id: warehouse.load_positions(batch),
        f"{warehouse.folder.path}/loaders/positions",
        interval,
    )
