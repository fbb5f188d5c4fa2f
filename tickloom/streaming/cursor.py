"""Track a service's consumed log offsets and handle records that arrive out of order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tickloom.operators.cuts import RangeBounds
from tickloom.operators.lateness import with_product_watermark
from tickloom.operators.trades import filter_accepted, filter_rejected
from tickloom.schemas import INT, LOG_POSITION, LONG, TRADE, make_schema
from tickloom.session import cached, run_in_parallel
from tickloom.sources import layouts
from tickloom.sources.tables import Table
from tickloom.sources.topics import TradeLog
from tickloom.streaming.carry import Journal
from tickloom.streaming.steps import Step

# Schema of the ``offsets`` state table: the highest offset consumed from each partition.
OFFSETS = make_schema(log_partition=INT, log_offset=LONG)


class LogCursor:
    """Tracks offsets so that each log record is processed once and none is silently dropped.

    A record at or below the committed offset is a redelivery only if it appears in the ``read`` journal. Otherwise its
    file arrived too late to be processed in order, and the record is written to ``quarantine`` as 'out_of_order'. Old
    journal entries may be expired, after which redeliveries of their records are quarantined too.
    """

    def __init__(self, spark: SparkSession, log: TradeLog, work_dir: str):
        self._log = log
        self._read = Journal(spark, f"{work_dir}/read", OFFSETS)
        self.quarantine = Table(
            spark, f"{work_dir}/quarantine", layouts.TOPIC_QUARANTINE
        )

    @staticmethod
    def _split(step: Step, join_type: str) -> DataFrame:
        committed_offsets = step.carried["offsets"].toDF(
            "taken_partition", "taken_offset"
        )
        return step.rows.join(
            committed_offsets,
            expr("log_partition = taken_partition AND log_offset <= taken_offset"),
            join_type,
        )

    def ahead(self, step: Step) -> DataFrame:
        """Return the step's records past the committed offsets. The result may still contain duplicates."""
        return self._split(step, "left_anti")

    def account_for(self, step: Step, consumed: DataFrame) -> None:
        """Journal the ``consumed`` records and quarantine unread records at or below the committed offsets."""
        if self._log.delivers_in_order:
            return
        late_records = self._split(step, "left_semi")
        if (min_offset := late_records.agg(F.min("log_offset")).first()[0]) is not None:
            read_offsets = self._read.read(since=min_offset).filter(
                col("log_offset") >= min_offset
            )
            out_of_order = self._log.with_text(
                late_records.distinct().join(
                    read_offsets, list(LOG_POSITION), "left_anti"
                )
            )
            self.quarantine.append(
                out_of_order.withColumn("reason", lit("out_of_order"))
            )
        self._read.add(consumed, step.upper_bound)

    @staticmethod
    def offsets_after(step: Step, consumed: DataFrame) -> DataFrame:
        """Return the highest offset per partition after processing the ``consumed`` records."""
        offsets = consumed.select(*LOG_POSITION).unionByName(step.carried["offsets"])
        return offsets.groupBy("log_partition").agg(
            F.max("log_offset").alias("log_offset")
        )

    def take_trades(
        self,
        step: Step,
        prior_events: DataFrame,
        earliest_ms: int,
        consume: Callable[[DataFrame, DataFrame], dict],
    ) -> None:
        """Run a full step: quarantine invalid records and save the offsets with the state that ``consume`` returns.

        ``consume`` receives the trades as delivered (cheap to read) and the deduplicated trades with product watermarks.
        ``prior_events`` holds the ``product_id`` and ``timestamp_ms`` of the events that set the current watermarks.
        """
        if self._log.is_clocked:
            step.save(offsets=step.carried["offsets"], **consume(step.rows, step.rows))
            return
        with cached(
            self._log.decode(self.ahead(step), earliest_ms).drop("logged_at")
        ) as decoded:
            trades = filter_accepted(decoded).select(*LOG_POSITION, *TRADE.names)
            bounds = RangeBounds.measure(decoded, "log_offset", count=step.size)
            state_tables, *_ = run_in_parallel(
                self.quarantine.spark,
                lambda: consume(
                    trades,
                    with_product_watermark(
                        trades, bounds, "log_partition", earlier=prior_events
                    ),
                ),
                lambda: self.quarantine.append(filter_rejected(decoded).distinct()),
                lambda: self.account_for(step, decoded),
            )
            step.save(offsets=self.offsets_after(step, decoded), **state_tables)
