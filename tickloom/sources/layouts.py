"""Storage layouts for all output tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, lit, pmod, timestamp_micros, when
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.functions.clock import to_utc_date, utc_date_from_ms, floor_div, yyyymm
from tickloom.schemas import (
    BOOLEAN,
    CANDLE_KEY,
    DATE,
    DOUBLE,
    FEED_POSITION,
    HOUR,
    INT,
    LOG_POSITION,
    LONG,
    STRING,
    TIMESTAMP,
    TRADE,
    make_schema,
)
from tickloom.sources.tables import Layout


def monthly_layout(
    schema: StructType,
    key: Sequence[str],
    sort_by: Sequence[str] = (),
    version: str | None = None,
) -> Layout:
    """Build a layout partitioned by ``yyyymm``, the UTC month of ``time`` or ``date``.

    Tables with a ``time_frame`` column are partitioned by it first. Reads of one time frame can then prune the
    others, and services for different time frames can write concurrently.
    """
    has_time = "time" in schema.names
    return Layout(
        schema=make_schema(schema, yyyymm=INT),
        key=tuple(key),
        partition_by=(
            ("time_frame", "yyyymm") if "time_frame" in schema.names else ("yyyymm",)
        ),
        sort_by=tuple(sort_by),
        derived={"yyyymm": lambda: yyyymm(to_utc_date("time") if has_time else "date")},
        range_column="time" if has_time else None,
        version=version,
    )


@dataclass(frozen=True)
class Parts:
    """A scheme for splitting monthly partitions, so that updating a row rewrites only a small subpartition.

    Each subpartition covers one of ``buckets`` symbol hash buckets over ``days`` days. Time frames of an hour or
    more have fewer rows per month than the minute time frame has per day, so they are bucketed by symbol only.
    """

    days: int = 8
    buckets: int = 4

    def __post_init__(self) -> None:
        if min(self.days, self.buckets) < 1:
            raise ValueError(
                f"a part needs at least one day and one bucket, unlike {self}"
            )

    def _part(self, has_time_frame: bool) -> Column:
        day_bucket = floor_div(dayofmonth(to_utc_date("time")) - 1, self.days)
        if has_time_frame:
            day_bucket = when(col("time_frame") < HOUR, day_bucket).otherwise(0)
        return (
            day_bucket * self.buckets + pmod(F.hash("symbol"), lit(self.buckets))
        ).cast("int")

    def divide(self, layout: Layout) -> Layout:
        """Return a copy of a monthly layout with an additional partition column, ``part``."""
        return replace(
            layout,
            schema=make_schema(layout.schema, part=INT),
            partition_by=(*layout.partition_by, "part"),
            derived={
                **layout.derived,
                "part": lambda: self._part("time_frame" in layout.schema.names),
            },
            hidden=("part",),
        )


def filter_time_range(
    df: DataFrame, start_us: int | None, end_us: int | None = None
) -> DataFrame:
    """Filter a monthly table to an inclusive range of epoch microseconds, with partition pruning on ``yyyymm``."""
    if start_us is not None:
        start = timestamp_micros(lit(start_us))
        df = df.filter(
            (col("yyyymm") >= yyyymm(to_utc_date(start))) & (col("time") >= start)
        )
    if end_us is not None:
        end = timestamp_micros(lit(end_us))
        df = df.filter(
            (col("yyyymm") <= yyyymm(to_utc_date(end))) & (col("time") <= end)
        )
    return df


def daily_trade_layout(schema: StructType, key: Sequence[str]) -> Layout:
    """Build a layout partitioned by ``trade_date``, the UTC date of each trade's timestamp."""
    return Layout(
        schema=make_schema(schema, trade_date=DATE),
        key=tuple(key),
        partition_by=("trade_date",),
        sort_by=("product_id", "timestamp_ms"),
        derived={"trade_date": lambda: utc_date_from_ms(col("timestamp_ms"))},
        range_column="timestamp_ms",
    )


def quarantine(
    schema: StructType, key: Sequence[str], seq_col: str, reason: str = "reason"
) -> Layout:
    """Build a layout for rejected records, partitioned by rejection reason and sorted by source sequence."""
    return Layout(
        make_schema(schema, **{reason: STRING}),
        tuple(key),
        (reason,),
        (seq_col,),
        range_column=seq_col,
    )


# Warehouse tables. Candles and positions are upserted by key; the other three are append-only.
CANDLES = monthly_layout(schemas.CANDLE_INSERT, CANDLE_KEY, version="insert_seq")
INDICATORS = monthly_layout(schemas.INDICATOR, CANDLE_KEY)
SIGNALS = monthly_layout(
    schemas.SIGNAL_INSERT, ["insert_seq"], ["symbol", "time", "signal_id"]
)
EXECUTIONS = monthly_layout(
    schemas.EXECUTION_INSERT, ["insert_seq"], ["symbol", "time", "order_id", "exec_id"]
)
POSITIONS_DAILY = monthly_layout(
    schemas.POSITION_INSERT, ["date"], version="insert_seq"
)

# Tables derived from the warehouse or stored alongside it.
INSERT_INDICATORS = monthly_layout(schemas.INSERT_INDICATOR, ["insert_seq"], CANDLE_KEY)
SYMBOL_POSITIONS = monthly_layout(
    make_schema(make_schema(symbol=STRING, date=DATE), schemas.HOLDING),
    ["symbol", "date"],
)
_MATCH = make_schema(
    signal_id=STRING,
    symbol=STRING,
    time=TIMESTAMP,
    fill_count=LONG,
    filled_notional=DOUBLE,
    first_fill_time=TIMESTAMP,
)
# Subpartition by day only: nearly every batch updates the last few minutes of matches, for any symbol.
SIGNAL_MATCHES = Parts(days=1, buckets=1).divide(
    monthly_layout(_MATCH, ["signal_id"], ["symbol", "time"])
)
SIMULATED_FILLS = monthly_layout(
    schemas.SIMULATED_FILL, ["symbol", "threshold_pct", "time"]
)
SIMULATED_POSITIONS = monthly_layout(
    schemas.SIMULATED_POSITION, ["symbol", "threshold_pct", "date"]
)
_LOT = make_schema(symbol=STRING, exec_id=STRING, time=TIMESTAMP, fill_px=DOUBLE)
OPEN_LOTS = monthly_layout(
    make_schema(_LOT, unsold_qty=DOUBLE), ["exec_id"], ["symbol", "time"]
)
UNCOVERED_SELLS = monthly_layout(
    make_schema(_LOT, uncovered_qty=DOUBLE), ["exec_id"], ["symbol", "time"]
)
VALID_FILLS = monthly_layout(
    make_schema(
        exec_id=STRING, symbol=STRING, time=TIMESTAMP, fill_px=DOUBLE, fill_qty=DOUBLE
    ),
    ["exec_id"],
    ["symbol", "time"],
)
# All open candles of a time frame share one partition (closed_month = 0), regardless of their timestamp.
LIVE_CANDLES = Layout(
    schema=make_schema(schemas.CANDLE, is_closed=BOOLEAN, closed_month=INT),
    key=CANDLE_KEY,
    partition_by=("time_frame", "closed_month"),
    derived={
        "closed_month": lambda: when(
            col("is_closed"), yyyymm(to_utc_date("time"))
        ).otherwise(0)
    },
    range_column="time",
    hidden=("closed_month",),
)

# Trade tables, by source.
_FEED_METADATA = make_schema(message_seq=LONG, item_index=INT)
_TOPIC_METADATA = make_schema(log_partition=INT, log_offset=LONG, msg_key=STRING)
_COUNTED_TRADE = make_schema(schemas.ARCHIVED_TRADE, copies=LONG)
FEED_TRADES = daily_trade_layout(
    make_schema(_FEED_METADATA, TRADE, is_snapshot=BOOLEAN), FEED_POSITION
)
UNIQUE_FEED_TRADES = daily_trade_layout(
    make_schema(_FEED_METADATA, TRADE, trade_id=LONG), FEED_POSITION
)
TOPIC_TRADES = daily_trade_layout(
    make_schema(_TOPIC_METADATA, TRADE, event_time=TIMESTAMP), LOG_POSITION
)
LATE_TRADES = daily_trade_layout(
    make_schema(make_schema(log_partition=INT, log_offset=LONG), TRADE), LOG_POSITION
)
VALID_TRADES = daily_trade_layout(_COUNTED_TRADE, ["arrival_seq"])

FEED_QUARANTINE = quarantine(
    make_schema(_FEED_METADATA, producer_id=LONG, payload=STRING),
    FEED_POSITION,
    "message_seq",
)
TOPIC_QUARANTINE = quarantine(
    make_schema(_TOPIC_METADATA, msg_value=STRING), LOG_POSITION, "log_offset"
)
TRADE_QUARANTINE = quarantine(
    _COUNTED_TRADE, ["arrival_seq"], "arrival_seq", reason="status"
)
CANDLE_QUARANTINE = quarantine(schemas.CANDLE_INSERT, ["insert_seq"], "insert_seq")
