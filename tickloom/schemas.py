"""Record schemas used across the library, and DataFrame schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
LONG = LongType()
INT = IntegerType()
TIMESTAMP = TimestampType()
DATE = DateType()
BOOLEAN = BooleanType()

# Candle durations in seconds.
MINUTE = 60
HOUR = 3600
FOUR_HOURS = 14400
DAY = 86400
TIME_FRAMES = (MINUTE, HOUR, FOUR_HOURS, DAY)

# The product held in the account, also used as the benchmark for other products.
LEAD_PRODUCT = "BTC/USD"

SERIES_KEY = ("symbol", "time_frame")
CANDLE_KEY = (*SERIES_KEY, "time")
PRICES = ("open", "high", "low", "close")
CANDLE_VALUES = (*PRICES, "volume", "num_trades")
INDICATOR_VALUES = ("atr_14", "rsi_14", "ema_14", "sma_14", "macd")
LOG_POSITION = ("log_partition", "log_offset")
FEED_POSITION = ("message_seq", "item_index")


def make_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``fields``."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


FEED_MESSAGE = make_schema(
    message_seq=LONG, producer_id=LONG, received_at=TIMESTAMP, payload=STRING
)
SUBSCRIPTION = make_schema(producer_id=LONG, product_id=STRING, requested_at=TIMESTAMP)
TOPIC_RECORD = make_schema(
    log_offset=LONG,
    log_partition=INT,
    msg_key=STRING,
    msg_value=STRING,
    logged_at=TIMESTAMP,
)
TRADE = make_schema(product_id=STRING, quantity=DOUBLE, price=DOUBLE, timestamp_ms=LONG)
ARCHIVED_TRADE = make_schema(make_schema(arrival_seq=LONG), TRADE)

_SERIES_POINT = make_schema(symbol=STRING, time_frame=INT, time=TIMESTAMP)
CANDLE = make_schema(
    _SERIES_POINT,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=DOUBLE,
    num_trades=LONG,
)
INDICATOR = make_schema(_SERIES_POINT, **dict.fromkeys(INDICATOR_VALUES, DOUBLE))
SIGNAL = make_schema(
    signal_id=STRING,
    time=TIMESTAMP,
    symbol=STRING,
    type=STRING,
    intended_notional=DOUBLE,
    intended_price=DOUBLE,
    drop_from_anchor_pct=DOUBLE,
    atr_at_signal=DOUBLE,
    config_version=STRING,
)
EXECUTION = make_schema(
    exec_id=STRING,
    order_id=STRING,
    time=TIMESTAMP,
    symbol=STRING,
    side=STRING,
    fill_px=DOUBLE,
    fill_qty=DOUBLE,
    fee_usd=DOUBLE,
)
POSITION = make_schema(
    date=DATE,
    btc_qty=DOUBLE,
    avg_cost=DOUBLE,
    cash_usd=DOUBLE,
    last_dca_anchor_px=DOUBLE,
)
PRODUCT_POSITION = make_schema(
    date=DATE,
    symbol=STRING,
    qty=DOUBLE,
    avg_cost=DOUBLE,
    cash_usd=DOUBLE,
    last_dca_anchor_px=DOUBLE,
)

# An insert log contains every row ever written to a table, numbered in insertion order.
CANDLE_INSERT = make_schema(CANDLE, insert_seq=LONG)
SIGNAL_INSERT = make_schema(make_schema(insert_seq=LONG), SIGNAL)
EXECUTION_INSERT = make_schema(make_schema(insert_seq=LONG), EXECUTION)
POSITION_INSERT = make_schema(POSITION, insert_seq=LONG)
PRODUCT_POSITION_INSERT = make_schema(PRODUCT_POSITION, insert_seq=LONG)

# Point-in-time indicators, computed at the series' latest candle as of each candle insert.
INSERT_INDICATOR = make_schema(
    make_schema(insert_seq=LONG),
    _SERIES_POINT,
    newest_time=TIMESTAMP,
    **dict.fromkeys(INDICATOR_VALUES, DOUBLE),
)
# The position accumulated from one symbol's fills.
HOLDING = make_schema(qty=DOUBLE, avg_cost=DOUBLE, cash_usd=DOUBLE, last_buy_px=DOUBLE)

# A backtest tracks one account per symbol and threshold. Each fill includes the resulting account state.
_ACCOUNT = make_schema(symbol=STRING, threshold_pct=DOUBLE)
_ACCOUNT_STATE = make_schema(
    fill_count=LONG, fees_usd=DOUBLE, qty=DOUBLE, avg_cost=DOUBLE, cash_usd=DOUBLE
)
_FILL = make_schema(
    time=TIMESTAMP, side=STRING, fill_px=DOUBLE, fill_qty=DOUBLE, fee_usd=DOUBLE
)
SIMULATED_FILL = make_schema(_ACCOUNT, _FILL, _ACCOUNT_STATE, last_buy_px=DOUBLE)
SIMULATED_POSITION = make_schema(
    _ACCOUNT, make_schema(date=DATE), _ACCOUNT_STATE, equity_usd=DOUBLE
)


def require_schema(df: DataFrame, schema: StructType) -> None:
    """Raise ``ValueError`` unless ``df`` has every field of ``schema``, with the same type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} must be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema.fields
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise ValueError("; ".join(errors))
