"""Trade validation, and serialization of trades to and from a keyed topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    replace,
    struct,
    to_json,
    when,
)

from tickloom.functions.checks import first_matching_label, is_finite
from tickloom.functions.clock import LAST_EPOCH_MS
from tickloom.functions.keys import composite_sort_key
from tickloom.functions.payloads import (
    as_string,
    pushdown_barrier,
    parse_structs,
    single_struct_or_null,
)
from tickloom.schemas import ARCHIVED_TRADE, TRADE

# Parse product_id as a variant because a string field would also accept numbers and objects.
_VALUE_FIELDS = (
    "product_id: variant, quantity: double, price: double, timestamp_ms: bigint"
)


def _validation_rules(earliest_ms: int = 0) -> dict[str, Column]:
    """Return the conditions a trade must meet, keyed by rejection reason.

    Zero and negative prices and quantities are allowed.
    """
    timestamp_ms = col("timestamp_ms")
    return {
        "bad_product": col("product_id").isNotNull(),
        "bad_quantity": is_finite("quantity"),
        "bad_price": is_finite("price"),
        "bad_timestamp": timestamp_ms.isNotNull()
        & timestamp_ms.between(earliest_ms, LAST_EPOCH_MS),
    }


def rejection_reason(earliest_ms: int = 0) -> Column:
    """Return the reason for the first failed validation rule, or null for a valid trade."""
    return first_matching_label(
        {
            reason: ~condition
            for reason, condition in _validation_rules(earliest_ms).items()
        }
    )


def filter_valid_deliveries(archive: DataFrame) -> DataFrame:
    """Return the valid archive rows, including redeliveries, which do not affect min, max or latest values."""
    for condition in _validation_rules().values():
        archive = archive.filter(condition)
    return archive.select(*ARCHIVED_TRADE.names)


def deduplicate_valid_trades(archive: DataFrame) -> DataFrame:
    """Return the distinct valid trades in an archive."""
    return filter_valid_deliveries(archive).distinct()


def validate_trades(archive: DataFrame) -> DataFrame:
    """Return each distinct archive row with its ``status`` ('valid' or a rejection reason) and ``copies`` count."""
    counted = archive.groupBy(*ARCHIVED_TRADE.names).agg(count("*").alias("copies"))
    return counted.withColumn("status", coalesce(rejection_reason(), lit("valid")))


def message_key(product_id: Column | str = "product_id") -> Column:
    """Return the topic message key: the product ID with '/' replaced by '-'."""
    return replace(product_id, lit("/"), lit("-"))


def partition_for_key(key: Column, num_partitions: int) -> Column:
    """Return the hash partition for a message key."""
    return pmod(F.hash(key), lit(num_partitions))


def encode_trades(trades: DataFrame, num_partitions: int) -> DataFrame:
    """Add each trade's ``msg_key``, its JSON ``msg_value`` and the ``log_partition`` of its key."""
    return trades.withColumns(
        {
            "msg_key": message_key(),
            "msg_value": to_json(struct(*TRADE.names)),
            "log_partition": partition_for_key(message_key(), num_partitions),
        }
    )


def parse_values(records: DataFrame, earliest_ms: int = 0) -> DataFrame:
    """Parse ``msg_value`` into trade columns and add a rejection ``reason``, which is null for valid trades."""
    parsed = records.select(
        "*", pushdown_barrier(_objects=parse_structs(col("msg_value"), _VALUE_FIELDS))
    )
    payload = single_struct_or_null(col("_objects"))
    fields = {name: payload[name] for name in TRADE.names} | {
        "product_id": as_string(payload["product_id"])
    }
    trades = parsed.select(
        *records.columns, pushdown_barrier(_unparsable=payload.isNull(), **fields)
    )
    reason = when(col("_unparsable"), "unparsable").otherwise(
        rejection_reason(earliest_ms)
    )
    return trades.withColumn("reason", reason).drop("_unparsable")


def decode_records(records: DataFrame, earliest_ms: int = 0) -> DataFrame:
    """Apply ``parse_values``, keeping the raw payload only for rejected records to reduce shuffle size."""
    rejected_payload = when(col("reason").isNotNull(), col("msg_value"))
    return parse_values(records, earliest_ms).withColumn("msg_value", rejected_payload)


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return the decoded rows that passed validation."""
    return decoded.filter(col("reason").isNull()).drop("reason")


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the decoded rows that have a rejection reason."""
    return decoded.filter(col("reason").isNotNull())


def log_sort_key() -> Column:
    """Return a numeric sort key that orders records by offset, then partition."""
    return composite_sort_key("log_offset", "log_partition")
