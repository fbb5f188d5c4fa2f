"""Strict JSON object parsing. Fields of the wrong type become null instead of being coerced."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    inline,
    lit,
    regexp_replace,
    schema_of_variant,
    to_variant_object,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)

_JSON_OBJECT_PATTERN = r"(?s)\A[ \t\r\n]*\{.*\}[ \t\r\n]*\z"
_JSON_NUMBER_PATTERN = r"\A-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def pushdown_barrier(**columns: Column) -> Column:
    """Project expensive columns so that downstream filters reuse their values instead of recomputing them.

    Catalyst inlines a projected expression into each filter it pushes down, but stops at a generator.
    """
    return inline(
        array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    )


def _wrap_in_json_array(text: Column) -> Column:
    """Wrap brace-delimited text in a JSON array. Returns null for any other text.

    Spark's parsers ignore trailing content after the first value; wrapping it in an array forces them to parse it.
    """
    # The prefix/suffix check is much cheaper than the regex and short-circuits it for nearly every row.
    in_braces = (text.startswith("{") & text.endswith("}")) | text.rlike(
        _JSON_OBJECT_PATTERN
    )
    return when(in_braces, concat(lit("["), text, lit("]")))


def parse_structs(text: Column, fields_ddl: str) -> Column:
    """Parse JSON objects into structs of ``fields_ddl``, for ``single_struct_or_null``. Best for flat records."""
    return from_json(
        _wrap_in_json_array(text), f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS
    )


def single_struct_or_null(structs: Column) -> Column:
    """Return the parsed struct if the input was exactly one JSON object, otherwise null."""
    return when(array_size(structs) == 1, get(structs, 0))


def parse_document(
    text: Column, fields: Sequence[str], array_field: str, item_fields: Sequence[str]
) -> Column:
    """Parse JSON as a variant for ``is_object`` and ``get_field``. Unlike a struct, it tolerates mistyped array items.

    The variant parser rejects valid JSON that has duplicate keys or is very large. A fallback then parses only
    ``fields`` and the ``item_fields`` of the objects in ``array_field``, keeping the last value of a duplicate key.
    """
    return coalesce(
        try_parse_json(_wrap_in_json_array(text)),
        _parse_document_fallback(text, fields, array_field, item_fields),
    )


def _parse_document_fallback(
    text: Column, fields: Sequence[str], array_field: str, item_fields: Sequence[str]
) -> Column:
    def build_variant_ddl(names: Sequence[str]) -> str:
        return ", ".join(f"{name}: variant" for name in names)

    def parse_item(item_json: Column, masked_item: Column) -> Column:
        return when(
            masked_item.startswith("{"),
            get(parse_structs(item_json, build_variant_ddl(item_fields)), 0),
        )

    def parse_array_field(record: Column, masked_record: Column) -> Column:
        item_arrays = (
            from_json(struct[array_field], "array<string>", _STRICT_JSON_OPTIONS)
            for struct in (record, masked_record)
        )
        return record.withField(array_field, zip_with(*item_arrays, parse_item))

    # The array and its elements are parsed as strings. A masked copy with its string literals emptied distinguishes
    # real arrays and objects from strings that contain serialized JSON.
    masked_text = regexp_replace(
        text, rf'"(?:({array_field})|(?:[^"\\]++|\\.)*+)"', '"$1"'
    )
    records = parse_structs(text, f"{build_variant_ddl(fields)}, {array_field}: string")
    return to_variant_object(
        zip_with(
            records,
            parse_structs(masked_text, f"{array_field}: string"),
            parse_array_field,
        )
    )


def is_object(document: Column) -> Column:
    """Check whether the parsed input was exactly one JSON object."""
    return document.isNotNull() & try_variant_get(document, "$[1]", "variant").isNull()


def get_field(document: Column, name: str, data_type: str) -> Column:
    """Extract a field and cast it to ``data_type``. Missing values and failed casts become null at any depth."""
    return when(
        is_object(document), try_variant_get(document, f"$[0].{name}", data_type)
    )


def as_string(value: Column) -> Column:
    """Return the JSON string in a variant or binary field, otherwise null. Only JSON strings can be cast to binary."""
    return value.try_cast("binary").cast("string")


def as_integer(variant: Column) -> Column:
    """Return the value as a long if it is an unquoted JSON integer that fits in 64 bits, otherwise null."""
    return when(schema_of_variant(variant) == "BIGINT", variant.try_cast("long"))


def as_number(text: Column) -> Column:
    """Return the text as a double if it matches JSON number syntax, otherwise null."""
    return when(text.rlike(_JSON_NUMBER_PATTERN), text.try_cast("double"))
