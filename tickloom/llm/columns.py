"""Column expressions over words, arrays and spans. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    coalesce,
    expr,
    get,
    greatest,
    length,
    lit,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_POWERS_OF_TWO = f"array({', '.join(str(1 << power) for power in range(31))})"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def matches(text: Column, pattern: str) -> Column:
    """Extract all non-overlapping regex matches, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return matches(null_to_empty(text), WORD_PATTERN)


def count_chars(text: Column, char_class: str) -> Column:
    """Count the code points that match a regex character class, given without its brackets."""
    return length(regexp_replace(text, f"[^{char_class}]++", ""))


def text_variant_hash() -> Column:
    """Hash the ``text`` column to distinguish different texts that share a ``doc_id``."""
    return xxhash64("text")


def lookup_number(key: Column, mapping: Mapping[str, float], default: float) -> Column:
    """Look up ``key`` in a small numeric mapping, falling back to ``default``."""
    if not mapping:
        return lit(float(default))
    lookup_map = map_from_arrays(
        lit(list(mapping)), lit([float(value) for value in mapping.values()])
    )
    return coalesce(try_element_at(lookup_map, key), lit(float(default)))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return transform(F.array(value), lambda x: func(x))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan under an associative operation, in O(log n) passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, idx: when(idx >= stride, combine(acc[idx - stride], x)).otherwise(
                x
            ),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            F.filter(expr(_POWERS_OF_TWO), lambda stride: stride < size(array)),
            array,
            scan_step,
        )

    return bind(values, scan)


def span(start: Column, end: Column) -> Column:
    """Build a span struct for the half-open interval ``[start, end)``."""
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into sorted, disjoint spans."""

    def merge_sorted(sorted_spans: Column, running_max_end: Column) -> Column:
        def is_group_start(idx: Column) -> Column:
            return coalesce(
                sorted_spans[idx]["start"] > get(running_max_end, idx - 1), lit(True)
            )

        def merge_groups(group_starts: Column) -> Column:
            return transform(
                group_starts,
                lambda group_start, idx: span(
                    sorted_spans[group_start]["start"],
                    running_max_end[
                        coalesce(get(group_starts, idx + 1), size(running_max_end)) - 1
                    ],
                ),
            )

        return bind(
            F.filter(index_range(size(sorted_spans)), is_group_start), merge_groups
        )

    return bind(
        sort_array(spans),
        lambda sorted_spans: bind(
            prefix_scan(sorted_spans["end"], greatest),
            lambda running_max_end: merge_sorted(sorted_spans, running_max_end),
        ),
    )


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of disjoint spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return F.array().cast("array<struct<start:int,end:int>>")


def slices_outside_spans(values: Column, spans: Column) -> Column:
    """Return the array slices before, between and after the spans, which must be sorted and disjoint."""
    return bind(
        values,
        lambda array: zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], size(array)),
            lambda start, end: F.slice(array, start + 1, end - start),
        ),
    )
