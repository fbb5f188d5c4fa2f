"""Line deduplication using sliding windows of consecutive lines.

A single repeated line, such as a heading, is often harmless. Several in a row indicate boilerplate or copied text.
Duplicate detection shuffles only window hashes and positions; the texts are shuffled once, to remove the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickloom.llm.columns import (
    WHITESPACE,
    WORD_PATTERN,
    index_range,
    bind,
    total_span_length,
    slices_outside_spans,
    merge_spans,
    empty_spans,
    span,
    text_variant_hash,
)
from tickloom.llm.frames import (
    deterministic_salt,
    materialize,
    unique_column_name,
    join_document_results,
)


def _split_lines() -> Column:
    return split("text", "\n")


def _hash_line_windows(window_lines: int) -> Column:
    """Return the span and 128-bit hash of each sliding window of ``window_lines`` non-blank lines."""
    trimmed = transform(
        _split_lines(),
        lambda line, i: struct(
            i.alias("at"), btrim(line, lit(WHITESPACE)).alias("line")
        ),
    )

    def hash_window(window: Column) -> Column:
        return struct(
            xxhash64(window["line"]).alias("high"),
            xxhash64(lit(1), window["line"]).alias("low"),
            window[0]["at"].alias("start"),
            (window[window_lines - 1]["at"] + 1).alias("end"),
        )

    def build_windows(lines: Column) -> Column:
        starts = index_range(size(lines) - window_lines + 1)
        return transform(
            starts,
            lambda start: bind(F.slice(lines, start + 1, window_lines), hash_window),
        )

    return bind(F.filter(trimmed, lambda x: x["line"] != ""), build_windows)


def _flag_duplicate_windows(windows: DataFrame, *extra_keys: Column | str) -> DataFrame:
    pos = struct("doc_id", "variant", "start")
    return windows.withColumn(
        "is_later",
        pos > F.min(pos).over(Window.partitionBy("high", "low", *extra_keys)),
    )


def repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Return the merged ``removed_spans`` for each ``doc_id`` and ``variant`` that repeats an earlier line window.

    To limit skew, identical windows are first deduplicated within each salt bucket. Only the earliest occurrence
    from each bucket goes on to the global pass, where they are compared in a single task.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    keyed = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", text_variant_hash().alias("variant"), "text"
    )
    salted_flags = _flag_duplicate_windows(
        keyed.select("doc_id", "variant", inline(_hash_line_windows(window_lines))),
        deterministic_salt("doc_id", "start"),
    )
    global_flags = _flag_duplicate_windows(salted_flags.filter(~col("is_later")))
    duplicates = (
        salted_flags.union(global_flags).filter("is_later").groupBy("doc_id", "variant")
    )
    spans = duplicates.agg(collect_set(span(col("start"), col("end"))).alias("spans"))
    return materialize(
        spans.select(
            "doc_id", "variant", merge_spans(col("spans")).alias("removed_spans")
        ),
        "lines",
    )


def _remove_line_spans(match: Column) -> Column:
    cleaned_text = array_join(
        flatten(slices_outside_spans(_split_lines(), match["removed_spans"])), "\n"
    )
    return when(match.isNotNull(), cleaned_text).otherwise(col("text"))


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove all lines in any window of ``window_lines`` lines that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start position in the text. Lines are split on line feeds and
    trimmed before comparison. Blank lines do not count towards a window, but are removed if they fall inside a
    duplicate one. Every row is returned, with the cleaned ``text``, ``removed_spans`` (line positions) and
    ``n_lines_removed``.

    Null, empty and short texts are unchanged, as are rows with a null ``doc_id``, which cannot be ordered. Rows with
    the same ``doc_id`` and ``text`` count as one document and get the same result; different texts with the same
    ``doc_id`` are ordered by their hash. Texts are processed in full, regardless of length.
    """

    def build_output_columns(match: Column) -> dict[str, Column]:
        spans = coalesce(match["removed_spans"], empty_spans())
        return {
            "text": _remove_line_spans(match),
            "removed_spans": spans,
            "n_lines_removed": total_span_length(spans),
        }

    return join_document_results(
        docs, repeated_lines(docs, window_lines), build_output_columns
    )


def drop_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Like ``remove_repeated_lines``, but add no columns and drop documents that lose all their words."""
    unchanged_col = unique_column_name("untouched", docs)
    spans = repeated_lines(docs, window_lines)
    cleaned = join_document_results(
        docs,
        spans,
        lambda match: {
            "text": _remove_line_spans(match),
            unchanged_col: match.isNull(),
        },
    )
    return cleaned.filter(col(unchanged_col) | col("text").rlike(WORD_PATTERN)).drop(
        unchanged_col
    )
