"""Substring deduplication by iteratively doubling the window length.

A window can repeat only if every shorter window inside it does. The first level counts short windows in all texts.
Only spans in which every window repeats are passed to the next level, which doubles the window length, until no span
is long enough. The ``min_words`` level also identifies the first occurrence of each window.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    size,
    when,
)

from tickloom.llm.columns import (
    WORD_PATTERN,
    total_span_length,
    slices_outside_spans,
    matches,
    merge_spans,
    empty_spans,
    span,
    text_variant_hash,
)
from tickloom.llm.frames import Workspace, materialize, join_document_results
from tickloom.llm.tally import (
    BLOCK_BYTES,
    WindowCounts,
    WordWindows,
    run_boundaries,
    split_words,
    count_windows,
    estimate_text_bytes,
    hash_windows,
    window_starts,
)
from tickloom.session import register_module_by_value

register_module_by_value(__name__)

_POSITION_COLUMNS = ["doc_id", "variant", "start"]
_SPAN_SCHEMA = (
    "doc_id long, variant long, start long, end long, is_later boolean, text string"
)


def window_lengths(min_words: int, min_window_length: int) -> Iterator[int]:
    """Return an infinite sequence of doubling window lengths that includes ``min_words``.

    The first length is ``min_words`` halved as many times as possible without falling below ``min_window_length``.
    """
    n_halvings = max((min_words // min_window_length).bit_length() - 1, 0)
    return (min_words << level >> n_halvings for level in itertools.count())


def _merge_windows_into_spans(
    rows: pa.Table,
    windows: WordWindows,
    window_mask: np.ndarray,
    length: int,
    is_later: bool,
) -> pa.Table:
    """Merge consecutive selected windows into spans. A span's text is included only if the next level can use it."""
    row_idx = windows.row[window_mask]
    word_idx = windows.at[window_mask]
    # Position minus index is constant within a run. Adding the row index also starts a new run at each row boundary.
    boundaries = run_boundaries(word_idx + row_idx - np.arange(len(word_idx)))
    row_idx = row_idx[boundaries[:-1]]
    first_word_idx = word_idx[boundaries[:-1]]
    span_lengths = np.diff(boundaries) + length - 1
    words = windows.words
    needs_text = (span_lengths >= 2 * length) & (not is_later)
    byte_starts = words.bounds[first_word_idx[needs_text], 0].tolist()
    byte_ends = words.bounds[
        (first_word_idx + span_lengths - 1)[needs_text], 1
    ].tolist()
    texts = pa.array(
        [words.text[start:end] for start, end in zip(byte_starts, byte_ends)],
        pa.binary(),
    ).view(pa.string())
    start = rows["start"].to_numpy()[row_idx] + first_word_idx - words.offsets[row_idx]
    return pa.table(
        {
            "doc_id": rows["doc_id"].take(row_idx),
            "variant": rows["variant"].take(row_idx),
            "start": start,
            "end": start + span_lengths,
            "is_later": np.full(len(row_idx), is_later),
            "text": texts.take(pa.array(np.cumsum(needs_text) - 1, mask=~needs_text)),
        }
    )


def _find_repeats_at_length(
    passages_df: DataFrame, n_bytes: int, length: int, min_words: int, block_bytes: int
) -> DataFrame:
    """Return the spans in which every window of ``length`` words occurs more than once across the passages."""
    is_removal_level = length == min_words

    def extract_windows(block: pa.Table) -> tuple[pa.Table, WordWindows]:
        position_keys = np.column_stack(
            [block[name].to_numpy() for name in _POSITION_COLUMNS]
        )
        rows = block.take(np.unique(position_keys, axis=0, return_index=True)[1])
        words = split_words(rows["text"])
        row_idx, word_idx = window_starts(words.offsets, length)
        fingerprint = hash_windows(words.hashes, length)[word_idx]
        # Below min_words, a hash collision only adds an extra candidate, so a 32-bit key is enough. The removal
        # level uses a second, independent hash.
        key = fingerprint.astype(np.uint32) if length < min_words else fingerprint
        if is_removal_level:
            key = hash_windows(words.hashes, length, seed=1)[word_idx]
        return rows, WordWindows(words, row_idx, word_idx, fingerprint, key)

    def build_spans(
        rows: pa.Table, windows: WordWindows, counts: WindowCounts
    ) -> pa.Table:
        repeats = _merge_windows_into_spans(
            rows, windows, counts.frequency > 0, length, is_later=False
        )
        if is_removal_level:
            return pa.concat_tables(
                [
                    repeats,
                    _merge_windows_into_spans(
                        rows, windows, ~counts.is_first, length, is_later=True
                    ),
                ]
            )
        return repeats.drop_null() if length < min_words else repeats

    return count_windows(
        passages_df,
        n_bytes,
        extract_windows,
        build_spans,
        _SPAN_SCHEMA,
        is_removal_level,
        block_bytes,
    )


def find_repeated_substrings(
    docs: DataFrame,
    min_words: int = 20,
    min_window_length: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find repeated substrings of at least ``min_words`` words.

    Returns ``removed_spans`` and ``longest_repeat`` for each ``doc_id`` and ``variant`` that contains a repeat.
    """
    if min(min_words, min_window_length) < 1:
        raise ValueError("windows need at least one word")
    passages_df = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        text_variant_hash().alias("variant"),
        lit(0).cast("long").alias("start"),
        "text",
    )
    with Workspace() as workspace:
        level_dfs, n_bytes = [], estimate_text_bytes(passages_df)
        for length in window_lengths(min_words, min_window_length):
            spans_df = workspace.save(
                _find_repeats_at_length(
                    passages_df, n_bytes, length, min_words, block_bytes
                )
            )
            level_dfs.append(
                spans_df.drop("text").withColumn("length", lit(length).cast("long"))
            )
            passages_df = spans_df.filter(col("text").isNotNull()).select(
                *_POSITION_COLUMNS, "text"
            )
            if not (n_bytes := estimate_text_bytes(passages_df)):
                break
        repeats_df = reduce(DataFrame.union, level_dfs).filter(
            col("length") >= min_words
        )
        duplicate_spans = collect_list(
            when(col("is_later"), span(col("start"), col("end")))
        )
        doc_repeats_df = repeats_df.groupBy("doc_id", "variant").agg(
            duplicate_spans.alias("spans"), F.max("length").alias("longest_repeat")
        )
        return materialize(
            doc_repeats_df.withColumn("removed_spans", merge_spans(col("spans"))).drop(
                "spans"
            ),
            "substrings",
        )


def remove_repeated_substrings(
    docs: DataFrame,
    min_words: int = 20,
    min_window_length: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start position. Windows are matched against the original input using
    exact word comparison. Every row is returned, with ``text`` deduplicated and these columns added:

    * ``removed_spans``, the word positions removed, and ``n_removed``, the number of words removed;
    * ``longest_repeat``, the largest window length (``min_words`` times a power of two) at which the text has a
      repeated window, or 0. This distinguishes a shared quotation from a copied article.

    Retained words keep their trailing whitespace. Null, empty and short texts are unchanged, as are rows with a null
    ``doc_id``, which cannot be ordered. Rows with the same ``doc_id`` and ``text`` are treated as one document and get
    the same result; different texts with the same ``doc_id`` are ordered by their hash. Texts of any length are
    processed in full.
    """

    def build_output_columns(repeats: Column) -> dict[str, Column]:
        spans = coalesce(repeats["removed_spans"], empty_spans())
        deduped_text = array_join(
            flatten(
                slices_outside_spans(
                    matches(col("text"), rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), spans
                )
            ),
            "",
        )
        return {
            "text": when(size(spans) > 0, deduped_text).otherwise(col("text")),
            "removed_spans": spans,
            "n_removed": total_span_length(spans),
            "longest_repeat": coalesce(repeats["longest_repeat"], lit(0)),
        }

    return join_document_results(
        docs,
        find_repeated_substrings(docs, min_words, min_window_length, block_bytes),
        build_output_columns,
    )
