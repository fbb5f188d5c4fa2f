"""Test word-window counts against a brute-force reference, with both direct and multi-stage shuffles."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import random_words, split, table
from tickloom.llm.tally import (
    WordWindows,
    split_words,
    count_windows,
    hash_windows,
    window_starts,
)

WINDOW_LENGTH = 3
N_BLOCKS = 23


def brute_force_window_counts(rows, find_firsts):
    windows = {
        (doc_id, start): tuple(words[start : start + WINDOW_LENGTH])
        for doc_id, words in sorted((doc_id, split(text)) for doc_id, text in rows)
        for start in range(len(words) - WINDOW_LENGTH + 1)
    }
    counts = Counter(windows.values())
    first_occurrences = {}
    for position, window in windows.items():
        yield *position, math.ceil(
            math.log2(counts[window])
        ), find_firsts and first_occurrences.setdefault(window, position) == position


@pytest.mark.parametrize("fan_out", [N_BLOCKS, 5, 1])
@pytest.mark.parametrize(
    ("key_type", "find_firsts"), [(np.uint32, False), (np.uint64, True)]
)
def test_matches_brute_force_at_any_fan_out(spark, fan_out, key_type, find_firsts):
    def extract_windows(block):
        rows = block.sort_by("doc_id")
        words = split_words(rows["text"])
        row_indices, starts = window_starts(words.offsets, WINDOW_LENGTH)
        fingerprints = hash_windows(words.hashes, WINDOW_LENGTH)[starts]
        return rows, WordWindows(
            words, row_indices, starts, fingerprints, fingerprints.astype(key_type)
        )

    def build_output(rows, windows, counts):
        positions = windows.at - windows.words.offsets[windows.row]
        count_columns = {
            "frequency": counts.frequency.astype(np.int32),
            "is_first": counts.is_first,
        }
        return pa.table(
            {
                "doc_id": rows["doc_id"].take(windows.row),
                "at": positions,
                **count_columns,
            }
        )

    rng = random.Random(3)
    rows = [
        (doc_id, " ".join([*random_words(rng, 20, 12), "in every text"]))
        for doc_id in rng.sample(range(-99, 99), 70)
    ]
    rows += [(100, None), (101, ""), (102, "too short"), (103, "la " * 300)]
    docs = table(spark, "doc_id long, text string", rows)
    schema = "doc_id long, at long, frequency int, is_first boolean"
    counts_df = count_windows(
        docs,
        N_BLOCKS,
        extract_windows,
        build_output,
        schema,
        find_firsts,
        block_bytes=1,
        fan_out=fan_out,
    )
    assert sorted(map(tuple, counts_df.collect())) == list(
        brute_force_window_counts(rows, find_firsts)
    )
