"""Test substring deduplication against a brute-force reference that tracks every window."""

import itertools
import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    documents,
    preserves_extra_columns,
    random_words,
    split,
    to_sorted_tuples,
)
from tickloom.llm.substrings import remove_repeated_substrings, window_lengths


def windows(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def brute_force_substring_dedup(rows, min_words):
    words_by_doc = {
        doc_id: split(text) for doc_id, text in sorted(rows, key=lambda row: row[0])
    }
    longest_repeat, length = Counter(), min_words
    while counts := Counter(
        window for words in words_by_doc.values() for window in windows(words, length)
    ):
        for doc_id, words in words_by_doc.items():
            if any(counts[window] > 1 for window in windows(words, length)):
                longest_repeat[doc_id] = length
        length *= 2
    seen = set()
    for doc_id, words in words_by_doc.items():
        removed = set()
        for start, window in enumerate(windows(words, min_words)):
            if window in seen:
                removed.update(range(start, start + min_words))
            seen.add(window)
        yield doc_id, [word for i, word in enumerate(words) if i not in removed], len(
            removed
        ), longest_repeat[doc_id]


@pytest.mark.parametrize(
    ("min_words", "shortest", "vocabulary"), [(20, 5, 1000), (7, 1, 3)]
)
def test_matches_brute_force(spark, min_words, shortest, vocabulary):
    rng = random.Random(min_words)
    passages = [random_words(rng, size, vocabulary) for size in (9, 19, 20, 21, 45, 90)]
    rows = []
    for doc_id in rng.sample(range(-50, 500), 80):
        fragments = [
            rng.choice(
                [*passages, *[random_words(rng, rng.randrange(12), vocabulary)] * 6]
            )
            for _ in range(4)
        ]
        rows.append(
            (
                doc_id,
                "".join(
                    word + rng.choice([" ", "\n", " \t", "\x0b"])
                    for word in sum(fragments, [])
                ),
            )
        )
    rows += [
        (600, "la " * 100),
        (601, None),
        (602, ""),
        (603, " \n "),
        (604, "é\x1cx\xa0y " * 25),
        (605, rows[0][1]),
    ]
    result = remove_repeated_substrings(
        documents(spark, rows), min_words, shortest, block_bytes=2000
    ).collect()
    assert preserves_extra_columns(result)
    actual = [
        (row.doc_id, split(row.text), row.n_removed, row.longest_repeat)
        for row in result
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_substring_dedup(rows, min_words)
    )


def test_handles_null_and_duplicate_ids_and_repeat_at_end_of_long_text(spark):
    rng = random.Random(1)
    passage = " ".join(random_words(rng, 25))
    long_text = "\n".join(random_words(rng, 200_000))
    rows = [
        (1, passage),
        (1, passage),
        (None, passage),
        (2, f"{long_text}\n{passage}"),
        (3, passage),
        (3, passage),
    ]
    result = (
        remove_repeated_substrings(documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert to_sorted_tuples(result) == to_sorted_tuples(
        [*rows[:3], (2, f"{long_text}\n"), (3, ""), (3, "")]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_input_without_windows_is_unchanged(spark, rows):
    assert (
        to_sorted_tuples(
            remove_repeated_substrings(documents(spark, rows))
            .select("doc_id", "text")
            .collect()
        )
        == rows
    )


def test_window_lengths_double_and_include_threshold():
    assert list(itertools.islice(window_lengths(20, 5), 5)) == [5, 10, 20, 40, 80]
    assert list(itertools.islice(window_lengths(50, 5), 5)) == [6, 12, 25, 50, 100]
    assert next(window_lengths(3, 5)) == 3
