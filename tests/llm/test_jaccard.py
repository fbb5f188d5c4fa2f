"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import itertools
import random
import re

import pytest

from tests.llm.corpora import (
    documents,
    preserves_extra_columns,
    random_words,
    split,
    table,
    to_sorted_tuples,
)
from tickloom.llm.components import connected_components
from tickloom.llm.frames import Workspace
from tickloom.llm.jaccard import (
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
)


def shingles(text, length):
    words = split(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length, 0) + 1)
    } - {()}


def brute_force_similar_pairs(rows, threshold_pct, shingle_length):
    shingle_sets = sorted(
        (doc_id, shingles(text, shingle_length)) for doc_id, text in rows
    )
    pairs = itertools.combinations(shingle_sets, 2)
    return {
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 100 * len(x & y) >= threshold_pct * len(x | y)
    }


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_near_duplicate_corpus(seed, vocab_size):
    """Generate clusters and chains of edited texts with many pairs on either side of the threshold, plus edge cases."""
    rng = random.Random(seed)
    texts = [
        None,
        None,
        "",
        " \n",
        "One",
        "one",
        "one two",
        "ONE\ttwo",
        "É",
        "é",
        "a b c d e",
        "a b c d",
        "x " * 30,
    ]
    for size, count in [(12, 8), (40, 20), (90, 70), (150, 30)]:
        for is_chain in (False, True):
            base = random_words(rng, size, vocab_size)
            for _ in range(count):
                words = list(base)
                for _ in range(rng.randrange(4)):
                    pos = rng.randrange(len(words))
                    words[pos : pos + rng.randrange(2)] = random_words(
                        rng, rng.randrange(3), vocab_size
                    )
                texts.append(" ".join(words))
                base = words if is_chain else base
    return list(zip(rng.sample(range(-100, 5000), len(texts)), texts))


@pytest.mark.parametrize(
    ("percent", "length", "vocabulary"), [(80, 5, 10_000), (60, 2, 14)]
)
def test_components_match_brute_force(spark, percent, length, vocabulary):
    rows = make_near_duplicate_corpus(percent, vocabulary)
    labels = reference_components(
        dict(rows), brute_force_similar_pairs(rows, percent, length)
    )
    components_df = similarity_components(
        documents(spark, rows), percent, length, tile_rows=3, block_bytes=9000
    )
    expected = [
        (doc_id, len(shingles(text, length)), labels[doc_id]) for doc_id, text in rows
    ]
    assert to_sorted_tuples(components_df.collect()) == to_sorted_tuples(expected)


def test_representative_pairs_expand_to_all_similar_pairs(spark):
    rows = make_near_duplicate_corpus(3, 10_000)
    members_df, edges_df = similar_pairs(documents(spark, rows), tile_rows=4)
    representatives = {row.doc_id: row.representative for row in members_df.collect()}
    edges = {(row.a, row.b) for row in edges_df.collect()} | {
        (doc_id, doc_id) for doc_id in representatives.values()
    }
    pairs = itertools.combinations(sorted(representatives), 2)
    expanded = {
        (a, b)
        for a, b in pairs
        if tuple(sorted((representatives[a], representatives[b]))) in edges
    }
    assert expanded == brute_force_similar_pairs(rows, 80, 5)


def test_keeps_one_row_per_cluster(spark):
    rng = random.Random(5)
    words = random_words(rng, 14)
    long_text = random_words(rng, 100_000)
    at_threshold = " ".join(words[:12])
    below_threshold = " ".join(words[3:])
    same_prefix = " ".join(long_text[:70_000] + random_words(rng, 30_000))
    expected = [
        (1, " ".join(words)),
        (3, below_threshold),
        (None, at_threshold),
        (4, None),
        (5, None),
        (8, same_prefix),
    ]
    expected.append((6, " ".join(long_text)))
    duplicates = [
        expected[0],
        (2, at_threshold),
        (7, " ".join(long_text[500:])),
        (3, "zz another text"),
    ]
    result = drop_near_duplicates(documents(spark, expected + duplicates)).collect()
    assert preserves_extra_columns(result)
    assert to_sorted_tuples(row[:2] for row in result) == to_sorted_tuples(expected)


def test_empty_table(spark):
    assert similarity_components(documents(spark, [])).collect() == []


def test_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *itertools.pairwise(path),
        *[(999, node) for node in range(300, 600)],
        (700, 700),
    ]
    with Workspace() as workspace:
        labels = dict(
            connected_components(
                table(spark, "a long, b long", edges), workspace
            ).collect()
        )
    assert labels == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(301, 600), 999], 300
    )
