"""Test hierarchical token budgets against hand-computed values, and sampled documents against those budgets."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpora import (
    preserves_extra_columns,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tickloom.llm.mixing import MixtureLevel, allocate_token_budgets, build_mixture

SCHEMA = "doc_id long, text string, domain string, lang string, source string"
LEVELS = [
    MixtureLevel("domain", {"web": 3, "books": 1, "spam": 0}),
    MixtureLevel("lang", {"en": 2}),
    MixtureLevel("source"),
]
LEAF_SIZES = {
    ("web", "en", "small"): 10,
    ("web", "en", "large"): 1000,
    ("web", "de", "only"): 50,
    ("books", None, None): 5000,
    ("spam", "en", "large"): 5000,
}


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        (24, [6, 6, 6, 6, 0]),
        # The small source is exhausted and its sibling covers the shortfall; German and books keep their shares.
        (120, [10, 50, 30, 30, 0]),
        # German is also exhausted and English covers the shortfall; books keep their 25% share.
        (400, [10, 240, 50, 100, 0]),
        # Books exceed their share only once the entire web domain is exhausted.
        (4000, [10, 1000, 50, 2940, 0]),
        (10**12, [10, 1000, 50, 5000, 0]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, total, expected):
    leaves_df = table(
        spark,
        "path array<string>, n_tokens long",
        [(list(path), size) for path, size in LEAF_SIZES.items()],
    )
    budgets = {
        tuple(row.path): row.budget
        for row in allocate_token_budgets(
            leaves_df, LEVELS, total, max_epochs=1
        ).collect()
    }
    assert budgets == dict(zip(LEAF_SIZES, expected))


def make_corpus(spark):
    rng = random.Random(0)
    paths = rng.choices(list(LEAF_SIZES), [1, 60, 5, 30, 5], k=500)
    rows = [
        (doc_id, "w " * rng.randrange(1, 40), *path)
        for doc_id, path in enumerate(paths)
    ]
    edge_cases = [
        (900, None),
        (901, ""),
        (None, "no id"),
        (902, "said twice"),
        (902, "said twice"),
        (903, "w " * 100_000),
    ]
    return with_conflicting_columns(
        table(spark, SCHEMA, rows + [(*row, "books", None, None) for row in edge_cases])
    )


def test_each_leaf_fills_its_budget_in_epoch_order(spark):
    selected_df, leaves = build_mixture(
        make_corpus(spark), LEVELS, total_tokens=10_001, max_epochs=3, n_slots=8
    )
    rows = selected_df.collect()
    leaves = leaves.collect()
    assert preserves_extra_columns(rows)
    assert sum(row.tokens_taken for row in rows) == 10_001
    assert all(
        0 < row.tokens_taken <= row.n_tokens == len(row.text.split()) for row in rows
    )
    assert {row.epoch for row in rows} == {0, 1, 2}
    for leaf in leaves:
        leaf_rows = [
            row for row in rows if [row.domain, row.lang, row.source] == leaf.path
        ]
        tokens_by_epoch = Counter()
        for row in leaf_rows:
            tokens_by_epoch[row.epoch] += row.tokens_taken
        full_epochs, remainder = divmod(leaf.budget, leaf.n_tokens)
        assert tokens_by_epoch == Counter(
            dict.fromkeys(range(full_epochs), leaf.n_tokens) | {full_epochs: remainder}
        )
        assert sum(row.tokens_taken < row.n_tokens for row in leaf_rows) <= 1


def test_sampling_order_depends_only_on_seed_and_larger_budget_selects_superset(spark):
    def sample_doc_ids(docs, total_tokens, seed):
        selected_df = build_mixture(
            docs.filter("source = 'large'"), LEVELS, total_tokens, seed=seed, n_slots=8
        ).documents
        return {row.doc_id for row in selected_df.collect()}

    docs = make_corpus(spark)
    small_sample = sample_doc_ids(docs, 1000, seed=1)
    assert small_sample < sample_doc_ids(docs.repartition(7), 1500, seed=1)
    assert not small_sample < sample_doc_ids(docs, 1500, seed=2)


def test_rows_with_tokens_are_counted_independently(spark):
    rows = [(1, "a", None, None, None)] * 2 + [
        (None, None, None, None, None),
        (2, "", None, None, None),
    ]
    mixture = build_mixture(
        table(spark, SCHEMA, rows),
        LEVELS,
        n_tokens=when(col("text").eqNullSafe(""), None).otherwise(5),
    )
    assert to_sorted_tuples(
        mixture.documents.select("doc_id", "tokens_taken").collect()
    ) == [(1, 5), (1, 5), (None, 5)]


def test_empty_table(spark):
    assert build_mixture(table(spark, SCHEMA, []), LEVELS).documents.collect() == []
