"""Test quality metrics against a plain Python reference, and host filtering on hosts with known failure rates."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    documents,
    random_words,
    split,
    table,
    with_conflicting_columns,
)
from tickloom.llm.quality import fit_prior, evaluate_quality

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def by_counting(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = list(zip(*[words[offset:] for offset in range(5)]))
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b ", "b\n", "\n", "\t", "😀# ", "&<\xa0>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(200)]
    texts += [
        None,
        "",
        " \n \n",
        "a a a a a",
        "a a a a a a",
        " ".join(random_words(rng, 100_000, 12)),
    ]
    metrics_df = evaluate_quality(
        documents(spark, enumerate(texts)), lit("one")
    ).documents.select("doc_id", *METRIC_COLUMNS)
    assert {row[0]: row[1:] for row in metrics_df.collect()} == dict(
        enumerate(map(by_counting, texts))
    )


def test_each_rule_enforces_its_threshold(spark):
    words = random_words(random.Random(1), 50)
    cases = {
        " ".join(words[:10]): [],
        " ".join(words[:9]): ["too_few_words"],
        " ".join(words[:45] + words[:5]): [],
        " ".join(words[:44] + words[:5]): ["repeated_phrases"],
        "# ".join(words): ["symbols"],
        " ".join(words) + "\nagain\nagain": ["repeated_lines"],
        " ".join(f"SHOUTING{word}" for word in words): ["capitals"],
        " ".join("abcdefghijkl"): ["word_length"],
    }
    result = evaluate_quality(
        documents(spark, enumerate(cases)), lit(None).cast("string")
    ).documents.collect()
    assert {row.doc_id: row.failed_rules for row in result} == dict(
        enumerate(cases.values())
    )
    assert all(row.kept == (not row.failed_rules) for row in result)


def test_smoothed_failure_rate_blocks_large_bad_host_but_not_small_one(spark):
    valid_text = " ".join(random_words(random.Random(2), 30))
    host_counts = {f"fine{i}": (100, 5 + i % 10) for i in range(60)} | {
        "junk": (100, 90),
        "tiny": (3, 2),
    }
    rows = [
        (i, None if i < n_failed else valid_text, host)
        for host, (n_docs, n_failed) in host_counts.items()
        for i in range(n_docs)
    ]
    rows += [(None, valid_text, None), (None, valid_text, None)]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string, site string", rows)
    )
    evaluation = evaluate_quality(docs, col("site"))
    failure_rates = {
        row.host: row.host_failure_rate for row in evaluation.hosts.collect()
    }
    mean, strength = evaluation.prior
    assert failure_rates["tiny"] == pytest.approx(
        (2 + mean * strength) / (3 + strength)
    )
    assert failure_rates["tiny"] < 0.5 < failure_rates["junk"] < 0.9
    result = evaluation.documents.collect()
    pass_counts = Counter(row.host for row in result if row.kept)
    assert (
        len(result),
        pass_counts["junk"],
        pass_counts["tiny"],
        pass_counts["fine0"],
        pass_counts[None],
    ) == (len(rows), 0, 1, 95, 2)


def test_fit_prior_recovers_beta_parameters(spark):
    rng = random.Random(3)
    host_counts = [
        (n_docs, rng.binomialvariate(n_docs, rng.betavariate(4, 16)))
        for n_docs in rng.choices(range(1, 200), k=4000)
    ]
    prior = fit_prior(table(spark, "n_docs long, n_failed long", host_counts))
    assert prior == pytest.approx((0.2, 20), rel=0.1)


def test_empty_table(spark):
    assert evaluate_quality(documents(spark, []), lit("one")).documents.collect() == []
