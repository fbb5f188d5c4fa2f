"""Tests for URL rules on hand-picked cases and for the tree model on held-out synthetic URLs."""

import random

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import preserves_extra_columns, table, with_conflicting_columns
from tickloom.llm.queries import URL_RULES
from tickloom.llm.urls import entropy, filter_urls, fit_url_model

LABELLED_SCHEMA = "url string, blocked boolean"


def labelled(seed, count):
    """Yield (url, blocked) pairs.

    Blocked URLs have a deep path, many query parameters, or a domain detectable only from its label statistics.
    """
    rng = random.Random(seed)
    for _ in range(count):
        block_reason = rng.choice([None, None, None, "deep", "parameters", "domain"])
        domain = "ampleex" if block_reason == "domain" else "example"
        path = "/".join(
            f"p{rng.randrange(999)}"
            for _ in range(rng.randint(1, 3) + 4 * (block_reason == "deep"))
        )
        query = "&".join(
            f"k={rng.randrange(99)}"
            for _ in range(rng.randint(0, 1) + 3 * (block_reason == "parameters"))
        )
        yield f"https://s{rng.randrange(99)}.{domain}.test/{path}?{query}", bool(
            block_reason
        )


def test_longest_matching_rule_applies_and_untrained_model_blocks_nothing(spark):
    cases = {
        "http://Shop.COM/en/": ("shop.com", "/en/", "com/", "allow"),
        "http://a.example.com/en/x?q=/#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?to=http://x.net/es/": ("example.com", "", None, "allow"),
        "://net/fr/\n": ("net", "/fr/\n", "net/fr/", "block"),
        "http://É.net/ES/": ("É.net", "/ES/", None, "allow"),
        "http://x.net/es/"
        + "é/" * 50_000: ("x.net", "/es/" + "é/" * 50_000, "net/es/", "block"),
        "x.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = with_conflicting_columns(
        table(spark, "url string, domain string", [(url, "mine") for url in cases] * 2)
    )
    result = filter_urls(
        pages, URL_RULES, fit_url_model(table(spark, LABELLED_SCHEMA, []))
    ).collect()
    assert (
        len(result) == 2 * len(cases)
        and preserves_extra_columns(result, but=["path"])
        and result[0].domain == "mine"
    )
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in result
    } == cases


def test_held_out_accuracy(spark):
    training = table(
        spark,
        LABELLED_SCHEMA,
        [*labelled(0, 3000), (None, True), ("http://x.test/", None)],
    )
    model = fit_url_model(training, max_rows=600)
    assert model.suffixes.tables["top_level"].first()[1].n_urls > 2900
    result = filter_urls(
        table(spark, LABELLED_SCHEMA, labelled(1, 500)), [], model
    ).collect()
    assert sum((row.verdict == "block") == row.blocked for row in result) >= 490
    assert (
        filter_urls(table(spark, LABELLED_SCHEMA, []), URL_RULES, model).collect() == []
    )


def test_unseen_domains_are_classified_by_url_structure(spark):
    """Each URL has a unique domain, and about 5% of the labels are flipped to add noise."""
    rng, rows = random.Random(2), []
    for domain_id in rng.sample(range(10_000, 100_000), 1200):
        is_deep = rng.random() < 0.4
        path = "/".join(f"p{rng.randrange(999)}" for _ in range(6 if is_deep else 2))
        rows.append(
            (f"https://d{domain_id}.test/{path}", is_deep != (rng.random() < 0.05))
        )
    result = filter_urls(
        table(spark, LABELLED_SCHEMA, rows[800:]),
        [],
        fit_url_model(table(spark, LABELLED_SCHEMA, rows[:800])),
    )
    assert (
        sum((row.verdict == "block") == row.blocked for row in result.collect()) >= 360
    )


def test_entropy(spark):
    texts = table(spark, "text string", [("",), ("aaaa",), ("abab",), ("aab😀",)])
    assert [
        row[0] for row in texts.select(entropy(col("text"))).collect()
    ] == pytest.approx([0, 0, 1, 1.5])
