"""Test verified PII spans against reference regexes, and the tree-based model on held-out sentences.

All addresses and numbers in this module are synthetic.
"""

import random
import re

import pytest

from tests.llm.corpora import documents, preserves_extra_columns, random_words, table
from tickloom.llm.pii import PII_KINDS, find_pii, fit_pii_model, redact_pii

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (i % 2 + 1), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


STRICT_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in STRICT_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))


def make_labelled_sentences(seed, count):
    """Yield labelled sentences where context matters: ten digits are a phone number after "call" but not "order"."""
    rng = random.Random(seed)
    for _ in range(count):
        number = str(rng.randrange(10**9, 10**10))
        context_word, value, kind = rng.choice(
            [
                ("call", number, "phone"),
                ("order", number, None),
                ("and", f"({number[:3]}) {number[3:6]}-{number[6:]}", "phone"),
                ("and", f"name{number[:2]} [at] example [dot] com", "email"),
                ("and", f"{number[:2]}:{number[2:4]}:{number[4:6]}", None),
            ]
        )
        prefix = f"{' '.join(random_words(rng, rng.randrange(6), 9))} {context_word} "
        spans = (
            [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
            if kind
            else []
        )
        yield f"{prefix}{value} today", spans


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(
        table(
            spark,
            LABELLED_SCHEMA,
            [
                *make_labelled_sentences(0, 400),
                (None, None),
                ("order 0123456789", None),
            ],
        )
    )


def test_verified_spans_match_reference_with_or_without_model(spark, model):
    rng = random.Random(0)
    fragments = [
        "a.b@example.com",
        "@x.y",
        "_",
        "10.0.0.255",
        "1.2.3.0256",
        "0001.2.3.4",
        "4111 1111 1111 1111",
        "+",
    ]
    fragments += [
        "4111-1111-1111-1112",
        "+1 (555) 010-9999",
        "9" * 25,
        "7",
        ".",
        "-",
        " ",
        " ",
        " ",
        "\n",
        "😀",
        "é",
        "x",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(600)),
    ]
    docs = documents(
        spark, [(None if i % 7 == 0 else i // 2, text) for i, text in enumerate(texts)]
    )
    regex_result = find_pii(docs).collect()
    model_result = find_pii(docs, model).collect()
    assert len(regex_result) == len(model_result) == len(
        texts
    ) and preserves_extra_columns(model_result)
    assert all(
        [span[:3] for span in row.pii_spans] == reference_pii_spans(row.text)
        for row in regex_result
    )
    assert all(
        [span[:3] for span in row.pii_spans if span.verified]
        == reference_pii_spans(row.text)
        for row in model_result
    )


def test_held_out_accuracy(spark, model):
    predictions = find_pii(
        table(spark, LABELLED_SCHEMA, make_labelled_sentences(1, 300)), model
    ).collect()
    assert (
        sum(
            [span[:3] for span in row.pii_spans] == list(map(tuple, row.spans))
            for row in predictions
        )
        >= 295
    )


def test_redaction_merges_overlapping_spans(spark, model):
    cases = {
        "😀 10.0.0.1@example.com, 10.0.0.2": "😀 [REDACTED], [REDACTED]",
        "call 5550109999 today": "call [REDACTED] today",
        "order 5550109999 today": "order 5550109999 today",
        "": "",
        None: None,
    }
    result = redact_pii(documents(spark, enumerate(cases)), model).collect()
    assert {row.doc_id: row.text for row in result} == dict(enumerate(cases.values()))


def test_long_runs_and_many_spans(spark, model):
    texts = [
        "a" * 300_000 + " b@example.com",
        "1 " * 100_000 + "x",
        "c@d" + ".e" * 50_000,
        "10.0.0.1 x " * 5000,
    ]
    result = find_pii(documents(spark, enumerate(texts)), model).collect()
    assert {
        row.doc_id: sum(span.verified for span in row.pii_spans) for row in result
    } == {0: 1, 1: 0, 2: 1, 3: 5000}


def test_empty_tables(spark, model):
    assert find_pii(documents(spark, []), model).collect() == []
    assert fit_pii_model(table(spark, LABELLED_SCHEMA, [])).thresholds == {}
