"""Test the string kernel against n-gram sets, and the classifier on held-out texts in synthetic languages."""

import random

import pyarrow as pa
import pytest

from tests.llm.corpora import documents, preserves_extra_columns, table
from tickloom.llm.language import (
    Landmarks,
    fit_languages,
    identify_languages,
    keep_known_languages,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# The first two languages share an alphabet, so only character order distinguishes them.
SYLLABLES = {
    "aa": "ta ko mi ru tak".split(),
    "bb": "att okk imm urr".split(),
    "cc": "да ко ми ру".split(),
}


def random_sentence(rng, lang, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def labelled(seed, count):
    rng = random.Random(seed)
    langs = rng.choices(list(SYLLABLES), [8, 1, 1], k=count)
    return [
        (doc_id, random_sentence(rng, lang, rng.randint(3, 60)), lang)
        for doc_id, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "ta ko", "aa"),
        (1, None, "dd"),
        (2, "123", "ee"),
        (3, "ta mi", None),
        *[(4, "ta ru", "aa")] * 3,
    ]
    return fit_languages(
        table(spark, LABELLED_SCHEMA, labelled(0, 900) + edge_cases),
        max_rows_per_language=80,
        n_landmarks=45,
    )


def test_kernel_matches_ngram_cosine_similarity():
    def extract_ngrams(text):
        padded = f" {text.lower()} "
        return {
            padded[start : start + size]
            for size in (1, 2, 3)
            for start in range(len(padded) - size + 1)
        }

    landmarks = ["abab", "Bär 😀"]
    texts = ["ab", "", "BÄR", "xyz", "ab " * 200_000 + "bär"]
    kernel = Landmarks(pa.array(landmarks), max_n=3).kernel(pa.array(texts))
    for ngrams, row in zip(map(extract_ngrams, texts), kernel):
        assert row == pytest.approx(
            [
                len(ngrams & landmark) / (len(ngrams) * len(landmark)) ** 0.5
                for landmark in map(extract_ngrams, landmarks)
            ]
        )


def test_held_out_accuracy(spark, model):
    rows = labelled(1, 600)
    predictions = identify_languages(
        documents(spark, [row[:2] for row in rows]), model
    ).collect()
    assert model.languages == tuple(SYLLABLES) and preserves_extra_columns(predictions)
    assert sum(
        row.lang_pred == rows[row.doc_id][2] for row in predictions
    ) >= 0.99 * len(rows)
    assert all(0 <= row.score <= 1 for row in predictions)


def test_handles_edge_case_texts(spark, model):
    long_numeric_prefix_text = "1 " * 300_000 + random_sentence(
        random.Random(2), "cc", 80
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (None, "attokk imm"),
        (None, "attokk imm"),
        (4, long_numeric_prefix_text),
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert {row.doc_id: row.lang_pred for row in predictions} == {
        1: "und",
        2: "und",
        3: "und",
        None: "bb",
        4: "cc",
    }
    assert len(predictions) == len(rows) and {
        row.score for row in predictions if row.lang_pred == "und"
    } == {0}


def test_unknown_scripts_are_rejected(spark, model):
    rows = [
        (1, "tako miru ta", None),
        (2, "これは別の文字で書かれた文です", "aa"),
        (3, None, "aa"),
        (4, "42", "aa"),
    ]
    assert keep_known_languages(
        table(spark, LABELLED_SCHEMA, rows), model
    ).collect() == [(1, "tako miru ta", "aa")]


def test_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    empty_model = fit_languages(table(spark, LABELLED_SCHEMA, []))
    docs = table(spark, LABELLED_SCHEMA, [(1, "ta", None), (2, "7", None)])
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(docs, empty_model).collect()
    } == {("und", 0)}
    assert keep_known_languages(docs, empty_model).collect() == [(1, "ta", None)]
