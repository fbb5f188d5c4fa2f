"""Test the corpus jobs on the sample tables against reference SQL and ground-truth labels."""

import pytest

from tests.llm.corpora import run_corpus_sql
from tests.support import assert_same_rows
from tickloom.llm import queries, queries_sql


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.archive_round_trip, queries_sql.PAGE_CAPTURES),
        (queries.host_quality, queries_sql.QUALITY_MEASURES),
        (queries.substring_dedup, queries_sql.WORDS_WITHOUT_REPEATED_SUBSTRINGS),
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.line_dedup, queries_sql.TEXTS_WITHOUT_REPEATED_LINES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_sql(spark, sample_dir, job, statement):
    expected = run_corpus_sql(sample_dir, statement)
    assert_same_rows(
        job(spark, str(sample_dir)).select(expected.column_names), expected
    )


def test_url_rules_match_sql(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, str(sample_dir))
    rule_verdicts_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_same_rows(
        rule_verdicts_df, run_corpus_sql(sample_dir, queries_sql.URL_RULINGS)
    )


def test_quality_filter_matches_labels(spark, sample_dir):
    labels = dict(
        zip(
            *run_corpus_sql(sample_dir, "SELECT doc_id, quality = 1 FROM labels")
            .to_pydict()
            .values()
        )
    )
    result = (
        queries.host_quality(spark, str(sample_dir)).filter("NOT base_failed").collect()
    )
    label_matches = [
        row.kept == labels[row.doc_id] for row in result if row.doc_id in labels
    ]
    assert sum(label_matches) >= 0.97 * len(label_matches)


def test_flags_all_verbatim_benchmark_copies_with_few_extra_matches(spark, sample_dir):
    query = (
        "SELECT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    )
    verbatim_ids = set(run_corpus_sql(sample_dir, query)["doc_id"].to_pylist())
    contamination_df = queries.benchmark_contamination(spark, str(sample_dir))
    flagged_ids = {row.doc_id for row in contamination_df.collect() if row.contaminated}
    assert verbatim_ids <= flagged_ids and len(flagged_ids) <= 1.2 * len(verbatim_ids)


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    labelled_df = queries.read_table(spark, str(sample_dir), "documents")
    held_out = (
        queries.language_predictions(spark, str(sample_dir))
        .filter("held_out")
        .join(labelled_df, "doc_id")
        .collect()
    )
    assert (
        sum(row.lang_pred == row.lang for row in held_out) >= 0.98 * len(held_out) > 0
    )


def test_mixture_token_count_matches_corpus(spark, sample_dir):
    n_words = run_corpus_sql(
        sample_dir, f"SELECT sum(n_words) FROM ({queries_sql.QUALITY_MEASURES})"
    )[0][0].as_py()
    assert (
        sum(
            row.tokens_taken
            for row in queries.source_mixture(spark, str(sample_dir)).collect()
        )
        == n_words
    )
