"""Test the pipeline on a synthetic corpus that exercises every stage."""

import random

import corpus_pipeline
from tests.llm.corpora import (
    preserves_extra_columns,
    random_words,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, rows, benchmark_items):
    with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, "item_id long, text string", enumerate(benchmark_items)).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(0)

    def make_line(n_words=30):
        return " ".join(random_words(rng, n_words))

    footer = "\n".join(make_line(5) for _ in range(3))
    benchmark_item = make_line()
    expected = {doc_id: make_line(100) for doc_id in range(40)} | {
        None: make_line(),
        40: make_line(50_000),
        41: f"{make_line()}\n{footer}",
    }
    expected[56] = make_line()
    input_texts = expected | {
        50: None,
        51: "",
        52: "12345 67890",
        53: footer,
        54: f"{expected[0]} more",
        55: f"{make_line()} {benchmark_item}",
        56: f"{expected[56]}\n{footer}",
    }
    rows = [
        (doc_id, text, rng.choice(["xx", None]), rng.choice(["a", None]), None)
        for doc_id, text in input_texts.items()
    ]
    data_dir = write_tables(spark, tmp_path, rows + rows[:3], [benchmark_item, None])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    schema, dropped_ids = docs.schema, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = {row.doc_id for row in docs.collect()}
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        dropped_ids[name] = input_ids - {row.doc_id for row in docs.collect()}
        assert docs.schema == schema
    assert dropped_ids == {
        "language_id": {50, 51, 52},
        "line_dedup": {53},
        "jaccard_dedup": {54},
        "decontamination": {55},
    }
    clean_rows = docs.collect()
    assert (
        len(clean_rows) == len(expected)
        and {row.doc_id: row.text for row in clean_rows} == expected
    )
    assert all(row.lang == "xx" and row.n_chars == len(row.text) for row in clean_rows)

    mixture_rows = corpus_pipeline.mix_sources(spark, docs, data_dir).collect()
    assert preserves_extra_columns(mixture_rows)
    assert sum(row.tokens_taken for row in mixture_rows) == sum(
        len(text.split()) for text in expected.values()
    )


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_tables(spark, tmp_path, [], [])
        ).collect()
        == []
    )
