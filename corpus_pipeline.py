"""Five-stage pipeline that builds a training mixture from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage, materialized as Parquet.
All stages but the last preserve their input columns, including extra ones. Empty input produces empty output, texts
are processed in full regardless of length, and ties are always broken by the smallest ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.frames import Workspace, materialize
from tickloom.llm.jaccard import drop_near_duplicates
from tickloom.llm.language import fit_languages, keep_known_languages
from tickloom.llm.lines import drop_repeated_lines
from tickloom.llm.queries import read_table, training_mixture


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled rows, set ``lang`` to its prediction, and drop unknown languages.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` is filled in.
    """
    return keep_known_languages(docs, fit_languages(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each three-line window, update ``n_chars``, and drop documents that lose all lines."""
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of near-duplicate texts or duplicate rows. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document and epoch. A null language or source forms its own group."""
    return training_mixture(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", dedup_lines),
    ("jaccard_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the final output remains in shared scratch space."""
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Workspace() as workspace:
        for _, stage in cleaning_stages:
            # Delete each intermediate input as soon as the stage's output is written.
            with workspace.pop_all():
                docs = workspace.save(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
