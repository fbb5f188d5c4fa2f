"""Jobs that run each corpus operator on a full input table with production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html) and ``benchmark``
(item_id, text). These jobs report counts and digests; the operators themselves return the texts, spans and files.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from tickloom.llm import (
    decontamination,
    jaccard,
    language,
    lines,
    mixing,
    pii,
    quality,
    substrings,
    urls,
)
from tickloom.llm.columns import null_to_empty, words
from tickloom.llm.warc import PayloadArchive, page_captures
from tickloom.llm.warc_files import read_warc, write_warc
from tickloom.session import new_scratch_path
from tickloom.sources.inputs import input_path

URL_RULES = (
    urls.Rule(urls.ALLOW, "com", "/"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)
MIXTURE_LEVELS = (
    mixing.MixtureLevel(
        "domain", {"snippet": 0.05, "article": 0.70, "long_form": 0.25}
    ),
    mixing.MixtureLevel(
        "lang", {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}, default=0.01
    ),
    mixing.MixtureLevel("source"),
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(input_path(data_dir, table))


def personal_data_report(docs: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Report the PII in each document, using a model fitted on texts with labelled spans.

    The counts and ``base_sha256`` cover only verified spans; ``spans`` also includes those predicted by the model.
    """

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    def count_verified(kind: str) -> Column:
        return (
            size(F.filter(verified_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    verified_spans = F.filter("pii_spans", lambda span: span["verified"])
    return pii.find_pii(docs, pii.fit_pii_model(labelled_df)).select(
        "doc_id",
        *map(count_verified, pii.PII_KINDS),
        sha2(serialize_spans(verified_spans), 256).alias("base_sha256"),
        serialize_spans(col("pii_spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL. URLs that match a rule are the training data for classifying the rest."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = urls.fit_url_model(urls.label_by_rules(pages, URL_RULES))
    classified_df = urls.filter_urls(pages, URL_RULES, model)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the pages in a content-addressed archive, export them to WARC files, and report the captures read back."""
    archive_dir = out_dir or new_scratch_path(spark, "archive")
    archive = PayloadArchive(spark, archive_dir).store_pages(
        read_table(spark, data_dir, "pages"), datetime.now(UTC)
    )
    write_warc(archive.records(), f"{archive_dir}/warc")
    return page_captures(read_warc(spark, f"{archive_dir}/warc"))


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality rules and its host's failure rate, using ``source`` as the host."""
    evaluated_df = quality.evaluate_quality(
        read_table(spark, data_dir, "documents"), col("source")
    ).documents
    return evaluated_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap(
            "failed_rules", lit(["too_few_words", "repeated_phrases"])
        ).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_blocked",
    )


def training_mixture(docs: DataFrame) -> DataFrame:
    """Build the standard training mixture. Documents have no domain column, so it is derived from text length."""
    n_chars = length(null_to_empty("text"))
    domain = (
        when(n_chars < 600, "snippet")
        .when(n_chars < 12_000, "article")
        .otherwise("long_form")
    )
    return mixing.build_mixture(
        docs.withColumn("domain", domain), MIXTURE_LEVELS, max_epochs=3
    ).documents


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the target weights, returning one row per selected document and epoch."""
    mixture_df = training_mixture(read_table(spark, data_dir, "documents"))
    return mixture_df.select(
        "doc_id", "domain", "lang", "source", "epoch", "n_tokens", "tokens_taken"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows, keeping first occurrences, and report counts and a digest per document."""
    deduped_df = substrings.remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_words=20
    )
    return deduped_df.withColumn("kept", words("text")).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
        "longest_repeat",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark, with the overlapping token count and matching item IDs."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    item_ids = array_join(col("item_ids").cast("array<string>"), ",").alias("item_ids")
    flagged_df = decontamination.mark_contamination(docs, benchmark)
    return flagged_df.select("doc_id", "contaminated", "n_overlap_tokens", item_ids)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return jaccard.similarity_components(
        read_table(spark, data_dir, "documents"), percent=80, shingle_words=5
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows across the corpus, keeping first occurrences."""
    deduped_df = lines.remove_repeated_lines(
        read_table(spark, data_dir, "documents"), window_lines=3
    )
    return deduped_df.select("doc_id", "n_lines_removed", "text")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. About 20% are excluded from training and flagged as ``held_out``."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = language.fit_languages(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
