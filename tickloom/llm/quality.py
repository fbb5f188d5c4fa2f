"""Rule-based document quality filtering and host-level blocking.

If most of a host's documents fail, those that pass are likely to be low quality too. Raw failure rates are unreliable
for hosts with few documents, so each rate is shrunk towards a beta prior fitted to all hosts.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    col,
    count,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tickloom.llm.columns import (
    WORD_PATTERN,
    index_range,
    bind,
    count_chars,
    null_to_empty,
    words,
)
from tickloom.llm.frames import salted_join, materialize

_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 5
# Lower and upper bounds on the prior's effective sample size, regardless of the variance between hosts.
_PRIOR_STRENGTHS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A document fails if it violates any; a host is blocked above ``max_host_failure_rate``."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 30
    max_capital_percent: int = 50
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over the metric columns."""
        n_words = col("n_words")
        word_chars = col("word_chars")
        min_length, max_length = self.mean_word_length
        return {
            "too_few_words": n_words < self.min_words,
            "repeated_phrases": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "repeated_lines": 100 * col("n_dup_lines")
            > self.max_dup_line_percent * col("n_lines"),
            "capitals": 100 * col("n_capitals") > self.max_capital_percent * word_chars,
            "word_length": ~word_chars.between(
                min_length * n_words, max_length * n_words
            ),
        }


class BetaPrior(NamedTuple):
    """A beta prior over failure rates, parameterized by its mean and effective sample size in documents."""

    mean: float
    strength: float


class QualityResults(NamedTuple):
    """Per-document results, per-host results, and the prior used to smooth host failure rates."""

    documents: DataFrame
    hosts: DataFrame
    prior: BetaPrior


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by n-grams that repeat within the text. Texts without repeats skip the sort."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["phrase"].isin(
                get(sorted_ngrams, index - 1)["phrase"],
                get(sorted_ngrams, index + 1)["phrase"],
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(_REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams,
            lambda ngram, index: struct(ngram.alias("phrase"), index.alias("start")),
        )
        has_repeats = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_repeats,
            bind(
                bind(sort_array(indexed_ngrams), find_duplicate_starts),
                count_covered_words,
            ),
        ).otherwise(0)

    ngram_starts = index_range(size(tokens) - _REPEAT_WINDOW + 1)
    return bind(
        transform(
            ngram_starts,
            lambda start: array_join(F.slice(tokens, start + 1, _REPEAT_WINDOW), " "),
        ),
        count_from_ngrams,
    )


def compute_quality_metrics(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules, computed over the full text."""

    def build_metrics(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": count_chars(text, _SYMBOLS),
            "n_capitals": count_chars(text, r"\p{Lu}"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(
        words(text),
        lambda tokens: bind(
            non_blank_lines, lambda lines: build_metrics(tokens, lines)
        ),
    )


def fit_prior(hosts_df: DataFrame) -> BetaPrior:
    """Fit a beta-binomial model to per-host ``n_failed`` and ``n_docs`` using the method of moments."""
    n_docs = col("n_docs").cast("double")
    n_failed = col("n_failed").cast("double")
    n_hosts, total_docs, total_failed, sum_squared_sizes, weighted_squared_rates = (
        hosts_df.agg(
            count("*"),
            F.sum(n_docs),
            F.sum(n_failed),
            F.sum(n_docs * n_docs),
            F.sum(n_failed * n_failed / n_docs),
        ).first()
    )
    min_strength, max_strength = _PRIOR_STRENGTHS
    if not n_hosts:
        return BetaPrior(0.0, max_strength)
    mean = total_failed / total_docs
    variance = mean * (1 - mean)
    # Dispersion of the rates beyond binomial sampling noise, and its theoretical maximum.
    overdispersion = (
        weighted_squared_rates - total_docs * mean**2 - variance * (n_hosts - 1)
    )
    max_overdispersion = variance * (
        total_docs - sum_squared_sizes / total_docs - (n_hosts - 1)
    )
    if min(overdispersion, max_overdispersion) <= 1e-9 * total_docs:
        return BetaPrior(mean, max_strength)
    return BetaPrior(
        mean,
        min(max(max_overdispersion / overdispersion - 1, min_strength), max_strength),
    )


def evaluate_quality(
    docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> QualityResults:
    """Apply the rules to every document, aggregate failures by host, and join the host verdicts back.

    ``documents`` has ``doc_id``, ``host``, the metrics, ``failed_rules``, ``host_failure_rate``, ``host_blocked`` and
    ``kept``, which is true if no rule failed and the host is not blocked. ``hosts`` has failure counts per rule.

    Null and empty texts have no words and fail. Documents with a null host are evaluated by the rules alone. Every row
    is counted and returned, even with a null or duplicate ``doc_id``. A value exactly at a threshold passes.
    Metrics are computed once per text, without truncation, and only the counts are shuffled.
    """
    failure_conditions = rules.failures()
    failed_rules = array_compact(
        array(
            *[when(condition, name) for name, condition in failure_conditions.items()]
        )
    )
    metrics_df = docs.select("doc_id", host.alias("host"), "text").select(
        "doc_id", "host", inline(array(compute_quality_metrics(null_to_empty("text"))))
    )
    evaluated_df = materialize(
        metrics_df.withColumn("failed_rules", failed_rules), "measures"
    )

    by_host = evaluated_df.filter(col("host").isNotNull()).groupBy("host")
    host_counts_df = by_host.agg(
        count("*").alias("n_docs"),
        count_if(size("failed_rules") > 0).alias("n_failed"),
        *[
            count_if(array_contains("failed_rules", name)).alias(f"n_{name}")
            for name in failure_conditions
        ],
    )
    host_counts_df = materialize(host_counts_df, "hosts")
    prior = fit_prior(host_counts_df)
    posterior_mean = (col("n_failed") + prior.mean * prior.strength) / (
        col("n_docs") + prior.strength
    )
    failure_rate = F.round(posterior_mean, 9)
    hosts_df = host_counts_df.withColumns(
        {
            "host_failure_rate": failure_rate,
            "host_blocked": failure_rate > rules.max_host_failure_rate,
        }
    )

    host_verdicts_df = hosts_df.select("host", "host_failure_rate", "host_blocked")
    joined_df = salted_join(
        evaluated_df, host_verdicts_df, ["host"], ["doc_id", "word_chars"], "left"
    ).fillna({"host_blocked": False})
    should_keep = (size("failed_rules") == 0) & ~col("host_blocked")
    return QualityResults(joined_df.withColumn("kept", should_keep), hosts_df, prior)
