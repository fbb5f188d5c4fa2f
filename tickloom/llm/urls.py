"""URL filtering: explicit rules first, and gradient-boosted trees on lexical features for every other URL."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    length,
    lit,
    log1p,
    log2,
    pmod,
    regexp_extract,
    replace,
    size,
    struct,
    substring_index,
    translate,
    when,
)

from tickloom.llm.boosting import BoostedTrees, fit_trees
from tickloom.llm.columns import count_chars, matches, null_to_empty
from tickloom.llm.frames import Workspace, bounded_sample, salted_join, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Pseudo-count used to smooth each suffix's block rate towards the overall rate.
_SMOOTHING = 20.0
_NUM_FOLDS = 5


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a lowercase host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    def __str__(self) -> str:
        return self.host + self.path


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return _ascii_lower(regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def _match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule. Ties go to the rule listed first."""
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    return coalesce(*rule_matches, lit(None).cast("struct<rule:string,verdict:string>"))


def label_by_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``url`` and ``blocked`` for the rows that match a rule, for use as training labels."""
    parsed = urls.select(
        "url",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    verdict = _match_longest_rule(rules, col("host"), col("path"))["verdict"]
    return parsed.select("url", (verdict == BLOCK).alias("blocked")).dropna()


def _suffix_columns() -> dict[str, Column]:
    """Return the suffixes to target-encode: the host's last label, its last two labels, and the file extension."""
    host = extract_host(col("url"))
    path = extract_path(col("url"))
    return {
        "top_level": substring_index(host, ".", -1),
        "domain": substring_index(host, ".", -2),
        "extension": _ascii_lower(regexp_extract(path, r"\.([A-Za-z0-9]{1,5})\z", 1)),
    }


def entropy(text: Column) -> Column:
    """Compute the Shannon entropy of the text's characters, in bits."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = 1 - length(replace(text, char)) / length(text)
        return acc - probability * log2(probability)

    return aggregate(
        array_distinct(matches(text, r"(?s).")), lit(0.0), add_entropy_term
    )


def _lexical_features(url: Column) -> list[Column]:
    host, path, query = (
        extract_host(url),
        extract_path(url),
        regexp_extract(url, r"^[^?#]*\?([^#]*)", 1),
    )

    def digit_ratio(text: Column) -> Column:
        return count_chars(text, "0-9") / greatest(length(text), lit(1))

    return [
        length(url),
        length(host),
        length(path),
        length(query),
        size(matches(path, "[^/]+")),
        size(matches(host, "[^.]+")),
        size(matches(query, "[^&;]+")),
        digit_ratio(url),
        digit_ratio(host),
        entropy(url),
        count_chars(host, "-"),
        count_chars(url, "%@~"),
    ]


def _fold() -> Column:
    return pmod(F.hash("url"), lit(_NUM_FOLDS))


def _count_labels(condition: Column) -> Column:
    n_blocked = count_if(condition & col("blocked"))
    return struct(count_if(condition).alias("n_urls"), n_blocked.alias("n_blocked"))


@dataclass(frozen=True)
class SuffixStatistics:
    """Target-encoding statistics: the overall block rate and a table of label counts for each suffix type.

    The counts for a rare domain leak the labels of its own URLs. Trees trained on them would overfit and fail on
    unseen domains, so the tables also hold out-of-fold counts.
    """

    base_rate: float
    tables: Mapping[str, DataFrame]

    @classmethod
    def of(cls, labelled: DataFrame) -> SuffixStatistics:
        """Compute the statistics over all labelled URLs."""
        out_of_fold_counts = array(
            *[_count_labels(_fold() != fold) for fold in range(_NUM_FOLDS)]
        )
        tables = {}
        for name, suffix in _suffix_columns().items():
            counts = [
                _count_labels(lit(True)).alias(f"{name}_counts"),
                out_of_fold_counts.alias(f"{name}_without_fold"),
            ]
            tables[name] = materialize(
                labelled.groupBy(suffix.alias(name)).agg(*counts), "suffixes"
            )
        return cls(
            labelled.agg(avg(col("blocked").cast("int"))).first()[0] or 0.0, tables
        )

    def with_features(self, urls: DataFrame, out_of_fold: bool = False) -> DataFrame:
        """Add ``features``. Statistics are joined per distinct suffix combination, so the rows are shuffled only once.

        Set ``out_of_fold`` for training rows to prevent target leakage.
        """
        with_suffixes = urls.withColumns(_suffix_columns())
        combinations, suffix_features = (
            with_suffixes.select(*self.tables).distinct(),
            [],
        )
        for name, table in self.tables.items():
            combinations = combinations.join(table, name, "left")
            counts = (
                col(f"{name}_without_fold")[_fold()]
                if out_of_fold
                else col(f"{name}_counts")
            )
            n_urls, n_blocked = (
                coalesce(counts[field], lit(0)) for field in ("n_urls", "n_blocked")
            )
            suffix_features += [
                (n_blocked + self.base_rate * _SMOOTHING) / (n_urls + _SMOOTHING),
                log1p(n_urls),
            ]
        features = [
            feature.cast("double")
            for feature in (*_lexical_features(null_to_empty("url")), *suffix_features)
        ]
        with_counts = salted_join(
            with_suffixes, combinations, list(self.tables), urls.columns
        )
        return with_counts.withColumn("features", array(features))


@dataclass(frozen=True)
class UrlModel:
    """The fitted trees and the suffix statistics used to build their target-encoded features."""

    trees: BoostedTrees
    suffixes: SuffixStatistics


def fit_url_model(labelled: DataFrame, max_rows: int = 20_000) -> UrlModel:
    """Fit a model on ``url`` and a boolean ``blocked``, dropping duplicates and rows with a null in either column.

    The suffix statistics cover all rows. The trees are fitted to a sample of at most ``max_rows`` rows, using
    out-of-fold statistics.
    """
    with Workspace() as workspace:
        deduplicated = workspace.save(
            labelled.select("url", "blocked").dropna().distinct()
        )
        suffix_stats = SuffixStatistics.of(deduplicated)
        sample = workspace.save(
            bounded_sample(deduplicated, ["url", "blocked"], max_rows)
        )
        examples = suffix_stats.with_features(sample, out_of_fold=True)
        # A single sorted partition makes the fit deterministic.
        ordered = (
            examples.orderBy("url", "blocked")
            .limit(max_rows)
            .select("features", col("blocked").alias("label"))
        )
        return UrlModel(fit_trees(workspace.save(ordered)), suffix_stats)


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return every row with the ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` of its ``url``.

    The longest matching rule sets the verdict. If none matches, ``rule`` is null and the URL is blocked when its
    probability exceeds ``threshold``; a model fitted on no labels blocks nothing at the default. A null URL, or one
    without ``://``, has an empty host and path and is scored as is. Identical URLs get identical results, regardless
    of length.
    """
    url = col("url")
    featurized = model.suffixes.with_features(
        pages.select(struct("*").alias("page"), url)
    )
    parsed = featurized.withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    )
    scored = parsed.withColumns(
        {
            "ruling": _match_longest_rule(rules, col("host"), col("path")),
            "block_probability": F.round(
                expr(model.trees.probability_sql("features")), 6
            ),
        }
    )
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    classified = scored.withColumns(
        {
            "rule": col("ruling.rule"),
            "verdict": coalesce("ruling.verdict", model_verdict),
        }
    )
    page = col("page")
    for name in ("host", "path", "rule", "block_probability", "verdict"):
        page = page.withField(name, col(name))
    return classified.select(page.alias("page")).select("page.*")
