"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Each PII kind has several regex generators that produce candidate spans, which may overlap. A strict generator's match
that passes validation is *verified* and always redacted. All other candidates, such as obfuscated addresses or numbers
without a country code, are scored by boosted trees on format and context features, and redacted at or above a
calibrated threshold.

Detection is a single column expression over each row's text, so it requires no shuffle.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    desc,
    exists,
    expr,
    flatten,
    forall,
    get,
    greatest,
    inline,
    lead,
    left,
    length,
    lit,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickloom.llm.boosting import BoostedTrees, calibrate_trees, fit_trees
from tickloom.llm.columns import (
    bind,
    count_chars,
    slices_outside_spans,
    matches,
    merge_spans,
    lookup_number,
    null_to_empty,
    prefix_scan,
    span,
)
from tickloom.llm.frames import (
    Workspace,
    bounded_sample,
    hash_uniform,
    unique_column_name,
)

PII_KINDS = ("email", "ip", "card", "phone")

_CONTEXT_CHARS = 32
# Context keywords: positive ones indicate a PII kind, negative ones indicate a number that is not PII.
_POSITIVE_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach|correo|courriel",
    "ip": "ip|ipv[46]|address|host|server|client|login",
    "card": "card|visa|mastercard|amex|credit|payment|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
}
_NEGATIVE_KEYWORDS = "order|invoice|isbn|sku|serial|version|build|tracking|ticket|ref|total|timestamp|time|ratio|page|site"


def _digit_count(value: Column) -> Column:
    return count_chars(value, "0-9")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(reverse(matches(value, "[0-9]")), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: (acc + term) % 10) == 0


def _has_valid_octets(value: Column) -> Column:
    return forall(
        matches(value, "[0-9]+"),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


@dataclass(frozen=True)
class _CandidateGenerator:
    """A regex for one PII kind. Runs only on texts containing one of the ``markers``, or a digit if none are set."""

    kind: str
    pattern: str
    verifies: Callable[[Column], Column] = lambda value: lit(False)
    markers: tuple[str, ...] = ()


_AT_PATTERN = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT_PATTERN = r"(?:\.| ?[\[({](?:dot|\.)[\])}] ?| dot )"
# Lookbehinds and possessive quantifiers avoid quadratic time and deep recursion on long runs without changing matches.
_CANDIDATE_GENERATORS = (
    _CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        markers=("@",),
    ),
    _CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets),
    _CandidateGenerator(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda value: _digit_count(value).between(14, 19) & _passes_luhn(value),
    ),
    _CandidateGenerator(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: _digit_count(value).between(10, 15),
    ),
    _CandidateGenerator(
        "email",
        rf"(?i)(?<![\p{{L}}0-9._%+-])[\p{{L}}0-9._%+-]++{_AT_PATTERN}[\p{{L}}0-9-]++(?:{_DOT_PATTERN}[\p{{L}}0-9-]++){{1,6}}",
        markers=("@", "at]", "at)", "at}", "AT]", "AT)", "AT}", "dot", "DOT"),
    ),
    _CandidateGenerator(
        "ip", rf"(?i)(?<![0-9])[0-9]{{1,3}}(?:{_DOT_PATTERN}[0-9]{{1,3}}){{3}}(?![0-9])"
    ),
    _CandidateGenerator(
        "ip",
        r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?![\w:])",
        markers=(":",),
    ),
    _CandidateGenerator("card", r"(?<![0-9])[0-9]{13,19}(?![0-9])"),
    _CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}([ ./-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?(?![0-9])",
    ),
    _CandidateGenerator(
        "phone",
        r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ ./-]?[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])",
    ),
    _CandidateGenerator(
        "phone", r"(?<![0-9])0[0-9]([ .-])[0-9]{2}(?:\1[0-9]{2}){3}(?![0-9])"
    ),
)
# Minimum length of any PII kind. Shorter matches, such as years, are not worth scoring.
_MIN_UNVERIFIED_LENGTH = 7


def _match_generators(text: Column, has_digit: Column) -> Column:
    """Return one struct per matching generator with its matches, their verified flags and the surrounding text."""

    def run_generator(generator_id: int, generator: _CandidateGenerator) -> Column:
        def build_proposal(values: Column) -> Column:
            return when(
                size(values) > 0,
                struct(
                    lit(generator_id).alias("generator"),
                    lit(generator.kind).alias("kind"),
                    values.alias("values"),
                    transform(values, lambda value: generator.verifies(value)).alias(
                        "verified"
                    ),
                    split(text, generator.pattern).alias("between"),
                ),
            )

        passes_prefilter = (
            reduce(operator.or_, map(text.contains, generator.markers))
            if generator.markers
            else has_digit
        )
        return when(
            passes_prefilter, bind(matches(text, generator.pattern), build_proposal)
        )

    return array_compact(
        array(
            *[
                run_generator(index, generator)
                for index, generator in enumerate(_CANDIDATE_GENERATORS)
            ]
        )
    )


def _kind_rank(kind: Column) -> Column:
    return array_position(lit(list(PII_KINDS)), kind)


def _candidate_features(
    proposal: Column, value: Column, left_context: Column, right_context: Column
) -> Column:
    """Build a candidate's feature vector: format features followed by context features."""

    def has_preceding_keyword(keywords: str) -> Column:
        return left_context.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})")

    has_positive_keyword = reduce(
        operator.or_,
        [
            (proposal["kind"] == kind) & has_preceding_keyword(keywords)
            for kind, keywords in _POSITIVE_KEYWORDS.items()
        ],
    )
    features = [
        proposal["generator"],
        _kind_rank(proposal["kind"]),
        length(value),
        _digit_count(value),
        count_chars(value, r"\p{L}"),
        count_chars(value, " "),
        count_chars(value, "."),
        count_chars(value, ":"),
        count_chars(value, r"\[({"),
        size(matches(value, r"[\p{L}0-9]+")),
        F.ascii(value),
        value.contains("@"),
        value.contains("::"),
        value.rlike(r"(?i)\bdot\b"),
        value.rlike(r"(?i)[^\p{L}0-9](?:com|org|net|edu|gov|[a-z]{2})$"),
        _passes_luhn(value),
        _has_valid_octets(value),
        has_positive_keyword,
        has_preceding_keyword(_NEGATIVE_KEYWORDS),
        left_context.rlike(r"[\p{L}0-9#$€£=_/]\z"),
        left_context.rlike(r"[0-9)][ .:-]?\z"),
        right_context.rlike(r"^[\p{L}0-9%_/]"),
        right_context.rlike(r"^[ .:-]?[0-9]"),
    ]
    return array(*[feature.cast("double") for feature in features])


def _locate_candidates(proposal: Column) -> Column:
    """Return one generator's candidates, with offsets from the cumulative lengths of preceding matches and gaps."""
    values = proposal["values"]
    gaps = proposal["between"]

    def build_candidate(end: Column, index: Column) -> Column:
        left_context = right(gaps[index], lit(_CONTEXT_CHARS))
        right_context = left(gaps[index + 1], lit(_CONTEXT_CHARS))
        candidate = struct(
            proposal["kind"].alias("kind"),
            (end - length(values[index])).alias("start"),
            end.alias("end"),
            proposal["verified"][index].alias("verified"),
            bind(
                left_context,
                lambda context: _candidate_features(
                    proposal, values[index], context, right_context
                ),
            ).alias("features"),
        )
        return when(
            proposal["verified"][index]
            | (length(values[index]) >= _MIN_UNVERIFIED_LENGTH),
            candidate,
        )

    end_offsets = prefix_scan(
        transform(values, lambda value, index: length(gaps[index]) + length(value)),
        operator.add,
    )
    return array_compact(transform(end_offsets, build_candidate))


def extract_candidates(text: Column) -> Column:
    """Return the candidates from all generators, with ``kind``, ``start``, ``end``, ``verified`` and ``features``."""
    return flatten(
        transform(
            bind(
                text.rlike("[0-9]"),
                lambda has_digit: _match_generators(text, has_digit),
            ),
            _locate_candidates,
        )
    )


@dataclass(frozen=True)
class PiiModel:
    """Calibrated boosted trees and the minimum probability for redacting each PII kind.

    For kinds without a threshold, only verified spans are redacted.
    """

    trees: BoostedTrees
    thresholds: Mapping[str, float]


VERIFIED_ONLY = PiiModel(BoostedTrees("0D"), {})


def _fit_thresholds(
    validation_df: DataFrame, trees: BoostedTrees, false_negative_cost: float
) -> dict[str, float]:
    """Return the threshold that minimizes validation cost for each kind, at the midpoint of two adjacent scores."""
    scored_df = validation_df.withColumn(
        "probability", expr(trees.probability_sql("features"))
    )
    gain = F.sum(when(col("label"), false_negative_cost).otherwise(-1.0))
    score_window = Window.partitionBy("kind").orderBy(desc("probability"))
    thresholds_df = (
        scored_df.groupBy("kind", "probability")
        .agg(gain.alias("gain"))
        .select(
            "kind",
            F.sum("gain").over(score_window).alias("gain"),
            (
                (col("probability") + lead("probability", 1, 0.0).over(score_window))
                / 2
            ).alias("cut"),
        )
    )
    return dict(
        thresholds_df.filter(col("gain") > 0)
        .groupBy("kind")
        .agg(F.max(struct("gain", "cut"))["cut"])
        .collect()
    )


def fit_pii_model(
    labelled_df: DataFrame,
    max_candidates: int = 20_000,
    validation_fraction: float = 0.3,
    false_negative_cost: float = 2.0,
) -> PiiModel:
    """Fit a PII model on labelled rows with ``text`` and ``spans`` (structs of ``kind``, ``start`` and ``end``).

    Samples at most ``max_candidates`` unverified candidates; a candidate is positive if it exactly matches a labelled
    span. ``validation_fraction`` of the texts is held out from training to calibrate probabilities and tune the
    thresholds. ``false_negative_cost`` is the cost of a missed span relative to a false positive.
    """
    candidates_df = labelled_df.select(
        "spans",
        xxhash64("text").alias("text_id"),
        inline(extract_candidates(null_to_empty("text"))),
    )
    span_key = [col(name) for name in ("kind", "start", "end")]
    matches_label = exists(
        "spans",
        lambda label: (label["kind"] == span_key[0])
        & (label["start"] == span_key[1])
        & (label["end"] == span_key[2]),
    )
    with Workspace() as workspace:
        unverified_df = candidates_df.filter(~col("verified")).withColumn(
            "label", coalesce(matches_label, lit(False))
        )
        sample_df = bounded_sample(
            workspace.save(unverified_df.drop("spans")),
            ["text_id", "start", "features"],
            max_candidates,
        )
        sample_df = workspace.save(
            sample_df.withColumn(
                "held_out", hash_uniform("text_id") < validation_fraction
            )
        )
        trees = calibrate_trees(
            fit_trees(sample_df.filter("NOT held_out")), sample_df.filter("held_out")
        )
        return PiiModel(
            trees,
            _fit_thresholds(sample_df.filter("held_out"), trees, false_negative_cost),
        )


def _select_spans(candidates: Column, probabilities: Column, model: PiiModel) -> Column:
    """Return verified spans plus non-nested spans that meet their threshold, ordered by start and kind."""

    def rank_if_accepted(candidate: Column, probability: Column) -> Column:
        sortable_span = struct(
            candidate["start"].alias("start"),
            (-candidate["end"]).alias("longest_first"),
            (~candidate["verified"]).alias("verified_first"),
            _kind_rank(candidate["kind"]).alias("rank"),
            struct(
                *[
                    candidate[name].alias(name)
                    for name in ("kind", "start", "end", "verified")
                ],
                when(candidate["verified"], 1.0)
                .otherwise(probability)
                .alias("probability"),
            ).alias("span"),
        )
        return when(
            candidate["verified"]
            | (probability >= lookup_number(candidate["kind"], model.thresholds, 2)),
            sortable_span,
        )

    def drop_nested_spans(sorted_spans: Column) -> Column:
        def filter_by_max_end(running_max_end: Column) -> Column:
            def should_keep(entry: Column, index: Column) -> Column:
                return (
                    entry["span"]["verified"]
                    | (index == 0)
                    | (entry["span"]["end"] > get(running_max_end, index - 1))
                )

            return F.filter(sorted_spans, should_keep)

        return bind(
            prefix_scan(sorted_spans["span"]["end"], greatest), filter_by_max_end
        )

    selected_spans = bind(
        sort_array(
            array_compact(zip_with(candidates, probabilities, rank_if_accepted))
        ),
        drop_nested_spans,
    )
    return sort_array(
        transform(
            selected_spans,
            lambda entry: entry.dropFields("longest_first", "verified_first"),
        )
    )["span"]


def find_pii(docs: DataFrame, model: PiiModel = VERIFIED_ONLY) -> DataFrame:
    """Add a ``pii_spans`` array with ``kind``, ``start``, ``end``, ``verified`` and ``probability`` to every row.

    Offsets are in code points and ends are exclusive. Spans are ordered by start, then by ``PII_KINDS`` order, and may
    overlap. Null and empty texts have no spans. Each result depends only on the row's ``text``, which is not truncated.
    """
    candidates_col = unique_column_name("candidates", docs)
    probabilities = expr(
        f"transform({candidates_col}, one -> {model.trees.probability_sql('one.features')})"
    )
    candidates_df = docs.withColumn(
        candidates_col, extract_candidates(null_to_empty("text"))
    )
    return candidates_df.withColumn(
        "pii_spans", _select_spans(col(candidates_col), probabilities, model)
    ).drop(candidates_col)


def redact_pii(
    docs: DataFrame, model: PiiModel = VERIFIED_ONLY, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Run ``find_pii`` and replace each merged span in ``text`` with one placeholder. Null texts stay null."""
    merged_spans = merge_spans(
        transform(
            "pii_spans", lambda pii_span: span(pii_span["start"], pii_span["end"])
        )
    )
    retained_slices = bind(
        merged_spans, lambda spans: slices_outside_spans(split("text", ""), spans)
    )
    redacted_text = array_join(
        transform(retained_slices, lambda chars: array_join(chars, "")), placeholder
    )
    return find_pii(docs, model).withColumn(
        "text", when(size("pii_spans") > 0, redacted_text).otherwise(col("text"))
    )
