"""Benchmark decontamination using spaced seeds.

A seed hashes only the tokens selected by a fixed mask, so substitutions at ignored positions do not change it.
The default masks are lossless: for any two substitutions in 13 aligned tokens, at least one mask placement avoids
both. Each seed hit is then verified token by token against its surrounding context.

Corpus seeds are prefiltered with a Bloom filter of the benchmark seeds before any shuffle. The filter's size is
bounded, so it can always be broadcast; a larger benchmark only lets more seeds through to the exact join.

Boilerplate, such as the opening of a multiple-choice question, produces hot seeds shared by thousands of items.
To avoid comparing such a hit with every item, the windows around it are looked up using exhaustive masks, one per
combination of substitution positions, which finds the same overlaps.
"""

from __future__ import annotations

import itertools
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    getbit,
    inline,
    least,
    lit,
    lower,
    shiftleft,
    size,
    sort_array,
    when,
    xxhash64,
)

from tickloom.llm.columns import (
    index_range,
    total_span_length,
    matches,
    merge_spans,
    empty_spans,
    null_to_empty,
    span,
    text_variant_hash,
)
from tickloom.llm.frames import (
    Workspace,
    salted_join,
    materialize,
    unique_column_name,
    join_document_results,
)
from tickloom.session import preferring

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_OVERLAP_COLUMNS = ["doc_id", "variant", "start", "width", "item_id"]
# Maximum number of rows in the Bloom filter. Each row holds two longs.
_BLOOM_FILTER_WORDS = 1 << 22
# Java's built-in lowercasing is sufficient here and avoids several seconds of ICU startup on every executor.
_JAVA_CASE_MAPPING_CONF = {"spark.sql.icu.caseMappings.enabled": "false"}


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seeds for detecting overlaps of ``window`` aligned tokens with at most ``substitutions`` mismatches.

    In a mask, ``#`` marks a hashed token. Masks that could miss an overlap are rejected. Hits on a seed with more than
    ``max_comparisons`` distinct benchmark contexts are verified by exhaustive mask lookup, not pairwise comparison.
    """

    masks: Sequence[str] = ("#-#####", "###---##-#")
    window: int = 13
    substitutions: int = 2
    max_comparisons: int = 64

    def __post_init__(self) -> None:
        if not self.masks or not max(map(len, self.masks)) <= self.window <= 31:
            raise ValueError("the masks must fit in a window of at most 31 tokens")
        placements = [
            {shift + pos for pos, char in enumerate(mask) if char == "#"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in itertools.combinations(
            range(self.window), self.substitutions
        ):
            if not any(
                hashed_positions.isdisjoint(mismatch_positions)
                for hashed_positions in placements
            ):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatch_positions}"
                )

    @property
    def shortest(self) -> int:
        """The minimum number of tokens needed to form a seed."""
        return min(map(len, self.masks))

    @property
    def margin(self) -> int:
        """The maximum offset of a seed within a window."""
        return self.window - self.shortest

    def of(self, df: DataFrame) -> DataFrame:
        """Generate one row per position ``at`` and mask, with its ``seed`` and the text's null-padded ``tokens``."""
        padding = array_repeat(lit(None).cast("string"), self.margin)
        tokens = concat(
            padding, matches(lower(null_to_empty("text")), _TOKEN_PATTERN), padding
        )
        n_positions = size("tokens") - 2 * self.margin - self.shortest + 1
        positions_df = (
            df.withColumn("tokens", tokens)
            .drop("text")
            .withColumn("at", explode(index_range(n_positions)))
        )

        def compute_seed(mask: str) -> Column:
            offsets = [
                self.margin + pos for pos, char in enumerate(mask) if char == "#"
            ]
            return xxhash64(
                lit(mask), *[get("tokens", col("at") + offset) for offset in offsets]
            )

        return positions_df.withColumn(
            "seed", explode(array(*map(compute_seed, self.masks)))
        )

    def surroundings(self) -> Column:
        """Return the seed's context: the tokens of all windows that contain it, null-padded at the text boundaries."""
        return F.slice("tokens", col("at") + 1, self.margin + self.window)

    def bits(self, predicate: Callable[[int], Column]) -> Column:
        """Build a bitmask of the context positions where ``predicate(pos)`` is true."""
        positions = range(self.margin + self.window)
        return reduce(
            operator.add,
            (shiftleft(predicate(pos).cast("long"), pos) for pos in positions),
        )

    def windows(self, df: DataFrame, context_col: str) -> DataFrame:
        """Explode each context into one row per ``window`` that starts within the text, along with its ``shift``."""
        shifted_df = df.withColumn("shift", explode(index_range(lit(self.margin + 1))))
        windows_df = shifted_df.withColumn(
            "window", F.slice(context_col, col("shift") + 1, self.window)
        )
        return windows_df.filter(col("window")[0].isNotNull())

    def completely_masked(self, windows_df: DataFrame) -> DataFrame:
        """Generate ``width``, ``pattern`` and ``seed`` per ``window`` and exhaustive mask. Equal patterns overlap.

        Masks narrower than a window ignore no tokens and are used to match items of exactly that width.
        """
        combinations = itertools.combinations(range(self.window), self.substitutions)
        masks = [
            (self.window, sum(1 << pos for pos in mismatch_positions))
            for mismatch_positions in combinations
        ]
        masks += [(width, 0) for width in range(self.shortest, self.window)]
        mask_array = expr(f"array({', '.join(map(str, masks))})").cast(
            "array<struct<width:int,ignored:int>>"
        )
        window, width = col("window"), col("width")
        in_bounds_df = windows_df.select("*", inline(mask_array)).filter(
            window[width - 1].isNotNull()
        )
        masked_tokens = [
            when(getbit("ignored", lit(pos)) == 1, "-").when(width > pos, window[pos])
            for pos in range(self.window)
        ]
        masked_df = in_bounds_df.withColumn(
            "pattern", concat_ws(" ", *masked_tokens)
        ).drop("window", "ignored")
        return masked_df.withColumn("seed", xxhash64("pattern"))


def _apply_bloom_filter(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Keep the rows whose ``seed`` passes a Bloom filter built from the seeds in ``reference_df``."""
    word_index = col("seed").bitwiseAND(_BLOOM_FILTER_WORDS - 1)
    bitmask = expr(
        "shiftleft(1L, int(seed >>> 58)) | shiftleft(1L, int(seed >>> 52 & 63))"
    )
    bloom_df = reference_df.groupBy(word_index.alias("word")).agg(
        bit_or(bitmask).alias("bits")
    )
    might_contain = [
        word_index == col("word"),
        col("bits").bitwiseAND(bitmask) == bitmask,
    ]
    return df.join(broadcast(bloom_df), might_contain).drop("word", "bits")


def _find_overlaps_by_comparison(
    hits_df: DataFrame, seed_index_df: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Find overlapping windows by comparing each hit with every benchmark context that shares its seed."""
    doc_context = col("found")
    item_context = col("expected")
    compared_df = salted_join(
        hits_df, seed_index_df, ["seed"], ["doc_id", "at"]
    ).withColumns(
        {
            "differs": seeds.bits(
                lambda pos: ~doc_context[pos].eqNullSafe(item_context[pos])
            ),
            "outside": seeds.bits(
                lambda pos: doc_context[pos].isNull() | item_context[pos].isNull()
            ),
        }
    )
    windows_df = compared_df.drop("found", "expected").withColumn(
        "shift", explode(index_range(lit(seeds.margin + 1)))
    )
    window_mask = expr("shiftleft(shiftleft(1L, width) - 1, shift)")
    max_mismatches = when(col("width") == seeds.window, seeds.substitutions).otherwise(
        0
    )
    verified_df = windows_df.filter(
        (col("outside").bitwiseAND(window_mask) == 0)
        & (bit_count(col("differs").bitwiseAND(window_mask)) <= max_mismatches)
    )
    return verified_df.withColumn(
        "start", col("at") - seeds.margin + col("shift")
    ).select(_OVERLAP_COLUMNS)


def _find_overlaps_by_lookup(
    hits_df: DataFrame,
    seed_index_df: DataFrame,
    seeds: SpacedSeeds,
    workspace: Workspace,
) -> DataFrame:
    """Find overlapping windows by exhaustive mask lookup. The cost per hit is independent of the number of items."""
    grouped_windows = seeds.windows(seed_index_df, "expected").groupBy(
        "window", col("width").alias("item_width")
    )
    masked_df = seeds.completely_masked(
        grouped_windows.agg(F.min("item_id").alias("item_id"))
    ).filter("width = item_width")
    patterns_df = workspace.save(
        masked_df.groupBy("seed", "pattern").agg(F.min("item_id").alias("item_id"))
    )
    start = (col("at") - seeds.margin + col("shift")).alias("start")
    doc_windows_df = (
        seeds.windows(_apply_bloom_filter(hits_df, seed_index_df), "found")
        .select("doc_id", "variant", start, "window")
        .distinct()
    )
    candidates_df = workspace.save(
        _apply_bloom_filter(seeds.completely_masked(doc_windows_df), patterns_df)
    )
    return salted_join(
        candidates_df, patterns_df, ["seed", "pattern"], ["doc_id", "start"]
    ).select(_OVERLAP_COLUMNS)


def find_benchmark_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``overlap_spans`` and ``item_ids`` for each ``doc_id`` and ``variant`` that overlaps a benchmark item."""
    with Workspace() as workspace, preferring(
        docs_df.sparkSession, _JAVA_CASE_MAPPING_CONF
    ):
        width = least(size("tokens") - 2 * seeds.margin, lit(seeds.window)).alias(
            "width"
        )
        item_seeds_df = seeds.of(benchmark_df.select("item_id", "text"))
        grouped_seeds = item_seeds_df.groupBy(
            "seed", seeds.surroundings().alias("expected"), width
        )
        seed_index_df = workspace.save(
            grouped_seeds.agg(F.min("item_id").alias("item_id"))
        )
        candidates_df = _apply_bloom_filter(
            seeds.of(
                docs_df.select("doc_id", text_variant_hash().alias("variant"), "text")
            ),
            seed_index_df,
        )
        hits_df = workspace.save(
            candidates_df.select(
                "doc_id", "variant", "at", "seed", seeds.surroundings().alias("found")
            )
        )

        hot_seeds_df = workspace.save(
            seed_index_df.groupBy("seed")
            .count()
            .filter(col("count") > seeds.max_comparisons)
        )
        verified_df = _find_overlaps_by_comparison(
            hits_df, seed_index_df.join(hot_seeds_df, "seed", "left_anti"), seeds
        )
        if not hot_seeds_df.isEmpty():
            verified_df = verified_df.union(
                _find_overlaps_by_lookup(
                    hits_df,
                    seed_index_df.join(hot_seeds_df, "seed", "left_semi"),
                    seeds,
                    workspace,
                )
            )
        overlaps_df = verified_df.groupBy("doc_id", "variant").agg(
            collect_set(span(col("start"), col("start") + col("width"))).alias(
                "overlap_spans"
            ),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        return materialize(
            overlaps_df.withColumn("overlap_spans", merge_spans(col("overlap_spans"))),
            "overlaps",
        )


def mark_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Annotate each row of ``docs_df`` with its overlaps with ``benchmark_df``, a table of ``item_id`` and ``text``.

    Tokens are lowercased runs of letters and digits, so matching ignores case, punctuation and spacing. Adds the
    columns ``contaminated``, ``overlap_spans`` (in token positions), ``n_overlap_tokens`` and ``item_ids``. If several
    items share the same matching tokens, ``item_ids`` might list only the smallest of their IDs.

    Items shorter than the window must match exactly and in full. Items that are null or shorter than every mask
    provide too little evidence and never match. An item with a null ``item_id`` still flags a document but is not
    listed. Null and empty texts are never flagged. Each row is evaluated independently on its full text, even if its
    ``doc_id`` is null or duplicated.
    """

    def build_columns(overlap: Column) -> dict[str, Column]:
        spans = coalesce(overlap["overlap_spans"], empty_spans())
        return {
            "contaminated": overlap.isNotNull(),
            "overlap_spans": spans,
            "n_overlap_tokens": total_span_length(spans),
            "item_ids": coalesce(overlap["item_ids"], array()),
        }

    return join_document_results(
        docs_df, find_benchmark_overlaps(docs_df, benchmark_df, seeds), build_columns
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` would flag and return the rest unchanged."""
    is_clean_col = unique_column_name("clean", docs_df)
    marked_df = join_document_results(
        docs_df,
        find_benchmark_overlaps(docs_df, benchmark_df, seeds),
        lambda overlap: {is_clean_col: overlap.isNull()},
    )
    return marked_df.filter(is_clean_col).drop(is_clean_col)
