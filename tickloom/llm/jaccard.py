"""Exact Jaccard similarity join on word shingles using grouped prefix filtering.

Shingles are sorted by ascending corpus frequency. Two sets can meet the threshold only if their prefixes share a
shingle. Documents are grouped by set size and prefix so that filters run once per group pair. Only the group pairs
that pass are expanded into candidate document pairs and verified against their full shingle sets.

Shingles unique to one document cannot match, so only their count is kept. Most documents have only unique shingles
in their prefix and are pruned before the join.
"""

from __future__ import annotations

import operator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    mode,
    pmod,
    posexplode,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.columns import index_range
from tickloom.llm.components import connected_components
from tickloom.llm.frames import (
    Workspace,
    deterministic_salt,
    salted_join,
    materialize,
    unique_column_name,
)
from tickloom.llm.tally import (
    BLOCK_BYTES,
    DistinctValues,
    WindowCounts,
    WordWindows,
    counts_to_offsets,
    concat_ranges,
    mix64,
    split_words,
    count_windows,
    estimate_text_bytes,
    hash_windows,
    window_starts,
)
from tickloom.session import register_module_by_value

register_module_by_value(__name__)

# Each set has a 256-bit signature: one bit per hash bucket, holding the parity of that bucket's shingle count.
_SIGNATURE_COLUMNS = [f"parity_{word}" for word in range(4)]
_PROFILE_SCHEMA = (
    "doc_id long, size long, n_prefix int, commonness double, shared array<long>, "
    + ", ".join(f"{name} long" for name in _SIGNATURE_COLUMNS)
)


class SimilarPairs(NamedTuple):
    """Result of the similarity join.

    ``members`` has ``doc_id``, ``n_shingles`` and ``representative`` for every document. Documents with the same
    representative all match each other and match the same other documents. ``links`` has one row per matching
    pair of representatives, with ids ``a < b`` and their ``similarity``.
    """

    members: DataFrame
    links: DataFrame


def _profiles(
    docs: DataFrame, percent: int, shingle_words: int, block_bytes: int
) -> DataFrame:
    """Compute each document's set size and, if its prefix has any, its shared shingles by ascending frequency."""

    def extract_shingles(block: pa.Table) -> tuple[pa.Table, WordWindows]:
        words = split_words(pc.ascii_lower(block["text"]))
        word_counts = np.diff(words.offsets)
        # Pad short texts so that they produce exactly one shingle.
        offsets = counts_to_offsets(
            np.where(word_counts > 0, np.maximum(word_counts, shingle_words), 0)
        )
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], word_counts)] = words.hashes
        row_ids, starts = window_starts(offsets, shingle_words)
        shingles = hash_windows(padded, shingle_words)[starts]
        keep = np.sort(
            DistinctValues(shingles + mix64(row_ids.astype(np.uint64))).firsts
        )
        # Collisions in the 32-bit key can only overestimate a shingle's frequency, so no matches are lost.
        return block, WordWindows(
            words,
            row_ids[keep],
            starts[keep],
            shingles[keep],
            shingles[keep].astype(np.uint32),
        )

    def build_profiles(
        rows: pa.Table, windows: WordWindows, counts: WindowCounts
    ) -> pa.Table:
        size = np.bincount(windows.row, minlength=len(rows))
        n_unique = np.bincount(windows.row[counts.frequency == 0], minlength=len(rows))
        n_prefix = np.minimum(size - (size * percent + 99) // 100 + 1, size) - n_unique
        is_candidate = (n_prefix > 0) & rows["doc_id"].is_valid().to_numpy()
        shared_mask = (counts.frequency > 0) & is_candidate[windows.row]
        row_ids = windows.row[shared_mask]
        shingles = windows.fingerprint[shared_mask]
        sorted_shingles = shingles[
            np.lexsort((shingles, counts.frequency[shared_mask], row_ids))
        ].view(np.int64)
        signature = np.zeros((len(_SIGNATURE_COLUMNS), len(rows)), np.uint64)
        np.bitwise_xor.at(
            signature,
            ((shingles >> 6) % len(_SIGNATURE_COLUMNS), row_ids),
            np.uint64(1) << shingles % 64,
        )
        offsets = counts_to_offsets(np.where(is_candidate, size - n_unique, 0))
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "size": size,
                "n_prefix": np.where(is_candidate, n_prefix, 0).astype(np.int32),
                "commonness": np.bincount(windows.row, counts.frequency, len(rows))
                / np.maximum(size, 1),
                "shared": pa.ListArray.from_arrays(offsets, sorted_shingles),
                **dict(zip(_SIGNATURE_COLUMNS, signature.view(np.int64))),
            }
        )

    df = docs.select(col("doc_id").cast("long"), "text")
    return count_windows(
        df,
        estimate_text_bytes(df),
        extract_shingles,
        build_profiles,
        _PROFILE_SCHEMA,
        block_bytes=block_bytes,
    )


def _nest_as_struct(df: DataFrame, name: str) -> DataFrame:
    return df.select(struct("*").alias(name))


def _bit_count(words: list[Column]) -> Column:
    return reduce(operator.add, map(bit_count, words))


class _GroupedPrefixJoin:
    """Stages of the similarity self-join. Intermediate tables are valid only while the workspace is open."""

    def __init__(
        self,
        docs: DataFrame,
        workspace: Workspace,
        percent: int,
        shingle_words: int,
        tile_rows: int,
        block_bytes: int,
    ):
        if not 0 < percent <= 100 or shingle_words < 1:
            raise ValueError(
                "percent must lie between 1 and 100, and a shingle needs at least one word"
            )
        self._work = workspace
        self._percent = percent
        self._tile_rows = tile_rows
        # Equal-size documents that differ only in unique shingles and still meet the threshold share a "twins" key.
        can_collapse = self._reaches(F.size("shared"), col("size"), col("size"))
        key_cols = ["size", "shared", when(~can_collapse, col("doc_id"))]
        class_key = when(
            col("n_prefix") > 0, array(xxhash64(*key_cols), xxhash64(lit(1), *key_cols))
        )
        self._profiles = workspace.save(
            _profiles(docs, percent, shingle_words, block_bytes).withColumn(
                "twins", class_key
            )
        )
        self._joining = self._profiles.filter(col("n_prefix") > 0)
        prefix_cols = [
            F.size("shared").alias("n_shared"),
            F.slice("shared", 1, col("n_prefix")).alias("prefix"),
        ]
        equivalence_classes = self._joining.groupBy(
            "twins", "size", *prefix_cols, *_SIGNATURE_COLUMNS
        )
        self.representatives = workspace.save(
            equivalence_classes.agg(
                F.min("doc_id").alias("doc_id"), F.max("commonness").alias("commonness")
            )
        )

    def _reaches(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Check whether the overlap and set sizes meet the Jaccard threshold, using exact integer arithmetic."""
        return (
            overlap.cast("long") * (100 + self._percent)
            >= (size_a + size_b) * self._percent
        )

    def _may_reach(self, a: Column, b: Column, differing_bits: Column) -> Column:
        """Apply the signature filter: each differing bit implies a shingle that is in only one of the two sets."""
        return self._reaches(
            shiftright(a["n_shared"] + b["n_shared"] - differing_bits, 1),
            a["size"],
            b["size"],
        )

    def _tiles(self, count: Column) -> Column:
        return ceil(count / self._tile_rows).cast("int")

    @staticmethod
    def _postings(groups: DataFrame) -> DataFrame:
        """Explode each prefix into one row per shingle. ``rest`` is the maximum overlap starting at that shingle."""
        shingles = groups.select("*", posexplode("prefix").alias("place", "shingle"))
        return shingles.withColumn("rest", col("n_shared") - col("place")).drop(
            "prefix", "place"
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""
        ordered = candidates.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        pairs = self._work.save(
            ordered.filter(col("a") != col("b"))
            .distinct()
            .withColumn("salt", deterministic_salt("a", "b"))
        )
        joined = pairs
        for side in "ab":
            sets = self._joining.select(
                col("doc_id").alias(side), struct("size", "shared").alias(f"set_{side}")
            )
            joined = joined.join(
                pairs.select(side, "salt").distinct().join(sets, side), [side, "salt"]
            )
        overlap = F.size(array_intersect("set_a.shared", "set_b.shared"))
        size_a = col("set_a.size")
        size_b = col("set_b.size")
        matches = joined.filter(self._reaches(overlap, size_a, size_b))
        return self._work.save(
            matches.select(
                "a", "b", (overlap / (size_a + size_b - overlap)).alias("similarity")
            )
        )

    def leader_links(self) -> DataFrame:
        """Find edges that connect most of each near-duplicate cluster, at a cost linear in the cluster size.

        A group's head is its member with the highest mean shingle frequency (``commonness``). A prefix shingle's
        leader is the highest-scoring head among its groups. Each member is compared with its own group's head and
        with the most frequent leader of its prefix shingles.
        """
        members = self.representatives.withColumn("group", xxhash64("size", "prefix"))
        groups = members.groupBy("group", "size", "n_shared", "prefix")
        postings = self._postings(
            groups.agg(F.max(struct("commonness", "doc_id")).alias("head"))
        )
        leaders = postings.groupBy("shingle").agg(
            F.max(struct("head", "size", "rest")).alias("leader")
        )
        leader = col("leader")
        head_id = col("head.doc_id")
        may_match = self._reaches(
            least("rest", leader["rest"]), col("size"), leader["size"]
        )
        leader_id = when(
            may_match & (leader["head"]["doc_id"] != head_id), leader["head"]["doc_id"]
        )
        grouped = salted_join(postings, leaders, ["shingle"], ["group"]).groupBy(
            "group"
        )
        heads = grouped.agg(
            array_compact(
                array(F.max(head_id), mode(leader_id, deterministic=True))
            ).alias("heads")
        )
        expanded = salted_join(
            members.select("group", "doc_id"), heads, ["group"], ["doc_id"]
        )
        return self._verified(
            expanded.select(col("doc_id").alias("a"), explode("heads").alias("b"))
        )

    def _group_pairs(self, groups: DataFrame) -> DataFrame:
        """Return the cross-component group pairs that pass the prefix, positional and signature filters.

        Groups in a shingle's largest component are never paired with each other. To limit skew, the groups of a
        frequent shingle are split into tiles, and only those outside that component are replicated to every tile.
        """
        postings = self._postings(groups)
        counts = postings.groupBy("shingle", "component").agg(
            F.count("*").alias("n"), F.sum("n_members").alias("docs")
        )
        shingle_stats = counts.groupBy("shingle").agg(
            F.max(struct("docs", "component"))["component"].alias("largest"),
            self._tiles(F.sum("n")).alias("n_tiles"),
            F.sum(when(col("component").isNull(), col("docs")).otherwise(1)).alias(
                "n_apart"
            ),
        )
        candidates = salted_join(
            postings, shingle_stats.filter(col("n_apart") > 1), ["shingle"], ["group"]
        )
        candidates = self._work.save(
            candidates.withColumn("settled", expr("(component = largest) IS TRUE"))
        )
        a, b = col("a"), col("b")
        guaranteed_diff_masks = [
            a[f"all_{word}"]
            .bitwiseAND(bitwise_not(b[f"any_{word}"]))
            .bitwiseOR(b[f"all_{word}"].bitwiseAND(bitwise_not(a[f"any_{word}"])))
            for word in _SIGNATURE_COLUMNS
        ]
        pairs = _nest_as_struct(
            candidates.withColumn("tile", pmod("group", "n_tiles").cast("int")), "a"
        ).join(
            _nest_as_struct(
                candidates.filter(~col("settled")).withColumn(
                    "tile", explode(index_range(col("n_tiles")))
                ),
                "b",
            ),
            [
                a["shingle"] == b["shingle"],
                a["tile"] == b["tile"],
                a["component"].isNull() | (a["component"] != b["component"]),
                a["settled"] | (a["group"] <= b["group"]),
                self._reaches(least(a["rest"], b["rest"]), a["size"], b["size"]),
                self._may_reach(a, b, _bit_count(guaranteed_diff_masks)),
            ],
        )
        fields = [
            col(f"{side}.{name}").alias(f"{name}_{side}")
            for side in "ab"
            for name in ("group", "n_shards")
        ]
        return pairs.select(fields).distinct()

    def links_across(self, representatives: DataFrame) -> DataFrame:
        """Find all matching pairs of representatives whose ``component`` values differ or are null."""
        members = representatives.withColumn(
            "group", xxhash64("size", "prefix", "component")
        )
        groups = self._work.save(
            members.groupBy("group", "component", "size", "n_shared", "prefix").agg(
                F.count("*").alias("n_members"),
                self._tiles(F.count("*")).alias("n_shards"),
                *[bit_and(word).alias(f"all_{word}") for word in _SIGNATURE_COLUMNS],
                *[bit_or(word).alias(f"any_{word}") for word in _SIGNATURE_COLUMNS],
            )
        )
        members = members.select(
            "group", "doc_id", "size", "n_shared", *_SIGNATURE_COLUMNS
        )
        sharded = salted_join(
            members, groups.select("group", "n_shards"), ["group"], ["doc_id"]
        )
        sharded = sharded.withColumn("shard", pmod(F.hash("doc_id"), "n_shards"))
        a, b = col("a"), col("b")
        may_match = self._may_reach(
            a,
            b,
            _bit_count([a[word].bitwiseXOR(b[word]) for word in _SIGNATURE_COLUMNS]),
        )
        pairs = self._group_pairs(groups)
        for side, filters in (("b", []), ("a", [may_match])):
            join_conditions = [
                col(f"{side}.{name}") == col(f"{name}_{side}")
                for name in ("group", "shard")
            ]
            pairs = pairs.withColumn(
                f"shard_{side}", explode(index_range(col(f"n_shards_{side}")))
            )
            pairs = pairs.join(
                _nest_as_struct(sharded, side), join_conditions + filters
            )
        return self._verified(
            pairs.select(a["doc_id"].alias("a"), b["doc_id"].alias("b"))
        )

    def labelled(self, components: DataFrame) -> DataFrame:
        """Add ``component`` to each representative, defaulting to its own ``doc_id``."""
        joined = self.representatives.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        return joined.withColumn("component", coalesce("component", "doc_id"))

    def documents(
        self, representatives: DataFrame, label_col: str, out_col: str
    ) -> DataFrame:
        """Return every document with ``out_col`` set to its representative's ``label_col``, or else its own id."""
        labels = representatives.select("twins", col(label_col).alias(out_col))
        joined = salted_join(
            self._profiles.select("doc_id", "size", "twins"),
            labels,
            ["twins"],
            ["doc_id"],
            "left",
        )
        return joined.select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce(out_col, "doc_id").alias(out_col),
        )


def similar_pairs(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    tile_rows: int = 256,
    block_bytes: int = BLOCK_BYTES,
) -> SimilarPairs:
    """Return all matching pairs of representatives and the mapping from documents to representatives.

    See ``similarity_components`` for shingling and edge cases. The number of pairs is quadratic in the size of a
    cluster of similar but distinct texts. For deduplication, use that function, which does not enumerate them.
    """
    with Workspace() as workspace:
        join = _GroupedPrefixJoin(
            docs, workspace, percent, shingle_words, tile_rows, block_bytes
        )
        links = join.links_across(
            join.representatives.withColumn("component", lit(None).cast("long"))
        )
        members = join.documents(join.representatives, "doc_id", "representative")
        return SimilarPairs(
            materialize(members, "members"), materialize(links, "links")
        )


def similarity_components(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    tile_rows: int = 256,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    Each document is a set of distinct ``shingle_words``-word shingles, with ASCII letters lowercased; a shorter text
    is a single shingle. Two documents match when their Jaccard similarity is at least ``percent`` percent. The first
    pass compares each group with one leader group. The second compares all groups that are not yet connected, so the
    result is the same as for the complete join. Each task compares at most about ``tile_rows`` rows per shingle or
    group.

    Null, empty and blank texts have no shingles and never match. Rows with a null ``doc_id`` never match and have a
    null component. Rows that share a ``doc_id`` are treated as one node. Texts are never truncated.
    """
    with Workspace() as workspace:
        join = _GroupedPrefixJoin(
            docs, workspace, percent, shingle_words, tile_rows, block_bytes
        )
        initial_components = connected_components(join.leader_links(), workspace)
        remaining_edges = join.links_across(join.labelled(initial_components)).select(
            "a", "b"
        )
        components = connected_components(
            remaining_edges.union(initial_components), workspace
        )
        return materialize(
            join.documents(join.labelled(components), "component", "component_id"),
            "components",
        )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` per component, plus all rows with a null ``doc_id``.

    If several rows share that ``doc_id``, keep the one whose text sorts first.
    """
    tmp_col = unique_column_name("copy", docs)
    components = similarity_components(docs, percent, shingle_words)
    duplicates = components.filter(col("doc_id") != col("component_id")).select(
        col("doc_id").alias(tmp_col)
    )
    deduped = docs.filter(col("doc_id").isNotNull()).join(
        duplicates, col("doc_id") == col(tmp_col), "left_anti"
    )
    ranked = deduped.withColumn(
        tmp_col, expr("row_number() OVER (PARTITION BY doc_id ORDER BY text)")
    )
    return (
        ranked.filter(col(tmp_col) == 1)
        .drop(tmp_col)
        .union(docs.filter(col("doc_id").isNull()))
    )
