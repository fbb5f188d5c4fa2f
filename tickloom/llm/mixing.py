"""Weighted data mixing using hierarchical token budgets.

A token budget is allocated top-down through a tree, such as domain, language and source. Each node splits its budget
among its children by weight. Budget beyond a child's capacity is redistributed to its siblings, and goes to other
branches only once the whole subtree is exhausted. Each leaf then samples its documents in seeded order, over multiple
epochs if needed, until its budget is used up.

A leaf may hold much of the corpus, so ordering has two levels: documents are hashed into buckets (slots), and each
epoch permutes the slots and the documents within them. The running total across a leaf uses only per-slot totals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    pmod,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tickloom.llm.columns import index_range, lookup_number, text_variant_hash, words
from tickloom.llm.frames import Workspace, materialize, unique_column_name

NUM_SLOTS = 4096


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree: its grouping column and each value's weight relative to its siblings.

    Unlisted values, including null, use the ``default`` weight. A node with weight 0 is excluded with its subtree.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )

    def weight(self, name: Column) -> Column:
        """Look up a node's weight by name."""
        return lookup_number(name, self.weights, self.default)


class Mixture(NamedTuple):
    """The sampled rows, and each leaf's ``path``, ``n_tokens``, ``capacity`` and ``budget``."""

    documents: DataFrame
    leaves: DataFrame


def _allocate_to_children(children: DataFrame) -> DataFrame:
    """Allocate each ``parent``'s ``available`` tokens by ``weight``, capping each child at its ``capacity``.

    Children reach capacity in order of their capacity-to-weight ratio (water-filling). Rounding the running total
    ensures that the allocations sum exactly to the parent's budget.
    """
    capacity = col("capacity")
    weight = col("weight")
    available = col("available")
    w_parent = Window.partitionBy("parent")
    w_ordered = w_parent.orderBy(capacity / weight, "path")
    w_running = w_ordered.rowsBetween(Window.unboundedPreceding, 0)
    remaining_weight = F.sum(weight).over(w_parent) - F.sum(weight).over(w_running)
    needed_to_fill = (
        F.sum(capacity).over(w_running) + capacity / weight * remaining_weight
    )
    flagged = children.withColumn("is_full", needed_to_fill <= available)
    active_weight = when(col("is_full"), 0.0).otherwise(weight)
    remaining = available - F.sum(when(col("is_full"), capacity).otherwise(0)).over(
        w_parent
    )
    cumulative = F.round(
        remaining
        * try_divide(
            F.sum(active_weight).over(w_running), F.sum(active_weight).over(w_parent)
        )
    )
    with_totals = flagged.withColumn("reached", cumulative.cast("long"))
    allocation = least(col("reached") - lag("reached", 1, 0).over(w_ordered), capacity)
    return with_totals.select(
        "path", when(col("is_full"), capacity).otherwise(allocation).alias("budget")
    )


def allocate_token_budgets(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None,
    max_epochs: int,
) -> DataFrame:
    """Add ``capacity`` and ``budget`` to ``leaves``, which must have ``path`` (node names) and ``n_tokens``."""
    path = col("path")
    min_weight = array_min(
        array(*[level.weight(path[depth]) for depth, level in enumerate(levels)])
    )
    leaves = leaves.withColumn(
        "capacity", when(min_weight > 0, col("n_tokens") * max_epochs).otherwise(0)
    )
    target = F.sum("n_tokens") if total_tokens is None else lit(total_tokens)
    budgets = leaves.groupBy(F.slice(path, 1, 0).alias("path")).agg(
        least(target, F.sum("capacity")).alias("budget")
    )
    for depth, level in enumerate(levels):
        nodes = leaves.filter(col("capacity") > 0).groupBy(
            F.slice(path, 1, depth + 1).alias("path")
        )
        children = nodes.agg(F.sum("capacity").alias("capacity")).withColumns(
            {"parent": F.slice(path, 1, depth), "weight": level.weight(path[depth])}
        )
        budgets = _allocate_to_children(
            children.join(budgets.toDF("parent", "available"), "parent")
        )
    return leaves.join(budgets, "path", "left").fillna({"budget": 0})


def _build_slot_plan(slots: DataFrame, leaves: DataFrame, seed: int) -> DataFrame:
    """Compute each slot's number of full epochs and the budget remaining when the final partial epoch reaches it."""
    leaf_budgets = leaves.filter(col("budget") > 0).select(
        "path",
        expr("int(budget DIV n_tokens)").alias("whole_epochs"),
        (col("budget") % col("n_tokens")).alias("remainder"),
    )
    w_leaf = Window.partitionBy("path").orderBy(
        xxhash64(lit(seed), "whole_epochs", "slot"), "slot"
    )
    preceding_tokens = F.sum("n_tokens").over(w_leaf) - col("n_tokens")
    plan = slots.join(leaf_budgets, "path").withColumn(
        "left", col("remainder") - preceding_tokens
    )
    return plan.filter("whole_epochs > 0 OR left > 0").select(
        "path", "slot", "whole_epochs", "left"
    )


def build_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None = None,
    max_epochs: int = 4,
    seed: int = 0,
    n_tokens: Column | None = None,
    n_slots: int = NUM_SLOTS,
) -> Mixture:
    """Sample ``total_tokens`` tokens (default: the corpus total), using at most ``max_epochs`` epochs per leaf.

    ``documents`` has one row per sampled input row and epoch, with a zero-based ``epoch``, ``n_tokens`` and
    ``tokens_taken``. The two counts differ only for the document that exhausts a leaf's budget; its text is not
    truncated. ``tokens_taken`` sums exactly to each leaf's budget, and to ``total_tokens`` if the corpus has enough
    capacity. Token counts default to word counts unless ``n_tokens`` is provided.

    Nulls in a level's column form their own node. Rows with no tokens are never sampled. Each row counts separately,
    even if its ``doc_id`` is null or duplicated. Ordering ties are broken by ``doc_id``, then by text hash.
    The sample is deterministic for a given seed, regardless of partitioning.
    """
    if not levels or max_epochs < 1 or (total_tokens or 0) < 0:
        raise ValueError(
            "a mixture needs a level, an epoch and a budget that is not negative"
        )
    tokens = greatest(
        size(words("text")) if n_tokens is None else n_tokens, lit(0)
    ).cast("long")
    metadata = struct(
        array(*[col(level.column).cast("string") for level in levels]).alias("path"),
        pmod(xxhash64(lit(seed), "doc_id", "text"), lit(n_slots)).alias("slot"),
        tokens.alias("n_tokens"),
        text_variant_hash().alias("variant"),
    )
    meta_col, plan_col, remaining_col = tmp_cols = [
        unique_column_name(stem, docs) for stem in ("own", "planned", "left")
    ]
    bucketed = docs.withColumn(meta_col, metadata)
    with Workspace() as workspace:
        slots = workspace.save(
            bucketed.select(f"{meta_col}.*")
            .groupBy("path", "slot")
            .agg(F.sum("n_tokens").alias("n_tokens"))
        )
        leaf_totals = workspace.save(
            slots.groupBy("path").agg(F.sum("n_tokens").alias("n_tokens"))
        )
        leaves = materialize(
            allocate_token_budgets(leaf_totals, levels, total_tokens, max_epochs),
            "leaves",
        )
        plan = materialize(_build_slot_plan(slots, leaves, seed), "slots")

    slot_keys = [col(f"{meta_col}.path"), col(f"{meta_col}.slot")]
    join_conditions = [
        slot_keys[0] == col(f"{plan_col}.path"),
        slot_keys[1] == col(f"{plan_col}.slot"),
    ]
    tokens = col(f"{meta_col}.n_tokens")
    whole_epochs = col(f"{plan_col}.whole_epochs")
    order = [
        xxhash64(lit(seed), whole_epochs, "doc_id"),
        "doc_id",
        col(f"{meta_col}.variant"),
    ]
    running_total = F.sum(tokens).over(
        Window.partitionBy(slot_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = bucketed.join(plan.select(struct("*").alias(plan_col)), join_conditions)
    with_remaining = joined.withColumn(
        remaining_col, col(f"{plan_col}.left") - running_total + tokens
    )
    n_epochs = when(tokens > 0, whole_epochs + (col(remaining_col) > 0).cast("int"))
    sampled = with_remaining.withColumn("epoch", explode(index_range(n_epochs)))
    tokens_taken = when(col("epoch") < whole_epochs, tokens).otherwise(
        least(tokens, col(remaining_col))
    )
    return Mixture(
        sampled.withColumns({"n_tokens": tokens, "tokens_taken": tokens_taken}).drop(
            *tmp_cols
        ),
        leaves,
    )
