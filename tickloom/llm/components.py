"""Connected components using alternating small-star and large-star steps (Kiveris et al., 2014).

Each step is an aggregation and a salted join, so no task has to hold a whole component or all of a node's neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    least,
    posexplode,
    when,
)

from tickloom.llm.frames import Workspace, salted_join


def _get_min_targets(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("target").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum target and connect its other targets to that minimum."""
    joined_df = salted_join(edges, _get_min_targets(edges), ["node"], ["target"])
    source = when(col("target") == col("lowest"), col("node")).otherwise(col("target"))
    return joined_df.select(source.alias("node"), col("lowest").alias("target"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's minimum target, if there is one."""
    next_hop_df = _get_min_targets(edges).withColumnRenamed("node", "target")
    joined_df = salted_join(edges, next_hop_df, ["target"], ["node"], "left")
    return joined_df.select("node", coalesce("lowest", "target").alias("target"))


def _check_star_violations(edges: DataFrame) -> tuple[bool, bool]:
    """Return whether any node has multiple out-edges and whether any target has one. If neither, edges form stars."""
    endpoints_df = edges.select(
        posexplode(array("target", "node")).alias("is_source", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.sum("is_source").alias("out"), F.min("is_source").alias("only_source")
    )
    has_branches, has_chains = degrees_df.agg(
        F.max(col("out") > 1), F.max(expr("out > 0 AND only_source = 0"))
    ).first()
    return bool(has_branches), bool(has_chains)


def connected_components(pairs_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` to its ``component``: the minimum ID reachable via the edges between columns ``a`` and ``b``.

    The minimum node of each component is omitted from the output. Edges are checkpointed after every step.
    """
    oriented_edges = pairs_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("target")
    )
    edges = oriented_edges.filter(col("node") != col("target"))
    while any(violations := _check_star_violations(edges)):
        for needs_step, step in zip(violations, (_small_star, _large_star)):
            if needs_step:
                edges = workspace.save(step(edges).distinct())
    return edges.withColumnRenamed("target", "component")
