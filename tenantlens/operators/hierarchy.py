"""Traversal of trees and dependency graphs of any depth, allowing cycles and dangling references.

Each iteration is a checkpointed join, which keeps query plans small and limits recomputation after
an executor failure to one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from tenantlens.operators.joins import lookup
from tenantlens.session import checkpoint_dataframe

# Checkpoint the union of visited BFS levels at this interval to keep the query plan small.
_LEVELS_PER_MERGE = 8


def find_nearest_anchor(nodes: DataFrame) -> DataFrame:
    """Find each node's nearest anchor ancestor, given (``node``, ``parent``, ``is_anchor``).

    Returns ``node``, ``anchor`` and the distance in ``steps``; an anchor maps to itself at 0 steps.
    Both are null if the path ends or cycles before reaching an anchor. Pointer jumping doubles the
    distance covered in each iteration, so a depth of 1,000 takes ten iterations.
    """
    is_anchor = col("is_anchor")
    pointers = nodes.select(
        "node",
        when(is_anchor, col("node")).otherwise(col("parent")).alias("target"),
        when(is_anchor, 0).otherwise(1).cast("bigint").alias("steps"),
        is_anchor.alias("arrived"),
    )
    # Iterate over internal nodes only; leaves are resolved in one final jump.
    targets = (
        pointers.where(~col("arrived")).select(col("target").alias("node")).distinct()
    )
    internal = checkpoint_dataframe(pointers.join(targets, "node", "left_semi"))
    prev_resolved = 0
    while True:
        is_pending = ~col("arrived") & col("target").isNotNull()
        num_resolved, num_pending = internal.agg(
            count_if("arrived"), count_if(is_pending)
        ).first()
        if not num_pending or num_resolved == prev_resolved:
            break
        internal = checkpoint_dataframe(_jump_pointers(internal, internal))
        prev_resolved = num_resolved
    return _jump_pointers(pointers, internal).select(
        "node",
        when(col("arrived"), col("target")).alias("anchor"),
        when(col("arrived"), col("steps")).cast("int").alias("steps"),
    )


def _jump_pointers(pointers: DataFrame, target_pointers: DataFrame) -> DataFrame:
    next_pointers = target_pointers.toDF(
        "target", "next_target", "next_steps", "next_arrived"
    )
    advanced = lookup(pointers.where(~col("arrived")), next_pointers, "target").select(
        "node",
        col("next_target").alias("target"),
        (col("steps") + col("next_steps")).alias("steps"),
        coalesce("next_arrived", lit(False)).alias("arrived"),
    )
    return pointers.where("arrived").unionByName(advanced)


def find_reachable_by_origin(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Find all other nodes reachable from each ``origin`` over directed edges (``tail``, ``head``).

    Returns ``origin``, ``node`` and the shortest path length in ``hops``, by breadth-first search.
    """
    start_nodes = origins.select("origin", col("origin").alias("node"))
    return _breadth_first_search(start_nodes, edges).where(col("hops") > 0)


def find_reachable_nodes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``nodes`` (one column of distinct values) plus every ``node`` reachable from them."""
    return _breadth_first_search(
        nodes.toDF("node").withColumn("origin", lit(0)), edges
    ).select("node")


def _breadth_first_search(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    edges = checkpoint_dataframe(edges)
    visited = frontier = start_nodes.withColumn("hops", lit(0))
    hops = 0
    while True:
        hops += 1
        frontier = checkpoint_dataframe(
            lookup(
                edges,
                frontier.select("origin", col("node").alias("tail")),
                "tail",
                "inner",
            )
            .select("origin", col("head").alias("node"))
            .distinct()
            .join(visited, ["origin", "node"], "left_anti")
            .withColumn("hops", lit(hops))
        )
        if frontier.isEmpty():
            return visited
        visited = visited.unionByName(frontier)
        if hops % _LEVELS_PER_MERGE == 0:
            visited = checkpoint_dataframe(visited)
