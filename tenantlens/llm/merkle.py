"""Merkle manifests for datasets: a single root hash and an inclusion proof for each row.

Each source has its own tree, whose leaves are its rows ordered by id. The roots of these trees
(*subroots*) are the leaves of a top-level tree. A node is the SHA-256 of its children's hex hashes.

The base-``fanout`` digits of a leaf's rank encode its path. Grouping by all but the last digit
collects siblings into their parent as an array of structs. After a few levels, one row holds a
whole subtree (a *block*), and the block hashes become the leaves of the next tier. Proofs are built
top-down: each block's proof is unioned in as an extra row of its group, then extended to its
descendants with ``transform`` and explode. This needs no join, and no group exceeds one block
regardless of source size. Everything runs in the JVM, and only hashes and ids are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_insert,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tenantlens.functions.text import ColumnOrName, as_column, is_true
from tenantlens.llm.support.frames import materialize
from tenantlens.operators.joins import lookup, union_all
from tenantlens.operators.ordered import with_running_total
from tenantlens.session import checkpoint_dataframe

_PROOF_SCHEMA = "array<struct<position: int, siblings: array<string>>>"


@dataclass(frozen=True)
class TreeShape:
    """Children per node and tree levels nested per row. ``block_levels`` does not affect hashes."""

    fanout: int = 16
    block_levels: int = 3

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.block_levels < 1:
            raise ValueError(
                "A node needs room for two children, and a block for one level."
            )


def leaf_hash(*fields: ColumnOrName) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<text>``, or as ``-`` if it is null."""
    texts = [as_column(field).cast("string") for field in fields]
    length_prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


def build_merkle_manifest(
    docs: DataFrame,
    fields: Sequence[str],
    id_col: str = "doc_id",
    source_col: str = "source",
    note: Column | None = None,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Return the id, source, ``leaf`` hash, ``subroot``, ``root`` and ``proof`` for each input row.

    The leaf hash covers ``fields`` without truncation and distinguishes null from the empty string.
    A proof has one step per level from leaf to root: the node's ``position`` under its parent and
    its ``siblings`` in order. Sibling groups are hashed while a level has more than one node, so a
    trailing group of one is also hashed, and a source's only leaf is its subroot. ``note`` is an
    optional expression for a small per-row value, returned in a column of the same name.

    Null is treated as a separate source. Sources are sorted bytewise and rows by id, nulls first,
    with ties broken by leaf hash. Duplicate rows each get a leaf. Other columns are ignored, and
    empty input gives an empty manifest.
    """
    note_cols = [] if note is None else [note.alias("note")]
    leaves_df = docs.select(
        col(source_col).cast("string").alias("tree"),
        struct(
            col(id_col).alias("id"), leaf_hash(*fields).alias("hash"), *note_cols
        ).alias("node"),
    )
    source_tiers = _build_tiers(leaves_df, shape)
    subroots_df = source_tiers[-1].select(
        lit("").alias("tree"),
        struct(col("tree").alias("id"), "node.hash").alias("node"),
    )
    top_tiers = _build_tiers(subroots_df, shape)

    roots_col = struct(col("node.hash").alias("root")).alias("roots")
    root_df = top_tiers[-1].select(
        "tree", "rank", roots_col, array().cast(_PROOF_SCHEMA).alias("proof")
    )
    subroot_proofs_df = _build_proofs(top_tiers, root_df, shape).select(
        col("node.id").alias("tree"),
        lit(0).alias("rank"),
        struct(col("node.hash").alias("subroot"), "roots.root").alias("roots"),
        "proof",
    )
    return _build_proofs(source_tiers, subroot_proofs_df, shape).select(
        col("node.id").alias(id_col),
        col("tree").alias(source_col),
        col("node.hash").alias("leaf"),
        "roots.*",
        "proof",
        *(["node.note"] if note_cols else []),
    )


def root_from_proof(leaf: ColumnOrName, proof: ColumnOrName) -> Column:
    """Recompute the root from a leaf and its proof. Only the original leaf matches the manifest."""

    def hash_parent(node_hash: Column, step: Column) -> Column:
        return _digest(array_insert(step["siblings"], step["position"] + 1, node_hash))

    return aggregate(proof, as_column(leaf), hash_parent)


def verify_rows(
    docs: DataFrame,
    fields: Sequence[str],
    manifest: DataFrame,
    root: str,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return each input row's id, ``leaf`` hash and whether it is ``verified`` against ``root``.

    Only ``root`` needs to be trusted: a modified or inserted row fails verification, even with a
    forged manifest.
    """
    valid_leaves_df = (
        manifest.filter(root_from_proof("leaf", "proof") == root)
        .select("leaf")
        .distinct()
    )
    hashed_df = docs.select(id_col, leaf_hash(*fields).alias("leaf"))
    joined_df = lookup(
        hashed_df, valid_leaves_df.withColumn("verified", lit(True)), "leaf"
    )
    return joined_df.select(id_col, "leaf", is_true("verified").alias("verified"))


def _digest(hashes: Column) -> Column:
    return sha2(concat_ws("", hashes), 256)


def _build_tiers(leaves_df: DataFrame, shape: TreeShape) -> list[DataFrame]:
    """Build tiers of blocks from the leaves up, until each ``tree`` is reduced to one block."""
    leaves_df = materialize(
        leaves_df.withColumn("serial", monotonically_increasing_id())
    )
    sort_cols = ["node.id", "node.hash", "serial"]
    ranked_df = with_running_total(leaves_df, "rank", lit(1), ["tree"], sort_cols)
    tiers = [
        _roll_up_nodes(
            ranked_df.select("tree", (col("rank") - 1).alias("rank"), "node"), shape
        )
    ]
    while tiers[-1].agg(F.max("rank")).first()[0]:
        block_hashes_df = tiers[-1].withColumn("node", struct("node.hash"))
        tiers.append(_roll_up_nodes(block_hashes_df, shape))
    return tiers


def _roll_up_nodes(nodes_df: DataFrame, shape: TreeShape) -> DataFrame:
    """Aggregate nodes to one row per block (``rank`` and nested ``node``) in a single shuffle."""
    digit_cols = {
        f"digit_{level}": expr(f"rank div {shape.fanout**level} % {shape.fanout}")
        for level in range(shape.block_levels)
    }
    block_rank = expr(f"rank div {shape.fanout**shape.block_levels}")
    nodes_df = nodes_df.withColumns(digit_cols | {"rank": block_rank}).repartition(
        "tree", "rank"
    )

    path_cols = [*digit_cols, "rank"]
    for digit_col in digit_cols:
        path_cols.remove(digit_col)
        children = sort_array(collect_list(struct(digit_col, "node")))["node"]
        grouped_df = nodes_df.groupBy("tree", *path_cols).agg(
            children.alias("children")
        )
        # If the first sibling group of a level has only one node, that node is the root.
        is_complete = (sum(map(col, path_cols)) == 0) & (size("children") == 1)
        child_hashes = col("children.hash")
        parent_hash = (
            when(is_complete, child_hashes[0])
            .otherwise(_digest(child_hashes))
            .alias("hash")
        )
        parent = struct(parent_hash, is_complete.alias("is_complete"), "children")
        nodes_df = grouped_df.select("tree", *path_cols, parent.alias("node"))
    return checkpoint_dataframe(nodes_df)


def _build_proofs(
    tiers: Sequence[DataFrame], roots_df: DataFrame, shape: TreeShape
) -> DataFrame:
    """Return the leaves with ``proof`` and ``roots`` propagated down from each tree's root node."""
    nodes_df = roots_df
    for blocks_df in reversed(tiers):
        grouped = union_all([blocks_df, nodes_df.drop("node")]).groupBy("tree", "rank")
        nodes_df = grouped.agg(
            *(first(name, True).alias(name) for name in ("node", "roots", "proof"))
        )
        for _ in range(shape.block_levels):
            nodes_df = nodes_df.select(
                "tree", "roots", inline(_children_with_proofs(shape))
            )
    return nodes_df


def _children_with_proofs(shape: TreeShape) -> Column:
    """Return the children of ``node``, each with its rank and its step prepended to ``proof``."""

    def attach_proof(child: Column, position: Column) -> Column:
        siblings = F.filter("node.children.hash", lambda _, idx: idx != position)
        step = struct(position.alias("position"), siblings.alias("siblings"))
        extended_proof = concat(array(step), "proof")
        return struct(
            (col("rank") * shape.fanout + position).alias("rank"),
            child.alias("node"),
            when(col("node.is_complete"), col("proof"))
            .otherwise(extended_proof)
            .alias("proof"),
        )

    return transform("node.children", attach_proof)
