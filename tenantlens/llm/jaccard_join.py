"""Exact Jaccard similarity self-join on word shingles, using adaptive multi-match prefix filtering.

Documents with identical shingle sets form an equivalence class, and each class is a node in the
join. Two nodes become a candidate pair when they share a prefix token. Candidates with as many
prefix matches as their prefix lengths require are then verified against their full sets.

A cluster of near-duplicates would generate a quadratic number of candidates. To avoid this, each
node is first compared with pivot nodes for its tokens, which connects most of a cluster in linear
work. After that, only nodes still in different components are paired. A candidate is skipped only
if its nodes are already connected.
"""

import math
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from tenantlens.llm.shingles import build_shingle_sets
from tenantlens.llm.support.blocks import BlockStore
from tenantlens.llm.support.components import find_component_roots
from tenantlens.llm.support.frames import pair_digest, materialize, text_or_empty
from tenantlens.operators.joins import lookup, union_all
from tenantlens.operators.sieve import possibly_in, with_bloom_filter_flag
from tenantlens.sources.tables import empty_table

# Pivot rounds repeat while the remaining candidate pairs per posting exceed this and keep halving.
_MAX_PAIRS_PER_POSTING = 8
_PAIRS_PER_CHUNK = 20_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings: shingle length (``n_words``) and minimum Jaccard similarity (``percent``).

    ``max_matches`` caps the prefix extension. ``tile`` is the approximate number of a token's nodes
    on each side of the pairing in one task. Neither affects the result.
    """

    n_words: int = 5
    percent: int = 80
    max_matches: int = 8
    tile: int = 500

    def __post_init__(self) -> None:
        if (
            min(self.n_words, self.max_matches, self.tile) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("Sizes must be positive, and percent within 1..100.")

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether sets of these sizes sharing ``overlap`` shingles meet the threshold."""
        return 100 * overlap.cast("long") >= self.percent * (
            size + other_size - overlap
        )


class JaccardJoinResult(NamedTuple):
    """The component memberships and verified links from a Jaccard join.

    Attributes:
        members: One row per input row, with its id, ``n_shingles``, ``component_id`` (the smallest
            id in its connected component), ``component_size`` and ``class_id`` (the smallest id
            with the same shingle set).
        links: Distinct verified class pairs, with ``class_id``, ``other_class_id`` and ``jaccard``.
            They span every component, and include all similar pairs if ``every_link`` is set.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    every_link: bool = False,
) -> JaccardJoinResult:
    """Group documents into connected components by the Jaccard similarity of their shingle sets.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``n_words`` words forms a single shingle; a null text or one with no words matches nothing.
    Texts are never truncated. Each row counts as a document, so duplicate rows match each other.
    Ids must be integers, and null ids sort last. Other columns are ignored, and empty input gives
    empty results.

    ``every_link`` also returns links between classes that are already connected. ``members`` is
    unaffected, but a cluster of n near-duplicates then costs O(n^2) pairs.
    """
    members, links = _run_jaccard_join(
        BlockStore(docs, id_col, text_col), config, every_link
    )
    return JaccardJoinResult(
        members.drop("row_key", "component").withColumnRenamed("id", id_col), links
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row with the smallest id per ``jaccard_join`` component, preserving all columns."""
    members, _ = _run_jaccard_join(
        BlockStore(docs, id_col, text_col), config, every_link=False
    )
    duplicate_keys = members.filter(col("component_size") > 1).select(
        "row_key", "component"
    )
    duplicate_keys = materialize(duplicate_keys.distinct())
    doc_id = col(id_col).cast("long")
    keyed_docs = docs.select(
        struct("*").alias("doc"),
        struct(doc_id.isNull(), doc_id).alias("rank"),
        pair_digest(doc_id, text_or_empty(text_col)).alias("row_key"),
    )
    keyed_docs = with_bloom_filter_flag(
        keyed_docs, duplicate_keys, "row_key", "suspect"
    )
    candidates = lookup(keyed_docs.filter("suspect"), duplicate_keys, "row_key")
    duplicate_groups = candidates.filter(col("component").isNotNull()).groupBy(
        "component"
    )
    deduplicated_parts = [
        keyed_docs.filter(~col("suspect")),
        candidates.filter(col("component").isNull()),
        duplicate_groups.agg(min_by("doc", "rank").alias("doc")),
    ]
    return union_all([part.select("doc") for part in deduplicated_parts]).select(
        "doc.*"
    )


def _run_jaccard_join(
    blocks: BlockStore, config: SimilarityConfig, every_link: bool
) -> JaccardJoinResult:
    shingle_sets = build_shingle_sets(
        blocks, config.n_words, config.percent, config.max_matches
    )
    shingle_sets = materialize(shingle_sets)
    fingerprinted = shingle_sets.filter(col("fingerprint").isNotNull())
    classes = fingerprinted.groupBy("fingerprint").agg(
        F.min("id").alias("class_id"),
        F.count("*").alias("copies"),
        *(
            any_value(name).alias(name)
            for name in ("size", "matches", "prefix", "shared")
        ),
    )
    node_columns = {"node": monotonically_increasing_id(), "n_shared": F.size("shared")}
    classes = materialize(classes.withColumns(node_columns))
    roots, links = _find_components(classes, config, every_link)

    class_components = _with_components(
        classes.select("node", "fingerprint", "class_id", "copies"), roots
    )
    components = class_components.groupBy("component").agg(
        F.min("class_id").alias("component_id"), F.sum("copies").alias("component_size")
    )
    clustered = lookup(
        fingerprinted, lookup(class_components, components, "component"), "fingerprint"
    )
    singletons = shingle_sets.filter(col("fingerprint").isNull()).withColumns(
        {"component_id": col("id"), "component_size": lit(1), "class_id": col("id")}
    )
    members = union_all([clustered, singletons]).select(
        "id",
        col("size").alias("n_shingles"),
        "component_id",
        "component_size",
        "class_id",
        "row_key",
        "component",
    )
    return JaccardJoinResult(members, links.drop("a", "b"))


def _find_components(
    classes: DataFrame, config: SimilarityConfig, every_link: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the component roots of all linked nodes, and the links verified to find them."""
    roots, verified_links = (
        empty_table(classes.sparkSession, "node long, root long"),
        [],
    )

    def verify_and_merge(roots: DataFrame, pairs: DataFrame) -> DataFrame:
        verified_links.append(_verify_candidates(pairs, classes, config))
        return find_component_roots(verified_links[-1].select("a", "b").union(roots))

    postings = materialize(_build_prefix_postings(classes, config))
    pair_budget = _MAX_PAIRS_PER_POSTING * postings.count()
    n_pairs = math.inf
    for attempt in count():
        if not every_link:
            roots = verify_and_merge(roots, _pivot_pairs(postings, attempt))
        postings, tokens = _find_cross_component_postings(
            _with_components(postings, roots)
        )
        pairs_per_token = col("nodes").cast("double") * col("outsiders")
        prev_n_pairs = n_pairs
        n_pairs = tokens.agg(F.sum(pairs_per_token)).first()[0] or 0
        if every_link or n_pairs <= pair_budget or 2 * n_pairs > prev_n_pairs:
            break
    if n_pairs or every_link:
        roots = verify_and_merge(
            roots, _generate_remaining_candidates(postings, tokens, config)
        )
    return roots, union_all(verified_links)


def _with_components(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = nodes.join(roots, "node", "left")
    return joined.withColumn("component", coalesce("root", "node")).drop("root")


def _build_prefix_postings(classes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build postings for the prefix tokens that could be a similar pair's first shared token.

    The overlap is then bounded by the node's remaining token count (``rest``), which must be enough
    to meet the threshold against the smallest set containing the token.
    """
    tokens = classes.select(
        "node", "size", "n_shared", posexplode("prefix").alias("at", "token")
    )
    tokens = tokens.select(
        "token", "node", "size", (col("n_shared") - col("at")).alias("rest")
    )
    tokens = tokens.filter(
        100 * col("rest").cast("long") >= config.percent * col("size")
    )
    token_stats = tokens.groupBy("token").agg(
        F.min("size").alias("least"), F.count("*").alias("nodes")
    )
    tokens = lookup(tokens, token_stats.filter(col("nodes") > 1), "token", "inner")
    can_match = config.reached(col("rest"), col("size"), col("least"))
    return (
        tokens.filter(can_match)
        .drop("least", "nodes")
        .withColumn("component", col("node"))
    )


def _pivot_pairs(postings: DataFrame, attempt: int) -> DataFrame:
    """Pair each node with the pivots of its rarest and most common tokens.

    On the first attempt, a token's pivot is the node with the fewest rarer tokens, which tends to
    be the original document of a cluster. Later attempts pick pivots pseudo-randomly by hash.
    """
    centrality = lit(0) if attempt else col("rest") / col("size")
    priority = struct(centrality, xxhash64("node", lit(attempt)))
    pivots = postings.groupBy("token").agg(
        max_by(struct("node", "component"), priority).alias("pivot")
    )
    cross_component = lookup(postings, pivots, "token").filter(
        "component != pivot.component"
    )
    pivot_nodes = array(max_by("pivot.node", "rest"), min_by("pivot.node", "rest"))
    pivots_by_node = cross_component.groupBy("node").agg(pivot_nodes.alias("pivots"))
    return pivots_by_node.select("node", explode("pivots").alias("other"))


def _find_cross_component_postings(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the postings and per-token statistics for tokens that span multiple components.

    The statistics are the node count (``nodes``), the largest component (``largest``) and the
    number of nodes outside that component (``outsiders``).
    """
    n_nodes = F.sum("count")
    largest_size = F.max("count")
    tokens = postings.groupBy("token", "component").count().groupBy("token")
    tokens = tokens.agg(
        n_nodes.alias("nodes"),
        max_by("component", "count").alias("largest"),
        (n_nodes - largest_size).alias("outsiders"),
    )
    tokens = materialize(tokens.filter(col("outsiders") > 0))
    return materialize(postings.join(tokens, "token", "left_semi")), tokens


def _generate_remaining_candidates(
    postings: DataFrame, tokens: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Generate all cross-component pairs that pass the positional filter, using a tiled join."""

    def count_tiles(size: str) -> Column:
        return ceil(col(size) / config.tile)

    def with_tile_keys(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.withColumns(
            {
                f"{side}_tile": pmod(xxhash64("node"), count_tiles(side)),
                f"{other_side}_tile": explode(
                    sequence(lit(0).cast("long"), count_tiles(other_side) - 1)
                ),
            }
        )

    postings_with_stats = lookup(postings, tokens, "token")
    outside_largest = with_tile_keys(
        postings_with_stats.filter("component != largest"), "outsiders", "nodes"
    ).alias("x")
    all_nodes = with_tile_keys(postings_with_stats, "nodes", "outsiders").alias("y")
    pairs = outside_largest.join(all_nodes, ["token", "outsiders_tile", "nodes_tile"])
    return (
        pairs.filter("y.component = y.largest OR x.component < y.component")
        .filter(config.reached(least("x.rest", "y.rest"), col("x.size"), col("y.size")))
        .select("x.node", col("y.node").alias("other"))
    )


def _verify_candidates(
    pairs: DataFrame, classes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs that meet the similarity threshold.

    Full sets are joined only for pairs with enough prefix matches. Sets are replicated per chunk of
    pairs to avoid skew, so that no single task receives all of a pivot's pairs.
    """

    def with_class_columns(pairs_df: DataFrame, *columns: str) -> DataFrame:
        chunk_nodes = pairs_df.select(
            "chunk", explode(array("a", "b")).alias("node")
        ).distinct()
        sets = possibly_in(
            classes.select("node", struct(*columns)), chunk_nodes, "node"
        )
        sets = chunk_nodes.join(sets, "node")
        with_first = pairs_df.join(sets.toDF("a", "chunk", "x"), ["a", "chunk"])
        return with_first.join(sets.toDF("b", "chunk", "y"), ["b", "chunk"])

    endpoints = least("node", "other").alias("a"), greatest("node", "other").alias("b")
    chunk = expr(f"monotonically_increasing_id() div {_PAIRS_PER_CHUNK}")
    pairs = materialize(pairs.select(*endpoints).distinct().withColumn("chunk", chunk))
    has_min_matches = F.size(array_intersect("x.prefix", "y.prefix")) >= least(
        "x.matches", "y.matches"
    )
    candidates = (
        with_class_columns(pairs, "matches", "prefix")
        .filter(has_min_matches)
        .select(pairs.columns)
    )

    pair_overlaps = with_class_columns(
        materialize(candidates), "class_id", "size", "shared"
    ).select(
        "a",
        "b",
        "x.class_id",
        col("y.class_id").alias("other_class_id"),
        "x.size",
        col("y.size").alias("other_size"),
        F.size(array_intersect("x.shared", "y.shared")).alias("overlap"),
    )
    overlap = col("overlap")
    size = col("size")
    other_size = col("other_size")
    links = materialize(pair_overlaps).filter(config.reached(overlap, size, other_size))
    jaccard = overlap / (size + other_size - overlap)
    return links.select(
        "a", "b", "class_id", "other_class_id", jaccard.alias("jaccard")
    )
