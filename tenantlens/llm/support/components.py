"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tenantlens.llm.support.frames import materialize
from tenantlens.operators.joins import lookup


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the ``(a, b)`` edges to ``root``, the minimum node in its component.

    Roots have no row of their own. Iterations never add edges, and their number is logarithmic in
    the component size. A node's neighbours are only aggregated, never collected into a list.
    """
    links_df = edges.filter(col("a") != col("b"))
    links_df = links_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    while not _is_star_forest(links_df):
        links_df = materialize(_small_star(materialize(_large_star(links_df))))
    return links_df


def _is_star_forest(links_df: DataFrame) -> bool:
    """Check that every node pointing to a root has no other edge."""
    endpoints_df = links_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, points)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        (bool_or("points") & (count("*") > 1)).alias("tangled")
    )
    return nodes_df.filter("tangled").count() == 0


def _large_star(links_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = links_df.groupBy("node").agg(F.min("root").alias("lowest"))
    joined_df = lookup(
        links_df, min_neighbour_df.withColumnRenamed("node", "root"), "root"
    )
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(links_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = links_df.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = lookup(links_df, min_neighbour_df, "node")
    return joined_df.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()
