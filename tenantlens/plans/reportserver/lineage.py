"""Catalog lineage: permission inheritance through folders and data dependencies via ``uses``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    explode_outer,
    lower,
    transform,
    when,
)

from tenantlens.functions.text import (
    count_non_null_entries,
    is_non_empty,
    is_true,
    concat_sorted_distinct,
)
from tenantlens.operators.hierarchy import find_nearest_anchor, find_reachable_by_origin
from tenantlens.operators.joins import lookup
from tenantlens.plans.reportserver.catalog import (
    filter_items_by_type,
    explode_permissions,
)


def resolve_effective_permissions(catalog: DataFrame) -> DataFrame:
    """Resolve each item's role assignments from the nearest non-inheriting item at or above it.

    An item with no permission source, or whose source has no grants, gets one row with empty
    principal and role names.
    """
    grants = (
        get_explicit_grants(catalog)
        .withColumnRenamed("path", "governing_path")
        .distinct()
    )
    return (
        lookup(resolve_permission_sources(catalog), grants, "governing_path")
        .fillna("", ["group_user_name", "role_name"])
        .select("path", "group_user_name", "role_name", "governing_path", "levels_up")
    )


def resolve_permission_sources(catalog: DataFrame) -> DataFrame:
    """Return each item's permission source (``governing_path``) and distance (``levels_up``)."""
    nodes = catalog.select("path", "parent_path", ~is_true("inherit_parent"))
    permission_sources = find_nearest_anchor(nodes.toDF("node", "parent", "is_anchor"))
    return permission_sources.toDF("path", "governing_path", "levels_up")


def get_explicit_grants(catalog: DataFrame) -> DataFrame:
    """Return the principals and roles granted on non-inheriting items, without deduplicating."""
    grants = explode_permissions(catalog.where(~is_true("inherit_parent")), "path")
    return grants.where(is_non_empty("group_user_name") & is_non_empty("role_name"))


def resolve_direct_dependencies(catalog: DataFrame) -> DataFrame:
    """Return each item's ``path`` paired with the ``used_path`` of each direct dependency."""
    canonical_paths = catalog.select(
        lower("path").alias("used"), col("path").alias("used_path")
    )
    return lookup(
        _explode_referenced_paths(catalog), canonical_paths, "used", "inner"
    ).select("path", "used_path")


def check_references(catalog: DataFrame) -> DataFrame:
    """Count each report's shared data source references and list its broken references."""
    targets = catalog.groupBy(lower("path").alias("used")).agg(
        bool_or(col("type_name") == "DataSource").alias("is_data_source")
    )
    broken_path = when(col("is_data_source").isNull(), col("used"))
    return (
        lookup(
            _explode_referenced_paths(filter_items_by_type(catalog, "Report")),
            targets,
            "used",
        )
        .groupBy("path")
        .agg(
            count("used").alias("reference_count"),
            count_if("is_data_source").alias("data_source_references"),
            count(broken_path).alias("broken_count"),
            concat_sorted_distinct(broken_path, " | ").alias("broken_paths"),
        )
        .withColumn("rebind", col("data_source_references") > 0)
    )


def find_data_source_dependents(catalog: DataFrame) -> DataFrame:
    """Return each data source's transitive dependents, with shortest path length in ``hops``."""
    sources = filter_items_by_type(catalog, "DataSource").select(
        col("path").alias("origin")
    )
    dependents = find_reachable_by_origin(
        sources, resolve_direct_dependencies(catalog).toDF("head", "tail")
    )
    item_details = catalog.select(
        col("path").alias("item_path"),
        "type_name",
        count_non_null_entries("subscriptions").alias("subscription_count"),
    )
    return lookup(
        dependents.toDF("source_path", "item_path", "hops"),
        item_details,
        "item_path",
        "inner",
    )


def _explode_referenced_paths(items: DataFrame) -> DataFrame:
    """Explode each item's distinct lowercased references, emitting null if it has none."""
    referenced_paths = array_distinct(
        transform(array_compact("uses"), lambda path: lower(path))
    )
    return items.select("path", explode_outer(referenced_paths).alias("used"))
