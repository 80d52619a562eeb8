"""Periodic report server reviews that identify permissions to revoke and content to archive."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lower, when, zeroifnull

from tenantlens.operators.hierarchy import find_reachable_nodes
from tenantlens.operators.joins import lookup
from tenantlens.plans.reportserver.executions import filter_renders
from tenantlens.plans.reportserver.lineage import (
    resolve_permission_sources,
    get_explicit_grants,
    resolve_direct_dependencies,
)
from tenantlens.session import checkpoint_dataframe

READ_ONLY_ROLE = "browser"


def access_review(
    catalog: DataFrame, accounts: DataFrame, executions: DataFrame
) -> DataFrame:
    """Return each grant with the number of items it covers, its account state and its run count.

    A principal without ``@`` is a group. Group membership is unknown, so its run count is null.
    """
    permission_sources = resolve_permission_sources(catalog).where(
        col("governing_path").isNotNull()
    )
    permission_sources = checkpoint_dataframe(
        permission_sources.select("path", "governing_path").toDF("item_path", "path")
    )
    item_counts = permission_sources.groupBy("path").agg(
        count("*").alias("items_reached")
    )
    run_counts = executions.groupBy(
        "item_path", lower("user_name").alias("principal")
    ).count()
    run_counts = lookup(run_counts, permission_sources, "item_path", "inner")
    run_counts = run_counts.groupBy("path", "principal").agg(
        F.sum("count").alias("runs")
    )

    grants = get_explicit_grants(catalog).select(
        "path",
        lower("group_user_name").alias("principal"),
        lower("role_name").alias("role_name"),
    )
    grants = lookup(grants.distinct(), item_counts, "path")
    grants = lookup(
        grants, accounts.withColumnRenamed("user_email", "principal"), "principal"
    )
    is_group = ~col("principal").contains("@")
    account_state = (
        when(is_group, "group")
        .when(col("enabled").isNull(), "unknown")
        .when(col("enabled"), "enabled")
        .otherwise("disabled")
    )
    return grants.join(run_counts, ["path", "principal"], "left").select(
        "path",
        "principal",
        "role_name",
        "items_reached",
        account_state.alias("account_state"),
        when(~is_group, zeroifnull("runs")).alias("runs"),
        (col("role_name") != READ_ONLY_ROLE).alias("beyond_read"),
    )


def classify_content_usage(
    catalog: DataFrame, executions: DataFrame, idle_since: datetime
) -> DataFrame:
    """Classify each item as ``live``, ``needed`` or ``unused``, with its owner and last render.

    An item is live if it was created or rendered at or after ``idle_since``. Its parent folders
    and transitive dependencies are needed, so archiving all unused items breaks no remaining item.
    """
    renders_by_path = filter_renders(executions).groupBy(col("item_path").alias("path"))
    items = catalog.select(
        "path", "type_name", "size_bytes", "created_by", "creation_date"
    )
    items = items.join(
        renders_by_path.agg(F.max("time_start").alias("last_render")), "path", "left"
    )
    items = checkpoint_dataframe(items)
    is_live = greatest("last_render", "creation_date") >= idle_since

    dependencies = resolve_direct_dependencies(catalog).union(
        catalog.select("path", "parent_path").dropna()
    )
    reachable_nodes = find_reachable_nodes(
        items.where(is_live).select("path"), dependencies.toDF("tail", "head")
    )
    state = (
        when(is_live, "live")
        .when(col("node").isNotNull(), "needed")
        .otherwise("unused")
    )
    return items.join(reachable_nodes, col("path") == col("node"), "left").select(
        "path",
        "type_name",
        "size_bytes",
        "last_render",
        state.alias("state"),
        "created_by",
    )
