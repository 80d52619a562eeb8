"""Flatten the nested catalog into inventories and run catalog-level checks."""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    inline,
    lit,
    lower,
    posexplode,
    trim,
    when,
)

from tenantlens.functions.text import count_non_null_entries, normalize_case
from tenantlens.operators.joins import lookup
from tenantlens.operators.ranking import with_global_ranks

# Subscription status prefixes that indicate a successful delivery.
DELIVERED_STATUSES = ("Mail sent to", "File written")


def filter_items_by_type(catalog: DataFrame, type_name: str) -> DataFrame:
    """Return catalog items whose type exactly matches ``type_name``."""
    return catalog.where(col("type_name") == type_name)


def flatten_data_source_definitions(catalog: DataFrame) -> DataFrame:
    """Return one row per shared data source, with its ``path`` and flattened definition."""
    return filter_items_by_type(catalog, "DataSource").select("path", "data_source.*")


def explode_subscriptions(items: DataFrame) -> DataFrame:
    """Return one row per non-null ``subscription``, with its item ``path`` and 1-based position."""
    return (
        items.select("path", posexplode("subscriptions").alias("index", "subscription"))
        .where(col("subscription").isNotNull())
        .select("path", (col("index") + 1).alias("subscription_no"), "subscription")
    )


def flatten_subscriptions(items: DataFrame) -> DataFrame:
    """Flatten the output of ``explode_subscriptions`` and drop the delivery settings."""
    flattened = explode_subscriptions(items).select(
        "path", "subscription_no", "subscription.*"
    )
    return flattened.drop("parameter_values")


def explode_permissions(items: DataFrame, *columns: str) -> DataFrame:
    """Explode each item's own policies into one row per ``group_user_name`` and ``role_name``."""
    return (
        items.select(*columns, inline("policies"))
        .select(*columns, "group_user_name", explode("roles").alias("role_name"))
        .where(col("role_name").isNotNull())
    )


def build_inventories(catalog: DataFrame) -> dict[str, DataFrame]:
    """Build the five pre-migration inventories, keyed by name."""
    audit_columns = [
        "path",
        "name",
        "created_by",
        "creation_date",
        "modified_by",
        "modified_date",
    ]
    reports = filter_items_by_type(catalog, "Report")
    return {
        "folders": filter_items_by_type(catalog, "Folder").select(*audit_columns),
        "reports": reports.select(*audit_columns, "size_bytes"),
        "data_sources": flatten_data_source_definitions(catalog),
        "subscriptions": flatten_subscriptions(reports),
        "permissions": explode_permissions(
            catalog, "path", "type_name", "inherit_parent"
        ),
    }


def inventory_count_columns() -> dict[str, Column]:
    """Return expressions counting an item's rows in each inventory from ``build_inventories``."""
    type_name = col("type_name")
    zero = lit(0).cast("bigint")
    grant_count = aggregate(
        "policies",
        zero,
        lambda acc, policy: acc + count_non_null_entries(policy["roles"]),
    )
    counts = {
        "folders": when(type_name == "Folder", 1),
        "reports": when(type_name == "Report", 1),
        "data_sources": when(type_name == "DataSource", 1),
        "subscriptions": when(
            type_name == "Report", count_non_null_entries("subscriptions")
        ),
        "permissions": grant_count,
    }
    return {name: coalesce(count, zero) for name, count in counts.items()}


def is_delivery_failed() -> Column:
    """Return whether ``last_status`` lacks a success prefix, or null if the status is null."""
    status = lower("last_status")
    return ~reduce(
        or_, (status.startswith(prefix.lower()) for prefix in DELIVERED_STATUSES)
    )


def find_failed_subscriptions(catalog: DataFrame, cutoff: datetime) -> DataFrame:
    """Return subscriptions whose last run was after ``cutoff`` and failed."""
    recent = flatten_subscriptions(catalog).where(col("last_run_time") > cutoff)
    return recent.where(is_delivery_failed()).select(
        "path",
        "subscription_no",
        "subscription_id",
        "description",
        "last_status",
        "last_run_time",
    )


def rank_reports_by_subscriptions(catalog: DataFrame, cap: int) -> DataFrame:
    """Rank all reports by subscription count and flag those above ``cap``."""
    valid_subscriptions = F.filter(
        "subscriptions", lambda entry: entry["subscription_id"].isNotNull()
    )
    data_driven = F.filter(valid_subscriptions, lambda entry: entry["is_data_driven"])
    counts = filter_items_by_type(catalog, "Report").select(
        "path",
        count_non_null_entries(valid_subscriptions).alias("subscription_count"),
        count_non_null_entries(data_driven).alias("data_driven_count"),
    )
    flagged = counts.withColumn("over_cap", col("subscription_count") > cap)
    return with_global_ranks(flagged, load_rank="subscription_count")


def find_oversized_reports(catalog: DataFrame, max_bytes: int) -> DataFrame:
    """Return reports larger than ``max_bytes``, with their owner and refresh class."""
    oversized = filter_items_by_type(catalog, "Report").where(
        col("size_bytes") > max_bytes
    )
    return oversized.select("path", "created_by", "refresh_class", "size_bytes")


def ownerless_reports(catalog: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return reports whose owner is ``blank``, or ``unknown`` or ``disabled`` in the directory."""
    reports = filter_items_by_type(catalog, "Report").select(
        "path", "created_by", normalize_case(trim("created_by")).alias("user_email")
    )
    reason = (
        when(col("user_email") == "", "blank")
        .when(col("enabled").isNull(), "unknown")
        .when(~col("enabled"), "disabled")
    )
    classified = lookup(reports, accounts, "user_email").withColumn("reason", reason)
    return classified.where(col("reason").isNotNull()).select(
        "path", "created_by", "reason"
    )
