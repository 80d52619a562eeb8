"""Workspaces, items and capacities, from the latest landed listing of each."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    expr,
    lit,
    lower,
    when,
)

from tenantlens.functions.text import is_non_empty, null_to_empty
from tenantlens.operators.joins import lookup, union_all
from tenantlens.operators.measures import Measures, summarize_with_total
from tenantlens.sources.formats import read_csv
from tenantlens.sources.outputs import OutputFolder
from tenantlens.sources.pages import deduplicate_records, extract_latest_records

SOURCES = ("workspaces", "items", "capacities")

# Flattened schema shared by all sources. Columns missing from a source's records are null.
FLAT_SCHEMA = """
    id string, name string, type string, state string, capacity_id string, workspace_id string,
    description string, sku string, region string, admins string
"""

INVENTORY_MEASURES = Measures(
    objects="count(*)",
    active_objects="count_if(lower(state) = 'active')",
    distinct_types="count(DISTINCT object_type)",
)


def get_latest_listings(files: DataFrame) -> DataFrame:
    """Return the latest usable listings, deduplicated, with ``source`` and the original fields."""
    records = deduplicate_records(extract_latest_records(files, *SOURCES))
    return records.drop("fetched_at", "file_id", "position")


def flatten(listings: DataFrame) -> DataFrame:
    """Flatten listings into ``source`` and the columns of ``FLAT_SCHEMA``."""
    return listings.select(
        "source",
        "id",
        expr("if(source = 'capacities', displayName, name)").alias("name"),
        "type",
        "state",
        col("capacityId").alias("capacity_id"),
        col("workspaceId").alias("workspace_id"),
        "description",
        "sku",
        "region",
        array_join("admins", ";").alias("admins"),
    )


def build_current_inventory(files: DataFrame) -> DataFrame:
    """Build the inventory from the latest listings."""
    return flatten(get_latest_listings(files))


def filter_by_source(objects: DataFrame, source: str) -> DataFrame:
    """Filter to one source and drop the ``source`` column."""
    return objects.where(col("source") == source).drop("source")


def load_inventory(out: OutputFolder) -> DataFrame:
    """Read an exported inventory. Fail on a missing file rather than report an empty tenant."""
    tables = []
    for source in SOURCES:
        df = read_csv(out.spark, out.location(f"{source}.csv"), FLAT_SCHEMA)
        tables.append(df.select(lit(source).alias("source"), "*"))
    return union_all(tables)


def with_object_type(inventory: DataFrame) -> DataFrame:
    """Add ``object_type``: the type, or the SKU for a capacity."""
    object_type = expr("if(source = 'capacities', sku, type)")
    return inventory.withColumn("object_type", null_to_empty(object_type))


def count_objects_by_type(inventory: DataFrame) -> DataFrame:
    """Count all objects and active objects by source and type, with a total for each source."""
    objects = with_object_type(inventory)
    return summarize_with_total(
        objects, ["object_type"], INVENTORY_MEASURES, within=["source"]
    )


def compute_capacity_usage(
    inventory: DataFrame, events: DataFrame, since: datetime
) -> DataFrame:
    """Count workspaces, items, events, users and dormant workspaces per capacity.

    Only events at or after ``since`` are included. A workspace with no such events is dormant.
    """
    workspaces = filter_by_source(inventory, "workspaces").select(
        col("id").alias("workspace_id"), lower("capacity_id").alias("capacity_key")
    )
    user = when(is_non_empty("user_id"), lower("user_id")).alias("user")
    grouped_events = events.where(col("created_at") >= since).groupBy(
        "workspace_id", user
    )
    workspace_stats = [
        workspaces.select("workspace_id", lit(1).alias("workspaces")),
        filter_by_source(inventory, "items")
        .groupBy("workspace_id")
        .agg(count("*").alias("items")),
        grouped_events.agg(count("*").alias("events")),
    ]
    used_workspaces = count_distinct(when(col("events") > 0, col("workspace_id")))
    metrics = {
        "workspaces": F.sum("workspaces"),
        "item_count": F.sum("items"),
        "events_30d": F.sum("events"),
        "users_30d": count_distinct("user"),
        "dormant_workspaces": F.sum("workspaces") - used_workspaces,
    }
    capacity_stats = (
        lookup(union_all(workspace_stats), workspaces, "workspace_id", "inner")
        .groupBy("capacity_key")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return (
        filter_by_source(inventory, "capacities")
        .withColumn("capacity_key", lower("id"))
        .join(capacity_stats, "capacity_key", "left")
        .select(col("id").alias("capacity_id"), "name", "sku", *metrics)
        .fillna(0)
    )
