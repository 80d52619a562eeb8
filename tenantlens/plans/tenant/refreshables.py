"""Snapshots of the cumulative refresh counters.

The service only reports current values, so changes must be derived from snapshots.
"""

from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array_join, col, lag, to_date, when

from tenantlens.functions.text import decimal_number, is_true
from tenantlens.functions.times import readable_time
from tenantlens.operators.incremental import (
    append_new,
    collect_partition_values,
    exclude_purged,
)
from tenantlens.operators.measures import Measures, NestedAggregate, summarize
from tenantlens.sources.layout import Layout
from tenantlens.sources.outputs import OutputFolder
from tenantlens.sources.pages import (
    deduplicate_records,
    extract_latest_records,
    extract_records,
)
from tenantlens.sources.stored import StoredTable

REFRESHABLE_MEASURES = Measures(
    refreshables="count(*)",
    refresh_count="coalesce(sum(refresh_count), 0)",
    refresh_failures="coalesce(sum(refresh_failures), 0)",
    failure_rate="try_divide(coalesce(sum(refresh_failures), 0), sum(refresh_count))",
    mean_refreshes_per_day="avg(refreshes_per_day)",
    mean_duration_seconds="avg(average_duration)",
)

_LAST_MINUS_FIRST = (
    "coalesce(max_by({0}, snapshot_time), 0) - coalesce(min_by({0}, snapshot_time), 0)"
)

HISTORY_MEASURES = Measures(
    snapshot_rows=NestedAggregate("snapshot_time", "coalesce(sum({0}), 0)"),
    first_snapshot=NestedAggregate("snapshot_time", "min(snapshot_time)"),
    last_snapshot=NestedAggregate("snapshot_time", "max(snapshot_time)"),
    refresh_count_delta=NestedAggregate(
        "snapshot_time", _LAST_MINUS_FIRST, inner="sum(refresh_count)"
    ),
    failures_delta=NestedAggregate(
        "snapshot_time", _LAST_MINUS_FIRST, inner="sum(refresh_failures)"
    ),
)


def extract_snapshots(files: DataFrame) -> DataFrame:
    """Return one flattened row per landed snapshot and refreshable."""
    return flatten_snapshots(extract_records(files, "refreshables")).drop(
        "configured_by"
    )


def get_latest_snapshot(files: DataFrame) -> DataFrame:
    """Return the latest snapshot with at least one refreshable ID, including ``configured_by``."""
    return flatten_snapshots(
        extract_latest_records(files, "refreshables", identified_only=True)
    )


def flatten_snapshots(records: DataFrame) -> DataFrame:
    """Deduplicate, flatten and cast landed records. Each collector run is one snapshot."""
    return deduplicate_records(records, per_run=True).select(
        col("fetched_at").alias("snapshot_time"),
        "id",
        "name",
        "kind",
        readable_time("startTime").alias("start_time"),
        readable_time("endTime").alias("end_time"),
        decimal_number("refreshCount", "bigint").alias("refresh_count"),
        decimal_number("refreshFailures", "bigint").alias("refresh_failures"),
        decimal_number("averageDuration", "double").alias("average_duration"),
        decimal_number("medianDuration", "double").alias("median_duration"),
        decimal_number("refreshesPerDay", "double").alias("refreshes_per_day"),
        col("capacity.id").alias("capacity_id"),
        col("capacity.displayName").alias("capacity_name"),
        col("group.id").alias("workspace_id"),
        col("group.name").alias("workspace_name"),
        array_join("configuredBy", ";").alias("configured_by"),
    )


def get_history_table(out: OutputFolder) -> StoredTable:
    """Return the snapshot history table, partitioned by snapshot date."""
    layout = Layout(partition_by=["snapshot_date"], sort_by=["snapshot_time", "id"])
    return out.stored_table("refreshables_history", layout)


def append_snapshots(history: StoredTable, files: DataFrame, **progress: Any) -> None:
    """Append landed snapshot rows to the history, skipping rows already stored or purged."""
    pages = exclude_purged(
        history, files.where(col("source") == "refreshables"), "fetched_at"
    )
    partition_dates = collect_partition_values(pages, to_date("fetched_at"))
    snapshots = extract_snapshots(pages).withColumn(
        "snapshot_date", to_date("snapshot_time")
    )
    append_new(history, snapshots, ["snapshot_time", "id"], partition_dates, **progress)


def compute_reliability(snapshot: DataFrame) -> DataFrame:
    """Compute refresh load and failure rate per capacity for one snapshot."""
    return summarize(
        snapshot.fillna("", ["capacity_id"]), ["capacity_id"], REFRESHABLE_MEASURES
    )


def compute_counter_deltas(snapshots: DataFrame) -> DataFrame:
    """Compute the change in each workspace's counter totals from its first to its last snapshot."""
    return summarize(
        snapshots.fillna("", ["workspace_id"]), ["workspace_id"], HISTORY_MEASURES
    )


def compute_counter_growth(snapshots: DataFrame) -> DataFrame:
    """Count refreshes and failures between each refreshable's consecutive snapshots.

    A drop in ``refresh_count`` means the counters were reset to zero, so their current values are
    used as the increase.
    """
    # A refreshable has one row per snapshot, which keeps each window partition small.
    window = Window.partitionBy("id").orderBy("snapshot_time")
    was_reset = is_true(col("refresh_count") < lag("refresh_count").over(window))

    def compute_increase(counter: str) -> Column:
        delta = col(counter) - lag(counter).over(window)
        return when(was_reset, col(counter)).otherwise(delta)

    return snapshots.where(col("refresh_count").isNotNull()).select(
        "id",
        "snapshot_time",
        lag("snapshot_time").over(window).alias("previous_snapshot"),
        compute_increase("refresh_count").alias("new_refreshes"),
        compute_increase("refresh_failures").alias("new_failures"),
        was_reset.alias("was_reset"),
    )
