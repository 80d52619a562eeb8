"""Entry points for the tenant's inventory and refresh counters."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json

from tenantlens.defaults import AS_OF, COLLECTION_RUNS
from tenantlens.functions.times import days_before, utc
from tenantlens.operators.incremental import purge_expired
from tenantlens.plans.activity.events import read_events
from tenantlens.plans.tenant import inventory, refreshables
from tenantlens.plans.tenant.collection import CollectionRun
from tenantlens.session import checkpoint_dataframe
from tenantlens.sources.layout import Layout
from tenantlens.sources.outputs import OutputFolder
from tenantlens.sources.pages import (
    filter_api_pages,
    summarize_pages,
    explode_records,
    unwrap_pages,
)
from tenantlens.sources.tables import literal_table, read_table


def tenant_collection_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: Sequence[datetime] = COLLECTION_RUNS,
    activity_days: int = 7,
    retention_days: int = 0,
) -> DataFrame:
    """Run the tenant collection for each ``as_of`` timestamp and return row counts per table.

    Pass one timestamp for a scheduled run, or several to backfill missed runs. The history and
    archive in ``out_dir`` persist across runs for ``retention_days``, or indefinitely if it is 0.
    """
    files = read_table(spark, data_dir, "landed_files")
    activity = read_table(spark, data_dir, "activity_events")
    out = OutputFolder(spark, out_dir)
    row_counts = []
    for run_time in sorted(map(utc, as_of)):
        run = CollectionRun(
            files, activity, out, run_time, activity_days, retention_days
        )
        row_counts += [
            (run_time.date(), table, count) for table, count in run.run().items()
        ]
    return literal_table(
        spark, row_counts, "as_of date, table_name string, row_count bigint"
    )


def landed_pages_unwrap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse landed API pages into records, quarantine unusable pages, and summarize every page.

    Records are stored as JSON strings to preserve nested structures and unknown fields.
    """
    files = read_table(spark, data_dir, "landed_files")
    pages = checkpoint_dataframe(unwrap_pages(files))
    out = OutputFolder(spark, out_dir)
    records = explode_records(pages).withColumn("record", to_json("record"))
    out.write_table("landed_records", records, Layout(partition_by=["source"]))
    page_summary = out.write_table("landed_pages", summarize_pages(pages))
    unusable = page_summary.where(col("outcome") != "ok").select(
        "file_id", "source", "outcome"
    )
    out.write_table(
        "quarantined_pages",
        filter_api_pages(files).join(unusable, ["file_id", "source"]),
    )
    return page_summary


def tenant_inventory_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the latest workspaces, items and capacities as CSV, then read the export back.

    Workspaces and capacities are also exported as nested JSON.
    """
    listings = inventory.get_latest_listings(
        read_table(spark, data_dir, "landed_files")
    )
    flat = inventory.flatten(listings)
    exports = {
        f"{source}.csv": inventory.filter_by_source(flat, source)
        for source in inventory.SOURCES
    }
    for source in ("workspaces", "capacities"):
        exports[f"{source}.json"] = inventory.filter_by_source(listings, source)
    out = OutputFolder(spark, out_dir)
    out.report("tenant_inventory_export", out.export_all(exports))
    return inventory.load_inventory(out)


def tenant_inventory_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count workspaces, items and capacities (all and active), by type and in total."""
    files = read_table(spark, data_dir, "landed_files")
    return inventory.count_objects_by_type(inventory.build_current_inventory(files))


def capacity_usage_overview(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize workspaces, items, 30-day usage and dormant workspaces per capacity."""
    objects = inventory.build_current_inventory(
        read_table(spark, data_dir, "landed_files")
    )
    return inventory.compute_capacity_usage(
        objects, read_events(spark, data_dir), days_before(as_of, 30)
    )


def refreshable_snapshot_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    retention_days: int = 90,
) -> DataFrame:
    """Append landed counter snapshots to the history, apply retention, and return the history.

    The latest snapshot is also written to its own table. A retention of 0 days keeps everything.
    """
    files = read_table(spark, data_dir, "landed_files")
    out = OutputFolder(spark, out_dir)
    out.write_table("refreshables_latest", refreshables.get_latest_snapshot(files))

    history = refreshables.get_history_table(out)
    initial_count = history.read().count() if history.exists else 0
    refreshables.append_snapshots(history, files)
    purge_result = purge_expired(history, "snapshot_time", as_of, retention_days)
    added_count = purge_result.purged + purge_result.kept - initial_count
    out.report(
        "refreshable_snapshot_history", {"added": added_count, **purge_result._asdict()}
    )
    return history.read().drop("snapshot_date")


def refreshable_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scheduled refresh load and failure rate per capacity from the latest counters."""
    files = read_table(spark, data_dir, "landed_files")
    return refreshables.compute_reliability(refreshables.get_latest_snapshot(files))


def refreshable_counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net change in each workspace's refresh and failure counters across snapshots."""
    files = read_table(spark, data_dir, "landed_files")
    return refreshables.compute_counter_deltas(refreshables.extract_snapshots(files))


def refreshable_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count refreshes and failures per refreshable between snapshots, handling counter resets."""
    files = read_table(spark, data_dir, "landed_files")
    return refreshables.compute_counter_growth(refreshables.extract_snapshots(files))
