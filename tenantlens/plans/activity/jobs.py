"""Entry points for the audit events of the analytics service."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tenantlens.defaults import AS_OF
from tenantlens.functions.text import normalize_case, null_to_empty
from tenantlens.functions.times import days_before, timestamp_text_between
from tenantlens.operators.calendars import build_date_dimension
from tenantlens.operators.incremental import split_loads_by_arrival
from tenantlens.operators.joins import union_all
from tenantlens.operators.ranking import get_top_value_counts
from tenantlens.plans.activity import access, conflicts, connections, usage
from tenantlens.plans.activity.archive import ActivityArchive
from tenantlens.plans.activity.events import (
    MODEL_COLUMNS,
    read_events,
    build_reporting_table,
    with_event_time,
)
from tenantlens.plans.activity.measures import SPIKE_FACTOR
from tenantlens.plans.directory import dimensions
from tenantlens.session import checkpoint_dataframe
from tenantlens.sources import schemas
from tenantlens.sources.formats import read_csv
from tenantlens.sources.layout import Layout
from tenantlens.sources.outputs import OutputFolder
from tenantlens.sources.tables import literal_table, read_table

# The service retains audit events for this many days, which limits the lookback of any extract.
MAX_DAYS_BACK = 30


def activity_archive_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, commits: int = 3
) -> DataFrame:
    """Merge weekly loads of audit events into the archive and return row counts for each load.

    The backlog is committed in up to ``commits`` batches, oldest first, so an interrupted run
    keeps the batches already committed.
    """
    archive = ActivityArchive(OutputFolder(spark, out_dir))
    rows = read_table(spark, data_dir, "activity_events")
    batches = split_loads_by_arrival(rows, "fetched_at", "week", commits)
    return union_all([archive.merge_weekly_loads(batch) for batch in batches])


def activity_archive_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    retention_days: int = 90,
) -> DataFrame:
    """Purge expired events from the archive in ``out_dir`` and return the retained events.

    If there is no archive yet, it is first built from the input.
    """
    output = OutputFolder(spark, out_dir)
    archive = _get_or_build_archive(output, data_dir)
    output.report(
        "activity_archive_retention", archive.purge(as_of, retention_days)._asdict()
    )
    retained = archive.table.read()
    return retained.select(
        "row_id", "id", "creation_time", "created_at", "operation", "user_id"
    )


def activity_archive_lookup(
    spark: SparkSession, out_dir: str, ids: Sequence[str]
) -> DataFrame:
    """Look up events by ID in the archive in ``out_dir``, scanning only the matching hours."""
    lookup_ids = literal_table(spark, [(event_id,) for event_id in ids], "id string")
    return ActivityArchive(OutputFolder(spark, out_dir)).find(lookup_ids)


def activity_archive_conflicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the fields where input rows conflict with the events archived in ``out_dir``.

    If there is no archive yet, it is first built from the input.
    """
    archive = _get_or_build_archive(OutputFolder(spark, out_dir), data_dir)
    rows = read_table(spark, data_dir, "activity_events")
    return conflicts.find_conflicts(rows, archive.find(rows))


def activity_events_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    days_back: int = 7,
) -> DataFrame:
    """Export the last ``days_back`` complete days to a semicolon-separated file, sorted by time.

    The run report lists the top operations and users. The result is read back from the file.
    """
    _validate_days_back(days_back)
    start_date = days_before(as_of, days_back).date()
    end_date = days_before(as_of, 1).date()
    rows = (
        read_table(spark, data_dir, "activity_events")
        .where(timestamp_text_between("creation_time", start_date, end_date))
        .orderBy("creation_time", "row_id")
        .select(StructType.fromDDL(schemas.ACTIVITY_FILE).names)
    )
    output = OutputFolder(spark, out_dir)
    metrics = {
        "events": output.export("activity_events.csv", rows, separator=";"),
        "top_operations": get_top_value_counts(rows, null_to_empty("operation"), 10),
        "top_users": get_top_value_counts(rows, normalize_case("user_id"), 10),
    }
    output.report("activity_events_export", metrics)

    exported = read_csv(
        spark, output.location("activity_events.csv"), schemas.ACTIVITY_FILE, ";"
    )
    return with_event_time(exported.fillna("")).select(
        col("event_date").alias("slice_date"),
        "id",
        "created_at",
        "operation",
        "user_id",
        "user_type",
        "item_name",
        "workspace_name",
        "dataset_name",
        "report_name",
        "user_agent",
        "is_success",
    )


def activity_model_load(
    spark: SparkSession,
    archive_csv: str,
    out_dir: str | None = None,
    language: str = "en",
) -> DataFrame:
    """Load archived events from a semicolon-separated file into the reporting tables.

    Writes the event fact table and a contiguous date dimension. Day names use ``language``.
    """
    archived = read_csv(spark, archive_csv, schemas.ACTIVITY_FILE, separator=";")
    output = OutputFolder(spark, out_dir)
    events = output.write_table(
        "fact_activity",
        build_reporting_table(archived, language),
        Layout(sort_by=["created_at"]),
    )
    output.write_table(
        "dim_activity_date",
        build_date_dimension(events, "date_key").drop("in_data_range"),
    )
    return events.select(*MODEL_COLUMNS)


def connection_audit_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    end_date: date = AS_OF.date(),
    days_back: int = MAX_DAYS_BACK,
) -> DataFrame:
    """Export gateway, data source and connection events as CSV, if there are any."""
    events = checkpoint_dataframe(
        _read_connection_events(spark, data_dir, end_date, days_back)
    )
    output = OutputFolder(spark, out_dir)
    files = {} if events.isEmpty() else {"connection_audit.csv": events}
    output.report("connection_audit_export", output.export_all(files))
    return events


def connection_audit_summary(
    spark: SparkSession,
    data_dir: str,
    end_date: date = AS_OF.date(),
    days_back: int = MAX_DAYS_BACK,
) -> DataFrame:
    """Summarize gateway, data source and connection events by user and by activity."""
    return connections.build_audit_summary(
        _read_connection_events(spark, data_dir, end_date, days_back)
    )


def connection_audit_pairs(
    spark: SparkSession,
    data_dir: str,
    end_date: date = AS_OF.date(),
    days_back: int = MAX_DAYS_BACK,
) -> DataFrame:
    """Return the connection audit with one row per activity and user, to keep row size bounded."""
    return connections.summarize_activities_by_user(
        _read_connection_events(spark, data_dir, end_date, days_back)
    )


def activity_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize events, users and success rate by operation category."""
    return usage.summarize_by_category(read_events(spark, data_dir))


def activity_measures_by_workspace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage and reliability measures per workspace, with a grand total."""
    return usage.summarize_by_workspace(read_events(spark, data_dir))


def activity_measures_under_slicers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity measures with day, category, user type and outcome applied as slicers."""
    return usage.compute_slicer_measures(read_events(spark, data_dir))


def activity_automation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of activity from service principals and other automation."""
    return usage.compute_automation_share(read_events(spark, data_dir))


def activity_daily_spikes(
    spark: SparkSession, data_dir: str, factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Compare daily activity with the previous day and the moving average, and flag spikes."""
    return usage.detect_daily_spikes(read_events(spark, data_dir), factor)


def activity_top_consumers(
    spark: SparkSession, data_dir: str, top: int = 10, top_operations: int = 20
) -> DataFrame:
    """Rank the most active users, service principals, workspaces, datasets and operations."""
    return usage.rank_top_consumers(read_events(spark, data_dir), top, top_operations)


def activity_hour_weekday_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the activity heat map by hour and weekday."""
    return usage.build_hour_weekday_matrix(read_events(spark, data_dir))


def activity_workspace_capacity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize activity by workspace and capacity, with subtotals and a grand total."""
    return usage.build_workspace_capacity_matrix(read_events(spark, data_dir))


def activity_dataset_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures by dataset and week, including the refresh failure rate."""
    return usage.summarize_dataset_failures(read_events(spark, data_dir))


def activity_rolling_periods(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize activity per capacity over the last 7, 30 and 90 days and over all time."""
    return usage.summarize_rolling_periods(read_events(spark, data_dir), as_of)


def activity_export_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exports by user and report, and show whether each account is still enabled."""
    accounts = dimensions.get_accounts(read_table(spark, data_dir, "directory_objects"))
    return access.summarize_exports(read_events(spark, data_dir), accounts)


def role_access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize active members, accesses and datasets accessed by data access role and month."""
    members = dimensions.get_role_members(
        read_table(spark, data_dir, "directory_objects")
    )
    return access.count_accesses_by_role(read_events(spark, data_dir), members)


def _get_or_build_archive(out: OutputFolder, data_dir: str) -> ActivityArchive:
    archive = ActivityArchive(out)
    if not archive.table.exists:
        archive.merge(read_table(out.spark, data_dir, "activity_events"))
    return archive


def _read_connection_events(
    spark: SparkSession, data_dir: str, end_date: date, days_back: int
) -> DataFrame:
    _validate_days_back(days_back)
    start_date = end_date - timedelta(days=days_back)
    return connections.filter_connection_events(
        read_events(spark, data_dir), start_date, end_date
    )


def _validate_days_back(days_back: int) -> None:
    if not 1 <= days_back <= MAX_DAYS_BACK:
        raise ValueError(
            f"days_back must be from 1 to {MAX_DAYS_BACK}, got {days_back}."
        )
