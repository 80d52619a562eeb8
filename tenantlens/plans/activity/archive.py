"""A cumulative archive that keeps audit events beyond the service's 30-day retention period."""

from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_trunc,
    expr,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from tenantlens.functions.text import is_non_empty
from tenantlens.functions.times import week_start
from tenantlens.operators.incremental import PurgeResult, purge_expired
from tenantlens.operators.keys import KeyIndex
from tenantlens.operators.sieve import possibly_in
from tenantlens.operators.slices import (
    insert_sorted,
    build_time_slice_layout,
    find_slice_partitions,
)
from tenantlens.plans.activity.events import with_event_time
from tenantlens.session import checkpoint_dataframe
from tenantlens.sources.outputs import OutputFolder


class ActivityArchive:
    """Deduplicated events sorted by creation time. Later duplicates never update an event.

    A duplicate can have any timestamp, so each load is checked against an index of all IDs ever
    archived. Purged IDs stay in the index to prevent re-ingestion. The index also stores each
    event's hour, which is used for partition pruning.
    """

    def __init__(self, out: OutputFolder):
        layout = build_time_slice_layout("event_date", "created_at")
        self.table = out.stored_table("activities_archive", layout)
        self._ids = KeyIndex(out, "activities_archive_ids", "event_id")

    def merge(self, df: DataFrame, **progress: Any) -> None:
        """Insert the first row of each event that has never been archived."""
        self._add(self._classified(df, lit(None).cast("date")), **progress)

    def merge_weekly_loads(self, df: DataFrame) -> DataFrame:
        """Merge one load per week of ``fetched_at`` and return reconciliation counts for each.

        Loads are merged in one pass, with the same result as merging them in order, oldest first.
        """
        rows_before = self.table.count()
        events = self._classified(df, week_start("fetched_at"))
        self._add(events)
        return _reconcile_loads(events, rows_before)

    def purge(self, as_of: datetime, retention_days: int) -> PurgeResult:
        """Delete events past the retention period, keeping those without a valid timestamp."""
        self._catch_up()
        return purge_expired(self.table, "created_at", as_of, retention_days)

    def find(self, df: DataFrame) -> DataFrame:
        """Return the distinct archived events that match an ``id`` in ``df``, ignoring case.

        Reads only the slices for those events' hours, plus any left unindexed by an interrupted
        run. This is read-only, so it can run concurrently with a merge.
        """
        ids_df = checkpoint_dataframe(df.select(_event_id()).dropna().distinct())
        slices = set(self.table.partitions(after_version=self._indexed_version))
        if self._ids.table.exists:
            slices |= find_slice_partitions(
                self.table, self._ids.known(ids_df, "created_hour"), "created_hour"
            )
        events = self.table.read(slices).drop("hours")
        matched_df = possibly_in(events, ids_df, "event_id").join(
            ids_df, "event_id", "left_semi"
        )
        return matched_df.select(events.columns)

    @property
    def _indexed_version(self) -> int:
        return self._ids.table.progress.get("archive_version", 0)

    def _classified(self, df: DataFrame, load_week: Column) -> DataFrame:
        """Return the ``first`` row, number of ``copies`` and status per load and event."""
        self._catch_up()
        events = df.groupBy(load_week.alias("load_week"), _event_id()).agg(
            count("*").alias("copies"),
            min_by(struct(*df.columns), "row_id").alias("first"),
        )
        seen_ids = self._ids.known(df.select(_event_id()))
        first_week = F.min("load_week").over(Window.partitionBy("event_id"))
        status = (
            when(col("event_id").isNull(), "without id")
            .when(col("was_seen") | (col("load_week") > first_week), "archived")
            .otherwise("new")
        )
        joined_df = events.join(
            seen_ids.withColumn("was_seen", lit(True)), "event_id", "left"
        )
        return checkpoint_dataframe(joined_df.withColumn("fate", status))

    def _add(self, events: DataFrame, **progress: Any) -> None:
        """Commit new events before indexing their IDs, so an interrupted run loses neither."""
        new_df = with_event_time(
            events.where(col("fate") == "new").select("first.*", "event_id")
        )
        insert_sorted(self.table, new_df, **progress)
        self.table.compact()
        self._index(new_df)

    def _catch_up(self) -> None:
        """Index any events that an interrupted run committed but did not index."""
        if self.table.partitions(after_version=self._indexed_version):
            self._index(self.table.read(after_version=self._indexed_version))

    def _index(self, events: DataFrame) -> None:
        hour = date_trunc("hour", "created_at").alias("created_hour")
        self._ids.add(
            events.select("event_id", hour), archive_version=self.table.version
        )
        self._ids.tidy()


def _event_id() -> Column:
    return when(is_non_empty("id"), lower("id")).alias("event_id")


def _reconcile_loads(events: DataFrame, rows_before: int) -> DataFrame:
    """Count each load's rows by outcome, tracking the archive size from ``rows_before``."""
    cumulative_added = F.sum("added").over(Window.orderBy("load_week"))
    return (
        events.groupBy("load_week")
        .agg(
            expr("sum(copies) AS rows_read"),
            expr("sum(if(fate = 'without id', copies, 0)) AS without_id"),
            expr("sum(if(fate = 'archived', copies, 0)) AS already_archived"),
            expr("sum(if(fate = 'new', copies - 1, 0)) AS repeated_in_load"),
            expr("count_if(fate = 'new') AS added"),
        )
        .withColumn("rows_before", rows_before + cumulative_added - col("added"))
        .withColumn("rows_after", col("rows_before") + col("added"))
    )
