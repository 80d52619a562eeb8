"""Scheduled tenant collection: five current-state tables and two incremental history tables."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tenantlens.functions.times import days_before, utc, timestamp_text_between
from tenantlens.operators.incremental import detect_changed_days, purge_expired
from tenantlens.plans.activity.archive import ActivityArchive
from tenantlens.plans.activity.events import with_event_time
from tenantlens.plans.tenant import inventory, refreshables
from tenantlens.session import run_concurrently
from tenantlens.sources.outputs import OutputFolder
from tenantlens.sources.pages import extract_latest_records
from tenantlens.sources.stored import StoredTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CollectionRun:
    """A single collection run over the data fetched before ``as_of``.

    Each table is committed independently and each step is idempotent, so an interrupted run can
    be retried. The history and archive ingest every row exactly once, including late arrivals.
    """

    files: DataFrame
    activity: DataFrame
    out: OutputFolder
    as_of: datetime
    activity_days: int = 7
    retention_days: int = 0

    def run(self) -> dict[str, int]:
        """Update all seven tables and return their resulting row counts."""
        objects = inventory.build_current_inventory(self._fetched(self.files))
        steps = {
            source: partial(
                self._replace_source,
                source,
                inventory.filter_by_source(objects, source),
            )
            for source in inventory.SOURCES
        }
        steps["refreshables"] = self._refreshables
        steps["refreshables_history"] = self._history
        steps["activities"] = self._recent_activity
        steps["activities_archive"] = self._archive
        row_counts = run_concurrently(self.out.spark, steps)
        self.out.report(
            "tenant_collection_run", {"as_of": utc(self.as_of), **row_counts}
        )
        return row_counts

    def _refreshables(self) -> int:
        records = extract_latest_records(self._fetched(self.files), "refreshables")
        return self._replace_source(
            "refreshables", refreshables.flatten_snapshots(records)
        )

    def _recent_activity(self) -> int:
        start = days_before(self.as_of, self.activity_days)
        end = utc(self.as_of)
        recent_events = (
            self._fetched(self.activity)
            .where(timestamp_text_between("creation_time", start.date(), end.date()))
            .transform(with_event_time)
            .where((col("created_at") >= start) & (col("created_at") < end))
        )
        return self._replace("activities", recent_events)

    def _history(self) -> int:
        history = refreshables.get_history_table(self.out)
        pages = self.files.where(col("source") == "refreshables")
        new_pages, daily_stats = self._new_for(history, pages, "file_id")
        refreshables.append_snapshots(history, new_pages, consumed=daily_stats)
        return purge_expired(
            history, "snapshot_time", self.as_of, self.retention_days
        ).kept

    def _archive(self) -> int:
        archive = ActivityArchive(self.out)
        new_events, daily_stats = self._new_for(archive.table, self.activity, "row_id")
        archive.merge(new_events, consumed=daily_stats)
        return archive.purge(self.as_of, self.retention_days).kept

    def _replace_source(self, source: str, df: DataFrame) -> int:
        row_count = self._replace(source, df)
        if not row_count:
            logger.warning(
                "No usable %s pages before %s: the table is empty.", source, self.as_of
            )
        return row_count

    def _replace(self, name: str, df: DataFrame) -> int:
        return self.out.write_table(name, df).count()

    def _fetched(self, df: DataFrame) -> DataFrame:
        return df.where(col("fetched_at") < utc(self.as_of))

    def _new_for(
        self, table: StoredTable, df: DataFrame, key: str
    ) -> tuple[DataFrame, dict]:
        consumed = table.progress.get("consumed", {})
        return detect_changed_days(self._fetched(df), "fetched_at", key, consumed)
