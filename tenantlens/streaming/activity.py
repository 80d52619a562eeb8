"""Consumers of the audit event stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, lower

from tenantlens.functions.text import is_non_empty, is_true, null_to_empty
from tenantlens.operators.keys import KeyIndex
from tenantlens.operators.timeline import Timeline
from tenantlens.plans.activity.archive import ActivityArchive
from tenantlens.plans.activity.events import (
    deduplicate_events,
    with_category,
    with_event_time,
)
from tenantlens.plans.activity.measures import (
    MOVING_AVERAGE_DAYS,
    SPIKE_FACTOR,
    is_spike,
)
from tenantlens.sources.outputs import OutputFolder


class ArchiveFeed:
    """Merges each micro-batch into the same archive that the batch jobs maintain."""

    def __init__(self, out: OutputFolder):
        self._archive = ActivityArchive(out)
        self.result = self._archive.table

    def add(self, batch: DataFrame) -> None:
        """Archive the batch's new events."""
        self._archive.merge(batch)


def events_once(events: DataFrame, watermark_delay: str) -> DataFrame:
    """Deduplicate an event stream by id within the watermark.

    Ids expire after ``watermark_delay``, so state stays bounded. Events behind the watermark are
    dropped, whether or not they are duplicates. Rows without an id, or without a parseable event
    time at or before their fetch time, are dropped and counted as ``unusable``. Among duplicates in
    one batch an arbitrary row is kept, whereas the archive keeps the first.
    """
    is_valid = is_non_empty("id") & (col("created_at") <= col("fetched_at"))
    return (
        with_event_time(events)
        .observe("events", count_if(~is_true(is_valid)).alias("unusable"))
        .where(is_valid)
        .withColumn("event_id", lower("id"))
        .withWatermark("created_at", watermark_delay)
        .dropDuplicatesWithinWatermark(["event_id"])
        .transform(with_category)
    )


class SpikeAlerts:
    """Flags days on which a capacity's event count far exceeds its trailing weekly average.

    Alerts are recomputed from the daily counts after every batch. An alert is raised as soon as a
    day exceeds the threshold, and retracted if late events raise the average of the preceding days.
    """

    def __init__(self, out: OutputFolder, factor: float = SPIKE_FACTOR):
        self._factor = factor
        self._seen = KeyIndex(out, "spike_events_seen", "event_id")
        self._counts = out.stored_table("capacity_daily_events")
        self.result = out.stored_table("spike_alerts")

    def add(self, batch: DataFrame) -> None:
        """Add new events to the daily counts and recompute the alerts for all days."""
        events = with_event_time(deduplicate_events(batch))
        capacity_id = null_to_empty("capacity_id").alias("capacity_id")
        self._seen.add_new(events.select("event_id", capacity_id, "event_date"))
        self._count_new_events()
        self._judge()
        self._seen.tidy()

    def _count_new_events(self) -> None:
        last_version = self._counts.progress.get("seen_version", 0)
        new_events = self._seen.added_since(last_version).where(
            col("event_date").isNotNull()
        )
        counts = new_events.select("capacity_id", "event_date", lit(1).alias("events"))
        if self._counts.exists:
            counts = counts.unionByName(self._counts.read())
        totals = counts.groupBy("capacity_id", "event_date").agg(
            F.sum("events").alias("events")
        )
        self._counts.replace(totals, seen_version=self._seen.table.version)

    def _judge(self) -> None:
        timeline = Timeline("event_date", ["capacity_id"])
        flagged_counts = self._counts.read().withColumns(
            {
                "moving_average": timeline.average("events", MOVING_AVERAGE_DAYS),
                "is_spike": is_spike(timeline, "events", self._factor),
            }
        )
        self.result.replace(flagged_counts.where("is_spike").drop("is_spike"))
