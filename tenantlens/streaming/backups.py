"""Detect overdue backups from the server log stream.

A start event is matched only by its database's next backup event, and only if that is an end event.
The clock is the latest fetch time of any segment of any log, so an alert is raised even if the
backup's own log receives no further entries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    struct,
    unix_micros,
    when,
)

from tenantlens.functions.text import is_true
from tenantlens.functions.times import month_start, week_start
from tenantlens.operators.incremental import append_new, collect_partition_values
from tenantlens.operators.joins import lookup, union_all
from tenantlens.plans.servers.logs import (
    parse_backup_events,
    get_backup_starts,
    explode_log_lines,
    filter_log_segments,
)
from tenantlens.session import checkpoint_dataframe
from tenantlens.sources.layout import Layout
from tenantlens.sources.outputs import OutputFolder

# The time within which a backup should end.
BACKUP_TIMEOUT_MINUTES = 30

_DATABASE_KEY = ["path", "database_name"]
_EVENT_KEY = [*_DATABASE_KEY, "logged_at", "is_end"]
_START_KEY = [*_DATABASE_KEY, "started_at"]
_NOT_DUE = "not_due"


class OverdueBackups:
    """Maintains the overdue backup alert table, correcting it for arbitrarily late events.

    The table holds every start without an on-time end: those not yet due in a dedicated partition,
    and alerts partitioned by month. A batch reprocesses only the databases it contains, and only
    from its earliest event onward.
    """

    def __init__(self, out: OutputFolder, minutes: int = BACKUP_TIMEOUT_MINUTES):
        self._minutes = minutes
        self._events = out.stored_table(
            "backup_events", Layout(["week"], ["logged_at"])
        )
        self.result = out.stored_table("backup_overdue_alerts", Layout(["part"]))
        if (stored_minutes := self.result.progress.get("minutes", minutes)) != minutes:
            raise ValueError(
                f"{out.path} holds the alerts for a limit of {stored_minutes} minutes."
            )

    def add(self, batch: DataFrame) -> None:
        """Store a batch's events, re-evaluate the affected starts, and raise any alerts now due."""
        events = checkpoint_dataframe(
            parse_backup_events(explode_log_lines(batch)).distinct()
        )
        with_week = events.withColumn("week", week_start("logged_at"))
        append_new(
            self._events,
            with_week,
            _EVENT_KEY,
            collect_partition_values(with_week, "week"),
        )

        max_fetched_at = greatest(F.max(unix_micros("fetched_at")), lit(self._clock()))
        clock = filter_log_segments(batch).agg(max_fetched_at).first()[0]
        starts = checkpoint_dataframe(get_backup_starts(self._context_of(events)))
        is_on_time = col("ended") & (col("next_at") <= self._due_at())
        candidates = starts.where(~is_true(is_on_time))
        partitions = [_NOT_DUE]
        if self.result.exists:
            partitions += collect_partition_values(starts, month_start("started_at"))
            unaffected = (
                self.result.read(partitions)
                .drop("part")
                .join(starts, _START_KEY, "left_anti")
            )
            candidates = candidates.unionByName(unaffected)
        is_due = unix_micros(self._due_at()) < lit(clock)
        partition = when(is_due, month_start("started_at").cast("string")).otherwise(
            _NOT_DUE
        )
        candidates = candidates.withColumn("part", partition)
        self.result.replace(candidates, partitions, clock=clock, minutes=self._minutes)
        self._events.compact()

    def read(self) -> DataFrame:
        """Return the current alerts. One is retracted if its backup proves to have ended on time."""
        return (
            self.result.read()
            .where(col("part") != _NOT_DUE)
            .select(
                *_START_KEY,
                self._due_at().alias("due_at"),
                when(col("ended"), col("next_at")).alias("ended_at"),
                when(col("ended"), "ended_late").otherwise("no_end").alias("state"),
            )
        )

    def _clock(self) -> int | None:
        return self.result.progress.get("clock")

    def _due_at(self) -> Column:
        return col("started_at") + _interval(self._minutes)

    def _context_of(self, events: DataFrame) -> DataFrame:
        """Return each database's events from the earliest start whose next event may be new.

        If a new event falls between a start and its on-time end, that start is at most one timeout
        earlier. Any other affected start is already in the alert table.
        """
        since = (F.min("logged_at") - _interval(self._minutes)).alias("since")
        first_week = events.agg(since).select(week_start("since")).first()[0]
        affected_databases = events.groupBy(_DATABASE_KEY).agg(since)
        weeks = [
            week
            for week in self._events.partitions()
            if first_week and week >= str(first_week)
        ]
        context = lookup(
            self._events.read(weeks), affected_databases, _DATABASE_KEY, "inner"
        )
        context = context.where("logged_at >= since").select(_EVENT_KEY)
        if not self.result.exists:
            return context
        open_starts = lookup(
            self.result.read(), affected_databases, _DATABASE_KEY, "inner"
        ).where("started_at < since AND (next_at IS NULL OR next_at >= since)")
        return context.union(open_starts.select(*_START_KEY, lit(False)))


def find_unmatched_starts(
    files: DataFrame, minutes: int, watermark_delay: str
) -> DataFrame:
    """Emit each start without an on-time end once, using a watermarked stream-stream join.

    Starts are joined to the events that follow within the timeout. An unmatched start is emitted
    when the clock is ``watermark_delay`` past its due time, and is never retracted: events arriving
    later are dropped here and left to ``OverdueBackups``. So are events logged after their fetch
    time, which would otherwise advance the global watermark.
    """
    events = parse_backup_events(explode_log_lines(files), "fetched_at").where(
        "logged_at <= fetched_at"
    )
    # Spark's built-in input metric would count each file again every time the join reads it.
    observed_files = files.observe("files", count("*").alias("rows_read"))
    heartbeats = filter_log_segments(observed_files).select(
        col("fetched_at").alias("logged_at")
    )
    timeline = union_all([events.select(_EVENT_KEY), heartbeats]).withWatermark(
        "logged_at", watermark_delay
    )
    timeline = timeline.dropDuplicates(_EVENT_KEY)
    starts = timeline.where("NOT is_end").select(
        *_DATABASE_KEY, col("logged_at").alias("started_at")
    )
    next_events = timeline.toDF("next_path", "next_database", "next_at", "ended")

    started_at = col("started_at")
    due_at = col("started_at") + _interval(minutes)
    join_conditions = [
        expr("next_path = path AND next_database = database_name"),
        col("next_at") >= started_at,
        col("next_at") <= due_at,
        col("ended") | (col("next_at") != started_at),
    ]
    return (
        starts.join(next_events, join_conditions, "left")
        .select(*_START_KEY, struct(unix_micros("next_at"), "ended").alias("following"))
        .groupBy(_START_KEY)
        .agg(F.min("following").alias("next"))
        .where("next.ended IS NOT TRUE")
        .select(*_START_KEY, due_at.alias("due_at"))
    )


def _interval(minutes: int) -> Column:
    return expr(f"INTERVAL {minutes:d} MINUTES")
