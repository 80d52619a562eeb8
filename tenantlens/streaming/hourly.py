"""Hourly metrics that stay correct with late-arriving and duplicate rows."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, date_trunc, to_date

from tenantlens.functions.times import hour_start
from tenantlens.operators.incremental import append_new, collect_partition_values
from tenantlens.operators.measures import summarize
from tenantlens.plans.api.calls import clean_calls
from tenantlens.plans.api.measures import CALL_MEASURES
from tenantlens.plans.refreshes.load import get_interactive_refreshes
from tenantlens.session import checkpoint_dataframe
from tenantlens.sources.layout import Layout
from tenantlens.sources.outputs import OutputFolder

_LAYOUT = Layout(partition_by=["period"], sort_by=["hour_start"])


class HourlyMetrics(ABC):
    """Stores deduplicated facts and recomputes metrics only for the hours a batch affects.

    An hour is published as soon as its first facts arrive and is updated whenever more follow.
    Both tables are partitioned by ``period``: daily for high volumes, weekly for low volumes.
    """

    def __init__(self, out: OutputFolder, name: str, key: str, period: str):
        self._key = key
        self._period = period
        self._facts = out.stored_table(f"{name}_facts", _LAYOUT)
        self.result = out.stored_table(name, _LAYOUT)

    @abstractmethod
    def facts_in(self, batch: DataFrame) -> DataFrame:
        """Extract the facts from a batch, one row per key, with an ``hour_start`` column."""

    @abstractmethod
    def measure(self, facts: DataFrame) -> DataFrame:
        """Aggregate all facts for a set of hours into the rows to publish."""

    def add(self, batch: DataFrame) -> None:
        """Append new facts and overwrite the metrics for the affected hours."""
        facts = self._with_period(self.facts_in(batch))
        # Safe to broadcast: one row per hour is under 9,000 rows a year, whatever the fact volume.
        hours = broadcast(
            checkpoint_dataframe(facts.select("period", "hour_start").distinct())
        )
        periods = collect_partition_values(hours, "period")

        def filter_to_affected_hours(df: DataFrame) -> DataFrame:
            return df.join(hours, "hour_start", "left_semi")

        append_new(self._facts, facts, [self._key], periods, filter_to_affected_hours)
        metrics = self._with_period(
            self.measure(filter_to_affected_hours(self._facts.read(periods)))
        )
        if self.result.exists:
            unaffected = self.result.read(periods).join(
                hours, "hour_start", "left_anti"
            )
            metrics = metrics.unionByName(unaffected)
        self.result.replace(metrics, periods)
        self._facts.compact()

    def read(self) -> DataFrame:
        """Return the metrics for all hours."""
        return self.result.read().drop("period")

    def _with_period(self, df: DataFrame) -> DataFrame:
        return df.withColumn("period", to_date(date_trunc(self._period, "hour_start")))


class HourlyCalls(HourlyMetrics):
    """Calls, errors, latency and distinct users per hour and application."""

    def __init__(self, out: OutputFolder):
        super().__init__(out, "gold_api_calls_hourly", key="call_id", period="day")

    def facts_in(self, batch: DataFrame) -> DataFrame:
        calls = clean_calls(
            batch, "call_time", "app_id", "user_id", "status_code", "duration_ms"
        )
        return calls.withColumn("hour_start", hour_start("call_time")).drop("call_time")

    def measure(self, facts: DataFrame) -> DataFrame:
        measures = CALL_MEASURES.pick(
            "calls",
            "errors",
            "avg_duration_ms",
            "distinct_users",
            p95_duration_ms="approx_p95_duration_ms",
        )
        return summarize(facts, ["hour_start", "app_id"], measures)


class RefreshRateAlerts(HourlyMetrics):
    """Flags the hours in which a user triggered more than ``limit`` interactive refreshes."""

    def __init__(self, out: OutputFolder, limit: int):
        super().__init__(out, "refresh_rate_alerts", key="log_entry_id", period="week")
        self._limit = limit

    def facts_in(self, batch: DataFrame) -> DataFrame:
        refreshes = get_interactive_refreshes(batch)
        return refreshes.select(
            "log_entry_id", "user_name", "time_start", "hour_start"
        ).distinct()

    def measure(self, facts: DataFrame) -> DataFrame:
        hourly_counts = facts.groupBy("user_name", "hour_start").agg(
            count("*").alias("refreshes"),
            F.min("time_start").alias("first_start"),
            F.max("time_start").alias("last_start"),
        )
        return hourly_counts.where(col("refreshes") > self._limit)
