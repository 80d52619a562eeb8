"""Refresh load metrics: hourly volume, per-user volume, concurrency and duration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    expr,
    lit,
    lower,
    try_divide,
    when,
)

from tenantlens.functions.text import is_non_empty, null_to_empty
from tenantlens.functions.times import (
    MICROS_PER_SECOND,
    hour_start,
    micros_between,
    week_start,
)
from tenantlens.operators.intervals import compute_concurrency
from tenantlens.operators.measures import Percentile, summarize
from tenantlens.operators.ranking import get_top_n_per_group
from tenantlens.plans.reportserver.executions import IS_FAILED


def filter_data_refreshes(executions: DataFrame) -> DataFrame:
    """Return only data refresh executions."""
    return executions.where(col("item_action") == "DataRefresh")


def get_interactive_refreshes(executions: DataFrame) -> DataFrame:
    """Return interactive refreshes by named users, with lowercased names and the start hour."""
    return (
        filter_data_refreshes(executions)
        .where((col("request_type") == "Interactive") & is_non_empty("user_name"))
        .withColumns(
            {"user_name": lower("user_name"), "hour_start": hour_start("time_start")}
        )
    )


def rank_top_interactive_users(executions: DataFrame, top_n: int) -> DataFrame:
    """Return each week's top users by interactive refreshes, with their peak per clock hour."""
    keys = ["week_start", "user_name"]
    refreshes = get_interactive_refreshes(executions).withColumn(
        "week_start", week_start("time_start")
    )
    weekly_counts = (
        refreshes.groupBy(*keys, "hour_start")
        .count()
        .groupBy(*keys)
        .agg(F.sum("count").alias("refreshes"), F.max("count").alias("peak_per_hour"))
    )
    report_counts = summarize(
        refreshes, keys, {"reports": "count(DISTINCT nullif(item_path, ''))"}
    )
    return (
        get_top_n_per_group(
            weekly_counts, ["week_start"], [desc("refreshes"), "user_name"], top_n
        )
        .join(report_counts, keys)
        .select(
            "week_start",
            "position",
            "user_name",
            "refreshes",
            "reports",
            "peak_per_hour",
        )
    )


def summarize_hourly_load(executions: DataFrame, top_n: int) -> DataFrame:
    """Return the most refreshed reports per start hour, with their share of the hourly total."""
    per_report = (
        filter_data_refreshes(executions)
        .withColumns(
            {
                "hour_start": hour_start("time_start"),
                "item_path": null_to_empty("item_path"),
            }
        )
        .groupBy("hour_start", "item_path")
        .agg(count("*").alias("refreshes"))
    )
    totals = per_report.groupBy("hour_start").agg(
        F.sum("refreshes").alias("hour_total")
    )
    return (
        get_top_n_per_group(
            per_report, ["hour_start"], [desc("refreshes"), "item_path"], top_n
        )
        .join(totals, "hour_start")
        .select("hour_start", "position", "item_path", "refreshes", "hour_total")
        .withColumn("hour_share", col("refreshes") / col("hour_total"))
    )


def compute_peak_concurrency(
    executions: DataFrame, limit: int, headroom_percent: int
) -> DataFrame:
    """Compute the peak number of concurrent refreshes per data source and server-wide."""
    refreshes_by_scope = (
        filter_data_refreshes(executions)
        .withColumns({"source": null_to_empty("source_path"), "server": lit("")})
        .unpivot(
            ["time_start", "time_end"], ["source", "server"], "scope", "source_path"
        )
    )
    return compute_concurrency(
        refreshes_by_scope, ["scope", "source_path"], "time_start", "time_end", limit
    ).select(
        "scope",
        "source_path",
        col("intervals").alias("refreshes"),
        "peak",
        "first_peak_at",
        (col("peak") > limit).alias("over_limit"),
        "seconds_over_limit",
        ceil(col("peak") * (100 + headroom_percent) / 100).alias("slots_needed"),
    )


def compute_duration_indicators(executions: DataFrame) -> DataFrame:
    """Compute p95 duration and scheduled refresh failure rate per report and per data source."""
    duration = micros_between("time_start", "time_end")
    refreshes_by_scope = (
        filter_data_refreshes(executions)
        .select(
            null_to_empty("item_path").alias("report"),
            null_to_empty("source_path").alias("source"),
            when(duration >= 0, duration).alias("micros"),
            (col("request_type") == "Scheduled").alias("is_scheduled"),
            expr(IS_FAILED).alias("failed"),
        )
        .unpivot(
            ["micros", "is_scheduled", "failed"], ["report", "source"], "scope", "path"
        )
    )
    measures = {
        "refreshes": "count(*)",
        "p95_micros": Percentile("micros", 0.95),
        "scheduled": "count_if(is_scheduled)",
        "scheduled_failures": "count_if(is_scheduled AND failed)",
    }
    return summarize(refreshes_by_scope, ["scope", "path"], measures).select(
        "scope",
        "path",
        "refreshes",
        (col("p95_micros") / MICROS_PER_SECOND).alias("p95_seconds"),
        "scheduled",
        "scheduled_failures",
        try_divide("scheduled_failures", "scheduled").alias("failure_rate"),
    )
