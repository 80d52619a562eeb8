"""Data freshness: the age of a report's data at render time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnull,
    lower,
    try_divide,
    when,
)

from tenantlens.functions.text import is_non_empty
from tenantlens.functions.times import MICROS_PER_SECOND, micros_between, week_start
from tenantlens.operators.ordered import with_running_maximum

# Freshness SLO: no report should be rendered with data older than this.
MAX_AGE_HOURS = 24.0


def compute_data_age_at_render(executions: DataFrame) -> DataFrame:
    """Return successful renders with ``age_seconds`` since the item's last successful refresh ended.

    This is an as-of join. Refreshes and renders are merged into one timeline and the latest refresh
    end time is forward-filled. This avoids joining each render to all earlier refreshes, and a
    skewed item is still split across partitions.
    """
    successful_executions = executions.where(
        is_non_empty("item_path") & (lower("status") == "rssuccess")
    )
    is_render = col("item_action") == "Render"
    is_refresh = expr("item_action = 'DataRefresh' AND time_end >= time_start")
    event_time = when(is_render, col("time_start")).otherwise(col("time_end"))
    timeline = successful_executions.where(is_render | is_refresh).select(
        "item_path",
        "log_entry_id",
        event_time.alias("moment"),
        is_render.alias("is_render"),
    )
    refresh_end = when(~col("is_render"), col("moment"))
    order_by = ["moment", "is_render", "log_entry_id"]
    forward_filled = with_running_maximum(
        timeline, "refreshed_at", refresh_end, ["item_path"], order_by
    )
    age = micros_between("refreshed_at", "moment") / MICROS_PER_SECOND
    shown_at = col("moment").alias("shown_at")
    return forward_filled.where("is_render").select(
        "item_path", shown_at, age.alias("age_seconds")
    )


def summarize_weekly_freshness(
    executions: DataFrame, max_age_hours: float = MAX_AGE_HOURS
) -> DataFrame:
    """Summarize renders per item and week, counting those with data older than ``max_age_hours``."""
    stale_count = count_if(col("age_seconds") > 3600 * max_age_hours)
    by_item_week = compute_data_age_at_render(executions).groupBy(
        "item_path", week_start("shown_at").alias("week_start")
    )
    return by_item_week.agg(
        count("*").alias("renders"),
        count_if(isnull("age_seconds")).alias("unknown_age"),
        stale_count.alias("stale_renders"),
        try_divide(stale_count, count("age_seconds")).alias("stale_share"),
        avg("age_seconds").alias("avg_age_seconds"),
        F.max("age_seconds").alias("max_age_seconds"),
    )
