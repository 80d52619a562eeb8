"""Usage metrics for the analytics service, computed from cleaned events."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    format_string,
    get,
    grouping_id,
    hour,
    lit,
    lower,
    weekday,
    when,
)

from tenantlens.functions.text import (
    normalize_case,
    is_non_empty,
    is_true,
    null_to_empty,
)
from tenantlens.functions.times import DAY_NAMES, week_start
from tenantlens.operators.measures import summarize, summarize_with_total, with_share
from tenantlens.operators.ranking import get_top_n_per_group
from tenantlens.operators.star import StarModel
from tenantlens.operators.timeline import Timeline, fill_missing_days
from tenantlens.plans.activity.events import filter_valid_timestamps
from tenantlens.plans.activity.measures import (
    EVENT_CONDITIONS,
    EVENT_MEASURES,
    MOVING_AVERAGE_DAYS,
    SPIKE_FACTOR,
    event_measures_as_of,
    is_spike,
)
from tenantlens.session import checkpoint_dataframe
from tenantlens.sources.tables import literal_table


def summarize_by_category(events: DataFrame) -> DataFrame:
    """Summarize events, users, success rate and share of all events by operation category."""
    measures = EVENT_MEASURES.pick(
        "events", "distinct_users", "failures", "success_rate"
    )
    return with_share(
        summarize(events, ["operation_category"], measures), "events", "event_share"
    )


def summarize_by_workspace(events: DataFrame) -> DataFrame:
    """Compute usage and reliability measures per workspace, with a grand total."""
    measures = EVENT_MEASURES.pick(
        "events",
        "distinct_users",
        "workspaces",
        "datasets_used",
        "reports_viewed",
        "api_events",
        "refreshes",
        "exports",
        "consultations",
        "failures",
        "success_rate",
        "refresh_failure_rate",
    )
    return summarize_with_total(
        events.fillna("", ["workspace_id"]), ["workspace_id"], measures
    )


def compute_automation_share(events: DataFrame) -> DataFrame:
    """Compute the daily share of activity from service principals and other automation."""
    measures = EVENT_MEASURES.pick(
        "events",
        "service_principal_events",
        "automated_events",
        "service_principal_share",
        "automated_share",
        "active_automations",
    )
    return summarize(filter_valid_timestamps(events), ["event_date"], measures)


def detect_daily_spikes(events: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Return gap-filled daily counts with day-over-day change, moving average and a spike flag."""
    daily = summarize(
        filter_valid_timestamps(events), ["event_date"], EVENT_MEASURES.pick("events")
    )
    timeline = Timeline("event_date")
    return (
        fill_missing_days(daily, "event_date")
        .fillna({"events": 0})
        .withColumns(
            {
                "previous_day_events": coalesce(timeline.earlier("events", 1), lit(0)),
                "day_change": timeline.change("events", 1),
                "moving_average": timeline.average("events", MOVING_AVERAGE_DAYS),
                "is_spike": is_spike(timeline, "events", factor),
            }
        )
    )


def rank_top_consumers(
    events: DataFrame, top: int = 10, top_operations: int = 20
) -> DataFrame:
    """Rank members of five dimensions by event count in one pass, keeping ties at the same rank."""
    user = lower("user_id")
    dimensions = {
        "user": user,
        "service_principal": when(lower("user_type") == "serviceprincipal", user),
        "workspace": col("workspace_id"),
        "dataset": col("dataset_id"),
        "operation": col("operation"),
    }
    counts = (
        events.withColumns(dimensions)
        .unpivot([], list(dimensions), "dimension", "member")
        .where(is_non_empty("member"))
        .groupBy("dimension", "member")
        .agg(count("*").alias("events"))
    )
    max_rank = max(top, top_operations)
    rank_limit = when(col("dimension") == "operation", top_operations).otherwise(top)
    return (
        get_top_n_per_group(
            counts, ["dimension"], [desc("events")], max_rank, keep_ties=True
        )
        .where(col("position") <= rank_limit)
        .withColumn("position", col("position").cast("bigint"))
    )


def build_hour_weekday_matrix(events: DataFrame) -> DataFrame:
    """Pivot event counts by hour and weekday, with totals for both. Empty hours are zero-filled."""
    grouped_events = filter_valid_timestamps(events).groupBy(
        hour("created_at").alias("hour"), weekday("created_at").alias("weekday")
    )
    hour_spine = events.sparkSession.range(0, 24, numPartitions=1).select(
        col("id").alias("hour"), lit(0).alias("weekday"), lit(0).alias("count")
    )
    weekday_aggs = (
        F.sum(when(col("weekday") == index, col("count")).otherwise(0)).alias(
            name.lower()
        )
        for index, name in enumerate(DAY_NAMES["en"])
    )
    return (
        grouped_events.count()
        .unionByName(hour_spine)
        .withColumn("hour_label", format_string("%02d", "hour"))
        .rollup("hour_label")
        .agg(*weekday_aggs, F.sum("count").alias("all_days"))
        .fillna({"hour_label": "total"})
    )


def build_workspace_capacity_matrix(events: DataFrame) -> DataFrame:
    """Count events and users by workspace and capacity, with subtotals and a grand total."""
    user_counts = events.groupBy(
        null_to_empty("workspace_id").alias("workspace_id"),
        null_to_empty("capacity_id").alias("capacity_id"),
        normalize_case("user_id").alias("user"),
    ).count()
    # A zero-count placeholder row guarantees a grand total even when there are no events.
    placeholder = literal_table(
        events.sparkSession, [("", "", None, 0)], user_counts.schema.toNullable()
    )
    levels = lit(["cell", "workspace", "capacity", "total"])
    return (
        user_counts.unionByName(placeholder)
        .cube("workspace_id", "capacity_id")
        .agg(
            get(levels, grouping_id().cast("int")).alias("level"),
            F.sum("count").alias("events"),
            count_distinct("user").alias("distinct_users"),
        )
        .where("events > 0 OR level = 'total'")
        .fillna("")
        .select("level", "workspace_id", "capacity_id", "events", "distinct_users")
        .withColumn(
            "event_share", col("events") / user_counts.agg(F.sum("count")).scalar()
        )
    )


def summarize_dataset_failures(events: DataFrame) -> DataFrame:
    """Summarize each dataset and week that had failures, including the latest failure."""
    last_failure = """
        max(struct(created_at, row_id, operation)) FILTER (WHERE is_success IS NOT TRUE)
    """
    measures = {
        **EVENT_MEASURES.pick(
            "events",
            "failures",
            "refreshes",
            "failed_refreshes",
            "refresh_failure_rate",
        ),
        "last_failure": f"({last_failure}).created_at",
        "last_failed_operation": f"({last_failure}).operation",
    }
    return (
        filter_valid_timestamps(events)
        .where(is_non_empty("dataset_id"))
        .withColumn("week_start", week_start("created_at"))
        .transform(summarize, ["dataset_id", "week_start"], measures)
        .where(col("failures") > 0)
    )


def summarize_rolling_periods(events: DataFrame, as_of: datetime) -> DataFrame:
    """Summarize activity per capacity over the last 7, 30 and 90 days and over all time."""
    all_measures = event_measures_as_of(as_of)
    measures = {
        **all_measures.pick(archive_events="events", archive_users="distinct_users"),
        **all_measures.pick(
            "operations", "events_7d", "events_30d", "events_90d", "users_7d"
        ),
    }
    return summarize(events.fillna("", ["capacity_id"]), ["capacity_id"], measures)


def compute_slicer_measures(events: DataFrame) -> DataFrame:
    """Compute measures for each combination of the day, category, user type and outcome slicers.

    A measure's own filter overrides the slicer on the same column, so a rate may exceed 1.
    """
    slicers = {
        "event_date": col("event_date"),
        "operation_category": col("operation_category"),
        "user_type": normalize_case("user_type"),
        "is_success": is_true("is_success"),
    }
    # Each set of overridden slicers rescans the facts, so checkpoint to avoid cleaning them again.
    facts = checkpoint_dataframe(
        filter_valid_timestamps(events)
        .withColumns(slicers)
        .select(*slicers, "report_id")
    )
    counts = [
        "events",
        "refreshes",
        "exports",
        "consultations",
        "api_events",
        "successes",
    ]
    counts += [
        "failures",
        "service_principal_events",
        "previous_day_events",
        "reports_viewed",
    ]
    ratios = [
        "success_rate",
        "service_principal_share",
        "refresh_failure_rate",
        "moving_average",
    ]
    return (
        StarModel(facts, EVENT_MEASURES, own_conditions=EVENT_CONDITIONS)
        .query(counts + ratios, list(slicers), as_slicers=True)
        .fillna({"previous_day_events": 0})
        .withColumnRenamed("service_principal_share", "automation_share")
    )
