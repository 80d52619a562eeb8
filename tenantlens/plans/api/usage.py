"""API usage metrics by application, over time and across the dimensions of the call model."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    lit,
    struct,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from tenantlens.functions.display import percentage, whole_number
from tenantlens.functions.endpoints import reporting_category
from tenantlens.functions.text import null_to_empty
from tenantlens.functions.times import month_start
from tenantlens.operators.calendars import (
    enclosing_periods,
    is_weekend,
    first_differing_depth,
    period_labels,
)
from tenantlens.operators.joins import attach, lookup, union_all
from tenantlens.operators.measures import MostFrequent, summarize, with_share
from tenantlens.operators.ranking import with_global_ranks
from tenantlens.operators.star import StarModel
from tenantlens.operators.timeline import Timeline, fill_missing_days
from tenantlens.plans.api.measures import (
    CALL_CONDITIONS,
    CALL_MEASURES,
    call_measures_as_of,
)
from tenantlens.session import checkpoint_dataframe

# A day is anomalous when its call volume is more than 200% above the mean.
MAX_ANOMALY_SCORE = 2.0

APPLICATION_MEASURES = CALL_MEASURES.pick(
    "calls",
    "app_only_calls",
    "delegated_calls",
    "distinct_users",
    "distinct_endpoints",
    "avg_duration_ms",
    "max_duration_ms",
    "total_duration_ms",
    "p95_duration_ms",
    "errors",
    "errors_4xx",
    "errors_5xx",
    "unauthorized",
    "forbidden",
    "write_calls",
    "error_rate",
    "write_rate",
)


def summarize_by_application(calls: DataFrame, app_names: DataFrame) -> DataFrame:
    """Compute volume, latency, error and write measures for each application with calls."""
    metrics = summarize(calls, ["app_id"], APPLICATION_MEASURES)
    metrics_with_names = metrics.join(app_names, "app_id", "left")
    return metrics_with_names.select("app_id", "display_name", *APPLICATION_MEASURES)


def summarize_by_category(calls: DataFrame) -> DataFrame:
    """Compute volume, error rate, latency and share of all calls per endpoint category."""
    measures = CALL_MEASURES.pick(
        "calls", "distinct_apps", "error_rate", "avg_duration_ms"
    )
    return with_share(
        summarize(calls, ["endpoint_category"], measures), "calls", "call_share"
    )


def assign_risk_quadrants(
    calls: DataFrame, app_names: DataFrame, max_error_rate: float
) -> DataFrame:
    """Classify applications by whether volume exceeds the mean and error rate exceeds the threshold."""
    metrics = checkpoint_dataframe(
        summarize(calls, ["app_id"], CALL_MEASURES.pick("calls", "error_rate"))
    )
    is_high_volume = col("calls") > metrics.agg(avg("calls")).scalar()
    is_failing = col("error_rate") > max_error_rate
    quadrant = concat(
        when(is_high_volume, "busy").otherwise("quiet"),
        when(is_failing, ", failing").otherwise(", healthy"),
    )
    return (
        with_global_ranks(metrics, volume_rank="calls")
        .join(app_names, "app_id", "left")
        .select("app_id", "display_name", "calls", "volume_rank", "error_rate")
        .withColumn("quadrant", quadrant)
    )


def build_kpi_cards(calls: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row per dashboard KPI card, with its value and formatted label."""
    formatters = {
        "calls": whole_number,
        "calls_7d": whole_number,
        "calls_30d": whole_number,
        "change_7d": partial(percentage, signed=True),
        "calls_per_day": whole_number,
        "error_rate": percentage,
        "write_rate": percentage,
        "distinct_apps": whole_number,
        "error_app_share": percentage,
        "only_error_app_share": percentage,
    }
    cards = (
        struct(
            lit(name).alias("measure"),
            col(name).cast("double").alias("value"),
            formatter(name).alias("label"),
        )
        for name, formatter in formatters.items()
    )
    metrics = summarize(calls, [], call_measures_as_of(as_of).pick(*formatters))
    return metrics.select(inline(array(*cards)))


def build_monthly_overview(calls: DataFrame, app_names: DataFrame) -> DataFrame:
    """Summarize each month's volume, its change, apps with errors, and the top app and endpoint."""
    calls = calls.withColumn("month_start", month_start("call_date"))
    volume = summarize(
        calls,
        ["month_start"],
        CALL_MEASURES.pick("calls", "calls_per_day", "top_endpoint"),
    )
    per_app = summarize(
        calls, ["month_start", "app_id"], CALL_MEASURES.pick("calls", "errors")
    )
    app_metrics = summarize(
        per_app.join(app_names, "app_id", "left"),
        ["month_start"],
        {
            "distinct_apps": "count(*)",
            "apps_with_errors": "count_if(errors > 0)",
            "error_app_share": "count_if(errors > 0) / count(*)",
            "top_app": MostFrequent("display_name", weight="sum(calls)"),
        },
    )
    return attach(volume, app_metrics, ["month_start"]).select(
        "month_start",
        "calls",
        Timeline("month_start", monthly=True).change("calls", 1).alias("mom_change"),
        "calls_per_day",
        "distinct_apps",
        "apps_with_errors",
        "error_app_share",
        "top_app",
        "top_endpoint",
    )


def compute_daily_trend(calls: DataFrame) -> DataFrame:
    """Compute gap-filled daily volume with week-over-week change, trailing totals and anomaly score."""
    daily = summarize(
        calls, ["call_date"], CALL_MEASURES.pick("calls", "error_rate", "write_rate")
    )
    timeline = Timeline("call_date")
    return (
        fill_missing_days(daily, "call_date")
        .fillna({"calls": 0})
        .withColumns(
            {
                "wow_change": timeline.change("calls", 7),
                "calls_last_7_days": timeline.trailing_total("calls", 7),
                "calls_last_30_days": timeline.trailing_total("calls", 30),
                "anomaly_score": timeline.excess_over_average("calls"),
            }
        )
    )


def detect_volume_anomalies(
    calls: DataFrame, app_names: DataFrame, max_score: float = MAX_ANOMALY_SCORE
) -> DataFrame:
    """Return days when an app's volume exceeds its mean by more than ``max_score`` times that mean."""
    per_endpoint = calls.groupBy(
        "app_id", "call_date", null_to_empty("endpoint").alias("endpoint")
    )
    app_timeline = Timeline("call_date", ["app_id"])
    return (
        per_endpoint.count()
        .groupBy("app_id", "call_date")
        .agg(
            F.sum("count").alias("calls"),
            F.max(struct("count", "endpoint")).alias("top"),
        )
        .withColumn("daily_average", app_timeline.average("calls"))
        .withColumn("anomaly_score", app_timeline.excess_over_average("calls"))
        .where(col("anomaly_score") > max_score)
        .join(app_names, "app_id", "left")
        .select(
            "app_id",
            "call_date",
            "display_name",
            "calls",
            "daily_average",
            "anomaly_score",
            col("top.endpoint").alias("top_endpoint"),
            col("top.count").alias("top_endpoint_calls"),
        )
    )


def summarize_daily_throttling(calls: DataFrame) -> DataFrame:
    """Return the count, share and time range of 429 responses for each throttled application and day."""
    measures = {
        **CALL_MEASURES.pick("calls", "throttled_calls", "throttled_share"),
        "first_throttled": "min(call_time) FILTER (WHERE status_code = 429)",
        "last_throttled": "max(call_time) FILTER (WHERE status_code = 429)",
    }
    return summarize(calls, ["app_id", "call_date"], measures).where(
        col("throttled_calls") > 0
    )


def summarize_by_dimensions(
    calls: DataFrame, applications: DataFrame, departments: DataFrame
) -> DataFrame:
    """Aggregate calls by app origin, department, category and weekend flag, keeping unmatched calls."""
    category = when(col("endpoint").isNull(), "").otherwise(
        reporting_category("endpoint")
    )
    subtotals = calls.groupBy(
        "app_id",
        "user_id",
        category.alias("category"),
        is_weekend("call_date").alias("is_weekend"),
    ).agg(
        count("*").alias("calls"),
        count_if("is_error").alias("errors"),
        F.sum("duration_ms").alias("duration_ms"),
        count("duration_ms").alias("timed_calls"),
    )
    origin = (
        when(col("is_external"), "external").otherwise("internal").alias("app_origin")
    )
    return (
        subtotals.transform(lookup, applications.select("app_id", origin), "app_id")
        .transform(lookup, departments, "user_id")
        .fillna({"app_origin": "unknown", "department": ""})
        .groupBy("app_origin", "department", "category", "is_weekend")
        .agg(
            F.sum("calls").alias("calls"),
            (F.sum("errors") / F.sum("calls")).alias("error_rate"),
            try_divide(F.sum("duration_ms"), F.sum("timed_calls")).alias(
                "avg_duration_ms"
            ),
            count_distinct("user_id").alias("distinct_users"),
        )
    )


def build_date_drilldown(calls: DataFrame) -> DataFrame:
    """Count calls, errors, users and applications overall and by year, quarter, month and day.

    Each user or application is counted on its first active day in a period. This makes the distinct
    counts additive across days, so only a few rows per day are exploded to the five levels.
    """
    per_app = summarize(
        calls, ["call_date", "app_id"], CALL_MEASURES.pick("calls", "errors")
    )
    per_user = calls.select("call_date", "user_id").distinct()
    entity_window = Window.partitionBy("app_id", "user_id").orderBy("call_date")
    totals = {"calls": "sum(calls)", "errors": "sum(errors)"}
    entity_counts = {
        "distinct_users": "count(user_id)",
        "distinct_apps": "count(app_id)",
    }
    first_seen_counts = {
        name: f"sum({name}) FILTER (WHERE depth >= new_from)" for name in entity_counts
    }
    return (
        union_all([per_app, per_user])
        .withColumn(
            "new_from",
            first_differing_depth("call_date", lag("call_date").over(entity_window)),
        )
        .transform(summarize, ["call_date", "new_from"], totals | entity_counts)
        .select("*", inline(enclosing_periods("call_date")))
        .transform(summarize, ["depth", "start"], totals | first_seen_counts)
        .select(*period_labels("depth", "start"), *totals, *entity_counts)
    )


def compute_slicer_measures(calls: DataFrame) -> DataFrame:
    """Compute measures for each combination of the month, method and status slicers.

    Error counts ignore the status slicer and write counts ignore the method slicer, so a rate may
    exceed 1. The anomaly score compares a selection's total calls with its daily average.
    """
    slicers = {
        "month_start": month_start("call_date"),
        "http_method": upper(null_to_empty("http_method")),
        "status_code": zeroifnull("status_code"),
    }
    model = StarModel(
        calls.withColumns(slicers), CALL_MEASURES, own_conditions=CALL_CONDITIONS
    )
    error_measures = ["errors", "errors_4xx", "errors_5xx", "unauthorized", "forbidden"]
    ratio_measures = [
        "error_rate",
        "write_rate",
        "calls_per_day",
        "excess_over_one_day",
    ]
    measures = ["calls", *error_measures, "write_calls", *ratio_measures]
    result = model.query(measures, list(slicers), as_slicers=True)
    return result.withColumnRenamed("excess_over_one_day", "anomaly_score")
