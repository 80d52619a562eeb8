"""Gold tables and the endpoint dimension, derived from cleaned API calls."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tenantlens.functions.endpoints import api_version, reporting_category, sub_category
from tenantlens.functions.text import is_non_empty, is_true, null_to_empty
from tenantlens.functions.times import days_before
from tenantlens.operators.measures import summarize
from tenantlens.operators.ranking import with_global_ranks
from tenantlens.plans.api.measures import CALL_MEASURES
from tenantlens.session import api_host, checkpoint_dataframe
from tenantlens.sources.layout import Layout

# Service level objectives for p95 latency and error rate.
LATENCY_TARGET_MS = 2000.0
MAX_ERROR_RATE = 0.05

DAILY_LAYOUT = Layout(sort_by=["call_date", "app_id"])


def build_daily_gold(calls: DataFrame) -> DataFrame:
    """Aggregate volume, errors, latency and users by day, application, endpoint and method."""
    return summarize(
        calls.fillna("", ["endpoint", "http_method"]),
        ["call_date", "app_id", "endpoint", "endpoint_category", "http_method"],
        CALL_MEASURES.pick(
            total_calls="calls",
            error_count="errors",
            avg_duration_ms="avg_duration_ms",
            p95_duration_ms="approx_p95_duration_ms",
            distinct_users="distinct_users",
        ),
    )


def rank_endpoints(
    calls: DataFrame, latency_target_ms: float = LATENCY_TARGET_MS
) -> DataFrame:
    """Rank endpoints by volume and by error rate, and flag those over the p95 latency target."""
    metrics = summarize(
        calls.withColumn("endpoint", null_to_empty("endpoint")),
        ["endpoint"],
        CALL_MEASURES.pick(
            "calls", "errors", "error_rate", "avg_duration_ms", "p95_duration_ms"
        ),
    )
    # Each ranking rereads the metrics, so checkpoint them to avoid rescanning the calls.
    ranked = with_global_ranks(
        checkpoint_dataframe(metrics), volume_rank="calls", error_rank="error_rate"
    )
    return ranked.withColumn(
        "over_target", is_true(col("p95_duration_ms") > latency_target_ms)
    )


def build_application_review(
    calls: DataFrame,
    app_names: DataFrame,
    as_of: datetime,
    max_error_rate: float = MAX_ERROR_RATE,
) -> DataFrame:
    """Return usage metrics and review flags for each application that is registered or has calls."""
    usage = (
        calls.where(is_non_empty("app_id"))
        .withColumn("is_recent", col("call_time") >= days_before(as_of, 30))
        .transform(
            summarize,
            ["app_id"],
            CALL_MEASURES.pick("calls", "errors", "error_rate", "last_call")
            | {"calls_30d": "count_if(is_recent)"},
        )
    )
    return (
        app_names.join(usage, "app_id", "full")
        .fillna({"registered": False, "calls": 0, "errors": 0, "calls_30d": 0})
        .withColumns(
            {
                "idle": col("registered") & (col("calls_30d") == 0),
                "high_error_rate": is_true(col("error_rate") > max_error_rate),
                "only_errors": (col("calls") > 0) & (col("errors") == col("calls")),
            }
        )
    )


def build_endpoint_dimension(calls: DataFrame) -> DataFrame:
    """Return one row per called endpoint. Duplicate calls do not affect the result."""
    endpoints = summarize(calls, ["endpoint"], CALL_MEASURES.pick("write_calls"))
    return endpoints.where(col("endpoint").isNotNull()).select(
        "endpoint",
        reporting_category("endpoint").alias("category"),
        sub_category("endpoint").alias("sub_category"),
        api_version("endpoint", api_host(calls.sparkSession)).alias("api_version"),
        (col("write_calls") > 0).alias("is_write_operation"),
    )
