"""Security reports on denied calls, source IP addresses and sensitive endpoint access."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tenantlens.functions.endpoints import sensitive_area
from tenantlens.functions.text import is_non_empty, null_to_empty
from tenantlens.operators.joins import lookup
from tenantlens.operators.measures import summarize
from tenantlens.plans.api.calls import deduplicate_calls
from tenantlens.plans.api.measures import CALL_MEASURES


def summarize_denied_calls(calls: DataFrame, app_names: DataFrame) -> DataFrame:
    """Summarize the application and endpoint pairs that received a 401 or 403 response."""
    is_denied = col("status_code").isin(401, 403)
    annotated_calls = calls.withColumns(
        {
            "endpoint": null_to_empty("endpoint"),
            "denied_user": when(is_denied & is_non_empty("user_id"), col("user_id")),
            "denied_at": when(is_denied, col("call_time")),
        }
    )
    measures = {
        **CALL_MEASURES.pick("unauthorized", "forbidden", "denied_share"),
        "denied_users": "count(DISTINCT denied_user)",
        "last_denied": "max(denied_at)",
    }
    return (
        summarize(annotated_calls, ["app_id", "endpoint"], measures)
        .where(col("denied_share") > 0)
        .transform(lookup, app_names, "app_id")
        .select("app_id", "endpoint", "display_name", *measures)
    )


def summarize_ips_by_department(calls: DataFrame, departments: DataFrame) -> DataFrame:
    """Aggregate calls by department and source IP. Unknown departments become an empty string."""
    per_user = summarize(
        calls.withColumn("ip_address", null_to_empty("ip_address")),
        ["user_id", "ip_address"],
        CALL_MEASURES.pick("calls", "denied_calls", "first_call", "last_call"),
    )
    return (
        lookup(per_user, departments, "user_id")
        .groupBy(null_to_empty("department").alias("department"), "ip_address")
        .agg(
            F.sum("calls").alias("calls"),
            F.sum("denied_calls").alias("denied_calls"),
            count_if(is_non_empty("user_id")).alias("distinct_users"),
            F.min("first_call").alias("first_seen"),
            F.max("last_call").alias("last_seen"),
        )
    )


def summarize_sensitive_calls(calls: DataFrame, app_names: DataFrame) -> DataFrame:
    """Summarize calls to sensitive API areas per application, filtering before deduplicating."""
    sensitive_calls = calls.withColumn("area", sensitive_area("request_uri")).dropna(
        subset="area"
    )
    measures = {
        **CALL_MEASURES.pick("calls", "granted_calls", distinct_users="named_users"),
        **CALL_MEASURES.pick("first_call", "last_call"),
    }
    return (
        deduplicate_calls(
            sensitive_calls, "app_id", "area", "user_id", "status_code", "call_time"
        )
        .transform(summarize, ["app_id", "area"], measures)
        .join(app_names, "app_id", "left")
        .withColumn("unregistered", col("registered").isNull())
        .select("app_id", "area", "display_name", "unregistered", *measures)
    )
