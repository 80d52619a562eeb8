"""Access audits that join activity to the user directory: exports by user and accesses by role."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from tenantlens.functions.text import normalize_case, is_non_empty, null_to_empty
from tenantlens.functions.times import month_start
from tenantlens.operators.joins import lookup
from tenantlens.operators.measures import summarize
from tenantlens.plans.activity.events import filter_valid_timestamps
from tenantlens.plans.activity.measures import EVENT_MEASURES

NO_ROLE = "(none)"


def summarize_exports(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate exports by user and report, and add the user's current account state."""
    exports = events.where(col("operation_category") == "Export").withColumns(
        {"user_id": normalize_case("user_id"), "report_id": null_to_empty("report_id")}
    )
    measures = {
        **EVENT_MEASURES.pick(exports="events", successful_exports="successes"),
        "client_ips": "count(DISTINCT nullif(client_ip, ''))",
        "first_export": "min(created_at)",
        "last_export": "max(created_at)",
    }
    account_states = accounts.select(
        col("user_email").alias("user_id"),
        when(col("enabled"), "enabled").otherwise("disabled").alias("account_state"),
    )
    summary_df = summarize(exports, ["user_id", "report_id"], measures)
    return lookup(summary_df, account_states, "user_id").fillna(
        {"account_state": "unknown"}
    )


def count_accesses_by_role(events: DataFrame, members: DataFrame) -> DataFrame:
    """Count accesses by role and month. An event counts once for each of its user's roles."""
    keys = {
        "user_email": normalize_case("user_id"),
        "month_start": month_start("created_at"),
        "dataset_id": when(is_non_empty("dataset_id"), col("dataset_id")),
    }
    subtotals = summarize(
        filter_valid_timestamps(events).withColumns(keys),
        list(keys),
        EVENT_MEASURES.pick("events", "failures"),
    )
    return (
        lookup(subtotals, members, "user_email")
        .fillna({"role_name": NO_ROLE})
        .groupBy("role_name", "month_start")
        .agg(
            F.sum("events").alias("accesses"),
            F.sum("failures").alias("failed_accesses"),
            count_distinct("user_email").alias("active_users"),
            count_distinct("dataset_id").alias("datasets"),
        )
        .withColumn("accesses_per_user", col("accesses") / col("active_users"))
    )
