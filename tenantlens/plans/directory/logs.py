"""Sign-in and audit logs. Fetches overlap, so deduplication keeps the earliest copy of a record."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, to_date

from tenantlens.functions.text import null_to_empty
from tenantlens.functions.times import readable_time
from tenantlens.operators.measures import Measures, summarize
from tenantlens.sources.pages import deduplicate_records

DIRECTORY_MEASURES = Measures(
    total_users="count_if(object_type = 'user')",
    active_users="count_if(object_type = 'user' AND account_enabled)",
    service_principals="count_if(object_type = 'servicePrincipal')",
)

SIGNIN_MEASURES = Measures(
    signins="count(*)",
    interactive_signins="count_if(is_interactive)",
    non_interactive_signins="count_if(is_interactive IS NOT TRUE)",
    distinct_apps="count(DISTINCT app_id)",
)

AUDIT_MEASURES = Measures(
    actions="count(*)",
    not_successful="count_if(lower(result) <> 'success')",
    by_users="count_if(initiated_by_user <> '')",
    by_apps="count_if(initiated_by_app <> '')",
    distinct_users="count(DISTINCT nullif(lower(initiated_by_user), ''))",
)


def flatten_signins(records: DataFrame) -> DataFrame:
    """Deduplicate and flatten sign-in records, replacing null text fields with empty strings."""
    return deduplicate_records(records).select(
        "id",
        readable_time("createdDateTime").alias("created_at"),
        null_to_empty("userPrincipalName").alias("user_principal_name"),
        null_to_empty("userId").alias("user_id"),
        null_to_empty("appDisplayName").alias("app_display_name"),
        null_to_empty("appId").alias("app_id"),
        null_to_empty("ipAddress").alias("ip_address"),
        null_to_empty("clientAppUsed").alias("client_app_used"),
        col("isInteractive").alias("is_interactive"),
        col("status.errorCode").alias("error_code"),
    )


def flatten_audits(records: DataFrame) -> DataFrame:
    """Deduplicate and flatten audit records, with each action's initiator and targets in order."""
    targets = array_join("targetResources.displayName", "; ", null_replacement="")
    return deduplicate_records(records).select(
        "id",
        readable_time("activityDateTime").alias("activity_time"),
        null_to_empty("activityDisplayName").alias("activity_display_name"),
        null_to_empty("category").alias("category"),
        null_to_empty("operationType").alias("operation_type"),
        null_to_empty("result").alias("result"),
        null_to_empty("initiatedBy.user.userPrincipalName").alias("initiated_by_user"),
        null_to_empty("initiatedBy.app.displayName").alias("initiated_by_app"),
        null_to_empty(targets).alias("target_resources"),
    )


def summarize_daily_actions(audits: DataFrame) -> DataFrame:
    """Aggregate the audit measures by day, category and activity, excluding null timestamps."""
    with_date = audits.withColumn("activity_date", to_date("activity_time"))
    return summarize(
        with_date.where(col("activity_date").isNotNull()),
        ["activity_date", "category", "activity_display_name"],
        AUDIT_MEASURES,
    )
