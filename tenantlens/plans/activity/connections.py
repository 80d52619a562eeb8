"""Audit reports for gateways, data sources and connections."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stack

from tenantlens.functions.text import normalize_case, concat_sorted_distinct
from tenantlens.functions.times import timestamp_text_between

# The activities that read or change a gateway, a data source or a connection.
CONNECTION_ACTIVITIES = (
    "SetScheduledRefresh",
    "GetDatasources",
    "UpdateDatasources",
    "BindToGateway",
    "SetAllConnections",
    "CreateGateway",
    "AddGatewayClusterDatasource",
    "UpdateGatewayClusterDatasource",
    "DeleteGatewayClusterDatasource",
    "AddGatewayClusterUser",
    "DeleteGatewayClusterUser",
    "SetGatewayClusterDatasourceCredentials",
    "TakeOverDatasource",
    "CreateConnection",
    "UpdateConnection",
    "DeleteConnection",
    "ShareConnection",
    "UnshareConnection",
    "CreateCloudDatasource",
    "UpdateCloudDatasource",
    "DeleteCloudDatasource",
)


def filter_connection_events(
    events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the connection events in the date range, including failed ones."""
    return events.where(
        col("activity").isin(*CONNECTION_ACTIVITIES)
        & timestamp_text_between("creation_time", start_date, end_date)
    ).select(
        "event_id",
        "created_at",
        "user_id",
        "activity",
        "dataset_name",
        "dataset_id",
        "workspace_name",
        "workspace_id",
        "gateway_id",
        "datasource_type",
        "connection_name",
        "client_ip",
        "user_agent",
    )


def summarize_activities_by_user(events: DataFrame) -> DataFrame:
    """Return the event count and the first and last event times per activity and user."""
    return events.groupBy("activity", normalize_case("user_id").alias("user_id")).agg(
        count("*").alias("events"),
        F.min("created_at").alias("first_event"),
        F.max("created_at").alias("last_event"),
    )


def build_audit_summary(events: DataFrame) -> DataFrame:
    """List the activities for each user and the users for each activity.

    Lists are built from distinct pairs, so row size depends on list length rather than event
    count. With millions of users, use ``summarize_activities_by_user`` instead.
    """
    pair_counts = events.groupBy(
        normalize_case("user_id").alias("user"), "activity"
    ).count()
    stacked = stack(
        lit(2), lit("user"), "user", "activity", lit("activity"), "activity", "user"
    )
    return (
        pair_counts.select("count", stacked.alias("summary_by", "subject", "member"))
        .groupBy("summary_by", "subject")
        .agg(
            F.sum("count").alias("events"),
            count("*").alias("member_count"),
            concat_sorted_distinct("member").alias("members"),
        )
    )
