"""Normalize and deduplicate the raw call log for all downstream API analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date, when

from tenantlens.functions.endpoints import call_category, endpoint
from tenantlens.functions.text import is_non_empty, is_true, null_to_empty
from tenantlens.session import api_host
from tenantlens.sources import schemas
from tenantlens.sources.layout import Layout
from tenantlens.sources.outputs import OutputFolder
from tenantlens.sources.tables import empty_table, read_table

# Maps raw log column names to call model column names.
MODEL_COLUMN_MAPPING = {
    "request_id": "call_id",
    "time_generated": "call_time",
    "request_method": "http_method",
    "response_status_code": "status_code",
}

EXPORT_COLUMNS = (
    "call_id",
    "call_time",
    "app_id",
    "user_id",
    "request_uri",
    "endpoint",
    "http_method",
    "status_code",
    "duration_ms",
    "ip_address",
    "user_agent",
    "resource_tenant_id",
    "operation_id",
)

SILVER_COLUMNS = (
    "call_time",
    "call_date",
    "app_id",
    "user_id",
    "principal",
    "endpoint",
    "endpoint_category",
    "http_method",
    "status_code",
    "duration_ms",
    "is_error",
)

SILVER_TABLE = "silver_api_calls"
SILVER_LAYOUT = Layout(partition_by=["call_date"], sort_by=["app_id", "call_time"])


def map_log_columns(raw_log: DataFrame) -> DataFrame:
    """Rename the raw log columns to match the call model and add ``endpoint``."""
    renamed = raw_log.withColumnsRenamed(MODEL_COLUMN_MAPPING)
    return renamed.withColumn(
        "endpoint", endpoint("request_uri", api_host(raw_log.sparkSession))
    )


def normalize_calls(raw_log: DataFrame) -> DataFrame:
    """Apply ``map_log_columns``, replace null keys with empty strings and add derived columns.

    Duplicates are not removed. An empty ``user_id`` marks an app-only call. Measures rely on this,
    so the display label goes in a separate ``principal`` column.
    """
    return map_log_columns(raw_log).withColumns(
        {
            "call_date": to_date("call_time"),
            "app_id": null_to_empty("app_id"),
            "user_id": null_to_empty("user_id"),
            "principal": when(is_non_empty("user_id"), col("user_id")).otherwise(
                "app-only"
            ),
            "endpoint_category": call_category("request_uri"),
            "is_error": is_true(col("status_code") >= 400),
        }
    )


def deduplicate_calls(calls: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``call_id`` with the given columns, or all columns if none are given.

    Overlapping exports produce exact duplicates. Selecting columns first keeps long URIs out of
    the shuffle and lets all of a job's aggregations reuse that shuffle.
    """
    if not columns:
        return calls.dropDuplicates(["call_id"])
    return calls.select("call_id", *columns).distinct()


def clean_calls(raw_log: DataFrame, *columns: str) -> DataFrame:
    """Normalize and deduplicate the raw call log."""
    return deduplicate_calls(normalize_calls(raw_log), *columns)


def read_calls(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the ``api_calls`` input table and apply ``clean_calls``."""
    return clean_calls(read_table(spark, data_dir, "api_calls"), *columns)


def publish_silver(lake: OutputFolder, data_dir: str) -> DataFrame:
    """Overwrite the silver table in ``lake`` with cleaned calls from the input table."""
    calls = read_calls(lake.spark, data_dir, *SILVER_COLUMNS)
    return lake.write_table(SILVER_TABLE, calls, SILVER_LAYOUT)


def read_silver(lake: OutputFolder) -> DataFrame:
    """Read the silver table from ``lake`` with an explicit schema, since it may be empty."""
    schema = clean_calls(
        empty_table(lake.spark, schemas.API_CALLS), *SILVER_COLUMNS
    ).schema
    return lake.read_table(SILVER_TABLE, schema).select(schema.names)
