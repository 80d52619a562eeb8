"""Clean and deduplicate raw activity events. Overlapping collection windows produce duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour, lower, to_date

from tenantlens.functions.operations import operation_category
from tenantlens.functions.text import is_non_empty
from tenantlens.functions.times import day_name, readable_time
from tenantlens.operators.ranking import get_first_per_key
from tenantlens.sources.tables import read_table

MODEL_COLUMNS = (
    "event_id",
    "created_at",
    "date_key",
    "hour_of_day",
    "day_name",
    "operation",
    "operation_category",
    "user_id",
    "workspace_id",
    "item_name",
    "is_success",
)


def deduplicate_events(rows: DataFrame) -> DataFrame:
    """Keep the first row per ``event_id`` (the lowercased ``id``), dropping rows without an ID.

    Duplicates may differ in any column, so do not apply filters before this step.
    """
    keyed_rows = rows.where(is_non_empty("id")).withColumn("event_id", lower("id"))
    return get_first_per_key(keyed_rows, ["event_id"], ["row_id"])


def with_event_time(rows: DataFrame) -> DataFrame:
    """Add ``created_at`` and ``event_date``, both null if ``creation_time`` cannot be parsed."""
    parsed_rows = rows.withColumn("created_at", readable_time("creation_time"))
    return parsed_rows.withColumn("event_date", to_date("created_at"))


def with_category(events: DataFrame) -> DataFrame:
    """Add ``operation_category``. It is not stored in the archive, so its rules can change."""
    return events.withColumn("operation_category", operation_category("operation"))


def clean_events(rows: DataFrame) -> DataFrame:
    """Deduplicate events and add the event time columns and ``operation_category``."""
    return with_category(with_event_time(deduplicate_events(rows)))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``activity_events`` input table and apply ``clean_events``."""
    return clean_events(read_table(spark, data_dir, "activity_events"))


def filter_valid_timestamps(events: DataFrame) -> DataFrame:
    """Keep only events whose creation time was parsed successfully."""
    return events.where(col("created_at").isNotNull())


def build_reporting_table(
    archived_events: DataFrame, language: str = "en"
) -> DataFrame:
    """Prepare exported events for reporting: fill null strings with "" and add derived columns."""
    events = with_event_time(archived_events.fillna("")).withColumnRenamed(
        "event_date", "date_key"
    )
    return events.drop("creation_time").withColumns(
        {
            "event_id": lower("id"),
            "hour_of_day": hour("created_at"),
            "day_name": day_name("created_at", language),
            "operation_category": operation_category("operation"),
        }
    )
