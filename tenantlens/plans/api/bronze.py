"""The bronze table: delivered call logs, exactly as they came, partitioned by day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    dayofmonth,
    length,
    month,
    year,
    zeroifnull,
)

from tenantlens.sources import schemas
from tenantlens.sources.files import FileSystem
from tenantlens.sources.formats import read_csv
from tenantlens.sources.layout import Layout
from tenantlens.sources.stored import StoredTable

BRONZE_LAYOUT = Layout(partition_by=["year", "month", "day"])

_DELIVERY_PREFIX = "delivery="


def list_deliveries(spark: SparkSession, landing_dir: str) -> list[str]:
    """List delivery names. Each is a folder of CSV files at ``<landing_dir>/delivery=<name>``."""
    folders = FileSystem(spark, landing_dir).names_in(landing_dir)
    return [
        name.removeprefix(_DELIVERY_PREFIX)
        for name in folders
        if name.startswith(_DELIVERY_PREFIX)
    ]


def read_deliveries(
    spark: SparkSession, landing_dir: str, names: Sequence[str]
) -> DataFrame:
    """Read the named deliveries with their ``delivery`` partition column, skipping missing ones."""
    folders = [f"{landing_dir}/{_DELIVERY_PREFIX}{name}" for name in names]
    schema = f"{schemas.API_CALLS}, delivery string"
    return read_csv(spark, folders, schema, missing_ok=True, basePath=landing_dir)


def load_deliveries(
    bronze: StoredTable, landing_dir: str, names: Sequence[str] = ()
) -> list[str]:
    """Append deliveries not yet loaded, limited to ``names`` if given, and return their names.

    Names and rows are committed atomically, so an interruption cannot lose or duplicate a delivery.
    """
    loaded = set(bronze.progress.get("deliveries", ()))
    available = set(list_deliveries(bronze.spark, landing_dir))
    pending = sorted(available.intersection(names or available) - loaded)
    if pending or not bronze.exists:
        rows = read_deliveries(bronze.spark, landing_dir, pending).withColumns(
            {
                "year": year("time_generated"),
                "month": month("time_generated"),
                "day": dayofmonth("time_generated"),
            }
        )
        bronze.append(rows, deliveries=sorted(loaded.union(pending)))
    return pending


def compute_control_totals(bronze_rows: DataFrame) -> DataFrame:
    """Compute daily control totals for reconciling the bronze table with the source system."""
    return bronze_rows.groupBy("year", "month", "day").agg(
        count("*").alias("row_count"),
        count_distinct("request_id").alias("request_ids"),
        count_distinct("delivery").alias("deliveries"),
        zeroifnull(F.sum(length("request_uri"))).alias("uri_chars"),
        zeroifnull(F.sum("duration_ms")).alias("duration_total"),
    )
