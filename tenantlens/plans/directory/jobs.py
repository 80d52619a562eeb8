"""Entry points for the directory and its logs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from tenantlens.defaults import AS_OF, OWN_TENANT_ID
from tenantlens.functions.times import days_before
from tenantlens.operators.joins import attach, union_all
from tenantlens.operators.measures import summarize
from tenantlens.plans.directory import dimensions, logs
from tenantlens.sources.layout import Layout
from tenantlens.sources.outputs import OutputFolder
from tenantlens.sources.pages import extract_records
from tenantlens.sources.tables import read_table


def directory_dimensions_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tenant_id: str = OWN_TENANT_ID,
) -> DataFrame:
    """Export the directory and publish its user and application dimensions.

    Users and service principals are exported as CSV and JSON. Returns the union of both dimensions.
    """
    directory = read_table(spark, data_dir, "directory_objects")
    out = OutputFolder(spark, out_dir)
    datasets = {
        "users": dimensions.filter_users(directory),
        "service_principals": dimensions.filter_service_principals(directory),
    }
    files = {
        f"{name}.{fmt}": df for name, df in datasets.items() for fmt in ("csv", "json")
    }
    out.report("directory_dimensions_export", out.export_all(files))

    users = out.write_table("dim_user", dimensions.user_dimension(directory))
    applications = out.write_table(
        "dim_application", dimensions.application_dimension(directory, tenant_id)
    )
    members = [
        users.withColumns({"dimension": lit("user"), "member_id": col("user_id")}),
        applications.withColumns(
            {"dimension": lit("application"), "member_id": col("app_id")}
        ),
    ]
    return union_all(members).select(
        "dimension",
        "member_id",
        "display_name",
        "account_enabled",
        "user_principal_name",
        "department",
        "job_title",
        "service_principal_type",
        "owner_tenant_id",
        "is_external",
    )


def signins_silver(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the landed sign-in pages: nested records to bronze, deduplicated rows to silver."""
    out = OutputFolder(spark, out_dir)
    records = extract_records(read_table(spark, data_dir, "landed_files"), "signIns")
    bronze = _write_bronze(out, "bronze_signins", records)
    return out.write_table("silver_signins", logs.flatten_signins(bronze))


def directory_audits_silver(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the landed audit pages: nested records to bronze, deduplicated rows to silver."""
    out = OutputFolder(spark, out_dir)
    records = extract_records(
        read_table(spark, data_dir, "landed_files"), "directoryAudits"
    )
    bronze = _write_bronze(out, "bronze_directory_audits", records)
    return out.write_table("silver_directory_audits", logs.flatten_audits(bronze))


def directory_audit_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the gold summary of administrative actions per day, category and activity."""
    records = extract_records(
        read_table(spark, data_dir, "landed_files"), "directoryAudits"
    )
    summary = logs.summarize_daily_actions(logs.flatten_audits(records))
    return OutputFolder(spark, out_dir).write_table(
        "gold_directory_audit_summary", summary
    )


def directory_signin_measures(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days_back: int = 7
) -> DataFrame:
    """Return one row of summary measures for users, service principals and recent sign-ins."""
    directory = read_table(spark, data_dir, "directory_objects")
    records = extract_records(read_table(spark, data_dir, "landed_files"), "signIns")
    signins = logs.flatten_signins(records)
    recent_signins = signins.where(col("created_at") >= days_before(as_of, days_back))
    return attach(
        summarize(directory, [], logs.DIRECTORY_MEASURES),
        summarize(recent_signins, [], logs.SIGNIN_MEASURES),
        keys=[],
    )


def _write_bronze(out: OutputFolder, name: str, records: DataFrame) -> DataFrame:
    with_fetch_date = records.withColumn("fetch_date", to_date("fetched_at"))
    return out.write_table(name, with_fetch_date, Layout(partition_by=["fetch_date"]))
