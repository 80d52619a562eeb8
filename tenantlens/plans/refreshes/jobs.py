"""Entry points for data refresh governance jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tenantlens.defaults import AS_OF
from tenantlens.functions.times import days_before
from tenantlens.plans.refreshes import freshness, load, risk
from tenantlens.plans.refreshes.policy import (
    RefreshPolicy,
    summarize_violations_by_report,
    find_violations,
)
from tenantlens.sources.outputs import OutputFolder
from tenantlens.sources.tables import read_table


def refresh_policy_violations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RefreshPolicy | None = None,
) -> DataFrame:
    """Check scheduled refreshes against the policy, and write the flagged reports and owners."""
    executions = read_table(spark, data_dir, "report_executions")
    catalog = read_table(spark, data_dir, "report_catalog")
    out = OutputFolder(spark, out_dir)
    violations = out.write_table(
        "refresh_violations",
        find_violations(executions, catalog, policy or RefreshPolicy()),
    )
    out.export(
        "flagged_reports.csv", summarize_violations_by_report(violations, catalog)
    )
    return violations


def interactive_refresh_top_users(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return each week's top users by interactive refreshes, with their peak hourly count."""
    return load.rank_top_interactive_users(
        read_table(spark, data_dir, "report_executions"), top
    )


def refresh_concurrency_peaks(
    spark: SparkSession, data_dir: str, limit: int = 5, headroom_percent: int = 30
) -> DataFrame:
    """Compute peak refresh concurrency and required slots, per data source and overall."""
    executions = read_table(spark, data_dir, "report_executions")
    return load.compute_peak_concurrency(executions, limit, headroom_percent)


def refresh_duration_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute refresh duration and scheduled refresh failure rate per report and data source."""
    return load.compute_duration_indicators(
        read_table(spark, data_dir, "report_executions")
    )


def refresh_hourly_load(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Count refreshes per hour, in total and for the most refreshed reports."""
    return load.summarize_hourly_load(
        read_table(spark, data_dir, "report_executions"), top
    )


def refresh_failure_risk(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 31
) -> DataFrame:
    """Predict failure risk for refreshes in the last ``days`` days, training on earlier ones."""
    executions = read_table(spark, data_dir, "report_executions")
    catalog = read_table(spark, data_dir, "report_catalog")
    return risk.predict_failure_risk(executions, catalog, days_before(as_of, days))


def report_data_freshness(
    spark: SparkSession, data_dir: str, max_age_hours: float = freshness.MAX_AGE_HOURS
) -> DataFrame:
    """Compare each report's data age at render time with the freshness objective, by week."""
    executions = read_table(spark, data_dir, "report_executions")
    return freshness.summarize_weekly_freshness(executions, max_age_hours)
