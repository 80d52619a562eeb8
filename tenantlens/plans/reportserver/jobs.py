"""Entry points for report server jobs."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from tenantlens.defaults import AS_OF, QUARTER, REPORT_SERVER_URL
from tenantlens.functions.times import days_before, quarter_bounds
from tenantlens.operators.incremental import upsert
from tenantlens.plans.directory import dimensions
from tenantlens.plans.reportserver import (
    catalog,
    executions,
    lineage,
    migration,
    reviews,
)
from tenantlens.sources.formats import read_json, read_replacements
from tenantlens.sources.outputs import OutputFolder
from tenantlens.sources.tables import read_table

logger = logging.getLogger(__name__)


def report_server_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the server's five inventories as CSV, and their one-row summary as JSON."""
    inventories = catalog.build_inventories(
        read_table(spark, data_dir, "report_catalog")
    )
    out = OutputFolder(spark, out_dir)
    row_counts = out.export_all({f"{name}.csv": df for name, df in inventories.items()})
    count_columns = (
        lit(row_counts[f"{name}.csv"])
        .cast("bigint")
        .alias(f"{name.removesuffix('s')}_count")
        for name in inventories
    )
    total_bytes = zeroifnull(F.sum("size_bytes")).alias("total_report_bytes")
    summary = inventories["reports"].agg(*count_columns, total_bytes)
    out.export("summary.json", summary)
    return summary


def report_permissions_migration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target_roles: Sequence[str] = migration.STANDARD_ROLES,
    dry_run: bool = False,
) -> DataFrame:
    """Export all permissions and upsert those of non-inheriting items into the target.

    Grants of roles missing from the target are reported as warnings. A dry run does not modify
    the target.
    """
    items = read_table(spark, data_dir, "report_catalog")
    out = OutputFolder(spark, out_dir)
    out.export(
        "permissions.json",
        items.select("path", "type_name", "inherit_parent", "policies"),
    )

    exported = read_json(
        spark, out.location("permissions.json"), migration.PERMISSIONS_EXPORT_SCHEMA
    )
    outcomes = migration.classify_grants(exported, target_roles)
    missing_role_grants = outcomes.where(col("outcome") == "role_missing").drop(
        "target_role", "outcome"
    )
    if warning_count := out.export("missing_role_warnings.csv", missing_role_grants):
        logger.warning("%d grants name a role that the target lacks.", warning_count)
    if not dry_run:
        policies = migration.target_policies(exported, target_roles)
        upsert(out.stored_table("target_policies"), policies, ["path"])
    return outcomes


def report_datasource_migration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mapping_csv: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Upsert shared data sources into the target and list those that need a password.

    The ``From,To`` replacements in ``mapping_csv`` are applied to connection strings in order. A
    dry run returns the same changes without modifying the target.
    """
    replacements = read_replacements(spark, mapping_csv) if mapping_csv else []
    definitions = catalog.flatten_data_source_definitions(
        read_table(spark, data_dir, "report_catalog")
    )
    out = OutputFolder(spark, out_dir)
    target = out.stored_table("target_data_sources")
    existing = target.read() if target.exists else definitions.limit(0)

    changes = migration.plan_data_source_changes(definitions, existing, replacements)
    out.export(
        "passwords_needed.csv",
        changes.where("needs_password").select("path", "user_name"),
    )
    if not dry_run:
        upsert(target, changes.select(definitions.columns), ["path"])
    return changes


def report_subscription_migration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mapping_csv: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Export report subscriptions and upsert them into the target with remapped recipients.

    The ``From,To`` replacements in ``mapping_csv`` are applied to addresses in order. Data-driven
    subscriptions get their recipients from a query, so they are listed for manual review.
    """
    replacements = read_replacements(spark, mapping_csv) if mapping_csv else []
    reports = catalog.filter_items_by_type(
        read_table(spark, data_dir, "report_catalog"), "Report"
    )
    data_driven = catalog.flatten_subscriptions(reports).where("is_data_driven")
    exports = {
        "subscriptions.json": catalog.explode_subscriptions(reports),
        "data_driven_subscriptions.csv": data_driven,
    }
    out = OutputFolder(spark, out_dir)
    out.report("report_subscription_migration", out.export_all(exports))

    exported = read_json(
        spark, out.location("subscriptions.json"), migration.SUBSCRIPTIONS_EXPORT_SCHEMA
    )
    if not dry_run:
        migrated = migration.target_subscriptions(exported, replacements)
        upsert(out.stored_table("target_subscriptions"), migrated, ["path"])
    return migration.plan_setting_changes(exported, replacements)


def migration_validation(
    spark: SparkSession, data_dir: str, target_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile the source catalog with the one in ``target_dir`` and return the differences.

    Each server's totals are written as JSON, and the run report records whether they all match.
    """
    catalogs = (
        read_table(spark, folder, "report_catalog") for folder in (data_dir, target_dir)
    )
    differences = migration.compare_inventories(*catalogs)
    totals = differences.where("is_total")
    pivoted_totals = totals.groupBy().pivot(
        "inventory", list(catalog.inventory_count_columns())
    )
    out = OutputFolder(spark, out_dir)
    out.export_all(
        {
            f"{side}_summary.json": pivoted_totals.sum(f"{side}_count")
            for side in ("source", "target")
        }
    )
    out.report(
        "migration_validation",
        {"all_totals_match": totals.where("NOT matches").isEmpty()},
    )
    return differences


def report_access_review(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quarter: str = QUARTER,
) -> DataFrame:
    """Write an access review with each grant's scope, account and usage during the quarter."""
    start, end = quarter_bounds(quarter)
    execution_log = read_table(spark, data_dir, "report_executions")
    review = reviews.access_review(
        read_table(spark, data_dir, "report_catalog"),
        dimensions.get_accounts(read_table(spark, data_dir, "directory_objects")),
        execution_log.where((col("time_start") >= start) & (col("time_start") < end)),
    )
    return OutputFolder(spark, out_dir).write_table("access_review", review)


def unused_content_review(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    idle_days: int = 90,
) -> DataFrame:
    """Classify items as live, needed or unused, and export the unused ones with their owners."""
    usage_states = reviews.classify_content_usage(
        read_table(spark, data_dir, "report_catalog"),
        read_table(spark, data_dir, "report_executions"),
        days_before(as_of, idle_days),
    )
    unused = usage_states.where(col("state") == "unused").drop("state")
    OutputFolder(spark, out_dir).export("unused_content.csv", unused)
    return usage_states.drop("created_by")


def report_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reports that need rebinding to shared data sources or reference missing items."""
    return lineage.check_references(read_table(spark, data_dir, "report_catalog"))


def report_effective_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's role assignments after inheritance, and where each was granted."""
    return lineage.resolve_effective_permissions(
        read_table(spark, data_dir, "report_catalog")
    )


def datasource_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items affected by moving each data source, with subscription and run counts."""
    dependents = lineage.find_data_source_dependents(
        read_table(spark, data_dir, "report_catalog")
    )
    execution_log = read_table(spark, data_dir, "report_executions")
    return executions.with_usage(dependents, execution_log, "item_path").select(
        "source_path", "item_path", "type_name", "hops", "subscription_count", "runs"
    )


def reports_without_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports without an active owner, with their usage metrics."""
    accounts = dimensions.get_accounts(read_table(spark, data_dir, "directory_objects"))
    reports = catalog.ownerless_reports(
        read_table(spark, data_dir, "report_catalog"), accounts
    )
    return executions.with_usage(
        reports, read_table(spark, data_dir, "report_executions"), "path"
    )


def oversized_reports(
    spark: SparkSession, data_dir: str, max_bytes: int = 10**9
) -> DataFrame:
    """Return reports over the size limit for imported data, with their usage metrics."""
    reports = catalog.find_oversized_reports(
        read_table(spark, data_dir, "report_catalog"), max_bytes
    )
    return executions.with_usage(
        reports, read_table(spark, data_dir, "report_executions"), "path"
    )


def subscription_failures(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return subscriptions whose latest delivery failed within the last 24 hours."""
    items = read_table(spark, data_dir, "report_catalog")
    return catalog.find_failed_subscriptions(items, days_before(as_of, 1))


def subscriptions_per_report(
    spark: SparkSession, data_dir: str, cap: int = 10
) -> DataFrame:
    """Count subscriptions per report and flag reports above ``cap``."""
    return catalog.rank_reports_by_subscriptions(
        read_table(spark, data_dir, "report_catalog"), cap
    )


def report_render_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    server_url: str = REPORT_SERVER_URL,
) -> DataFrame:
    """Validate every logged render, write the results as CSV and report the OK and KO totals."""
    results = executions.check_renders(
        read_table(spark, data_dir, "report_executions"), server_url
    )
    out = OutputFolder(spark, out_dir)
    total_count = out.export("render_check.csv", results)
    passed_count = results.where(col("verdict") == "OK").count()
    out.report(
        "report_render_check", {"OK": passed_count, "KO": total_count - passed_count}
    )
    return results


def report_recent_failures(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return executions that failed in the last 24 hours, numbered newest first."""
    execution_log = read_table(spark, data_dir, "report_executions")
    return executions.find_failures_since(execution_log, days_before(as_of, 1))


def recurring_execution_errors(
    spark: SparkSession, data_dir: str, min_days: int = 3
) -> DataFrame:
    """Return errors and timeouts that recur for a report on at least ``min_days`` distinct days."""
    return executions.find_recurring_errors(
        read_table(spark, data_dir, "report_executions"), min_days
    )


def slowest_reports(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days_back: int = 30,
    top: int = 20,
) -> DataFrame:
    """Return the reports with the highest mean execution time in the last ``days_back`` days."""
    execution_log = read_table(spark, data_dir, "report_executions")
    return executions.rank_slowest_items(
        execution_log.where(col("time_start") > days_before(as_of, days_back)), top
    )


def weekly_slow_reports(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each week's slowest reports, with render time percentiles and failure rates."""
    return executions.rank_slowest_reports_by_week(
        read_table(spark, data_dir, "report_executions"), top
    )
