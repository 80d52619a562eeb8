"""Job entry points for the API call log."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tenantlens.defaults import AS_OF, OWN_TENANT_ID
from tenantlens.functions.times import days_before
from tenantlens.operators.calendars import build_date_dimension
from tenantlens.operators.clustering import Between, ClusteredTable
from tenantlens.operators.incremental import purge_expired, split_loads_by_arrival
from tenantlens.plans.api import (
    behaviour,
    bronze,
    forecast,
    gold,
    security,
    sketches,
    usage,
)
from tenantlens.plans.api.calls import (
    EXPORT_COLUMNS,
    SILVER_TABLE,
    map_log_columns,
    normalize_calls,
    publish_silver,
    read_calls,
    read_silver,
)
from tenantlens.plans.api.incremental import IncrementalGold
from tenantlens.plans.directory import dimensions
from tenantlens.sources.outputs import OutputFolder
from tenantlens.sources.tables import read_table

_CLUSTERED_TABLE = "silver_api_calls_clustered"


def api_call_log_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    days_back: int = 7,
) -> DataFrame:
    """Export the recent call log as CSV and JSON, newest first, with each call's endpoint.

    An empty period usually indicates an upstream feed failure, so the previous export is kept.
    """
    calls = map_log_columns(read_table(spark, data_dir, "api_calls"))
    recent_calls = calls.where(
        col("call_time") >= days_before(as_of, days_back)
    ).select(*EXPORT_COLUMNS)
    # Duplicates match on every column; the file row index lets the sort spread them across tasks.
    sorted_calls = recent_calls.orderBy(desc("call_time"), desc("_metadata.row_index"))
    files = [] if recent_calls.isEmpty() else ["api_call_log.csv", "api_call_log.json"]
    out = OutputFolder(spark, out_dir)
    out.report(
        "api_call_log_export", out.export_all(dict.fromkeys(files, sorted_calls))
    )
    return recent_calls


def api_calls_bronze_load(
    spark: SparkSession,
    inbox: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    retention_days: int = 365,
    deliveries: Sequence[str] = (),
) -> DataFrame:
    """Append new CSV deliveries of the call log to bronze, apply retention, and return daily totals.

    A delivery is a folder ``<inbox>/delivery=<name>``, moved there once it is complete. Each run
    ingests all pending deliveries, or only the pending ones listed in ``deliveries``.
    """
    out = OutputFolder(spark, out_dir)
    table = out.stored_table("bronze_api_calls", bronze.BRONZE_LAYOUT)
    loaded_deliveries = bronze.load_deliveries(table, inbox, deliveries)
    purge_result = purge_expired(table, "time_generated", as_of, retention_days)
    out.report(
        "api_calls_bronze_load",
        {"deliveries": loaded_deliveries, **purge_result._asdict()},
    )
    return bronze.compute_control_totals(table.read())


def api_calls_silver(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the clean calls, partitioned by day and sorted by application and time."""
    return publish_silver(OutputFolder(spark, out_dir), data_dir)


def api_calls_gold_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and publish the silver and daily gold tables from the raw log."""
    out = OutputFolder(spark, out_dir)
    silver = api_calls_silver(spark, data_dir, out.path)
    return out.write_table(
        "gold_api_calls_daily", gold.build_daily_gold(silver), gold.DAILY_LAYOUT
    )


def api_gold_incremental_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Merge the log into silver, refresh affected gold partitions, and return the full gold table.

    The log is split into ``loads`` batches in arrival order, each committed before the next.
    """
    out = OutputFolder(spark, out_dir)
    tables = IncrementalGold(out)
    raw_log = read_table(spark, data_dir, "api_calls")
    rewritten_days = [
        tables.load(batch)
        for batch in split_loads_by_arrival(raw_log, "time_received", "day", loads)
    ]
    out.report(
        "api_gold_incremental_refresh",
        {"days_rewritten": list(map(len, rewritten_days))},
    )
    return tables.gold.read()


def api_exact_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute exact user counts and latency percentiles per application by week, month and overall.

    Results are rolled up from the daily partial aggregates that ``api_gold_incremental_refresh``
    maintains in ``out_dir``. If none exist yet, they are first built from the input.
    """
    return _get_or_build_incremental_gold(spark, data_dir, out_dir).by_period()


def api_user_turnover(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute exact weekly counts of new, retained, reactivated and lapsed users per application.

    Like ``api_exact_rollup``, this reads the daily partial aggregates in ``out_dir`` instead of the
    calls. Calls without a user count as a single user.
    """
    return _get_or_build_incremental_gold(spark, data_dir, out_dir).user_turnover()


def api_calls_clustering(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, files: int = 64
) -> DataFrame:
    """Cluster the silver calls so that a filter on application or on time skips most files.

    If ``out_dir`` has no silver table yet, it is first built from the input. Choose ``files`` so
    that each file holds a few hundred megabytes. The result is read back from the clustered files.
    """
    out = OutputFolder(spark, out_dir)
    silver = (
        read_silver(out)
        if SILVER_TABLE in out.tables()
        else publish_silver(out, data_dir)
    )
    clustered = ClusteredTable(out, _CLUSTERED_TABLE)
    clustered.write(silver, ["app_id", "call_time"], files, also_bounded=["call_date"])
    return clustered.read()


def api_calls_lookup(
    spark: SparkSession,
    out_dir: str,
    app_id: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Look up clustered calls by application, date range or both, using file skipping."""
    filters = {
        "app_id": Between(app_id, app_id),
        "call_date": Between(first_day, last_day),
    }
    return ClusteredTable(OutputFolder(spark, out_dir), _CLUSTERED_TABLE).lookup(
        filters
    )


def api_endpoint_rankings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    latency_target_ms: float = gold.LATENCY_TARGET_MS,
) -> DataFrame:
    """Publish all endpoints ranked by volume and by error rate, flagging the slow ones."""
    calls = read_calls(spark, data_dir, "endpoint", "status_code", "duration_ms")
    rankings = gold.rank_endpoints(calls, latency_target_ms)
    return OutputFolder(spark, out_dir).write_table("gold_endpoint_rankings", rankings)


def api_app_governance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    max_error_rate: float = gold.MAX_ERROR_RATE,
) -> DataFrame:
    """Publish the application review, flagging idle, unregistered, high-error and error-only apps."""
    calls = read_calls(spark, data_dir, "app_id", "call_time", "status_code")
    review = gold.build_application_review(
        calls, _read_application_names(spark, data_dir), as_of, max_error_rate
    )
    return OutputFolder(spark, out_dir).write_table("gold_app_governance", review)


def api_endpoint_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the endpoint dimension, derived from the call log."""
    endpoints = gold.build_endpoint_dimension(
        map_log_columns(read_table(spark, data_dir, "api_calls"))
    )
    return OutputFolder(spark, out_dir).write_table("dim_endpoint", endpoints)


def calendar_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a date dimension covering the full calendar years spanned by the call log."""
    raw_log = read_table(spark, data_dir, "api_calls")
    calendar = build_date_dimension(raw_log, "time_generated", whole_years=True)
    return OutputFolder(spark, out_dir).write_table("dim_calendar", calendar)


def api_measures_by_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, latency, error and write measures per application."""
    columns = (
        "app_id",
        "user_id",
        "endpoint",
        "http_method",
        "status_code",
        "duration_ms",
    )
    return usage.summarize_by_application(
        read_calls(spark, data_dir, *columns), _read_application_names(spark, data_dir)
    )


def api_measures_under_slicers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute measures by month, method and status; a measure's filter overrides the matching slicer."""
    calls = read_calls(spark, data_dir, "call_date", "http_method", "status_code")
    return usage.compute_slicer_measures(calls)


def api_headline_cards(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return API-wide KPIs with their display labels."""
    calls = read_calls(
        spark,
        data_dir,
        "call_time",
        "call_date",
        "app_id",
        "http_method",
        "status_code",
    )
    return usage.build_kpi_cards(calls, as_of)


def api_category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize API usage by endpoint category."""
    calls = read_calls(
        spark, data_dir, "endpoint_category", "app_id", "status_code", "duration_ms"
    )
    return usage.summarize_by_category(calls)


def api_risk_quadrant(
    spark: SparkSession, data_dir: str, max_error_rate: float = gold.MAX_ERROR_RATE
) -> DataFrame:
    """Classify applications by volume and error rate to prioritize fixing those high in both."""
    calls = read_calls(spark, data_dir, "app_id", "status_code")
    return usage.assign_risk_quadrants(
        calls, _read_application_names(spark, data_dir), max_error_rate
    )


def api_monthly_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly executive summary: volume, its change, and the top application and endpoint."""
    calls = read_calls(
        spark, data_dir, "call_date", "app_id", "endpoint", "status_code"
    )
    return usage.build_monthly_overview(calls, _read_application_names(spark, data_dir))


def api_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume with week-over-week change, trailing totals and an anomaly score."""
    return usage.compute_daily_trend(
        read_calls(spark, data_dir, "call_date", "http_method", "status_code")
    )


def api_volume_anomalies(
    spark: SparkSession, data_dir: str, max_score: float = usage.MAX_ANOMALY_SCORE
) -> DataFrame:
    """Detect daily volume spikes per application (e.g. pagination loops) and their top endpoint."""
    calls = read_calls(spark, data_dir, "app_id", "call_date", "endpoint")
    return usage.detect_volume_anomalies(
        calls, _read_application_names(spark, data_dir), max_score
    )


def api_throttling_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize throttled calls by application and day to show where the API is saturated."""
    calls = read_calls(
        spark, data_dir, "app_id", "call_date", "call_time", "status_code"
    )
    return usage.summarize_daily_throttling(calls)


def api_star_summary(
    spark: SparkSession, data_dir: str, tenant_id: str = OWN_TENANT_ID
) -> DataFrame:
    """Aggregate calls by one attribute from each of the star schema's four dimensions."""
    directory = read_table(spark, data_dir, "directory_objects")
    calls = read_calls(
        spark,
        data_dir,
        "call_date",
        "app_id",
        "user_id",
        "endpoint",
        "is_error",
        "duration_ms",
    )
    applications = dimensions.application_dimension(directory, tenant_id)
    return usage.summarize_by_dimensions(
        calls, applications, dimensions.get_user_departments(directory)
    )


def api_date_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call measures at the grand total, year, quarter, month and day levels."""
    calls = read_calls(spark, data_dir, "call_date", "app_id", "user_id", "status_code")
    return usage.build_date_drilldown(calls)


def api_denied_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize denied calls by app and endpoint to find expired secrets and missing permissions."""
    calls = read_calls(
        spark, data_dir, "app_id", "endpoint", "user_id", "call_time", "status_code"
    )
    return security.summarize_denied_calls(
        calls, _read_application_names(spark, data_dir)
    )


def api_source_ips_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize calls by department and source IP address."""
    calls = read_calls(
        spark, data_dir, "user_id", "ip_address", "call_time", "status_code"
    )
    departments = dimensions.get_user_departments(
        read_table(spark, data_dir, "directory_objects")
    )
    return security.summarize_ips_by_department(calls, departments)


def api_sensitive_endpoint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report applications, registered or not, that call audit, role and security endpoints."""
    calls = normalize_calls(read_table(spark, data_dir, "api_calls"))
    return security.summarize_sensitive_calls(
        calls, _read_application_names(spark, data_dir)
    )


def api_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users per application."""
    calls = read_calls(spark, data_dir, "app_id", "call_date", "user_id")
    return sketches.estimate_rolling_active_users(calls)


def api_latency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per application by day, by month and overall."""
    calls = read_calls(spark, data_dir, "app_id", "call_date", "duration_ms")
    return sketches.estimate_latency_percentiles(calls)


def api_volume_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 28
) -> DataFrame:
    """Compare each application's recent daily volume with a forecast trained on earlier data."""
    calls = read_calls(spark, data_dir, "app_id", "call_date")
    return forecast.forecast_calls(calls, days_before(as_of, days).date(), days)


def app_behaviour_outliers(
    spark: SparkSession, data_dir: str, outlier_score: float = behaviour.OUTLIER_SCORE
) -> DataFrame:
    """Score how unusual each application's mix of endpoints, hours, writes and denials is."""
    calls = read_calls(
        spark,
        data_dir,
        "app_id",
        "call_time",
        "endpoint_category",
        "http_method",
        "status_code",
    )
    return behaviour.detect_behaviour_outliers(
        calls, _read_application_names(spark, data_dir), outlier_score
    )


def _read_application_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.get_application_names(
        read_table(spark, data_dir, "directory_objects")
    )


def _get_or_build_incremental_gold(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> IncrementalGold:
    tables = IncrementalGold(OutputFolder(spark, out_dir))
    if not tables.tallies.exists:
        tables.merge_into_silver(read_table(spark, data_dir, "api_calls"))
    tables.tally_new_calls()
    return tables
