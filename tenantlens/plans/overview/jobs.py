"""Entry points for cross-domain jobs."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, lower

from tenantlens.defaults import AS_OF, LAKEHOUSE_CUTOFFS, OWN_TENANT_ID
from tenantlens.operators.incremental import split_loads_by_key
from tenantlens.operators.joins import lookup, union_all
from tenantlens.plans.activity.aggregates import get_daily_rollup
from tenantlens.plans.activity.archive import ActivityArchive
from tenantlens.plans.activity.events import read_events
from tenantlens.plans.api.aggregates import publish_aggregates
from tenantlens.plans.api.calls import publish_silver, read_calls
from tenantlens.plans.directory.dimensions import get_accounts
from tenantlens.plans.overview.alerts import (
    Thresholds,
    find_threshold_breaches,
    find_report_server_breaches,
)
from tenantlens.plans.overview.lakehouse import Lakehouse
from tenantlens.plans.overview.models import Models
from tenantlens.plans.overview.requests import (
    OVERVIEW_PAGE,
    Request,
    activity_dashboard,
    execute_requests,
    query_charts,
    api_dashboard,
)
from tenantlens.plans.overview.scorecard import build_scorecard
from tenantlens.plans.servers.portals import (
    deduplicate_probes,
    extract_probes,
    read_list_entries,
)
from tenantlens.sources.outputs import OutputFolder
from tenantlens.sources.tables import literal_table, read_table


def measure_query_on_demand(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[Request] = OVERVIEW_PAGE,
    as_of: datetime = AS_OF,
    lake_dir: str | None = None,
    tenant_id: str = OWN_TENANT_ID,
) -> DataFrame:
    """Execute report requests: named measures by grouping columns, with filters and row rules.

    ``lake_dir`` is a folder of published silver calls, their aggregates and archived events to
    query.
    """
    return execute_requests(
        Models(spark, data_dir, as_of, lake_dir, tenant_id), requests
    )


def api_reports_from_gold(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish silver and its aggregates, then query the API dashboard charts.

    Each chart uses the coarsest-grained table that gives an exact result. For custom requests,
    pass the same folder to ``measure_query_on_demand`` as ``lake_dir``.
    """
    out = OutputFolder(spark, out_dir)
    publish_silver(out, data_dir)
    publish_aggregates(out)
    return query_charts(
        Models(spark, data_dir, as_of, out.path).calls(), api_dashboard(as_of)
    )


def activity_reports_from_gold(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loads: int = 2,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Archive the events, refresh the daily rollup for changed days, and query it for each chart.

    Events are ingested in ``loads`` batches. A chart falls back to the archive if the rollup cannot
    give an exact result. For custom requests, pass the folder to ``measure_query_on_demand``.
    """
    out = OutputFolder(spark, out_dir)
    for batch in split_loads_by_key(
        read_table(spark, data_dir, "activity_events"), "row_id", loads
    ):
        ActivityArchive(out).merge(batch)
        out.report(
            "activity_daily_counts",
            {"days_counted": len(get_daily_rollup(out).refresh())},
        )
    model = Models(spark, data_dir, as_of, out.path).activity()
    return query_charts(model, activity_dashboard(as_of))


def api_lakehouse_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    cutoff: datetime | None = None,
    namespace: str = "api_lakehouse",
    as_of: datetime = AS_OF,
    tenant_id: str = OWN_TENANT_ID,
) -> DataFrame:
    """Update all lakehouse layers in ``out_dir`` with data that arrived before ``cutoff``.

    Without a cutoff, all data is loaded. Any session can then read ``<namespace>.<table>``.
    Returns reconciliation counts for the written tables.
    """
    out = OutputFolder(spark, out_dir)
    lakehouse = Lakehouse(out)
    read_input = partial(read_table, spark, data_dir)
    lakehouse.load_bronze(read_input("api_calls"), read_input("landed_files"), cutoff)
    lakehouse.build_silver()
    lakehouse.build_dimensions(read_input("directory_objects"), tenant_id)
    lakehouse.build_gold(as_of)
    lakehouse.publish(namespace)
    counts_by_table = lakehouse.reconcile()
    out.report("api_lakehouse_update", counts_by_table)
    rows = [(name, *counts) for name, counts in counts_by_table.items()]
    return literal_table(
        spark, rows, "table_name string, row_count bigint, calls_covered bigint"
    )


def api_lakehouse_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[datetime] = LAKEHOUSE_CUTOFFS,
    namespace: str = "api_lakehouse",
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Update the lakehouse up to each cutoff and then with all data, reconciling each run."""
    lake_dir = OutputFolder(spark, out_dir).path
    runs = []
    for run_no, cutoff in enumerate([*cutoffs, None], start=1):
        counts = api_lakehouse_update(
            spark, data_dir, lake_dir, cutoff, namespace, as_of
        )
        runs.append(counts.select(lit(run_no).alias("run_no"), "*"))
    return union_all(runs)


def report_server_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report server KPIs: availability, render times, failure rates and ownership.

    Availability covers only registered portals, not every URL that was ever probed.
    """
    files = read_table(spark, data_dir, "landed_files")
    registered_portals = read_list_entries(files, "portalRegister", "address")
    probes = deduplicate_probes(extract_probes(files)).withColumn(
        "address", lower("url")
    )
    return build_scorecard(
        read_table(spark, data_dir, "report_catalog"),
        read_table(spark, data_dir, "report_executions"),
        lookup(probes, registered_portals, "address", "left_semi"),
        get_accounts(read_table(spark, data_dir, "directory_objects")),
    )


def threshold_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    thresholds: Thresholds | None = None,
) -> DataFrame:
    """Publish all threshold breaches for the API, the analytics service and the portals."""
    calls = read_calls(
        spark, data_dir, "call_date", "app_id", "endpoint", "status_code", "duration_ms"
    )
    probes = deduplicate_probes(
        extract_probes(read_table(spark, data_dir, "landed_files"))
    )
    alerts = find_threshold_breaches(
        calls, read_events(spark, data_dir), probes, thresholds or Thresholds()
    )
    return OutputFolder(spark, out_dir).write_table("alerts", alerts)


def report_server_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_render_ms: int = 10_000,
) -> DataFrame:
    """Publish daily alerts for slow renders and portal authentication errors."""
    probes = deduplicate_probes(
        extract_probes(read_table(spark, data_dir, "landed_files"))
    )
    executions = read_table(spark, data_dir, "report_executions")
    alerts = find_report_server_breaches(executions, probes, max_render_ms)
    return OutputFolder(spark, out_dir).write_table("report_server_alerts", alerts)
