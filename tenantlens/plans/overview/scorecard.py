"""Scorecard of key performance indicators for the report server."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tenantlens.operators.joins import union_all
from tenantlens.operators.measures import Measure, Percentile, summarize
from tenantlens.plans.refreshes.load import filter_data_refreshes
from tenantlens.plans.reportserver.catalog import (
    is_delivery_failed,
    flatten_subscriptions,
    ownerless_reports,
)
from tenantlens.plans.reportserver.executions import (
    EXECUTION_MEASURES,
    TOTAL_MS,
    filter_renders,
)
from tenantlens.plans.servers.portals import PROBE_MEASURES


def build_scorecard(
    catalog: DataFrame, executions: DataFrame, probes: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return one row per ``indicator``, with a null ``value`` if there is no data to measure."""
    timed_renders = filter_renders(executions).withColumn("total_ms", expr(TOTAL_MS))
    render_percentiles = {
        f"render_p{p}_ms": Percentile("total_ms", p / 100) for p in (50, 95)
    }
    refresh_measures = EXECUTION_MEASURES.pick(refresh_failure_rate="failure_share")
    deliveries = flatten_subscriptions(catalog).withColumn(
        "failed", is_delivery_failed()
    )
    return union_all(
        [
            _compute_indicators(
                probes, PROBE_MEASURES.pick(portal_availability="availability")
            ),
            _compute_indicators(timed_renders, render_percentiles),
            _compute_indicators(filter_data_refreshes(executions), refresh_measures),
            _compute_indicators(
                deliveries, {"subscription_failure_rate": "avg(int(failed))"}
            ),
            _compute_indicators(
                ownerless_reports(catalog, accounts), {"ownerless_reports": "count(*)"}
            ),
        ]
    )


def _compute_indicators(df: DataFrame, measures: Mapping[str, Measure]) -> DataFrame:
    metrics = summarize(df, [], measures).select(
        *(col(n).cast("double") for n in measures)
    )
    return metrics.unpivot([], list(measures), "indicator", "value")
