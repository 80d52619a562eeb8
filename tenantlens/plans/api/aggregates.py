"""Pre-aggregated call tables for dashboards, and the measures that roll up exactly from them.

The tables store counts, sums, minimums and maximums; rates and averages are derived at query time.
Distinct counts and percentiles are non-additive, so those queries fall back to call-level data.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from tenantlens.operators.measures import Measures, MostFrequent, OverTime, summarize
from tenantlens.plans.api.calls import SILVER_TABLE, read_silver
from tenantlens.plans.api.measures import CALL_CONDITIONS, CALL_MEASURES
from tenantlens.sources.layout import Layout
from tenantlens.sources.outputs import OutputFolder

# Grouping columns per aggregate. Each rolls up from the last preceding one that covers its grain.
GRAINS = {
    "gold_daily": (
        "call_date",
        "app_id",
        "endpoint",
        "endpoint_category",
        "http_method",
    ),
    "gold_endpoint": ("endpoint",),
}

_COUNT_MEASURES = (
    "calls",
    "app_only_calls",
    "delegated_calls",
    "granted_calls",
    "errors",
    "errors_4xx",
    "errors_5xx",
    "unauthorized",
    "forbidden",
    "denied_calls",
    "throttled_calls",
    "write_calls",
)
_RATIO_NUMERATORS = {
    "error_rate": "errors",
    "denied_share": "denied_calls",
    "throttled_share": "throttled_calls",
    "write_rate": "write_calls",
}

# The SQL expression that rolls up each stored measure to a coarser grain.
_ROLLUP_EXPRS = {
    **{name: f"coalesce(sum({name}), 0)" for name in (*_COUNT_MEASURES, "timed_calls")},
    "total_duration_ms": "sum(total_duration_ms)",
    "max_duration_ms": "max(max_duration_ms)",
    "first_call": "min(first_call)",
    "last_call": "max(last_call)",
}
_CALL_COUNT = _ROLLUP_EXPRS["calls"]

ROLLED_UP_CONDITIONS = {
    name: replace(
        measure,
        aggregate=_ROLLUP_EXPRS[_RATIO_NUMERATORS.get(name, name)],
        total=measure.total and _CALL_COUNT,
    )
    for name, measure in CALL_CONDITIONS.items()
    if name in _COUNT_MEASURES or name in _RATIO_NUMERATORS
}

ROLLED_UP_MEASURES = Measures(
    _ROLLUP_EXPRS
    | {name: measure.sql for name, measure in ROLLED_UP_CONDITIONS.items()}
    | {
        name: replace(measure, aggregate=_CALL_COUNT)
        for name, measure in CALL_MEASURES.items()
        if isinstance(measure, OverTime) and measure.aggregate == CALL_MEASURES["calls"]
    },
    avg_duration_ms="try_divide(sum(total_duration_ms), sum(timed_calls))",
    top_app=MostFrequent("app_name", _CALL_COUNT),
    top_endpoint=MostFrequent("endpoint", _CALL_COUNT),
)


def publish_aggregates(lake: OutputFolder) -> None:
    """Build and write all aggregate tables in ``lake``, scanning the silver table once."""
    silver_version = _get_silver_version(lake)
    tables: dict[str, DataFrame] = {}
    for name, grain in GRAINS.items():
        if finer_tables := [
            df for table, df in tables.items() if set(grain) <= set(GRAINS[table])
        ]:
            aggregated = summarize(finer_tables[-1], grain, _ROLLUP_EXPRS)
        else:
            aggregated = summarize(
                read_silver(lake), grain, CALL_MEASURES.pick(*_ROLLUP_EXPRS)
            )
        tables[name] = lake.write_table(name, aggregated, Layout(sort_by=grain))
    row_counts = {name: df.count() for name, df in tables.items()}
    lake.report("call_aggregates", {"silver": silver_version, "rows": row_counts})


def read_current_aggregates(lake: OutputFolder) -> dict[str, DataFrame]:
    """Return the aggregates, coarsest first, or an empty dict if missing or older than silver."""
    report = lake.latest_report("call_aggregates")
    if not report or report["silver"] != _get_silver_version(lake):
        return {}
    names = sorted(
        report["rows"], key=lambda name: (report["rows"][name], len(GRAINS[name]))
    )
    return {name: lake.read_table(name) for name in names}


def _get_silver_version(lake: OutputFolder) -> str:
    return lake.location(SILVER_TABLE).rpartition("/")[2]
