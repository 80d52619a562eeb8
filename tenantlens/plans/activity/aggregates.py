"""A daily rollup of archived events for dashboards, and the measures it can compute exactly.

The rollup stores the operation rather than its category, so the categorization rule can change. Its
grain includes every column used in a measure's condition, so it also supports slicer queries.
"""

from dataclasses import replace

from tenantlens.operators.measures import Measures, OverTime, summarize
from tenantlens.operators.rollups import DailyRollup
from tenantlens.operators.star import OwnCondition
from tenantlens.plans.activity.archive import ActivityArchive
from tenantlens.plans.activity.measures import EVENT_CONDITIONS, EVENT_MEASURES
from tenantlens.sources.layout import Layout
from tenantlens.sources.outputs import OutputFolder

DAILY_COUNTS_TABLE = "gold_activity_daily"
GRAIN = (
    "event_date",
    "capacity_id",
    "capacity_name",
    "workspace_id",
    "workspace_name",
    "operation",
    "user_type",
    "is_success",
)

_STORED_MEASURES = EVENT_MEASURES.pick("events", "automated_events")
_EVENT_COUNT = "coalesce(sum(events), 0)"


def _rewrite_for_rollup(measure: OwnCondition) -> OwnCondition:
    """Rewrite a ``count_if`` / ``count(*)`` measure to sum pre-aggregated event counts."""
    condition = measure.aggregate.removeprefix("count_if")
    total = measure.total and (
        _EVENT_COUNT
        if isinstance(measure.total, str)
        else _rewrite_for_rollup(measure.total)
    )
    return OwnCondition(
        measure.columns, f"coalesce(sum(events) FILTER (WHERE {condition}), 0)", total
    )


ROLLUP_CONDITIONS = {
    name: _rewrite_for_rollup(measure)
    for name, measure in EVENT_CONDITIONS.items()
    if measure.aggregate.startswith("count_if")
}

ROLLUP_MEASURES = Measures(
    {name: measure.sql for name, measure in ROLLUP_CONDITIONS.items()}
    | {
        name: replace(measure, aggregate=_EVENT_COUNT)
        for name, measure in EVENT_MEASURES.items()
        if isinstance(measure, OverTime)
        and measure.aggregate == EVENT_MEASURES["events"]
    }
    # A distinct count is exact when its column is part of the grain.
    | EVENT_MEASURES.pick("operations", "workspaces"),
    events=_EVENT_COUNT,
    automated_events="coalesce(sum(automated_events), 0)",
    automated_share="try_divide(sum(automated_events), sum(events))",
)


def get_daily_rollup(lake: OutputFolder) -> DailyRollup:
    """Return the daily rollup for the current state of the archive in ``lake``."""
    table = lake.stored_table(DAILY_COUNTS_TABLE, Layout(GRAIN[:1], GRAIN[1:]))
    source = ActivityArchive(lake).table
    return DailyRollup(
        source, table, lambda events: summarize(events, GRAIN, _STORED_MEASURES)
    )
