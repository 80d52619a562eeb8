"""Measure definitions for the activity model, evaluated over cleaned events."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column

from tenantlens.functions.text import is_true
from tenantlens.functions.times import days_before, to_sql_timestamp
from tenantlens.operators.measures import Measures, OverTime
from tenantlens.operators.star import OwnCondition
from tenantlens.operators.timeline import Timeline

# A day is a spike if it exceeds SPIKE_FACTOR times the average over MOVING_AVERAGE_DAYS days.
SPIKE_FACTOR = 1.5
MOVING_AVERAGE_DAYS = 7

# Lookback windows for reports, in days.
RECENT_PERIODS = (7, 30, 90)

_EVENT_COUNT = "count(*)"
_USER = "lower(coalesce(user_id, ''))"
_FAILED_REFRESHES = (
    "count_if(operation_category = 'Refresh' AND is_success IS NOT TRUE)"
)
_IS_SERVICE_PRINCIPAL = "lower(user_type) = 'serviceprincipal'"
_IS_AUTOMATED = f"{_IS_SERVICE_PRINCIPAL} OR contains(lower(user_id), '@app')"


def is_spike(days: Timeline, figure: str, factor: float = SPIKE_FACTOR) -> Column:
    """Flag days where ``figure`` is strictly greater than ``factor`` times its moving average."""
    return is_true(days.ratio_to_average(figure, MOVING_AVERAGE_DAYS) > factor)


# Measures that filter on event category, outcome or user type. A null ``is_success`` counts as
# a failure.
_category_measure = partial(OwnCondition, ["operation_category"])
_outcome_measure = partial(OwnCondition, ["is_success"])
_category_outcome_measure = partial(OwnCondition, ["operation_category", "is_success"])
_user_type_measure = partial(OwnCondition, ["user_type"])
_REFRESHES = _category_measure("count_if(operation_category = 'Refresh')")
EVENT_CONDITIONS = {
    "reports_viewed": _category_measure(
        "count(DISTINCT if(operation_category = 'Consultation', coalesce(report_id, ''), NULL))"
    ),
    "api_events": _category_measure(
        "count_if(operation_category IN ('API Read', 'API Write'))"
    ),
    "refreshes": _REFRESHES,
    "exports": _category_measure("count_if(operation_category = 'Export')"),
    "consultations": _category_measure("count_if(operation_category = 'Consultation')"),
    "successes": _outcome_measure("count_if(is_success)"),
    "failures": _outcome_measure("count_if(is_success IS NOT TRUE)"),
    "success_rate": _outcome_measure("count_if(is_success)", _EVENT_COUNT),
    "failed_refreshes": _category_outcome_measure(_FAILED_REFRESHES),
    "refresh_failure_rate": _category_outcome_measure(_FAILED_REFRESHES, _REFRESHES),
    "service_principal_events": _user_type_measure(
        f"count_if({_IS_SERVICE_PRINCIPAL})"
    ),
    "service_principal_share": _user_type_measure(
        f"count_if({_IS_SERVICE_PRINCIPAL})", _EVENT_COUNT
    ),
}

EVENT_MEASURES = Measures(
    # Volume. Distinct counts treat null and empty as one value; user IDs are case-insensitive.
    events=_EVENT_COUNT,
    distinct_users=f"count(DISTINCT {_USER})",
    operations="count(DISTINCT coalesce(operation, ''))",
    workspaces="count(DISTINCT coalesce(workspace_id, ''))",
    datasets_used="count(DISTINCT coalesce(dataset_id, ''))",
    **{name: measure.sql for name, measure in EVENT_CONDITIONS.items()},
    # Automation, identified by either user type or user ID
    automated_events=f"count_if({_IS_AUTOMATED})",
    automated_share=f"try_divide(count_if({_IS_AUTOMATED}), {_EVENT_COUNT})",
    active_automations=f"count(DISTINCT if({_IS_AUTOMATED}, nullif({_USER}, ''), NULL))",
    # Time series
    previous_day_events=OverTime(
        _EVENT_COUNT, "event_date", partial(Timeline.earlier, periods=1)
    ),
    day_change=OverTime(
        _EVENT_COUNT, "event_date", partial(Timeline.change, periods=1)
    ),
    moving_average=OverTime(
        _EVENT_COUNT,
        "event_date",
        partial(Timeline.average, periods=MOVING_AVERAGE_DAYS),
    ),
    is_spike=OverTime(_EVENT_COUNT, "event_date", is_spike),
)


def event_measures_as_of(as_of: datetime) -> Measures:
    """Return ``EVENT_MEASURES`` plus ``events_7d``, ``users_7d``, etc., relative to ``as_of``."""
    measures = Measures(EVENT_MEASURES)
    for days in RECENT_PERIODS:
        is_recent = f"created_at >= {to_sql_timestamp(days_before(as_of, days))}"
        measures[f"events_{days}d"] = f"count_if({is_recent})"
        measures[f"users_{days}d"] = f"count(DISTINCT if({is_recent}, {_USER}, NULL))"
    return measures
