"""Measure definitions for the API call model, evaluated over cleaned calls."""

from datetime import datetime
from functools import partial

from tenantlens.functions.times import days_before, to_sql_timestamp
from tenantlens.operators.measures import Measures, MostFrequent, OverTime, Percentile
from tenantlens.operators.star import OwnCondition
from tenantlens.operators.timeline import Timeline

_CALL_COUNT = "count(*)"
_CALLS_PER_DAY = f"try_divide({_CALL_COUNT}, count(DISTINCT call_date))"
_ERRORS = "count_if(status_code >= 400)"
_THROTTLED = "count_if(status_code = 429)"
_DENIED = "count_if(status_code IN (401, 403))"
_WRITES = "count_if(upper(http_method) IN ('POST', 'PUT', 'PATCH', 'DELETE'))"
_APPS = "count(DISTINCT app_id)"
_APPS_WITH_ERRORS = "count(DISTINCT if(status_code >= 400, app_id, NULL))"
_APPS_WITH_NON_ERROR_CALLS = "count(DISTINCT if(status_code >= 400, NULL, app_id))"

# Status and write measures. A call with a null status counts as neither granted nor an error.
_status_measure = partial(OwnCondition, ["status_code"])
_method_measure = partial(OwnCondition, ["http_method"])
CALL_CONDITIONS = {
    "granted_calls": _status_measure("count_if(status_code < 400)"),
    "errors": _status_measure(_ERRORS),
    "error_rate": _status_measure(_ERRORS, _CALL_COUNT),
    "errors_4xx": _status_measure("count_if(status_code BETWEEN 400 AND 499)"),
    "errors_5xx": _status_measure("count_if(status_code >= 500)"),
    "unauthorized": _status_measure("count_if(status_code = 401)"),
    "forbidden": _status_measure("count_if(status_code = 403)"),
    "denied_calls": _status_measure(_DENIED),
    "denied_share": _status_measure(_DENIED, _CALL_COUNT),
    "throttled_calls": _status_measure(_THROTTLED),
    "throttled_share": _status_measure(_THROTTLED, _CALL_COUNT),
    "apps_with_errors": _status_measure(_APPS_WITH_ERRORS),
    "error_app_share": _status_measure(_APPS_WITH_ERRORS, _APPS),
    "write_calls": _method_measure(_WRITES),
    "write_rate": _method_measure(_WRITES, _CALL_COUNT),
}

CALL_MEASURES = Measures(
    # Volume. Distinct counts include the empty string as a value; ``named_users`` excludes it.
    calls=_CALL_COUNT,
    app_only_calls="count_if(user_id = '')",
    delegated_calls="count_if(user_id <> '')",
    distinct_apps=_APPS,
    distinct_users="count(DISTINCT user_id)",
    approx_distinct_users="approx_count_distinct(user_id)",
    named_users="count(DISTINCT nullif(user_id, ''))",
    distinct_endpoints="count(DISTINCT coalesce(endpoint, ''))",
    calls_per_day=_CALLS_PER_DAY,
    excess_over_one_day=f"try_divide({_CALL_COUNT} - {_CALLS_PER_DAY}, {_CALLS_PER_DAY})",
    first_call="min(call_time)",
    last_call="max(call_time)",
    top_app=MostFrequent("app_name"),
    top_endpoint=MostFrequent("endpoint"),
    # Latency
    timed_calls="count(duration_ms)",
    avg_duration_ms="avg(duration_ms)",
    max_duration_ms="bigint(max(duration_ms))",
    total_duration_ms="sum(duration_ms)",
    p95_duration_ms=Percentile("duration_ms", 0.95),
    approx_p95_duration_ms="double(approx_percentile(duration_ms, 0.95, 1000))",
    # Status and writes
    **{name: condition.sql for name, condition in CALL_CONDITIONS.items()},
    only_error_app_share=f"try_divide({_APPS} - {_APPS_WITH_NON_ERROR_CALLS}, {_APPS})",
    # Time series
    wow_change=OverTime(_CALL_COUNT, "call_date", partial(Timeline.change, periods=7)),
    mom_change=OverTime(
        _CALL_COUNT, "month_start", partial(Timeline.change, periods=1), monthly=True
    ),
    calls_last_7_days=OverTime(
        _CALL_COUNT, "call_date", partial(Timeline.trailing_total, periods=7)
    ),
    calls_last_30_days=OverTime(
        _CALL_COUNT, "call_date", partial(Timeline.trailing_total, periods=30)
    ),
    anomaly_score=OverTime(
        _CALL_COUNT, "call_date", Timeline.excess_over_average, looks_back=False
    ),
)


def call_measures_as_of(as_of: datetime) -> Measures:
    """Return ``CALL_MEASURES`` plus trailing 7- and 30-day call counts and week-over-week change."""
    calls_7d, calls_14d, calls_30d = (
        f"count_if(call_time >= {to_sql_timestamp(days_before(as_of, days))}"
        f" AND call_time < {to_sql_timestamp(as_of)})"
        for days in (7, 14, 30)
    )
    calls_prior_7d = f"({calls_14d} - {calls_7d})"
    change_7d = f"try_divide({calls_7d} - {calls_prior_7d}, {calls_prior_7d})"
    return Measures(
        CALL_MEASURES, calls_7d=calls_7d, calls_30d=calls_30d, change_7d=change_7d
    )
