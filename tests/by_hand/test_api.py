from datetime import date

from tenantlens.defaults import OWN_TENANT_ID
from tenantlens.plans.api import jobs
from tests.builders import make_application, utc_timestamp, make_api_call, make_user
from tests.comparison import assert_rows, collect_sorted_rows

DAY = "2026-03-02"
HOST = "https://graph.example"


def calls(count, time=DAY, status=200, path="/v1.0/users", **columns):
    uri = path and HOST + path
    return [
        make_api_call(time, response_status_code=status, request_uri=uri, **columns)
        for _ in range(count)
    ]


def test_gold_counts_a_call_as_late_only_after_a_full_hour(spark, tables):
    on_time_call = make_api_call(
        f"{DAY} 10:00", f"{DAY} 11:00", duration_ms=10, user_id=""
    )
    log = [
        on_time_call,
        on_time_call,
        make_api_call(f"{DAY} 10:00", f"{DAY} 11:00:01", duration_ms=None),
    ]
    log += [make_api_call(f"{DAY} 23:59", "2026-03-09", duration_ms=30, user_id="u")]
    log += [
        make_api_call(
            "2026-03-03", app_id=None, response_status_code=400, duration_ms=None
        )
    ]
    assert_rows(
        jobs.api_gold_incremental_refresh(spark, tables(api_calls=log)),
        (date(2026, 3, 2), "app", 3, 0, 2, 2, 29.0),
        (date(2026, 3, 3), "", 1, 1, 0, 1, None),
    )


def test_endpoint_rankings_allow_ties_and_use_exclusive_latency_threshold(
    spark, tables
):
    log = calls(2, status=None, duration_ms=2000) + calls(
        1, status=399, path=None, duration_ms=None
    )
    log += calls(2, status=400, path="/v1.0/Users", duration_ms=2001)
    assert_rows(
        jobs.api_endpoint_rankings(spark, tables(api_calls=log)),
        ("/users", 2, 0, 0.0, 2000.0, 2000.0, 1, 2, False),
        ("/Users", 2, 2, 1.0, 2001.0, 2001.0, 1, 1, True),
        ("", 1, 0, 0.0, None, None, 3, 2, False),
    )


def test_app_governance_flags_applications_for_review(spark, tables):
    log = (
        calls(19) + calls(1, status=500) + calls(1, "2026-03-01 23:59:59", app_id="old")
    )
    log += calls(1, status=404, app_id="stray") + calls(1, app_id="")
    directory = [
        make_application("app", "A"),
        make_application("old", "O"),
        make_application("unused", "U"),
    ]
    assert_rows(
        jobs.api_app_governance(
            spark, tables(api_calls=log, directory_objects=directory)
        ),
        ("app", "A", True, 20, 1, 0.05, utc_timestamp(DAY), 20, False, False, False),
        (
            "old",
            "O",
            True,
            1,
            0,
            0.0,
            utc_timestamp("2026-03-01 23:59:59"),
            0,
            True,
            False,
            False,
        ),
        ("unused", "U", True, 0, 0, None, None, 0, True, False, False),
        ("stray", None, False, 1, 1, 1.0, utc_timestamp(DAY), 1, False, True, True),
    )


def test_endpoint_dimension_uses_first_matching_category(spark, tables):
    log = calls(1, path="/v1.0/USERS/messages/?$top=1") + calls(1, path=None)
    log += calls(1, path="/BETA/drive", request_method="patch") + calls(
        1, path="/BETA/drive"
    )
    log += calls(1, path="/v1.0/sites")
    assert_rows(
        jobs.api_endpoint_dimension(spark, tables(api_calls=log)).drop("sub_category"),
        ("/USERS/messages", "Identity", "v1.0", False),
        (f"{HOST}/BETA/drive", "Files", "beta", True),
        ("/sites", "Other", "v1.0", False),
    )


def test_calendar_dimension_covers_full_years(spark, tables):
    log = calls(1, "2024-12-29") + calls(1, "2025-01-02 23:59")
    days = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            jobs.calendar_dimension(spark, tables(api_calls=log))
        )
    }
    assert (min(days), max(days), len(days)) == (
        date(2024, 1, 1),
        date(2025, 12, 31),
        731,
    )
    sunday = (
        2024,
        4,
        12,
        "December",
        29,
        7,
        "Sunday",
        True,
        "2024-12",
        "2024-Q4",
        True,
    )
    assert (
        days[date(2024, 12, 29)] == sunday
        and sum(day[-1] for day in days.values()) == 5
    )


def test_error_measures_ignore_status_slicer_and_write_measures_ignore_method_slicer(
    spark, tables
):
    log = (
        calls(3) + calls(1, "2026-03-31") + calls(2, status=401) + calls(1, status=None)
    )
    log += calls(2, request_method="post") + calls(
        1, "2026-04-01", 500, request_method=None
    )
    march = date(2026, 3, 1)
    assert_rows(
        jobs.api_measures_under_slicers(spark, tables(api_calls=log + log)),
        (march, "GET", 200, 4, 2, 2, 0, 2, 0, 2, 0.5, 0.5, 2.0, 1.0),
        (march, "GET", 401, 2, 2, 2, 0, 2, 0, 0, 1.0, 0.0, 2.0, 0.0),
        (march, "GET", 0, 1, 2, 2, 0, 2, 0, 0, 2.0, 0.0, 1.0, 0.0),
        (march, "POST", 200, 2, 0, 0, 0, 0, 0, 2, 0.0, 1.0, 2.0, 0.0),
        (date(2026, 4, 1), "", 500, 1, 1, 0, 1, 0, 0, 0, 1.0, 0.0, 1.0, 0.0),
    )


def test_category_breakdown_computes_share_of_total_calls(spark, tables):
    log = calls(2, duration_ms=10) + calls(1, status=400, app_id=None, duration_ms=40)
    assert_rows(
        jobs.api_category_breakdown(spark, tables(api_calls=log + calls(1, path=None))),
        ("Identity", 3, 2, 1 / 3, 20.0, 0.75),
        ("Unknown", 1, 1, 0.0, 100.0, 0.25),
    )


def test_risk_quadrant_volume_and_error_rate_thresholds_are_exclusive(spark, tables):
    log = calls(19) + calls(1, status=500) + calls(1, status=500, app_id="small")
    log += calls(37, app_id="large") + calls(2, status=500, app_id="large")
    assert_rows(
        jobs.api_risk_quadrant(spark, tables(api_calls=log)),
        ("large", None, 39, 1, 2 / 39, "busy, failing"),
        ("app", None, 20, 2, 0.05, "quiet, healthy"),
        ("small", None, 1, 3, 1.0, "quiet, failing"),
    )


def test_monthly_overview_has_null_change_after_empty_month_and_groups_apps_by_name(
    spark, tables
):
    log = calls(1, "2025-12-31", app_id="z") + calls(
        1, "2025-12-31", path="/v1.0/a", app_id="a"
    )
    log += calls(1, "2026-01-01", app_id="a") + calls(1, "2026-01-01", app_id="b")
    log += calls(1, "2026-01-31", 400, app_id="z") + calls(1, DAY, path=None)
    directory = [
        make_application("a", "Same"),
        make_application("b", "Same"),
        make_application("z", "Zed"),
    ]
    assert_rows(
        jobs.api_monthly_overview(
            spark, tables(api_calls=log, directory_objects=directory)
        ),
        (date(2025, 12, 1), 2, None, 2.0, 2, 0, 0.0, "Zed", "/users"),
        (date(2026, 1, 1), 3, 0.5, 1.5, 3, 1, 1 / 3, "Same", "/users"),
        (date(2026, 3, 1), 1, None, 1.0, 1, 0, 0.0, "", ""),
    )


def test_daily_trend_fills_date_gaps_before_comparing_periods(spark, tables):
    log = calls(1, "2026-03-01", 400) + calls(3, "2026-03-08", request_method="put")
    log += calls(2, "2026-03-09")
    assert_rows(
        jobs.api_daily_trend(spark, tables(api_calls=log)),
        (date(2026, 3, 1), 1, 1.0, 0.0, None, 1, 1, -0.5),
        *[(date(2026, 3, day), 0, None, None, None, 1, 1, -1.0) for day in range(2, 8)],
        (date(2026, 3, 8), 3, 0.0, 1.0, 2.0, 3, 4, 0.5),
        (date(2026, 3, 9), 2, 0.0, 0.0, None, 5, 6, 0.0),
    )


def test_volume_anomalies_exclude_exactly_three_times_average(spark, tables):
    baseline_calls = [
        call
        for day in "345"
        for app in "ab"
        for call in calls(1, f"2026-03-0{day}", app_id=app)
    ]
    spike_calls = (
        calls(9, app_id="a")
        + calls(5, app_id="b")
        + calls(5, path="/v1.0/zoo", app_id="b")
    )
    assert_rows(
        jobs.api_volume_anomalies(
            spark, tables(api_calls=baseline_calls + spike_calls)
        ),
        ("b", date(2026, 3, 2), None, 10, 3.25, 6.75 / 3.25, "/zoo", 5),
    )


def test_only_days_with_throttled_calls_are_listed(spark, tables):
    log = (
        calls(2, status=None)
        + calls(1, f"{DAY} 08:00", 429)
        + calls(1, f"{DAY} 23:59", 429)
    )
    assert_rows(
        jobs.api_throttling_daily(
            spark, tables(api_calls=log * 2 + calls(1, "2026-03-03", 503))
        ),
        (
            "app",
            date(2026, 3, 2),
            4,
            2,
            0.5,
            utc_timestamp(f"{DAY} 08:00"),
            utc_timestamp(f"{DAY} 23:59"),
        ),
    )


def test_star_summary_keeps_calls_with_unmatched_dimension_keys(spark, tables):
    directory = [
        make_application("app", "A", app_owner_organization_id=OWN_TENANT_ID.upper())
    ]
    directory += [
        make_application("ownerless", "O"),
        make_user("ann@x", id="ann", department="IT"),
    ]
    log = calls(1, user_id="ann") + calls(
        1, "2026-03-01 23:59", 500, app_id="ownerless"
    )
    log += [
        *calls(1, path=None, app_id=None, user_id="gone"),
        *calls(1, path=None, app_id="x"),
    ]
    assert_rows(
        jobs.api_star_summary(
            spark, tables(api_calls=log, directory_objects=directory)
        ),
        ("internal", "IT", "Identity", False, 1, 0.0, 100.0, 1),
        ("external", "", "Identity", True, 1, 1.0, 100.0, 1),
        ("unknown", "", "", False, 2, 0.0, 100.0, 2),
    )


def test_distinct_counts_are_non_additive_across_date_hierarchy(spark, tables):
    log = calls(1, "2026-03-31", user_id="u") + calls(
        1, "2026-04-01", 400, user_id="u", app_id="b"
    )
    assert_rows(
        jobs.api_date_drilldown(spark, tables(api_calls=log)),
        ("all", "all", None, 2, 1, 1, 2),
        ("year", "2026", "all", 2, 1, 1, 2),
        ("quarter", "2026-Q1", "2026", 1, 0, 1, 1),
        ("quarter", "2026-Q2", "2026", 1, 1, 1, 1),
        ("month", "2026-03", "2026-Q1", 1, 0, 1, 1),
        ("month", "2026-04", "2026-Q2", 1, 1, 1, 1),
        ("day", "2026-03-31", "2026-03", 1, 0, 1, 1),
        ("day", "2026-04-01", "2026-04", 1, 1, 1, 1),
    )


def test_denied_calls_count_only_denied_users(spark, tables):
    log = calls(1, status=401, user_id="") + calls(
        2, f"{DAY} 09:00", 403, user_id="ann"
    )
    log += calls(1, f"{DAY} 10:00", user_id="bob") + calls(
        1, status=402, app_id="other"
    )
    assert_rows(
        jobs.api_denied_calls(spark, tables(api_calls=log)),
        ("app", "/users", None, 1, 2, 0.75, 1, utc_timestamp(f"{DAY} 09:00")),
    )


def test_source_ips_are_grouped_by_untrimmed_department(spark, tables):
    directory = [
        make_user("a@x", id="a", department="IT"),
        make_user("b@x", id="b", department="IT "),
    ]
    log = calls(1, user_id="a", ip_address="1") + calls(
        1, status=403, user_id="b", ip_address="1"
    )
    log += calls(1, user_id="gone") + calls(1, "2026-03-05")
    assert_rows(
        jobs.api_source_ips_by_department(
            spark, tables(api_calls=log, directory_objects=directory)
        ),
        ("IT", "1", 1, 0, 1, utc_timestamp(DAY), utc_timestamp(DAY)),
        ("IT ", "1", 1, 1, 1, utc_timestamp(DAY), utc_timestamp(DAY)),
        ("", "", 2, 0, 1, utc_timestamp(DAY), utc_timestamp("2026-03-05")),
    )


def test_sensitive_endpoint_audit_ignores_query_string(spark, tables):
    log = calls(1, status=399, path="/v1.0/security/AUDITLOGS", user_id="ann")
    log += calls(1, status=None, path="/v1.0/security", app_id=None)
    log += calls(1, path="/v1.0/users?next=/security")
    data_dir = tables(
        api_calls=log * 2, directory_objects=[make_application("app", None)]
    )
    assert_rows(
        jobs.api_sensitive_endpoint_audit(spark, data_dir),
        (
            "app",
            "/auditLogs",
            None,
            False,
            1,
            1,
            1,
            utc_timestamp(DAY),
            utc_timestamp(DAY),
        ),
        ("", "/security", None, True, 1, 0, 0, utc_timestamp(DAY), utc_timestamp(DAY)),
    )
