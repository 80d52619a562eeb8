from datetime import date

import pytest

from tenantlens.plans.overview import jobs as overview
from tenantlens.plans.refreshes import jobs as refreshes
from tenantlens.plans.reportserver import jobs
from tests.builders import (
    utc_timestamp,
    make_catalog_item,
    make_landed_file,
    make_probe,
    refresh,
    make_render_execution,
    make_user,
)
from tests.comparison import assert_rows, read_exported_rows

DAY = "2026-03-02"


def make_policy(principal, *roles):
    return {"group_user_name": principal, "roles": list(roles)}


def make_inheriting_item(path, parent, **columns):
    return make_catalog_item(path, parent_path=parent, inherit_parent=True, **columns)


def test_references_resolve_ignoring_case(spark, tables):
    catalog = [
        make_catalog_item("/Source", "DataSource"),
        make_catalog_item("/set", "DataSet"),
        make_catalog_item("/plain"),
    ]
    catalog.append(
        make_catalog_item(
            "/r", uses=["/SOURCE", "/source", None, "/set", "/Z", "/set "]
        )
    )
    assert_rows(
        jobs.report_reference_check(spark, tables(report_catalog=catalog)),
        ("/r", 4, 1, 2, "/set  | /z", True),
        ("/plain", 0, 0, 0, "", False),
    )


def test_effective_permissions_resolve_to_at_most_one_policy_source(spark, tables):
    catalog = [
        make_catalog_item("/top", policies=[make_policy("all", "Browser")]),
        make_catalog_item(
            "/own",
            parent_path="/top",
            policies=[make_policy("ann", "Editor", "Editor", ""), make_policy("", "X")],
        ),
        make_inheriting_item(
            "/mid", "/own", policies=[make_policy("leftover", "Editor")]
        ),
        make_inheriting_item("/leaf", "/mid"),
        make_inheriting_item("/loop", "/loop"),
        make_inheriting_item("/orphan", "/OWN"),
    ]
    assert_rows(
        jobs.report_effective_permissions(spark, tables(report_catalog=catalog)),
        ("/top", "all", "Browser", "/top", 0),
        ("/own", "ann", "Editor", "/own", 0),
        ("/mid", "ann", "Editor", "/own", 1),
        ("/leaf", "ann", "Editor", "/own", 2),
        ("/loop", "", "", None, None),
        ("/orphan", "", "", None, None),
    )


@pytest.mark.parametrize("quarter, runs", [("2026-Q1", 2), ("2025-Q4", 1)])
def test_access_review_counts_executions_covered_by_each_grant(
    spark, tables, out, quarter, runs
):
    policies = [
        make_policy("Ann@x", "Browser", "BROWSER", "Publisher"),
        make_policy("Staff", "browser "),
    ]
    catalog = [
        make_catalog_item("/top", policies=policies),
        make_inheriting_item(
            "/mid", "/top", policies=[make_policy("leftover@x", "Browser")]
        ),
        make_inheriting_item("/leaf", "/mid"),
        make_catalog_item(
            "/own",
            parent_path="/top",
            policies=[
                make_policy("bob@x", "Browser"),
                make_policy("gone@x", "Browser"),
            ],
        ),
    ]
    times = ["2025-12-31 23:59:59", "2026-01-01", "2026-03-31 23:59:59", "2026-04-01"]
    log = [refresh(time, item_path="/leaf", user_name="ANN@x") for time in times]
    data_dir = tables(
        report_catalog=catalog,
        report_executions=[*log, refresh(DAY, item_path="/own", user_name="ann@x")],
        directory_objects=[
            make_user("aNN@x"),
            make_user("bob@x", account_enabled=None),
        ],
    )
    jobs.report_access_review(spark, data_dir, out.path, quarter)
    assert_rows(
        out.read_table("access_review"),
        ("/top", "ann@x", "browser", 3, "enabled", runs, False),
        ("/top", "ann@x", "publisher", 3, "enabled", runs, True),
        ("/top", "staff", "browser ", 3, "group", None, True),
        ("/own", "bob@x", "browser", 1, "disabled", 0, False),
        ("/own", "gone@x", "browser", 1, "unknown", 0, False),
    )


def test_unused_content_excludes_dependencies_of_live_items(spark, tables, out):
    catalog = [
        make_catalog_item("/live", uses=["/SET", None, "/retired"]),
        make_catalog_item("/set", "DataSet", parent_path="/folder", uses=["/live"]),
        make_catalog_item("/folder", "Folder", parent_path="/TOP"),
        make_catalog_item("/top", "Folder"),
        make_catalog_item("/new", creation_date=utc_timestamp("2026-01-01")),
        make_catalog_item(
            "/stale",
            uses=["/set"],
            parent_path="/top",
            created_by="ann@x",
            size_bytes=7,
        ),
    ]
    log = [
        make_render_execution("2026-01-01", item_path="/live", status="rsError"),
        refresh(DAY, item_path="/stale"),
    ]
    log.append(make_render_execution("2025-12-31 23:59:59", item_path="/stale"))
    assert_rows(
        jobs.unused_content_review(
            spark, tables(report_catalog=catalog, report_executions=log), out.path
        ),
        ("/live", "Report", None, utc_timestamp("2026-01-01"), "live"),
        ("/set", "DataSet", None, None, "needed"),
        ("/folder", "Folder", None, None, "needed"),
        ("/top", "Folder", None, None, "unused"),
        ("/new", "Report", None, None, "live"),
        ("/stale", "Report", 7, utc_timestamp("2025-12-31 23:59:59"), "unused"),
    )
    owners = {
        row["path"]: row["created_by"]
        for row in read_exported_rows(out, "unused_content.csv")
    }
    assert owners == {"/top": "", "/stale": "ann@x"}


def test_migration_validation_detects_missing_and_extra_items(spark, tables, out):
    report = make_catalog_item(
        "/r",
        subscriptions=[{}, None],
        policies=[make_policy("a", "X", "X", None), None],
    )
    source = tables(
        report_catalog=[report, make_catalog_item("/f", "Folder", subscriptions=[{}])]
    )
    target = tables(
        report_catalog=[
            report | {"policies": [make_policy("a", "X")]},
            make_catalog_item("/F", "Folder"),
        ]
    )
    assert_rows(
        jobs.migration_validation(spark, source, target, out.path),
        ("folders", False, "/f", 1, 0, False),
        ("folders", False, "/F", 0, 1, False),
        ("permissions", False, "/r", 2, 1, False),
        ("folders", True, "", 1, 1, True),
        ("reports", True, "", 1, 1, True),
        ("data_sources", True, "", 0, 0, True),
        ("subscriptions", True, "", 1, 1, True),
        ("permissions", True, "", 2, 1, False),
    )
    summary = {
        "folders": 1,
        "reports": 1,
        "data_sources": 0,
        "subscriptions": 1,
        "permissions": 2,
    }
    assert read_exported_rows(out, "source_summary.json") == [summary]
    assert read_exported_rows(out, "target_summary.json") == [
        summary | {"permissions": 1}
    ]
    assert out.latest_report("migration_validation") == {"all_totals_match": False}
    jobs.migration_validation(spark, source, source, out.path)
    assert out.latest_report("migration_validation") == {"all_totals_match": True}


def test_datasource_impact_uses_shortest_path_and_handles_cycles(spark, tables):
    catalog = [
        make_catalog_item("/source", "DataSource", uses=["/link"]),
        make_catalog_item("/unused", "DataSource"),
        make_catalog_item("/set", "DataSet", uses=["/SOURCE"]),
        make_catalog_item(
            "/report", uses=["/set", "/source"], subscriptions=[{}, None]
        ),
        make_catalog_item("/link", "LinkedReport", uses=["/report"]),
    ]
    assert_rows(
        jobs.datasource_impact(
            spark, tables(report_catalog=catalog, report_executions=[refresh(DAY)])
        ),
        ("/source", "/set", "DataSet", 1, 0, 0),
        ("/source", "/report", "Report", 1, 1, 1),
        ("/source", "/link", "LinkedReport", 2, 0, 0),
    )


def test_ownerless_and_oversized_reports(spark, tables):
    catalog = [
        make_catalog_item("/owned", created_by=" ANN@x ", size_bytes=10**9),
        make_catalog_item("/report", created_by="  ", size_bytes=10**9 + 1),
        make_catalog_item("/gone", created_by="gone@x"),
        make_catalog_item("/off", created_by="bob@x"),
        make_catalog_item("/folder", "Folder", size_bytes=10**10),
    ]
    directory = [make_user("ann@x"), make_user("bob@x", account_enabled=None)]
    data_dir = tables(
        report_catalog=catalog,
        directory_objects=directory,
        report_executions=[refresh(DAY)],
    )
    assert_rows(
        jobs.reports_without_owner(spark, data_dir),
        ("/report", "  ", "blank", 1, utc_timestamp(DAY)),
        ("/gone", "gone@x", "unknown", 0, None),
        ("/off", "bob@x", "disabled", 0, None),
    )
    assert_rows(
        jobs.oversized_reports(spark, data_dir),
        ("/report", "  ", None, 10**9 + 1, 1, utc_timestamp(DAY)),
    )


def test_subscription_failures_include_statuses_without_success_prefix(spark, tables):
    statuses = [
        "MAIL SENT TO a",
        "File written",
        None,
        "",
        "Not: Mail sent to a",
        " File written",
    ]
    recent_run_time = utc_timestamp("2026-03-31 00:00:01")
    subscriptions = [
        {"last_status": status, "last_run_time": recent_run_time} for status in statuses
    ]
    subscriptions.append(
        {"last_status": "Failure", "last_run_time": utc_timestamp("2026-03-31")}
    )
    assert_rows(
        jobs.subscription_failures(
            spark,
            tables(
                report_catalog=[make_catalog_item("/r", subscriptions=subscriptions)]
            ),
        ),
        *[
            ("/r", position, None, None, statuses[position - 1], recent_run_time)
            for position in (4, 5, 6)
        ],
    )


def test_ten_subscriptions_are_within_the_cap(spark, tables):
    at_cap = [{"subscription_id": "s"}] * 10 + [{"is_data_driven": True}, None]
    over_cap = [*at_cap, {"subscription_id": "", "is_data_driven": True}]
    catalog = [
        make_catalog_item(path, subscriptions=subscriptions)
        for path, subscriptions in zip("abcd", [at_cap, at_cap, over_cap, None])
    ]
    assert_rows(
        jobs.subscriptions_per_report(spark, tables(report_catalog=catalog)),
        ("c", 11, 1, True, 1),
        ("a", 10, 0, False, 2),
        ("b", 10, 0, False, 2),
        ("d", 0, 0, False, 4),
    )


def test_recent_failures_are_ranked_by_recency(spark, tables):
    cases = [("2026-03-31", "rsError"), ("2026-03-31", ""), ("2026-04-05", "x")]
    cases += [
        ("2026-03-30 23:59:59", "x"),
        ("2026-03-31", None),
        ("2026-03-31", "RSSUCCESS"),
    ]
    log = [
        refresh(time, status=status, log_entry_id=n)
        for n, (time, status) in enumerate(cases)
    ]
    failures = jobs.report_recent_failures(spark, tables(report_executions=log))
    assert_rows(failures.select("log_entry_id", "recency"), (2, 1), (1, 2), (0, 3))


def test_recurring_errors_require_three_distinct_days(spark, tables):
    days = [DAY, f"{DAY} 23:59", "2026-03-03", "2026-03-09"]
    log = [
        refresh(day, status="rsTimeout", user_name=name)
        for day, name in zip(days, ["A", "a", "", None])
    ]
    log += [refresh(day, status="rsError") for day in days[:3]] + [
        refresh(day) for day in days
    ]
    assert_rows(
        jobs.recurring_execution_errors(spark, tables(report_executions=log)),
        (
            "/report",
            "rsTimeout",
            4,
            3,
            1,
            utc_timestamp(DAY),
            utc_timestamp("2026-03-09"),
        ),
    )


def test_weekly_slow_reports_keeps_top_ten_and_breaks_ties_by_path(spark, tables):
    log = [
        make_render_execution(DAY, 100),
        make_render_execution("2026-03-08 23:59", 300, status=None),
        make_render_execution(DAY, status="x"),
    ]
    log += [make_render_execution(DAY, 5, item_path=path) for path in "abcdefghiZ"]
    log += [
        make_render_execution("2026-03-09"),
        make_render_execution(DAY, 999, item_path=""),
    ]
    assert_rows(
        jobs.weekly_slow_reports(spark, tables(report_executions=log)),
        (date(2026, 3, 2), 1, "/report", 3, 200.0, 200.0, 290.0, 1 / 3),
        *[
            (date(2026, 3, 2), rank, path, 1, 5.0, 5.0, 5.0, 0.0)
            for rank, path in enumerate("Zabcdefgh", 2)
        ],
    )


def test_user_refresh_peak_uses_hourly_tumbling_window(spark, tables):
    requests = [
        ("10:58", "Ann", "a"),
        ("10:59", "ANN", "b"),
        ("11:00", "ann", ""),
        ("10:00", "", "a"),
    ]
    log = [
        refresh(
            f"{DAY} {time}", user_name=name, item_path=path, request_type="Interactive"
        )
        for time, name, path in requests
    ]
    data_dir = tables(report_executions=[*log, refresh(DAY, user_name="ann")])
    result = refreshes.interactive_refresh_top_users(spark, data_dir)
    assert_rows(result, (date(2026, 3, 2), 1, "ann", 3, 2, 2))


def test_adjacent_refresh_intervals_do_not_overlap(spark, tables):
    def make_refresh(start, end, source):
        return refresh(f"{DAY} {start}", end and f"{DAY} {end}", source_path=source)

    log = [make_refresh("10:00", "10:10", "s") for _ in range(5)] + [
        make_refresh("10:10", "10:20", "s")
    ]
    log += [
        make_refresh("10:08", "10:15", None),
        make_refresh("10:05", None, "s"),
        make_refresh("10:05", "10:05", "s"),
    ]
    assert_rows(
        refreshes.refresh_concurrency_peaks(spark, tables(report_executions=log)),
        ("source", "s", 6, 5, utc_timestamp(f"{DAY} 10:00"), False, 0.0, 7),
        ("source", "", 1, 1, utc_timestamp(f"{DAY} 10:08"), False, 0.0, 2),
        ("server", "", 7, 6, utc_timestamp(f"{DAY} 10:08"), True, 120.0, 8),
    )


def test_duration_indicators_exclude_negative_durations(spark, tables):
    log = [
        refresh(DAY, DAY, status=None),
        refresh(DAY, f"{DAY} 00:00:10.5", status="rsError"),
    ]
    log.append(
        refresh(
            DAY, "2026-03-01", source_path="s", request_type="Interactive", status="x"
        )
    )
    assert_rows(
        refreshes.refresh_duration_indicators(spark, tables(report_executions=log)),
        ("report", "/report", 3, 9.975, 2, 1, 0.5),
        ("source", "", 2, 9.975, 2, 1, 0.5),
        ("source", "s", 1, None, 0, 0, None),
    )


def test_hourly_total_includes_reports_outside_top_ten(spark, tables):
    log = [
        refresh(f"{DAY} 00:59", f"{DAY} 03:00", item_path=path)
        for path in "zzabcdefghij"
    ]
    assert_rows(
        refreshes.refresh_hourly_load(
            spark, tables(report_executions=[*log, make_render_execution(DAY)])
        ),
        (utc_timestamp(DAY), 1, "z", 2, 12, 2 / 12),
        *[
            (utc_timestamp(DAY), rank, path, 1, 12, 1 / 12)
            for rank, path in enumerate("abcdefghi", 2)
        ],
    )


def test_alerts_trigger_on_slow_render_or_401_in_deduplicated_probes(
    spark, tables, out
):
    log = [
        make_render_execution(DAY, 10_000),
        make_render_execution(f"{DAY} 09:00", 10_001),
        make_render_execution(DAY),
        make_render_execution("2026-03-03", 1),
    ]
    files = [
        make_probe("u", DAY, 401),
        make_probe("u", DAY, 401),
        make_probe("u", f"{DAY} 00:01", None),
    ]
    files += [make_probe("v", DAY, 403), make_probe("v", DAY, 401)]
    data_dir = tables(
        report_executions=[*log, make_render_execution(DAY, 99_999, item_path="")],
        landed_files=files,
    )
    auth_alert = (
        "portal_authentication",
        "u",
        date(2026, 3, 2),
        2,
        1,
        0.5,
        utc_timestamp(DAY),
        utc_timestamp(DAY),
    )
    slow_render_alert = (
        "slow_render",
        "/report",
        date(2026, 3, 2),
        2,
        1,
        0.5,
        *[utc_timestamp(f"{DAY} 09:00")] * 2,
    )
    assert_rows(
        overview.report_server_alerts(spark, data_dir), auth_alert, slow_render_alert
    )
    overview.report_server_alerts(spark, data_dir, out.path, max_render_ms=10_001)
    assert_rows(out.read_table("report_server_alerts"), auth_alert)


def test_scorecard_counts_only_registered_portals(spark, tables):
    files = [
        make_landed_file("portalRegister", DAY, " U \r\n"),
        make_probe("other", DAY, 500),
    ]
    files += [
        make_probe("u", f"{DAY} 00:0{n}", status)
        for n, status in enumerate([200, 299, 200, 300])
    ]
    subscriptions = [
        {"last_status": status} for status in ("File written", "Failure", None)
    ]
    data_dir = tables(
        landed_files=files,
        report_catalog=[make_catalog_item("/report", subscriptions=subscriptions)],
        report_executions=[
            make_render_execution(DAY, 100),
            make_render_execution(DAY, 300),
            refresh(DAY),
            refresh(DAY, status=""),
        ],
    )
    assert_rows(
        overview.report_server_scorecard(spark, data_dir),
        ("portal_availability", 0.75),
        ("render_p50_ms", 200.0),
        ("render_p95_ms", 290.0),
        ("refresh_failure_rate", 0.5),
        ("subscription_failure_rate", 0.5),
        ("ownerless_reports", 1.0),
    )


def test_data_freshness_uses_only_completed_successful_refreshes(spark, tables):
    executions = [
        make_render_execution("2026-03-01 09:00"),
        refresh("2026-03-01 08:00", "2026-03-01 10:00", status="RSSUCCESS"),
        refresh(f"{DAY} 08:00", f"{DAY} 09:00", status="rsError"),
        refresh(f"{DAY} 09:00"),
        refresh(f"{DAY} 09:30", f"{DAY} 09:29"),
        refresh(f"{DAY} 09:40", f"{DAY} 12:00"),
        *(
            make_render_execution(f"{DAY} {time}")
            for time in ("10:00", "10:00:01.5", "12:00")
        ),
        make_render_execution(f"{DAY} 11:00", status="rsError"),
    ]
    data_dir = tables(report_executions=executions)
    assert_rows(
        refreshes.report_data_freshness(spark, data_dir),
        ("/report", date(2026, 2, 23), 1, 1, 0, None, None, None),
        ("/report", date(2026, 3, 2), 3, 0, 1, 1 / 3, 57_600.5, 86_401.5),
    )
    strict_result = refreshes.report_data_freshness(spark, data_dir, max_age_hours=1)
    assert_rows(strict_result.select("stale_renders"), (0,), (2,))
