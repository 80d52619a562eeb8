from datetime import date

from tenantlens.plans.directory import jobs as directory
from tenantlens.plans.tenant import jobs
from tests.builders import make_application, utc_timestamp, event, page, make_user
from tests.comparison import assert_rows


def test_audits_keep_first_record_per_id_and_default_missing_text_to_empty(
    spark, tables
):
    action = {
        "activityDateTime": "2026-03-01T10:00:00Z",
        "category": "C",
        "activityDisplayName": "A",
    }
    initiators = {"user": {"userPrincipalName": "Ann"}, "app": {"displayName": "Sync"}}
    targets = [{"displayName": "x"}, {}, {"displayName": "x"}]
    first_audit = {
        "id": "1",
        "result": "SUCCESS",
        "initiatedBy": initiators,
        "targetResources": targets,
    }
    second_audit = {"id": "2", "initiatedBy": {"user": {"userPrincipalName": "ANN"}}}
    files = [
        page(
            "directoryAudits",
            "2026-03-09",
            {"id": "1", "result": "later"},
            {"id": "3"},
            {"id": ""},
        ),
        page(
            "directoryAudits", "2026-03-02", action | first_audit, action | second_audit
        ),
        page("directoryAudits", "2026-03-01", {"id": "4"}, http_status=429),
    ]
    data_dir = tables(landed_files=files)
    activity_time = utc_timestamp("2026-03-01 10:00")
    assert_rows(
        directory.directory_audits_silver(spark, data_dir),
        ("1", activity_time, "A", "C", "", "SUCCESS", "Ann", "Sync", "x; ; x"),
        ("2", activity_time, "A", "C", "", "", "ANN", "", ""),
        ("3", None, "", "", "", "", "", "", ""),
    )
    summary = directory.directory_audit_summary(spark, data_dir)
    assert_rows(summary, (date(2026, 3, 1), "C", "A", 2, 1, 2, 1, 1))


def test_signin_defaults_to_non_interactive(spark, tables):
    signins = [
        {
            "id": "1",
            "createdDateTime": "2026-03-25T00:00:00Z",
            "isInteractive": True,
            "appId": "a",
        },
        {"id": "2", "createdDateTime": "2026-04-02T00:00:00Z"},
        {"id": "3", "createdDateTime": "2026-03-24T23:59:59Z", "appId": "b"},
    ]
    objects = [
        make_user("a@x"),
        make_user("b@x", account_enabled=None),
        make_application("a", "A"),
    ]
    data_dir = tables(
        landed_files=[page("signIns", "2026-04-03", *signins)],
        directory_objects=objects,
    )
    assert_rows(
        directory.directory_signin_measures(spark, data_dir), (2, 1, 1, 2, 1, 1, 2)
    )


def test_inventory_measures_use_only_latest_snapshot(spark, tables):
    items = [{"id": "1", "type": "Report", "state": "ACTIVE"}, {"id": "1"}, {"id": "2"}]
    files = [
        page("items", "2026-02-01", {"id": "gone", "type": "Report"}),
        page("items", "2026-03-01", *items),
        page("capacities", "2026-01-01", {"id": "c", "sku": "F2", "state": "Paused"}),
    ]
    assert_rows(
        jobs.tenant_inventory_measures(spark, tables(landed_files=files)),
        ("items", False, "Report", 1, 1, 1),
        ("items", False, "", 1, 0, 1),
        ("items", True, "", 2, 1, 2),
        ("capacities", False, "F2", 1, 0, 1),
        ("capacities", True, "", 1, 0, 1),
    )


def test_events_are_attributed_to_capacity_by_workspace(spark, tables):
    workspaces = [
        {"id": name, "capacityId": capacity_id}
        for name, capacity_id in zip("vwx", ["C", "c", "unknown"])
    ]
    capacities = [
        {"id": name, "displayName": name.upper(), "sku": "F2"} for name in "cd"
    ]
    files = [
        page("capacities", "2026-03-01", *capacities),
        page("workspaces", "2026-03-01", *workspaces),
        page(
            "items",
            "2026-03-01",
            {"id": "1", "workspaceId": "w"},
            {"id": "2", "workspaceId": "W"},
        ),
    ]
    events = [
        event("2026-03-02T00:00:00", workspace_id="v", capacity_id="d", user_id="ann"),
        event("2026-03-02T00:00:00", workspace_id="v", user_id=""),
        event("2026-03-01T23:59:59", workspace_id="w", user_id="bob"),
    ]
    assert_rows(
        jobs.capacity_usage_overview(
            spark, tables(landed_files=files, activity_events=events)
        ),
        ("c", "C", "F2", 2, 1, 2, 1, 1),
        ("d", "D", "F2", 0, 0, 0, 0, 0),
    )


def test_failure_rate_is_ratio_of_sums(spark, tables):
    capacity_ref = {"capacity": {"id": "c"}}
    records = [
        {"id": "1", "refreshCount": 1, "refreshFailures": 1, "averageDuration": 10}
        | capacity_ref,
        {"id": "2", "refreshCount": 9, "averageDuration": 20, "refreshesPerDay": 2.5}
        | capacity_ref,
        {"id": "3", "refreshFailures": 2},
    ]
    files = [
        page("refreshables", "2026-03-01", {"id": "old"}),
        page("refreshables", "2026-03-07", *records),
    ]
    assert_rows(
        jobs.refreshable_reliability(spark, tables(landed_files=files)),
        ("c", 2, 10, 1, 0.1, 2.5, 15.0),
        ("", 1, 0, 2, None, None, None),
    )


def test_growth_skips_null_counters_and_handles_counter_resets(spark, tables):
    counters = {1: (10, 1), 2: (None, 5), 3: (10, 3), 4: (15, None), 5: (4, 2)}
    files = [
        page(
            "refreshables",
            f"2026-03-0{day}",
            {
                "id": "r",
                "refreshCount": refresh_count,
                "refreshFailures": failure_count,
            },
        )
        for day, (refresh_count, failure_count) in counters.items()
    ]
    assert_rows(
        jobs.refreshable_growth(spark, tables(landed_files=files)),
        ("r", utc_timestamp("2026-03-01"), None, None, None, False),
        ("r", utc_timestamp("2026-03-03"), utc_timestamp("2026-03-01"), 0, 2, False),
        ("r", utc_timestamp("2026-03-04"), utc_timestamp("2026-03-03"), 5, None, False),
        ("r", utc_timestamp("2026-03-05"), utc_timestamp("2026-03-04"), 4, 2, True),
    )
