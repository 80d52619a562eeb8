from datetime import date

import pytest

from tenantlens.plans.overview import jobs
from tenantlens.plans.overview.lakehouse import TABLES, Lakehouse
from tests.builders import (
    make_application,
    utc_timestamp,
    make_api_call,
    page,
    make_user,
)
from tests.comparison import assert_rows, collect_sorted_rows


def make_audit_record(record_id, day):
    return {"id": record_id, "activityDateTime": f"2026-03-0{day}T10:00:00"}


def test_update_is_idempotent_and_handles_late_data_duplicates_and_failures(
    spark, tables, out, monkeypatch
):
    def run_update(api_calls, pages, cutoff=None):
        directory_objects = [
            make_user("ann@x", id="ann"),
            make_application("app", "Sync"),
            make_application("idle", None),
        ]
        data_dir = tables(
            api_calls=api_calls, landed_files=pages, directory_objects=directory_objects
        )
        stats_df = jobs.api_lakehouse_update(
            spark, data_dir, out.path, cutoff, namespace="house"
        )
        return {name: tuple(stats) for name, *stats in collect_sorted_rows(stats_df)}

    on_time_call = make_api_call("2026-03-02 09:00", user_id="ann")
    prior_day_call = make_api_call("2026-03-01", request_uri=None)
    late_call = make_api_call(
        "2026-03-02 08:00", received="2026-03-02 10:00", app_id="unknown"
    )
    pages = [
        page("signIns", "2026-03-02", {"id": "s"}, {"id": "s"}, {}),
        page("directoryAudits", "2026-03-02", make_audit_record("a", 1)),
    ]
    initial_stats = run_update(
        [prior_day_call, on_time_call, late_call],
        pages,
        cutoff=utc_timestamp("2026-03-02 10:00"),
    )
    assert (initial_stats["bronze_calls"], initial_stats["api_calls_gold_daily"]) == (
        (2, None),
        (2, 2),
    )
    prior_day_folders = out.stored_table("api_calls_gold_daily").folders(["2026-03-01"])

    # Add a duplicate call and a new page, both with arrival times before the first run's cutoff.
    api_calls = [prior_day_call, on_time_call, on_time_call, late_call]
    pages.append(
        page(
            "directoryAudits",
            "2026-03-01",
            make_audit_record("a", 2),
            make_audit_record("b", 2),
        )
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Lakehouse, "build_dimensions", lambda *_: 1 / 0)
        run_update(api_calls, pages)
    expected = {
        "bronze_calls": (4, None),
        "bronze_signins": (3, None),
        "bronze_audits": (3, None),
        "api_calls_silver": (3, None),
        "signins_silver": (1, None),
        "directory_audits_silver": (2, None),
        "user_dimension": (1, 1),
        "application_dimension": (2, 2),
        "api_endpoint_dimension": (1, 2),
        "calendar_dimension": (365, 3),
        "api_calls_gold_daily": (3, 3),
        "api_endpoint_rankings": (2, 3),
        "api_app_governance": (3, 3),
        "directory_audit_summary": (1, None),
    }
    assert run_update(api_calls, pages) == expected
    versions = [out.stored_table(name).version for name in TABLES]
    assert run_update(api_calls, pages) == expected
    assert [out.stored_table(name).version for name in TABLES] == versions
    assert (
        out.stored_table("api_calls_gold_daily").folders(["2026-03-01"])
        == prior_day_folders
    )

    new_session = spark.newSession()
    assert [new_session.table(f"house.{name}").count() for name in TABLES] == [
        expected[name][0] for name in TABLES
    ]
    daily_df = (
        new_session.table("house.api_calls_gold_daily")
        .groupBy("call_date")
        .sum("total_calls")
    )
    assert_rows(daily_df, (date(2026, 3, 1), 1), (date(2026, 3, 2), 2))
    assert new_session.table("house.signins_silver").columns[-1] == "error_code"
