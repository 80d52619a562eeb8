from dataclasses import replace
from datetime import date

import pytest

from tenantlens.plans.activity.aggregates import (
    ROLLUP_MEASURES,
    DAILY_COUNTS_TABLE,
    get_daily_rollup,
)
from tenantlens.plans.activity.archive import ActivityArchive
from tenantlens.plans.overview import jobs
from tenantlens.plans.overview.models import Models
from tenantlens.plans.overview.requests import Request
from tenantlens.sources import schemas
from tenantlens.sources.outputs import OutputFolder
from tenantlens.sources.tables import read_table
from tests.builders import utc_timestamp, event
from tests.comparison import assert_rows, assert_same_rows, collect_sorted_rows

TREND_MEASURES = ["previous_day_events", "day_change", "moving_average", "is_spike"]
ADDITIVE_MEASURES = [name for name in ROLLUP_MEASURES if name not in TREND_MEASURES]
FILTERED_MEASURES = ["exports", "refresh_failure_rate", "service_principal_share"]


@pytest.fixture(scope="module")
def model(spark, awkward_dir, tmp_path_factory):
    lake = OutputFolder(spark, str(tmp_path_factory.mktemp("lake")))
    ActivityArchive(lake).merge(read_table(spark, awkward_dir, "activity_events"))
    get_daily_rollup(lake).refresh()
    return Models(spark, awkward_dir, lake_dir=lake.path).activity()


@pytest.mark.parametrize(
    "options",
    [
        dict(measures=ADDITIVE_MEASURES, by=["capacity_name"]),
        dict(measures=ADDITIVE_MEASURES, where={"operation": ["never done"]}),
        dict(
            measures=TREND_MEASURES,
            by=["event_date"],
            where={"is_weekend": [False], "year": [2026]},
        ),
        dict(
            measures=FILTERED_MEASURES,
            by=["operation_category", "is_success"],
            as_slicers=True,
        ),
    ],
)
def test_rollup_matches_event_level_results_without_scanning_archive(model, options):
    request = Request("test", "activity", **options)
    result_df = request.answer_from(model)
    assert request.source_in(model) == DAILY_COUNTS_TABLE
    assert not any("activities_archive" in file for file in result_df.inputFiles())
    assert_same_rows(
        collect_sorted_rows(result_df),
        collect_sorted_rows(request.answer_from(replace(model, aggregates={}))),
    )


@pytest.mark.parametrize(
    "options",
    [
        dict(measures=["events", "distinct_users"]),
        dict(measures=["reports_viewed"]),
        dict(measures=["events_7d"]),
        dict(measures=["events"], by=["hour"]),
        dict(measures=["events"], row_rules=[{"user_id": ["ann"]}]),
    ],
)
def test_requests_unsupported_by_rollup_fall_back_to_archive(model, options):
    assert Request("test", "activity", **options).source_in(model) == "activity"


def test_queries_reflect_late_events_and_purges_by_scanning_only_stale_partitions(
    spark, out, frame
):
    def merge_events(*timestamps):
        events_df = frame(
            schemas.TABLES["activity_events"], list(map(event, timestamps))
        )
        ActivityArchive(out).merge(events_df)

    def query_daily_counts():
        result_df = (
            Models(spark, "", lake_dir=out.path)
            .activity()
            .query(["events"], ["event_date"])
        )
        archive_files = (
            file for file in result_df.inputFiles() if "activities_archive" in file
        )
        scanned_dates = {
            file.partition("event_date=")[2][:10] for file in archive_files
        }
        return dict(collect_sorted_rows(result_df)), scanned_dates

    merge_events(
        None,
        *(f"2026-03-0{day}T{hour}:00:00" for day in (1, 2, 3) for hour in (10, 20)),
    )
    assert (
        len(get_daily_rollup(out).refresh()) == 4
        and get_daily_rollup(out).refresh() == []
    )

    merge_events("2026-03-03T05:00:00", "2026-03-04T05:00:00")
    ActivityArchive(out).purge(utc_timestamp("2026-03-04"), retention_days=2)
    expected = {None: 1, date(2026, 3, 2): 2, date(2026, 3, 3): 3, date(2026, 3, 4): 1}
    assert query_daily_counts() == (expected, {"2026-03-03", "2026-03-04"})
    assert get_daily_rollup(out).refresh() == ["2026-03-01", "2026-03-03", "2026-03-04"]
    assert query_daily_counts() == (expected, set())


def test_activity_dashboard_matches_hand_computed_values(spark, tables):
    workspace_fields = dict(
        workspace_id="1", workspace_name="Sales", capacity_name="Big"
    )
    refresh_fields = dict(
        operation="RefreshDataset", dataset_name="Orders", **workspace_fields
    )
    events = [
        event("2026-02-01T10:00:00", user_id="Ann", **refresh_fields),
        event(
            "2026-03-02T10:00:00",
            user_id="ann",
            **refresh_fields | {"is_success": None},
        ),
        event(
            "2026-03-02T11:00:00",
            user_id="ANN",
            operation="ExportReport",
            **workspace_fields,
        ),
        event("yesterday", is_success=False),
    ]
    assert_rows(
        jobs.activity_reports_from_gold(spark, tables(activity_events=events)),
        ("volume", "Refresh", 2.0, DAILY_COUNTS_TABLE),
        ("volume", "Export", 1.0, DAILY_COUNTS_TABLE),
        ("volume", "Consultation", 1.0, DAILY_COUNTS_TABLE),
        ("success", "2026-02", 1.0, DAILY_COUNTS_TABLE),
        ("success", "2026-03", 0.5, DAILY_COUNTS_TABLE),
        ("success", "", 0.0, DAILY_COUNTS_TABLE),
        ("refresh_failures", "Sales", 0.5, DAILY_COUNTS_TABLE),
        ("refresh_failures", "", None, DAILY_COUNTS_TABLE),
        ("recent_exports", "Sales", 1.0, DAILY_COUNTS_TABLE),
        ("failures_beside_successes", "Big", 1.0, DAILY_COUNTS_TABLE),
        ("workspaces", "Big", 1.0, DAILY_COUNTS_TABLE),
        ("workspaces", "", 1.0, DAILY_COUNTS_TABLE),
        *(("users", month, 1.0, "activity") for month in ("2026-02", "2026-03", "")),
        ("datasets", "Orders", 2.0, "activity"),
        ("datasets", "", 0.0, "activity"),
    )
