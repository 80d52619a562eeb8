from dataclasses import replace
from datetime import date

import pytest

from tenantlens.plans.api.aggregates import ROLLED_UP_MEASURES, publish_aggregates
from tenantlens.plans.api.calls import publish_silver
from tenantlens.plans.overview import jobs
from tenantlens.plans.overview.models import Models
from tenantlens.plans.overview.requests import Request
from tenantlens.sources.outputs import OutputFolder
from tests.builders import make_application, make_api_call
from tests.comparison import assert_rows, assert_same_rows, collect_sorted_rows

TREND_COLUMNS = [
    "wow_change",
    "calls_last_7_days",
    "calls_last_30_days",
    "anomaly_score",
]
ADDITIVE_MEASURES = [
    name
    for name in ROLLED_UP_MEASURES
    if name not in (*TREND_COLUMNS, "mom_change", "top_app")
]


@pytest.fixture(scope="module")
def model(spark, awkward_dir, tmp_path_factory):
    lake = OutputFolder(spark, str(tmp_path_factory.mktemp("lake")))
    publish_silver(lake, awkward_dir)
    publish_aggregates(lake)
    return Models(spark, awkward_dir, lake_dir=lake.path).calls()


@pytest.mark.parametrize(
    "source, options",
    [
        ("gold_endpoint", dict(measures=ADDITIVE_MEASURES, by=["category"])),
        (
            "gold_endpoint",
            dict(measures=ADDITIVE_MEASURES, where={"endpoint": ["/never called"]}),
        ),
        ("gold_daily", dict(measures=["top_app", "mom_change"], by=["month_start"])),
        (
            "gold_daily",
            dict(measures=TREND_COLUMNS, by=["call_date"], where={"year": [2026]}),
        ),
        ("gold_daily", dict(measures=["errors"], row_rules=[{"is_external": [True]}])),
        (
            "gold_daily",
            dict(measures=["write_rate"], by=["http_method"], as_slicers=True),
        ),
    ],
)
def test_aggregate_query_matches_fact_table_without_scanning_it(model, source, options):
    request = Request("test", "calls", **options)
    result_df = request.answer_from(model)
    assert request.source_in(model) == source
    assert not any("api_calls" in file for file in result_df.inputFiles())
    assert_same_rows(
        collect_sorted_rows(result_df),
        collect_sorted_rows(request.answer_from(replace(model, aggregates={}))),
    )


@pytest.mark.parametrize(
    "options",
    [
        dict(measures=["calls", "distinct_users"]),
        dict(measures=["p95_duration_ms"], by=["endpoint"]),
        dict(measures=["calls"], by=["hour"]),
        dict(measures=["calls"], where={"status_code": [401]}),
        dict(measures=["calls"], row_rules=[{"department": ["IT"]}]),
    ],
)
def test_query_falls_back_to_fact_table_when_no_aggregate_is_exact(model, options):
    assert Request("test", "calls", **options).source_in(model) == "calls"


def test_grouping_by_stored_measure_is_rejected(model):
    with pytest.raises(ValueError, match="Unknown columns"):
        model.query(["calls"], by=["errors"])


def test_dashboard_matches_expected_values_and_stale_aggregates_are_ignored(
    spark, tables, out
):
    calls = [
        make_api_call(
            "2026-03-01", app_id="one", duration_ms=None, request_method="post"
        ),
        make_api_call("2026-03-01", app_id="one", duration_ms=10, user_id="ann"),
        make_api_call(
            "2026-03-02", app_id="two", duration_ms=30, response_status_code=401
        ),
        make_api_call("2026-03-02", app_id="blank", duration_ms=50, request_uri=None),
        make_api_call("2026-03-02", app_id="unknown", duration_ms=70, request_uri="/"),
    ]
    apps = [
        make_application("one", "Sync"),
        make_application("two", "Sync"),
        make_application("blank", ""),
    ]
    data_dir = tables(api_calls=calls * 2, directory_objects=apps)
    assert_rows(
        jobs.api_reports_from_gold(spark, data_dir, out.path),
        ("volume", "Sync", 3.0, "gold_daily"),
        ("volume", "", 2.0, "gold_daily"),
        ("errors", "/users", 1 / 3, "gold_endpoint"),
        ("errors", "", 0.0, "gold_endpoint"),
        ("recent", "/users", 1.0, "gold_daily"),
        ("recent", "", 2.0, "gold_daily"),
        ("writes", "Identity", 1 / 3, "gold_daily"),
        ("writes", "Unknown", 0.0, "gold_daily"),
        ("writes", "Other", 0.0, "gold_daily"),
        ("speed", "2026-03", 40.0, "gold_daily"),
        ("latency", "Sync", 29.0, "calls"),
        ("latency", "", 69.0, "calls"),
        ("users", "2026-03", 2.0, "calls"),
        ("denied", "/users", 1.0, "calls"),
    )

    publish_silver(out, tables(api_calls=[make_api_call("2026-04-01")]))
    updated_model = Models(spark, data_dir, lake_dir=out.path).calls()
    assert_rows(updated_model.query(["calls"], ["call_date"]), (date(2026, 4, 1), 1))
    assert jobs.api_reports_from_gold(spark, tables()).isEmpty()
