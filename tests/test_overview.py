import json
from datetime import date

import pytest
from pyspark.sql.functions import col

from tenantlens.operators.measures import OverTime
from tenantlens.plans.activity.archive import ActivityArchive
from tenantlens.plans.api.jobs import api_calls_silver
from tenantlens.plans.overview import jobs
from tenantlens.plans.overview.alerts import Thresholds
from tenantlens.plans.overview.models import Models
from tenantlens.plans.overview.requests import Request
from tenantlens.session import API_HOST_SETTING
from tenantlens.sources.tables import read_table
from tenantlens.sqltext import load_statement
from tests.builders import (
    make_application,
    make_api_call,
    event,
    make_user,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    directory_objects = [
        make_user("ann@x", id="ann", department="IT"),
        make_user("bob@x", id="bob", department="HR"),
        {
            "id": "sp",
            "object_type": "servicePrincipal",
            "app_id": "app",
            "display_name": "Sync",
        },
    ]
    api_calls = [
        make_api_call("2026-03-01", user_id="ann"),
        make_api_call("2026-03-08", user_id="ann", response_status_code=500),
        make_api_call("2026-03-08", user_id="bob", request_uri="/drive"),
        make_api_call("2026-03-08", app_id="unknown"),
    ]
    folder = tmp_path_factory.mktemp("overview")
    return write_tables(
        folder, directory_objects=directory_objects, api_calls=api_calls
    )


@pytest.fixture
def calls(spark, data_dir):
    return Models(spark, data_dir).calls()


def test_facts_without_matching_dimension_rows_are_retained(calls):
    assert collect_sorted_rows(
        calls.query(["calls", "errors"], by=["app_name", "department"])
    ) == [
        (None, None, 1, 0),
        ("Sync", "HR", 1, 0),
        ("Sync", "IT", 2, 1),
    ]


def test_filters_are_intersected_and_row_rules_are_unioned(calls, frame):
    def count_calls(**query_kwargs):
        return calls.query(["calls"], **query_kwargs).first().calls

    it_filter = {"department": "IT"}
    files_filter = {"category": ["Files"]}
    assert (
        count_calls(where=it_filter | {"status_code": col("status_code") >= 400}) == 1
    )
    assert count_calls(row_rules=[it_filter, files_filter]) == 3
    assert count_calls(where={"day": [8]}, row_rules=[it_filter, files_filter]) == 2
    assert (
        count_calls(row_rules=[{"user_id": frame("id string", [("bob",), ("bob",)])}])
        == 1
    )
    assert count_calls(row_rules=[]) == 0


def test_time_series_measures_are_computed_per_group(calls):
    trend_df = calls.query(
        ["wow_change", "calls_last_30_days"], by=["app_id", "call_date"]
    )
    assert collect_sorted_rows(trend_df) == [
        ("app", date(2026, 3, 1), None, 1),
        ("app", date(2026, 3, 8), 1.0, 3),
        ("unknown", date(2026, 3, 8), None, 1),
    ]


def test_lookback_ignores_date_filters_but_respects_other_filters_and_row_rules(calls):
    def query_last_30_days(**query_kwargs):
        return collect_sorted_rows(
            calls.query(["calls_last_30_days"], ["day", "call_date"], **query_kwargs)
        )

    date_filter = {"call_date": [date(2026, 3, 8)]}
    assert query_last_30_days(where=date_filter) == [(8, date(2026, 3, 8), 4)]
    assert query_last_30_days(where=date_filter | {"department": "IT"}) == [
        (8, date(2026, 3, 8), 2)
    ]
    assert query_last_30_days(row_rules=[date_filter]) == [(8, date(2026, 3, 8), 3)]


def test_lookback_respects_day_attribute_filters_and_grouping(spark, tables):
    # 1 February and 1 March are Sundays, and 7 March is a Saturday.
    daily_counts = {"02-01": 2, "02-02": 4, "03-01": 3, "03-07": 2, "03-02": 1}
    api_calls = [
        make_api_call(f"2026-{day}")
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    model = Models(spark, tables(api_calls=api_calls)).calls()

    def query_march_change(by=(), **filters):
        trend_df = model.query(
            ["mom_change"], ["month_start", *by], {"year_month": "2026-03"} | filters
        )
        return trend_df.drop("month_start")

    assert_rows(query_march_change(), (0.0,))
    assert_rows(query_march_change(is_weekend=[True]), (1.5,))
    assert_rows(
        query_march_change(["is_weekend", "month_name"]),
        (True, "March", 1.5),
        (False, "March", -0.75),
    )
    assert_rows(query_march_change(day=[1]), (0.5,))
    weekend_filter = {"is_weekend": [True], "call_date": [date(2026, 3, 7)]}
    assert_rows(
        model.query(["calls_last_7_days"], ["call_date"], weekend_filter),
        (date(2026, 3, 7), 5),
    )


def test_time_series_measures_are_null_for_undated_events(spark, tables):
    events = [
        event(None),
        event("n/a"),
        event("2026-03-01T10:00:00"),
        event("2026-03-02T10:00:00"),
    ]
    model = Models(spark, tables(activity_events=events)).activity()
    measures = ["events", "previous_day_events", "day_change", "moving_average"]
    by_date = {
        row[0]: row[1:]
        for row in collect_sorted_rows(model.query(measures, ["event_date"]))
    }
    assert by_date[None] == (2, None, None, None) and by_date[date(2026, 3, 2)] == (
        1,
        1,
        0.0,
        1.0,
    )


def test_missing_user_type_is_inferred_from_name(spark, tables):
    events = [
        event(None, user_id="SP-sync"),
        event(None, user_id="sp-x", user_type="Admin"),
    ]
    model = Models(spark, tables(activity_events=events)).activity()
    assert_rows(
        model.query(["events"], ["user_kind"]), ("ServicePrincipal", 1), ("Admin", 1)
    )


def test_measure_conditions_override_slicer_filters_but_not_row_rules(calls):
    def query_errors(**query_kwargs):
        return calls.query(["calls", "errors", "error_rate"], **query_kwargs)

    success_filter = {"status_code": [200]}
    assert_rows(query_errors(where=success_filter), (3, 0, 0.0))
    assert_rows(query_errors(where=success_filter, as_slicers=True), (3, 1, 1 / 3))
    assert_rows(
        query_errors(where=success_filter | {"department": "HR"}, as_slicers=True),
        (1, 0, 0.0),
    )
    assert_rows(
        query_errors(where=success_filter, row_rules=[success_filter], as_slicers=True),
        (3, 0, 0.0),
    )


def test_api_host_and_tenant_id_are_configurable(spark, tables):
    session = spark.newSession()
    session.conf.set(API_HOST_SETTING, "https://api.test")
    api_calls = [
        make_api_call("2026-03-01", request_uri=f"https://api.test/{v}/users")
        for v in ("v1.0", "beta")
    ]
    directory_objects = [make_application("app", "A", app_owner_organization_id="OURS")]
    model = Models(
        session,
        tables(api_calls=api_calls, directory_objects=directory_objects),
        tenant_id="ours",
    )
    assert_rows(
        model.calls().query(["calls"], ["endpoint", "api_version", "is_external"]),
        ("/users", "v1.0", False, 1),
        ("https://api.test/beta/users", "beta", False, 1),
    )


@pytest.mark.parametrize(
    "request_, message",
    [
        ({"measures": ["cals"]}, "Unknown measures"),
        ({"measures": []}, "at least one measure"),
        ({"measures": ["calls"], "by": ["colour"]}, "Unknown columns"),
        (
            {"measures": ["calls"], "row_rules": [{"colour": ["red"]}]},
            "Unknown columns",
        ),
        ({"measures": ["wow_change"], "by": ["app_id"]}, "grouping by call_date"),
    ],
)
def test_invalid_request_raises_descriptive_error(calls, request_, message):
    with pytest.raises(ValueError, match=message):
        calls.query(**request_)


@pytest.mark.parametrize("name", Models.NAMES)
def test_all_model_measures_can_be_queried(spark, awkward_dir, name):
    model = Models(spark, awkward_dir).named(name)
    grains = {
        n: [m.period] if isinstance(m, OverTime) else []
        for n, m in model.measures.items()
    }
    for group_cols in {tuple(grain) for grain in grains.values()}:
        measures = [
            measure for measure, grain in grains.items() if tuple(grain) == group_cols
        ]
        result_df = model.query(measures, group_cols)
        assert result_df.columns == [*group_cols, *measures] and result_df.collect()


def test_query_results_support_numeric_and_text_measures(spark, data_dir):
    request = Request("card", "calls", ["calls", "top_app"])
    rows = collect_sorted_rows(jobs.measure_query_on_demand(spark, data_dir, [request]))
    assert [(json.loads(group), *rest) for _, group, *rest in rows] == [
        ({}, "calls", 4.0, None),
        ({}, "top_app", None, "Sync"),
    ]


def test_published_tables_return_same_results_as_raw_input(spark, awkward_dir, out):
    api_calls_silver(spark, awkward_dir, out.path)
    ActivityArchive(out).merge(read_table(spark, awkward_dir, "activity_events"))
    result_df = jobs.measure_query_on_demand(spark, awkward_dir, lake_dir=out.path)
    assert_matches_sql(
        result_df, awkward_dir, load_statement("measure_query_on_demand")
    )
    assert not any(
        file.endswith("api_calls.parquet") for file in result_df.inputFiles()
    )


def test_alert_thresholds_are_configurable(spark, data_dir, out):
    jobs.threshold_alerts(
        spark, data_dir, out.path, Thresholds(api_latency=99, api_errors=1 / 3)
    )
    assert collect_sorted_rows(out.read_table("alerts")) == [
        ("api_latency", "/drive", 100.0, 99.0),
        ("api_latency", "/users", 100.0, 99.0),
    ]
