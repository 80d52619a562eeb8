"""Tests for sketch error bounds and model accuracy on held-out dates."""

import math
import os
import random
from datetime import date, timedelta

import pytest

from tenantlens.plans.api import jobs as api
from tenantlens.plans.refreshes.jobs import refresh_failure_risk
from tenantlens.sqltext import load_statement
from tests.builders import make_api_call, refresh, write_tables
from tests.comparison import assert_matches_sql, collect_sorted_rows, query_sorted_rows


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory):
    """Write enough calls and users for one application to put the sketches in estimation mode."""
    rng = random.Random(11)
    calls = [
        make_api_call(
            str(
                date(2026, 2, 20)
                + timedelta(days=rng.choice([0, 0, 1, 6, 7, 29, 30, 31]))
            ),
            user_id=str(rng.randrange(30_000)),
            duration_ms=int(rng.lognormvariate(6, 1.5)),
        )
        for _ in range(60_000)
    ]
    return write_tables(tmp_path_factory.mktemp("busy"), api_calls=calls)


@pytest.fixture(params=["awkward_dir", "busy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_between_ranks(value, durations, low, high):
    min_rank = max(1, math.floor(low * len(durations)))
    max_rank = math.ceil(high * len(durations))
    return durations[min_rank - 1] <= value <= durations[max_rank - 1]


def test_daily_gold_is_exact_except_for_approximate_p95(spark, data_dir):
    exact_sql = load_statement("exact_daily_gold")
    gold_rows = collect_sorted_rows(api.api_calls_gold_daily(spark, data_dir))
    for actual, expected in zip(
        gold_rows, query_sorted_rows(data_dir, exact_sql), strict=True
    ):
        assert (actual[:7], actual[7], actual[9]) == (
            expected[:7],
            pytest.approx(expected[7]),
            expected[9],
        )
        assert (
            is_between_ranks(actual[8], expected[8], 0.94, 0.96)
            if expected[8]
            else actual[8] is None
        )


def test_merged_latency_sketches_stay_within_rank_error_bounds(spark, data_dir):
    exact_sql = load_statement("exact_latency_rollup")
    estimates = collect_sorted_rows(api.api_latency_rollup(spark, data_dir))
    for actual, expected in zip(
        estimates, query_sorted_rows(data_dir, exact_sql), strict=True
    ):
        assert actual[:4] == expected[:4]
        assert is_between_ranks(actual[4], expected[4], 0.48, 0.52)
        assert is_between_ranks(actual[5], expected[4], 0.93, 0.97)


def test_merged_user_sketches_stay_within_five_percent(spark, data_dir):
    exact_sql = load_statement("exact_active_users")
    estimates = collect_sorted_rows(api.api_rolling_active_users(spark, data_dir))
    for actual, expected in zip(
        estimates, query_sorted_rows(data_dir, exact_sql), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)


def test_forecast_beats_weekday_mean_on_holdout_days(spark, sample_dir):
    rows = api.api_volume_forecast(spark, sample_dir).collect()
    assert len(rows) == 28 * len({row.app_id for row in rows})
    absolute_error = sum(abs(row.expected_calls - row.actual_calls) for row in rows)
    assert absolute_error < sum(
        abs(row.baseline_calls - row.actual_calls) for row in rows
    )


def test_forecast_reports_exact_counts_and_baselines(spark, awkward_dir):
    exact_sql = load_statement("exact_forecast_days")
    forecast_df = api.api_volume_forecast(spark, awkward_dir)
    assert collect_sorted_rows(
        forecast_df.drop("expected_calls", "is_anomaly")
    ) == query_sorted_rows(awkward_dir, exact_sql)
    assert all(row.expected_calls >= 0 for row in forecast_df.collect())


def test_forecast_captures_weekly_seasonality_and_is_robust_to_spikes(spark, tables):
    days = [date(2026, 1, 5) + timedelta(days=n) for n in range(58)]
    history = [
        make_api_call(str(day))
        for day in days
        for _ in range(40 if day.weekday() < 5 else 4)
    ]
    history += [make_api_call("2026-02-10") for _ in range(3000)]
    spike_calls = [make_api_call("2026-03-07") for _ in range(40)]

    def forecast_by_date(calls):
        result_df = api.api_volume_forecast(spark, tables(api_calls=calls))
        return {row.call_date: row for row in result_df.collect()}

    without_spike = forecast_by_date(history)
    with_spike = forecast_by_date(history + spike_calls)
    assert [day for day, row in with_spike.items() if row.is_anomaly] == [
        date(2026, 3, 7)
    ]
    for day, row in with_spike.items():
        assert row.expected_calls == without_spike[day].expected_calls
        assert row.expected_calls == pytest.approx(
            40 if day.weekday() < 5 else 4, rel=0.25
        )


@pytest.mark.parametrize("scale, allowed", [("sf0.01", 1.05), ("sf0.1", 1.0)])
def test_failure_risk_matches_or_beats_source_baseline_on_holdout(
    spark, scale, allowed
):
    """A few hundred refreshes can only show parity with the baseline; beating it takes thousands."""
    rows = refresh_failure_risk(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)
    ).collect()
    squared_error = sum((row.risk - row.failed) ** 2 for row in rows)
    assert squared_error < allowed * sum(
        (row.baseline_risk - row.failed) ** 2 for row in rows
    )


def test_failure_risk_reports_exact_outcomes_and_baselines(spark, awkward_dir):
    scored_df = refresh_failure_risk(spark, awkward_dir)
    assert_matches_sql(
        scored_df.drop("risk"), awkward_dir, load_statement("exact_baseline_risk")
    )
    assert all(0 <= row.risk <= 1 for row in scored_df.collect())


def test_failure_risk_avoids_label_leakage_and_scores_unknown_reports(spark, tables):
    history = [
        refresh("2026-02-01", source_path="/s", item_path="/sound") for _ in range(30)
    ]
    history += [
        refresh("2026-02-01", source_path="/s", status="rsError") for _ in range(10)
    ]
    history += [refresh("2026-02-01") for _ in range(10)] + [
        refresh("2026-02-01", status=None)
    ]
    holdout = [
        refresh("2026-03-01", source_path="/s", item_path="/sound"),
        refresh("2026-03-01", source_path="/s"),
        refresh("2026-03-01 12:00", source_path="/new", item_path=None),
    ]

    def score_refreshes(executions):
        result_df = refresh_failure_risk(spark, tables(report_executions=executions))
        return sorted(collect_sorted_rows(result_df.drop("failed")))

    low_risk, high_risk, unknown = score_refreshes(history + holdout)
    assert [row[1] for row in (low_risk, high_risk, unknown)] == pytest.approx(
        [14 / 60, 14 / 60, 0.2]
    )
    assert 0 < low_risk[2] < unknown[2] < high_risk[2] < 1
    relabelled = score_refreshes(
        history + [row | {"status": "rsError"} for row in holdout]
    )
    assert [row[2] for row in relabelled] == pytest.approx(
        [low_risk[2], high_risk[2], unknown[2]]
    )


def test_injected_outliers_are_detected_and_explained(spark, tables):
    rng = random.Random(2)

    def make_app_calls(app, count, hours=range(7, 18), **overrides):
        return [
            make_api_call(f"2026-03-02 {rng.choice(hours):02d}:00", app_id=app)
            | {"request_uri": rng.choice(["/users", "/users", "/drive"]), **overrides}
            for _ in range(count)
        ]

    calls = [row for app in range(30) for row in make_app_calls(f"usual{app}", 60)]
    calls += make_app_calls("busy", 3000) + make_app_calls("one odd call", 1, hours=[2])
    calls += make_app_calls("nocturnal", 60, hours=[2, 3])
    calls += make_app_calls("locked out", 60, response_status_code=403)
    calls += make_app_calls("eraser", 60, request_method="delete")
    calls += make_app_calls("snooper", 60, request_uri="/auditLogs")
    scored_df = api.app_behaviour_outliers(spark, tables(api_calls=calls))
    assert scored_df.count() == 36
    assert dict(
        collect_sorted_rows(
            scored_df.where("is_outlier").select("app_id", "main_trait")
        )
    ) == {
        "nocturnal": "00-06h",
        "locked out": "denied",
        "eraser": "write",
        "snooper": "Security",
    }
