import csv
from datetime import date
from pathlib import Path

import pytest

from tenantlens.operators.bitmaps import count_distinct_members, build_bitmaps
from tenantlens.operators.measures import summarize
from tenantlens.plans.api import incremental, jobs
from tenantlens.plans.api.bronze import read_deliveries
from tenantlens.plans.api.calls import clean_calls
from tenantlens.plans.api.incremental import IncrementalGold
from tenantlens.plans.api.measures import CALL_MEASURES
from tenantlens.sources.files import FileSystem
from tenantlens.sources.schemas import API_CALLS
from tests.builders import arrow_table, utc_timestamp, make_api_call
from tests.comparison import assert_rows, read_exported_rows, collect_sorted_rows
from tests.measuring import capture_event_log, uncompressed_shuffle_bytes


def write_api_calls_csv(inbox: Path, delivery_id: str, *calls: dict) -> None:
    delivery_dir = inbox / f"delivery={delivery_id}"
    delivery_dir.mkdir(parents=True)
    with open(delivery_dir / "calls.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, arrow_table(API_CALLS, []).column_names)
        writer.writeheader()
        writer.writerows(calls)


def test_call_measures_match_hand_computed_values(frame):
    columns = (
        "app_id",
        "user_id",
        "request_method",
        "response_status_code",
        "duration_ms",
    )
    calls = [
        ("1", "a", "GET", 200, 123),
        ("1", "b", "GET", 200, 456),
        ("2", "a", "GET", 200, 89),
        ("2", "", "GET", 200, 234),
        ("3", "c", "GET", 403, 67),
        ("1", "a", "PATCH", 204, 345),
        ("4", "d", "GET", 200, 567),
        ("3", "b", "GET", 200, 178),
        ("2", "c", "GET", 401, 45),
        ("4", None, "GET", 200, 312),
    ]
    expected = {
        "calls": 10,
        "app_only_calls": 2,
        "delegated_calls": 8,
        "distinct_apps": 4,
        "distinct_users": 5,
        "errors": 2,
        "error_rate": 0.2,
        "forbidden": 1,
        "unauthorized": 1,
        "write_calls": 1,
        "avg_duration_ms": 241.6,
        "max_duration_ms": 567,
        "p95_duration_ms": 517.05,
        "error_app_share": 0.5,
        "only_error_app_share": 0.0,
        "top_endpoint": "/users",
    }
    calls_df = frame(
        API_CALLS,
        [make_api_call("2026-06-01", **dict(zip(columns, row))) for row in calls] * 2,
    )
    summary_df = summarize(clean_calls(calls_df), [], CALL_MEASURES.pick(*expected))
    assert summary_df.first().asDict() == pytest.approx(expected)


def test_headline_cards_have_formatted_labels(spark, tables):
    calls = [make_api_call("2026-03-31") for _ in range(1200)] + [
        make_api_call("2026-03-20") for _ in range(800)
    ]
    calls += [
        make_api_call("2026-01-01", app_id="broken", response_status_code=500)
        for _ in range(500)
    ]
    cards_df = jobs.api_headline_cards(spark, tables(api_calls=calls))
    assert dict(collect_sorted_rows(cards_df.select("measure", "label"))) == {
        "calls": "2,500",
        "calls_7d": "1,200",
        "calls_30d": "2,000",
        "change_7d": "+50.00%",
        "calls_per_day": "833",
        "error_rate": "20.00%",
        "write_rate": "0.00%",
        "distinct_apps": "2",
        "error_app_share": "50.00%",
        "only_error_app_share": "50.00%",
    }


def test_call_log_export_is_sorted_newest_first_and_not_overwritten_by_empty_period(
    spark, tables, out
):
    days = ["2026-03-26", "2026-03-30", "2026-03-01", "2026-03-28"]
    data_dir = tables(api_calls=[make_api_call(day, request_id=day) for day in days])
    jobs.api_call_log_export(spark, data_dir, out.path)
    report = out.latest_report("api_call_log_export")
    assert report == {"api_call_log.csv": 3, "api_call_log.json": 3}

    assert jobs.api_call_log_export(
        spark, data_dir, out.path, as_of=utc_timestamp("2027-01-01")
    ).isEmpty()
    for filename in report:
        exported_ids = [row["call_id"] for row in read_exported_rows(out, filename)]
        assert exported_ids == ["2026-03-30", "2026-03-28", "2026-03-26"]


def test_bronze_load_is_idempotent_and_preserves_raw_values(
    spark, tmp_path, out, monkeypatch
):
    inbox, uri = tmp_path / "inbox", ' /a,"b"\\\né '
    duplicate_call = make_api_call("2026-03-01 10:00", request_uri=uri)

    def load(**options):
        return collect_sorted_rows(
            jobs.api_calls_bronze_load(spark, str(inbox), out.path, **options)
        )

    write_api_calls_csv(
        inbox, "01", duplicate_call, duplicate_call, make_api_call("2025-03-31 23:59")
    )
    assert load(deliveries=["01", "02"]) == [(2026, 3, 1, 2, 1, 1, 2 * len(uri), 200)]
    assert out.latest_report("api_calls_bronze_load") == dict(
        deliveries=["01"], purged=1, kept=2
    )

    write_api_calls_csv(inbox, "02", duplicate_call)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FileSystem, "create_text", lambda *_: 1 / 0)
        load()
    assert load() == load() == [(2026, 3, 1, 3, 1, 2, 3 * len(uri), 300)]
    bronze_df = (
        out.stored_table("bronze_api_calls").read().select("delivery", "request_uri")
    )
    assert collect_sorted_rows(bronze_df.distinct()) == [("01", uri), ("02", uri)]


def test_missing_delivery_returns_empty_dataframe(spark, tmp_path):
    df = read_deliveries(spark, str(tmp_path), ["missing"])
    assert df.isEmpty() and dict(df.dtypes)["time_generated"] == "timestamp"


def test_gold_rewrites_only_affected_partitions_and_recovers_after_interruption(
    frame, out
):
    initial_calls = [
        make_api_call("2026-03-01", user_id="a", duration_ms=10),
        make_api_call("2026-03-02"),
    ]
    late_calls = [
        initial_calls[0],
        make_api_call("2026-03-01", received="2026-03-09", user_id="b", duration_ms=30),
    ]
    assert IncrementalGold(out).load(frame(API_CALLS, initial_calls)) == [
        "2026-03-01",
        "2026-03-02",
    ]
    unaffected_files = IncrementalGold(out).gold.read(["2026-03-02"]).inputFiles()

    IncrementalGold(out).merge_into_silver(frame(API_CALLS, late_calls))
    restarted_pipeline = IncrementalGold(out)
    assert restarted_pipeline.load(frame(API_CALLS, late_calls)) == ["2026-03-01"]
    assert restarted_pipeline.load(frame(API_CALLS, initial_calls + late_calls)) == []
    assert restarted_pipeline.gold.read(["2026-03-02"]).inputFiles() == unaffected_files
    assert collect_sorted_rows(restarted_pipeline.gold.read()) == [
        (date(2026, 3, 1), "app", 2, 0, 1, 2, pytest.approx(29.0)),
        (date(2026, 3, 2), "app", 1, 0, 0, 1, 100.0),
    ]


def test_late_batches_update_exact_user_counts_and_percentiles_without_rereading_earlier_calls(
    frame, out, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_LOADS_PER_DAY", 2)
    batches = [
        [("a", 10), ("b", 10), (None, None)],
        [("b", 20), ("c", 10)],
        [("", 110), ("d", 20)],
    ]
    for batch in batches:
        pipeline = IncrementalGold(out)
        calls = [
            make_api_call("2026-03-01", user_id=user, duration_ms=duration)
            for user, duration in batch
        ]
        pipeline.load(frame(API_CALLS, calls))
        # Drop the silver partition so that recomputing the day from silver would lose these calls.
        pipeline.silver.drop(["2026-03-01"])
    # The durations are 10, 10, 10, 20, 20, 110; p95 (index 4.75) interpolates between the last two.
    assert collect_sorted_rows(pipeline.gold.read()) == [
        (date(2026, 3, 1), "app", 7, 0, 0, 5, 87.5)
    ]
    assert len(pipeline.tallies.folders()) == 1 and pipeline.tallies.read().count() == 5


def test_rollup_deduplicates_users_across_days(spark, tables):
    activity_by_day = {
        "2026-02-28": ("a", 10),
        "2026-03-01": ("a", 30),
        "2026-03-02": ("b", None),
    }
    calls = [
        make_api_call(day, user_id=user, duration_ms=duration)
        for day, (user, duration) in activity_by_day.items()
    ]
    assert_rows(
        jobs.api_exact_rollup(spark, tables(api_calls=calls)).drop(
            "error_count", "late_calls"
        ),
        ("app", "week", date(2026, 2, 23), 2, 1, 20.0, 29.0),
        ("app", "week", date(2026, 3, 2), 1, 1, None, None),
        ("app", "month", date(2026, 2, 1), 1, 1, 10.0, 10.0),
        ("app", "month", date(2026, 3, 1), 2, 2, 30.0, 30.0),
        ("app", "all", None, 3, 2, 20.0, 29.0),
    )


def test_separately_built_sets_merge_exactly_across_multiple_bitmaps(spark, out):
    id_mapping = out.stored_table("numbers")
    bitmap_dfs = [
        build_bitmaps(
            spark.range(*bounds).selectExpr("id % 2 AS odd", "id"),
            ["odd"],
            "id",
            id_mapping,
        )
        for bounds in ((0, 50_000), (-20_001, 10_000))
    ]
    counts_df = count_distinct_members(
        bitmap_dfs[0].union(bitmap_dfs[1]), ["odd"], "members"
    )
    assert_rows(counts_df, (-1, 10_001), (0, 35_000), (1, 25_000))
    assert_rows(
        id_mapping.read().selectExpr("max(number)", "count(DISTINCT number)"),
        (70_001,) * 2,
    )


def test_load_shuffle_size_is_bounded_for_many_low_volume_apps(
    spark, frame, out, tmp_path
):
    calls = [
        make_api_call("2026-03-01", app_id=f"app{n}", user_id=f"user{n}")
        for n in range(2000)
    ]
    pipeline = IncrementalGold(out)
    event_log = capture_event_log(
        spark, tmp_path / "log", lambda: pipeline.load(frame(API_CALLS, calls))
    )
    assert 0 < uncompressed_shuffle_bytes(event_log) < len(calls) * 3000
    assert_rows(pipeline.gold.read().groupBy("distinct_users").count(), (1, len(calls)))


def test_rollup_does_not_include_app_id_in_every_shuffle(cramped, tables, tmp_path):
    long_app_id = "a" * 1000
    calls = [
        make_api_call("2026-03-01", app_id=long_app_id, duration_ms=n)
        for n in range(1001)
    ]
    rollup_df = jobs.api_exact_rollup(
        cramped, tables(api_calls=calls), str(tmp_path / "out")
    )
    event_log = capture_event_log(cramped, tmp_path / "log", rollup_df.collect)
    assert 0 < uncompressed_shuffle_bytes(event_log) < 4 * len(long_app_id) * len(calls)
    assert (
        collect_sorted_rows(rollup_df.drop("level", "period_start"))
        == [(long_app_id, 1001, 0, 0, 1, 500, 950)] * 3
    )
