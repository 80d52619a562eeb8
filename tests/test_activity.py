from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tenantlens.operators.keys import KeyIndex
from tenantlens.plans.activity import jobs
from tenantlens.plans.activity.archive import ActivityArchive
from tenantlens.sources.files import FileSystem
from tenantlens.sources.outputs import OutputFolder
from tenantlens.sources.schemas import ACTIVITY_EVENTS
from tests import builders
from tests.builders import event
from tests.comparison import read_exported_rows, collect_sorted_rows


def test_merge_keeps_archived_event_and_reconciles_row_counts(spark, tables, out):
    rows = [
        event(None, "2026-03-09", id="A", operation="entered first, loaded second"),
        event("2026-03-01T10:00:00", "2026-03-02", id="a", operation="kept"),
        event("2026-03-05T10:00:00", "2026-03-08", id="A", operation="repeated"),
        event(None, "2026-03-08", id=""),
        event("n/a", "2026-03-09", id="b", operation="undated"),
    ]
    data_dir = tables(activity_events=rows)
    expected = [
        (date(2026, 3, 2), 3, 1, 0, 1, 1, 0, 1),
        (date(2026, 3, 9), 2, 0, 1, 0, 1, 1, 2),
    ]
    assert (
        collect_sorted_rows(jobs.activity_archive_merge(spark, data_dir, commits=2))
        == expected
    )
    assert (
        collect_sorted_rows(
            jobs.activity_archive_merge(spark, data_dir, out.path, commits=1)
        )
        == expected
    )

    rerun_df = jobs.activity_archive_merge(spark, data_dir, out.path, commits=1)
    assert (
        collect_sorted_rows(rerun_df.select("added", "rows_before", "rows_after"))
        == [(0, 2, 2)] * 2
    )
    archived_df = ActivityArchive(out).table.read().select("event_id", "operation")
    assert collect_sorted_rows(archived_df) == [("a", "kept"), ("b", "undated")]


def test_merge_recovers_from_crash_without_data_loss_or_duplicates(
    frame, out, monkeypatch
):
    first = [event("2026-03-01T10:00:00")]
    second = [event("2026-03-01T09:00:00")]
    ActivityArchive(out).merge(frame(ACTIVITY_EVENTS, first))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FileSystem, "create_text", lambda *_: 1 / 0)
        ActivityArchive(out).merge(frame(ACTIVITY_EVENTS, second))
    assert ActivityArchive(out).table.read().count() == 1

    ActivityArchive(out).merge(frame(ACTIVITY_EVENTS, first + second))
    assert ActivityArchive(out).table.read().count() == 2


def test_merge_deduplicates_after_failed_index_update_and_purge(
    frame, out, monkeypatch
):
    batch = [event("2025-01-01T10:00:00", id="a"), event("2026-03-01T10:00:00", id="b")]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyIndex, "add", lambda *_, **__: 1 / 0)
        ActivityArchive(out).merge(frame(ACTIVITY_EVENTS, batch))
    assert ActivityArchive(out).purge(builders.utc_timestamp("2026-04-01"), 90) == (
        1,
        1,
    )

    ActivityArchive(out).merge(
        frame(ACTIVITY_EVENTS, [event(None, id=event_id) for event_id in "ABC"])
    )
    assert collect_sorted_rows(ActivityArchive(out).table.read().select("id")) == [
        ("C",),
        ("b",),
    ]


def test_hourly_loads_stay_sorted_with_at_most_3x_write_amplification(
    spark, frame, out
):
    def make_event_times(hour):
        # Most events are from the hour before, some from the one before that, and a few much older.
        lag_minutes = [5, 20, 35, 50, 70, *([600] if hour % 8 == 0 else [])]
        load_time = builders.utc_timestamp("2026-03-02") + timedelta(hours=hour)
        return [
            f"{load_time - timedelta(minutes=lag):%Y-%m-%dT%H:%M:%S}"
            for lag in lag_minutes
        ]

    archive = ActivityArchive(out)
    batches = list(map(make_event_times, range(1, 25)))
    for times in batches:
        archive.merge(frame(ACTIVITY_EVENTS, list(map(event, times))).coalesce(1))

    files = sorted(
        archive.table.read().inputFiles(), key=lambda path: path.split("event_date")[1]
    )
    stored = [
        time
        for file in files
        for time in pq.read_table(file)["creation_time"].to_pylist()
    ]
    assert stored == sorted(time for times in batches for time in times)
    assert spark.read.parquet(f"{archive.table.path}/_data").count() <= 3 * len(stored)
    assert spark.read.parquet(f"{archive.table.path}_ids/_data").count() == len(stored)


def test_purged_event_is_not_reingested(spark, tables, out):
    rows = [event("2025-12-01T10:00:00", "2025-12-01", id="a"), event(None, id="A")]
    data_dir = tables(activity_events=[*rows, event("2026-03-31T10:00:00")])
    jobs.activity_archive_merge(spark, data_dir, out.path)
    jobs.activity_archive_retention(spark, data_dir, out.path)
    assert collect_sorted_rows(
        jobs.activity_archive_merge(spark, data_dir, out.path)
    ) == [
        (date(2025, 12, 1), 1, 0, 1, 0, 0, 1, 1),
        (date(2026, 3, 30), 2, 0, 2, 0, 0, 1, 1),
    ]
    assert ActivityArchive(out).table.read().count() == 1


def test_partition_stays_sorted_across_files_after_late_events(cramped, tmp_path):
    archive = ActivityArchive(OutputFolder(cramped, str(tmp_path)))
    times = [f"2026-03-01T10:{minute:02}:00" for minute in range(60)]
    for batch in ([*times[::2], "2026-03-02T00:00:00"], times[1::2]):
        version = archive.table.version
        archive.merge(
            builders.frame(cramped, ACTIVITY_EVENTS, [event(time) for time in batch])
        )

    files = sorted(archive.table.read(["2026-03-01-10to10"]).inputFiles())
    written = [
        time
        for file in files
        for time in pq.read_table(file)["creation_time"].to_pylist()
    ]
    assert len(files) > 1 and written == times
    assert archive.table.partitions(after_version=version) == ["2026-03-01-10to10"]


def test_retention_reports_counts_and_is_noop_without_expired_events(
    spark, tables, out
):
    times = ["2025-12-31T23:59:59", "2026-01-01T00:00:00Z", "2025-13-01T00:00:00", None]
    data_dir = tables(activity_events=[event(time) for time in times])
    jobs.activity_archive_retention(spark, data_dir, out.path, retention_days=0)
    assert out.latest_report("activity_archive_retention") == {"purged": 0, "kept": 4}
    jobs.activity_archive_retention(spark, data_dir, out.path)
    assert out.latest_report("activity_archive_retention") == {"purged": 1, "kept": 3}

    version = ActivityArchive(out).table.version
    retained_df = jobs.activity_archive_retention(spark, data_dir, out.path)
    assert ActivityArchive(out).table.version == version
    assert {row.creation_time for row in retained_df.collect()} == set(times[1:])
    assert [folder.rpartition("=")[2] for folder in out.unused_folders()] == [
        "2025-12-31"
    ]


def test_export_loads_into_reporting_model(spark, tables, out):
    name = ' a;"b"\\\r\né '
    rows = [
        event(
            "2026-03-31T23:59:59Z",
            id="LATE",
            user_id="Ann",
            item_name=name,
            is_success=None,
        ),
        event("2026-03-29T00:00:00", id="early", user_id="ann", operation="GetReports"),
        event("2026-04-01T00:00:00"),
    ]
    jobs.activity_events_export(spark, tables(activity_events=rows), out.path)
    assert out.latest_report("activity_events_export") == {
        "events": 2,
        "top_operations": {"GetReports": 1, "ViewReport": 1},
        "top_users": {"ann": 2},
    }
    exported_rows = read_exported_rows(out, "activity_events.csv")
    assert [(row["id"], len(row)) for row in exported_rows] == [
        ("early", 25),
        ("LATE", 25),
    ]

    model_df = jobs.activity_model_load(
        spark, out.location("activity_events.csv"), out.path
    )
    assert collect_sorted_rows(
        model_df.drop("created_at", "operation", "user_id", "workspace_id")
    ) == [
        ("early", date(2026, 3, 29), 0, "Sunday", "API Read", "", True),
        ("late", date(2026, 3, 31), 23, "Tuesday", "Consultation", name, None),
    ]
    assert collect_sorted_rows(out.read_table("dim_activity_date").select("day")) == [
        (29,),
        (30,),
        (31,),
    ]


@pytest.mark.parametrize(
    "job", [jobs.activity_events_export, jobs.connection_audit_export]
)
@pytest.mark.parametrize("days_back", [0, 31])
def test_export_rejects_lookback_outside_service_retention(
    spark, awkward_dir, job, days_back
):
    with pytest.raises(ValueError, match="from 1 to 30"):
        job(spark, awkward_dir, days_back=days_back)


def test_connection_audit_writes_file_only_when_events_match(spark, tables, out):
    data_dir = tables(
        activity_events=[event("2026-03-10T08:00:00", activity="BindToGateway")]
    )
    jobs.connection_audit_export(spark, data_dir, out.path, days_back=7)
    with pytest.raises(FileNotFoundError):
        out.location("connection_audit.csv")
    jobs.connection_audit_export(
        spark, data_dir, out.path, end_date=date(2026, 3, 10), days_back=1
    )
    (row,) = read_exported_rows(out, "connection_audit.csv")
    assert row["activity"] == "BindToGateway"
