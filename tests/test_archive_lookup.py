import pytest

from tenantlens.operators.keys import KeyIndex
from tenantlens.plans.activity import jobs
from tenantlens.plans.activity.archive import ActivityArchive
from tenantlens.sources.schemas import ACTIVITY_EVENTS
from tests.builders import utc_timestamp, event
from tests.comparison import assert_rows


def get_scanned_dates(events_df):
    files = [file for file in events_df.inputFiles() if "event_date=" in file]
    return sorted({file.partition("event_date=")[2][:10] for file in files})


def test_lookup_by_id_is_case_insensitive_and_prunes_partitions(spark, frame, out):
    rows = [
        event(f"2026-03-{day:02}T10:00:00", id=f"Day-{day}") for day in range(1, 10)
    ]
    ActivityArchive(out).merge(
        frame(ACTIVITY_EVENTS, [*rows, event("n/a", id="undated")])
    )
    late_batch = [
        event("2026-03-02T10:30:00", id="late"),
        event("2026-03-09T00:00:00", id="day-2"),
    ]
    ActivityArchive(out).merge(frame(ACTIVITY_EVENTS, late_batch))

    result_df = jobs.activity_archive_lookup(
        spark, out.path, ["DAY-2", "day-2", "day-7", "never", ""]
    )
    assert_rows(
        result_df.select("id", "created_at"),
        ("Day-2", utc_timestamp("2026-03-02 10:00")),
        ("Day-7", utc_timestamp("2026-03-07 10:00")),
    )
    assert get_scanned_dates(result_df) == ["2026-03-02", "2026-03-07"]
    undated_df = jobs.activity_archive_lookup(spark, out.path, ["undated"])
    assert_rows(undated_df.select("id", "created_at"), ("undated", None))
    assert jobs.activity_archive_lookup(spark, out.path, [""]).isEmpty()


@pytest.mark.parametrize("indexed", [0, 1], ids=["no index yet", "index behind"])
def test_lookup_finds_unindexed_events_after_crash_without_updating_index(
    spark, frame, out, monkeypatch, indexed
):
    rows = [event("2026-03-01T10:00:00", id="a"), event("2026-03-02T10:00:00", id="b")]
    if indexed:
        ActivityArchive(out).merge(frame(ACTIVITY_EVENTS, rows[:indexed]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyIndex, "add", lambda *_, **__: 1 / 0)
        ActivityArchive(out).merge(frame(ACTIVITY_EVENTS, rows))
    result_df = jobs.activity_archive_lookup(spark, out.path, ["a", "b"])
    assert_rows(result_df.select("id"), ("a",), ("b",))
    assert out.stored_table("activities_archive_ids").version == indexed


def test_each_conflicting_field_value_is_listed_once_with_duplicate_count(
    spark, tables
):
    time = "2026-03-01T10:00:00"
    rows = [
        event(time, "2026-03-01", row_id=1, id="a", is_success=False),
        event(time, "2026-03-02", row_id=2, id="A", is_success=False),
        event(time, "2026-03-04", row_id=3, id="a"),
        event(time, "2026-03-03", row_id=4, id="A", item_name=""),
        event(None, "2026-03-01", row_id=5, id="b"),
        event(time, "2026-03-05", row_id=6, id="b"),
        event(time, row_id=7, id=""),
        event(None, row_id=8, id=""),
        event(None, row_id=9, id=None),
    ]
    assert_rows(
        jobs.activity_archive_conflicts(spark, tables(activity_events=rows)),
        ("a", 1, "is_success", "false", "true", 2, utc_timestamp("2026-03-03")),
        ("a", 1, "item_name", None, "", 1, utc_timestamp("2026-03-03")),
        ("b", 5, "creation_time", None, time, 1, utc_timestamp("2026-03-05")),
    )
    assert jobs.activity_archive_conflicts(spark, tables()).isEmpty()


def test_conflict_check_compares_batch_to_archive_and_ignores_purged_events(
    spark, tables, out
):
    stored = [
        event("2025-01-01T10:00:00", id="old"),
        event("2026-03-01T10:00:00", id="kept"),
    ]
    jobs.activity_archive_retention(spark, tables(activity_events=stored), out.path)
    batch = [
        {**row, "operation": "DeleteReport"} for row in [*stored, event(None, id="new")]
    ]
    conflicts_df = jobs.activity_archive_conflicts(
        spark, tables(activity_events=batch), out.path
    )
    assert_rows(conflicts_df.select("event_id", "copy_value"), ("kept", "DeleteReport"))
    assert ActivityArchive(out).table.count() == 1
