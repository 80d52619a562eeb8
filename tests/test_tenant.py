import json

import pytest

from tenantlens.plans.directory import jobs as directory
from tenantlens.plans.tenant import inventory, jobs
from tenantlens.plans.tenant.collection import CollectionRun
from tests.builders import utc_timestamp, event, make_landed_file, page, make_user
from tests.comparison import read_exported_rows, collect_sorted_rows

FEBRUARY = utc_timestamp("2026-02-01")
MARCH = utc_timestamp("2026-03-01")


@pytest.fixture
def two_months(tables):
    files = [
        page("workspaces", "2026-01-31", {"id": "w1"}, {"id": "w2"}),
        page("workspaces", "2026-02-28", {"id": "w1"}),
        page("refreshables", "2026-01-10", {"id": "r"}),
        page(
            "refreshables",
            "2026-02-20",
            {"id": "r"},
            {"id": "s", "configuredBy": ["a", "b"]},
        ),
    ]
    events = [
        event("2026-01-02T00:00:00", "2026-01-02", id="a"),
        event("2026-02-27T00:00:00", "2026-02-27", id="A"),
        event("2026-02-28T00:00:00", "2026-02-28", id="b"),
    ]
    return tables(landed_files=files, activity_events=events)


def collect(spark, data_dir, out, *as_of, **options):
    counts_df = jobs.tenant_collection_run(spark, data_dir, out.path, as_of, **options)
    return {
        row.table_name: row.row_count for row in counts_df.collect() if row.row_count
    }


def test_collection_recovers_from_failure_and_is_idempotent(
    spark, two_months, out, monkeypatch, caplog
):
    collect(spark, two_months, out, FEBRUARY)
    assert "No usable capacities pages" in caplog.text
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CollectionRun, "_archive", lambda _: 1 / 0)
        collect(spark, two_months, out, MARCH)

    expected = {
        "workspaces": 1,
        "refreshables": 2,
        "refreshables_history": 3,
        "activities": 2,
        "activities_archive": 2,
    }
    assert collect(spark, two_months, out, MARCH) == expected
    assert collect(spark, two_months, out, MARCH) == expected
    counts_after_purge = collect(spark, two_months, out, MARCH, retention_days=30)
    assert counts_after_purge == expected | {
        "refreshables_history": 2,
        "activities_archive": 1,
    }


def test_late_arriving_rows_are_ingested_by_next_run(spark, tables, out):
    collect(spark, tables(), out, FEBRUARY)
    late_data_dir = tables(
        landed_files=[page("refreshables", "2026-01-31 23:59", {"id": "r"})],
        activity_events=[event(None, "2026-01-31 23:59")],
    )
    counts = collect(spark, late_data_dir, out, MARCH)
    assert (counts["refreshables_history"], counts["activities_archive"]) == (1, 1)


def test_rows_arriving_weeks_late_are_added_to_history_and_archive(spark, tables, out):
    def run_collection(as_of, files, events):
        data_dir = tables(landed_files=files, activity_events=events)
        counts = jobs.tenant_collection_run(spark, data_dir, out.path, [as_of])
        counts = dict(collect_sorted_rows(counts.drop("as_of")))
        return counts["refreshables_history"], counts["activities_archive"]

    files, events = [page("refreshables", "2026-01-10", {"id": "r"})], [
        event(None, "2026-01-10")
    ]
    assert run_collection(FEBRUARY, files, events) == (1, 1)
    files += [
        page("refreshables", day, {"id": "s"}) for day in ("2026-01-03", "2026-01-10")
    ]
    events += [event(None, "2026-01-03"), event(None, "2026-01-10", row_id=-1)]
    assert run_collection(MARCH, files, events) == (3, 3)


def test_snapshots_are_appended_once_and_purged(spark, two_months, out):
    def run(**options):
        jobs.refreshable_snapshot_history(spark, two_months, out.path, **options)
        return out.latest_report("refreshable_snapshot_history")

    assert run(retention_days=0) == {"added": 3, "purged": 0, "kept": 3}
    assert run(retention_days=60) == {"added": 0, "purged": 1, "kept": 2}
    assert run(retention_days=60) == {"added": 0, "purged": 0, "kept": 2}
    latest_df = out.read_table("refreshables_latest").select("id", "configured_by")
    assert collect_sorted_rows(latest_df) == [("r", None), ("s", "a;b")]


def test_unwrap_preserves_nested_records_and_quarantines_invalid_pages(
    spark, tables, out
):
    record = {"id": "r", "unforeseen": {"list": [1, None]}}
    files = [
        page("refreshables", "2026-03-01", "stray", record, file_id=1),
        make_landed_file(
            "items", "2026-03-01", '{"value": [{"id": "cut off', file_id=2
        ),
        make_landed_file(
            "items", "2026-03-01", "slow down", file_id=3, http_status=429
        ),
    ]
    jobs.landed_pages_unwrap(spark, tables(landed_files=files), out.path)
    records = collect_sorted_rows(
        out.read_table("landed_records").select("file_id", "position", "record")
    )
    assert [
        (*record_key, json.loads(record_json)) for *record_key, record_json in records
    ] == [
        (1, 0, "stray"),
        (1, 1, record),
    ]
    assert collect_sorted_rows(
        out.read_table("quarantined_pages").select("file_id", "outcome", "body")
    ) == [
        (2, "malformed", files[1]["body"]),
        (3, "http_error", "slow down"),
    ]


def test_inventory_export_overwrites_and_load_raises_if_missing(spark, tables, out):
    with pytest.raises(FileNotFoundError):
        inventory.load_inventory(out)
    for capacity_id in ("earlier", "later"):
        files = [
            page(
                "capacities",
                "2026-03-01",
                {"id": capacity_id, "admins": ["a", None, "b"]},
            )
        ]
        jobs.tenant_inventory_export(spark, tables(landed_files=files), out.path)

    (csv_row,), (json_row,) = (
        read_exported_rows(out, f"capacities.{extension}")
        for extension in ("csv", "json")
    )
    assert (csv_row["id"], csv_row["admins"], json_row["admins"]) == (
        "later",
        "a;b",
        ["a", None, "b"],
    )
    inventory_df = inventory.load_inventory(out).select("source", "id")
    assert collect_sorted_rows(inventory_df) == [("capacities", "later")]


def test_signins_are_nested_in_bronze_and_deduplicated_in_silver(spark, tables, out):
    pages = [
        page("signIns", "2026-03-08", {"id": "s", "status": {"errorCode": 2}}),
        page("signIns", "2026-03-01", {"id": "s", "status": {"errorCode": 1}}),
    ]
    silver_df = directory.signins_silver(spark, tables(landed_files=pages), out.path)
    assert collect_sorted_rows(silver_df.select("id", "error_code")) == [("s", 1)]
    bronze_df = out.read_table("bronze_signins")
    assert collect_sorted_rows(bronze_df.select("record.status.errorCode")) == [
        (1,),
        (2,),
    ]

    empty_df = directory.signins_silver(spark, tables(), out.path)
    assert empty_df.isEmpty() and empty_df.schema == silver_df.schema


def test_directory_export_reports_row_count_per_file(spark, tables, out):
    principals = [
        {"id": id_, "object_type": "servicePrincipal", "app_id": "app"} for id_ in "12"
    ]
    data_dir = tables(directory_objects=[make_user("ann@x"), *principals])
    directory.directory_dimensions_export(spark, data_dir, out.path)
    assert out.latest_report("directory_dimensions_export") == {
        "users.csv": 1,
        "users.json": 1,
        "service_principals.csv": 2,
        "service_principals.json": 2,
    }
    assert (
        out.read_table("dim_user").count(),
        out.read_table("dim_application").count(),
    ) == (1, 1)
