import json
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import raise_error, rand, to_date

from tenantlens.operators.incremental import (
    append_new,
    purge_expired,
    split_loads_by_arrival,
    upsert,
)
from tenantlens.session import new_work_dir, get_checkpoint_dir
from tenantlens.sources.formats import (
    MAX_REPLACEMENTS,
    read_csv,
    read_json,
    read_replacements,
)
from tenantlens.sources.layout import Layout
from tenantlens.sources.pages import (
    extract_latest_records,
    summarize_pages,
    extract_records,
    unwrap_pages,
)
from tenantlens.sources.schemas import LANDED_FILES
from tenantlens.sources.tables import read_table
from tests.awkward import TEXTS
from tests.builders import utc_timestamp, make_api_call, make_landed_file, page
from tests.comparison import collect_sorted_rows

DAILY_LAYOUT = Layout(partition_by=["day"], sort_by=["moment"])


@pytest.fixture
def moments(frame):
    def make_timestamp_df(*timestamps):
        df = frame(
            "moment timestamp", [(ts and utc_timestamp(ts),) for ts in timestamps]
        )
        return df.withColumn("day", to_date("moment"))

    return make_timestamp_df


def inject_task_failure(df):
    """Add a filter that fails any task that evaluates a row of the DataFrame."""
    return df.repartition(1).where(raise_error(rand().cast("string")).isNull())


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(texts=st.lists(st.text(alphabet="a,;\"\\ \t\r\n#é😀'\0"), min_size=40))
@pytest.mark.parametrize("separator", ",;")
def test_csv_round_trip_preserves_arbitrary_text(spark, frame, out, separator, texts):
    schema = "a string, b string"
    values = [*texts, *TEXTS]
    df = frame(schema, [*zip(values, reversed(values)), (None, None), ("a", "b")])
    assert out.export("texts.csv", df, separator) == len(values) + 2
    assert collect_sorted_rows(
        read_csv(spark, out.location("texts.csv"), schema, separator)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize(
    "name, read", [("typed.csv", read_csv), ("typed.json", read_json)]
)
def test_export_round_trip_preserves_typed_values(spark, frame, out, name, read):
    schema = "t timestamp, d date, n decimal(12,2), x double, b boolean"
    non_null_row = (
        utc_timestamp("2026-03-01 01:02:03.000456"),
        date(1950, 1, 2),
        Decimal("-1234.50"),
        1e-7,
        False,
    )
    df = frame(schema, [non_null_row, (None,) * 5])
    out.export(name, df)
    assert collect_sorted_rows(
        read(spark, out.location(name), schema)
    ) == collect_sorted_rows(df)


def test_missing_csv_raises_unless_missing_ok(spark, tmp_path):
    missing_path = str(tmp_path / "missing.csv")
    empty_df = read_csv(spark, missing_path, "a int", missing_ok=True)
    assert (empty_df.dtypes, empty_df.count()) == ([("a", "int")], 0)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv(spark, missing_path, "a int")


@pytest.mark.parametrize("content", ["b,a\n1,2\n", "a,b\n1,x\n"])
def test_read_csv_rejects_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "bad.csv"), "a int, b int").collect()


def test_read_replacements_preserves_file_order(spark, tmp_path):
    (tmp_path / "map.csv").write_text(
        'From,To\r\nz,y\r\n"a,b",\r\n,x\r\n', encoding="utf-8-sig"
    )
    assert read_replacements(spark, str(tmp_path / "map.csv")) == [
        ("z", "y"),
        ("a,b", ""),
    ]


def test_read_replacements_raises_over_limit_instead_of_truncating(spark, tmp_path):
    for name, line_count in (
        ("full.csv", MAX_REPLACEMENTS),
        ("over.csv", MAX_REPLACEMENTS + 1),
    ):
        (tmp_path / name).write_text("From,To\n" + "a,b\n" * line_count)
    assert len(read_replacements(spark, str(tmp_path / "full.csv"))) == MAX_REPLACEMENTS
    with pytest.raises(ValueError, match="more than"):
        read_replacements(spark, str(tmp_path / "over.csv"))


def test_read_table_uses_utc_regardless_of_session_time_zone(spark, tables):
    data_dir = tables(api_calls=[make_api_call("2026-03-01 23:30")])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    dates_df = read_table(spark, data_dir, "api_calls").select(
        to_date("time_generated")
    )
    assert collect_sorted_rows(dates_df) == [(date(2026, 3, 1),)]


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    assert new_work_dir(spark).startswith(get_checkpoint_dir(spark))
    assert new_work_dir(spark) != new_work_dir(spark)


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_write_table_overwrites_atomically(spark, out):
    out.write_table("numbers", spark.range(5))
    first_location = out.location("numbers")
    out.write_table("numbers", spark.range(2))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        out.write_table("numbers", inject_task_failure(spark.range(9)))

    assert out.read_table("numbers").count() == 2
    assert first_location in out.unused_folders()
    assert out.location("numbers") not in out.unused_folders()


def test_layout_partitions_output_and_sorts_within_files(out, moments):
    df = moments(
        *(f"2026-03-0{1 + hour % 2} {hour:02d}:00" for hour in range(23, -1, -1))
    )
    out.write_table("moments", df, DAILY_LAYOUT)
    files = sorted(Path(out.location("moments")).glob("day=*/*.parquet"))
    assert [file.parent.name for file in files] == ["day=2026-03-01", "day=2026-03-02"]
    for file in files:
        timestamps = pq.read_table(file)["moment"].to_pylist()
        assert timestamps == sorted(timestamps)


def test_stored_table_commits_are_atomic(out, moments):
    table = out.stored_table("log", DAILY_LAYOUT)
    table.append(moments("2026-03-01", "2026-03-02"), load=1)
    snapshot_df = table.read()
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(inject_task_failure(moments("2026-03-03")), load=2)

    reopened = out.stored_table("log", DAILY_LAYOUT)
    assert (reopened.read().count(), reopened.progress) == (2, {"load": 1})
    reopened.replace(moments("2026-03-02 09:00"), [date(2026, 3, 2)])
    assert collect_sorted_rows(reopened.read()) == collect_sorted_rows(
        moments("2026-03-01", "2026-03-02 09:00")
    )
    assert reopened.partitions(after_version=1) == ["2026-03-02"]
    assert collect_sorted_rows(snapshot_df) == collect_sorted_rows(
        moments("2026-03-01", "2026-03-02")
    )
    assert [
        Path(folder).name for folder in out.unused_folders() if "day=" in folder
    ] == ["day=2026-03-02"]


def test_compaction_rewrites_fragmented_partitions_without_marking_them_changed(
    out, moments
):
    table = out.stored_table("log", DAILY_LAYOUT)
    table.append(moments("2026-03-01 01:00", "2026-03-02"))
    table.append(moments("2026-03-01 02:00"))
    rows = collect_sorted_rows(table.read())
    version = table.version
    untouched_df = table.read(["2026-03-02"])

    table.compact(max_writes=1)
    assert (collect_sorted_rows(table.read()), len(table.read().inputFiles())) == (
        rows,
        2,
    )
    assert table.read(["2026-03-02"]).inputFiles() == untouched_df.inputFiles()
    assert table.partitions(after_version=version) == []


def test_stored_table_rejects_partitioning_change(out, moments):
    out.stored_table("log", DAILY_LAYOUT).append(moments("2026-03-01"))
    with pytest.raises(ValueError, match="partitioned by"):
        out.stored_table("log").append(moments("2026-03-02"))


def test_stored_table_rejects_conflicting_concurrent_write(out, moments):
    first_writer = out.stored_table("log")
    second_writer = out.stored_table("log")
    first_writer.append(moments("2026-03-01"))
    with pytest.raises(FileExistsError):
        second_writer.append(moments("2026-03-02"))
    assert collect_sorted_rows(out.stored_table("log").read()) == collect_sorted_rows(
        moments("2026-03-01")
    )


def test_append_new_keeps_existing_rows_and_upsert_replaces_them(out, frame):
    table = out.stored_table("pairs")
    schema = "k string, v int"
    append_new(table, frame(schema, [("a", 1), ("b", 1)]), ["k"])
    append_new(table, frame(schema, [("b", 2), ("c", 2)]), ["k"])
    upsert(table, frame(schema, [("c", 3), ("d", 3)]), ["k"])
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 1), ("c", 3), ("d", 3)]


def test_purge_expired_applies_intraday_cutoff_and_keeps_null_timestamps(out, moments):
    table = out.stored_table("log", DAILY_LAYOUT)
    table.append(
        moments(
            "2026-03-01", "2026-03-02 11:59", "2026-03-02 12:00", "2026-03-03", None
        )
    )
    as_of = utc_timestamp("2026-03-12 12:00")

    assert purge_expired(table, "moment", as_of, 0) == (0, 5)
    assert purge_expired(table, "moment", as_of, 10) == (2, 3)
    version = table.version
    assert purge_expired(table, "moment", as_of, 10) == (0, 3)
    assert table.version == version
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        moments("2026-03-02 12:00", "2026-03-03", None)
    )


@pytest.mark.parametrize("count, sizes", [(1, [4]), (2, [2, 2]), (9, [2, 1, 1])])
def test_backlog_is_split_on_period_boundaries(moments, count, sizes):
    backlog_df = moments("2026-03-01", "2026-03-01 23:00", "2026-03-02", "2026-03-09")
    assert [
        batch_df.count()
        for batch_df in split_loads_by_arrival(backlog_df, "moment", "day", count)
    ] == sizes


def test_page_is_malformed_unless_body_is_single_json_object(frame):
    # The bodies are synthetic, and all but the first three are deliberately malformed.
    valid_body = '{"value": [{"id": "a"}, {"id": ""}, 3, null]}'
    expected = {
        valid_body: ("ok", "value", 4, 3),
        '{"value": [], "a": 1, "a": 2, "\\u0069tems": [{"id": "b"}]}': (
            "ok",
            "items",
            1,
            0,
        ),
        '{"value": {"id": "a"}, "Items": [1]}': ("ok", None, 0, 0),
        **dict.fromkeys(
            [
                valid_body[:-1],
                valid_body + "]",
                valid_body + ",1",
                f"[{valid_body}]",
                "{'value': [1]}",
                "",
                None,
            ],
            ("malformed", None, 0, 0),
        ),
    }
    files = [make_landed_file("items", "2026-03-01", body) for body in expected]
    summary_df = summarize_pages(unwrap_pages(frame(LANDED_FILES, files))).orderBy(
        "file_id"
    )
    assert [tuple(row)[3:] for row in summary_df.collect()] == list(expected.values())


def test_type_mismatch_nulls_field_and_keeps_record(frame):
    files_df = frame(
        LANDED_FILES, [page("capacities", "2026-03-01", {"admins": 1, "id": "c"})]
    )
    assert collect_sorted_rows(
        extract_records(files_df, "capacities").select("record.id", "record.admins")
    ) == [("c", None)]


def test_extract_latest_records_skips_empty_and_failed_listings(frame):
    files = [
        page("items", "2026-01-01", {"id": "old"}),
        page("items", "2026-02-01", {"id": "current"}),
        page("items", "2026-03-01"),
        make_landed_file(
            "items", "2026-04-01", json.dumps({"value": [{"id": "x"}]}), http_status=429
        ),
    ]
    latest_df = extract_latest_records(frame(LANDED_FILES, files), "items")
    assert collect_sorted_rows(latest_df.select("record.id")) == [("current",)]
