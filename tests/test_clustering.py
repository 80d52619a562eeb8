from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import lit

from tenantlens.operators.clustering import Between, ClusteredTable
from tenantlens.plans.api import jobs
from tenantlens.sources.files import FileSystem
from tenantlens.sqltext import load_statement
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.measuring import capture_event_log, records_read


def compute_wasted_scan_ratio(rows, column):
    """Return the fraction of all rows a lookup scans but discards, averaged by value frequency."""
    values_by_file = defaultdict(list)
    for row in rows:
        values_by_file[row.file_no].append(row[column])
    file_stats = [
        (min(values), max(values), len(values)) for values in values_by_file.values()
    ]
    wasted_reads = (
        count
        * (sum(size for low, high, size in file_stats if low <= value <= high) - count)
        for value, count in Counter(row[column] for row in rows).items()
    )
    return sum(wasted_reads) / len(rows) ** 2


def assert_clustered(rows, *columns):
    rows_per_file = Counter(row.file_no for row in rows)
    assert set(rows_per_file) <= set(range(64)) and max(
        rows_per_file.values()
    ) <= 0.05 * len(rows)
    assert max(compute_wasted_scan_ratio(rows, column) for column in columns) <= 0.4


def test_clustering_preserves_rows_and_skips_files_on_either_key(
    spark, sample_dir, out, tmp_path
):
    clustered_df = jobs.api_calls_clustering(spark, sample_dir, out.path)
    assert_matches_sql(
        clustered_df.drop("file_no"), sample_dir, load_statement("api_calls_silver")
    )
    rows = clustered_df.collect()
    assert_clustered(rows, "app_id", "call_date")

    app_id = sorted(row.app_id for row in rows)[len(rows) // 3]
    day = date(2026, 2, 3)
    date_range = {"first_day": day, "last_day": day}
    for i, filters in enumerate(
        [{"app_id": app_id}, date_range, {"app_id": app_id} | date_range]
    ):
        result_df = jobs.api_calls_lookup(spark, out.path, **filters)
        assert {row.call_id for row in result_df.collect()} == {
            row.call_id
            for row in rows
            if row.app_id == filters.get("app_id", row.app_id)
            and row.call_date == filters.get("last_day", row.call_date)
        }
        log = capture_event_log(spark, tmp_path / f"log{i}", result_df.collect)
        assert len(result_df.inputFiles()) <= 20 and records_read(log) < len(rows) / 3
    assert jobs.api_calls_lookup(spark, out.path, first_day=date(2030, 1, 1)).isEmpty()


@pytest.mark.parametrize(
    "first, second",
    [
        ("if(id % 3 = 0, '8', md5(string(id % 500)))", "pmod(hash(id), 120)"),
        (
            "if(id % 3 = 0, '', md5(string(id % 500)))",
            "if(id < 2000, 60, pmod(hash(id), 120))",
        ),
        ("lpad(id div 40, 5, '0')", "id div 50"),
        ("'same'", "0"),
    ],
    ids=["a hot key", "both hot", "rising together", "all equal"],
)
def test_clustering_handles_skewed_and_correlated_keys(spark, out, first, second):
    table = ClusteredTable(out, "rows")
    table.write(
        spark.range(6000).selectExpr("id", f"{first} AS a", f"{second} AS b"), "ab", 64
    )
    assert_clustered(table.read().collect(), "a", "b")


def test_handles_null_keys_empty_input_and_missing_file_stats(
    spark, tables, out, monkeypatch
):
    table = ClusteredTable(out, "rows")
    df = spark.range(50).withColumn("key", lit(None).cast("string"))
    table.write(df, ["key", "id"], 4)
    assert table.read().count() == 50 and table.lookup({"key": Between("a")}).isEmpty()
    exists = FileSystem.exists
    monkeypatch.setattr(
        FileSystem, "exists", lambda fs, path: "/_b" not in path and exists(fs, path)
    )
    assert collect_sorted_rows(table.lookup({"id": Between(high=1)})) == [
        (0, None),
        (1, None),
    ]
    assert jobs.api_calls_clustering(spark, tables()).isEmpty()
