from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import md5, to_date

from tenantlens.operators import keys, slices
from tenantlens.operators.keys import KeyIndex
from tenantlens.sources.outputs import OutputFolder
from tests.builders import utc_timestamp
from tests.comparison import collect_sorted_rows
from tests.measuring import capture_event_log, records_read, shuffled_bytes


def make_hashed_keys(spark, start, end):
    return spark.range(start, end).select(md5(F.bin("id")).alias("key"))


@pytest.fixture(scope="module")
def indexes(spark, tmp_path_factory):
    """Build indexes of 20,000 and 200,000 keys, each written in two batches."""
    out = OutputFolder(spark, str(tmp_path_factory.mktemp("keys")))
    key_indexes = [KeyIndex(out, name, "key") for name in ("small", "large")]
    for index, size in zip(key_indexes, (20_000, 200_000)):
        index.add(make_hashed_keys(spark, 0, size // 2))
        index.add(make_hashed_keys(spark, size // 2, size))
    return key_indexes


@pytest.mark.parametrize(
    "hashed_keys", [keys.HASHED_KEYS_PER_BUCKET, 0], ids=["hash", "merge"]
)
def test_stored_keys_are_not_shuffled_in_hash_or_sort_merge_join(
    spark, indexes, tmp_path, monkeypatch, hashed_keys
):
    monkeypatch.setattr(keys, "HASHED_KEYS_PER_BUCKET", hashed_keys)
    batch_df = make_hashed_keys(spark, -3000, 2000)
    logs = [
        capture_event_log(
            spark, tmp_path / str(id(index)), partial(index.known, batch_df)
        )
        for index in indexes
    ]
    assert 0 < shuffled_bytes(logs[0]) == shuffled_bytes(logs[1])
    assert ("SortMergeJoin" in logs[1]) == (
        hashed_keys == 0
    ) and "Broadcast" not in logs[1]
    assert collect_sorted_rows(indexes[1].known(batch_df)) == collect_sorted_rows(
        make_hashed_keys(spark, 0, 2000)
    )


def test_small_lookup_uses_bucket_pruning(spark, frame, indexes, tmp_path):
    batch_df = make_hashed_keys(spark, -1, 1).union(frame("key string", [(None,)]))
    log = capture_event_log(
        spark, tmp_path / "log", partial(indexes[1].known, batch_df)
    )
    assert (
        "SelectedBucketsCount: 2 out of 8" in log and records_read(log) < 0.3 * 200_000
    )
    assert collect_sorted_rows(indexes[1].known(batch_df)) == collect_sorted_rows(
        make_hashed_keys(spark, 0, 1)
    )


def test_index_compaction_and_rebucketing_preserve_all_keys(spark, out, monkeypatch):
    monkeypatch.setattr(keys, "WRITES_PER_PART", 2)
    monkeypatch.setattr(keys, "STORED_KEYS_PER_BUCKET", 300)
    added_count, folder_counts = 0, []
    for start in (0, 600, 1200, 1800):
        index = KeyIndex(out, "keys", "key")
        version = index.table.version
        index.add_new(make_hashed_keys(spark, start, start + 1000))
        added_count += index.added_since(version).count()
        version = index.table.version
        index.tidy()
        assert index.added_since(version).isEmpty()
        folder_counts.append(len(index.table.folders()))
    reopened = KeyIndex(out, "keys", "key")
    assert (added_count, folder_counts, reopened.buckets) == (2800, [1, 1, 2, 1], 40)
    assert reopened.known(make_hashed_keys(spark, -100, 3000)).count() == 2800


def test_low_volume_hours_share_partitions_without_overlapping_ranges(
    frame, out, monkeypatch
):
    monkeypatch.setattr(slices, "SHARED_SLICE_ROWS", 3)
    table = out.stored_table("log", slices.build_time_slice_layout("day", "moment"))

    def insert_hours(*hours):
        batch_df = frame(
            "moment timestamp",
            [(utc_timestamp(f"2026-03-01 {hour:02}:30"),) for hour in hours],
        )
        version = table.version
        slices.insert_sorted(table, batch_df.withColumn("day", to_date("moment")))
        return [name.removeprefix("2026-03-01-") for name in table.partitions(version)]

    assert insert_hours(5, 7, 8, 8, 8, 8, 9) == ["05to07", "08to08", "09to09"]
    assert insert_hours(1, 6, 11) == ["01to01", "05to07", "11to11"]
    assert table.count() == table.read().count() == 10
