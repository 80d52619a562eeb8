"""Tests for the physical plan properties that jobs rely on to scale."""

import re
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, md5, sha1, spark_partition_id, when

from tenantlens.operators.joins import lookup
from tenantlens.operators.ordered import with_running_total
from tenantlens.plans.activity import jobs as activity
from tenantlens.plans.activity.archive import ActivityArchive
from tenantlens.plans.api import jobs as api
from tenantlens.plans.reportserver import jobs as reportserver
from tenantlens.plans.sharing import jobs as sharing
from tenantlens.plans.tenant import jobs as tenant
from tenantlens.sources.outputs import OutputFolder
from tenantlens.sources.tables import repartition_small_input
from tests.builders import make_api_call, make_user
from tests.measuring import capture_event_log, get_final_plan, shuffled_bytes


def test_lookup_uses_skew_join_with_aggregated_dimension(cramped):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    fact_df = cramped.range(0, 90_000, numPartitions=8).select(
        skewed_key, sha1(F.bin("id")).alias("text")
    )
    dimension_df = cramped.range(1000).groupBy((col("id") % 500).alias("key")).count()
    joined_df = lookup(fact_df, dimension_df, "key").agg(F.max("text"), F.sum("count"))
    assert "skew=true" in get_final_plan(joined_df)


def test_running_total_distributes_hot_key_with_tied_timestamps(cramped):
    cramped.conf.set("spark.sql.shuffle.partitions", "32")
    df = cramped.range(8000).withColumns({"key": lit("hot"), "instant": lit(0)})
    totals_df = with_running_total(df, "total", lit(1), ["key"], ["instant", "id"])
    partition_counts_df = totals_df.groupBy(spark_partition_id()).agg(
        count("total").alias("rows")
    )
    assert partition_counts_df.agg(F.max("rows")).first()[0] < 8000 / 4


def test_events_are_partially_deduplicated_before_shuffle(cramped, sample_dir):
    plan = get_final_plan(activity.activity_by_category(cramped, sample_dir))
    assert re.search(
        r"Exchange hashpartitioning\(event_id.*\n.*WindowGroupLimit .*Partial", plan
    )


def test_measures_share_single_column_pruned_scan(cramped, sample_dir):
    plan = get_final_plan(api.api_measures_by_application(cramped, sample_dir))
    (scan,) = re.findall(r"FileScan parquet \[request_id.*", plan)
    assert "user_agent" not in scan


def test_only_small_inputs_are_repartitioned(spark):
    large_df = spark.range(10**13)
    assert repartition_small_input(large_df) is large_df
    small_df = repartition_small_input(spark.range(0, 1000, numPartitions=1))
    assert small_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_duplicate_api_calls_are_exported_by_multiple_tasks(cramped, tables, out):
    api.api_call_log_export(
        cramped, tables(api_calls=[make_api_call("2026-03-30")] * 1000), out.path
    )
    assert len(list(Path(out.location("api_call_log.csv")).glob("part-*"))) > 4


def test_each_page_is_parsed_once(cramped, sample_dir):
    plan = get_final_plan(tenant.refreshable_counter_deltas(cramped, sample_dir))
    assert plan.count("parseJson") == 1
    assert "EqualTo(source,refreshables)" in plan


def test_time_filter_is_pushed_down_to_scan(cramped, sample_dir):
    plan = get_final_plan(reportserver.slowest_reports(cramped, sample_dir))
    assert "GreaterThan(time_start," in plan


def test_unrestricted_role_avoids_nested_loop_join(cramped, sample_dir):
    plan = get_final_plan(sharing.effective_access_matrix(cramped, sample_dir))
    assert not re.search("Cartesian|NestedLoop|Broadcast", plan)


def test_measures_are_computed_once_for_all_admins(cramped, tables, tmp_path):
    customer_ids = list(map(str, range(500)))
    data_dir = tables(
        directory_objects=[
            make_user(f"admin{n}@x", "AdminFull", "InsuranceUser") for n in range(100)
        ],
        bank_customers=[{"customer_id": customer_id} for customer_id in customer_ids],
        insurance_contracts=[
            {"contract_id": customer_id, "customer_id": customer_id}
            for customer_id in customer_ids
        ],
    )
    result_df = sharing.secured_measure_request(cramped, data_dir)
    event_log = capture_event_log(cramped, tmp_path / "log", result_df.collect)
    assert [row.contracts for row in result_df.collect()] == [500] * 200
    assert (
        max(
            map(int, re.findall(r'"number of output rows","Update":"(\d+)"', event_log))
        )
        < 2000
    )


def test_admin_customer_cross_product_is_not_shuffled(cramped, sample_dir):
    lines = get_final_plan(
        sharing.effective_access_matrix(cramped, sample_dir)
    ).splitlines()
    (join_index,) = [
        n for n, line in enumerate(lines) if re.search(r"Join.* \[shard#", line)
    ]
    depth, ancestors = re.search(r"[\w*]", lines[join_index]).start(), []
    for line in reversed(lines[:join_index]):
        if (indent := re.search(r"[\w*]", line).start()) < depth:
            depth, ancestors = indent, [*ancestors, line]
    assert any("Union" in line for line in ancestors) and not any(
        "Exchange" in line for line in ancestors
    )


def test_row_role_intersection_is_computed_once_per_viewer(cramped, sample_dir):
    plan = get_final_plan(sharing.view_as_user(cramped, sample_dir))
    assert plan.count("array_intersect(open_to") == 1


def test_merge_shuffle_size_does_not_grow_with_archive_size(cramped, tmp_path):
    def make_events(start, end):
        columns = {
            "id": md5(F.bin("row_id")),
            "creation_time": lit("2026-03-01T10:00:00"),
        }
        return cramped.range(start, end).toDF("row_id").withColumns(columns)

    batch_df = make_events(-500, 500).withColumn(
        "creation_time", lit("2026-03-02T10:00:00")
    )
    shuffle_sizes = []
    for size in (20_000, 200_000):
        archive = ActivityArchive(OutputFolder(cramped, str(tmp_path / str(size))))
        archive.merge(make_events(0, size))
        event_log = capture_event_log(
            cramped, tmp_path / f"log{size}", partial(archive.merge, batch_df)
        )
        shuffle_sizes.append(shuffled_bytes(event_log))
        assert archive.table.read().count() == size + 500
    assert 0 < shuffle_sizes[1] < 1.1 * shuffle_sizes[0], shuffle_sizes


def test_silver_is_partitioned_by_day_and_sorted_by_application_and_time(
    spark, tables, out
):
    api_calls = [
        make_api_call(f"2026-03-0{day} 1{hour}:00", app_id=app)
        for hour in "21"
        for app in "ba"
        for day in "12"
    ]
    api.api_calls_silver(spark, tables(api_calls=api_calls), out.path)
    files = sorted(Path(out.location("silver_api_calls")).glob("*/*.parquet"))
    assert [file.parent.name for file in files] == [
        "call_date=2026-03-01",
        "call_date=2026-03-02",
    ]
    for file in files:
        sort_keys = [
            (row["app_id"], row["call_time"].hour)
            for row in pq.read_table(file).to_pylist()
        ]
        assert sort_keys == [("a", 11), ("a", 12), ("b", 11), ("b", 12)]
