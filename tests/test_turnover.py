import random
from datetime import date

from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    col,
)

from tenantlens.operators.bitmaps import (
    from_wide_bitmaps,
    build_bitmaps,
    compute_retention,
)
from tenantlens.plans.api import jobs
from tenantlens.plans.api.incremental import IncrementalGold
from tenantlens.sources.layout import Layout
from tenantlens.sources.schemas import API_CALLS
from tenantlens.sources.tables import read_table
from tests.builders import make_api_call
from tests.comparison import assert_rows, collect_sorted_rows
from tests.measuring import capture_event_log, uncompressed_shuffle_bytes


def test_retention_matches_set_operations_across_buckets_and_period_gaps(frame, out):
    rng = random.Random(0)
    members_by_period = {
        period: set(rng.sample(range(80_000), 30_000)) for period in (1, 2, 6)
    }
    members_by_period |= {3: {0, 1}, 9: {79_999}}
    rows = [
        (None, period, member)
        for period, members in members_by_period.items()
        for member in members
    ]
    visits_df = frame("team string, period int, member int", rows)
    bitmaps_df = build_bitmaps(
        visits_df, ["team", "period"], "member", out.stored_table("numbers")
    )

    expected, seen = [], set()
    for period in range(11):
        current = members_by_period.get(period, set())
        previous = members_by_period.get(period - 1, set())
        segments = (
            current,
            current - seen,
            current & previous,
            current & seen - previous,
            previous - current,
            seen | current,
        )
        if current or previous:
            expected.append((None, period, *map(len, segments)))
        seen |= current
    assert_rows(
        compute_retention(bitmaps_df, ["team"], "period", col("period") + 1), *expected
    )


def test_late_call_reclassifies_lapsed_user_as_retained_without_rescanning_silver(
    spark, tables, out
):
    def make_week_key(day):
        return "app", date(2026, 3, day)

    visits = [("02", "ann"), ("08", "ann"), ("03", "bo"), ("16", "ann"), ("17", "cy")]
    calls = [make_api_call(f"2026-03-{day}", user_id=user) for day, user in visits]
    assert_rows(
        jobs.api_user_turnover(spark, tables(api_calls=calls), out.path),
        (*make_week_key(2), 2, 2, 0, 0, 0, 2, None),
        (*make_week_key(9), 0, 0, 0, 0, 2, 2, 0.0),
        (*make_week_key(16), 2, 1, 0, 1, 0, 3, None),
    )

    late_data_dir = tables(
        api_calls=[make_api_call("2026-03-15", "2026-03-20", user_id="ann")]
    )
    IncrementalGold(out).merge_into_silver(
        read_table(spark, late_data_dir, "api_calls")
    )
    turnover_df = jobs.api_user_turnover(spark, "", out.path)
    assert not any("silver" in file for file in turnover_df.inputFiles())
    assert_rows(
        turnover_df,
        (*make_week_key(2), 2, 2, 0, 0, 0, 2, None),
        (*make_week_key(9), 1, 0, 1, 0, 1, 2, 0.5),
        (*make_week_key(16), 2, 1, 1, 0, 0, 3, 1.0),
    )
    assert jobs.api_user_turnover(spark, tables()).isEmpty()


def test_retention_bounds_shuffle_bytes_per_member_for_sparse_bitmaps(
    spark, out, tmp_path
):
    visits_df = spark.range(5000).selectExpr(
        "id % 1000 AS team", "id % 7 AS period", "id AS member"
    )
    bitmaps_df = build_bitmaps(
        visits_df, ["team", "period"], "member", out.stored_table("numbers")
    )
    retention_df = compute_retention(bitmaps_df, ["team"], "period", col("period") + 1)
    assert (
        0
        < uncompressed_shuffle_bytes(
            capture_event_log(spark, tmp_path / "log", retention_df.collect)
        )
        < 5000 * 1000
    )
    assert sum(row.new for row in retention_df.collect()) == 5000


def build_bucketed_bitmaps(encoded_df, *group_cols):
    bitmap = bitmap_construct_agg(bitmap_bit_position("number")).alias("bitmap")
    return encoded_df.groupBy(
        *group_cols, bitmap_bucket_number("number").alias("bucket")
    ).agg(bitmap)


def test_binary_bitmap_conversion_preserves_members(spark, out):
    id_mapping = out.stored_table("numbers")
    visits_df = spark.range(70_000).selectExpr(
        "if(id < 200, NULL, hash(id) % 3) AS team", "id"
    )
    bitmaps_df = build_bitmaps(visits_df, ["team"], "id", id_mapping)
    wide_bitmaps_df = build_bucketed_bitmaps(
        visits_df.join(id_mapping.read(), "id"), "team"
    )
    assert collect_sorted_rows(
        from_wide_bitmaps(wide_bitmaps_df, ["team"])
    ) == collect_sorted_rows(bitmaps_df)


def test_aggregates_stored_with_binary_bitmaps_support_incremental_loads(frame, out):
    day = date(2026, 3, 2)
    grain_schema = "call_date date, app_id string"
    id_mapping_df = frame("user_id string, number bigint", [("ann", 1), ("bo", 2)])
    metrics_schema = (
        "duration_ms int, total_calls bigint, error_count bigint, late_calls bigint"
    )
    durations_df = frame(
        f"{grain_schema}, {metrics_schema}", [(day, "app", 100, 2, 0, 0)]
    )
    user_bitmaps_df = build_bucketed_bitmaps(
        frame(grain_schema, [(day, "app")]).crossJoin(id_mapping_df),
        "call_date",
        "app_id",
    )
    out.stored_table("user_numbers").append(id_mapping_df)
    aggregates_table = out.stored_table(
        "application_day_tallies", Layout(partition_by=["call_date"])
    )
    aggregates_table.append(
        durations_df.unionByName(user_bitmaps_df, allowMissingColumns=True)
    )

    late_calls = [make_api_call("2026-03-02", user_id=user) for user in ("bo", "cy")]
    pipeline = IncrementalGold(out)
    pipeline.load(frame(API_CALLS, late_calls))
    assert_rows(pipeline.gold.read(), (day, "app", 4, 0, 0, 3, 100.0))
    assert IncrementalGold(out).tallies.version == pipeline.tallies.version
