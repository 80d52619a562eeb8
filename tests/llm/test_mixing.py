import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, spark_partition_id, when

from tenantlens.llm import jobs, mixing
from tenantlens.llm.mixing import MixtureConfig, mix_sources, schedule_sources
from tenantlens.llm.pfair import PfairSchedule
from tests.comparison import collect_sorted_rows

SOURCE_DOCS_SCHEMA = "doc_id long, source string"
TASKS = st.tuples(st.sampled_from([1, 2, 3, 7, 40, 300]), st.integers(1, 25))


def make_rows(sizes):
    return list(
        enumerate(source for source, size in sizes.items() for _ in range(size))
    )


def brute_force_schedule(weights, quotas):
    """Return the task assigned to each slot, using exact windows and scanning all tasks per slot."""

    def compute_ideal_time(task, subtask):
        progress = Fraction(subtask, weights[task])
        return sum(
            min(progress * weight, quota) for weight, quota in zip(weights, quotas)
        )

    allocated, schedule = [0] * len(quotas), []
    for slot in range(sum(quotas)):
        released = (
            (math.ceil(compute_ideal_time(task, subtask + 1)), task)
            for task, subtask in enumerate(allocated)
            if subtask < quotas[task]
            and math.floor(compute_ideal_time(task, subtask)) <= slot
        )
        deadline, task = min(released)
        assert slot < deadline
        allocated[task] += 1
        schedule.append(task)
    return schedule


def compute_max_lag(scheduled_rows, weights):
    """Return the maximum absolute lag of any source, in blocks, assuming all blocks are scheduled."""
    slot_by_block = {(row.source, row.block): row.slot for row in scheduled_rows}
    totals = Counter(source for source, _ in slot_by_block)
    source_groups = Counter(
        (weights[source], total) for source, total in totals.items()
    )
    phase_ends = sorted({0, *(total / weight for weight, total in source_groups)})
    times = [
        sum(
            n * min(weight * end, total) for (weight, total), n in source_groups.items()
        )
        for end in phase_ends
    ]
    return max(
        abs(
            block
            + step
            - min(
                weights[source] * np.interp(slot + step, times, phase_ends),
                totals[source],
            )
        )
        for (source, block), slot in slot_by_block.items()
        for step in (0, 1)
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(TASKS, min_size=1, max_size=7), st.integers(1, 30))
def test_independently_computed_segments_match_sequential_schedule(tasks, length):
    weights, quotas = zip(*tasks)
    schedule = PfairSchedule(np.array(weights, float), np.array(quotas))
    starts = range(0, schedule.slots, length)
    segments = [
        schedule.stretch(start, min(start + length, schedule.slots)) for start in starts
    ]
    assert np.concatenate(
        [segment.task for segment in segments]
    ).tolist() == brute_force_schedule(weights, quotas)


def test_segment_at_large_offset_is_computed_independently():
    quotas = np.array([9 * 10**9, 4 * 10**9, 10**9 + 7, 50_000, 1])
    schedule = PfairSchedule(np.sqrt(quotas), quotas)
    start = 5 * 10**9
    segment = schedule.stretch(start, start + 2000)
    subsegments = schedule.stretch(start, start + 777), schedule.stretch(
        start + 777, start + 2000
    )
    assert np.array_equal(segment, np.concatenate(subsegments, axis=1))
    slots = np.arange(start, start + 2000)
    assert ((segment.release <= slots) & (slots < segment.deadline)).all()


def test_single_phase_follows_weights_until_a_source_is_exhausted(docs):
    df = docs(
        make_rows({"web": 600, "books": 90, None: 200, "spam": 5}), SOURCE_DOCS_SCHEMA
    )
    weights = {"web": 5, "books": 3, None: 2, "absent": 90, "spam": 0}
    config = MixtureConfig(weights, block_size=3, max_phases=1)
    scheduled_rows = schedule_sources(df, config).collect()
    assert len(scheduled_rows) == 895
    assert {
        (row.slot, row.selected) for row in scheduled_rows if row.source == "spam"
    } == {(None, False)}
    assert {
        (row.phase, row.weight) for row in scheduled_rows if row.source == "web"
    } == {
        (0, 5 / 10),
        (1, 5 / 7),
        (2, 1.0),
    }

    selected_rows = sorted(
        (row for row in scheduled_rows if row.selected),
        key=lambda row: (row.slot, row.offset),
    )
    assert [(row.slot, row.offset) for row in selected_rows] == [
        divmod(n, 3) for n in range(300)
    ]
    allocated = Counter()
    for n_slots, row in enumerate(selected_rows[::3], 1):
        allocated[row.source] += 1
        assert row.release <= row.slot < row.deadline
        assert all(
            abs(10 * allocated[s] - weights[s] * n_slots) < 10
            for s in ("web", "books", None)
        )

    mixed_df = mix_sources(df.repartition(7), config)
    assert mixed_df.columns == df.columns
    assert [row.doc_id for row in mixed_df.collect()] == [
        row.doc_id for row in selected_rows
    ]


@pytest.mark.parametrize("strays", [5, 1000])
def test_single_row_sources_do_not_truncate_other_sources(spark, strays):
    source = when(col("id") < strays, col("id").cast("string")).otherwise("large")
    df = spark.range(200_000 + strays).select(
        col("id").alias("doc_id"), source.alias("source")
    )
    counts_df = mix_sources(df).agg(F.count("*"), count_distinct("doc_id"))
    assert collect_sorted_rows(counts_df) == [(200_000 + strays,) * 2]


def test_source_lag_stays_below_one_block_across_all_phases(docs, monkeypatch):
    monkeypatch.setattr(mixing, "STRETCH_SLOTS", 2000)
    sizes = {"hot": 20_000, "tiny": 1} | {
        f"other{n}": 300 * n + 1 for n in range(1, 15)
    }
    sizes |= {f"host{n}": 1 + n % 11 for n in range(3000)}
    scheduled_rows = schedule_sources(
        docs(make_rows(sizes), SOURCE_DOCS_SCHEMA)
    ).collect()
    assert len(scheduled_rows) == sum(sizes.values()) and all(
        row.selected for row in scheduled_rows
    )
    assert (
        compute_max_lag(
            scheduled_rows, {source: size**0.5 for source, size in sizes.items()}
        )
        < 1
    )
    slots = sorted(row.slot for row in scheduled_rows if row.offset == 0)
    assert slots == list(range(len(slots)))


def test_max_blocks_downsamples_large_source(docs):
    df = docs(make_rows({"hot": 4000, "other": 1000}), SOURCE_DOCS_SCHEMA)
    counts_df = mix_sources(df, MixtureConfig(max_blocks=600)).groupBy("source").count()
    assert collect_sorted_rows(counts_df) == [("hot", 1600), ("other", 800)]


def test_epochs_upsample_small_source_to_target_weight(docs):
    df = docs(make_rows({"web": 100, "books": 10}), SOURCE_DOCS_SCHEMA)
    config = MixtureConfig({"web": 2, "books": 1}, block_size=3, epochs=3, max_phases=1)
    scheduled_df = schedule_sources(df, config)
    assert collect_sorted_rows(
        scheduled_df.groupBy("source", "selected", "epoch").count()
    ) == [
        *[("books", True, epoch, 10) for epoch in range(3)],
        ("web", False, 0, 40),
        ("web", True, 0, 60),
    ]
    assert scheduled_df.select("slot", "offset").distinct().count() == 130


def test_block_size_is_measured_by_size_col(docs):
    rows = [(n, "long", 10) for n in range(50)] + [
        (n, "short", None) for n in range(50, 150)
    ]
    config = MixtureConfig(
        {"long": 1, "short": 1}, size_col="tokens", block_size=10, max_phases=1
    )
    mixed_df = mix_sources(docs(rows, f"{SOURCE_DOCS_SCHEMA}, tokens long"), config)
    assert collect_sorted_rows(mixed_df.groupBy("source").count()) == [
        ("long", 10),
        ("short", 100),
    ]


def test_null_and_duplicate_ids_get_unique_positions(docs):
    scheduled_df = schedule_sources(
        docs([(None, None)] * 9 + [(1, "a")] * 9, SOURCE_DOCS_SCHEMA)
    )
    assert scheduled_df.select("slot", "offset").distinct().count() == 18
    assert (
        schedule_sources(docs([], SOURCE_DOCS_SCHEMA)).isEmpty()
        and mix_sources(docs([], SOURCE_DOCS_SCHEMA)).isEmpty()
    )


def test_selection_with_duplicate_ids_is_independent_of_partitioning(docs):
    rows = [(None, "a", str(n % 20)) for n in range(30)]
    schema = f"{SOURCE_DOCS_SCHEMA}, text string"
    first, second = (
        mix_sources(
            docs(input_rows, schema, partitions), MixtureConfig(max_blocks=3)
        ).collect()
        for input_rows, partitions in ((rows, 1), (rows[::-1], 5))
    )
    assert first == second and len(first) == 12


def test_skewed_source_with_single_id_is_split_across_tasks(cramped):
    df = cramped.range(20_000).select(
        lit(1).alias("doc_id"), lit("hot").alias("source")
    )
    partition_counts_df = (
        schedule_sources(df).groupBy(spark_partition_id()).agg(F.count("slot"))
    )
    assert max(count for _, count in partition_counts_df.collect()) < 20_000 / 4


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        MixtureConfig({"a": -1})


def test_low_weight_source_does_not_exceed_its_share(docs):
    df = docs(make_rows({"web": 990, "rare": 500}), SOURCE_DOCS_SCHEMA)
    config = MixtureConfig({"web": 99, "rare": 1}, block_size=1, max_phases=1)
    counts_df = mix_sources(df, config).groupBy("source").count()
    assert collect_sorted_rows(counts_df) == [("rare", 10), ("web", 990)]


def test_job_schedules_every_document_within_its_window(
    spark, sample_dir, sample_texts
):
    scheduled_df = jobs.source_mixture(spark, sample_dir).filter(
        "release <= slot AND slot < deadline"
    )
    assert scheduled_df.select("slot", "offset").distinct().count() == len(sample_texts)
