"""Compare operators with plain Python reference implementations on random, skewed data."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import day, desc, lit, nullif, raise_error, zeroifnull

from tenantlens.operators.hierarchy import find_nearest_anchor, find_reachable_by_origin
from tenantlens.operators.intervals import compute_concurrency
from tenantlens.operators.ordered import with_next, with_previous, with_running_total
from tenantlens.operators.percentiles import exact_percentiles
from tenantlens.operators.ranking import get_top_n_per_group, with_global_ranks
from tenantlens.operators.sieve import possibly_in
from tenantlens.operators.timeline import Timeline, fill_missing_days
from tests import builders
from tests.builders import utc_timestamp
from tests.comparison import collect_sorted_rows

SCHEMA = "key string, place int, amount bigint"


@pytest.fixture(scope="module")
def sequences():
    """Return ``SCHEMA`` rows with unique ``place`` values, and those rows sorted within each key."""
    rng = random.Random(7)
    amounts = [None, 0, -3, 5, 5, 10**9, 10**9 + 1, 10**12]
    rows = [
        (
            rng.choice(["hot", "hot", "a", None]),
            position,
            rng.choice([*amounts, position]),
        )
        for position in rng.sample(range(1000), 300)
    ]
    rows += [("single", 1000, 4), ("unknown", 1001, None)]
    by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        by_key[row[0]].append(row)
    return rows, by_key


@pytest.mark.parametrize("bands", [1, 7, 60])
def test_running_total_lag_and_lead_are_independent_of_partition_count(
    cramped, sequences, bands
):
    rows, by_key = sequences
    expected = {}
    for sequence in by_key.values():
        amounts = [amount for _, _, amount in sequence]
        totals = accumulate(amount or 0 for amount in amounts)
        window_values = zip(totals, [None, *amounts], [*amounts[1:], None])
        expected |= dict(zip((position for _, position, _ in sequence), window_values))

    cramped.conf.set("spark.sql.shuffle.partitions", bands)
    window_kwargs = {"keys": ["key"], "order": ["place"]}
    result_df = (
        builders.frame(cramped, SCHEMA, rows)
        .transform(with_running_total, "total", zeroifnull("amount"), **window_kwargs)
        .transform(with_previous, {"before": "amount"}, **window_kwargs)
        .transform(with_next, {"after": "amount"}, **window_kwargs)
    )
    assert sorted(row[1:2] + row[3:] for row in collect_sorted_rows(result_df)) == [
        (position, *expected[position]) for position in sorted(expected)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_percentiles_are_exact(frame, sequences, keys):
    rows, by_key = sequences
    quantiles = {"low": 0.0, "median": 0.5, "odd": 0.731, "p95": 0.95, "high": 1.0}
    result_df = exact_percentiles(frame(SCHEMA, rows), keys, "amount", quantiles)
    actual = {
        row[: len(keys)]: row[len(keys) :] for row in collect_sorted_rows(result_df)
    }

    groups = {(key,): group for key, group in by_key.items()} if keys else {(): rows}
    assert actual.keys() == groups.keys()
    for key, group in groups.items():
        non_null_amounts = [amount for _, _, amount in group if amount is not None]
        if non_null_amounts:
            expected = tuple(np.quantile(non_null_amounts, list(quantiles.values())))
            assert actual[key] == pytest.approx(expected, rel=1e-12)
        else:
            assert actual[key] == (None,) * len(quantiles)


def test_ties_share_global_rank(frame):
    scores = [
        random.Random(n).choice([0.0, 0.001, 0.002, 0.5, 1.0, 7.0, 1e9])
        for n in range(100)
    ]
    ranked_df = with_global_ranks(
        frame("score double", [(score,) for score in scores]), rank="score"
    )
    assert sorted(collect_sorted_rows(ranked_df)) == sorted(
        (s, 1 + sum(o > s for o in scores)) for s in scores
    )


def test_top_n_with_and_without_ties(frame):
    scores_df = frame("score int", [(9,), (5,), (5,), (1,)])
    order = [desc("score")]
    assert collect_sorted_rows(get_top_n_per_group(scores_df, [], order, 2)) == [
        (5, 2),
        (9, 1),
    ]
    assert collect_sorted_rows(
        get_top_n_per_group(scores_df, [], order, 2, keep_ties=True)
    ) == [(5, 2), (5, 2), (9, 1)]


def test_concurrency_matches_per_minute_counts(frame):
    rng = random.Random(3)
    base_time = utc_timestamp("2026-03-01")
    intervals = [
        (s := rng.randrange(600), s + rng.choice([-5, 0, 10, 30, 400]))
        for _ in range(60)
    ]
    intervals += intervals[:5]
    active_counts = [
        sum(start <= minute < end for start, end in intervals) for minute in range(1000)
    ]

    rows = [
        ("k", *(base_time + timedelta(minutes=m) for m in interval))
        for interval in intervals
    ]
    result_df = compute_concurrency(
        frame("k string, s timestamp, e timestamp", rows), ["k"], "s", "e", 5
    )
    assert collect_sorted_rows(result_df) == [
        (
            "k",
            sum(end > start for start, end in intervals),
            max(active_counts),
            base_time + timedelta(minutes=active_counts.index(max(active_counts))),
            60.0 * sum(count > 5 for count in active_counts),
        )
    ]


def test_nearest_anchor_handles_deep_hierarchies_and_cycles(frame):
    rng = random.Random(5)
    nodes = {n: (n - 1, n == 0) for n in range(70)}
    nodes |= {
        100: (101, False),
        101: (102, False),
        102: (100, False),
        103: (103, False),
    }
    parents = [None, 999, *nodes, *range(200, 260)]
    nodes |= {n: (rng.choice(parents), rng.random() < 0.1) for n in range(200, 260)}

    def find_expected_anchor(node):
        for hops in range(len(nodes)):
            if node not in nodes:
                break
            if nodes[node][1]:
                return node, hops
            node = nodes[node][0]
        return None, None

    rows = [(node, *attributes) for node, attributes in nodes.items()]
    result_df = find_nearest_anchor(
        frame("node int, parent int, is_anchor boolean", rows)
    )
    assert sorted(collect_sorted_rows(result_df)) == [
        (node, *find_expected_anchor(node)) for node in nodes
    ]


def test_reachable_nodes_include_shortest_path_length(frame):
    edges = [(n, n + 1) for n in range(11)] + [(0, 2), (5, 0), (3, 3), (0, 1), (20, 21)]
    expected = []
    for origin in (0, 9, 30):
        visited, frontier, hops = {origin}, {origin}, 0
        while frontier := {head for tail, head in edges if tail in frontier} - visited:
            visited, hops = visited | frontier, hops + 1
            expected += [(origin, node, hops) for node in frontier]

    result_df = find_reachable_by_origin(
        frame("origin int", [(0,), (9,), (30,)]), frame("tail int, head int", edges)
    )
    assert sorted(collect_sorted_rows(result_df)) == sorted(expected)


def test_missing_day_does_not_shift_comparisons_or_lower_moving_average(frame):
    daily_df = frame(
        "day date, n int", [(date(2026, 3, d), n) for d, n in [(1, 2), (3, 6), (4, 3)]]
    )
    timeline = Timeline("day")
    metrics = [
        timeline.change("n", 1),
        timeline.trailing_total("n", 2),
        timeline.average("n", 3),
    ]
    expected = [
        (1, None, 2, 2.0),
        (2, -1.0, 2, 2.0),
        (3, None, 6, 4.0),
        (4, -0.5, 9, 4.5),
    ]

    filled_df = fill_missing_days(daily_df, "day").fillna(0)
    assert (
        sorted(collect_sorted_rows(filled_df.select(day("day"), *metrics))) == expected
    )
    assert (
        sorted(collect_sorted_rows(daily_df.select(day("day"), *metrics)))
        == expected[:1] + expected[2:]
    )


def test_month_over_month_change_crosses_year_boundary(frame):
    rows = [(date(2025, 12, 1), 10), (date(2026, 1, 1), 15), (date(2026, 3, 1), 30)]
    change = Timeline("month", monthly=True).change("n", 1)
    assert collect_sorted_rows(
        frame("month date, n int", rows).select("n", change)
    ) == [
        (10, None),
        (15, 0.5),
        (30, None),
    ]


def test_percentiles_are_evaluated_lazily(spark):
    failing_df = spark.range(3).select(
        raise_error(lit("read")).cast("long").alias("amount")
    )
    assert exact_percentiles(failing_df, [], "amount", {"median": 0.5}).columns == [
        "median"
    ]


def test_membership_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(100_000).select(
        nullif("id", lit(0)).cast("string").alias("key")
    )
    lookup_df = keys_df.where("key IS NULL OR key LIKE '%7'")
    candidates_df = possibly_in(keys_df, lookup_df, "key")
    assert (
        lookup_df.subtract(candidates_df).isEmpty()
        and candidates_df.count() < lookup_df.count() + 10
    )
