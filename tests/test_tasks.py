"""Test each step of a load whose input far exceeds the per-task row limit."""

from datetime import date

import pytest

from tenantlens.operators import tasks
from tenantlens.plans.api.incremental import IncrementalGold
from tenantlens.sources.outputs import OutputFolder
from tenantlens.sources.schemas import API_CALLS
from tests import builders
from tests.builders import make_api_call
from tests.comparison import assert_rows
from tests.measuring import (
    capture_event_log,
    max_task_aggregate_groups,
    max_task_shuffle_records,
)

DAY = date(2026, 3, 1)
SHARE = 100


@pytest.fixture(autouse=True)
def small_shares(monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", SHARE)


@pytest.fixture
def lake(spark, tmp_path):
    """Provide tables in a session with auto-broadcast disabled, to simulate a large call log."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return IncrementalGold(OutputFolder(session, str(tmp_path / "out")))


def merge(lake: IncrementalGold, calls: list[dict]) -> None:
    lake.merge_into_silver(builders.frame(lake.silver.spark, API_CALLS, calls))


def test_deduplication_bounds_aggregate_groups_per_task(lake, tmp_path):
    calls = [make_api_call(str(DAY)) for _ in range(3000)]
    event_log = capture_event_log(
        lake.silver.spark, tmp_path / "log", lambda: merge(lake, calls + calls[:500])
    )
    assert max_task_aggregate_groups(event_log) < 2 * SHARE
    assert lake.silver.count() == len(calls)


def test_null_and_empty_user_ids_do_not_skew_shuffle(lake, tmp_path):
    merge(
        lake,
        [
            make_api_call(str(DAY), user_id=user)
            for user in [None, ""] * 1000 + ["a", "b", "b"]
        ],
    )
    event_log = capture_event_log(
        lake.silver.spark, tmp_path / "log", lake.tally_new_calls
    )
    assert max_task_shuffle_records(event_log) < 2 * SHARE
    lake.refresh_gold()
    assert_rows(lake.gold.read(), (DAY, "app", 2003, 0, 0, 3, 100.0))


def test_gold_refresh_bounds_aggregate_groups_per_task(lake, tmp_path):
    apps = [f"app{n}" for n in range(100)]
    calls = [
        make_api_call(str(DAY), app_id=app, user_id=f"user{n}", duration_ms=n)
        for app in apps
        for n in range(21)
    ]
    merge(lake, calls)
    lake.tally_new_calls()
    event_log = capture_event_log(
        lake.silver.spark, tmp_path / "log", lake.refresh_gold
    )
    assert max_task_aggregate_groups(event_log) < 3 * SHARE
    assert_rows(lake.gold.read(), *((DAY, app, 21, 0, 0, 21, 19.0) for app in apps))


def test_skew_aware_lookup_matches_inner_join(frame):
    keys = ["hot", "unknown", None] * (SHARE + 1) + ["full"] * SHARE + ["rare", "stray"]
    skewed_df = frame("amount int, key string", [(7, key) for key in keys])
    lookup_df = frame(
        "key string, number int", [("hot", 1), ("full", 2), ("rare", 3), (None, 4)]
    )
    joined_df = tasks.skew_aware_lookup(skewed_df, lookup_df, "key")
    assert_rows(
        joined_df.groupBy("key", "amount", "number").count(),
        ("hot", 7, 1, SHARE + 1),
        ("full", 7, 2, SHARE),
        ("rare", 7, 3, 1),
    )
