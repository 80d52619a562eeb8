"""Backup rotation tests using synthetic check results with placeholder strings as hashes."""

import random

import pytest

from tenantlens.plans.servers.recovery import find_recovery_points
from tenantlens.plans.servers.rotation import RetentionPolicy, plan_rotation
from tests.builders import utc_timestamp
from tests.comparison import assert_rows, collect_sorted_rows

CHECK_RESULT_SCHEMA = (
    "path string, status string, size_bytes bigint, sha256 string,"
    " expected_size_bytes bigint, expected_sha256 string"
)
WEDNESDAY = utc_timestamp("2026-04-01")


def sound(path, content=None):
    return path, "unchanged", 5, content or path, 5, content or path


def missing(path, content):
    return path, "missing", None, None, 5, content


def test_rotation_retains_latest_restorable_backup_per_period(frame):
    expected_reasons = {
        ("a/S_20260401_9.abf", "changed", 5, "rotten", 5, "lost"): "unverified",
        ("a/S_20260401_10.abf", "pending", 5, None, None, None): "unverified",
        sound("a/S_20260401_8.abf"): "newest",
        sound("a/S_20260331_10.abf"): "daily",
        sound("a/S_20260331_9.abf"): "expired",
        sound("a/S_20260330_1.abf"): "expired",
        ("a/S_20260329_1.abf", "new", 0, "nothing", None, None): "empty",
        sound("a/S_20260323_1.abf"): "weekly",
        sound("a/S_20260322_1.abf"): "expired",
        missing("a/S_20260228_1.abf", "february"): None,
        sound("a/S_20260227_1.abf"): "expired",
        sound("a/S_20260101_1.abf"): "monthly",
        sound("a/S_20251231_1.abf"): "expired",
        sound("b/S_20250202_1.abf"): "newest",
        sound("b/S_20250101_1.abf", "february"): "stand_in",
        sound("b/S_20251399_1.abf"): "undated",
        sound("notes"): "undated",
    }
    plan_df = plan_rotation(
        frame(CHECK_RESULT_SCHEMA, list(expected_reasons)),
        WEDNESDAY,
        RetentionPolicy(1, 2, 2, 4),
    )
    assert_rows(
        plan_df.select("path", "reason", "keep"),
        *(
            (row[0], reason, reason not in ("expired", "empty"))
            for row, reason in expected_reasons.items()
            if reason
        ),
    )


def test_applying_rotation_plan_preserves_recovery_points(frame):
    rng = random.Random(0)
    rows = [
        rng.choice([sound, sound, missing])(
            f"s/db{n % 20}_20260{rng.randint(1, 3)}{rng.randint(10, 28)}_{n}.abf",
            f"content {rng.randrange(150)}",
        )
        for n in range(400)
    ]
    plan = plan_rotation(
        frame(CHECK_RESULT_SCHEMA, rows), WEDNESDAY, RetentionPolicy(1, 0, 0, 0)
    ).collect()
    deleted_paths = {row.path for row in plan if not row.keep}
    assert len(plan) - len(deleted_paths) <= 20 and "stand_in" in {
        row.reason for row in plan
    }

    rows_after_rotation = [
        missing(row[0], row[5]) if row[0] in deleted_paths else row for row in rows
    ]
    before_df, after_df = (
        find_recovery_points(frame(CHECK_RESULT_SCHEMA, check_rows), WEDNESDAY).select(
            "database_name", "recovery_point"
        )
        for check_rows in (rows, rows_after_rotation)
    )
    assert collect_sorted_rows(before_df) == collect_sorted_rows(after_df)


def test_retention_policy_requires_at_least_one_backup():
    with pytest.raises(ValueError, match="at least one"):
        RetentionPolicy(newest=0)
