"""Backup scrub tests using synthetic files, some of which are deliberately corrupted."""

import os
from collections import Counter

import pytest

from tenantlens.plans.servers import jobs
from tenantlens.plans.servers.recovery import find_damaged_files, find_recovery_points
from tenantlens.sources.folders import FILE_OPEN_COST_BYTES, MountedFolder
from tests.builders import utc_timestamp
from tests.comparison import assert_rows, collect_sorted_rows


@pytest.fixture
def folder(tmp_path):
    root = tmp_path / "backups"
    root.mkdir()
    for mtime, name in enumerate("abcd"):
        write(root / name, b"sound", mtime)
    return root


@pytest.fixture
def scrubbed(spark, folder, out):
    """Return a function that runs the scrub for a given day in April, using a two-night cycle."""
    return lambda day: jobs.backup_files_scrub(
        spark, str(folder), out.path, nights=2, as_of=utc_timestamp(f"2026-04-{day:02}")
    )


def write(path, content, second):
    path.write_bytes(content)
    os.utime(path, (second, second))


def get_results_by_path(results_df):
    rows = collect_sorted_rows(results_df.select("path", "status", "read_at"))
    return {path: (status, read_at and read_at.day) for path, status, read_at in rows}


def test_scrub_cycle_reads_every_file_and_detects_silent_corruption(folder, scrubbed):
    first_run_df = scrubbed(1)
    pending = dict.fromkeys("cd", ("pending", None))
    assert (
        get_results_by_path(first_run_df) == dict.fromkeys("ab", ("new", 1)) | pending
    )
    assert find_damaged_files(first_run_df).isEmpty()
    assert_rows(
        find_recovery_points(first_run_df, utc_timestamp("2026-04-01")).select(
            "restore_from"
        ),
        ("a",),
        ("b",),
    )

    write(folder / "a", b"sounD", second=0)
    assert (
        get_results_by_path(scrubbed(1))
        == dict.fromkeys("ab", ("unchanged", 1)) | pending
    )
    rechecked = {"a": ("changed", 2), "b": ("unchanged", 2)}
    assert get_results_by_path(scrubbed(2)) == rechecked | dict.fromkeys(
        "cd", ("new", 2)
    )

    write(folder / "d", b"newer", second=9)
    assert get_results_by_path(scrubbed(3)) == {
        "a": ("changed", 3),
        "b": ("unchanged", 3),
        "c": ("unchanged", 2),
        "d": ("changed", 3),
    }


def test_unreadable_files_do_not_block_scrub(folder, scrubbed, monkeypatch):
    class RestrictedFolder(MountedFolder):
        def open(self, name):
            if name in b"ab":
                raise PermissionError(name)
            return MountedFolder.open(self, name)

    monkeypatch.setattr(
        jobs, "store_at", lambda _, root: RestrictedFolder(os.fsencode(root))
    )
    (folder / "broken").symlink_to(folder / "gone")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(jobs.backups.BackupManifest, "check", lambda *_: 1 / 0)
        scrubbed(1)
    unreadable = {
        "a": ("unreadable", 2),
        "b": ("unreadable", 2),
        "broken": ("unreadable", None),
    }
    assert get_results_by_path(scrubbed(2)) == unreadable | dict.fromkeys(
        "cd", ("new", 2)
    )


def test_scrub_plan_queues_suspect_and_routine_files_separately_and_batches_by_bytes(
    spark, tables
):
    def make_backup_file(path, day, size=0):
        return {
            "path": path,
            "modified_at": utc_timestamp(f"2026-03-{day:02}"),
            "body": bytes(size),
        }

    manifest_entries = [("cut", 9, 5, "A"), ("touched", 3, 0, "A"), ("large", 2, 0, "")]
    manifest_entries += [
        ("old", 5, None, "A"),
        ("recent", 4, 7, "A"),
        ("recent", 6, 0, "B"),
    ]
    data_dir = tables(
        backup_files=[
            make_backup_file("large", 1, 3 * FILE_OPEN_COST_BYTES),
            *(
                make_backup_file("cut", 2),
                make_backup_file("touched", 4),
                make_backup_file("old", 1),
                make_backup_file("recent", 1),
            ),
        ],
        backup_manifest=[
            (n, path, utc_timestamp(f"2026-03-{day:02}"), *rest)
            for n, (path, day, *rest) in enumerate(manifest_entries)
        ],
    )
    assert_rows(
        jobs.backup_scrub_plan(spark, data_dir, nights=8).select(
            "path", "reason", "night"
        ),
        ("large", "never_read", 1),
        ("cut", "resized", 5),
        ("touched", "rewritten", 6),
        ("old", "routine", 1),
        ("recent", "routine", 2),
    )


def test_scrub_plan_balances_equal_sized_files_and_handles_empty_input(spark, tables):
    data_dir = tables(backup_files=[{"path": str(n), "body": b"x"} for n in range(70)])
    files_per_night = Counter(
        row.night for row in jobs.backup_scrub_plan(spark, data_dir).collect()
    )
    assert files_per_night == dict.fromkeys(range(1, 8), 10)
    assert jobs.backup_scrub_plan(spark, tables()).isEmpty()
    with pytest.raises(ValueError, match="at least one night"):
        jobs.backup_scrub_plan(spark, data_dir, nights=0)
