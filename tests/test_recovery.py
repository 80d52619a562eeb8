"""Integrity and recovery tests on synthetic backups, most of them deliberately damaged."""

import hashlib
import os
from datetime import date

import pytest

from tenantlens.plans.servers import jobs
from tenantlens.sources.folders import MountedFolder
from tests import builders
from tests.builders import utc_timestamp
from tests.comparison import assert_rows

MISSING = object()
# Path -> (content when recorded in the manifest, or None if unrecorded; current content).
FILES = {
    "a/Sales_20260301_1.abf": (b"sales 1", b"sales 1"),
    "a/Sales_20260310_9.abf": (b"sales 2", b"sales 2"),
    "a/Sales_20260310_10.abf": (None, b"sales 3"),
    "a/Risk_20260301_4.abf": (b"risk 1", b"risk 1"),
    "a/Risk_20260320_5.abf": (b"risk 2", b"risk 3"),
    "a/Risk_20260321_6.abf": (b"", b""),
    "a/Pay_roll_20260322_7.bak": (b"payroll", MISSING),
    "b/kept aside": (None, b"payroll"),
    "b/Sales_20260301_1.abf": (b"sales 1", b"sal"),
    "b/Audit_20260301_2.abf": (b"audit 1", b""),
    "b/Audit_20260302_3.abf": (b"audit 2", None),
    "b/Audit_20260303_4.abf": (b"audit 3", MISSING),
    "b/Audit_20260304_5.abf": (b"audit 4", b"audit 4 and more"),
}


@pytest.fixture(scope="module")
def checked(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("backups")
    manifest_files = [
        (path, original)
        for path, (original, _) in FILES.items()
        if original is not None
    ]
    data_dir = builders.write_tables(
        folder,
        backup_files=[
            {"path": path, "body": current}
            for path, (_, current) in FILES.items()
            if current is not MISSING
        ],
        backup_manifest=[
            (
                n,
                path,
                utc_timestamp("2026-03-25"),
                len(original),
                hashlib.sha256(original).hexdigest(),
            )
            for n, (path, original) in enumerate(manifest_files)
        ],
    )
    jobs.backup_folder_check(spark, data_dir).write.parquet(f"{folder}/checked")
    return f"{folder}/checked"


def test_damage_report_classifies_damage_and_finds_intact_copies(spark, checked):
    assert_rows(
        jobs.backup_damage_report(spark, "", checked).select(
            "path", "damage", "intact_copy"
        ),
        ("a/Risk_20260320_5.abf", "altered", None),
        ("a/Pay_roll_20260322_7.bak", "moved", "b/kept aside"),
        ("b/Sales_20260301_1.abf", "shrunk", "a/Sales_20260301_1.abf"),
        ("b/Audit_20260301_2.abf", "emptied", None),
        ("b/Audit_20260302_3.abf", "unreadable", None),
        ("b/Audit_20260303_4.abf", "deleted", None),
        ("b/Audit_20260304_5.abf", "grown", None),
    )


def test_recovery_point_is_latest_restorable_backup(spark, checked):
    def march(day):
        return date(2026, 3, day)

    assert_rows(
        jobs.backup_recovery_points(spark, "", checked),
        (
            "a/",
            "Sales",
            3,
            3,
            march(10),
            march(10),
            "a/Sales_20260310_10.abf",
            22,
            "ok",
        ),
        (
            "a/",
            "Risk",
            3,
            1,
            march(21),
            march(1),
            "a/Risk_20260301_4.abf",
            31,
            "latest_damaged",
        ),
        ("a/", "Pay_roll", 1, 1, march(22), march(22), "b/kept aside", 10, "too_few"),
        ("b/", "kept aside", 1, 1, None, None, "b/kept aside", None, "too_few"),
        (
            "b/",
            "Sales",
            1,
            1,
            march(1),
            march(1),
            "a/Sales_20260301_1.abf",
            31,
            "too_few",
        ),
        ("b/", "Audit", 4, 0, march(4), None, None, None, "lost"),
    )


def test_files_in_unlistable_folder_are_marked_unreadable_not_missing(
    spark, tmp_path, out, monkeypatch
):
    class RestrictedFolder(MountedFolder):
        def entries(self, name):
            if name == b"shut/":
                raise PermissionError(name)
            return MountedFolder.entries(self, name)

    def write_and_check_files(folder, *names):
        for name in names:
            (tmp_path / folder / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / folder / name).write_bytes(b"x")
        result_df = jobs.backup_files_check(spark, str(tmp_path / folder), out.path)
        return result_df.select("path", "status")

    write_and_check_files("before", "shut/a", "shut/deep/b", "shutter/c", "open/d")
    monkeypatch.setattr(
        jobs, "store_at", lambda _, folder: RestrictedFolder(os.fsencode(folder))
    )
    assert_rows(
        write_and_check_files("after", "shut/a", "shut/deep/b", "open/d"),
        *((path, "unreadable") for path in ("shut/", "shut/a", "shut/deep/b")),
        ("shutter/c", "missing"),
        ("open/d", "unchanged"),
    )
