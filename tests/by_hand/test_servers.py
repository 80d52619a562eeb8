import hashlib

from tenantlens.plans.servers import jobs
from tests.builders import utc_timestamp, make_landed_file
from tests.comparison import assert_rows, read_exported_rows, collect_sorted_rows

DAY = "2026-03-02"


def digest(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest().upper()


def test_backup_start_is_paired_only_with_next_event(spark, tables):
    def make_log_line(time, subclass, database="Sales"):
        return f"{DAY} {time}:00 INFO Backup class=32 subclass={subclass} database={database}"

    first_log = [
        make_log_line("01:00", 1),
        make_log_line("02:00", 2),
        make_log_line("03:00", 1),
        make_log_line("03:30", 2, "sales"),
    ]
    second_log = [
        make_log_line("02:00", 1),
        make_log_line("02:00", 1),
        make_log_line("04:00", 2) + " ",
    ]
    files = [
        make_landed_file("serverLog", DAY, "\n".join(lines))
        for lines in (first_log, second_log)
    ]
    assert_rows(
        jobs.backups_without_end(spark, tables(landed_files=files)),
        (
            "serverLog",
            "Sales",
            utc_timestamp(f"{DAY} 01:00"),
            utc_timestamp(f"{DAY} 02:00"),
        ),
        ("serverLog", "Sales", utc_timestamp(f"{DAY} 03:00"), None),
    )


def test_fingerprint_is_compared_with_previous_non_null_version(spark, tables):
    versions = [("2026-03-03", "é"), (DAY, ""), (DAY, None), (DAY, "é")]
    files = [
        make_landed_file("probe", time, body, file_id=n)
        for n, (time, body) in enumerate(versions)
    ]
    empty_hash = digest(b"")
    non_ascii_hash = digest("é".encode())
    assert_rows(
        jobs.file_fingerprint_manifest(spark, tables(landed_files=files)).drop(
            "path", "fetched_at"
        ),
        (1, 0, empty_hash, None, "new"),
        (3, 2, non_ascii_hash, empty_hash, "changed"),
        (0, 2, non_ascii_hash, non_ascii_hash, "unchanged"),
    )


def test_backup_baseline_is_earliest_manifest_entry_with_hash(spark, tables, out):
    original = b"\x00\xff"
    corrupted = b"\x00\xfe"
    early = utc_timestamp("2026-01-01")
    late = utc_timestamp("2026-02-01")
    bodies = {
        "same": original,
        "flipped": corrupted,
        "resized": original,
        "locked": None,
        "empty": b"",
    }
    entries = [
        ("same", early, 9, ""),
        ("same", late, None, digest(original).lower()),
        ("same", late, 2, digest(corrupted)),
        ("flipped", late, 2, digest(corrupted)),
        ("flipped", early, 2, digest(original)),
        ("resized", early, 3, digest(original)),
        ("EMPTY", early, 0, digest(b"")),
    ]
    data_dir = tables(
        backup_files=[(path, None, body) for path, body in bodies.items()],
        backup_manifest=[(n, *entry) for n, entry in enumerate(entries)],
    )
    assert_rows(
        jobs.backup_folder_check(spark, data_dir, out.path),
        ("same", "unchanged", 2, digest(original), late, None, digest(original)),
        ("flipped", "changed", 2, digest(corrupted), early, 2, digest(original)),
        ("resized", "changed", 2, digest(original), early, 3, digest(original)),
        ("locked", "unreadable", None, None, None, None, None),
        ("empty", "new", 0, digest(b""), None, None, None),
        ("EMPTY", "missing", None, None, early, 0, digest(b"")),
    )
    assert len(read_exported_rows(out, "backup_check.json")) == 6

    next_data_dir = tables(
        backup_files=[
            ("flipped", None, corrupted),
            ("empty", None, original),
            ("locked", None, original),
        ]
    )
    statuses = dict(
        collect_sorted_rows(
            jobs.backup_folder_check(spark, next_data_dir, out.path).select(
                "path", "status"
            )
        )
    )
    missing = dict.fromkeys(["same", "resized", "EMPTY"], "missing")
    assert (
        statuses
        == {"flipped": "changed", "empty": "changed", "locked": "new"} | missing
    )
