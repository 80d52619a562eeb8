import hashlib

import pytest

from tenantlens.plans.servers import jobs
from tests.builders import make_landed_file, make_probe
from tests.comparison import read_exported_rows


def test_discovery_rejects_empty_server_list(spark, tables):
    data_dir = tables(
        landed_files=[make_landed_file("serverList", "2026-03-01", " \r\n")]
    )
    with pytest.raises(ValueError, match="No server is listed"):
        jobs.portal_discovery(spark, data_dir)


def test_discovery_exports_four_urls_per_server(spark, tables, out):
    files = [
        make_landed_file("serverList", "2026-03-01", "One\r\n"),
        make_probe(
            "https://one/reports",
            "2026-03-01",
            200,
            body="<title>Report Server</title>",
        ),
    ]
    jobs.portal_discovery(spark, tables(landed_files=files), out.path)
    report = out.latest_report("portal_discovery")
    assert report == {"addresses": 4, "likely_portals": 1, "undocumented": 1}
    assert len(read_exported_rows(out, "portal_discovery.csv")) == 4


def test_log_scan_counts_all_matches_and_shows_latest_in_order(spark, tables, out):
    lines = [f"2026-03-01 10:00:0{n} ERROR made-up problem {n}" for n in range(5)]
    log_chunks = [
        make_landed_file(
            "serverLog", "2026-03-02", "\n".join([lines[4], "  error without a date"])
        ),
        make_landed_file("serverLog", "2026-03-01", "\n".join(lines[:4])),
    ]
    jobs.server_log_scan(
        spark, tables(landed_files=log_chunks), out.path, keep=3, show=2
    )
    assert read_exported_rows(out, "server_log_reports.json") == [
        {"path": "serverLog", "matches": 5, "kept": 3, "shown_lines": lines[3:]}
    ]


def test_backups_are_verified_against_first_recorded_checksum(spark, tmp_path, out):
    backup_dir = tmp_path / "my backups"
    (backup_dir / "é 1%").mkdir(parents=True)

    def check_backups(pattern="*"):
        result_df = jobs.backup_files_check(spark, str(backup_dir), out.path, pattern)
        return {row.path: row for row in result_df.collect()}

    for name in ("é 1%/kept+.bak", "damaged.bak", "emptied.bak", "moved.old"):
        (backup_dir / name).write_bytes(b"\x00\xff")
    baseline = check_backups()
    assert {row.status for row in baseline.values()} == {"new"}
    assert (
        baseline["é 1%/kept+.bak"].sha256
        == hashlib.sha256(b"\x00\xff").hexdigest().upper()
    )

    (backup_dir / "damaged.bak").write_bytes(b"\x00\xfe")
    (backup_dir / "emptied.bak").write_bytes(b"")
    expected = {"é 1%/kept+.bak": "unchanged", "moved.old": "missing"}
    expected |= {"damaged.bak": "changed", "emptied.bak": "changed"}
    for _ in range(2):
        assert {
            name: row.status for name, row in check_backups("*.bak").items()
        } == expected
