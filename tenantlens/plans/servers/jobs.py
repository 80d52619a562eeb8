"""Entry points for portals, server logs and file integrity."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, octet_length

from tenantlens.defaults import AS_OF
from tenantlens.plans.servers import (
    backups,
    fingerprints,
    logs,
    portals,
    recovery,
    scrub,
)
from tenantlens.plans.servers.rotation import RetentionPolicy, plan_rotation
from tenantlens.session import checkpoint_dataframe, configure_session
from tenantlens.sources.folders import compute_file_fingerprints, list_files, store_at
from tenantlens.sources.outputs import OutputFolder
from tenantlens.sources.tables import read_table


def portal_discovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Discover report portals on the listed servers and flag those missing from the register."""
    results = checkpoint_dataframe(
        portals.discover_portals(read_table(spark, data_dir, "landed_files"))
    )
    out = OutputFolder(spark, out_dir)
    url_count = out.export("portal_discovery.csv", results)
    portal_counts = results.agg(
        count_if("likely_portal").alias("likely_portals"),
        count_if("undocumented").alias("undocumented"),
    )
    out.report(
        "portal_discovery", {"addresses": url_count, **portal_counts.first().asDict()}
    )
    return results


def portal_availability(
    spark: SparkSession, data_dir: str, slow_ms: float = portals.SLOW_PORTAL_MS
) -> DataFrame:
    """Compute availability, error rates and response times for each probed URL."""
    probes = portals.extract_probes(read_table(spark, data_dir, "landed_files"))
    return portals.compute_availability(portals.deduplicate_probes(probes), slow_ms)


def portal_outages(
    spark: SparkSession, data_dir: str, min_seconds: int = portals.OUTAGE_SECONDS
) -> DataFrame:
    """Return all outages in the landed probes for historical analysis."""
    probes = portals.extract_probes(read_table(spark, data_dir, "landed_files"))
    return portals.filter_outages(
        portals.find_down_runs(portals.deduplicate_probes(probes)), min_seconds
    )


def server_log_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep: int = 50,
    show: int = 10,
) -> DataFrame:
    """List each server log's latest errors, warnings and failures, and write a report per log."""
    problem_lines = logs.filter_problem_lines(
        logs.explode_log_lines(read_table(spark, data_dir, "landed_files"))
    )
    out = OutputFolder(spark, out_dir)
    latest_lines = out.write_table(
        "server_log_trouble", logs.get_latest_lines(problem_lines, keep, show)
    )
    out.export(
        "server_log_reports.json", logs.build_log_reports(problem_lines, latest_lines)
    )
    return latest_lines


def backups_without_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find backups with a logged start but no end event; their files cannot be trusted."""
    return logs.find_unfinished_backups(
        logs.explode_log_lines(read_table(spark, data_dir, "landed_files"))
    )


def file_fingerprint_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a manifest with the size, hash and change status of every landed file."""
    manifest = fingerprints.build_landing_manifest(
        read_table(spark, data_dir, "landed_files")
    )
    return OutputFolder(spark, out_dir).write_table("file_manifest", manifest)


def backup_folder_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Verify landed backup files against their baseline size and hash, and write a JSON report.

    Existing baselines in the ``out_dir`` manifest are preserved, and new files are appended.
    """
    manifest = backups.BackupManifest(OutputFolder(spark, out_dir))
    manifest.adopt(read_table(spark, data_dir, "backup_manifest"))
    files = read_table(spark, data_dir, "backup_files")
    return manifest.check(
        files.select("path", *fingerprints.fingerprint_columns("body")), as_of
    )


def backup_files_check(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    pattern: str = "*",
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Like ``backup_folder_check``, but verify the files in ``folder`` against the stored manifest.

    Files of any name and size are supported. Listing and hashing run on the executors, so every
    executor needs access to the folder.
    """
    manifest = backups.BackupManifest(OutputFolder(spark, out_dir))
    files = checkpoint_dataframe(
        compute_file_fingerprints(spark, store_at(spark, folder), pattern)
    )
    return manifest.check(manifest.with_unreachable(files), as_of)


def backup_files_scrub(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    pattern: str = "*",
    nights: int = scrub.SCRUB_CYCLE_NIGHTS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Like ``backup_files_check``, but hash only one nightly batch in a cycle of ``nights``.

    Each file is verified using its latest checksum, computed at ``read_at``. New or modified files
    are ``pending`` until they are hashed. Rerunning the same night does not reread any files.
    """
    out = OutputFolder(spark, out_dir)
    store = store_at(spark, folder)
    listing = list_files(spark, store, pattern)
    scrub_state = scrub.ScrubState(out, store)
    scrub_state.read_due(listing, nights, as_of)
    manifest = backups.BackupManifest(out)
    return manifest.check(
        manifest.with_unreachable(scrub_state.fingerprints(listing)), as_of
    )


def backup_scrub_plan(
    spark: SparkSession, data_dir: str, nights: int = scrub.SCRUB_CYCLE_NIGHTS
) -> DataFrame:
    """Assign backup files to nightly scrub batches based on their manifest entries.

    New and modified files have their own queue. Other files are scheduled least recently read first.
    """
    size = octet_length("body").cast("bigint").alias("size")
    files = read_table(spark, data_dir, "backup_files").select(
        "path", size, "modified_at"
    )
    checksums = scrub.get_latest_manifest_checksums(
        read_table(spark, data_dir, "backup_manifest")
    )
    return scrub.build_scrub_schedule(files, checksums, nights).select(
        "path",
        col("size").alias("size_bytes"),
        "modified_at",
        "read_at",
        "reason",
        "night",
    )


def backup_damage_report(
    spark: SparkSession, data_dir: str, checked: str | None = None
) -> DataFrame:
    """Classify the damage to each backup file that fails verification and locate an intact copy.

    ``checked`` is the path to saved check results to use instead of running a new check.
    """
    return recovery.find_damaged_files(
        _load_or_run_backup_check(spark, data_dir, checked)
    )


def backup_recovery_points(
    spark: SparkSession,
    data_dir: str,
    checked: str | None = None,
    min_generations: int = recovery.MIN_GENERATIONS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Find each database's latest restorable backup and its potential data loss in days.

    ``checked`` is the path to saved check results to use instead of running a new check.
    """
    check_results = _load_or_run_backup_check(spark, data_dir, checked)
    return recovery.find_recovery_points(check_results, as_of, min_generations)


def backup_rotation_plan(
    spark: SparkSession,
    data_dir: str,
    checked: str | None = None,
    rotation: RetentionPolicy = RetentionPolicy(),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Identify backups that can be deleted without losing a daily, weekly or monthly recovery point.

    Nothing is deleted. ``checked`` is the path to saved check results to use instead of running a
    new check.
    """
    return plan_rotation(
        _load_or_run_backup_check(spark, data_dir, checked), as_of, rotation
    )


def _load_or_run_backup_check(
    spark: SparkSession, data_dir: str, saved: str | None
) -> DataFrame:
    return (
        configure_session(spark).read.parquet(saved)
        if saved
        else backup_folder_check(spark, data_dir)
    )
