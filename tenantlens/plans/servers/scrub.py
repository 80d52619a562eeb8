"""Rolling integrity checks for a backup folder that is too large to read in one night.

Bit rot changes neither file size nor modification time, so every file must be rehashed regularly.
A *scrub* spreads that work over a cycle of nights using two queues: one for new or modified files
and one for routine checks. Each night processes a fixed fraction of the folder's total bytes from
the head of each queue, so new or modified files cannot starve the routine checks.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from tenantlens.functions.text import is_non_empty
from tenantlens.functions.times import utc
from tenantlens.operators.ordered import with_running_total
from tenantlens.operators.ranking import get_first_per_key
from tenantlens.session import checkpoint_dataframe
from tenantlens.sources.folders import FILE_OPEN_COST_BYTES, Store, hash_files
from tenantlens.sources.outputs import OutputFolder
from tenantlens.sources.tables import empty_table

SCRUB_CYCLE_NIGHTS = 7

_CHECKSUMS_SCHEMA = (
    "path string, read_at timestamp, size_then bigint, modified_then timestamp,"
    " size_bytes bigint, sha256 string"
)


def get_latest_manifest_checksums(entries: DataFrame) -> DataFrame:
    """Return each path's latest manifest entry with a hash, assumed to cover all earlier writes."""
    hashed_entries = entries.where(is_non_empty("sha256"))
    return get_first_per_key(
        hashed_entries, ["path"], [desc("recorded_at"), desc("entry_id")]
    ).select(
        "path",
        col("recorded_at").alias("read_at"),
        col("size_bytes").alias("size_then"),
        col("recorded_at").alias("modified_then"),
    )


def build_scrub_schedule(
    files: DataFrame, checksums: DataFrame, nights: int = SCRUB_CYCLE_NIGHTS
) -> DataFrame:
    """Add each file's latest checksum record, scrub ``reason`` and scheduled ``night`` (1-based).

    New or modified files are ordered by modification time, and routine files by last read time.
    A file's cost is its size plus a fixed open cost. Hashing cannot be split across nights, so each
    file is assigned to the night in which it starts.
    """
    if nights < 1:
        raise ValueError(f"A cycle needs at least one night, got {nights}.")
    is_routine = col("reason") == "routine"
    queued_at = when(is_routine, col("read_at")).otherwise(col("modified_at"))
    queued_files = _with_scrub_reason(files, checksums).withColumns(
        {"queue": is_routine, "since": queued_at}
    )
    queued_files = checkpoint_dataframe(
        queued_files.withColumn("cost", zeroifnull("size") + FILE_OPEN_COST_BYTES)
    )
    bytes_per_night = -(-(queued_files.agg(F.sum("cost")).first()[0] or 1) // nights)
    cumulative_costs = with_running_total(
        queued_files, "reached", col("cost"), ["queue"], ["since", "path"]
    )
    night = expr(f"int((reached - cost) div {bytes_per_night}) + 1")
    return cumulative_costs.withColumn("night", night).drop(
        "queue", "since", "cost", "reached"
    )


class ScrubState:
    """Tracks the latest checksum of each file in a store. Each nightly batch commits atomically."""

    def __init__(self, out: OutputFolder, store: Store):
        self._store = store
        self._table = out.stored_table("backup_readings")

    def read_due(self, listing: DataFrame, nights: int, as_of: datetime) -> None:
        """Hash the listed files that are due, unless a run at or after ``as_of`` has completed.

        Failed reads count as processed so that an unreadable file cannot block its queue forever.
        """
        run_time = utc(as_of)
        if (
            last_run := self._table.progress.get("night")
        ) and run_time <= datetime.fromisoformat(last_run):
            return
        checksums = self._readings()
        schedule = checkpoint_dataframe(
            build_scrub_schedule(listing.dropna(subset="size"), checksums, nights)
        )
        due_files = schedule.where("night = 1")
        file_metadata = due_files.select(
            "path",
            lit(run_time).alias("read_at"),
            col("size").alias("size_then"),
            col("modified_at").alias("modified_then"),
        )
        new_checksums = checkpoint_dataframe(hash_files(self._store, due_files)).join(
            file_metadata, "path"
        )
        retained_checksums = schedule.where("night > 1 AND read_at IS NOT NULL").select(
            checksums.columns
        )
        self._table.replace(
            retained_checksums.unionByName(new_checksums), night=run_time.isoformat()
        )

    def fingerprints(self, listing: DataFrame) -> DataFrame:
        """Return fingerprints as of ``read_at``; new or modified files have only their listed size."""
        is_checksum_current = (col("reason") == "routine") & isnotnull("size")
        return _with_scrub_reason(listing, self._readings()).select(
            "path",
            when(is_checksum_current, col("size_bytes"))
            .otherwise(col("size"))
            .alias("size_bytes"),
            *(
                when(is_checksum_current, col(name)).alias(name)
                for name in ("sha256", "read_at")
            ),
        )

    def _readings(self) -> DataFrame:
        table = self._table
        return (
            table.read()
            if table.exists
            else empty_table(table.spark, _CHECKSUMS_SCHEMA)
        )


def _with_scrub_reason(files: DataFrame, checksums: DataFrame) -> DataFrame:
    reason = (
        when(isnull("read_at"), "never_read")
        .when(col("size") != col("size_then"), "resized")
        .when(col("modified_at") > col("modified_then"), "rewritten")
        .otherwise("routine")
    )
    return files.join(checksums, "path", "left").withColumn("reason", reason)
