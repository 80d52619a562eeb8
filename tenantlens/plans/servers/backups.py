"""Verify backup files against the baseline size and hash recorded when they were first seen."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    explode,
    lit,
    sequence,
    size,
    split,
    upper,
    when,
)

from tenantlens.functions.text import is_non_empty, is_true
from tenantlens.functions.times import utc
from tenantlens.operators.incremental import append_new
from tenantlens.operators.joins import lookup, union_all
from tenantlens.operators.ranking import get_first_per_key
from tenantlens.session import checkpoint_dataframe
from tenantlens.sources.outputs import OutputFolder
from tenantlens.sources.tables import empty_table

_BASELINE_SCHEMA = "path string, first_seen timestamp, expected_size_bytes bigint, expected_sha256 string"


class BackupManifest:
    """Stores one immutable baseline per path, so every later check still reports corruption."""

    def __init__(self, out: OutputFolder):
        self._out = out
        self._table = out.stored_table("backup_baselines")

    def adopt(self, entries: DataFrame) -> None:
        """Import baselines from earlier checks, using each path's earliest entry with a hash."""
        hashed_entries = entries.where(is_non_empty("sha256"))
        baselines = get_first_per_key(
            hashed_entries, ["path"], ["recorded_at", "entry_id"]
        )
        append_new(self._table, _to_baselines(baselines), ["path"])

    def with_unreachable(self, files: DataFrame) -> DataFrame:
        """Add known files under folders that could not be listed, treating them as unreadable.

        These files may still exist. A trailing slash marks a folder that could not be listed.
        """
        inaccessible_folders = files.where(col("path").endswith("/")).select(
            col("path").alias("folder")
        )
        if not self._table.exists or inaccessible_folders.isEmpty():
            return files
        levels = sequence(lit(1), size(split("path", "/")))
        path_prefix = call_function(
            "substring_index", col("path"), lit("/"), col("level")
        )
        known_paths = self._table.read().select("path", explode(levels).alias("level"))
        known_paths = known_paths.withColumn("folder", concat(path_prefix, lit("/")))
        unreachable_paths = lookup(
            known_paths, inaccessible_folders, "folder", "left_semi"
        ).select("path")
        return union_all([files, unreachable_paths.subtract(files.select("path"))])

    def check(self, files: DataFrame, as_of: datetime) -> DataFrame:
        """Verify file fingerprints, export a report and record new files as seen at ``as_of``.

        A file that has a size but no hash has not been read yet, and is ``pending``.
        """
        table = self._table
        baselines = (
            table.read() if table.exists else empty_table(table.spark, _BASELINE_SCHEMA)
        )
        current_files = files.withColumn("present", lit(True))
        is_changed = is_true(col("size_bytes") != col("expected_size_bytes")) | (
            col("sha256") != col("expected_sha256")
        )
        status = (
            when(col("present").isNull(), "missing")
            .when(col("size_bytes").isNull(), "unreadable")
            .when(col("sha256").isNull(), "pending")
            .when(col("expected_sha256").isNull(), "new")
            .when(is_changed, "changed")
            .otherwise("unchanged")
        )
        result = current_files.join(baselines, "path", "full").select(
            "path",
            status.alias("status"),
            *files.drop("path").columns,
            *baselines.columns[1:]
        )
        result = checkpoint_dataframe(result)
        self._out.export("backup_check.json", result)
        new_files = result.where(col("status") == "new").withColumn(
            "recorded_at", lit(utc(as_of))
        )
        table.append(_to_baselines(new_files))
        table.compact()
        return result


def _to_baselines(entries: DataFrame) -> DataFrame:
    return entries.select(
        "path",
        col("recorded_at").alias("first_seen"),
        col("size_bytes").alias("expected_size_bytes"),
        upper("sha256").alias("expected_sha256"),
    )
