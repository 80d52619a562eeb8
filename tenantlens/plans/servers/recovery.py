"""Identify damaged files and available recovery points from backup check results."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    expr,
    isnotnull,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    struct,
    substring_index,
    try_to_date,
    when,
    zeroifnull,
)

from tenantlens.functions.times import utc
from tenantlens.operators.joins import lookup

# One generation to restore from, plus one fallback.
MIN_GENERATIONS = 2

FAILED_STATUSES = ("changed", "missing", "unreadable")

# A backup file is named <database>_<yyyyMMdd>_<number>.<extension>.
_BACKUP_NAME_PATTERN = r"(?s)^(.+)_([0-9]{8})_([0-9]{1,18})\.[^.]+\z"


def find_damaged_files(check_results: DataFrame) -> DataFrame:
    """Return files that failed verification, with their ``damage`` type and any intact copy.

    Any non-empty file matching the baseline hash is an intact copy, regardless of name. A hash
    mismatch with a matching size is ``altered`` (e.g. bit rot); a size mismatch with a matching
    hash is ``misrecorded``. A missing file is ``moved`` if a new file has the same content.
    """
    size = col("size_bytes")
    expected_size = col("expected_size_bytes")
    is_missing = col("status") == "missing"
    damage_type = (
        when(col("status") == "unreadable", "unreadable")
        .when(is_missing & col("has_new_copy"), "moved")
        .when(is_missing, "deleted")
        .when(col("sha256") == col("expected_sha256"), "misrecorded")
        .when(size == 0, "emptied")
        .when(size < expected_size, "shrunk")
        .when(size > expected_size, "grown")
        .otherwise("altered")
    )
    files_by_hash = check_results.where(size > 0).groupBy(
        col("sha256").alias("expected_sha256")
    )
    intact_copies = files_by_hash.agg(
        count("*").alias("intact_copies"),
        F.min("path").alias("intact_copy"),
        bool_or(col("status") == "new").alias("has_new_copy"),
    )
    failed_files = check_results.where(col("status").isin(*FAILED_STATUSES))
    return lookup(failed_files, intact_copies, "expected_sha256").select(
        "path",
        "status",
        damage_type.alias("damage"),
        size,
        expected_size,
        zeroifnull("intact_copies").alias("intact_copies"),
        "intact_copy",
    )


def list_backup_generations(check_results: DataFrame) -> DataFrame:
    """Parse each checked path into a database backup generation with its restore ``source``, if any.

    The source is the file itself if it is verified and non-empty, and otherwise an intact copy. A
    file that does not match the naming pattern is treated as its own database, with a null date.
    """
    is_restorable = (col("size_bytes") > 0) & isnotnull("sha256")
    sources = check_results.where(~col("status").isin(*FAILED_STATUSES))
    sources = sources.select(
        "path", "status", when(is_restorable, col("path")).alias("source")
    )
    sources = sources.union(
        find_damaged_files(check_results).select("path", "status", "intact_copy")
    )

    file_name = substring_index("path", "/", -1)
    database, day, number = (
        nullif(regexp_extract(file_name, _BACKUP_NAME_PATTERN, group), lit(""))
        for group in (1, 2, 3)
    )
    return sources.select(
        "path",
        "status",
        left("path", length("path") - length(file_name)).alias("folder"),
        coalesce(database, file_name).alias("database_name"),
        try_to_date(day, "yyyyMMdd").alias("day"),
        number.cast("bigint").alias("number"),
        "source",
    )


def find_recovery_points(
    check_results: DataFrame, as_of: datetime, min_generations: int = MIN_GENERATIONS
) -> DataFrame:
    """Find the latest restorable backup per folder and database; see ``list_backup_generations``.

    Files still pending verification are excluded.
    """
    generations = list_backup_generations(check_results).where(
        col("status") != "pending"
    )
    latest_restorable = F.max(
        when(isnotnull("source"), struct("day", "number", "source"))
    )
    databases = generations.groupBy("folder", "database_name").agg(
        count("*").alias("generations"),
        count("source").alias("restorable"),
        F.max("day").alias("latest_backup"),
        latest_restorable["day"].alias("recovery_point"),
        latest_restorable["source"].alias("restore_from"),
    )
    finding = (
        when(col("restorable") == 0, "lost")
        .when(expr("recovery_point IS DISTINCT FROM latest_backup"), "latest_damaged")
        .when(col("restorable") < min_generations, "too_few")
        .otherwise("ok")
    )
    days_at_risk = datediff(lit(utc(as_of).date()), "recovery_point")
    return databases.withColumns({"days_at_risk": days_at_risk, "finding": finding})
