"""Scan landed model server log segments for problem lines and unfinished backups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    split,
    struct,
    when,
)

from tenantlens.functions.text import contains_any
from tenantlens.operators.ordered import with_next
from tenantlens.operators.ranking import get_top_n_per_group
from tenantlens.sources.tables import repartition_small_input

# Keywords that flag a log line as a problem.
PROBLEM_KEYWORDS = ("error", "warning", "fail")

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
# Trace class 32 is a backup; its subclass is 1 at the start and 2 at the end.
_BACKUP_EVENT_PATTERN = rf"^({_DATE_PATTERN} \d\d:\d\d:\d\d) \S+ Backup class=32 subclass=([12]) database=(\S+)\z"


def filter_log_segments(files: DataFrame) -> DataFrame:
    """Filter landed files to server log segments."""
    return files.where(col("source") == "serverLog")


def explode_log_lines(files: DataFrame) -> DataFrame:
    """Explode log segments into one row per line, with a 1-based ``line_no`` per segment."""
    segments = repartition_small_input(filter_log_segments(files))
    lines = posexplode(split("body", "\n")).alias("line_no", "line")
    numbered_lines = segments.select("path", "fetched_at", "file_id", lines)
    return numbered_lines.withColumn("line_no", col("line_no") + 1)


def filter_problem_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a problem keyword and a date; the date check excludes continuation lines."""
    return lines.where(
        contains_any(lower("line"), PROBLEM_KEYWORDS) & col("line").rlike(_DATE_PATTERN)
    )


def get_latest_lines(lines: DataFrame, max_lines: int, max_shown: int) -> DataFrame:
    """Return each log's last ``max_lines`` lines, ranked by recency; flag the last ``max_shown``."""
    latest_first = [desc("fetched_at"), desc("file_id"), desc("line_no")]
    return get_top_n_per_group(
        lines, ["path"], latest_first, max_lines, name="recency"
    ).select(
        "path",
        "recency",
        "file_id",
        "line_no",
        "line",
        (col("recency") <= max_shown).alias("shown"),
    )


def build_log_reports(problem_lines: DataFrame, latest_lines: DataFrame) -> DataFrame:
    """Summarize each log with matched and retained line counts and the displayed lines in order."""
    shown_lines = collect_list(when(col("shown"), struct("recency", "line")))
    summaries = latest_lines.groupBy("path").agg(
        count("*").alias("kept"),
        sort_array(shown_lines, asc=False)["line"].alias("shown_lines"),
    )
    return (
        problem_lines.groupBy("path")
        .agg(count("*").alias("matches"))
        .join(summaries, "path")
    )


def parse_backup_events(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse backup start and end events that have a valid timestamp, without deduplicating."""
    timestamp, subclass, database = (
        regexp_extract("line", _BACKUP_EVENT_PATTERN, group) for group in (1, 2, 3)
    )
    events = lines.where(col("line").rlike(_BACKUP_EVENT_PATTERN)).select(
        "path",
        database.alias("database_name"),
        timestamp.try_cast("timestamp").alias("logged_at"),
        (subclass == "2").alias("is_end"),
        *extra_cols,
    )
    return events.where(col("logged_at").isNotNull())


def get_backup_starts(events: DataFrame) -> DataFrame:
    """Return start events with the next event's timestamp and end flag. Expects distinct events."""
    events_with_next = with_next(
        events,
        {"next_at": "logged_at", "ended": "is_end"},
        keys=["path", "database_name"],
        order=["logged_at", "is_end"],
    )
    return (
        events_with_next.where("NOT is_end")
        .drop("is_end")
        .withColumnRenamed("logged_at", "started_at")
    )


def find_unfinished_backups(lines: DataFrame) -> DataFrame:
    """Find backup starts not directly followed by an end event for that database in any segment."""
    unfinished = get_backup_starts(parse_backup_events(lines).distinct()).where(
        "ended IS NOT TRUE"
    )
    return unfinished.drop("ended").withColumnRenamed("next_at", "next_start")
