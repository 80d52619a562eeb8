"""Incremental loads that keep a table sorted by time without rewriting whole days.

Each day is split into *slices*: non-overlapping partitions of one or more clock hours. A load
rewrites only the slices it has rows for and creates new slices for its remaining hours. Low-volume
hours in the same load share a slice, so a backfill does not produce thousands of small files.
"""

import json
import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, from_json, inline, lit, to_date

from tenantlens.sources.layout import Layout
from tenantlens.sources.stored import StoredTable

# Row limit for combining multiple hours into one slice.
SHARED_SLICE_ROWS = 100_000

_SLICE_PATTERN = re.compile(r"(.+)-(\d\d)to(\d\d)")
_HOUR_MAPPING_SCHEMA = "array<struct<_day: string, _hour: int, hours: string>>"
_Hour = tuple[str, int]


def build_time_slice_layout(day: str, time_col: str) -> Layout:
    """Build the layout of a time-sliced table from its date and timestamp columns."""
    return Layout(partition_by=[day, "hours"], sort_by=[time_col], across_files=True)


def insert_sorted(table: StoredTable, rows: DataFrame, **progress: Any) -> None:
    """Insert rows into a table that uses ``build_time_slice_layout``.

    Rows with a null timestamp are simply appended.
    """
    (date_col, _), (time_col,) = table.layout.partition_by, table.layout.sort_by
    df = rows.withColumns(
        {"_day": col(date_col).cast("string"), "_hour": F.hour(time_col)}
    )
    counts = {
        (day, hour): n for day, hour, n in df.groupBy("_day", "_hour").count().collect()
    }
    row_count = table.count() + sum(counts.values())
    counts.pop((None, None), None)

    slices = _assign_hours_to_slices(counts, _get_existing_hour_slices(table))
    # One row per clock hour: fewer than 9,000 per year, regardless of data volume.
    records = [
        {"_day": day, "_hour": hour, "hours": name}
        for (day, hour), name in slices.items()
    ]
    mapping = inline(from_json(lit(json.dumps(records)), _HOUR_MAPPING_SCHEMA))
    mapping = table.spark.range(0, 1, numPartitions=1).select(mapping)
    rows = df.join(broadcast(mapping), ["_day", "_hour"], "left").drop("_day", "_hour")

    affected_partitions = {f"{day}-{name}" for (day, _), name in slices.items()}
    if table.exists:
        rows = rows.unionByName(table.read(affected_partitions))
    table.replace(rows, affected_partitions, row_count=row_count, **progress)


def find_slice_partitions(
    table: StoredTable, rows: DataFrame, time_col: str
) -> set[str]:
    """Return the partitions that may contain the timestamps in ``time_col``, including nulls.

    Only the distinct clock hours of ``rows`` are collected to the driver.
    """
    hours = (
        rows.select(to_date(time_col).cast("string"), F.hour(time_col))
        .distinct()
        .collect()
    )
    existing = _get_existing_hour_slices(table)
    partitions = {
        f"{day}-{existing[day, hour]}" for day, hour in hours if (day, hour) in existing
    }
    if (None, None) in hours:
        partitions.update(
            name for name in table.partitions() if not _SLICE_PATTERN.fullmatch(name)
        )
    return partitions


def _get_existing_hour_slices(table: StoredTable) -> dict[_Hour, str]:
    slices = (
        match.groups()
        for match in map(_SLICE_PATTERN.fullmatch, table.partitions())
        if match
    )
    return {
        (day, hour): f"{first}to{last}"
        for day, first, last in slices
        for hour in range(int(first), int(last) + 1)
    }


def _assign_hours_to_slices(
    counts: Mapping[_Hour, int], existing: Mapping[_Hour, str]
) -> dict[_Hour, str]:
    """Map each hour with incoming rows to the existing slice that covers it, or to a new one."""
    groups: list[list[_Hour]] = []

    def can_extend(group: list[_Hour], day: str, hour: int) -> bool:
        no_overlap = all((day, h) not in existing for h in range(group[0][1], hour))
        row_count = sum(map(counts.get, group)) + counts[day, hour]
        return group[0][0] == day and no_overlap and row_count <= SHARED_SLICE_ROWS

    for hour in sorted(counts.keys() - existing.keys()):
        if not groups or not can_extend(groups[-1], *hour):
            groups.append([])
        groups[-1].append(hour)
    new = {
        hour: f"{group[0][1]:02}to{group[-1][1]:02}"
        for group in groups
        for hour in group
    }
    return {hour: existing.get(hour) or new[hour] for hour in counts}
