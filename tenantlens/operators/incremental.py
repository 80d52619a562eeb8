"""Idempotent operations on stored tables: incremental append, upsert and purge."""

import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, date_trunc, isnull, to_date, xxhash64

from tenantlens.functions.text import ColumnOrName
from tenantlens.functions.times import days_before, utc
from tenantlens.operators.ranking import estimate_range_boundaries
from tenantlens.sources.stored import Partitions, StoredTable


class PurgeResult(NamedTuple):
    """The number of rows deleted and retained by a retention purge."""

    purged: int
    kept: int


def collect_partition_values(rows: DataFrame, partition_col: ColumnOrName) -> list[Any]:
    """Collect the sorted distinct partition values, which are few regardless of row count."""
    return sorted(value for (value,) in rows.select(partition_col).distinct().collect())


def split_loads_by_arrival(
    rows: DataFrame, arrival: str, period: str, max_loads: int
) -> list[DataFrame]:
    """Split a backlog into up to ``max_loads`` loads by arrival day or week, oldest first."""
    _validate_load_count(max_loads)
    period_starts = collect_partition_values(rows, to_date(date_trunc(period, arrival)))
    split_indices = sorted(
        {len(period_starts) * i // max_loads for i in range(max_loads)} - {0}
    )
    return _split_at_boundaries(
        rows, arrival, [utc(period_starts[index]) for index in split_indices]
    )


def split_loads_by_key(rows: DataFrame, key: str, max_loads: int) -> list[DataFrame]:
    """Split a backlog into up to ``max_loads`` similarly sized loads, ordered by a non-null key."""
    _validate_load_count(max_loads)
    return _split_at_boundaries(
        rows,
        key,
        sorted(set(estimate_range_boundaries(rows, [key], max_loads)[key]) - {None}),
    )


def detect_changed_days(
    rows: DataFrame, time_col: str, key: str, consumed: Mapping[str, list[int]]
) -> tuple[DataFrame, dict[str, list[int]]]:
    """Return rows from days whose fingerprint differs from ``consumed``, plus all fingerprints.

    A day's fingerprint is its row count and a checksum of the unique ``key``. This detects
    late-arriving rows however late they are, at the cost of scanning two narrow columns.
    """
    day_col = to_date(time_col)
    daily_stats = (
        rows.groupBy(day_col).agg(F.count("*"), bit_xor(xxhash64(key))).collect()
    )
    fingerprints = {str(day): fingerprint for day, *fingerprint in daily_stats}
    changed = sorted(
        day
        for day, *fingerprint in daily_stats
        if consumed.get(str(day)) != fingerprint
    )
    if not changed:
        return rows.limit(0), fingerprints
    return (
        rows.where((col(time_col) >= utc(changed[0])) & day_col.isin(changed)),
        fingerprints,
    )


def append_unloaded(
    table: StoredTable,
    rows: DataFrame,
    arrival: str,
    key: str,
    unpack: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Add what a growing input holds and a table partitioned by day of ``arrival`` does not yet.

    Repeats stay, each as often as the input has it. Only the ``changed_days`` are unpacked, and
    only those of them that are partly loaded are compared with the table.
    """
    (partition_col,), consumed = table.layout.partition_by, table.progress.get(
        "consumed", {}
    )
    rows, fingerprints = detect_changed_days(rows, arrival, key, consumed)
    changed = {
        day
        for day, fingerprint in fingerprints.items()
        if consumed.get(day) != fingerprint
    }
    new_rows = unpack(rows).withColumn(partition_col, to_date(arrival))
    if partial_days := sorted(changed.intersection(table.partitions())):
        is_partial = col(partition_col).isin(
            list(map(date.fromisoformat, partial_days))
        )
        new_rows = new_rows.where(~is_partial).union(
            new_rows.where(is_partial).exceptAll(table.read(partial_days))
        )
    if changed or not table.exists:
        table.append(new_rows, consumed=consumed | fingerprints)


def append_new(
    table: StoredTable,
    rows: DataFrame,
    keys: Sequence[str],
    partitions: Partitions = None,
    possible_copies: Callable[[DataFrame], DataFrame] = lambda df: df,
    **progress: Any,
) -> None:
    """Append rows whose key is not yet in the table, leaving existing rows unchanged.

    ``rows`` must be unique on ``keys``. If duplicates can only occur in certain ``partitions``, or
    among the stored rows selected by ``possible_copies``, pass those to narrow the anti join.
    """
    if table.exists:
        rows = rows.join(
            possible_copies(table.read(partitions)), list(keys), "left_anti"
        )
    table.append(rows, **progress)


def upsert(
    table: StoredTable,
    rows: DataFrame,
    keys: Sequence[str],
    partitions: Partitions = None,
    **progress: Any,
) -> None:
    """Upsert ``rows`` into the table on ``keys``, rewriting only ``partitions``."""
    if table.exists:
        rows = rows.unionByName(
            table.read(partitions).join(rows, list(keys), "left_anti")
        )
    table.replace(rows, partitions, **progress)


def purge_expired(
    table: StoredTable, time_col: str, as_of: datetime, retention_days: int
) -> PurgeResult:
    """Take rows older than the retention out of a table partitioned by the day of ``moment``.

    Rows without a time stay, and a retention of 0 keeps everything. Whole days leave without being
    rewritten, and a table in which nothing has expired is not touched.
    """
    if retention_days < 0:
        raise ValueError(f"retention_days must not be negative, got {retention_days}.")
    cutoff = days_before(as_of, retention_days)
    purged_count = _drop_before(table, time_col, cutoff) if retention_days else 0
    return PurgeResult(purged_count, kept=table.count())


def exclude_purged(table: StoredTable, rows: DataFrame, time_col: str) -> DataFrame:
    """Filter out rows before the table's purge cutoff, so a replay cannot reinsert them."""
    if cutoff := table.progress.get("purged_before"):
        return rows.where(
            isnull(time_col) | (col(time_col) >= datetime.fromisoformat(cutoff))
        )
    return rows


def _validate_load_count(count: int) -> None:
    if count < 1:
        raise ValueError(f"A backlog needs at least one load, got {count}.")


def _split_at_boundaries(
    rows: DataFrame, column: str, boundaries: Sequence[Any]
) -> list[DataFrame]:
    loads = []
    for boundary in boundaries:
        loads.append(rows.where(col(column) < boundary))
        rows = rows.where(col(column) >= boundary)
    return [*loads, rows]


def _drop_before(table: StoredTable, time_col: str, cutoff: datetime) -> int:
    partition_dates = {
        name: date(*map(int, match.groups()))
        for name in table.partitions()
        if (match := re.match(r"(\d+)-(\d+)-(\d+)", name))
    }
    expired = [name for name, day in partition_dates.items() if day < cutoff.date()]
    partly_expired = [
        name
        for name, day in partition_dates.items()
        if day == cutoff.date() and utc(day) < cutoff
    ]
    partial_day_count = (
        table.read(partly_expired).where(col(time_col) < cutoff).count()
        if partly_expired
        else 0
    )
    expired_count = table.read(expired).count() if expired else 0
    progress = {
        "purged_before": cutoff.isoformat(),
        "row_count": table.count() - expired_count - partial_day_count,
    }
    if partial_day_count:
        table.replace(
            table.read(partly_expired).where(col(time_col) >= cutoff),
            expired + partly_expired,
            **progress,
        )
    elif expired:
        table.drop(expired, **progress)
    return expired_count + partial_day_count
