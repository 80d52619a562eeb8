"""Plan backup rotation using a retention policy that counts only restorable backups."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_sub,
    desc,
    get,
    isnotnull,
    isnull,
    lit,
    when,
)

from tenantlens.functions.times import month_start, utc, week_start
from tenantlens.operators.joins import union_all
from tenantlens.operators.ranking import get_first_per_key, get_top_n_per_group
from tenantlens.plans.servers.recovery import (
    FAILED_STATUSES,
    MIN_GENERATIONS,
    list_backup_generations,
)
from tenantlens.session import checkpoint_dataframe

_DATABASE_KEY = ["folder", "database_name"]


@dataclass(frozen=True)
class RetentionPolicy:
    """Retain each database's ``newest`` backups plus the latest backup in each recent period.

    ``days``, ``weeks`` and ``months`` count calendar periods, including the current one.
    """

    newest: int = MIN_GENERATIONS
    days: int = 7
    weeks: int = 4
    months: int = 3

    def __post_init__(self) -> None:
        if self.newest < 1 or min(self.days, self.weeks, self.months) < 0:
            raise ValueError(
                "A rotation keeps at least one backup, and no period is negative."
            )


def plan_rotation(
    check_results: DataFrame, as_of: datetime, policy: RetentionPolicy
) -> DataFrame:
    """Return a ``keep`` flag and the first applicable ``reason`` for each existing file.

    A damaged backup counts toward retention only if it has an intact copy (``stand_in``). Only
    ``expired`` and ``empty`` files may be deleted. Files with a failed or pending check are
    ``unverified`` and, like ``undated`` files, are retained for manual review.
    """
    backups = checkpoint_dataframe(list_backup_generations(check_results))
    reason = (
        when(col("status").isin(*FAILED_STATUSES, "pending"), "unverified")
        .when(isnotnull("claim"), col("claim"))
        .when(isnull("day"), "undated")
        .when(isnull("source"), "empty")
        .otherwise("expired")
    )
    retained_files = _select_retained_files(
        backups.dropna(subset=["source", "day"]), as_of, policy
    )
    files = backups.where(col("status") != "missing").join(
        retained_files, "path", "left"
    )
    return files.select(
        "path",
        "database_name",
        col("day").alias("backup_date"),
        (~reason.isin("expired", "empty")).alias("keep"),
        reason.alias("reason"),
    )


def _select_retained_files(
    restorable_backups: DataFrame, as_of: datetime, policy: RetentionPolicy
) -> DataFrame:
    """Select the files to retain, each with its highest-priority retention rule as ``claim``."""
    today = lit(utc(as_of).date())
    day = col("day")
    periods = {
        "daily": (day, date_sub(today, policy.days)),
        "weekly": (week_start(day), date_sub(week_start(today), 7 * policy.weeks)),
        "monthly": (month_start(day), add_months(month_start(today), -policy.months)),
    }
    latest_first = [desc(name) for name in ("day", "number", "source", "path")]
    retained_by_rule = {
        "newest": get_top_n_per_group(
            restorable_backups, _DATABASE_KEY, latest_first, policy.newest
        )
    }
    for rule, (period, cutoff) in periods.items():
        recent_backups = restorable_backups.where(period > cutoff).withColumn(
            "period", period
        )
        retained_by_rule[rule] = get_first_per_key(
            recent_backups, [*_DATABASE_KEY, "period"], latest_first
        )

    is_original = col("source") == col("path")
    ranked_sources = [
        df.select(
            "source",
            when(is_original, rank).otherwise(len(retained_by_rule)).alias("rank"),
        )
        for rank, df in enumerate(retained_by_rule.values())
    ]
    retention_reason = get(lit([*retained_by_rule, "stand_in"]), F.min("rank")).alias(
        "claim"
    )
    return (
        union_all(ranked_sources)
        .groupBy(col("source").alias("path"))
        .agg(retention_reason)
    )
