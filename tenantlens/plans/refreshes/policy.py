"""Scheduled refresh policy and daily violation checks."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date

from tenantlens.functions.text import is_non_empty, is_true, value_for
from tenantlens.functions.times import MICROS_PER_MINUTE, micros_between
from tenantlens.operators.joins import lookup
from tenantlens.operators.ordered import with_previous
from tenantlens.plans.refreshes.load import filter_data_refreshes


@dataclass(frozen=True)
class RefreshPolicy:
    """Limits for scheduled refreshes.

    ``min_gap_minutes`` and ``max_per_day`` are keyed by refresh class and do not apply to
    unlisted classes.
    """

    min_gap_minutes: Mapping[str, int] = field(
        default_factory=lambda: {"operational": 15, "analytical": 60}
    )
    max_per_day: Mapping[str, int] = field(
        default_factory=lambda: {"operational": 24, "analytical": 4, "historical": 1}
    )
    max_minutes: int = 30
    heavy_minutes: int = 10
    daytime_from_hour: int = 6
    daytime_until_hour: int = 22


def find_violations(
    executions: DataFrame, catalog: DataFrame, policy: RefreshPolicy
) -> DataFrame:
    """Return one row per report and day violating a gap, daily count, duration or daytime limit."""
    scheduled = (
        filter_data_refreshes(executions)
        .where((col("request_type") == "Scheduled") & is_non_empty("item_path"))
        .select("item_path", "time_start", "time_end", "log_entry_id")
    )
    with_previous_start = with_previous(
        scheduled,
        {"previous_start": "time_start"},
        ["item_path"],
        ["time_start", "log_entry_id"],
    )
    refresh_classes = catalog.select(col("path").alias("item_path"), "refresh_class")

    min_gap = (
        value_for("refresh_class", policy.min_gap_minutes, "bigint") * MICROS_PER_MINUTE
    )
    max_per_day = value_for("refresh_class", policy.max_per_day, "bigint")
    duration = micros_between("time_start", "time_end")
    hour = F.hour("time_start")
    is_heavy = duration > policy.heavy_minutes * MICROS_PER_MINUTE
    is_daytime = (hour >= policy.daytime_from_hour) & (hour < policy.daytime_until_hour)
    return (
        lookup(with_previous_start, refresh_classes, "item_path")
        .groupBy(
            "item_path", to_date("time_start").alias("refresh_date"), "refresh_class"
        )
        .agg(
            count("*").alias("refreshes"),
            count_if(micros_between("previous_start", "time_start") < min_gap).alias(
                "too_soon"
            ),
            is_true(count("*") > max_per_day).alias("over_daily_limit"),
            count_if(duration > policy.max_minutes * MICROS_PER_MINUTE).alias(
                "too_long"
            ),
            count_if(is_heavy & is_daytime).alias("heavy_in_daytime"),
        )
        .where("over_daily_limit OR too_soon + too_long + heavy_in_daytime > 0")
    )


def summarize_violations_by_report(
    violations: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Aggregate ``find_violations`` output by report, with the owner and counts for each rule."""
    per_report = violations.groupBy("item_path", "refresh_class").agg(
        count("*").alias("days_flagged"),
        F.max("refresh_date").alias("last_flagged"),
        F.sum("too_soon").alias("too_soon"),
        count_if("over_daily_limit").alias("days_over_limit"),
        F.sum("too_long").alias("too_long"),
        F.sum("heavy_in_daytime").alias("heavy_in_daytime"),
    )
    owners = catalog.select(
        col("path").alias("item_path"), col("created_by").alias("owner")
    )
    return per_report.join(owners, "item_path", "left")
