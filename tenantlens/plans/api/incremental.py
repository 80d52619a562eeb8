"""Incremental maintenance of the silver and daily gold tables, reading each call only once.

Distinct user counts and percentiles are not additive, but their inputs are mergeable: the set of
users and the call count per duration. Each load appends these partial aggregates for its new calls
to the ``tallies`` table. Gold is recomputed from them for the affected days and applications,
however late the data arrives. The same partial aggregates give exact metrics for longer periods.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    to_date,
    try_divide,
)
from pyspark.sql.types import BinaryType

from tenantlens.functions.times import month_start, week_start
from tenantlens.operators.bitmaps import (
    count_distinct_members,
    from_wide_bitmaps,
    build_bitmaps,
    union_bitmaps,
    compute_retention,
)
from tenantlens.operators.incremental import append_new, collect_partition_values
from tenantlens.operators.joins import attach, lookup, union_all
from tenantlens.operators.measures import summarize
from tenantlens.operators.percentiles import exact_percentiles
from tenantlens.operators.sieve import possibly_in
from tenantlens.operators.tasks import repartition_by_row_count
from tenantlens.plans.api.calls import (
    SILVER_COLUMNS,
    SILVER_LAYOUT,
    deduplicate_calls,
    normalize_calls,
)
from tenantlens.plans.api.measures import CALL_MEASURES
from tenantlens.session import checkpoint_dataframe
from tenantlens.sources.layout import Layout
from tenantlens.sources.outputs import OutputFolder
from tenantlens.sources.stored import StoredTable

# Compact a day's partial aggregates once more than this many loads have appended to them.
MAX_LOADS_PER_DAY = 12

_GRAIN = ["call_date", "app_id"]
_COUNT_EXPRS = {
    **CALL_MEASURES.pick(total_calls="calls", error_count="errors"),
    "late_calls": "count_if(time_received > call_time + INTERVAL 1 HOUR)",
}
_SUM_EXPRS = {name: f"sum({name})" for name in _COUNT_EXPRS}


class IncrementalGold:
    """Maintain the silver, partial aggregate and gold tables in an output folder.

    Each downstream table records the upstream version it has processed, so the next load recovers
    from an interruption between any two writes. Partial aggregates stored with binary bitmaps are
    migrated once, when the table is opened.
    """

    def __init__(self, out: OutputFolder):
        daily_layout = Layout(partition_by=["call_date"], sort_by=["app_id"])
        self.silver = out.stored_table("silver_api_calls_merged", SILVER_LAYOUT)
        self.tallies = out.stored_table("application_day_tallies", daily_layout)
        self.gold = out.stored_table("gold_application_days", daily_layout)
        self._users = out.stored_table("user_numbers")
        if (
            self.tallies.exists
            and self.tallies.schema["bitmap"].dataType == BinaryType()
        ):
            duration_counts, user_bitmaps = _split_partial_aggregates(
                self.tallies.read()
            )
            user_bitmaps = from_wide_bitmaps(user_bitmaps, _GRAIN)
            self.tallies.convert(
                union_all([duration_counts.drop("bitmap"), user_bitmaps])
            )

    def load(self, raw_log: DataFrame) -> list[str]:
        """Ingest a batch of the raw log and return the gold date partitions that were rewritten."""
        self.merge_into_silver(raw_log)
        self.tally_new_calls()
        return self.refresh_gold()

    def merge_into_silver(self, raw_log: DataFrame) -> None:
        """Insert calls that are not already in silver."""
        merge_calls(self.silver, raw_log, [*SILVER_COLUMNS, "time_received"])

    def tally_new_calls(self) -> None:
        """Append partial aggregates for calls added since the last processed silver version."""
        processed_version = self.tallies.progress.get("silver_version", 0)
        days = self.silver.partitions(after_version=processed_version)
        if days or not self.tallies.exists:
            calls = self.silver.read(after_version=processed_version)
            user_bitmaps = build_bitmaps(calls, _GRAIN, "user_id", self._users)
            duration_counts = summarize(calls, [*_GRAIN, "duration_ms"], _COUNT_EXPRS)
            self.tallies.append(
                union_all([duration_counts, user_bitmaps]),
                silver_version=self.silver.version,
            )
        if days_to_compact := [
            day for day in days if len(self.tallies.folders([day])) > MAX_LOADS_PER_DAY
        ]:
            duration_counts, user_bitmaps = _split_partial_aggregates(
                self.tallies.read(days_to_compact)
            )
            duration_counts = summarize(
                duration_counts, [*_GRAIN, "duration_ms"], _SUM_EXPRS
            )
            self.tallies.replace(
                union_all([duration_counts, union_bitmaps(user_bitmaps, _GRAIN)]),
                days_to_compact,
            )
        self.silver.compact()

    def refresh_gold(self) -> list[str]:
        """Recompute stale gold rows from partial aggregates only, and return their date partitions."""
        processed_version = self.gold.progress.get("tallies_version", 0)
        stale_days = self.tallies.partitions(after_version=processed_version)
        if stale_days or not self.gold.exists:
            changed_keys = (
                self.tallies.read(after_version=processed_version)
                .select(_GRAIN)
                .distinct()
            )
            stored_aggs = self.tallies.read(stale_days)
            partial_aggs = lookup(stored_aggs, changed_keys, _GRAIN, "left_semi")
            partial_aggs = repartition_by_row_count(
                partial_aggs, _GRAIN, stored_aggs.count()
            )
            metrics = _figures(partial_aggs, _GRAIN, {"p95_duration_ms": 0.95})
            if self.gold.exists:
                metrics = metrics.union(
                    self.gold.read(stale_days).join(changed_keys, _GRAIN, "left_anti")
                )
            self.gold.replace(metrics, stale_days, tallies_version=self.tallies.version)
        return stale_days

    def by_period(self) -> DataFrame:
        """Compute exact weekly, monthly and all-time metrics per application without reading calls.

        Each partial aggregate contributes to three periods and is shuffled several times for the
        percentiles. ``app_id`` would dominate the shuffle size, so a numeric surrogate key
        temporarily replaces it.
        """
        period_starts = {
            "week": week_start("call_date"),
            "month": month_start("call_date"),
            "all": None,
        }
        periods = (
            struct(
                lit(level).alias("level"), lit(start).cast("date").alias("period_start")
            )
            for level, start in period_starts.items()
        )
        partial_aggs = self.tallies.read()
        apps = partial_aggs.select("app_id").distinct()
        apps = checkpoint_dataframe(
            apps.withColumn("app_number", monotonically_increasing_id())
        )
        partial_aggs = lookup(partial_aggs, apps, "app_id", "inner").select(
            "*", inline(array(*periods))
        )
        percentiles = {"p50_duration_ms": 0.5, "p95_duration_ms": 0.95}
        metrics = _figures(
            partial_aggs, ["app_number", "level", "period_start"], percentiles
        )
        return apps.join(metrics, "app_number").drop("app_number")

    def user_turnover(self) -> DataFrame:
        """Run ``compute_retention`` on each application's weekly users, up to the log's last week."""
        partial_aggs = self.tallies.read().withColumn("week", week_start("call_date"))
        retention = compute_retention(
            _split_partial_aggregates(partial_aggs)[1],
            ["app_id"],
            "week",
            date_add("week", 7),
        )
        retention_rate = try_divide("retained", col("retained") + col("lapsed"))
        return retention.where(
            col("week") <= partial_aggs.select(F.max("week")).scalar()
        ).select(
            "app_id",
            col("week").alias("week_start"),
            *(col(name).alias(f"{name}_users") for name in retention.columns[2:]),
            retention_rate.alias("retention_rate"),
        )


def merge_calls(
    silver: StoredTable, raw_log: DataFrame, columns: Sequence[str], **progress: int
) -> None:
    """Add the calls of a raw log that a table partitioned by ``call_date`` lacks.

    Copies share their day, so only those days are read, and of them only likely copies are
    shuffled.
    """
    call_ids = raw_log.select(col("request_id").alias("call_id"))
    days = (
        collect_partition_values(raw_log, to_date("time_generated"))
        if silver.exists
        else []
    )
    duplicate_prefilter = partial(possibly_in, wanted=call_ids, key="call_id")
    calls = repartition_by_row_count(
        normalize_calls(raw_log), ["call_id"], raw_log.count()
    )
    append_new(
        silver,
        deduplicate_calls(calls, *columns),
        ["call_id"],
        days,
        duplicate_prefilter,
        **progress,
    )


def _split_partial_aggregates(partial_aggs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split partial aggregates into per-duration counts and user bitmaps."""
    return partial_aggs.where("bucket IS NULL"), partial_aggs.where(
        "bucket IS NOT NULL"
    )


def _figures(
    partial_aggs: DataFrame, by: Sequence[str], percentiles: Mapping[str, float]
) -> DataFrame:
    duration_counts, user_bitmaps = _split_partial_aggregates(partial_aggs)
    user_counts = count_distinct_members(user_bitmaps, by, "distinct_users")
    latency = exact_percentiles(
        duration_counts, by, "duration_ms", percentiles, weight="total_calls"
    )
    return attach(
        attach(summarize(duration_counts, by, _SUM_EXPRS), user_counts, by), latency, by
    )
