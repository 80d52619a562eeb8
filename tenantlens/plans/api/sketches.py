"""Approximate user counts and latency percentiles over long periods, merged from daily sketches.

Daily distinct counts and percentiles are not mergeable, but their sketches are. The calls are
scanned once, and sketch size is bounded regardless of an application's call volume.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from tenantlens.functions.text import is_non_empty
from tenantlens.operators.timeline import Timeline

ACTIVE_USER_PERIODS = (1, 7, 30)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_USER_SKETCH_BITS = 14
# A KLL sketch of this size has a rank error of at most about 0.4%.
_LATENCY_SKETCH_SIZE = 800


def estimate_rolling_active_users(calls: DataFrame) -> DataFrame:
    """Count calls with a user and estimate 1-, 7- and 30-day active users per app and active day."""
    daily_sketches = (
        calls.where(is_non_empty("user_id"))
        .groupBy("app_id", "call_date")
        .agg(
            count("*").alias("calls"),
            hll_sketch_agg("user_id", _USER_SKETCH_BITS).alias("users"),
        )
    )
    app_timeline = Timeline("call_date", ["app_id"])
    estimates = {
        f"users_{days}d": hll_sketch_estimate(
            hll_union_agg("users").over(app_timeline.trailing(days))
        )
        for days in ACTIVE_USER_PERIODS
    }
    return daily_sketches.withColumns(estimates).drop("users")


def estimate_latency_percentiles(calls: DataFrame) -> DataFrame:
    """Estimate p50 and p95 latency per application by day, by month and overall."""
    daily_sketches = (
        calls.where(col("duration_ms").isNotNull())
        .groupBy("app_id", "call_date")
        .agg(
            count("*").alias("calls"),
            F.max("duration_ms").alias("max_ms"),
            kll_sketch_agg_bigint("duration_ms", _LATENCY_SKETCH_SIZE).alias("sketch"),
        )
    )
    periods = array(
        col("call_date").cast("string"), date_format("call_date", "yyyy-MM"), lit("all")
    )
    merged_sketch = kll_merge_agg_bigint("sketch", _LATENCY_SKETCH_SIZE)
    quantiles = kll_sketch_get_quantile_bigint(merged_sketch, lit([0.5, 0.95]))
    return (
        daily_sketches.withColumn("period", explode(periods))
        .groupBy("app_id", "period")
        .agg(
            F.sum("calls").alias("calls"),
            F.max("max_ms").cast("bigint").alias("max_ms"),
            quantiles[0].cast("double").alias("p50_ms"),
            quantiles[1].cast("double").alias("p95_ms"),
        )
    )
