"""Live API traffic metrics, computed with a watermarked stateful aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, window

from tenantlens.plans.api.calls import normalize_calls
from tenantlens.plans.api.measures import CALL_MEASURES


def aggregate_traffic_windows(
    raw_calls: DataFrame, window_duration: str, lateness: str
) -> DataFrame:
    """Aggregate calls, errors, latency and estimated users by tumbling window and endpoint category.

    Each window is emitted once, when event time is ``lateness`` past its end, and calls are
    deduplicated until then. Later calls are dropped here but still reach the hourly gold table.
    """
    measures = CALL_MEASURES.pick(
        "calls",
        "errors",
        p95_duration_ms="approx_p95_duration_ms",
        distinct_users="approx_distinct_users",
    )
    dedup_columns = (
        "call_id",
        "endpoint_category",
        "user_id",
        "status_code",
        "duration_ms",
    )
    # Unlike dropDuplicates, groupBy merges duplicate calls before the shuffle.
    return (
        normalize_calls(raw_calls)
        .withWatermark("call_time", lateness)
        .groupBy(window("call_time", window_duration), *dedup_columns)
        .count()
        .groupBy("window", "endpoint_category")
        .agg(*(expr(aggregate).alias(name) for name, aggregate in measures.items()))
        .select(
            col("window.start").alias("window_start"), "endpoint_category", *measures
        )
    )
