"""Evaluate all monitored thresholds and collect the breaches in one table."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, to_date, when

from tenantlens.functions.text import is_non_empty
from tenantlens.operators.joins import union_all
from tenantlens.operators.measures import OverTime, summarize
from tenantlens.operators.timeline import Timeline
from tenantlens.plans.activity.events import filter_valid_timestamps
from tenantlens.plans.activity.measures import (
    EVENT_MEASURES,
    MOVING_AVERAGE_DAYS,
    SPIKE_FACTOR,
)
from tenantlens.plans.api.gold import LATENCY_TARGET_MS, MAX_ERROR_RATE
from tenantlens.plans.api.measures import CALL_MEASURES
from tenantlens.plans.api.usage import MAX_ANOMALY_SCORE
from tenantlens.plans.reportserver.executions import TOTAL_MS, filter_renders
from tenantlens.plans.servers.portals import PROBE_MEASURES, SLOW_PORTAL_MS

_SPIKE_RATIO = OverTime(
    "count(*)",
    "event_date",
    partial(Timeline.ratio_to_average, periods=MOVING_AVERAGE_DAYS),
)


@dataclass(frozen=True)
class Thresholds:
    """Alert thresholds by rule. An entity is reported when its value exceeds the threshold."""

    api_latency: float = LATENCY_TARGET_MS
    api_errors: float = MAX_ERROR_RATE
    api_volume: float = MAX_ANOMALY_SCORE
    activity_spike: float = SPIKE_FACTOR
    refresh_failures: float = 0.05
    portal_latency: float = SLOW_PORTAL_MS


def find_threshold_breaches(
    calls: DataFrame, events: DataFrame, probes: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return one row per rule and entity whose value is strictly above the rule's threshold."""
    rules = {
        "api_latency": (calls, "endpoint", CALL_MEASURES["p95_duration_ms"]),
        "api_errors": (calls, "app_id", CALL_MEASURES["error_rate"]),
        "api_volume": (calls, "call_date", CALL_MEASURES["anomaly_score"]),
        "activity_spike": (filter_valid_timestamps(events), "event_date", _SPIKE_RATIO),
        "refresh_failures": (
            events,
            "dataset_id",
            EVENT_MEASURES["refresh_failure_rate"],
        ),
        "portal_latency": (probes, "url", PROBE_MEASURES["p95_ms"]),
    }
    rule_metrics = [
        summarize(df, [entity_col], {"value": measure}).select(
            lit(rule).alias("rule"),
            col(entity_col).cast("string").alias("entity"),
            "value",
            lit(float(getattr(thresholds, rule))).alias("threshold"),
        )
        for rule, (df, entity_col, measure) in rules.items()
    ]
    # A single predicate is not pushed below the aggregations, so the API rules reuse one shuffle.
    return union_all(rule_metrics).where(
        when(is_non_empty("entity"), expr("value > threshold"))
    )


def find_report_server_breaches(
    executions: DataFrame, probes: DataFrame, max_render_ms: int
) -> DataFrame:
    """Return daily breaches for renders above ``max_render_ms`` and portals returning HTTP 401."""
    timed_renders = filter_renders(executions).where(
        is_non_empty("item_path") & expr(TOTAL_MS).isNotNull()
    )
    render_checks = timed_renders.select(
        lit("slow_render"), "item_path", "time_start", expr(TOTAL_MS) > max_render_ms
    )
    auth_checks = probes.select(
        lit("portal_authentication"),
        "url",
        "probed_at",
        col("http_status").eqNullSafe(401),
    )
    observations = render_checks.union(auth_checks).toDF(
        "rule", "entity", "observed_at", "is_breach"
    )
    measures = {
        "observations": "count(*)",
        "breaches": "count_if(is_breach)",
        "breach_share": "count_if(is_breach) / count(*)",
        "first_breach": "min(if(is_breach, observed_at, NULL))",
        "last_breach": "max(if(is_breach, observed_at, NULL))",
    }
    with_date = observations.withColumn("alert_date", to_date("observed_at"))
    return summarize(with_date, ["rule", "entity", "alert_date"], measures).where(
        "breaches > 0"
    )
