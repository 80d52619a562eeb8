"""Outlier detection for application behaviour.

Each application is profiled by its call distribution across four facets. The baseline is the mean
distribution over applications, unweighted by call volume. An application is an outlier when its
Hellinger distance from the baseline is far above the median distance.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    avg,
    broadcast,
    col,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    when,
)

from tenantlens.functions.endpoints import CALL_CATEGORIES
from tenantlens.operators.joins import attach
from tenantlens.operators.measures import summarize
from tenantlens.plans.api.measures import CALL_MEASURES
from tenantlens.session import checkpoint_dataframe

# Each facet maps its features to count expressions. Together, a facet's features cover all calls.
FACETS = {
    "endpoints": {
        category: f"count_if(endpoint_category = '{category}')"
        for category in (*CALL_CATEGORIES, "Other", "Unknown")
    },
    "hours": {
        f"{start:02d}-{start + 6:02d}h": f"count_if(hour(call_time) DIV 6 = {start // 6})"
        for start in range(0, 24, 6)
    },
    "writes": {
        "write": CALL_MEASURES["write_calls"],
        "read": f"count(*) - {CALL_MEASURES['write_calls']}",
    },
    "denials": {
        "denied": CALL_MEASURES["denied_calls"],
        "not denied": f"count(*) - {CALL_MEASURES['denied_calls']}",
    },
}

# Pseudo-count that smooths each distribution towards the baseline, to damp small-sample noise.
PRIOR_CALLS = 20
# Standard threshold for the median-based modified z-score (Iglewicz and Hoaglin, 1993).
OUTLIER_SCORE = 3.5

# Scale factor from median absolute deviation (MAD) to standard deviation, and a floor on sigma.
_MAD_TO_SIGMA = 1.4826
_MIN_SIGMA = 0.02


def detect_behaviour_outliers(
    calls: DataFrame, app_names: DataFrame, threshold: float = OUTLIER_SCORE
) -> DataFrame:
    """Score each application against the baseline and report its most overrepresented feature."""
    distances = checkpoint_dataframe(
        _compute_distances(_compare_features_to_baseline(calls))
    )
    median_distance = approx_percentile("distance", 0.5)
    centred = attach(
        distances, distances.agg(median_distance.alias("typical")), []
    ).withColumn("excess", col("distance") - col("typical"))
    mad = centred.agg(approx_percentile(F.abs("excess"), 0.5)).scalar()
    z_score = col("excess") / greatest(_MAD_TO_SIGMA * mad, lit(_MIN_SIGMA))
    return (
        centred.withColumn("outlier_score", z_score)
        .join(app_names, "app_id", "left")
        .select(
            "app_id",
            "display_name",
            col("registered").isNotNull().alias("registered"),
            "calls",
            *(f"{facet}_distance" for facet in FACETS),
            "outlier_score",
            (col("outlier_score") > threshold).alias("is_outlier"),
            col("main.facet").alias("main_facet"),
            col("main.trait").alias("main_trait"),
            col("main.own_share").alias("trait_share"),
            col("main.usual_share").alias("usual_trait_share"),
        )
    )


def _compare_features_to_baseline(calls: DataFrame) -> DataFrame:
    """Return the observed and baseline share of calls for each application and feature."""
    features = ", ".join(
        f"struct('{facet}' AS facet, '{feature}' AS trait, {count_expr} AS trait_calls)"
        for facet, count_exprs in FACETS.items()
        for feature, count_expr in count_exprs.items()
    )
    profiles = summarize(
        calls, ["app_id"], {"calls": "count(*)", "traits": f"array({features})"}
    )
    shares = (
        checkpoint_dataframe(profiles)
        .select("app_id", "calls", inline("traits"))
        .withColumn("own_share", col("trait_calls") / col("calls"))
    )
    baseline = shares.groupBy("facet", "trait").agg(
        avg(col("own_share").cast("decimal(13,12)")).cast("double").alias("usual_share")
    )
    # Safe to broadcast: ``baseline`` has one row per feature in FACETS, regardless of log size.
    return shares.join(broadcast(baseline), ["facet", "trait"])


def _compute_distances(features: DataFrame) -> DataFrame:
    baseline = col("usual_share")
    smoothed = (col("trait_calls") + PRIOR_CALLS * baseline) / (
        col("calls") + PRIOR_CALLS
    )
    diffs = features.withColumn("gap", sqrt(smoothed) - sqrt(baseline))
    half_sq_diff = (col("gap") ** 2 / 2).cast("decimal(13,12)")
    facet_distances = (
        sqrt(F.sum(when(col("facet") == facet, half_sq_diff))).alias(
            f"{facet}_distance"
        )
        for facet in FACETS
    )
    return diffs.groupBy("app_id", "calls").agg(
        *facet_distances,
        sqrt(F.sum(half_sq_diff) / len(FACETS)).alias("distance"),
        F.max(struct("gap", "facet", "trait", "own_share", "usual_share")).alias(
            "main"
        ),
    )
