"""Predict refresh failure probability from features available at start time.

The model is a logistic regression on categorical features. The baseline is the data source's
smoothed failure rate, and each feature adds a per-category effect fitted with one Newton step.
Effects are shrunk based on the between-category variance in excess of sampling noise, so
uninformative features and rare or unseen categories contribute little or nothing.

Fitting uses aggregated counts per category combination rather than individual refreshes, and the
effects stay in DataFrames, so the model scales to any number of reports and sources.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    expr,
    floor,
    greatest,
    hour,
    least,
    lit,
    log,
    log10,
    try_divide,
    zeroifnull,
)

from tenantlens.functions.text import null_to_empty
from tenantlens.operators.joins import lookup
from tenantlens.plans.refreshes.load import filter_data_refreshes
from tenantlens.plans.reportserver.executions import IS_FAILED
from tenantlens.session import checkpoint_dataframe

# Number of refreshes at which a source's failure rate and the global rate have equal weight.
PRIOR_REFRESHES = 20
# Fisher information above which a category approaches full weight in the effect variance estimate.
EFFECT_REGULARIZATION = 10

# In fitting order: time of day, report size and report path.
FEATURES = ("hour_band", "size_band", "item_path")

_GROUP_KEYS = ["source_path", "item_path", "hour_band"]


def predict_failure_risk(
    executions: DataFrame, catalog: DataFrame, train_until: datetime
) -> DataFrame:
    """Train on refreshes that started before ``train_until`` and score the later ones.

    ``baseline_risk`` is the prediction without feature effects, included for comparison.
    """
    refreshes = (
        filter_data_refreshes(executions)
        .where(col("status").isNotNull())
        .select(
            "log_entry_id",
            null_to_empty("source_path").alias("source_path"),
            null_to_empty("item_path").alias("item_path"),
            floor(hour("time_start") / 3).alias("hour_band"),
            expr(IS_FAILED).alias("failed"),
            (col("time_start") < train_until).alias("trains"),
        )
    )
    # Combinations absent from the training data get a group with zero tries and are still scored.
    groups = refreshes.groupBy(*_GROUP_KEYS).agg(
        count_if("trains").alias("tries"),
        count_if(col("trains") & col("failed")).alias("failures"),
    )
    groups = _with_baseline(checkpoint_dataframe(_with_report_size(groups, catalog)))
    for feature in FEATURES:
        groups = _with_feature_effect(checkpoint_dataframe(groups), feature)

    risks = groups.select(*_GROUP_KEYS, "baseline_risk", _probability().alias("risk"))
    scored = lookup(refreshes.where(~col("trains")), risks, _GROUP_KEYS)
    return scored.select("log_entry_id", "failed", "baseline_risk", "risk")


def _with_report_size(groups: DataFrame, catalog: DataFrame) -> DataFrame:
    sizes = catalog.select(
        col("path").alias("item_path"), floor(log10("size_bytes")).alias("size_band")
    )
    return lookup(groups, sizes, "item_path").fillna({"size_band": -1})


def _with_baseline(groups: DataFrame) -> DataFrame:
    global_rate = groups.agg(
        zeroifnull(try_divide(F.sum("failures"), F.sum("tries")))
    ).scalar()
    source_counts = groups.groupBy("source_path").agg(
        F.sum("failures").alias("failures"), F.sum("tries").alias("tries")
    )
    smoothed_rate = (col("failures") + PRIOR_REFRESHES * global_rate) / (
        col("tries") + PRIOR_REFRESHES
    )
    baselines = source_counts.select(
        "source_path", smoothed_rate.alias("baseline_risk")
    )
    clipped_risk = least(greatest("baseline_risk", lit(1e-12)), lit(1 - 1e-12))
    log_odds = log(clipped_risk / (1 - clipped_risk))
    return lookup(groups, baselines, "source_path").withColumn("log_odds", log_odds)


def _with_feature_effect(groups: DataFrame, feature: str) -> DataFrame:
    expected_failures = col("tries") * _probability()
    category_stats = groups.groupBy(feature).agg(
        F.sum(col("failures") - expected_failures).alias("surprise"),
        F.sum(expected_failures * (1 - _probability())).alias("information"),
    )
    # With no true effect, the expected squared residual equals the Fisher information. The excess
    # gives a method-of-moments estimate of the variance of the true effects.
    residual = col("surprise")
    information = col("information")
    weight = (information + EFFECT_REGULARIZATION) ** -2
    raw_variance = try_divide(
        F.sum(weight * (residual**2 - information)), F.sum(weight * information**2)
    )
    variance = category_stats.agg(greatest(raw_variance, lit(0.0))).scalar()

    effect = residual * variance / (1 + information * variance)
    with_effects = lookup(
        groups, category_stats.select(feature, effect.alias("effect")), feature
    )
    return with_effects.withColumn("log_odds", col("log_odds") + col("effect")).drop(
        "effect"
    )


def _probability() -> Column:
    return 1 / (1 + exp(-col("log_odds")))
