"""Forecast daily call volume per application as a baseline for anomaly detection.

The model is ``level * weekday factor``, fitted for all applications at once using aggregations:

- daily counts far above the application's 75th percentile are capped, so spikes do not skew it;
- days with no calls in the entire log are treated as logging outages, not as zero traffic;
- weekday factors use the full history and are shrunk towards the global weekday pattern;
- the level is an exponentially weighted mean with a one-week half-life, so it tracks growth and
  inactivity.

The forecast is the median of a Poisson count with that mean, which minimizes the absolute error.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    date_add,
    date_diff,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    percentile,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tenantlens.session import checkpoint_dataframe

HALF_LIFE_DAYS = 7
# Call count at which an application's weekly seasonality has the same weight as the global prior.
SEASONALITY_PRIOR_CALLS = 200
ANOMALY_FACTOR = 3
BASELINE_WEEKS = 4

_WEEKDAYS = range(7)


def forecast_calls(calls: DataFrame, start_date: date, horizon_days: int) -> DataFrame:
    """Train on calls before ``start_date``, then forecast from that date and flag anomalies.

    ``baseline_calls`` is the simple average for the same weekday in recent weeks, for comparison.
    """
    daily = checkpoint_dataframe(
        calls.groupBy("app_id", "call_date").agg(count("*").alias("calls"))
    )
    model = fit(daily.where(col("call_date") < start_date), start_date)
    horizon = sequence(lit(start_date), date_add(lit(start_date), horizon_days - 1))
    weekday = F.weekday("call_date")
    return (
        model.withColumn("call_date", explode(horizon))
        .join(
            daily.where(col("call_date") >= start_date), ["app_id", "call_date"], "left"
        )
        .select(
            "app_id",
            "call_date",
            zeroifnull("calls").alias("actual_calls"),
            (get("recent_calls", weekday) / BASELINE_WEEKS).alias("baseline_calls"),
            _poisson_median(col("level") * get("factors", weekday)).alias(
                "expected_calls"
            ),
        )
        .withColumn(
            "is_anomaly",
            col("actual_calls") > ANOMALY_FACTOR * greatest("expected_calls", lit(1.0)),
        )
    )


def fit(history: DataFrame, cutoff_date: date) -> DataFrame:
    """Fit each application's ``level`` and seven weekday ``factors`` from its daily ``calls``."""
    p75_calls = percentile("calls", 0.75).over(Window.partitionBy("app_id"))
    age_days = date_diff(lit(cutoff_date), "call_date")
    # Decimal sums do not depend on row order, which keeps the fit deterministic.
    training_data = history.withColumns(
        {
            "usual": least("calls", ceil(ANOMALY_FACTOR * p75_calls)),
            "weight": F.pow(lit(0.5), age_days / HALF_LIFE_DAYS).cast("decimal(13,12)"),
            "recent": when(age_days <= 7 * BASELINE_WEEKS, col("calls")),
        }
    )
    daily_totals = training_data.groupBy("call_date", "weight").agg(
        F.sum("usual").alias("usual")
    )
    global_stats = daily_totals.agg(
        struct(
            _sum_by_weekday(col("usual")).alias("calls"),
            _sum_by_weekday(lit(1)).alias("days"),
            _sum_by_weekday(col("weight")).alias("weight"),
            F.sum("usual").alias("total"),
        )
    )
    app_stats = training_data.groupBy("app_id").agg(
        _sum_by_weekday(col("usual")).alias("calls"),
        _sum_by_weekday(col("recent")).alias("recent_calls"),
        F.sum(col("usual") * col("weight")).cast("double").alias("weighted_calls"),
    )

    def compute_weekday_factor(weekday: int) -> Column:
        prior = (
            SEASONALITY_PRIOR_CALLS * col("common.calls")[weekday] / col("common.total")
        )
        daily_rate = try_divide(
            col("calls")[weekday] + prior, col("common.days")[weekday]
        )
        return zeroifnull(daily_rate)

    exposure = sum(col("factors")[day] * col("common.weight")[day] for day in _WEEKDAYS)
    return (
        app_stats.withColumn("common", global_stats.scalar())
        .withColumn("factors", array(*map(compute_weekday_factor, _WEEKDAYS)))
        .withColumn("level", zeroifnull(try_divide("weighted_calls", exposure)))
        .select("app_id", "level", "factors", "recent_calls")
    )


def _sum_by_weekday(value: Column) -> Column:
    weekday = F.weekday("call_date")
    sums = (zeroifnull(F.sum(when(weekday == day, value))) for day in _WEEKDAYS)
    return array(*sums).cast("array<double>")


def _poisson_median(mean: Column) -> Column:
    return floor(mean + 1 / 3).cast("double")
