"""Exact, linearly interpolated percentiles of integer columns."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, isnotnull, log2, signum, when

from tenantlens.operators.joins import attach


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per key with a percentile column for each named fraction, ignoring nulls.

    Spark's built-in aggregate holds all distinct values of a group in memory. This instead builds a
    log-scale histogram and searches only the buckets that contain a target rank. ``weight``
    optionally names a column of frequency weights.
    """
    frequency = (
        F.sum(isnotnull(value_col).cast("long") * col(weight))
        if weight
        else count(value_col)
    )
    value_counts = (
        rows.groupBy(*keys, col(value_col).alias("_value"))
        .agg(frequency.alias("_rows"))
        .withColumn("_band", _log_bucket(col("_value")))
    )
    key_window = Window.partitionBy(*keys)
    start_rank = col("_below")
    end_rank = col("_below") + col("_size")
    contains_rank = (
        (start_rank <= ceil(position)) & (end_rank > floor(position))
        for position in map(_percentile_position, fractions.values())
    )
    target_buckets = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_size"))
        .withColumn(
            "_below", F.sum("_size").over(key_window.orderBy("_band")) - col("_size")
        )
        .withColumn("_total", F.sum("_size").over(key_window))
        .where(reduce(or_, contains_rank, col("_total") == 0))
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy("_value")
    return (
        attach(value_counts, target_buckets, [*keys, "_band"])
        .where(col("_total").isNotNull())
        .withColumn("_reached", start_rank + F.sum("_rows").over(bucket_window))
        .groupBy(*keys)
        .agg(
            *(
                _interpolate_percentile(fraction).alias(name)
                for name, fraction in fractions.items()
            )
        )
    )


def _log_bucket(value: Column) -> Column:
    """Return an order-preserving log-scale bucket index, with 256 buckets per power of two."""
    return floor(signum(value) * log2(F.abs(value.cast("double")) + 1) * 256)


def _percentile_position(fraction: float) -> Column:
    """Return the percentile's zero-based fractional index in a group's sorted values."""
    return (col("_total") - 1) * fraction


def _interpolate_percentile(fraction: float) -> Column:
    position = _percentile_position(fraction)

    def value_at(index: Column) -> Column:
        return F.min(when(col("_reached") > index, col("_value"))).cast("double")

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))
