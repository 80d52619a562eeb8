"""Interval concurrency, computed with a sweep line instead of a self-join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from tenantlens.functions.times import MICROS_PER_SECOND
from tenantlens.operators.ordered import with_running_total


def compute_concurrency(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str, limit: int
) -> DataFrame:
    """Compute ``intervals``, ``peak``, ``first_peak_at`` and ``seconds_over_limit`` for each key.

    Intervals are half-open: [start, end). Each contributes +1 at its start and -1 at its end, so
    the running total of these deltas is the number of concurrent intervals.
    """
    events = array(
        struct(col(start_col).alias("at"), lit(True).alias("opens")),
        struct(col(end_col).alias("at"), lit(False).alias("opens")),
    )
    deltas = (
        intervals.where(col(end_col) > col(start_col))
        .select(*keys, inline(events))
        .groupBy(*keys, "at")
        .agg(count_if("opens").alias("starts"), count_if(~col("opens")).alias("ends"))
        .withColumn("net", col("starts") - col("ends"))
    )
    concurrency = with_running_total(deltas, "open", col("net"), keys, ["at"])

    # Time over the limit is the sum of the timestamps where concurrency drops back within it,
    # minus the sum of the timestamps where it rises above it.
    was_over = (col("open") - col("net") > limit).cast("int")
    is_over = (col("open") > limit).cast("int")
    crossing_micros = when(
        was_over != is_over, (was_over - is_over) * unix_micros("at")
    )
    micros_over = zeroifnull(
        F.sum(crossing_micros.cast("decimal(38,0)")).cast("bigint")
    )
    peak = F.max(struct("open", -unix_micros("at"), "at"))
    return concurrency.groupBy(*keys).agg(
        F.sum("starts").alias("intervals"),
        peak["open"].alias("peak"),
        peak["at"].alias("first_peak_at"),
        (micros_over / MICROS_PER_SECOND).alias("seconds_over_limit"),
    )
