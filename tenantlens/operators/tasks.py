"""Partitioning by row count, so that larger inputs get more tasks instead of larger ones.

Spark sizes tasks and detects skew by compressed bytes. Rows with repeated IDs compress so well that
a single task can receive millions, which it then holds in every sort and aggregation.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count

from tenantlens.operators.joins import lookup

# Target number of rows per task.
ROWS_PER_TASK = 100_000


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    """Repartition by ``keys`` ahead of per-group operations, sized for up to ``size`` rows."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(ceil(size / ROWS_PER_TASK), parallelism), *keys)


def skew_aware_lookup(rows: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Run an inner ``lookup``, using a broadcast join for hot keys to avoid shuffling their rows.

    Hot keys are collected eagerly. There is at most one per ``ROWS_PER_TASK`` rows, and the
    dimension has one row per key, so the matching dimension rows are small enough to broadcast.
    """
    counts = rows.groupBy(key).agg(count("*").alias("_size"))
    hot_keys = [
        k for k, _ in counts.where(col("_size") > ROWS_PER_TASK).dropna().collect()
    ]
    is_hot = col(key).isin(hot_keys)
    hot_df = rows.where(is_hot).join(broadcast(dimension.where(is_hot)), key)
    return lookup(rows.where(~is_hot), dimension, key, "inner").union(hot_df)
