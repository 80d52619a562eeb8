"""Skew-tolerant and null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct


def lookup(
    rows: DataFrame, dimension: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join rows to a dimension table on a potentially skewed join key.

    Adaptive query execution (AQE) broadcasts the dimension if it is small, and otherwise splits
    skewed partitions across tasks. Splitting requires both sides to come directly from a shuffle.
    A dimension just grouped by the join key does not, hence the rebalance hint.
    """
    return rows.join(dimension.hint("rebalance"), on, how)


def attach(groups: DataFrame, figures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``figures`` to ``groups`` with null-safe keys. Both must have one row per key."""
    value_cols = [name for name in figures.columns if name not in keys]
    if not keys:
        scalar_subquery = figures.select(struct(*value_cols)).scalar()
        return groups.withColumn("_figures", scalar_subquery).select(
            *groups.columns, "_figures.*"
        )
    right = figures.withColumnsRenamed({key: f"_other_{key}" for key in keys})
    join_condition = [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys]
    return groups.join(right, join_condition, "left").select(
        *groups.columns, *value_cols
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    result, *rest = dfs
    for df in rest:
        result = result.unionByName(df, allowMissingColumns=True)
    return result
