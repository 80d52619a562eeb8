"""Running aggregates and lag/lead over windows too large for a single task.

A window partitioned by key sends all rows for that key to one task. Instead, rows are
range-partitioned into roughly equal partitions (``_band``) regardless of skew, and each is
processed independently. Values needed from other partitions are computed from one summary row per
key and partition, then added as an extra carry-over row.

``order`` must be unique within a key.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    lag,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from tenantlens.functions.text import ColumnOrName
from tenantlens.operators.joins import union_all
from tenantlens.session import checkpoint_dataframe


def with_running_total(
    rows: DataFrame,
    name: str,
    amount: Column,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Add the column ``name``: the running sum of ``amount`` per key, including the current row."""
    return _with_running_aggregate(F.sum, rows, name, amount, keys, order)


def with_running_maximum(
    rows: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Add the column ``name``: the running max of ``value`` per key, including the current row."""
    return _with_running_aggregate(F.max, rows, name, value, keys, order)


def with_previous(
    rows: DataFrame,
    columns: Mapping[str, str],
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add the previous row's values per key (lag). ``columns`` maps new names to source columns."""
    return _with_lag(rows, columns, keys, order, offset=1)


def with_next(
    rows: DataFrame,
    columns: Mapping[str, str],
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add the next row's values per key (lead). ``columns`` maps new names to source columns."""
    return _with_lag(rows, columns, keys, order, offset=-1)


def _with_running_aggregate(
    agg_func: Callable[[str], Column],
    rows: DataFrame,
    name: str,
    amount: Column,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
) -> DataFrame:
    partitioned = _range_partition(rows, keys, order).withColumn("_amount", amount)
    carry_window = (
        Window.partitionBy(*keys)
        .orderBy("_band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = (
        partitioned.groupBy(*keys, "_band")
        .agg(agg_func("_amount").alias("_amount"))
        .withColumns(
            {"_amount": agg_func("_amount").over(carry_window), "_is_row": lit(False)}
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy("_is_row", *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_all([partitioned, carry_rows])
        .withColumn(name, agg_func("_amount").over(running_window))
        .where("_is_row")
        .select(*rows.columns, name)
    )


def _with_lag(
    rows: DataFrame,
    columns: Mapping[str, str],
    keys: Sequence[str],
    order: Sequence[str],
    offset: int,
) -> DataFrame:
    values = struct(*(col(source).alias(name) for name, source in columns.items()))
    partitioned = _range_partition(rows, keys, order).withColumn("_values", values)
    boundary_agg = max_by if offset > 0 else min_by
    carry_window = Window.partitionBy(*keys).orderBy("_band")
    carry_rows = (
        partitioned.groupBy(*keys, "_band")
        .agg(boundary_agg("_values", struct(*order)).alias("_values"))
        .withColumn("_values", lag("_values", offset).over(carry_window))
        .withColumn("_is_row", lit(False))
    )
    carry_row_order = asc("_is_row") if offset > 0 else desc("_is_row")
    lag_window = Window.partitionBy(*keys, "_band").orderBy(carry_row_order, *order)
    return (
        union_all([partitioned, carry_rows])
        .withColumn("_neighbour", lag("_values", offset).over(lag_window))
        .where("_is_row")
        .select(*rows.columns, "_neighbour.*")
    )


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to give both consumers the same partitioning.
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_band", spark_partition_id()
    )
    return checkpoint_dataframe(partitioned).withColumn("_is_row", lit(True))
