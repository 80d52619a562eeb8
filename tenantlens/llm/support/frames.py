"""DataFrame helpers for materialization, size-aware broadcast joins and Arrow UDFs."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    md5,
    to_json,
    unhex,
)

from tenantlens.operators.joins import lookup
from tenantlens.session import new_work_dir, configure_session

MAX_BROADCAST_ROWS = 500_000
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterator[pa.RecordBatch]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so the result survives executor loss.

    The upstream shuffle files are never read again, so Spark is set to clean them up immediately.
    """
    spark = configure_session(df.sparkSession)
    path = new_work_dir(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def size_aware_left_join(df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Left join a narrow, materialized table, broadcasting it if small and shuffling otherwise."""
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), on, "left")
    return lookup(df, lookup_df, on)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` over batches of a few megabytes, regardless of text length."""
    configure_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, group_col: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` over bounded-size groups, keyed by the zero-based id in ``group_col``.

    Groups are assigned round-robin; hash partitioning would give some tasks several and others none.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed_df = df.withColumn(group_col, col(group_col).cast("int"))
    return (
        keyed_df.repartitionById(n_partitions, group_col)
        .groupBy(group_col)
        .applyInArrow(func, schema)
    )


def text_or_empty(text_col: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(text_col), lit(""))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``id`` and ``text`` to avoid conflicts with other input columns."""
    return docs.select(
        col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")
    )


def pair_digest(tag: Column, text: Column) -> Column:
    """Compute a 128-bit key from ``text`` and a short, nullable ``tag``."""
    return unhex(md5(concat(to_json(array(tag)), text)))
