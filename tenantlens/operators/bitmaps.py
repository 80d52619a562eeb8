"""Exact, mergeable distinct counts using bitmaps of sequential member ids.

A set is stored as (``bucket``, ``bitmap``) rows, where each bitmap is a single long covering 64
ids. Most sets are sparse and spread across buckets, so bitmaps must be small: a set then needs at
most one narrow row per member, regardless of how many ids have been assigned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    conv,
    explode,
    expr,
    lag,
    lit,
    sequence,
    shiftleft,
    substring,
    when,
)

from tenantlens.operators.ordered import with_running_total
from tenantlens.operators.sieve import possibly_in
from tenantlens.operators.tasks import skew_aware_lookup
from tenantlens.sources.stored import StoredTable

_BITMAP_BITS = 64
_WIDE_BITMAP_BITS = 32_768


def build_bitmaps(
    df: DataFrame, group_cols: Sequence[str], member_col: str, id_table: StoredTable
) -> DataFrame:
    """Build the bitmap set of non-null members for each group.

    New members are first assigned the next available ids in ``id_table``. Ids never change, so sets
    built at different times can be merged.
    """
    pairs = df.select(*group_cols, member_col).dropna(subset=member_col)
    new_members = df.select(member_col).dropna().distinct()
    if id_table.exists:
        new_members = new_members.join(
            possibly_in(id_table.read(), df, member_col), member_col, "left_anti"
        )
    id_offset = id_table.count()
    new_members = with_running_total(new_members, "number", lit(1), [], [member_col])
    id_table.append(new_members.withColumn("number", col("number") + id_offset))
    id_table.compact()

    with_ids = skew_aware_lookup(
        pairs, possibly_in(id_table.read(), df, member_col), member_col
    )
    bucket = expr(f"(number - 1) DIV {_BITMAP_BITS}").alias("bucket")
    bitmap = expr(f"shiftleft(1L, int((number - 1) % {_BITMAP_BITS}))").alias("bitmap")
    return union_bitmaps(with_ids.select(*group_cols, bucket, bitmap), group_cols)


def from_wide_bitmaps(bitmaps: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Convert binary ``bitmap_construct_agg`` bitmaps to this module's 64-bit format."""
    n_chunks = _WIDE_BITMAP_BITS // _BITMAP_BITS
    chunks = bitmaps.withColumn("_part", explode(sequence(lit(0), lit(n_chunks - 1))))
    chunks = chunks.withColumn(
        "_bytes", substring("bitmap", col("_part") * 8 + 1, lit(8))
    )
    values = (
        conv(F.hex(substring("_bytes", n + 1, 1)), 16, 10).cast("long")
        for n in range(8)
    )
    bitmap = sum(shiftleft(value, 8 * n) for n, value in enumerate(values))
    bucket = (col("bucket") - 1) * n_chunks + col("_part")
    nonzero_chunks = chunks.where(col("_bytes") != lit(bytes(8)))
    return nonzero_chunks.select(
        *group_cols, bucket.alias("bucket"), bitmap.alias("bitmap")
    )


def union_bitmaps(bitmaps: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the union of all bitmap sets in each group."""
    return bitmaps.groupBy(*group_cols, "bucket").agg(bit_or("bitmap").alias("bitmap"))


def count_distinct_members(
    bitmaps: DataFrame, group_cols: Sequence[str], out_col: str
) -> DataFrame:
    """Return the exact distinct member count of each group in ``out_col``."""
    return (
        union_bitmaps(bitmaps, group_cols)
        .groupBy(*group_cols)
        .agg(F.sum(bit_count("bitmap")).alias(out_col))
    )


def compute_retention(
    bitmaps: DataFrame, group_cols: Sequence[str], period_col: str, next_period: Column
) -> DataFrame:
    """Compute each group's retention metrics from one period to its ``next_period``.

    ``active`` members are ``new`` to the group, ``retained`` from the previous period, or
    ``returned`` after a gap. ``lapsed`` members were active in the previous period but not this
    one, and ``ever`` is the cumulative count. Periods with active or lapsed members get a row.

    All metrics are derived from per-bucket union cardinalities, without enumerating members.
    """
    current = union_bitmaps(bitmaps, [*group_cols, period_col])
    shifted = current.withColumns({period_col: next_period, "is_own": lit(False)})
    combined = current.withColumn("is_own", lit(True)).unionByName(shifted)
    is_current = col("is_own")
    bitmap = col("bitmap")
    buckets = combined.groupBy(*group_cols, period_col, "bucket").agg(
        bit_or(when(is_current, bitmap).otherwise(0)).alias("members"),
        bit_count(bit_or(when(~is_current, bitmap).otherwise(0))).alias("before"),
        bit_count(bit_or(bitmap)).alias("either"),
    )
    window = Window.partitionBy(*group_cols, "bucket").orderBy(period_col)
    buckets = buckets.withColumn("ever", bit_count(bit_or("members").over(window)))
    buckets = buckets.withColumn(
        "new", col("ever") - lag("ever", default=0).over(window)
    )

    n_active = F.sum(bit_count("members"))
    n_new = F.sum("new")
    n_previous = F.sum("before")
    n_union = F.sum("either")
    return buckets.groupBy(*group_cols, period_col).agg(
        n_active.alias("active"),
        n_new.alias("new"),
        (n_active + n_previous - n_union).alias("retained"),
        (n_union - n_previous - n_new).alias("returned"),
        (n_union - n_active).alias("lapsed"),
        F.sum(n_new)
        .over(Window.partitionBy(*group_cols).orderBy(period_col))
        .alias("ever"),
    )
