"""Z-order clustering, so one copy of a table supports file skipping on any of several keys.

A lexicographic sort only helps filters on the leading key. Instead, each key is split into quantile
buckets and rows are sorted by the interleaved bits of the bucket indexes. Each file then covers a
narrow range of every key, regardless of data type or skew.
"""

import json
import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    from_json,
    get,
    lit,
    regexp_extract,
    shiftleft,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from tenantlens.operators.ranking import estimate_range_boundaries
from tenantlens.sources.files import FileSystem
from tenantlens.sources.outputs import OutputFolder


class Between(NamedTuple):
    """An inclusive range from ``low`` to ``high``. ``None`` leaves that side unbounded."""

    low: Any = None
    high: Any = None

    def overlaps(self, min_col: str, max_col: str) -> Column:
        """Return a predicate for whether this range overlaps ``[min_col, max_col]``."""
        meets_low = lit(True) if self.low is None else col(max_col) >= self.low
        return (
            meets_low if self.high is None else meets_low & (col(min_col) <= self.high)
        )


class ClusteredTable:
    """A Z-ordered output table with per-file min/max statistics."""

    def __init__(self, out: OutputFolder, name: str):
        self._out = out
        self._name = name

    def write(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        max_files: int,
        also_bounded: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with at most ``max_files`` files of roughly equal size.

        ``also_bounded`` lists extra columns to collect file-skipping statistics for, such as a date
        derived from a timestamp key.
        """
        if max_files < 1:
            raise ValueError(f"A table needs at least one file, got {max_files}.")
        bits = math.ceil(math.log2(max_files) / len(keys)) + 3
        # The hash is a tiebreaker, so rows with identical keys can be split across files.
        order = ["_z", *keys, F.hash(*rows.columns)]
        partitioned = _with_z_value(rows, keys, bits).repartitionByRange(
            max_files, *order
        )
        written = self._out.write_table(
            self._name, partitioned.sortWithinPartitions(order).drop("_z")
        )

        min_max_exprs = (
            struct(F.min(name).alias("least"), F.max(name).alias("greatest")).alias(
                name
            )
            for name in (*keys, *also_bounded)
        )
        file_stats = written.groupBy(col("_metadata.file_name").alias("_file")).agg(
            *min_max_exprs
        )
        file_stats.write.parquet(f"{self._out.location(self._name)}/_bounds")

    def read(self) -> DataFrame:
        """Read all rows, adding the number of each row's source file as ``file_no``."""
        file_no = regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")
        return self._out.read_table(self._name).withColumn("file_no", file_no)

    def lookup(self, wanted: Mapping[str, Between]) -> DataFrame:
        """Return the rows within all given ranges, pruning files by their min/max statistics."""
        spark = self._out.spark
        path = self._out.location(self._name)
        rows = spark.read.parquet(path)
        # If a run stopped before writing the file statistics, fall back to Parquet's own.
        if FileSystem(spark, path).exists(f"{path}/_bounds/_SUCCESS"):
            predicates = [
                bounds.overlaps(f"{key}.least", f"{key}.greatest")
                for key, bounds in wanted.items()
            ]
            file_stats = spark.read.parquet(f"{path}/_bounds/part-*").where(
                _all_of(predicates)
            )
            files = [
                f"{path}/{name}" for (name,) in file_stats.select("_file").collect()
            ]
            rows = spark.read.schema(rows.schema).parquet(*files)
        return rows.where(
            _all_of([bounds.overlaps(key, key) for key, bounds in wanted.items()])
        )


def _all_of(conditions: Sequence[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def _with_z_value(rows: DataFrame, keys: Sequence[str], bits: int) -> DataFrame:
    """Add the Z-value ``_z``, finding each key's bucket by binary search over its boundaries."""
    boundaries = {
        key: from_json(lit(json.dumps(values)), ArrayType(rows.schema[key].dataType))
        for key, values in estimate_range_boundaries(rows, keys, 2**bits).items()
    }
    bucket_cols = {key: f"_step_{index}" for index, key in enumerate(keys)}
    bucketed = rows.withColumns(dict.fromkeys(bucket_cols.values(), lit(0)))
    for stride in (2**bit for bit in reversed(range(bits))):
        for key, bucket_col in bucket_cols.items():
            is_above = col(key) > get(boundaries[key], col(bucket_col) + stride - 1)
            bucketed = bucketed.withColumn(
                bucket_col, col(bucket_col) + when(is_above, stride).otherwise(0)
            )
    z_value = sum(
        shiftleft(bit_get(bucket_col, lit(bit)).cast("long"), len(keys) * bit + offset)
        for bit in range(bits)
        for offset, bucket_col in enumerate(reversed(bucket_cols.values()))
    )
    return bucketed.select(*rows.columns, z_value.alias("_z"))
