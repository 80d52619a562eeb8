"""Partitioning, sorting and bucketing of Parquet output."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tenantlens.sources.files import FileSystem


class Buckets(NamedTuple):
    """Bucket spec: hash-partition rows by ``key`` into ``count`` files, as a shuffle would."""

    key: str
    count: int


@dataclass(frozen=True)
class Layout:
    """Partition columns for pruning, and a sort order within files for Parquet statistics.

    With ``across_files``, rows are also sorted across a partition's files, in file name order.
    With ``buckets``, each partition instead gets one file per bucket, sorted by the bucket key.
    """

    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    across_files: bool = False
    buckets: Buckets | None = None

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that produces one file per small partition and splits large ones."""
        if self.buckets:
            key, count = self.buckets
            bucketed_writer = (
                df.repartition(count, key).write.bucketBy(count, key).sortBy(key)
            )
            return bucketed_writer.partitionBy(*self.partition_by)
        if self.across_files:
            # The hash is a tiebreaker, so equal sort keys (e.g. null timestamps) can span ranges.
            df = df.repartitionByRange(
                *self.partition_by, *self.sort_by, F.hash(*df.columns)
            )
        elif self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        return df.write.partitionBy(*self.partition_by)

    def save(self, df: DataFrame, path: str) -> None:
        """Write ``df`` as Parquet to a new folder."""
        if not self.buckets:
            return self.writer(df).parquet(path)
        qualified_path = FileSystem(df.sparkSession, path).qualified(path)
        with passing_table(df.sparkSession) as name:
            self.writer(df).saveAsTable(name, format="parquet", path=qualified_path)


FLAT = Layout()


@contextmanager
def passing_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name. The table is dropped on exit; its files remain."""
    name = f"tenantlens_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
