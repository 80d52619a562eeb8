"""Read input tables and build small DataFrames from literals."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

from tenantlens.session import configure_session
from tenantlens.sources import schemas

_ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return (
        configure_session(spark)
        .read.schema(schemas.TABLES[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Parquet splits only at row group boundaries, so an input with fewer row groups than cores would
    leave cores idle. Larger inputs and streaming DataFrames are returned unchanged, without a
    shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return df.repartition(cores) if size_bytes < cores * _ROW_GROUP_BYTES else df


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Build a small, possibly empty DataFrame from literals, without needing a Python worker."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    structs = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(0, 1, numPartitions=1).select(
        inline(structs.cast(ArrayType(row_type)))
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimiser eliminates from joins and unions."""
    return literal_table(spark, [], schema).limit(0)
