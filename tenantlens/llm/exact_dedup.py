"""Exact deduplication by 128-bit content hash, with a byte comparison to rule out collisions.

Texts are duplicates if they are identical after removing ASCII whitespace. Only hashes are shuffled
for the full corpus; texts are shuffled only for candidate duplicates. Map-side partial aggregation
means a text with billions of duplicates shuffles at most one row per task.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from tenantlens.llm.support.frames import materialize, text_or_empty
from tenantlens.operators.joins import lookup
from tenantlens.operators.sieve import possibly_in, with_bloom_filter_flag

ContentHash = Callable[[Column], Column]

# Group by content as well as digest so that hash collisions are not treated as duplicates.
_DEDUP_KEYS = ["digest", "content"]


def md5_bytes(content: Column) -> Column:
    """Return the binary MD5 digest, used as the default content hash."""
    return unhex(md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: ContentHash = md5_bytes,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Each duplicate group keeps the longest text in code points, breaking ties by smallest id (nulls
    last). Texts are compared in full, and null text is treated as empty. If identical rows tie,
    exactly one is kept. Other columns are ignored, and empty input produces empty output.
    """
    hashed_df = _hash_documents(docs, id_col, text_col, content_hash)
    hashed_df = hashed_df.withColumn("text_sha256", sha2("content", 256))
    digests_df = materialize(hashed_df.select("id", "digest", "text_sha256"))
    duplicate_digests_df = _find_duplicate_digests(digests_df)

    unique_df = with_bloom_filter_flag(
        digests_df, duplicate_digests_df, "digest", "suspect"
    ).filter(~col("suspect"))
    unique_df = unique_df.select(
        "id",
        col("id").alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
        lit(True).alias("kept"),
        "text_sha256",
    )

    candidates_df = possibly_in(hashed_df.drop("doc"), duplicate_digests_df, "digest")
    unique_rank = col("rank").withField("row", monotonically_increasing_id())
    candidates_df = materialize(candidates_df.withColumn("rank", unique_rank))
    groups_df = candidates_df.groupBy(_DEDUP_KEYS).agg(
        F.min("rank").alias("best"), count("*").alias("group_size")
    )
    resolved_df = lookup(candidates_df, groups_df, _DEDUP_KEYS).select(
        "id",
        col("best.id").alias("keep_id"),
        "group_size",
        (col("rank.row") == col("best.row")).alias("kept"),
        "text_sha256",
    )
    return unique_df.unionByName(resolved_df).withColumnRenamed("id", id_col)


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: ContentHash = md5_bytes,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all input columns."""
    hashed_df = _hash_documents(docs, id_col, text_col, content_hash)
    hashed_df = with_bloom_filter_flag(
        hashed_df, _find_duplicate_digests(hashed_df), "digest", "suspect"
    )
    deduped_df = (
        hashed_df.filter("suspect")
        .groupBy(_DEDUP_KEYS)
        .agg(min_by("doc", "rank").alias("doc"))
    )
    return (
        hashed_df.filter(~col("suspect"))
        .select("doc")
        .union(deduped_df.select("doc"))
        .select("doc.*")
    )


def _hash_documents(
    docs: DataFrame, id_col: str, text_col: str, content_hash: ContentHash
) -> DataFrame:
    doc_id = col(id_col)
    text = text_or_empty(text_col)
    rank = struct(
        (-length(text)).alias("shortness"),
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
    )
    return docs.select(
        struct("*").alias("doc"),
        doc_id.alias("id"),
        rank.alias("rank"),
        regexp_replace(text, r"[\x20\x09-\x0D]", "").cast("binary").alias("content"),
    ).withColumn("digest", content_hash(col("content")))


def _find_duplicate_digests(df: DataFrame) -> DataFrame:
    return materialize(
        df.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
