"""Pipeline that turns raw documents into packed training sequences.

Each stage is materialized to Parquet and read back by the next, so losing an executor only
recomputes the current stage. All stages except the last preserve the input columns. Texts are never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tenantlens.llm.exact_dedup import drop_exact_duplicates
from tenantlens.llm.jaccard_join import drop_near_duplicates
from tenantlens.llm.jobs import (
    TOXICITY_THRESHOLD,
    build_packing_manifest,
    read_corpus_table,
    build_toxicity_model,
)
from tenantlens.llm.mixing import mix_sources
from tenantlens.llm.support.frames import materialize
from tenantlens.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a k-nearest-neighbour vote over labelled examples.

    Null or empty texts have no neighbours. Each row is scored independently, regardless of its id.
    """
    return drop_toxic(docs, build_toxicity_model(docs, sf_dir), TOXICITY_THRESHOLD)


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace.

    Keeps the longest text, breaking ties by smallest id (nulls last). Null and empty texts are
    treated as equal, and identical rows are also deduplicated.
    """
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates with a Jaccard similarity of at least 0.8 on five-word shingles.

    Keeps the smallest id in each group (nulls last). Null texts and texts without words are kept.
    """
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, weighted by the square root of their size, until all are exhausted.

    No rows are dropped. Null is treated as a separate source. Size is measured in rows, regardless
    of text or id.
    """
    return mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per chunk with its token ids.

    ``sequence_id`` follows the order from the mixing stage. Every row is packed, regardless of its
    id. A null or empty text produces only the end-of-document token.
    """
    return build_packing_manifest(docs, in_file_order=True)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("jaccard_join", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
