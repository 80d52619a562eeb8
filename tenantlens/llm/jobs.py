"""Jobs that run each operator with its production settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding) and ``conversations``
(conv_id, turn, role, text), each stored as a Parquet file or directory of that name.
``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    floor,
    forall,
    get,
    inline,
    length,
    lit,
    octet_length,
    posexplode_outer,
    sha2,
    size,
    substring,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from tenantlens.functions.text import is_true
from tenantlens.llm.exact_dedup import find_exact_duplicates
from tenantlens.llm.html_extraction import extract_main_text, train_extractor
from tenantlens.llm.jaccard_join import jaccard_join
from tenantlens.llm.language_id import identify_languages, train_language_model
from tenantlens.llm.merkle import build_merkle_manifest
from tenantlens.llm.mixing import schedule_sources
from tenantlens.llm.packing import SequenceLimits, pack_conversations, pack_sequences
from tenantlens.llm.page_layouts import generate_pages
from tenantlens.llm.quality_classifier import score_quality, train_quality_model
from tenantlens.llm.quality_rules import apply_quality_rules
from tenantlens.llm.suffix_dedup import remove_repeated_passages
from tenantlens.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tenantlens.llm.url_filter import UrlRule, filter_urls
from tenantlens.llm.whitening import fit_whitening, whiten
from tenantlens.session import configure_session

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1
INSTRUCTION_LIMITS = SequenceLimits(tokens=2048, segments=16, loss_tokens=1536)
URL_RULES = (
    UrlRule("net", "/", block=True),
    UrlRule("example.net", "/en/", block=False),
    UrlRule("example.com", "/de/", block=True),
    UrlRule("org", "/fr/", block=False),
)
EMBEDDING_STEPS = 256
MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without enforcing a schema."""
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.8."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents")).members


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave sources, weighting each by the square root of its document count."""
    return schedule_sources(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out 25% of the labels for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _id_hash_bucket(4) == 2
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    return _with_predictions(
        score_quality(docs, train_quality_model(docs, labels)),
        held_out,
        QUALITY_THRESHOLD,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject documents that are short, repetitive, or made up of their source's boilerplate."""
    return apply_quality_rules(read_corpus_table(spark, data_dir, "documents")).drop(
        "cleaned_text"
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, and select one per group to keep."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the location of each piece."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return build_packing_manifest(docs, tokenizer_dir).drop("token_ids")


def packed_conversations(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limits: SequenceLimits = INSTRUCTION_LIMITS,
) -> DataFrame:
    """Pack all conversations into training sequences, with loss on assistant turns only."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return pack_conversations(
        turns, _tokenizer_path(tokenizer_dir), EOS_TOKEN_ID, limits
    )


def page_main_texts(
    spark: SparkSession, data_dir: str, labelled_pages: str | None = None
) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments.

    The model is trained on synthetic layouts and, if provided, the Parquet table at
    ``labelled_pages`` (html, main_text).
    """
    labelled_df = generate_pages(spark)
    if labelled_pages:
        labelled_df = labelled_df.union(
            spark.read.parquet(labelled_pages).select(labelled_df.columns)
        )
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_extractor(labelled_df))
    n_chars = length("text").cast("long")
    return extracted.select("page_id", "url", "text", n_chars.alias("n_chars"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removal statistics for 50-byte passages seen in an earlier document."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    n_bytes = col("n_bytes")
    return cleaned.select(
        "doc_id",
        n_bytes,
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, build_toxicity_model(docs, data_dir))
    return _with_predictions(scored, _id_hash_bucket(5) == 0, TOXICITY_THRESHOLD)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL, by rule or by similarity to URLs that match a rule."""
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 4
) -> DataFrame:
    """Quantize finite embeddings by flooring to steps of 1/256, then whiten them.

    Returns one row per vector and component. ``deviation`` is the exact squared distance from the
    mean of the ``n`` distinct vectors, multiplied by ``n`` squared, or null on 64-bit overflow.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    quantized = transform(
        "embedding", lambda x: floor(EMBEDDING_STEPS * x.cast("double"))
    )
    vectors = read_corpus_table(spark, data_dir, "embeddings").filter(is_finite)
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    model = fit_whitening(vectors, max_components=components)

    n = lit(model.n).cast("long")
    sums = lit(
        [int(total) if abs(total) < 2**53 else None for total in model.sums]
    ).cast("array<long>")
    diffs = zip_with(
        "embedding", sums, lambda x, total: try_subtract(try_multiply(n, x), total)
    )
    deviation = aggregate(
        diffs, lit(0).cast("long"), lambda acc, x: try_add(acc, try_multiply(x, x))
    )
    variance_ratios = lit((model.variances / model.total_variance).tolist()).cast(
        "array<double>"
    )
    # Use an outer explode: a plain one adds a non-empty check that would whiten every row twice.
    return (
        whiten(vectors.withColumn("deviation", deviation), model)
        .select(
            "vec_id",
            "deviation",
            posexplode_outer("whitened").alias("axis", "whitened"),
        )
        .dropna(subset="axis")
        .select(
            "vec_id",
            (col("axis") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            get(variance_ratios, "axis").alias("explained"),
            lit(model.identity_error).alias("identity_error"),
        )
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Merkle root of the documents and an inclusion proof for each one."""
    return build_merkle_manifest(
        read_corpus_table(spark, data_dir, "documents"), MANIFEST_FIELDS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, holding out 20% of the labels for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _id_hash_bucket(5) == 0
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", is_true(held_out).alias("held_out"), *predictions.columns[1:]
    )


def build_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and the labels in ``data_dir``, excluding the 20% holdout."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity_model(docs, labels.filter(_id_hash_bucket(5) != 0))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None, in_file_order: bool = False
) -> DataFrame:
    """Return one row per packed piece of ``docs``, with its ``token_ids`` and their checksum."""
    path = _tokenizer_path(tokenizer_dir)
    sequences = pack_sequences(docs, path, EOS_TOKEN_ID, in_file_order=in_file_order)
    piece_token_ids = substring("token_ids", 4 * col("offset") + 1, 4 * col("length"))
    return sequences.select("sequence_id", "token_ids", inline("pieces")).select(
        col("id").alias("doc_id"),
        "start",
        "length",
        crc32(piece_token_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
        piece_token_ids.alias("token_ids"),
    )


def _tokenizer_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _id_hash_bucket(n_buckets: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_buckets


def _with_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    return scored.select(
        "doc_id",
        is_true(held_out).alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        *scored.columns[2:],
    )
