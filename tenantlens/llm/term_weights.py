"""Term extraction, TF-IDF weighting and selection of discriminative terms.

A term is a lowercase alphanumeric word, or the stem of a longer word. Each term is identified by a
64-bit hash, which is even for words and odd for stems.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    log,
    median,
    transform,
    when,
)

from tenantlens.llm.block_max import SparseRows
from tenantlens.llm.support import arrays
from tenantlens.llm.support.arrays import Texts
from tenantlens.llm.support.frames import Batches, map_batches, materialize

_STEM_BYTES = 5
_SKETCH_SIZE = 8
# Term extraction uses about 30 times as much memory as the input text.
_BYTES_AT_ONCE = 2**20


class DiscriminativeTerms(NamedTuple):
    """Vocabulary indices and their absolute log odds ratios; zero where the selection test fails.

    Column ``f`` of ``strengths`` is computed with fold ``f`` held out; the last uses all folds.
    """

    terms: np.ndarray
    strengths: np.ndarray


def count_terms(column: pa.Array, vocabulary: np.ndarray) -> SparseRows:
    """Return the term frequencies of each text, keyed by vocabulary index.

    Out-of-vocabulary words map to index ``len(vocabulary)``; out-of-vocabulary stems are dropped.
    """
    chunks = [
        *arrays.slice_by_size(pc.binary_length(column).to_numpy(), _BYTES_AT_ONCE)
    ] or [slice(0)]
    chunk_results = (
        _count_vocabulary_terms(column[chunk], vocabulary) for chunk in chunks
    )
    lengths, terms, counts = map(np.concatenate, zip(*chunk_results))
    return SparseRows(arrays.lengths_to_offsets(lengths), terms, counts)


def unit_vectors(counts: SparseRows, weights: np.ndarray) -> SparseRows:
    """Compute ``(1 + ln count) * weight`` for each term and L2-normalise each row."""
    values = np.log(counts.values, dtype=float)
    values += 1
    values *= weights[counts.terms]
    norms = np.sqrt(counts.sums(values**2))
    values /= np.repeat(np.where(norms > 0, norms, 1), counts.lengths)
    return counts._replace(values=values)


def compute_idf(docs: DataFrame, vocabulary: Broadcast) -> np.ndarray:
    """Compute smoothed IDF, ``1 + ln((1 + n_docs) / (1 + doc_freq))``, over the ``text`` column.

    An extra value is appended for out-of-vocabulary words, using a document frequency of one.
    """

    def count_doc_freqs(batches: Batches) -> Batches:
        doc_freqs = np.zeros(len(vocabulary.value) + 1, np.int64)
        n_docs = 0
        for batch in batches:
            np.add.at(doc_freqs, count_terms(batch["text"], vocabulary.value).terms, 1)
            n_docs += len(batch)
        doc_freqs[-1] = n_docs
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    counts_df = map_batches(
        docs.select("text"), count_doc_freqs, "term long, texts long"
    )
    totals = counts_df.groupBy("term").agg(F.sum("texts").alias("texts")).toArrow()
    doc_freqs = np.zeros(len(vocabulary.value) + 1)
    doc_freqs[totals["term"].to_numpy()] = totals["texts"].to_numpy()
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + np.append(doc_freqs[:-1], 1)))


def build_vocabulary(
    examples: DataFrame, n_folds: int, min_g_statistic: float, min_lift: float
) -> tuple[np.ndarray, DiscriminativeTerms]:
    """Return the sorted hashes of all words and discriminative stems, plus the term strengths.

    ``examples`` must have ``text``, ``label``, ``fold`` and ``weight`` columns. A term is
    discriminative if a G-test finds that it depends on the label and it raises or lowers the odds
    by a factor of at least ``min_lift``. Document counts are weighted by ``weight``.
    """
    weighted_df = examples.withColumn("cell", 2 * col("fold") + col("label"))

    def count_weighted_doc_freqs(batches: Batches) -> Batches:
        for batch in batches:
            doc_indices, hashes, hash_indices, _ = _count_term_hashes(batch["text"])
            cells, weights = (
                batch[name].to_numpy()[doc_indices] for name in ("cell", "weight")
            )
            totals = np.bincount(hash_indices * 2 * n_folds + cells, weights)
            terms, cells = np.divmod(np.flatnonzero(totals), 2 * n_folds)
            doc_freqs = totals[totals > 0].astype(float)
            yield pa.record_batch(
                {"term": hashes[terms], "cell": cells, "texts": doc_freqs}
            )

    fold_weights = np.zeros((n_folds + 1, 2))
    for fold, label, weight in (
        weighted_df.groupBy("fold", "label").sum("weight").collect()
    ):
        fold_weights[fold, label] = weight
    train_weights = fold_weights.sum(axis=0) - fold_weights
    priors = lit(
        ((train_weights[:, 1] + 0.5) / (train_weights.sum(axis=1) + 1)).tolist()
    )

    def compute_strength(prior: Column, fold: Column) -> Column:
        label_counts = [
            col(f"label_{label}") - coalesce(get("cells", 2 * fold + label), lit(0))
            for label in (0, 1)
        ]
        total = greatest(label_counts[0] + label_counts[1], lit(1))
        g_statistic = sum(
            2 * observed * log(greatest(observed, lit(1e-9)) / (expected_rate * total))
            for observed, expected_rate in zip(label_counts, (1 - prior, prior))
        )
        log_lift = F.abs(
            log((label_counts[1] / prior + 1) / (label_counts[0] / (1 - prior) + 1))
        )
        meets_thresholds = (g_statistic >= min_g_statistic) & (
            log_lift >= np.log(min_lift)
        )
        return when(meets_thresholds, log_lift).otherwise(0.0)

    cell, doc_freq = col("cell"), col("texts")
    cell_totals = (
        F.sum(when(cell == cell_id, doc_freq)) for cell_id in range(2 * n_folds)
    )
    terms_df = (
        map_batches(
            weighted_df, count_weighted_doc_freqs, "term long, cell long, texts double"
        )
        .groupBy("term")
        .agg(
            array(*cell_totals).alias("cells"),
            F.sum(doc_freq * (1 - cell % 2)).alias("label_0"),
            F.sum(doc_freq * (cell % 2)).alias("label_1"),
        )
        .select("term", transform(priors, compute_strength).alias("strengths"))
    )
    terms_df = materialize(terms_df)
    is_discriminative = array_max("strengths") > 0
    vocab_df = terms_df.filter(is_discriminative | (col("term") % 2 == 0)).select(
        "term"
    )
    vocabulary = np.sort(vocab_df.toArrow()["term"])
    selected = terms_df.filter(is_discriminative).toArrow()
    strengths = (
        pc.list_flatten(selected["strengths"]).to_numpy().reshape(-1, n_folds + 1)
    )
    return vocabulary, DiscriminativeTerms(
        vocabulary.searchsorted(selected["term"]), strengths
    )


def flag_near_duplicates(examples: DataFrame) -> DataFrame:
    """Add ``weight`` and ``is_copy`` columns to a bounded sample of ``id, text, label``.

    Texts are near-duplicates if they share a label and most of their bottom-k shingle hashes. All
    but the first are flagged, and their weights sum to about one; otherwise their rare words would
    all appear discriminative. Weights are multiples of a power of two, so their floating-point
    sums do not depend on order.
    """

    def compute_sketches(batches: Batches) -> Batches:
        for batch in batches:
            texts, starts, lengths = _words(batch["text"])
            word_hashes = arrays.span_hashes(texts.data, starts, lengths)
            shingles, doc_indices = arrays.ngram_hashes(
                word_hashes, texts.owners(starts), 5
            )
            doc_indices, shingles, _ = arrays.count_pairs(doc_indices, shingles >> 33)
            in_sketch = (
                np.arange(len(doc_indices)) - doc_indices.searchsorted(doc_indices)
                < _SKETCH_SIZE
            )
            sketch_rows = batch.select(["id", "label"]).take(doc_indices[in_sketch])
            yield sketch_rows.append_column("shingle", pa.array(shingles[in_sketch]))

    window = Window.partitionBy("label", "shingle")
    sketches_df = map_batches(
        examples, compute_sketches, "id long, label int, shingle long"
    ).withColumns(
        {
            "share": 1 / count("*").over(window),
            "seen": F.min("id").over(window) < col("id"),
        }
    )
    flags_df = sketches_df.groupBy("id").agg(
        (ceil(2**20 * median("share")) / 2**20).alias("weight"),
        (2 * count_if("seen") > count("*")).alias("is_copy"),
    )
    flagged_df = examples.join(broadcast(materialize(flags_df)), "id", "left")
    return flagged_df.fillna({"weight": 1.0, "is_copy": False})


def _count_vocabulary_terms(
    column: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the number of terms per text, and their flattened vocabulary indices and counts."""
    doc_indices, hashes, hash_indices, counts = _count_term_hashes(column)
    order = np.argsort(hashes)
    vocab_indices = np.empty(len(hashes), np.int32)
    vocab_indices[order] = vocabulary.searchsorted(hashes[order])
    if len(vocabulary):
        vocab_indices[vocabulary.take(vocab_indices, mode="clip") != hashes] = len(
            vocabulary
        )
    keep_mask = ((vocab_indices < len(vocabulary)) | (hashes % 2 == 0))[hash_indices]
    lengths = np.bincount(doc_indices[keep_mask], minlength=len(column))
    return (
        lengths,
        vocab_indices[hash_indices[keep_mask]],
        counts[keep_mask].astype(np.int32),
    )


def _words(column: pa.Array) -> tuple[Texts, np.ndarray, np.ndarray]:
    """Return the lowercased texts and the starts and lengths of their alphanumeric tokens."""
    texts = Texts.of(pc.utf8_lower(column))
    data = texts.data
    is_word_byte = (data >= 128) | (data - ord("a") < 26) | (data - ord("0") < 10)
    # In UTF-8, Latin-1 punctuation starts with C2, and typographic marks and symbols with E2.
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        punct_starts = np.flatnonzero(data == lead_byte)
        is_word_byte[
            arrays.expand_ranges(punct_starts, np.full(len(punct_starts), width))
        ] = False
    return texts, *texts.runs(is_word_byte)


def _count_term_hashes(
    column: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Count (text, term) pairs; return document indices, distinct hashes, hash indices and counts."""
    texts, starts, lengths = _words(column)
    doc_indices = texts.owners(starts)
    has_stem = lengths > _STEM_BYTES
    word_hashes = arrays.span_hashes(texts.data, starts, lengths) << 1
    stem_hashes = (
        arrays.span_hashes(
            texts.data, starts[has_stem], np.full(has_stem.sum(), _STEM_BYTES)
        )
        | 1
    )
    encoded = pa.array(
        np.concatenate([word_hashes, stem_hashes]).view(np.int64)
    ).dictionary_encode()
    doc_indices = np.concatenate([doc_indices, doc_indices[has_stem]])
    doc_indices, hash_indices, counts = arrays.count_pairs(
        doc_indices, encoded.indices.to_numpy()
    )
    return doc_indices, encoded.dictionary.to_numpy(), hash_indices, counts
