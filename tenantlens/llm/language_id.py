"""Language identification for multilingual documents (Lui et al., 2014).

Each document is modelled as a mixture of languages, with every word drawn from one of them. A
smoothed character n-gram model gives each word's likelihood per language. Expectation-maximisation
(EM) estimates the mixture weights over all languages. Languages are then selected greedily by
descending weight, as long as each improves the log-likelihood by more than a penalty that grows
with the logarithm of the document length.

Training counts the n-grams of all labelled documents in a fixed-size hash table. Each task emits
its counts once, and scoring requires no shuffle.
"""

import sys
import unicodedata
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tenantlens.llm.support import arrays
from tenantlens.llm.support.arrays import Texts
from tenantlens.llm.support.frames import Batches, map_batches, text_or_empty

UNDETERMINED = "und"

# Pseudo-count given to the next lower-order n-gram estimate when smoothing.
_SMOOTHING = 4.0
# Cap on a word's likelihood ratio between any two languages, since it may be a name or a loanword.
_MAX_WORD_ODDS = 1e4
_MAX_EM_STEPS = 50
_EM_TOLERANCE = 1e-3
# Documents are processed in groups of about this many cells (distinct words times languages).
_GROUP_CELLS = 2**17
_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageIdConfig:
    """Settings for the model size and the sensitivity to additional languages in a document.

    Attributes:
        max_order: Maximum n-gram length in characters; both word boundaries count as characters.
        buckets: Number of n-gram hash buckets per language.
        max_languages: Maximum number of distinct labels allowed, which bounds the model size.
        penalty: Log-likelihood gain required to select an additional language, as a multiple of
            ``log(1 + word count)``.
    """

    max_order: int = 4
    buckets: int = 2**18
    max_languages: int = 256
    penalty: float = 4.0


class LanguageModel(NamedTuple):
    """Language labels, most frequent first, and their n-gram counts per hash bucket."""

    languages: list[str]
    counts: np.ndarray
    settings: LanguageIdConfig


class _Bags(NamedTuple):
    """Bags of words: word ``counts``, per-language ``likelihoods`` and vocabulary ``sizes``."""

    likelihoods: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        starts = arrays.lengths_to_offsets(self.sizes)[:-1]
        return np.add.reduceat(word_values * self.counts, starts, axis=-1)

    def take(self, doc_mask: np.ndarray) -> "_Bags":
        word_idx = np.flatnonzero(np.repeat(doc_mask, self.sizes))
        return _Bags(
            self.likelihoods.take(word_idx, axis=1),
            self.counts[word_idx],
            self.sizes[doc_mask],
        )

    def mixed(self, shares: np.ndarray) -> np.ndarray:
        return np.einsum(
            "lw,lw->w", np.repeat(shares, self.sizes, axis=1), self.likelihoods
        )


def train_language_model(
    docs: DataFrame,
    settings: LanguageIdConfig = LanguageIdConfig(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a character n-gram model on the full text of every row with a non-null language.

    Null text is treated as empty, and duplicate rows are counted each time. Other columns are
    ignored. If there are no labelled rows, the model has no languages.
    """
    labelled_df = docs.select(
        col(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    ).dropna()
    lang_counts_df = labelled_df.groupBy("lang").count().orderBy(desc("count"), "lang")
    languages = [row.lang for row in lang_counts_df.take(settings.max_languages + 1)]
    if len(languages) > settings.max_languages:
        raise ValueError(
            f"{lang_col} has more than {settings.max_languages} different values."
        )

    def count_ngrams(batches: Batches) -> Batches:
        totals = np.zeros(len(languages) * settings.buckets, np.int64)
        char_classes = _build_char_class_table()
        for batch in batches:
            doc_lang_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            word_doc_idx, word_ids, vocab = _words(batch["text"], char_classes)
            lang_ids, word_ids, word_counts = arrays.count_pairs(
                doc_lang_ids[word_doc_idx], word_ids
            )
            word_idx, ngrams_by_order = _hash_char_ngrams(
                vocab.take(word_ids), settings
            )
            for buckets, in_word in ngrams_by_order:
                cell_idx = lang_ids[word_idx] * settings.buckets + buckets
                np.add.at(
                    totals,
                    cell_idx,
                    word_counts[word_idx] * (in_word & ~arrays.is_run_start(word_idx)),
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "uses": totals[totals > 0]}
        )

    cell_counts = (
        map_batches(labelled_df, count_ngrams, "cell long, uses long")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    counts = np.zeros((len(languages), settings.buckets), np.float32)
    counts.flat[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    return LanguageModel(languages, counts, settings)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``lang_pred``, ``score`` and detected ``languages`` for each input row.

    ``languages`` lists each selected ``lang`` with its ``share`` of the words, in descending order.
    ``lang_pred`` is the top language, and ``score`` is its share times the probability that the
    best-fitting language is among those selected. Only the text is used, and it is never truncated.

    The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model
    has no languages. Ties, such as for an unseen script, go to the more frequent language. Null and
    duplicate ids are passed through, other columns are ignored, and empty input gives empty output.
    """
    texts_df = docs.select(
        col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )

    def predict_batches(batches: Batches) -> Batches:
        char_classes = _build_char_class_table()
        for batch in batches:
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    **_predict_languages(batch["text"], model, char_classes),
                }
            )

    schema = f"id {texts_df.schema['id'].dataType.simpleString()}, {_RESULT_SCHEMA}"
    return map_batches(texts_df, predict_batches, schema).withColumnRenamed(
        "id", id_col
    )


def _predict_languages(
    texts: pa.Array, model: LanguageModel, char_classes: np.ndarray
) -> dict[str, pa.Array]:
    n_languages = len(model.languages)
    shares = np.zeros((len(texts), n_languages))
    confidence = np.zeros(len(texts))
    word_doc_idx, word_ids, vocab = _words(texts, char_classes)
    if n_languages and len(word_ids):
        likelihoods = _word_likelihoods(vocab, model)
        word_doc_idx, word_ids, counts = arrays.count_pairs(word_doc_idx, word_ids)
        doc_idx, sizes = np.unique_counts(word_doc_idx)
        offsets = arrays.lengths_to_offsets(sizes)
        for group in arrays.slice_by_size(sizes * n_languages, _GROUP_CELLS):
            word_slice = slice(offsets[group.start], offsets[group.stop])
            bags = _Bags(
                likelihoods.take(word_ids[word_slice], axis=1),
                counts[word_slice] * 1.0,
                sizes[group],
            )
            group_shares, confidence[doc_idx[group]] = _select_mixtures(
                bags, model.settings.penalty
            )
            shares[doc_idx[group]] = group_shares.T

    doc_idx, lang_ids = np.nonzero(shares)
    sort_order = np.lexsort((lang_ids, -shares[doc_idx, lang_ids], doc_idx))
    doc_idx = doc_idx[sort_order]
    lang_ids = lang_ids[sort_order]
    labels = pa.array([*model.languages, UNDETERMINED])
    top_lang_ids = np.full(len(texts), n_languages)
    top_lang_ids[doc_idx[arrays.is_run_start(doc_idx)]] = lang_ids[
        arrays.is_run_start(doc_idx)
    ]
    lang_shares = pa.StructArray.from_arrays(
        [labels.take(lang_ids), shares[doc_idx, lang_ids]], ["lang", "share"]
    )
    return {
        "lang_pred": labels.take(top_lang_ids),
        "score": pa.array(
            np.minimum(shares.max(axis=1, initial=0.0) * confidence, 1.0)
        ),
        "languages": arrays.to_list_array(
            lang_shares, doc_idx.searchsorted(np.arange(len(texts) + 1))
        ),
    }


def _select_mixtures(bags: _Bags, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's language shares and the probability its best language was selected."""
    all_languages = np.ones((len(bags.likelihoods), len(bags.sizes)), bool)
    full_shares, full_loglik = _fit_mixtures(bags, all_languages)
    ranks = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
    monolingual_loglik = bags.totals(np.log(bags.likelihoods))
    min_gain = penalty * np.log1p(bags.totals(1.0))

    shares = (ranks == 0) * 1.0
    best_loglik = (monolingual_loglik * (ranks == 0)).sum(axis=0)
    is_active = np.ones(len(bags.sizes), bool)
    for n_languages in range(2, len(ranks) + 1):
        # The full mixture's log-likelihood is an upper bound, so most documents stop immediately.
        is_active &= full_loglik - best_loglik > min_gain
        if not len(doc_idx := np.flatnonzero(is_active)):
            break
        candidate_shares, loglik = _fit_mixtures(
            bags.take(is_active), ranks[:, doc_idx] < n_languages
        )
        is_active[doc_idx] = accepted = (
            loglik - best_loglik[doc_idx] > min_gain[doc_idx]
        )
        shares[:, doc_idx[accepted]], best_loglik[doc_idx[accepted]] = (
            candidate_shares[:, accepted],
            loglik[accepted],
        )

    relative_likelihoods = np.exp(monolingual_loglik - monolingual_loglik.max(axis=0))
    return shares, (relative_likelihoods * (shares > 0)).sum(
        axis=0
    ) / relative_likelihoods.sum(axis=0)


def _fit_mixtures(bags: _Bags, lang_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the languages in ``lang_mask``; return each document's shares and log-likelihood.

    Convergence is checked per document, so results do not depend on the rest of the batch.
    """
    shares = lang_mask / lang_mask.sum(axis=0)
    doc_idx = np.arange(len(bags.sizes))
    active_bags = bags
    for _ in range(_MAX_EM_STEPS):
        prev_shares = shares[:, doc_idx]
        expected_counts = prev_shares * active_bags.totals(
            active_bags.likelihoods / active_bags.mixed(prev_shares)
        )
        shares[:, doc_idx] = new_shares = expected_counts / expected_counts.sum(axis=0)
        unconverged = np.abs(new_shares - prev_shares).max(axis=0) > _EM_TOLERANCE
        if not unconverged.any():
            break
        if not unconverged.all():
            doc_idx = doc_idx[unconverged]
            active_bags = active_bags.take(unconverged)
    return shares, bags.totals(np.log(bags.mixed(shares)))


def _word_likelihoods(vocab: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return likelihoods by language and word, relative to each word's most likely language."""
    word_idx, ((zero_order_buckets, _), *ngrams_by_order) = _hash_char_ngrams(
        vocab, model.settings
    )
    pooled_counts = model.counts.sum(axis=0)
    prior_probs = pooled_counts[ngrams_by_order[0][0]] / max(
        pooled_counts[zero_order_buckets[0]], 1
    )
    # A character unseen in training is uninformative, and so is the character after it.
    is_informative = (
        (prior_probs > 0)
        & (np.roll(prior_probs, 1) > 0)
        & ~arrays.is_run_start(word_idx)
    )

    loglik = np.zeros((len(model.languages), len(vocab)))
    for lang_loglik, counts in zip(loglik, model.counts):
        probs = prior_probs
        context_counts = counts[zero_order_buckets]
        for buckets, in_word in ngrams_by_order:
            ngram_counts = np.minimum(counts[buckets] * in_word, context_counts)
            probs = (ngram_counts + _SMOOTHING * probs) / (context_counts + _SMOOTHING)
            context_counts = np.roll(ngram_counts, 1)
        probs = np.maximum(probs, np.finfo(probs.dtype).tiny)
        lang_loglik += np.bincount(word_idx, np.log(probs) * is_informative)
    return np.maximum(np.exp(loglik - loglik.max(axis=0)), 1 / _MAX_WORD_ODDS)


def _hash_char_ngrams(
    words: pa.Array, settings: LanguageIdConfig
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Hash the n-grams of space-padded words. Return each character's word index and, for each
    order from 0, the bucket of the n-gram ending there and whether it lies within the word.
    """
    code_points, offsets = arrays.unpack_binary(words, np.uint32)
    padded = np.insert(code_points, np.repeat(offsets, 2)[1:-1], ord(" ")).astype(
        np.uint64
    )
    lengths = np.diff(offsets) + 2
    positions = arrays.expand_ranges(np.ones_like(lengths), lengths)
    hashes = np.zeros(len(padded), np.uint64)
    ngrams_by_order = []
    for order in range(settings.max_order + 1):
        ngrams_by_order.append(
            (
                ((hashes >> 32) * settings.buckets >> 32).view(np.int64),
                positions >= order,
            )
        )
        hashes = arrays.mixed(np.roll(hashes, 1) + padded)
    return np.repeat(np.arange(len(words)), lengths), ngrams_by_order


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table by code point: 2 for letters, 1 for combining marks, 0 otherwise."""
    char_classes = 2 * np.strings.isalpha(
        np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    )
    char_classes[
        [code for code in range(0x10000) if unicodedata.category(chr(code))[0] == "M"]
    ] = 1
    return char_classes.astype(np.uint8)


def _words(
    texts: pa.Array, char_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each word's document index and id, plus the vocabulary as lowercase code points."""
    lowercased = pc.utf8_lower(texts)
    code_points = np.frombuffer(
        Texts.of(lowercased).data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    utf32_texts = Texts(
        code_points, arrays.lengths_to_offsets(pc.utf8_length(lowercased).to_numpy())
    )
    classes = char_classes[code_points]
    starts, lengths = utf32_texts.runs(classes > 0)
    offsets = arrays.lengths_to_offsets(lengths)
    has_letter = np.maximum.reduceat(classes[classes > 0], offsets[:-1]) == 2
    words = (
        arrays.pack_binary(code_points[classes > 0], offsets)
        .filter(has_letter)
        .dictionary_encode()
    )
    return (
        utf32_texts.owners(starts[has_letter]),
        words.indices.to_numpy(),
        words.dictionary,
    )
