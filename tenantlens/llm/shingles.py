"""Word shingle sets, sorted by ascending document frequency, for adaptive prefix filtering.

If two sets meet the minimum overlap, their first ``m`` common tokens lie within the first
``size - minimum overlap + m`` tokens of each set. A longer prefix costs more to compare, but
requiring ``m`` matches leaves fewer candidate pairs to verify. Each set uses the ``m`` with the
lowest estimated cost (Wang, Li and Feng, 2012).
"""

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tenantlens.llm.support import arrays
from tenantlens.llm.support.arrays import Texts
from tenantlens.llm.support.blocks import Block, BlockStore, unpack_totals
from tenantlens.llm.support.frames import Batches

_BYTES_PER_WORD = 6
_SCHEMA = (
    "id long, row_key binary, size long, fingerprint binary, matches long,"
    " prefix array<long>, shared array<long>"
)


class _Shingles(NamedTuple):
    """Sorted distinct ``hashes``, with pairs of text index (``owners``) and hash index (``which``)."""

    hashes: np.ndarray
    owners: np.ndarray
    which: np.ndarray


def build_shingle_sets(
    blocks: BlockStore, n_words: int, threshold_percent: int, max_matches: int
) -> DataFrame:
    """Return each document's ``id``, ``row_key`` and the ``size`` of its 64-bit shingle hash set.

    A shingle unique to one document cannot be in an intersection. If a document has too many of
    these to reach ``threshold_percent``, its ``fingerprint`` is null. Otherwise ``fingerprint`` is
    a digest of the set, ``shared`` lists the non-unique shingles from rarest to most common, and
    ``prefix`` is the start of that list, which must have at least ``matches`` shingles in common
    with a candidate's prefix.
    """

    def count_doc_frequencies(block: Block) -> tuple[np.ndarray, np.ndarray]:
        shingles = _extract_shingles(block.texts, n_words)
        return shingles.hashes, np.bincount(shingles.which)

    def build_batches(block: Block, packed_totals: pa.Table) -> Batches:
        shingles = _extract_shingles(block.texts, n_words)
        yield _build_shingle_batch(
            block,
            shingles,
            unpack_totals(packed_totals),
            threshold_percent,
            max_matches,
        )

    return blocks.answered(
        blocks.count_keys(count_doc_frequencies, _BYTES_PER_WORD),
        build_batches,
        _SCHEMA,
    )


def choose_min_prefix_matches(
    frequencies: np.ndarray, least_overlap: int, max_matches: int
) -> int:
    """Choose the cheapest number of required prefix matches, given ascending token frequencies.

    Filtering costs one step per hit, i.e. per occurrence of a prefix token in another document. At
    most one in ``m`` hits can produce a candidate, whose verification costs one step per token.
    """
    matches = np.arange(1, min(max_matches, least_overlap) + 1)
    prefix_hits = np.cumsum(frequencies - 1.0)[
        len(frequencies) - least_overlap + matches - 1
    ]
    return int(
        matches[np.argmin(prefix_hits + len(frequencies) * prefix_hits / matches)]
    )


def _extract_shingles(texts: Texts, n_words: int) -> _Shingles:
    starts, lengths = texts.runs(~arrays.is_space(texts.data))
    word_hashes = arrays.span_hashes(arrays.ascii_lower(texts.data), starts, lengths)
    ngrams, text_indices = arrays.ngram_hashes(
        word_hashes, texts.owners(starts), n_words
    )
    hashes, hash_indices = np.unique(ngrams, return_inverse=True)
    return _Shingles(hashes, *arrays.count_pairs(text_indices, hash_indices)[:2])


def _build_shingle_batch(
    block: Block,
    shingles: _Shingles,
    doc_frequencies: np.ndarray,
    threshold_percent: int,
    max_matches: int,
) -> pa.RecordBatch:
    n_texts = block.texts.n_texts
    hashes = shingles.hashes[shingles.which].view(np.int64)
    frequencies = doc_frequencies[shingles.which]
    sizes = np.bincount(shingles.owners, minlength=n_texts)
    n_shared = np.bincount(shingles.owners[frequencies > 1], minlength=n_texts)
    min_overlaps = (threshold_percent * sizes + 99) // 100
    offsets = arrays.lengths_to_offsets(sizes)

    fingerprints, matches, prefixes, shared = ([None] * n_texts for _ in range(4))
    for i in np.flatnonzero((sizes > 0) & (n_shared >= min_overlaps)):
        doc_slice = slice(offsets[i], offsets[i + 1])
        order = np.argsort(frequencies[doc_slice], kind="stable")[-n_shared[i] :]
        fingerprints[i] = hashlib.blake2b(hashes[doc_slice], digest_size=16).digest()
        matches[i] = choose_min_prefix_matches(
            frequencies[doc_slice][order], min_overlaps[i], max_matches
        )
        shared[i] = hashes[doc_slice][order]
        prefixes[i] = shared[i][: n_shared[i] - min_overlaps[i] + matches[i]]
    return pa.record_batch(
        {
            "id": block.ids,
            "row_key": block.row_keys,
            "size": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "matches": pa.array(matches, pa.int64()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "shared": pa.array(shared, pa.list_(pa.int64())),
        }
    )
