"""Block-max inverted index for exact top-k dot product search without scanning every posting.

Rows are partitioned into blocks. The short posting lists of rare terms are always scanned. Each
common term stores its maximum weight per block. Summing these over a query's terms and adding the
block's highest rare-term score gives an upper bound on every score in the block. Blocks are scanned
in descending order of bound and pruned if the bound is below the current top-k threshold (Ding and
Suel, 2011).

Similar queries are batched, so scoring a block takes one matrix multiplication per batch.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tenantlens.llm.support import arrays

# Compare scores as fixed-point integers so that floating-point summation order cannot break ties.
_SCORE_SCALE = 10**9
_ROW_BITS = 24
_MAX_ROW_INDEX = 2**_ROW_BITS - 1
# Cost of reading one posting, in matrix multiplication cells. A term is common in a block if a
# dense row is cheaper than its postings, assuming it is as frequent in queries as in indexed rows.
_CELLS_PER_POSTING = 150
_SCORES_PER_BATCH = 2**22
# Number of postings and scores that fit in the CPU cache.
_CACHE_SIZE = 150_000
# Number of postings fetched at a time. Posting lists are zero-padded to a multiple of this.
_BUNDLE_SIZE = 4


class SparseRows(NamedTuple):
    """CSR matrix: row ``i`` holds the ``terms`` and ``values`` at ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, row_indices: np.ndarray, terms: np.ndarray, values: np.ndarray, n_rows: int
    ) -> "SparseRows":
        """Build from coordinate (COO) entries sorted by row index."""
        return cls(row_indices.searchsorted(np.arange(n_rows + 1)), terms, values)

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_rows, dtype=np.int32), self.lengths)

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        entries = arrays.expand_ranges(starts, lengths)
        return SparseRows(
            arrays.lengths_to_offsets(lengths),
            self.terms[entries],
            self.values[entries],
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by row. Expects one value per stored entry."""
        totals = np.zeros(self.n_rows, values.dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(values, self.offsets[:-1][non_empty])
        return totals


class _Block(NamedTuple):
    """A block's dense ``weights`` matrix of common ``terms`` by row ids (``numbers``)."""

    numbers: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """Index of up to 16 million sparse rows with non-negative weights and scores below 500.

    ``row_subset`` selects the rows to index (default: all). ``weight_fn`` converts their values to
    weights one block at a time, so peak memory during the build stays close to the index size.
    """

    def __init__(
        self,
        rows: SparseRows,
        row_subset: np.ndarray | None = None,
        weight_fn: Callable[[SparseRows], SparseRows] = lambda rows: rows,
        block_rows: int = 512,
    ):
        if rows.n_rows > _MAX_ROW_INDEX:
            raise ValueError(f"An index holds at most {_MAX_ROW_INDEX} rows.")
        order = _cluster_similar_rows(
            rows,
            np.arange(rows.n_rows) if row_subset is None else row_subset,
            block_rows,
        )
        row_ids_by_block = [
            order[start : start + block_rows]
            for start in range(0, len(order), block_rows)
        ]
        # Reserve the next term id for out-of-vocabulary terms.
        self._unknown = rows.terms.max(initial=-1) + 1
        self._block_rows = block_rows
        # Each posting is a float64 weight with its row position packed into the low bits.
        self._place_mask = 2 ** rows.n_rows.bit_length() - 1

        common_terms, posting_counts = self._common_and_rare(rows, row_ids_by_block)
        self._offsets = arrays.lengths_to_offsets(-(-posting_counts // _BUNDLE_SIZE))
        self._bundles = np.zeros((self._offsets[-1], _BUNDLE_SIZE), np.int64)
        self._blocks, write_offsets = [], _BUNDLE_SIZE * self._offsets
        for row_ids, terms in zip(row_ids_by_block, common_terms):
            self._add_block(
                weight_fn(rows.take(row_ids)), row_ids, terms, write_offsets
            )

        common_vocab = np.unique(np.concatenate([rows.terms[:0], *common_terms]))
        self._lines = np.zeros(self._unknown + 1, np.int32)
        self._lines[common_vocab] = np.arange(len(common_vocab)) + 1
        self._maxima = np.zeros((len(common_vocab) + 1, len(self._blocks)))
        for maxima, block in zip(self._maxima.T, self._blocks):
            maxima[self._lines[block.terms]] = block.weights.max(axis=1)
        self.blocks_read = self.blocks_skipped = 0

    def nearest(
        self, queries: SparseRows, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, row ids and scores for each query's top ``k`` positive scores.

        Each query's results are sorted by descending score, with ties broken by lowest row id.
        """
        # Each hit is packed into one integer that sorts by score, then by row.
        hits = np.zeros((queries.n_rows, k), np.int64)
        if self._blocks:
            terms = np.minimum(queries.terms, self._unknown)
            queries = SparseRows(queries.offsets, terms, queries.values * _SCORE_SCALE)
            batch_size = (
                _SCORES_PER_BATCH
                // (len(self._blocks) * self._block_rows + len(self._maxima))
                + 1
            )
            order = _cluster_similar_rows(
                queries, np.arange(queries.n_rows), batch_size
            )
            score_buffer = np.empty(
                (min(batch_size, len(order)), len(self._blocks), self._block_rows)
            )
            for batch in (
                order[start : start + batch_size]
                for start in range(0, len(order), batch_size)
            ):
                hits[batch] = self._hits(
                    queries.take(batch), k, score_buffer[: len(batch)]
                )

        hits = np.sort(hits, axis=1)[:, ::-1]
        is_match = hits > _MAX_ROW_INDEX
        row_ids = _MAX_ROW_INDEX - (hits[is_match] & _MAX_ROW_INDEX)
        return (
            np.nonzero(is_match)[0],
            row_ids,
            (hits[is_match] >> _ROW_BITS) / _SCORE_SCALE,
        )

    def _hits(
        self, queries: SparseRows, k: int, partial_scores: np.ndarray
    ) -> np.ndarray:
        query_weights = np.zeros((queries.n_rows, len(self._maxima)))
        query_weights[queries.owners, self._lines[queries.terms]] = queries.values
        upper_bounds = (
            self._read_rare_terms(queries, partial_scores)
            + query_weights @ self._maxima
        )

        hits = np.zeros((queries.n_rows, k), np.int64)
        for block_idx in np.argsort(-upper_bounds.sum(axis=0)):
            block = self._blocks[block_idx]
            upper_bound = upper_bounds[:, block_idx]
            active_queries = np.flatnonzero(
                (upper_bound > 0) & (upper_bound + 1 >= hits[:, 0] >> _ROW_BITS)
            )
            scores = (
                query_weights[active_queries].take(self._lines[block.terms], axis=1)
                @ block.weights
            )
            scores += partial_scores[active_queries, block_idx, : len(block.numbers)]
            _merge_top_k(hits, active_queries, scores, block.numbers)
            self.blocks_read += len(active_queries)
            self.blocks_skipped += queries.n_rows - len(active_queries)
        return hits

    def _read_rare_terms(
        self, queries: SparseRows, partial_scores: np.ndarray
    ) -> np.ndarray:
        """Write rare-term scores to ``partial_scores[query, block, row]``; return block maxima."""
        starts = self._offsets[queries.terms]
        block_maxima = np.empty(partial_scores.shape[:2])
        bundle_counts = self._offsets[queries.terms + 1] - starts
        posting_counts = _BUNDLE_SIZE * queries.sums(bundle_counts)
        scores_per_query = partial_scores[0].size
        for batch in arrays.slice_by_size(
            posting_counts + scores_per_query, _CACHE_SIZE
        ):
            entries = slice(queries.offsets[batch.start], queries.offsets[batch.stop])
            bundle_ids = arrays.expand_ranges(starts[entries], bundle_counts[entries])
            postings = self._bundles.take(bundle_ids, axis=0).ravel()
            positions = postings & self._place_mask
            postings -= positions
            products = postings.view(float)
            products *= np.repeat(
                queries.values[entries], _BUNDLE_SIZE * bundle_counts[entries]
            )
            offsets = arrays.lengths_to_offsets(posting_counts[batch]).tolist()
            for scores, maxima, start, end in zip(
                partial_scores[batch], block_maxima[batch], offsets, offsets[1:]
            ):
                scores.fill(0)
                np.add.at(scores.ravel(), positions[start:end], products[start:end])
                scores.max(axis=1, out=maxima)
        return block_maxima

    def _common_and_rare(
        self, rows: SparseRows, row_ids_by_block: list[np.ndarray]
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each block's common terms, and each term's posting count where it is rare."""
        doc_freq, posting_counts = np.zeros((2, self._unknown + 1), np.int64)
        np.add.at(doc_freq, rows.terms, 1)
        common_terms = []
        for row_ids in row_ids_by_block:
            terms, counts = np.unique(rows.take(row_ids).terms, return_counts=True)
            is_common = (
                counts * doc_freq[terms] * _CELLS_PER_POSTING
                > len(row_ids) * rows.n_rows
            )
            common_terms.append(terms[is_common])
            posting_counts[terms] += counts * ~is_common
        return common_terms, posting_counts

    def _add_block(
        self,
        rows: SparseRows,
        row_ids: np.ndarray,
        common_terms: np.ndarray,
        write_offsets: np.ndarray,
    ) -> None:
        """Store a block's common terms densely and append rare-term postings at ``write_offsets``."""
        row_indices = rows.owners
        weight_bits = rows.values.view(np.int64) & ~self._place_mask
        is_common = np.isin(rows.terms, common_terms, kind="table")
        weights = np.zeros((len(common_terms), len(row_ids)), np.int64)
        weights[
            common_terms.searchsorted(rows.terms[is_common]), row_indices[is_common]
        ] = weight_bits[is_common]

        terms, entries, _ = arrays.count_pairs(
            rows.terms[~is_common], np.flatnonzero(~is_common)
        )
        positions = len(self._blocks) * self._block_rows + row_indices[entries]
        ranks = np.arange(len(terms)) - terms.searchsorted(terms)
        self._bundles.put(
            write_offsets[terms] + ranks, weight_bits[entries] | positions
        )
        np.add.at(write_offsets, terms, 1)
        self._blocks.append(_Block(row_ids, common_terms, weights.view(float)))


def _merge_top_k(
    hits: np.ndarray, query_ids: np.ndarray, scores: np.ndarray, rows: np.ndarray
) -> None:
    """Merge ``scores`` into the given queries' top-k ``hits`` in place, keeping the lowest first."""
    can_improve = scores.max(axis=1) + 1 >= hits[query_ids, 0] >> _ROW_BITS
    candidates = np.empty((can_improve.sum(), len(rows) + hits.shape[1]), np.int64)
    new_hits = candidates[:, : len(rows)]
    top_k = candidates[:, len(rows) :]
    np.rint(
        scores if can_improve.all() else scores[can_improve],
        out=new_hits,
        casting="unsafe",
    )
    new_hits <<= _ROW_BITS
    new_hits |= _MAX_ROW_INDEX - rows
    top_k[:] = hits[query_ids[can_improve]]
    candidates.partition(len(rows), axis=1)
    hits[query_ids[can_improve]] = top_k


def _cluster_similar_rows(
    rows: SparseRows, row_ids: np.ndarray, block_rows: int
) -> np.ndarray:
    """Order non-empty rows by repeatedly bisecting on a term found in about half of each group."""
    clusters = []
    stack = [row_ids[rows.lengths[row_ids] > 0]]
    leaf_size = block_rows // 2 + 1
    while stack:
        group = stack.pop()
        has_term = np.zeros(len(group), bool)
        if len(group) > leaf_size:
            sample = rows.take(group[:: len(group) // leaf_size])
            terms, counts = np.unique(sample.terms, return_counts=True)
            split_term = terms[np.abs(2 * counts - sample.n_rows).argmin()]
            matching_rows = (
                rows.offsets.searchsorted(
                    np.flatnonzero(rows.terms == split_term), "right"
                )
                - 1
            )
            has_term = np.isin(group, matching_rows)
        if 0.1 * len(group) < has_term.sum() < 0.9 * len(group):
            stack += [group[~has_term], group[has_term]]
        else:
            clusters.append(group)
    return np.concatenate(clusters)
