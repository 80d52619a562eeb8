"""Exact substring deduplication using a depth-limited suffix array.

Two suffixes with the same first ``window`` bytes start the same window, so an MSD radix sort that
stops at that depth groups exactly the duplicate windows.

Suffixes are partitioned into buckets by their *anchor* (minimizer): the half-window substring with
the smallest hash. Equal windows have the same anchor, so they land in the same bucket. Adjacent
suffixes usually share an anchor, so they are shuffled as one contiguous piece of text. A suffix
whose anchor is unique in the corpus has no duplicate, so it skips the shuffle entirely. Hashes are
used only for partitioning; equality is decided by comparing bytes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.llm.support import arrays
from tenantlens.llm.support.arrays import Texts
from tenantlens.llm.support.blocks import (
    MAX_COUNT,
    Block,
    BlockStore,
    bucket_count,
    bucket_runs,
    unpack_totals,
)
from tenantlens.llm.support.frames import Batches, map_groups, materialize

_MAX_ID = np.iinfo(np.int64).max
# Positions processed per chunk, sized to fit in the CPU cache.
_STRIDE = 2**15
_MESSAGE_BYTES = 2**20


class _Pieces(NamedTuple):
    """Runs of consecutive suffixes: start offset, suffix count, partition key and document id."""

    starts: np.ndarray
    suffixes: np.ndarray
    routes: np.ndarray
    ids: np.ndarray

    def take(self, selection: np.ndarray | slice) -> "_Pieces":
        return _Pieces(*(column[selection] for column in self))


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    crowded_from: int = 20_000,
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row: its id, ``n_bytes``, the maximal ``removed`` spans as ``start``
    and ``length``, and the ``kept`` bytes, which may begin or end mid-character. Windows never
    cross documents and are matched against the original input, not the deduplicated text. To avoid
    bucket skew from common passages, suffixes whose anchor occurs at least ``crowded_from`` times
    are partitioned by their full window instead; this does not change the result.

    Null texts are treated as empty, and texts are never truncated. Ids must be integers. Rows with
    the same id, including duplicate rows, are not deduplicated against each other, and null ids
    sort last. Other columns are ignored, and empty input produces an empty result.
    """
    if window < 1 or not 2 <= crowded_from <= MAX_COUNT:
        raise ValueError(
            f"The window must be positive, and crowded_from within 2..{MAX_COUNT}."
        )
    blocks = BlockStore(docs, id_col, text_col)
    suffixes_per_piece = (window - _anchor_bytes(window) + 2) / 2

    def count_anchors(block: Block) -> tuple[np.ndarray, np.ndarray]:
        pieces = _split_by_anchor(block, window)
        keys, key_indices = np.unique(pieces.routes, return_inverse=True)
        return keys, np.bincount(
            key_indices, 1 + (pieces.suffixes - 1) // window, len(keys)
        )

    totals_df = blocks.count_keys(count_anchors, suffixes_per_piece)
    n_candidates = totals_df.agg(F.sum("repeats")).first()[0] or 0
    n_buckets = bucket_count(docs.sparkSession, 2 * n_candidates * suffixes_per_piece)

    def emit_candidates(block: Block, responses: pa.Table) -> Batches:
        pieces, _ = _find_candidate_suffixes(
            block, unpack_totals(responses), window, crowded_from
        )
        return _build_shuffle_messages(block, pieces, window, n_buckets)

    def flag_duplicates(messages: pa.Table) -> pa.Table:
        return _flag_duplicate_suffixes(messages, window)

    def remove_duplicates(block: Block, responses: pa.Table) -> Batches:
        pieces, (hot_suffixes, representatives, is_local_duplicate) = (
            _find_candidate_suffixes(
                block, unpack_totals(responses), window, crowded_from
            )
        )
        flag_rows = responses.filter(responses["repeated"].is_valid()).sort_by(
            "first_piece"
        )
        is_duplicate = np.zeros(len(block.texts.data), bool)
        flags, _ = arrays.unpack_binary(flag_rows["repeated"], bool)
        is_duplicate[arrays.expand_ranges(pieces.starts, pieces.suffixes)] = flags
        is_duplicate[hot_suffixes] = is_duplicate[representatives] | is_local_duplicate
        yield _remove_duplicate_windows(block, is_duplicate, window)

    schema = "block long, bucket long, first_piece long, data binary, suffixes binary, ids binary"
    candidates_df = blocks.answered(totals_df, emit_candidates, schema)
    schema = "block long, first_piece long, repeated binary"
    flags_df = materialize(map_groups(candidates_df, "bucket", flag_duplicates, schema))
    responses_df = totals_df.unionByName(flags_df, allowMissingColumns=True)
    schema = "id long, n_bytes long, removed array<struct<start: long, length: long>>, kept binary"
    return blocks.answered(responses_df, remove_duplicates, schema).withColumnRenamed(
        "id", id_col
    )


def sort_suffixes(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[
    np.ndarray,
    np.ndarray,
]:
    """Sort suffixes by their first ``depth`` bytes; return the order and a mask of group starts.

    Each radix pass reads the next digit of the suffixes that are still tied, and sorts only the
    groups in which it differs. A digit is as many bytes as fit in 64 bits alongside the group id.
    """
    words = arrays.sliding_uint64(data)
    order = np.arange(len(starts))
    is_group_start = np.zeros(len(starts) + 1, bool)
    is_group_start[[0, -1]] = True
    tied, offset = np.arange(len(starts)), 0
    while offset < depth and len(tied):
        groups = np.cumsum(is_group_start[tied]) - 1
        width = min((64 - int(groups[-1]).bit_length()) // 8, depth - offset)
        digits = words[starts[order[tied]] + offset].byteswap() >> np.uint64(
            64 - 8 * width
        )

        needs_split = np.zeros(groups[-1] + 1, bool)
        needs_split[groups[arrays.is_run_start(digits) & ~is_group_start[tied]]] = True
        to_sort = np.flatnonzero(needs_split[groups])
        keys = (
            groups[to_sort].astype(np.uint64) << np.uint64(8 * width % 64)
            | digits[to_sort]
        )
        key_order = np.argsort(keys)
        positions = tied[to_sort]
        order[positions] = order[positions[key_order]]
        is_group_start[positions] = arrays.is_run_start(keys[key_order])

        tied = tied[~(is_group_start[tied] & is_group_start[tied + 1])]
        offset += width
    return order, is_group_start[:-1]


def _min_id_per_group(
    order: np.ndarray, is_group_start: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Return the minimum document id in each suffix's group."""
    group_starts = np.flatnonzero(is_group_start)
    min_ids = np.empty_like(ids)
    group_sizes = np.diff(group_starts, append=len(ids))
    min_ids[order] = np.repeat(
        np.minimum.reduceat(ids[order], group_starts), group_sizes
    )
    return min_ids


def _anchor_bytes(window: int) -> int:
    return min(max(window // 2, 1), 24)


def _minimizer_hashes(words: np.ndarray, n_windows: int, window: int) -> np.ndarray:
    """Return the anchor hash for each of the first ``n_windows`` windows."""
    anchor_length = _anchor_bytes(window)
    n_candidates = window - anchor_length + 1
    words = np.ascontiguousarray(words[: n_windows + window])
    hashes = np.full(n_windows + n_candidates - 1, arrays.GOLDEN_RATIO_64)
    for offset in range(0, anchor_length, 8):
        hashes += arrays.low_bytes(
            words[offset : offset + len(hashes)], anchor_length - offset
        )
        hashes *= arrays.GOLDEN_RATIO_64
        hashes ^= hashes >> 32
    n_covered = 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes


def _split_by_anchor(block: Block, window: int) -> _Pieces:
    """Split a block's suffixes of at least ``window`` bytes into runs that share an anchor."""
    data, offsets = block.texts
    tail_starts = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[tail_starts] = True

    words = arrays.sliding_uint64(data)
    n_windows = max(len(data) - window + 1, 0)
    starts = [np.empty(0, np.int64)]
    keys = [np.empty(0, np.uint64)]
    for chunk_start in range(0, n_windows, _STRIDE):
        hashes = _minimizer_hashes(
            words[chunk_start:], min(_STRIDE, n_windows - chunk_start), window
        )
        is_new_anchor = arrays.is_run_start(hashes)
        if chunk_start:
            is_new_anchor[0] = (
                hashes[0] != _minimizer_hashes(words[chunk_start - 1 :], 1, window)[0]
            )
        run_starts = np.flatnonzero(
            is_new_anchor | is_boundary[chunk_start : chunk_start + len(hashes)]
        )
        starts.append(chunk_start + run_starts)
        keys.append(arrays.mixed(hashes[run_starts]))

    starts = np.concatenate(starts)
    doc_indices = block.texts.owners(starts)
    ids = block.ids.fill_null(_MAX_ID).to_numpy()[doc_indices]
    pieces = _Pieces(
        starts, np.diff(starts, append=n_windows), np.concatenate(keys), ids
    )
    return pieces.take(starts < tail_starts[doc_indices])


def _find_candidate_suffixes(
    block: Block, totals: np.ndarray, window: int, crowded_from: int
) -> tuple[_Pieces, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return a block's pieces to shuffle, sorted by partition key, and its hot-anchor suffixes.

    Hot-anchor suffixes are deduplicated within the block first, and only one representative with
    the minimum id is shuffled per group. Each is returned with its representative's offset and a
    flag indicating whether the representative has a smaller id.
    """
    data = block.texts.data
    pieces = _split_by_anchor(block, window)
    anchor_counts = totals[np.unique(pieces.routes, return_inverse=True)[1]]
    regular_pieces = pieces.take((anchor_counts > 1) & (anchor_counts < crowded_from))
    hot_pieces = pieces.take(anchor_counts >= crowded_from)

    suffixes = arrays.expand_ranges(hot_pieces.starts, hot_pieces.suffixes)
    ids = np.repeat(hot_pieces.ids, hot_pieces.suffixes)
    order, is_group_start = sort_suffixes(data, suffixes, window)
    is_local_duplicate = (_min_id_per_group(order, is_group_start, ids) < ids)[order]
    suffixes = suffixes[order]
    ids = ids[order]
    groups = np.cumsum(is_group_start) - 1
    selected = np.flatnonzero(~is_local_duplicate)[
        arrays.is_run_start(groups[~is_local_duplicate])
    ]
    keys = arrays.span_hashes(data, suffixes[selected], np.full(len(selected), window))
    representatives = _Pieces(
        suffixes[selected], np.ones_like(selected), keys, ids[selected]
    )

    candidates = _Pieces(*map(np.concatenate, zip(regular_pieces, representatives)))
    candidates = candidates.take(np.argsort(candidates.routes, kind="stable"))
    return candidates, (suffixes, representatives.starts[groups], is_local_duplicate)


def _build_shuffle_messages(
    block: Block, pieces: _Pieces, window: int, n_buckets: int
) -> Batches:
    for chunk in arrays.slice_by_size(pieces.suffixes + window - 1, _MESSAGE_BYTES):
        chunk_pieces = pieces.take(chunk)
        lengths = chunk_pieces.suffixes + window - 1
        bucket_ids, offsets = bucket_runs(chunk_pieces.routes, n_buckets)
        data = block.texts.data[arrays.expand_ranges(chunk_pieces.starts, lengths)]
        yield pa.record_batch(
            {
                "block": np.full(len(bucket_ids), block.number),
                "bucket": bucket_ids,
                "first_piece": chunk.start + offsets[:-1],
                "data": arrays.pack_binary(
                    data, arrays.lengths_to_offsets(lengths)[offsets]
                ),
                "suffixes": arrays.pack_binary(
                    chunk_pieces.suffixes.astype(np.int32), offsets
                ),
                "ids": arrays.pack_binary(chunk_pieces.ids, offsets),
            }
        )


def _flag_duplicate_suffixes(messages: pa.Table, window: int) -> pa.Table:
    """Flag each suffix in a bucket whose window also occurs in a document with a smaller id."""
    counts, offsets = arrays.unpack_binary(messages["suffixes"], np.int32)
    ids, _ = arrays.unpack_binary(messages["ids"], np.int64)
    pieces = arrays.pack_binary(
        Texts.of(messages["data"]).data, arrays.lengths_to_offsets(counts + window - 1)
    )

    # Copies of a passage produce identical pieces; deduplicate them to sort their suffixes once.
    encoded = pieces.dictionary_encode()
    distinct = Texts.of(encoded.dictionary)
    piece_indices = encoded.indices.to_numpy()
    piece_min_ids = np.full(distinct.n_texts, _MAX_ID)
    np.minimum.at(piece_min_ids, piece_indices, ids)
    distinct_counts = np.diff(distinct.offsets) - window + 1

    suffixes = arrays.expand_ranges(distinct.offsets[:-1], distinct_counts)
    order, is_group_start = sort_suffixes(distinct.data, suffixes, window)
    min_ids = _min_id_per_group(
        order, is_group_start, np.repeat(piece_min_ids, distinct_counts)
    )
    min_ids = min_ids[
        arrays.expand_ranges(
            arrays.lengths_to_offsets(distinct_counts)[piece_indices], counts
        )
    ]
    is_duplicate = min_ids < np.repeat(ids, counts)
    return pa.table(
        {
            "block": messages["block"],
            "first_piece": messages["first_piece"],
            "repeated": arrays.pack_binary(
                is_duplicate.view(np.uint8), arrays.lengths_to_offsets(counts)[offsets]
            ),
        }
    )


def _remove_duplicate_windows(
    block: Block, is_duplicate: np.ndarray, window: int
) -> pa.RecordBatch:
    """Build a block's output rows, removing the window that starts at each flagged position."""
    texts = block.texts
    starts, counts = texts.runs(is_duplicate)
    deltas = np.zeros(len(is_duplicate) + 1, np.int32)
    deltas[starts] = 1
    deltas[starts + counts + window - 1] -= 1
    is_removed = np.cumsum(deltas[:-1], dtype=np.int32) > 0

    starts, lengths = texts.runs(is_removed)
    span_offsets = np.searchsorted(starts, texts.offsets)
    spans = pa.StructArray.from_arrays(
        [starts - texts.offsets[texts.owners(starts)], lengths], ["start", "length"]
    )
    kept_offsets = texts.offsets - arrays.lengths_to_offsets(lengths)[span_offsets]
    return pa.record_batch(
        {
            "id": block.ids,
            "n_bytes": np.diff(texts.offsets),
            "removed": arrays.to_list_array(spans, span_offsets),
            "kept": arrays.pack_binary(texts.data[~is_removed], kept_offsets),
        }
    )
