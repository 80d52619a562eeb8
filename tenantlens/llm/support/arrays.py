"""Vectorised byte, token and hash operations on a batch of texts within a task."""

import ctypes
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class Texts(NamedTuple):
    """Texts in a contiguous UTF-8 buffer; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the ascending byte ``positions``."""
        return np.repeat(
            np.arange(self.n_texts), np.diff(np.searchsorted(positions, self.offsets))
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return starts and lengths of maximal true runs in ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        return starts, np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving other bytes unchanged."""
    return data | (((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def count_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs of non-negative 31-bit integers and their counts."""
    pairs = np.sort(rows.astype(np.int64) << 32 | columns.astype(np.int64))
    run_starts = np.flatnonzero(is_run_start(pairs))
    distinct = pairs[run_starts]
    return distinct >> 32, distinct & 0xFFFFFFFF, np.diff(run_starts, append=len(pairs))


def slice_by_size(lengths: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices, each exceeding ``target_size`` by less than its last item."""
    starts = np.flatnonzero(
        is_run_start(lengths_to_offsets(lengths)[:-1] // target_size)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(lengths)])


def release_memory() -> None:
    """Release freed memory to the OS, since Python workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def low_bytes(words: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    """Keep only the lowest ``n_bytes`` bytes of each word from ``sliding_uint64``."""
    return words & _LOW_BYTE_MASKS[np.minimum(n_bytes, 8)]


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    words = sliding_uint64(data)
    hashes = (
        mixed(low_bytes(words[starts], lengths))
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        counts = (lengths[long_spans] - 1) // 8
        byte_offsets = 8 * expand_ranges(np.ones_like(counts), counts)
        tail = words[np.repeat(starts[long_spans], counts) + byte_offsets]
        tail = mixed(
            low_bytes(tail, np.repeat(lengths[long_spans], counts) - byte_offsets)
        )
        tail = mixed(tail + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_spans] += np.add.reduceat(tail, lengths_to_offsets(counts)[:-1])
    return mixed(hashes)


def ngram_hashes(
    hashes: np.ndarray, doc_indices: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word n-gram's hash and document index, padding shorter texts to ``n`` words."""
    doc_starts = np.flatnonzero(is_run_start(doc_indices))
    counts = np.diff(doc_starts, append=len(doc_indices))
    pad_positions = np.repeat(doc_starts + counts, np.maximum(n - counts, 0))
    hashes = np.insert(hashes, pad_positions, GOLDEN_RATIO_64)
    doc_indices = np.insert(doc_indices, pad_positions, doc_indices[pad_positions - 1])

    size = max(len(hashes) - n + 1, 0)
    ngrams = hashes[:size]
    for shift in range(1, n):
        ngrams = (ngrams ^ (ngrams >> 29)) * GOLDEN_RATIO_64 + hashes[
            shift : shift + size
        ]
    is_same_doc = doc_indices[:size] == doc_indices[n - 1 : n - 1 + size]
    return mixed(ngrams[is_same_doc]), doc_indices[:size][is_same_doc]


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column with the bytes of ``values[offsets[i]:offsets[i + 1]]`` in each row."""
    byte_offsets = (np.asarray(offsets) * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Recover the values and offsets from a column built by ``pack_binary``."""
    data, offsets = Texts.of(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list column whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
