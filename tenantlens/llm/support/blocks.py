"""Compressed block storage for a corpus, and global counts of keys derived from its texts.

A corpus has nearly as many shingles as words, so one row per shingle would be many times its size.
Instead, each block sends one request row per hash bucket, with four bytes per key, and receives
the totals in the same order. Keys are recomputed when the response is read, so are never stored.

There is one bucket per two million keys. Beyond a few terabytes, a block has only one key for most
buckets, and the cost approaches, but never exceeds, that of one row per key.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, monotonically_increasing_id

from tenantlens.llm.support import arrays
from tenantlens.llm.support.arrays import Texts
from tenantlens.llm.support.frames import (
    Batches,
    select_id_and_text,
    map_batches,
    map_groups,
    pair_digest,
    materialize,
)
from tenantlens.session import checkpoint_dataframe

# Counts saturate at the uint16 maximum.
MAX_COUNT = 2**16 - 1
_BLOCK_BYTES = 4 * 2**20
_KEYS_PER_BUCKET = 2_000_000


class Block(NamedTuple):
    """A few megabytes of documents. ``row_keys`` holds the ``pair_digest`` of each id and text."""

    number: int
    ids: pa.Array
    row_keys: pa.Array
    texts: Texts


class BlockStore:
    """Documents checkpointed to shared storage so that every pass reads the same blocks."""

    def __init__(self, docs: DataFrame, id_col: str, text_col: str):
        texts_df = select_id_and_text(docs, id_col, text_col)
        texts_df = texts_df.withColumn("row_key", pair_digest(col("id"), col("text")))
        schema = (
            "ids array<long>, row_keys array<binary>, offsets array<long>, data binary"
        )
        blocks_df = map_batches(texts_df, _compress_blocks, schema)
        self._frame = checkpoint_dataframe(
            blocks_df.withColumn("block", monotonically_increasing_id())
        )
        self.n_bytes = self._frame.agg(F.sum(element_at("offsets", -1))).first()[0] or 0

    def count_keys(
        self,
        extract_keys: Callable[[Block], tuple[np.ndarray, np.ndarray]],
        bytes_per_key: float,
    ) -> DataFrame:
        """Sum key counts across blocks; ``extract_keys`` returns a block's sorted keys and counts.

        Read the result with ``answered`` and ``unpack_totals``. Its ``repeats`` column sums to the
        total count of all keys that occur more than once. Keys are identified by their bucket plus
        32 bits, so collisions inflate about one total in 2,000. Totals are never undercounted, and
        a key has the same total in every block. Each key is shuffled once per block, regardless of
        its frequency.
        """
        n_buckets = bucket_count(self._frame.sparkSession, self.n_bytes / bytes_per_key)

        def emit_key_counts(batches: Batches) -> Batches:
            for block in _decompress_blocks(batches):
                keys, counts = extract_keys(block)
                bucket_ids, offsets = bucket_runs(keys, n_buckets)
                yield pa.record_batch(
                    {
                        "block": np.full(len(bucket_ids), block.number),
                        "bucket": bucket_ids,
                        "keys": arrays.pack_binary(keys.astype(np.uint32), offsets),
                        "counts": arrays.pack_binary(_clip_counts(counts), offsets),
                    }
                )

        counts_df = map_batches(
            self._frame,
            emit_key_counts,
            "block long, bucket long, keys binary, counts binary",
        )
        schema = "block long, bucket int, totals binary, repeats long"
        return materialize(map_groups(counts_df, "bucket", _sum_key_counts, schema))

    def answered(
        self,
        responses_df: DataFrame,
        func: Callable[[Block, pa.Table], Batches],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with its rows in ``responses_df`` and apply ``func`` to the pair."""

        def process_block(blocks: pa.Table, responses: pa.Table) -> pa.Table:
            (block,) = _decompress_blocks(blocks.to_batches())
            results = list(func(block, responses))
            return pa.Table.from_batches(results) if results else pa.table({})

        cogrouped = self._frame.groupBy("block").cogroup(responses_df.groupBy("block"))
        return cogrouped.applyInArrow(process_block, schema)


def unpack_totals(responses: pa.Table) -> np.ndarray:
    """Return the corpus-wide totals for a block's keys, in the order the keys were emitted."""
    responses = responses.filter(responses["totals"].is_valid()).sort_by("bucket")
    return arrays.unpack_binary(responses["totals"], np.uint16)[0]


def bucket_count(spark: SparkSession, n_keys: float) -> int:
    """Choose enough buckets for each to fit in task memory and to keep every core busy."""
    return max(
        int(n_keys // _KEYS_PER_BUCKET) + 1, 4 * spark.sparkContext.defaultParallelism
    )


def bucket_runs(keys: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition sorted 64-bit hashes; return the non-empty bucket ids and their offsets."""
    bucket_ids = ((keys >> 32) * np.uint64(n_buckets) >> 32).astype(np.int64)
    run_starts = np.flatnonzero(arrays.is_run_start(bucket_ids))
    return bucket_ids[run_starts], np.append(run_starts, len(keys))


def _compress_blocks(batches: Batches) -> Batches:
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        for chunk in arrays.slice_by_size(
            np.diff(Texts.of(batch["text"]).offsets), _BLOCK_BYTES
        ):
            rows = batch[chunk]
            data, offsets = Texts.of(rows["text"])
            yield pa.record_batch(
                {
                    "ids": arrays.to_list_array(rows["id"], [0, len(rows)]),
                    "row_keys": arrays.to_list_array(rows["row_key"], [0, len(rows)]),
                    "offsets": arrays.to_list_array(offsets, [0, len(offsets)]),
                    "data": pa.array([compressor.compress(data)], pa.binary()),
                }
            )


def _decompress_blocks(batches: Batches) -> Iterator[Block]:
    for batch in batches:
        for row in batch.to_struct_array():
            data = np.frombuffer(
                zstandard.decompress(row["data"].as_buffer()), np.uint8
            )
            texts = Texts(data, row["offsets"].values.to_numpy())
            yield Block(
                row["block"].as_py(), row["ids"].values, row["row_keys"].values, texts
            )


def _clip_counts(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, MAX_COUNT).astype(np.uint16)


def _sum_key_counts(asked: pa.Table) -> pa.Table:
    keys, offsets = arrays.unpack_binary(asked["keys"], np.uint32)
    counts, _ = arrays.unpack_binary(asked["counts"], np.uint16)
    order = np.argsort(keys)
    run_starts = np.flatnonzero(arrays.is_run_start(keys[order]))
    sums = _clip_counts(np.add.reduceat(counts[order], run_starts, dtype=np.int64))
    totals = np.empty(len(keys), np.uint16)
    totals[order] = np.repeat(sums, np.diff(run_starts, append=len(keys)))
    return pa.table(
        {
            "block": asked["block"],
            "bucket": asked["bucket"],
            "totals": arrays.pack_binary(totals, offsets),
            "repeats": np.add.reduceat(
                counts * (totals > 1), offsets[:-1], dtype=np.int64
            ),
        }
    )
