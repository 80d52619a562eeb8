"""Pack examples into training sequences using vector bin packing with the dot-product heuristic.

Each sequence has limits on tokens, segments and loss tokens. It is filled greedily with the example
whose demand vector has the largest dot product with the remaining capacity, both normalized by the
limits (Panigrahy et al., 2011). This favours examples that use the most plentiful resource.

Each task packs its own partition, a few megabytes at a time. Packing needs no shuffle, and adjacent
input rows stay close together, so the mixture of an interleaved stream is preserved.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    floor,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from tenantlens.functions.text import is_true
from tenantlens.llm.support import arrays
from tenantlens.llm.support.frames import (
    Batches,
    size_aware_left_join,
    map_batches,
    materialize,
    text_or_empty,
)
from tenantlens.llm.tokenizing import BatchTokenizer
from tenantlens.operators.ordered import with_running_total

# Conversations are chunked into examples of about this size; each turn counts as at least 64 bytes.
EXAMPLE_BYTES = 2**20
_TURN_BYTES = 64
# Sequence ids reserved per input row; more than a single row can ever produce.
_IDS_PER_ROW = 2**24

_PIECE_FIELDS = ("id", "start", "length", "offset", "loss_tokens", "doc_tokens")
_FILE_POSITION_SCHEMA = "struct<file: string, split: long, row: long>"
_SEQUENCE_SCHEMA = (
    "token_ids binary, n_tokens long, loss_tokens long, loss_mask binary,"
    f" pieces array<struct<{', '.join(f'{name}: long' for name in _PIECE_FIELDS)}>>,"
    " file string, number long"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence capacity limits, and the number of pieces buffered in each packing pool."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048
    pool: int = 2_000

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens, self.pool) < 1:
            raise ValueError("All limits must be positive.")


class _Piece(NamedTuple):
    id: int | None
    start: int
    token_ids: np.ndarray
    bears_loss: np.ndarray
    loss_tokens: int
    doc_tokens: int
    split: tuple[str, int]
    row: int


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    limits: SequenceLimits = SequenceLimits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    in_file_order: bool = False,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Each output row has a ``sequence_id``, ``token_ids``, token counts, ``loss_mask`` and ``pieces``.

    An example consists of an optional prompt, the text and ``eos_token_id``; only the prompt is
    masked from the loss. Examples can be any length and are split only if they cannot fit in one
    sequence. ``token_ids`` holds unpadded little-endian uint32 values, and ``loss_mask`` has one bit
    per token, most significant first. Each piece records its example's ``id`` and ``doc_tokens``,
    its ``start`` in the example, its ``offset`` in the sequence, its ``length`` and its
    ``loss_tokens``. Packing depends on row order, so write out the result before reusing it.

    Sequence ids are unique and monotonically increasing, but not consecutive. Spark chooses its own
    file read order; set ``in_file_order`` to assign ids in file name order instead, which suits a
    table that was written sorted. It has no effect on input that is not file-based.

    Null texts and prompts are treated as empty. Ids must be integers; every row is an example, even
    with a null or duplicate id. Ties go to the earlier example. Other columns are ignored, and
    empty input gives empty output. The tokenizer file is read on the driver and shipped to the
    executors with the job.
    """
    parts = [_part(text_col, lit(True))]
    if prompt_col:
        parts.insert(0, _part(prompt_col, lit(False)))
    columns = [col(id_col).cast("long").alias("id"), array(*parts).alias("parts")]
    examples_df = docs.select(
        *columns, *(_file_position_columns(docs) if in_file_order else [])
    )
    return _pack_examples(examples_df, tokenizer_path, eos_token_id, limits)


def pack_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    limits: SequenceLimits = SequenceLimits(),
    target_role: str = "assistant",
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` as in ``pack_sequences``.

    Each conversation is one example. A turn is formatted as a ``<role>:`` header line and its text.
    Only ``target_role`` texts contribute to the loss, each followed by ``eos_token_id``.
    Conversations over a megabyte are split into several examples with the same id, so a whole
    conversation never has to fit in one task.

    Null roles and texts are treated as empty, null is a valid id, and null turns sort first. Rows
    with the same turn, including duplicates, are all kept and ordered by content hash.
    """
    role_header = concat(lit("\n"), text_or_empty("role"), lit(":\n"))
    df = turns.select(col("conv_id").cast("long").alias("id"), "turn", "role", "text")
    df = df.withColumn("heading", role_header).withColumn(
        "content", xxhash64("heading", "text")
    )
    turn_size = greatest(octet_length("text"), lit(_TURN_BYTES))
    df = with_running_total(df, "reached", turn_size, ["id"], ["turn", "content"])

    is_target = is_true(col("role") == target_role)
    parts = array(_part("heading", lit(False)), _part("text", is_target)).alias("parts")
    sorted_parts = flatten(sort_array(collect_list(struct("reached", parts)))["parts"])
    chunks = df.groupBy("id", floor((col("reached") - turn_size) / EXAMPLE_BYTES))
    examples_df = chunks.agg(sorted_parts.alias("parts")).select("id", "parts")
    return _pack_examples(examples_df, tokenizer_path, eos_token_id, limits)


def dot_product_packing(demands: np.ndarray, capacity: np.ndarray) -> list[list[int]]:
    """Pack items into bins of ``capacity``; each row of ``demands`` is one item's demand vector."""
    if (demands > capacity).any():
        raise ValueError("An item is larger than a bin.")
    pending_demands = np.array(demands.T, float, order="C")
    scaled_demands = pending_demands / capacity[:, None] ** 2
    bins, n_pending = [], len(demands)
    while n_pending:
        free_capacity = capacity.astype(float)[:, None]
        items = []
        while len(
            candidates := np.flatnonzero((pending_demands <= free_capacity).all(axis=0))
        ):
            item = candidates[
                (scaled_demands * free_capacity).sum(axis=0)[candidates].argmax()
            ]
            items.append(int(item))
            free_capacity[:, 0] -= demands[item]
            pending_demands[0, item] = np.inf
        bins.append(items)
        n_pending -= len(items)
    return bins


def _part(text_col: str, is_target: Column) -> Column:
    return struct(text_or_empty(text_col).alias("text"), is_target.alias("bears_loss"))


def _file_position_columns(docs: DataFrame) -> list[Column]:
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return []
    position = struct(
        metadata["file_path"], metadata["file_block_start"], metadata["row_index"]
    )
    return [position.cast(_FILE_POSITION_SCHEMA).alias("place")]


def _pack_examples(
    examples_df: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    limits: SequenceLimits,
) -> DataFrame:
    """Pack rows of ``id`` and ``parts``. Sequence ids follow file position (``place``) if given."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def pack_partition(batches: Batches) -> Batches:
        tokenizer = BatchTokenizer(tokenizer_json)
        pieces = (
            piece
            for batch in batches
            for piece in _tokenize_into_pieces(batch, tokenizer, eos_token_id, limits)
        )
        for (file, _), split_pieces in groupby(pieces, key=lambda piece: piece.split):
            sequence_number = 0
            for row_idx, sequences in _pack_in_pools(split_pieces, limits):
                sequence_number = max(sequence_number, row_idx * _IDS_PER_ROW)
                yield _to_record_batch(sequences, file, sequence_number)
                sequence_number += len(sequences)

    if "place" in examples_df.columns:
        files_df = examples_df.groupBy("place.file").count()
        # Sort by length first so that numbered file names are in numeric order.
        files_df = with_running_total(
            files_df, "reached", col("count"), [], [length("file"), "file"]
        )
        sequences_df = size_aware_left_join(
            map_batches(examples_df, pack_partition, _SEQUENCE_SCHEMA),
            materialize(files_df),
            "file",
        )
        sequence_id = expr(f"(reached - count) * {_IDS_PER_ROW} + number")
    else:
        default_position = struct(lit(""), lit(0), lit(0)).cast(_FILE_POSITION_SCHEMA)
        sequences_df = map_batches(
            examples_df.withColumn("place", default_position),
            pack_partition,
            _SEQUENCE_SCHEMA,
        )
        sequence_id = monotonically_increasing_id()
    numbered_df = sequences_df.select(sequence_id.alias("sequence_id"), "*")
    return numbered_df.drop("file", "number", "count", "reached")


def _tokenize_into_pieces(
    batch: pa.RecordBatch,
    tokenizer: BatchTokenizer,
    eos_token_id: int,
    limits: SequenceLimits,
) -> Iterator[_Piece]:
    texts, is_target = batch["parts"].flatten().flatten()
    is_target = is_target.to_numpy(zero_copy_only=False)
    token_ids, offsets = tokenizer.encode(texts)
    token_ids = np.insert(token_ids, offsets[1:][is_target], eos_token_id)
    lengths = np.diff(offsets) + is_target
    loss_mask = np.repeat(is_target, lengths)
    loss_offsets = arrays.lengths_to_offsets(loss_mask)
    part_offsets = arrays.lengths_to_offsets(batch["parts"].value_lengths().to_numpy())
    doc_offsets = arrays.lengths_to_offsets(lengths)[part_offsets]

    rows = zip(
        *(column.to_pylist() for column in (batch["id"], *batch["place"].flatten()))
    )
    for (doc_id, file, split, row_idx), (doc_start, doc_end) in zip(
        rows, pairwise(doc_offsets.tolist())
    ):
        start = doc_start
        while start < doc_end:
            loss_limit_end = (
                loss_offsets.searchsorted(
                    loss_offsets[start] + limits.loss_tokens, "right"
                )
                - 1
            )
            end = min(doc_end, start + limits.tokens, int(loss_limit_end))
            token_fields = (
                token_ids[start:end],
                loss_mask[start:end],
                int(loss_offsets[end] - loss_offsets[start]),
            )
            yield _Piece(
                doc_id,
                start - doc_start,
                *token_fields,
                doc_end - doc_start,
                (file, split),
                row_idx,
            )
            start = end


def _pack_in_pools(
    pieces: Iterator[_Piece], limits: SequenceLimits
) -> Iterator[tuple[int, list[list[_Piece]]]]:
    """Pack pieces one pool at a time, yielding each pool's last row index and its sequences."""
    pool = []
    for piece in pieces:
        pool.append(piece)
        if len(pool) >= limits.pool:
            sequences, pool = _unpack_underfilled(_pack_pool(pool, limits), limits)
            yield piece.row, sequences
    if pool:
        yield pool[-1].row, _pack_pool(pool, limits)


def _pack_pool(pool: list[_Piece], limits: SequenceLimits) -> list[list[_Piece]]:
    demands = np.array([(len(piece.token_ids), 1, piece.loss_tokens) for piece in pool])
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    return [
        [pool[item] for item in items]
        for items in dot_product_packing(demands, capacity)
    ]


def _unpack_underfilled(
    sequences: list[list[_Piece]], limits: SequenceLimits
) -> tuple[list[list[_Piece]], list[_Piece]]:
    """Unpack the least-filled sequences, carrying up to a fifth of the pool over to the next."""
    token_counts = [
        sum(len(piece.token_ids) for piece in sequence) for sequence in sequences
    ]
    sort_order = np.argsort(token_counts, kind="stable")
    within_limit = (
        np.cumsum([len(sequences[i]) for i in sort_order]) <= limits.pool // 5
    )
    underfilled = {
        i for i in sort_order[within_limit].tolist() if token_counts[i] < limits.tokens
    }
    return (
        [sequence for i, sequence in enumerate(sequences) if i not in underfilled],
        [piece for i in sorted(underfilled) for piece in sequences[i]],
    )


def _to_record_batch(
    sequences: list[list[_Piece]], file: str, number: int
) -> pa.RecordBatch:
    pieces = _Piece(*zip(*(piece for sequence in sequences for piece in sequence)))
    piece_counts = list(map(len, sequences))
    lengths = list(map(len, pieces.token_ids))
    piece_offsets = arrays.lengths_to_offsets(piece_counts)
    token_offsets = arrays.lengths_to_offsets(lengths)
    offsets_in_sequence = token_offsets[:-1] - np.repeat(
        token_offsets[piece_offsets[:-1]], piece_counts
    )
    fields = (
        pieces.id,
        pieces.start,
        lengths,
        offsets_in_sequence,
        pieces.loss_tokens,
        pieces.doc_tokens,
    )
    fields = [pa.array(values, pa.int64()) for values in fields]
    token_ids = np.concatenate(pieces.token_ids, dtype="<u4")
    loss_masks = np.split(
        np.concatenate(pieces.bears_loss), token_offsets[piece_offsets[1:-1]]
    )
    return pa.record_batch(
        {
            "token_ids": arrays.pack_binary(token_ids, token_offsets[piece_offsets]),
            "n_tokens": np.diff(token_offsets[piece_offsets]),
            "loss_tokens": np.add.reduceat(pieces.loss_tokens, piece_offsets[:-1]),
            "loss_mask": [np.packbits(mask).tobytes() for mask in loss_masks],
            "pieces": arrays.to_list_array(
                pa.StructArray.from_arrays(fields, _PIECE_FIELDS), piece_offsets
            ),
            "file": pa.repeat(file, len(sequences)),
            "number": number + np.arange(len(sequences)),
        }
    )
