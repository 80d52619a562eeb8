"""Mix sources to target weights using proportionate-fair (Pfair) scheduling.

Each source is shuffled and split into blocks, and the output stream has one slot per block. Each
block gets a release time and a deadline based on its source's weight, and each slot is assigned to
the released block with the earliest deadline. When a source is exhausted, a new *phase* begins and
its weight is redistributed to the others, so the stream includes every row. At any slot, each
source is less than one block away from its cumulative target share.

Spark tasks schedule slot ranges independently, and rows are joined to the result to get their slot.

Sources of equal size and weight are grouped into one Pfair *task*, whose turns are assigned to its
members round-robin. Each turn's window lies within that of the member's block, so the bound holds
for every member. Only these groups are collected to the driver, and sources of total size ``n``
have fewer than ``sqrt(2n)`` distinct sizes.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from tenantlens.functions.text import is_true
from tenantlens.llm.pfair import PfairSchedule, Turns
from tenantlens.llm.support.frames import Batches, map_batches, materialize
from tenantlens.operators.joins import lookup
from tenantlens.operators.ordered import with_running_total

STRETCH_SLOTS = 2**18

_WEIGHT_SCHEMA = pa.schema({"source": pa.string(), "given": pa.float64()})
_SLOT_SCHEMA = (
    f"slot long, share double, {', '.join(f'{name} long' for name in Turns._fields)}"
)


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for the target data mixture.

    Attributes:
        weights: Relative weight per source; unlisted sources are excluded. If None, each source is
            weighted by its size to the power ``size_exponent``, which downweights large sources.
        size_col: Column holding the row size, such as a token count. By default each row has size 1.
        block_size: Block size in the same unit. A row belongs to the block it starts in.
        epochs: Number of passes over a source before it is exhausted.
        max_blocks, max_phases: Optional limits on the stream length. A single phase keeps the target
            weights through the last slot. With no limit, all rows of weighted sources are selected.
    """

    weights: Mapping[str | None, float] | None = None
    size_exponent: float = 0.5
    size_col: str | None = None
    block_size: int = 4
    epochs: int = 1
    max_blocks: int | None = None
    max_phases: int | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        counts = (self.block_size, self.epochs, self.max_blocks, self.max_phases)
        if any(count is not None and count < 1 for count in counts):
            raise ValueError(
                "The block size, the epochs and any budget must be positive."
            )
        if any(not 0 <= weight < math.inf for weight in (self.weights or {}).values()):
            raise ValueError("Weights must be finite and not negative.")


def schedule_sources(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return the id, source, stream position and ``selected`` flag for each input row.

    The stream is ordered by ``slot`` and ``offset``. ``block`` is the block index within the
    source, ``release`` and ``deadline`` bound its slot, and ``weight`` is the source's share in the
    ``phase`` in which the block is released. A row is repeated for each later ``epoch`` in which it
    is selected. Rows of a source with no weight have no position and are not selected; weights for
    sources missing from the input are ignored.

    Null is treated as a separate source, and sizes that are null or below 1 count as 1. Rows are
    shuffled by a hash of their id, so rows with null or duplicate ids get adjacent positions. Text
    and other columns are ignored, and empty input gives empty output.
    """
    positions_df = _assign_stream_positions(
        _assign_row_ids(docs, mixture, id_col, source_col), mixture
    ).drop("serial")
    positions_df = positions_df.filter(col("selected") | (col("epoch") == 0))
    return positions_df.withColumnsRenamed({"id": id_col, "source": source_col})


def mix_sources(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return the rows selected by ``schedule_sources``, with all their columns, in stream order.

    Ties on id and size are broken by a content hash. Only ids are ranked and scheduled; the other
    columns, which may be arbitrarily large, are joined back at the end.
    """
    doc_struct = struct("*")
    content_cols = [
        doc_struct.alias("doc"),
        xxhash64(to_json(doc_struct)).alias("content"),
    ]
    rows = _assign_row_ids(docs, mixture, id_col, source_col, *content_cols)
    positions_df = _assign_stream_positions(
        rows.drop("doc"), mixture, "content"
    ).filter("selected")
    mixed_df = positions_df.select("serial", "slot", "offset").join(
        rows.select("serial", "doc"), "serial"
    )
    return mixed_df.orderBy("slot", "offset").select("doc.*")


def _assign_row_ids(
    docs: DataFrame,
    mixture: MixtureConfig,
    id_col: str,
    source_col: str,
    *extra_cols: Column,
) -> DataFrame:
    """Assign each row a unique ``serial`` id and materialize the result."""
    size = greatest(col(mixture.size_col), lit(1)) if mixture.size_col else lit(1)
    source = col(source_col).cast("string").alias("source")
    rows = docs.select(
        col(id_col).alias("id"), source, size.cast("long").alias("size"), *extra_cols
    )
    return _with_join_key(
        materialize(rows.withColumn("serial", monotonically_increasing_id()))
    )


def _with_join_key(rows: DataFrame) -> DataFrame:
    """Add ``key``, a null-safe join key derived from ``source``."""
    return rows.withColumn("key", to_json(array("source")))


def _assign_stream_positions(
    rows: DataFrame, mixture: MixtureConfig, *tiebreak_cols: str
) -> DataFrame:
    sources_df, schedule = _group_sources_into_tasks(rows, mixture)
    rows = lookup(rows, sources_df, "key").withColumn(
        "draw", xxhash64(lit(mixture.seed), "id")
    )
    sort_cols = ["draw", "id", "size", *tiebreak_cols, "serial"]
    blocks_df = (
        with_running_total(rows, "reached", col("size"), ["task", "member"], sort_cols)
        .withColumn("epoch", explode(lit(list(range(mixture.epochs)))))
        .withColumn("start", expr("reached - size + epoch * total"))
        .withColumn("block", expr(f"start div {mixture.block_size}"))
        .withColumn("number", coalesce(expr("block * members + member"), "serial"))
    )
    return blocks_df.join(
        _build_slots(rows.sparkSession, schedule), ["task", "number"], "left"
    ).select(
        "serial",
        "id",
        "source",
        "phase",
        zeroifnull(col("share") / col("members")).alias("weight"),
        "epoch",
        "block",
        "release",
        "deadline",
        "slot",
        (col("start") % mixture.block_size).alias("offset"),
        is_true(col("slot") < _slot_budget(schedule, mixture)).alias("selected"),
    )


def _group_sources_into_tasks(
    rows: DataFrame, mixture: MixtureConfig
) -> tuple[DataFrame, PfairSchedule]:
    """Return each weighted source's ``task`` and ``member`` index, and the schedule of the tasks."""
    spark = rows.sparkSession
    sources_df = rows.groupBy("key").agg(F.sum("size").alias("total"))
    if mixture.weights is None:
        sources_df = sources_df.withColumn(
            "given", F.pow("total", mixture.size_exponent)
        )
    else:
        source_names = [None if name is None else str(name) for name in mixture.weights]
        columns = [source_names, list(map(float, mixture.weights.values()))]
        weights_df = spark.createDataFrame(pa.table(columns, schema=_WEIGHT_SCHEMA))
        sources_df = sources_df.join(
            _with_join_key(weights_df).filter("given > 0").drop("source"), "key"
        )
    sources_df = with_running_total(
        sources_df, "member", lit(1), ["given", "total"], ["key"]
    )

    groups = (
        sources_df.groupBy("given", "total")
        .agg(F.count("*").alias("members"))
        .toArrow()
    )
    groups = groups.sort_by([("given", "descending"), ("total", "descending")])
    weights, source_sizes, member_counts = (
        column.to_numpy() for column in groups.columns
    )
    block_counts = -(-source_sizes * mixture.epochs // mixture.block_size)
    tasks_df = spark.createDataFrame(
        groups.append_column("task", pa.array(np.arange(len(groups))))
    )
    sources_df = lookup(
        sources_df.withColumn("member", col("member") - 1), tasks_df, ["given", "total"]
    )
    return sources_df.drop("given"), PfairSchedule(
        weights * member_counts, block_counts * member_counts
    )


def _build_slots(spark: SparkSession, order: PfairSchedule) -> DataFrame:
    """Return one row per slot, with its assigned turn and the task's ``share`` in that phase."""
    chunk_size = STRETCH_SLOTS

    def schedule_chunks(batches: Batches) -> Batches:
        for start in (slot for batch in batches for slot in batch["id"].to_pylist()):
            slots = np.arange(start, min(start + chunk_size, order.slots))
            turns = order.stretch(start, start + len(slots))
            shares = order.weights[turns.task] / order.phase_weights[turns.phase]
            yield pa.record_batch({"slot": slots, "share": shares, **turns._asdict()})

    starts_df = spark.range(
        0, order.slots, chunk_size, numPartitions=order.slots // chunk_size + 1
    )
    # Force a sort-merge join: Spark would estimate the size from the small input and broadcast it.
    return map_batches(starts_df, schedule_chunks, _SLOT_SCHEMA).hint("merge")


def _slot_budget(order: PfairSchedule, mixture: MixtureConfig) -> int:
    """Return the number of slots in the stream after applying ``max_phases`` and ``max_blocks``."""
    n_phases = min(mixture.max_phases or math.inf, len(order.phase_weights))
    return min(round(order.phase_starts[n_phases]), mixture.max_blocks or math.inf)
