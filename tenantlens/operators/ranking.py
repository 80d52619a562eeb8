"""Deduplication, top-N and ranking operators.

Spark pushes a row number or rank limit of up to 1,000 down into each map task, before the shuffle.
A hot key therefore shuffles only a few rows per task, regardless of its size.
"""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    desc,
    get,
    rank,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    transform,
)

from tenantlens.functions.text import ColumnOrName
from tenantlens.operators.joins import lookup
from tenantlens.operators.ordered import with_running_total

_SAMPLES_PER_PARTITION = 100


def get_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row in ``order``."""
    return get_top_n_per_group(rows, keys, order, 1, name="_position").drop("_position")


def get_top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    keep_ties: bool = False,
    name: str = "position",
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    With ``keep_ties``, rows that tie on ``order`` share a rank and are all retained.
    """
    position = rank() if keep_ties else row_number()
    ranked = rows.withColumn(
        name, position.over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(col(name) <= n)


def get_top_value_counts(rows: DataFrame, value: Column, n: int) -> dict[str, int]:
    """Return the ``n`` most frequent values and their row counts, for a run report."""
    value_counts = rows.groupBy(value.alias("value")).count()
    return dict(value_counts.orderBy(desc("count"), "value").take(n))


def estimate_range_boundaries(
    rows: DataFrame, columns: Sequence[str], num_ranges: int
) -> dict[str, list[Any]]:
    """Estimate the boundaries that split each column into ``num_ranges`` equal-frequency ranges.

    Boundaries come from a sample of about 100 rows per range and are returned as JSON-compatible
    values. They are null if the column has no non-null values.
    """
    sample = rows.sample(
        min(_SAMPLES_PER_PARTITION * num_ranges / max(rows.count(), 1), 1.0), seed=0
    )
    sorted_sample = sample.agg(
        *(sort_array(collect_list(name)).alias(name) for name in columns)
    )

    def select_boundaries(name: str) -> Column:
        steps = array_repeat(size(name) / num_ranges, num_ranges - 1)
        boundaries = transform(
            steps, lambda step, i: get(name, (step * (i + 1)).cast("int"))
        )
        return boundaries.alias(name)

    return json.loads(
        sorted_sample.select(to_json(struct(*map(select_boundaries, columns)))).first()[
            0
        ]
    )


def compute_score_ranks(rows: DataFrame, score_col: str, name: str) -> DataFrame:
    """Return the rank of each distinct score: 1 plus the number of rows with a higher score."""
    score_counts = rows.groupBy(score_col).agg(count("*").alias("_rows"))
    cumulative = with_running_total(
        score_counts, "_reached", col("_rows"), [], [desc(score_col)]
    )
    return cumulative.select(
        score_col, (col("_reached") - col("_rows") + 1).alias(name)
    )


def with_global_ranks(rows: DataFrame, **score_cols: str) -> DataFrame:
    """Add global ranks by descending score without sorting the full table. Ties share a rank."""
    ranked = rows
    for name, score_col in score_cols.items():
        ranked = lookup(ranked, compute_score_ranks(rows, score_col, name), score_col)
    return ranked.select(*rows.columns, *score_cols)
