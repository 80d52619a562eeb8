"""Embedding whitening using shifted CholeskyQR (Fukaya et al., 2020).

Forming a covariance matrix loses half the significant digits of its eigenvalues, and whitening
divides by the smallest of them. The centred rows ``X`` are therefore factored as ``Q R`` instead.
Each pass computes the Gram matrix of the rows transformed by the previous factors, and its Cholesky
factor brings them closer to orthonormal. The product of all factors is ``R``, which has the same
singular values and right singular vectors as ``X``.

``Q`` is never materialized: each task computes its part with triangular solves. Spark sums the
per-task Gram matrices, and only the dimension-by-dimension total is collected to the driver.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc

from tenantlens.llm.support import arrays
from tenantlens.llm.support.frames import Batches, map_batches
from tenantlens.session import checkpoint_dataframe

_EPSILON = np.finfo(float).eps
# A shifted pass gains about five digits, so any error left after this many is rounding noise.
_MAX_PASSES = 5
# Stop after an unshifted pass whose Gram matrix has at most this condition number.
_CONDITION_NUMBER_THRESHOLD = 100.0
# Larger entries are treated as infinite, since summing their squares could overflow.
_MAX_ABS_VALUE = 1e140


class WhiteningModel(NamedTuple):
    """A whitening transform fitted to ``n`` vectors with per-dimension ``sums``.

    Attributes:
        components: Unit eigenvectors of the covariance, one per row, in descending order of
            variance. The largest-magnitude entry of each is positive.
        variances: The corresponding eigenvalues, normalized by ``n``.
        total_variance: The trace of the covariance.
        identity_error: The measured maximum absolute difference between the covariance of the
            whitened vectors and the identity matrix.
        passes: The number of Gram passes used by the factorisation.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0
    passes: int = 0

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Centre the rows, project them onto the components, and scale to unit variance."""
        return (
            (rows - self.sums / max(self.n, 1))
            @ self.components.T
            / np.sqrt(self.variances)
        )


def fit_whitening(
    df: DataFrame, vector_col: str = "embedding", max_components: int | None = None
) -> WhiteningModel:
    """Fit a whitening model on deduplicated vectors, so duplicates do not bias the components.

    The dimension is the most common length among the distinct vectors, with ties going to the
    longest. Vectors that are null, empty or of another length, or have a null or non-finite entry,
    are ignored, as are all other columns. Zero-variance directions are dropped, so input with fewer
    than two distinct vectors, including empty input, gives no components. Components with equal
    variance form an arbitrary orthonormal basis of their subspace.
    """
    blocks = _to_matrix_blocks(df.select(col(vector_col).alias("vector")).distinct())
    length_counts = blocks.groupBy("length").agg(F.sum("vectors").alias("n"))
    dimension, n = length_counts.orderBy(desc("n"), desc("length")).first() or (0, 0)
    if not n:
        return WhiteningModel(0, np.empty(0), np.empty((0, 0)), np.empty(0))

    sum_over_blocks = partial(
        _summed, blocks.filter(col("length") == dimension), dimension
    )
    sums = sum_over_blocks(lambda block: block.sum(axis=0))
    factors = _cholesky_factors(sum_over_blocks, sums / n, n)
    if not factors:
        return WhiteningModel(n, sums, np.empty((0, dimension)), np.empty(0))

    _, singular_values, axes = np.linalg.svd(reduce(np.matmul, reversed(factors)))
    stddevs = singular_values / np.sqrt(n)
    noise_floor = 8 * dimension * _EPSILON * (stddevs[0] + np.linalg.norm(sums / n))
    selected = np.flatnonzero(stddevs > noise_floor)[:max_components]
    signs = np.sign(axes[selected, np.abs(axes[selected]).argmax(axis=1)])
    model = WhiteningModel(
        n, sums, axes[selected] * signs[:, None], stddevs[selected] ** 2
    )
    return model._replace(
        total_variance=float(stddevs @ stddevs),
        identity_error=_identity_error(sum_over_blocks, model),
        passes=len(factors),
    )


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    vector_col: str = "embedding",
    out_col: str = "whitened",
) -> DataFrame:
    """Add or replace ``out_col`` with each vector's whitened coordinates along the components.

    The value is null for vectors that ``fit_whitening`` ignores. All rows, including duplicates,
    and all other columns are passed through unchanged. No shuffle is required.
    """

    @arrow_udf("array<double>")
    def whiten_vectors(column: pa.Array) -> pa.Array:
        block, valid = _as_matrix(column, len(model.sums))
        offsets = pa.array(
            arrays.lengths_to_offsets(valid * len(model.variances)), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, model.apply(block).ravel(), mask=pa.array(~valid)
        )

    return df.withColumn(out_col, whiten_vectors(col(vector_col)))


def _cholesky_factors(
    sum_over_blocks: Callable, mean: np.ndarray, n: int
) -> list[np.ndarray]:
    """Return upper triangular factors whose inverses, in order, orthonormalize the centred data."""
    factors: list[np.ndarray] = []
    while len(factors) < _MAX_PASSES:
        gram = sum_over_blocks(partial(_gram_matrix, mean=mean, factors=tuple(factors)))
        min_eig, max_eig = np.linalg.eigvalsh(gram)[[0, -1]]
        if max_eig <= 0:
            break
        # The shift exceeds the summation rounding error, which could make the matrix indefinite.
        shift = 11 * (np.sqrt(n) + len(mean) + 1) * _EPSILON * gram.trace() + 2 * max(
            -min_eig, 0
        )
        needs_shift = not factors or min_eig < shift
        factors.append(
            np.linalg.cholesky(gram + needs_shift * shift * np.eye(len(mean))).T
        )
        if not needs_shift and max_eig <= _CONDITION_NUMBER_THRESHOLD * min_eig:
            break
    return factors


def _gram_matrix(
    block: np.ndarray, mean: np.ndarray, factors: Sequence[np.ndarray]
) -> np.ndarray:
    columns = np.ascontiguousarray((block - mean).T)
    for factor in factors:
        _solve_in_place(factor.T, columns)
    return columns @ columns.T


def _solve_in_place(lower: np.ndarray, rhs: np.ndarray) -> None:
    """Solve by recursive block forward substitution, so most work is matrix multiplication."""
    if half := len(lower) // 2:
        _solve_in_place(lower[:half, :half], rhs[:half])
        rhs[half:] -= lower[half:, :half] @ rhs[:half]
        _solve_in_place(lower[half:, half:], rhs[half:])
    else:
        rhs /= lower


def _identity_error(sum_over_blocks: Callable, model: WhiteningModel) -> float:
    def compute_moment_sums(block: np.ndarray) -> np.ndarray:
        whitened = model.apply(block)
        return np.vstack([whitened.sum(axis=0), whitened.T @ whitened])

    moments = sum_over_blocks(compute_moment_sums) / model.n
    covariance = moments[1:] - np.outer(moments[0], moments[0])
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))


def _to_matrix_blocks(vectors: DataFrame) -> DataFrame:
    """Pack finite vectors into binary matrices by ``length`` to avoid converting rows each pass."""

    def pack_blocks(batches: Batches) -> Batches:
        for column in (batch["vector"] for batch in batches):
            for length in pc.list_value_length(column).drop_null().unique().to_pylist():
                if len(block := _as_matrix(column, length)[0]):
                    sizes = {"length": [length], "vectors": [len(block)]}
                    yield pa.record_batch(sizes | {"entries": [block.tobytes()]})

    return checkpoint_dataframe(
        map_batches(vectors, pack_blocks, "length long, vectors long, entries binary")
    )


def _summed(
    blocks: DataFrame, dimension: int, of_block: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-shape array returned by ``of_block`` over all blocks of the given dimension."""

    def sum_partition(batches: Batches) -> Batches:
        entries = (
            arrays.unpack_binary(batch["entries"], float)[0] for batch in batches
        )
        total = np.ravel(
            sum(of_block(flat_block.reshape(-1, dimension)) for flat_block in entries)
        )
        if len(indices := np.flatnonzero(total)):
            yield pa.record_batch({"cell": indices, "part": total[indices]})

    partial_sums = map_batches(blocks, sum_partition, "cell long, part double")
    indices, values = partial_sums.groupBy("cell").sum("part").toArrow().columns
    result = np.zeros(of_block(np.empty((0, dimension))).shape)
    result.flat[indices.to_numpy()] = values.to_numpy()
    return result


def _as_matrix(column: pa.Array, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's valid vectors as rows of a float64 matrix, and the validity mask."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    valid = (lengths == dimension) & (lengths > 0)
    entries = pc.list_flatten(column.filter(valid)).cast(pa.float64(), safe=False)
    block = entries.to_numpy(zero_copy_only=False).reshape(valid.sum(), dimension)
    finite = (np.abs(block) <= _MAX_ABS_VALUE).all(axis=1)
    valid[valid] = finite
    return block[finite], valid
