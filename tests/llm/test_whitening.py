import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tenantlens.llm import jobs
from tenantlens.llm.whitening import fit_whitening, whiten
from tests.builders import arrow_table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_point_cloud(count, stddevs, seed=0):
    """Generate Gaussian points around 0.5 with the given standard deviations along random axes."""
    rng = np.random.default_rng(seed)
    axes = np.linalg.qr(rng.normal(size=(len(stddevs), len(stddevs))))[0]
    return rng.normal(size=(count, len(stddevs))) * stddevs @ axes + 0.5


def principal_axes(points):
    _, singular_values, axes = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    return singular_values**2 / len(points), axes


def test_components_match_dense_svd_of_distinct_vectors(docs):
    points = make_point_cloud(300, [5, 3, 2, 1, 0.5, 0.2, 0.1])
    df = docs(
        list(enumerate([*points.tolist(), *[points[0].tolist()] * 200])), VECTORS_SCHEMA
    )
    model = fit_whitening(df, max_components=3)
    variances, axes = principal_axes(points)
    assert (model.n, model.passes) == (300, 2) and model.identity_error < 1e-12
    assert model.variances == pytest.approx(variances[:3], rel=1e-12)
    assert model.total_variance == pytest.approx(variances.sum(), rel=1e-12)
    assert np.abs(model.components @ axes.T) == pytest.approx(np.eye(3, 7), abs=1e-12)
    assert (model.components.max(axis=1) > -model.components.min(axis=1)).all()

    result_df = whiten(df, model)
    assert result_df.columns == [*df.columns, "whitened"]
    whitened = np.array([row.whitened for row in sorted(result_df.collect())])
    assert np.cov(whitened[:300].T, bias=True) == pytest.approx(np.eye(3), abs=1e-12)
    assert whitened[300:] == pytest.approx(np.tile(whitened[0], (200, 1)))


def test_whitening_is_accurate_when_covariance_is_ill_conditioned(docs):
    points = make_point_cloud(500, np.logspace(0, -10, 6))
    model = fit_whitening(docs(list(enumerate(points.tolist())), VECTORS_SCHEMA))
    variances, _ = principal_axes(points)
    assert model.passes > 2 and model.identity_error < 1e-4
    assert model.variances == pytest.approx(variances, rel=1e-4, abs=0)
    assert (
        abs(np.linalg.eigvalsh(np.cov(points.T, bias=True))[0] / variances[-1] - 1) > 1
    )


@pytest.mark.parametrize(
    "points, rank",
    [
        ([[n, 2 * n, 7.0, n * n] for n in range(9)], 2),
        ([[1e9 + 0.1, 2, 3, 4, 5], [1e9, 1, 1, 1, 1], [1e9, 0, 2, 0, 9]], 2),
        ([[1, 0], [-1, 0], [0, 1], [0, -1]], 2),
        ([[0.1, 0.2]] * 3, 0),
    ],
    ids=[
        "dependent columns",
        "fewer rows than columns",
        "equal variances",
        "one vector",
    ],
)
def test_zero_variance_components_are_dropped(docs, points, rank):
    df = docs([(None, list(map(float, point))) for point in points], VECTORS_SCHEMA)
    model = fit_whitening(df)
    assert model.variances == pytest.approx(principal_axes(np.array(points))[0][:rank])
    assert model.identity_error < 1e-9
    assert [len(row.whitened) for row in whiten(df, model).collect()] == [rank] * len(
        points
    )


def test_invalid_vectors_are_excluded_from_fit_and_whitened_to_null(docs):
    valid = make_point_cloud(20, [2, 1]).tolist()
    invalid = [
        None,
        [],
        [1.0],
        [1.0] * 100_000,
        [None, 1.0],
        [math.nan, 1.0],
        [0.0, -math.inf],
    ]
    df = docs(list(enumerate(valid + invalid)), VECTORS_SCHEMA)
    model = fit_whitening(df)
    assert model.n == 20 and model.variances == pytest.approx(
        principal_axes(np.array(valid))[0]
    )
    rows = sorted(
        whiten(df, model, out_col="score").select("vec_id", "score").collect()
    )
    assert [row.score is None for row in rows] == [False] * 20 + [True] * len(invalid)

    empty_model = fit_whitening(docs([], VECTORS_SCHEMA))
    assert (
        empty_model.n == 0 and whiten(docs([], VECTORS_SCHEMA), empty_model).isEmpty()
    )
    assert {row.whitened for row in whiten(df, empty_model).collect()} == {None}


def run_whitening_job(spark, data_dir, rows):
    table = arrow_table("vec_id long, embedding array<float>", rows)
    pq.write_table(table, data_dir / "embeddings.parquet")
    return sorted(jobs.whitened_embeddings(spark, str(data_dir)).collect())


def test_job_matches_numpy_reference_on_quantized_vectors(spark, sample_dir, tmp_path):
    vectors = pq.read_table(f"{sample_dir}/embeddings.parquet")["embedding"].to_pylist()
    vectors += vectors[:50]
    rows = run_whitening_job(
        spark, tmp_path, list(enumerate([*vectors, None, [None] * 64, [math.nan] * 64]))
    )

    quantized = np.floor(256 * np.array(vectors)).astype(np.int64)
    distinct = np.unique(quantized, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (quantized - sums / n) @ axes[:, :-5:-1] / np.sqrt(variances[:-5:-1])
    deviations = ((n * quantized - sums) ** 2).sum(axis=1)
    assert [row[:4] for row in rows] == [
        (vec_id, axis, n, deviation)
        for vec_id, deviation in enumerate(deviations)
        for axis in (1, 2, 3, 4)
    ]
    actual = np.array([row.whitened for row in rows]).reshape(-1, 4)
    assert actual == pytest.approx(
        expected * np.sign(actual[0] * expected[0]), abs=1e-10
    )
    explained_variance_ratio = variances[:-5:-1] / variances.sum()
    assert [row.explained for row in rows[:4]] == pytest.approx(
        explained_variance_ratio
    )
    assert rows[0].identity_error < 1e-12


def test_job_handles_empty_input_and_int64_overflow(spark, tmp_path):
    assert run_whitening_job(spark, tmp_path, []) == []
    rows = run_whitening_job(spark, tmp_path, [(1, [1e30, 0.0]), (2, [-1e30, 0.0])])
    assert [(row.deviation, round(row.whitened, 9)) for row in rows] == [
        (None, 1),
        (None, -1),
    ]
