"""Test the spectral divide-and-conquer eigensolver against LAPACK and whitening against NumPy."""

import math

import numpy as np
import pytest

from cytotally.llm import queries
from cytotally.llm.spectral import eigenpairs, polar_factor
from cytotally.llm.whitening import fit_whitener
from cytotally.sources.tables import small_table, table_path
from tests.llm.corpora import with_clashing_columns
from tests.support import collect_sorted_rows

SPECTRA = {
    "spread": np.linspace(-3, 9, 40),
    "graded": 10.0 ** -np.arange(14),
    "tied": np.repeat([5.0, 2.0, 0.0], 7),
    "nearly tied": 1 + 1e-13 * np.arange(20),
    "one outlier": np.append(np.ones(30), 1e6),
    "shift on an eigenvalue": np.array([1.0, 2.0, 3.0]),
    "zero": np.zeros(3),
    "single": np.array([4.0]),
}


def embeddings(spark, rows):
    return with_clashing_columns(
        small_table(spark, rows, "vec_id long, embedding array<float>")
    )


def test_polar_factor_matches_svd():
    matrix = np.random.default_rng(0).normal(size=(30, 30)) * np.logspace(0, -6, 30)
    u, _, vt = np.linalg.svd(matrix)
    np.testing.assert_allclose(polar_factor(matrix), u @ vt, atol=1e-8)


@pytest.mark.parametrize("spectrum", SPECTRA.values(), ids=SPECTRA)
def test_eigenpairs_are_accurate_to_double_precision(spectrum):
    size = len(spectrum)
    tolerance = 1e-13 * max(1, spectrum.max())
    for seed in range(5):
        basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size))).Q
        matrix = basis * spectrum @ basis.T
        values, vectors = eigenpairs((matrix + matrix.T) / 2)
        np.testing.assert_allclose(
            values, np.sort(spectrum)[::-1], rtol=0, atol=tolerance
        )
        np.testing.assert_allclose(
            matrix @ vectors, vectors * values, rtol=0, atol=tolerance
        )
        np.testing.assert_allclose(vectors.T @ vectors, np.eye(size), atol=1e-13)


def test_eigenpairs_handles_shift_equal_to_eigenvalue():
    matrix = np.array([[2.0, 1, 0], [1, 2, 1], [0, 1, 2]])
    np.testing.assert_allclose(eigenpairs(matrix, 2)[0], [2 + math.sqrt(2), 2])


def test_whitened_embeddings_match_numpy_on_edge_cases(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(120, 20)) @ rng.normal(size=(20, 20))).astype(
        np.float32
    )
    vectors = np.vstack([vectors, np.repeat(vectors[:1], 60, axis=0)])
    invalid_vectors = [
        None,
        *([value] + [0.0] * 19 for value in (None, math.nan, -math.inf)),
    ]
    rows = enumerate([*vectors.tolist(), *invalid_vectors])
    embeddings(spark, rows).repartition(3).write.parquet(
        table_path(str(tmp_path), "embeddings")
    )
    result_df = queries.whitened_embeddings(spark, str(tmp_path))
    dtypes = [dtype for _, dtype in result_df.dtypes]
    assert dtypes == ["bigint", "int", "bigint", "bigint", "double", "double", "double"]
    actual = result_df.toPandas().sort_values(["vec_id", "component"])

    quantised = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    points = np.unique(quantised, axis=0)
    variances, axes = np.linalg.eigh(np.cov(points.T, bias=True))
    expected = ((quantised - points.mean(axis=0)) @ axes / np.sqrt(variances))[:, ::-1][
        :, :16
    ]
    whitened = actual["whitened"].to_numpy().reshape(180, 16)
    np.testing.assert_allclose(
        whitened * np.sign(whitened[0] * expected[0]), expected, atol=1e-8
    )
    np.testing.assert_allclose(
        actual["explained"][:16], variances[::-1][:16] / variances.sum()
    )
    deviations = np.square(120 * quantised - points.sum(axis=0)).sum(axis=1)
    assert actual["deviation"][::16].tolist() == deviations.tolist() and set(
        actual["n"]
    ) == {120}
    (error,) = set(actual["identity_error"])
    assert 0 < error < 1e-10


def test_invalid_vectors_become_null_and_zero_variance_components_are_dropped(spark):
    rows = [
        (1, [0.0, 0.0, 7.0]),
        (1, [0.0, 0.0, 7.0]),
        (None, [2.0, 2.0, 7.0]),
        (2, [2, 2, 7.0]),
    ]
    df = embeddings(spark, [*rows, (3, []), (4, [1.0]), (5, None), (6, [math.nan] * 3)])
    whitener = fit_whitener(df, "embedding")
    whitened_df = whitener.apply(df, "embedding", "x")
    assert whitened_df.columns == df.columns
    assert collect_sorted_rows(
        whitened_df.selectExpr("vec_id", "transform(x, value -> round(value, 9))")
    ) == [
        (None, [1]),
        (1, [-1]),
        (1, [-1]),
        (2, [1]),
        *((vec_id, None) for vec_id in range(3, 7)),
    ]


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 0.2]] * 3])
def test_fewer_than_two_distinct_vectors_yield_no_components(spark, tmp_path, vectors):
    embeddings(spark, enumerate(vectors)).write.parquet(
        table_path(str(tmp_path), "embeddings")
    )
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_deviation_overflow_and_dimension_mismatch_yield_nulls(spark, tmp_path):
    rows = enumerate([[3e38, 0.0], [-3e38, 0.0], [1.0]])
    embeddings(spark, rows).write.parquet(table_path(str(tmp_path), "embeddings"))
    result_df = queries.whitened_embeddings(spark, str(tmp_path))
    assert collect_sorted_rows(result_df, "vec_id", "deviation", "whitened") == [
        (0, None, 1),
        (1, None, -1),
        (2, None, None),
    ]
