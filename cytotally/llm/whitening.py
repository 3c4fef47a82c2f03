"""Whiten embeddings: centre them, project onto principal components and scale to unit variance.

Each task computes partial sums, which Spark aggregates element-wise. Only the covariance matrix,
whose size depends on the dimension alone, is collected. Its eigenvectors are computed by spectral
divide and conquer, and the resulting projection is broadcast, so whitening itself needs no shuffle.

A vector is valid if it is not null, all its entries are finite and it has the most common length.
Invalid vectors are excluded from fitting, and their whitened vector is null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytotally.functions.sql import aggregate, quoted
from cytotally.llm.spectral import EPSILON, eigenpairs
from cytotally.sources.scratch import as_table

# At this dimension, the covariance matrix takes 128 MB.
MAX_DIMENSIONS = 4096


@dataclass(frozen=True)
class Moments:
    """The count, ``sums`` and population ``covariance`` (divisor ``n``) of the valid vectors."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitener:
    """A fitted whitening model: unit ``components`` as columns, by descending ``variances``."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.moments.covariance.trace()

    def apply(
        self, df: DataFrame, column: str, output_column: str = "whitened"
    ) -> DataFrame:
        """Add each row's whitened vector as ``output_column``, replacing it if it exists."""
        n_dims, n_components = self.components.shape
        mean = self.moments.sums / self.moments.n
        projection = df.sparkSession.sparkContext.broadcast(
            self.components / np.sqrt(self.variances)
        )

        def project(vectors: pa.Array) -> pa.Array:
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            matrix = vectors.flatten().to_numpy().reshape(is_valid.sum(), n_dims)
            whitened = (matrix - mean) @ projection.value
            offsets = np.append(0, np.cumsum(is_valid) * n_components).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, whitened.ravel(), mask=vectors.is_null()
            )

        vector = _as_doubles(column)
        valid_vector = F.expr(
            f"if({is_finite(vector)} AND size({vector}) = {n_dims}, {vector}, NULL)"
        )
        whiten_udf = F.arrow_udf(project, "array<double>")
        return df.withColumn(output_column, whiten_udf(valid_vector))

    def identity_error(self, df: DataFrame, column: str) -> float:
        """Whiten ``df`` and return the max absolute deviation of its covariance from identity."""
        whitened = as_table(self.apply(df, column).select("whitened"))
        covariance = compute_moments(whitened, "whitened").covariance
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def is_finite(vector: str) -> str:
    """Return a SQL predicate that a vector is not null and contains no null, NaN or infinity."""
    return f"forall({vector}, entry -> abs(entry) < double('inf')) IS TRUE"


def fit_whitener(
    df: DataFrame, column: str, n_components: int | None = None
) -> Whitener:
    """Fit the top ``n_components`` (all by default) to the valid vectors, including duplicates.

    Zero-variance directions cannot be whitened and are dropped, so fewer than two distinct vectors
    yield no components.
    """
    moments = compute_moments(df, column)
    variances, components = eigenpairs(moments.covariance, n_components)
    # Ignore variance that could come from rounding error in the products and in the mean.
    rtol = 100 * len(moments.sums) * EPSILON
    atol = np.square(100 * EPSILON * moments.sums / moments.n).sum()
    has_variance = variances > rtol * variances.max(initial=0) + atol
    return Whitener(moments, variances[has_variance], components[:, has_variance])


def compute_moments(df: DataFrame, column: str) -> Moments:
    """Compute the moments, finding the mean first so vectors are centred before multiplication."""
    vectors = df.selectExpr(f"{_as_doubles(column)} AS x").where(is_finite("x"))
    length_counts = vectors.groupBy(F.size("x").alias("size")).count().where("size > 0")
    n_dims, n = length_counts.orderBy(F.desc("count"), F.desc("size")).first() or (0, 0)
    if n_dims > MAX_DIMENSIONS:
        raise ValueError(f"Vectors may have {MAX_DIMENSIONS} dimensions, not {n_dims}.")
    valid_vectors = vectors.where(f"size(x) = {n_dims} AND size(x) > 0")
    sums = _sum_over_batches(
        valid_vectors, n_dims, n_dims, lambda matrix: matrix.sum(axis=0)
    )

    def compute_scatter(matrix: np.ndarray) -> np.ndarray:
        centred = matrix - sums / n
        return (centred.T @ centred).ravel()

    return Moments(
        n,
        sums,
        _sum_over_batches(valid_vectors, n_dims, n_dims**2, compute_scatter).reshape(
            n_dims, n_dims
        )
        / n,
    )


def _as_doubles(column: str) -> str:
    return f"cast({quoted(column)} AS array<double>)"


def _sum_over_batches(
    vectors: DataFrame,
    n_dims: int,
    output_size: int,
    batch_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum ``batch_fn`` over all batches of vectors. Each task emits one partial sum per element."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(output_size)
        for batch in batches:
            total += batch_fn(batch["x"].flatten().to_numpy().reshape(-1, n_dims))
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "value": total[indices]})

    partial_sums = vectors.mapInArrow(sum_partition, "cell long, value double")
    sums = aggregate(partial_sums, ["cell"], value="sum(value)").toArrow()
    total = np.zeros(output_size)
    total[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total
