"""Feature preparation and distributed aggregation for iterative model fitting."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cytotally.functions.numbers import ppm_to_percent
from cytotally.functions.sql import aggregate, literal, quoted
from cytotally.operators.frequencies import as_shares
from cytotally.schema import POPULATIONS


def subject_profiles(
    complete_samples: DataFrame, populations: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Aggregate complete samples to one row per subject, with each population's mean percentage."""
    means = {name: ppm_to_percent(f"avg({quoted(name)})") for name in populations}
    group_cols = ["subject", "response", "age", "sex"]
    return aggregate(
        as_shares(complete_samples, populations),
        group_cols,
        n_samples="count(*)",
        **means,
    )


def weighted_sum(weights: Sequence[float], terms: Sequence[str]) -> str:
    """Build the SQL expression for a linear combination of ``terms``."""
    pairs = zip(map(literal, weights), terms, strict=True)
    return f"({' + '.join(f'{weight} * ({term})' for weight, term in pairs)})"


def as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a batch of numeric columns to a matrix of doubles, with NaN for null."""
    columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    return np.column_stack(columns).astype(float, copy=False)


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``batch_fn`` to each Arrow batch of ``df`` and sum the resulting arrays.

    Each task sums its own partition, and Spark adds the partial sums in sorted order, so the
    result does not depend on the order in which tasks finish.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        indices = np.flatnonzero(partial_sum)
        yield pa.record_batch({"place": indices, "value": partial_sum[indices]})

    partial_sums = df.mapInArrow(sum_partition, "place bigint, value double")
    sorted_sum = (
        "aggregate(sort_array(collect_list(value)), 0D, (total, part) -> total + part)"
    )
    sums = aggregate(partial_sums, ["place"], value=sorted_sum).toArrow()
    total = np.zeros(shape)
    total.flat[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total
