"""Stratified sampling of a large study into a small, representative one."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame

from cytotally.functions.sql import aggregate, extend, column_list, over
from cytotally.operators.frequencies import sample_totals
from cytotally.operators.histograms import with_cumulative_counts
from cytotally.operators.skew import join_aggregate, skew_aware_join
from cytotally.schema import Study

_HASH_BUCKET_BITS = 12


def sample_subjects(
    subjects: DataFrame,
    strata: Sequence[str] = ("condition", "sex", "response"),
    fraction: Fraction = Fraction(1, 10),
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ``fraction`` of each stratum, rounded up, and add ``stratum_size``.

    Subjects with the lowest id hashes are selected, so the sample is deterministic regardless of
    input order. Hashes are split into 4,096 buckets by their leading bits. Cumulative bucket counts
    identify each stratum's cutoff bucket, so hashes only need to be ranked within buckets.
    """
    hash_expr = f"xxhash64({seed}L, subject_id)"
    bucketed = extend(
        subjects,
        stratum=f"struct({column_list(strata)})",
        lot=f"shiftright({hash_expr}, {64 - _HASH_BUCKET_BITS})",
    )
    bucket_keys = ["stratum", "lot"]
    bucket_counts = with_cumulative_counts(
        aggregate(bucketed, bucket_keys, n="count(*)"), ["stratum"], "lot"
    )
    numerator, denominator = fraction.as_integer_ratio()
    cutoffs = (
        extend(
            bucket_counts,
            wanted=f"(n_total * {numerator} + {denominator - 1}) div {denominator} - (n_through - n)",
        )
        .where("wanted BETWEEN 1 AND n")
        .selectExpr("stratum", "lot AS last_lot", "wanted", "n_total AS stratum_size")
    )
    candidates = join_aggregate(bucketed, cutoffs, ["stratum"], "subject_id").where(
        "lot <= last_lot"
    )
    ranked = extend(
        candidates, turn=f"row_number() {over(bucket_keys, f'{hash_expr}, subject_id')}"
    )
    sampled = ranked.where("lot < last_lot OR turn <= wanted")
    return sampled.select(*subjects.columns, "stratum_size")


def restrict_to_subjects(study: Study, subjects: DataFrame) -> Study:
    """Filter a study to the given rows of its subjects table, with all their samples and counts."""
    ids = subjects.select("subject_id")
    samples = skew_aware_join(
        study.samples, ids, ["subject_id"], "sample_id", how="left_semi"
    )
    return replace(
        study,
        subjects=subjects.select(*study.subjects.columns),
        samples=samples.select(*study.samples.columns),
        cell_counts=study.cell_counts.join(samples, "sample_id", "left_semi"),
    )


def with_subject_row_counts(subjects: DataFrame, study: Study) -> DataFrame:
    """Add the number of samples and cell count rows that each subject has in ``study``."""
    samples = study.samples.join(sample_totals(study.cell_counts), "sample_id", "left")
    row_counts = aggregate(
        samples, ["subject_id"], n_samples="count(*)", n_counts="sum(n_counts)"
    )
    return subjects.join(row_counts, "subject_id", "left").fillna(
        0, ["n_samples", "n_counts"]
    )
