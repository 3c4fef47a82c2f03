"""Cohort counts and descriptive statistics.

``samples`` arguments hold one row per sample with its attributes; ``view`` arguments hold one row
per sample and population.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytotally.functions.fields import is_missing, utc_date
from cytotally.functions.numbers import ppm_to_percent, round_half_even
from cytotally.functions.sql import aggregate, extend, literal, is_in, over, stack
from cytotally.operators.frequencies import SampleCounts, sample_counts, with_attributes
from cytotally.schema import POPULATIONS, RESPONSES, Study
from cytotally.sources.tables import small_table

ROSTER_COLUMNS = ("sample", "subject", "project", "sex", "response")

# A subject's response label, for reports that include unassessed subjects.
ARM = "coalesce(response, 'unknown')"

# The standard normal quantile for a 95% confidence interval.
Z_95 = 1.96


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named DataFrame."""
    counts = (
        aggregate(df, [], table_name=literal(name), n_rows="count(*)")
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def enrolment_counts(subject_counts: DataFrame) -> DataFrame:
    """Count samples per project, and subjects by response and by sex.

    Each input row holds a subject's attributes and the ``n_samples`` and ``n_subjects`` to sum.
    Subjects without a response are omitted from the response counts but still counted by sex.
    """
    sections = {
        "samples_per_project": ("project", "n_samples"),
        "subjects_by_response": ("response", "n_subjects"),
        "subjects_by_sex": ("sex", "n_subjects"),
    }
    unpivoted = subject_counts.selectExpr(stack(sections, "section", "label", "n"))
    return aggregate(
        unpivoted.where("label IS NOT NULL"), ["section", "label"], n="sum(n)"
    )


def cohort_summary(samples: DataFrame) -> DataFrame:
    """Rank ``enrolment_counts`` for display: projects by name, other labels by descending count."""
    order_by = "if(section = 'samples_per_project', 0, n) DESC, label"
    position = f"bigint(row_number() {over(['section'], order_by)})"
    subject_cols = ["subject", "project", "sex", "response"]
    subjects = aggregate(samples, subject_cols, n_samples="count(*)", n_subjects="1L")
    return extend(enrolment_counts(subjects), sort_position=position)


def mean_count(view: DataFrame) -> DataFrame:
    """Return the row count and the mean raw count to two decimals (null for empty input)."""
    return aggregate(
        view, [], n_samples="count(*)", mean_count=round_half_even("avg(count)", 2)
    )


def group_means(
    samples: SampleCounts, groups: DataFrame, populations: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Compute size, mean count and mean percentage per group and population, even if empty."""
    padded = samples.transform(
        lambda df: df.unionByName(groups, allowMissingColumns=True)
    )
    per_subject = padded.summarize(
        [*groups.columns, "subject"],
        lambda count, ppm: {
            "n": f"count({count})",
            "cells": f"sum(double({count}))",
            "n_shares": f"count({ppm})",
            "shares": f"sum({ppm})",
        },
        populations,
    )
    return aggregate(
        per_subject,
        [*groups.columns, "population"],
        n_samples="sum(n)",
        n_subjects="count_if(n > 0)",
        mean_count=round_half_even("try_divide(sum(cells), sum(n))", 2),
        mean_percentage=ppm_to_percent("try_divide(sum(shares), sum(n_shares))"),
    )


def characteristics(samples: DataFrame) -> DataFrame:
    """Summarize a cohort's subject count, sex and age per response arm and overall.

    Spark's exact median stores one count per distinct age rather than one value per subject.
    """
    subjects = samples.select("subject", "project", "sex", "age", "response").distinct()
    labels = [(label,) for label in (*RESPONSES, "unknown", "all")]
    arms = extend(subjects, arm=f"explode(array({ARM}, 'all'))").unionByName(
        small_table(samples.sparkSession, labels, "arm string"),
        allowMissingColumns=True,
    )
    return aggregate(
        arms,
        ["arm"],
        n_subjects="count(subject)",
        n_male="count_if(sex = 'M')",
        n_female="count_if(sex = 'F')",
        n_projects="count(DISTINCT project)",
        mean_age="avg(age)",
        sd_age="stddev(age)",
        median_age="median(age)",
        min_age="min(age)",
        max_age="max(age)",
    )


def attrition(study: Study, criteria: Mapping[str, str]) -> DataFrame:
    """Count the samples and subjects remaining as the named SQL ``criteria`` are applied in order.

    Two steps are prepended: ``all`` stored samples, and those ``in_view``, which have counts, a
    subject and a project. All steps are counted in one pass.
    """
    steps = {
        "all": "true",
        "in_view": "n_listed IS NOT NULL AND project IS NOT NULL",
        **criteria,
    }
    per_sample = sample_counts(study).rows
    predicates = [f"({predicate})" for predicate in steps.values()]
    remaining_cols = [f"left_{step}" for step in range(len(steps))]
    per_subject = aggregate(
        with_attributes(per_sample, study),
        ["subject"],
        **{
            name: f"count_if({' AND '.join(predicates[: step + 1])})"
            for step, name in enumerate(remaining_cols)
        },
    )
    totals = aggregate(
        per_subject,
        [],
        samples=f"array({', '.join(f'coalesce(sum({name}), 0)' for name in remaining_cols)})",
        subjects=f"array({', '.join(f'count_if({name} > 0)' for name in remaining_cols)})",
    )
    step_exprs = {
        name: (
            literal(step + 1),
            f"samples[{step}]",
            f"subjects[{step}]",
            f"samples[{max(step - 1, 0)}] - samples[{step}]",
        )
        for step, name in enumerate(steps)
    }
    count_cols = ("n_samples", "n_subjects", "n_samples_lost")
    report = totals.selectExpr(stack(step_exprs, "criterion", "step_no", *count_cols))
    return report.select("step_no", "criterion", *count_cols)


def inventory(
    samples: SampleCounts, levels: Sequence[str] = ("project", "condition", "treatment")
) -> DataFrame:
    """Roll up subject, sample, count row and cell totals at every ``depth`` of ``levels``."""
    per_subject = aggregate(
        samples.rows,
        [*levels, "subject"],
        n_samples="count(*)",
        n_counts="sum(n_listed)",
        total_cells=f"sum({samples.listed_cells})",
    )
    # A rollup over empty input has no grand total, so always include a zero-count row.
    placeholder = small_table(samples.rows.sparkSession, [(0,)], "n_samples bigint")
    grouped = per_subject.unionByName(placeholder, allowMissingColumns=True).rollup(
        *levels
    )
    sum_cols = ("n_samples", "n_counts", "total_cells")
    report = grouped.agg(
        F.expr(f"bigint({len(levels)} - bit_count(grouping_id())) AS depth"),
        F.expr("count(DISTINCT subject) AS n_subjects"),
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in sum_cols),
    )
    return report.where("depth = 0 OR n_samples > 0").select(
        "depth", *levels, "n_subjects", *sum_cols
    )


def response_rates(
    samples: DataFrame, subjects: DataFrame, z: float = Z_95
) -> DataFrame:
    """Compute response rates among assessed subjects, with Wilson score intervals.

    The inputs are the stored tables. A subject is counted once per treatment received.
    """
    treated = (
        samples.select("subject_id", "treatment")
        .distinct()
        .join(subjects, "subject_id")
    )
    counts = aggregate(
        treated,
        ["condition", "treatment"],
        n_subjects="count(*)",
        n_assessed=f"count_if({is_in('response', RESPONSES)})",
        n_responders="count_if(response = 'yes')",
    )
    z_squared = literal(z * z)
    centre = f"(n_responders + {z_squared} / 2)"
    margin = (
        f"{literal(z)} * sqrt(n_responders * (1 - response_rate) + {z_squared} / 4)"
    )

    def wilson_bound(sign: str) -> str:
        bound = f"({centre} {sign} {margin}) / (n_assessed + {z_squared})"
        return f"if(n_assessed > 0, least(greatest({bound}, 0), 1), NULL)"

    rates = extend(counts, response_rate="try_divide(n_responders, n_assessed)")
    return extend(rates, rate_low=wilson_bound("-"), rate_high=wilson_bound("+"))


def distinct_ids_by_month(sheet: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct subjects and samples per project and month received.

    Each row feeds one HyperLogLog sketch per id column. Subtotals and the grand total are unions of
    those sketches. The relative error is about 1 / sqrt(2 ** precision).
    """
    rows_with_ids = sheet.where(
        f"NOT ({' OR '.join(map(is_missing, ('project', 'subject', 'sample')))})"
    )
    sketches = aggregate(
        extend(rows_with_ids, month_start=f"trunc({utc_date('received_at')}, 'month')"),
        ["project", "month_start"],
        n_rows="count(*)",
        subjects=f"hll_sketch_agg(subject, {precision})",
        samples=f"hll_sketch_agg(sample, {precision})",
    )
    agg_exprs = [
        F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
        F.expr("hll_sketch_estimate(hll_union_agg(subjects)) AS approx_subjects"),
        F.expr("hll_sketch_estimate(hll_union_agg(samples)) AS approx_samples"),
    ]
    keys = ["project", "month_start"]
    group_totals = sketches.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(
        *agg_exprs
    )
    # Unlike a cube, a global aggregate returns the grand total row even for empty input.
    return group_totals.unionByName(sketches.agg(*agg_exprs), allowMissingColumns=True)
