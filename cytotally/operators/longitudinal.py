"""Longitudinal analyses: visits, changes from baseline, episodes and control charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cytotally.functions.numbers import ppm_to_percent, share_ppm
from cytotally.functions.sql import (
    aggregate,
    extend,
    literal,
    over,
    quoted,
    running_window,
    stack,
)
from cytotally.operators.frequencies import (
    SampleCounts,
    as_shares,
    subject_means,
    total_of,
)
from cytotally.operators.histograms import QUARTILES, quantile, share_histogram
from cytotally.operators.ordering import label_runs, with_trailing_aggregates
from cytotally.operators.skew import skew_aware_join
from cytotally.operators.summaries import ARM
from cytotally.schema import POPULATIONS, SUBJECT_FIELDS, TIME
from cytotally.sources.scratch import checkpoint

_ARM_GROUPS = ("population", "response")


def time_course(view: DataFrame, group_cols: Sequence[str] = _ARM_GROUPS) -> DataFrame:
    """Compute counts, mean, SD and exact quartiles of non-null percentages per group and time."""
    keys = [*group_cols, TIME]
    values = checkpoint(view.where("ppm IS NOT NULL").select(*keys, "subject", "ppm"))
    moments = aggregate(
        values,
        keys,
        n_samples="count(*)",
        n_subjects="count(DISTINCT subject)",
        mean_percentage=ppm_to_percent("avg(ppm)"),
        sd_percentage=ppm_to_percent("stddev(ppm)"),
    )
    quartile_exprs = {
        name: ppm_to_percent(quantile(level)) for name, level in QUARTILES.items()
    }
    return moments.join(
        aggregate(share_histogram(values, keys), keys, **quartile_exprs), keys
    )


def change_from_baseline(samples: SampleCounts) -> DataFrame:
    """Compare each frequency after time 0 to the time 0 mean for its subject and sample type."""
    series_keys = ["subject", "sample_type"]
    samples = samples.only(*series_keys, TIME).transform(checkpoint)
    means = ", ".join(
        f"{literal(name)}, avg({share_ppm(column, 'total_count')})"
        for name, column in samples.columns.items()
    )
    baselines = aggregate(
        samples.rows.where(f"{TIME} = 0"), series_keys, baselines=f"map({means})"
    )
    follow_ups = samples.transform(
        lambda df: skew_aware_join(
            df.where(f"{TIME} > 0"), baselines, series_keys, "sample", "left"
        )
    )
    baseline = ppm_to_percent("double(try_element_at(baselines, population))")
    return extend(follow_ups.frequencies(), baseline_percentage=baseline).selectExpr(
        "sample",
        *series_keys,
        TIME,
        "population",
        "percentage",
        "baseline_percentage",
        "percentage - baseline_percentage AS point_change",
        "try_divide(percentage, baseline_percentage) AS fold_change",
    )


def paired_changes(
    samples: SampleCounts, group_cols: Sequence[str] = ("response",)
) -> DataFrame:
    """Compute each subject's ``change`` in mean share from time 0 to each follow-up, in ppm."""
    series_keys = ["population", *group_cols, "subject"]
    visits = checkpoint(
        subject_means(samples.where(f"{TIME} >= 0"), [*group_cols, TIME])
    )
    baselines = visits.where(f"{TIME} = 0").selectExpr(*series_keys, "ppm AS baseline")
    pairs = skew_aware_join(
        visits.where(f"{TIME} > 0"), baselines, series_keys, spread_by=TIME
    )
    return pairs.selectExpr(*series_keys, TIME, "ppm - baseline AS change")


def retention(samples: DataFrame) -> DataFrame:
    """Count baseline subjects who were sampled, missed the visit or dropped out, by arm and time.

    Dropouts are a running total of last visits, which avoids cross-joining subjects with times. The
    only window is over the result itself, which has one row per arm and day of the trial.
    """
    attended = samples.where(f"{TIME} >= 0").selectExpr(
        "subject", f"{ARM} AS arm", TIME
    )
    visits = checkpoint(attended.distinct())
    spans = aggregate(
        visits, ["subject"], first_visit=f"min({TIME})", last_visit=f"max({TIME})"
    )
    cohort_visits = skew_aware_join(
        visits, spans.where("first_visit = 0"), ["subject"], spread_by=TIME
    )
    visit_counts = aggregate(
        cohort_visits,
        ["arm", TIME],
        n_sampled="count(*)",
        n_last=f"count_if({TIME} = last_visit)",
    )
    return extend(
        visit_counts,
        n_baseline=f"sum(n_last) {over(['arm'])}",
        n_dropped=f"sum(n_last) {running_window(['arm'], TIME)} - n_last",
    ).selectExpr(
        "arm",
        TIME,
        "n_baseline",
        "n_sampled",
        "n_baseline - n_dropped - n_sampled AS n_missed",
        "n_dropped",
        "(n_baseline - n_dropped) / n_baseline AS retention",
    )


def treatment_episodes(samples: DataFrame) -> DataFrame:
    """Group each subject's consecutive stored samples with the same treatment into episodes."""
    timeline = samples.select("subject_id", TIME, "sample_id", "treatment")
    runs = label_runs(timeline, ["subject_id"], [TIME, "sample_id"], ["treatment"])
    return aggregate(
        runs.withColumnRenamed("run_no", "episode_no"),
        ["subject_id", "episode_no", "treatment"],
        first_time=f"min({TIME})",
        last_time=f"max({TIME})",
        n_samples="count(*)",
        previous_treatment="max(nullif(previous.treatment, treatment))",
    )


def subject_versions(rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each subject's attributes from typed rows."""
    timeline = checkpoint(
        rows.select("subject", "row_id", "received_at", *SUBJECT_FIELDS)
    )
    runs = label_runs(timeline, ["subject"], ["row_id"], SUBJECT_FIELDS)
    versions = aggregate(
        runs.withColumnRenamed("run_no", "version_no"),
        ["subject", "version_no", *SUBJECT_FIELDS],
        n_rows="count(*)",
        from_row_id="min(row_id)",
        valid_from="min_by(received_at, row_id)",
        valid_to="max_by(next.received_at, row_id)",
    )
    return extend(versions, is_current="valid_to IS NULL")


def control_chart(
    rows: DataFrame,
    lookback: int = 20,
    z_limit: int = 3,
    populations: Sequence[str] = POPULATIONS,
) -> DataFrame:
    """Z-score each share against the previous ``lookback`` values for its subject and sample type.

    A value is out of control beyond ``z_limit`` standard deviations. Sums use integer arithmetic,
    so zero variance is detected exactly and a value exactly at the limit stays in control.
    """
    series_keys = ["subject", "sample_type"]
    nonempty = rows.where(f"{total_of(populations)} > 0")
    shares = as_shares(nonempty, populations).select(
        "row_id", *series_keys, *map(quoted, populations)
    )
    agg_exprs, stack_cols = {}, {}
    for index, name in enumerate(populations):
        agg_exprs[f"sum_{index}"] = f"sum({quoted(name)})"
        agg_exprs[f"squares_{index}"] = f"sum({quoted(name)} * {quoted(name)})"
        stack_cols[name] = (quoted(name), f"sum_{index}", f"squares_{index}")
    values = with_trailing_aggregates(
        checkpoint(shares), series_keys, ["row_id"], lookback, agg_exprs
    ).selectExpr(
        "row_id",
        *series_keys,
        stack(stack_cols, "population", "ppm", "total", "squares"),
    )
    values = extend(
        values,
        excess=f"{lookback} * ppm - total",
        scatter=f"{lookback} * squares - total * total",
    )
    sd = f"sqrt(scatter / {lookback * (lookback - 1)})"
    exceeds_limit = (
        f"{lookback - 1}BD * excess * excess > {z_limit**2 * lookback}BD * scatter"
    )
    return values.selectExpr(
        "row_id",
        *series_keys,
        "population",
        f"{ppm_to_percent('ppm')} AS percentage",
        f"{ppm_to_percent(f'total / {lookback}')} AS prior_mean",
        f"{ppm_to_percent(sd)} AS prior_sd",
        f"try_divide(excess / {lookback}, {sd}) AS z",
        f"scatter > 0 AND {exceeds_limit} AS out_of_control",
    )
