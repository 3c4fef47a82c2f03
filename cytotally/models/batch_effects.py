"""Estimate each project's batch effect on population frequencies using Tukey's median polish."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytotally.functions.numbers import ppm_to_percent
from cytotally.functions.sql import aggregate, extend
from cytotally.operators.histograms import MEDIAN, with_cumulative_counts, quantile
from cytotally.operators.skew import join_aggregate
from cytotally.sources.scratch import as_table, checkpoint

_PROJECT_KEYS = ("population", "project")

# Broadcast the per-group medians when there are at most this many groups.
_MAX_BROADCAST_GROUPS = 100_000

# Histogram bin width for a group's residuals, in parts per million.
_BAND = 64


@dataclass(frozen=True)
class _Grouping:
    """The group key for one median polish factor, and whether its medians can be broadcast."""

    key: str
    few_groups: bool

    @classmethod
    def measure(cls, df: DataFrame, key: str) -> _Grouping:
        return cls(key, df.select(key).distinct().count() <= _MAX_BROADCAST_GROUPS)

    def attach(self, df: DataFrame, group_stats: DataFrame) -> DataFrame:
        """Join a table with one row per group to ``df``."""
        if self.few_groups:
            return df.join(F.broadcast(group_stats), self.key)
        return join_aggregate(df, group_stats, [self.key], spread_by="sample_code")

    def medians(self, df: DataFrame, value_expr: str, output_column: str) -> DataFrame:
        """Compute the exact median of ``value_expr`` for each group.

        Values are binned first, and only those in the bins of the two middle values are ranked.
        """
        keys = [self.key]
        values = extend(df, value=f"coalesce(double({value_expr}), 0D)")
        binned = extend(values, band=f"floor(value / {_BAND})")
        histogram = with_cumulative_counts(
            aggregate(binned, [*keys, "band"], n="count(*)"), keys, "band"
        )
        median_bins = aggregate(
            histogram.where(
                "n_through > (n_total - 1) div 2 AND n_through - n <= n_total div 2"
            ),
            keys,
            low="min(band)",
            high="max(band)",
            n_below="min(n_through - n)",
            n_all="max(n_total)",
        )
        candidates = self.attach(binned, median_bins).where("band BETWEEN low AND high")
        value_counts = aggregate(
            candidates, [*keys, "n_below", "n_all", "value"], n="count(*)"
        )
        ranked = extend(
            with_cumulative_counts(value_counts, keys, "value"),
            n_through="n_below + n_through",
            n_total="n_all",
        )
        return checkpoint(
            aggregate(ranked, keys, **{output_column: quantile(MEDIAN, "value")})
        )


def estimate_project_effects(view: DataFrame, n_iterations: int = 5) -> DataFrame:
    """Estimate the ``effect`` and median absolute residual for each project and population.

    Each iteration subtracts the medians by condition and sample type, then the medians by project.
    A group's cumulative effect equals the median of its frequencies minus the other factor's
    effects, so only the effects are carried between iterations and no row is ever rewritten.
    Groups are keyed by a 64-bit hash so that the repeated passes read only numeric columns.
    """
    df = as_table(
        view.where("ppm IS NOT NULL").selectExpr(
            *_PROJECT_KEYS,
            "xxhash64(population, condition, sample_type) AS kind_code",
            "xxhash64(population, project) AS project_code",
            "hash(sample) AS sample_code",
            "ppm",
        )
    )
    strata = _Grouping.measure(df, "kind_code")
    projects = _Grouping.measure(df, "project_code")
    with_effects = extend(df, shift="0D")
    for _ in range(n_iterations):
        with_baselines = strata.attach(
            df, strata.medians(with_effects, "ppm - shift", "level")
        )
        effects = projects.medians(with_baselines, "ppm - level", "shift")
        with_effects = projects.attach(df, effects)
    residuals = projects.attach(with_baselines, effects)
    residual_mads = projects.medians(residuals, "abs(ppm - level - shift)", "spread")
    sample_counts = aggregate(
        df, [*_PROJECT_KEYS, "project_code"], n_samples="count(*)"
    )
    return projects.attach(
        projects.attach(sample_counts, effects), residual_mads
    ).selectExpr(
        "project",
        "population",
        "n_samples",
        f"{ppm_to_percent('shift')} AS effect",
        f"{ppm_to_percent('spread')} AS residual_mad",
    )


def corrected_frequencies(view: DataFrame, effects: DataFrame) -> DataFrame:
    """Subtract the project effect from each frequency. Null percentages stay null."""
    effect_lookup = effects.select(*_PROJECT_KEYS, "effect")
    return join_aggregate(
        view, effect_lookup, _PROJECT_KEYS, spread_by="sample", how="left"
    ).selectExpr(
        "sample",
        "project",
        "population",
        "percentage",
        "percentage - effect AS corrected",
    )
