"""Rank tests on value counts: Mann-Whitney, van Elteren, Wilcoxon and Kruskal-Wallis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cytotally.functions.distributions import (
    EXACT_ARM_LIMIT,
    chi_square_tail,
    normal_two_sided,
    rank_sum_two_sided,
)
from cytotally.functions.numbers import ppm_to_percent
from cytotally.functions.sql import aggregate, extend, literal, is_in, over
from cytotally.operators.histograms import (
    MEDIAN,
    with_cumulative_counts,
    mid_rank,
    quantile,
    tie_term,
)
from cytotally.schema import RESPONSES
from cytotally.sources.scratch import checkpoint

ARM_COUNT_COLUMNS = ("responders", "non_responders")


def arm_histogram(
    view: DataFrame,
    groups: Sequence[str],
    arm_col: str = "response",
    labels: Sequence[str] = RESPONSES,
) -> DataFrame:
    """Count ``responders`` and ``non_responders`` rows per group and ``ppm``, including null.

    Any two ``labels`` in ``arm_col`` can serve as the two arms; other rows are filtered out.
    """
    count_exprs = {
        name: f"count_if({arm_col} = {literal(label)})"
        for name, label in zip(ARM_COUNT_COLUMNS, labels, strict=True)
    }
    return aggregate(
        view.where(is_in(arm_col, labels)), [*groups, "ppm"], **count_exprs
    )


def with_empty_groups(histogram: DataFrame, groups: DataFrame) -> DataFrame:
    """Add a zero-count row for each of ``groups`` so that empty groups still get a result."""
    placeholders = extend(
        groups, ppm="bigint(NULL)", **dict.fromkeys(ARM_COUNT_COLUMNS, "0L")
    )
    return histogram.unionByName(placeholders)


def pairs_won() -> str:
    """Return SQL for a cumulative histogram row's contribution to responder U; ties count half."""
    return "responders * (non_responders_through - non_responders / 2)"


def rank_sums(histogram: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute arm sizes, medians, U and its tie-corrected variance per arm histogram group."""
    stats = aggregate(
        with_cumulative_counts(histogram, groups, tallies=ARM_COUNT_COLUMNS),
        groups,
        n_responders="sum(responders)",
        n_non_responders="sum(non_responders)",
        n="sum(responders + non_responders)",
        n_null="sum(if(ppm IS NULL, responders + non_responders, 0))",
        n_values="count(ppm)",
        n_pairs="double(sum(responders)) * sum(non_responders)",
        median_responder=quantile(MEDIAN, ppm_to_percent("ppm"), "responders"),
        median_non_responder=quantile(MEDIAN, ppm_to_percent("ppm"), "non_responders"),
        u_statistic=f"sum({pairs_won()})",
        ties=tie_term("responders + non_responders"),
    )
    variance = "if(n_values > 1, n_pairs / 12 * (n + 1 - ties / n / (n - 1)), 0)"
    return extend(stats, u_variance=variance)


def mann_whitney(histogram: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Run a two-sided Mann-Whitney U test per group.

    Returns the ``rank_sums`` columns plus ``p_value`` and ``method``, which is one of:

    ``none``
        An arm is empty or a frequency is null. U and p are null.
    ``exact``
        There are no ties and the smaller arm has at most eight rows.
    ``all_tied``
        All frequencies are equal, so p is 1.
    ``normal``
        The normal approximation with tie and continuity corrections.
    """
    stats = extend(
        rank_sums(histogram, groups),
        method=f"""CASE
            WHEN n_pairs = 0 OR n_null > 0 THEN 'none'
            WHEN n_values = n AND least(n_responders, n_non_responders) <= {EXACT_ARM_LIMIT}
                THEN 'exact'
            WHEN n_values = 1 THEN 'all_tied'
            ELSE 'normal' END""",
        z="try_divide(greatest(abs(u_statistic - n_pairs / 2) - 0.5D, 0), sqrt(u_variance))",
    )
    exact_p_value = rank_sum_two_sided(
        "u_statistic", "n_responders", "n_non_responders"
    )
    return extend(
        stats,
        u_statistic="if(method = 'none', NULL, u_statistic)",
        p_value=f"""CASE method
            WHEN 'exact' THEN {exact_p_value}
            WHEN 'all_tied' THEN 1D
            WHEN 'normal' THEN {normal_two_sided("z")} END""",
    )


def van_elteren(
    histogram: DataFrame, groups: Sequence[str], stratum_col: str
) -> DataFrame:
    """Run the van Elteren test, pooling strata that have both arms with weights 1 / (n + 1).

    Returns ``n_strata``, ``n_samples``, ``z`` and ``p_value``. Frequencies must not be null.
    """
    pooled = aggregate(
        rank_sums(histogram, [*groups, stratum_col]),
        groups,
        n_strata="count_if(n_pairs > 0)",
        n_samples="sum(if(n_pairs > 0, n, 0))",
        z="""try_divide(sum((u_statistic - n_pairs / 2) / (n + 1)),
            sqrt(sum(u_variance / pow(n + 1, 2))))""",
    )
    return extend(pooled, p_value=normal_two_sided("z"))


def signed_rank(changes: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Run the Wilcoxon signed-rank test on the ``change`` column, given in parts per million.

    Zero changes count toward the median but are not ranked. The p-value is the normal
    approximation with tie correction and without continuity correction.
    """
    histogram = with_cumulative_counts(
        aggregate(changes, [*groups, "change"], n="count(*)"), groups, "change"
    )
    nonzero_count = "sum(if(change = 0, 0, n))"
    by_magnitude = extend(
        histogram,
        tied=f"{nonzero_count} {over(groups, 'abs(change)', 'RANGE CURRENT ROW')}",
        tied_through=f"{nonzero_count} {over(groups, 'abs(change)', 'RANGE UNBOUNDED PRECEDING')}",
    )
    rank = mid_rank("tied")
    stats = aggregate(
        by_magnitude,
        groups,
        n_pairs="sum(n)",
        n_nonzero=nonzero_count,
        median_change=ppm_to_percent(quantile(MEDIAN, "change")),
        w_plus=f"sum(if(change > 0, n * {rank}, 0))",
        z=f"""try_divide(sum(sign(change) * n * {rank}),
            sqrt(sum(if(change = 0, 0, n * pow({rank}, 2)))))""",
    )
    return extend(stats, p_value=normal_two_sided("z"))


def kruskal_wallis(view: DataFrame, groups: Sequence[str], arm_col: str) -> DataFrame:
    """Run the Kruskal-Wallis test across all values of ``arm_col``, ignoring null frequencies.

    H is computed as the ratio of between-arm to total rank variance, which includes the tie
    correction. It is null for a single arm or a single distinct value.
    """
    value_keys = [*groups, "ppm"]
    histogram = checkpoint(
        aggregate(view.where("ppm IS NOT NULL"), [*value_keys, arm_col], n="count(*)")
    )
    ranks = with_cumulative_counts(
        aggregate(histogram, value_keys, n="sum(n)"), groups
    ).selectExpr(*value_keys, f"{mid_rank()} - (n_total + 1) / 2 AS centred_rank")
    arm_stats = aggregate(
        histogram.join(ranks, value_keys),
        [*groups, arm_col],
        n="sum(n)",
        rank_sum="sum(n * centred_rank)",
        squares="sum(n * pow(centred_rank, 2))",
    )
    stats = aggregate(
        arm_stats,
        groups,
        n_arms="count(*)",
        n_samples="sum(n)",
        h_statistic="""if(count(*) > 1,
            try_divide((sum(n) - 1) * sum(pow(rank_sum, 2) / n), sum(squares)), NULL)""",
    )
    return extend(stats, p_value=chi_square_tail("h_statistic", "n_arms - 1"))
