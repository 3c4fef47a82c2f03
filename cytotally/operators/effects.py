"""Effect sizes between response arms: shifts, cutoffs, superiority and correlations."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cytotally.functions.numbers import PPM, PPM_PER_PERCENT, ppm_to_percent
from cytotally.functions.sql import (
    aggregate,
    extend,
    literal,
    is_in,
    over,
    quoted,
    stack,
)
from cytotally.operators.comparison import population_rows
from cytotally.operators.frequencies import as_shares
from cytotally.operators.histograms import (
    with_cumulative_counts,
    mid_rank,
    share_histogram,
)
from cytotally.operators.rank_tests import (
    ARM_COUNT_COLUMNS,
    arm_histogram,
    pairs_won,
    rank_sums,
    with_empty_groups,
)
from cytotally.operators.skew import join_aggregate, skew_aware_join
from cytotally.operators.summaries import Z_95
from cytotally.schema import POPULATIONS, RESPONSES
from cytotally.sources.scratch import checkpoint

_SHIFT_SCHEMA = (
    "population string, n_responders bigint, n_non_responders bigint, "
    "shift double, shift_low double, shift_high double"
)


def hodges_lehmann(
    view: DataFrame, populations: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Compute the median pairwise responder minus non-responder difference and its 95% interval.

    Pairs are never materialized. Differences up to a given bound are counted from the two value
    histograms, which have at most 1,000,001 rows, and each order statistic is found by bisection.
    """
    filtered = view.where(f"ppm IS NOT NULL AND {is_in('population', populations)}")
    groups = population_rows(view.sparkSession, populations)
    histogram = with_empty_groups(arm_histogram(filtered, ["population"]), groups)
    return histogram.groupBy("population").applyInPandas(
        _shift_from_histogram, _SHIFT_SCHEMA
    )


def _shift_from_histogram(key: tuple, histogram: pd.DataFrame) -> pd.DataFrame:
    histogram = histogram.dropna().sort_values("ppm")
    values = histogram["ppm"].to_numpy(np.int64)
    n1, n2 = (int(histogram[count_col].sum()) for count_col in ARM_COUNT_COLUMNS)
    n_pairs = n1 * n2
    # Fall back to Python integers when the pair count would overflow int64.
    responders = histogram["responders"].to_numpy(
        np.int64 if n_pairs < 2**63 else object
    )
    non_responder_tail = n2 - np.concatenate(
        [[0], histogram["non_responders"].cumsum()]
    )

    def count_pairs_up_to(difference: int) -> int:
        return int(
            responders
            @ non_responder_tail[np.searchsorted(values, values - difference)]
        )

    def find_kth_difference(rank: int) -> int:
        return bisect_left(range(-PPM, PPM + 1), rank, key=count_pairs_up_to) - PPM

    shift = low = high = math.nan
    if n_pairs:
        shift = (
            find_kth_difference((n_pairs + 1) // 2)
            + find_kth_difference(n_pairs // 2 + 1)
        ) / 2
    lower_rank = math.floor(
        n_pairs / 2 - Z_95 * math.sqrt(n_pairs * (n1 + n2 + 1) / 12)
    )
    if lower_rank >= 1:
        low, high = find_kth_difference(lower_rank), find_kth_difference(
            n_pairs + 1 - lower_rank
        )
    return pd.DataFrame(
        [[*key, n1, n2, *(ppm / PPM_PER_PERCENT for ppm in (shift, low, high))]]
    )


def best_cutoffs(
    view: DataFrame, group_cols: Sequence[str] = ("population",)
) -> DataFrame:
    """Compute the ROC AUC and the optimal cutoff by Youden's index for each group with both arms.

    ``direction`` indicates whether high or low shares predict response. Cutoffs are compared as
    exact fractions, with ties broken by the lowest cutoff.
    """
    histogram = arm_histogram(view.where("ppm IS NOT NULL"), group_cols)
    curve = with_cumulative_counts(
        histogram, group_cols, tallies=ARM_COUNT_COLUMNS
    ).where("responders_total > 0 AND non_responders_total > 0")
    n_pairs = "(double(responders_total) * non_responders_total)"
    curve = extend(
        extend(curve, auc=f"sum({pairs_won()}) {over(group_cols)} / {n_pairs}"),
        hits="""if(auc >= 0.5, responders_total - responders_through + responders,
            responders_through)""",
        rejections="""if(auc >= 0.5, non_responders_through - non_responders,
            non_responders_total - non_responders_through)""",
    )
    youden_score = (
        "1BD * hits * non_responders_total + 1BD * rejections * responders_total"
    )
    cutoffs = aggregate(
        curve,
        group_cols,
        auc="max(auc)",
        direction="if(max(auc) >= 0.5, 'high', 'low')",
        best=f"""max_by(
            struct({ppm_to_percent("ppm")} AS cutoff, hits / responders_total AS sensitivity,
                rejections / non_responders_total AS specificity),
            struct({youden_score}, -ppm))""",
    )
    return cutoffs.select(*group_cols, "auc", "direction", "best.*")


def screen_superiority(
    view: DataFrame,
    group_cols: Sequence[str],
    tolerance: float = 0.01,
    bin_ppm: int = 100,
) -> DataFrame:
    """Estimate P(responder share > non-responder share) to within ``tolerance``.

    Shares are binned to reduce the shuffle, and pairs within a bin count as ties. Those pairs
    bound the error. The rare groups whose error bound reaches the tolerance are recomputed exactly.
    """
    values = view.where(f"ppm IS NOT NULL AND {is_in('response', RESPONSES)}")
    bins = aggregate(
        extend(values, bin=f"ppm div {bin_ppm}"),
        [*group_cols, "bin"],
        responders="count_if(response = 'yes')",
        non_responders="count_if(response = 'no')",
        mixed="min(ppm) < max(ppm)",
    )
    n_pairs = "(double(sum(responders)) * sum(non_responders))"
    estimates = checkpoint(
        aggregate(
            with_cumulative_counts(bins, group_cols, "bin", ["non_responders"]),
            group_cols,
            n_responders="sum(responders)",
            n_non_responders="sum(non_responders)",
            superiority=f"try_divide(sum({pairs_won()}), {n_pairs})",
            doubt=f"try_divide(sum(if(mixed, responders / 2 * non_responders, 0)), {n_pairs})",
        )
    )
    within_tolerance = estimates.where(f"doubt < {literal(tolerance)}").drop("doubt")
    imprecise_groups = estimates.where(f"doubt >= {literal(tolerance)}").select(
        *group_cols
    )
    if imprecise_groups.isEmpty():
        return within_tolerance
    to_recompute = join_aggregate(
        values, imprecise_groups, group_cols, spread_by="sample", how="left_semi"
    )
    sums = rank_sums(arm_histogram(to_recompute, group_cols), group_cols)
    exact = extend(sums, superiority="u_statistic / n_pairs")
    return within_tolerance.union(exact.select(*within_tolerance.columns))


def correlations(
    complete_samples: DataFrame,
    group_col: str = "response",
    populations: Sequence[str] = POPULATIONS,
) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of population shares, per group."""
    shares = as_shares(complete_samples, populations).select(
        group_col, "sample", *map(quoted, populations)
    )
    cols_by_index = {str(index): quoted(name) for index, name in enumerate(populations)}
    values = checkpoint(shares).selectExpr(
        group_col, "sample", stack(cols_by_index, "place", "ppm")
    )
    series_keys = [group_col, "place"]
    centred = share_histogram(values, series_keys).selectExpr(
        *series_keys,
        "ppm",
        f"ppm - sum(n * ppm) {over(series_keys)} / n_total AS share",
        f"{mid_rank()} - (n_total + 1) / 2 AS rank",
    )
    ranked = aggregate(
        skew_aware_join(values, centred, [*series_keys, "ppm"], spread_by="sample"),
        [group_col, "sample"],
        **{
            f"{measure}_{index}": f"max(if(place = '{index}', {measure}, NULL))"
            for measure in ("share", "rank")
            for index in cols_by_index
        },
    )

    def build_corr_expr(measure: str, a: int, b: int) -> str:
        x, y = f"{measure}_{a}", f"{measure}_{b}"
        return f"try_divide(sum({x} * {y}), sqrt(sum({x} * {x}) * sum({y} * {y})))"

    pairs = ", ".join(
        f"""struct({literal(name_a)} AS population_a, {literal(name_b)} AS population_b,
            count(*) AS n_samples, {build_corr_expr("share", a, b)} AS pearson,
            {build_corr_expr("rank", a, b)} AS spearman)"""
        for (a, name_a), (b, name_b) in combinations(enumerate(populations), 2)
    )
    return aggregate(ranked, [group_col], pairs=f"array({pairs})").selectExpr(
        group_col, "inline(pairs)"
    )
