"""The dashboard's sample filter, applied to one selection (a pick) or a table of selections."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from cytotally.functions.numbers import format_thousands
from cytotally.functions.sql import aggregate, extend, is_in
from cytotally.operators.frequencies import SampleCounts, sample_counts
from cytotally.operators.narrowing import prefilter_by_keys
from cytotally.operators.ordering import with_row_number
from cytotally.operators.skew import skew_aware_join
from cytotally.schema import Study
from cytotally.sources.scratch import checkpoint

_COUNT_COLUMNS = ("n_samples", "n_rows", "total_cells")


def sample_options(samples: SampleCounts) -> DataFrame:
    """Return the selectable samples with their total counts, numbered in sample id order."""
    return with_row_number(
        samples.rows.select("sample", "total_count"), ["sample"], "sort_position"
    )


def _explode_picks(picks: DataFrame) -> DataFrame:
    """Explode each pick into one row per distinct sample id, or one null-id row if it is empty."""
    return picks.selectExpr(
        "pick_id",
        "(cardinality(sample_ids) > 0) IS NOT TRUE AS shows_all",
        "explode_outer(array_distinct(sample_ids)) AS sample",
    )


def frequencies_for_samples(study: Study, sample_ids: Sequence[str] = ()) -> DataFrame:
    """Return the sorted frequency table for ``sample_ids``, or for all samples if none are given.

    The filter is pushed down to the scan, so a stored study reads only the matching count pages.
    """
    if sample_ids:
        study = replace(
            study, cell_counts=study.cell_counts.where(is_in("sample_id", sample_ids))
        )
    return sample_counts(study).frequency_table()


def frequencies_by_pick(study: Study, picks: DataFrame) -> DataFrame:
    """Return the frequencies of the samples in each pick. Unknown and null ids match nothing.

    Counts of unselected samples are filtered out before aggregation.
    """
    selections = _explode_picks(picks).drop("shows_all")
    counts = prefilter_by_keys(
        study.cell_counts, selections.selectExpr("sample AS sample_id"), "sample_id"
    )
    samples = sample_counts(replace(study, cell_counts=counts))
    selected = samples.transform(
        lambda df: skew_aware_join(selections, df, ["sample"], "pick_id")
    )
    return selected.frequencies()


def pick_overview(samples: SampleCounts, picks: DataFrame) -> DataFrame:
    """Return the size and caption of each pick's frequency table; an empty pick selects all rows.

    The unfiltered totals are computed once and reused for every empty pick.
    """
    cells_expr = f"{samples.listed_cells} AS total_cells"
    sizes = samples.rows.selectExpr(
        "sample", "1L AS n_samples", "n_listed AS n_rows", cells_expr
    )
    sizes = checkpoint(sizes)
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in _COUNT_COLUMNS}
    totals = aggregate(sizes, [], **sum_exprs).first()
    overview = aggregate(
        skew_aware_join(
            _explode_picks(picks), sizes, ["sample"], spread_by="pick_id", how="left"
        ),
        ["pick_id", "shows_all"],
        **{
            name: f"if(shows_all, {totals[name]}L, {expr})"
            for name, expr in sum_exprs.items()
        },
    )
    return extend(overview, caption=f"{format_thousands('n_rows')} || ' rows'")
