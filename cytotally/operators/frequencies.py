"""Per-sample population frequencies and the base view for cohort analyses."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytotally.functions.numbers import PPM, divide_half_up, ppm_to_percent, share_ppm
from cytotally.functions.sql import aggregate, extend, literal, is_in, quoted, stack
from cytotally.operators.cohorts import ALL_SAMPLES, Cohort
from cytotally.operators.narrowing import prefilter_by_keys
from cytotally.operators.skew import fits_broadcast, skew_aware_join
from cytotally.schema import POPULATIONS, SAMPLE_FIELDS, Study
from cytotally.sources.scratch import as_table

FREQUENCY_COLUMNS = ("sample", "total_count", "population", "count", "percentage")
VIEW_COLUMNS = (
    "sample",
    "subject",
    "project",
    "condition",
    "sex",
    "response",
    *SAMPLE_FIELDS,
    "population",
    "count",
    "total_count",
    "percentage",
)

LYMPHOCYTES = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell")


def read_panel(cell_populations: DataFrame) -> dict[str, int]:
    """Collect the panel as a mapping from population name to id.

    Populations are pivoted into columns, so their number is capped at Spark's pivot limit.
    """
    limit = int(cell_populations.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    panel = cell_populations.select("population_name", "population_id").take(limit + 1)
    if len(panel) > limit:
        raise ValueError(
            f"More than {limit} populations; raise spark.sql.pivotMaxValues."
        )
    return dict(panel)


@dataclass(frozen=True)
class SampleCounts:
    """One row per sample, with its ``total_count`` and a count column per panel population.

    Counts are aggregated per sample before the shuffle and unpivoted only after all joins, so
    those steps process each sample once rather than once per population.
    """

    rows: DataFrame
    columns: Mapping[str, str]

    @classmethod
    def from_wide(
        cls, wide_df: DataFrame, populations: Sequence[str] = POPULATIONS
    ) -> SampleCounts:
        """Build from typed sheet rows, which are already one per sample and need no shuffle."""
        columns = {name: f"count_{index}" for index, name in enumerate(populations)}
        with_totals = extend(wide_df, total_count=total_of(populations))
        return cls(with_totals.withColumnsRenamed(columns), columns)

    @property
    def listed_cells(self) -> str:
        """SQL expression for a sample's total count over the panel populations."""
        return (
            " + ".join(f"coalesce({column}, 0)" for column in self.columns.values())
            or "0L"
        )

    def count_of(self, population: str) -> str:
        """Return the SQL expression for a population's count: null if missing or off the panel."""
        return self.columns.get(population, "bigint(NULL)")

    def transform(self, func: Callable[..., DataFrame], *args) -> SampleCounts:
        """Apply a function that preserves the count columns, e.g. a filter, join or checkpoint."""
        return SampleCounts(func(self.rows, *args), self.columns)

    def where(self, condition: str) -> SampleCounts:
        """Filter samples by a SQL condition."""
        return SampleCounts(self.rows.where(condition), self.columns)

    def only(self, *attributes: str) -> SampleCounts:
        """Select the sample id, counts, total and the given ``attributes``."""
        selected_cols = ["sample", *attributes, "total_count", *self.columns.values()]
        return SampleCounts(self.rows.select(*selected_cols), self.columns)

    def frequencies(self, populations: Sequence[str] | None = None) -> DataFrame:
        """Unpivot the counts of ``populations`` (default: the whole panel) and add their shares."""
        selected = self._chosen(populations)
        stack_expr = stack(
            {name: self.count_of(name) for name in selected}, "population", "count"
        )
        long_df = self.rows.selectExpr(*self._attributes(), stack_expr).where(
            "count IS NOT NULL"
        )
        return with_shares(long_df)

    def frequency_table(self) -> DataFrame:
        """Return the frequency report, ordered by sample id and then population name.

        Samples are sorted before the unpivot, which emits each sample's rows in name order.
        """
        ordered = SampleCounts(self.rows.orderBy("sample"), self.columns)
        return ordered.frequencies(sorted(self.columns)).select(*FREQUENCY_COLUMNS)

    def summarize(
        self,
        group_cols: Sequence[str],
        build_aggs: Callable[[str, str], Mapping[str, str]],
        populations: Sequence[str] | None = None,
    ) -> DataFrame:
        """Compute the aggregates from ``build_aggs(count, ppm)`` per group and population.

        Populations are aggregated in wide format, so each group is looked up and shuffled only
        once. A population missing from a group is aggregated over nulls.
        """
        selected = self._chosen(populations)
        shares = {
            f"ppm_{index}": share_ppm(self.count_of(name), "total_count")
            for index, name in enumerate(selected)
        }
        summaries = []
        for name, ppm in zip(selected, shares, strict=True):
            exprs = {
                "population": literal(name),
                **build_aggs(self.count_of(name), ppm),
            }
            summaries.append(
                f"struct({', '.join(f'{exprs[field]} AS {field}' for field in exprs)})"
            )
        df = extend(self.rows, **shares)
        grouped = aggregate(df, group_cols, summaries=f"array({', '.join(summaries)})")
        return grouped.selectExpr(*group_cols, "inline(summaries)")

    def wide(self, populations: Sequence[str] = POPULATIONS) -> DataFrame:
        """Return samples with counts for all ``populations``, in columns named by population."""
        counts = {name: self.count_of(name) for name in populations}
        all_present = " AND ".join(f"{count} IS NOT NULL" for count in counts.values())
        aliased_cols = (f"{count} AS {quoted(name)}" for name, count in counts.items())
        return self.rows.where(all_present).selectExpr(
            *self._attributes(), *aliased_cols
        )

    def complete(self, populations: Sequence[str] = POPULATIONS) -> DataFrame:
        """Like ``wide``, but keep only samples with a positive total and no other populations."""
        return self.wide(populations).where(
            f"n_counts = {len(populations)} AND total_count > 0"
        )

    def _chosen(self, populations: Sequence[str] | None) -> Sequence[str]:
        """Return ``populations``, else the panel, else the defaults, as a stack cannot be empty."""
        return populations or list(self.columns) or POPULATIONS

    def _attributes(self) -> list[str]:
        return [
            quoted(name)
            for name in self.rows.columns
            if name not in self.columns.values()
        ]


def sample_counts(study: Study) -> SampleCounts:
    """Pivot counts to one row per sample, keeping samples with at least one panel population.

    ``total_count`` and ``n_counts`` include populations outside the panel; ``n_listed`` does not.
    """
    panel = read_panel(study.cell_populations)
    columns = {name: f"count_{index}" for index, name in enumerate(panel)}
    pivoted = aggregate(
        study.cell_counts.withColumnRenamed("sample_id", "sample"),
        ["sample"],
        total_count="sum(count)",
        n_counts="count(*)",
        n_listed=f"count_if({is_in('population_id', panel.values())})",
        **{
            column: f"max(if(population_id = {panel[name]}, count, NULL))"
            for name, column in columns.items()
        },
    )
    return SampleCounts(pivoted.where("n_listed > 0"), columns)


def samples_with_metadata(
    study: Study,
    cohort: Cohort = ALL_SAMPLES,
    how: str = "inner",
    extras: Sequence[DataFrame] = (),
) -> DataFrame:
    """Join the cohort's samples to their subject and project attributes, without counts.

    Each cohort filter is applied to its own table first, so it is pushed down to the scan. With
    ``how="left"`` every stored sample is kept, with nulls where there is no match. Any ``extras``
    are joined on ``sample`` first, while the stored samples are still bucketed.
    """
    samples = cohort.preselect(
        study.samples.withColumnsRenamed(
            {"sample_id": "sample", "subject_id": "subject"}
        )
    )
    subjects = cohort.preselect(
        study.subjects.withColumnRenamed("subject_id", "subject")
    )
    projects = cohort.preselect(
        study.projects.withColumnRenamed("project_name", "project")
    )
    joined = samples
    for extra in extras:
        joined = joined.join(extra, "sample", how)
    joined = skew_aware_join(
        joined, subjects, ["subject"], "sample", how, keys_from=samples
    )
    return skew_aware_join(joined, projects, ["project_id"], "sample", how)


def with_attributes(df: DataFrame, study: Study) -> DataFrame:
    """Right-join per-sample ``df`` to all stored samples and their attributes."""
    return df.join(samples_with_metadata(study, how="left"), "sample", "right")


def analysis_samples(study: Study, cohort: Cohort = ALL_SAMPLES) -> SampleCounts:
    """Return the cohort's samples that have counts, a subject and a project.

    Cohort members are resolved first, so other samples' counts are filtered out during the scan.
    The rest are shuffled once, by sample, or not at all if bucketed. The samples table bounds the
    size of the member ids; if it is too large to broadcast, the members are materialized.
    """
    members, counts = samples_with_metadata(study, cohort), study.cell_counts
    if cohort.criteria() and not cohort.sample and fits_broadcast(study.samples):
        ids = F.broadcast(members.selectExpr("sample AS sample_id"))
        counts = counts.join(ids, "sample_id", "left_semi")
    elif cohort.criteria():
        members = as_table(members)
        counts = prefilter_by_keys(
            counts, members.selectExpr("sample AS sample_id"), "sample_id"
        )
    pivoted = sample_counts(replace(study, cell_counts=counts))
    return pivoted.transform(lambda df: df.join(members, "sample"))


def analysis_view(
    study: Study, cohort: Cohort = ALL_SAMPLES, populations: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per cohort sample and population, with attributes, count, total and share.

    Totals always cover the whole sample, regardless of the requested ``populations``.
    """
    return analysis_samples(study, cohort).frequencies(populations)


def with_shares(counts: DataFrame) -> DataFrame:
    """Add ``count`` as a share of ``total_count``: exact in ``ppm``, and as a ``percentage``."""
    return extend(
        extend(counts, ppm=share_ppm("count", "total_count")),
        percentage=ppm_to_percent("ppm"),
    )


def total_of(populations: Sequence[str] = POPULATIONS) -> str:
    """Return a SQL expression that sums the count columns of a wide row."""
    return f"({' + '.join(map(quoted, populations))})"


def as_shares(
    wide_df: DataFrame, populations: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Replace each count column with its share of the row total, in parts per million."""
    shares = {name: share_ppm(quoted(name), "total_count") for name in populations}
    return extend(extend(wide_df, total_count=total_of(populations)), **shares)


def wide_frequencies(
    wide_df: DataFrame, populations: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Unpivot typed sheet rows to one row per count, with its share."""
    return SampleCounts.from_wide(wide_df, populations).frequencies()


def subject_means(samples: SampleCounts, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact mean share per group, subject and population, to the nearest ``ppm``."""
    means = samples.summarize(
        [*group_cols, "subject"],
        lambda _, ppm: {"ppm": divide_half_up(f"sum({ppm})", f"count({ppm})")},
    )
    return means.where("ppm IS NOT NULL")


def sample_totals(cell_counts: DataFrame) -> DataFrame:
    """Compute the row count and total cell count per ``sample_id``."""
    return aggregate(
        cell_counts, ["sample_id"], n_counts="count(*)", total_count="sum(count)"
    )


def check_closure(samples: SampleCounts) -> DataFrame:
    """Check that each sample's rounded percentages sum to 100.00, and count missing populations."""
    count_cols = samples.columns.values()
    shares = [
        f"coalesce({share_ppm(column, 'total_count')}, 0)" for column in count_cols
    ]
    hundredths = divide_half_up(f"({' + '.join(shares) or '0'})", "100")
    return extend(
        samples.rows, hundredths=f"if(total_count > 0, {hundredths}, NULL)"
    ).selectExpr(
        "sample",
        "n_listed AS n_populations",
        f"{len(samples.columns)} - n_listed AS n_absent",
        "hundredths / 100D AS percentage_sum",
        f"hundredths <=> {PPM // 100} AS closed",
    )


def subpanel_shares(
    samples: SampleCounts,
    panel: Sequence[str] = LYMPHOCYTES,
    ratios: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Compute percentages of a sub-panel's total, and named ratios between pairs of its counts."""
    return extend(samples.wide(panel), panel_total=total_of(panel)).selectExpr(
        "sample",
        "panel_total",
        *(
            f"{ppm_to_percent(share_ppm(quoted(name), 'panel_total'))} AS {quoted(f'{name}_share')}"
            for name in panel
        ),
        *(
            f"try_divide({quoted(numerator)}, {quoted(denominator)}) AS {quoted(name)}"
            for name, (numerator, denominator) in (ratios or {}).items()
        ),
    )
