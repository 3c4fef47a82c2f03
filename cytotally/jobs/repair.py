"""Restore a study's referential integrity after a table-by-table copy left orphaned rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from cytotally.functions.sql import aggregate, extend, literal
from cytotally.operators.skew import skew_aware_join
from cytotally.schema import Study
from cytotally.sources.scratch import as_table
from cytotally.sources.store import StudyStore

_KEPT = "'kept'"


def repair(study: Study, store: StudyStore) -> DataFrame:
    """Publish a copy of ``study`` without orphaned rows. Parents with no children are kept.

    Orphans are quarantined unchanged in the same version, tagged with their ``table_name``. Their
    ``reason`` is the first broken foreign key on the path to a project, or otherwise the missing
    population. Returns the written row and cell counts per table and ``outcome``.
    """
    projects_df = extend(study.projects, reason=_KEPT)
    populations_df = extend(study.cell_populations, reason=_KEPT)
    subjects_df = as_table(
        _propagate_parent_reason(
            study.subjects, projects_df, "project_id", "no_project"
        )
    )
    samples_df = as_table(
        _propagate_parent_reason(study.samples, subjects_df, "subject_id", "no_subject")
    )
    counts_df = _propagate_parent_reason(
        study.cell_counts, populations_df, "population_id", "no_population"
    )
    counts_df = as_table(
        _propagate_parent_reason(counts_df, samples_df, "sample_id", "no_sample")
    )
    tagged_tables = Study(
        projects_df, subjects_df, samples_df, populations_df, counts_df
    ).tables()

    valid_tables = {
        name: df.where(f"reason = {_KEPT}").drop("reason")
        for name, df in tagged_tables.items()
    }
    published_study = store.replace(
        Study(**valid_tables), _union_tables(tagged_tables).where(f"reason != {_KEPT}")
    )
    written_df = extend(
        _union_tables(published_study.tables()), reason=_KEPT
    ).unionByName(store.quarantine())
    return aggregate(
        written_df.withColumnRenamed("reason", "outcome"),
        ["table_name", "outcome"],
        n_rows="count(*)",
        total_cells="sum(count)",
    )


def _propagate_parent_reason(
    child_df: DataFrame, parent_df: DataFrame, join_key: str, orphan_reason: str
) -> DataFrame:
    """Cascade a rejected parent's ``reason`` to its children; orphans get ``orphan_reason``."""
    child_reason = "reason" if "reason" in child_df.columns else _KEPT
    parent_reasons_df = parent_df.selectExpr(join_key, "reason AS inherited")
    joined_df = skew_aware_join(
        child_df,
        parent_reasons_df,
        [join_key],
        ", ".join(child_df.columns[:2]),
        how="left",
    )
    reason_expr = f"if(inherited = {_KEPT}, {child_reason}, coalesce(inherited, {literal(orphan_reason)}))"
    return joined_df.selectExpr(
        *child_df.drop("reason").columns, f"{reason_expr} AS reason"
    )


def _union_tables(tables: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.selectExpr(f"'{name}' AS table_name", "*") for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
