"""Match samples to the scheduled visits in their project's protocol."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cytotally.functions.sql import aggregate, extend, extend_with_barrier
from cytotally.operators.skew import join_aggregate
from cytotally.schema import TIME


def assign_visits(samples: DataFrame, schedules: DataFrame) -> DataFrame:
    """Assign each sample to a scheduled visit based on its ``project_id`` and time.

    ``schedule`` lists the project's planned times and ``satisfied`` those whose window contains the
    sample. ``planned_time`` is the nearest match, with ties going to the earlier visit. Each
    schedule is joined as one small array to avoid duplicating samples per visit.
    """
    project_visits = aggregate(
        schedules,
        ["project_id"],
        visits="sort_array(collect_list(struct(planned_time, earliest_time, latest_time)))",
    )
    in_window = (
        f"({TIME} BETWEEN visit.earliest_time AND visit.latest_time) IS NOT FALSE"
    )
    matched = extend_with_barrier(
        join_aggregate(
            samples, project_visits, ["project_id"], spread_by="sample", how="left"
        ),
        schedule="visits.planned_time",
        satisfied=f"filter(visits, visit -> {in_window}).planned_time",
    )
    nearest_expr = (
        f"array_min(transform(satisfied, at -> struct(abs({TIME} - at), at AS at))).at"
    )
    return extend(matched, planned_time=nearest_expr).drop("visits")


def missed_visits(assigned: DataFrame, *subject_cols: str) -> DataFrame:
    """Return, per subject, the ``planned_time`` of each visit with no sample in its window."""
    subjects = aggregate(
        assigned.selectExpr(
            *subject_cols, "schedule", "explode_outer(satisfied) AS planned_time"
        ),
        [*subject_cols, "schedule"],
        attended="collect_set(planned_time)",
    )
    missed_expr = "explode(array_except(schedule, attended)) AS planned_time"
    return subjects.selectExpr(*subject_cols, missed_expr)


def visit_log(samples: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return each sample's visit, ``deviation`` and ``status``, plus one row per missed visit."""
    assigned = assign_visits(samples, schedules)
    status_expr = f"""CASE WHEN schedule IS NULL THEN 'no_schedule'
        WHEN planned_time IS NULL THEN 'unscheduled'
        WHEN planned_time = {TIME} THEN 'on_time' ELSE 'in_window' END"""
    sample_visits = assigned.selectExpr(
        "subject",
        "planned_time",
        "sample",
        TIME,
        f"{TIME} - planned_time AS deviation",
        f"{status_expr} AS status",
    )
    missed = extend(missed_visits(assigned, "subject"), status="'missed'")
    return sample_visits.unionByName(missed, allowMissingColumns=True)
