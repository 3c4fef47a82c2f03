"""Filter samples by cohorts defined in code or saved in a table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame

from cytotally.functions.sql import extend, is_in
from cytotally.operators.skew import skew_aware_join
from cytotally.schema import RESPONSES, TIME

FilterValue = str | Sequence[str] | None


@dataclass(frozen=True)
class Cohort:
    """Sample filters combined with AND, each a single value or a list of values.

    An omitted or empty filter matches everything. Otherwise strings are compared exactly and null
    never matches.
    """

    project: FilterValue = None
    condition: FilterValue = None
    sex: FilterValue = None
    response: FilterValue = None
    treatment: FilterValue = None
    sample_type: FilterValue = None
    time_from_treatment_start: int | Sequence[int] | None = None
    sample: FilterValue = None

    def criteria(self) -> dict[str, str]:
        """Return the SQL predicate for each filtered column."""
        predicates = {}
        for column, filter_value in asdict(self).items():
            values = (
                [filter_value] if isinstance(filter_value, str | int) else filter_value
            )
            if values:
                predicates[column] = is_in(column, values)
        return predicates

    def select(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to the cohort."""
        return df.where(any_of(self))

    def preselect(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` before a join, applying only the predicates on columns it contains."""
        predicates = [
            expr for column, expr in self.criteria().items() if column in df.columns
        ]
        return df.where(" AND ".join(predicates)) if predicates else df


def any_of(*cohorts: Cohort) -> str:
    """Build a SQL predicate matching rows that belong to at least one of the cohorts."""
    return " OR ".join(
        " AND ".join(cohort.criteria().values()) or "true" for cohort in cohorts
    )


ALL_SAMPLES = Cohort()

# Standard trial cohorts: PBMC samples from melanoma patients on the study drug, the subsets with an
# assessed response and/or taken at baseline, and male responders at baseline on any treatment.
TRIAL = Cohort(condition="melanoma", treatment="miraclib", sample_type="PBMC")
ASSESSED = replace(TRIAL, response=RESPONSES)
BASELINE = replace(TRIAL, time_from_treatment_start=0)
ASSESSED_BASELINE = replace(ASSESSED, time_from_treatment_start=0)
MALE_RESPONDERS = Cohort(
    condition="melanoma", sex="M", response="yes", time_from_treatment_start=0
)

# Maps each sample attribute to the saved cohort's array column of allowed values.
_SAVED_FILTER_COLUMNS = {
    "project": "project_names",
    "sex": "sexes",
    "response": "responses",
    "treatment": "treatments",
    "sample_type": "sample_types",
    TIME: "times",
}


def match_saved_cohorts(samples: DataFrame, specs: DataFrame) -> DataFrame:
    """Return one row per sample and matching saved cohort, with ``cohort_name`` added.

    Uses an equi-join on ``condition``, with a wildcard join key for cohorts that allow any
    condition. The remaining filters are applied after the join.
    """
    keyed_specs = specs.selectExpr(
        "cohort_name",
        *_SAVED_FILTER_COLUMNS.values(),
        """explode(if(cardinality(conditions) > 0,
            transform(array_distinct(conditions), name -> '=' || name), array('*'))) AS heading""",
    )
    keyed_samples = extend(samples, heading="explode(array('=' || condition, '*'))")
    predicate = " AND ".join(
        f"if(cardinality({filter_col}) > 0, array_contains({filter_col}, {column}), true)"
        for column, filter_col in _SAVED_FILTER_COLUMNS.items()
    )
    matched = skew_aware_join(
        keyed_samples, keyed_specs, ["heading"], spread_by="sample"
    ).where(predicate)
    return matched.drop("heading", *_SAVED_FILTER_COLUMNS.values())
