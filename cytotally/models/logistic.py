"""Predict response from a subject's baseline profile with ridge logistic regression.

Newton's method needs only a few passes over the subjects, and each pass is shared by all the
cross-validation models.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cytotally.errors import NotConverged
from cytotally.functions.sql import extend, is_in, quoted
from cytotally.models.features import as_matrix, sum_over_batches, weighted_sum
from cytotally.operators.ordering import with_row_number
from cytotally.schema import POPULATIONS, RESPONSES
from cytotally.sources.scratch import checkpoint
from cytotally.sources.tables import small_table

_DEMOGRAPHICS = {"age": "age", "male": "int(sex = 'M')"}

# The percentages sum to 100 and are collinear, so drop the last for interpretable coefficients.
EXPLANATORY_FEATURES = {name: quoted(name) for name in POPULATIONS[:-1]} | _DEMOGRAPHICS
PREDICTIVE_FEATURES = {name: quoted(name) for name in POPULATIONS} | _DEMOGRAPHICS

_ASSESSED = is_in("response", RESPONSES)
_NO_FOLD = 0
_MAX_ITERATIONS = 100

# Newton's method converges quadratically: after a step this small, the error is about its square.
_STEP_TOLERANCE = 1e-3


@dataclass
class _Model:
    """Solver state for one model. Coefficients apply to features standardized by ``scaling``."""

    scaling: np.ndarray
    n_subjects: int
    coefficients: np.ndarray
    step: np.ndarray = field(default_factory=lambda: np.array(np.inf))
    objective: float = np.inf

    @classmethod
    def begin(cls, stats: np.ndarray) -> _Model | None:
        """Initialize from the loss statistics at zero coefficients, which hold the feature moments.

        Return None if the training data has only one class.
        """
        moments = 4 * stats[:-2]
        n_subjects = round(4 * stats[0, 0])
        if round(2 * abs(stats[-2, 0])) == n_subjects:
            return None
        means = moments[0] / n_subjects
        scatter = np.diag(moments) - n_subjects * means**2
        has_variance = scatter > 1e-12 * np.diag(moments)
        scales = has_variance / np.sqrt(
            np.where(has_variance, scatter, 1) / (n_subjects - 1)
        )
        scaling = np.diag(scales)
        scaling[0] = -means * scales
        scaling[0, 0] = 1
        return cls(scaling, n_subjects, np.zeros(len(scaling)))

    @property
    def raw_coefficients(self) -> np.ndarray:
        return self.scaling @ self.coefficients

    @property
    def converged(self) -> bool:
        return bool(np.abs(self.step).max() < _STEP_TOLERANCE)

    def advance(self, stats: np.ndarray, penalty: float) -> None:
        """Take a Newton step, or backtrack by half the last step if the objective increased."""
        ridge = np.full(len(self.scaling), float(penalty))
        ridge[0] = 0
        objective = stats[-1, 0] + ridge @ self.coefficients**2 / 2
        if objective > self.objective:
            self.step = self.step / 2
            self.coefficients -= self.step
            return
        hessian = self.scaling.T @ stats[:-2] @ self.scaling + np.diag(ridge)
        gradient = self.scaling.T @ stats[-2] + ridge * self.coefficients
        self.objective, self.step = objective, -np.linalg.solve(hessian, gradient)
        self.coefficients += self.step


def _fit(
    subjects: DataFrame,
    features: Mapping[str, str],
    holdout_folds: Sequence[int],
    penalty: float,
) -> list[_Model | None]:
    """Fit one model per holdout fold, training on the assessed subjects of all other folds."""
    terms = ["1", *features.values()]
    feature_exprs = (f"double({term}) AS x{i}" for i, term in enumerate(terms))
    dataset = subjects.selectExpr(
        "fold", "int(response = 'yes') AS label", *feature_exprs
    )
    shape = (len(holdout_folds), len(terms) + 2, len(terms))

    def compute_loss_stats(coefficients: list[np.ndarray]) -> np.ndarray:
        """Return each model's log loss Hessian, followed by a gradient row and a loss row."""

        def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
            matrix, stats = as_matrix(batch), np.zeros(shape)
            for i, fold in enumerate(holdout_folds):
                training = matrix[matrix[:, 0] != fold]
                labels, x = training[:, 1], training[:, 2:]
                logits = x @ coefficients[i]
                probabilities = np.exp(-np.logaddexp(0, -logits))
                stats[i, :-2] = (x.T * (probabilities * (1 - probabilities))) @ x
                stats[i, -2] = (probabilities - labels) @ x
                stats[i, -1, 0] = (np.logaddexp(0, logits) - labels * logits).sum()
            return stats

        return sum_over_batches(dataset, compute_batch_stats, shape)

    zeros = np.zeros(len(terms))
    stats = compute_loss_stats([zeros] * len(holdout_folds))
    models = [_Model.begin(model_stats) for model_stats in stats]
    for _ in range(_MAX_ITERATIONS):
        for model, model_stats in zip(models, stats, strict=True):
            if model and not model.converged:
                model.advance(model_stats, penalty)
        if all(model.converged for model in models if model):
            return models
        stats = compute_loss_stats(
            [model.raw_coefficients if model else zeros for model in models]
        )
    raise NotConverged(
        f"The logistic model did not converge in {_MAX_ITERATIONS} passes."
    )


def response_coefficients(
    profiles: DataFrame,
    features: Mapping[str, str] = EXPLANATORY_FEATURES,
    penalty: float = 1.0,
) -> DataFrame:
    """Estimate the change in log odds of response per standard deviation of each feature.

    The fit minimizes the summed log loss plus ``penalty`` / 2 times the squared coefficients,
    excluding the intercept. The result is empty unless both response classes are present.
    """
    subjects = checkpoint(extend(profiles.where(_ASSESSED), fold="1"))
    (model,) = _fit(subjects, features, [_NO_FOLD], penalty)
    terms = (
        zip(["intercept", *features], model.coefficients, strict=True) if model else []
    )
    rows = [(term, coefficient, model.n_subjects) for term, coefficient in terms]
    schema = "term string, coefficient double, n_subjects bigint"
    return small_table(profiles.sparkSession, rows, schema)


def predict_response(
    profiles: DataFrame,
    features: Mapping[str, str] = PREDICTIVE_FEATURES,
    n_folds: int = 5,
    penalty: float = 10.0,
) -> DataFrame:
    """Predict each subject's out-of-sample probability of response.

    Assessed subjects are assigned to folds round-robin by id and scored by a model fitted on the
    other folds, including its scaling. Unassessed subjects have no fold and are scored by a model
    fitted on all assessed subjects. The probability is null if the training set lacks either class.
    """
    profiles = checkpoint(profiles)
    numbered = with_row_number(profiles.where(_ASSESSED), ["subject"], "turn")
    assessed = extend(numbered, fold=f"(turn - 1) % {n_folds} + 1").drop("turn")
    folds = [_NO_FOLD, *range(1, n_folds + 1)]
    terms = ["1", *features.values()]
    logit_cases = " ".join(
        f"WHEN {fold} THEN {weighted_sum(model.raw_coefficients, terms) if model else 'NULL'}"
        for fold, model in zip(
            folds, _fit(assessed, features, folds, penalty), strict=True
        )
    )
    unassessed = profiles.where(f"{_ASSESSED} IS NOT TRUE")
    return assessed.unionByName(unassessed, allowMissingColumns=True).selectExpr(
        "subject",
        "response",
        "fold",
        f"1 / (1 + exp(-double(CASE coalesce(fold, {_NO_FOLD}) {logit_cases} END))) AS probability",
    )
