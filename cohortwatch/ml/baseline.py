"""A class-balanced logistic regression, used as the baseline for evaluating the forest model.

It minimises the weighted logistic loss plus an L2 penalty of half the sum of squared coefficients (intercept excluded).
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from cohortwatch.errors import InputError
from cohortwatch.functions.literals import create_small_dataframe
from cohortwatch.ml.dataset import balanced_weight, class_counts
from cohortwatch.ml.examples import (
    EXAMPLE_COLUMNS,
    TARGET,
    WEIGHT,
    build_balanced_examples,
)
from cohortwatch.ml.preparation import FEATURES_COLUMN, Preprocessor
from cohortwatch.schema import (
    CATEGORICAL_FEATURES,
    INT,
    LABEL,
    NUMERIC_FEATURES,
    SCORE,
    build_schema,
)

log = logging.getLogger(__name__)

MAX_ITERATIONS = 2000
STEP_TOLERANCE = 1e-7
# A fit has converged if no component of the objective's gradient exceeds this, per training row.
GRADIENT_TOLERANCE = 1e-6

# Rare categories leave the loss almost flat in some directions. MLlib's L-BFGS then takes hundreds of passes
# over the data. Newton's method takes fewer than ten, but aggregates a width-by-width Hessian in each.
MAX_NEWTON_WIDTH = 512


class SolverResult(NamedTuple):
    """A solver's final coefficients and iteration count. The last coefficient is the intercept.

    ``converged`` is set by the same gradient tolerance check for every solver.
    """

    coefficients: list[float]
    iterations: int
    converged: bool = False


@dataclass(frozen=True)
class BaselineModel:
    """A fitted logistic regression and the preprocessor used to train it."""

    preparation: Preprocessor
    solution: SolverResult

    def score(self, rows: DataFrame, output: str = SCORE) -> DataFrame:
        """Add the predicted risk probability as the ``output`` column, which is never null."""
        *feature_weights, intercept = self.solution.coefficients
        weighted_sum_df = self.preparation.with_weighted_sum(
            rows.drop(output), feature_weights, output
        )
        return weighted_sum_df.withColumn(
            output, 1 / (1 + F.exp(-(F.col(output) + intercept)))
        )

    def fit_summary(self, spark: SparkSession) -> DataFrame:
        """Return a single-row DataFrame with the convergence status and iteration count."""
        schema = build_schema(converged=BooleanType(), iterations=INT)
        return create_small_dataframe(
            spark, [(self.solution.converged, self.solution.iterations)], schema
        )


def fit_baseline(
    training_df: DataFrame,
    numeric_columns: Sequence[str] = NUMERIC_FEATURES,
    categorical_columns: Sequence[str] = CATEGORICAL_FEATURES,
    max_iterations: int = MAX_ITERATIONS,
) -> BaselineModel:
    """Fit the baseline on all of ``training_df``, which is scanned several times."""
    counts = class_counts(training_df)
    if len(counts) < 2:
        raise InputError("the logistic baseline needs training rows of both classes")
    preprocessor = Preprocessor.fit(
        training_df, numeric_columns, categorical_columns, scale=True
    )
    examples_df = build_balanced_examples(preprocessor, training_df, counts)
    num_features = preprocessor.encoder.width
    if num_features <= MAX_NEWTON_WIDTH:
        solution = _solve_newton(examples_df, num_features, max_iterations)
    else:
        solution = _solve_lbfgs(examples_df, sum(counts.values()), max_iterations)
    gradient = _compute_gradient(
        BaselineModel(preprocessor, solution), training_df, counts
    )
    converged = bool(
        np.abs(gradient).max() <= GRADIENT_TOLERANCE * sum(counts.values())
    )
    if not converged:
        log.warning(
            "the logistic baseline did not converge in %d iterations",
            solution.iterations,
        )
    return BaselineModel(preprocessor, solution._replace(converged=converged))


def _compute_gradient(
    baseline: BaselineModel, training_df: DataFrame, counts: Mapping[int, int]
) -> np.ndarray:
    """Compute the objective's gradient at the baseline's coefficients in one pass, for any number of features."""
    scored_df = baseline.preparation.transform(
        baseline.score(training_df.filter(F.col(LABEL).isin(0, 1)))
    )
    weighted_error = balanced_weight(counts) * F.abs(F.col(SCORE) - F.col(LABEL))
    class_sums_df = (
        scored_df.filter(weighted_error > 0)
        .groupBy(LABEL)
        .agg(
            Summarizer.sum(F.col(FEATURES_COLUMN), weighted_error),
            F.sum(weighted_error),
        )
    )
    class_gradients = [
        (1 - 2 * label) * np.append(feature_sums.toArray(), error_sum)
        for label, feature_sums, error_sum in class_sums_df.collect()
    ]
    return sum(class_gradients, np.append(baseline.solution.coefficients[:-1], 0.0))


def _solve_lbfgs(
    examples_df: DataFrame, total_weight: float, max_iterations: int
) -> SolverResult:
    # MLlib divides the loss by the total weight, so the penalty is divided too.
    model = LogisticRegression(
        regParam=1 / total_weight,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-13,
        **EXAMPLE_COLUMNS
    ).fit(examples_df)
    return SolverResult(
        [*model.coefficients.toArray().tolist(), model.intercept],
        model.summary.totalIterations,
    )


def _solve_newton(
    examples_df: DataFrame, num_features: int, max_iterations: int
) -> SolverResult:
    penalty_mask = np.append(np.ones(num_features), 0.0)
    coefficients = np.zeros(num_features + 1)
    best_loss = np.inf
    step = np.zeros(num_features + 1)
    for iteration in range(1, max_iterations + 1):
        candidate = coefficients - step
        loss, gradient, hessian = _compute_loss_and_derivatives(examples_df, candidate)
        loss += penalty_mask @ candidate**2 / 2
        if loss > best_loss and not np.isclose(loss, best_loss, rtol=1e-9):
            step /= 2
            continue
        coefficients, best_loss = candidate, loss
        step = np.linalg.solve(
            hessian + np.diag(penalty_mask), gradient + penalty_mask * coefficients
        )
        if np.abs(step).max() < STEP_TOLERANCE:
            return SolverResult((coefficients - step).tolist(), iteration)
    return SolverResult(coefficients.tolist(), max_iterations)


def _compute_loss_and_derivatives(
    examples_df: DataFrame, at: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the weighted logistic loss, gradient and Hessian, summing within and then across partitions."""
    num_params = len(at)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss = 0.0
        gradient = np.zeros(num_params)
        hessian = np.zeros((num_params, num_params))
        for batch in batches:
            features = (
                batch[FEATURES_COLUMN].flatten().to_numpy().reshape(-1, num_params)
            )
            target = batch[TARGET].to_numpy()
            weight = batch[WEIGHT].to_numpy()
            log_odds = features @ at
            probability = np.exp(-np.logaddexp(0, -log_odds))
            loss += weight @ (np.logaddexp(0, log_odds) - target * log_odds)
            gradient += features.T @ (weight * (probability - target))
            hessian += (
                features.T * (weight * probability * (1 - probability))
            ) @ features
        sums = np.concatenate([[loss], gradient, hessian.ravel()])
        yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums})

    with_intercept_df = examples_df.withColumn(
        FEATURES_COLUMN, F.array_append(vector_to_array(F.col(FEATURES_COLUMN)), 1.0)
    )
    sums_df = (
        with_intercept_df.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    sums = sums_df.toArrow().sort_by("cell")["sum(value)"].to_numpy()
    return (
        sums[0],
        sums[1 : num_params + 1],
        sums[num_params + 1 :].reshape(num_params, num_params),
    )
