"""Logistic regression baseline for the label.

MLlib's logistic regression never regularizes its intercept, and takes dozens of passes over cached rows.
With 21 weights, Newton's method needs about six passes and no cache: each task reduces its rows to a
gradient and a 21 by 21 Hessian, Spark sums those, and only the sums are collected to the driver.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factorloom.functions.numbers import double_literal
from factorloom.operators.frames import aggregate, create_small_dataframe
from factorloom.schemas import FEATURES

WEIGHT_SCHEMA = "term string, weight double"


class _Objective(NamedTuple):
    """The regularized mean log loss at given weights, with its gradient and Hessian (``curvature``)."""

    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


def _evaluate_objective(
    examples: DataFrame, weights: np.ndarray, penalty: float
) -> _Objective | None:
    """Evaluate the objective in one pass, or return None for empty input. The label must be the last column."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            columns = np.array(
                [column.to_numpy() for column in batch.columns], dtype=float
            )
            signed_terms = columns[:-1] * (2 * columns[-1] - 1)
            losses = np.logaddexp(0, -weights @ signed_terms)
            error_prob = -np.expm1(-losses)
            hessian = (signed_terms * error_prob * (1 - error_prob)) @ signed_terms.T
            totals = np.concatenate(
                [
                    [len(batch), losses.sum()],
                    -signed_terms @ error_prob,
                    hessian.ravel(),
                ]
            )
            yield pa.record_batch({"place": np.arange(len(totals)), "total": totals})

    summed_rows = aggregate(
        examples.mapInArrow(compute_partial_sums, "place bigint, total double"),
        ["place"],
        "sum(total)",
    ).collect()
    if not summed_rows:
        return None
    count, *totals = (total for _, total in sorted(summed_rows))
    (loss,), gradient, hessian = np.split(
        np.divide(totals, count), [1, 1 + len(weights)]
    )
    return _Objective(
        loss + penalty * weights @ weights,
        gradient + 2 * penalty * weights,
        hessian.reshape(len(weights), -1) + 2 * penalty * np.eye(len(weights)),
    )


def fit_logistic(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    *,
    penalty: float = 0.005,
    clip: float = 5.0,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Fit weights that minimize the mean log loss plus ``penalty`` times their squared L2 norm, intercept included.

    Features are clipped to ``[-clip, clip]``. Iteration stops once a step is within ``tolerance``, leaving an
    error of about its square. Empty input returns an empty DataFrame.
    """
    if min(penalty, tolerance) <= 0:
        raise ValueError(
            "penalty and tolerance must be positive, or the search need not end"
        )
    limit = double_literal(clip)
    clipped = [
        f"greatest(-{limit}, least({limit}, {name})) AS {name}" for name in features
    ]
    examples = df.selectExpr(*clipped, "1D AS intercept", "label")

    weights = np.zeros(len(features) + 1)
    current = _evaluate_objective(examples, weights, penalty)
    if current is None:
        return create_small_dataframe(df.sparkSession, [], WEIGHT_SCHEMA)
    step = np.linalg.solve(current.curvature, current.gradient)
    while np.linalg.norm(step) > tolerance:
        candidate = _evaluate_objective(examples, weights - step, penalty)
        if candidate.loss < current.loss:
            weights = weights - step
            current = candidate
            step = np.linalg.solve(candidate.curvature, candidate.gradient)
        else:
            step = step / 2
    coefficients = zip([*features, "intercept"], (weights - step).tolist(), strict=True)
    return create_small_dataframe(df.sparkSession, coefficients, WEIGHT_SCHEMA)
