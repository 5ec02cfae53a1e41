"""Each day's reward for every feature with the others held equal: a ridge regression across the day's symbols.

This is the first step of Fama and MacBeth (1973). A regression needs only its rows' number, means and
centred cross products. Tasks compute those for the rows that they hold, and parts combine exactly
(Chan, Golub and LeVeque, 1979). So a day's rows are never gathered, however many symbols it has.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from factorloom.functions.numbers import finite_or_null
from factorloom.operators.cross_section import MIN_SYMBOLS_PER_DAY
from factorloom.operators.frames import aggregate, require_columns, require_positive
from factorloom.operators.labels import DEFAULT_LABELS
from factorloom.schemas import FEATURES

INTERCEPT = "intercept"
RIDGE_PENALTY = 0.005
_MIN_VARIANCE = 1e-12


def _compute_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each day of each batch: its rows ``n``, the ``means`` of all other columns, and their ``products``."""
    # Nulls are dropped here because Catalyst would derive a constraint from such a filter for every set of columns.
    for batch in filter(len, (rows.drop_null().sort_by("date") for rows in batches)):
        days = pc.run_end_encode(batch["date"])
        bounds = np.append(0, days.run_ends)
        values = np.column_stack([column.to_numpy() for column in batch.columns[1:]])
        means = np.add.reduceat(values, bounds[:-1]) / np.diff(bounds)[:, None]
        centred = values - np.repeat(means, np.diff(bounds), axis=0)
        products = [
            (centred[first:end].T @ centred[first:end]).ravel()
            for first, end in pairwise(bounds)
        ]
        yield pa.record_batch(
            {
                "date": days.values,
                "n": np.diff(bounds),
                "means": list(means),
                "products": products,
            }
        )


def _solve_daily_regression(
    parts: pa.Table, terms: Sequence[str], penalty: float
) -> pa.Table:
    counts, size = parts["n"].to_numpy(), len(terms)
    means = pc.list_flatten(parts["means"]).to_numpy().reshape(-1, size)
    within = (
        pc.list_flatten(parts["products"])
        .to_numpy()
        .reshape(-1, size, size)
        .sum(axis=0)
    )
    mean = counts @ means / counts.sum()
    covariance = (
        within + (means - mean).T @ ((means - mean) * counts[:, None])
    ) / counts.sum()

    among_features = covariance[:-1, :-1]
    with_return = covariance[:-1, -1]
    variance = covariance[-1, -1]
    weights = np.linalg.solve(among_features + penalty * np.eye(size - 1), with_return)
    explained = weights @ (2 * with_return - among_features @ weights)
    r_squared = explained / variance if variance >= _MIN_VARIANCE else None
    return pa.table(
        {
            "date": pa.repeat(parts["date"][0], size),
            "term": terms,
            "n": np.full(size, counts.sum()),
            "weight": np.append(weights, mean[-1] - weights @ mean[:-1]),
            "r_squared": pa.array([r_squared] * size, pa.float64()),
        }
    )


def fit_daily_regressions(
    rows: DataFrame, features: Sequence[str] = FEATURES, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Per ``date``, the ``weight`` of each feature and of the 'intercept' as ``term``, with ``n`` and ``r_squared``.

    The weights minimize the mean squared miss of ``future_return`` plus ``penalty`` times their own squares, which
    has one solution even with fewer rows than features. The intercept is free. Rows with a null are left out, and
    so are days with fewer than five rows. ``r_squared`` is null where the returns hardly vary.
    """
    require_positive(penalty=penalty)
    require_columns(rows, ("date", *features, "future_return"), "regressing returns")
    numbers = (
        f"{finite_or_null(f'double({name})')} AS {name}"
        for name in (*features, "future_return")
    )
    known = rows.selectExpr("date", *numbers)
    parts = known.mapInArrow(
        _compute_moments,
        "date date, n long, means array<double>, products array<double>",
    )
    terms = [*features, INTERCEPT]
    solved = parts.groupBy("date").applyInArrow(
        lambda day: _solve_daily_regression(day, terms, penalty),
        "date date, term string, n long, weight double, r_squared double",
    )
    return solved.where(f"n >= {MIN_SYMBOLS_PER_DAY}")


def estimate_risk_premia(
    daily: DataFrame, lags: int = DEFAULT_LABELS.horizon - 1
) -> DataFrame:
    """Each term's ``mean_weight`` over the ``days`` of :func:`daily_regressions`, its standard error and ``t_value``.

    Returns over several bars overlap from one day to the next, which would flatter a plain standard error. This
    one allows for correlation over ``lags`` days (Newey and West, 1987). A term has one row per day.
    """
    centred = daily.selectExpr(
        "term",
        "date",
        "weight",
        "weight - avg(weight) OVER (PARTITION BY term) AS miss",
    )
    neighbours = "".join(
        f" + {2 - 2 * lag / (lags + 1)!r}D * lag(miss, {lag}, 0D) OVER (PARTITION BY term ORDER BY date)"
        for lag in range(1, lags + 1)
    )
    terms = aggregate(
        centred.selectExpr("term", "weight", f"miss * (miss{neighbours}) AS spread"),
        ["term"],
        "count(*) AS days",
        "avg(weight) AS mean_weight",
        "sqrt(greatest(sum(spread), 0)) / count(*) AS standard_error",
    )
    return terms.selectExpr(
        "*",
        f"if(standard_error > {_MIN_VARIANCE}D, mean_weight / standard_error, NULL) t_value",
    )
