"""Tests that compare the daily regressions with a NumPy least-squares fit on the input rows."""

from datetime import timedelta

import numpy as np
import pytest

from factorloom.operators.factor_returns import (
    INTERCEPT,
    RIDGE_PENALTY,
    fit_daily_regressions,
    estimate_risk_premia,
)
from factorloom.operators.frames import create_small_dataframe
from factorloom.plans.research import (
    cross_sectional_ranks,
    daily_factor_returns,
    factor_premia,
)
from factorloom.schemas import FEATURES
from tests.builders import NEW_YEAR, history, make_close_prices, write_tables


def fit_reference_ridge(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit ridge regression as OLS augmented with penalty rows, and return the weights and R-squared."""
    design = np.column_stack([x, np.ones(len(x))])
    num_features = x.shape[1]
    penalty_rows = np.sqrt(RIDGE_PENALTY * len(x)) * np.eye(
        num_features, num_features + 1
    )
    weights = np.linalg.lstsq(
        np.vstack([design, penalty_rows]),
        np.append(y, np.zeros(num_features)),
        rcond=None,
    )[0]
    return weights, 1 - np.mean((y - design @ weights) ** 2) / y.var()


def test_regression_across_partitions_with_collinear_features_nulls_and_constant_returns(
    spark,
):
    rng = np.random.default_rng(0)
    x = rng.random((300, 2))[:, [0, 1, 1]]
    y = 1000 + x @ [0.3, -0.1, 0.0] + rng.normal(0, 0.05, 300)
    constant_day = NEW_YEAR + timedelta(1)
    sparse_day = NEW_YEAR + timedelta(2)
    rows = [(NEW_YEAR, *row) for row in np.column_stack([x, y]).tolist()] + [
        (NEW_YEAR, 0.5, None, 0.5, 9.0)
    ]
    rows += [(constant_day, *row, 1000.1) for row in x[:9].tolist()] + [
        (sparse_day, *row, 1.0) for row in x[:4].tolist()
    ]
    df = create_small_dataframe(
        spark, rows, "date date, a double, b double, c double, future_return double"
    ).repartition(5)
    actual = (
        fit_daily_regressions(df, ["a", "b", "c"])
        .toPandas()
        .set_index(["date", "term"])
        .sort_index()
    )

    weights, r_squared = fit_reference_ridge(x, y)
    assert len(actual) == 8 and set(actual.loc[NEW_YEAR].n) == {300}
    np.testing.assert_allclose(actual.loc[NEW_YEAR].weight, weights, atol=1e-9)
    np.testing.assert_allclose(actual.loc[NEW_YEAR].r_squared, r_squared, atol=1e-9)
    np.testing.assert_allclose(
        actual.loc[constant_day].weight, [0, 0, 0, 1000.1], atol=1e-9
    )
    assert actual.loc[constant_day].r_squared.isna().all()


def test_factor_queries_with_fewer_symbols_than_features(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        daily_bars=[
            bar
            for n in range(7)
            for bar in history(f"60000{n}", make_close_prices(44 + n, n))
        ],
    )
    actual = (
        daily_factor_returns(spark, data_dir)
        .toPandas()
        .set_index(["date", "term"])
        .sort_index()
    )
    ranks = cross_sectional_ranks(spark, data_dir).toPandas()
    cross_sections = [
        (day, rows) for day, rows in ranks.groupby("date") if len(rows) > 4
    ]
    assert len(actual) == 21 * len(cross_sections) == 21 * 8
    for day, rows in cross_sections:
        weights, r_squared = fit_reference_ridge(
            rows[list(FEATURES)].to_numpy(), rows.future_return.to_numpy()
        )
        np.testing.assert_allclose(
            actual.loc[day].weight[[*FEATURES, INTERCEPT]], weights, atol=1e-9
        )
        np.testing.assert_allclose(actual.loc[day].r_squared, r_squared, atol=1e-9)
    premia = factor_premia(spark, data_dir).toPandas().set_index("term").sort_index()
    np.testing.assert_allclose(
        premia.mean_weight, actual.groupby("term").weight.mean(), atol=1e-12
    )


def test_standard_errors_match_newey_west(spark):
    weights = np.random.default_rng(1).normal(0.1, 1, 40).cumsum()
    rows = [
        (NEW_YEAR + timedelta(day), "a", weight)
        for day, weight in enumerate(weights.tolist())
    ]
    daily_df = create_small_dataframe(
        spark, [*rows, (NEW_YEAR, "b", 1.0)], "date date, term string, weight double"
    )
    multi_day_row, single_day_row = (
        estimate_risk_premia(daily_df, lags=4).orderBy("term").collect()
    )

    residuals = weights - weights.mean()
    lag_matrix = np.abs(np.subtract.outer(range(40), range(40)))
    std_error = np.sqrt(residuals @ np.maximum(1 - lag_matrix / 5, 0) @ residuals) / 40
    assert tuple(multi_day_row[1:]) == pytest.approx(
        (40, weights.mean(), std_error, weights.mean() / std_error)
    )
    assert tuple(single_day_row) == ("b", 1, 1.0, 0.0, None)
