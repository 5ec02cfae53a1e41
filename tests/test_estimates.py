"""Tests that compare approximate aggregates and PCA results with exact reference values."""

import numpy as np
import pytest

from factorloom.operators.feature_overlap import (
    compute_pairwise_correlations,
    compute_principal_components,
)
from factorloom.operators.feature_profiles import (
    compute_daily_clip_bounds,
    compute_monthly_drift,
    compute_pooled_quantiles,
)
from factorloom.operators.frames import create_small_dataframe
from factorloom.plans.dataset_sql import FACTOR_DATASET
from factorloom.plans.refresh import landing_distinct_approx
from factorloom.plans.refresh_sql import EXACT_LANDING_VOLUME
from factorloom.plans.research import (
    daily_clip_bounds_approx,
    feature_components,
    feature_quantiles_approx,
)
from factorloom.plans.steps_sql import DROP_INCOMPLETE_FEATURES
from factorloom.schemas import FEATURES
from tests.builders import TODAY, collect_sorted_tuples
from tests.comparison import run_sql


@pytest.fixture(params=["small_market", "odd_market"])
def market(request) -> str:
    return request.getfixturevalue(request.param)


def assert_rank_within(
    values: np.ndarray, estimate: float, quantile: float, rank_error: float
) -> None:
    epsilon = 1e-9 * max(1, abs(estimate))
    assert values.min() - epsilon <= estimate <= values.max() + epsilon
    assert (values < estimate - epsilon).sum() <= (quantile + rank_error) * len(
        values
    ) + 1
    assert (values <= estimate + epsilon).sum() >= (quantile - rank_error) * len(
        values
    ) - 1


def test_pooled_quantiles(spark, market):
    exact = run_sql(DROP_INCOMPLETE_FEATURES, market)
    estimates = collect_sorted_tuples(feature_quantiles_approx(spark, market))
    percentiles = (1, 5, 25, 50, 75, 95, 99)
    assert [row[:2] for row in estimates] == [
        (name, percentile) for name in sorted(FEATURES) for percentile in percentiles
    ]
    assert estimates == sorted(estimates, key=lambda row: (row[0], row[3]))
    for feature, percentile, n, value in estimates:
        assert n == len(exact)
        assert_rank_within(exact[feature].to_numpy(), value, percentile / 100, 0.001)


def test_daily_clip_bounds(spark, market):
    rows_by_date = dict(
        iter(run_sql(DROP_INCOMPLETE_FEATURES, market).to_pandas().groupby("date"))
    )
    estimates = daily_clip_bounds_approx(spark, market).collect()
    assert (
        len({row[:2] for row in estimates})
        == len(estimates)
        == len(rows_by_date) * len(FEATURES)
    )
    for day, feature, n, *bounds in estimates:
        assert n == len(rows_by_date[day]) and bounds == sorted(bounds)
        for estimate, quantile in zip(bounds, (0.01, 0.5, 0.99), strict=True):
            assert_rank_within(
                rows_by_date[day][feature].to_numpy(), estimate, quantile, 0.005
            )


def test_sketch_error_bounds_hold_after_compression_and_merge(spark):
    num_rows = 400_000
    df = spark.range(num_rows, numPartitions=37).selectExpr(
        "DATE '2025-01-02' AS date", f"id * 7919 % {num_rows} * 1D AS x"
    )
    for row in compute_pooled_quantiles(df, ["x"]).collect():
        assert_rank_within(np.arange(num_rows), row.value, row.percent / 100, 0.001)
    bounds = compute_daily_clip_bounds(df, ["x"]).first()
    for estimate, quantile in zip(bounds[3:], (0.01, 0.5, 0.99), strict=True):
        assert_rank_within(np.arange(num_rows), estimate, quantile, 0.005)


def test_distinct_counts(spark, market):
    exact = {
        row["period"]: row for row in run_sql(EXACT_LANDING_VOLUME, market).to_pylist()
    }
    estimates = landing_distinct_approx(spark, market).collect()
    assert sorted(row.period for row in estimates) == sorted(exact)
    for row in estimates:
        assert row.delivered == exact[row.period]["delivered"]
        for count_col in ("symbols", "bars"):
            assert row[count_col] == pytest.approx(
                exact[row.period][count_col], rel=0.05, abs=2
            )


def test_components_are_the_leading_eigenvectors(spark, market):
    corr_matrix = (
        run_sql(FACTOR_DATASET, market).to_pandas()[list(FEATURES)].corr().to_numpy()
    )
    components = feature_components(spark, market).toPandas()
    assert len(components) == 5 * len(FEATURES)
    for component_no, eigenvalue in enumerate(
        np.linalg.eigvalsh(corr_matrix)[::-1][:5], start=1
    ):
        component = (
            components[components.component == component_no]
            .set_index("feature")
            .loc[list(FEATURES)]
        )
        loadings = component.loading.to_numpy()
        np.testing.assert_allclose(component.eigenvalue, eigenvalue)
        np.testing.assert_allclose(
            component.explained_share, eigenvalue / len(FEATURES)
        )
        np.testing.assert_allclose(
            corr_matrix @ loadings, eigenvalue * loadings, atol=1e-8
        )
        assert loadings @ loadings == pytest.approx(1) and max(loadings, key=abs) > 0


def test_constant_columns_and_too_few_rows(spark):
    df = create_small_dataframe(
        spark,
        [(TODAY, x, -2 * x, 0.1) for x in range(30)],
        "date date, a double, b double, c double",
    )
    feature_cols = ["a", "b", "c"]
    assert collect_sorted_tuples(compute_pairwise_correlations(df, feature_cols)) == [
        ("a", "b", 30, pytest.approx(-1)),
        ("a", "c", 30, None),
        ("b", "c", 30, None),
    ]
    assert (
        collect_sorted_tuples(
            compute_pairwise_correlations(df.limit(0), feature_cols), "n", "correlation"
        )
        == [(0, None)] * 3
    )
    assert compute_principal_components(df.limit(1), feature_cols).isEmpty()
    assert compute_pooled_quantiles(df.limit(0), feature_cols).isEmpty()
    assert compute_monthly_drift(df, TODAY, feature_cols).isEmpty()
