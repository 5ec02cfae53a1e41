"""Queries for cross-sectional and time-series feature analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators.cross_section import (
    compute_percentile_ranks,
    compute_quintile_returns,
    compute_rank_correlations,
)
from factorloom.operators.dataset import build_complete_dataset, build_scaled_dataset
from factorloom.operators.factor_returns import (
    fit_daily_regressions,
    estimate_risk_premia,
)
from factorloom.operators.feature_overlap import (
    compute_pairwise_correlations,
    compute_principal_components,
)
from factorloom.operators.feature_profiles import (
    compute_daily_clip_bounds,
    compute_monthly_drift,
    compute_pooled_quantiles,
)
from factorloom.operators.industries import neutralize
from factorloom.plans.inputs import HOLDOUT_START, read_stored_bars, symbol_count, table


def _load_complete_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return build_complete_dataset(read_stored_bars(spark, folder))


def cross_sectional_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each feature with its daily cross-sectional percentile rank."""
    return compute_percentile_ranks(
        _load_complete_dataset(spark, folder), symbols=symbol_count(spark, folder)
    )


def industry_neutral_features(spark: SparkSession, folder: str) -> DataFrame:
    """Subtract the daily industry mean from each feature, using point-in-time industry membership."""
    return neutralize(
        _load_complete_dataset(spark, folder), table(spark, folder, "industry_members")
    )


def factor_rank_ic(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's daily rank correlation with the forward return (rank IC)."""
    return compute_rank_correlations(
        _load_complete_dataset(spark, folder), symbols=symbol_count(spark, folder)
    )


def factor_quintile_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compare forward returns and hit rates across each feature's daily quintiles."""
    return compute_quintile_returns(
        _load_complete_dataset(spark, folder), symbols=symbol_count(spark, folder)
    )


def daily_factor_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily factor returns and R-squared by regressing forward returns on all feature ranks jointly."""
    return fit_daily_regressions(cross_sectional_ranks(spark, folder))


def factor_premia(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each feature's average risk premium, with standard errors adjusted for overlapping returns."""
    return estimate_risk_premia(daily_factor_returns(spark, folder))


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of the scaled features to identify redundant ones."""
    return compute_pairwise_correlations(
        build_scaled_dataset(read_stored_bars(spark, folder))
    )


def feature_components(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce the scaled features to their top five principal components."""
    return compute_principal_components(
        build_scaled_dataset(read_stored_bars(spark, folder))
    )


def feature_drift(
    spark: SparkSession, folder: str, base_until: date = HOLDOUT_START
) -> DataFrame:
    """Measure each feature's monthly distribution drift (PSI) against the training period."""
    return compute_monthly_drift(_load_complete_dataset(spark, folder), base_until)


def feature_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate market-wide quantiles for each feature."""
    return compute_pooled_quantiles(_load_complete_dataset(spark, folder))


def daily_clip_bounds_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily bounds for clipping feature outliers."""
    return compute_daily_clip_bounds(_load_complete_dataset(spark, folder))
