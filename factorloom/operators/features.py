"""Add the dataset's four feature groups, individually or together. Each preserves all input rows and columns."""

from datetime import date

from pyspark.sql import DataFrame

from factorloom.functions.numbers import to_fixed_point
from factorloom.operators.corporate_actions import add_adjustment_factor
from factorloom.operators.factors import (
    CLOSE_AVERAGES,
    DATASET_FACTORS,
    PRICE_FACTORS,
    VOLATILITY_FACTORS,
    VOLUME_FACTORS,
    add_factors,
)
from factorloom.operators.frames import assign, quoted
from factorloom.operators.indicators import (
    DATASET_INDICATORS,
    add_indicators,
    atr,
    macd,
    rsi,
)
from factorloom.operators.labels import DEFAULT_LABELS, LabelRule, add_labels
from factorloom.operators.series import selecting
from factorloom.operators.trading_days import filter_trading_days
from factorloom.schemas import FEATURES, TARGETS

FEATURE_INPUTS = ("high", "low", "close", "volume", "turnover")


def add_technical_features(series: DataFrame) -> DataFrame:
    """Add MACD, its signal line and histogram, and RSI."""
    return add_indicators(series, [macd(), rsi()])


def add_price_features(series: DataFrame) -> DataFrame:
    """Add returns and momentum."""
    return add_factors(series, PRICE_FACTORS)


def add_volume_features(series: DataFrame) -> DataFrame:
    """Add relative changes, moving averages and ratios of volume and turnover."""
    return add_factors(series, VOLUME_FACTORS)


def add_volatility_features(series: DataFrame) -> DataFrame:
    """Add rolling standard deviations of returns and the average true range."""
    return add_indicators(add_factors(series, VOLATILITY_FACTORS), [atr()])


def add_features(series: DataFrame) -> DataFrame:
    """Add all twenty features in schema order, using a single shuffle."""
    return add_indicators(add_factors(series, DATASET_FACTORS)).selectExpr(
        *map(quoted, series.columns), *FEATURES
    )


def compute_adjusted_features(
    series: DataFrame,
    actions: DataFrame,
    calendar: DataFrame,
    as_of_date: date,
    label_rule: LabelRule = DEFAULT_LABELS,
) -> DataFrame:
    """Compute moving averages, indicators and targets on trading days, using prices adjusted up to ``as_of_date``.

    Adjusting for corporate actions keeps a split from looking like a crash. The last bars of each series are dropped
    because their forward return is unknown. Adjustment introduces floating-point error in returns that lie exactly
    on the threshold, so the label compares them at eight decimal places.
    """
    adjusted_df = add_adjustment_factor(
        filter_trading_days(series, calendar), actions, as_of_date
    ).selectExpr(
        "date",
        "code",
        *(f"{price} * factor AS {price}" for price in ("high", "low", "close")),
        "volume",
    )
    windowed_df = add_labels(add_factors(adjusted_df, CLOSE_AVERAGES), label_rule)
    labeled_df = assign(
        windowed_df,
        {"label": label_rule.label(f"{to_fixed_point('future_return')} / 1e8")},
    )
    indicator_columns = [
        name for indicator in DATASET_INDICATORS for name in indicator.outputs
    ]
    columns = [
        "date",
        "code",
        "close",
        "volume",
        *(factor.name for factor in CLOSE_AVERAGES),
        *indicator_columns,
        *TARGETS,
    ]
    return add_indicators(labeled_df, DATASET_INDICATORS, selecting(columns))
