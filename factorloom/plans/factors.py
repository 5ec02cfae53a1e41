"""Queries that compute factors and labels over each symbol's time series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factorloom.functions.dates import date_literal, parse_date_strict
from factorloom.jobs.features import extend_features, store_adjusted_features
from factorloom.operators import factors
from factorloom.operators.bars import get_accepted_series, deduplicate_bars
from factorloom.operators.crossings import (
    barrier_exit_step,
    first_crossing_step,
    bars_since_extreme_step,
)
from factorloom.operators.features import add_features
from factorloom.operators.indicators import Indicator, add_indicators, atr, macd, rsi
from factorloom.operators.labels import (
    DEFAULT_LABELS,
    LabelRule,
    add_labels,
    compute_label_balance,
)
from factorloom.operators.series import map_series
from factorloom.operators.signals import find_macd_crossovers
from factorloom.plans.inputs import (
    AS_OF,
    load_daily_bars,
    load_factors,
    load_series,
    read_stored_bars,
    table,
)
from factorloom.sources.lake import Lake

MONTH_START = AS_OF.replace(day=1)


def _compute_indicator(
    spark: SparkSession, folder: str, indicator: Indicator
) -> DataFrame:
    return add_indicators(
        load_series(spark, folder, *indicator.inputs), [indicator]
    ).drop(*indicator.inputs)


def _load_clean_daily_bars(
    spark: SparkSession, folder: str, *measures: str
) -> DataFrame:
    return (
        get_accepted_series(read_stored_bars(spark, folder))
        .where("date IS NOT NULL")
        .select("code", "date", *measures)
    )


def price_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute returns over 1, 5 and 10 bars, and momentum over 5 and 10 bars."""
    return load_factors(spark, folder, factors.PRICE_FACTORS)


def volume_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute changes, moving averages and ratios of volume and turnover."""
    return load_factors(spark, folder, factors.VOLUME_FACTORS)


def volatility_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling and annualized volatility of daily returns."""
    return load_factors(spark, folder, factors.VOLATILITY_FACTORS)


def close_moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 5-bar and 10-bar moving averages of the close."""
    return factors.add_factors(
        load_daily_bars(spark, folder, "close"), factors.CLOSE_AVERAGES
    )


def macd_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the MACD line, signal and histogram with periods 12, 26 and 9."""
    return _compute_indicator(spark, folder, macd())


def rsi_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 14-bar relative strength index."""
    return _compute_indicator(spark, folder, rsi())


def atr_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 14-bar average true range."""
    return _compute_indicator(spark, folder, atr())


def factor_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated bars with their measures and all twenty features."""
    return add_features(deduplicate_bars(read_stored_bars(spark, folder)))


def stored_series_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated series to a bucketed table and compute all twenty features from it without a shuffle."""
    return add_features(
        Lake.scratch(spark).series.replace(read_stored_bars(spark, folder))
    )


def features_incremental(
    spark: SparkSession, folder: str, new_from: date = MONTH_START
) -> DataFrame:
    """Store features for the bars before ``new_from``, then extend them incrementally using only the remaining bars."""
    lake = Lake.scratch(spark)
    bars_df = read_stored_bars(spark, folder)
    is_new = f"{parse_date_strict('date')} >= {date_literal(new_from)}"
    extend_features(lake, bars_df.where(f"NOT {is_new}"), run_no=1)
    return extend_features(lake, bars_df.where(is_new), run_no=2)


def adjusted_feature_table(
    spark: SparkSession, folder: str, today: date = AS_OF
) -> DataFrame:
    """Store indicators and labels adjusted for dividends and splits, and read them back."""
    adjust_factors_df = table(spark, folder, "adjust_factors")
    calendar_df = table(spark, folder, "trade_calendar")
    return store_adjusted_features(
        Lake.scratch(spark),
        read_stored_bars(spark, folder),
        adjust_factors_df,
        calendar_df,
        today,
    )


def forward_labels(
    spark: SparkSession, folder: str, rule: LabelRule = DEFAULT_LABELS
) -> DataFrame:
    """Label each bar by whether its forward return reaches the rule's threshold."""
    return add_labels(load_series(spark, folder, "close"), rule).drop("close")


def first_crossing_labels(
    spark: SparkSession, folder: str, threshold: float = DEFAULT_LABELS.threshold
) -> DataFrame:
    """Label each bar by whether the close first rises or falls by ``threshold`` (default 2%), with no horizon limit."""
    return map_series(
        _load_clean_daily_bars(spark, folder, "close"), [first_crossing_step(threshold)]
    ).drop("close")


def barrier_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each bar by whether the price first moves two average true ranges up or down within 20 bars."""
    labeled_df = add_indicators(
        _load_clean_daily_bars(spark, folder, "high", "low", "close"),
        [atr()],
        barrier_exit_step(),
    )
    return labeled_df.drop("high", "low")


def breakout_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bars since the close was last at least as high, and at least as low, with unbounded lookback."""
    return map_series(
        _load_clean_daily_bars(spark, folder, "close"), [bars_since_extreme_step()]
    )


def label_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the class balance per label horizon, threshold and year for the accepted symbols."""
    return compute_label_balance(get_accepted_series(read_stored_bars(spark, folder)))


def macd_cross_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """List the accepted symbols' MACD crossovers with the RSI and forward return at each crossover."""
    return find_macd_crossovers(get_accepted_series(read_stored_bars(spark, folder)))
