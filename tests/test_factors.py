"""Tests for bar cleaning, time-series features and labels."""

import math
import random
from datetime import date

import pandas as pd
import pytest

from factorloom.errors import SchemaError
from factorloom.jobs.features import extend_features
from factorloom.operators import factors, features
from factorloom.operators.bars import (
    deduplicate_bars,
    clean_bars,
    get_dated_bars,
    rejected_codes,
)
from factorloom.operators.labels import LabelRule, add_labels
from factorloom.schemas import FEATURE_FAMILIES, FEATURES
from factorloom.sources.tables import TableReader
from tests.builders import (
    column,
    frame,
    history,
    collect_sorted_tuples,
    make_close_prices,
)
from tests.comparison import assert_same_rows

FAMILIES = {
    "technical": features.add_technical_features,
    "price": features.add_price_features,
    "volume": features.add_volume_features,
    "volatility": features.add_volatility_features,
}


def series(spark, bars):
    return deduplicate_bars(frame(spark, "daily_bars", bars))


def compute_feature_table(spark, bars) -> pd.DataFrame:
    return (
        features.add_features(series(spark, bars))
        .orderBy("code", "date")
        .toArrow()
        .to_pandas()
    )


def test_clean_bars_sorts_deduplicates_and_preserves_nulls_and_extra_columns(spark):
    first, second, third = history("600000", [10.0, math.nan, 12.0])
    bars = [
        third,
        first | {"date": None},
        second,
        first,
        first | {"date": "2024-1-1", "close": -5.0},
    ]
    cleaned_df = clean_bars(
        frame(spark, "daily_bars", bars).selectExpr(
            "*", "concat('n', row_id) AS `my note`"
        )
    )
    assert collect_sorted_tuples(
        cleaned_df, "position", "date", "close", "`my note`"
    ) == [
        (0, date(2024, 1, 1), 10.0, "n4"),
        (1, date(2024, 1, 2), None, "n3"),
        (2, date(2024, 1, 3), 12.0, "n1"),
        (3, None, 10.0, "n2"),
    ]


def test_validation_rejects_only_codes_with_invalid_bars(spark):
    overrides_by_code = {
        "bad_date": {"date": "soon", "volume": -1.0},
        "high_below_body": {"high": 9.95},
        "low_above_body": {"low": 9.95},
        "high_below_low": {"open": None, "high": 5.0, "low": 10.0},
        "close_not_positive": {"open": None, "close": 0.0},
        "negative_volume": {"volume": -1.0, "turnover": -1.0},
        "negative_turnover": {"turnover": -1.0},
        "sound": {"open": None, "high": 9.9, "volume": 0.0, "turnover": 0.0},
    }
    bars_df = frame(
        spark,
        "daily_bars",
        [
            history(code, [10.0])[0] | overrides
            for code, overrides in overrides_by_code.items()
        ],
    )
    assert collect_sorted_tuples(rejected_codes(bars_df), "code", "status") == sorted(
        (code, code) for code in overrides_by_code if code != "sound"
    )
    assert column(clean_bars(bars_df), "code") == ["sound"]
    with pytest.raises(SchemaError, match="amplitude"):
        clean_bars(bars_df.drop("amplitude"))


def test_known_values_and_warm_up_lengths(spark):
    features_pdf = compute_feature_table(
        spark, history("600000", make_close_prices(80))
    )
    values_at_33 = features_pdf.loc[
        33, ["macd", "macd_signal", "rsi", "return_5d", "historical_volatility_20"]
    ].tolist()
    assert values_at_33 == pytest.approx(
        [0.62168093, 0.77940578, 64.81194363, -0.03361754, 0.29838524], abs=1e-8
    )
    warm_up_lengths = [
        33,
        33,
        33,
        14,
        1,
        5,
        10,
        5,
        10,
        1,
        5,
        4,
        9,
        4,
        4,
        1,
        5,
        10,
        20,
        14,
    ]
    assert features_pdf[list(FEATURES)].isna().sum().tolist() == warm_up_lengths


def test_window_factors_match_pandas_with_nulls_and_zeros(spark):
    bars = history("600000", make_close_prices(60))
    bars[25]["close"], bars[30]["volume"], bars[40]["volume"] = None, 0.0, math.nan
    features_pdf = compute_feature_table(spark, bars)
    close = features_pdf["close"]
    volume = features_pdf["volume"]
    expected = {
        "return_1d": close / close.shift(1) - 1,
        "momentum_10d": close.diff(10),
        "volume_change_5d": volume / volume.shift(5).replace(0, math.nan) - 1,
        "volume_ratio_5": volume / volume.rolling(5).mean(),
        "rolling_std_10": close.ffill().pct_change().rolling(10).std(),
    }
    pd.testing.assert_frame_equal(
        features_pdf[list(expected)], pd.DataFrame(expected), rtol=1e-10
    )


@pytest.mark.parametrize("span", [2, 30, 31, 120])
def test_short_and_long_windows_match_pandas(spark, span):
    closes = make_close_prices(300)
    closes[140] = None
    selected_factors = [
        factors.moving_average("close", span, "mean"),
        factors.return_stddev(span),
    ]
    factors_pdf = (
        factors.add_factors(series(spark, history("600000", closes)), selected_factors)
        .orderBy("date")
        .toPandas()
    )
    expected_stddev = factors_pdf["close"].ffill().pct_change().rolling(span).std()
    pd.testing.assert_series_equal(
        factors_pdf["mean"],
        factors_pdf["close"].rolling(span).mean(),
        check_names=False,
        rtol=1e-10,
    )
    pd.testing.assert_series_equal(
        factors_pdf[f"rolling_std_{span}"],
        expected_stddev,
        check_names=False,
        rtol=1e-8,
    )


def test_constant_return_has_exactly_zero_volatility(spark):
    constant_return_df = series(
        spark, history("600000", [3.0**day for day in range(30)])
    )
    assert set(
        column(
            features.add_volatility_features(constant_return_df),
            "historical_volatility_20",
        )
    ) == {None, 0.0}


def test_features_ignore_row_order_other_codes_and_future_bars(spark):
    bars = history("600000", make_close_prices(80))
    mixed_bars = bars + history("600001", make_close_prices(80, 1))
    random.Random(1).shuffle(mixed_bars)
    expected = compute_feature_table(spark, bars[:50])
    actual = compute_feature_table(spark, mixed_bars)
    pd.testing.assert_frame_equal(
        actual[list(FEATURES)].head(50), expected[list(FEATURES)], check_exact=True
    )


@pytest.mark.parametrize("family", FAMILIES)
def test_each_feature_family_runs_independently_and_validates_schema(spark, family):
    add_family = FAMILIES[family]
    bars_df = series(spark, history("600000", make_close_prices(40)))
    result_df = add_family(bars_df)
    assert result_df.columns == [*bars_df.columns, *FEATURE_FAMILIES[family]]
    assert result_df.count() == 40
    with pytest.raises(SchemaError, match="missing required columns"):
        add_family(bars_df.drop("close", "volume"))
    with pytest.raises(SchemaError, match="would overwrite existing columns"):
        add_family(result_df)


@pytest.mark.parametrize(
    "rule, labels",
    [
        (LabelRule(1, 0.02), [1, 0, 0, 0]),
        (LabelRule(1, 0.03), [0, 0, 0, 0]),
        (LabelRule(4, 0.02), [1]),
        (LabelRule(5, 0.02), []),
        (LabelRule(0, 0.02), []),
    ],
)
def test_labels_use_inclusive_threshold_and_drop_trailing_rows_by_position(
    spark, rule, labels
):
    labelled_df = add_labels(
        series(spark, history("600000", [10.0, 10.2, 10.0, math.nan, 11.0])), rule
    )
    assert column(labelled_df, "label", "date") == labels


def test_add_labels_validates_schema(spark):
    bars_df = series(spark, history("600000", make_close_prices(10)))
    with pytest.raises(SchemaError, match="missing required columns"):
        add_labels(bars_df.drop("close"))
    with pytest.raises(SchemaError, match="would overwrite existing columns"):
        add_labels(add_labels(bars_df))


def test_incremental_features_match_full_recompute_and_are_idempotent(
    spark, lake, odd_market
):
    bars_df = get_dated_bars(TableReader(spark, odd_market).read("daily_bars"))
    # One batch boundary falls in the warm-up period, and two fall in a month where one code has no close prices.
    batch_filters = [
        "date < '2024-11-10'",
        "date < '2025-08-31'",
        "date = '2025-08-31'",
        "date > '2025-08-31'",
    ]
    for run_no, batch_filter in enumerate([*batch_filters, batch_filters[-1]], start=1):
        stored_df = extend_features(lake, bars_df.where(batch_filter), run_no)
    expected_df = features.add_features(bars_df).select("code", "date", *FEATURES)
    assert_same_rows(
        stored_df.drop("run_no").toArrow(), expected_df.toArrow(), tolerance=0
    )
    assert column(stored_df.select("run_no").distinct(), "run_no") == [1, 2, 3, 4]
    tail_sizes_df = lake.table("features/tails", "code").read().groupBy("code").count()
    assert max(column(tail_sizes_df, "count")) == 21


def test_late_bar_and_earlier_duplicate_recompute_only_affected_codes(spark, lake):
    all_bars = [
        bar
        for phase in range(3)
        for bar in history(f"60000{phase}", make_close_prices(80, phase))
    ]
    bars_df = frame(spark, "daily_bars", [all_bars[130] | {"volume": 5.0}, *all_bars])
    late_filter = "row_id IN (1, 42) OR date = '2024-03-20'"
    extend_features(lake, bars_df.where(f"NOT ({late_filter})"), run_no=1)
    for run_no in (2, 3):
        stored_df = extend_features(lake, bars_df.where(late_filter), run_no)
    expected_df = features.add_features(get_dated_bars(bars_df)).select(
        "code", "date", *FEATURES
    )
    assert_same_rows(
        stored_df.drop("run_no").toArrow(), expected_df.toArrow(), tolerance=0
    )
    counts_by_run = collect_sorted_tuples(stored_df.groupBy("code", "run_no").count())
    assert counts_by_run == [
        ("600000", 2, 80),
        ("600001", 2, 80),
        ("600002", 1, 79),
        ("600002", 2, 1),
    ]
