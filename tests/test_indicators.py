"""Tests that compare recursive indicators with hand-computed values and a reference implementation."""

import math
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.operators.frames import create_small_dataframe
from factorloom.operators.indicators import add_indicators, atr, macd, rsi
from factorloom.operators.series import map_series
from tests.builders import column, make_close_prices


def make_series_df(spark, *histories):
    """Build a DataFrame with one code per list of (high, low, close) bars, with rows in reverse order."""
    rows = [
        (f"{code:03d}", day, *bar)
        for code, bars in enumerate(histories)
        for day, bar in enumerate(bars)
    ]
    df = create_small_dataframe(
        spark,
        reversed(rows),
        "code string, day int, high double, low double, close double",
    )
    return df.selectExpr(
        "code", "date_from_unix_date(day) AS date", "high", "low", "close"
    )


def compute_indicator(spark, indicator, *histories) -> np.ndarray:
    """Return an array with one row per indicator output column, with nulls converted to NaN."""
    result_df = add_indicators(make_series_df(spark, *histories), [indicator]).orderBy(
        "code", "date"
    )
    return np.array(result_df.select(*indicator.outputs).collect(), dtype=float).T


def closing_at(closes) -> list[tuple]:
    return [(None, None, close) for close in closes]


def test_macd_known_values(spark):
    macd_line, signal, histogram = compute_indicator(
        spark, macd(fast=2, slow=3, signal=2), closing_at([1, 2, 6, 10, 4])
    )
    # The fast and slow EMAs are seeded at 4 and 3, then update to 8 and 6.5, then to 16/3 and 5.25.
    np.testing.assert_allclose(macd_line, [np.nan] * 3 + [1.5, 1 / 12])
    np.testing.assert_allclose(signal, [np.nan] * 3 + [1.25, 1.25 / 3 + 1 / 18])
    np.testing.assert_allclose(histogram, macd_line - signal)


def test_rsi_known_values(spark):
    # The average gain and loss are seeded at 1 and 0.5, then update to 2.5 and 0.25.
    bars = closing_at([10, 12, 11, 15])
    np.testing.assert_allclose(
        compute_indicator(spark, rsi(2), bars)[0],
        [np.nan, np.nan, 100 / 1.5, 250 / 2.75],
    )
    np.testing.assert_allclose(
        compute_indicator(spark, rsi(1), bars)[0], [np.nan, 100, 0, 100]
    )


def test_atr_known_values_with_gap_up_and_missing_close(spark):
    bars = [(11, 9, 10), (12, 10, 11), (16, 15, 15), (17, 14, None), (30, 29, 30)]
    np.testing.assert_allclose(
        compute_indicator(spark, atr(2), bars)[0], [np.nan, np.nan, 3.5, 3.25, 2.125]
    )


def test_flat_series_has_rsi_zero(spark):
    assert (
        compute_indicator(spark, rsi(), closing_at([5.0] * 20))[0][14:].tolist()
        == [0.0] * 6
    )


@pytest.mark.parametrize("indicator, warm_up", [(macd(), 33), (rsi(), 14)])
def test_leading_nulls_delay_warm_up_and_later_null_propagates(
    spark, indicator, warm_up
):
    values = compute_indicator(
        spark,
        indicator,
        closing_at([None] * 3 + make_close_prices(50) + [None] + make_close_prices(50)),
    )
    assert np.flatnonzero(~np.isnan(values).all(axis=0)).tolist() == list(
        range(3 + warm_up, 53)
    )


def reference_rsi(closes: list[float | None], period: int) -> list[float]:
    prices = [math.nan if close is None else close for close in closes]
    first_valid_index = next(
        (i for i, close in enumerate(closes) if close is not None), len(closes)
    )
    gains_losses = [
        np.maximum([curr - prev, prev - curr], 0)
        for prev, curr in pairwise(prices[first_valid_index:])
    ]
    if len(gains_losses) < period:
        return [math.nan] * len(closes)
    smoothed = accumulate(
        gains_losses[period:],
        lambda acc, x: acc + (x - acc) / period,
        initial=np.mean(gains_losses[:period], axis=0),
    )
    return [math.nan] * (first_valid_index + period) + [
        100 * gain / (gain + loss) if gain + loss else 0 for gain, loss in smoothed
    ]


closes_strategy = st.lists(
    st.integers(0, 30).map(lambda price: price or None), min_size=1, max_size=40
)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(closes_strategy, min_size=10, max_size=20), st.integers(1, 4))
def test_rsi_matches_reference_for_arbitrary_series(spark, histories, period):
    expected = [
        value for history in histories for value in reference_rsi(history, period)
    ]
    np.testing.assert_allclose(
        compute_indicator(spark, rsi(period), *map(closing_at, histories))[0],
        expected,
        atol=1e-9,
    )


@pytest.mark.parametrize("batch_rows", [1, 40, 10_000])
def test_map_series_is_independent_of_batch_boundaries(spark, configure, batch_rows):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 16})
    histories = [
        make_close_prices(length + 1)[1:] for length in (1, 31, 32, 33, 64, 65, 5000, 2)
    ]
    result_df = map_series(
        make_series_df(spark, *map(closing_at, histories)), [rsi().step], batch_rows
    )
    expected = [value for history in histories for value in reference_rsi(history, 14)]
    np.testing.assert_allclose(
        np.array(column(result_df, "rsi", "code", "date"), dtype=float), expected
    )


@pytest.mark.parametrize(
    "build", [lambda: rsi(0), lambda: atr(-1), lambda: macd(fast=30)]
)
def test_rejects_invalid_periods(build):
    with pytest.raises(ValueError):
        build()
