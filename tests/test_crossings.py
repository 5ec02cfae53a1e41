"""Tests that compare range extrema and first crossings with brute-force scans."""

import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.operators.bars import deduplicate_bars
from factorloom.operators.crossings import (
    barrier_exit_step,
    first_crossing_step,
    bars_since_extreme_step,
)
from factorloom.operators.range_extrema import RangeExtrema
from factorloom.operators.series import map_series
from factorloom.plans.factors import first_crossing_labels
from tests.builders import frame, history, collect_sorted_tuples, write_tables
from tests.comparison import get_physical_plan


@settings(deadline=None, max_examples=150)
@given(st.lists(st.integers(0, 9) | st.just(math.nan), max_size=40), st.integers(0, 10))
def test_range_extrema_match_linear_scan(values, threshold):
    starts, ends = np.triu_indices(len(values) + 1)
    windows = [values[start:end] for start, end in zip(starts, ends, strict=True)]
    for ufunc, reference_fn, predicate in (
        (np.fmax, max, lambda x: x >= threshold),
        (np.fmin, min, lambda x: x <= threshold),
    ):
        table = RangeExtrema(np.array(values, float), ufunc, len(values))
        expected_extrema = [
            reference_fn(filter(math.isfinite, window), default=math.nan)
            for window in windows
        ]
        expected_offsets = [
            next((i for i, value in enumerate(window) if predicate(value)), len(window))
            for window in windows
        ]
        np.testing.assert_array_equal(table.extreme(starts, ends), expected_extrema)
        np.testing.assert_array_equal(
            table.first_reaching(starts, ends, predicate) - starts, expected_offsets
        )


def reference_crossings(closes: list, threshold: float) -> list[tuple]:
    rows = []
    for i, close in enumerate(closes):
        returns = [
            (offset, future_close / close - 1)
            for offset, future_close in enumerate(closes[i + 1 :], 1)
            if close and future_close
        ]
        gain_bars = next((offset for offset, ret in returns if ret >= threshold), None)
        loss_bars = next((offset for offset, ret in returns if ret <= -threshold), None)
        rows.append(
            (
                i,
                gain_bars,
                loss_bars,
                (
                    None
                    if gain_bars == loss_bars
                    else int((gain_bars or math.inf) < (loss_bars or math.inf))
                ),
            )
        )
    return rows


@pytest.mark.parametrize("threshold, batch_rows", [(0.02, 50), (0.11, 10_000)])
def test_finds_crossings_at_any_distance_within_series_boundaries(
    spark, configure, threshold, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 64})
    random_walks = np.round(
        20 + np.random.default_rng(0).normal(0, 0.15, (6, 130)).cumsum(axis=1), 1
    ).tolist()
    closes = {
        f"w{n}": [None if i % 17 == 3 else x for i, x in enumerate(walk)]
        for n, walk in enumerate(random_walks)
    }
    closes |= {"far": [10.0] * 1024 + [12.0, 8.0], "one": [1.0], "void": [None] * 3}
    series_df = deduplicate_bars(
        frame(
            spark,
            "daily_bars",
            [bar for code in closes for bar in history(code, closes[code])],
        )
    )
    crossings_df = map_series(series_df, [first_crossing_step(threshold)], batch_rows)
    dates_match_offsets = "datediff(gain_date, date) <=> gain_bars AND datediff(loss_date, date) <=> loss_bars"
    actual = collect_sorted_tuples(
        crossings_df.where(dates_match_offsets),
        "code",
        "datediff(date, '2024-01-01')",
        "gain_bars",
        "loss_bars",
        "label",
    )
    assert actual == [
        (code, *row)
        for code in sorted(closes)
        for row in reference_crossings(closes[code], threshold)
    ]


def test_query_uses_unrounded_returns_and_avoids_self_join(spark, tmp_path):
    # In double precision, 10.2 / 10 - 1 is slightly above 0.02 and 11.5 / 10 - 1 is slightly below 0.15.
    data_dir = write_tables(
        tmp_path, daily_bars=history("600000", [10.0, 10.2, 11.5, 11.6])
    )
    for threshold, expected_bars in ((0.02, 1), (0.15, 3)):
        labels_df = first_crossing_labels(spark, data_dir, threshold)
        assert (
            "Join" not in get_physical_plan(labels_df)
            and len(re.findall("Exchange", get_physical_plan(labels_df))) == 2
        )
        assert labels_df.orderBy("date").first().gain_bars == expected_bars


def test_barrier_exits_match_known_values(spark):
    highs_and_lows = [
        (10, 10),
        (11, 9.5),
        (12, 9),
        (10, 10),
        (13, 7),
        (10.5, None),
        (None, 9),
        (10, 10),
        (10, 10),
    ]
    bars = [
        bar | {"high": high, "low": low}
        for bar, (high, low) in zip(history("a", [10.0] * 9), highs_and_lows)
    ]
    series_df = deduplicate_bars(frame(spark, "daily_bars", bars)).selectExpr(
        "*", "if(day(date) = 2, NULL, 1D) AS width"
    )
    exits_df = map_series(
        series_df, [barrier_exit_step("width", multiple=2, horizon=3)]
    )
    return_exprs = ("round(best_return, 9)", "round(worst_return, 9)")
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            exits_df, "date", "outcome", "exit_bars", *return_exprs
        )
    ] == [
        ("gain", 2, 0.2, -0.1),
        (None, None, None, None),
        ("loss", 2, 0.3, -0.3),
        ("loss", 1, 0.3, -0.3),
        ("timeout", 3, 0.05, -0.1),
        ("timeout", 3, 0.0, -0.1),
        *[(None, None, None, None)] * 3,
    ]


def test_bars_since_extreme_matches_known_values(spark):
    series_df = deduplicate_bars(
        frame(
            spark,
            "daily_bars",
            history("a", [5.0, 3.0, None, 4.0, 5.0, 2.0]) + history("b", [4.0]),
        )
    )
    actual = collect_sorted_tuples(
        map_series(series_df, [bars_since_extreme_step()]),
        "code",
        "date",
        "highest_in",
        "lowest_in",
    )
    nulls = (None, None)
    assert [row[2:] for row in actual] == [
        nulls,
        (1, None),
        nulls,
        (3, 2),
        (4, 1),
        (1, None),
        nulls,
    ]


@pytest.mark.parametrize("threshold", [0, -0.02, math.nan, math.inf])
def test_rejects_invalid_thresholds(threshold):
    with pytest.raises(ValueError, match="threshold"):
        first_crossing_step(threshold)
