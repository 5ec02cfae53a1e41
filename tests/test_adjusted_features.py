"""Tests for the stored feature table computed from adjusted prices."""

from datetime import timedelta

from factorloom.jobs.features import store_adjusted_features
from tests.builders import NEW_YEAR, TODAY, frame, history, collect_sorted_tuples

CALENDAR = [
    {"cal_date": NEW_YEAR + timedelta(day), "is_open": day != 1} for day in range(20)
]


def test_rerun_adjusts_for_stock_split_and_overwrites_only_affected_code(spark, lake):
    def store_and_collect(actions_df, **options):
        features_df = store_adjusted_features(
            lake,
            bars_df,
            actions_df,
            frame(spark, "trade_calendar", CALENDAR),
            TODAY,
            **options
        )
        return collect_sorted_tuples(
            features_df,
            "code",
            "day(date)",
            "round(close, 6)",
            "round(future_return, 6)",
            "label",
        )

    split_bars = history("600000", [30.0] * 4 + [10.0, 10.0, 10.2, 10.1])
    other_bars = history("000001", [5.0] * 7)
    bars_df = frame(
        spark,
        "daily_bars",
        split_bars + other_bars + history("000002", [5.0] * 7 + [-1.0]),
    )
    unchanged_row = ("000001", 1, 5, 0, 0)
    assert store_and_collect(frame(spark, "adjust_factors", [])) == [
        unchanged_row,
        ("600000", 1, 30, -0.66, 0),
        ("600000", 3, 30, -0.663333, 0),
    ]
    rejected_df = lake.audits("rejected_codes").read("code string, status string")
    assert collect_sorted_tuples(rejected_df) == [("000002", "close_not_positive")]

    # This ratio puts the first return just below 2%.
    action = {
        "code": "600000",
        "ex_date": NEW_YEAR + timedelta(4),
        "ratio": 0.33333333334,
    }
    actions_df = frame(spark, "adjust_factors", [action])
    assert store_and_collect(actions_df, symbols=actions_df) == [
        unchanged_row,
        ("600000", 1, 10, 0.02, 1),
        ("600000", 3, 10, 0.01, 0),
    ]
