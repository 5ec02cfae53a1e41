"""Tests that compare the interval overlap join with a brute-force nested-loop join."""

import math
import random
import re
from datetime import date, timedelta

import pytest

from factorloom.errors import SchemaError
from factorloom.operators.frames import create_small_dataframe
from factorloom.operators.intervals import Span, overlap_join
from factorloom.operators.trading_days import add_trading_day_count
from factorloom.plans.bars import suspension_periods
from tests.builders import (
    BASE_FETCH_TIME,
    NEW_YEAR,
    frame,
    history,
    make_security,
    collect_sorted_tuples,
    write_tables,
)
from tests.comparison import get_physical_plan

LEFT = Span("a", "b", closed=True)
RIGHT = Span("c", "d")
LEFT_COLUMNS = "id int, key string, a long, b long"
RIGHT_COLUMNS = "row int, key string, c long, d long"


def intervals(seed: int) -> list[tuple]:
    """Generate intervals of varying length around zero, including open-ended, empty, reversed, very large and duplicate ones."""
    rng = random.Random(seed)
    spans = [(None, 5), (3, 3), (9, 2), (-(2**62), 2**62), (2**62, None), (64, 65)]
    for _ in range(120):
        start = rng.randint(-300, 300)
        spans.append(
            (
                start,
                rng.choice(
                    [None, *[start + rng.randrange(4**power + 1) for power in range(6)]]
                ),
            )
        )
    rows = [
        (row_id, rng.choice(["x", "x", "y", None]), *span)
        for row_id, span in enumerate(spans * 2)
    ]
    return rows + rows[-3:]


def brute_force_pairs(left_rows, right_rows, keyed: bool) -> list[tuple]:
    pairs = []
    for left_id, left_key, a, b in left_rows:
        for right_id, right_key, c, d in right_rows:
            if None not in (a, c) and (
                not keyed or (left_key is not None and left_key == right_key)
            ):
                start = max(a, c)
                end = min(
                    math.inf if b is None else b, math.inf if d is None else d - 1
                )
                if start <= end:
                    pairs.append(
                        (left_id, right_id, start, None if end == math.inf else end)
                    )
    return sorted(pairs, key=lambda pair: pair[:2])


@pytest.mark.parametrize("keyed", [True, False])
def test_returns_each_overlapping_pair_once_using_equi_join(spark, keyed):
    left_rows, right_rows = intervals(1), intervals(2)
    left_df = create_small_dataframe(spark, left_rows, LEFT_COLUMNS)
    right_df = create_small_dataframe(spark, right_rows, RIGHT_COLUMNS)
    joined_df = overlap_join(
        left_df,
        right_df if keyed else right_df.drop("key"),
        ["key"] * keyed,
        LEFT,
        RIGHT,
    )
    assert not re.search("NestedLoop|Cartesian|Aggregate", get_physical_plan(joined_df))
    assert collect_sorted_tuples(
        joined_df, "id", "row", "overlap_start", "overlap_end"
    ) == brute_force_pairs(left_rows, right_rows, keyed)


def test_left_semi_and_anti_joins(spark):
    left_rows = intervals(3)
    right_rows = [
        row for row in intervals(4) if row[3] is not None and abs(row[3]) < 40
    ]
    left_df = create_small_dataframe(spark, left_rows, LEFT_COLUMNS)
    right_df = create_small_dataframe(spark, right_rows, RIGHT_COLUMNS)
    pairs = [pair[:2] for pair in brute_force_pairs(left_rows, right_rows, keyed=True)]
    matched = sorted((row[0],) for row in left_rows if row[0] in dict(pairs))
    unmatched = sorted((row[0],) for row in left_rows if row[0] not in dict(pairs))
    assert matched and unmatched
    assert (
        collect_sorted_tuples(
            overlap_join(left_df, right_df, ["key"], LEFT, RIGHT, "left_semi"), "id"
        )
        == matched
    )
    assert (
        collect_sorted_tuples(
            overlap_join(left_df, right_df, ["key"], LEFT, RIGHT, "left_anti"), "id"
        )
        == unmatched
    )
    expected_outer = sorted([*pairs, *((*row, None) for row in unmatched)])
    assert (
        collect_sorted_tuples(
            overlap_join(left_df, right_df, ["key"], LEFT, RIGHT, "left"), "id", "row"
        )
        == expected_outer
    )


def test_hot_key_is_spread_across_partitions_and_scales_linearly(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    left_df = spark.range(100_000).selectExpr(
        "'hot' AS key", "10 * id AS a", "if(id = 0, NULL, 10 * id + 4) AS b"
    )
    right_df = spark.range(100_000).selectExpr(
        "'hot' AS key", "10 * id + 4 AS c", "10 * id + 11 AS d"
    )
    joined_df = overlap_join(left_df, right_df, ["key"], LEFT, RIGHT).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        row["count"] for row in joined_df.groupBy("task").count().collect()
    ]
    assert (
        sum(partition_sizes) == 100_000 + 2 * 99_999
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_hot_bin_is_spread_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    left_df = spark.range(40_000).selectExpr("5L AS a", "6L AS b")
    right_df = spark.range(6, 9).selectExpr("id c", "id + 1 d")
    partition_sizes_df = (
        overlap_join(left_df, right_df, [], LEFT, RIGHT)
        .selectExpr("spark_partition_id() task")
        .groupBy("task")
        .count()
    )
    assert collect_sorted_tuples(
        partition_sizes_df, "sum(count)", "max(count) < 15000"
    ) == [(40_000, True)]


def test_point_in_interval_join_with_timestamps_and_empty_inputs(spark):
    hour = timedelta(hours=1)
    shifts_df = create_small_dataframe(
        spark,
        [("early", BASE_FETCH_TIME, BASE_FETCH_TIME + hour)],
        "shift string, c timestamp, d timestamp",
    )
    timestamps = [
        BASE_FETCH_TIME - timedelta.resolution,
        BASE_FETCH_TIME,
        BASE_FETCH_TIME + hour - timedelta.resolution,
        BASE_FETCH_TIME + hour,
        None,
    ]
    events_df = create_small_dataframe(
        spark, enumerate(timestamps), "id int, at timestamp"
    )
    joined_df = overlap_join(events_df, shifts_df, [], Span.point("at"), RIGHT)
    assert collect_sorted_tuples(
        joined_df, "id", "overlap_start = at AND overlap_end = at"
    ) == [(1, True), (2, True)]
    assert overlap_join(
        events_df.limit(0), shifts_df.limit(0), [], Span.point("at"), RIGHT
    ).isEmpty()


def test_rejects_column_collisions_mismatched_types_and_unsupported_join_type(spark):
    left_df = create_small_dataframe(spark, [], LEFT_COLUMNS)
    right_df = create_small_dataframe(spark, [], RIGHT_COLUMNS)
    with pytest.raises(SchemaError, match="would overwrite.*key"):
        overlap_join(left_df, right_df, [], LEFT, RIGHT)
    with pytest.raises(SchemaError, match="all dates"):
        overlap_join(
            left_df,
            right_df.selectExpr("key", "current_date() AS c", "d"),
            ["key"],
            LEFT,
            RIGHT,
        )
    with pytest.raises(ValueError, match="how"):
        overlap_join(left_df, right_df, ["key"], LEFT, RIGHT, "full")


def january(day: int) -> date:
    return NEW_YEAR + timedelta(day - 1)


WEEKDAY_CALENDAR = [
    {"cal_date": january(day), "is_open": january(day).weekday() < 5}
    for day in range(1, 32)
]


def test_counts_trading_days_for_ranges_inside_and_outside_the_calendar(spark):
    ranges = [(1, 1, 1), (6, 7, 0), (5, 8, 2), (-50, 2, 2), (31, 90, 1)]
    ranges += [(-9, -5, 0), (40, 50, 0), (29, None, 3), (9, 2, 0)]
    rows = [
        (january(start), end and january(end), expected_days)
        for start, end, expected_days in ranges
    ]
    ranges_df = create_small_dataframe(spark, rows, "a date, b date, expected long")
    result_df = add_trading_day_count(
        ranges_df, frame(spark, "trade_calendar", WEEKDAY_CALENDAR), "a", "b"
    )
    assert collect_sorted_tuples(result_df, "trading_days - expected") == [(0,)] * len(
        ranges
    )


def test_suspension_is_split_by_overlapping_periods(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        daily_bars=history("600000", [1.0, 1.0])
        + history("600000", [1.0], start=january(16)),
        trade_calendar=WEEKDAY_CALENDAR,
        securities=[
            make_security("600000", "SH", name=f"name {day}", version_date=january(day))
            for day in (15, 16)
        ],
        industry_members=[
            {"code": "600000", "industry": industry, "effective_date": january(day)}
            for industry, day in [
                ("coal", -9),
                ("gas", 3),
                ("typo", 6),
                (None, 6),
                ("gas", 8),
            ]
        ],
    )
    result_df = suspension_periods(spark, data_dir)
    assert collect_sorted_tuples(
        result_df,
        "source",
        "day(overlap_start)",
        "day(overlap_end)",
        "value",
        "trading_days",
    ) == [
        ("industry", 3, 5, "gas", 3),
        ("industry", 6, 7, None, 0),
        ("industry", 8, 15, "gas", 6),
        ("master:lists", 15, 15, "name 15", 1),
    ]
