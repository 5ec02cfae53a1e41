"""Tests for the interval sweep-line algorithm against a brute-force count at every tick."""

import random
from collections import Counter
from itertools import groupby

import pytest

from factorloom.operators.frames import create_small_dataframe
from factorloom.operators.intervals import Span
from factorloom.operators.suspensions import find_concurrent_halts
from factorloom.operators.timelines import Timeline
from factorloom.plans.refresh import fetch_concurrency
from tests.builders import (
    BASE_FETCH_TIME,
    make_fetch,
    frame,
    collect_sorted_tuples,
    write_tables,
)
from tests.test_intervals import WEEKDAY_CALENDAR, january

COLUMNS = "key string, tick long, next long"
TICKS = range(-210, 300)


def reference_periods(rows, closed: bool, depth_to_value) -> Counter:
    periods = Counter()
    for key in {row[0] for row in rows}:
        intervals = [
            (start, end)
            for row_key, start, end in rows
            if row_key == key and start is not None
        ]
        depth_by_tick = {
            tick: sum(
                start <= tick and (end is None or tick < end + closed)
                for start, end in intervals
            )
            for tick in TICKS
        }
        for value, run in groupby(
            TICKS,
            {tick: depth_to_value(count) for tick, count in depth_by_tick.items()}.get,
        ):
            ticks = list(run)
            if value:
                periods[
                    key,
                    ticks[0],
                    None if ticks[-1] == TICKS[-1] else ticks[-1] + 1 - closed,
                    value,
                ] += 1
    return periods


@pytest.mark.parametrize("closed, bin_bits", [(True, 3), (False, 20)])
def test_depths_and_covered_periods_match_reference_for_edge_case_intervals(
    spark, closed, bin_bits
):
    rng = random.Random(bin_bits)
    rows = [("x", None, 5), ("x", 150, None), (None, -7, None), ("z", 9, 2)]
    for _ in range(150):
        start = rng.randint(-200, 200)
        rows.append(
            (
                rng.choice(["x", "x", "y", None]),
                start,
                start + rng.choice([-2, 0, 1, 3, 8, 40]),
            )
        )
    rows += rows[::9]
    timeline = Timeline(
        create_small_dataframe(spark, rows, COLUMNS),
        ["key"],
        Span("tick", "next", closed),
        bin_bits,
    )
    assert Counter(collect_sorted_tuples(timeline.depths())) == reference_periods(
        rows, closed, int
    )
    assert Counter(
        collect_sorted_tuples(timeline.covered(3), "*", "true")
    ) == reference_periods(rows, closed, lambda depth: depth >= 3)


def test_single_timeline_is_distributed_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": False})
    nested_intervals = spark.range(1, 30_001).selectExpr("-id AS a", "id AS b")
    depths = Timeline(nested_intervals, [], Span("a", "b"), bin_bits=8).depths()
    depth_checks = depths.selectExpr(
        "depth = 30001 - greatest(-a, b) AS right", "spark_partition_id() AS task"
    )
    partition_counts = depth_checks.groupBy("right", "task").count()
    assert collect_sorted_tuples(
        partition_counts, "every(right)", "sum(count)", "max(count) < 15000"
    ) == [(True, 59_999, True)]


def test_empty_input_extreme_ticks_and_invalid_arguments(spark):
    span = Span("tick", "next", closed=True)
    empty_df = create_small_dataframe(spark, [], COLUMNS)
    assert Timeline(empty_df, ["key"], span).covered().isEmpty()
    extreme_df = create_small_dataframe(
        spark, [("x", -(2**63), -1), ("x", 0, 2**63 - 1), ("x", 2**62, 2**62)], COLUMNS
    )
    assert collect_sorted_tuples(
        Timeline(extreme_df, [], span, bin_bits=32).covered()
    ) == [(-(2**63), None)]
    with pytest.raises(ValueError, match="different columns"):
        Timeline(empty_df, [], Span.point("tick"))


def test_fetch_concurrency_counts_in_flight_requests(spark, tmp_path):
    timings = [
        (1, 0, 3000),
        (1, 0, 3000),
        (2, 1, 1000),
        (3, 3, 1000),
        (4, 1, None),
        (5, 1, 0),
        (6, 9, 1000),
    ]
    fetches = [
        make_fetch(fetch_id, "7", second, elapsed_ms=elapsed_ms)
        for fetch_id, second, elapsed_ms in timings
    ]
    offset_exprs = (
        f"unix_seconds({name}) - {int(BASE_FETCH_TIME.timestamp())}"
        for name in ("busy_from", "busy_until")
    )
    result = fetch_concurrency(spark, write_tables(tmp_path, bar_fetches=fetches))
    assert collect_sorted_tuples(result, *offset_exprs, "in_flight") == [
        (0, 1, 1),
        (1, 2, 2),
        (2, 4, 1),
        (9, 10, 1),
    ]


def test_concurrent_halt_spans_consecutive_suspensions_and_ends_on_industry_change(
    spark,
):
    gaps = [("a", 2, 20), ("b", 4, 8), ("c", 9, 25), ("d", 1, 30), ("e", 1, 30)]
    suspensions = create_small_dataframe(
        spark,
        [(code, *map(january, days)) for code, *days in gaps],
        "code string, gap_start date, gap_end date",
    )
    assignments = [
        ("a", "coal", 1),
        ("b", "coal", 1),
        ("c", "coal", 1),
        ("c", "gas", 12),
        ("d", None, 1),
    ]
    members = [
        {"code": code, "industry": name, "effective_date": january(day)}
        for code, name, day in assignments
    ]
    calendar = frame(spark, "trade_calendar", WEEKDAY_CALENDAR)
    halts = find_concurrent_halts(
        suspensions, frame(spark, "industry_members", members), calendar
    )
    assert collect_sorted_tuples(halts) == [("coal", january(4), january(11), 3, 6)]
