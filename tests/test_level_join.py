"""Tests for joining each probe to the first bar that reaches its price level, checked against a linear scan."""

import math
import random
from collections import Counter
from datetime import timedelta

import pytest

from factorloom.errors import SchemaError
from factorloom.operators.frames import create_small_dataframe
from factorloom.operators.level_join import (
    RESULT_COLUMNS,
    LevelTarget,
    first_reaching_join,
)
from factorloom.plans.bars import ex_date_recoveries
from tests.builders import NEW_YEAR, history, collect_sorted_tuples, write_tables

BARS_SCHEMA = "code string, date date, close double"

# The probe column names deliberately collide with the join's internal column names.
PROBES_SCHEMA = "number int, code string, value double, date date, last_day date"
TARGET = LevelTarget("value", "date", "last_day")


def day(number: int | None):
    return None if number is None else NEW_YEAR + timedelta(number)


def reference_level_join(probe: tuple, bars: list[tuple], rising: bool) -> tuple:
    probe_id, code, level, start, end = probe
    matching_bars = [
        bar[1:] for bar in bars if None not in (code, start, bar[1]) and bar[0] == code
    ]
    bars_waited = 0
    closes = []
    worst_fn = min if rising else max
    for date, close in sorted(
        bar for bar in matching_bars if start <= bar[0] <= (end or bar[0])
    ):
        if close is not None and not math.isnan(close):
            closes.append(close)
            if level is not None and (close >= level if rising else close <= level):
                return probe_id, date, bars_waited, close, worst_fn(closes)
        bars_waited += 1
    return probe_id, None, bars_waited, None, worst_fn(closes, default=None)


@pytest.mark.parametrize("rising, per_block", [(True, 25), (False, 10_000)])
def test_edge_case_probes_match_linear_scan(spark, rising, per_block):
    rng = random.Random(per_block)
    prices = [*map(float, range(-3, 30)), None, math.nan]
    day_offsets = [None, *range(0, 130, 2)]
    bars = [
        (code, day(offset), rng.choice(prices))
        for code in ("1", "11", "", "idle", None)
        for offset in day_offsets
    ]
    codes = ["1", "1", "11", "", "new", None]
    dates = [*map(day, range(-5, 140)), *[None] * 30]
    probes = [
        (probe_id, *map(rng.choice, (codes, [*prices, 99.0, -99.0], dates, dates)))
        for probe_id in range(900)
    ]
    probes += probes[::7]
    target = LevelTarget("value", "date", "last_day", rising=rising)
    result = first_reaching_join(
        create_small_dataframe(spark, probes, PROBES_SCHEMA),
        create_small_dataframe(spark, bars, BARS_SCHEMA),
        target,
        per_block,
    )
    assert Counter(collect_sorted_tuples(result, "number", *RESULT_COLUMNS)) == Counter(
        reference_level_join(probe, bars, rising) for probe in probes
    )


def test_duplicate_probes_are_spread_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": False})
    bars = create_small_dataframe(
        spark,
        [("hot", day(offset), float(offset)) for offset in range(600)],
        BARS_SCHEMA,
    )
    probes = spark.range(40_000).selectExpr(
        "'hot' AS code", "599D AS level", f"DATE '{NEW_YEAR}' AS placed"
    )
    result = first_reaching_join(
        probes, bars, LevelTarget("level", "placed"), probes_per_block=1000
    )
    partition_counts = (
        result.selectExpr("bars_waited", "spark_partition_id() AS task")
        .groupBy("bars_waited", "task")
        .count()
    )
    assert collect_sorted_tuples(
        partition_counts, "every(bars_waited = 599)", "sum(count)", "max(count) < 15000"
    ) == [(True, 40_000, True)]


def test_handles_empty_inputs_and_rejects_conflicting_column_names(spark):
    probes = create_small_dataframe(spark, [(1, "1", 5.0, day(0), None)], PROBES_SCHEMA)
    bars = create_small_dataframe(spark, [], BARS_SCHEMA)
    assert collect_sorted_tuples(
        first_reaching_join(probes, bars, TARGET), *RESULT_COLUMNS
    ) == [(None, 0, None, None)]
    assert first_reaching_join(probes.limit(0), bars, TARGET).isEmpty()
    with pytest.raises(SchemaError, match="bars_waited"):
        first_reaching_join(probes.selectExpr("*", "1 AS bars_waited"), bars, TARGET)


def test_dividend_recovery_is_detected_despite_later_stock_split(spark, tmp_path):
    corporate_actions = [(-3, 0.7), (2, 0.1), (2, 0.9), (4, 0.5), (5, -1.0)]
    data_dir = write_tables(
        tmp_path,
        daily_bars=history("600000", [11.0, 10.0, 9.0, 8.0, 4.5, 5.0, 3.0]),
        adjust_factors=[
            {"code": "600000", "ex_date": day(offset), "ratio": ratio}
            for offset, ratio in corporate_actions
        ],
    )
    select_exprs = (
        "ex_date",
        "round(old_close, 9)",
        "recovered_date",
        "bars_waited",
        "round(worst_return, 9)",
    )
    result = collect_sorted_tuples(ex_date_recoveries(spark, data_dir), *select_exprs)
    assert result == [(day(2), 5.0, day(5), 3, -0.2), (day(4), 8.0, None, 3, -0.625)]
