"""Tests for the heavy-hitter sketch's error bounds and the join salt counts derived from it."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.jobs.landing import hot_symbols, record_landing_summary
from factorloom.operators.frames import aggregate, create_small_dataframe
from factorloom.operators.heavy_hitters import (
    FrequencySummary,
    get_frequent_keys,
    find_heavy_hitters,
    merge_summaries,
    summarize_keys,
)
from factorloom.operators.joins import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_ROWS,
    salted_join,
    compute_salt_counts,
    broadcast_or_salted_join,
)
from factorloom.plans.inputs import read_stored_bars
from factorloom.plans.refresh import bars_store_replace, landing_hot_symbols
from factorloom.plans.refresh_sql import BARS_STORE_REPLACE
from factorloom.plans.shared_sql import pad_code
from factorloom.sources.tables import TableReader
from tests.builders import (
    BASE_FETCH_TIME,
    TODAY,
    column,
    collect_sorted_tuples,
    write_tables,
)
from tests.comparison import assert_same_rows, get_physical_plan, run_sql


def assert_within_bounds(
    counters: dict, error: int, exact_counts: Counter, capacity: int
) -> None:
    assert len(counters) <= capacity and error * (capacity + 1) <= exact_counts.total()
    assert all(
        0 <= exact_counts[key] - counters.get(key, 0) <= error
        for key in {*exact_counts, *counters}
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.lists(st.tuples(st.none() | st.integers(0, 12), st.integers(0, 9)))),
    st.integers(1, 6),
)
def test_summary_error_bounds_hold_for_any_order_and_batching(batches, capacity):
    schema = pa.schema([("key", pa.int64()), ("count", pa.int64())])
    summary = FrequencySummary(schema, capacity)
    exact_counts = Counter()
    for batch in batches:
        summary.add(
            pa.Table.from_pylist(
                [{"key": key, "count": weight} for key, weight in batch], schema
            )
        )
        for key, weight in batch:
            exact_counts[key] += weight
    (row,) = summary.as_row().to_pylist()
    assert row["total_rows"] == exact_counts.total()
    assert_within_bounds(
        {entry["key"]: entry["count"] for entry in row["counters"]},
        row["error"],
        exact_counts,
        capacity,
    )


def make_skewed_df(spark):
    """Build a skewed DataFrame with a null key, a hot key, a long tail, and keys 0 and 1 just above 1% and just below 0.9% of rows."""
    key_expr = "CASE WHEN id < 601 THEN 0 WHEN id < 1140 THEN 1 WHEN id < 3000 THEN NULL WHEN id < 23000 THEN 2 ELSE id END"
    return spark.range(60_000, numPartitions=1).selectExpr("id", f"{key_expr} AS count")


@pytest.mark.parametrize("dealt_by", ["count", "id"])
def test_includes_keys_above_threshold_and_excludes_keys_below_tolerance_band(
    spark, dealt_by
):
    actual = find_heavy_hitters(
        make_skewed_df(spark).repartition(7, dealt_by),
        ["count"],
        share=0.01,
        tolerance=0.001,
    ).collect()
    exact_counts = {0: 601, None: 1860, 2: 20_000}
    assert {row["count"] for row in actual} == set(exact_counts)
    for row in actual:
        assert (
            row.least_rows
            <= exact_counts[row["count"]]
            <= row.most_rows
            < row.least_rows + 60
        )
        assert row.least_rows < row.most_rows and row.total_rows == 60_000


def test_weighted_composite_key_summaries_merge_within_bounds(spark):
    rows = [(i % 3, str(i * i % 41), i % 5 - 1) for i in range(600)]
    df = create_small_dataframe(spark, rows, "a int, `b c` string, weight int")
    exact_counts = Counter()
    for *key, weight in rows:
        exact_counts[tuple(key)] += max(weight, 0)
    splits = (df.where("weight < 2"), df.where("weight >= 2"))
    first_summary_df, second_summary_df = (
        summarize_keys(split_df, ["a", "b c"], 9, "weight") for split_df in splits
    )
    merged = merge_summaries(first_summary_df.union(second_summary_df), 9).first()
    assert merged.total_rows == exact_counts.total() and merged.error > 0
    assert_within_bounds(
        {tuple(key): count for key, count in merged.counters},
        merged.error,
        exact_counts,
        9,
    )
    with pytest.raises(Exception, match="too coarse"):
        get_frequent_keys(first_summary_df, 0.001).collect()
    with pytest.raises(ValueError, match="tolerance"):
        find_heavy_hitters(df, ["a"], 0.01, 0.02)


def test_hot_symbols_query_is_within_bounds_and_prunes_columns(spark, small_market):
    counts_table = run_sql(
        f"SELECT {pad_code('symbol')}, count(*) FROM raw_bars GROUP BY ALL",
        small_market,
    )
    exact_counts = Counter(dict(zip(*counts_table.to_pydict().values(), strict=True)))
    hot_symbols_df = landing_hot_symbols(spark, small_market)
    assert "ReadSchema: struct<symbol:string>" in get_physical_plan(hot_symbols_df)
    actual = {row.code: row for row in hot_symbols_df.collect()}
    total = exact_counts.total()
    assert {
        code for code, count in exact_counts.items() if 100 * count > total
    } <= actual.keys()
    for code, row in actual.items():
        assert 1000 * exact_counts[code] >= 9 * total and row.total_rows == total
        assert 1000 * abs(row.estimated_rows - exact_counts[code]) <= total


def landed(data_dir: Path, **rows: int) -> str:
    symbols = (
        name.removeprefix("_") for name, count in rows.items() for _ in range(count)
    )
    return write_tables(
        data_dir,
        raw_bars=[
            {"fetch_id": 1, "symbol": symbol, "fetched_at": BASE_FETCH_TIME}
            for symbol in symbols
        ],
    )


@pytest.mark.parametrize("codes", [0, 1001, 1500])
def test_returns_no_rows_without_hot_symbols(spark, tmp_path, codes):
    assert landing_hot_symbols(
        spark, landed(tmp_path, **{f"_{code}": 1 for code in range(codes)})
    ).isEmpty()


def test_daily_summaries_merge_without_rereading_raw_data(spark, lake, tmp_path):
    yesterday = TODAY - timedelta(1)
    for i, (day, symbol_counts) in enumerate(
        [(TODAY, {"_9": 50}), (yesterday, {"_7": 6, "_8": 4}), (TODAY, {"_007": 3})]
    ):
        record_landing_summary(
            lake,
            TableReader(spark, landed(tmp_path / str(i), **symbol_counts)).read(
                "raw_bars"
            ),
            day,
        )
    for file in tmp_path.glob("*/raw_bars.parquet/*"):
        file.write_bytes(b"no longer readable")
    assert collect_sorted_tuples(hot_symbols(lake, yesterday, TODAY, share=0.5)) == [
        ("000007", 9, 9, 9, 13)
    ]
    assert collect_sorted_tuples(
        hot_symbols(lake, TODAY, TODAY), "code", "total_rows"
    ) == [("000007", 3)]


@pytest.fixture
def without_help_from_spark(configure):
    sql_conf = {
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 32,
        "adaptive.enabled": False,
    }
    configure({f"spark.sql.{name}": value for name, value in sql_conf.items()})


def test_computed_salts_balance_partitions_and_replicate_only_hot_keys(
    spark, without_help_from_spark
):
    key_expr = "CASE WHEN id % 10 < 6 THEN 0 WHEN id % 10 = 6 THEN NULL ELSE id % 9001 + 1 END AS key"
    facts_df = spark.range(96_000, numPartitions=4).selectExpr("id AS row_id", key_expr)
    salts_df = compute_salt_counts(facts_df, ["key"])
    assert collect_sorted_tuples(salts_df, "_key.key_0", "_salts DIV 10") == [
        (None, 2),
        (0, 15),
    ]

    lookup_df = spark.range(9002).selectExpr("int(id) AS key", "-id AS name")
    joined_df = salted_join(
        facts_df, lookup_df, ["key"], "left", salts=salts_df
    ).selectExpr("*", "spark_partition_id() AS task")
    partition_stats = aggregate(
        joined_df, ["task"], "count(*) AS size", "bool_and(name <=> -key) AS right"
    ).collect()
    partition_sizes = [row.size for row in partition_stats]
    assert (
        all(row.right for row in partition_stats)
        and sum(partition_sizes) == 96_000
        and max(partition_sizes) < 2 * 96_000 / 32
    )


def test_wide_rows_over_byte_limit_are_not_broadcast(
    spark, configure, without_help_from_spark
):
    facts_df = spark.range(6).selectExpr("id AS row_id", "id % 3 AS key")
    notes_df = spark.range(2).selectExpr(
        "id AS key", "array(struct(repeat('x', 600) AS text)) AS notes"
    )
    assert "SortMergeJoin" not in get_physical_plan(
        broadcast_or_salted_join(facts_df, notes_df, ["key"])
    )
    configure({MAX_BROADCAST_BYTES: 1000})
    joined_df = broadcast_or_salted_join(facts_df, notes_df, ["key"])
    assert "SortMergeJoin" in get_physical_plan(joined_df) and column(
        joined_df, "row_id"
    ) == [0, 1, 3, 4]


def test_join_over_broadcast_limit_salts_only_the_hot_code(
    spark, configure, small_market
):
    configure(
        {
            MAX_BROADCAST_ROWS: 5,
            "spark.sql.shuffle.partitions": 2,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    assert collect_sorted_tuples(
        compute_salt_counts(read_stored_bars(spark, small_market), ["code"]),
        "_key.key_0",
    ) == [("007314",)]
    assert compute_salt_counts(read_stored_bars(spark, small_market), ["row_id"]) == 1
    assert_same_rows(
        bars_store_replace(spark, small_market).toArrow(),
        run_sql(BARS_STORE_REPLACE, small_market),
    )
