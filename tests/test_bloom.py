"""Tests that compare Bloom-filtered joins and salted grid joins with Spark's built-in join."""

import pytest

from factorloom.operators.bloom import estimate_num_blocks, split_by_bloom_filter
from factorloom.operators.joins import (
    MAX_BROADCAST_ROWS,
    grid_join,
    broadcast_or_salted_join,
)
from tests.builders import collect_sorted_tuples
from tests.comparison import get_physical_plan, count_shuffled_rows


@pytest.fixture(autouse=True)
def small_broadcasts(configure):
    configure({MAX_BROADCAST_ROWS: 100, "spark.sql.autoBroadcastJoinThreshold": -1})
    configure({"spark.sql.adaptive.enabled": False})


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 10).selectExpr("int(id) AS id")
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, keys_df, ["id"], estimate_num_blocks(20_000, 10**6)
    )
    [(true_positives, false_positives)] = collect_sorted_tuples(
        candidates_df, "count_if(id % 10 = 0)", "count_if(id % 10 <> 0)"
    )
    assert (
        true_positives == 20_000
        and false_positives < 180_000 / 300
        and unmatched_df.count() == 180_000 - false_positives
    )


def test_estimate_num_blocks_stays_within_limit_or_returns_none():
    assert [estimate_num_blocks(num_keys, 10) for num_keys in (0, 25, 1280, 1281)] == [
        1,
        2,
        10,
        None,
    ]
    assert estimate_num_blocks(0, 0) is None and estimate_num_blocks(5, -1) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filtered_join_is_exact_and_shuffles_only_candidates(spark, how):
    facts_df = spark.range(30_000).selectExpr(
        "nullif(id % 29000, 40) AS id", "string(id % 2) AS kind", "id AS row_id"
    )
    keys_df = spark.range(0, 31_000, 20).selectExpr(
        "nullif(id % 30000, 60) AS id", "'0' AS kind", "id AS note"
    )
    joined_df = broadcast_or_salted_join(
        facts_df, keys_df, ["id", "kind"], how, salts=1, screened=True
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        facts_df.join(keys_df, ["id", "kind"], how)
    )
    assert 0 < count_shuffled_rows(
        joined_df
    ) < 5000 and "Arrow" not in get_physical_plan(joined_df)


def test_grid_join_splits_skewed_keys_on_both_sides(spark):
    left_df = spark.range(30_000).selectExpr(
        "int(if(id % 3 = 0, -1, nullif(id, 7) - 3)) AS key", "id AS a"
    )
    right_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -2, nullif(id, 7) - 3) AS key", "id AS b"
    )
    left_df = left_df.where("a <> 2")
    right_df = right_df.where("b <> 1")
    joined_df = grid_join(left_df, right_df, ["key"], ("a", "b"))
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, "key")
    )
    partition_counts_df = (
        joined_df.selectExpr("key", "spark_partition_id() AS task")
        .groupBy("key", "task")
        .count()
        .where("key < 0")
    )
    assert collect_sorted_tuples(
        partition_counts_df, "sum(count)", "max(count) < 5000"
    ) == [(20_000, True)]
