"""Tests for large-data and skew code paths, forced on small data, and for the main queries' physical plans."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from factorloom.operators.clusters import cluster_codes
from factorloom.operators.frames import (
    aggregate,
    aggregate_date_spans,
    repeat_rows,
    create_small_dataframe,
)
from factorloom.operators.indicators import macd
from factorloom.operators.industries import get_industries_as_of
from factorloom.operators.joins import (
    MAX_BROADCAST_ROWS,
    salted_join,
    broadcast_or_salted_join,
)
from factorloom.operators.peers import find_correlated_pairs
from factorloom.operators.ranking import MAX_GROUP_ROWS, count_preceding
from factorloom.operators.scaling import scaling
from factorloom.plans.catalog import QUERIES
from factorloom.plans.inputs import AS_OF, load_daily_bars, table
from tests.builders import column, collect_sorted_tuples
from tests.comparison import REFERENCE_SQL, assert_same_rows, get_physical_plan, run_sql


@pytest.mark.parametrize(
    "name",
    [
        "cross_sectional_ranks",
        "factor_rank_ic",
        "factor_quintile_returns",
        "feature_drift",
        "market_breadth",
        "master_refresh_pages",
    ],
)
def test_sliced_groups_match_reference_sql(spark, configure, odd_market, name):
    configure({MAX_GROUP_ROWS: 3, "spark.sql.autoBroadcastJoinThreshold": -1})
    assert_same_rows(
        QUERIES[name](spark, odd_market).toArrow(),
        run_sql(REFERENCE_SQL[name], odd_market),
    )


@pytest.mark.parametrize(
    "name",
    ["bars_store_replace", "bars_validate", "snapshot_load", "features_incremental"],
)
def test_non_broadcast_joins_match_reference_sql(spark, configure, odd_market, name):
    configure({MAX_BROADCAST_ROWS: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    result = QUERIES[name](spark, odd_market)
    assert "Broadcast" not in get_physical_plan(result)
    assert_same_rows(result.toArrow(), run_sql(REFERENCE_SQL[name], odd_market))


def test_join_key_range_is_pushed_down_to_scan(spark, configure, tiny_market):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    keys_df = create_small_dataframe(spark, [(3,), (5,)], "fetch_id bigint")
    joined = broadcast_or_salted_join(
        table(spark, tiny_market, "raw_bars"), keys_df, ["fetch_id"], "left_semi"
    )
    assert (
        "GreaterThanOrEqual(fetch_id,3), LessThanOrEqual(fetch_id,5)"
        in get_physical_plan(joined)
    )


def test_bitmap_distinct_count_is_exact(spark):
    ids = [-(2**63), -65, -64, -1, 0, 0, 1, 63, 63, 64, 127, 2**63 - 1, None]
    df = create_small_dataframe(
        spark,
        [*(("a", n, AS_OF) for n in ids), ("b", None, None)],
        "key string, id long, date date",
    )
    assert collect_sorted_tuples(aggregate_date_spans(df, ["key"], "id", "n")) == [
        ("a", 10, AS_OF, AS_OF),
        ("b", 0, None, None),
    ]


def test_repeat_rows_spreads_large_counts_across_partitions(spark):
    repeated = repeat_rows(
        create_small_dataframe(spark, [(1,), (950_001,)], "times long"), "times", "copy"
    )
    with_partition_id = repeated.selectExpr("*", "spark_partition_id() AS task")
    summary = aggregate(
        with_partition_id,
        ["times"],
        "count(*)",
        "count(DISTINCT copy)",
        "max(copy)",
        "count(DISTINCT task) > 2",
    )
    assert collect_sorted_tuples(summary) == [
        (1, 1, 1, 1, False),
        (950_001, 950_001, 950_001, 950_001, True),
    ]


def test_kernels_unpickle_without_package_installed():
    script = "import pickle, sys; sys.modules['factorloom'] = None; pickle.load(sys.stdin.buffer)"
    pickled_kernels = cloudpickle.dumps([macd().step.kernel, scaling().kernel])
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_kernels, check=True, timeout=120
    )


@pytest.mark.parametrize("limit", [7, 1000])
def test_cumulative_weights_carry_across_slices(spark, configure, limit):
    configure({MAX_GROUP_ROWS: limit})
    result = count_preceding(
        spark.range(100).selectExpr("99 - id AS x"), [], ["x"], weight="x"
    )
    assert collect_sorted_tuples(result) == [
        (x, sum(range(x)), 4950) for x in range(100)
    ]


def join_group_sizes(spark, hot_key_condition: str, salts: int):
    facts = spark.range(90_000, numPartitions=4).selectExpr(
        "id AS row_id", f"if({hot_key_condition}, 0, id % 3000) AS key"
    )
    return salted_join(
        facts, aggregate(facts, ["key"], "count(*) AS size"), ["key"], salts=salts
    )


def test_salting_spreads_hot_key_without_aqe(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.enabled": False,
        }
    )
    partition_ids = join_group_sizes(spark, "id % 3 = 0", salts=8).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = column(partition_ids.groupBy("task").count(), "count")
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 9_000


@pytest.mark.parametrize("is_hot, salts", [("id % 3 = 0", 1), ("id % 10 > 0", 8)])
def test_aqe_splits_residual_skew_despite_aggregations_on_join_key(
    spark, configure, is_hot, salts
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined = aggregate(
        join_group_sizes(spark, is_hot, salts), ["key"], "count(*) - max(size) AS lost"
    )
    assert {row.lost for row in joined.collect()} == {0}
    assert "skew=true" in get_physical_plan(joined)


def test_correlated_pairs_with_small_tiles_match_reference_sql(spark, small_market):
    industries = get_industries_as_of(
        table(spark, small_market, "industry_members"), AS_OF
    )
    pairs = find_correlated_pairs(
        load_daily_bars(spark, small_market, "close"), industries, tile_codes=2
    )
    assert_same_rows(
        pairs.toArrow(), run_sql(REFERENCE_SQL["correlated_peers"], small_market)
    )


def test_clustering_handles_long_chains_and_star_graphs(spark):
    chain = [f"c{(37 * step) % 64:02d}" for step in range(64)]
    spokes = [f"h{i:02d}" for i in range(20)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(spoke, "hub") for spoke in spokes],
    ]
    codes = create_small_dataframe(
        spark,
        [(code,) for code in [*chain, *spokes, "hub", "lone", "lone"]],
        "code string",
    )
    clusters = cluster_codes(
        codes, create_small_dataframe(spark, edges, "code_a string, code_b string")
    )
    summary = aggregate(clusters, ["cluster", "cluster_size"], "count(*)", "max(links)")
    assert collect_sorted_tuples(summary) == [
        ("c00", 64, 64, 2),
        ("h00", 21, 21, 20),
        ("lone", 1, 1, 0),
    ]


@pytest.mark.parametrize(
    "name, columns, python_passes",
    [
        ("price_factors", "row_id code date close", 0),
        ("volume_factors", "row_id code date volume turnover", 0),
        ("volatility_factors", "row_id code date close", 0),
        ("atr_indicator", "row_id code date high low close", 1),
        ("dataset_scale", "row_id code date open high low close volume turnover", 1),
        (
            "walk_forward_scaling",
            "row_id code date open high low close volume turnover",
            1,
        ),
        (
            "latest_features_scaled",
            "row_id code date open high low close volume turnover",
            1,
        ),
    ],
)
def test_series_queries_deduplicate_first_and_shuffle_twice(
    spark, tiny_market, name, columns, python_passes
):
    plan = re.sub(r"#\d+L?", "", get_physical_plan(QUERIES[name](spark, tiny_market)))
    assert re.findall(r"Exchange (\w+\(.*?), \d+\)", plan) == [
        "hashpartitioning(code",
        "hashpartitioning(code, date",
    ]
    assert plan.count("Exchange") == 2 and plan.count("Sort [") <= 1
    assert "partial_min_by" in plan
    assert (
        re.findall(r"\w*(?:Arrow|Python|Pandas)", plan)
        == ["MapInArrow"] * python_passes
    )
    assert re.findall(r"FileScan parquet \[(.*?)\]", plan) == [
        columns.replace(" ", ",")
    ]


def test_response_rows_are_deduplicated_before_single_shuffle(spark, tiny_market):
    _, before_shuffle = get_physical_plan(
        QUERIES["bars_normalize"](spark, tiny_market)
    ).split("Exchange")
    assert re.search(r"WindowGroupLimit .*Partial", before_shuffle)


def test_liquidity_leaders_apply_partial_top_n_before_shuffle(spark, tiny_market):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(QUERIES["liquidity_leaders"](spark, tiny_market)),
    )


def test_industry_means_use_one_shuffle_without_materializing(
    spark, configure, odd_market
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    result = QUERIES["industry_neutral_features"](spark, odd_market)
    assert not any("industry-rows" in file for file in result.inputFiles())
    plan = get_physical_plan(result)
    assert (
        "SortMergeJoin" not in plan
        and len(re.findall(r"hashpartitioning\(date#\d+, industry#", plan)) == 1
    )


def test_oversized_industry_groups_match_reference_sql(spark, configure, odd_market):
    configure(
        {
            MAX_GROUP_ROWS: 1,
            MAX_BROADCAST_ROWS: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    result = QUERIES["industry_neutral_features"](spark, odd_market)
    assert "Window" not in get_physical_plan(result)
    assert_same_rows(
        result.toArrow(),
        run_sql(REFERENCE_SQL["industry_neutral_features"], odd_market),
    )
