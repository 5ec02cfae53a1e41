"""Tests for training cost: searches share passes over the data, and rows are cached in binned form."""

import uuid
from collections.abc import Callable

import pytest
from factorloom.operators.joins import MAX_BROADCAST_ROWS
from factorloom.operators.scaling import apply_scaler, fit_scaler
from factorloom.plans.inputs import read_stored_bars
from factorloom.workspace import materialize
from tests.comparison import get_physical_plan


def count_jobs(spark, action: Callable) -> int:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


@pytest.fixture(scope="module")
def bars(spark, tiny_market):
    return read_stored_bars(spark, tiny_market)


def make_synthetic_features(spark, code_expr: str, num_partitions: int):
    feature_exprs = [
        "double(pmod(xxhash64(id), 1009)) AS x",
        "if(id % 7 = 0 OR id DIV 50 = 8, NULL, sqrt(id)) AS y",
    ]
    key_exprs = [
        f"string(nullif({code_expr}, 3)) AS code",
        "date_from_unix_date(id) AS date",
    ]
    return spark.range(600, numPartitions=num_partitions).selectExpr(
        *key_exprs, *feature_exprs
    )


@pytest.mark.parametrize(
    "code, partitions", [("id DIV 50", 1), ("id DIV 50", 7), ("id % 12", 2)]
)
def test_clustered_scaler_fit_matches_shuffled_fit_for_any_row_order(
    spark, code, partitions
):
    df = make_synthetic_features(spark, code, partitions)
    clustered_fit, shuffled_fit = (
        fit_scaler(df, ["x", "y"], clustered=flag).collect() for flag in (True, False)
    )
    assert len(shuffled_fit) >= 22 and sorted(clustered_fit, key=repr) == sorted(
        shuffled_fit, key=repr
    )


def test_apply_scaler_uses_hash_join_without_sorting(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    df = make_synthetic_features(spark, "id DIV 50", 2)
    results = []
    scaler = materialize(fit_scaler(df, ["x", "y"]), "scaler")
    for broadcast_limit, expected_join in (
        (100, "BroadcastHashJoin"),
        (5, "ShuffledHashJoin"),
    ):
        configure({MAX_BROADCAST_ROWS: broadcast_limit})
        scaled = apply_scaler(df, scaler, ["x", "y"])
        assert expected_join in get_physical_plan(
            scaled
        ) and "Sort" not in get_physical_plan(scaled)
        results.append(sorted(scaled.collect()))
    assert results[0] and results[0] == results[1]
