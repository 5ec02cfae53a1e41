"""Tests that the bucketed series store yields the same features as unbucketed bars, without a shuffle."""

import re
from pathlib import Path

import pytest

from factorloom.operators.bars import deduplicate_bars
from factorloom.operators.features import add_features, add_technical_features
from factorloom.operators.labels import add_labels
from factorloom.sources.series_store import SeriesStore
from tests.builders import frame, history, collect_sorted_tuples, make_close_prices
from tests.comparison import assert_same_rows, get_physical_plan

BARS = [
    bar
    for i in range(24)
    for bar in history(f"{i:06d}", make_close_prices(45 + i, i)) * (1 + i % 2)
]


@pytest.mark.parametrize("rows_per_bucket", [100, 10**6])
def test_features_avoid_shuffle_even_with_small_max_partition_bytes(
    spark, configure, tmp_path, rows_per_bucket
):
    bars = frame(spark, "daily_bars", BARS)
    store = SeriesStore(spark, str(tmp_path), rows_per_bucket)
    store.replace(bars)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 500,
            "spark.sql.shuffle.partitions": store.buckets,
        }
    )
    for transform in (lambda df: add_features(add_labels(df)), add_technical_features):
        result = transform(SeriesStore(spark, str(tmp_path)).read())
        assert "Exchange" not in get_physical_plan(
            result
        ) and "Bucketed: true" in get_physical_plan(result)
        assert_same_rows(result.toArrow(), transform(deduplicate_bars(bars)).toArrow())
    assert len(list(tmp_path.glob("*/*.parquet"))) <= store.buckets
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("factorloom")
    ]


def test_single_symbol_read_prunes_to_one_bucket(spark, lake):
    lake.series.replace(frame(spark, "daily_bars", BARS))
    result = add_features(lake.series.read(["3"]))
    assert (
        re.search(r"SelectedBucketsCount: 1 out of \d+", get_physical_plan(result))
        and result.count() == 48
    )


def test_upsert_replaces_whole_series_and_adds_buckets_as_store_grows(spark, tmp_path):
    store = SeriesStore(spark, str(tmp_path), rows_per_bucket=20)
    with pytest.raises(FileNotFoundError):
        store.read()
    initial_df = store.upsert(
        frame(spark, "daily_bars", history("a", [1.0, 2.0]) + history("b", [3.0]))
    )
    initial_buckets = store.buckets
    updated_df = store.upsert(
        frame(spark, "daily_bars", history("a", [7.0]) + history("c", [8.0]))
    )
    assert collect_sorted_tuples(updated_df, "code", "close") == [
        ("a", 7),
        ("b", 3),
        ("c", 8),
    ]
    assert store.buckets == initial_buckets and initial_df.count() == 3

    row_counts = (
        store.upsert(
            frame(
                spark,
                "daily_bars",
                history("d", make_close_prices(41 * initial_buckets)),
            )
        )
        .groupBy("code")
        .count()
    )
    assert (
        "Exchange" not in get_physical_plan(row_counts)
        and store.buckets > 2 * initial_buckets
    )
    assert collect_sorted_tuples(row_counts) == [
        ("a", 1),
        ("b", 1),
        ("c", 1),
        ("d", 41 * initial_buckets),
    ]
    assert len(list(Path(tmp_path).glob("version=*"))) == 3


def test_empty_store_yields_no_features(spark, lake):
    assert add_features(lake.series.replace(frame(spark, "daily_bars", []))).isEmpty()
