"""Tests for streaming state as data grows: the hot-symbol summary and rebucketing of history tables."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from factorloom.plans.shared_sql import pad_code
from factorloom.plans.streams import stream_hot_symbols
from factorloom.sources.lake import HISTORY_BUCKET_BYTES, HISTORY_BUCKETS
from factorloom.sources.tables import TableReader
from factorloom.streaming.landing import hot_symbols
from tests.builders import collect_sorted_tuples, write_tables
from tests.comparison import run_sql


def test_hot_symbol_bounds_hold_across_restarts_and_batch_replay(spark, lake, tmp_path):
    rng, exact_counts = random.Random(0), Counter()

    def land_batch_and_build_job(hot_symbol: str):
        symbols = [hot_symbol] * 400 + [str(rng.randrange(500)) for _ in range(1000)]
        exact_counts.update(symbol.zfill(6) for symbol in symbols)
        reader = TableReader(
            spark,
            write_tables(tmp_path, raw_bars=[{"symbol": symbol} for symbol in symbols]),
        )
        return hot_symbols(reader.stream("raw_bars"), lake, share=0.08, tolerance=0.02)

    assert collect_sorted_tuples(
        land_batch_and_build_job("7").catch_up(), "code", "total_rows"
    ) == [("000007", 1400)]
    job = land_batch_and_build_job("000007")

    def fail_after_write(batch_df, batch_id):
        job.process(batch_df, batch_id)
        raise InterruptedError

    with pytest.raises(StreamingQueryException):
        replace(job, process=fail_after_write).catch_up()
    actual = (job := land_batch_and_build_job("8")).catch_up().orderBy("code").collect()
    assert [(row.code, row.total_rows) for row in actual] == [
        ("000007", 4200),
        ("000008", 4200),
    ]
    assert all(
        row.least_rows
        <= exact_counts[row.code]
        <= row.most_rows
        < row.least_rows + 0.02 * 4200
        for row in actual
    )
    assert collect_sorted_tuples(job.result.read(), "size(counters) <= 50") == [(True,)]


def test_stream_finds_all_hot_symbols_and_bounds_their_exact_counts(
    spark, small_market
):
    counts_table = run_sql(
        f"SELECT {pad_code('symbol')} AS code, count(*) AS n FROM raw_bars GROUP BY code",
        small_market,
    )
    exact_counts = {row["code"]: row["n"] for row in counts_table.to_pylist()}
    actual = {
        row.code: row for row in stream_hot_symbols(spark, small_market).collect()
    }
    assert (
        set()
        < {
            code
            for code, count in exact_counts.items()
            if count > sum(exact_counts.values()) / 100
        }
        <= actual.keys()
    )
    assert all(
        row.least_rows <= exact_counts[code] <= row.most_rows
        for code, row in actual.items()
    )


def test_history_table_rebuckets_on_growth_without_losing_rows(spark, lake, configure):
    configure({HISTORY_BUCKETS: 2, HISTORY_BUCKET_BYTES: 20_000})

    def upsert(start: int, end: int, arrival: int) -> int:
        history = lake.history("history", "code", "id", precedence="arrival")
        history.upsert(
            spark.range(start, end).selectExpr(
                "id % 97 code", "id", f"{arrival} arrival", "xxhash64(id) h"
            )
        )
        return history.versions.newest().notes["buckets"]

    initial_buckets = upsert(0, 100, 1)
    resized_buckets = upsert(50, 20_000, 2)
    final_buckets = upsert(19_999, 20_010, 3)
    assert initial_buckets == 2 and resized_buckets == final_buckets > 4
    stored_history = lake.history("history", "code", "id", precedence="arrival")
    assert collect_sorted_tuples(stored_history.read().groupBy("arrival").count()) == [
        (1, 100),
        (2, 19_900),
        (3, 10),
    ]
    assert collect_sorted_tuples(
        stored_history.read(spark.range(5, 6).toDF("code")), "id"
    ) == [(row_id,) for row_id in range(5, 20_010, 97)]
