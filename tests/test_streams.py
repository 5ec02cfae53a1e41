"""Tests that streams match batch results despite out-of-order rows, micro-batch splits, duplicates and restarts."""

import random
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from factorloom.plans import streams_sql
from factorloom.plans.refresh import refresh_windows
from factorloom.plans.refresh_sql import BARS_NORMALIZE
from factorloom.plans.shared_sql import day
from factorloom.sources.tables import TableReader
from factorloom.sources.versions import VersionedTable
from factorloom.streaming import replies, request_log, series
from tests.builders import (
    make_fetch,
    history,
    append_input_file,
    collect_sorted_tuples,
    make_close_prices,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql

STREAMS = {
    "newest_bars": (replies.newest_bars, ["raw_bars"], streams_sql.STREAM_BARS_UPSERT),
    "quarantine": (
        replies.quarantine,
        ["raw_bars"],
        streams_sql.STREAM_BARS_QUARANTINE,
    ),
    "coverage": (
        replies.coverage,
        ["bar_fetches", "raw_bars"],
        streams_sql.STREAM_FETCH_COVERAGE,
    ),
    "indicators": (
        series.latest_indicators,
        ["daily_bars"],
        streams_sql.STREAM_LATEST_INDICATORS,
    ),
    "labels": (
        series.matured_labels,
        ["daily_bars"],
        streams_sql.STREAM_MATURED_LABELS,
    ),
    "health": (request_log.health, ["bar_fetches"], streams_sql.STREAM_FETCH_HEALTH),
    "sessions": (
        request_log.sessions,
        ["bar_fetches"],
        streams_sql.STREAM_RETRY_SESSIONS,
    ),
}


def fail_before_commit(job):
    """Return a copy of the job that fails before Spark commits the micro-batch, forcing a replay."""

    def process(batch):
        job.process(batch)
        raise InterruptedError

    return replace(job, process=process)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result(spark, lake, odd_market, tmp_path, name):
    build_job, sources, batch_sql = STREAMS[name]
    if name == "coverage":
        build_job = partial(build_job, windows=refresh_windows(spark, odd_market))

    def append_slice_and_build_job(start: float, end: float):
        for source in sources:
            table = pq.read_table(f"{odd_market}/{source}.parquet")
            shuffled_indices = random.Random(3).sample(range(len(table)), len(table))
            append_input_file(
                tmp_path,
                source,
                table.take(
                    shuffled_indices[int(start * len(table)) : int(end * len(table))]
                ),
            )
        return build_job(
            *(TableReader(spark, str(tmp_path)).stream(source) for source in sources),
            lake=lake,
        )

    append_slice_and_build_job(0, 0.5).catch_up()
    second_job = append_slice_and_build_job(0.4, 1)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        fail_before_commit(second_job).catch_up()
    expected = run_sql(batch_sql, odd_market)
    assert_same_rows(
        second_job.catch_up().select(*expected.column_names).toArrow(), expected
    )

    if name == "quarantine":
        expected_accepted = run_sql(
            f"FROM ({BARS_NORMALIZE}) ANTI JOIN ({batch_sql}) USING (row_id)",
            odd_market,
        )
        assert_same_rows(
            lake.table("streams/accepted_bars", "row_id").read().toArrow(),
            expected_accepted,
        )


@pytest.mark.parametrize("name", ["indicators", "labels"])
def test_in_order_bars_do_not_read_history(
    spark, lake, odd_market, tmp_path, monkeypatch, name
):
    build_job, _, batch_sql = STREAMS[name]
    original_read = VersionedTable.read
    read_table_keys = []
    monkeypatch.setattr(
        VersionedTable,
        "read",
        lambda table, *args: read_table_keys.append(table.key)
        or original_read(table, *args),
    )
    # The batch boundaries fall within the warm-up period and within a month where one code has no close prices.
    for date_filter in (
        "< '2024-11-10'",
        "BETWEEN '2024-11-10' AND '2025-08-30'",
        "> '2025-08-30'",
    ):
        append_input_file(
            tmp_path,
            "daily_bars",
            run_sql(f"FROM daily_bars WHERE {day('date')} {date_filter}", odd_market),
        )
        job = build_job(TableReader(spark, str(tmp_path)).stream("daily_bars"), lake)
        job.start().awaitTermination()
    assert read_table_keys == [["code"], ["code"]]
    expected = run_sql(batch_sql, odd_market)
    assert_same_rows(job.catch_up().select(*expected.column_names).toArrow(), expected)


def corrupt_other_buckets(spark, table_path: str, keep_condition: str) -> None:
    """Deliberately corrupt every bucket with no row matching ``keep_condition``, so that reading it fails."""
    buckets = {
        row.key_bucket
        for row in spark.read.parquet(table_path).where(keep_condition).collect()
    }
    files = [
        file
        for file in Path(table_path).glob("*/*/*.parquet")
        if int(file.parent.name.split("=")[1]) not in buckets
    ]
    assert len(buckets) == 1 and files
    for file in files:
        file.write_bytes(b"spoiled")


def test_late_bar_reads_only_its_own_bucket(spark, lake, tmp_path):
    def process_bars(bars):
        reader = TableReader(spark, write_tables(tmp_path, daily_bars=bars))
        return series.latest_indicators(reader.stream("daily_bars"), lake).catch_up()

    late_bar, *bars = [
        bar
        for number in range(30)
        for bar in history(f"6000{number:02d}", make_close_prices(40))
    ]
    process_bars(bars)
    corrupt_other_buckets(spark, lake.path("streams/indicator_bars"), "code = '600000'")
    assert collect_sorted_tuples(process_bars([late_bar]), "bar_days") == [(40,)] * 30


def test_new_request_does_not_rescan_request_history_for_its_code(
    spark, lake, tmp_path
):
    def process_fetches(fetches):
        reader = TableReader(spark, write_tables(tmp_path, bar_fetches=fetches))
        return collect_sorted_tuples(
            request_log.sessions(reader.stream("bar_fetches"), lake).catch_up(),
            "attempts",
        )

    process_fetches([make_fetch(number, "7", 300 * number) for number in range(21)])
    corrupt_other_buckets(spark, lake.path("streams/session_requests"), "fetch_id = 20")
    assert process_fetches([make_fetch(21, "7", 6001)]) == [(22,)]


def test_late_request_merges_two_sessions(spark, lake, tmp_path):
    def process_fetches(*fetches):
        reader = TableReader(spark, write_tables(tmp_path, bar_fetches=fetches))
        result = request_log.sessions(reader.stream("bar_fetches"), lake).catch_up()
        return collect_sorted_tuples(result, "attempts", "errors", "ended_ok")

    assert process_fetches(
        make_fetch(1, "7", 0, error_text="busy"), make_fetch(2, "7", 1200)
    ) == [(1, 0, True), (1, 1, False)]
    assert process_fetches(make_fetch(3, "000007", 600)) == [(3, 1, True)]


def test_health_drops_requests_older_than_watermark(spark, lake, tmp_path):
    for request in (
        make_fetch(1, "7", 0),
        make_fetch(2, "7", 86_400),
        make_fetch(3, "7", 86_401),
        make_fetch(4, "7", 1),
    ):
        reader = TableReader(spark, write_tables(tmp_path, bar_fetches=[request]))
        result = request_log.health(
            reader.stream("bar_fetches"), lake, forget_after="1 hour"
        ).catch_up()
    assert collect_sorted_tuples(result, "requests") == [(1,), (2,)]
