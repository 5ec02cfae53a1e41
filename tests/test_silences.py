"""Tests for streaming detection of inactive symbols: timeouts, state and parity with the batch query."""

import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from factorloom.plans.streams import request_silences
from factorloom.plans.streams_sql import STREAM_SILENT_SYMBOLS
from factorloom.sources.tables import TableReader
from factorloom.streaming.silences import silent_symbols
from tests.builders import (
    BASE_FETCH_TIME,
    make_fetch,
    collect_sorted_tuples,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql
from tests.test_streams import fail_before_commit


def seconds(timestamp_col: str) -> str:
    return f"(unix_micros({timestamp_col}) - {int(BASE_FETCH_TIME.timestamp()) * 10**6}) / 1e6"


@pytest.fixture
def watch(spark, lake, tmp_path):
    """Return a factory that writes fetch records and builds a job that resumes from the previous job's checkpoint."""

    def make_job(*fetches, **options):
        tables = TableReader(spark, write_tables(tmp_path, bar_fetches=fetches))
        return silent_symbols(tables.stream("bar_fetches"), lake, **options)

    return make_job


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": 2})


def silences(job) -> list[tuple]:
    return collect_sorted_tuples(
        job.catch_up(), "fetch_id", seconds("resumed_at"), "after_error"
    )


def get_state_burst_counts(spark, job) -> list[tuple]:
    state = spark.read.format("statestore").load(f"{job.result.path}.progress")
    return collect_sorted_tuples(state, "key.code", "size(value.groupState.bursts)")


def test_timeout_survives_restart_and_late_requests_update_alert(spark, watch):
    assert (
        silences(
            watch(make_fetch(1, "7", 0, error_text="busy"), make_fetch(2, "8", 1000))
        )
        == []
    )
    assert silences(watch(make_fetch(3, "8", 1801))) == [(1, None, True)]
    assert silences(watch(make_fetch(4, "000007", 5000), make_fetch(5, "7", 2500))) == [
        (1, 2500, True),
        (3, None, False),
        (5, 5000, False),
    ]
    assert silences(
        job := watch(
            make_fetch(6, "7", 700), make_fetch(7, "7", 2500), make_fetch(5, "7", 2500)
        )
    ) == [
        (3, None, False),
        (7, 5000, False),
    ]
    assert get_state_burst_counts(spark, job) == [("000007", 2), ("000008", 1)]


def test_gap_threshold_is_exclusive_at_microsecond_precision(watch):
    pre_epoch_fetch = make_fetch(9, "9", fetched_at=datetime(1969, 1, 1, tzinfo=UTC))
    assert silences(
        watch(
            pre_epoch_fetch, make_fetch(1, "7", 0.0002), make_fetch(2, "8", 1800.0002)
        )
    ) == [(9, None, False)]
    assert silences(watch(make_fetch(3, "8", 1800.000201))) == [
        (1, None, False),
        (9, None, False),
    ]


def test_stream_matches_batch_with_out_of_order_events_and_replay(
    spark, watch, tmp_path
):
    rng = random.Random(5)
    fetches = [
        make_fetch(
            i,
            str(rng.randrange(9)),
            600 * rng.randrange(60),
            error_text=rng.choice([None, "busy"]),
        )
        for i in range(150)
    ]
    fetches += [make_fetch(1000 + i, "7314", 10 * i) for i in range(3000)]
    rng.shuffle(fetches)

    watch(*fetches[:1500]).catch_up()
    second_job = watch(*fetches[1200:])
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        fail_before_commit(second_job).catch_up()
    expected = run_sql(STREAM_SILENT_SYMBOLS, str(tmp_path))
    assert len(expected) > 30 and expected["resumed_at"].null_count
    assert_same_rows(second_job.catch_up().toArrow(), expected)
    assert_same_rows(request_silences(spark, str(tmp_path)).toArrow(), expected)
    assert ("007314", 1) in get_state_burst_counts(spark, second_job)


def test_finalized_silences_are_evicted_from_state_but_kept_in_output(spark, watch):
    hourly_fetches = [make_fetch(hour, "7", 3600 * hour) for hour in range(10)]
    watch(*hourly_fetches, forget_after_seconds=5000).catch_up()
    too_late = make_fetch(20, "7", 1800)
    late = make_fetch(21, "7", 3600 * 8.5)
    job = watch(too_late, late, forget_after_seconds=5000)
    assert silences(job) == [(hour, 3600 * (hour + 1), False) for hour in range(8)]
    assert get_state_burst_counts(spark, job) == [("000007", 2)]


def test_empty_fetch_log_yields_no_silences(watch):
    assert silences(watch()) == []
