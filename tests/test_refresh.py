"""Tests for universe selection, bar refreshes, retries and the nightly pipeline."""

import json
from datetime import date

import pytest

from factorloom.jobs import nightly
from factorloom.jobs.refresh import refresh_bars, retry_failed
from factorloom.operators.frames import aggregate, create_small_dataframe
from factorloom.operators.replies import parse_responses
from factorloom.operators.universe import plan_fetch_windows, select_universe
from factorloom.plans.dataset_sql import NIGHTLY_RAW_TO_DATASET
from factorloom.plans.refresh import refresh_failure_details
from factorloom.plans.refresh_sql import FAILURES_WITHOUT_MESSAGES
from factorloom.plans.steps import retry_universe
from factorloom.sources.exports import DatasetExport
from factorloom.sources.lake import BarFeed, Lake
from factorloom.sources.snapshots import load_snapshot, publish_snapshot
from factorloom.sources.tables import TableReader
from tests.builders import (
    TODAY,
    column,
    make_fetch,
    frame,
    history,
    make_response_rows,
    make_security,
    collect_sorted_tuples,
    make_close_prices,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql

SECURITY_MASTER = [
    make_security("600519", "SH"),
    make_security("1", "SZ", list_date="2024-01-01"),
    make_security("300750", "SZ", list_date="2018-06-11"),
    make_security("920001", "BJ", list_date=None),
    make_security(None, None),
]


def make_boundary_bars(
    fetch: dict, first_date: str, last_date: str = "2025-09-16"
) -> list[dict]:
    rows = make_response_rows(
        fetch, [{"date": first_date, "close": 1.0}, {"date": last_date, "close": 2.0}]
    )
    return [
        row | {"row_id": 10 * fetch["fetch_id"] + index}
        for index, row in enumerate(rows)
    ]


@pytest.mark.parametrize(
    "symbols, top, codes",
    [
        (None, None, ["000001", "300750", "600519", "920001"]),
        ([], None, []),
        ([1, "600519", "777"], None, ["000001", "600519"]),
        (None, 2, ["000001", "300750"]),
        (["920001", "600519"], 1, ["600519"]),
    ],
)
def test_select_universe_filters_by_symbols_and_top(spark, symbols, top, codes):
    assert (
        column(
            select_universe(frame(spark, "securities", SECURITY_MASTER), symbols, top),
            "code",
        )
        == codes
    )


def test_top_must_be_positive(spark):
    with pytest.raises(ValueError, match="top must be positive"):
        select_universe(frame(spark, "securities", SECURITY_MASTER), top=0)


def test_fetch_windows_handle_leap_day(spark):
    windows = plan_fetch_windows(
        frame(spark, "securities", SECURITY_MASTER), date(2024, 2, 29)
    )
    assert column(windows, "start_date", "code") == [
        date(2024, 1, 1),
        date(2019, 2, 28),
        date(2019, 2, 28),
        None,
    ]


def test_parse_responses_handles_provider_headers_and_missing_columns(spark):
    raw_df = create_small_dataframe(
        spark,
        [("1", "2024/1/2", "10.3", 1000)],
        "symbol string, `日期` string, `收盘` string, `成交量` int",
    )
    parsed = collect_sorted_tuples(
        parse_responses(raw_df), "code", "date", "close", "volume", "turnover"
    )
    assert parsed == [("000001", date(2024, 1, 2), 10.3, 1000.0, None)]


def test_failed_symbols_keep_existing_bars_until_retry_succeeds(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), BarFeed(adjust="hfq"))
    lake.masters.save(frame(spark, "securities", SECURITY_MASTER))
    lake.bars.replace(
        frame(
            spark, "daily_bars", history("600519", [7.0] * 3) + history("300750", [8.0])
        )
    )
    fetches = [make_fetch(1, "600519"), make_fetch(2, "1"), make_fetch(3, "300750")]
    rows = (
        make_boundary_bars(fetches[0], "2020-09-23")
        + make_boundary_bars(fetches[1], "2024-01-01")
        + make_boundary_bars(fetches[2], "2020-09-24")
    )
    tables = TableReader(
        spark, write_tables(tmp_path, bar_fetches=fetches, raw_bars=rows)
    )

    refreshed = [("000001", 1.0), ("000001", 2.0), ("600519", 1.0), ("600519", 2.0)]
    for _ in range(2):
        refresh_bars(lake, tables, TODAY)
        assert collect_sorted_tuples(lake.bars.read(), "code", "close") == sorted(
            [*refreshed, ("300750", 8.0)]
        )
    report = json.loads(lake.refresh_reports.bodies(newest_only=True).first().body)
    assert (report["saved_count"], report["today"]) == (2, "2025-09-16")
    assert report["failed_reasons"] == {"300750": "starts_late"}
    assert report["skipped_reasons"] == {"920001": "invalid_list_date"}
    assert report["data_dir"].endswith("provider=lists/adjust=hfq/frequency=1d")

    retry_fetches = [make_fetch(4, "300750", 60), make_fetch(5, "600519", 60)]
    write_tables(
        tmp_path,
        bar_fetches=retry_fetches,
        raw_bars=make_boundary_bars(retry_fetches[0], "2020-09-16"),
    )
    assert collect_sorted_tuples(retry_failed(lake, tables, TODAY).outcomes) == [
        ("300750", "saved", None, 4, 2)
    ]
    assert retry_failed(lake, tables, TODAY).outcomes.isEmpty()
    assert collect_sorted_tuples(lake.bars.read(), "code", "close") == sorted(
        [*refreshed, ("300750", 1.0), ("300750", 2.0)]
    )
    assert len(lake.refresh_reports.runs()) == 4


def test_interrupted_nightly_run_completes_on_rerun(
    spark, lake, odd_market, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    tables = TableReader(spark, odd_market)
    lake.masters.save(tables.read("securities"))
    lake.bars.replace(tables.read("daily_bars"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(nightly, "DatasetJob", raise_interrupted)
        nightly.run_nightly(lake, tables, TODAY)
    assert_same_rows(
        nightly.run_nightly(lake, tables, TODAY).toArrow(),
        run_sql(NIGHTLY_RAW_TO_DATASET, odd_market),
    )


def test_second_nightly_run_returns_only_rows_from_its_own_snapshot(
    spark, lake, tmp_path
):
    tables = TableReader(spark, write_tables(tmp_path, bar_fetches=[], raw_bars=[]))
    bars = history("600519", make_close_prices(50)) + history(
        "300750", make_close_prices(40)
    )
    lake.start_from(
        frame(spark, "securities", SECURITY_MASTER), frame(spark, "daily_bars", bars)
    )
    assert collect_sorted_tuples(
        nightly.run_nightly(lake, tables, TODAY).groupBy("code").count()
    ) == [("300750", 2), ("600519", 12)]

    lake.bars.upsert(
        frame(
            spark,
            "daily_bars",
            [
                bar | {"volume": -1.0}
                for bar in history("300750", make_close_prices(40))
            ],
        )
    )
    assert collect_sorted_tuples(
        nightly.run_nightly(lake, tables, date(2025, 9, 17)).groupBy("code").count()
    ) == [("600519", 12)]
    assert DatasetExport(spark, lake.path("dataset")).read(["300750"]).count() == 2


def test_refresh_reports_failure_details_and_allows_seven_day_tolerance(
    spark, lake, tmp_path
):
    # Synthetic provider error response.
    error_text = "HTTP 502\n服务繁忙"
    codes = [f"60000{i}" for i in range(9)]
    master = [make_security(code, "SH", list_date="2025-01-10") for code in codes]
    lake.masters.save(
        frame(
            spark,
            "securities",
            [*master, make_security("600009", "SH", list_date="2025-02-30")],
        )
    )
    fetches = [make_fetch(fetch_id, code) for fetch_id, code in enumerate(codes[:8])]
    fetches[0]["error_text"], fetches[2]["headers"] = error_text, ["收盘"]
    date_ranges = {
        2: ("2025-01-10", "2025-09-16"),
        3: ("soon", "later"),
        4: ("2025-01-17", "2025-09-16"),
        5: ("2025-01-18", "2025-09-16"),
        6: ("2025-01-10", "2025-09-09"),
        7: ("2025-01-10", "2025-09-08"),
    }
    rows = [
        row
        for fetch_id, date_range in date_ranges.items()
        for row in make_boundary_bars(fetches[fetch_id], *date_range)
    ]
    tables = TableReader(
        spark, write_tables(tmp_path, bar_fetches=[*fetches, fetches[0]], raw_bars=rows)
    )

    result = refresh_bars(lake, tables, TODAY)
    assert column(result.outcomes.where("status = 'saved'"), "code") == [
        "600004",
        "600006",
    ]
    assert collect_sorted_tuples(result.failures, "code", "reason", "message") == [
        ("600000", "provider_error", f"the provider answered: {error_text}"),
        ("600001", "empty", "the reply has no rows from 2025-01-10 to 2025-09-16"),
        ("600002", "no_date_column", "the reply has no date column"),
        ("600003", "no_valid_dates", "none of the dates in the reply is a real day"),
        (
            "600005",
            "starts_late",
            "the history starts on 2025-01-18 but must start by 2025-01-17",
        ),
        (
            "600007",
            "ends_early",
            "the history ends on 2025-09-08 but must reach 2025-09-09",
        ),
        ("600008", "no_fetch", "no request for this symbol was logged"),
        ("600009", "invalid_list_date", "the list date is no real day: 2025-02-30"),
    ]
    refresh_bars(lake, tables, TODAY, symbols=["600000"])
    assert column(
        lake.refresh_failures.read("error_text string").dropna(), "error_text"
    ) == [error_text, error_text]


@pytest.mark.parametrize("market", ["odd_market", "small_market"])
def test_failure_details_match_reference_sql(spark, request, market):
    data_dir = request.getfixturevalue(market)
    details = refresh_failure_details(spark, data_dir)
    assert_same_rows(
        details.drop("message").toArrow(), run_sql(FAILURES_WITHOUT_MESSAGES, data_dir)
    )
    assert details.where("message IS NULL").isEmpty()


def test_retry_universe_excludes_codes_missing_from_master(spark, tmp_path):
    report = {
        "body": json.dumps(
            {"today": "2025-09-15", "failed_codes": ["000001", "777777"]}
        )
    }
    data_dir = write_tables(
        tmp_path, securities=SECURITY_MASTER, refresh_audits=[report]
    )
    assert column(retry_universe(spark, data_dir), "code") == ["000001"]


def test_hot_code_is_split_while_other_codes_span_at_most_two_files(
    spark, configure, lake, tmp_path
):
    def count_files_per_code(bars) -> dict[str, int]:
        df = spark.read.parquet(*bars.inputFiles()).selectExpr(
            "code", "_metadata.file_path AS file"
        )
        return dict(aggregate(df, ["code"], "count(DISTINCT file)").collect())

    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    fetches = [make_fetch(fetch_id, f"6000{fetch_id:02d}") for fetch_id in range(40)]
    responses = [
        make_response_rows(
            fetch, history(fetch["symbol"], [1.0] * 10, date(2025, 9, 7))
        )
        for fetch in fetches
    ]
    raw_rows = [
        row for day_rows in zip(*responses, strict=True) for row in day_rows
    ] + responses[0] * 40
    master = [
        make_security(fetch["symbol"], "SH", list_date="2025-09-07")
        for fetch in fetches
    ]
    lake.masters.save(frame(spark, "securities", master))
    refresh_bars(
        lake,
        TableReader(
            spark, write_tables(tmp_path, bar_fetches=fetches, raw_bars=raw_rows)
        ),
        TODAY,
    )

    for bars in (
        lake.bars.read(),
        load_snapshot(spark, publish_snapshot(lake)).unchecked_bars(),
    ):
        file_counts = count_files_per_code(bars)
        assert (
            file_counts.pop("600000") >= 3
            and len(file_counts) == 39
            and max(file_counts.values()) <= 2
        )
