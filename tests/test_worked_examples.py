"""Tests that run queries on small synthetic inputs and compare with hand-calculated results."""

import json
import math
from collections.abc import Callable
from datetime import date
from pathlib import Path

import pandas as pd
import pytest
from pytest import approx

from factorloom.jobs.backtest import run_backtest
from factorloom.jobs.master import refresh_from_pages
from factorloom.operators.cross_section import (
    compute_percentile_ranks,
    compute_quintile_returns,
    compute_rank_correlations,
)
from factorloom.operators.frames import create_small_dataframe
from factorloom.operators.industries import neutralize
from factorloom.plans.catalog import QUERIES
from factorloom.sources.tables import TableReader
from tests.builders import (
    make_fetch,
    frame,
    history,
    page,
    make_response_rows,
    make_security,
    collect_sorted_tuples,
    make_close_prices,
    write_tables,
)


def january(day: int) -> date:
    """Return the given day of January 2024. The month starts on a Monday."""
    return date(2024, 1, day)


def bar(day: int, code: str = "600000", **measures) -> dict:
    return {"code": code, "date": january(day).isoformat()} | measures


def action(day: int, ratio: float) -> dict:
    return {"code": "600000", "ex_date": january(day), "ratio": ratio}


WEEKDAY_CALENDAR = [
    {"cal_date": january(day), "is_open": january(day).weekday() < 5}
    for day in range(1, 32)
]


@pytest.fixture
def run(spark, tmp_path) -> Callable:
    """Return a helper that runs a query on the given tables and collects sorted rows or selected expressions."""

    def run_query(name: str, *expressions: str, **tables) -> list[tuple]:
        return collect_sorted_tuples(
            QUERIES[name](spark, write_tables(tmp_path, **tables)), *expressions
        )

    return run_query


def test_forward_adjust_applies_corrected_ratios_of_later_corporate_actions(run):
    actions = [action(2, 0.9), action(2, 0.5), action(3, 0.25), action(4, -1.0)]
    actions.append(action(5, 0.1) | {"ex_date": date(2030, 1, 1)})
    bars = [bar(1, close=80.0), bar(2, close=40.0), bar(3, close=10.0)]
    adjusted = run(
        "bars_forward_adjust",
        "factor",
        "close",
        "open",
        daily_bars=bars,
        adjust_factors=actions,
    )
    assert adjusted == [(0.125, 10, None), (0.25, 10, None), (1, 10, None)]


def test_price_breaks_ignore_rounding_and_flag_corporate_actions(run):
    prices_by_day = {1: (10.0, 0.0), 2: (10.51, 0.5), 5: (5.0, 0.0), 8: (7.0, 1.0)}
    bars = [
        bar(day, close=close, change=change)
        for day, (close, change) in prices_by_day.items()
    ]
    breaks = run(
        "bars_price_breaks",
        "day(date)",
        "gap",
        "explained",
        daily_bars=bars,
        adjust_factors=[action(5, 0.5)],
    )
    assert breaks == [(5, approx(-5.51), True), (8, 1, False)]


def test_calendar_gap_spans_weekend(run):
    bars = [bar(day) for day in (3, 6, 9, 10, 12)]
    assert run(
        "bars_calendar_gaps", daily_bars=bars, trade_calendar=WEEKDAY_CALENDAR
    ) == [
        ("600000", january(4), january(8), 3),
        ("600000", january(11), january(11), 1),
    ]


def test_calendar_align_forward_fills_close_on_missing_trading_days(run):
    bars = [
        bar(4, close=5.0, volume=7.0),
        bar(6, close=99.0),
        bar(8),
        bar(9, close=6.0, volume=1.0),
    ]
    assert run(
        "bars_calendar_align", daily_bars=bars, trade_calendar=WEEKDAY_CALENDAR
    ) == [
        ("600000", january(4), True, 5, january(4), 7),
        ("600000", january(5), False, 5, january(4), 0),
        ("600000", january(8), True, 5, january(4), None),
        ("600000", january(9), True, 6, january(9), 1),
    ]


def test_resamples_to_weekly_and_monthly_bars(run):
    bars = [
        bar(4, high=9.0, low=4.0, close=5.0, volume=1.0),
        bar(7, open=6.0, high=8.0, low=3.0, volume=2.0),
        bar(8, open=7.0, high=7.5, low=6.0, close=7.0, volume=4.0),
    ]
    assert run("bars_resample", daily_bars=bars) == [
        ("1mo", "600000", january(1), january(8), 3, 6, 9, 3, 7, 7, None, None),
        ("1w", "600000", january(1), january(7), 2, 6, 9, 3, 5, 3, None, None),
        ("1w", "600000", january(8), january(8), 1, 7, 7.5, 6, 7, 4, None, None),
    ]


def test_reports_identical_and_conflicting_duplicates(run):
    unpadded_date_bar = bar(2, close=4.0) | {"date": "2024-1-2"}
    bars = [
        bar(1),
        bar(1, close=math.nan),
        bar(2, close=3.0),
        bar(2, close=3.0),
        unpadded_date_bar,
        bar(3),
    ]
    assert run("bars_duplicate_conflicts", daily_bars=bars) == [
        ("600000", january(1), 2, 1, 1, None, None),
        ("600000", january(2), 3, 2, 3, 3, 4),
    ]


def test_counts_new_dropped_and_restated_days(run):
    request = make_fetch(1, "600000")
    restated = run(
        "bars_restatements",
        securities=[make_security("600000", "SH", list_date="2025-09-10")],
        daily_bars=history("600000", [1.0, 2.0, 3.0, 4.0], date(2025, 9, 10)),
        bar_fetches=[request],
        raw_bars=make_response_rows(
            request, history("600000", [2.004, 3.5, 4.0, 5.0, 6.0], date(2025, 9, 11))
        ),
    )
    assert restated == [("600000", 2, 1, 3, 1, date(2025, 9, 12), date(2025, 9, 12))]


def test_asof_join_uses_master_version_effective_on_bar_date(run):
    masters = [
        make_security("600000", "SH", version_date=january(2), name="old"),
        make_security("600000", "SH", version_date=january(2), name="second copy"),
        make_security("600001", "SH", version_date=january(4)),
        make_security("600000", "SH", version_date=january(1), provider="pages"),
    ]
    select_exprs = ("day(date)", "day(version_date)", "in_master", "name")
    joined = run(
        "bars_with_master_asof",
        *select_exprs,
        securities=masters,
        daily_bars=[bar(day) for day in (1, 2, 3, 4)],
    )
    assert joined == [
        (1, None, False, None),
        (2, 2, True, "old"),
        (3, 2, True, "old"),
        (4, 4, False, None),
    ]


def test_provider_reconcile_joins_on_zero_padded_code(run):
    masters = [
        make_security("1", "SZ", name="A", list_date="2020-1-2"),
        make_security(
            "000001", "SZ", name="a", list_date="2020-01-02", provider="pages"
        ),
        make_security("600000", "SH"),
        make_security("600001", "SH", provider="pages"),
        make_security("600002", "SH", version_date=january(1)),
    ]
    assert run(
        "provider_reconcile",
        "code",
        "presence",
        "name_differs",
        "date_differs",
        securities=masters,
    ) == [
        ("000001", "both", True, False),
        ("600000", "lists_only", None, None),
        ("600001", "pages_only", None, None),
    ]


def test_page_audit_reports_status_per_page(run):
    entries = [{"f12": "600000"}, {"f12": "600001"}]
    pages = [
        page(1, 1, entries, 5),
        page(1, 3, entries),
        page(1, 3, None, body="<html>"),
        page(1, 4, entries[:1]),
    ]
    assert run("listing_page_audit", listing_pages=pages) == [
        (1, 1, 1, "ok", 2),
        (1, 2, None, "missing", None),
        (1, 3, 3, "unreadable", None),
        (1, 4, 4, "extra", 1),
    ]


def test_crawls_are_validated_by_page_counts_even_with_huge_reported_total(
    spark, lake, tmp_path
):
    entry = [{"f12": "600000"}]
    pages = [
        *(
            page(1, 1, entry, 10**11),
            page(1, 2, entry),
            page(1, 7, None, body="<html>"),
        ),
        *(page(2, 1, entry, 1), page(2, 2, None, body="<html>")),
        page(3, 2, entry, 4),
        *(page(4, 1, entry, 4), page(4, 2, None, body="<html>")),
    ]
    stored = refresh_from_pages(
        lake, TableReader(spark, write_tables(tmp_path, listing_pages=pages))
    )
    assert collect_sorted_tuples(stored, "crawl_id", "code") == [(2, "600000")]
    report_schema = (
        "crawl_id long, missing_pages long, unreadable_pages long, first_bad_page long"
    )
    assert collect_sorted_tuples(lake.audits("failed_crawls").read(report_schema)) == [
        (1, 5 * 10**10 - 3, 1, 3),
        (3, 1, 0, 1),
        (4, 0, 1, 2),
    ]


def test_listings_are_parsed_with_venue_specific_field_names(run):
    listings = [
        {
            "venue": "SH",
            "payload": json.dumps(
                {"证券代码": "600000", "证券简称": "甲", "上市日期": "1999-11-10"}
            ),
        },
        {
            "venue": "SZ",
            "payload": json.dumps(
                {"A股代码": "000001", "A股简称": "乙", "上市日期": "1991-04-03"}
            ),
        },
        {"venue": "BJ", "payload": '{"证券代码": "920001"'},
    ]
    assert run("listings_union", exchange_listings=listings) == [
        (1, "SH", "600000", "甲", "1999-11-10"),
        (2, "SZ", "000001", "乙", None),
        (3, "BJ", None, None, None),
    ]


def test_manifests_are_validated_against_bars(run):
    bodies = [
        '{"symbols":["600000","600000"]}',
        '{"symbols":["2",1,"600000"]}',
        "{}",
        '{"symbols":["600000"]},"x":{}',
    ]
    manifests = [{"snapshot_name": "any", "body": body} for body in bodies]
    assert run("snapshot_check", snapshot_manifests=manifests, daily_bars=[bar(1)]) == [
        (1, "any", "ok", 1, []),
        (2, "any", "missing_bars", 3, ["000001", "000002"]),
        (3, "any", "no_symbols", 0, []),
        (4, "any", "unreadable", None, None),
    ]


def test_stage_row_counts_reconcile_with_loaded_bars(run):
    valid_bars = history("600000", make_close_prices(50))
    invalid_bars = history("600001", [1.0, -1.0, 1.0])
    bars = [
        *valid_bars,
        *valid_bars[:2],
        *invalid_bars,
        invalid_bars[0],
        *history("600002", [1.0, 2.0]),
    ]
    assert run("stage_row_counts", daily_bars=bars) == [
        ("600000", 52, 2, 0, 5, 33, 12),
        ("600001", 4, 1, 3, 0, 0, 0),
        ("600002", 2, 0, 0, 2, 0, 0),
    ]


def test_failure_history_counts_distinct_days(run):
    reports = [
        {
            "today": "2024-01-02",
            "failed_codes": ["a", "a"],
            "failed_reasons": {"a": "first"},
            "skipped_codes": ["b"],
        },
        {
            "today": "2024-01-03",
            "failed_codes": ["a"],
            "failed_reasons": {"a": "second"},
        },
        {
            "today": "2024-01-03",
            "failed_codes": ["a"],
            "failed_reasons": {"a": "third"},
        },
        {"today": "some day", "failed_codes": ["c"]},
    ]
    assert run(
        "refresh_failure_history",
        refresh_audits=[{"body": json.dumps(report)} for report in reports],
    ) == [
        ("a", 2, 0, january(2), january(3), "third"),
        ("b", 0, 1, None, None, None),
    ]


def test_class_balance_by_horizon_and_threshold(run):
    # The daily returns are 2.5%, 0, null, null and -20%; the only five-bar return is -20%.
    assert run(
        "label_grid", daily_bars=history("600000", [40.0, 41.0, 41.0, None, 40.0, 32.0])
    ) == [
        (1, 0.02, 2024, 5, 2, 1, 0.2, approx(-0.175 / 3)),
        (1, 0.03, 2024, 5, 2, 0, 0, approx(-0.175 / 3)),
        (5, 0.02, 2024, 1, 0, 0, 0, approx(-0.2)),
        (5, 0.03, 2024, 1, 0, 0, 0, approx(-0.2)),
    ]


def test_macd_crossovers_after_constant_prices(run):
    # The gain of 1 has decayed to 13/196 when the average loss becomes 6/14, so RSI is 100 * 13 / (13 + 84).
    closes = [10.0] * 40 + [11.0] + [5.0] * 5
    assert run("macd_cross_outcomes", daily_bars=history("600000", closes)) == [
        ("600000", date(2024, 2, 10), "up", 100, approx(-6 / 11), None),
        ("600000", date(2024, 2, 11), "down", approx(1300 / 97), None, 1),
    ]


def test_market_breadth_per_exchange_and_overall(run):
    closes = {"600000": 15.0, "600001": 10.0, "000001": 9.0, "000002": 0.0}
    bars = [bar(1, code, close=10.0) for code in closes]
    bars += [bar(2, code, close=close, amount=2.0) for code, close in closes.items()]
    assert [
        row[1:]
        for row in run("market_breadth", daily_bars=bars)
        if row[0] == january(2)
    ] == [
        ("ALL", 4, 1, 1, 1, approx(0.4 / 3), 0, 8),
        ("SH", 2, 1, 0, 1, 0.25, 0.25, 4),
        ("SZ", 2, 0, 1, 0, approx(-0.1), approx(-0.1), 4),
    ]


def test_beta_is_two_when_only_one_of_two_codes_changes_price(run):
    bars = history("600000", [8.0, 10.0] * 30 + [8.0]) + history("600001", [5.0] * 61)
    assert run(
        "rolling_market_beta", "code", "market_return", "beta", "alpha", daily_bars=bars
    ) == [
        ("600000", approx(-0.1), approx(2), approx(0)),
        ("600001", approx(-0.1), approx(0), approx(0)),
    ]


def test_liquidity_leader_share_is_relative_to_market_total(run):
    bars = [bar(1, f"6000{number:02d}", amount=1.0) for number in range(22)]
    leaders = run(
        "liquidity_leaders",
        daily_bars=[*bars, bar(2, "600021", amount=3.0), bar(3, "600021", amount=-5.0)],
    )
    assert len(leaders) == 20
    assert (leaders[0], leaders[-1]) == (
        (january(1), 1, "600021", 4, 2, 0.16),
        (january(1), 20, "600018", 1, 1, 0.04),
    )


@pytest.fixture
def one_day(spark):
    """Return a cross-section of five codes with feature x ranked 1, 2.5, 2.5, 4, 5 and returns ranked 2, 1, 3, 5, 4."""
    values = zip(
        "abcde",
        [1.0, 3.0, 3.0, 7.0, 9.0],
        [0.0, -0.1, 0.1, 0.3, 0.2],
        [0, 0, 1, 1, 1],
        strict=True,
    )
    schema = "date date, code string, x double, future_return double, label long"
    return create_small_dataframe(spark, [(january(5), *row) for row in values], schema)


def test_ties_get_average_percentile_rank(one_day):
    assert collect_sorted_tuples(compute_percentile_ranks(one_day, ["x"]), "x") == [
        (0.2,),
        (0.5,),
        (0.5,),
        (0.8,),
        (1,),
    ]


def test_rank_correlation_for_single_day(one_day):
    # For the centred ranks, the sum of products is 7 and the sums of squares are 9.5 and 10.
    assert collect_sorted_tuples(
        compute_rank_correlations(one_day, ["x"]), "n", "rank_ic"
    ) == [(5, approx(7 / math.sqrt(95)))]
    assert compute_rank_correlations(one_day.where("code < 'e'"), ["x"]).isEmpty()


def test_ties_are_assigned_to_same_quintile(one_day):
    assert collect_sorted_tuples(compute_quintile_returns(one_day, ["x"])) == [
        ("x", 1, 1, 0, 0),
        ("x", 2, 2, 0, 0.5),
        ("x", 4, 1, 0.3, 1),
        ("x", 5, 1, 0.2, 1),
    ]


def test_neutralize_demeans_features_by_point_in_time_industry(spark, one_day):
    assignments = [
        ("a", "oil", 1),
        ("a", "gas", 6),
        ("b", "gas", 1),
        ("b", "oil", 5),
        ("c", "gas", 1),
        ("d", "gas", 1),
    ]
    assignments.append(("d", None, 2))
    members = [
        {"code": code, "industry": industry, "effective_date": january(day)}
        for code, industry, day in assignments
    ]
    neutralized = neutralize(one_day, frame(spark, "industry_members", members), ["x"])
    assert collect_sorted_tuples(neutralized, "code", "x", "industry", "peers") == [
        ("a", -1, "oil", 2),
        ("b", 1, "oil", 2),
        ("c", 0, "gas", 1),
    ]


def test_backtest_buys_at_next_open_and_compounds_returns(spark, lake):
    opens = {"a": [1.0, 10.0, 15.0, 6.0], "b": [1.0, 10.0, 9.0, None]}
    prices = [
        (code, january(day), price, float(code == "b"))
        for code in opens
        for day, price in enumerate(opens[code], 1)
    ]
    scores = [
        ("a", january(1), 0.9),
        ("b", january(1), 0.1),
        ("a", january(2), 0.5),
        ("b", january(2), 0.5),
    ]
    equity_curve = run_backtest(
        lake,
        create_small_dataframe(spark, scores, "code string, date date, score double"),
        create_small_dataframe(
            spark, prices, "code string, date date, open double, return_10d double"
        ),
    )
    assert [row[1:] for row in collect_sorted_tuples(equity_curve)] == [
        approx((2, 1, 0.5, -0.1, 0.2, 1.5, 0.9, 1.2, 0)),
        approx((2, 1, -0.6, 0, -0.3, 0.6, 0.9, 0.84, 0.6)),
    ]
    folder = Path(lake.path("backtest"))
    trades = pd.concat(map(pd.read_csv, folder.glob("*/trades/*.csv"))).sort_values(
        "date"
    )
    assert trades[["code", "buy_date", "buy_price", "sell_price"]].values.tolist() == [
        ["a", "2024-01-02", 10, 15],
        ["a", "2024-01-03", 15, 6],
    ]
    (metrics,) = (
        json.loads(file.read_text()) for file in folder.glob("*/performance/*.json")
    )
    assert (metrics["model_total_return"], metrics["greatest_drawdown"]) == approx(
        (-0.4, 0.6)
    )
