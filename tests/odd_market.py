"""A small synthetic market dataset with boundary values and deliberately corrupted rows."""

import json
import math
import random
from datetime import date, timedelta

from tests.builders import (
    BASE_FETCH_TIME,
    TODAY,
    make_fetch,
    history,
    page,
    make_response_rows,
    make_security,
)

NUM_DAYS = 330
START_DATE = TODAY - timedelta(NUM_DAYS)
VALID_CODES = (
    "600001",
    "600002",
    "688003",
    "000004",
    "300005",
    "430006",
    "830007",
    "920008",
)


def _generate_closes(seed: int, market_weight: float = 0.8) -> list[float]:
    """Generate a random walk of closes, rounded to cents, that blends shared market and per-code returns."""
    market_rng = random.Random(0)
    code_rng = random.Random(seed)
    closes = [20.0 + seed]
    for _ in range(NUM_DAYS - 1):
        daily_return = market_weight * market_rng.gauss(0, 0.02) + (
            1 - market_weight
        ) * code_rng.gauss(0, 0.06)
        closes.append(round(closes[-1] * (1 + daily_return), 2))
    return closes


def _build_daily_bars() -> list[dict]:
    def make_bars(code: str, seed: int, overrides: dict[int, dict]) -> list[dict]:
        return [
            bar | overrides.get(i, {})
            for i, bar in enumerate(history(code, _generate_closes(seed), START_DATE))
        ]

    valid_bars = [
        bar
        for seed, code in enumerate(VALID_CODES, start=1)
        for bar in history(
            code, _generate_closes(seed, 0.8 if seed < 7 else 0.1), START_DATE
        )
    ]
    polled_bars = make_bars("000011", 11, {})[-70:]
    late_duplicates = [
        bar | {"close": -1.0, "date": bar["date"].replace("-0", "-")}
        for bar in polled_bars[-9:]
    ]
    suspended_bars = make_bars(
        "600012",
        12,
        {50: {"volume": 0.0, "turnover": 0.0, "amount": 0.0}, 90: {"amount": math.nan}},
    )
    return [
        *valid_bars,
        *reversed(polled_bars),
        *polled_bars * 20,
        *late_duplicates,
        *suspended_bars[:100],
        *suspended_bars[130:],
        *[suspended_bars[0] | {"date": None}] * 2,
        *make_bars(
            "600013",
            13,
            {
                0: {"close": None},
                1: {"close": math.nan},
                2: {"high": None},
                3: {"low": -math.inf},
            },
        ),
        *make_bars("600014", 14, dict.fromkeys(range(290, 320), {"close": None})),
        *make_bars("600015", 15, {1: {"close": math.inf}}),
        *make_bars(
            "600016",
            16,
            {200: {"high": math.nan}, 60: {"open": None, "high": 1.0, "low": 0.5}},
        ),
        *make_bars(
            "600017",
            17,
            {9: {"low": 999.0}, 5: {"volume": -1.0}, 7: {"close": 0.0, "open": None}},
        ),
        *make_bars(
            "600018",
            18,
            {3: {"date": "2025-02-30"}, 4: {"date": "2025-01-02 "}, 8: {"high": 0.0}},
        ),
        *[
            polled_bars[0] | {"code": "600018", "date": text}
            for text in ("", "2025", "20250102", "2025/1/2", "2025-1-2\n")
        ],
        *make_bars(
            "600019",
            19,
            {
                **dict.fromkeys(range(5), {"turnover": -0.1}),
                0: {"turnover": -1.0, "date": None},
            },
        ),
        *make_bars("1234567", 20, {329: {"volume": None}}),
        *make_bars("77", 21, {})[-60:],
        *make_bars("600022", 22, {})[-38:],
        *make_bars("600023", 23, {})[-39:],
        *make_bars("600024", 24, {})[-4:],
        *make_bars("600025", 25, {})[-25:],
        *make_bars("600026", 26, {})[:-7],
        *make_bars("600027", 27, {})[:-6],
        *[
            bar | {"high": 8.0, "low": 8.0, "open": 8.0}
            for bar in history("600028", [8.0] * 100, START_DATE)
        ],
        polled_bars[0] | {"code": "600029", "date": None},
    ]


def _build_securities() -> list[dict]:
    old = date(2025, 1, 2)
    middle = date(2025, 4, 1)
    recent = date(2025, 8, 1)
    stable_listings = [(code, "SH") for code in ("600001", "600002", "688003")]
    return [
        *[
            make_security(*entry, version_date=day)
            for day in (old, middle, recent)
            for entry in stable_listings
        ],
        make_security(
            "000004", "SZ", version_date=old, name=None, list_date="2010/1/4"
        ),
        make_security(
            "000004", "SZ", version_date=middle, name="", list_date="20100104"
        ),
        make_security("000004", "SZ", version_date=recent, name=" ", list_date="soon"),
        make_security("300005", "SZ", version_date=old, list_date=None),
        make_security("300005", "SZ", version_date=recent, list_date=None),
        *[
            make_security(*entry, list_date=START_DATE.isoformat())
            for entry in stable_listings
        ],
        *[
            make_security(f"6000{suffix}", "SH", list_date="2025-8-1")
            for suffix in range(12, 28)
        ],
        make_security("4", "SZ", list_date="2025-09-01"),
        make_security("000004", "SZ", list_date="2025-02-29"),
        make_security("300005", "sz", list_date=START_DATE.isoformat()),
        make_security("300005", "SZ"),
        make_security("430006", "BJ", list_date="2025-09-17"),
        make_security("830007", None, list_date="2025-09-16"),
        make_security("920008", "BJ", name=None),
        make_security("123456", "UNKNOWN", list_date="2010/01/04"),
        *[
            make_security(code, "SH")
            for code in (None, None, "600001\n", "６００００１", "6000011", "", "a/b=c")
        ],
        make_security("600001", "SH", provider="pages", version_date=old),
        make_security("600001", "SH", provider="pages", version_date=old, name="twice"),
        make_security(
            "600001", "SH", provider="pages", version_date=middle, name="other"
        ),
        make_security("4", "SZ", provider="pages", version_date=middle, list_date=None),
        make_security("920008", "BJ", provider="pages", version_date=middle, name=None),
        make_security("999999", "UNKNOWN", provider="pages", version_date=middle),
        make_security(None, None, provider="third", name=None, list_date=None),
    ]


def _build_fetch_log_and_responses() -> tuple[list[dict], list[dict]]:
    def make_bar_pair(
        first_date: str | None, last_date: str | None, **fields
    ) -> list[dict]:
        return [
            {"date": first_date, "close": 5.0} | fields,
            {"date": last_date, "close": 6.0} | fields,
        ]

    numeric_strings = (" 1.5 ", "+.5", "5.", "1E3", "1e999", "1d")
    numeric_strings += ("0x10", "１", "\t1", "1\n", "Infinity", "-", "", "1,0", "-0.0")
    full_history = history("600001", _generate_closes(31), START_DATE + timedelta(1))
    responses = [
        (make_fetch(1, "600001", 0), full_history[:100]),
        (
            make_fetch(2, "600001", 600),
            [
                *full_history,
                full_history[0] | {"date": "2020-01-01"},
                full_history[5] | {"close": full_history[5]["low"]},
            ],
        ),
        (
            make_fetch(3, "600002", 0),
            history("600002", _generate_closes(2), START_DATE),
        ),
        (make_fetch(4, "600002", 600.5, error_text="", headers=None), []),
        (
            make_fetch(6, "688003", 299.999),
            history("688003", [*_generate_closes(3)[:-9], *[30.0] * 10], START_DATE),
        ),
        (
            make_fetch(
                5, "688003", 299.999, error_text="made-up timeout", elapsed_ms=None
            ),
            [],
        ),
        (make_fetch(7, "4", 300), make_bar_pair("20250908", "2025/9/9")),
        (
            make_fetch(8, "600012", 4000, elapsed_ms=None),
            make_bar_pair("2025-08-09", "2025-09-16"),
        ),
        (make_fetch(9, "600013", 5000), make_bar_pair("2025-08-08", "2025-09-08")),
        (make_fetch(10, "600014", 5000), make_bar_pair("2025-07-31", "2025-09-17")),
        (
            make_fetch(11, "600015", 5000, headers=["收盘", None]),
            make_bar_pair(None, None),
        ),
        (make_fetch(12, "600016", 5000), make_bar_pair("2025-9/1", "0000-01-01")),
        (
            make_fetch(13, "600017", 5000, headers=None),
            make_bar_pair("2025-08-01", "2025-09-16"),
        ),
        (
            make_fetch(14, "600018", 5000),
            [*make_bar_pair("2025-08-01", "2025-09-16"), *make_bar_pair("--", None)],
        ),
        (
            make_fetch(15, "600019", 5000),
            [
                bar
                for text in numeric_strings
                for bar in make_bar_pair("2025-8-1", "2025-9-16", volume=text)
            ],
        ),
        (make_fetch(16, "430006", 5000), make_bar_pair("2025-09-16", "2025-09-17")),
        (
            make_fetch(17, "830007", 5000),
            make_bar_pair("2025-09-16", "2025-09-16", high=1.0, low=2.0),
        ),
        (
            make_fetch(18, "123456", 5000),
            make_bar_pair("2025-09-01", "2025-09-16", turnover=-1.0),
        ),
        (
            make_fetch(19, "300005", 5000),
            history("300005", _generate_closes(32), START_DATE),
        ),
        (make_fetch(20, "a/b=c", 5000), make_bar_pair("2020-09-23", "2025-09-16")),
        (
            make_fetch(21, "never listed", 90_000),
            make_bar_pair("2025-09-01", "2025-09-16"),
        ),
    ]
    rows = [
        row for request, bars in responses for row in make_response_rows(request, bars)
    ]
    rows += make_response_rows(
        make_fetch(99, "600001", -60), full_history[:3]
    ) + make_response_rows(
        make_fetch(98, "600001", 700), make_bar_pair("2025-09-16", None)
    )
    rows_with_ids = [
        row | {"row_id": row_id} for row_id, row in enumerate(rows, start=1)
    ]
    fetch_log = [request for request, _ in responses]
    return [*fetch_log, fetch_log[1], fetch_log[3], fetch_log[3]], [
        *rows_with_ids,
        *rows_with_ids[::7],
        *[rows_with_ids[150]] * 300,
    ]


def _build_listing_pages() -> list[dict]:
    edge_case_entries = [
        {"f12": 1, "f14": "　甲 乙(丙) \t", "f26": 20240229},
        {"f12": None, "f26": "-"},
        {"f12": "", "f14": None, "f26": 0},
        {"f12": "1234567", "f14": " ", "f26": "2024/2/3"},
        {"f12": "920001", "f14": "丁", "f26": 20230229},
    ]
    single_entry = [{"f12": "600001", "f14": "戊", "f26": "2024-1-2"}]
    return [
        page(1, 2, None, body="<html>Busy (try later)</html>"),
        page(1, 3, edge_case_entries[4:], 99),
        page(1, 1, edge_case_entries[:2], 5),
        page(1, 2, edge_case_entries[1:4], 5),
        page(1, 4, None, body=None),
        page(2, 1, single_entry, 6),
        page(2, 3, single_entry, 6),
        page(3, 2, single_entry, 4),
        page(4, 1, edge_case_entries[:3], 0, fetched_at=BASE_FETCH_TIME - timedelta(1)),
        page(4, 2, None, body='cb( {"data": null} )'),
        page(5, 1, single_entry, 7, page_size=0),
        page(6, 1, None, body='cb({"data":{"total":4,"diff":[{"f12":"600001"}]);'),
        page(7, 1, None, body='cb({"data":{"diff":[]}} trailing {})'),
        page(8, 1, None, body="cb([1, 2])"),
        page(9, 1, None, body="cb({'data': {}})"),
        page(
            10, 1, None, body='cb({"data":{"total":2,"diff":{"0":{"f12":"600001"}}}})'
        ),
        page(11, 1, None, body=')cb({"data":{}}'),
        page(12, 1, single_entry, -5),
        page(12, 0, single_entry),
    ]


def _build_json_bodies(*bodies: dict | str) -> list[dict]:
    return [
        {"body": body if isinstance(body, str) else json.dumps(body, indent=2)}
        for body in bodies
    ]


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Return the rows of all twelve input tables, keyed by table name."""
    fetches, responses = _build_fetch_log_and_responses()
    listings = [
        ("SH", json.dumps({"证券代码": "600001", "上市日期": "2001/8/7"})),
        ("BJ", '{"证券代码": "600001", "上市日期": "20010808"}'),
        (
            "SZ",
            '{"A股代码": "000004", "A股上市日期": "1991-02-30", "上市日期": "1991-01-01"}',
        ),
        ("SZ", '{"证券代码": "300005", "上市日期": "2010-01-01"}'),
        ("SH", '{"证券代码": "600002", "上市日期": "2010-01-01", "公司'),
        ("SH", '{"证券代码": null, "上市日期": "2010-01-01"}'),
        ("SH", '{"证券代码": "688003", "上市日期": "2030-01-01"}'),
        ("SH", '{"证券代码": "688003", "上市日期": "2020-01-01"}'),
        ("SH", None),
    ]
    manifests = _build_json_bodies(
        {"symbols": ["600001", "4", 4, None, "000011"]},
        {"symbols": ["000011"], "date_coverage": "unknown", "adjust": 1},
        {"symbols": ["600001", "999999", "77", "1234567"]},
        {"symbols": []},
        {"symbols": None, "symbol_count": 3},
        {"symbols": "600001"},
        '{"symbols": ["600001"], "date_coverage": {"',
        '[{"symbols": ["600001"]}]',
        "",
    )
    corporate_actions = [
        ("600001", date(2025, 3, 3), 0.5),
        ("600001", date(2025, 3, 3), 0.9),
        ("600001", TODAY, 0.8),
        ("600001", TODAY + timedelta(1), 0.1),
        ("600001", None, 0.1),
        ("600002", date(2025, 3, 3), 0.5),
        ("600002", date(2025, 3, 3), None),
        *[
            ("600012", date(2025, 2, day), ratio)
            for day, ratio in enumerate((0.0, -1.0, math.nan, math.inf, 2.0), 1)
        ],
    ]
    industry_members = [
        *[
            (code, "metals", START_DATE)
            for code in (*VALID_CODES, "600012", "600014", "600017", "600028", "77")
        ],
        ("600002", "banks", date(2025, 5, 1)),
        ("600002", "ships", date(2025, 5, 1)),
        ("000011", "ships", date(2025, 9, 1)),
        ("688003", None, date(2025, 6, 1)),
        ("000004", "banks", TODAY + timedelta(1)),
    ]
    calendar = [START_DATE + timedelta(day) for day in range(-5, NUM_DAYS + 5)]
    return {
        "listing_pages": _build_listing_pages(),
        "code_names": [
            {"code": code, "name": None if code == "300005" else "示例"}
            for code in (
                "600001",
                "600001",
                "600002",
                "000004",
                "4",
                "300005",
                None,
                "688003",
                "600001.SH",
            )
        ],
        "exchange_listings": [
            {"venue": venue, "payload": payload} for venue, payload in listings
        ],
        "securities": _build_securities(),
        "bar_fetches": fetches,
        "raw_bars": responses,
        "daily_bars": _build_daily_bars(),
        "refresh_audits": _build_json_bodies(
            {
                "today": "2025-9-9",
                "failed_codes": ["600001", "4"],
                "failed_reasons": {"4": "old", "600001": "old"},
            },
            {
                "today": "2025-09-15",
                "failed_codes": ["4", "4", None, "600002"],
                "failed_reasons": {"600002": "first"},
            },
            {
                "today": "2025-9-15",
                "failed_codes": ["600002", "555555"],
                "failed_reasons": {"600002": "b", "7": "c"},
            },
            {
                "today": "2025-09-15",
                "skipped_codes": ["123456", "600002"],
                "failed_codes": None,
            },
            {"today": "2025-09-31", "failed_codes": ["600013"]},
            '{"today": "2025-09-16", "failed_codes": ["600014"], "failed_reasons": {"',
        ),
        "snapshot_manifests": [
            manifest | {"snapshot_name": "same"} for manifest in manifests
        ],
        "adjust_factors": [
            dict(zip(("code", "ex_date", "ratio"), action, strict=True))
            for action in corporate_actions
        ],
        "industry_members": [
            dict(zip(("code", "industry", "effective_date"), row, strict=True))
            for row in industry_members
        ],
        "trade_calendar": [
            {"cal_date": day, "is_open": day.weekday() < 5} for day in calendar
        ],
    }
