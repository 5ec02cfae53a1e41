"""Tests for storing, validating and cleaning security masters."""

import json
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from factorloom.errors import MasterValidationError
from factorloom.jobs.master import (
    clean_master,
    merge_history,
    refresh_from_lists,
    refresh_from_pages,
    validate_master,
)
from factorloom.operators.master_changes import measure_drift
from factorloom.operators.master_reports import build_validation_reports
from factorloom.operators.master_rules import MasterLimits
from factorloom.plans.master_sql import MASTER_HISTORY
from factorloom.sources.tables import TableReader
from tests.builders import TODAY, column, frame, make_security, collect_sorted_tuples
from tests.comparison import assert_same_rows, run_sql

SMALL_LIMITS = MasterLimits(min_rows=1, max_rows=10)
YESTERDAY = TODAY - timedelta(1)
VALID_SECURITIES = [
    make_security("600519", "SH"),
    make_security("000001", "SZ"),
    make_security("920001", "BJ"),
]


def masters(spark, *rows):
    return frame(spark, "securities", rows)


def with_yesterday_version(rows):
    return [row | {"version_date": YESTERDAY} for row in rows]


def get_rule_names(issues) -> list[str]:
    return [issue.rule for issue in issues]


def test_refresh_overwrites_only_its_own_provider(spark, lake, odd_market):
    tables = TableReader(spark, odd_market)
    lake.masters.save(
        masters(
            spark,
            make_security("999999", "UNKNOWN"),
            make_security("600000", "SH", provider="other"),
        )
    )
    for _ in range(2):
        stored = refresh_from_lists(lake, tables, TODAY)
        crawls = refresh_from_pages(lake, tables)

    assert collect_sorted_tuples(
        lake.masters.read("lists").rows
    ) == collect_sorted_tuples(stored)
    assert column(lake.masters.read("other").rows, "code") == ["600000"]
    files = sorted(stored.inputFiles())
    codes_in_file_order = [
        code
        for file in files
        for code in pq.read_table(file)["code"].to_pylist()
        if code
    ]
    assert codes_in_file_order == sorted(codes_in_file_order)
    assert collect_sorted_tuples(
        lake.table("crawls", "crawl_id").read()
    ) == collect_sorted_tuples(crawls)
    assert collect_sorted_tuples(
        lake.masters.read("pages").rows, "version_date", "code"
    ) == [(TODAY, "600001")]
    failed_crawls = lake.audits("failed_crawls").read("crawl_id long").distinct()
    assert column(failed_crawls, "crawl_id") == [2, 3, 6, 7, 8, 9, 11]


@pytest.mark.parametrize("rows, passed", [(1, False), (2, True), (3, False)])
def test_row_count_bounds_are_exclusive(spark, rows, passed):
    report = build_validation_reports(
        masters(spark, *VALID_SECURITIES[:rows]), TODAY, limits=MasterLimits(1, 3)
    ).first()
    assert report.passed is passed


def test_missing_list_date_warns_and_fails_only_in_strict_mode(spark):
    master_df = masters(
        spark, *VALID_SECURITIES[:2], VALID_SECURITIES[2] | {"list_date": None}
    )
    normal, strict = (
        build_validation_reports(
            master_df, TODAY, modes=(False, True), limits=SMALL_LIMITS
        )
        .orderBy("strict")
        .collect()
    )
    (warning,) = normal.warnings
    assert warning.message.endswith(
        "share=33.33%, limit=5.00%, status=too_high, sample=[920001]"
    )
    assert normal.passed and not strict.passed
    assert strict.warnings == [warning]
    assert [(error.level, error.message) for error in strict.errors] == [
        ("error", f"[strict] {warning.message}")
    ]


def test_report_includes_drift_issues_and_changed_codes(spark):
    current_rows = [
        VALID_SECURITIES[0] | {"name": "renamed", "list_date": "2011-01-04"},
        make_security("300750", "SZ"),
    ]
    limits = MasterLimits(1, 10, max_renamed=0)
    archive = masters(spark, *with_yesterday_version(VALID_SECURITIES))
    report = build_validation_reports(
        masters(spark, *current_rows),
        TODAY,
        archive=archive,
        modes=[True],
        limits=limits,
    ).first()
    assert get_rule_names(report.warnings) == [
        "codes_added",
        "names_changed",
        "list_dates_changed",
        "any_change",
    ]
    assert report.errors[0].message == "2 code(s) removed, 66.67% of the old rows"
    assert tuple(report.diff) == (
        ["300750"],
        ["000001", "920001"],
        ["600519"],
        ["600519"],
    )


def test_drift_alarms_trigger_only_above_threshold(spark):
    def make_version(start: int, renamed_from_end: int, day_offset: int) -> list[dict]:
        return [
            make_security(
                f"600{n:03d}",
                "SH",
                version_date=TODAY + timedelta(day_offset),
                name=f"v{day_offset if n >= 200 - renamed_from_end else 0}",
            )
            for n in range(start, start + 200)
        ]

    versions_df = masters(
        spark,
        *make_version(0, 0, 0),
        *make_version(2, 100, 1),
        *make_version(5, 100, 2),
    )
    drift = collect_sorted_tuples(
        measure_drift(versions_df, versions_df),
        "removed",
        "name_changed",
        "removed_alarm",
        "added_alarm",
        "name_alarm",
    )
    assert drift == [(2, 100, False, False, False), (3, 102, True, True, True)]


def test_missing_columns_skip_other_checks_diff_and_cleaning(spark, lake):
    lake.masters.save(
        masters(
            spark,
            *VALID_SECURITIES,
            *VALID_SECURITIES,
            *with_yesterday_version(VALID_SECURITIES),
        ).drop("name")
    )
    report = validate_master(lake, TODAY, compare=True, fail_on_errors=False).first()
    assert (get_rule_names(report.errors), get_rule_names(report.warnings)) == (
        ["required_columns"],
        ["not_compared"],
    )
    assert report.errors[0].message == "missing required columns ['name']"
    assert clean_master(lake, TODAY).first().removed_count == 0


def test_validation_appends_audit_record_before_raising(spark, lake):
    lake.masters.save(masters(spark, *VALID_SECURITIES))
    validate_master(lake, TODAY, limits=SMALL_LIMITS)
    lake.masters.save(masters(spark, *VALID_SECURITIES, VALID_SECURITIES[0]))
    with pytest.raises(
        MasterValidationError, match=r"1 row\(s\) repeat an earlier code"
    ):
        validate_master(lake, TODAY, limits=SMALL_LIMITS)

    files = sorted(Path(lake.path("audit/master_validation")).glob("*/*.json"))
    audits = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert [(audit["row_count"], audit["passed"]) for audit in audits] == [
        (3, True),
        (4, False),
    ]
    assert all(audit["timestamp"] for audit in audits)
    with pytest.raises(FileNotFoundError):
        validate_master(lake, TODAY, "pages")


def test_cleaning_writes_new_version_only_when_rows_are_removed(spark, lake):
    invalid_rows = [
        VALID_SECURITIES[0],
        VALID_SECURITIES[1] | {"list_date": "2099-01-01"},
        VALID_SECURITIES[2] | {"exchange": "SH"},
    ]
    lake.masters.save(
        masters(
            spark,
            VALID_SECURITIES[0],
            *invalid_rows,
            make_security("300750", "SZ", list_date=None),
        )
    )
    versions = lake.masters.table.versions

    preview = clean_master(lake, TODAY, dry_run=True).first()
    assert (preview.row_count_after, preview.removed_codes) == (
        2,
        ["000001", "600519", "920001"],
    )
    assert len(versions.live()) == 1
    for _ in range(2):
        clean_master(lake, TODAY)
        assert len(versions.live()) == 2
    assert column(lake.masters.read("lists").rows, "code") == ["300750", "600519"]


def test_master_emptied_by_cleaning_stays_current_and_fails_validation(spark, lake):
    lake.masters.save(
        masters(
            spark,
            *with_yesterday_version(VALID_SECURITIES),
            VALID_SECURITIES[0] | {"list_date": None},
        )
    )
    clean_master(lake, TODAY, strict=True)
    assert lake.masters.current("lists").rows.isEmpty()
    report = validate_master(
        lake, TODAY, limits=SMALL_LIMITS, fail_on_errors=False
    ).first()
    assert (report.version_date, get_rule_names(report.errors)) == (
        TODAY,
        ["row_count"],
    )
    assert [check.n for check in report.checks] == [0] * 10


def test_history_merge_is_order_independent(spark, lake, odd_market):
    versions = TableReader(spark, odd_market).read("securities")
    merge_history(lake, versions.where("version_date <> '2025-04-01'"))
    merged = merge_history(lake, versions)
    assert_same_rows(merged.toArrow(), run_sql(MASTER_HISTORY, odd_market))
    altered = versions.where("code = '600001'")
    assert merge_history(lake, altered).inputFiles() == merged.inputFiles()
