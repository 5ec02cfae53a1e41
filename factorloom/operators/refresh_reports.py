"""Build bar refresh reports and analyse the reports of previous runs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.codes import pad_code
from factorloom.functions.dates import date_literal, parse_date_strict
from factorloom.functions.text import parse_json_object
from factorloom.operators.frames import aggregate

REPORT_SCHEMA = "today string, skipped_codes array<string>, failed_codes array<string>, failed_reasons map<string, string>"

_UNSAVED_STATUSES = ("skipped", "failed")


def summarize_refresh(outcomes: DataFrame, today: date) -> DataFrame:
    """Return one row with the count of each status, and the skipped and failed codes with their reasons."""
    totals = aggregate(
        outcomes,
        [],
        *[
            f"count_if(status = '{status}') AS {status}_count"
            for status in ("saved", *_UNSAVED_STATUSES)
        ],
        *[
            f"sort_array(collect_list(if(status = '{status}', struct(code, reason), NULL))) AS {status}"
            for status in _UNSAVED_STATUSES
        ],
    )
    return totals.selectExpr(
        f"{date_literal(today)} AS today",
        "*",
        *[f"{status}.code AS {status}_codes" for status in _UNSAVED_STATUSES],
        *[
            f"map_from_entries({status}) AS {status}_reasons"
            for status in _UNSAVED_STATUSES
        ],
    ).drop(*_UNSAVED_STATUSES)


def parse_reports(audits: DataFrame) -> DataFrame:
    """Parse each report's ``body``, dropping those with malformed JSON or no valid date."""
    # The generator blocks predicate pushdown, which would otherwise parse the JSON a second time.
    reports = audits.selectExpr(
        "audit_id", f"inline(array({parse_json_object('body', REPORT_SCHEMA)}))"
    )
    return reports.withColumn("today", F.expr(parse_date_strict("today"))).where(
        "today IS NOT NULL"
    )


def get_codes_to_retry(audits: DataFrame) -> DataFrame:
    """Return the distinct padded codes that failed in any report for the latest report date."""
    reports = parse_reports(audits)
    latest_reports = reports.where(
        F.col("today") == aggregate(reports, [], "max(today)").scalar()
    )
    failed_codes = latest_reports.selectExpr("explode(failed_codes) AS code").where(
        "code IS NOT NULL"
    )
    return failed_codes.selectExpr(f"{pad_code('code')} AS code").distinct()


def summarize_failure_history(audits: DataFrame) -> DataFrame:
    """Return each code's failed and skipped day counts, first and last failure dates, and last failure reason.

    The code lists and the reason map are exploded together and merged by aggregation, because looking
    up each code in its report's map would take quadratic time on the large report from an outage.
    """

    def build_entries_sql(
        array_sql: str,
        code_sql: str,
        role: str,
        reason_sql: str = "CAST(NULL AS STRING)",
    ) -> str:
        entry_sql = (
            f"struct({code_sql} AS code, '{role}' AS role, {reason_sql} AS reason)"
        )
        return f"coalesce(transform({array_sql}, item -> {entry_sql}), array())"

    all_entries_sql = ", ".join(
        [
            build_entries_sql("failed_codes", "item", "failed"),
            build_entries_sql("skipped_codes", "item", "skipped"),
            build_entries_sql(
                "map_entries(failed_reasons)", "item.key", "explained", "item.value"
            ),
        ]
    )
    per_report = aggregate(
        parse_reports(audits).selectExpr(
            "audit_id", "today", f"inline(concat({all_entries_sql}))"
        ),
        ["code", "today", "audit_id"],
        "bool_or(role = 'failed') AS failed",
        "bool_or(role = 'skipped') AS skipped",
        "max(reason) AS reason",
    )
    return aggregate(
        per_report.where("code IS NOT NULL AND (failed OR skipped)"),
        ["code"],
        "CAST(size(collect_set(today) FILTER (WHERE failed)) AS BIGINT) AS failed_days",
        "CAST(size(collect_set(today) FILTER (WHERE skipped)) AS BIGINT) AS skipped_days",
        "min(today) FILTER (WHERE failed) AS first_failed",
        "max(today) FILTER (WHERE failed) AS last_failed",
        "max_by(reason, struct(today, audit_id)) FILTER (WHERE failed) AS last_reason",
    )
