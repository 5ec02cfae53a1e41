"""Validate a bar refresh: determine which responses cover their symbol's date window and may replace its history."""

import math

from pyspark.sql import DataFrame

from factorloom.functions.codes import pad_code
from factorloom.functions.text import first_match
from factorloom.operators.frames import (
    aggregate,
    aggregate_date_spans,
    first_per_key,
    get_shuffle_partitions,
)
from factorloom.operators.joins import salted_join, broadcast_or_salted_join
from factorloom.operators.ranking import count_preceding
from factorloom.operators.replies import RESPONSE_HEADERS, add_bar_keys, add_measures
from factorloom.workspace import materialize

# Calendar days a response may be missing at either end of its window, to allow for holidays.
COVERAGE_TOLERANCE_DAYS = 7

_ROWS_PER_RANGE = 1_000_000
_MIN_RANGES = 8

OUTCOME_DATE_COLUMNS = (
    "list_date",
    "start_date",
    "end_date",
    "first_date",
    "last_date",
)
_FAILURE_MESSAGES = {
    "invalid_list_date": "'the list date is ', coalesce(concat('no real day: ', list_date), 'missing')",
    "no_fetch": "'no request for this symbol was logged'",
    "provider_error": "'the provider answered: ', error_text",
    "empty": "'the reply has no rows from ', start_date, ' to ', end_date",
    "no_date_column": "'the reply has no date column'",
    "no_valid_dates": "'none of the dates in the reply is a real day'",
    "starts_late": "'the history starts on ', first_date, ' but must start by ', limit_date",
    "ends_early": "'the history ends on ', last_date, ' but must reach ', limit_date",
}

# Keep rows with null dates to distinguish a response with no valid dates from an empty one.
_IN_WINDOW = "date IS NULL OR date BETWEEN start_date AND end_date"


def select_fetch_attempts(fetches: DataFrame) -> DataFrame:
    """Project the request log (batch or streaming), replacing its large text columns with flags."""
    return fetches.selectExpr(
        "fetch_id",
        f"{pad_code('symbol')} AS code",
        "fetched_at",
        "error_text IS NOT NULL AS errored",
        f"coalesce(array_contains(headers, '{RESPONSE_HEADERS['date']}'), false) AS has_date_column",
    )


def select_response_days(raw_bars: DataFrame) -> DataFrame:
    """Project response rows (batch or streaming) to the columns needed for the coverage check."""
    return add_bar_keys(raw_bars).select("row_id", "fetch_id", "date")


def check_coverage(
    requests: DataFrame,
    response_days: DataFrame,
    tolerance: int = COVERAGE_TOLERANCE_DAYS,
) -> DataFrame:
    """Add ``bar_rows``, ``first_date``, ``last_date`` and ``outcome`` to distinct attempts joined with their windows.

    Only the start and end of a window are checked; gaps inside it are treated as trading suspensions.
    """
    requests = materialize(requests, "requests")
    windows = requests.where("start_date IS NOT NULL").select(
        "fetch_id", "start_date", "end_date"
    )
    spans = aggregate_date_spans(
        broadcast_or_salted_join(response_days, windows, ["fetch_id"]).where(
            _IN_WINDOW
        ),
        ["fetch_id"],
        "row_id",
        "bar_rows",
    )
    outcome_sql = first_match(
        {
            "provider_error": "errored",
            "empty": "bar_rows = 0",
            "no_date_column": "NOT has_date_column",
            "no_valid_dates": "first_date IS NULL",
            "starts_late": f"datediff(first_date, start_date) > {tolerance}",
            "ends_early": f"datediff(end_date, last_date) > {tolerance}",
        },
        otherwise="covered",
    )
    with_spans = salted_join(
        requests, spans, ["fetch_id"], "left", spread_by=["code"]
    ).fillna({"bar_rows": 0})
    return with_spans.selectExpr("*", f"{outcome_sql} AS outcome")


def compute_attempt_coverage(
    windows: DataFrame, attempts: DataFrame, response_days: DataFrame
) -> DataFrame:
    """Return the coverage of every logged attempt whose code has a date window."""
    requests = salted_join(
        attempts.distinct(),
        windows.where("start_date IS NOT NULL"),
        ["code"],
        spread_by=["fetch_id"],
    )
    coverage = check_coverage(requests, response_days)
    return coverage.select(
        "fetch_id", "code", "bar_rows", "first_date", "last_date", "outcome"
    )


def get_latest_requests(windows: DataFrame, fetches: DataFrame) -> DataFrame:
    """Left join each code's date window to its latest fetch attempt."""
    latest_attempts = first_per_key(
        select_fetch_attempts(fetches), ["code"], "fetched_at DESC, fetch_id DESC"
    )
    return windows.join(latest_attempts, "code", "left")


def classify_refresh_outcomes(requests: DataFrame, raw_bars: DataFrame) -> DataFrame:
    """Classify each code from :func:`get_latest_requests` as 'saved', 'skipped' or 'failed', with reason and dates."""
    status_sql = first_match(
        {"skipped": "start_date IS NULL", "saved": "outcome = 'covered'"},
        otherwise="failed",
    )
    reason_sql = """CASE WHEN status = 'skipped' THEN 'invalid_list_date'
        WHEN fetch_id IS NULL THEN 'no_fetch' WHEN status = 'failed' THEN outcome END"""
    classified = check_coverage(requests, select_response_days(raw_bars)).selectExpr(
        "*", f"{status_sql} AS status"
    )
    return classified.selectExpr(
        "code",
        "status",
        f"{reason_sql} AS reason",
        "if(status = 'skipped', NULL, fetch_id) AS fetch_id",
        "if(status = 'saved', bar_rows, 0) AS saved_rows",
        *OUTCOME_DATE_COLUMNS,
    )


def get_failure_details(
    outcomes: DataFrame, fetches: DataFrame, tolerance: int = COVERAGE_TOLERANCE_DAYS
) -> DataFrame:
    """Return why each code was skipped or failed, with the provider's error or the offending date and its limit."""
    unsaved = outcomes.where("status <> 'saved'")
    errors = fetches.where("error_text IS NOT NULL").select("fetch_id", "error_text")
    matched_errors = errors.join(
        unsaved.select("fetch_id"), "fetch_id", "left_semi"
    ).distinct()
    limit_date_sql = f"""CASE reason WHEN 'starts_late' THEN date_add(start_date, {tolerance})
        WHEN 'ends_early' THEN date_sub(end_date, {tolerance}) END"""
    message_cases = " ".join(
        f"WHEN '{reason}' THEN concat({parts})"
        for reason, parts in _FAILURE_MESSAGES.items()
    )
    return unsaved.join(matched_errors, "fetch_id", "left").selectExpr(
        *(
            "code",
            "status",
            "reason",
            "fetch_id",
            "list_date",
            "error_text",
            "first_date",
            "last_date",
        ),
        f"{limit_date_sql} AS limit_date",
        f"CASE reason {message_cases} END AS message",
    )


def get_bars_to_save(outcomes: DataFrame, raw_bars: DataFrame) -> DataFrame:
    """Return the parsed response rows that form each saved code's new history, evenly range-partitioned by code.

    ``repartitionByRange`` would read and join the responses a second time to sample them. The outcomes already give
    each code's row count, and hence its offset. A code that spans several partitions is split by row id hash.
    """
    saved = outcomes.where("status = 'saved'").select(
        "fetch_id", "code", "start_date", "end_date", "saved_rows"
    )
    num_codes, total_rows = aggregate(
        saved, [], "count(*)", "coalesce(sum(saved_rows), 1)"
    ).first()
    parallelism = outcomes.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        get_shuffle_partitions(saved),
        max(math.ceil(total_rows / _ROWS_PER_RANGE), parallelism, _MIN_RANGES),
    )
    code_offsets = count_preceding(
        saved, [], ["code"], weight="saved_rows", largest_group=num_codes
    ).drop("total")

    # Join first to avoid shuffling and parsing superseded and failed responses.
    accepted = broadcast_or_salted_join(
        add_bar_keys(raw_bars).drop("code"), code_offsets, ["fetch_id"]
    ).where(_IN_WINDOW)
    partition_id_sql = f"int((preceding + pmod(xxhash64(row_id), saved_rows)) DIV {math.ceil(total_rows / num_partitions)}) AS _range"
    partitioned = accepted.selectExpr(
        "* EXCEPT (preceding, saved_rows)", partition_id_sql
    ).repartitionById(num_partitions, "_range")
    # Duplicates are adjacent in the store's sort order, so one shuffle serves both deduplication and ordering.
    return add_measures(
        first_per_key(partitioned, ["code", "row_id", "_range"], "row_id").drop(
            "_range"
        )
    )
