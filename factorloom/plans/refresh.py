"""Queries that plan, validate and apply a refresh of the bar store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factorloom.jobs.refresh import (
    RefreshResult,
    compute_refresh_outcomes,
    refresh_bars,
    retry_failed,
)
from factorloom.operators.bar_quality import summarize_restatements
from factorloom.operators.fetch_log import (
    HOT_KEY_SHARE,
    compute_ingestion_volume,
    select_request_results,
    count_concurrent_requests,
    summarize_symbols,
)
from factorloom.operators.heavy_hitters import get_frequent_keys
from factorloom.operators.joins import broadcast_or_salted_join
from factorloom.operators.refresh import (
    compute_attempt_coverage,
    select_fetch_attempts,
    select_response_days,
    get_bars_to_save,
)
from factorloom.operators.refresh_reports import summarize_failure_history
from factorloom.operators.replies import to_store_schema, parse_responses
from factorloom.operators.universe import plan_fetch_windows, select_universe
from factorloom.plans.inputs import AS_OF, read_current_master, read_stored_bars, table
from factorloom.schemas import MEASURES
from factorloom.sources.lake import Lake
from factorloom.sources.tables import TableReader


def _run_refresh(lake: Lake, folder: str, today: date) -> RefreshResult:
    return refresh_bars(
        lake,
        TableReader(lake.spark, folder),
        today,
        master=read_current_master(lake.spark, folder),
    )


def universe_top(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    """Select the universe for a partial refresh: filter to the requested symbols, then take the first ``top`` by code."""
    requested_df = table(spark, folder, "bar_fetches").selectExpr("symbol AS code")
    universe_df = select_universe(
        read_current_master(spark, folder).rows, requested_df, top
    )
    position_expr = (
        "CAST(row_number() OVER (ORDER BY code, row_id) AS BIGINT) AS position"
    )
    return universe_df.selectExpr(position_expr, "row_id", "code", "name", "list_date")


def refresh_windows(spark: SparkSession, folder: str, today: date = AS_OF) -> DataFrame:
    """Compute the date range to fetch for each symbol."""
    return plan_fetch_windows(read_current_master(spark, folder).rows, today)


def bars_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the provider's raw text rows into typed bars."""
    return to_store_schema(parse_responses(table(spark, folder, "raw_bars")))


def fetch_coverage(spark: SparkSession, folder: str, today: date = AS_OF) -> DataFrame:
    """Check whether each response covers its symbol's fetch window."""
    attempts_df = select_fetch_attempts(table(spark, folder, "bar_fetches"))
    response_days_df = select_response_days(table(spark, folder, "raw_bars"))
    return compute_attempt_coverage(
        refresh_windows(spark, folder, today), attempts_df, response_days_df
    )


def bars_refresh(spark: SparkSession, folder: str, today: date = AS_OF) -> DataFrame:
    """Refresh the full universe into an empty store and return each symbol's status: saved, skipped or failed."""
    return _run_refresh(Lake.scratch(spark), folder, today).outcomes


def refresh_report(spark: SparkSession, folder: str, today: date = AS_OF) -> DataFrame:
    """Run the refresh and read back its report, with the reasons in the same order as their codes."""
    report_df = _run_refresh(Lake.scratch(spark), folder, today).report
    return report_df.selectExpr(
        "today",
        *[f"{status}_count" for status in ("saved", "skipped", "failed")],
        *[f"{status}_codes" for status in ("skipped", "failed")],
        *[
            f"map_values({status}_reasons) AS {status}_reasons"
            for status in ("skipped", "failed")
        ],
    )


def refresh_failure_details(
    spark: SparkSession, folder: str, today: date = AS_OF
) -> DataFrame:
    """Run the refresh and return the provider's error message or the date details for each skipped or failed symbol."""
    return _run_refresh(Lake.scratch(spark), folder, today).failures


def bars_store_replace(
    spark: SparkSession, folder: str, today: date = AS_OF
) -> DataFrame:
    """Refresh a store seeded with the existing bars and read it back; ``origin`` is 'fetched' or 'stored'."""
    lake = Lake.scratch(spark)
    lake.bars.replace(read_stored_bars(spark, folder))
    saved_codes_df = (
        _run_refresh(lake, folder, today)
        .outcomes.where("status = 'saved'")
        .selectExpr("code", "'fetched' AS origin")
    )
    return broadcast_or_salted_join(
        lake.bars.read(), saved_codes_df, ["code"], "left"
    ).selectExpr(
        "coalesce(origin, 'stored') AS origin",
        "row_id",
        "code",
        "date",
        *[f"nanvl({name}, NULL) AS {name}" for name in MEASURES],
    )


def refresh_retry_failed(
    spark: SparkSession, folder: str, today: date = AS_OF
) -> DataFrame:
    """Refresh only the symbols that the latest reports list as failed."""
    lake = Lake.scratch(spark)
    reader = TableReader(spark, folder)
    master = read_current_master(spark, folder)
    return retry_failed(
        lake, reader, today, reports=reader.read("refresh_audits"), master=master
    ).outcomes


def bars_restatements(
    spark: SparkSession, folder: str, today: date = AS_OF
) -> DataFrame:
    """Summarize how the refresh would restate each saved symbol's history."""
    reader = TableReader(spark, folder)
    outcomes_df = compute_refresh_outcomes(
        read_current_master(spark, folder).rows, reader, today
    )
    return summarize_restatements(
        read_stored_bars(spark, folder),
        get_bars_to_save(outcomes_df, reader.read("raw_bars")),
    )


def refresh_failure_history(spark: SparkSession, folder: str) -> DataFrame:
    """Find the symbols that repeatedly fail or are skipped."""
    return summarize_failure_history(table(spark, folder, "refresh_audits"))


def landing_distinct_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct symbols and bars ingested per hour."""
    return compute_ingestion_volume(table(spark, folder, "raw_bars"))


def landing_hot_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Find the symbols with over 1% of the ingested rows, estimating their counts to within 0.1% of the total."""
    summary = summarize_symbols(table(spark, folder, "raw_bars"))
    return get_frequent_keys(summary, HOT_KEY_SHARE).select(
        "code", "estimated_rows", "total_rows"
    )


def fetch_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """Count in-flight requests over time, for comparison with the fetcher's concurrency limit."""
    return count_concurrent_requests(
        select_request_results(table(spark, folder, "bar_fetches"))
    )
