"""Refresh the bar store from landed responses.

Forward-adjusted prices change whenever a symbol pays a dividend, so a response always contains the full
history, and an accepted response overwrites all stored bars for its symbol.
"""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from factorloom.concurrency import run_concurrently
from factorloom.functions.text import text_literal
from factorloom.operators.refresh import (
    OUTCOME_DATE_COLUMNS,
    get_failure_details,
    get_latest_requests,
    classify_refresh_outcomes,
    get_bars_to_save,
)
from factorloom.operators.refresh_reports import get_codes_to_retry, summarize_refresh
from factorloom.operators.replies import to_store_schema
from factorloom.operators.universe import Symbols, plan_fetch_windows, select_universe
from factorloom.sources.lake import LISTS_PROVIDER, Lake
from factorloom.sources.tables import LocatedDataFrame, TableReader
from factorloom.workspace import materialize

log = logging.getLogger(__name__)


class RefreshResult(NamedTuple):
    """Per-code outcomes, plus the run's single-row report and failure details as read back from storage."""

    outcomes: DataFrame
    report: DataFrame
    failures: DataFrame


def compute_refresh_outcomes(
    universe: DataFrame, tables: TableReader, today: date
) -> DataFrame:
    """Classify each code's outcome without accessing the store, reading only ids and dates from the responses."""
    requests = get_latest_requests(
        plan_fetch_windows(universe, today), tables.read("bar_fetches")
    )
    return materialize(
        classify_refresh_outcomes(requests, tables.read("raw_bars")), "outcomes"
    )


def refresh_bars(
    lake: Lake,
    tables: TableReader,
    today: date,
    provider: str = LISTS_PROVIDER,
    *,
    symbols: Symbols | None = None,
    top: int | None = None,
    master: LocatedDataFrame | None = None,
) -> RefreshResult:
    """Overwrite the history of each code whose latest response covers its fetch window, and report on the rest.

    The universe is ``master`` (default: the provider's current master in the lake), filtered to
    ``symbols`` and then limited to the first ``top`` codes. Skipped and failed codes keep their stored bars.
    The refresh is idempotent: a rerun, even after an interruption, leaves the store in the same state.
    """
    master = master or lake.masters.current(provider)
    outcomes = compute_refresh_outcomes(
        select_universe(master.rows, symbols, top), tables, today
    )
    store = lake.bars
    log.info("replacing accepted histories in %s", store.path)

    def replace_histories() -> None:
        store.upsert(
            to_store_schema(get_bars_to_save(outcomes, tables.read("raw_bars"))).drop(
                "fetch_id"
            ),
            clustered=True,
        )

    failure_details = get_failure_details(outcomes, tables.read("bar_fetches"))
    _, failures = run_concurrently(
        lake.spark,
        [replace_histories, lambda: lake.refresh_failures.write(failure_details)],
    )

    path_exprs = (
        f"{text_literal(master.path)} AS metadata_path",
        f"{text_literal(store.path)} AS data_dir",
    )
    report = lake.refresh_reports.write(
        summarize_refresh(outcomes, today).selectExpr(*path_exprs, "*")
    )
    return RefreshResult(
        outcomes.drop(*OUTCOME_DATE_COLUMNS),
        report,
        failures.select(failure_details.columns),
    )


def retry_failed(
    lake: Lake,
    tables: TableReader,
    today: date,
    provider: str = LISTS_PROVIDER,
    *,
    reports: DataFrame | None = None,
    master: LocatedDataFrame | None = None,
) -> RefreshResult:
    """Refresh only the codes that failed on the latest day in ``reports`` (default: the lake's last run)."""
    reports = (
        lake.refresh_reports.bodies(newest_only=True) if reports is None else reports
    )
    return refresh_bars(
        lake,
        tables,
        today,
        provider,
        symbols=get_codes_to_retry(reports),
        master=master,
    )
