"""The nightly pipeline, from landed responses to the exported dataset."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from factorloom.concurrency import run_concurrently
from factorloom.jobs.dataset import DatasetJob
from factorloom.jobs.master import audit_masters, clean_master
from factorloom.jobs.refresh import refresh_bars
from factorloom.sources.lake import LISTS_PROVIDER, Lake
from factorloom.sources.snapshots import publish_snapshot
from factorloom.sources.tables import TableReader

log = logging.getLogger(__name__)


def run_nightly(
    lake: Lake,
    tables: TableReader,
    today: date,
    provider: str = LISTS_PROVIDER,
    *,
    allow_empty: bool = False
) -> DataFrame:
    """Validate and clean the master, refresh and publish the bars, and return the exported dataset.

    A code rejected in this run keeps its files from an earlier run, but is excluded from the returned rows.
    Errors in the master are audited and cleaned up instead of failing the run. Stages exchange data only
    through the lake and are idempotent, so an interrupted run can be recovered by rerunning it.
    """
    master = lake.masters.read(provider)

    def clean_and_refresh() -> None:
        clean_master(lake, today, provider)
        refresh_bars(lake, tables, today, provider)

    # Stored versions are immutable, so the audit reads the uncleaned master even while the cleanup runs concurrently.
    run_concurrently(
        lake.spark,
        [
            lambda: audit_masters(lake, master.rows, today, names=master.names),
            clean_and_refresh,
        ],
    )
    snapshot = publish_snapshot(lake, today.isoformat(), master_provider=provider)
    log.info("published %s", snapshot)
    job = DatasetJob(
        lake.spark,
        lake.snapshot_folder(),
        lake.path("dataset"),
        allow_empty=allow_empty,
    )
    job.run()
    return job.export.last_written()
