"""Jobs that refresh, validate and clean security masters. Each job reads the previous job's stored output."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from factorloom.concurrency import run_concurrently
from factorloom.errors import MasterValidationError
from factorloom.operators.joins import salted_join
from factorloom.operators.listings import build_master_from_listings
from factorloom.operators.master_history import (
    expand_periods_to_entries,
    deduplicate_master_entries,
    build_validity_periods,
)
from factorloom.operators.master_reports import build_validation_reports
from factorloom.operators.master_rules import (
    DEFAULT_LIMITS,
    MasterLimits,
    build_cleanup_reports,
    filter_kept_rows,
    flag_rows_to_keep,
)
from factorloom.operators.pages import (
    build_masters_from_crawls,
    daily_crawls,
    failed_crawls,
    get_latest_pages,
    flag_expected_pages,
)
from factorloom.schemas import MASTER_COLUMNS, MASTER_KEY
from factorloom.sources.lake import LISTS_PROVIDER, PAGES_PROVIDER, Lake
from factorloom.sources.masters import with_master_key, master_key_df
from factorloom.sources.tables import TableReader
from factorloom.sources.versions import VersionDirectory
from factorloom.workspace import materialize, materialize_to_parquet

log = logging.getLogger(__name__)


def refresh_from_lists(lake: Lake, tables: TableReader, today: date) -> DataFrame:
    """Store today's unvalidated master of provider 'lists' and return it as read back."""
    master = build_master_from_listings(
        tables.read("code_names"), tables.read("exchange_listings")
    )
    log.info("storing the %s master of %s", LISTS_PROVIDER, today)
    return lake.masters.save(
        with_master_key(master, LISTS_PROVIDER, today),
        master_key_df(lake.spark, LISTS_PROVIDER, today),
    )


def refresh_from_pages(lake: Lake, tables: TableReader) -> DataFrame:
    """Write an unvalidated master for each complete crawl and return the stored rows.

    Failed crawls are audited and produce no master. Each day's last complete crawl also becomes that
    day's master for the 'pages' provider.
    """
    pages = tables.read("listing_pages")
    latest_pages = materialize(get_latest_pages(pages), "parsed-pages")
    flagged_pages = materialize(flag_expected_pages(latest_pages), "marked-pages")
    failed_df = lake.audits("failed_crawls").write(failed_crawls(flagged_pages))
    crawls_table = lake.table("crawls", "crawl_id")
    crawl_masters, daily_crawls_df = run_concurrently(
        lake.spark,
        [
            lambda: crawls_table.upsert(
                build_masters_from_crawls(
                    latest_pages, flagged_pages, failed_df
                ).orderBy("crawl_id", "code", "position")
            ),
            lambda: materialize(daily_crawls(pages, failed_df), "daily-crawls"),
        ],
    )
    master_keys = daily_crawls_df.selectExpr("*", f"'{PAGES_PROVIDER}' AS provider")
    daily_masters = salted_join(
        crawl_masters, master_keys, ["crawl_id"], spread_by=["position"]
    )
    lake.masters.save(
        daily_masters.selectExpr("position AS row_id", *MASTER_KEY, *MASTER_COLUMNS),
        master_keys,
    )
    return crawl_masters


def audit_masters(
    lake: Lake,
    masters: DataFrame,
    today: date,
    *,
    archive: DataFrame | None = None,
    modes: Sequence[bool] = (False,),
    limits: MasterLimits = DEFAULT_LIMITS,
    names: DataFrame | None = None,
) -> DataFrame:
    """Write the masters' validation reports, whether they pass or fail, and return the stored audit."""
    reports = build_validation_reports(
        masters, today, archive=archive, modes=modes, limits=limits, names=names
    )
    return lake.audits("master_validation").write(reports)


def validate_master(
    lake: Lake,
    today: date,
    provider: str | None = LISTS_PROVIDER,
    *,
    strict: bool = False,
    compare: bool = False,
    limits: MasterLimits = DEFAULT_LIMITS,
    fail_on_errors: bool = True,
) -> DataFrame:
    """Audit a provider's current master (all stored masters if None), then raise if any has errors.

    ``compare`` also checks for drift from the previous version.
    """
    masters, master_keys = lake.masters.read(provider)
    archive = lake.masters.read().rows if compare else None
    audit = audit_masters(
        lake,
        masters,
        today,
        archive=archive,
        modes=[strict],
        limits=limits,
        names=master_keys,
    )
    failures = audit.where("NOT passed").selectExpr(
        *MASTER_KEY, "errors.message AS messages", "report_path"
    )
    if fail_on_errors and (failure := failures.orderBy(*MASTER_KEY).first()):
        raise MasterValidationError(
            f"master {failure.provider} of {failure.version_date}: {'; '.join(failure.messages)} "
            f"(audit: {failure.report_path})"
        )
    return audit


def clean_master(
    lake: Lake,
    today: date,
    provider: str | None = LISTS_PROVIDER,
    *,
    strict: bool = False,
    dry_run: bool = False,
) -> DataFrame:
    """Remove invalid rows from a provider's current master (all masters if None) and return the cleanup report.

    Only masters with removed rows are rewritten. A dry run writes nothing.
    """
    store = lake.masters
    flagged_df = flag_rows_to_keep(store.read(provider).rows, today)
    report = build_cleanup_reports(flagged_df, [strict])
    if dry_run:
        return report
    report = lake.audits("master_cleanup").write(report)
    changed_keys = report.where("removed_count > 0").select(*MASTER_KEY)
    if not changed_keys.isEmpty():
        valid_df = salted_join(
            filter_kept_rows(flagged_df, strict=strict),
            changed_keys,
            MASTER_KEY,
            "left_semi",
        )
        store.save(valid_df.sortWithinPartitions(*MASTER_KEY, "code"), changed_keys)
    return report


def merge_history(lake: Lake, masters: DataFrame) -> DataFrame:
    """Merge master versions, in any order, into the stored validity periods and return the updated periods.

    Versions that were already merged are skipped.
    """
    spark = lake.spark
    store = VersionDirectory(lake.spark, lake.path("master_history"))
    versions = masters.select(*MASTER_KEY).distinct()
    entries = deduplicate_master_entries(masters)
    if store.live():
        folder = store.newest().folder
        existing_versions = spark.read.parquet(f"{folder}/versions")
        periods = spark.read.parquet(f"{folder}/periods")
        new_versions = versions.subtract(existing_versions)
        if new_versions.isEmpty():
            return periods
        entries = salted_join(
            entries, new_versions, MASTER_KEY, "left_semi", spread_by=["code"]
        )
        entries = entries.unionByName(
            expand_periods_to_entries(periods, existing_versions)
        )
        versions = new_versions.unionByName(existing_versions)
    with store.writing() as folder:
        versions = materialize_to_parquet(versions, f"{folder}/versions")
        return materialize_to_parquet(
            build_validity_periods(entries, versions), f"{folder}/periods"
        )
