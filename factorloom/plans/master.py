"""Queries that build, validate, clean and compare security masters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factorloom.jobs.master import (
    audit_masters,
    clean_master,
    merge_history,
    refresh_from_lists,
    refresh_from_pages,
    validate_master,
)
from factorloom.operators.master_changes import (
    diff_master_versions,
    measure_drift,
    reconcile_providers,
)
from factorloom.operators.master_history import join_master_as_of
from factorloom.operators.master_rules import (
    HAS_LIST_DATE,
    build_cleanup_reports,
    flag_rows_to_keep,
)
from factorloom.operators.pages import audit_pages, get_latest_pages
from factorloom.operators.universe import get_latest_masters, build_symbol_list
from factorloom.plans.inputs import AS_OF, load_daily_bars, table
from factorloom.schemas import MASTER_COLUMNS, MASTER_KEY
from factorloom.sources.lake import LISTS_PROVIDER, PAGES_PROVIDER, Lake
from factorloom.sources.tables import TableReader


def master_refresh_lists(
    spark: SparkSession, folder: str, today: date = AS_OF
) -> DataFrame:
    """Build and store the master from the full code list and the three exchanges' lists."""
    return refresh_from_lists(
        Lake.scratch(spark), TableReader(spark, folder), today
    ).select(*MASTER_COLUMNS)


def master_refresh_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store a master from each complete crawl of listing pages."""
    return refresh_from_pages(Lake.scratch(spark), TableReader(spark, folder))


def listing_page_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each crawl for missing, unparseable and extra pages."""
    return audit_pages(get_latest_pages(table(spark, folder, "listing_pages")))


def master_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """List the zero-padded symbols and inferred exchanges in each provider's latest master."""
    return build_symbol_list(get_latest_masters(table(spark, folder, "securities")))


def master_validate(spark: SparkSession, folder: str, today: date = AS_OF) -> DataFrame:
    """Run the structural checks on every master and list the violated rules."""
    audit_df = audit_masters(
        Lake.scratch(spark), TableReader(spark, folder).as_stored("securities"), today
    )
    return (
        audit_df.selectExpr(*MASTER_KEY, "inline(checks)").where("fired").drop("fired")
    )


def master_validate_verdict(
    spark: SparkSession, folder: str, today: date = AS_OF
) -> DataFrame:
    """Report whether each master passes the structural and drift checks, in normal and strict mode."""
    masters = TableReader(spark, folder).as_stored("securities")
    audit_df = audit_masters(
        Lake.scratch(spark), masters, today, archive=masters, modes=(False, True)
    )
    count_exprs = [
        f"CAST(size({issue_col}) AS BIGINT) AS {issue_col}"
        for issue_col in ("errors", "warnings")
    ]
    return audit_df.selectExpr(
        *MASTER_KEY, "strict", "row_count", *count_exprs, "passed"
    )


def master_clean(
    spark: SparkSession, folder: str, today: date = AS_OF, strict: bool = False
) -> DataFrame:
    """Clean and overwrite every master; ``kept_strict`` flags the rows that strict cleaning also keeps."""
    lake = Lake.scratch(spark)
    lake.masters.save(TableReader(spark, folder).as_stored("securities"))
    clean_master(lake, today, provider=None, strict=strict)
    return lake.masters.read().rows.selectExpr("*", f"{HAS_LIST_DATE} AS kept_strict")


def master_clean_dry_run(
    spark: SparkSession, folder: str, today: date = AS_OF
) -> DataFrame:
    """Preview what normal and strict cleaning would remove from each master."""
    return build_cleanup_reports(
        flag_rows_to_keep(TableReader(spark, folder).as_stored("securities"), today)
    )


def master_refresh_to_clean(
    spark: SparkSession, folder: str, today: date = AS_OF
) -> DataFrame:
    """Refresh, validate, clean and revalidate the master; return each rule's count before and after cleaning."""
    lake = Lake.scratch(spark)

    def run_checks(stage: str) -> DataFrame:
        return validate_master(lake, today, fail_on_errors=False).selectExpr(
            f"'{stage}' AS stage", "inline(checks)"
        )

    refresh_from_lists(lake, TableReader(spark, folder), today)
    initial_checks_df = run_checks("refreshed")
    clean_master(lake, today)
    return initial_checks_df.unionByName(run_checks("cleaned"))


def master_diff(spark: SparkSession, folder: str) -> DataFrame:
    """List added and removed codes, and name and listing date changes, between consecutive versions."""
    return diff_master_versions(table(spark, folder, "securities"))


def master_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Count the changes between consecutive versions and flag those that exceed the drift thresholds."""
    masters_df = table(spark, folder, "securities")
    return measure_drift(masters_df, masters_df).drop("current_rows", "previous_rows")


def master_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all versions into a stored SCD Type 2 history of each security's attributes."""
    return merge_history(Lake.scratch(spark), table(spark, folder, "securities"))


def provider_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the two providers' latest masters by code."""
    return reconcile_providers(
        table(spark, folder, "securities"), LISTS_PROVIDER, PAGES_PROVIDER
    )


def bars_with_master_asof(
    spark: SparkSession, folder: str, provider: str = LISTS_PROVIDER
) -> DataFrame:
    """Join each bar to the name and exchange known as of its date."""
    return join_master_as_of(
        load_daily_bars(spark, folder, "close"),
        table(spark, folder, "securities"),
        provider,
    )
