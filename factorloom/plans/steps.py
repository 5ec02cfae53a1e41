"""Individual job stages exposed as standalone queries for inspecting intermediate results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factorloom.functions.codes import infer_exchange, is_well_formed, pad_code
from factorloom.functions.dates import format_iso_date, parse_date_lenient
from factorloom.functions.windows import ROW_INDEX
from factorloom.jobs.dataset import DatasetJob
from factorloom.jobs.master import audit_masters
from factorloom.operators import factors
from factorloom.operators.bars import deduplicate_bars, cast_bars
from factorloom.operators.dataset import build_complete_dataset, build_scaled_dataset
from factorloom.operators.labels import add_targets
from factorloom.operators.listings import build_master_from_listings, union_listings
from factorloom.operators.manifests import (
    describe_symbols,
    parse_manifests,
    symbol_table,
    flag_symbols_with_bars,
)
from factorloom.operators.master_changes import (
    IN_BOTH_VERSIONS,
    align_versions,
    diff_master_versions,
    pair_consecutive_versions,
)
from factorloom.operators.master_reports import build_validation_reports
from factorloom.operators.master_rules import (
    check_structure,
    filter_kept_rows,
    flag_rows_to_keep,
)
from factorloom.operators.pages import (
    normalize_entries,
    explode_page_entries,
    parse_pages,
)
from factorloom.operators.refresh import (
    check_coverage,
    get_latest_requests,
    select_response_days,
)
from factorloom.operators.refresh_reports import get_codes_to_retry
from factorloom.operators.universe import plan_fetch_windows, select_universe
from factorloom.plans.inputs import (
    AS_OF,
    create_bar_snapshot,
    read_current_master,
    load_factors,
    load_series,
    read_stored_bars,
    table,
)
from factorloom.schemas import MASTER_COLUMNS, MASTER_KEY, MEASURES
from factorloom.sources.lake import LISTS_PROVIDER, Lake
from factorloom.sources.snapshots import load_snapshot
from factorloom.workspace import new_work_folder


def _read_masters(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "securities")


def listing_pages_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each parseable listing page into one row per entry, keeping the provider's raw fields."""
    return explode_page_entries(
        parse_pages(table(spark, folder, "listing_pages")),
        "page_id",
        "crawl_id",
        "page_no",
    )


def listings_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the entries of each parseable listing page to the security master schema."""
    return normalize_entries(listing_pages_ingest(spark, folder))


def listings_union(spark: SparkSession, folder: str) -> DataFrame:
    """Union the three exchanges' listings under a common schema."""
    return union_listings(table(spark, folder, "exchange_listings"))


def securities_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the full code list with exchanges and list dates, without writing the result."""
    master_df = build_master_from_listings(
        table(spark, folder, "code_names"), table(spark, folder, "exchange_listings")
    )
    return master_df.select(*MASTER_COLUMNS)


def normalize_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-pad each master code and flag whether the result is well formed."""
    padded_code = pad_code("code")
    return _read_masters(spark, folder).selectExpr(
        "row_id",
        "code",
        f"{padded_code} AS symbol",
        f"{is_well_formed(padded_code)} AS well_formed",
    )


def infer_exchanges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exchange inferred from each master code alongside the stored exchange."""
    return _read_masters(spark, folder).selectExpr(
        "row_id", "code", "exchange", f"{infer_exchange('code')} AS inferred"
    )


def normalize_list_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each list date in ISO format alongside the stored string."""
    return _read_masters(spark, folder).selectExpr(
        "row_id",
        "list_date",
        f"{format_iso_date(parse_date_lenient('list_date'))} AS iso",
    )


def securities_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write all masters sorted by code, without validation, and read them back."""
    return Lake.scratch(spark).masters.save(
        _read_masters(spark, folder).orderBy(*MASTER_KEY, "code", "row_id")
    )


def securities_scan(
    spark: SparkSession, folder: str, provider: str = LISTS_PROVIDER
) -> DataFrame:
    """Read a provider's current master."""
    return read_current_master(spark, folder, provider).rows


def securities_validate(
    spark: SparkSession, folder: str, today: date = AS_OF
) -> DataFrame:
    """Return the result of every structural rule for every master, including rules with no violations."""
    return (
        check_structure(_read_masters(spark, folder), today)
        .selectExpr(*MASTER_KEY, "inline(findings)")
        .drop("message")
    )


def securities_clean(
    spark: SparkSession, folder: str, today: date = AS_OF, strict: bool = True
) -> DataFrame:
    """Return the rows retained by cleaning (strict by default), without rewriting anything."""
    return filter_kept_rows(
        flag_rows_to_keep(_read_masters(spark, folder), today), strict=strict
    )


def securities_diff_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Determine which consecutive master versions can be compared."""
    masters_df = _read_masters(spark, folder)
    return pair_consecutive_versions(masters_df, masters_df)


def securities_shared(spark: SparkSession, folder: str) -> DataFrame:
    """List the codes present in both a master version and the previous version."""
    masters_df = _read_masters(spark, folder)
    aligned_df = align_versions(
        masters_df, masters_df, pair_consecutive_versions(masters_df, masters_df)
    )
    return aligned_df.where(IN_BOTH_VERSIONS).select(*MASTER_KEY, "code")


def securities_added_removed(spark: SparkSession, folder: str) -> DataFrame:
    """List the codes added or removed between master versions."""
    changes_df = diff_master_versions(_read_masters(spark, folder)).where(
        "kind IN ('added', 'removed')"
    )
    return changes_df.selectExpr(
        *MASTER_KEY, "code", "kind", "coalesce(new_value, old_value) AS name"
    )


def securities_changed(spark: SparkSession, folder: str) -> DataFrame:
    """List the names and list dates that changed between master versions."""
    return diff_master_versions(_read_masters(spark, folder)).where(
        "kind IN ('name_changed', 'list_date_changed')"
    )


def validation_report(
    spark: SparkSession, folder: str, today: date = AS_OF
) -> DataFrame:
    """List each master's errors and warnings from the structural and drift checks."""
    masters_df = _read_masters(spark, folder)
    reports_df = build_validation_reports(masters_df, today, archive=masters_df)
    return reports_df.selectExpr(*MASTER_KEY, "inline(concat(errors, warnings))").drop(
        "message"
    )


def validation_audit_write(
    spark: SparkSession, folder: str, today: date = AS_OF
) -> DataFrame:
    """Write the validation audit and read back each master's pass/fail status and violated rules."""
    audit_df = audit_masters(Lake.scratch(spark), _read_masters(spark, folder), today)
    rule_exprs = [
        f"sort_array({column}.rule) AS {column}" for column in ("errors", "warnings")
    ]
    return audit_df.selectExpr(*MASTER_KEY, "row_count", "passed", *rule_exprs)


def universe_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the current master to the requested symbols."""
    requested_df = table(spark, folder, "bar_fetches").selectExpr("symbol AS code")
    return select_universe(securities_scan(spark, folder), requested_df).select(
        "row_id", "code", "name", "list_date"
    )


def retry_universe(spark: SparkSession, folder: str) -> DataFrame:
    """List the codes that a retry would refresh."""
    failed_df = get_codes_to_retry(table(spark, folder, "refresh_audits"))
    return failed_df.join(
        select_universe(securities_scan(spark, folder)).select("code").distinct(),
        "code",
        "left_semi",
    )


def bars_coverage(spark: SparkSession, folder: str, today: date = AS_OF) -> DataFrame:
    """Compare each code's fetch window with its latest response's date range, which determines the refresh outcome."""
    requests_df = get_latest_requests(
        plan_fetch_windows(securities_scan(spark, folder), today),
        table(spark, folder, "bar_fetches"),
    )
    attempted_df = requests_df.where("start_date IS NOT NULL AND fetch_id IS NOT NULL")
    return check_coverage(
        attempted_df, select_response_days(table(spark, folder, "raw_bars"))
    ).select(
        "code",
        "start_date",
        "end_date",
        "bar_rows",
        "first_date",
        "last_date",
        "outcome",
    )


def snapshot_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the manifest's symbol count, symbol list and date coverage for the stored bars."""
    manifest_df = describe_symbols(symbol_table(read_stored_bars(spark, folder)))
    return manifest_df.select("symbol_count", "symbols", "date_coverage.*")


def snapshot_missing_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """List each manifest's symbols that have no bars, one per row."""
    manifests_df = parse_manifests(table(spark, folder, "snapshot_manifests"))
    symbols_df = flag_symbols_with_bars(manifests_df, read_stored_bars(spark, folder))
    return symbols_df.where("NOT has_bars").select("manifest_id", "code")


def snapshot_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored bars through a manifest, applying the loader's validation and converting NaN to null."""
    bars_df = load_snapshot(spark, create_bar_snapshot(spark, folder)).bars()
    return bars_df.selectExpr(
        "row_id",
        "code",
        "date",
        *[f"nanvl({column}, NULL) AS {column}" for column in MEASURES],
    )


def standardize_bar_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the date of each stored bar and flag invalid date strings."""
    return cast_bars(read_stored_bars(spark, folder).select("row_id", "code", "date"))


def bars_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate bars by code and date, keeping the first row; rejected codes are included."""
    return deduplicate_bars(read_stored_bars(spark, folder))


def bars_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Number the rows of each series in the order used by all window functions, with null dates last."""
    return load_series(spark, folder).selectExpr("*", f"{ROW_INDEX} AS position")


def price_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute returns over 1, 5 and 10 bars."""
    return load_factors(spark, folder, factors.RETURNS)


def price_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Compute momentum over 5 and 10 bars."""
    return load_factors(spark, folder, factors.MOMENTUM)


def volume_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute volume changes over 1 and 5 bars."""
    return load_factors(spark, folder, factors.VOLUME_CHANGES)


def volume_ma(spark: SparkSession, folder: str) -> DataFrame:
    """Compute moving averages of volume over 5 and 10 bars."""
    return load_factors(spark, folder, factors.VOLUME_AVERAGES)


def volume_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ratio of volume to its 5-bar moving average."""
    return load_factors(spark, folder, factors.VOLUME_RATIOS)


def turnover_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 5-bar moving average and 1-bar change of turnover."""
    return load_factors(spark, folder, factors.TURNOVER_FACTORS)


def rolling_std(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling standard deviations of the last 5 and 10 returns."""
    return load_factors(spark, folder, factors.RETURN_STDDEVS)


def historical_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the annualized volatility of the last 20 returns."""
    return load_factors(spark, folder, factors.ANNUALIZED_VOLATILITY)


def future_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bar's forward return and the date on which it becomes available."""
    targets_df = add_targets(load_series(spark, folder, "close"))
    return targets_df.select("row_id", "code", "date", "label_date", "future_return")


def label_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bar's binary label, before the trailing unlabelled rows are dropped."""
    return add_targets(load_series(spark, folder, "close")).select(
        "row_id", "code", "date", "label", "matured"
    )


def label_tail_trim(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the last five bars of each series, whose labels are not yet available."""
    series_df = bars_dedup(spark, folder)
    return add_targets(series_df).where("matured").select(*series_df.columns)


def drop_incomplete_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unscaled dataset rows with no missing features."""
    return build_complete_dataset(read_stored_bars(spark, folder))


def dataset_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Build the scaled dataset as a single lazy plan, without a snapshot or export."""
    return build_scaled_dataset(read_stored_bars(spark, folder))


def dataset_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the dataset and return the run report with each code's status (exported, rejected or empty) and reason."""
    job = DatasetJob(
        spark,
        create_bar_snapshot(spark, folder),
        new_work_folder(spark, "dataset"),
        allow_empty=True,
    )
    return job.run().select("code", "status", "row_count", "reason")
