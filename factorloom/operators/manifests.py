"""Summarize bars for snapshot manifests, and validate manifests against the stored bars."""

from pyspark.sql import DataFrame

from factorloom.functions.codes import pad_code
from factorloom.functions.dates import format_iso_date, parse_date_strict
from factorloom.functions.text import first_match, parse_json_object
from factorloom.operators.frames import aggregate, require_columns
from factorloom.operators.joins import salted_join, broadcast_or_salted_join
from factorloom.schemas import BAR_COLUMNS, MEASURES

MANIFEST_SCHEMA = (
    "generated_at string, metadata_provider string, daily_bars_provider string, adjust string, frequency string, "
    "metadata_path string, daily_bars_path string, contents string, symbols array<string>, "
    "date_coverage struct<start_date: string, end_date: string>"
)

# Default paths of a snapshot's master and bars, used when the manifest omits them.
DEFAULT_MASTER_LOCATION = "stock_basic.parquet"
DEFAULT_BARS_LOCATION = "daily_bars"


def symbol_table(bars: DataFrame) -> DataFrame:
    """Return one row per ``code`` with its row count (``bar_rows``) and its first and last valid date."""
    bar_dates = bars.selectExpr(
        "code", f"{parse_date_strict(format_iso_date('date'))} AS date"
    )
    return aggregate(
        bar_dates,
        ["code"],
        "count(*) AS bar_rows",
        "min(date) AS first_date",
        "max(date) AS last_date",
    )


def describe_symbols(symbol_stats: DataFrame) -> DataFrame:
    """Aggregate a :func:`symbol_table` into one row with the sorted ``symbols``, their count and the date range."""
    coverage = f"struct({format_iso_date('min(first_date)')} AS start_date, {format_iso_date('max(last_date)')} AS end_date)"
    return aggregate(
        symbol_stats,
        [],
        "count(code) AS symbol_count",
        "sort_array(collect_list(code)) AS symbols",
        f"{coverage} AS date_coverage",
    )


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """Replace ``body`` with its parsed fields, a ``readable`` flag, and the master and bars paths or their defaults."""
    parsed = manifests.selectExpr(
        "*", f"explode(array({parse_json_object('body', MANIFEST_SCHEMA)})) AS manifest"
    )
    return parsed.selectExpr(
        "*",
        "manifest.*",
        "manifest IS NOT NULL AS readable",
        f"coalesce(nullif(manifest.metadata_path, ''), '{DEFAULT_MASTER_LOCATION}') AS master_location",
        f"coalesce(nullif(manifest.daily_bars_path, ''), '{DEFAULT_BARS_LOCATION}') AS bars_location",
    ).drop("body", "manifest")


def explode_manifest_symbols(parsed_manifests: DataFrame) -> DataFrame:
    """Return one row per manifest and distinct padded symbol, with the symbol in ``code``."""
    symbols = parsed_manifests.selectExpr(
        "manifest_id", "explode(symbols) AS symbol"
    ).where("symbol IS NOT NULL")
    return symbols.selectExpr("manifest_id", f"{pad_code('symbol')} AS code").distinct()


def compare_symbols(requested_codes: DataFrame, symbol_stats: DataFrame) -> DataFrame:
    """Union ``symbol_stats`` (one row per code, flagged as ``found``) with a placeholder row per requested code.

    ``is_wanted`` and ``is_found`` indicate whether a row's padded code was requested and whether it was found.
    """
    found = symbol_stats.selectExpr("*", "true AS found")
    requested = requested_codes.selectExpr("code", "false AS found")
    symbol_window = f"OVER (PARTITION BY {pad_code('code')})"
    return found.unionByName(requested, allowMissingColumns=True).selectExpr(
        "*",
        f"bool_or(NOT found) {symbol_window} AS is_wanted",
        f"bool_or(found) {symbol_window} AS is_found",
    )


def flag_symbols_with_bars(parsed_manifests: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the output of :func:`explode_manifest_symbols` with a ``has_bars`` flag."""
    bar_codes = bars.select("code").distinct().selectExpr("code", "true AS has_bars")
    return salted_join(
        explode_manifest_symbols(parsed_manifests),
        bar_codes,
        ["code"],
        "left",
        spread_by=["manifest_id"],
    ).fillna(False)


def check_manifests(parsed_manifests: DataFrame, bars: DataFrame) -> DataFrame:
    """Add ``status`` ('unreadable', 'no_symbols', 'missing_bars' or 'ok'), ``symbol_count`` and ``missing_symbols``."""
    symbol_summary = aggregate(
        flag_symbols_with_bars(parsed_manifests, bars),
        ["manifest_id"],
        "count(*) AS listed",
        "sort_array(collect_list(if(has_bars, NULL, code))) AS missing",
    )
    status = first_match(
        {
            "unreadable": "NOT readable",
            "no_symbols": "listed IS NULL",
            "missing_bars": "size(missing) > 0",
        },
        "ok",
    )
    joined = parsed_manifests.drop("symbols").join(
        symbol_summary, "manifest_id", "left"
    )
    return joined.selectExpr(
        "*",
        f"{status} AS status",
        "if(readable, coalesce(listed, 0), NULL) AS symbol_count",
        "if(readable, coalesce(missing, array()), NULL) AS missing_symbols",
    ).drop("listed", "missing")


def get_manifest_bars(parsed_manifests: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the bars for each manifest's symbols, with NaN replaced by null and no other cleaning."""
    require_columns(bars, BAR_COLUMNS, "loading snapshots")
    return broadcast_or_salted_join(
        bars, explode_manifest_symbols(parsed_manifests), ["code"]
    ).selectExpr(
        "manifest_id",
        "row_id",
        "code",
        "date",
        *[f"nanvl({name}, NULL) AS {name}" for name in MEASURES],
    )
