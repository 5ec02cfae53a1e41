"""DuckDB reference SQL for the individual job stages."""

from factorloom.plans import (
    bars_sql,
    dataset_sql,
    factors_sql,
    master_sql,
    refresh_sql,
    snapshots_sql,
)
from factorloom.plans.shared_sql import (
    SERIES_WINDOW,
    CURRENT_MASTER,
    MEASURES_WITHOUT_NAN,
    SERIES,
    parse_flexible_date,
    day,
    expand_template,
    exchange,
    pad_code,
)

LISTING_PAGES_INGEST = master_sql.PAGE_ENTRIES
LISTINGS_NORMALIZE = f"""
    SELECT page_id, crawl_id, page_no, place, {master_sql.SECURITY_COLUMNS_FROM_ENTRY} FROM ({master_sql.PAGE_ENTRIES})"""
LISTINGS_UNION = master_sql.UNIONED_LISTINGS
SECURITIES_ENRICH = master_sql.MASTER_REFRESH_LISTS

NORMALIZE_CODES = f"""
    SELECT row_id, code, {pad_code("code")} AS symbol, regexp_full_match(symbol, '[0-9]{{6}}') IS TRUE AS well_formed
    FROM securities"""
INFER_EXCHANGES = (
    f"SELECT row_id, code, exchange, {exchange('code')} AS inferred FROM securities"
)
NORMALIZE_LIST_DATES = f"SELECT row_id, list_date, {parse_flexible_date('list_date')}::VARCHAR AS iso FROM securities"

SECURITIES_WRITE = "SELECT * FROM securities"
SECURITIES_SCAN = CURRENT_MASTER
SECURITIES_VALIDATE = master_sql.rule_counts_sql("securities", "provider, version_date")
SECURITIES_CLEAN = (
    f"SELECT * EXCLUDE (kept_strict) FROM ({master_sql.MASTER_CLEAN}) WHERE kept_strict"
)
SECURITIES_DIFF_GUARD = master_sql.VERSION_PAIRS
SECURITIES_SHARED = master_sql.SHARED_CODES
SECURITIES_CHANGED = f"FROM ({master_sql.MASTER_DIFF}) WHERE kind LIKE '%changed'"
SECURITIES_ADDED_REMOVED = f"""
    SELECT provider, version_date, code, kind, if(kind = 'added', new_value, old_value) AS name
    FROM ({master_sql.MASTER_DIFF}) WHERE kind NOT LIKE '%changed'"""

VALIDATION_REPORT = master_sql.MASTER_ISSUES
VALIDATION_AUDIT_WRITE = f"""
    SELECT provider, version_date, row_count, count(*) FILTER (level = 'error') = 0 AS passed,
        {expand_template("coalesce(list(rule ORDER BY rule) FILTER (level = '@'), []) AS @s", ("error", "warning"))}
    FROM (SELECT provider, version_date, count(*) AS row_count FROM securities GROUP BY ALL)
    LEFT JOIN ({master_sql.MASTER_VALIDATE}) USING (provider, version_date) GROUP BY ALL"""

UNIVERSE_FILTER = refresh_sql.REQUESTED_MASTER
RETRY_UNIVERSE = f"SELECT code FROM ({refresh_sql.REFRESH_RETRY_FAILED})"
BARS_COVERAGE = f"""
    {refresh_sql.refresh_ctes()}
    SELECT code, start_date, end_date, bar_rows, first_date, last_date, outcome FROM windows JOIN latest USING (code)"""

SNAPSHOT_MANIFEST = snapshots_sql.BAR_SUMMARY
SNAPSHOT_MISSING_SYMBOLS = snapshots_sql.MISSING_SYMBOLS
SNAPSHOT_SCAN = f"SELECT row_id, code, date, {MEASURES_WITHOUT_NAN} FROM daily_bars"

STANDARDIZE_BAR_DATES = f"""
    SELECT row_id, code, {day("b.date")} AS date, b.date IS NOT NULL AND {day("b.date")} IS NULL AS bad_date
    FROM daily_bars b"""
BARS_DEDUP = SERIES
BARS_SORT = f"SELECT row_id, code, date, row_number() OVER w - 1 AS position FROM ({SERIES}) {SERIES_WINDOW}"


def _select_columns(query: str, *columns: str) -> str:
    return f"SELECT row_id, code, date, {', '.join(columns)} FROM ({query})"


PRICE_RETURNS = _select_columns(
    factors_sql.PRICE_FACTORS, "return_1d", "return_5d", "return_10d"
)
PRICE_MOMENTUM = _select_columns(
    factors_sql.PRICE_FACTORS, "momentum_5d", "momentum_10d"
)
VOLUME_CHANGE = _select_columns(
    factors_sql.VOLUME_FACTORS, "volume_change_1d", "volume_change_5d"
)
VOLUME_MA = _select_columns(factors_sql.VOLUME_FACTORS, "volume_ma_5", "volume_ma_10")
VOLUME_RATIO = _select_columns(factors_sql.VOLUME_FACTORS, "volume_ratio_5")
TURNOVER_FEATURES = _select_columns(
    factors_sql.VOLUME_FACTORS, "turnover_ma_5", "turnover_change_1d"
)
ROLLING_STD = _select_columns(
    factors_sql.VOLATILITY_FACTORS, "rolling_std_5", "rolling_std_10"
)
HISTORICAL_VOLATILITY = _select_columns(
    factors_sql.VOLATILITY_FACTORS, "historical_volatility_20"
)
FUTURE_RETURN = _select_columns(
    factors_sql.targets(SERIES), "label_date", "future_return"
)
LABEL_BINARY = _select_columns(
    factors_sql.targets(SERIES), "label", "rows_after >= 5 AS matured"
)
LABEL_TAIL_TRIM = (
    f"FROM ({SERIES}) SEMI JOIN ({factors_sql.FORWARD_LABELS}) USING (row_id)"
)

DROP_INCOMPLETE_FEATURES = f"{dataset_sql.WITH_DATASET} FROM complete"
DATASET_SCALE = dataset_sql.FACTOR_DATASET
DATASET_EXPORT = f"""
    SELECT code,
        CASE WHEN v.status <> 'ok' THEN 'rejected' WHEN exported = 0 THEN 'empty' ELSE 'exported' END AS status,
        exported AS row_count,
        CASE WHEN v.status <> 'ok' THEN v.status WHEN exported = 0 THEN 'no_complete_labelled_row' END AS reason
    FROM ({dataset_sql.STAGE_ROW_COUNTS}) JOIN ({bars_sql.BARS_VALIDATE}) v USING (code)"""
