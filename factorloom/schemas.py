"""Column names and table schemas shared by all pipeline stages."""

MASTER_KEY = ("provider", "version_date")
MASTER_COLUMNS = ("code", "name", "exchange", "list_date")

PRICES = ("open", "high", "low", "close")
MEASURES = (
    *PRICES,
    "volume",
    "amount",
    "amplitude",
    "pct_change",
    "change",
    "turnover",
)
BAR_COLUMNS = ("code", "date", *MEASURES)

# Feature columns of the dataset, grouped by family and listed in export order.
FEATURE_FAMILIES = {
    "technical": ("macd", "macd_signal", "macd_hist", "rsi"),
    "price": ("return_1d", "return_5d", "return_10d", "momentum_5d", "momentum_10d"),
    "volume": (
        "volume_change_1d",
        "volume_change_5d",
        "volume_ma_5",
        "volume_ma_10",
        "volume_ratio_5",
        "turnover_ma_5",
        "turnover_change_1d",
    ),
    "volatility": (
        "rolling_std_5",
        "rolling_std_10",
        "historical_volatility_20",
        "atr_14",
    ),
}
FEATURES = tuple(name for family in FEATURE_FAMILIES.values() for name in family)
TARGETS = ("future_return", "label")
DATASET_COLUMNS = ("date", "code", *FEATURES, *TARGETS)

RAW_FIELDS = tuple(f"raw_{name}" for name in ("date", *MEASURES))

# DDL schemas of the input tables. The first column of each table increases in ingestion order.
TABLE_SCHEMAS = {
    "listing_pages": (
        "page_id bigint, crawl_id bigint, page_no int, page_size int, fetched_at timestamp, body string"
    ),
    "code_names": "row_id bigint, code string, name string",
    "exchange_listings": "row_id bigint, venue string, payload string",
    "securities": (
        "row_id bigint, provider string, version_date date, "
        "code string, name string, exchange string, list_date string"
    ),
    "bar_fetches": (
        "fetch_id bigint, symbol string, fetched_at timestamp, elapsed_ms int, "
        "headers array<string>, error_text string"
    ),
    "raw_bars": (
        "row_id bigint, fetch_id bigint, symbol string, fetched_at timestamp, "
        + ", ".join(f"{name} string" for name in RAW_FIELDS)
    ),
    "daily_bars": (
        "row_id bigint, code string, date string, "
        + ", ".join(f"{name} double" for name in MEASURES)
    ),
    "refresh_audits": "audit_id bigint, body string",
    "snapshot_manifests": "manifest_id bigint, snapshot_name string, body string",
    "adjust_factors": "row_id bigint, code string, ex_date date, ratio double",
    "industry_members": "row_id bigint, code string, industry string, effective_date date",
    "trade_calendar": "cal_date date, is_open boolean",
}
