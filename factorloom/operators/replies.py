"""Parse the provider's raw text responses into typed bars."""

from pyspark.sql import DataFrame

from factorloom.functions.codes import pad_code
from factorloom.functions.dates import format_iso_date, parse_date_lenient
from factorloom.functions.numbers import parse_number
from factorloom.functions.text import first_match
from factorloom.operators.bars import BAR_RULES
from factorloom.operators.frames import first_per_key, quoted, require_columns
from factorloom.schemas import MEASURES

# Maps each column name to the provider's column header.
RESPONSE_HEADERS = {
    "date": "日期",
    "open": "开盘",
    "high": "最高",
    "low": "最低",
    "close": "收盘",
    "volume": "成交量",
    "amount": "成交额",
    "amplitude": "振幅",
    "pct_change": "涨跌幅",
    "change": "涨跌额",
    "turnover": "换手率",
}


def _raw_field_sql(df: DataFrame, name: str) -> str:
    """Return SQL that reads a field as a string from ``raw_<name>`` or the provider's header, or null if absent."""
    matching_cols = [
        column
        for column in (f"raw_{name}", RESPONSE_HEADERS[name])
        if column in df.columns
    ]
    return f"CAST({quoted(matching_cols[0]) if matching_cols else 'NULL'} AS STRING)"


def add_bar_keys(raw_bars: DataFrame) -> DataFrame:
    """Add the padded ``code`` and the ``date`` (null if unparseable) to batch or streaming response rows."""
    require_columns(raw_bars, ["symbol"], "typing replies")
    return raw_bars.selectExpr(
        "*",
        f"{pad_code('symbol')} AS code",
        f"{parse_date_lenient(_raw_field_sql(raw_bars, 'date'))} AS date",
    )


def add_measures(raw_bars: DataFrame) -> DataFrame:
    """Add the ten measure columns, null if unparseable or missing.

    This is the expensive part of parsing, so it is best run after filtering and deduplication.
    """
    return raw_bars.selectExpr(
        "*",
        *[
            f"{parse_number(_raw_field_sql(raw_bars, name))} AS {name}"
            for name in MEASURES
        ],
    )


def deduplicate_responses(raw_bars: DataFrame) -> DataFrame:
    """Deduplicate response rows by ``row_id`` if that column exists, otherwise by all columns."""
    return (
        first_per_key(raw_bars, ["row_id"], "row_id")
        if "row_id" in raw_bars.columns
        else raw_bars.distinct()
    )


def parse_responses(raw_bars: DataFrame) -> DataFrame:
    """Deduplicate response rows and add the parsed code, date and measures. Only duplicates are dropped."""
    return add_measures(add_bar_keys(deduplicate_responses(raw_bars)))


def to_store_schema(parsed_bars: DataFrame) -> DataFrame:
    """Project parsed response rows to the bar store schema, with the date as an ISO string."""
    return parsed_bars.selectExpr(
        "row_id", "fetch_id", "code", f"{format_iso_date('date')} AS date", *MEASURES
    )


def add_rejection_reason(parsed_bars: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation rule that a parsed row fails, or null if the row is valid."""
    bad_number_sql = " OR ".join(
        f"({name} IS NULL AND {_raw_field_sql(parsed_bars, name)} IS NOT NULL)"
        for name in MEASURES
    )
    reason_sql = first_match(
        {"bad_date": "date IS NULL", "bad_number": bad_number_sql, **BAR_RULES}
    )
    return parsed_bars.selectExpr("*", f"{reason_sql} AS reason")
