"""Detect data skew in landed responses before a refresh, using summaries retained longer than the raw rows."""

from datetime import date

from pyspark.sql import DataFrame

from factorloom.functions.dates import date_literal
from factorloom.operators.fetch_log import (
    HOT_KEY_SHARE,
    HOT_KEY_TOLERANCE,
    summarize_symbols,
)
from factorloom.operators.heavy_hitters import (
    capacity_for_tolerance,
    get_frequent_keys,
    merge_summaries,
)
from factorloom.sources.lake import Lake
from factorloom.sources.versions import VersionedTable


def _get_summary_table(lake: Lake) -> VersionedTable:
    return lake.table("landing_summaries", "day")


def record_landing_summary(
    lake: Lake, raw_bars: DataFrame, day: date, tolerance: float = HOT_KEY_TOLERANCE
) -> None:
    """Upsert the symbol frequency summary (a few kilobytes) of the bars that landed on ``day``."""
    _get_summary_table(lake).upsert(
        summarize_symbols(raw_bars, tolerance).selectExpr(
            f"{date_literal(day)} AS day", "*"
        )
    )


def hot_symbols(
    lake: Lake,
    first_day: date,
    last_day: date,
    share: float = HOT_KEY_SHARE,
    tolerance: float = HOT_KEY_TOLERANCE,
) -> DataFrame:
    """Return the codes exceeding ``share`` of the rows landed in a date range, reading only the recorded summaries."""
    daily_summaries = (
        _get_summary_table(lake)
        .read()
        .where(f"day BETWEEN {date_literal(first_day)} AND {date_literal(last_day)}")
    )
    return get_frequent_keys(
        merge_summaries(daily_summaries, capacity_for_tolerance(tolerance)), share
    )
