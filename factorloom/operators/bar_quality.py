"""Data quality reports for the bar store."""

from datetime import date

from pyspark.sql import DataFrame

from factorloom.functions.dates import date_literal
from factorloom.functions.numbers import double_literal
from factorloom.functions.text import first_match
from factorloom.operators.bars import cast_bars
from factorloom.operators.frames import aggregate, aggregate_date_spans
from factorloom.operators.universe import select_universe
from factorloom.schemas import MEASURES


def classify_freshness(
    master: DataFrame, bars: DataFrame, today: date, max_age_days: int = 7
) -> DataFrame:
    """Classify each code in the master or the store as 'orphan' (not in the master), 'missing', 'stale' or 'fresh'."""
    date_spans = aggregate_date_spans(
        cast_bars(bars), ["code"], "unix_date(date)", "bar_days"
    )
    listed_codes = (
        select_universe(master).selectExpr("code", "true AS listed").distinct()
    )
    status = first_match(
        {
            "orphan": "listed IS NULL",
            "missing": "last_date IS NULL",
            "stale": f"datediff({date_literal(today)}, last_date) > {max_age_days}",
        },
        otherwise="fresh",
    )
    return date_spans.join(listed_codes, "code", "full").selectExpr(
        "code",
        "coalesce(bar_days, 0) AS bar_days",
        "first_date",
        "last_date",
        f"{status} AS status",
    )


def find_duplicate_conflicts(bars: DataFrame) -> DataFrame:
    """Return each duplicated code and date, with the retained row's id and the number of distinct ``variants``."""
    dated_bars = cast_bars(bars).where("date IS NOT NULL")
    variants = aggregate(
        dated_bars,
        ["code", "date", *MEASURES],
        "count(*) AS repeats",
        "min(row_id) AS row_id",
    )
    daily_stats = aggregate(
        variants,
        ["code", "date"],
        "sum(repeats) AS copies",
        "count(*) AS variants",
        "min(row_id) AS kept_row_id",
        "min(close) AS min_close",
        "max(close) AS max_close",
    )
    return daily_stats.where("copies > 1")


def summarize_restatements(
    old_bars: DataFrame, new_bars: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Count the added, dropped, shared and restated (changed close) days of each code with dated new bars."""
    old_df, new_df = (
        cast_bars(bars.select("row_id", "code", "date", "close")).selectExpr(
            "*", f"{is_new} AS is_new"
        )
        for bars, is_new in ((old_bars, False), (new_bars, True))
    )
    close_diff = "abs(min_by(close, row_id) FILTER (WHERE is_new) - min_by(close, row_id) FILTER (WHERE NOT is_new))"
    daily_diffs = aggregate(
        old_df.unionByName(new_df).where("date IS NOT NULL"),
        ["code", "date"],
        "bool_or(NOT is_new) AS in_old",
        "bool_or(is_new) AS in_new",
        f"{close_diff} > {double_literal(tolerance)} AS restated",
    )
    counts = aggregate(
        daily_diffs,
        ["code"],
        "count_if(NOT in_old) AS new_days",
        "count_if(NOT in_new) AS dropped_days",
        "count_if(in_old AND in_new) AS shared_days",
        "count_if(restated) AS restated_days",
        "min(date) FILTER (WHERE restated) AS first_restated",
        "max(date) FILTER (WHERE restated) AS last_restated",
    )
    return counts.where("new_days + shared_days > 0")
