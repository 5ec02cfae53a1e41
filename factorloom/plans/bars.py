"""Queries that validate, clean and transform the stored daily bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators.bar_quality import (
    find_duplicate_conflicts,
    classify_freshness,
)
from factorloom.operators.bars import (
    get_accepted_series,
    clean_bars,
    rejected_codes,
    find_rule_violations,
    validate_bars,
)
from factorloom.operators.corporate_actions import (
    forward_adjust,
    find_price_breaks,
    find_price_recoveries,
)
from factorloom.operators.suspensions import (
    join_actions_to_suspensions,
    build_attribute_periods,
    find_concurrent_halts,
    join_suspensions_to_periods,
)
from factorloom.operators.trading_days import (
    align_to_calendar,
    find_calendar_gaps,
    resample,
)
from factorloom.plans.inputs import (
    AS_OF,
    read_current_master,
    load_daily_bars,
    read_stored_bars,
    table,
)
from factorloom.schemas import PRICES
from factorloom.sources.lake import Lake
from factorloom.sources.tables import TableReader


def bars_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List every bar that violates a price or volume rule."""
    return find_rule_violations(read_stored_bars(spark, folder))


def bars_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject each symbol, reporting its first violated rule and sample rows."""
    return validate_bars(read_stored_bars(spark, folder))


def bars_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Cast, deduplicate, validate and number the bars, and write the rejected symbols to an audit table."""
    bars = TableReader(spark, folder).as_stored("daily_bars")
    cleaned = clean_bars(bars)
    Lake.scratch(spark).audits("rejected_codes").write(rejected_codes(bars))
    return cleaned


def store_freshness(spark: SparkSession, folder: str, today: date = AS_OF) -> DataFrame:
    """Find symbols whose bars are missing, stale or no longer in the master."""
    return classify_freshness(
        read_current_master(spark, folder).rows, read_stored_bars(spark, folder), today
    )


def bars_duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report the duplicate bars that deduplication drops, and whether their values conflict."""
    return find_duplicate_conflicts(read_stored_bars(spark, folder))


def bars_price_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find close price moves that contradict the reported change, and flag those explained by a corporate action."""
    return find_price_breaks(
        load_daily_bars(spark, folder, "close", "change"),
        table(spark, folder, "adjust_factors"),
    )


def bars_forward_adjust(
    spark: SparkSession, folder: str, today: date = AS_OF
) -> DataFrame:
    """Adjust historical prices for dividends and splits so they are comparable with current prices."""
    return forward_adjust(
        load_daily_bars(spark, folder, *PRICES),
        table(spark, folder, "adjust_factors"),
        today,
    )


def ex_date_recoveries(
    spark: SparkSession, folder: str, today: date = AS_OF
) -> DataFrame:
    """Find when the close recovered to its pre-ex-date level after each dividend or split of an accepted symbol."""
    accepted_bars = get_accepted_series(read_stored_bars(spark, folder)).where(
        "date IS NOT NULL"
    )
    return find_price_recoveries(
        accepted_bars, table(spark, folder, "adjust_factors"), today
    )


def bars_calendar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the runs of missing trading days within each symbol's history."""
    return find_calendar_gaps(
        load_daily_bars(spark, folder), table(spark, folder, "trade_calendar")
    )


def suspension_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Join each suspension to the master and industry periods it overlaps, and count the trading days per overlap."""
    periods = build_attribute_periods(
        table(spark, folder, "securities"), table(spark, folder, "industry_members")
    )
    return join_suspensions_to_periods(
        bars_calendar_gaps(spark, folder),
        periods,
        table(spark, folder, "trade_calendar"),
    )


def actions_in_suspensions(spark: SparkSession, folder: str) -> DataFrame:
    """Match each dividend or split to the suspension during which it took effect, if any."""
    return join_actions_to_suspensions(
        bars_calendar_gaps(spark, folder), table(spark, folder, "adjust_factors")
    )


def industry_halts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the periods in which at least two members of an industry were suspended concurrently."""
    members = table(spark, folder, "industry_members")
    calendar = table(spark, folder, "trade_calendar")
    return find_concurrent_halts(bars_calendar_gaps(spark, folder), members, calendar)


def bars_calendar_align(spark: SparkSession, folder: str) -> DataFrame:
    """Align every symbol to the trading calendar, forward-filling the close during suspensions."""
    return align_to_calendar(
        load_daily_bars(spark, folder, "close", "volume"),
        table(spark, folder, "trade_calendar"),
    )


def bars_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return resample(
        load_daily_bars(spark, folder, *PRICES, "volume", "amount", "turnover")
    )
