"""Operators for analyzing trading suspensions. A suspension is a row returned by ``find_calendar_gaps``."""

from pyspark.sql import DataFrame

from factorloom.operators.frames import aggregate
from factorloom.operators.industries import build_industry_periods
from factorloom.operators.intervals import OVERLAP_COLUMNS, Span, overlap_join
from factorloom.operators.master_history import (
    deduplicate_master_entries,
    build_validity_periods,
)
from factorloom.operators.timelines import Timeline
from factorloom.operators.trading_days import add_trading_day_count
from factorloom.schemas import MASTER_KEY
from factorloom.workspace import materialize

SUSPENSION_SPAN = Span("gap_start", "gap_end", closed=True)
HALT_SPAN = Span("halt_start", "halt_end", closed=True)
VALIDITY_SPAN = Span("valid_from", "valid_to")


def build_attribute_periods(masters: DataFrame, members: DataFrame) -> DataFrame:
    """Return the validity periods of each code's name and industry.

    ``value`` holds the name when ``source`` is 'master:<provider>', and the industry when it is 'industry'.
    """
    history = build_validity_periods(
        deduplicate_master_entries(masters), masters.select(*MASTER_KEY).distinct()
    )
    validity_cols = (VALIDITY_SPAN.start, VALIDITY_SPAN.end)
    name_periods = history.selectExpr(
        "code", "concat('master:', provider) AS source", *validity_cols, "name AS value"
    )
    return name_periods.union(
        build_industry_periods(members).selectExpr(
            "code", "'industry'", *validity_cols, "industry"
        )
    )


def join_suspensions_to_periods(
    suspensions: DataFrame, periods: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Join each suspension to the overlapping periods of its code, and count the ``trading_days`` in each overlap."""
    gaps = suspensions.select("code", SUSPENSION_SPAN.start, SUSPENSION_SPAN.end)
    return add_trading_day_count(
        overlap_join(gaps, periods, ["code"], SUSPENSION_SPAN, VALIDITY_SPAN),
        calendar,
        *OVERLAP_COLUMNS,
    )


def join_actions_to_suspensions(
    suspensions: DataFrame, actions: DataFrame
) -> DataFrame:
    """Left join each corporate action to the suspension during which it took effect.

    An action during a suspension first affects prices when trading resumes, not on its ``ex_date``.
    """
    joined = overlap_join(
        actions, suspensions, ["code"], Span.point("ex_date"), SUSPENSION_SPAN, "left"
    ).drop(*OVERLAP_COLUMNS)
    return joined.selectExpr("*", f"{SUSPENSION_SPAN.start} IS NOT NULL AS suspended")


def find_concurrent_halts(
    suspensions: DataFrame, members: DataFrame, calendar: DataFrame, at_least: int = 2
) -> DataFrame:
    """Find the maximal periods in which ``at_least`` or more members of an ``industry`` were suspended every day.

    Industry membership is evaluated as of each day. ``codes`` counts the distinct members suspended at any point in
    the period. During these periods, industry averages are based on fewer symbols and a common cause is likely.
    """
    industry_periods = build_industry_periods(members).where("industry IS NOT NULL")
    gaps = suspensions.select("code", SUSPENSION_SPAN.start, SUSPENSION_SPAN.end)
    overlaps = overlap_join(
        gaps, industry_periods, ["code"], SUSPENSION_SPAN, VALIDITY_SPAN
    ).select("industry", "code", *OVERLAP_COLUMNS)
    industry_gaps = materialize(overlaps.toDF("industry", *gaps.columns), "absences")
    halts = (
        Timeline(industry_gaps, ["industry"], SUSPENSION_SPAN)
        .covered(at_least)
        .toDF("industry", HALT_SPAN.start, HALT_SPAN.end)
    )
    halt_members = overlap_join(
        halts, industry_gaps, ["industry"], HALT_SPAN, SUSPENSION_SPAN
    )
    code_counts = aggregate(
        halt_members, halts.columns, "count(DISTINCT code) AS codes"
    )
    return add_trading_day_count(code_counts, calendar, HALT_SPAN.start, HALT_SPAN.end)
