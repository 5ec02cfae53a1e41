"""Trading calendar operators: detect and fill gaps in daily bars, and resample bars to longer periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.windows import earlier, last_non_null, later
from factorloom.operators.frames import aggregate, quoted

PERIOD_UNITS = {"1w": "week", "1mo": "month", "1q": "quarter", "1y": "year"}


def _get_trading_sessions(calendar: DataFrame) -> DataFrame:
    """Return each trading day with its session number and the previous and next trading days.

    With one row per day, the result is small enough to broadcast.
    """
    trading_days = calendar.where("is_open").selectExpr("cal_date AS date").distinct()
    sessions = trading_days.selectExpr(
        "date",
        "row_number() OVER (ORDER BY date) AS session",
        "lag(date) OVER (ORDER BY date) AS day_before",
        "lead(date) OVER (ORDER BY date) AS day_after",
    )
    return F.broadcast(sessions)


def filter_trading_days(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep only the bars that fall on a trading day."""
    return bars.join(_get_trading_sessions(calendar), "date", "left_semi")


def find_calendar_gaps(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find each run of missing trading days between two trading days on which a code has a bar."""
    gaps = bars.join(_get_trading_sessions(calendar), "date").selectExpr(
        "code",
        f"{earlier('day_after')} AS gap_start",
        "day_before AS gap_end",
        f"CAST(session - {earlier('session')} - 1 AS BIGINT) AS missing_days",
    )
    return gaps.where("missing_days > 0")


def add_trading_day_count(
    df: DataFrame, calendar: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Add ``trading_days``, the number of trading days from ``start_col`` to ``end_col`` inclusive.

    A null end counts through the end of the calendar. The count is the difference of two cumulative counts, so its
    cost does not depend on the length of the range. Dates missing from the calendar are treated as non-trading days.
    """
    sessions = _get_trading_sessions(calendar)
    explode_days_expr = (
        "explode(sequence(date, coalesce(date_sub(day_after, 1), date))) AS day"
    )
    cumulative_counts = F.broadcast(
        sessions.selectExpr(explode_days_expr, "bigint(session) AS so_far")
    )
    with_counts = df.withColumn(
        "_final", aggregate(calendar.where("is_open"), [], "max(cal_date)").scalar()
    )
    for date_expr, count_col in (
        (f"date_sub({quoted(start_col)}, 1)", "_before"),
        (quoted(end_col), "_through"),
    ):
        with_counts = with_counts.join(
            cumulative_counts.toDF("_day", count_col),
            F.expr(f"least({date_expr}, _final) = _day"),
            "left",
        ).drop("_day")
    trading_days_expr = (
        "greatest(coalesce(_through, 0) - coalesce(_before, 0), 0) AS trading_days"
    )
    return with_counts.selectExpr(*map(quoted, df.columns), trading_days_expr)


def align_to_calendar(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per code and trading day in its history, filling gaps with the last close and zero volume.

    Each bar is exploded over the sessions before the next bar, which avoids a cross join of all codes and dates.
    """
    sessions = _get_trading_sessions(calendar)
    spans = bars.join(sessions, "date").selectExpr(
        "code",
        "volume",
        "session AS first_session",
        f"coalesce({later('session')} - 1, session) AS last_session",
        f"{last_non_null('close')} AS known_close",
        f"{last_non_null('if(close IS NULL, NULL, date)')} AS close_date",
    )
    exploded = spans.selectExpr(
        "*", "explode(sequence(first_session, last_session)) AS session"
    )
    return exploded.join(sessions, "session").selectExpr(
        "code",
        "date",
        "session = first_session AS has_bar",
        "known_close AS close",
        "close_date",
        "if(session = first_session, volume, 0D) AS volume",
    )


def resample(bars: DataFrame, frequencies: Sequence[str] = ("1w", "1mo")) -> DataFrame:
    """Aggregate each code's daily bars by week (starting Monday), month, quarter or year. Nulls are ignored."""
    period_structs = ", ".join(
        f"struct('{frequency}' AS frequency, trunc(date, '{PERIOD_UNITS[frequency]}') AS period_start)"
        for frequency in frequencies
    )
    # Deduplication spreads a code's rows across partitions, so repartition once, before exploding by frequency.
    return aggregate(
        bars.repartition("code").selectExpr("*", f"inline(array({period_structs}))"),
        ["frequency", "code", "period_start"],
        "max(date) AS last_date",
        "count(*) AS bar_days",
        "min_by(open, date) FILTER (WHERE open IS NOT NULL) AS open",
        "max(high) AS high",
        "min(low) AS low",
        "max_by(close, date) FILTER (WHERE close IS NOT NULL) AS close",
        *[f"sum({name}) AS {name}" for name in ("volume", "amount", "turnover")],
    )
