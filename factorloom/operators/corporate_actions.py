"""Dividend and split adjustments. A code has at most one action per day, so its actions fit in one small array."""

from datetime import date

from pyspark.sql import DataFrame

from factorloom.functions.dates import date_literal
from factorloom.functions.numbers import double_literal, finite_or_null
from factorloom.functions.windows import earlier
from factorloom.operators.frames import aggregate
from factorloom.operators.level_join import LevelTarget, first_reaching_join
from factorloom.schemas import PRICES
from factorloom.workspace import materialize

# Adjustment introduces rounding error, so a price counts as recovered within this relative tolerance.
_ROUNDING_TOLERANCE = 1e-12


def get_effective_actions(actions: DataFrame, today: date) -> DataFrame:
    """Return the ``ratio`` from the latest correction of each action in effect by ``today``, if it is positive."""
    effective_actions = actions.where(f"ex_date <= {date_literal(today)}")
    latest_ratios = aggregate(
        effective_actions,
        ["code", "ex_date"],
        f"{finite_or_null('max_by(ratio, row_id)')} AS ratio",
    )
    return latest_ratios.where("ratio > 0")


def add_adjustment_factor(
    bars: DataFrame, actions: DataFrame, today: date
) -> DataFrame:
    """Add each dated bar's ``factor``, the product of the ratios of all later actions.

    Uses the latest correction of each action, and only if its ratio is positive and it has taken effect.
    """
    actions_by_code = aggregate(
        get_effective_actions(actions, today),
        ["code"],
        "sort_array(collect_list(struct(ex_date, ratio))) AS actions",
    )
    factor_expr = "aggregate(actions, 1D, (factor, action) -> if(action.ex_date > date, factor * action.ratio, factor))"
    return bars.join(actions_by_code, "code", "left").selectExpr(
        "* EXCEPT (actions)", f"coalesce({factor_expr}, 1D) AS factor"
    )


def forward_adjust(bars: DataFrame, actions: DataFrame, today: date) -> DataFrame:
    """Multiply each dated bar's prices by the factor from :func:`add_adjustment_factor`."""
    adjusted_prices = [f"{price} * factor AS {price}" for price in PRICES]
    return add_adjustment_factor(bars, actions, today).selectExpr(
        "code", "date", "factor", *adjusted_prices
    )


def find_price_breaks(
    bars: DataFrame, actions: DataFrame, tolerance: float = 0.015
) -> DataFrame:
    """Return the dated bars whose close-to-close move differs from the reported ``change`` by more than ``tolerance``.

    The default tolerance allows for rounding to cents. ``explained`` is true if any action took effect since the
    previous bar.
    """
    lagged = bars.selectExpr(
        "*",
        f"{earlier('date')} AS previous_date",
        f"{earlier('close')} AS previous_close",
    )
    breaks = lagged.selectExpr(
        "code",
        "date",
        "previous_date",
        "previous_close",
        "close",
        "close - previous_close - change AS gap",
    ).where(f"abs(gap) > {double_literal(tolerance)}")
    ex_dates = aggregate(actions, ["code"], "collect_set(ex_date) AS ex_dates")
    explained_expr = (
        "coalesce(exists(ex_dates, day -> day > previous_date AND day <= date), false)"
    )
    return breaks.join(ex_dates, "code", "left").selectExpr(
        *breaks.columns, f"{explained_expr} AS explained"
    )


def find_price_recoveries(
    bars: DataFrame, actions: DataFrame, today: date
) -> DataFrame:
    """For each effective action, find when the dated bars first recover to ``old_close`` and the worst return until then.

    ``old_close`` is the last close before the ``ex_date``; actions without one are omitted. Prices are adjusted for
    all other actions, so a later split does not hide a recovery. ``bars_waited`` counts the bars from the ``ex_date``
    that stayed below that level, and ``recovered_date`` is null if the price never recovered.
    """
    adjusted = add_adjustment_factor(bars, actions, today).selectExpr(
        "code", "date", "close * factor AS close"
    )
    closes = materialize(adjusted, "adjusted-closes")
    events = get_effective_actions(actions, today).withColumnRenamed("ex_date", "date")
    prior_close_expr = (
        "last(close, true) OVER (PARTITION BY code ORDER BY date, ratio NULLS LAST)"
    )
    timeline = closes.unionByName(events, allowMissingColumns=True)
    prior_closes = timeline.selectExpr(
        "code", "date AS ex_date", "ratio", f"{prior_close_expr} / ratio AS old_close"
    )
    probes = prior_closes.where("old_close > 0").selectExpr(
        "*", f"old_close * {double_literal(1 - _ROUNDING_TOLERANCE)} AS level"
    )
    return first_reaching_join(
        probes, closes, LevelTarget("level", "ex_date")
    ).selectExpr(
        *prior_closes.columns,
        "reached_date AS recovered_date",
        "bars_waited",
        "worst_value / old_close - 1 AS worst_return",
    )
