"""Factors with a fixed lookback, defined as window expressions over the series.

Spark recomputes a sliding-frame aggregate for every row. For short windows it is more than twice as fast
to fetch each previous value once with ``lag`` and leave the arithmetic to generated code, where nulls
propagate automatically. Factors that are computed together share these lag columns.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from factorloom.functions.numbers import double_literal, finite_or_null, relative_change
from factorloom.functions.windows import earlier, last_non_null, rolling_agg
from factorloom.operators.frames import (
    forbid_columns,
    quoted,
    require_columns,
    require_positive,
)

TRADING_DAYS_PER_YEAR = 252

# Longer averages and standard deviations use a window frame, since one column per lag would make the rows too wide.
_MAX_LAG_SPAN = 30

# Volatility factors forward-fill a missing close, which gives that bar a return of 0.
_BRIDGED_RETURN = "_bridged_return"


@dataclass(frozen=True)
class FactorSpec:
    """A factor column ``name``, computed by ``sql`` from column ``value`` and its ``lags`` (see :func:`lag_column_name`)."""

    name: str
    value: str
    lags: Sequence[int]
    sql: str

    @property
    def source(self) -> str:
        """The input column that the factor reads."""
        return "close" if self.value == _BRIDGED_RETURN else self.value

    @property
    def look_back(self) -> int:
        """The number of preceding bars required. Factors computed from one-bar returns need one extra."""
        return max(self.lags, default=0) + (self.value == _BRIDGED_RETURN)


def lag_column_name(column: str, bars: int) -> str:
    """Return the name of the temporary column that holds ``column`` lagged by ``bars`` bars."""
    return f"_{column}_{bars}_ago"


def pct_change(measure: str, bars: int) -> FactorSpec:
    """Define the relative change of a measure over ``bars`` bars; null rather than infinite if the base is zero."""
    require_positive(bars=bars)
    return FactorSpec(
        f"{measure}_change_{bars}d",
        measure,
        [bars],
        relative_change(measure, lag_column_name(measure, bars)),
    )


def price_return(bars: int) -> FactorSpec:
    """Define the relative change of the close over ``bars`` bars."""
    return replace(pct_change("close", bars), name=f"return_{bars}d")


def momentum(bars: int) -> FactorSpec:
    """Define the difference between the close and the close ``bars`` bars earlier."""
    require_positive(bars=bars)
    return FactorSpec(
        f"momentum_{bars}d",
        "close",
        [bars],
        f"close - {lag_column_name('close', bars)}",
    )


def moving_average(measure: str, bars: int, name: str | None = None) -> FactorSpec:
    """Define the simple moving average of a measure over the last ``bars`` bars."""
    require_positive(bars=bars)
    lags = range(bars - 1, 0, -1)
    if bars > _MAX_LAG_SPAN:
        mean_sql = rolling_agg("avg", measure, bars)
    else:
        mean_sql = f"({' + '.join(['0D', *(lag_column_name(measure, lag) for lag in lags), measure])}) / {bars}"
    return FactorSpec(name or f"{measure}_ma_{bars}", measure, lags, mean_sql)


def ratio_to_average(measure: str, bars: int) -> FactorSpec:
    """Define the ratio of a measure to its moving average."""
    average = moving_average(measure, bars)
    return replace(
        average,
        name=f"{measure}_ratio_{bars}",
        sql=f"try_divide({measure}, {average.sql})",
    )


def return_stddev(bars: int) -> FactorSpec:
    """Define the sample standard deviation of the last ``bars`` one-bar returns."""
    if bars < 2:
        raise ValueError(f"a deviation needs at least 2 bars, not {bars}")
    lags = range(1, bars)
    if bars > _MAX_LAG_SPAN:
        stddev_sql = rolling_agg("stddev_samp", _BRIDGED_RETURN, bars)
    else:
        # Shifting by the latest return avoids catastrophic cancellation and gives exactly 0 for constant returns.
        offsets = [
            f"({lag_column_name(_BRIDGED_RETURN, lag)} - {_BRIDGED_RETURN})"
            for lag in lags
        ]
        sum_of_squares = " + ".join(f"{offset} * {offset}" for offset in offsets)
        stddev_sql = f"sqrt(({sum_of_squares} - pow({' + '.join(offsets)}, 2) / {bars}) / {bars - 1})"
    return FactorSpec(f"rolling_std_{bars}", _BRIDGED_RETURN, lags, stddev_sql)


def annualized_volatility(bars: int) -> FactorSpec:
    """Define :func:`return_stddev` annualized over a year of trading days."""
    daily_stddev = return_stddev(bars)
    annualized_sql = (
        f"{daily_stddev.sql} * {double_literal(math.sqrt(TRADING_DAYS_PER_YEAR))}"
    )
    return replace(
        daily_stddev, name=f"historical_volatility_{bars}", sql=annualized_sql
    )


RETURNS = (price_return(1), price_return(5), price_return(10))
MOMENTUM = (momentum(5), momentum(10))
VOLUME_CHANGES = (pct_change("volume", 1), pct_change("volume", 5))
VOLUME_AVERAGES = (moving_average("volume", 5), moving_average("volume", 10))
VOLUME_RATIOS = (ratio_to_average("volume", 5),)
TURNOVER_FACTORS = (moving_average("turnover", 5), pct_change("turnover", 1))
RETURN_STDDEVS = (return_stddev(5), return_stddev(10))
ANNUALIZED_VOLATILITY = (annualized_volatility(20),)
CLOSE_AVERAGES = (
    moving_average("close", 5, "ma_5"),
    moving_average("close", 10, "ma_10"),
)

PRICE_FACTORS = (*RETURNS, *MOMENTUM)
VOLUME_FACTORS = (*VOLUME_CHANGES, *VOLUME_AVERAGES, *VOLUME_RATIOS, *TURNOVER_FACTORS)
VOLATILITY_FACTORS = (*RETURN_STDDEVS, *ANNUALIZED_VOLATILITY)
DATASET_FACTORS = (*PRICE_FACTORS, *VOLUME_FACTORS, *VOLATILITY_FACTORS)


def add_factors(series: DataFrame, factors: Sequence[FactorSpec]) -> DataFrame:
    """Append the factor columns to a series, preserving all its rows and columns. No factor looks ahead."""
    require_columns(
        series,
        ["code", "date", *(factor.source for factor in factors)],
        "computing factors",
    )
    forbid_columns(series, (factor.name for factor in factors), "computing factors")
    input_columns = list(map(quoted, series.columns))
    if any(factor.value == _BRIDGED_RETURN for factor in factors):
        filled_return_sql = relative_change(
            last_non_null("close"), last_non_null("close", before=True)
        )
        series = series.selectExpr("*", f"{filled_return_sql} AS {_BRIDGED_RETURN}")
    lags = sorted({(factor.value, lag) for factor in factors for lag in factor.lags})
    lagged_df = series.selectExpr(
        "*",
        *[
            f"{earlier(column, lag)} AS {lag_column_name(column, lag)}"
            for column, lag in lags
        ],
    )
    return lagged_df.selectExpr(
        *input_columns,
        *[f"{finite_or_null(factor.sql)} AS {factor.name}" for factor in factors],
    )
