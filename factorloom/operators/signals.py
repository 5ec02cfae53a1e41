"""Detect indicator signals and report their forward returns."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from factorloom.functions.numbers import to_fixed_point
from factorloom.functions.text import first_match
from factorloom.functions.windows import ROW_INDEX, earlier
from factorloom.operators.indicators import add_indicators, macd, rsi
from factorloom.operators.labels import DEFAULT_LABELS, LabelRule
from factorloom.operators.series import Step

# Compute this lag in the indicator pass; a window applied afterwards would shuffle every bar again.
_PREVIOUS_HISTOGRAM_STEP = Step(
    "finding crossovers",
    lambda batch: batch.assign(["hist_before"], [batch.previous("macd_hist")]),
    reads=["macd_hist"],
    adds={"hist_before": DoubleType()},
)


def find_macd_crossovers(
    series: DataFrame, labels: LabelRule = DEFAULT_LABELS
) -> DataFrame:
    """Return dated bars where MACD crosses its signal line, with RSI, forward return and bars since the last cross."""
    bars = series.selectExpr(
        "code",
        "date",
        "close",
        f"{ROW_INDEX} AS position",
        f"{labels.future_return} AS future_return",
    )
    hist = to_fixed_point("macd_hist")
    prev_hist = to_fixed_point("hist_before")
    direction_sql = first_match(
        {
            "up": f"{hist} > 0 AND {prev_hist} <= 0",
            "down": f"{hist} < 0 AND {prev_hist} >= 0",
        }
    )
    with_direction = add_indicators(
        bars, [macd(), rsi()], _PREVIOUS_HISTOGRAM_STEP
    ).selectExpr("*", f"{direction_sql} AS direction")
    return with_direction.where(
        "direction IS NOT NULL AND date IS NOT NULL"
    ).selectExpr(
        "code",
        "date",
        "direction",
        "rsi",
        "future_return",
        f"position - {earlier('position')} AS bars_since",
    )
