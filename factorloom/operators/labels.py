"""Prediction targets: forward returns of the close and the binary labels derived from them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from factorloom.functions.numbers import double_literal, relative_change
from factorloom.functions.windows import later
from factorloom.operators.frames import aggregate, forbid_columns, require_columns
from factorloom.schemas import TARGETS


@dataclass(frozen=True)
class LabelRule:
    """A bar is labelled 1 if the close gains at least ``threshold`` over the next ``horizon`` bars."""

    horizon: int = 5
    threshold: float = 0.02

    @property
    def future_return(self) -> str:
        return relative_change(later("close", self.horizon), "close")

    @property
    def label_date(self) -> str:
        """SQL for the date on which the label becomes known."""
        return later("date", self.horizon)

    @property
    def matured(self) -> str:
        """SQL for whether the bar at the horizon exists, regardless of its values. Always false if ``horizon <= 0``."""
        return (
            f"{later('code', self.horizon)} IS NOT NULL"
            if self.horizon > 0
            else "false"
        )

    def label(self, future_return: str = "future_return") -> str:
        """Return SQL for the binary label. A null return is labelled 0."""
        return f"if({future_return} >= {double_literal(self.threshold)}, 1L, 0L)"


DEFAULT_LABELS = LabelRule()


def add_targets(series: DataFrame, rule: LabelRule = DEFAULT_LABELS) -> DataFrame:
    """Append ``future_return``, ``label_date``, ``matured`` and ``label`` to every row."""
    require_columns(series, ("code", "date", "close"), "labelling")
    forbid_columns(series, (*TARGETS, "label_date", "matured"), "labelling")
    return series.selectExpr(
        "*",
        f"{rule.future_return} AS future_return",
        f"{rule.label_date} AS label_date",
        f"{rule.matured} AS matured",
    ).selectExpr("*", f"{rule.label()} AS label")


def add_labels(series: DataFrame, rule: LabelRule = DEFAULT_LABELS) -> DataFrame:
    """Append ``future_return`` and ``label``, dropping each series' trailing rows whose labels have not matured."""
    return add_targets(series, rule).where("matured").drop("label_date", "matured")


def compute_label_balance(
    series: DataFrame,
    horizons: Sequence[int] = (1, 5, 10, 20),
    thresholds: Sequence[float] = (0.02, 0.03),
) -> DataFrame:
    """Compute class balance and mean return per horizon, threshold and year in one pass over the series."""
    rules = [LabelRule(horizon) for horizon in horizons]
    outcomes_sql = ", ".join(
        f"struct({rule.horizon} AS horizon, {rule.future_return} AS future_return, {rule.matured} AS matured)"
        for rule in rules
    )
    matured = (
        series.selectExpr("year(date) AS year", f"array({outcomes_sql}) AS outcomes")
        .selectExpr("year", "inline(outcomes)")
        .where("matured")
    )
    positives_sql = ", ".join(
        f"struct({double_literal(threshold)} AS threshold, sum({LabelRule(threshold=threshold).label()}) AS positives)"
        for threshold in thresholds
    )
    yearly_stats = aggregate(
        matured,
        ["horizon", "year"],
        "count(*) AS row_count",
        "count_if(future_return IS NULL) AS null_returns",
        "avg(future_return) AS mean_return",
        f"array({positives_sql}) AS levels",
    )
    return yearly_stats.selectExpr("*", "inline(levels)").selectExpr(
        "horizon",
        "threshold",
        "year",
        "row_count",
        "null_returns",
        "positives",
        "positives / row_count AS positive_rate",
        "mean_return",
    )
