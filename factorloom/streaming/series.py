"""Streaming jobs over daily bars, which may arrive out of order.

A code's new bars usually follow all of its existing ones, and are computed incrementally from a stored
tail of a few rows. A late bar invalidates everything after it, so only that code is recomputed from its
full history, reading just the bucket that contains it. A replayed batch is treated as late data and
produces the same result.
"""

from pyspark.sql import DataFrame

from factorloom.functions.windows import later, over_series
from factorloom.operators.bars import get_dated_bars
from factorloom.operators.frames import (
    aggregate,
    assign,
    first_per_key,
    require_positive,
)
from factorloom.operators.indicators import (
    DATASET_INDICATORS,
    add_indicators,
    add_state_columns,
)
from factorloom.operators.labels import DEFAULT_LABELS, LabelRule, add_targets
from factorloom.operators.series import filtering
from factorloom.schemas import TARGETS
from factorloom.sources.lake import Lake
from factorloom.sources.versions import VersionedTable
from factorloom.streaming.runner import StreamJob


def _history_table(lake: Lake, name: str) -> VersionedTable:
    """Return a stream's bar history table, deduplicated to the lowest ``row_id`` per code and date in any arrival order."""
    return lake.history(f"streams/{name}", "code", "date", precedence="row_id")


def _earliest_changed_dates(new_bars: DataFrame) -> DataFrame:
    return aggregate(new_bars, ["code"], "min(date) AS changed_from")


def _with_affected_history(
    new_bars: DataFrame, tail_table: VersionedTable, history_table: VersionedTable
) -> DataFrame:
    """Return ``new_bars``, which must already be in ``history_table``, plus the history needed to recompute their codes."""
    if not tail_table.exists():
        return new_bars
    affected_tails = tail_table.read().join(_earliest_changed_dates(new_bars), "code")
    late_codes = affected_tails.where("date >= changed_from").select("code").distinct()
    with_tails = new_bars.unionByName(
        affected_tails.drop("changed_from"), allowMissingColumns=True
    )
    if late_codes.isEmpty():
        return with_tails
    return with_tails.join(late_codes, "code", "left_anti").unionByName(
        history_table.read(late_codes), allowMissingColumns=True
    )


def latest_indicators(bars: DataFrame, lake: Lake) -> StreamJob:
    """Maintain each code's latest bar with its MACD, RSI and average true range. That row also serves as the code's tail."""
    history_table = _history_table(lake, "indicator_bars")
    latest_table = lake.table("streams/latest_indicators", "code")
    output_columns = [
        name for indicator in DATASET_INDICATORS for name in indicator.outputs
    ]

    def update_indicators(batch: DataFrame) -> None:
        new_bars = history_table.upsert(get_dated_bars(batch)).selectExpr(
            "*", "1L AS bar_days"
        )
        series = add_state_columns(
            _with_affected_history(new_bars, latest_table, history_table).drop(
                *output_columns
            )
        )
        window_exprs = {
            "bar_days": over_series("sum(coalesce(bar_days, 1))"),
            "newest": f"{later('date')} IS NULL",
        }
        latest_table.upsert(
            add_indicators(
                assign(series, window_exprs), DATASET_INDICATORS, filtering("newest")
            ).drop("newest")
        )

    return StreamJob(
        bars.select("row_id", "code", "date", "high", "low", "close"),
        update_indicators,
        latest_table,
    )


def matured_labels(
    bars: DataFrame, lake: Lake, rule: LabelRule = DEFAULT_LABELS
) -> StreamJob:
    """Label each bar once the bar at its horizon has arrived, and recompute labels affected by late bars."""
    require_positive(horizon=rule.horizon)
    history_table = _history_table(lake, "label_bars")
    unlabelled_table = lake.table("streams/unlabelled_bars", "code")
    labels_table = lake.table("streams/matured_labels", "code", "date")

    def update_labels(batch: DataFrame) -> None:
        new_bars = history_table.upsert(get_dated_bars(batch))
        series = _with_affected_history(new_bars, unlabelled_table, history_table)
        affected = (
            add_targets(series, rule)
            .join(_earliest_changed_dates(new_bars), "code")
            .where("label_date >= changed_from")
        )
        labels_table.upsert(affected.select("code", "date", "label_date", *TARGETS))
        unlabelled_table.upsert(
            first_per_key(series, ["code"], "date DESC", rule.horizon)
        )

    return StreamJob(
        bars.select("row_id", "code", "date", "close"), update_labels, labels_table
    )
