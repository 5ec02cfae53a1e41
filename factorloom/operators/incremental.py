"""Compute features incrementally from a short *tail* of each series instead of its full history.

A code's tail holds enough recent bars to cover the longest lookback window, plus the last earlier bar
with a non-null close. Tail rows also store the state of the recursive indicators.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.windows import later, over_series
from factorloom.operators.bars import get_dated_bars
from factorloom.operators.factors import DATASET_FACTORS
from factorloom.operators.features import FEATURE_INPUTS, add_features
from factorloom.operators.frames import aggregate, require_columns
from factorloom.operators.indicators import DATASET_INDICATORS, add_state_columns
from factorloom.schemas import FEATURES

TAIL_BARS = max(factor.look_back for factor in DATASET_FACTORS)
_STATE_COLUMNS = tuple(
    name for indicator in DATASET_INDICATORS for name in indicator.state
)


def _flag_tail_rows(series: DataFrame) -> DataFrame:
    prior_close_date = over_series("max(if(recent OR close IS NULL, NULL, date))")
    flagged = series.selectExpr("*", f"{later('date', TAIL_BARS)} IS NULL AS recent")
    return flagged.selectExpr(
        "* EXCEPT (recent)", f"recent OR date <=> {prior_close_date} AS in_tail"
    )


def prepare_feature_inputs(bars: DataFrame) -> DataFrame:
    """Select the feature input columns and keep the first ingested bar per code and valid date."""
    input_cols = ("row_id", "code", "date", *FEATURE_INPUTS)
    require_columns(bars, input_cols, "extending features")
    return get_dated_bars(bars.select(*input_cols))


def find_codes_with_late_data(bars: DataFrame, tails: DataFrame) -> DataFrame:
    """Return the codes that have a bar dated on or before the end of their tail."""
    tail_ends = aggregate(tails, ["code"], "max(date) AS covered_until")
    first_dates = aggregate(bars, ["code"], "min(date) AS first_date")
    return (
        first_dates.join(tail_ends, "code")
        .where("first_date <= covered_until")
        .select("code")
    )


def unseen_days(bars: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the bars whose code and date are absent from ``existing``, or present only with a higher ``row_id``."""
    existing_keys = existing.selectExpr(
        "code AS known_code", "date AS known_date", "row_id AS known_id"
    )
    return bars.join(
        existing_keys,
        F.expr("code = known_code AND date = known_date AND row_id >= known_id"),
        "left_anti",
    )


def extend_series(new_bars: DataFrame, tails: DataFrame | None) -> DataFrame:
    """Compute features for new bars from :func:`prepare_feature_inputs`, resuming from each code's tail.

    The bars must follow their code's tail, or make up its full history if it has none. The ``tail`` column
    is populated on each code's last bars, for use by :func:`update_tails`.
    """
    series = add_state_columns(
        new_bars.selectExpr("code", "date", *FEATURE_INPUTS, "true AS is_new")
    )
    if tails is not None:
        series = series.unionByName(tails.selectExpr("*", "false AS is_new"))
    tail_sql = f"if(in_tail, struct({', '.join([*FEATURE_INPUTS, *_STATE_COLUMNS])}), NULL) AS tail"
    return (
        add_features(_flag_tail_rows(series))
        .where("is_new")
        .selectExpr("code", "date", *FEATURES, tail_sql)
    )


def update_tails(extended: DataFrame, tails: DataFrame | None) -> DataFrame:
    """Return every code's tail, updated with the output of :func:`extend_series`."""
    new_rows = extended.where("tail IS NOT NULL").select("code", "date", "tail.*")
    return (
        new_rows
        if tails is None
        else _flag_tail_rows(new_rows.unionByName(tails))
        .where("in_tail")
        .drop("in_tail")
    )
