"""Build the training dataset (two keys, twenty features and two targets) from stored bars.

The pipeline shuffles twice: by code and day to deduplicate, then by code. Validation, labels and window
factors share that partitioning and a single sort, as does the subsequent indicator and scaling pass.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from factorloom.functions.windows import later
from factorloom.operators.bars import RULE_INPUT_COLUMNS, bar_days, flag_accepted_codes
from factorloom.operators.factors import DATASET_FACTORS, add_factors
from factorloom.operators.frames import aggregate, require_columns
from factorloom.operators.indicators import DATASET_INDICATORS, add_indicators
from factorloom.operators.labels import DEFAULT_LABELS, LabelRule, add_targets
from factorloom.operators.scaling import drop_incomplete, scaling
from factorloom.operators.series import Step, filtering, selecting
from factorloom.schemas import BAR_COLUMNS, DATASET_COLUMNS, FEATURES

_INDICATOR_INPUTS = sorted(
    {name for indicator in DATASET_INDICATORS for name in indicator.inputs}
)
_INDICATOR_OUTPUTS = [
    name for indicator in DATASET_INDICATORS for name in indicator.outputs
]


def _add_window_columns(bars: DataFrame, label_rule: LabelRule) -> DataFrame:
    """Deduplicate the bars and add the window-based columns: the ``accepted`` and ``newest`` flags, targets and factors."""
    require_columns(bars, BAR_COLUMNS, "building the dataset")
    daily_df = flag_accepted_codes(bar_days(bars.select(*RULE_INPUT_COLUMNS)))
    flagged_df = daily_df.selectExpr(
        "*", f"date IS NOT NULL AND {later('date')} IS NULL AS newest"
    )
    return add_factors(add_targets(flagged_df, label_rule), DATASET_FACTORS)


def _select_with_indicators(
    daily_df: DataFrame, columns: Sequence[str], *then: Step
) -> DataFrame:
    """Add the indicators and select ``columns``. Spark cannot prune the columns sent to Python, so prune them here."""
    required_columns = dict.fromkeys(["code", "date", *_INDICATOR_INPUTS, *columns])
    pruned_df = daily_df.selectExpr(
        *[name for name in required_columns if name not in _INDICATOR_OUTPUTS]
    )
    return add_indicators(pruned_df, DATASET_INDICATORS, selecting(columns), *then)


def build_feature_rows(
    bars: DataFrame, label_rule: LabelRule = DEFAULT_LABELS
) -> DataFrame:
    """Return all bars of the accepted codes in the dataset schema, followed by ``label_date`` and two flags.

    ``matured`` indicates whether the label is known, and ``newest`` marks each code's latest dated bar.
    """
    daily_df = _add_window_columns(bars, label_rule).where("accepted")
    return _select_with_indicators(
        daily_df, [*DATASET_COLUMNS, "label_date", "matured", "newest"]
    )


def select_dataset_columns(df: DataFrame) -> DataFrame:
    """Select the dataset columns in schema order. Raise an error if any of them is missing."""
    require_columns(df, DATASET_COLUMNS, "laying out the dataset")
    return df.selectExpr(*DATASET_COLUMNS)


def build_unscaled_dataset(
    bars: DataFrame,
    label_rule: LabelRule = DEFAULT_LABELS,
    extra_columns: Sequence[str] = (),
    *,
    then: Sequence[Step] = (),
) -> DataFrame:
    """Return all labeled bars of the accepted codes, including warm-up rows; ``extra_columns`` may add 'label_date'.

    Steps passed in ``then``, such as those in :mod:`factorloom.operators.scaling`, need no additional shuffle.
    """
    daily_df = _add_window_columns(bars, label_rule).where("accepted AND matured")
    return _select_with_indicators(daily_df, [*DATASET_COLUMNS, *extra_columns], *then)


def build_complete_dataset(
    bars: DataFrame, label_rule: LabelRule = DEFAULT_LABELS
) -> DataFrame:
    """Return the rows of :func:`build_unscaled_dataset` that have no missing features."""
    return drop_incomplete(build_unscaled_dataset(bars, label_rule))


def build_scaled_dataset(
    bars: DataFrame,
    label_rule: LabelRule = DEFAULT_LABELS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the complete rows with robust scaling applied per code. A code with n bars and no gaps yields n - 38 rows."""
    return build_unscaled_dataset(bars, label_rule, extra_columns, then=[scaling()])


def build_scaled_dataset_from_series(
    series: DataFrame, label_rule: LabelRule = DEFAULT_LABELS
) -> DataFrame:
    """Build the same output as :func:`build_scaled_dataset` from series that are already deduplicated and validated."""
    daily_df = add_factors(add_targets(series, label_rule), DATASET_FACTORS).where(
        "matured"
    )
    return _select_with_indicators(daily_df, DATASET_COLUMNS, scaling())


def get_latest_scaled_features(
    bars: DataFrame, label_rule: LabelRule = DEFAULT_LABELS
) -> DataFrame:
    """Return each code's latest bar, if it has all features, using a scaler fitted on that code's labeled rows."""
    daily_df = _add_window_columns(bars, label_rule).where("accepted")
    columns = ["code", "date", *FEATURES, "matured", "newest"]
    return _select_with_indicators(
        daily_df, columns, scaling(fit_on="matured"), filtering("newest")
    ).drop("matured", "newest")


def _flag_complete_rows(daily_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and a ``complete`` flag for rows with all features. The feature values are pruned early."""
    has_factors = " AND ".join(
        f"{factor.name} IS NOT NULL" for factor in DATASET_FACTORS
    )
    has_indicators = " AND ".join(f"{name} IS NOT NULL" for name in _INDICATOR_OUTPUTS)
    flagged_df = daily_df.selectExpr("*", f"{has_factors} AS has_factors")
    indicators_df = _select_with_indicators(
        flagged_df, [*columns, "has_factors", *_INDICATOR_OUTPUTS]
    )
    return indicators_df.selectExpr(
        *columns, f"has_factors AND {has_indicators} AS complete"
    )


def get_dataset_labels(
    bars: DataFrame, label_rule: LabelRule = DEFAULT_LABELS
) -> DataFrame:
    """Return the keys, ``label_date`` and ``label`` for the rows of :func:`build_complete_dataset`."""
    daily_df = _add_window_columns(bars, label_rule).where("accepted AND matured")
    return (
        _flag_complete_rows(daily_df, ["code", "date", "label_date", "label"])
        .where("complete")
        .drop("complete")
    )


def count_rows_by_stage(
    bars: DataFrame, label_rule: LabelRule = DEFAULT_LABELS
) -> DataFrame:
    """Count each code's rows by pipeline outcome. ``loaded`` equals the sum of the other five counts."""
    return aggregate(
        _flag_complete_rows(
            _add_window_columns(bars, label_rule),
            ["code", "copies", "accepted", "matured"],
        ),
        ["code"],
        "sum(copies) AS loaded",
        "sum(copies - 1) AS duplicates",
        "count_if(NOT accepted) AS rejected",
        "count_if(accepted AND NOT matured) AS tail_rows",
        "count_if(accepted AND matured AND NOT complete) AS incomplete",
        "count_if(accepted AND matured AND complete) AS exported",
    )
