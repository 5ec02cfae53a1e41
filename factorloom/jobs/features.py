"""Jobs that persist features and scalers to the lake."""

from datetime import date

from pyspark.sql import DataFrame

from factorloom.concurrency import run_concurrently
from factorloom.errors import EmptyDatasetError
from factorloom.operators.bars import (
    RULE_INPUT_COLUMNS,
    get_accepted_series,
    rejected_codes,
)
from factorloom.operators.features import compute_adjusted_features
from factorloom.operators.incremental import (
    find_codes_with_late_data,
    extend_series,
    prepare_feature_inputs,
    update_tails,
    unseen_days,
)
from factorloom.operators.labels import DEFAULT_LABELS, LabelRule
from factorloom.operators.scaling import apply_scaler, drop_incomplete, unfitted_codes
from factorloom.operators.universe import Symbols, filter_by_symbols
from factorloom.schemas import FEATURES
from factorloom.sources.lake import Lake
from factorloom.workspace import materialize


def extend_features(lake: Lake, new_bars: DataFrame, run_no: int) -> DataFrame:
    """Upsert the features of new bars into the lake's feature table and return that table.

    Bars dated after their code's stored days are computed incrementally from its short tail, so the cost does
    not grow with the history. A late-arriving bar, or an earlier-ingested duplicate of a stored one, invalidates
    later rows, so only that code is recomputed from the stored inputs. Already processed bars are a no-op.

    The inputs are written last, so a rerun after a failure treats the same bars as late and produces the same table.
    """
    features_table = lake.table("features/rows", "code", "date")
    tails_table = lake.table("features/tails")
    inputs_table = lake.history("features/inputs", "code", "date", precedence="row_id")
    inputs_df = unseen_df = materialize(prepare_feature_inputs(new_bars), "new-days")
    tails_df = tails_table.read() if inputs_table.exists() else None
    if (
        tails_df is not None
        and not (
            overlapping_codes := find_codes_with_late_data(inputs_df, tails_df)
        ).isEmpty()
    ):
        unseen_df = materialize(
            unseen_days(inputs_df, inputs_table.read(overlapping_codes)), "unseen-days"
        )
        late_codes = materialize(
            find_codes_with_late_data(unseen_df, tails_df), "late-codes"
        )
        inputs_df = prepare_feature_inputs(
            unseen_df.unionByName(inputs_table.read(late_codes))
        )
        tails_df = tails_df.join(late_codes, "code", "left_anti")

    upserted_df = features_table.upsert(
        extend_series(inputs_df, tails_df).selectExpr("*", f"{int(run_no)} AS run_no")
    )
    tails_table.replace(update_tails(upserted_df, tails_df))
    inputs_table.upsert(unseen_df)
    return features_table.read().selectExpr("code", "date", "run_no", *FEATURES)


def store_adjusted_features(
    lake: Lake,
    bars: DataFrame,
    actions: DataFrame,
    calendar: DataFrame,
    today: date,
    *,
    symbols: Symbols | None = None,
    labels: LabelRule = DEFAULT_LABELS,
) -> DataFrame:
    """Clean, adjust and featurize the bars of ``symbols`` (default: all) and return the stored table.

    A new dividend or split changes every earlier price, so all rows of a code are overwritten. To recompute
    only the codes with new corporate actions, pass those actions as ``symbols``. Rejected codes are written to
    the 'rejected_codes' audit. Like any code that gets no new rows, they keep their existing rows.
    """
    selected_bars = filter_by_symbols(bars.select(*RULE_INPUT_COLUMNS), symbols)
    table = lake.table("features/adjusted", "code")
    features_df = compute_adjusted_features(
        get_accepted_series(selected_bars), actions, calendar, today, labels
    )
    audit = lake.audits("rejected_codes")
    run_concurrently(
        lake.spark,
        [
            lambda: table.upsert(features_df),
            lambda: audit.write(rejected_codes(selected_bars)),
        ],
    )
    return table.read()


def store_scaler(lake: Lake, scaler: DataFrame) -> DataFrame:
    """Overwrite the stored scaler statistics for use in later runs and return the stored table."""
    return lake.table("scaler").replace(scaler)


def apply_stored_scaler(
    lake: Lake, dataset: DataFrame, *, allow_empty: bool = False
) -> DataFrame:
    """Scale rows with the stored scaler, which must exist, and audit the codes it was not fitted on."""
    scaler = lake.table("scaler").read()
    complete_df = drop_incomplete(dataset)
    lake.audits("unfitted_codes").write(unfitted_codes(complete_df, scaler))
    scaled_df = apply_scaler(complete_df, scaler)
    if not allow_empty and scaled_df.isEmpty():
        raise EmptyDatasetError("no row has all features and a fitted scaler")
    return scaled_df
