"""Queries that build, scale, split and export the training dataset."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factorloom.functions.dates import date_literal
from factorloom.jobs.dataset import DatasetJob
from factorloom.jobs.features import apply_stored_scaler, store_scaler
from factorloom.jobs.nightly import run_nightly
from factorloom.operators.dataset import (
    build_complete_dataset,
    get_dataset_labels,
    select_dataset_columns,
    get_latest_scaled_features,
    count_rows_by_stage,
    build_unscaled_dataset,
)
from factorloom.operators.folds import assign_roles, plan_folds
from factorloom.operators.frames import aggregate, create_small_dataframe
from factorloom.operators.scaling import fit_scaler, fitting, walk_forward_scaling_step
from factorloom.plans.inputs import (
    AS_OF,
    HOLDOUT_START,
    create_bar_snapshot,
    read_current_master,
    read_stored_bars,
)
from factorloom.sources.lake import Lake
from factorloom.sources.tables import TableReader
from factorloom.workspace import materialize, new_work_folder


def factor_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Export the robustly scaled dataset from a snapshot of the bars, and read it back."""
    job = DatasetJob(
        spark,
        create_bar_snapshot(spark, folder),
        new_work_folder(spark, "dataset"),
        allow_empty=True,
    )
    job.run()
    return job.export.read()


def factor_dataset_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt an export after a third of its codes, resume it, and summarize the final output by code."""
    job = DatasetJob(
        spark,
        create_bar_snapshot(spark, folder),
        new_work_folder(spark, "dataset"),
        resume=True,
        allow_empty=True,
    )
    next(job.run_in_parts(3))
    job.run()
    return aggregate(
        job.export.read(),
        ["code"],
        "count(*) AS row_count",
        "min(date) AS first_date",
        "max(date) AS last_date",
        "sum(label) AS positives",
        "avg(abs(macd)) AS mean_abs_macd",
    )


def dataset_export_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Export the dataset and return the code and bar counts collected during its writes."""
    job = DatasetJob(
        spark,
        create_bar_snapshot(spark, folder),
        new_work_folder(spark, "dataset"),
        allow_empty=True,
    )
    job.run()
    return create_small_dataframe(
        spark, [job.totals.values()], ", ".join(f"{name} long" for name in job.totals)
    )


def nightly_raw_to_dataset(
    spark: SparkSession, folder: str, today: date = AS_OF
) -> DataFrame:
    """Run the full nightly pipeline on a lake seeded with the current master and the previous day's bars."""
    lake = Lake.scratch(spark)
    lake.start_from(
        read_current_master(spark, folder).rows, read_stored_bars(spark, folder)
    )
    return run_nightly(lake, TableReader(spark, folder), today, allow_empty=True)


def dataset_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the unscaled dataset with its fixed output schema."""
    return select_dataset_columns(
        build_unscaled_dataset(read_stored_bars(spark, folder))
    )


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each symbol's row counts across the pipeline stages, from load to export."""
    return count_rows_by_stage(read_stored_bars(spark, folder))


def scaler_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and store the median and interquartile range of each symbol's features."""
    return store_scaler(
        Lake.scratch(spark),
        build_unscaled_dataset(read_stored_bars(spark, folder), then=[fitting()]),
    )


def scaler_transform_holdout(
    spark: SparkSession, folder: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Scale the rows on or after ``holdout_start`` using a stored scaler fitted on the earlier rows."""
    lake = Lake.scratch(spark)
    dataset = materialize(
        build_complete_dataset(read_stored_bars(spark, folder)), "unscaled"
    )
    holdout_condition = f"date >= {date_literal(holdout_start)}"
    store_scaler(lake, fit_scaler(dataset.where(f"NOT {holdout_condition}")))
    return apply_stored_scaler(lake, dataset.where(holdout_condition), allow_empty=True)


def walk_forward_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """Scale features without look-ahead bias, refitting each symbol's scaler quarterly on past data only."""
    return build_unscaled_dataset(
        read_stored_bars(spark, folder), then=[walk_forward_scaling_step()]
    )


def latest_features_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scaled features of each symbol's latest, still unlabelled bar for inference."""
    return get_latest_scaled_features(read_stored_bars(spark, folder))


def time_series_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Split the dataset into five expanding-window folds, purging training labels that overlap the test period."""
    labels = materialize(
        get_dataset_labels(read_stored_bars(spark, folder)), "fold-keys"
    )
    return assign_roles(labels, plan_folds(labels)).select(
        "fold", "code", "date", "label_date", "role", "label"
    )
