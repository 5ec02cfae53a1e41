"""Tests for scaling, splitting and exporting the dataset."""

import math
from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from factorloom.errors import (
    BarValidationError,
    EmptyDatasetError,
    SchemaError,
    SnapshotError,
)
from factorloom.jobs.dataset import DatasetJob
from factorloom.jobs.features import apply_stored_scaler, store_scaler
from factorloom.operators.bars import (
    prepare_days_for_validation,
    validate_days,
    validate_bars,
    add_sample_row_ids,
)
from factorloom.operators.dataset import (
    select_dataset_columns,
    build_scaled_dataset,
    count_rows_by_stage,
)
from factorloom.operators.frames import create_small_dataframe
from factorloom.operators.labels import LabelRule
from factorloom.operators.scaling import (
    fit_scaler,
    scale_features,
    walk_forward_scaling_step,
)
from factorloom.operators.series import map_series
from factorloom.schemas import DATASET_COLUMNS
from factorloom.sources.exports import DatasetExport
from factorloom.sources.files import HadoopFileSystem
from factorloom.sources.snapshots import register_snapshot
from factorloom.sources.tables import LocatedDataFrame, TableReader
from factorloom.workspace import materialize
from tests.builders import (
    NEW_YEAR,
    column,
    frame,
    history,
    collect_sorted_tuples,
    make_close_prices,
    write_tables,
)
from tests.comparison import assert_same_rows, count_spark_jobs

BARS = [
    *history("600000", make_close_prices(80)),
    *history("600001", make_close_prices(50, 1)),
    *history("000001", make_close_prices(39, 2)),
    *history("000002", make_close_prices(38, 3)),
    *history("300001", make_close_prices(60, 4)),
    *[bar | {"volume": -1.0} for bar in history("920001", make_close_prices(60))],
]


def make_feature_df(spark, **values_by_code):
    """Build a DataFrame with each code's values of feature x on consecutive days, a constant y and a null target."""
    rows = [
        (code, NEW_YEAR + timedelta(i), x, 3.0, None)
        for code, xs in values_by_code.items()
        for i, x in enumerate(xs)
    ]
    return create_small_dataframe(
        spark, rows, "code string, date date, x double, y double, future_return double"
    )


@pytest.fixture
def snapshot(spark, lake, tmp_path) -> str:
    reader = TableReader(spark, write_tables(tmp_path, daily_bars=BARS))
    return register_snapshot(
        lake, LocatedDataFrame(reader.read("daily_bars"), reader.path("daily_bars"))
    )


def test_scaler_interpolates_quartiles_per_code_and_only_centres_constants(spark):
    df = make_feature_df(spark, a=[6, 1, None, 2, 3, math.nan, 4, 5], b=[7])
    assert collect_sorted_tuples(fit_scaler(df, ["x", "y"])) == [
        ("a", "x", 6, 3.5, 2.5),
        ("a", "y", 6, 3.0, 1.0),
        ("b", "x", 1, 7.0, 1.0),
        ("b", "y", 1, 3.0, 1.0),
    ]
    scaled_df = scale_features(df, ["x"])
    assert scaled_df.columns == df.columns
    assert column(scaled_df, "x", "code", "date") == [
        1.0,
        -1.0,
        -0.6,
        -0.2,
        0.2,
        0.6,
        0.0,
    ]
    assert set(column(scaled_df, "y")) == {3.0}


@pytest.mark.parametrize(
    "period, alias", [("week", "W"), ("month", "M"), ("quarter", "Q"), ("year", "Y")]
)
def test_walk_forward_scaling_fits_on_prior_periods_only(spark, period, alias):
    values = pd.Series(
        make_close_prices(400), pd.date_range(NEW_YEAR, periods=400).to_period(alias)
    )
    expected = []
    for current_period, value in values.items():
        if len(prior_values := values[values.index < current_period]) >= 10:
            q1, median, q3 = np.quantile(prior_values, [0.25, 0.5, 0.75])
            expected.append(((value - median) / (q3 - q1), len(prior_values)))
    scaled_df = map_series(
        make_feature_df(spark, a=values, b=[1]),
        [walk_forward_scaling_step(["x"], period=period, min_fit_rows=10)],
    )
    np.testing.assert_allclose(
        scaled_df.orderBy("date").select("x", "fit_rows").collect(), expected
    )


def test_scaler_rejects_missing_columns_and_empty_feature_list(spark):
    with pytest.raises(SchemaError, match="z"):
        scale_features(make_feature_df(spark, a=[1]), ["x", "z"])
    with pytest.raises(ValueError, match="at least one feature"):
        scale_features(make_feature_df(spark, a=[1]), [])


def test_stored_scaler_must_exist_and_reports_unfitted_codes(spark, lake):
    dataset_df = spark.createDataFrame(
        build_scaled_dataset(frame(spark, "daily_bars", BARS)).toArrow()
    )
    with pytest.raises(FileNotFoundError):
        apply_stored_scaler(lake, dataset_df)
    store_scaler(lake, fit_scaler(dataset_df.where("code LIKE '6%'")))
    assert column(
        apply_stored_scaler(lake, dataset_df).select("code").distinct(), "code"
    ) == ["600000", "600001"]
    assert collect_sorted_tuples(
        lake.audits("unfitted_codes").read("code string, row_count long")
    ) == [("000001", 1), ("300001", 22)]
    with pytest.raises(EmptyDatasetError):
        apply_stored_scaler(lake, dataset_df.where("code = '300001'"))
    with pytest.raises(SchemaError, match="label"):
        select_dataset_columns(dataset_df.drop("label"))


def contents(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def test_export_upserts_given_codes_without_modifying_existing_files(spark, tmp_path):
    export = DatasetExport(spark, str(tmp_path))
    initial_df = make_feature_df(
        spark, **{"000001": [1, 2], "000002": [3], "600000": [4]}
    )
    export.write(initial_df.coalesce(1))
    files_before = contents(tmp_path)
    assert collect_sorted_tuples(
        export.write(make_feature_df(spark, **{"000001": [9]})), "code", "row_count"
    ) == [("000001", 1)]

    assert files_before.items() <= contents(tmp_path).items()
    assert collect_sorted_tuples(export.last_written(), "code", "x") == [("000001", 9)]
    assert export.read().schema.simpleString() == initial_df.schema.simpleString()
    assert collect_sorted_tuples(export.read(), "code", "x") == [
        ("000001", 9),
        ("000002", 3),
        ("600000", 4),
    ]
    assert (
        collect_sorted_tuples(export.read(["2"]), "code", "x") == [("000002", 3)]
        and export.read([]).isEmpty()
    )
    assert not any(
        "version=0000000001" in file for file in export.read(["1"]).inputFiles()
    )

    assert export.superseded() == []
    export.write(make_feature_df(spark, **{"000002": [5], "600000": [6]}))
    assert export.superseded() == [f"{tmp_path}/version=0000000001"]


def test_export_interrupted_before_commit_marker_has_no_effect(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    export = DatasetExport(spark, str(tmp_path))
    export.write(make_feature_df(spark, a=[1], b=[2]))
    files_before = contents(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFileSystem, "create_text", raise_interrupted)
        export.write(make_feature_df(spark, a=[7]))
    assert files_before.items() <= contents(tmp_path).items()
    export.write(make_feature_df(spark, c=[3]))
    assert collect_sorted_tuples(export.read(), "code", "x") == [
        ("a", 1),
        ("b", 2),
        ("c", 3),
    ]


def test_malformed_codes_are_exported(spark, tmp_path):
    # These codes are deliberately malformed.
    codes = ["", "a/b=c", "６００００１", "6" * 300]
    export = DatasetExport(spark, str(tmp_path))
    export.write(make_feature_df(spark, **dict.fromkeys(codes, [1])))
    assert column(export.read(), "code") == sorted(codes)


def test_export_does_not_overwrite_unrelated_table(spark, lake):
    lake.table("other").replace(make_feature_df(spark, a=[1]))
    files_before = contents(Path(lake.root))
    with pytest.raises(ValueError, match="would be replaced"):
        DatasetExport(spark, lake.path("other")).write(make_feature_df(spark, b=[1]))
    assert contents(Path(lake.root)) == files_before


def test_export_rejects_invalid_path_empty_data_and_schema_mismatch(spark, tmp_path):
    (tmp_path / "file").touch()
    for path, expected_message in (
        (" ", "blank"),
        (str(tmp_path / "file"), "not a folder"),
    ):
        with pytest.raises(ValueError, match=expected_message):
            DatasetExport(spark, path)
    export = DatasetExport(spark, str(tmp_path / "out"))
    with pytest.raises(EmptyDatasetError):
        export.write(make_feature_df(spark))
    assert not export.versions.live()
    export.write(make_feature_df(spark, a=[1]))
    with pytest.raises(SchemaError, match="other columns"):
        export.write(make_feature_df(spark, a=[1]).drop("y"))


def test_job_exports_valid_codes_and_reports_skip_reasons(spark, snapshot, tmp_path):
    job = DatasetJob(spark, snapshot, str(tmp_path / "out"))
    report_df = job.run()
    assert collect_sorted_tuples(
        report_df, "code", "status", "row_count", "reason", "bad_rows"
    ) == [
        ("000001", "exported", 1, None, None),
        ("000002", "empty", 0, "no_complete_labelled_row", None),
        ("300001", "exported", 22, None, None),
        ("600000", "exported", 42, None, None),
        ("600001", "exported", 12, None, None),
        ("920001", "rejected", 0, "negative_volume", 60),
    ]
    assert job.export.read().columns == list(DATASET_COLUMNS)
    (file,) = report_df.where("code = '600000'").first().files
    assert (pd.read_parquet(file).code == "600000").sum() == 42


def test_totals_and_empty_checks_trigger_no_extra_spark_jobs(
    spark, configure, snapshot, tmp_path
):
    # With AQE and auto-broadcast disabled, each action runs as exactly one Spark job.
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    job = DatasetJob(spark, snapshot, str(tmp_path / "out"))
    expected_writes = ("days", "verdicts", "samples", "rows", "catalog", "report")
    assert count_spark_jobs(spark, job.run) == len(
        ["the schema of the bars", *expected_writes]
    )
    code_counts = {
        "exported_codes": 4,
        "rejected_codes": 1,
        "empty_codes": 1,
        "damaged_codes": 0,
    }
    stage_counts = count_rows_by_stage(frame(spark, "daily_bars", BARS)).toPandas()
    assert (
        dict(job.totals)
        == code_counts | stage_counts.drop(columns="code").sum().to_dict()
    )

    batched_job = DatasetJob(spark, snapshot, str(tmp_path / "parts"))
    assert (
        len(list(batched_job.run_in_parts(2))) == 2 and batched_job.totals == job.totals
    )


def test_validate_days_matches_validate_bars(spark, odd_market):
    bars_df = TableReader(spark, odd_market).read("daily_bars")
    days_df = prepare_days_for_validation(bars_df)
    assert_same_rows(
        add_sample_row_ids(validate_days(days_df), days_df).toArrow(),
        validate_bars(bars_df).toArrow(),
    )


def test_job_reads_source_bars_only_once(spark, snapshot, tmp_path, monkeypatch):
    def materialize_and_corrupt_source(df, purpose):
        materialized_df = materialize(df, purpose)
        for file in tmp_path.glob("daily_bars.parquet/*"):
            file.write_bytes(b"no longer readable")
        return materialized_df

    monkeypatch.setattr(
        "factorloom.jobs.dataset.materialize", materialize_and_corrupt_source
    )
    assert DatasetJob(spark, snapshot, str(tmp_path / "out")).run().count() == 6


def test_job_exports_single_symbol_and_rejects_invalid_input(spark, snapshot, tmp_path):
    def run_job(symbols, **options):
        return DatasetJob(
            spark, snapshot, str(tmp_path / "out"), symbols, **options
        ).run()

    with pytest.raises(
        BarValidationError, match=r"920001: negative_volume in 60 row\(s\)"
    ):
        run_job(None, fail_on_rejected=True)
    assert not (tmp_path / "out").exists()
    with pytest.raises(EmptyDatasetError):
        run_job(["2"])
    with pytest.raises(ValueError, match="blank"):
        run_job([" "])
    with pytest.raises(SnapshotError, match="000009"):
        run_job(["9"])
    assert collect_sorted_tuples(run_job(["1"]), "code", "row_count") == [("000001", 1)]


def test_resume_skips_codes_from_committed_batches(spark, snapshot, tmp_path):
    output_dir = Path(tmp_path, "out")
    committed_codes = column(
        next(DatasetJob(spark, snapshot, str(output_dir)).run_in_parts(2)), "code"
    )
    committed_files = contents(output_dir)

    job = DatasetJob(spark, snapshot, str(output_dir), resume=True)
    remaining_codes = column(job.run(), "code")
    assert (
        committed_codes
        and remaining_codes
        and sorted(committed_codes + remaining_codes)
        == sorted({bar["code"] for bar in BARS})
    )
    assert job.run().isEmpty()
    assert committed_files.items() <= contents(output_dir).items()
    assert_same_rows(
        job.export.read().toArrow(),
        build_scaled_dataset(frame(spark, "daily_bars", BARS)).toArrow(),
    )
    assert (
        DatasetJob(
            spark,
            snapshot,
            str(output_dir),
            labels=LabelRule(threshold=0.03),
            resume=True,
        )
        .run()
        .count()
        == 6
    )


@pytest.mark.parametrize("cut_short", [True, False])
def test_resume_reexports_or_reports_every_code_in_corrupt_file(
    spark, snapshot, tmp_path, cut_short
):
    def resume_job(symbols=None):
        return collect_sorted_tuples(
            DatasetJob(spark, snapshot, str(output_dir), symbols, resume=True).run(),
            "code",
            "status",
        )

    output_dir = Path(tmp_path, "out")
    DatasetJob(spark, snapshot, str(output_dir)).run()
    # Simulate corruption by truncating the file or overwriting some of its bytes.
    (corrupt_file,) = output_dir.glob("version=*/*.parquet")
    original_bytes = corrupt_file.read_bytes()
    corrupt_file.write_bytes(
        original_bytes[:1024]
        if cut_short
        else original_bytes[:4000] + bytes(2000) + original_bytes[6000:]
    )

    other_codes = ("000001", "300001", "600001")
    assert resume_job(["600000"]) == sorted(
        [("600000", "exported"), *[(code, "damaged") for code in other_codes]]
    )
    export = DatasetExport(spark, str(output_dir))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        export.read().collect()
    assert resume_job() == [(code, "exported") for code in other_codes]
    assert_same_rows(
        export.read().toArrow(),
        build_scaled_dataset(frame(spark, "daily_bars", BARS)).toArrow(),
    )
