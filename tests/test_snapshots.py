"""Tests for publishing and loading snapshots."""

import json
import re
import shutil
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from factorloom.errors import SchemaError, SnapshotError
from factorloom.jobs.dataset import DatasetJob
from factorloom.operators.bars import clean_bars, validate_bars
from factorloom.plans.snapshots import snapshot_publish
from factorloom.sources import snapshots
from factorloom.sources.lake import Lake
from factorloom.sources.retention import find_expired_folders
from factorloom.sources.snapshots import load_snapshot, publish_snapshot
from tests.builders import (
    make_arrow_table,
    column,
    frame,
    history,
    make_security,
    collect_sorted_tuples,
    make_close_prices,
    write_tables,
)
from tests.comparison import count_spark_jobs


@pytest.fixture
def filled(spark, lake):
    lake.masters.save(frame(spark, "securities", [make_security("600519", "SH")]))
    lake.bars.replace(
        frame(
            spark,
            "daily_bars",
            history("600519", [1.0, 2.0]) + history("000001", [3.0]),
        )
    )
    return lake


def load_snapshot_closes(lake, name: str) -> list[float]:
    return column(load_snapshot(lake.spark, lake.snapshot_folder(name)).bars(), "close")


def write_external_snapshot(
    folder: Path, manifest: dict | str, omitted_columns: tuple[str, ...] = ()
) -> str:
    """Write a snapshot as an external tool would: a plain JSON manifest and one file per symbol, without row IDs."""
    (folder / "daily_bars").mkdir()
    for code in ("000001", "600000"):
        bars = make_arrow_table(
            "daily_bars", history(code, [5.0]) + history(code, [6.0, 7.0])
        )
        pq.write_table(
            bars.drop_columns(["row_id", *omitted_columns]),
            folder / "daily_bars" / f"{code}.parquet",
        )
    pq.write_table(
        make_arrow_table("securities", [make_security("000001", "SZ")]),
        folder / "stock_basic.parquet",
    )
    (folder / "manifest.json").write_text(
        manifest if isinstance(manifest, str) else json.dumps(manifest, indent=2)
    )
    return str(folder)


def test_manifest_describes_the_published_data(filled):
    folder = publish_snapshot(filled)
    assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d{6}", Path(folder).name)
    (file,) = Path(folder).glob("version=*/manifest.json/*.json")
    manifest = json.loads(file.read_text())
    assert (manifest["symbol_count"], manifest["symbols"]) == (2, ["000001", "600519"])
    assert manifest["date_coverage"] == {
        "start_date": "2024-01-01",
        "end_date": "2024-01-02",
    }
    assert (
        manifest["metadata_provider"],
        manifest["adjust"],
        manifest["frequency"],
    ) == ("lists", "qfq", "1d")
    assert manifest["source_daily_bars_path"] == filled.bars.path
    assert column(
        load_snapshot(filled.spark, filled.snapshot_folder()).master(), "code"
    ) == ["600519"]


@pytest.mark.parametrize("name", ["evening", "latest"])
def test_published_snapshot_loads_and_validates_without_manifest_symbol_list(
    spark, filled, name
):
    publish_snapshot(filled, "evening")
    for file in Path(filled.root).rglob("manifest.json/*.json"):
        file.write_text("no longer readable")
    assert (
        count_spark_jobs(
            spark, lambda: load_snapshot(spark, filled.snapshot_folder(name))
        )
        == 0
    )
    snapshot = load_snapshot(spark, filled.snapshot_folder(name))
    assert collect_sorted_tuples(
        snapshot.symbol_table(), "code", "bar_rows", "day(last_date)"
    ) == [("000001", 1, 1), ("600519", 2, 2)]
    assert snapshot.bars().count() == 3
    with pytest.raises(
        SnapshotError, match=r"1 symbol\(s\) have no bars.*first 600519"
    ):
        snapshot.check_symbols(snapshot.symbol_table().where("code = '000001'"))


def test_republish_without_update_latest_overwrites_only_named_snapshot(spark, filled):
    publish_snapshot(filled, "first")
    publish_snapshot(filled, "second")
    filled.bars.replace(frame(spark, "daily_bars", history("600519", [9.0])))
    publish_snapshot(filled, "second", update_latest=False)
    assert [
        load_snapshot_closes(filled, name) for name in ("first", "second", "latest")
    ] == [[1, 2, 3], [9], [1, 2, 3]]


def test_interrupted_publish_is_not_visible_to_readers(spark, filled, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    publish_snapshot(filled, "nightly")
    filled.bars.replace(frame(spark, "daily_bars", history("600519", [9.0])))
    monkeypatch.setattr(snapshots, "describe_symbols", raise_interrupted)
    with pytest.raises(InterruptedError):
        publish_snapshot(filled, "nightly")
    assert (
        load_snapshot_closes(filled, "nightly")
        == load_snapshot_closes(filled, "latest")
        == [1, 2, 3]
    )


def test_publish_writes_nothing_on_missing_inputs_or_invalid_name(spark, lake):
    with pytest.raises(FileNotFoundError, match="masters"):
        publish_snapshot(lake)
    lake.masters.save(frame(spark, "securities", [make_security("600519", "SH")]))
    with pytest.raises(FileNotFoundError, match="pages"):
        publish_snapshot(lake, master_provider="pages")
    with pytest.raises(FileNotFoundError, match="bars"):
        publish_snapshot(lake)
    with pytest.raises(ValueError, match="plain folder name"):
        publish_snapshot(lake, "../masters")
    assert not Path(lake.path("snapshots")).exists()


def test_load_uses_default_paths_pads_codes_and_preserves_row_order(spark, tmp_path):
    snapshot = load_snapshot(spark, write_external_snapshot(tmp_path, {"symbols": [1]}))
    assert collect_sorted_tuples(snapshot.bars(), "code", "close") == [
        ("000001", 5),
        ("000001", 6),
        ("000001", 7),
    ]
    assert column(clean_bars(snapshot.bars(["600000"])), "close") == [5, 7]
    assert snapshot.master().count() == 1
    assert collect_sorted_tuples(snapshot.symbol_table(), "code", "bar_rows") == [
        ("000001", 3)
    ]


@pytest.mark.parametrize(
    "manifest, without, refusal, cause",
    [
        (
            '{"symbols": ["000001"], "adjust',
            (),
            SnapshotError,
            "not a complete JSON object",
        ),
        ({"symbols": []}, (), SnapshotError, "no symbols"),
        ({"symbols": ["1", "2"]}, (), SnapshotError, "first 000002"),
        (
            {"symbols": ["1"], "daily_bars_path": "elsewhere"},
            (),
            FileNotFoundError,
            "elsewhere",
        ),
        ({"symbols": ["1"]}, ("turnover",), SchemaError, "turnover"),
    ],
)
def test_load_rejects_invalid_snapshots(
    spark, tmp_path, manifest, without, refusal, cause
):
    with pytest.raises(refusal, match=cause):
        load_snapshot(
            spark, write_external_snapshot(tmp_path, manifest, without)
        ).bars()


def test_load_raises_when_manifest_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="manifest"):
        load_snapshot(spark, str(tmp_path))


def test_load_raises_when_default_master_is_missing(spark, tmp_path):
    folder = write_external_snapshot(tmp_path, {"symbols": ["1"]})
    (tmp_path / "stock_basic.parquet").unlink()
    with pytest.raises(FileNotFoundError, match="stock_basic.parquet"):
        load_snapshot(spark, folder)


def test_publish_query_writes_nothing_when_provider_master_is_missing(
    spark, lake, tmp_path, monkeypatch
):
    masters = [make_security("600519", "SH", provider="pages")]
    folder = write_tables(
        tmp_path, securities=masters, daily_bars=history("600519", [1.0])
    )
    monkeypatch.setattr(Lake, "scratch", lambda _: lake)
    with pytest.raises(FileNotFoundError, match="no master of provider 'lists'"):
        snapshot_publish(spark, folder)
    assert not Path(lake.root).exists()


def test_missing_row_ids_are_assigned_by_file_name_then_row_index(spark, tmp_path):
    valid_bars = history("600000", make_close_prices(60))
    invalid_duplicates = [
        bar | {"volume": -1.0} for bar in (valid_bars[0], valid_bars[30])
    ]
    (tmp_path / "daily_bars").mkdir()
    for name, bars in (("a", valid_bars), ("b", invalid_duplicates)):
        pq.write_table(
            make_arrow_table("daily_bars", bars).drop_columns("row_id"),
            tmp_path / f"daily_bars/{name}.parquet",
        )
    pq.write_table(
        make_arrow_table("securities", [make_security("600000", "SH")]),
        tmp_path / "stock_basic.parquet",
    )
    (tmp_path / "manifest.json").write_text(json.dumps({"symbols": ["600000"]}))

    bars = load_snapshot(spark, str(tmp_path)).bars()
    assert len(set(column(bars, "row_id"))) == 62
    assert collect_sorted_tuples(validate_bars(bars), "status") == [("ok",)]
    report = DatasetJob(spark, str(tmp_path), str(tmp_path / "out")).run()
    assert collect_sorted_tuples(report, "status", "row_count") == [("exported", 22)]


def test_retention_keeps_version_referenced_by_latest(spark, filled):
    def delete_expired_folders() -> list[str]:
        folders = [
            Path(urlparse(folder).path) for folder in find_expired_folders(filled)
        ]
        for folder in folders:
            shutil.rmtree(folder)
        return [f"{folder.parent.name} {folder.name[-1]}" for folder in folders]

    publish_snapshot(filled, "nightly")
    filled.bars.replace(frame(spark, "daily_bars", history("600519", [9.0])))
    publish_snapshot(filled, "nightly", update_latest=False)
    assert delete_expired_folders() == ["frequency=1d 1"]
    assert (
        load_snapshot_closes(filled, "latest"),
        load_snapshot_closes(filled, "nightly"),
    ) == ([1, 2, 3], [9])

    publish_snapshot(filled, "nightly")
    assert delete_expired_folders() == ["latest 1", "nightly 1", "nightly 2"]
    assert load_snapshot_closes(filled, "latest") == [9]
