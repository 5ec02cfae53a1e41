"""Tests for versioned tables and the shared checkpoint folder."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from factorloom.concurrency import run_concurrently
from factorloom.operators.frames import create_small_dataframe
from factorloom.sources.versions import VersionedTable
from factorloom.workspace import materialize, get_checkpoint_folder, work_scope
from tests.builders import collect_sorted_tuples


def rows(spark, *records):
    return create_small_dataframe(spark, records, "code string, value int")


def test_upserts_replace_all_rows_per_key_and_survive_compaction(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["code"], compact_after=2)
    table.upsert(rows(spark, ("01", 1), ("01", 2), ("02", 3), ("03", 4)))
    first_version_df = table.read()
    table.upsert(rows(spark, ("01", 5), ("02", 6)))
    table.upsert(rows(spark, ("02", 7), ("02", 7)))
    assert collect_sorted_tuples(table.read()) == [
        ("01", 5),
        ("02", 7),
        ("02", 7),
        ("03", 4),
    ]
    assert table.versions.superseded() == []

    table.upsert(rows(spark, ("04", 8)))
    assert collect_sorted_tuples(table.read()) == [
        ("01", 5),
        ("02", 7),
        ("02", 7),
        ("03", 4),
        ("04", 8),
    ]
    assert (len(table.versions.live()), len(table.versions.superseded())) == (2, 3)
    assert first_version_df.count() == 4

    table.replace(rows(spark))
    assert table.read().isEmpty()


def test_small_upserts_are_compacted_without_rewriting_large_base(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["code"], compact_after=2)
    table.replace(spark.range(20_000).selectExpr("string(id) AS code", "-1 AS value"))
    base_version = table.versions.newest()
    for value, code in enumerate("12131"):
        table.upsert(rows(spark, (code, value)))
    live_versions = table.versions.live()
    assert live_versions[0] == base_version and len(live_versions) == 3
    assert len(table.versions.superseded()) == len(list(tmp_path.iterdir())) - 3
    assert collect_sorted_tuples(table.read().where("value >= 0")) == [
        ("1", 4),
        ("2", 1),
        ("3", 3),
    ]
    assert table.read().count() == 20_000


def test_precedence_overrides_write_order(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["code"], precedence="value DESC")
    table.upsert(rows(spark, ("a", 5), ("b", 1)))
    table.upsert(rows(spark, ("a", 4), ("b", 2)))
    assert collect_sorted_tuples(table.read()) == [("a", 5), ("b", 2)]
    assert collect_sorted_tuples(table.read(rows(spark, ("b", 0)).select("code"))) == [
        ("b", 2)
    ]


def test_uncommitted_version_is_not_visible_or_reused(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["code"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(spark, ("a", 1)))
    with pytest.raises(InterruptedError), table.versions.writing() as folder:
        rows(spark, ("a", 2)).write.parquet(folder)
        raise InterruptedError
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    table.upsert(rows(spark, ("b", 3)))
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 3)]


def test_materialize_writes_to_checkpoint_folder(spark):
    materialized_df = materialize(rows(spark, ("a", 1)), "example")
    assert all(
        Path(get_checkpoint_folder(spark)).name in file
        for file in materialized_df.inputFiles()
    )


def test_work_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(rows(spark, ("a", 1)), "earlier")
    with work_scope(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(outer_df, "own")])
        files = [Path(urlparse(file).path) for file in scoped_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert (
        collect_sorted_tuples(outer_df)
        == collect_sorted_tuples(materialize(outer_df, "later"))
        == [("a", 1)]
    )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
