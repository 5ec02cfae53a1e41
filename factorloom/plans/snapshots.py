"""Queries that publish, validate and load snapshots."""

from pyspark.sql import DataFrame, SparkSession

from factorloom.functions.text import text_literal
from factorloom.operators.frames import aggregate
from factorloom.operators.manifests import (
    get_manifest_bars,
    check_manifests,
    parse_manifests,
)
from factorloom.plans.inputs import (
    AS_OF,
    create_bar_snapshot,
    read_current_master,
    read_stored_bars,
    table,
)
from factorloom.sources.lake import LATEST, Lake
from factorloom.sources.snapshots import load_snapshot, publish_snapshot
from factorloom.sources.tables import LocatedDataFrame, TableReader

_CHECK_COLUMNS = (
    "manifest_id",
    "snapshot_name",
    "status",
    "symbol_count",
    "missing_symbols",
)


def snapshot_publish(
    spark: SparkSession, folder: str, name: str = f"{AS_OF}T180000"
) -> DataFrame:
    """Publish the current master and all bars, then summarize the snapshot as read back under ``name`` and 'latest'."""
    lake = Lake.scratch(spark)
    reader = TableReader(spark, folder)
    bars = LocatedDataFrame(reader.read("daily_bars"), reader.path("daily_bars"))
    publish_snapshot(lake, name, master=read_current_master(spark, folder), bars=bars)
    return _read_snapshot_summary(lake, name).unionByName(
        _read_snapshot_summary(lake, LATEST)
    )


def _read_snapshot_summary(lake: Lake, name: str) -> DataFrame:
    snapshot = load_snapshot(lake.spark, lake.snapshot_folder(name))
    summary_df = snapshot.manifest.selectExpr(
        f"{text_literal(name)} AS snapshot_name",
        "metadata_provider",
        "adjust",
        "frequency",
        "CAST(size(symbols) AS BIGINT) AS symbol_count",
        "symbols",
        "date_coverage.*",
    )
    paths = {"master_rows": snapshot.master_path, "bar_rows": snapshot.bars_path}
    reader = lake.spark.read.schema("code string")
    return summary_df.withColumns(
        {
            column: aggregate(reader.parquet(path), [], "count(*)").scalar()
            for column, path in paths.items()
        }
    )


def snapshot_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the bars and return the symbol table: row count, first date and last date per code."""
    return load_snapshot(spark, create_bar_snapshot(spark, folder)).symbol_table()


def snapshot_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report which snapshots can be loaded and which manifest symbols have no bars."""
    manifests_df = parse_manifests(table(spark, folder, "snapshot_manifests"))
    return check_manifests(manifests_df, read_stored_bars(spark, folder)).select(
        *_CHECK_COLUMNS
    )


def snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bars of every valid manifest, and write rejected manifests to an audit with the reason."""
    reader = TableReader(spark, folder)
    manifests_df = parse_manifests(reader.read("snapshot_manifests"))
    bars_df = reader.as_stored("daily_bars")
    rejected_df = check_manifests(manifests_df, bars_df).where("status <> 'ok'")
    audit_df = (
        Lake.scratch(spark)
        .audits("refused_snapshots")
        .write(rejected_df.select(*_CHECK_COLUMNS, "bars_location"))
    )
    return get_manifest_bars(
        manifests_df.join(audit_df, "manifest_id", "left_anti"), bars_df
    )
