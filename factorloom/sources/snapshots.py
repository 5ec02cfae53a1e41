"""Immutable snapshots of a security master and bars, described by a JSON manifest.

Publishing is atomic: it adds a version to the named snapshot's directory, so readers see either the old
snapshot or the new one. ``latest`` contains only a manifest that references a named snapshot's data.

Other tools expect the manifest to list all symbols in a single JSON record, which cannot be parsed in parallel.
The symbols are therefore also stored as a Parquet table, and the other fields are copied to the version's commit
marker. Loading and validation read only those; they parse the manifest only for snapshots written by other tools.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.concurrency import run_concurrently
from factorloom.errors import SnapshotError
from factorloom.functions.codes import pad_code
from factorloom.functions.text import text_literal
from factorloom.operators.bars import clustered_by_code
from factorloom.operators.frames import (
    observe_metrics,
    quoted,
    require_columns,
    create_small_dataframe,
)
from factorloom.operators.manifests import (
    DEFAULT_BARS_LOCATION,
    DEFAULT_MASTER_LOCATION,
    compare_symbols,
    describe_symbols,
    explode_manifest_symbols,
    parse_manifests,
    symbol_table,
)
from factorloom.operators.universe import filter_by_symbols, pad_symbols
from factorloom.schemas import BAR_COLUMNS
from factorloom.sources.files import HadoopFileSystem
from factorloom.sources.lake import LATEST, LISTS_PROVIDER, Lake
from factorloom.sources.symbol_files import read_symbol_files
from factorloom.sources.tables import (
    LocatedDataFrame,
    read_with_inferred_schema,
    with_row_ids,
)
from factorloom.sources.versions import VersionDirectory
from factorloom.workspace import materialize, materialize_to_parquet

MANIFEST_NAME = "manifest.json"
_BARS_ONLY = "bars only"
_SYMBOL_TABLE = "code string, bar_rows long, first_date date, last_date date"


class FilteredBars(NamedTuple):
    """The materialized rows for the requested symbols, and whether any other symbols were filtered out."""

    rows: DataFrame
    has_others: bool


@dataclass(frozen=True)
class Snapshot:
    """A loaded snapshot. ``symbols_path`` is set only for snapshots published by this library."""

    spark: SparkSession
    folder: str
    generated_at: str | None
    master_path: str
    bars_path: str
    symbols_path: str | None = None
    has_symbol_files: bool = False

    @property
    def manifest(self) -> DataFrame:
        """The full manifest, parsed into a single row."""
        return _read_manifest(self.spark, self.folder)

    @property
    def identity(self) -> str:
        """A snapshot ID that stays unique even if another tool later writes a snapshot to the same directory."""
        return f"{self.folder}@{self.generated_at}"

    def master(self) -> DataFrame:
        return read_with_inferred_schema(self.spark, self.master_path)

    def symbols(self) -> DataFrame:
        """Return the snapshot's symbols, zero-padded, in a ``code`` column."""
        if self.symbols_path is None:
            return explode_manifest_symbols(self.manifest).select("code")
        return (
            self.symbol_table()
            .where("code IS NOT NULL")
            .selectExpr(f"{pad_code('code')} AS code")
        )

    def symbol_table(self) -> DataFrame:
        """Return ``bar_rows``, ``first_date`` and ``last_date`` per code, computed from the bars if not stored."""
        if self.symbols_path is None:
            return symbol_table(self.bars())
        return self.spark.read.schema(_SYMBOL_TABLE).parquet(self.symbols_path)

    def bars(self, symbols: Sequence[str] | None = None) -> DataFrame:
        """Read the unmodified bars for the given symbols (default: all symbols in the manifest).

        Raises if any of the twelve bar columns is missing or a symbol has no bars. Files written without
        ``row_id`` are assigned one, so the first of any duplicates is determined by file name, then row position.
        """
        bars = self.unchecked_bars(symbols)
        filtered = self.check_symbols(
            bars.selectExpr("string(code) AS code").distinct(), symbols
        )
        return filter_by_symbols(bars, filtered.rows if filtered.has_others else None)

    def unchecked_bars(self, symbols: Sequence[str] | None = None) -> DataFrame:
        """Read :meth:`bars` without :meth:`check_symbols`, for jobs that can validate a smaller DataFrame instead."""
        if self.has_symbol_files:
            return read_symbol_files(self.spark, self.bars_path, symbols)
        bars = read_with_inferred_schema(self.spark, self.bars_path)
        require_columns(bars, BAR_COLUMNS, "loading a snapshot")
        bars = bars if "row_id" in bars.columns else with_row_ids(bars)
        return (
            bars
            if symbols is None
            else bars.where(F.col("code").isin(pad_symbols(symbols)))
        )

    def check_symbols(
        self, per_code_df: DataFrame, symbols: Sequence[str] | None = None
    ) -> FilteredBars:
        """Filter a one-row-per-code DataFrame to the requested symbols and materialize it. Raise if any is missing."""
        if symbols is None:
            requested_df = self.symbols()
        else:
            requested_df = create_small_dataframe(
                self.spark, zip(pad_symbols(symbols)), "code string"
            )
        comparison_df, observation = observe_metrics(
            compare_symbols(requested_df, per_code_df),
            "count_if(is_wanted) AS wanted",
            "count_if(NOT is_wanted) AS others",
            "count_if(NOT is_found) AS missing",
            "min(if(is_found, NULL, code)) AS first",
        )
        matched_df = materialize(
            comparison_df.where("found AND is_wanted").select(
                *map(quoted, per_code_df.columns)
            ),
            "symbols",
        )
        metrics = observation.get
        if not metrics["wanted"]:
            raise SnapshotError(f"no symbols to load from {self.folder}")
        if missing_count := metrics["missing"]:
            raise SnapshotError(
                f"{missing_count} symbol(s) have no bars in {self.bars_path}, first {metrics['first']}"
            )
        return FilteredBars(matched_df, metrics["others"] > 0)


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    raw_df = spark.read.text(f"{folder}/{MANIFEST_NAME}", wholetext=True)
    return parse_manifests(raw_df.selectExpr("0L AS manifest_id", "value AS body"))


def _read_external_metadata(spark: SparkSession, folder: str) -> dict[str, str | None]:
    fields = (
        "generated_at",
        "contents",
        "metadata_path",
        "daily_bars_path",
        f"{pad_code('get(symbols, 0)')} AS first",
    )
    row = _read_manifest(spark, folder).where("readable").selectExpr(*fields).first()
    if row is None:
        raise SnapshotError(
            f"the manifest at {folder}/{MANIFEST_NAME} is not a complete JSON object"
        )
    return row.asDict()


def load_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """Open a published snapshot, which starts no job, or any folder that directly holds a ``manifest.json``."""
    fs = HadoopFileSystem(spark, folder)
    live_versions = VersionDirectory(spark, folder).live()
    folder = fs.absolute(live_versions[-1].folder if live_versions else folder)
    if not fs.exists(manifest_path := f"{folder}/{MANIFEST_NAME}"):
        raise FileNotFoundError(f"no snapshot manifest at {manifest_path}")

    metadata = (
        live_versions and live_versions[-1].notes.get("manifest")
    ) or _read_external_metadata(spark, folder)
    master_path = _resolve_path(
        fs, folder, metadata.get("metadata_path") or DEFAULT_MASTER_LOCATION
    )
    bars_path = _resolve_path(
        fs, folder, metadata.get("daily_bars_path") or DEFAULT_BARS_LOCATION
    )
    if metadata.get("contents") != _BARS_ONLY and not HadoopFileSystem(
        spark, master_path
    ).exists(master_path):
        raise FileNotFoundError(
            f"the master of the snapshot at {folder} is not at {master_path}"
        )
    has_symbol_files = "first" in metadata and HadoopFileSystem(
        spark, bars_path
    ).is_file(f"{bars_path}/{metadata['first']}.parquet")
    symbols_path = metadata.get("symbols_path")
    return Snapshot(
        spark,
        folder,
        metadata["generated_at"],
        master_path,
        bars_path,
        symbols_path,
        has_symbol_files,
    )


def _resolve_path(fs: HadoopFileSystem, folder: str, location: str) -> str:
    """Resolve a relative path against the snapshot directory, unless it exists only under the working directory."""
    if location.startswith("/") or urlparse(location).scheme:
        return location
    resolved_path = f"{folder}/{location}"
    return (
        location
        if not fs.exists(resolved_path) and fs.exists(location)
        else resolved_path
    )


def publish_snapshot(
    lake: Lake,
    name: str | None = None,
    *,
    master_provider: str = LISTS_PROVIDER,
    update_latest: bool = True,
    master: LocatedDataFrame | None = None,
    bars: LocatedDataFrame | None = None,
) -> str:
    """Publish a master and bars (default: the lake's current ones) without modifying or validating the data.

    The name defaults to the current UTC timestamp. An existing snapshot with the same name is replaced, and all
    others are kept. Nothing is written if either input is missing; an explicitly passed empty master counts as
    missing. The bars are clustered by code. Returns the snapshot directory.
    """
    name = f"{datetime.now(UTC):%Y-%m-%dT%H%M%S}" if name is None else name
    snapshot_dir = lake.snapshot_folder(name)
    if master is None:
        master = lake.masters.current(master_provider)
    elif master.rows.isEmpty():
        raise FileNotFoundError(
            f"no master of provider {master_provider!r} at {master.path}"
        )
    if bars is None:
        # The bar store is already clustered by code, so no shuffle is needed.
        bars = LocatedDataFrame(
            lake.bars.read().sortWithinPartitions("code"), lake.bars.path
        )
    else:
        require_columns(bars.rows, ("code", "date"), "publishing a snapshot")
        bars = LocatedDataFrame(clustered_by_code(bars.rows), bars.path)

    metadata = {}
    with VersionDirectory(
        lake.spark, HadoopFileSystem(lake.spark, snapshot_dir).absolute(snapshot_dir)
    ).writing(manifest=metadata) as folder:
        metadata |= _build_snapshot_metadata(folder) | {
            "metadata_provider": master_provider,
            "daily_bars_provider": lake.feed.provider,
            "adjust": lake.feed.adjust,
            "frequency": lake.feed.frequency,
            "metadata_path": f"{folder}/master",
            "daily_bars_path": f"{folder}/daily_bars",
            "source_metadata_path": master.path,
            "source_daily_bars_path": bars.path,
        }
        _, published_bars_df = run_concurrently(
            lake.spark,
            [
                lambda: master.rows.write.parquet(metadata["metadata_path"]),
                lambda: materialize_to_parquet(bars.rows, metadata["daily_bars_path"]),
            ],
        )
        manifest = _write_symbols_and_build_manifest(published_bars_df, metadata)
        _write_manifest(manifest, folder)

    if update_latest and name != LATEST:
        with VersionDirectory(lake.spark, lake.snapshot_folder(LATEST)).writing(
            manifest=metadata
        ) as folder:
            _write_manifest(manifest, folder)
    return snapshot_dir


def register_snapshot(lake: Lake, bars: LocatedDataFrame, name: str = LATEST) -> str:
    """Register already stored bars as a snapshot with no master. The bars are not copied and must not change."""
    snapshot_dir = lake.snapshot_folder(name)
    metadata = {}
    with VersionDirectory(
        lake.spark, HadoopFileSystem(lake.spark, snapshot_dir).absolute(snapshot_dir)
    ).writing(manifest=metadata) as folder:
        bars_path = HadoopFileSystem(lake.spark, bars.path).absolute(bars.path)
        metadata |= _build_snapshot_metadata(folder) | {
            "daily_bars_path": bars_path,
            "contents": _BARS_ONLY,
        }
        _write_manifest(_write_symbols_and_build_manifest(bars.rows, metadata), folder)
    return snapshot_dir


def _build_snapshot_metadata(folder: str) -> dict[str, str]:
    now = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    return {
        "generated_at": now,
        "snapshot_dir": folder,
        "symbols_path": f"{folder}/symbols",
    }


def _write_symbols_and_build_manifest(
    bars: DataFrame, metadata: dict[str, str]
) -> DataFrame:
    """Write the symbol table for ``bars`` and return the manifest derived from it."""
    symbols_df = symbol_table(
        bars.selectExpr("string(code) AS code", "date")
    ).sortWithinPartitions("code")
    summary_df = describe_symbols(
        materialize_to_parquet(symbols_df, metadata["symbols_path"])
    )
    return summary_df.selectExpr(
        *[f"{text_literal(value)} AS {key}" for key, value in metadata.items()], "*"
    )


def _write_manifest(manifest: DataFrame, folder: str) -> None:
    manifest.write.json(f"{folder}/{MANIFEST_NAME}", ignoreNullFields=False)
