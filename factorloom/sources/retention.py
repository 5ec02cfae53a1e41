"""Find lake directories that are no longer referenced. Deleting them is left to the storage owner."""

from collections.abc import Iterator

from factorloom.sources.exports import DatasetExport
from factorloom.sources.files import HadoopFileSystem
from factorloom.sources.lake import Lake
from factorloom.sources.snapshots import MANIFEST_NAME, load_snapshot
from factorloom.sources.versions import VersionDirectory, is_version_name


def _versioned_paths(fs: HadoopFileSystem, directory: str) -> Iterator[str]:
    names = fs.names_in(directory)
    if any(map(is_version_name, names)):
        yield directory
        return
    for name in names:
        if (
            name != "audit"
            and not name.endswith(".progress")
            and not fs.is_file(f"{directory}/{name}")
        ):
            yield from _versioned_paths(fs, f"{directory}/{name}")


def find_expired_folders(lake: Lake) -> list[str]:
    """List superseded versions of tables, snapshots and exports, plus orphaned output from interrupted writes.

    A directory is retained while a snapshot manifest (such as that of 'latest') or an export catalog references
    it. Readers that started before it was superseded may still be using it, so let them finish before deleting it.
    """
    spark = lake.spark
    fs = HadoopFileSystem(lake.spark, lake.root)
    candidates, referenced_paths = [], []
    for path in _versioned_paths(fs, fs.absolute(lake.root)):
        versions = VersionDirectory(spark, path)
        if not versions.live():
            continue
        latest_version = versions.newest()
        candidates += (
            DatasetExport(spark, path)
            if "dataset_schema" in latest_version.notes
            else versions
        ).superseded()
        if fs.exists(f"{latest_version.folder}/{MANIFEST_NAME}"):
            snapshot = load_snapshot(spark, path)
            for data_path in (snapshot.master_path, snapshot.bars_path):
                referenced_paths.append(
                    f"{HadoopFileSystem(spark, data_path).absolute(data_path)}/"
                )
    return [
        directory
        for directory in candidates
        if not any(
            data_path.startswith(f"{directory}/") for data_path in referenced_paths
        )
    ]
