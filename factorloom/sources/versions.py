"""Versioned storage with atomic commits: write a new folder, then add a commit marker.

Nothing is overwritten or deleted. An interrupted run leaves an uncommitted folder that readers
ignore, and a reader keeps its snapshot while a writer commits newer data. Each path supports one writer
at a time. :mod:`factorloom.sources.retention` lists the folders that a retention policy may delete.
"""

import json
import math
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorloom.operators.frames import (
    aggregate,
    first_per_key,
    quoted,
    require_columns,
)
from factorloom.operators.joins import broadcast_or_salted_join
from factorloom.sources.files import HadoopFileSystem
from factorloom.workspace import parquet_writer

_COMMIT_MARKER = "_COMPLETE"
_BUCKET_COLUMN = "key_bucket"
_VERSION_FOLDER_PATTERN = re.compile(r"version=\d{10}")


def is_version_name(name: str) -> bool:
    return _VERSION_FOLDER_PATTERN.fullmatch(name) is not None


def _parse_version_number(folder: str) -> int:
    return int(folder.rpartition("=")[2])


class Version(NamedTuple):
    """A committed version folder and the metadata stored in its commit marker."""

    folder: str
    notes: dict


class VersionDirectory:
    """The numbered version folders under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._files = HadoopFileSystem(spark, path)

    def _folders(self) -> list[str]:
        return [
            f"{self.path}/{name}"
            for name in self._files.names_in(self.path)
            if is_version_name(name)
        ]

    def live(self) -> list[Version]:
        """Return the versions visible to readers, oldest first.

        A version supersedes all earlier ones, except those numbered up to its ``builds_on`` metadata value.
        """
        versions, max_version = [], math.inf
        for folder in reversed(self._folders()):
            if _parse_version_number(folder) <= max_version and self._files.exists(
                f"{folder}/{_COMMIT_MARKER}"
            ):
                versions.append(
                    Version(
                        folder,
                        json.loads(self._files.read_text(f"{folder}/{_COMMIT_MARKER}")),
                    )
                )
                max_version = versions[-1].notes.get("builds_on", 0)
        return versions[::-1]

    def required(self) -> list[Version]:
        """Return the live versions, raising ``FileNotFoundError`` if there are none."""
        live_versions = self.live()
        if not live_versions:
            raise FileNotFoundError(f"nothing is stored at {self.path}")
        return live_versions

    def newest(self) -> Version:
        return self.required()[-1]

    def superseded(self) -> list[str]:
        """Return the folders of superseded versions and aborted writes. A manifest may still reference them."""
        live_folders = [version.folder for version in self.live()]
        return [
            folder
            for folder in self._folders()
            if live_folders and folder < live_folders[-1] and folder not in live_folders
        ]

    @contextmanager
    def writing(self, **metadata) -> Iterator[str]:
        """Yield the next version folder, and commit it if the block succeeds."""
        folders = self._folders()
        next_version = _parse_version_number(folders[-1]) + 1 if folders else 1
        folder = f"{self.path}/version={next_version:010d}"
        yield folder
        self._files.create_text(f"{folder}/{_COMMIT_MARKER}", json.dumps(metadata))


class VersionedTable:
    """A merge-on-read Parquet table that supports full replacement and upserts by key.

    An upsert writes only its own rows, so its cost depends on the size of the change, not of the
    table. By default, all rows for a key come from the latest version that contains the key. With
    ``precedence``, a SQL sort order, each key has one row: the first in that order, regardless of write time.
    Versions are compacted once ``compact_after`` upserts have accumulated.

    ``cluster`` clusters the rows of every write. Alternatively, ``buckets`` hash-partitions them into that many
    folders by the first key column, so reads by key can prune partitions. The first write fixes the bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        *,
        precedence: str | None = None,
        compact_after: int = 16,
        cluster: Callable[[DataFrame], DataFrame] | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.precedence = precedence
        self.compact_after = compact_after
        self.cluster = cluster
        self.buckets = buckets
        self.versions = VersionDirectory(spark, path)

    def exists(self) -> bool:
        return bool(self.versions.live())

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the whole table with ``df`` and return the written rows, read back from storage."""
        return self._write(df, on_top_of=[])

    def upsert(self, df: DataFrame, *, clustered: bool = False) -> DataFrame:
        """Upsert ``df``, whose keys must not be null, and return the written rows, read back from storage.

        Set ``clustered`` if the rows are already clustered the way the table would cluster them.
        """
        if not self.key:
            raise ValueError(f"the table at {self.path} has no key to upsert by")
        require_columns(df, self.key, "upsert")
        if len(self.versions.live()) > self.compact_after:
            self._fold()
        return self._write(df, on_top_of=self.versions.live(), clustered=clustered)

    def upsert_and_gather(self, df: DataFrame, *group_columns: str) -> DataFrame:
        """Upsert ``df`` and return all current rows that match an upserted row on ``group_columns``."""
        was_empty = not self.exists()
        upserted = self.upsert(df)
        return (
            upserted
            if was_empty
            else self.read(upserted.select(*group_columns).distinct())
        )

    def _fold(self) -> None:
        """Compact the latest versions. To keep small changes cheap, skip older ones larger than all later ones combined."""
        versions = self.versions.live()
        fs = HadoopFileSystem(self.spark, self.path)
        sizes = [fs.size(version.folder) for version in versions]
        num_skipped = 0
        while num_skipped < len(versions) - 2 and sizes[num_skipped] > sum(
            sizes[num_skipped + 1 :]
        ):
            num_skipped += 1
        self._write(
            self._merged(versions[num_skipped:]), on_top_of=versions[:num_skipped]
        )

    def _write(
        self, df: DataFrame, on_top_of: Sequence[Version], clustered: bool = False
    ) -> DataFrame:
        base_version = _parse_version_number(on_top_of[-1].folder) if on_top_of else 0
        buckets = on_top_of[-1].notes.get("buckets") if on_top_of else self.buckets
        with self.versions.writing(
            builds_on=base_version, schema=df.schema.jsonValue(), buckets=buckets
        ) as folder:
            if buckets:
                bucketed = df.selectExpr(
                    "*", f"{self._bucket(buckets)} AS {_BUCKET_COLUMN}"
                ).hint("rebalance", _BUCKET_COLUMN)
                parquet_writer(
                    bucketed.sortWithinPartitions(_BUCKET_COLUMN, *self.key)
                ).partitionBy(_BUCKET_COLUMN).save(folder)
            else:
                parquet_writer(
                    df if clustered or self.cluster is None else self.cluster(df)
                ).save(folder)
            return (
                self.spark.read.schema(df.schema).parquet(folder).drop(_BUCKET_COLUMN)
            )

    def _bucket(self, buckets: int) -> str:
        return f"int(pmod(xxhash64({quoted(self.key[0])}), {buckets}))"

    def read(self, key_filter: DataFrame | None = None) -> DataFrame:
        """Read the current rows. ``key_filter`` restricts them to the given key values before any shuffle."""
        return self._merged(self.versions.required(), key_filter)

    def read_greatest_key(self, condition: Column) -> tuple[Row, DataFrame] | None:
        """Return the greatest key matching ``condition`` and its current rows, or ``None``. Requires no join."""
        df = self._scan(self.versions.required()).where(condition)
        max_key = (
            df.select(*self.key, "version")
            .orderBy([*self.key, "version"], ascending=False)
            .first()
        )
        if max_key is None:
            return None
        for name, value in max_key.asDict().items():
            df = df.where(F.col(name) == value)
        return max_key, df.drop("version")

    def _scan(
        self, versions: Sequence[Version], key_filter: DataFrame | None = None
    ) -> DataFrame:
        """Read all rows of the given versions using the latest version's schema, plus a ``version`` column.

        Buckets that contain no key from ``key_filter`` are pruned.
        """
        schema = StructType.fromJson(versions[-1].notes["schema"])
        buckets = versions[-1].notes.get("buckets")
        if buckets:
            schema = schema.add("version", "integer").add(_BUCKET_COLUMN, "integer")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*[version.folder for version in versions])
        if buckets and key_filter is not None and self.key[0] in key_filter.columns:
            df = df.where(
                F.col(_BUCKET_COLUMN).isin(
                    key_filter.selectExpr(
                        f"collect_set({self._bucket(buckets)})"
                    ).first()[0]
                )
            )
        return df.drop(_BUCKET_COLUMN)

    def _merged(
        self, versions: Sequence[Version], key_filter: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan(versions, key_filter)
        if key_filter is not None:
            df = broadcast_or_salted_join(
                df, key_filter, key_filter.columns, "left_semi", spread_by=df.columns
            ).select(df.columns)
        if len(versions) == 1:
            return df.drop("version")
        if self.precedence is not None:
            return first_per_key(df.drop("version"), self.key, self.precedence)

        changes = df.where(f"version > {_parse_version_number(versions[0].folder)}")
        latest_versions = aggregate(changes, self.key, "max(version) AS _owner")
        joined = broadcast_or_salted_join(
            df, latest_versions, self.key, "left", spread_by=df.columns
        )
        return (
            joined.where("version = coalesce(_owner, version)")
            .select(df.columns)
            .drop("version")
        )
