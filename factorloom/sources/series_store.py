"""Time series stored as a bucketed Spark table, so that downstream queries need no shuffle.

Computing features from bars takes two shuffles: one to deduplicate dates and one to partition by code.
This store performs both once, at write time. It holds typed, deduplicated series (so even a frequently polled
code stays small) in sorted files bucketed by code. Spark then knows that each code is in a single partition,
and plans windows, per-series passes, and aggregations or joins by code without an exchange.

Spark can only get bucketing metadata from a catalog. The schema and bucket count are therefore saved in each
version's commit marker, and readers and writers register the directory as an external table only for as long
as Spark needs to resolve it.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorloom.functions.text import text_literal
from factorloom.operators.bars import deduplicate_bars
from factorloom.operators.frames import require_positive
from factorloom.operators.joins import broadcast_or_salted_join
from factorloom.operators.universe import pad_symbols
from factorloom.sources.files import HadoopFileSystem
from factorloom.sources.versions import VersionDirectory
from factorloom.workspace import parquet_writer

# Each task reads a whole bucket; this many bars is about 100 MB of Parquet.
ROWS_PER_BUCKET = 4_000_000


class SeriesStore:
    """The time series of all codes under one path. As with all lake tables, each write adds a new version."""

    def __init__(
        self, spark: SparkSession, path: str, rows_per_bucket: int = ROWS_PER_BUCKET
    ):
        require_positive(rows_per_bucket=rows_per_bucket)
        self.spark = spark
        self.versions = VersionDirectory(
            spark, HadoopFileSystem(spark, path).absolute(path)
        )
        self.rows_per_bucket = rows_per_bucket

    @property
    def buckets(self) -> int:
        return self.versions.newest().notes["buckets"]

    def replace(self, bars_df: DataFrame) -> DataFrame:
        """Overwrite the store with the deduplicated bars and return its contents. Bucket count scales with row count."""
        num_buckets = self._buckets_for(bars_df.count())
        return self._write(
            deduplicate_bars(bars_df).repartition(num_buckets, "code"), num_buckets
        )

    def upsert(self, bars_df: DataFrame) -> DataFrame:
        """Replace the entire series of each code in ``bars_df`` and return the store's contents.

        Other codes are copied to the new version within their existing buckets, without a shuffle. The store is
        rebucketed only when it needs more than twice its current bucket count.
        """
        if not self.versions.live():
            return self.replace(bars_df)
        existing_df = self.read()
        num_buckets = self.buckets
        unchanged_df = broadcast_or_salted_join(
            existing_df,
            bars_df.select("code").distinct(),
            ["code"],
            "left_anti",
            salts=1,
        )
        unchanged_df = unchanged_df.select(existing_df.columns)
        updates_df = deduplicate_bars(bars_df).select(existing_df.columns)
        if (
            required_buckets := self._buckets_for(
                unchanged_df.count() + bars_df.count()
            )
        ) > 2 * num_buckets:
            return self._write(
                unchanged_df.union(updates_df).repartition(required_buckets, "code"),
                required_buckets,
            )
        return self._write(
            unchanged_df.union(updates_df.repartition(num_buckets, "code")), num_buckets
        )

    def read(self, symbols: Sequence[str] | None = None) -> DataFrame:
        """Read the series for the given symbols (default: all), scanning only the buckets that contain them."""
        version_dir, metadata = self.versions.newest()
        with self._external_table() as table_name:
            self.spark.sql(f"""
                CREATE TABLE {table_name} ({StructType.fromJson(metadata["schema"]).toDDL()}) USING parquet
                CLUSTERED BY (code) SORTED BY (code, date) INTO {metadata["buckets"]} BUCKETS
                LOCATION {text_literal(version_dir)}""")
            series_df = self.spark.table(table_name)
        return (
            series_df
            if symbols is None
            else series_df.where(F.col("code").isin(pad_symbols(symbols)))
        )

    def _buckets_for(self, row_count: int) -> int:
        target_buckets = max(
            math.ceil(row_count / self.rows_per_bucket),
            self.spark.sparkContext.defaultParallelism,
        )
        return min(
            target_buckets,
            int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )

    def _write(self, series_df: DataFrame, num_buckets: int) -> DataFrame:
        writer = (
            parquet_writer(series_df)
            .bucketBy(num_buckets, "code")
            .sortBy("code", "date")
        )
        metadata = {
            "schema": series_df.schema.toNullable().jsonValue(),
            "buckets": num_buckets,
        }
        with self.versions.writing(
            **metadata
        ) as version_dir, self._external_table() as table_name:
            writer.option("path", version_dir).saveAsTable(table_name)
        return self.read()

    @contextmanager
    def _external_table(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit. Dropping an external table preserves its files."""
        table_name = f"factorloom_series_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
