"""Readers for the input tables, each stored as a Parquet file or folder named ``<name>.parquet``."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators.frames import quoted, create_small_dataframe
from factorloom.operators.joins import broadcast_or_salted_join
from factorloom.schemas import TABLE_SCHEMAS
from factorloom.sources.files import HadoopFileSystem

_ROWS_PER_FILE = 2**36


class LocatedDataFrame(NamedTuple):
    """A DataFrame and its source path, which is recorded in reports and manifests."""

    rows: DataFrame
    path: str


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with its stored schema. A declared schema would fill missing columns with nulls."""
    if not HadoopFileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"no table at {path}")
    return spark.read.parquet(path)


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row_id``, ordered by file path and row index, to a DataFrame read directly from Parquet."""
    with_metadata = df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _place"
    )
    paths = sorted(row[0] for row in with_metadata.select("_file").distinct().collect())
    file_numbers = create_small_dataframe(
        df.sparkSession, enumerate(paths), "_file_no long, _file string"
    )
    joined = broadcast_or_salted_join(
        with_metadata, file_numbers, ["_file"], "left", spread_by=["_place"]
    )
    return joined.selectExpr(
        f"_file_no * {_ROWS_PER_FILE} + _place AS row_id", *map(quoted, df.columns)
    )


@dataclass(frozen=True)
class TableReader:
    """Batch and streaming readers for the tables in :data:`~factorloom.schemas.TABLE_SCHEMAS`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the table with its declared schema, which avoids a schema inference job."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def as_stored(self, name: str) -> DataFrame:
        """Read the table with its stored schema, for jobs that must detect missing columns."""
        return read_with_inferred_schema(self.spark, self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream of incoming files."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source treats a plain path as a folder; a glob also matches a single file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
