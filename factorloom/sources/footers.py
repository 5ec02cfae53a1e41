"""Collect row counts and column types from Parquet footers.

A Spark scan requires a single type per column and cannot distinguish a missing column from a null one. A directory
of independently written files is therefore inspected here first, then read with one scan per *layout* (file schema).

All I/O goes through Spark's file systems. A small file costs one request whether or not it is read in full,
so tasks fetch the whole file and extract the footer. For the few large files, only the footer is fetched.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom.concurrency import run_concurrently
from factorloom.operators.frames import create_small_dataframe
from factorloom.sources.files import HadoopFileSystem

SMALL_FILE_BYTES = 8 << 20
FILE_STEM = r"regexp_replace(url_decode(replace(_metadata.file_name, '+', '%2B')), r'\.parquet\z', '')"

# A layout maps each column to a Spark type or one of these markers. INSTANT is followed by its unit and time zone.
ABSENT = "absent"
ALWAYS_NULL = "void"
INSTANT = "instant"
_FILE_METADATA_SCHEMA = (
    "path string, stem string, row_count long, layout string, fault string"
)
_TRAILER_BYTES = 8
_TASKS_PER_CORE = 4


class FileMetadata(NamedTuple):
    """A file's path and stem, with either its row count and JSON ``layout`` or an error message in ``fault``."""

    path: str
    stem: str
    row_count: int | None
    layout: str | None
    fault: str | None


def _spark_type_name(arrow_type: pa.DataType, physical_type: str | None) -> str:
    """Return the type that Spark uses to read the stored column, falling back to the Arrow type name."""
    types = pa.types
    arrow_type = (
        arrow_type.value_type if pa.types.is_dictionary(arrow_type) else arrow_type
    )
    if types.is_timestamp(arrow_type):
        return (
            "timestamp"
            if physical_type == "INT96"
            else f"{INSTANT} {arrow_type.unit} {arrow_type.tz or 'UTC'}"
        )
    if types.is_integer(arrow_type):
        bits = arrow_type.bit_width + types.is_unsigned_integer(arrow_type)
        return "int" if bits <= 32 else "bigint" if bits <= 64 else "decimal(20,0)"
    if types.is_decimal128(arrow_type):
        return f"decimal({arrow_type.precision},{arrow_type.scale})"
    if (
        types.is_string(arrow_type)
        or types.is_large_string(arrow_type)
        or types.is_string_view(arrow_type)
    ):
        return "string"
    return (
        "date"
        if types.is_date(arrow_type)
        else ALWAYS_NULL if types.is_null(arrow_type) else str(arrow_type)
    )


def _parse_footer(
    path: str, stem: str, footer: bytes, columns: Sequence[str]
) -> FileMetadata:
    try:
        metadata = pq.read_metadata(pa.BufferReader(footer))
        physical_types = {
            column.path: column.physical_type for column in metadata.schema
        }
        arrow_types = {
            field.name: field.type for field in metadata.schema.to_arrow_schema()
        }
    except (pa.ArrowException, OSError) as exc:
        return FileMetadata(path, stem, None, None, str(exc))
    layout = {
        name: (
            _spark_type_name(arrow_types[name], physical_types.get(name))
            if name in arrow_types
            else ABSENT
        )
        for name in columns
    }
    return FileMetadata(path, stem, metadata.num_rows, json.dumps(layout), None)


def _scan_small_files(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_FILE_METADATA_SCHEMA))

    def parse_footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [
                _parse_footer(**file, columns=columns)._asdict()
                for file in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(records, schema)

    length_bytes_expr = ", ".join(
        f"substr(content, {offset - _TRAILER_BYTES}, 1)" for offset in (3, 2, 1, 0)
    )
    footer_size_expr = f"int(least(bigint(conv(hex(concat({length_bytes_expr})), 16, 10)) + {_TRAILER_BYTES}, length))"
    return files_df.selectExpr(
        "path", "stem", f"substr(content, -{footer_size_expr}) AS footer"
    ).mapInArrow(parse_footers, _FILE_METADATA_SCHEMA)


def _scan_large_file(
    spark: SparkSession, file: FileMetadata, columns: Sequence[str]
) -> FileMetadata:
    fs = HadoopFileSystem(spark, file.path)
    trailer = fs.read_end(file.path, _TRAILER_BYTES)
    footer_size = (
        int.from_bytes(trailer[:4], "little") if trailer.endswith(b"PAR1") else 0
    )
    return _parse_footer(
        file.path,
        file.stem,
        fs.read_end(file.path, footer_size + _TRAILER_BYTES),
        columns,
    )


def collect_file_metadata(
    spark: SparkSession,
    directory: str,
    columns: Sequence[str],
    where: str = "true",
    small_bytes: int = SMALL_FILE_BYTES,
) -> list[FileMetadata]:
    """Collect the layout of ``columns`` for each Parquet file under a directory whose ``stem`` matches a SQL predicate.

    The result is sorted by path and has one small entry per file, comparable in size to Spark's own file listing.
    """
    if not HadoopFileSystem(spark, directory).exists(directory):
        raise FileNotFoundError(f"no files at {directory}")
    all_files_df = spark.read.load(
        directory, "binaryFile", pathGlobFilter="*.parquet", recursiveFileLookup=True
    )
    files_df = all_files_df.selectExpr("*", f"{FILE_STEM} AS stem").where(where)
    # Coalesce because Spark assigns only a few dozen small files to each task, so task startup would dominate.
    num_partitions = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    metadata_df = _scan_small_files(
        files_df.where(f"length <= {small_bytes}").coalesce(num_partitions), columns
    ).unionByName(
        files_df.where(f"length > {small_bytes}")
        .select("path", "stem")
        .coalesce(num_partitions),
        allowMissingColumns=True,
    )
    files = [FileMetadata(*row) for row in metadata_df.collect()]
    large_file_scans = [
        partial(_scan_large_file, spark, file, columns)
        for file in files
        if not file.layout and not file.fault
    ]
    scanned_files = [
        *(file for file in files if file.layout or file.fault),
        *run_concurrently(spark, large_file_scans),
    ]
    return sorted(
        [*scanned_files, *_find_empty_files(all_files_df, scanned_files, where)],
        key=lambda file: file.path,
    )


def _find_empty_files(
    all_files_df: DataFrame, scanned_files: Sequence[FileMetadata], where: str
) -> list[FileMetadata]:
    """Find zero-byte files, which Spark lists but never assigns to a task."""
    if len(paths := all_files_df.inputFiles()) == len(scanned_files):
        return []
    non_empty_paths = {
        urlparse(row[0]).path
        for row in all_files_df.select("_metadata.file_path").collect()
    }
    empty_paths = [
        unquote(path) for path in paths if urlparse(path).path not in non_empty_paths
    ]
    paths_with_stems = [
        (path, path.rpartition("/")[2].removesuffix(".parquet")) for path in empty_paths
    ]
    empty_files_df = create_small_dataframe(
        all_files_df.sparkSession, paths_with_stems, "path string, stem string"
    ).where(where)
    return [
        FileMetadata(*row, None, None, "it is empty")
        for row in empty_files_df.collect()
    ]
