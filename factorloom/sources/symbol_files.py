"""Read and import bars stored as one Parquet file per symbol, as written by single-machine tools.

Each file's schema was inferred from its own rows, so volume may be an integer in one and a double in the next.
Files are grouped by the schema in their footers, and each group is read with a native scan and cast to common
types. This preserves column pruning, lets large files be split across tasks, and avoids writing a copy.

An import needs several passes, and opening a small file costs more than decoding it. It therefore scans the files
once into a compact intermediate table, then validates and clusters the bars from there.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from factorloom.errors import DataError, SchemaError
from factorloom.functions.codes import pad_code
from factorloom.functions.dates import format_iso_date, utc_date
from factorloom.functions.text import sql_string_list, text_literal
from factorloom.operators.frames import aggregate, assign, create_small_dataframe
from factorloom.operators.joins import broadcast_or_salted_join
from factorloom.operators.universe import pad_symbols
from factorloom.schemas import BAR_COLUMNS, MEASURES, TABLE_SCHEMAS
from factorloom.sources.footers import (
    ABSENT,
    ALWAYS_NULL,
    FILE_STEM,
    INSTANT,
    FileMetadata,
    collect_file_metadata,
)
from factorloom.sources.versions import VersionedTable
from factorloom.workspace import materialize

_REJECTED_FILE_MESSAGE = "refused the bar file"
_ROWS_PER_TASK = 500_000
_TICKS_PER_SECOND = {"ms": 10**3, "us": 10**6, "ns": 10**9}
_NUMERIC_TYPES = {"int", "bigint", "float", "double", "decimal", ALWAYS_NULL}
_SUPPORTED_TYPES = dict.fromkeys(MEASURES, _NUMERIC_TYPES) | {
    "code": {"string", "int", "bigint", ALWAYS_NULL},
    "date": {"string", "int", "bigint", "date", "timestamp", INSTANT, ALWAYS_NULL},
}


def _list_validated_files(
    spark: SparkSession, folder: str, symbols: Sequence[str] | None = None
) -> list[FileMetadata]:
    file_filter = (
        "true"
        if symbols is None
        else f"{pad_code('stem')} IN ({sql_string_list(pad_symbols(symbols)) or 'NULL'})"
    )
    files = collect_file_metadata(spark, folder, BAR_COLUMNS, file_filter)
    for file in files:
        if file.fault:
            raise DataError(f"{_REJECTED_FILE_MESSAGE} {file.path}: {file.fault}")
        schema = json.loads(file.layout)
        if missing := [name for name, dtype in schema.items() if dtype == ABSENT]:
            raise SchemaError(
                f"{_REJECTED_FILE_MESSAGE} {file.path}: missing required columns {missing}"
            )
        unsupported = {
            name: dtype
            for name, dtype in schema.items()
            if re.split("[ (]", dtype)[0] not in _SUPPORTED_TYPES[name]
        }
        if unsupported and file.row_count:
            raise SchemaError(
                f"{_REJECTED_FILE_MESSAGE} {file.path}: columns of unusable types {unsupported}"
            )
    return files


def _date_to_string_sql(dtype: str) -> str:
    """Return SQL that formats ``date`` as a string. Instants are read as integers, as Spark has no nanosecond type."""
    if not dtype.startswith(INSTANT):
        return format_iso_date(utc_date("date") if dtype == "timestamp" else "date")
    _, unit, zone = dtype.split()
    seconds = (
        f"(date - pmod(date, {_TICKS_PER_SECOND[unit]})) DIV {_TICKS_PER_SECOND[unit]}"
    )
    utc_timestamp = f"timestampadd(SECOND, {seconds}, TIMESTAMP_NTZ '1970-01-01')"
    return format_iso_date(
        f"date(convert_timezone('UTC', {text_literal(zone)}, {utc_timestamp}))"
    )


def _scan(
    spark: SparkSession, schema: dict[str, str], paths: Sequence[str]
) -> DataFrame:
    read_schema = {
        name: "bigint" if INSTANT in dtype else dtype
        for name, dtype in schema.items()
        if dtype != ALWAYS_NULL
    }
    reader = spark.read.schema(
        ", ".join(f"{name} {dtype}" for name, dtype in read_schema.items())
        or "nothing int"
    )
    df = reader.parquet(
        *(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths),
        recursiveFileLookup=True,
    )
    return assign(
        df, {name: "NULL" for name in schema.keys() - read_schema.keys()}
    ).selectExpr(
        "_metadata.row_index AS row_id",
        f"{pad_code(f'coalesce(string(code), {FILE_STEM})')} AS code",
        f"{_date_to_string_sql(schema['date'])} AS date",
        *(f"double({name}) AS {name}" for name in MEASURES),
        "_metadata.file_path AS file",
    )


@contextmanager
def _report_unreadable_files() -> Iterator[None]:
    """Re-raise file read failures as ``DataError``. A file with a valid footer may still have corrupt pages."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as exc:
        if match := re.search(
            r"FAILED_READ_FILE.*? reading file (\S+\.parquet)", str(exc)
        ):
            raise DataError(
                f"{_REJECTED_FILE_MESSAGE} {match[1]}: its rows cannot be read"
            ) from exc
        raise


def _coalesce_by_row_count(bars: DataFrame, row_count: int) -> DataFrame:
    """Coalesce partitions to avoid small output files, since Spark packs only a few dozen small files into a task."""
    return bars.coalesce(
        max(
            2 * bars.sparkSession.sparkContext.defaultParallelism,
            row_count // _ROWS_PER_TASK,
        )
    )


def _read_bars(
    spark: SparkSession, files: Sequence[FileMetadata], *, scan_once: bool = False
) -> DataFrame:
    paths_by_schema = defaultdict(list)
    for file in files:
        if file.row_count:
            paths_by_schema[file.layout].append(file.path)
    if not paths_by_schema:
        return create_small_dataframe(spark, [], TABLE_SCHEMAS["daily_bars"])
    bars = reduce(
        DataFrame.union,
        (
            _scan(spark, json.loads(schema), paths)
            for schema, paths in paths_by_schema.items()
        ),
    )

    with _report_unreadable_files():
        if scan_once:
            bars = materialize(
                _coalesce_by_row_count(bars, sum(file.row_count for file in files)),
                "imported-bars",
            )
        files_by_code = aggregate(
            bars.select("code", "file").distinct(),
            ["code"],
            "min(file) AS first",
            "max(file) AS last",
        )
        if conflict := files_by_code.where("first <> last").orderBy("code").first():
            raise DataError(
                f"{_REJECTED_FILE_MESSAGE} {conflict.last}: {conflict.first} already holds the code {conflict.code}"
            )
    return bars.drop("file")


def read_symbol_files(
    spark: SparkSession, folder: str, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Read all files under a folder, or only those named ``<symbol>.parquet``, into the store's schema.

    ``row_id`` is the bar's row index within its file. A null code defaults to the file stem. An error names any
    file that is unreadable, lacks a bar column, or shares a code with another file, making row order ambiguous.
    """
    return _read_bars(spark, _list_validated_files(spark, folder, symbols))


def import_symbol_files(store: VersionedTable, folder: str) -> int:
    """Replace the full history of each code that has a file, and return the number of bars imported.

    The only cleaning is converting NaN to null, and nothing is written if any file is rejected. An empty file
    deletes the history of the code it is named after, which is the only case that rewrites the whole store.
    """
    spark = store.spark
    files = _list_validated_files(store.spark, folder)
    bars = assign(
        _read_bars(spark, files, scan_once=True),
        {name: f"nanvl({name}, NULL)" for name in MEASURES},
    )
    empty_stems = [(file.stem,) for file in files if not file.row_count]
    deleted_codes = create_small_dataframe(
        spark, empty_stems, "stem string"
    ).selectExpr(f"{pad_code('stem')} AS code")
    with _report_unreadable_files():
        if empty_stems and store.exists() and not store.read(deleted_codes).isEmpty():
            unchanged = broadcast_or_salted_join(
                store.read(),
                deleted_codes.union(bars.select("code")).distinct(),
                ["code"],
                "left_anti",
            )
            store.replace(bars.unionByName(unchanged, allowMissingColumns=True))
        else:
            store.upsert(bars)
    return sum(file.row_count for file in files)
