"""Column validation and DataFrame helpers built on SQL expressions."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom.errors import SchemaError

_COPIES_PER_TASK = 100_000


def _get_column_names(df_or_schema: DataFrame | StructType) -> set[str]:
    return set(
        df_or_schema.names
        if isinstance(df_or_schema, StructType)
        else df_or_schema.columns
    )


def find_missing_columns(
    df_or_schema: DataFrame | StructType, columns: Iterable[str]
) -> list[str]:
    """Return the ``columns`` missing from a DataFrame or schema, without duplicates."""
    existing = _get_column_names(df_or_schema)
    return [name for name in dict.fromkeys(columns) if name not in existing]


def require_columns(
    df_or_schema: DataFrame | StructType, columns: Iterable[str], step: str
) -> None:
    """Raise ``SchemaError`` if any column required by ``step`` is missing. Does not trigger a Spark job."""
    if missing := find_missing_columns(df_or_schema, columns):
        raise SchemaError(f"{step}: missing required columns {missing}")


def forbid_columns(
    df_or_schema: DataFrame | StructType, columns: Iterable[str], step: str
) -> None:
    """Raise ``SchemaError`` if any column added by ``step`` already exists."""
    if conflicts := sorted(set(columns) & _get_column_names(df_or_schema)):
        raise SchemaError(f"{step}: would overwrite existing columns {conflicts}")


def require_positive(**values: int) -> None:
    """Raise ``ValueError`` if any keyword argument is zero or negative."""
    for name, value in values.items():
        if value <= 0:
            raise ValueError(f"{name} must be positive, not {value}")


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def common_hash_sql(left: DataFrame, right: DataFrame, on: Sequence[str]) -> str:
    """Return SQL that hashes the join keys, cast to common types so that both sides produce the same hash."""
    common_dtypes = (
        left.select(*map(quoted, on)).union(right.select(*map(quoted, on))).dtypes
    )
    return f"xxhash64({', '.join(f'CAST({quoted(name)} AS {dtype})' for name, dtype in common_dtypes)})"


def assign(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions. Replaced columns keep their position."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def aggregate(df: DataFrame, keys: Sequence[str], *expressions: str) -> DataFrame:
    """Evaluate SQL aggregates grouped by ``keys``, or globally if ``keys`` is empty."""
    return df.groupBy(*keys).agg(*map(F.expr, expressions))


def observe_metrics(df: DataFrame, *expressions: str) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an observation of SQL aggregates, computed during its next write with no extra job.

    Write the result without another shuffle, so that Spark counts each task once even if it is retried.
    """
    observation = Observation()
    return df.observe(observation, *map(F.expr, expressions)), observation


def aggregate_date_spans(
    df: DataFrame, keys: Sequence[str], id_expr: str, count_col: str
) -> DataFrame:
    """Return ``first_date``, ``last_date`` and the distinct count of the integer ``id_expr`` (``count_col``) per key.

    Distinct values are tracked in 64-bit bitmaps. The count is exact, and for dense values such as row ids
    and day numbers it shuffles far less data than ``count(DISTINCT)``.
    """
    bitmaps = aggregate(
        df.selectExpr("*", f"shiftright({id_expr}, 6) AS _word"),
        [*keys, "_word"],
        f"bit_or(shiftleft(1L, int({id_expr} & 63))) AS bits",
        "min(date) AS first_date",
        "max(date) AS last_date",
    )
    return aggregate(
        bitmaps,
        keys,
        f"coalesce(sum(bit_count(bits)), 0) AS {count_col}",
        "min(first_date) AS first_date",
        "max(last_date) AS last_date",
    )


def unpivot_features(
    df: DataFrame, features: Sequence[str], value_col: str
) -> DataFrame:
    """Turn the feature columns into rows of ``feature`` and ``value``, keeping all other columns."""
    return df.unpivot(
        [name for name in df.columns if name not in features],
        list(features),
        "feature",
        value_col,
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows per key, sorted by the SQL ``order_by``, such as 'fetched_at DESC, row_id'.

    This is safe for skewed keys: Spark plans it as a window group limit, which limits each key within each task
    before the shuffle. Unlike ``min_by`` on a struct, it also allows column pruning.
    """
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {order_by}) AS _place"
    return df.selectExpr("*", row_number_sql).where(f"_place <= {limit}").drop("_place")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``index_col``. Counts must be positive.

    Copies are generated in chunks distributed across tasks, so a row can be repeated any number of times.
    """
    chunks = df.selectExpr(
        "*", f"explode(sequence(1L, {count_col}, {_COPIES_PER_TASK})) AS _first"
    )
    index_sql = f"explode(sequence(_first, least(_first + {_COPIES_PER_TASK - 1}, {count_col}))) AS {index_col}"
    # Chunks are tiny before the explode, so Spark would coalesce the partitions without an explicit count.
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df), *map(quoted, chunks.columns)
    )
    return repartitioned.selectExpr("* EXCEPT (_first)", index_sql)


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python tuples, such as model weights, without needing a Python worker."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )
