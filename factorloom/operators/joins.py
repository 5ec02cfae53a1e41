"""Join fact tables with skewed keys to dimension tables that are much smaller but still grow with the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from factorloom.operators.bloom import (
    BLOCK_BYTES,
    estimate_num_blocks,
    split_by_bloom_filter,
)
from factorloom.operators.frames import (
    common_hash_sql,
    observe_metrics,
    quoted,
    get_shuffle_partitions,
)
from factorloom.operators.heavy_hitters import get_frequent_keys, summarize_keys
from factorloom.workspace import materialize

MAX_BROADCAST_ROWS = "spark.factorloom.maxBroadcastRows"
MAX_BROADCAST_BYTES = "spark.factorloom.maxBroadcastBytes"
_DEFAULT_LIMITS = {MAX_BROADCAST_ROWS: 1_000_000, MAX_BROADCAST_BYTES: 64 << 20}
DEFAULT_SALTS = 8

# Several salts can hash to the same partition, so keep each split of a hot key well below the average partition size.
_SPLITS_PER_TASK = 8


def _get_broadcast_limits(df: DataFrame) -> list[int]:
    return [
        int(df.sparkSession.conf.get(key, str(default)))
        for key, default in _DEFAULT_LIMITS.items()
    ]


def fits_broadcast(df: DataFrame, rows: int, size: int) -> bool:
    """Return whether a measured row count and size in bytes are within the ``spark.factorloom`` broadcast limits."""
    max_rows, max_bytes = _get_broadcast_limits(df)
    return rows <= max_rows and size <= max_bytes


def _value_size_sql(expr: str, dtype: DataType, depth: int = 0) -> str:
    if isinstance(dtype, MapType):
        return _value_size_sql(f"to_json({expr})", StringType())
    if isinstance(dtype, StringType | BinaryType):
        return f"8L + coalesce(octet_length({expr}), 0)"
    if isinstance(dtype, StructType):
        return " + ".join(
            [
                "8L",
                *(
                    _value_size_sql(
                        f"{expr}.{quoted(field.name)}", field.dataType, depth
                    )
                    for field in dtype
                ),
            ]
        )
    if isinstance(dtype, ArrayType):
        item_size = _value_size_sql(f"item_{depth}", dtype.elementType, depth + 1)
        return f"coalesce(aggregate({expr}, 16L, (so_far_{depth}, item_{depth}) -> so_far_{depth} + {item_size}), 8)"
    return "8L"


def total_bytes_sql(df: DataFrame) -> str:
    """Return a SQL aggregate that estimates the DataFrame's in-memory size in bytes."""
    field_sizes = (
        _value_size_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    return f"coalesce(sum(8L + {' + '.join(field_sizes)}), 0)"


def compute_salt_counts(facts: DataFrame, on: Sequence[str]) -> DataFrame | int:
    """Return each hot ``_key`` and the number of ``_salts`` needed to split it, using one pass over the join keys.

    The frequency summary has a fixed capacity, so the result never exceeds 16 rows per shuffle partition.
    If it is empty or still too large to broadcast, a single salt count for all keys is returned instead.
    """
    num_splits = _SPLITS_PER_TASK * get_shuffle_partitions(facts)
    keys = facts.select(*map(quoted, on)).toDF(*(f"key_{i}" for i in range(len(on))))
    hot_keys = get_frequent_keys(
        summarize_keys(keys, keys.columns, capacity=2 * num_splits),
        share=1 / num_splits,
    )
    salts_sql = f"int(ceil(most_rows / total_rows * {num_splits})) AS _salts"
    salt_counts = hot_keys.selectExpr(
        f"struct({', '.join(keys.columns)}) AS _key", salts_sql
    )
    observed, metrics = observe_metrics(
        salt_counts, "count(*) AS rows", f"{total_bytes_sql(salt_counts)} AS size"
    )
    materialized = materialize(observed, "salts")
    if not metrics.get["rows"]:
        return 1
    return (
        materialized if fits_broadcast(materialized, **metrics.get) else DEFAULT_SALTS
    )


def _add_salt_counts(
    rows: DataFrame, on: Sequence[str], salts: int | DataFrame
) -> DataFrame:
    if isinstance(salts, int):
        return rows.selectExpr("*", f"{salts} AS _salts")
    join_condition = " AND ".join(
        f"{quoted(name)} <=> _key.key_{i}" for i, name in enumerate(on)
    )
    joined = rows.join(F.broadcast(salts), F.expr(join_condition), "left")
    return joined.selectExpr("* EXCEPT (_key, _salts)", "coalesce(_salts, 1) AS _salts")


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = ("row_id",),
    salts: int | DataFrame = DEFAULT_SALTS,
) -> DataFrame:
    """Join on salted keys; ``how`` must be inner or a left join type. Spark can still broadcast a small dimension.

    The salt distributes each key's fact rows across several tasks. It is hashed from ``spread_by``, so it is
    deterministic across task retries. It also forces a dedicated shuffle on both sides, which adaptive
    query execution needs in order to split any partitions that are still skewed.

    The dimension is replicated once per salt. ``salts`` is either one count for all keys or the result of
    :func:`compute_salt_counts`, in which case only hot keys are replicated, in proportion to their row counts.
    """
    salt_sql = f"pmod(hash({', '.join(map(quoted, spread_by))}), _salts) AS _salt"
    salted = _add_salt_counts(facts, on, salts).selectExpr(
        "* EXCEPT (_salts)", salt_sql
    )
    replicated = _add_salt_counts(dimension, on, salts).selectExpr(
        "* EXCEPT (_salts)", "explode(sequence(0, _salts - 1)) _salt"
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def grid_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], spread_by: tuple[str, str]
) -> DataFrame:
    """Inner join two large tables, either or both of which may be skewed. Requires an extra scan of the join keys.

    On each side, a key's rows are salted by a hash of that side's ``spread_by`` column, with a salt count
    proportional to their share of both tables. Each pair of left and right salts is then joined separately.
    """
    hashed = [
        df.selectExpr("*", f"{common_hash_sql(left, right, on)} AS _hash")
        for df in (left, right)
    ]
    left_keys, right_keys = (
        df.selectExpr("_hash", f"{side} AS _side") for side, df in enumerate(hashed)
    )
    salts = compute_salt_counts(left_keys.union(right_keys), left_keys.columns)

    def add_salts(input_side: int) -> DataFrame:
        df = hashed[input_side]
        hash_salt_sql = f"pmod(hash({quoted(spread_by[input_side])}), _salts)"
        for side in range(2):
            salt_sql = (
                hash_salt_sql
                if side == input_side
                else "explode(sequence(0, _salts - 1))"
            )
            with_counts = _add_salt_counts(
                df.selectExpr("*", f"{side} AS _side"), left_keys.columns, salts
            )
            df = with_counts.selectExpr(
                "* EXCEPT (_side, _salts)", f"{salt_sql} AS _salt_{side}"
            )
        return df.drop("_hash")

    return (
        add_salts(0)
        .join(add_salts(1), [*on, "_salt_0", "_salt_1"])
        .drop("_salt_0", "_salt_1")
    )


def broadcast_or_salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = ("row_id",),
    salts: int | None = None,
    screened: bool = False,
) -> DataFrame:
    """Measure ``dimension`` eagerly and broadcast it if it is small enough; otherwise use :func:`salted_join`.

    Intended for the largest fact tables, which Spark would otherwise shuffle in full before finding that the
    other side is small. If a shuffle is needed, salt counts are computed from the facts unless ``salts`` is given.

    Inner and semi joins also filter the facts to the dimension's range of the first join key, a string or a
    number. Ids increase over time, so Parquet predicate pushdown skips data ingested before the matching rows.

    Set ``screened`` for wide facts that are cheap to scan and mostly unmatched. If the dimension is too large to
    broadcast but a Bloom filter of its keys is not, only the fact rows that pass the filter are shuffled.
    """
    first_key = F.col(on[0])
    stats = (
        F.count("*"),
        F.expr(total_bytes_sql(dimension)),
        F.min(first_key),
        F.max(first_key),
    )
    row_count, size_bytes, min_key, max_key = dimension.agg(*stats).first()
    if how in ("inner", "left_semi"):
        facts = facts.where(first_key.between(min_key, max_key))
    if fits_broadcast(dimension, row_count, size_bytes):
        return facts.join(F.broadcast(dimension), list(on), how)

    def shuffle_join(rows: DataFrame, other: DataFrame, join_type: str) -> DataFrame:
        return salted_join(
            rows,
            other,
            on,
            join_type,
            spread_by=spread_by,
            salts=salts or compute_salt_counts(rows, on),
        )

    max_rows, max_bytes = _get_broadcast_limits(dimension)
    num_blocks = (
        estimate_num_blocks(row_count, min(max_rows, max_bytes // BLOCK_BYTES))
        if screened
        else None
    )
    if num_blocks is None:
        return shuffle_join(facts, dimension, how)

    candidates, unmatched = split_by_bloom_filter(facts, dimension, on, num_blocks)
    if how in ("left_semi", "left_anti"):
        # Use a left join: Spark would push a semi or anti join below the Bloom filter join and shuffle all facts.
        match_flags = (
            dimension.select(*map(quoted, on))
            .distinct()
            .selectExpr("*", "true AS _matched")
        )
        predicate = "_matched" if how == "left_semi" else "_matched IS NULL"
        joined = (
            shuffle_join(candidates, match_flags, "left")
            .where(predicate)
            .drop("_matched")
        )
    else:
        joined = shuffle_join(candidates, dimension, how)
    return (
        joined
        if how in ("inner", "left_semi")
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )
