"""Exact ranks and medians within groups that grow with the market, such as all symbols on one day.

Each operator takes ``largest_group``, an upper bound on the rows per group, and computes it if it is
omitted. Groups of up to ``spark.factorloom.maxGroupRows`` rows are processed by a single task. Larger groups
are range-partitioned into slices, which are ranked separately and combined using row count offsets.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from factorloom.operators.frames import (
    aggregate,
    get_shuffle_partitions,
    create_small_dataframe,
)
from factorloom.operators.joins import salted_join
from factorloom.workspace import materialize

MAX_GROUP_ROWS = "spark.factorloom.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = "1000000"
_BUCKETS_PER_LOG_UNIT = 64


def _get_num_slices(
    df: DataFrame, group_cols: Sequence[str], largest_group: int | None
) -> int:
    if largest_group is None:
        group_sizes = aggregate(df, group_cols, "count(*) AS size")
        largest_group = aggregate(group_sizes, [], "coalesce(max(size), 0)").first()[0]
    max_group_rows = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS, _DEFAULT_MAX_GROUP_ROWS)
    )
    return max(1, math.ceil(largest_group / max_group_rows))


def fits_one_task(df: DataFrame, largest_group: int) -> bool:
    """Return whether a group of ``largest_group`` rows is small enough for a single task."""
    return _get_num_slices(df, [], largest_group) == 1


def _running_sums_sql(
    weight: str, group_cols: Sequence[str], order_cols: Sequence[str]
) -> tuple[str, str]:
    """Return SQL window expressions summing ``weight`` over the preceding rows and over the whole group."""
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    window_prefix = f"{partition_clause} ORDER BY {', '.join(order_cols)} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return (
        f"coalesce(sum({weight}) OVER ({window_prefix} 1 PRECEDING), 0)",
        f"sum({weight}) OVER ({window_prefix} UNBOUNDED FOLLOWING)",
    )


def count_preceding(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    weight: str = "1",
    largest_group: int | None = None,
) -> DataFrame:
    """Add ``preceding``, the sum of ``weight`` over the group's earlier rows, and ``total``, the sum over the group.

    Rows are sorted ascending by ``order_cols``, which must be unique within a group. Group keys must not be null.
    """
    num_slices = _get_num_slices(df, group_cols, largest_group)
    if num_slices == 1:
        preceding_sql, total_sql = _running_sums_sql(weight, group_cols, order_cols)
        return df.selectExpr(
            "*", f"{preceding_sql} AS preceding", f"{total_sql} AS total"
        )

    num_partitions = max(num_slices, get_shuffle_partitions(df))
    partitioned = df.repartitionByRange(
        num_partitions, *group_cols, *order_cols
    ).selectExpr("*", "spark_partition_id() AS _slice")
    # Range boundaries are sampled, so materialize to give both downstream branches the same slices.
    sliced = materialize(partitioned, "slices")
    keys = [*group_cols, "_slice"]
    offset_sql, total_sql = _running_sums_sql("_weight", group_cols, ["_slice"])
    offsets = aggregate(sliced, keys, f"sum({weight}) AS _weight").selectExpr(
        *keys, f"{offset_sql} AS _offset", f"{total_sql} AS total"
    )
    within_slice_sql, _ = _running_sums_sql(weight, keys, order_cols)
    return sliced.join(offsets, keys).selectExpr(
        *df.columns, f"_offset + {within_slice_sql} AS preceding", "total"
    )


def rank_columns(
    df: DataFrame,
    group_col: str,
    id_col: str,
    columns: Sequence[str],
    *,
    ties: str = "mean",
    largest_group: int | None = None,
) -> DataFrame:
    """Replace each of the non-null ``columns`` with its 1-based rank in the group, and add the group size ``n``.

    ``id_col`` identifies a row within its group. Tied rows get the 'mean' or the 'lowest' of their ranks.
    """
    tie_factor = {"mean": 0.5, "lowest": 0.0}[ties]
    if _get_num_slices(df, [group_col], largest_group) > 1:
        return _rank_in_slices(
            df, group_col, id_col, columns, tie_factor, largest_group
        )

    def rank_group(table: pa.Table) -> pa.Table:
        for name in columns:
            _, inverse, counts = np.unique(
                table[name].to_numpy(), return_inverse=True, return_counts=True
            )
            ranks = counts.cumsum() - counts + 1 + tie_factor * (counts - 1)
            table = table.set_column(
                table.schema.get_field_index(name), name, [ranks[inverse]]
            )
        return table.append_column("n", [np.full(len(table), len(table))])

    # One NumPy sort per column is several times faster than a window over the unpivoted columns.
    fields = [
        StructField(field.name, DoubleType()) if field.name in columns else field
        for field in df.schema
    ]
    return df.groupBy(group_col).applyInArrow(
        rank_group, StructType(fields).add("n", "long")
    )


def _rank_in_slices(
    df: DataFrame,
    group_col: str,
    id_col: str,
    columns: Sequence[str],
    tie_factor: float,
    largest_group: int | None,
) -> DataFrame:
    """Rank the distinct values, which collapses a heavily repeated value to one row, then join the ranks back."""
    df = materialize(df, "unranked")
    unpivoted = df.selectExpr(
        group_col,
        id_col,
        f"posexplode(array({', '.join(columns)})) AS (_column, _value)",
    )
    keys = [group_col, "_column", "_value"]
    cumulative_counts = count_preceding(
        aggregate(unpivoted, keys, "count(*) AS copies"),
        keys[:2],
        keys[2:],
        weight="copies",
        largest_group=largest_group,
    )
    ranks = cumulative_counts.selectExpr(
        *keys, f"preceding + 1 + {tie_factor}D * (copies - 1) AS _rank", "total"
    )
    pivoted = aggregate(
        salted_join(unpivoted, ranks, keys, spread_by=[id_col], salts=1),
        [group_col, id_col],
        *[
            f"max(if(_column = {i}, _rank, NULL)) AS {name}"
            for i, name in enumerate(columns)
        ],
        "max(total) AS n",
    )
    return df.drop(*columns).join(pivoted, [group_col, id_col]).select(*df.columns, "n")


def aggregate_with_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    *expressions: str,
    largest_group: int | None = None,
) -> DataFrame:
    """Evaluate SQL aggregates per group, plus the exact ``median`` of the non-null values in ``value_col``."""
    if _get_num_slices(df, group_cols, largest_group) == 1:
        return aggregate(df, group_cols, *expressions, f"median({value_col}) AS median")
    df = materialize(df, "median-input")
    value_counts = aggregate(
        df.where(f"{value_col} IS NOT NULL"),
        [*group_cols, value_col],
        "count(*) AS copies",
    )
    cumulative_counts = count_preceding(
        value_counts,
        group_cols,
        [value_col],
        weight="copies",
        largest_group=largest_group,
    )
    middle_values = cumulative_counts.where(
        "2 * preceding <= total AND total <= 2 * (preceding + copies)"
    )
    medians = aggregate(middle_values, group_cols, f"avg({value_col}) AS median")
    return aggregate(df, group_cols, *expressions).join(
        medians, list(group_cols), "left"
    )


def compute_quantile_edges(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> dict[str, list[float]]:
    """Return the exact edges of ``num_bins`` equal-frequency bins per column, or an empty dict if there are no rows.

    Values must be finite. For m rows, edge k is the ceil(k * m / num_bins)-th smallest value. Instead of
    sorting the columns, a first pass builds a log-scale histogram with a bounded number of buckets, and
    a second ranks only the values in buckets that contain an edge. ``df`` is scanned twice.
    """
    bucketed = df.selectExpr(
        f"posexplode(array({', '.join(columns)})) AS (place, value)"
    ).selectExpr(
        "*",
        f"CAST(signum(value) * log1p(abs(value)) * {_BUCKETS_PER_LOG_UNIT} AS INT) AS cell",
    )
    preceding_sql, total_sql = _running_sums_sql("size", ["place"], ["cell"])
    edge_ranks_sql = f"explode(transform(sequence(1, {num_bins - 1}), k -> (k * m + {num_bins - 1}) DIV {num_bins} - lower))"
    targets = (
        aggregate(bucketed, ["place", "cell"], "count(*) AS size")
        .selectExpr("*", f"{preceding_sql} AS lower", f"{total_sql} AS m")
        .selectExpr("place", "cell", "size", f"{edge_ranks_sql} AS rank")
        .where("rank BETWEEN 1 AND size")
        .collect()
    )
    if not targets:
        return {}

    keys = ["place", "cell"]
    target_ranks = F.broadcast(
        create_small_dataframe(
            df.sparkSession, targets, "place int, cell int, size bigint, rank bigint"
        )
    )
    value_counts = aggregate(
        bucketed.join(target_ranks, keys, "left_semi"),
        [*keys, "value"],
        "count(*) AS copies",
    )
    max_bucket_size = max(target.size for target in targets)
    cumulative_counts = count_preceding(
        value_counts, keys, ["value"], weight="copies", largest_group=max_bucket_size
    )
    edges = (
        cumulative_counts.join(target_ranks, keys)
        .where("rank > preceding AND rank <= preceding + copies")
        .collect()
    )
    return {
        name: sorted(edge.value for edge in edges if edge.place == i)
        for i, name in enumerate(columns)
    }
