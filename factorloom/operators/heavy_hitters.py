"""Find the frequent keys in a table of any size using the Misra-Gries sketch (1982).

A *summary* is a single row with up to ``capacity`` ``counters`` (each a ``key`` and its ``count``), the exact
``total_rows``, and an ``error`` bound. A key's true row count is between ``count`` and ``count + error``.
A key without a counter has at most ``error`` rows.

When the counters exceed the capacity, the largest count that does not fit is subtracted from all of them and
added to ``error``. Each such step decrements more than ``capacity`` keys, so ``error`` never exceeds
``total_rows / (capacity + 1)``. This bound is deterministic and independent of row order. It also holds
after merging (Agarwal et al., *Mergeable Summaries*, 2012), so each task summarizes its own partition, and
stored summaries from several days can be merged without rescanning the data. Only counters are shuffled.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from factorloom.functions.numbers import double_literal
from factorloom.operators.frames import (
    aggregate,
    forbid_columns,
    quoted,
    require_columns,
    require_positive,
)

ESTIMATE_COLUMNS = ("least_rows", "estimated_rows", "most_rows", "total_rows")
_ROWS_PER_CHUNK = 100_000


class FrequencySummary:
    """A per-task Misra-Gries summary. Its input and counters share a schema: the key columns, then ``count``."""

    def __init__(self, schema: pa.Schema, capacity: int):
        self.table = schema.empty_table()
        self.total = 0
        self.error = 0
        self._capacity = capacity

    def add(self, chunk: pa.Table) -> None:
        *keys, _ = columns = self.table.column_names
        self.total += int(chunk["count"].to_numpy().sum())
        grouped = pa.concat_tables([self.table, chunk]).group_by(
            keys, use_threads=False
        )
        summed = grouped.aggregate([("count", "sum")])
        counts = summed["count_sum"].to_numpy()
        cutoff = (
            int(np.partition(counts, ~self._capacity)[~self._capacity])
            if len(counts) > self._capacity
            else 0
        )
        decremented = pa.table([*summed.select(keys).columns, counts - cutoff], columns)
        self.table, self.error = (
            decremented.filter(counts > cutoff).cast(self.table.schema),
            self.error + cutoff,
        )

    def as_row(self) -> pa.RecordBatch:
        columns = [column.combine_chunks() for column in self.table.columns]
        entries = pa.StructArray.from_arrays(columns, fields=self.table.schema)
        counters = pa.ListArray.from_arrays([0, len(entries)], entries)
        return pa.record_batch(
            {"counters": counters, "total_rows": [self.total], "error": [self.error]}
        )


def _buffer_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def summarize_keys(
    df: DataFrame, keys: Sequence[str], capacity: int, weight: str = "1"
) -> DataFrame:
    """Build a frequency summary of non-nested key columns. Null is counted like any other value.

    ``weight`` is an integer SQL expression, such as the row size in bytes. Null and negative weights count as 0.
    """
    require_positive(capacity=capacity)
    require_columns(df, keys, "summarizing keys")
    aliased_keys = [f"{quoted(name)} AS key_{i}" for i, name in enumerate(keys)]
    weighted = df.selectExpr(*aliased_keys, f"greatest(bigint({weight}), 0L) AS count")

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = None
        for chunk in _buffer_batches(batches, max(capacity, _ROWS_PER_CHUNK)):
            summary = summary or FrequencySummary(chunk.schema, capacity)
            summary.add(chunk)
        if summary:
            yield summary.as_row()

    schema = (
        StructType()
        .add("counters", ArrayType(weighted.schema))
        .add("total_rows", "long")
        .add("error", "long")
    )
    key_fields = ", ".join(
        f"counter.key_{i} AS {quoted(name)}" for i, name in enumerate(keys)
    )
    counters_sql = f"transform(counters, counter -> struct(struct({key_fields}) AS key, counter.count AS count)) AS counters"
    return merge_summaries(
        weighted.mapInArrow(summarize_partition, schema).selectExpr(
            counters_sql, "total_rows", "error"
        ),
        capacity,
    )


def merge_summaries(summaries: DataFrame, capacity: int) -> DataFrame:
    """Merge zero or more summaries into one, without collecting them all in a single task."""
    require_positive(capacity=capacity)
    require_columns(summaries, ("counters", "total_rows", "error"), "merging summaries")
    # Encode the totals as an extra counter so the summaries are computed and shuffled only once.
    totals_sql = "array(struct(NULL AS key, total_rows AS count))"
    entries = summaries.selectExpr(
        "error", f"posexplode(concat({totals_sql}, counters)) AS (place, counter)"
    )
    summed = aggregate(
        entries.selectExpr("place = 0 AS is_total", "counter.*", "error"),
        ["is_total", "key"],
        "sum(count) AS count",
        "sum(error) AS error",
    )
    top_counters = aggregate(
        summed.orderBy(F.desc("is_total"), F.desc("count")).limit(capacity + 2),
        [],
        "sort_array(collect_list(struct(count, key)) FILTER (WHERE NOT is_total), false) AS ranked",
        "coalesce(max(count) FILTER (WHERE is_total), 0) AS total_rows",
        "coalesce(max(error) FILTER (WHERE is_total), 0) AS error",
    )
    decrement_sql = (
        "counter -> struct(counter.key AS key, counter.count - cut AS count)"
    )
    return top_counters.selectExpr(
        "*", f"coalesce(get(ranked, {capacity}).count, 0) AS cut"
    ).selectExpr(
        f"transform(filter(ranked, counter -> counter.count > cut), {decrement_sql}) AS counters",
        "total_rows",
        "error + cut AS error",
    )


def get_frequent_keys(summary: DataFrame, share: float) -> DataFrame:
    """Return every key that may account for more than ``share`` of the rows, with its :data:`ESTIMATE_COLUMNS`.

    The query fails if the summary's error is large enough that such a key could be missed.
    """
    threshold = f"{double_literal(share)} * total_rows"
    checked_sql = f"if(error > {threshold}, raise_error('the summary is too coarse for a share of {share}'), counters)"
    counters = summary.selectExpr(
        "total_rows", "error", f"inline({checked_sql})"
    ).where(f"count + error > {threshold}")
    return counters.selectExpr(
        "key.*",
        "count AS least_rows",
        "count + error DIV 2 AS estimated_rows",
        "count + error AS most_rows",
        "total_rows",
    )


def capacity_for_tolerance(tolerance: float) -> int:
    """Return the number of counters needed to keep the error below ``tolerance * total_rows``."""
    require_positive(tolerance=tolerance)
    return math.ceil(1 / tolerance)


def find_heavy_hitters(
    df: DataFrame,
    keys: Sequence[str],
    share: float,
    tolerance: float,
    weight: str = "1",
) -> DataFrame:
    """Find, in one pass, all keys with more than ``share`` of the rows and none with less than ``share - tolerance``.

    ``least_rows`` and ``most_rows`` bound a key's true count and differ by less than ``tolerance * total_rows``.
    """
    if not 0 < tolerance <= share:
        raise ValueError(
            f"the tolerance must be positive and at most the share, not {tolerance}"
        )
    forbid_columns(
        df.select(*map(quoted, keys)), ESTIMATE_COLUMNS, "finding heavy hitters"
    )
    return get_frequent_keys(
        summarize_keys(df, keys, capacity_for_tolerance(tolerance), weight), share
    )
