"""Interval overlap join, implemented as an equi-join on time bins.

By default, Spark compares all rows of a join key pairwise in one task, or does a cross join if there is no key.
Fixed-width bins would replicate long intervals many times, so bins come in *scales*, each eight times as wide
as the previous one. An interval is assigned to the finest scale whose bins are at least as wide as it is, so it
spans at most two of them.

Each pair is joined at the coarser of its two scales, and the interval with that scale is the *host*. A pair can
share two bins, but is kept only in the bin where its overlap starts. Every pair is therefore produced once,
without a ``distinct``, and a row is replicated about once per scale used by the other table, regardless of
interval length. Skewed bins on either side are split across multiple tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from factorloom.concurrency import run_concurrently
from factorloom.errors import SchemaError
from factorloom.operators.frames import (
    aggregate,
    forbid_columns,
    quoted,
    require_columns,
)
from factorloom.operators.joins import grid_join
from factorloom.workspace import materialize

OVERLAP_COLUMNS = ("overlap_start", "overlap_end")
JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_BITS_PER_SCALE = 3

# SQL templates that convert each supported data type to integer *ticks* and back.
_TICK_CONVERSIONS = {
    "date": ("unix_date({})", "date_from_unix_date(int({}))"),
    "timestamp": ("unix_micros({})", "timestamp_micros({})"),
    **dict.fromkeys(("tinyint", "smallint", "int", "bigint"), ("{}", "{}")),
}


@dataclass(frozen=True)
class Span:
    """The date, timestamp or integer columns that define each row's interval.

    A null ``end`` means the interval is unbounded. The end is inclusive only if ``closed`` is true.
    """

    start: str
    end: str
    closed: bool = False

    @classmethod
    def point(cls, column: str) -> "Span":
        return cls(column, column, closed=True)


def get_tick_conversions(*sides: tuple[DataFrame, Span]) -> tuple[str, str]:
    """Return the SQL templates that convert the given tables' interval bounds to ticks and back."""
    dtypes = sorted(
        {dict(df.dtypes)[name] for df, span in sides for name in (span.start, span.end)}
    )
    conversions = {_TICK_CONVERSIONS.get(dtype) for dtype in dtypes}
    if len(conversions) > 1 or None in conversions:
        raise SchemaError(
            f"intervals must be all dates, all timestamps or all integers, not {dtypes}"
        )
    return conversions.pop()


def _stored(rows: DataFrame, span: Span, ticks: str) -> DataFrame:
    """Materialize each record as a ``row`` struct with a unique ``number`` and its ``first`` and ``last`` tick."""
    start_tick, end_tick = (
        f"bigint({ticks.format(quoted(name))})" for name in (span.start, span.end)
    )
    columns = (
        "struct(*) AS row",
        "monotonically_increasing_id() AS number",
        f"{start_tick} AS first",
    )
    return materialize(
        rows.selectExpr(*columns, f"{end_tick} - {int(not span.closed)} AS last"),
        "intervals",
    )


def _assign_scales(intervals: DataFrame, max_start: int) -> DataFrame:
    """Drop empty intervals and add each one's ``scale``. Ends are capped at ``max_start``, as no overlap starts later."""
    bits_sql = (
        f"{_BITS_PER_SCALE} * ceil(log2(double(reach) - first + 1) / {_BITS_PER_SCALE})"
    )
    capped = intervals.where("first <= coalesce(last, first)").selectExpr(
        "*", f"least(last, {max_start}L) AS reach"
    )
    return capped.selectExpr("*", f"int(least({bits_sql}, 63)) AS scale")


def _assign_bins(
    intervals: DataFrame, side: str, on: Sequence[str], host_scales: Sequence[int]
) -> DataFrame:
    """Explode intervals into bins at their own scale and the other side's coarser ones. On ties, left is the host."""
    other_side, comparison = ("right", ">") if side == "left" else ("left", ">=")
    coarser_scales = f"filter(cast(array({', '.join(map(str, host_scales))}) AS array<int>), bits -> bits {comparison} scale)"
    host_structs = f"transform({coarser_scales}, bits -> struct('{other_side}' AS host, bits AS bits))"
    replicated = intervals.selectExpr(
        "*",
        f"inline(array_append({host_structs}, struct('{side}' AS host, scale AS bits)))",
    )
    bins_sql = (
        "explode(sequence(shiftright(first, bits), shiftright(reach, bits))) AS bin"
    )
    prefixed_cols = (
        f"{name} AS {side}_{name}" for name in ("row", "number", "first", "last")
    )
    key_cols = (f"row.{quoted(name)} AS key_{i}" for i, name in enumerate(on))
    return replicated.selectExpr(*prefixed_cols, *key_cols, "host", "bits", bins_sql)


def _find_overlapping_pairs(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the overlapping pairs of :func:`_stored` rows, with the ``first`` and ``last`` tick of each overlap."""
    max_start = aggregate(
        left.select("first").union(right.select("first")), [], "coalesce(max(first), 0)"
    ).first()[0]
    left, right = _assign_scales(left, max_start), _assign_scales(right, max_start)
    scales = left.selectExpr("scale AS own", "int(NULL) AS other").union(
        right.selectExpr("int(NULL)", "scale")
    )
    left_scales, right_scales = map(
        sorted, aggregate(scales, [], "collect_set(own)", "collect_set(other)").first()
    )

    first_tick = "greatest(left_first, right_first)"
    last_tick = "least(left_last, right_last)"
    left, right = _assign_bins(left, "left", on, right_scales), _assign_bins(
        right, "right", on, left_scales
    )
    join_keys = [name for name in left.columns if name in right.columns]
    pairs = grid_join(left, right, join_keys, ("left_number", "right_number")).where(
        f"coalesce({first_tick} <= {last_tick}, true) AND shiftright({first_tick}, bits) = bin"
    )
    return pairs.selectExpr(
        "left_row AS row",
        "left_number AS number",
        "right_row",
        f"{first_tick} first",
        f"{last_tick} last",
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_span: Span,
    right_span: Span,
    how: str = "inner",
) -> DataFrame:
    """Join rows that match on the ``on`` keys, if any, and whose intervals overlap by at least one tick.

    The result has the left columns, the right columns except ``on``, and the inclusive bounds of the overlap as
    ``overlap_start`` and ``overlap_end``. The end is null if both intervals are unbounded. Rows with a null key,
    a null start or an empty interval never match. Duplicate rows each produce their own pairs.

    ``how`` is one of :data:`JOIN_TYPES`. Both inputs are computed once and materialized eagerly.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}, not {how!r}")
    for df, span in ((left, left_span), (right, right_span)):
        require_columns(df, (*on, span.start, span.end), "joining intervals")
    right_cols = [name for name in right.columns if name not in on]
    if how in ("inner", "left"):
        forbid_columns(left, (*right_cols, *OVERLAP_COLUMNS), "joining intervals")
        forbid_columns(right, OVERLAP_COLUMNS, "joining intervals")
    to_ticks, from_ticks = get_tick_conversions((left, left_span), (right, right_span))

    jobs = [
        partial(_stored, left, left_span, to_ticks),
        partial(_stored, right, right_span, to_ticks),
    ]
    left_intervals, right_intervals = run_concurrently(left.sparkSession, jobs)
    pairs = _find_overlapping_pairs(left_intervals, right_intervals, on)
    if how in ("left_semi", "left_anti"):
        return left_intervals.join(
            pairs.select("number").distinct(), "number", how
        ).select("row.*")
    if how == "left":
        pairs = materialize(pairs, "overlaps")
        unmatched = left_intervals.join(
            pairs.select("number").distinct(), "number", "left_anti"
        ).select("row")
        pairs = pairs.unionByName(unmatched, allowMissingColumns=True)
    overlap_cols = (
        f"{from_ticks.format(tick)} AS {name}"
        for tick, name in zip(("first", "last"), OVERLAP_COLUMNS, strict=True)
    )
    return pairs.selectExpr(
        "row.*", *(f"right_row.{quoted(name)}" for name in right_cols), *overlap_cols
    )
