"""Count and merge overlapping intervals with a sweep-line algorithm, avoiding a self-join.

Each interval produces two *changes*: +1 at its start and -1 after its end. The running sum of a key's changes is
its *depth*, the number of active intervals. A window partitioned by key alone would send a hot key, or an entire
table without keys, to a single task. Instead, time is split into bins that are summed independently, and a
recursive prefix sum over the bin totals gives each bin's starting depth (Blelloch, *Prefix Sums and Their
Applications*, 1990).

Changes at the same tick are aggregated before the shuffle, so a bin has at most one row per tick regardless of skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from factorloom.operators.frames import (
    aggregate,
    observe_metrics,
    quoted,
    require_columns,
    require_positive,
)
from factorloom.operators.intervals import Span, get_tick_conversions
from factorloom.workspace import materialize

# A bin spans 2**20 ticks or lower-level bins. Dates need no binning, and twelve days of timestamps need one level.
BIN_BITS = 20


def _sweep_changes(changes: DataFrame, range_bits: int, bin_bits: int) -> DataFrame:
    """Add the running ``depth`` after each ``change`` and the ``next`` tick for its key.

    The range of ``place`` values must fit in ``range_bits`` bits.
    """
    if range_bits <= bin_bits:
        key_window = "OVER (PARTITION BY key ORDER BY place)"
        return changes.selectExpr(
            "*",
            f"sum(change) {key_window} AS depth",
            f"lead(tick) {key_window} AS next",
        )

    binned = changes.selectExpr("*", f"shiftright(place, {bin_bits}) AS bin")
    bin_totals = aggregate(
        binned, ["key", "bin"], "min(tick) AS tick", "sum(change) AS change"
    )
    bin_depths = _sweep_changes(
        bin_totals.withColumnRenamed("bin", "place"), range_bits - bin_bits, bin_bits
    )
    bin_offsets = bin_depths.selectExpr(
        "key", "place AS bin", "depth - change AS depth_before", "next AS next_outside"
    )
    bin_window = "OVER (PARTITION BY key, bin ORDER BY place)"
    return binned.join(bin_offsets, ["key", "bin"]).selectExpr(
        *changes.columns,
        f"depth_before + sum(change) {bin_window} AS depth",
        f"coalesce(lead(tick) {bin_window}, next_outside) AS next",
    )


class Timeline:
    """Intervals grouped by ``keys``, or treated as a single group if ``keys`` is empty.

    The input is read once, eagerly, on construction. Null keys form their own group, and duplicate rows are counted
    separately. Rows with a null start or an empty interval are ignored. Results contain the key and ``span`` columns
    with the same semantics as the input: a null end means the interval is open-ended.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], span: Span, bin_bits: int = BIN_BITS
    ):
        require_columns(rows, (*keys, span.start, span.end), "sweeping intervals")
        if len({*keys, span.start, span.end}) < len(keys) + 2:
            raise ValueError(
                "the keys, the start and the end must be different columns"
            )
        if not 0 < bin_bits < 64:
            raise ValueError(f"bin_bits must be from 1 to 63, not {bin_bits}")
        self._keys = list(keys)
        self._span = span
        self._bin_bits = bin_bits
        to_ticks, self._from_ticks = get_tick_conversions((rows, span))

        start_expr, end_expr = (
            f"bigint({to_ticks.format(quoted(name))})"
            for name in (span.start, span.end)
        )
        key_fields = (
            ", ".join(
                f"{quoted(name)} AS key_{index}" for index, name in enumerate(keys)
            )
            or "true"
        )
        intervals = rows.selectExpr(
            f"struct({key_fields}) key",
            f"{start_expr} first",
            f"try_add({end_expr}, {int(span.closed)}) beyond",
        )
        changes = intervals.where(
            "first IS NOT NULL AND (first < beyond) IS NOT FALSE"
        ).selectExpr("key", "stack(2, first, 1L, beyond, -1L) AS (tick, change)")
        net_changes = aggregate(
            changes.where("tick IS NOT NULL"), ["key", "tick"], "sum(change) AS change"
        ).where("change <> 0")
        observed, tick_range = observe_metrics(
            net_changes,
            "coalesce(min(tick), 0) AS earliest",
            "coalesce(max(tick), 0) AS latest",
        )
        self._changes = materialize(observed, "changes")
        self._bits = (
            tick_range.get["latest"] - tick_range.get["earliest"]
        ).bit_length()

    def depths(self, output_col: str = "depth") -> DataFrame:
        """Return the maximal periods with a constant, positive count of active intervals, along with that count."""
        return self._periods(self._changes, f"depth AS {quoted(output_col)}")

    def covered(self, at_least: int = 1) -> DataFrame:
        """Return the maximal periods with ``at_least`` or more active intervals. Adjacent periods are merged."""
        require_positive(at_least=at_least)
        crossing_expr = f"bigint(depth >= {at_least}) - bigint(depth - change >= {at_least}) AS change"
        crossings = (
            self._sweep(self._changes)
            .selectExpr("key", "tick", crossing_expr)
            .where("change <> 0")
        )
        return self._periods(materialize(crossings, "edges"))

    def _sweep(self, changes: DataFrame) -> DataFrame:
        return _sweep_changes(
            changes.selectExpr("*", "tick AS place"), self._bits, self._bin_bits
        )

    def _periods(self, changes: DataFrame, *extra_exprs: str) -> DataFrame:
        key_exprs = (
            f"key.key_{index} AS {quoted(name)}"
            for index, name in enumerate(self._keys)
        )
        bounds = {
            self._span.start: "tick",
            self._span.end: f"next - {int(self._span.closed)}",
        }
        bound_exprs = (
            f"{self._from_ticks.format(tick)} AS {quoted(name)}"
            for name, tick in bounds.items()
        )
        return (
            self._sweep(changes)
            .where("depth > 0")
            .selectExpr(*key_exprs, *bound_exprs, *extra_exprs)
        )
