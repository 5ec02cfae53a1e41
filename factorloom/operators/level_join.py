"""Join each row of a table to the first bar of its code that reaches the row's price level.

The rows are *probes*: limit orders, stops, alerts or price targets. A theta join would pair every probe with every
later bar of its code. Instead, probes are partitioned with their code's series, and each is resolved in logarithmic
time by :class:`~factorloom.operators.range_extrema.RangeExtrema`.

Series length is bounded by the calendar, but the number of probes is not. Probes are therefore hashed into *blocks*,
and the series is replicated to each block.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, DoubleType, LongType

from factorloom.operators.frames import (
    aggregate,
    forbid_columns,
    quoted,
    require_columns,
    require_positive,
)
from factorloom.operators.joins import broadcast_or_salted_join
from factorloom.operators.range_extrema import RangeExtrema
from factorloom.operators.series import SeriesBatch, Step, map_series
from factorloom.workspace import materialize

PROBES_PER_BLOCK = 100_000
RESULT_COLUMNS = {
    "reached_date": DateType(),
    "bars_waited": LongType(),
    "reached_value": DoubleType(),
    "worst_value": DoubleType(),
}
_MAX_DAY = 2**31 - 1

# Day numbers are 32-bit, so offsetting each series by this stride yields a single sorted array.
_SERIES_STRIDE = 2**33


@dataclass(frozen=True)
class LevelTarget:
    """Names of the probe columns holding the price ``level`` and the first and last day it is active.

    A probe never expires if ``end`` is omitted or its value is null. The level is reached when the series'
    ``measure`` is at or above it if ``rising``, and at or below it otherwise.
    """

    level: str
    start: str
    end: str | None = None
    measure: str = "close"
    rising: bool = True


def _probe_search_step(rising: bool) -> Step:
    sign = 1 if rising else -1

    def search_batch(batch: SeriesBatch) -> SeriesBatch:
        lengths = np.diff(batch.bounds())
        is_bar = batch["is_bar"] == 1
        offsets = np.repeat(np.arange(len(lengths)) * _SERIES_STRIDE, lengths)
        bars = batch.where(is_bar)
        probes = batch.where(~is_bar)
        days = offsets[is_bar] + bars.table["day"].to_numpy()
        start = np.searchsorted(days, offsets[~is_bar] + probes.table["day"].to_numpy())
        end = np.searchsorted(
            days, offsets[~is_bar] + probes.table["last_day"].to_numpy(), "right"
        ).clip(start)

        values = sign * bars["value"]
        levels = sign * probes["value"]
        index = RangeExtrema(values, np.fmax, lengths.max()).first_reaching(
            start, end, lambda peak: peak >= levels
        )
        worst = sign * RangeExtrema(values, np.fmin, lengths.max()).extreme(
            start, np.minimum(index + 1, end)
        )
        reached = bars.table.select(["date", "value"]).take(
            pa.array(index, mask=index == end)
        )
        columns = [
            reached["date"],
            pa.array(index - start),
            reached["value"],
            pa.array(worst, mask=np.isnan(worst)),
        ]
        return probes.append(RESULT_COLUMNS, columns)

    return Step(
        "answering probes",
        search_batch,
        ["is_bar", "day", "last_day", "value"],
        RESULT_COLUMNS,
        keeps=["row"],
    )


def first_reaching_join(
    probes: DataFrame,
    series: DataFrame,
    target: LevelTarget,
    probes_per_block: int = PROBES_PER_BLOCK,
) -> DataFrame:
    """Return every probe with :data:`RESULT_COLUMNS` appended.

    Both inputs need a ``code`` column, and ``series`` must have at most one row per code and day.

    ``reached_date`` and ``reached_value`` describe the first bar that reaches the level, and are null if none does.
    ``bars_waited`` counts the bars in the probe's date range before that bar, or all of them if there is no match.
    ``worst_value`` is the most extreme value in the opposite direction up to that bar, or else up to the probe's end.

    A null or NaN value or level never matches. A probe with a null code or start has no bars, and bars with a null
    date are ignored. Duplicate probes are preserved. The probes are materialized once, before this function returns.
    """
    require_positive(probes_per_block=probes_per_block)
    require_columns(
        probes,
        ("code", target.level, target.start, target.end or target.start),
        "joining to levels",
    )
    require_columns(series, ("code", "date", target.measure), "joining to levels")
    forbid_columns(probes, RESULT_COLUMNS, "joining to levels")

    key = "coalesce(concat('=', code), '') AS key"
    start, end = (
        f"unix_date(date({quoted(name) if name else 'NULL'}))"
        for name in (target.start, target.end)
    )
    projected = probes.selectExpr(
        "struct(*) AS row",
        "monotonically_increasing_id() AS number",
        key,
        f"coalesce({start}, {_MAX_DAY + 1}L) AS day",
        f"coalesce({end}, {_MAX_DAY}L) AS last_day",
        f"double({quoted(target.level)}) AS value",
    )
    probe_rows = materialize(projected, "probes")
    block_counts = materialize(
        aggregate(
            probe_rows, ["key"], f"ceil(count(*) / {probes_per_block}) AS blocks"
        ),
        "loads",
    )
    salted_probes = broadcast_or_salted_join(
        probe_rows,
        block_counts.where("blocks > 1"),
        ["key"],
        "left",
        spread_by=["number"],
    ).selectExpr(
        "* EXCEPT (number, blocks)",
        "pmod(xxhash64(number), coalesce(blocks, 1)) AS block",
        "false AS is_bar",
    )
    bars = series.where("code IS NOT NULL AND date IS NOT NULL").selectExpr(
        key,
        "date",
        "unix_date(date) AS day",
        f"double({quoted(target.measure)}) AS value",
        "true AS is_bar",
    )
    replicated_bars = bars.join(block_counts, "key").selectExpr(
        "* EXCEPT (blocks)", "explode(sequence(0L, blocks - 1)) AS block"
    )
    combined = salted_probes.unionByName(replicated_bars, allowMissingColumns=True)
    blocks = combined.selectExpr("concat(block, key) AS code", "* EXCEPT (key, block)")
    return map_series(blocks, [_probe_search_step(target.rising)]).select(
        "row.*", *RESULT_COLUMNS
    )
