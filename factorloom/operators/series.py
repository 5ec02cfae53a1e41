"""Per-series computations that window functions cannot express, such as recurrences on their own previous output.

Spark partitions the rows by code and sorts them by date, exactly as it does for the series windows,
so a pass that follows those windows needs no extra shuffle or sort. NumPy then processes many series
per batch. A series has at most one row per calendar day, which bounds the memory used by a task.

Spark loses the output partitioning after a Python pass, so apply windows first and run all steps in one pass.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from factorloom.functions.windows import SERIES_WINDOW
from factorloom.operators.frames import forbid_columns, require_columns

BATCH_ROWS = 200_000
# Kernels copy a batch several times, so wide rows need a byte limit that applies well before the row limit.
BATCH_BYTES = 6 << 20
_SERIES_POSITION = "_place_in_series"


@dataclass(frozen=True)
class SeriesBatch:
    """The complete series of one or more codes, concatenated. Numbers are read and written with NaN for null."""

    table: pa.Table

    def __len__(self) -> int:
        return len(self.table)

    def __contains__(self, name: str) -> bool:
        return name in self.table.column_names

    def __getitem__(self, name: str) -> np.ndarray:
        return self.table[name].cast(pa.float64()).to_numpy()

    def bounds(self) -> np.ndarray:
        """Return the start offset of each series, followed by the total row count."""
        return np.append(
            0, pc.run_end_encode(self.table["code"].combine_chunks()).run_ends
        )

    def previous(self, name: str) -> np.ndarray:
        """Return a column lagged by one bar within each series."""
        values = np.roll(self[name], 1)
        values[self.bounds()[:-1]] = np.nan
        return values

    def where(self, mask: np.ndarray) -> "SeriesBatch":
        return self if mask.all() else SeriesBatch(self.table.filter(mask))

    def assign(
        self, names: Iterable[str], columns: Iterable[np.ndarray]
    ) -> "SeriesBatch":
        """Add or replace columns. Non-finite values become null."""
        return self.append(
            names, [pa.array(values, mask=~np.isfinite(values)) for values in columns]
        )

    def append(
        self, names: Iterable[str], arrays: Iterable[pa.Array | pa.ChunkedArray]
    ) -> "SeriesBatch":
        """Add or replace columns of any type."""
        existing_columns = {name: self.table[name] for name in self.table.column_names}
        return SeriesBatch(
            pa.table(existing_columns | dict(zip(names, arrays, strict=True)))
        )


@dataclass(frozen=True)
class Step:
    """A ``kernel`` with the columns it ``reads`` and ``adds``. ``keeps`` lists the inputs to retain (default: all)."""

    purpose: str
    kernel: Callable[[SeriesBatch], SeriesBatch]
    reads: Sequence[str]
    adds: Mapping[str, DataType] = field(default_factory=dict)
    keeps: Sequence[str] | None = None

    def result_schema(self, schema: StructType) -> StructType:
        require_columns(schema, self.reads, self.purpose)
        retained_schema = StructType(
            [schema[name] for name in self.keeps or schema.names]
        )
        forbid_columns(retained_schema, self.adds, self.purpose)
        return StructType(
            [
                *retained_schema,
                *[
                    StructField(name, data_type)
                    for name, data_type in self.adds.items()
                ],
            ]
        )


def selecting(columns: Sequence[str]) -> Step:
    """Build a step that selects ``columns`` in order, so the others are not serialized back to the JVM."""
    return Step(
        "selecting columns",
        lambda batch: SeriesBatch(batch.table.select(columns)),
        columns,
        keeps=columns,
    )


def filtering(flag_col: str) -> Step:
    """Build a step that keeps rows where ``flag_col`` is true, so the others are not serialized back to the JVM."""
    return Step(
        "filtering rows", lambda batch: batch.where(batch[flag_col] == 1), [flag_col]
    )


def map_series(
    series: DataFrame, steps: Sequence[Step], batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Run the steps over each code's rows in date order, with null dates last.

    A batch holds about ``batch_rows`` or ``BATCH_BYTES``, whichever is reached first, but never splits a series.
    """
    require_columns(series, ("code", "date"), "ordering series")
    # A window declares the required partitioning and order, whereas ``repartition`` would shuffle bucketed input too.
    return _run_steps(
        series,
        steps,
        batch_rows,
        f"row_number() OVER ({SERIES_WINDOW}) AS {_SERIES_POSITION}",
    )


def map_contiguous_runs(
    df: DataFrame, steps: Sequence[Step], batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Run the steps over each contiguous run of rows with the same code, without a shuffle or a sort.

    A run may be only part of its series, even if the data is clustered by code, because a file can be split.
    """
    require_columns(df, ["code"], "finding stretches")
    return _run_steps(df, steps, batch_rows)


def _run_steps(
    series: DataFrame, steps: Sequence[Step], batch_rows: int, *windows: str
) -> DataFrame:
    schema = series.schema
    for step in steps:
        schema = step.result_schema(schema)
    kernels = [step.kernel for step in steps]
    input_cols = series.columns
    output_cols = schema.names

    def process_partition(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_series(
            (
                chunk
                for record_batch in record_batches
                for chunk in _parts(record_batch.select(input_cols))
            ),
            batch_rows,
        ):
            with np.errstate(all="ignore"):
                for kernel in kernels:
                    batch = kernel(batch)
            yield from batch.table.select(output_cols).to_batches()
            del batch

    return series.selectExpr("*", *windows).mapInArrow(process_partition, schema)


def _parts(record_batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a record batch, whose size depends on the session config, into chunks of at most half ``BATCH_BYTES``."""
    chunk_rows = max(
        1, len(record_batch) * BATCH_BYTES // (2 * record_batch.nbytes + 1)
    )
    return (
        record_batch.slice(start, chunk_rows)
        for start in range(0, len(record_batch), chunk_rows)
    )


def _rebatch_by_series(
    record_batches: Iterable[pa.RecordBatch], batch_rows: int
) -> Iterator[SeriesBatch]:
    """Regroup Spark's record batches, which can end mid-series, into batches aligned to series boundaries."""
    buffer, num_rows, num_bytes = [], 0, 0
    for record_batch in record_batches:
        buffer.append(record_batch)
        num_rows = num_rows + len(record_batch)
        num_bytes = num_bytes + record_batch.nbytes
        if num_rows >= batch_rows or num_bytes >= BATCH_BYTES:
            table = pa.Table.from_batches(buffer)
            if last_series_start := SeriesBatch(table).bounds()[-2]:
                yield SeriesBatch(table[:last_series_start])
            buffer = table[last_series_start:].to_batches()
            num_rows = 0
            num_bytes = 0
    if buffer:
        yield SeriesBatch(pa.Table.from_batches(buffer))
