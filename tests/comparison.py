"""Helpers for comparing Spark results with DuckDB and inspecting Spark query execution."""

import importlib
import importlib.util
import uuid
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from factorloom.plans.catalog import QUERIES
from factorloom.schemas import TABLE_SCHEMAS


def _find_reference_sql(query_name: str) -> str | None:
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), query_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


REFERENCE_SQL = {
    name: statement for name in QUERIES if (statement := _find_reference_sql(name))
}


def run_sql(statement: str, input_dir: str) -> pa.Table:
    """Run a SQL statement in in-process DuckDB, with the tables in ``input_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(input_dir, f"{table_name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(statement).to_arrow_table()


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    return (
        pa.list_(_normalize_type(data_type.value_type))
        if pa.types.is_list(data_type)
        else data_type
    )


def _sort_table(table: pa.Table) -> pa.Table:
    table = table.cast(
        pa.schema([(field.name, _normalize_type(field.type)) for field in table.schema])
    )
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        sortable_fields,
        key=lambda field: pa.types.is_floating(field.type)
        and field.name != "threshold",
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that the tables have the same schema and rows, ignoring row order; floats may differ by ``tolerance``."""
    actual, expected = _sort_table(actual), _sort_table(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for col_name in actual.column_names:
        left, right = actual[col_name], expected[col_name]
        if pa.types.is_floating(left.type):
            is_close = np.isclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                equal_nan=True,
            )
            matches = is_close & (
                left.is_null().to_numpy() == right.is_null().to_numpy()
            )
        elif left.equals(right):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True)
                ]
            )
        if not matches.all():
            first_mismatch = int(matches.argmin())
            actual_row, expected_row = (
                table.slice(first_mismatch, 1).to_pylist()[0]
                for table in (actual, expected)
            )
            raise AssertionError(
                f"{col_name} differs in {(~matches).sum()} row(s): expected {expected_row[col_name]} in {actual_row}"
            )


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan, excluding the initial plan that adaptive query execution (AQE) appends."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Sum the shuffle records written by all exchanges. The DataFrame must have been collected with AQE disabled."""
    stack = [collected_df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        records_written = node.metrics().get("shuffleRecordsWritten")
        total += records_written.get().value() if records_written.isDefined() else 0
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))
