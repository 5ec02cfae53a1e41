"""Builders for small test inputs. All securities, names and prices are synthetic."""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom.operators.replies import RESPONSE_HEADERS
from factorloom.schemas import MEASURES, TABLE_SCHEMAS

TODAY = date(2025, 9, 16)
NEW_YEAR = date(2024, 1, 1)
BASE_FETCH_TIME = datetime(2025, 9, 16, 8, tzinfo=UTC)


def make_close_prices(count: int, phase: float = 0.0) -> list[float]:
    """Return close prices that trend linearly from 10 to 20, plus a sine wave."""
    return [10 + 10 * i / (count - 1) + math.sin(i / 3 + phase) for i in range(count)]


def history(
    code: str, closes: Sequence[float | None], start: date = NEW_YEAR
) -> list[dict]:
    """Build valid bars for consecutive calendar days, with varying range, volume and turnover."""
    bars = []
    for i, close in enumerate(closes):
        base_price = close if close is not None and math.isfinite(close) else 10.0
        volume = 1000.0 + 37 * (i * i % 11) + i
        bars.append(
            {
                "code": code,
                "date": (start + timedelta(i)).isoformat(),
                "open": base_price - 0.1,
                "high": base_price + 0.2 + i % 4 / 10,
                "low": base_price - 0.2 - i % 3 / 10,
                "close": close,
                "volume": volume,
                "amount": float(round(base_price * volume)),
                "amplitude": 1.0,
                "pct_change": 0.5,
                "change": 0.1,
                "turnover": 0.5 + i * i % 7 / 8,
            }
        )
    return bars


def make_security(code: str | None, exchange: str | None, **overrides) -> dict:
    """Build a security master row, defaulting to provider 'lists', today's version and an old listing date."""
    defaults = {
        "provider": "lists",
        "version_date": TODAY,
        "name": f"示例{code}",
        "list_date": "2010-01-04",
    }
    return {"code": code, "exchange": exchange} | defaults | overrides


def make_fetch(fetch_id: int, symbol: str, seconds: float = 0, **overrides) -> dict:
    """Build a request log row, defaulting to a successful fetch with all headers."""
    fetched_at = BASE_FETCH_TIME + timedelta(seconds=seconds)
    row = {
        "fetch_id": fetch_id,
        "symbol": symbol,
        "fetched_at": fetched_at,
        "elapsed_ms": 100 + fetch_id,
    }
    return row | {"headers": list(RESPONSE_HEADERS.values())} | overrides


def make_response_rows(request: dict, bars: Iterable[dict]) -> list[dict]:
    """Convert bars to raw string response rows for the given request."""
    request_fields = {
        name: request[name] for name in ("fetch_id", "symbol", "fetched_at")
    }
    return [
        request_fields
        | {
            f"raw_{name}": None if bar.get(name) is None else str(bar[name])
            for name in ("date", *MEASURES)
        }
        for bar in bars
    ]


def page(
    crawl_id: int,
    page_no: int,
    entries: list | None,
    total: int | None = None,
    **overrides,
) -> dict:
    """Build a listing page row with a JSONP body and a default page size of 2."""
    body = f"cb1({json.dumps({'rc': 0, 'data': {'total': total, 'diff': entries}}, ensure_ascii=False)});"
    return {
        "crawl_id": crawl_id,
        "page_no": page_no,
        "page_size": 2,
        "fetched_at": BASE_FETCH_TIME,
        "body": body,
    } | overrides


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema. The first column defaults to the 1-based row number."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [
            {schema.names[0]: row_number} | row
            for row_number, row in enumerate(rows, start=1)
        ],
        schema,
    )


def frame(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def append_input_file(input_dir: Path, table_name: str, table: pa.Table) -> None:
    """Append a Parquet part file to an input table."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_tables(input_dir: Path, **tables: Iterable[dict]) -> str:
    for table_name, rows in tables.items():
        append_input_file(input_dir, table_name, make_arrow_table(table_name, rows))
    return str(input_dir)


def column(df: DataFrame, col_name: str, *order_by: str) -> list:
    """Collect a column's values, sorted by ``order_by`` or, by default, by the column itself."""
    return [row[col_name] for row in df.orderBy(*order_by or [col_name]).collect()]


def collect_sorted_tuples(df: DataFrame, *expressions: str) -> list[tuple]:
    """Collect the given expressions (all columns by default) as sorted tuples, nulls first."""
    selected_df = df.selectExpr(*expressions) if expressions else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
