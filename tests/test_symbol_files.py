"""Tests for reading and importing folders with one Parquet file of bars per symbol."""

import math
import re
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from factorloom.errors import DataError, SchemaError
from factorloom.operators.bars import flag_first_occurrences
from factorloom.schemas import BAR_COLUMNS
from factorloom.sources.footers import collect_file_metadata
from factorloom.sources.symbol_files import import_symbol_files, read_symbol_files
from tests.builders import (
    NEW_YEAR,
    make_arrow_table,
    frame,
    history,
    collect_sorted_tuples,
)
from tests.comparison import get_physical_plan


def write(
    file: Path, bars: list[dict], options: dict | None = None, **columns: pa.Array
) -> None:
    table = make_arrow_table("daily_bars", bars)
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table({name: columns.get(name, table[name]) for name in BAR_COLUMNS}),
        file,
        **options or {},
    )


def test_mixed_column_types_are_cast_to_common_schema(spark, tmp_path):
    evening_in_utc = datetime(2023, 12, 31, 16, tzinfo=UTC)
    variants = [
        {
            "volume": pa.array([7]),
            "code": pa.array([0], pa.int16()),
            "date": pa.array([NEW_YEAR]),
        },
        {
            "volume": pa.array([7], pa.uint32()),
            "code": pa.array(["1"]).dictionary_encode(),
        },
        {
            "volume": pa.array([7], pa.uint64()),
            "date": pa.array([evening_in_utc], pa.timestamp("ns", "Asia/Shanghai")),
        },
        {
            "volume": pa.array([7], pa.float32()),
            "date": pa.array([datetime(2024, 1, 1, 23, 59)], pa.timestamp("ms")),
        },
        {
            "volume": pa.array([Decimal("7.0")]),
            "code": pa.nulls(1),
            "amount": pa.nulls(1),
        },
    ]
    for number, columns in enumerate(variants):
        write(
            tmp_path / "a [b] 5%+" / f"{number}.parquet",
            history(f"00000{number}", [2.0]),
            **columns,
        )
    int96_options = {"use_deprecated_int96_timestamps": True}
    write(
        tmp_path / "5.parquet", history("000005", [2.0]), int96_options, **variants[3]
    )
    bars = read_symbol_files(spark, str(tmp_path))
    assert bars.dtypes == frame(spark, "daily_bars", []).dtypes
    assert collect_sorted_tuples(bars, "code", "row_id", "date", "volume") == [
        (f"00000{n}", 0, "2024-01-01", 7.0) for n in range(6)
    ]


def test_native_scan_prunes_columns_and_splits_files_without_copying(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 20_000,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    write(
        tmp_path / "007314.parquet",
        history("007314", [float(n) for n in range(3000)]),
        {"row_group_size": 200},
    )
    for code in ("000001", "000002"):
        write(tmp_path / f"{code}.parquet", history(code, [0.0]), volume=pa.array([1]))
    closes = read_symbol_files(spark, str(tmp_path)).select("row_id", "close")
    plan = get_physical_plan(closes)
    assert (
        len(re.findall(r"ReadSchema: struct<close:double,_tmp\w+:bigint>", plan)) == 2
        and "Arrow" not in plan
    )
    assert (
        sorted(Path(file).parent.name for file in closes.inputFiles())
        == [tmp_path.name] * 3
    )
    with_partition_id = closes.selectExpr("*", "spark_partition_id() AS task")
    assert collect_sorted_tuples(
        with_partition_id, "count_if(row_id = close)", "count(DISTINCT task) > 4"
    ) == [(3002, True)]


def test_footer_only_read_returns_same_metadata_as_full_read(spark, tmp_path):
    write(tmp_path / "a b.parquet", history("000001", [1.0, 2.0]))
    # Deliberately truncate a copy of the file to corrupt its footer.
    (tmp_path / "cut.parquet").write_bytes((tmp_path / "a b.parquet").read_bytes()[:-9])
    full_read, footer_only = (
        collect_file_metadata(
            spark, str(tmp_path), ["close", "other"], small_bytes=limit
        )
        for limit in (10**6, 10)
    )
    assert full_read[0] == footer_only[0] and full_read[0][1:] == (
        "a b",
        2,
        '{"close": "double", "other": "absent"}',
        None,
    )
    assert full_read[1].fault and footer_only[1].fault


def test_read_ignores_files_of_unrequested_symbols(spark, tmp_path):
    write(tmp_path / "1.parquet", history("000001", [1.0]))
    (tmp_path / "000002.parquet").write_bytes(b"corrupted on purpose")
    (tmp_path / "000003.parquet").touch()
    assert collect_sorted_tuples(
        read_symbol_files(spark, str(tmp_path), ["000001"]), "code"
    ) == [("000001",)]
    with pytest.raises(DataError, match="000003.parquet: it is empty"):
        read_symbol_files(spark, str(tmp_path), ["3"])


def test_import_preserves_order_duplicates_and_invalid_dates_but_converts_nan_to_null(
    spark, lake, tmp_path
):
    dates = ["2024-01-02", "2024-1-2", None, "2024-02-30", "2024-01-01"]
    closes = [1.0, math.nan, math.inf, None, 5.0]
    write(tmp_path / "files/x.parquet", history("000001", closes), date=pa.array(dates))
    assert import_symbol_files(lake.bars, f"{tmp_path}/files") == 5
    stored = collect_sorted_tuples(
        flag_first_occurrences(lake.bars.read()),
        "row_id",
        "date",
        "close",
        "first_copy",
    )
    assert stored == list(
        zip(
            range(5),
            dates,
            [1, None, math.inf, None, 5],
            [True, False, True, False, True],
        )
    )


def test_importing_zero_row_file_deletes_history_for_its_code(spark, lake, tmp_path):
    lake.bars.replace(
        frame(
            spark,
            "daily_bars",
            [*history("000001", [1.0]), *history("000002", [2.0, 2.0])],
        )
    )
    lake.bars.upsert(frame(spark, "daily_bars", history("000003", [3.0])))
    write(tmp_path / "files/1.parquet", [])
    write(tmp_path / "files/2.parquet", history("000002", [9.0]))
    import_symbol_files(lake.bars, f"{tmp_path}/files")
    assert collect_sorted_tuples(lake.bars.read(), "code", "close") == [
        ("000002", 9.0),
        ("000003", 3.0),
    ]


def corrupt_data_pages(file: Path) -> None:
    """Deliberately overwrite the pages of the ``close`` column, leaving the footer intact."""
    chunk = pq.read_metadata(file).row_group(0).column(BAR_COLUMNS.index("close"))
    with file.open("r+b") as stream:
        stream.seek(chunk.dictionary_page_offset)
        stream.write(b"\xff" * chunk.total_compressed_size)


@pytest.mark.parametrize(
    "code, columns, spoil, refusal, cause",
    [
        (
            "000001",
            {},
            False,
            DataError,
            "a/000001.parquet already holds the code 000001",
        ),
        (
            "000002",
            {"close": pa.array(["1.0"])},
            False,
            SchemaError,
            "unusable types.*close",
        ),
        ("000002", {}, True, DataError, "cannot be read"),
    ],
)
def test_import_rejects_invalid_file_and_reports_its_name(
    spark, lake, tmp_path, code, columns, spoil, refusal, cause
):
    write(tmp_path / "files/a/000001.parquet", history("000001", [1.0]))
    write(
        second_file := tmp_path / "files/b/second.parquet",
        history(code, [1.0]),
        **columns,
    )
    if spoil:
        corrupt_data_pages(second_file)
    with pytest.raises(refusal, match=f"second.parquet: .*{cause}"):
        import_symbol_files(lake.bars, f"{tmp_path}/files")
    assert not lake.bars.exists()


def test_import_scans_small_files_once_in_few_tasks(
    spark, configure, lake, tmp_path, monkeypatch
):
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    file_count = 3 * spark.sparkContext.defaultParallelism
    for number in range(file_count):
        write(
            tmp_path / f"files/{number}.parquet", history(f"{number:06d}", [1.0, 2.0])
        )
    store, input_files = lake.bars, []
    original_upsert = store.upsert
    monkeypatch.setattr(
        store,
        "upsert",
        lambda bars: input_files.extend(bars.inputFiles()) or original_upsert(bars),
    )
    assert (
        import_symbol_files(store, f"{tmp_path}/files")
        == store.read().count()
        == 2 * file_count
    )
    assert 0 < len(input_files) < file_count and not any(
        f"{tmp_path}/files" in path for path in input_files
    )
