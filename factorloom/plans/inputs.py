"""Input loaders and reference dates shared across queries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators.bars import deduplicate_bars, get_dated_bars
from factorloom.operators.factors import FactorSpec, add_factors
from factorloom.operators.universe import get_latest_masters
from factorloom.sources.lake import LISTS_PROVIDER, Lake
from factorloom.sources.snapshots import register_snapshot
from factorloom.sources.tables import LocatedDataFrame, TableReader

# Results must be reproducible, so queries take the date as an argument instead of reading the system clock.
AS_OF = date(2025, 9, 16)
HOLDOUT_START = date(2025, 3, 1)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return TableReader(spark, folder).read(name)


def read_stored_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored bars, including duplicates and invalid rows."""
    return table(spark, folder, "daily_bars")


def create_bar_snapshot(spark: SparkSession, folder: str) -> str:
    """Create a snapshot whose manifest references the stored bars, and return its directory."""
    reader = TableReader(spark, folder)
    return register_snapshot(
        Lake.scratch(spark),
        LocatedDataFrame(reader.read("daily_bars"), reader.path("daily_bars")),
    )


def load_series(spark: SparkSession, folder: str, *measures: str) -> DataFrame:
    """Load each code's deduplicated series with only the given measures."""
    return deduplicate_bars(
        read_stored_bars(spark, folder).select("row_id", "code", "date", *measures)
    )


def load_factors(
    spark: SparkSession, folder: str, factors: Sequence[FactorSpec]
) -> DataFrame:
    """Compute the given factors over each code's series and drop their source columns."""
    source_cols = sorted({factor.source for factor in factors})
    return add_factors(load_series(spark, folder, *source_cols), factors).drop(
        *source_cols
    )


def load_daily_bars(spark: SparkSession, folder: str, *measures: str) -> DataFrame:
    """Load one bar per code and valid date, with only the given measures."""
    return get_dated_bars(
        read_stored_bars(spark, folder).select("row_id", "code", "date", *measures)
    ).drop("row_id")


def symbol_count(spark: SparkSession, folder: str) -> int:
    """Count the distinct codes with bars, an upper bound on the number of rows per day."""
    return read_stored_bars(spark, folder).select("code").distinct().count()


def read_current_master(
    spark: SparkSession, folder: str, provider: str = LISTS_PROVIDER
) -> LocatedDataFrame:
    """Read the latest version of a provider's security master."""
    reader = TableReader(spark, folder)
    return LocatedDataFrame(
        get_latest_masters(reader.read("securities"), provider),
        reader.path("securities"),
    )
