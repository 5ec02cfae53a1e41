"""Storage for security masters, keyed by provider and version date."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.operators.frames import create_small_dataframe
from factorloom.schemas import MASTER_KEY
from factorloom.sources.tables import LocatedDataFrame
from factorloom.sources.versions import VersionedTable

_IS_SECURITY = "row_id IS NOT NULL"


class Masters(NamedTuple):
    """Security master rows, plus the key (provider and version date) of each master, including empty ones."""

    rows: DataFrame
    names: DataFrame


def master_key_df(spark: SparkSession, provider: str, version_date: date) -> DataFrame:
    """Create a single-row DataFrame containing a master's key."""
    return create_small_dataframe(
        spark, [(provider, version_date)], "provider string, version_date date"
    )


def with_master_key(df: DataFrame, provider: str, version_date: date) -> DataFrame:
    """Add the master key columns to a DataFrame of securities."""
    return df.withColumns(
        {"provider": F.lit(provider), "version_date": F.lit(version_date)}
    )


class MasterStore:
    """A store of security masters, each of which is overwritten independently.

    A master can be empty, for example after strict cleaning. It is then stored as a placeholder row
    with a null ``row_id``, so that reads do not fall back to its previous rows or to an older version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.table = VersionedTable(spark, path, MASTER_KEY)

    def save(
        self, masters_df: DataFrame, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Upsert the given masters, including any empty ones listed in ``keys_df``, and return the stored rows."""
        leading_columns = ("row_id", *MASTER_KEY)
        masters_df = masters_df.select(
            *leading_columns, *masters_df.drop(*leading_columns).columns
        )
        if keys_df is not None:
            masters_df = masters_df.unionByName(
                keys_df.select(*MASTER_KEY), allowMissingColumns=True
            )
        return self.table.upsert(masters_df).where(_IS_SECURITY)

    def read(self, provider: str | None = None) -> Masters:
        """Read all masters, or only the latest master for ``provider``, which must exist."""
        if provider is None:
            df = self.table.read()
            return Masters(df.where(_IS_SECURITY), df.select(*MASTER_KEY).distinct())
        latest = self.table.read_greatest_key(F.col("provider") == provider)
        if latest is None:
            raise FileNotFoundError(
                f"no master of provider {provider!r} at {self.path}"
            )
        key, df = latest
        return Masters(
            df.where(_IS_SECURITY),
            master_key_df(self.table.spark, provider, key.version_date),
        )

    def current(self, provider: str) -> LocatedDataFrame:
        """Return the latest master for ``provider`` along with the store's path."""
        return LocatedDataFrame(self.read(provider).rows, self.path)
