"""Directory layout of the data lake through which jobs share their outputs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from factorloom.concurrency import run_concurrently
from factorloom.operators.bars import clustered_by_code
from factorloom.sources.audits import AuditLog
from factorloom.sources.histories import BucketedHistoryTable
from factorloom.sources.masters import MasterStore
from factorloom.sources.series_store import SeriesStore
from factorloom.sources.versions import VersionedTable
from factorloom.workspace import new_work_folder

LISTS_PROVIDER = "lists"
PAGES_PROVIDER = "pages"
LATEST = "latest"
HISTORY_BUCKETS = "spark.factorloom.historyBuckets"
HISTORY_BUCKET_BYTES = "spark.factorloom.historyBucketBytes"
_HISTORY_DEFAULTS = {HISTORY_BUCKETS: 16, HISTORY_BUCKET_BYTES: 16 << 20}


@dataclass(frozen=True)
class BarFeed:
    """The provider, price adjustment ('qfq' is forward-adjusted) and frequency that identify a bar store."""

    provider: str = LISTS_PROVIDER
    adjust: str = "qfq"
    frequency: str = "1d"


@dataclass(frozen=True)
class Lake:
    """Entry point to the stores under ``root``; ``feed`` selects which bar store to use."""

    spark: SparkSession
    root: str
    feed: BarFeed = BarFeed()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared work directory, for runs that need no prior state."""
        return cls(spark, new_work_folder(spark, "lake"))

    def start_from(self, masters_df: DataFrame, bars_df: DataFrame) -> None:
        """Seed the lake by upserting existing security masters and bars. All other data is preserved."""
        run_concurrently(
            self.spark,
            [lambda: self.masters.save(masters_df), lambda: self.bars.upsert(bars_df)],
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self, name: str, *key: str, precedence: str | None = None
    ) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), key, precedence=precedence)

    def history(
        self, name: str, *key: str, precedence: str | None = None
    ) -> VersionedTable:
        """Return an unbounded history table, bucketed for selective lookups on its first key column."""
        buckets, bucket_bytes = (
            int(self.spark.conf.get(conf_key, str(default)))
            for conf_key, default in _HISTORY_DEFAULTS.items()
        )
        return BucketedHistoryTable(
            self.spark,
            self.path(name),
            key,
            precedence=precedence,
            buckets=buckets,
            bucket_bytes=bucket_bytes,
        )

    def audits(self, audit_type: str) -> AuditLog:
        return AuditLog(self.spark, self.path(f"audit/{audit_type}"))

    @property
    def masters(self) -> MasterStore:
        return MasterStore(self.spark, self.path("masters"))

    @property
    def _feed_folder(self) -> str:
        return f"provider={self.feed.provider}/adjust={self.feed.adjust}/frequency={self.feed.frequency}"

    @property
    def bars(self) -> VersionedTable:
        """The feed's bars, keyed by code. Compacted often because a full refresh is nearly as large as the table."""
        path = self.path(f"bars/{self._feed_folder}")
        return VersionedTable(
            self.spark, path, ["code"], compact_after=3, cluster=clustered_by_code
        )

    @property
    def series(self) -> SeriesStore:
        """The feed's deduplicated time series, bucketed so that computing features requires no shuffle."""
        return SeriesStore(self.spark, self.path(f"series/{self._feed_folder}"))

    @property
    def refresh_reports(self) -> AuditLog:
        return self.audits(f"bar_refresh/{self._feed_folder}")

    @property
    def refresh_failures(self) -> AuditLog:
        return self.audits(f"bar_refresh_failures/{self._feed_folder}")

    def snapshot_folder(self, name: str = LATEST) -> str:
        if not name.strip(". ") or "/" in name:
            raise ValueError(
                f"a snapshot name must be a plain folder name, not {name!r}"
            )
        return self.path(f"snapshots/{name}")
