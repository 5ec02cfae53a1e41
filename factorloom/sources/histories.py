"""Unbounded history tables whose bucket count scales with their size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators.frames import require_positive
from factorloom.sources.files import HadoopFileSystem
from factorloom.sources.versions import VersionedTable


class BucketedHistoryTable(VersionedTable):
    """A table that starts with ``buckets`` buckets and is rebucketed once they average over twice ``bucket_bytes``.

    This keeps the cost of a single-key lookup roughly constant as the table grows. Each rebucketing at least
    doubles the bucket count, so the total data rewritten is less than twice the table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        *,
        buckets: int,
        bucket_bytes: int,
        **options
    ):
        require_positive(buckets=buckets, bucket_bytes=bucket_bytes)
        super().__init__(spark, path, key, buckets=buckets, **options)
        self.bucket_bytes = bucket_bytes

    def upsert(self, df: DataFrame, *, clustered: bool = False) -> DataFrame:
        stored_df = super().upsert(df, clustered=clustered)
        live_versions = self.versions.live()
        fs = HadoopFileSystem(self.spark, self.path)
        required_buckets = math.ceil(
            sum(fs.size(version.folder) for version in live_versions)
            / self.bucket_bytes
        )
        if required_buckets > 2 * live_versions[-1].notes["buckets"]:
            self.buckets = required_buckets
            self.replace(self.read())
        return stored_df
