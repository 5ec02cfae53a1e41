"""Append-only, timestamped audit logs. Each run writes a new directory of JSON Lines files."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from factorloom.functions.text import text_literal
from factorloom.sources.files import HadoopFileSystem


class AuditLog:
    """Audit log for one type of run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(self, records: DataFrame) -> DataFrame:
        """Write each row as JSON, adding ``timestamp`` and ``report_path``, and return the persisted records."""
        now = datetime.now(UTC)
        run_dir = f"{self.path}/{now:%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
        audit_df = records.selectExpr(
            f"'{now:%Y-%m-%dT%H:%M:%SZ}' AS timestamp",
            "*",
            f"{text_literal(run_dir)} AS report_path",
        )
        audit_df.write.json(run_dir, ignoreNullFields=False)
        return self.spark.read.schema(audit_df.schema).json(run_dir)

    def runs(self) -> list[str]:
        """List the run directories that contain audit output, oldest first."""
        fs = HadoopFileSystem(self.spark, self.path)
        run_dirs = [f"{self.path}/{name}" for name in fs.names_in(self.path)]
        return [
            run_dir
            for run_dir in run_dirs
            if any(name.startswith("part-") for name in fs.names_in(run_dir))
        ]

    def read(self, schema: str) -> DataFrame:
        """Read the records of all runs using the given DDL schema."""
        return self.spark.read.schema(schema).json(self.runs())

    def bodies(self, *, newest_only: bool = False) -> DataFrame:
        """Return the raw JSON records in ``body``, with an ``audit_id`` that increases with each run."""
        run_dirs = self.runs()
        if not run_dirs:
            raise FileNotFoundError(f"no audit at {self.path}")
        lines_df = self.spark.read.text(run_dirs[-1:] if newest_only else run_dirs)
        return lines_df.selectExpr("_metadata.file_path AS audit_id", "value AS body")
