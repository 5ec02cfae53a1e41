"""Parquet dataset export with upserts by code.

Each run writes only its own codes to a new version directory, and existing files are immutable. A
*catalog* stored with the data maps every code to its current files, regardless of which run wrote them.
The version's commit marker commits both atomically, so an interrupted run leaves the export unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorloom.errors import EmptyDatasetError, SchemaError
from factorloom.functions.text import text_literal
from factorloom.operators.frames import aggregate, observe_metrics, require_columns
from factorloom.operators.joins import broadcast_or_salted_join
from factorloom.operators.universe import pad_symbols
from factorloom.sources.audits import AuditLog
from factorloom.sources.files import HadoopFileSystem
from factorloom.sources.versions import Version, VersionDirectory
from factorloom.workspace import parquet_writer

CATALOG_NAME = "_catalog"
_CATALOG_SCHEMA = "code string, file string, row_count long"
_RELATIVE_PATH_EXPR = "substring_index(_metadata.file_path, '/', -2) AS file"


class DatasetExport:
    """An export directory whose files are sorted by code and date. The first export fixes the schema."""

    def __init__(self, spark: SparkSession, folder: str):
        if not folder.strip():
            raise ValueError("the output folder must not be blank")
        if HadoopFileSystem(spark, folder).is_file(folder):
            raise ValueError(f"the output path is not a folder: {folder}")
        self.spark = spark
        self.folder = folder
        self.versions = VersionDirectory(spark, folder)
        self.reports = AuditLog(spark, f"{folder}/_reports")

    def write(self, dataset: DataFrame, *, allow_empty: bool = False) -> DataFrame:
        """Overwrite the codes in ``dataset`` and return their catalog entries. Other codes are unchanged."""
        require_columns(dataset, ("code", "date"), "exporting a dataset")
        live_versions = self.versions.live()
        if (
            live_versions
            and (existing_schema := self._schema(live_versions[-1]).simpleString())
            != dataset.schema.simpleString()
        ):
            raise SchemaError(
                f"{self.folder} holds a dataset with other columns: {existing_schema}"
            )

        with self.versions.writing(
            dataset_schema=dataset.schema.jsonValue(), is_first=not live_versions
        ) as version_dir:
            observed_df, observation = observe_metrics(dataset, "count(*) AS rows")
            parquet_writer(observed_df.sortWithinPartitions("code", "date")).save(
                version_dir
            )
            if not allow_empty and not observation.get["rows"]:
                raise EmptyDatasetError("the dataset has no rows to export")
            written_df = self.spark.read.schema(dataset.schema).parquet(version_dir)
            catalog_df = aggregate(
                written_df.selectExpr("code", _RELATIVE_PATH_EXPR),
                ["code", "file"],
                "count(*) AS row_count",
            )
            if live_versions:
                catalog_df = catalog_df.unionByName(
                    self.catalog().join(catalog_df, "code", "left_anti")
                )
            catalog_df.write.parquet(f"{version_dir}/{CATALOG_NAME}/codes")
        return self.catalog().where(
            F.col("file").startswith(version_dir.rpartition("/")[2])
        )

    def _schema(self, version: Version) -> StructType:
        if "dataset_schema" not in version.notes:
            raise ValueError(
                f"{self.folder} holds a table that is no export, and it would be replaced"
            )
        return StructType.fromJson(version.notes["dataset_schema"])

    def catalog(self) -> DataFrame:
        """Return the ``row_count`` per ``code`` and ``file``. File paths are relative to the export directory."""
        return self.spark.read.schema(_CATALOG_SCHEMA).parquet(
            f"{self.versions.newest().folder}/{CATALOG_NAME}/codes"
        )

    def locations(self, catalog_df: DataFrame) -> DataFrame:
        """Aggregate a catalog to one row per code, with its total ``row_count`` and the paths of its ``files``."""
        files_expr = f"sort_array(collect_list(concat({text_literal(f'{self.folder}/')}, file))) AS files"
        return aggregate(
            catalog_df, ["code"], "sum(row_count) AS row_count", files_expr
        )

    def last_written(self) -> DataFrame:
        """Read only the rows written by the latest run."""
        latest_version = self.versions.newest()
        return self.spark.read.schema(self._schema(latest_version)).parquet(
            latest_version.folder
        )

    def read(self, symbols: Sequence[str] | None = None) -> DataFrame:
        """Read the exported rows for the given symbols (default: all), scanning only the files that contain them.

        A missing or corrupt file raises an error rather than producing a partial result.
        """
        latest_version = self.versions.newest()
        if symbols is None and latest_version.notes.get("is_first"):
            return self.last_written()
        symbol_filter = (
            F.lit(True) if symbols is None else F.col("code").isin(pad_symbols(symbols))
        )
        schema = self._schema(latest_version)
        catalog_df = self.catalog().where(symbol_filter).select("code", "file")
        paths = [
            f"{self.folder}/{row.file}"
            for row in catalog_df.select("file").distinct().collect()
        ]
        df = (
            self.spark.read.schema(schema)
            .parquet(*paths)
            .where(symbol_filter)
            .selectExpr("*", _RELATIVE_PATH_EXPR)
        )
        current_df = broadcast_or_salted_join(
            df, catalog_df, ["code", "file"], "left_semi", spread_by=["date"], salts=1
        )
        return current_df.select(schema.names)

    def _folders_in_use(self) -> list[str]:
        dir_names = (
            self.catalog()
            .selectExpr("substring_index(file, '/', 1)")
            .distinct()
            .collect()
        )
        return [f"{self.folder}/{name}" for (name,) in dir_names]

    def damaged(self) -> DataFrame:
        """Return the catalog entries whose rows are no longer fully readable.

        This scan ignores corrupt files, but it only counts rows, so a transient read error cannot cause data
        loss: the file stays in the catalog, and its codes are rewritten or reported.
        """
        fs = HadoopFileSystem(self.spark, self.folder)
        schema = self._schema(self.versions.newest())
        reader = (
            self.spark.read.schema(schema)
            .option("ignoreCorruptFiles", True)
            .option("recursiveFileLookup", True)
        )
        df = reader.parquet(*filter(fs.exists, self._folders_in_use()))
        # The predicate is always true; the hash is only there to force Spark to decode every column.
        decoded_df = df.selectExpr(
            "code", _RELATIVE_PATH_EXPR, "pmod(xxhash64(*), 2) < 2 AS decoded"
        )
        readable_counts_df = aggregate(
            decoded_df, ["code", "file"], "count_if(decoded) AS row_count"
        )
        return self.catalog().join(
            readable_counts_df, ["code", "file", "row_count"], "left_anti"
        )

    def superseded(self) -> list[str]:
        """List the directories of earlier runs that the current catalog no longer references."""
        referenced_dirs = set(self._folders_in_use())
        return [
            version_dir
            for version_dir in self.versions.superseded()
            if version_dir not in referenced_dirs
        ]
