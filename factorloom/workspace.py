"""Materialize intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from factorloom.schemas import MEASURES
from factorloom.sources.files import HadoopFileSystem

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, ready for ``checkpoint()``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="factorloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _application_folder(spark: SparkSession) -> str:
    return (
        f"{get_checkpoint_folder(spark)}/factorloom/{spark.sparkContext.applicationId}"
    )


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def work_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit. DataFrames that read them must not be used afterwards."""
    parent = _application_folder(spark)
    with HadoopFileSystem(spark, parent).temporary_folder(parent) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer with dictionary encoding off for computed doubles: they rarely repeat, and it triples write time."""
    computed_columns = [
        name
        for name, dtype in rows.dtypes
        if dtype == "double" and name not in MEASURES
    ]
    return rows.write.format("parquet").options(
        **{f"parquet.enable.dictionary#{name}": False for name in computed_columns}
    )


def materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new folder and read them back."""
    parquet_writer(rows).save(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once for reuse, preserving column pruning and giving the planner accurate size statistics."""
    return materialize_to_parquet(rows, new_work_folder(rows.sparkSession, purpose))
