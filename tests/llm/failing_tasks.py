"""Check that operators return the same results with and without injected task failures when retries are enabled."""

import os
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from factorloom.llm.conversations import repair_conversations
from factorloom.llm.decontamination import compute_benchmark_overlap
from factorloom.llm.jaccard_join import drop_near_duplicates
from factorloom.llm.packing import pack_documents
from factorloom.llm.pivot_index import find_nearest_vectors
from factorloom.llm.queries import get_word_encoding

OPERATORS = {
    "documents": lambda docs_df: pack_documents(
        drop_near_duplicates(docs_df), get_word_encoding()
    ),
    "benchmark": lambda items_df: compute_benchmark_overlap(
        items_df.selectExpr("xxhash64(item_id) AS doc_id", "text"), items_df
    ),
    "embeddings": lambda vectors_df: find_nearest_vectors(vectors_df, vectors_df, k=3),
    "conversations": lambda turns_df: repair_conversations(turns_df).turns(),
}


def main(input_dir: str, checkpoint_dir: str) -> None:
    # Python workers inherit this working directory, so they cannot import the package from it.
    os.chdir(checkpoint_dir)
    conf = {
        "ui.enabled": False,
        "sql.shuffle.partitions": 2,
        "checkpoint.dir": checkpoint_dir,
    }
    builder = SparkSession.builder.config(
        map={f"spark.{key}": value for key, value in conf.items()}
    )
    spark = builder.master("local[2,2]").getOrCreate()
    spark.sparkContext.setLogLevel("OFF")
    retries = spark.sparkContext.accumulator(0)

    def fail_first_attempt(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Fail a task's first attempt halfway through its first batch, then reverse each batch on retry."""
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[: len(batch) // 2]
                raise InterruptedError
            retries.add(1)
            yield batch[::-1]

    def collect_sorted(result_df: DataFrame) -> list[tuple]:
        return sorted(map(tuple, result_df.collect()))

    for table_name, operator in OPERATORS.items():
        df = spark.read.parquet(f"{input_dir}/{table_name}.parquet")
        retries_before = retries.value
        assert (
            collect_sorted(operator(df.mapInArrow(fail_first_attempt, df.schema)))
            == collect_sorted(operator(df))
            != []
        ), table_name
        assert retries.value > retries_before, table_name


if __name__ == "__main__":
    main(*sys.argv[1:])
