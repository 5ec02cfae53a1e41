"""Turn raw documents into packed training sequences in five stages, with intermediate results in Parquet.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns, regardless of
column names. Every stage operates on whole texts and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from factorloom.llm.corpus import materialize_and_cleanup
from factorloom.llm.decontamination import drop_contaminated
from factorloom.llm.jaccard_join import drop_near_duplicates
from factorloom.llm.packing import pack_documents
from factorloom.llm.personal_data import redact_personal_data
from factorloom.llm.quality import drop_low_quality, fit_quality
from factorloom.llm.queries import get_word_encoding
from factorloom.sources.tables import TableReader
from factorloom.workspace import materialize, work_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using rules fitted on the labelled documents in ``sf_dir``.

    Null text is treated as empty, and duplicate rows are kept or dropped together. A score of exactly 0.5 passes.
    """
    tables = TableReader(spark, sf_dir)
    return drop_low_quality(
        docs, fit_quality(tables.as_stored("documents"), tables.as_stored("labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (0.8 Jaccard threshold on five-word shingles).

    Only one row is kept among duplicate rows or rows tied for the lowest id. Null ids sort last. Texts with no
    words never match another text, so all of them are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item.

    Null and empty texts are kept. Matching is by text, so rows with duplicate or null ids are evaluated independently.
    """
    return drop_contaminated(docs, TableReader(spark, sf_dir).as_stored("benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data (PII) with placeholders such as ``<EMAIL>``.

    No rows are dropped, and null texts stay null. Overlapping spans are merged and use the first span's placeholder.
    """
    return redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into 4096-token sequences and return each chunk's materialized position, checksum and ids.

    Null or empty text encodes to just the end token. Duplicate rows are each packed, and length ties are broken
    by ascending id.
    """

    def build_chunks() -> DataFrame:
        return pack_documents(docs, get_word_encoding()).selectExpr(
            "doc_id",
            "start",
            "length",
            "crc32(ids) AS ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
            "ids",
        )

    return materialize_and_cleanup(spark, "pieces", build_chunks)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def _build_cleaned_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the unmaterialized input to the last stage. Earlier results go to shared storage to survive executor loss."""
    docs = TableReader(spark, sf_dir).as_stored("documents")
    *upstream_stages, (_, last_cleaning_stage), _ = STAGES
    for name, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return last_cleaning_stage(spark, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the packed chunks. Only these and the cleaned documents are retained."""
    _, packing_stage = STAGES[-1]
    return packing_stage(
        spark,
        materialize_and_cleanup(
            spark, "cleaned", lambda: _build_cleaned_corpus(spark, sf_dir)
        ),
        sf_dir,
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.getOrCreate()
    with work_scope(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
