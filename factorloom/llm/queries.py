"""Predefined queries that take ``(spark, folder)`` and apply one operator to a whole table.

Models are trained on a subset of folds and score every document; ``held_out`` flags the evaluation fold.
"""

from pyspark.sql import DataFrame, SparkSession

from factorloom.llm.decontamination import compute_benchmark_overlap
from factorloom.llm.encoding import Encoding, vocabulary_path
from factorloom.llm.jaccard_join import cluster_similar_documents
from factorloom.llm.languages import fit_languages, identify_languages
from factorloom.llm.packing import pack_documents
from factorloom.llm.parity_sketches import SimilarityConfig
from factorloom.llm.personal_data import BASE_KINDS, find_personal_data
from factorloom.llm.pivot_index import find_nearest_vectors
from factorloom.llm.quality import fit_quality, score_quality
from factorloom.llm.token_counts import count_tokens
from factorloom.llm.token_store import write_token_store
from factorloom.llm.toxicity import fit_toxicity, score_toxicity
from factorloom.sources.tables import TableReader
from factorloom.workspace import new_work_folder

PIECE_VOCABULARY = "piece_bpe_32k.model"


def _in_fold(fold: int, folds: int) -> str:
    return f"crc32(string(doc_id)) % {folds} = {fold}"


QUALITY_HOLDOUT = _in_fold(1, folds=3)
TOXICITY_HOLDOUT = _in_fold(0, folds=5)
LANGUAGE_HOLDOUT = _in_fold(2, folds=4)


def get_word_encoding() -> Encoding:
    """Return the tokenizer and end-of-document id used to store and pack documents."""
    return Encoding(vocabulary_path("word_bpe_49k.json"), end_id=2, by_word=True)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return TableReader(spark, folder).as_stored("documents")


def _read_training_labels(
    spark: SparkSession, folder: str, holdout_condition: str
) -> DataFrame:
    return (
        TableReader(spark, folder).as_stored("labels").where(f"NOT {holdout_condition}")
    )


def _to_predictions(
    scored_df: DataFrame, holdout_condition: str, *extra_exprs: str
) -> DataFrame:
    return scored_df.selectExpr(
        "doc_id",
        f"({holdout_condition}) IS TRUE AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        *extra_exprs,
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability of being high quality, using rules trained on two thirds of the labels."""
    docs = _read_documents(spark, folder)
    model = fit_quality(docs, _read_training_labels(spark, folder, QUALITY_HOLDOUT))
    return _to_predictions(score_quality(docs, model), QUALITY_HOLDOUT)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and offending sentences, training on four fifths of the labels."""
    docs = _read_documents(spark, folder)
    model = fit_toxicity(docs, _read_training_labels(spark, folder, TOXICITY_HOLDOUT))
    spans_expr = "array_join(transform(offending, span -> concat(span.start, ':', span.end)), ',') AS offending"
    return _to_predictions(score_toxicity(docs, model), TOXICITY_HOLDOUT, spans_expr)


def token_store_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids to a compressed store, read them back, and return each document's offset and checksum."""
    store = write_token_store(
        _read_documents(spark, folder),
        new_work_folder(spark, "tokens"),
        get_word_encoding(),
    )
    return store.read().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, using a model trained on three quarters of the documents."""
    docs = _read_documents(spark, folder)
    model = fit_languages(
        docs.where(f"NOT {LANGUAGE_HOLDOUT}"), vocabulary_path(PIECE_VOCABULARY)
    )
    return identify_languages(docs, model).selectExpr(
        "doc_id", f"({LANGUAGE_HOLDOUT}) IS TRUE AS held_out", "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4096-token sequences with balanced attention costs and return each chunk's position."""
    return pack_documents(
        _read_documents(spark, folder), get_word_encoding()
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens under the highest-scoring segmentation with a public SentencePiece vocabulary."""
    return count_tokens(
        _read_documents(spark, folder), vocabulary_path(PIECE_VOCABULARY)
    )


def _format_spans(spans_expr: str) -> str:
    return f"array_join(transform({spans_expr}, span -> concat(span.kind, ':', span.start, ':', span.end)), ',')"


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find PII in each document: addresses, card and phone numbers, and identifiers detected from context."""
    return find_personal_data(_read_documents(spark, folder)).selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(base_spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ],
        f"sha2({_format_spans('base_spans')}, 256) AS base_sha256",
        f"{_format_spans('spans')} AS spans",
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.9 on 3-word shingles."""
    clusters_df = cluster_similar_documents(
        _read_documents(spark, folder), SimilarityConfig(words=3, percent=90)
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id", "component_size")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that are covered by a benchmark 10-gram, and summarize the matching items."""
    overlap_df = compute_benchmark_overlap(
        _read_documents(spark, folder),
        TableReader(spark, folder).as_stored("benchmark"),
    )
    return overlap_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact top 5 neighbors by inner product for every 50th embedding, excluding the embedding itself."""
    embeddings = TableReader(spark, folder).as_stored("embeddings")
    return find_nearest_vectors(embeddings, embeddings.where("vec_id % 50 = 0"), k=5)
