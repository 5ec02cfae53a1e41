"""Detect benchmark contamination in training documents using a positional index of the documents."""

from pyspark.sql import DataFrame

from factorloom.llm.corpus import join_results, materialize_and_cleanup
from factorloom.llm.phrase_index import PhraseIndex, build_index, extract_terms
from factorloom.operators.frames import aggregate, require_columns, require_positive
from factorloom.operators.joins import salted_join
from factorloom.workspace import materialize, new_work_folder

WINDOW_WORDS = 10
_ROW_LOCATION_COLUMNS = ["segment", "place"]


def compute_index_overlap(
    index: PhraseIndex, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_words``, ``n_hit`` and ``item_ids`` (sorted as strings) per indexed row.

    Searches for every n-gram of ``window`` words in each benchmark item, or for the whole item if it is shorter.
    ``n_hit`` counts the words covered by a match. Items with no words are ignored, and duplicate items count
    once. An item with a null id contributes to ``n_hit`` but is omitted from ``item_ids``.
    """
    require_positive(window=window)
    require_columns(benchmark, ("item_id", "text"), "reading a benchmark")
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", f"{extract_terms('text')} AS words"
    ).where("size(words) > 0")
    ngram_starts = items.selectExpr(
        "*", f"explode(sequence(1, greatest(size(words) - {window - 1}, 1))) AS head"
    )
    ngrams = ngram_starts.selectExpr(
        "item_id", f"slice(words, head, {window}) AS terms"
    ).distinct()
    unique_ngrams = (
        ngrams.select("terms")
        .distinct()
        .selectExpr("monotonically_increasing_id() AS phrase_id", "terms")
    )
    phrases = materialize(unique_ngrams, "phrases")
    matches = materialize(index.search(phrases, slop), "matches")

    window_spec = "PARTITION BY segment, place ORDER BY start, `end` ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    with_prev_end = matches.selectExpr(
        "*", f"max(`end`) OVER ({window_spec}) AS reached"
    )
    hit_counts = aggregate(
        with_prev_end,
        _ROW_LOCATION_COLUMNS,
        "sum(greatest(`end` - greatest(start, reached), 0)) AS n_hit",
    )
    phrase_items = ngrams.join(phrases, "terms").select("phrase_id", "item_id")
    matched_items = salted_join(
        matches.select(*_ROW_LOCATION_COLUMNS, "phrase_id").distinct(),
        phrase_items,
        ["phrase_id"],
        spread_by=_ROW_LOCATION_COLUMNS,
    )
    overlap = hit_counts.join(
        aggregate(
            matched_items,
            _ROW_LOCATION_COLUMNS,
            "sort_array(collect_set(item_id)) AS item_ids",
        ),
        _ROW_LOCATION_COLUMNS,
    )
    docs_with_overlap = index.documents().join(overlap, _ROW_LOCATION_COLUMNS, "left")
    return docs_with_overlap.selectExpr(
        "doc_id",
        "text_key",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
    )


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Run :func:`compute_index_overlap` on a temporary index of all rows, including duplicates and null ids."""
    spark = docs.sparkSession

    def compute_overlap() -> DataFrame:
        return compute_index_overlap(
            build_index(docs, new_work_folder(spark, "index")), benchmark, window, slop
        )

    return materialize_and_cleanup(spark, "overlap", compute_overlap)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return the rows with no benchmark overlap, keeping all columns. Rows sharing an id are checked independently."""
    contaminated = compute_benchmark_overlap(docs, benchmark, window, slop).where(
        "n_hit > 0"
    )
    return join_results(docs, contaminated, "left_anti").select("row.*")
