"""Tests for the positional index and benchmark overlap, compared with a brute-force scan."""

import hashlib
import random
import re
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from factorloom.llm import queries
from factorloom.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from factorloom.llm.phrase_index import build_index
from factorloom.operators.frames import create_small_dataframe
from factorloom.operators.joins import MAX_BROADCAST_BYTES
from tests.builders import collect_sorted_tuples
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, documents, sort_rows


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def reference_overlap(rows, items, window: int) -> list[tuple]:
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for start in range(max(len(words) - window + 1, 1)):
                items_by_ngram[words[start : start + window]].add(item_id)
    overlaps = []
    ngram_lengths = set(map(len, items_by_ngram))
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_items = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in items_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_items |= items_by_ngram[words[start : start + length]]
        overlaps.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_items - {None})),
            )
        )
    return sort_rows(overlaps)


def benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string").selectExpr(
        "*", "1 AS terms", "2 AS doc_id"
    )


def make_random_text(rng: random.Random, max_words: int) -> str:
    return " ".join(
        rng.choices(["a", "b", "c", "d"], [8, 4, 2, 1], k=rng.randint(0, max_words))
    )


def test_overlap_matches_reference_on_edge_case_documents_and_items(spark):
    rng = random.Random(0)
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + i, make_random_text(rng, 40)) for i in range(150)),
    ]
    items = [(item_id, make_random_text(rng, 9)) for item_id in range(5, 30)]
    items += [(1, None), (2, "?!"), (3, LONG_TEXT[-300:]), (3, LONG_TEXT[-300:])]
    items += [
        (4, "o CLOCK—ÉCOLE"),
        (100, "Clock, École"),
        (None, "same row"),
        (31, "id with two"),
        (32, "école"),
    ]
    overlap_df = compute_benchmark_overlap(
        documents(spark, rows), benchmark(spark, items), window=5
    )
    assert collect_sorted_tuples(overlap_df.drop("text_key")) == reference_overlap(
        rows, items, 5
    )


def test_contamination_query_matches_reference(spark, small_market):
    rows, items = (
        list(
            zip(
                *pq.read_table(
                    Path(small_market, f"{table_name}.parquet"),
                    columns=[id_col, "text"],
                )
                .to_pydict()
                .values()
            )
        )
        for table_name, id_col in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            num_matched > 0,
        )
        for doc_id, num_words, num_matched, item_ids in reference_overlap(
            rows, items, 10
        )
    ]
    assert any(row[-1] for row in expected)
    assert (
        collect_sorted_tuples(queries.benchmark_contamination(spark, small_market))
        == expected
    )


def is_subsequence(words: list[str], terms: list[str]) -> bool:
    remaining = iter(words)
    return all(term in remaining for term in terms)


@pytest.mark.parametrize("slop, broadcast_bytes", [(0, 10**6), (2, 10**6), (3, 0)])
def test_phrase_search_finds_all_matches_within_document_boundaries(
    spark, configure, tmp_path, slop, broadcast_bytes
):
    configure({MAX_BROADCAST_BYTES: broadcast_bytes})
    rng = random.Random(slop)
    texts = [make_random_text(rng, 12).split() for _ in range(120)]
    phrases = [make_random_text(rng, 5).split() for _ in range(40)] + [
        ["a", "unknown"],
        ["a", None],
    ]
    index = build_index(
        documents(spark, enumerate(map(" ".join, texts))),
        f"{tmp_path}/index",
        segment_bytes=150,
    )
    phrases_df = create_small_dataframe(
        spark, enumerate(phrases), "phrase_id long, terms array<string>"
    )
    actual = collect_sorted_tuples(
        index.search(phrases_df, slop, phrases_per_task=15),
        "doc_id",
        "phrase_id",
        "start",
        "`end`",
    )

    expected = {
        (doc_id, phrase_id, start, end)
        for doc_id, words in enumerate(texts)
        for phrase_id, terms in enumerate(phrases)
        for start in range(len(words))
        for end in range(
            start + len(terms), min(start + len(terms) + slop, len(words)) + 1
        )
        if terms
        and (words[start], words[end - 1]) == (terms[0], terms[-1])
        and is_subsequence(words[start:end], terms)
        if len(terms) > 1 or end == start + 1
    }
    assert actual == sorted(expected)


def test_drops_only_contaminated_rows_even_with_duplicate_ids(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    clean_df = drop_contaminated(
        docs_df,
        benchmark(spark, [(1, "Two texts"), (2, "without an ID"), (3, "row twice")]),
    )
    contaminated_texts = ("with two texts", "a row without an id", "the same row twice")
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == sort_rows(
        row for row in EDGE_CASE_ROWS if row[1] not in contaminated_texts
    )


def test_empty_inputs(spark):
    assert compute_benchmark_overlap(
        documents(spark, []), benchmark(spark, [(1, "word")])
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, EDGE_CASE_ROWS[:4]), benchmark(spark, [])
        ).count()
        == 4
    )
