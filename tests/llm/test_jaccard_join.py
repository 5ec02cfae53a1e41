"""Tests for the Jaccard similarity join, checked against brute-force comparison of all document pairs."""

import random
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from factorloom.llm import jaccard_join, queries
from factorloom.llm.components import find_connected_components
from factorloom.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_similar_documents,
    find_similar_pairs,
)
from factorloom.llm.parity_sketches import (
    BANDS,
    SimilarityConfig,
    build_folded_sketch,
    select_segment_keys,
    stack_sketches,
)
from factorloom.operators.frames import create_small_dataframe
from tests.builders import column, collect_sorted_tuples
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_words,
)


def make_shingles(text: str | None, width: int) -> set[tuple]:
    words = tuple((text or "").encode().lower().split())
    return {
        words[start : start + width] for start in range(max(len(words) - width + 1, 1))
    } - {()}


def reference_components(rows, config: SimilarityConfig) -> list[tuple]:
    shingle_sets = [make_shingles(text, config.words) for _, text in rows]
    components = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * min(len(left), len(right)) >= config.percent * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= config.percent * (len(left) + len(right) - overlap):
                components = [
                    components[i] if component == components[j] else component
                    for component in components
                ]
    min_doc_ids = {}
    for (doc_id, _), component in zip(rows, components):
        if doc_id is not None:
            min_doc_ids[component] = min(min_doc_ids.get(component, doc_id), doc_id)
    return sort_rows(
        (row[0], len(shingles), min_doc_ids.get(component))
        for row, shingles, component in zip(rows, shingle_sets, components)
    )


def edited(words: list[str], rng: random.Random, num_edits: int) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.choice([rng.randrange(len(words) + 1), len(words)])
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng.getrandbits(40), rng.randint(0, 2)
        )
    return words


@pytest.mark.parametrize("percent", [50, 80, 90, 97])
def test_similar_sets_share_segment_keys_and_sketch_distance_is_a_lower_bound(percent):
    config = SimilarityConfig(percent=percent)
    rng = np.random.default_rng(percent)
    for union_size in [*range(2, 150), 257, 300, 1100, 5000] * 4:
        hashes = rng.integers(0, 2**64, union_size, np.uint64)
        diff_size = union_size * (100 - percent) // 100
        num_right_only = rng.choice([0, rng.integers(diff_size + 1)])
        left = np.sort(hashes[num_right_only:])
        right = np.sort(hashes[: union_size - diff_size + num_right_only])
        sketches = stack_sketches(
            [build_folded_sketch(left), build_folded_sketch(right)]
        )
        assert np.bitwise_count(sketches[0] ^ sketches[1]).sum() <= diff_size
        shared_keys = np.intersect1d(
            select_segment_keys(left, config), select_segment_keys(right, config)
        )
        matches_per_band = Counter((shared_keys % BANDS).tolist())
        assert not diff_size or any(
            count > config.spare_segments(band)
            for band, count in matches_per_band.items()
        )


@pytest.mark.parametrize(
    "likeness, block_rows",
    [(SimilarityConfig(3, 90), 4), (SimilarityConfig(5, 80), 512)],
)
def test_components_match_reference_for_chains_and_clusters_near_threshold(
    spark, likeness, block_rows
):
    rng, texts = random.Random(1), []
    for size in (3, 8, 12, 20, 34, 66, 130, 260):
        variants = [generate_words(size, size)]
        for _ in range(35):
            variants.append(
                edited(
                    rng.choice([variants[0], variants[-1]]),
                    rng,
                    rng.randint(0, 1 + size // 40),
                )
            )
        texts += [" ".join(words) for words in variants]
    rng.shuffle(texts)
    rows = [
        *EDGE_CASE_ROWS,
        (9, LONG_TEXT[3000:].upper()),
        (10, "WORD\n"),
        (None, texts[0]),
        *enumerate(texts, 100),
    ]
    result_df = cluster_similar_documents(documents(spark, rows), likeness, block_rows)
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == reference_components(rows, likeness)


def test_each_similar_pair_is_returned_once_with_its_similarity(spark):
    rng = random.Random(4)
    texts = sorted(
        {
            " ".join(edited(generate_words(size, size), rng, size // 40))
            for size in (66, 130)
            for _ in range(25)
        }
    )
    shingle_sets = [make_shingles(text, 5) for text in texts]
    expected = [
        (j, i, len(left & right) / len(left | right))
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if 5 * len(left & right) >= 4 * len(left | right)
    ]
    rows = [
        *enumerate(texts),
        (100, "a copy"),
        (101, "A  COPY"),
        (102, None),
        (103, ""),
    ]
    assert len(expected) > 50
    assert collect_sorted_tuples(
        find_similar_pairs(documents(spark, rows), block_rows=6)
    ) == sorted([*expected, (101, 100, 1.0)])


def test_jaccard_components_query_matches_reference(spark, small_market):
    table = pq.read_table(Path(small_market, "documents.parquet"))
    expected = reference_components(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist())),
        SimilarityConfig(3, 90),
    )
    assert (
        collect_sorted_tuples(
            queries.jaccard_components(spark, small_market).drop("component_size")
        )
        == expected
    )


def test_near_duplicate_clusters_and_shared_passages_need_few_verifications(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = jaccard_join._verify

    def spy_verify(pairs_df, *args):
        pair_counts.append(
            pairs_df.select("node", "parent").dropna().distinct().count()
        )
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", spy_verify)
    rng = random.Random(2)
    base_words = generate_words(2, 300)
    shared_passage = generate_words(3, 60)
    texts = [edited(base_words, rng, 2) for _ in range(1500)] + [
        shared_passage + generate_words(seed, 200) for seed in range(10, 1510)
    ]
    result_df = cluster_similar_documents(
        documents(spark, enumerate(map(" ".join, texts))), block_rows=100
    )
    assert column(result_df, "component_id", "doc_id") == [0] * 1500 + list(
        range(1500, 3000)
    )
    assert sum(pair_counts) < 10 * 1500


def test_pairs_with_skewed_join_key_are_spread_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    edges = (
        [(node, 0) for node in range(1, 900)]
        + [(1000, parent) for parent in range(1, 900)]
        + [(950, 949)]
    )
    texts_df = spark.range(1001).selectExpr("id AS node", "string(id) AS text")
    joined_df = jaccard_join._join_pair_texts(
        create_small_dataframe(spark, edges, "node long, parent long"),
        texts_df,
        pairs_per_text=20,
    )
    rows = joined_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (*edge, *map(str, edge)) for edge in edges
    )
    assert max(Counter(row.task for row in rows if row.parent == 0).values()) < 300


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (9, f"{LONG_TEXT} and more"),
            (10, "With two  TEXTS"),
            (None, "word"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {*EDGE_CASE_ROWS, (9, f"{LONG_TEXT} and more")} - {
        (2**62 + 1, LONG_TEXT)
    }
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        expected
    )
    assert drop_near_duplicates(docs_df.limit(0)).isEmpty()


def test_connected_components_merge_chains_across_tasks(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges_df = create_small_dataframe(
        spark,
        [*zip(chain, chain[1:]), (500, 501), (501, 500)],
        "node long, parent long",
    )
    assert collect_sorted_tuples(
        find_connected_components(edges_df, links_per_task=70)
    ) == [*((node, 0) for node in range(1, 200)), (501, 500)]
