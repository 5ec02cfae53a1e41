"""Tests for length buckets and hard negative mining, checked against brute-force scoring of all pairs."""

import numpy as np
import pytest

from factorloom.llm import hard_negatives
from factorloom.llm.hard_negatives import MiningConfig, mine_hard_negatives
from factorloom.llm.length_buckets import (
    LengthBucket,
    Rows,
    update_top_k,
    get_focus_coordinates,
    build_length_buckets,
)
from factorloom.llm.vectors import (
    HIGHEST,
    LOWEST,
    TilingConfig,
    TopKLists,
    search_tiles,
)
from factorloom.workspace import materialize
from tests.builders import collect_sorted_tuples
from tests.llm.embeddings import (
    EDGE_CASE_VECTORS,
    make_clustered_vectors,
    embeddings,
    rank_by_similarity,
    quantize_valid_rows,
    with_duplicate_vectors,
)


def reference_triples(rows, anchors, mining: MiningConfig) -> list[tuple]:
    rows, anchors = (
        [row for row in quantize_valid_rows(table) if row[2] is not None]
        for table in (rows, anchors)
    )
    triples = []
    for anchor_id, vector, label in anchors:
        negatives = rank_by_similarity(vector, (row for row in rows if row[2] != label))
        positives = rank_by_similarity(
            vector, (row for row in rows if row[2] == label and row[0] != anchor_id)
        )
        for positive_id, positive_score in positives[: mining.positives]:
            in_band = [
                row
                for row in negatives
                if mining.least_percent * positive_score
                <= 100 * row[1]
                <= mining.most_percent * positive_score
            ]
            for rank, (negative_id, negative_score) in enumerate(
                in_band[: mining.negatives], 1
            ):
                triples.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        positive_score,
                        negative_score,
                    )
                )
    return sorted(triples)


def as_rows(vectors: np.ndarray) -> Rows:
    ids = np.arange(len(vectors))
    return Rows(ids, ids % 3, vectors.astype(float), np.linalg.norm(vectors, axis=1))


@pytest.mark.parametrize("seed", range(18))
def test_feasible_ranges_keep_all_rows_meeting_score_threshold(seed):
    rng = np.random.default_rng(seed)
    max_value = [1, 4, 500][seed % 3]
    rows = as_rows(rng.integers(-max_value, max_value + 1, (300, 1 + seed % 6)))
    for bucket in build_length_buckets(rows):
        scores = (rows.vectors @ bucket.rows.vectors.T).astype(np.int64)
        for thresholds in (scores.max(axis=1), scores[:, 0], scores.min(axis=1)):
            candidates = bucket.candidates(
                rows.lengths, *get_focus_coordinates(rows), thresholds
            )
            anchor_idx, row_idx, verified_scores = bucket.verify(
                rows.vectors, candidates, thresholds
            )
            np.testing.assert_array_equal(
                [anchor_idx, row_idx], np.nonzero(scores >= thresholds[:, None])
            )
            np.testing.assert_array_equal(verified_scores, scores[anchor_idx, row_idx])


def test_length_and_coordinate_bounds_both_prune_candidates(monkeypatch):
    def spy_verify(bucket, vectors, candidates, thresholds):
        counts.append((candidates.size, candidates.sum()))
        return original_verify(bucket, vectors, candidates, thresholds)

    rng = np.random.default_rng(0)
    original_verify = LengthBucket.verify
    counts = []
    monkeypatch.setattr(LengthBucket, "verify", spy_verify)
    rows = as_rows(rng.integers(-999, 1000, (20_000, 4)))._replace(
        labels=np.zeros(20_000)
    )
    anchors = rows.take(slice(100))
    top_k = TopKLists(*np.full((2, 100), LOWEST), 5)
    update_top_k(
        build_length_buckets(rows),
        anchors,
        top_k,
        np.full((100, 1), HIGHEST),
        alike=True,
    )

    scores = np.where(np.eye(100, 20_000), -np.inf, anchors.vectors @ rows.vectors.T)
    np.testing.assert_array_equal(
        top_k.ids, np.argsort(-scores, axis=1, kind="stable")[:, :5]
    )
    after_length_pruning, after_coordinate_pruning = np.sum(counts, axis=0)
    assert (
        after_length_pruning < scores.size / 4
        and after_coordinate_pruning < after_length_pruning / 10
    )


def test_band_bounds_are_exact_for_any_score():
    scores = [-101, -1, 0, 1, 10, 333, 2**62 - 1]
    lower, upper = MiningConfig().band(np.array(scores))
    assert lower.tolist() == [-(-30 * score // 100) for score in scores]
    assert upper.tolist() == [90 * score // 100 for score in scores]
    with pytest.raises(ValueError, match="percentages"):
        MiningConfig(least_percent=95)


@pytest.mark.parametrize(
    "mining, tiling",
    [
        (MiningConfig(), TilingConfig(64 * 70, 64 * 25)),
        (MiningConfig(2, 3, 0, 100), TilingConfig()),
    ],
    ids=["tiles", "whole"],
)
def test_matches_reference_on_edge_cases_and_duplicates(spark, mining, tiling):
    rows = [
        *with_duplicate_vectors(make_clustered_vectors(2, 500, 5, spread=0.5)),
        *EDGE_CASE_VECTORS,
        (-12, [-0.3, -0.3], 77),
    ]
    anchors = [*rows[:500:11], *EDGE_CASE_VECTORS, (9999, [1.0], 12345)]
    result_df = mine_hard_negatives(
        embeddings(spark, rows), embeddings(spark, anchors), mining, tiling
    )
    assert result_df.columns == [
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    ]
    assert (
        collect_sorted_tuples(result_df)
        == reference_triples(rows, anchors, mining)
        != []
    )


def test_waves_reduce_intermediate_rows_without_changing_results(spark, monkeypatch):
    def spy_search_tiles(*args, **kwargs):
        matches_df = materialize(search_tiles(*args, **kwargs), "found")
        match_counts.append(matches_df.selectExpr("sum(size(found))").first()[0])
        return matches_df

    rows = [
        *with_duplicate_vectors(make_clustered_vectors(4, 1800, 5, spread=0.8)),
        *EDGE_CASE_VECTORS,
    ]
    match_counts = []
    anchors = [*rows[:1800:61], *EDGE_CASE_VECTORS]
    mining = MiningConfig(3, 2)
    tiling = TilingConfig(64 * 60, first_wave=2)
    monkeypatch.setattr(hard_negatives, "search_tiles", spy_search_tiles)
    result_df = mine_hard_negatives(
        embeddings(spark, rows), embeddings(spark, anchors), mining, tiling
    )
    assert collect_sorted_tuples(result_df) == reference_triples(rows, anchors, mining)
    mine_hard_negatives(
        embeddings(spark, rows),
        embeddings(spark, anchors),
        mining,
        tiling._replace(first_wave=99),
    )
    _, *multi_wave_counts, _, single_wave_count = match_counts
    assert (
        len(multi_wave_counts) == 3 and sum(multi_wave_counts) < single_wave_count / 2
    )


def test_band_bounds_are_inclusive(spark):
    scores = {
        1: (100, 0),
        2: (91, 1),
        3: (90, 1),
        4: (90, 2),
        5: (30, 1),
        6: (29, 1),
        7: (2**30, 1),
    }
    rows = [(vec_id, [score / 256], label) for vec_id, (score, label) in scores.items()]
    anchors = [(0, [1 / 256], 0), (-1, [2.0**22], 0)]
    result_df = mine_hard_negatives(embeddings(spark, rows), embeddings(spark, anchors))
    expected = [
        (anchor_id, rank, rank + 2) for anchor_id in (-1, 0) for rank in (1, 2, 3)
    ]
    assert (
        collect_sorted_tuples(result_df, "anchor_id", "rank", "negative_id") == expected
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 0), (2, [1.0], 0)]], ids=["empty", "one label"]
)
def test_returns_empty_result_without_negatives(spark, rows):
    assert mine_hard_negatives(
        embeddings(spark, rows), embeddings(spark, rows)
    ).isEmpty()
