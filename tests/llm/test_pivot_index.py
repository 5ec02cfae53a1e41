"""Tests for the pivot index, checked against brute-force scoring of all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from factorloom.errors import DataError
from factorloom.llm import pivot_index
from factorloom.llm.pivot_index import (
    Annuli,
    PivotIndex,
    Sphere,
    build_pivot_index,
    find_nearest_vectors,
)
from factorloom.llm.vectors import LOWEST, TilingConfig, TopKLists, search_tiles
from tests.builders import collect_sorted_tuples
from tests.llm.embeddings import (
    EDGE_CASE_VECTORS,
    make_clustered_vectors,
    embeddings,
    rank_by_similarity,
    quantize_valid_rows,
    with_duplicate_vectors,
)


def brute_force_search(rows, queries, k: int) -> list[tuple]:
    return sorted(
        (query_id, rank, *neighbour)
        for candidates in [quantize_valid_rows(rows)]
        for query_id, vector, _ in quantize_valid_rows(queries)
        for rank, neighbour in enumerate(
            rank_by_similarity(
                vector, (row for row in candidates if row[0] != query_id)
            )[:k],
            1,
        )
    )


def expand(vectors: np.ndarray, pivots: int, k: int) -> tuple[TopKLists, float]:
    """Query a single shard with its own rows and return the top-k lists and the fraction of pairs scored."""
    norms = np.linalg.norm(vectors, axis=1)
    ids = np.arange(len(vectors))
    points = Sphere(max(norms.max(), 1), np.zeros((1, 1))).lift_rows(vectors)
    sphere = Sphere(max(norms.max(), 1), points[:pivots])
    distances = sphere.to_pivots(points)
    index_columns = {
        "pivot": distances.argmin(axis=1),
        "distance": distances.min(axis=1),
        "length": norms,
    }
    serialized_vectors = [vector.tobytes() for vector in vectors.astype("<i4")]
    table = pa.table(
        index_columns | {"vec_id": ids, "query_id": ids, "vector": serialized_vectors}
    )
    annuli = Annuli(table, sphere, np.float64, 8)
    top_k = TopKLists(*np.full((2, len(ids)), LOWEST), k)
    annuli.expand(table, top_k)
    return top_k, annuli.scored / len(ids) ** 2


@pytest.mark.parametrize("seed", range(24))
def test_bounds_never_prune_top_k_rows_or_ties(seed):
    rng = np.random.default_rng(seed)
    max_value = [1, 3, 1000][seed % 3]
    vectors = rng.integers(-max_value, max_value + 1, (150, 1 + seed % 4))
    vectors *= rng.choice([1, 1, 1, 1 + seed**3], (150, 1))
    scores = np.where(np.eye(150), LOWEST + 1, vectors @ vectors.T)
    top_k, _ = expand(vectors, pivots=1 + seed, k=4)
    np.testing.assert_array_equal(
        top_k.ids, np.argsort(-scores, axis=1, kind="stable")[:, :4]
    )


def test_prunes_most_annuli_for_clustered_vectors():
    _, scored_fraction = expand(
        np.array(
            [
                row[1]
                for row in quantize_valid_rows(
                    make_clustered_vectors(0, 1500, 6, spread=0.03)
                )
            ]
        ),
        pivots=30,
        k=5,
    )
    assert scored_fraction < 0.3


def test_handles_edge_cases_and_duplicates_with_small_shards_zones_and_blocks(
    spark, tmp_path
):
    rows = [
        *with_duplicate_vectors(make_clustered_vectors(1, 600, 5)),
        *EDGE_CASE_VECTORS,
    ]
    queries = [*rows[:600:7], *EDGE_CASE_VECTORS, (9999, [1.0] * 30, 0)]
    tiling = TilingConfig(64 * 50, 64 * 20)
    build_pivot_index(
        embeddings(spark, rows),
        f"{tmp_path}/index",
        sample_rows=100,
        max_zones=5,
        tiling=tiling,
    )
    shard_sizes_df = (
        spark.read.parquet(f"{tmp_path}/index/rows").groupBy("shard").count()
    )
    assert collect_sorted_tuples(shard_sizes_df, "sum(count)", "max(count) < 100") == [
        (len(quantize_valid_rows(rows)), True)
    ]
    result_df = PivotIndex(spark, f"{tmp_path}/index").search(
        embeddings(spark, queries), 7, tiling
    )
    assert collect_sorted_tuples(result_df) == brute_force_search(rows, queries, 7)


def test_queries_probe_few_shards_for_clustered_vectors(spark, tmp_path, monkeypatch):
    def spy_search_tiles(rows_df, probes_df, *args, **kwargs):
        probe_counts.append(probes_df.count())
        return search_tiles(rows_df, probes_df, *args, **kwargs)

    angles = np.linspace(0, 2 * np.pi, 8000)
    probe_counts = []
    rows = [
        (vec_id, [100 * np.cos(angle), 100 * np.sin(angle)], 0)
        for vec_id, angle in enumerate(angles)
    ]
    index = build_pivot_index(
        embeddings(spark, rows), f"{tmp_path}/index", tiling=TilingConfig(64 * 400)
    )
    monkeypatch.setattr(pivot_index, "search_tiles", spy_search_tiles)
    assert collect_sorted_tuples(
        index.search(embeddings(spark, rows[::400]), 3)
    ) == brute_force_search(rows, rows[::400], 3)
    assert probe_counts[0] == 20 and probe_counts[1] < 20 * 3


def test_waves_reduce_shard_probes_without_changing_results(
    spark, tmp_path, monkeypatch
):
    def spy_search_tiles(rows_df, probes_df, *args, **kwargs):
        probe_counts.append(probes_df.count())
        return search_tiles(rows_df, probes_df, *args, **kwargs)

    rows = [
        *with_duplicate_vectors(make_clustered_vectors(3, 1500, 3, spread=0.4)),
        *EDGE_CASE_VECTORS,
    ]
    probe_counts = []
    queries = [*rows[:1500:31], *EDGE_CASE_VECTORS]
    tiling = TilingConfig(64 * 100, first_wave=1)
    index = build_pivot_index(
        embeddings(spark, rows), f"{tmp_path}/index", tiling=tiling
    )
    monkeypatch.setattr(pivot_index, "search_tiles", spy_search_tiles)
    # k exceeds the size of every shard, so pruning thresholds only rise between waves.
    assert collect_sorted_tuples(
        index.search(embeddings(spark, queries), 150, tiling)
    ) == brute_force_search(rows, queries, 150)
    index.search(embeddings(spark, queries), 150, tiling._replace(first_wave=99))
    _, *multi_wave_counts, _, single_wave_count = probe_counts
    assert len(multi_wave_counts) == 3 and sum(multi_wave_counts) < single_wave_count


def test_scores_are_exact_beyond_double_precision_and_k_may_exceed_row_count(spark):
    rows = [
        (1, [2.0**22, 1 / 256], 0),
        (2, [2.0**22, 2 / 256], 0),
        (3, [2.0**22, 3 / 256], 0),
        (4, [-(2.0**22)], 0),
    ]
    embeddings_df = embeddings(spark, rows)
    result_df = find_nearest_vectors(embeddings_df, embeddings_df, k=5)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_tuples(result_df) == brute_force_search(
        rows, rows, 5
    ) and collect_sorted_tuples(result_df)[0] == (1, 1, 3, 2**60 + 3)
    with pytest.raises(DataError, match="64 bits"):
        find_nearest_vectors(embeddings(spark, [(1, [1e30], 0)]), embeddings_df, k=5)


def test_returns_empty_result_for_empty_input(spark):
    non_empty_df = embeddings(spark, make_clustered_vectors(0, 3, 2))
    empty_df = embeddings(spark, [])
    assert (
        find_nearest_vectors(empty_df, non_empty_df, k=5).isEmpty()
        and find_nearest_vectors(non_empty_df, empty_df, k=5).isEmpty()
    )
