"""Synthetic embedding tables and reference similarity scoring in integer arithmetic."""

import math
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from factorloom.operators.frames import create_small_dataframe

# Column and variable names that the search operators use internally, added to inputs to catch name collisions.
CLASHING_COLUMNS = (
    "vector",
    "length",
    "shard",
    "score",
    "rank",
    "row_no",
    "x",
    "part",
    "pivot",
)

EDGE_CASE_VECTORS = [
    (-1, None, 0),
    (-2, [1.0, None, 0.5], 0),
    (-3, [math.nan, 1.0], 1),
    (-4, [-math.inf], 1),
    (None, [9.0, 9.0], 0),
    (-5, [], 0),
    (-6, [0.0, 0.001], 1),
    (-7, [0.5] * 11, 2),
    (-8, [0.5, -0.5], None),
    (-9, [2.0, 2.0, 1.0], 1),
    (-9, [2.0, 2.0, 1.0], 1),
    (-10, [-1.0, 0.25], 0),
    (-10, [1.0, 0.25], 2),
    (-11, [0.3, 0.3], 77),
    (2**63 - 1, [1.5, 1.5], 0),
    (-(2**63), [1.5, 1.5], 1),
]


def make_clustered_vectors(
    seed: int, count: int, dim: int, spread: float = 0.15
) -> list[tuple]:
    """Generate (id, vector, label) rows clustered around a few centroids, with widely varying norms."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(0, 1, (6, dim))
    labels = rng.integers(0, 6, count)
    vectors = (centroids[labels] + rng.normal(0, spread, (count, dim))) * rng.lognormal(
        0, spread, (count, 1)
    )
    return list(
        zip(
            range(count),
            vectors.astype(np.float32).tolist(),
            (labels % 4).tolist(),
            strict=True,
        )
    )


def with_duplicate_vectors(rows: list[tuple]) -> list[tuple]:
    """Copy the first row's vector to every row whose id is a multiple of 3."""
    return [
        (vec_id, vector if vec_id % 3 else rows[0][1], label)
        for vec_id, vector, label in rows
    ]


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<float>, label int"
    ).coalesce(3)
    return df.selectExpr("*", *[f"'other' AS {name}" for name in CLASHING_COLUMNS])


def quantize_valid_rows(rows: Iterable[tuple]) -> list[tuple]:
    return [
        (vec_id, [math.floor(256 * float(np.float32(x))) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]


def rank_by_similarity(
    query_vector: list[int], rows: Iterable[tuple]
) -> list[tuple[int, int]]:
    """Return (id, dot product) for each quantized row, ordered by descending score and then by id."""
    scores = [
        (vec_id, sum(a * b for a, b in zip(query_vector, vector)))
        for vec_id, vector, _ in rows
    ]
    return sorted(scores, key=lambda row: (-row[1], row[0]))
