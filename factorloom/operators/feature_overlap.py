"""Feature redundancy analysis: pairwise correlations and principal components."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factorloom.operators.frames import aggregate, create_small_dataframe
from factorloom.schemas import FEATURES

COMPONENT_SCHEMA = "component int, feature string, eigenvalue double, explained_share double, loading double"
_MOMENT_SCHEMA = (
    "pair bigint, size bigint, a double, b double, aa double, bb double, ab double"
)


def compute_pairwise_correlations(
    dataset: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the Pearson correlation of each feature pair over the complete rows; null if either is constant.

    Each Arrow batch is reduced to its means and co-moments with one matrix product, and Spark merges the partial
    aggregates. This takes a single pass and avoids 190 ``corr`` aggregates that each update their own state per row.
    """
    names = sorted(features)
    a_idx, b_idx = np.triu_indices(len(names), 1)

    def compute_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = np.array(
                [column.to_numpy() for column in batch.columns], dtype=float
            )
            # Shifting by the first row gives a constant column an exact mean and co-moments of exactly 0.
            means = values[:, 0] + (values - values[:, :1]).mean(axis=1)
            centered = values - means[:, None]
            products = centered @ centered.T
            yield pa.record_batch(
                {
                    "pair": np.arange(len(a_idx)),
                    "size": np.full(len(a_idx), len(batch)),
                    "a": means[a_idx],
                    "b": means[b_idx],
                    "aa": products[a_idx, a_idx],
                    "bb": products[b_idx, b_idx],
                    "ab": products[a_idx, b_idx],
                }
            )

    def comoment_sql(x: str, y: str) -> str:
        return f"(sum({x}{y}) + (sum(size * {x} * {y}) - sum(size * {x}) * sum(size * {y}) / sum(size)))"

    has_variance = " AND ".join(
        f"(max({x}{x}) > 0 OR min({x}) < max({x}))" for x in "ab"
    )
    pearson_sql = f"try_divide({comoment_sql('a', 'b')}, sqrt({comoment_sql('a', 'a')} * {comoment_sql('b', 'b')}))"
    correlations_df = aggregate(
        dataset.select(*names).mapInArrow(compute_moments, _MOMENT_SCHEMA),
        ["pair"],
        "sum(size) AS n",
        f"if({has_variance}, {pearson_sql}, NULL) AS correlation",
    )
    pairs_df = create_small_dataframe(
        dataset.sparkSession,
        [(pair_id, *pair) for pair_id, pair in enumerate(combinations(names, 2))],
        "pair bigint, feature_a string, feature_b string",
    )
    return pairs_df.join(correlations_df, "pair", "left").fillna({"n": 0}).drop("pair")


def compute_principal_components(
    dataset: DataFrame, features: Sequence[str] = FEATURES, num_components: int = 5
) -> DataFrame:
    """Compute the leading eigenvectors of the feature correlation matrix.

    Each is signed so that its largest-magnitude loading is positive. Only the small correlation matrix is
    collected to the driver. Undefined correlations are treated as 0.
    """
    pairs = compute_pairwise_correlations(dataset, features).collect()
    corr_matrix = np.eye(len(features))
    for pair in pairs:
        i = features.index(pair.feature_a)
        j = features.index(pair.feature_b)
        corr_matrix[i, j] = corr_matrix[j, i] = pair.correlation or 0.0

    loadings = []
    if pairs and pairs[0].n >= 2:
        eigenvalues, eigenvectors = np.linalg.eigh(corr_matrix)
        for component, idx in enumerate(
            np.argsort(-eigenvalues)[:num_components], start=1
        ):
            eigenvalue, vector = float(eigenvalues[idx]), eigenvectors[:, idx]
            signed_loadings = zip(
                features,
                (vector * np.sign(vector[abs(vector).argmax()])).tolist(),
                strict=True,
            )
            loadings += [
                (component, name, eigenvalue, eigenvalue / len(features), loading)
                for name, loading in signed_loadings
            ]
    return create_small_dataframe(dataset.sparkSession, loadings, COMPONENT_SCHEMA)
