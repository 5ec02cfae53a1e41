"""Connected components of a graph with integer node ids."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factorloom.operators.clusters import as_stars
from factorloom.workspace import materialize

EDGES_PER_TASK = 1_000_000


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with edges to the minimum node of each partition-local component."""
    edge_arrays = [np.stack([batch["node"], batch["parent"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays, axis=1), return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = parents < np.arange(len(nodes))
    yield pa.record_batch(
        {"node": nodes[is_non_root], "parent": nodes[parents[is_non_root]]}
    )


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given (``node``, ``parent``) edges, map each node to the minimum node in its component, omitting self-loops.

    Each task first contracts a bounded partition of the edges, which shortens the paths left for star contraction.
    """
    materialized_edges = materialize(edges, "links")
    partitioned_edges = materialized_edges.repartition(
        max(math.ceil(materialized_edges.count() / links_per_task), 1)
    )
    contracted_edges = partitioned_edges.mapInArrow(
        _contract_edges, "node long, parent long"
    ).distinct()
    return as_stars(materialize(contracted_edges, "contracted"))
