"""Exact top-k inner product search using an index of distances to pivots (Jagadish et al., *iDistance*, 2005).

An extra coordinate maps all vectors onto a unit sphere, where a higher score means a smaller distance (Neyshabur
and Srebro, 2015). Each vector is keyed by its nearest pivot and its distance to that pivot. Rows are
range-partitioned by this key into shards, and each shard is split into *annuli*: rings of rows around one pivot.

By the triangle inequality, a query's distance to an annulus gives an upper bound on the score of every row in it.
A query scans annuli in descending order of bound and stops when no remaining bound reaches its k-th best score,
the *threshold* (the ``bar`` column). It first searches its *home shard*, the one its own key falls in. It is then
shuffled only to shards that may contain better results. These are searched in waves, again highest bound first,
and the results of each wave prune shards from the next.

The choice of pivots affects performance but never the result. Vectors spread uniformly over many dimensions are
roughly equidistant from every pivot, in which case most annuli must be scored.
"""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.batches import (
    WorkerSingleton,
    sizes_to_offsets,
    offsets_to_parent_indices,
    find_run_starts,
)
from factorloom.llm.corpus import materialize_and_cleanup
from factorloom.llm.vectors import (
    DEFAULT_SCALE,
    DEFAULT_TILING,
    NEIGHBORS_TYPE,
    LOWEST,
    TilingConfig,
    TopKLists,
    StoredVectors,
    find_top_k_in_waves,
    choose_exact_dtype,
    assign_shards,
    vectors_to_matrix,
    search_tiles,
    store_vectors,
)
from factorloom.operators.frames import (
    aggregate,
    require_positive,
    create_small_dataframe,
)
from factorloom.sources.files import HadoopFileSystem
from factorloom.workspace import materialize, new_work_folder, materialize_to_parquet

ANNULUS_ROWS = 256

# The directory groups consecutive shards into *zones*, which caps it at MAX_ZONES entries plus one per pivot.
MAX_ZONES = 8192
_QUERIES_AT_ONCE = 1024
_BOUNDS_AT_ONCE = 1 << 20
_FITTING_ROUNDS = 5

# Tolerance well above the rounding error of a distance on the unit sphere, so a bound never wrongly prunes a row.
_SLACK = 1e-6
_KEYED = "pivot long, distance double, vec_id long, vector binary"
_ZONE_FIELDS = ("zone", "bound")
_NEIGHBOURS = "query_id long, rank int, vec_id long, score long"


class Rings(NamedTuple):
    """Annuli or coarser rings, each defined by a ``pivot`` and an ``inner`` and ``outer`` radius."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    def gaps(self, pivot_distances: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each point to each ring, given its distances to all pivots."""
        center_distances = pivot_distances[:, self.pivot]
        return np.maximum(
            np.maximum(self.inner - center_distances, center_distances - self.outer)
            - _SLACK,
            0,
        )


class Sphere(NamedTuple):
    """The unit-sphere transform: the maximum norm of the indexed vectors (``longest``) and the lifted ``pivots``."""

    longest: float
    pivots: np.ndarray

    @property
    def width(self) -> int:
        return self.pivots.shape[1] - 1

    def lift_rows(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]
        )

    def lift_queries(self, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return np.column_stack([vectors / np.maximum(norms, 1)[:, None], norms == 0])

    def to_pivots(self, points: np.ndarray) -> np.ndarray:
        return np.sqrt(
            np.maximum(
                1
                + (self.pivots * self.pivots).sum(axis=1)
                - 2 * (points @ self.pivots.T),
                0,
            )
        )

    def score_bounds(
        self, queries: np.ndarray, norms: np.ndarray, rings: Rings
    ) -> np.ndarray:
        """Return an upper bound on each query's score against the rows of each ring."""
        min_distances = rings.gaps(self.to_pivots(self.lift_queries(queries, norms)))
        return (
            norms[:, None]
            * self.longest
            * (1 + _SLACK**2 - min_distances * min_distances / 2)
        )


class Annuli:
    """A shard's rows, sorted by key and split into single-pivot annuli of at most ``annulus_rows`` rows."""

    def __init__(
        self,
        shard: pa.Table,
        sphere: Sphere,
        dtype: type,
        annulus_rows: int = ANNULUS_ROWS,
    ):
        shard = shard.sort_by(
            [(name, "ascending") for name in ("pivot", "distance", "vec_id")]
        )
        pivot, distance, self._ids = (
            shard[name].to_numpy() for name in ("pivot", "distance", "vec_id")
        )
        pivot_offsets = np.append(find_run_starts(pivot), len(pivot))
        starts = np.flatnonzero(
            (
                np.arange(len(pivot))
                - pivot_offsets[offsets_to_parent_indices(pivot_offsets)]
            )
            % annulus_rows
            == 0
        )
        self._bounds, self._least_ids = np.append(
            starts, len(pivot)
        ), np.minimum.reduceat(self._ids, starts)
        self._vectors = vectors_to_matrix(shard["vector"], sphere.width, dtype)
        self._sphere = sphere._replace(pivots=sphere.pivots[pivot[pivot_offsets[:-1]]])
        self._rings = Rings(
            offsets_to_parent_indices(pivot_offsets)[starts],
            distance[starts],
            distance[self._bounds[1:] - 1],
        )
        self.scored = 0

    def expand(self, queries: pa.Table, top_k: TopKLists) -> None:
        """Update each query's top-k list from the annuli, highest bound first.

        Annuli are scanned in exponentially growing batches until no remaining one can improve any list.
        """
        query_ids = queries["query_id"].to_numpy()
        norms = queries["length"].to_numpy()
        vectors = vectors_to_matrix(
            queries["vector"], self._sphere.width, self._vectors.dtype
        )
        bounds = self._sphere.score_bounds(vectors, norms, self._rings)
        bound_order = np.argsort(-bounds, axis=1, kind="stable")
        all_query_idx = np.arange(len(queries))[:, None]
        num_scanned = 0
        while num_scanned < bound_order.shape[1]:
            batch = bound_order[:, num_scanned : 8 * num_scanned + 1]
            num_scanned = 8 * num_scanned + 1
            query_idx, batch_idx = np.nonzero(
                bounds[all_query_idx, batch] >= top_k.scores[:, -1:]
            )
            if not len(query_idx):
                return
            order = np.argsort(batch[query_idx, batch_idx], kind="stable")
            query_idx, annuli = query_idx[order], batch[query_idx, batch_idx][order]
            for start, end in pairwise([*find_run_starts(annuli), len(annuli)]):
                annulus = annuli[start]
                active_idx = query_idx[start:end]
                min_scores = top_k.needed(active_idx, self._least_ids[annulus])
                can_improve = bounds[active_idx, annulus] >= min_scores
                self._score(
                    annulus,
                    active_idx[can_improve],
                    min_scores[can_improve],
                    vectors,
                    query_ids,
                    top_k,
                )

    def _score(
        self, annulus, active_idx, min_scores, vectors, query_ids, top_k: TopKLists
    ) -> None:
        rows = slice(*self._bounds[annulus : annulus + 2])
        scores = vectors[active_idx] @ self._vectors[rows].T
        ids = self._ids[rows]
        self.scored += scores.size
        query_pos, row_pos = np.divmod(
            np.flatnonzero(scores >= min_scores[:, None].astype(scores.dtype)), len(ids)
        )
        not_self = ids[row_pos] != query_ids[active_idx[query_pos]]
        top_k.offer(
            active_idx[query_pos[not_self]],
            scores[query_pos, row_pos][not_self],
            ids[row_pos[not_self]],
        )


class _Directory(NamedTuple):
    """Metadata for routing queries to shards: one ring per ``zone`` and pivot, in key order."""

    sphere: Sphere
    zone: np.ndarray
    first_shard: np.ndarray
    rings: Rings

    @classmethod
    def of(cls, description: dict) -> "_Directory":
        rings = {
            name: np.array(values) for name, values in description["rings"].items()
        }
        sphere = Sphere(description["longest"], np.array(description["pivots"]))
        return cls(sphere, rings.pop("zone"), rings.pop("first_shard"), Rings(**rings))

    def _parts(
        self, queries: pa.Table | pa.RecordBatch
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        batch_size = max(_BOUNDS_AT_ONCE // len(self.zone), 1)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(queries), batch_size)
        ):
            yield batch, vectors_to_matrix(
                queries["vector"][batch], self.sphere.width
            ), queries["length"][batch].to_numpy()

    def homes(self, queries: pa.RecordBatch) -> np.ndarray:
        """Return each query's home shard, the one its own key would fall in."""
        home_shards = []
        for _, vectors, norms in self._parts(queries):
            pivot_distances = self.sphere.to_pivots(
                self.sphere.lift_queries(vectors, norms)
            )
            center_distances = pivot_distances[:, self.rings.pivot]
            is_nearest_pivot = center_distances == center_distances.min(
                axis=1, keepdims=True
            )
            home_shards.append(
                self.first_shard[
                    np.where(
                        is_nearest_pivot, self.rings.gaps(pivot_distances), np.inf
                    ).argmin(axis=1)
                ]
            )
        return np.concatenate(home_shards).astype(np.int32)

    def promising_zones(self, queries: pa.Table, bars: np.ndarray) -> pa.ChunkedArray:
        """For each query, return every ``zone`` whose ``bound`` reaches its threshold in ``bars``, highest first."""
        zone_starts = find_run_starts(self.zone)
        zone_lists = []
        for batch, vectors, norms in self._parts(queries):
            zone_bounds = np.maximum.reduceat(
                self.sphere.score_bounds(vectors, norms, self.rings),
                zone_starts,
                axis=1,
            )
            order = np.argsort(-zone_bounds, axis=1, kind="stable")
            sorted_bounds = np.take_along_axis(zone_bounds, order, axis=1)
            is_candidate = sorted_bounds >= bars[batch, None]
            zones = pa.StructArray.from_arrays(
                [
                    self.zone[zone_starts][order[is_candidate]],
                    sorted_bounds[is_candidate],
                ],
                _ZONE_FIELDS,
            )
            zone_lists.append(
                pa.ListArray.from_arrays(
                    sizes_to_offsets(is_candidate.sum(axis=1)), zones
                )
            )
        return pa.chunked_array(zone_lists)


def _fit_sphere(vectors: StoredVectors, max_pivots: int, sample_rows: int) -> Sphere:
    """Fit pivots with k-means on a sample, using about one pivot per two annuli."""
    sample = vectors.rows.where(
        f"pmod(xxhash64(row_no), {max(vectors.size, 1)}) < {sample_rows}"
    ).limit(sample_rows)
    sphere = Sphere(vectors.longest, np.zeros((1, vectors.width + 1)))
    points = np.unique(
        sphere.lift_rows(
            vectors_to_matrix(
                sample.select("vector").toArrow()["vector"], vectors.width
            )
        ),
        axis=0,
    )
    if not len(points):
        return sphere
    num_pivots = min(max_pivots, math.ceil(vectors.size / (2 * ANNULUS_ROWS)))
    sphere = sphere._replace(
        pivots=np.random.default_rng(0).permutation(points)[:num_pivots]
    )
    for _ in range(_FITTING_ROUNDS):
        labels = sphere.to_pivots(points).argmin(axis=1)
        sphere = sphere._replace(
            pivots=np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        )
    return sphere


def build_pivot_index(
    embeddings: DataFrame,
    folder: str,
    scale: float = DEFAULT_SCALE,
    *,
    max_pivots: int = 512,
    sample_rows: int = 10_000,
    max_zones: int = MAX_ZONES,
    tiling: TilingConfig = DEFAULT_TILING,
) -> "PivotIndex":
    """Index every valid row into a new folder. Only pivot fitting uses a sample, of at most ``sample_rows`` rows."""
    require_positive(
        max_pivots=max_pivots, sample_rows=sample_rows, max_zones=max_zones
    )
    vectors = store_vectors(embeddings, scale)
    sphere = _fit_sphere(vectors, max_pivots, sample_rows)

    def add_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = sphere.to_pivots(
                sphere.lift_rows(vectors_to_matrix(batch["vector"], sphere.width))
            )
            keys = {
                "pivot": distances.argmin(axis=1),
                "distance": distances.min(axis=1),
            }
            yield pa.record_batch(
                keys | {name: batch[name] for name in ("vec_id", "vector", "row_no")}
            )

    keyed = vectors.rows.mapInArrow(add_keys, f"{_KEYED}, row_no long")
    sharded, num_shards = assign_shards(
        vectors._replace(rows=keyed), tiling, "pivot", "distance"
    )
    shards_per_zone = math.ceil(num_shards / max_zones)
    zoned = materialize_to_parquet(sharded, f"{folder}/rows").selectExpr(
        "*", f"shard DIV {shards_per_zone} AS zone"
    )
    radii = ("min(distance) AS inner", "max(distance) AS outer")
    rings = aggregate(zoned, ["zone", "pivot"], "min(shard) AS first_shard", *radii)
    metadata = {
        "scale": scale,
        "shards": num_shards,
        "shards_per_zone": shards_per_zone,
        "longest": sphere.longest,
        "pivots": sphere.pivots.tolist(),
        "rings": rings.toArrow()
        .sort_by([("zone", "ascending"), ("pivot", "ascending")])
        .to_pydict(),
    }
    HadoopFileSystem(embeddings.sparkSession, folder).create_text(
        f"{folder}/directory.json", json.dumps(metadata)
    )
    return PivotIndex(embeddings.sparkSession, folder)


@dataclass(frozen=True)
class _ShardSearcher:
    """Executor-side functions for a single search."""

    directory: WorkerSingleton
    dtype: type
    k: int

    def send_home(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for queries in filter(len, batches):
            yield queries.append_column(
                "shard", pa.array(self.directory.get().homes(queries))
            )

    def in_shard(self, shard: pa.Table, routed_queries: pa.Table) -> Iterator[pa.Table]:
        """Yield the queries with updated thresholds and the rows ``found`` that beat their previous ones."""
        annuli = Annuli(shard, self.directory.get().sphere, self.dtype)
        for start in range(0, len(routed_queries), _QUERIES_AT_ONCE):
            queries = routed_queries.slice(start, _QUERIES_AT_ONCE)
            top_k = TopKLists(
                queries["bar"].to_numpy(), queries["bar_id"].to_numpy(), self.k
            )
            annuli.expand(queries, top_k)
            results = {
                "bar": top_k.scores[:, -1],
                "bar_id": top_k.ids[:, -1],
                "found": top_k.found(),
            }
            yield pa.table(
                {name: queries[name] for name in queries.column_names} | results
            )

    def at_home(self, shard: pa.Table, routed_queries: pa.Table) -> Iterator[pa.Table]:
        for queries in self.in_shard(shard, routed_queries):
            zones = self.directory.get().promising_zones(
                queries, queries["bar"].to_numpy()
            )
            yield queries.append_column("zones", zones)


def _raise_thresholds(queries: DataFrame, kth_results: DataFrame) -> DataFrame:
    """Set each query's threshold to its k-th best result, if it already has k results."""
    return queries.join(
        kth_results.select("row_no", "score", "vec_id"), "row_no", "left"
    ).selectExpr(
        "* EXCEPT (bar, bar_id, score, vec_id)",
        "coalesce(score, bar) AS bar",
        "coalesce(vec_id, bar_id) AS bar_id",
    )


@dataclass(frozen=True)
class PivotIndex:
    """A persisted, reusable pivot index."""

    spark: SparkSession
    folder: str

    def search(
        self, queries: DataFrame, k: int, tiling: TilingConfig = DEFAULT_TILING
    ) -> DataFrame:
        """Return the top ``k`` rows for each valid query, excluding its own id; see :func:`find_nearest_vectors`."""
        require_positive(k=k)
        metadata = json.loads(
            HadoopFileSystem(self.spark, self.folder).read_text(
                f"{self.folder}/directory.json"
            )
        )
        query_vectors = store_vectors(queries, metadata["scale"])
        if not query_vectors.size or not metadata["rings"]["zone"]:
            return create_small_dataframe(self.spark, [], _NEIGHBOURS)

        sphere = _Directory.of(metadata).sphere
        searcher = _ShardSearcher(
            WorkerSingleton(self.spark, _Directory.of, metadata),
            choose_exact_dtype(sphere.longest * query_vectors.longest),
            k,
        )
        index_rows = self.spark.read.schema(f"shard int, {_KEYED}").parquet(
            f"{self.folder}/rows"
        )
        tile_options = {
            "shards": metadata["shards"],
            "width": sphere.width,
            "tiling": tiling,
        }

        initial_queries = query_vectors.rows.selectExpr(
            "row_no",
            "vec_id AS query_id",
            "vector",
            "length",
            f"{LOWEST}L AS bar",
            f"{LOWEST}L AS bar_id",
        )
        query_schema = initial_queries.schema.toNullable().toDDL()
        home_queries = materialize(
            initial_queries.mapInArrow(
                searcher.send_home, f"{query_schema}, shard int"
            ),
            "homes",
        )
        home_schema = f"{query_schema}, found {NEIGHBORS_TYPE}, visited int, zones array<struct<zone:int,bound:double>>"
        home_results = materialize(
            search_tiles(
                index_rows, home_queries, searcher.at_home, home_schema, **tile_options
            ),
            "first-results",
        )

        zone_size = metadata["shards_per_zone"]
        result_schema = f"row_no long, query_id long, found {NEIGHBORS_TYPE}"

        def search_wave(wave: range, kth_results: DataFrame | None) -> DataFrame:
            wave_queries = home_results.withColumn(
                "zones", F.slice("zones", wave.start + 1, len(wave))
            ).drop("found")
            if kth_results is not None:
                wave_queries = materialize(
                    _raise_thresholds(
                        wave_queries.where("size(zones) > 0"), kth_results
                    ),
                    "visitors",
                )
            candidate_zones = wave_queries.selectExpr("*", "inline(zones)").where(
                "bound >= bar"
            )
            candidate_shards = candidate_zones.selectExpr(
                "*",
                f"explode(sequence(zone * {zone_size}, zone * {zone_size} + {zone_size - 1})) AS shard",
            )
            routed_queries = candidate_shards.where("shard <> visited").select(
                "shard", *initial_queries.columns
            )
            results = search_tiles(
                index_rows,
                routed_queries,
                searcher.in_shard,
                result_schema,
                **tile_options,
            )
            if kth_results is None:
                results = results.union(home_results.select(results.columns))
            return results.selectExpr("row_no", "query_id", "inline(found)")

        top_k = find_top_k_in_waves(
            search_wave, math.ceil(metadata["shards"] / zone_size), "row_no", k, tiling
        )
        return top_k.select("query_id", "rank", "vec_id", "score")


def find_nearest_vectors(
    embeddings: DataFrame, queries: DataFrame, k: int, scale: float = DEFAULT_SCALE
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Results are exact, with ties broken by ascending id. Rows with the query's own id are excluded. In both inputs,
    rows with a null id, a null vector or a null or non-finite component are skipped, and an empty vector scores 0.
    Duplicate rows count as separate candidates or queries. An empty input yields no rows, and extra columns are
    ignored. The index is temporary and is discarded after the search.
    """
    spark = embeddings.sparkSession

    def build_and_search() -> DataFrame:
        return build_pivot_index(
            embeddings, new_work_folder(spark, "index"), scale
        ).search(queries, k)

    return materialize_and_cleanup(spark, "neighbours", build_and_search)
