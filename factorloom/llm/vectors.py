"""Shared utilities for exact embedding search: quantized vectors, running top-k lists and bounded-size tiles.

Embeddings are rows with an integer ``vec_id`` and an array ``embedding``. Each component x is quantized to
``floor(scale * x)``, and a *score* is the inner product of two quantized vectors. Scores are therefore exact, and
ties are reproducible across machines. Shorter vectors are treated as zero-padded.

Each vector is serialized as one binary value, which Spark copies in bulk rather than element by element.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom.errors import DataError
from factorloom.llm.batches import (
    to_byte_buffer,
    from_byte_buffer,
    sizes_to_offsets,
    offsets_to_parent_indices,
)
from factorloom.operators.frames import (
    aggregate,
    observe_metrics,
    require_columns,
    require_positive,
)
from factorloom.operators.joins import fits_broadcast, salted_join
from factorloom.workspace import materialize

DEFAULT_SCALE = 256
LOWEST, HIGHEST = -(2**63), 2**63 - 1
_MAX_VECTOR_NORM = 2**31 - 1
_COMPONENT_DTYPE = np.dtype("<i4")
_WAVE_GROWTH = 4


class TilingConfig(NamedTuple):
    """Approximate sizes, in vector components, of the *shard* of rows and the *block* of queries that a task holds.

    ``first_wave`` is the number of probes per query in the first wave of :func:`find_top_k_in_waves`.
    """

    shard_components: int = 4 << 20
    block_components: int = 1 << 20
    first_wave: int = 16


DEFAULT_TILING = TilingConfig()


class StoredVectors(NamedTuple):
    """Materialized ``rows`` (``row_no``, ``vec_id``, ``vector``, ``length``), their count, max dimension and max norm."""

    rows: DataFrame
    size: int
    width: int
    longest: float


def _quantize(rows: pa.RecordBatch, scale: float) -> pa.RecordBatch:
    """Replace ``embedding`` with ``vector``, ``width`` and ``length``, dropping rows with non-finite components."""
    widths = pc.list_value_length(rows["embedding"])
    offsets = sizes_to_offsets(widths.to_numpy())
    values = rows["embedding"].flatten().to_numpy(zero_copy_only=False)
    row_indices = offsets_to_parent_indices(offsets)
    is_finite = np.isfinite(values)
    scaled = np.floor(scale * np.where(is_finite, values, 0).astype(np.float64)).clip(
        -_MAX_VECTOR_NORM, _MAX_VECTOR_NORM
    )
    vector_cols = {
        "vector": from_byte_buffer(
            scaled.astype(_COMPONENT_DTYPE),
            offsets * _COMPONENT_DTYPE.itemsize,
            pa.binary(),
        ),
        "width": widths,
        "length": np.sqrt(np.bincount(row_indices, scaled * scaled, len(rows))),
    }
    passthrough_cols = {
        name: rows[name] for name in rows.schema.names if name != "embedding"
    }
    return pa.record_batch(passthrough_cols | vector_cols).filter(
        np.bincount(row_indices[~is_finite], minlength=len(rows)) == 0
    )


def store_vectors(
    embeddings: DataFrame, scale: float, *extra_cols: str
) -> StoredVectors:
    """Quantize and materialize the embeddings, with any ``extra_cols`` cast to strings.

    A row is dropped if its id, its vector or an extra column is null, or if a component is null or not finite.
    Duplicate rows are kept. Raises ``DataError`` if a norm is so large that a score could overflow 64 bits.
    """
    require_positive(scale=scale)
    require_columns(
        embeddings, ("vec_id", "embedding", *extra_cols), "reading embeddings"
    )
    array_type = (
        "array<float>"
        if dict(embeddings.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    string_exprs = (f"string({name}) AS {name}" for name in extra_cols)
    rows = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        *string_exprs,
        f"cast(embedding AS {array_type}) embedding",
    ).dropna()
    schema = f"{rows.drop('embedding').schema.toDDL()}, vector binary, width int, length double"
    vectors = rows.mapInArrow(
        lambda batches: (_quantize(batch, scale) for batch in batches), schema
    )
    observed_df, metrics = observe_metrics(
        vectors.selectExpr("monotonically_increasing_id() AS row_no", "*"),
        "count(*) AS size",
        "greatest(max(width), 1) AS width",
        "greatest(max(length), 1D) AS longest",
    )
    stored = StoredVectors(
        materialize(observed_df.drop("width"), "vectors"), **metrics.get
    )
    if stored.longest >= _MAX_VECTOR_NORM:
        raise DataError(
            f"at a scale of {scale}, the scores of some vectors do not fit 64 bits"
        )
    return stored


def choose_exact_dtype(max_norm_product: float) -> type:
    """Prefer float64, which multiplies fastest and is exact while all partial sums stay below 2**53; else int64."""
    return np.float64 if max_norm_product < 2**52 else np.int64


def to_padded_matrix(
    values: np.ndarray, sizes: np.ndarray, width: int, dtype: type
) -> np.ndarray:
    """Convert flattened lists to the rows of a matrix, zero-padded or truncated to ``width``."""
    matrix = np.zeros((len(sizes), sizes.max(initial=width)), dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :width]


def vectors_to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Decode stored vectors into matrix rows. Components beyond ``width`` are dropped: they would only multiply zeros."""
    data, offsets = to_byte_buffer(
        vectors if isinstance(vectors, pa.Array) else vectors.combine_chunks()
    )
    return to_padded_matrix(
        data.view(_COMPONENT_DTYPE),
        np.diff(offsets) // _COMPONENT_DTYPE.itemsize,
        width,
        dtype,
    )


class TopKLists:
    """A batch of running top-k lists of ``size`` rows each, ordered by descending score and then ascending id.

    Each list is initially filled with a placeholder: the threshold score and id that a row must outrank.
    """

    def __init__(
        self, threshold_scores: np.ndarray, threshold_ids: np.ndarray, size: int
    ):
        self.scores, self.ids = (
            np.repeat(threshold[:, None], size, axis=1)
            for threshold in (threshold_scores, threshold_ids)
        )
        self.taken = np.zeros(self.scores.shape, bool)

    def needed(self, list_indices: np.ndarray, min_id: int | np.ndarray) -> np.ndarray:
        """Return the minimum score that a row with an id of at least ``min_id`` needs to enter each given list."""
        return self.scores[list_indices, -1] + (min_id >= self.ids[list_indices, -1])

    def offer(
        self, list_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Insert each candidate row into its list if it ranks in the top k."""
        qualifies = scores >= self.needed(list_indices, ids)
        if not qualifies.any():
            return
        updated_lists = np.unique(list_indices[qualifies])
        size = self.scores.shape[1]
        merged_indices = np.append(
            list_indices[qualifies], np.repeat(updated_lists, size)
        )
        scores = np.append(
            scores[qualifies].astype(np.int64), self.scores[updated_lists]
        )
        ids = np.append(ids[qualifies], self.ids[updated_lists])
        occupied = np.append(qualifies[qualifies], self.taken[updated_lists])
        order = np.lexsort((ids, ~scores, merged_indices))
        top_k = order[
            np.searchsorted(merged_indices[order], updated_lists)[:, None]
            + np.arange(size)
        ]
        (
            self.scores[updated_lists],
            self.ids[updated_lists],
            self.taken[updated_lists],
        ) = (scores[top_k], ids[top_k], occupied[top_k])

    def found(self) -> pa.Array:
        """Return each list's rows in rank order, as structs of ``vec_id`` and ``score``."""
        rows = pa.StructArray.from_arrays(
            [self.ids[self.taken], self.scores[self.taken]], ["vec_id", "score"]
        )
        return pa.ListArray.from_arrays(
            np.append(0, self.taken.sum(axis=1).cumsum()), rows
        )


NEIGHBORS_TYPE = "array<struct<vec_id:long,score:long>>"


def best_rows(candidates: DataFrame, partition_by: str, size: int) -> DataFrame:
    """Return the top ``size`` rows per group by ``score``, breaking ties by ``vec_id``, with a 1-based ``rank``."""
    rank_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY score DESC, vec_id) AS rank"
    return candidates.selectExpr("*", rank_expr).where(f"rank <= {size}")


def find_top_k_in_waves(
    search_wave: Callable[[range, DataFrame | None], DataFrame],
    num_probes: int,
    partition_by: str,
    size: int,
    tiling: TilingConfig,
) -> DataFrame:
    """Call ``search_wave`` on growing ranges of the ``num_probes`` probes and return the overall :func:`best_rows`.

    After the first wave it also receives the last row of every full top-k list, and only needs to return rows that
    outrank it. These thresholds prune the search. They also limit a wave's output to a small multiple of the list
    size, whereas running all probes at once would return full lists from each.
    """
    require_positive(first_wave=tiling.first_wave)
    wave = range(min(tiling.first_wave, num_probes))
    top_k = best_rows(search_wave(wave, None), partition_by, size)
    while wave := range(wave.stop, min(_WAVE_GROWTH * wave.stop, num_probes)):
        previous_top_k = materialize(top_k, "best-rows")
        top_k = best_rows(
            search_wave(wave, previous_top_k.where(f"rank = {size}")).unionByName(
                previous_top_k.drop("rank")
            ),
            partition_by,
            size,
        )
    return top_k


def _max_rows_per_task(max_components: int, width: int) -> int:
    """Convert a component budget to a row limit. Per-row overhead makes even narrow vectors cost about 64 components."""
    return max(max_components // max(width, 64), 1)


def assign_shards(
    vectors: StoredVectors, tiling: TilingConfig, *sort_cols: str
) -> tuple[DataFrame, int]:
    """Range-partition the rows by ``sort_cols``, and return them with a ``shard`` column and the shard count.

    Range boundaries can fall between duplicate rows, so all shards are about the same size.
    """
    parallelism = vectors.rows.sparkSession.sparkContext.defaultParallelism
    min_shards = math.ceil(
        vectors.size / _max_rows_per_task(tiling.shard_components, vectors.width)
    )
    shards = max(min_shards, min(2 * parallelism, vectors.size // 1024), 1)
    partitioned = vectors.rows.repartitionByRange(
        shards, *sort_cols, "vec_id", "row_no"
    )
    return (
        partitioned.selectExpr("spark_partition_id() AS shard", "* EXCEPT (row_no)"),
        shards,
    )


def join_shard_stats(
    rows: DataFrame, shard_stats: DataFrame, shards: int, salt_col: str
) -> DataFrame:
    """Join per-``shard`` statistics with a broadcast join, or a salted join if there are too many shards."""
    if fits_broadcast(shard_stats, shards, shards * 16 * len(shard_stats.columns)):
        return rows.join(F.broadcast(shard_stats), "shard")
    return salted_join(rows, shard_stats, ["shard"], spread_by=[salt_col])


def search_tiles(
    rows: DataFrame,
    probes: DataFrame,
    search: Callable[[pa.Table, pa.Table], Iterator[pa.Table]],
    schema: str,
    *,
    shards: int,
    width: int,
    tiling: TilingConfig,
) -> DataFrame:
    """Call ``search`` with the rows of each ``shard`` and each block of its ``probes``, which must have a ``row_no``.

    A shard is replicated once per block of its probes, so a shard without probes is never shuffled, and
    a hot shard is searched by many tasks.
    """
    block_counts = aggregate(
        probes,
        ["shard"],
        f"ceil(count(*) / {_max_rows_per_task(tiling.block_components, width)}) AS blocks",
    )
    probe_blocks = join_shard_stats(probes, block_counts, shards, "row_no").selectExpr(
        "shard AS visited",
        "pmod(xxhash64(row_no), blocks) AS turn",
        "* EXCEPT (shard, blocks)",
    )
    replicated = join_shard_stats(rows, block_counts, shards, "vec_id").selectExpr(
        "* EXCEPT (blocks)", "explode(sequence(0L, blocks - 1)) AS block"
    )
    empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = search(shard, block) if len(shard) and len(block) else ()
        return pa.concat_tables(
            [
                empty_table,
                *(
                    result.select(empty_table.column_names).cast(empty_table.schema)
                    for result in results
                ),
            ]
        )

    return (
        replicated.groupBy("shard", "block")
        .cogroup(probe_blocks.groupBy("visited", "turn"))
        .applyInArrow(search_tile, schema)
    )
