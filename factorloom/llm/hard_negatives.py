"""Exact hard negative mining for contrastive training, using the top-k search in ``length_buckets``.

An anchor's *positives* are the highest-scoring other rows with the same label. A *hard negative* for a positive
has a different label and scores nearly as high. A row that scores too close to the positive is probably
mislabelled, so negatives come from a score band below the positive's (Moreira et al., *NV-Retriever*, 2024).

Rows are sharded by label and vector norm. For positives, an anchor searches only the shards with its label. For
negatives, it searches the shards that contain another label and a norm large enough to reach a band, and fills the
top-k lists of all its bands in one pass. Each task returns only its top rows, so the full set of pairs is never shuffled.

Those shards are searched in waves. A top-k list filled in one wave sets a score threshold (the ``bars`` column) for
the next, which narrows the feasible ranges, prunes low-norm shards, and keeps the number of rows returned from
growing with the number of shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from factorloom.llm.corpus import materialize_and_cleanup
from factorloom.llm.length_buckets import (
    LengthBucket,
    Rows,
    update_top_k,
    build_length_buckets,
)
from factorloom.llm.vectors import (
    DEFAULT_SCALE,
    DEFAULT_TILING,
    NEIGHBORS_TYPE,
    HIGHEST,
    LOWEST,
    TilingConfig,
    TopKLists,
    find_top_k_in_waves,
    best_rows,
    choose_exact_dtype,
    assign_shards,
    vectors_to_matrix,
    to_padded_matrix,
    search_tiles,
    store_vectors,
    join_shard_stats,
)
from factorloom.operators.frames import aggregate, assign, require_positive
from factorloom.operators.joins import broadcast_or_salted_join
from factorloom.workspace import materialize

_ANCHORS_AT_ONCE = 512
_NO_BARS = "cast(array() AS array<struct<slot:long,score:long,vec_id:long>>)"


@dataclass(frozen=True)
class MiningConfig:
    """The number of ``positives`` per anchor, and of ``negatives`` per positive within a percent range of its score."""

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90
    scale: float = DEFAULT_SCALE

    def __post_init__(self):
        require_positive(positives=self.positives, negatives=self.negatives)
        if not 0 <= self.least_percent <= self.most_percent <= 100:
            raise ValueError(
                f"percentages must ascend from 0 to 100, not {self.least_percent}, {self.most_percent}"
            )

    def band(self, positive_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max integer scores in the percent range. Divides by 100 first to avoid overflow."""
        quotient, remainder = np.divmod(positive_scores, 100)
        min_scores = self.least_percent * quotient - (
            -self.least_percent * remainder // 100
        )
        return (
            min_scores,
            self.most_percent * quotient + self.most_percent * remainder // 100,
        )


DEFAULT_MINING = MiningConfig()


def _get_band_thresholds(
    known_thresholds: pa.ChunkedArray, min_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and id to beat per anchor and band: the known threshold, or else just below ``min_scores``."""
    scores = min_scores - 1
    ids = np.full(min_scores.shape, LOWEST)
    anchor_idx = np.repeat(
        np.arange(len(min_scores)), pc.list_value_length(known_thresholds).to_numpy()
    )
    slot, score, vec_id = (
        field.to_numpy() for field in pc.list_flatten(known_thresholds).flatten()
    )
    scores[anchor_idx, slot], ids[anchor_idx, slot] = score, vec_id
    return scores.ravel(), ids.ravel()


def _wave_shards_expr(wave: range, shards: int) -> str:
    """Return SQL for a wave's shard ids. A coprime golden-ratio stride visits each once and mixes labels and norms."""
    stride = next(
        candidate
        for candidate in count(round(0.618 * shards))
        if math.gcd(candidate, shards) == 1
    )
    return f"transform(sequence({wave[0]}L, {wave[-1]}L), place -> int(place * {stride} % {shards}))"


@dataclass(frozen=True)
class _ShardSearcher:
    """Executor-side search of one shard for a block of anchors."""

    mining: MiningConfig
    width: int
    dtype: type

    def _in_turns(
        self, shard: pa.Table, queries: pa.Table
    ) -> Iterator[tuple[list[LengthBucket], Rows, pa.Table]]:
        labels = pc.unique(shard["label"])

        def to_rows(table: pa.Table, id_column: str) -> Rows:
            label_codes = pc.index_in(table["label"], labels).fill_null(-1).to_numpy()
            vectors = vectors_to_matrix(table["vector"], self.width, self.dtype)
            return Rows(
                table[id_column].to_numpy(),
                label_codes,
                vectors,
                table["length"].to_numpy(),
            )

        buckets = build_length_buckets(to_rows(shard, "vec_id"))
        for anchors in (
            queries.slice(offset, _ANCHORS_AT_ONCE)
            for offset in range(0, len(queries), _ANCHORS_AT_ONCE)
        ):
            yield buckets, to_rows(anchors, "anchor_id"), anchors

    def positives(self, shard: pa.Table, queries: pa.Table) -> Iterator[pa.Table]:
        for buckets, anchor_rows, anchors in self._in_turns(shard, queries):
            initial_thresholds = np.full(len(anchors), LOWEST)
            top_k = TopKLists(
                initial_thresholds, initial_thresholds, self.mining.positives
            )
            update_top_k(
                buckets,
                anchor_rows,
                top_k,
                np.full((len(anchors), 1), HIGHEST),
                alike=True,
            )
            yield anchors.append_column("found", top_k.found())

    def negatives(self, shard: pa.Table, queries: pa.Table) -> Iterator[pa.Table]:
        num_slots = self.mining.positives
        for buckets, anchor_rows, anchors in self._in_turns(shard, queries):
            ids, scores = (
                pc.list_flatten(anchors[name]).to_numpy()
                for name in ("positive_ids", "positive_scores")
            )
            counts = pc.list_value_length(anchors["positive_ids"]).to_numpy()
            has_positive = np.arange(num_slots) < counts[:, None]
            min_scores, max_scores = self.mining.band(
                to_padded_matrix(scores, counts, num_slots, np.int64)
            )
            top_k = TopKLists(
                *_get_band_thresholds(anchors["bars"], min_scores),
                self.mining.negatives,
            )
            update_top_k(
                buckets,
                anchor_rows,
                top_k,
                np.where(has_positive, max_scores, LOWEST),
                alike=False,
            )
            anchor_idx, slot = np.nonzero(has_positive)
            positive_columns = {
                "slot": slot,
                "positive_id": ids,
                "positive_score": scores,
            }
            anchor_columns = {
                name: anchors[name].take(anchor_idx) for name in ("row_no", "anchor_id")
            }
            yield pa.table(
                anchor_columns
                | positive_columns
                | {"found": top_k.found().filter(has_positive.ravel())}
            )


def _mine_triplets(
    embeddings: DataFrame,
    anchor_embeddings: DataFrame,
    mining: MiningConfig,
    tiling: TilingConfig,
) -> DataFrame:
    vectors, anchor_vectors = (
        store_vectors(df, mining.scale, "label")
        for df in (embeddings, anchor_embeddings)
    )
    sharded, num_shards = assign_shards(vectors, tiling, "label", "length")
    shard_rows = materialize(sharded, "shards")
    anchors = anchor_vectors.rows.withColumnRenamed("vec_id", "anchor_id")
    searcher = _ShardSearcher(
        mining,
        vectors.width,
        choose_exact_dtype(vectors.longest * anchor_vectors.longest),
    )
    tile_options = {"shards": num_shards, "width": vectors.width, "tiling": tiling}
    anchor_schema = "row_no long, anchor_id long"

    positive_queries = broadcast_or_salted_join(
        anchors,
        shard_rows.select("label", "shard").distinct(),
        ["label"],
        spread_by=["row_no"],
    )
    positive_candidates = search_tiles(
        shard_rows,
        materialize(positive_queries, "visits"),
        searcher.positives,
        f"{anchor_schema}, found {NEIGHBORS_TYPE}",
        **tile_options,
    )
    top_positives = best_rows(
        positive_candidates.selectExpr("row_no", "inline(found)"),
        "row_no",
        mining.positives,
    )
    positive_lists = aggregate(
        top_positives, ["row_no"], "collect_list(struct(vec_id, score)) AS best"
    )
    positives = positive_lists.selectExpr(
        "row_no", "best.vec_id AS positive_ids", "best.score AS positive_scores"
    )
    anchors_with_positives = materialize(anchors.join(positives, "row_no"), "positives")

    sole_label_expr = "if(min(label) = max(label), min(label), NULL) AS sole_label"
    shard_stats = aggregate(
        shard_rows, ["shard"], "max(length) AS longest", sole_label_expr
    )
    negatives_schema = f"{anchor_schema}, slot long, positive_id long, positive_score long, found {NEIGHBORS_TYPE}"
    lowest_band_expr = f"{mining.least_percent}D * array_min(positive_scores)"
    min_score_expr = f"if(size(bars) = size(positive_scores), 100D * array_min(bars.score), {lowest_band_expr})"

    def search_wave(wave: range, kth_rows: DataFrame | None) -> DataFrame:
        queries = anchors_with_positives.selectExpr("*", f"{_NO_BARS} AS bars")
        if kth_rows is not None:
            thresholds = aggregate(
                kth_rows,
                ["row_no"],
                "collect_list(struct(slot, score, vec_id)) AS bars",
            )
            with_thresholds = assign(
                anchors_with_positives.join(thresholds, "row_no", "left"),
                {"bars": f"coalesce(bars, {_NO_BARS})"},
            )
            queries = materialize(with_thresholds, "visitors")
        shard_queries = queries.selectExpr(
            "*", f"explode({_wave_shards_expr(wave, num_shards)}) AS shard"
        )
        feasible_queries = join_shard_stats(
            shard_queries, shard_stats, num_shards, "row_no"
        ).where(
            f"100.001D * length * longest >= {min_score_expr} AND NOT label <=> sole_label"
        )
        negative_candidates = search_tiles(
            shard_rows,
            feasible_queries.drop("longest", "sole_label"),
            searcher.negatives,
            negatives_schema,
            **tile_options,
        )
        return negative_candidates.selectExpr("* EXCEPT (found)", "inline(found)")

    ranked = find_top_k_in_waves(
        search_wave, num_shards, "row_no, slot", mining.negatives, tiling
    )
    return ranked.selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    anchors: DataFrame,
    mining: MiningConfig = DEFAULT_MINING,
    tiling: TilingConfig = DEFAULT_TILING,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with both scores and the negative's ``rank``.

    Both inputs need ``vec_id``, ``embedding`` and ``label``. Ranking is by descending score, with ties broken by
    ascending id. If there are fewer positives or negatives than requested, all are returned. A positive that scores
    below zero has an empty band. Rows with the anchor's own id are excluded from its positives.

    Rows with a null id, label or vector, or a null or non-finite component, are skipped, and an empty vector
    scores 0. Duplicate rows count as separate candidates or anchors. An empty input produces no rows, and extra
    columns are ignored.
    """
    return materialize_and_cleanup(
        embeddings.sparkSession,
        "negatives",
        lambda: _mine_triplets(embeddings, anchors, mining, tiling),
    )
