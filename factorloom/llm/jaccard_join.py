"""Cluster documents with an exact Jaccard similarity join on word shingles, using parity sketches.

1. Documents with identical shingle sets are deduplicated: each is linked to one representative, which alone proceeds.
2. Sets that share a sketch segment within a size band are candidates. Each set first drops its most frequent
   segments, as many as the pigeonhole bound allows, so that shared boilerplate does not generate candidates.
3. Sets that share a segment join the *group* of the one with the smallest node id. Two sets are therefore
   compared once or a few times, rather than once per shared segment.
4. Within a group, the Hamming distance between folded sketches prunes most pairs. From the rest, each set
   selects a few candidate pairs, which are verified on the shingles and merged into connected components.
5. Step 4 repeats with a larger candidate limit, only across different components, until no pair is left unchecked.

The components match those of the full similarity graph, but n near-duplicates cost about n verifications, not n².
Groups are split into blocks, and a task compares two blocks at a time. The first pass compares each block
only with the group's first block; later passes never compare the largest component with itself. The Hamming
distance computation is still quadratic for a large group of sets that all fall just below the similarity threshold.
"""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factorloom.llm.batches import SLICE_BYTES, slices
from factorloom.llm.components import find_connected_components
from factorloom.llm.corpus import (
    ID_KEY,
    ROW_KEY,
    join_results,
    select_texts,
    materialize_and_cleanup,
)
from factorloom.llm.parity_sketches import (
    BANDS,
    SimilarityConfig,
    iter_shingle_sets,
    sketch_documents,
    stack_sketches,
)
from factorloom.operators.frames import aggregate, first_per_key, require_positive
from factorloom.operators.joins import salted_join
from factorloom.workspace import materialize

DEFAULT_LIKENESS = SimilarityConfig()
BLOCK_ROWS = 512
PAIRS_PER_TEXT = 256
_QUOTA_GROWTH = 16
_PROPOSALS = pa.schema(
    [("leader", pa.int64()), ("node", pa.int64()), ("parent", pa.int64())]
)


def cluster_similar_documents(
    docs: DataFrame,
    likeness: SimilarityConfig = DEFAULT_LIKENESS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_shingles``, ``component_id``, ``component_size`` and ``is_first`` per row.

    ``component_id`` is the smallest id in the connected component, and ``is_first`` flags one row with that id.
    Null and blank texts have no shingles and match nothing. Rows with duplicate or null ids are treated as
    separate documents. A component whose ids are all null has a null ``component_id``.
    """
    require_positive(block_rows=block_rows)

    def compute_components() -> DataFrame:
        sketches, duplicates, members = _find_candidates(docs, likeness)
        return _build_component_report(
            sketches,
            duplicates,
            _link_groups(docs, sketches, members, likeness, block_rows),
        )

    return materialize_and_cleanup(docs.sparkSession, "components", compute_components)


def find_similar_pairs(
    docs: DataFrame,
    likeness: SimilarityConfig = DEFAULT_LIKENESS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each similar pair of distinct sets once, as ``doc_id``, the smaller ``other_id`` and exact ``similarity``.

    Documents with identical sets share one representative, and each duplicate is paired only with it, at similarity
    1. Rows are handled as in :func:`cluster_similar_documents`. Prefer that function when clusters are enough:
    the number of pairs in a cluster of near-duplicates is quadratic in its size.
    """
    require_positive(block_rows=block_rows)

    def compute_pairs() -> DataFrame:
        sketches, duplicates, members = _find_candidates(docs, likeness)
        candidates, texts = _fetch_candidate_data(docs, sketches, members)
        blocks = _assign_blocks(
            members.selectExpr("*", "node AS component"), block_rows
        ).join(candidates, "node")
        edges = _verify(
            _generate_candidate_pairs(blocks, likeness, None, all_tiles=True),
            texts,
            likeness,
        )
        edges = edges.unionByName(
            duplicates.selectExpr("node", "original AS parent", "1D AS similarity")
        )
        for endpoint in ("node", "parent"):
            edges = edges.join(
                sketches.selectExpr(f"node AS {endpoint}", f"doc_id AS {endpoint}_id"),
                endpoint,
            )
        id_pairs = edges.selectExpr(
            "sort_array(array(node_id, parent_id)) AS ids", "similarity"
        )
        return id_pairs.selectExpr(
            "ids[1] AS doc_id", "ids[0] AS other_id", "similarity"
        )

    return materialize_and_cleanup(docs.sparkSession, "pairs", compute_pairs)


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = DEFAULT_LIKENESS
) -> DataFrame:
    """Keep one row with the smallest id per component, with all its columns. All null and blank texts are kept."""
    clustered = cluster_similar_documents(docs, likeness).where("component_size > 1")
    key_stats = aggregate(
        clustered,
        ["doc_id", "text_key"],
        "max(is_first) AS stays",
        "count(*) AS copies",
    )
    deduplicated = join_results(
        docs, key_stats.where("NOT stays OR copies > 1"), "left_anti"
    )
    duplicate_keys = key_stats.where("stays AND copies > 1")
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            first_per_key(
                join_results(docs, duplicate_keys, "left_semi"), ROW_KEY, "string(row)"
            )
        )
    return deduplicated.select("row.*")


def _find_candidates(
    docs: DataFrame, likeness: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize and return the sketches (each with a ``node`` id), their exact duplicates and candidate groups."""
    with_node_ids = sketch_documents(docs, likeness).selectExpr(
        "*", "monotonically_increasing_id() AS node"
    )
    sketches = materialize(with_node_ids, "sketches")
    duplicates = materialize(_find_exact_duplicates(sketches), "copies")
    return (
        sketches,
        duplicates,
        materialize(_build_candidate_groups(sketches, duplicates, likeness), "groups"),
    )


def _fetch_candidate_data(
    docs: DataFrame, sketches: DataFrame, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the folded sketches and the texts of all nodes that belong to a candidate group."""
    node_sketches = sketches.select(
        "node", "doc_id", "text_key", "n_shingles", "sketch"
    )
    candidates = materialize(
        node_sketches.join(members.select("node").distinct(), "node", "left_semi"),
        "candidates",
    )
    candidate_texts = join_results(
        select_texts(docs), candidates, "inner", "node"
    ).select("node", "row.text")
    return candidates, materialize(candidate_texts.distinct(), "texts")


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each duplicate ``node`` to its ``original``, the smallest node with an identical shingle set."""
    digests = sketches.where("n_shingles > 0").select("node", "digest")
    originals = aggregate(
        digests, ["digest"], "min(node) AS original", "count(*) AS copies"
    ).where("copies > 1")
    return (
        salted_join(digests, originals, ["digest"], spread_by=["node"])
        .where("node > original")
        .select("node", "original")
    )


def _build_candidate_groups(
    sketches: DataFrame, copies: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return (``leader``, ``node``) rows such that any two similar sets share at least one leader."""
    # Most segments are unique, and one shuffle filters them out. In it, each known repeated segment is one null-node row.
    lone_segments, repeated_segments = (
        sketches.selectExpr("node", f"explode({kind}_segments) segment")
        for kind in ("lone", "repeated")
    )
    occurrences = lone_segments.unionByName(
        repeated_segments.select("segment").distinct(), allowMissingColumns=True
    )
    with_counts = occurrences.selectExpr(
        "*", "count(*) OVER (PARTITION BY segment) AS offers"
    )
    colliding_segments = (
        with_counts.where("offers > 1 AND node IS NOT NULL")
        .drop("offers")
        .unionByName(repeated_segments)
    )
    shared_segments = materialize(
        colliding_segments.join(copies, "node", "left_anti"), "segments"
    )

    band_expr = f"int(segment & {BANDS - 1})"
    spare_count_expr = f"array({', '.join(str(likeness.spare_segments(band)) for band in range(BANDS))})[{band_expr}]"
    rank_expr = f"row_number() OVER (PARTITION BY node, {band_expr} ORDER BY holders DESC, segment) AS place"
    ranked = _find_shared_segments(shared_segments).selectExpr("*", rank_expr)
    retained_segments = materialize(
        ranked.where(f"place > {spare_count_expr}").select("node", "segment"),
        "segments",
    )
    return _find_shared_segments(retained_segments).select("leader", "node").distinct()


def _find_shared_segments(segments: DataFrame) -> DataFrame:
    """Keep segments shared by multiple nodes, adding the node count (``holders``) and smallest node (``leader``)."""
    segment_stats = aggregate(
        segments, ["segment"], "count(*) AS holders", "min(node) AS leader"
    ).where("holders > 1")
    return salted_join(
        segments, segment_stats, ["segment"], spread_by=["node"], salts=2
    )


def _link_groups(
    docs: DataFrame,
    sketches: DataFrame,
    members: DataFrame,
    likeness: SimilarityConfig,
    block_rows: int,
) -> DataFrame:
    """Map each non-root ``node`` to ``parent``, the smallest node reachable from it through verified edges."""
    components = members.selectExpr("node", "leader AS parent").limit(0)
    if members.isEmpty():
        return components
    candidates, texts = _fetch_candidate_data(docs, sketches, members)
    blocks = _assign_blocks(members.selectExpr("*", "node AS component"), block_rows)
    for iteration in count():
        candidate_pairs = _generate_candidate_pairs(
            blocks.join(candidates, "node"),
            likeness,
            _QUOTA_GROWTH**iteration,
            all_tiles=iteration > 0,
        )
        materialized_pairs = materialize(candidate_pairs, "proposals")
        components = find_connected_components(
            components.unionByName(
                _verify(materialized_pairs, texts, likeness).drop("similarity")
            )
        )

        pending_groups = (
            materialized_pairs.where("node IS NULL").select("leader").distinct()
        )
        pending_members = salted_join(
            members, pending_groups, ["leader"], "left_semi", spread_by=["node"]
        ).join(components, "node", "left")
        labelled_members = pending_members.selectExpr(
            "leader", "node", "coalesce(parent, node) AS component"
        )
        blocks = materialize(
            _assign_blocks(materialize(labelled_members, "members"), block_rows),
            "blocks",
        )
        if blocks.isEmpty():
            return components


def _assign_blocks(members: DataFrame, block_rows: int) -> DataFrame:
    """Assign a ``block`` to members of multi-component groups. The largest component (the core) fills the first blocks."""
    component_sizes = aggregate(members, ["leader", "component"], "count(*) AS size")
    groups = aggregate(
        component_sizes,
        ["leader"],
        "max(struct(size, component)) AS core",
        "sum(size) AS size",
    )
    layouts = groups.where("core.size < size").selectExpr(
        "leader",
        "if(core.size > 1, core.component, NULL) AS core_component",
        f"if(core.size > 1, ceil(core.size / {block_rows}), 0) AS core_blocks",
        f"ceil((size - core.size) / {block_rows}) AS other_blocks",
    )
    hash_expr = "if(node = leader, 0, xxhash64(leader, node))"
    block_expr = f"if(component = core_component, pmod({hash_expr}, core_blocks), core_blocks + pmod({hash_expr}, other_blocks))"
    return salted_join(members, layouts, ["leader"], spread_by=["node"]).selectExpr(
        "leader",
        "node",
        "component",
        f"{block_expr} AS block",
        "core_blocks",
        "core_blocks + other_blocks AS blocks",
    )


def _generate_candidate_pairs(
    members: DataFrame,
    likeness: SimilarityConfig,
    max_candidates: int | None,
    *,
    all_tiles: bool,
) -> DataFrame:
    """Return (``node``, ``parent``) pairs to verify. A row where both are null marks a group with unchecked pairs.

    A *tile* compares a non-core query block with a target block, which is the same or an earlier one. Each query
    node yields at most ``max_candidates`` pairs per tile. Unless ``all_tiles`` is set, only the first block is a target.
    """
    max_target_block = "blocks" if all_tiles else "0L"
    query_tiles_expr = f"transform(sequence(0L, least(block, {max_target_block})), asked -> block * blocks + asked)"
    target_tiles_expr = "transform(sequence(greatest(block, core_blocks), blocks - 1), asker -> asker * blocks + block)"
    tiles_expr = f"array_union(if(block >= core_blocks, {query_tiles_expr}, array()), if(block <= {max_target_block}, {target_tiles_expr}, array()))"
    tiled = members.selectExpr(
        "leader",
        f"explode({tiles_expr}) AS tile",
        "block",
        "blocks",
        "node",
        "component",
        "n_shingles",
        "sketch",
    )
    return tiled.groupBy("leader", "tile").applyInArrow(
        lambda tile: _generate_tile_pairs(tile, likeness, max_candidates, all_tiles),
        "leader long, node long, parent long",
    )


def _generate_tile_pairs(
    tile: pa.Table,
    likeness: SimilarityConfig,
    max_candidates: int | None,
    all_tiles: bool,
) -> pa.Table:
    leader, tile_id, block_count = (
        tile[name][0].as_py() for name in ("leader", "tile", "blocks")
    )
    nodes, components, sizes, blocks = (
        tile[name].to_numpy() for name in ("node", "component", "n_shingles", "block")
    )
    sketches = stack_sketches(tile["sketch"].to_pylist())
    query_block, target_block = divmod(tile_id, block_count)
    node_order = np.argsort(nodes)
    targets = node_order[blocks[node_order] == target_block]

    pairs = []
    has_unchecked_pairs = block_count > 1 and not all_tiles
    for query in np.flatnonzero(blocks == query_block):
        in_other_component = components[targets] != components[query]
        eligible = targets[
            (
                in_other_component & (nodes[targets] < nodes[query])
                if query_block == target_block
                else in_other_component
            )
        ]
        hamming_distances = np.bitwise_count(sketches[eligible] ^ sketches[query]).sum(
            axis=1, dtype=np.int64
        )
        lower_bounds = np.maximum(
            hamming_distances, np.abs(sizes[eligible] - sizes[query])
        )
        candidates = nodes[
            eligible[likeness.allows(lower_bounds, sizes[eligible] + sizes[query])]
        ]
        pairs += [
            (leader, nodes[query], candidate)
            for candidate in candidates[:max_candidates]
        ]
        has_unchecked_pairs |= (
            max_candidates is not None and len(candidates) > max_candidates
        )
    if has_unchecked_pairs:
        pairs.append((leader, None, None))
    return (
        pa.table(list(zip(*pairs)), schema=_PROPOSALS)
        if pairs
        else _PROPOSALS.empty_table()
    )


def _verify(
    proposals: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the distinct candidate pairs whose shingle sets meet the threshold, with their exact ``similarity``."""

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(
            slices(batches, limit=SLICE_BYTES // 2), "other", SLICE_BYTES // 2
        ):
            encoded_texts = pa.concat_arrays(
                [batch["text"], batch["other"]]
            ).dictionary_encode()
            shingle_sets = list(
                iter_shingle_sets(encoded_texts.dictionary, likeness.words)
            )
            set_pairs = (
                (shingle_sets[left], shingle_sets[right])
                for left, right in encoded_texts.indices.to_numpy().reshape(2, -1).T
            )
            diff_sizes, total_sizes = np.array(
                [
                    (len(np.setxor1d(*pair, assume_unique=True)), sum(map(len, pair)))
                    for pair in set_pairs
                ]
            ).T
            scored = batch.select(["node", "parent"])
            scored = scored.append_column(
                "similarity",
                pa.array((total_sizes - diff_sizes) / (total_sizes + diff_sizes)),
            )
            yield scored.filter(likeness.allows(diff_sizes, total_sizes))

    pairs = proposals.where("node IS NOT NULL").selectExpr(
        "greatest(node, parent) node", "least(node, parent) parent"
    )
    return _join_pair_texts(pairs.distinct(), texts).mapInArrow(
        verify_batches, "node long, parent long, similarity double"
    )


def _join_pair_texts(
    pairs: DataFrame, texts: DataFrame, pairs_per_text: int = PAIRS_PER_TEXT
) -> DataFrame:
    """Join each pair to the text of its node (``text``) and of its parent (``other``).

    A node that appears in many pairs is a hot key. To avoid skew, it is salted and its text is replicated once
    per ``pairs_per_text`` pairs, which spreads those pairs across tasks.
    """
    endpoints = pairs.selectExpr("explode(array(node, parent)) AS node")
    hot_keys = materialize(
        aggregate(
            endpoints, ["node"], f"ceil(count(*) / {pairs_per_text}) salts"
        ).where("salts > 1"),
        "hubs",
    )
    for endpoint in ("node", "parent"):
        with_salt_counts = salted_join(
            pairs,
            hot_keys.toDF(endpoint, "salts"),
            [endpoint],
            "left",
            spread_by=["node", "parent"],
        )
        pairs = with_salt_counts.selectExpr(
            "* EXCEPT (salts)",
            f"pmod(xxhash64(node, parent), coalesce(salts, 1)) AS {endpoint}_salt",
        )
    replicated_texts = texts.join(hot_keys, "node", "left").selectExpr(
        "node", "explode(sequence(0, coalesce(salts, 1) - 1))", "text"
    )
    for endpoint, text_column in (("node", "text"), ("parent", "other")):
        pairs = pairs.join(
            replicated_texts.toDF(endpoint, f"{endpoint}_salt", text_column),
            [endpoint, f"{endpoint}_salt"],
        )
    return pairs.select("node", "parent", "text", "other")


def _build_component_report(
    sketches: DataFrame, copies: DataFrame, components: DataFrame
) -> DataFrame:
    nodes = sketches.select("node", "doc_id", "text_key", "n_shingles").join(
        copies, "node", "left"
    )
    with_original = nodes.selectExpr(
        "* EXCEPT (original)", "coalesce(original, node) AS original"
    )
    with_parent = salted_join(
        with_original,
        components.withColumnRenamed("node", "original"),
        ["original"],
        "left",
        spread_by=["node"],
    )
    with_root = materialize(
        with_parent.selectExpr(
            "* EXCEPT (original, parent)", "coalesce(parent, original) AS root"
        ),
        "rows",
    )
    component_stats = aggregate(
        with_root,
        ["root"],
        f"min(struct({ID_KEY} AS id, text_key, node, doc_id)) AS head",
        "count(*) AS members",
    )
    return salted_join(
        with_root,
        component_stats.where("members > 1"),
        ["root"],
        "left",
        spread_by=["node"],
    ).selectExpr(
        "doc_id",
        "text_key",
        "n_shingles",
        "coalesce(head.doc_id, doc_id) AS component_id",
        "coalesce(members, 1) AS component_size",
        "coalesce(head.node = node, true) AS is_first",
    )
