"""Pack documents into training sequences with balanced compute cost.

Attention does not cross piece boundaries, so a piece of n tokens costs ``n + n² / quadratic_from``. Pieces
are assigned in descending order of length, each to the lowest-cost sequence with enough capacity left. This is
the longest-processing-time rule of Graham (1969), with a token limit.

Pieces are hash-partitioned into *pools* of bounded size, which are packed independently. Each pool is a
random sample of the corpus, so long documents and frequent sources do not cause task skew. The result
is independent of input partitioning and of the row order seen by a retried task.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factorloom.llm.batches import (
    to_byte_buffer,
    from_byte_buffer,
    sizes_to_offsets,
    offsets_to_parent_indices,
    slices,
)
from factorloom.llm.corpus import add_copy_number, select_texts
from factorloom.llm.encoding import Encoding, widen_ids
from factorloom.operators.frames import aggregate, require_positive

_CHUNK_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary, draw long"
_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, cost double"


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing sequences of at most ``capacity`` tokens, in pools of about ``pool_bytes`` of text.

    ``quadratic_from`` is the length at which attention costs as much as the rest of the model, a multiple
    of its hidden size. Each pool gets the minimum number of sequences that hold its tokens plus a ``spare``
    fraction of headroom. A piece that fits in no sequence is split, so a little headroom reduces splitting.
    """

    capacity: int = 4096
    quadratic_from: int = 12288
    spare: float = 0.0
    pool_bytes: int = 4 << 20

    def __post_init__(self):
        require_positive(
            capacity=self.capacity,
            quadratic_from=self.quadratic_from,
            pool_bytes=self.pool_bytes,
        )
        if self.spare < 0:
            raise ValueError(f"spare must not be negative, not {self.spare}")

    def cost(self, length):
        return length + length * length / self.quadratic_from


DEFAULT_PACKING = PackingConfig()


def assign_pieces(
    lengths: Sequence[int], config: PackingConfig
) -> Iterator[tuple[int, int, int, int, int]]:
    """Assign chunks of at most ``config.capacity`` tokens to sequences, splitting them where needed.

    Yields (chunk index, start in chunk, length, sequence index, offset in sequence) for each piece.
    """
    num_sequences = math.ceil(sum(lengths) * (1 + config.spare) / config.capacity)
    piece_heap = sorted(
        (-length, chunk_idx, 0) for chunk_idx, length in enumerate(lengths)
    )
    cost_heap = [(0.0, seq_idx, 0) for seq_idx in range(num_sequences)]
    # Sequences too full for the current piece, least full first. They are reconsidered once a shorter piece fits.
    deferred_heap = []

    while piece_heap:
        neg_length, chunk_idx, start = heapq.heappop(piece_heap)
        length = -neg_length
        while deferred_heap and deferred_heap[0][0] + length <= config.capacity:
            heapq.heappush(cost_heap, heapq.heappop(deferred_heap)[::-1])
        while cost_heap and cost_heap[0][2] + length > config.capacity:
            heapq.heappush(deferred_heap, heapq.heappop(cost_heap)[::-1])

        if cost_heap:
            cost, seq_idx, used_tokens = heapq.heappop(cost_heap)
        else:
            used_tokens, seq_idx, cost = heapq.heappop(deferred_heap)
            length = config.capacity - used_tokens
            heapq.heappush(piece_heap, (neg_length + length, chunk_idx, start + length))
        yield chunk_idx, start, length, seq_idx, used_tokens
        heapq.heappush(
            cost_heap, (cost + config.cost(length), seq_idx, used_tokens + length)
        )


def pack_documents(
    docs: DataFrame, encoding: Encoding, config: PackingConfig = DEFAULT_PACKING
) -> DataFrame:
    """Return one row per piece, with its position in its document and sequence, 32-bit token ``ids`` and ``cost``.

    Every token belongs to exactly one piece, and sequences have no gaps. With ``spare=0``, a pool's total padding
    is less than one sequence. Sequence ids are unique but not consecutive. A null or empty text is encoded as just
    the end token. Duplicate rows and rows with a null id are packed like any other row. Ties on piece length
    go to the lower document id, and ties on sequence cost go to the lower sequence index.
    """
    texts = select_texts(docs)
    id_type = encoding.id_type
    encoders = encoding.encoders(docs.sparkSession)
    total_bytes = texts.selectExpr(
        "coalesce(sum(octet_length(text) + 16L), 1)"
    ).first()[0]
    num_pools = math.ceil(total_bytes / config.pool_bytes)

    def tokenize_and_chunk(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield _split_into_chunks(
                batch,
                encoders.get()(batch["text"]),
                np.dtype(id_type).itemsize,
                config.capacity,
            )

    def pack_group(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, num_pools, id_type, config)

    hashed_df = add_copy_number(texts).selectExpr(
        "doc_id", "text", "xxhash64(doc_id, text, copy) AS draw"
    )
    chunks_df = hashed_df.mapInArrow(tokenize_and_chunk, _CHUNK_SCHEMA)
    pooled_df = chunks_df.selectExpr(
        "* EXCEPT (draw)", f"pmod(xxhash64(draw, start), {num_pools}) AS pool"
    )
    return pooled_df.groupBy("pool").applyInArrow(pack_group, _PIECE_SCHEMA)


def _split_into_chunks(
    docs: pa.RecordBatch, token_ids: pa.Array, id_bytes: int, capacity: int
) -> pa.RecordBatch:
    """Split each document into chunks of at most ``capacity`` tokens."""
    data, offsets = to_byte_buffer(token_ids)
    doc_tokens = np.diff(offsets) // id_bytes
    chunk_offsets = sizes_to_offsets(-(-doc_tokens // capacity))
    doc_idx = offsets_to_parent_indices(chunk_offsets)
    start = (np.arange(len(doc_idx)) - chunk_offsets[doc_idx]) * capacity
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "start": start,
            "doc_tokens": doc_tokens[doc_idx],
            "ids": from_byte_buffer(
                data,
                np.append(offsets[doc_idx] + start * id_bytes, len(data)),
                pa.binary(),
            ),
            "draw": docs["draw"].take(doc_idx),
        }
    )


def _pack_pool(
    pool: pa.Table, num_pools: int, id_type: str, config: PackingConfig
) -> pa.Table:
    pool = pool.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    chunks = pool["ids"].to_pylist()
    id_bytes = np.dtype(id_type).itemsize
    assignments = list(
        assign_pieces([len(chunk) // id_bytes for chunk in chunks], config)
    )
    pieces = [
        chunks[i][start * id_bytes : (start + length) * id_bytes]
        for i, start, length, *_ in assignments
    ]
    chunk_idx, start, length, seq_idx, offset = np.array(assignments).T
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(chunk_idx),
            "start": pool["start"].to_numpy()[chunk_idx] + start,
            "length": length,
            "ids": widen_ids(pa.array(pieces, pa.binary()), id_type),
            "doc_tokens": pool["doc_tokens"].take(chunk_idx),
            "sequence_id": seq_idx * num_pools + pool["pool"][0].as_py(),
            "offset": offset,
            "cost": config.cost(length),
        }
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, config: PackingConfig = DEFAULT_PACKING
) -> DataFrame:
    """Return one row per training sequence, with its token ``ids``, piece ``offsets``, ``n_tokens`` and ``cost``.

    Sequences are padded to ``config.capacity`` unless their token count is a power of two.
    """
    sequences_df = aggregate(
        pieces,
        ["sequence_id"],
        "sort_array(collect_list(struct(offset, ids))) AS pieces",
        "sum(length) AS n_tokens",
        "sum(cost) AS cost",
    )
    concat_sql = "aggregate(pieces, X'', (joined, piece) -> concat(joined, piece.ids))"
    size_sql = f"int(4 * if(bit_count(n_tokens) = 1, n_tokens, {config.capacity}))"
    padded_sql = (
        f"rpad({concat_sql}, {size_sql}, X'{pad_id.to_bytes(4, 'little').hex()}')"
    )
    return sequences_df.selectExpr(
        "sequence_id",
        f"{padded_sql} AS ids",
        "pieces.offset AS offsets",
        "n_tokens",
        "cost",
    )
