"""A token id store that compresses each document independently, using a shared zstandard dictionary.

A short document has too little context to compress well, and compressing many together means decompressing
all of them to read one. A dictionary trained on the corpus's token id arrays supplies the missing context.

A store is a folder with two Parquet tables, so it works on any file system that Spark supports:

``blocks``
    One row per block of consecutive documents, in ascending ``doc_id``: their concatenated zstandard
    ``frames``, the dictionary hash, and the offset index ``doc_ids``, ``byte_offsets`` and ``token_offsets``.
    Each task writes one *shard*, and token offsets are relative to the start of the shard.
``manifest``
    A single row, written last: the dictionary and its hash, the tokenizer hash, the token id dtype, and
    the starting token offset of each shard.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom.errors import DataError
from factorloom.llm.batches import (
    WorkerSingleton,
    to_byte_buffer,
    sizes_to_offsets,
    slices,
)
from factorloom.llm.corpus import compute_id_boundaries, range_index_expr, select_texts
from factorloom.llm.encoding import Encoding, widen_ids
from factorloom.operators.frames import (
    require_positive,
    get_shuffle_partitions,
    create_small_dataframe,
)

BLOCK_BYTES = 256 << 10
_ROW_GROUP_BYTES = 8 << 20
_BLOCK_SCHEMA = (
    "shard int, first_doc_id long, last_doc_id long, dictionary_sha256 string, "
    "doc_ids array<long>, byte_offsets array<long>, token_offsets array<long>, frames binary"
)
_MANIFEST_SCHEMA = (
    "dictionary binary, dictionary_sha256 string, tokenizer_sha256 string, end_id long, id_type string, "
    "shard_starts array<long>"
)


def write_token_store(
    docs: DataFrame,
    folder: str,
    encoding: Encoding,
    *,
    dictionary_bytes: int = 64 << 10,
    sample_docs: int = 2000,
    sample_bytes: int = 8 << 10,
    level: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> "TokenStore":
    """Tokenize every document and write a new store at ``folder``, with one shard per shuffle partition.

    The dictionary is trained on up to ``sample_bytes`` of token ids from each of at most ``sample_docs`` documents,
    and is empty if that sample is too small. It affects only the store's size. Null or empty text is stored as just
    the end-of-document id. Rows with duplicate ids are all stored adjacently, and null ids sort last. Only
    compressed frames are shuffled.
    """
    require_positive(dictionary_bytes=dictionary_bytes, block_bytes=block_bytes)
    require_positive(sample_docs=sample_docs, sample_bytes=sample_bytes)
    spark = docs.sparkSession
    texts = select_texts(docs)
    id_type = encoding.id_type
    encoders = encoding.encoders(spark)
    dictionary = _train_dictionary(
        texts, encoders, dictionary_bytes, sample_docs, sample_bytes, level
    )
    digest = hashlib.sha256(dictionary).hexdigest()

    def compress_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        for batch in slices(batches):
            ids = encoders.get()(batch["text"])
            frames = pa.array(map(compressor.compress, ids.to_pylist()), pa.binary())
            token_counts = np.diff(to_byte_buffer(ids)[1]) // np.dtype(id_type).itemsize
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": token_counts, "frame": frames}
            )

    boundaries = compute_id_boundaries(texts, get_shuffle_partitions(texts))
    sorted_df = (
        texts.mapInArrow(compress_partition, "doc_id long, n_tokens long, frame binary")
        .selectExpr("*", f"{range_index_expr(boundaries)} AS shard")
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions(F.asc_nulls_last("doc_id"), "frame")
    )
    schema = to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA))
    blocks_df = sorted_df.mapInArrow(
        lambda batches: _build_blocks(batches, digest, block_bytes, schema),
        _BLOCK_SCHEMA,
    )
    row_group_options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.page.size.row.check.min": 1,
    }
    blocks_df.write.options(**row_group_options).parquet(
        f"{folder}/blocks", compression="none"
    )

    written_df = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    tokens_per_shard = dict(
        written_df.groupBy("shard")
        .agg(F.max(F.element_at("token_offsets", -1)))
        .collect()
    )
    shard_starts = sizes_to_offsets(
        [tokens_per_shard.get(shard, 0) for shard in range(len(boundaries) + 1)]
    ).tolist()
    tokenizer_digest = hashlib.sha256(encoding.definition.encode()).hexdigest()
    manifest = (
        dictionary,
        digest,
        tokenizer_digest,
        encoding.end_id,
        id_type,
        shard_starts,
    )
    create_small_dataframe(spark, [manifest], _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return TokenStore(spark, folder)


def _train_dictionary(
    texts: DataFrame,
    encoders: WorkerSingleton,
    dictionary_bytes: int,
    sample_docs: int,
    sample_bytes: int,
    level: int,
) -> bytes:
    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch(
                {"ids": pc.binary_slice(encoders.get()(batch["text"]), 0, sample_bytes)}
            )

    sample_df = texts.where(
        f"pmod(xxhash64(doc_id), {max(texts.count(), 1)}) < {sample_docs}"
    )
    encoded_df = (
        sample_df.mapInArrow(encode_partition, "ids binary")
        .orderBy(F.xxhash64("ids"))
        .limit(sample_docs)
    )
    samples = [bytes(row.ids) for row in encoded_df.collect()]
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=200, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails when there is too little sample data, so fall back to an empty dictionary.
        return b""


def _build_blocks(
    batches: Iterable[pa.RecordBatch], digest: str, block_bytes: int, schema: pa.Schema
) -> Iterator:
    total_tokens = 0
    for batch in slices(batches, "frame", block_bytes):
        frames, byte_offsets = to_byte_buffer(batch["frame"])
        token_offsets = total_tokens + sizes_to_offsets(batch["n_tokens"].to_numpy())
        total_tokens = token_offsets[-1]
        first_doc_id, last_doc_id = pc.min_max(batch["doc_id"]).as_py().values()
        offset_index = (batch["doc_id"].to_pylist(), byte_offsets, token_offsets)
        block = (
            batch["shard"][0].as_py(),
            first_doc_id,
            last_doc_id,
            digest,
            *offset_index,
            frames.tobytes(),
        )
        yield pa.record_batch([[value] for value in block], schema=schema)


class TokenStore:
    """Reader for a completed store. Raises an error on a dictionary hash mismatch or a corrupt frame."""

    def __init__(self, spark: SparkSession, folder: str):
        self.manifest = (
            spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest").first()
        )
        digest = self.manifest.dictionary_sha256
        if hashlib.sha256(self.manifest.dictionary).hexdigest() != digest:
            raise DataError(f"the dictionary of {folder} does not match its hash")
        starts_sql = ", ".join(f"{start}L" for start in self.manifest.shard_starts)
        mismatch_error = "raise_error('a block was written with another dictionary')"
        self._blocks = (
            spark.read.schema(_BLOCK_SCHEMA)
            .parquet(f"{folder}/blocks")
            .selectExpr(
                "*",
                f"if(dictionary_sha256 = '{digest}', array({starts_sql})[shard], {mismatch_error}) AS shard_start",
            )
        )

    def index(self) -> DataFrame:
        """Return each document's global ``start`` offset, ``n_tokens`` and ``stored_bytes`` without reading frames."""
        return self._blocks.selectExpr(
            "*", "posexplode(doc_ids) AS (place, doc_id)"
        ).selectExpr(
            "doc_id",
            "shard_start + token_offsets[place] AS start",
            "token_offsets[place + 1] - token_offsets[place] AS n_tokens",
            "byte_offsets[place + 1] - byte_offsets[place] AS stored_bytes",
        )

    def read(self, doc_ids: Sequence[int] | None = None) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and 32-bit ``ids`` for all documents, or for a few ``doc_ids``.

        With ``doc_ids``, Parquet predicate pushdown skips other blocks, and only the requested frames are decompressed.
        """
        blocks_df = self._blocks
        requested_ids = None if doc_ids is None else frozenset(map(int, doc_ids))
        if requested_ids is not None:
            predicates = [
                f"(first_doc_id <= {doc_id} AND last_doc_id >= {doc_id})"
                for doc_id in sorted(requested_ids)
            ]
            blocks_df = blocks_df.where(" OR ".join(predicates) or "false")
        dictionary = bytes(self.manifest.dictionary)
        id_type = self.manifest.id_type

        def decompress_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            decompress = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            ).decompress
            for block in (
                row for batch in slices(batches, "frames") for row in batch.to_pylist()
            ):
                indices = [
                    i
                    for i, doc_id in enumerate(block["doc_ids"])
                    if requested_ids is None or doc_id in requested_ids
                ]
                frames, offsets = block["frames"], block["byte_offsets"]
                decompressed = [
                    decompress(frames[offsets[i] : offsets[i + 1]]) for i in indices
                ]
                ids = widen_ids(pa.array(decompressed, pa.binary()), id_type)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            [block["doc_ids"][i] for i in indices], pa.int64()
                        ),
                        "start": block["shard_start"]
                        + np.array(block["token_offsets"])[indices],
                        "n_tokens": np.diff(to_byte_buffer(ids)[1]) // 4,
                        "ids": ids,
                    }
                )

        return blocks_df.mapInArrow(
            decompress_partition, "doc_id long, start long, n_tokens long, ids binary"
        )
