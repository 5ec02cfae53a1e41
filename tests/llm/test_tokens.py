"""Tests for token storage and sequence packing, using exact round trips against the reference tokenizer."""

import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from factorloom.llm import queries
from factorloom.llm.encoding import Encoder, Encoding, vocabulary_path
from factorloom.llm.packing import (
    PackingConfig,
    assemble_sequences,
    assign_pieces,
    pack_documents,
)
from factorloom.llm.token_store import TokenStore, write_token_store
from factorloom.operators.frames import assign
from factorloom.operators.joins import MAX_BROADCAST_ROWS
from tests.builders import column, collect_sorted_tuples
from tests.llm.texts import EDGE_CASE_ROWS, documents, sort_rows, generate_sentences


@pytest.fixture(scope="module")
def encoding() -> Encoding:
    return queries.get_word_encoding()


@pytest.fixture(scope="module")
def encoders(encoding) -> list[Encoder]:
    return [
        Encoder(encoding.definition, 2, encoding.id_type, by_word)
        for by_word in (True, False)
    ]


def encode_all(encoding: Encoding, rows) -> list[tuple]:
    tokenizer = Tokenizer.from_file(encoding.path)
    encoded = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (row[0], np.array([*tokens.ids, encoding.end_id], "<u4").tobytes())
        for row, tokens in zip(rows, encoded)
    ]


@given(st.lists(st.text() | st.text("aA's \ń\u0085Σ.1<|>"), min_size=1, max_size=4))
@settings(deadline=None, database=None, max_examples=300)
def test_word_encoding_matches_full_text_encoding(encoders, texts):
    word_ids, full_text_ids = (encoder(pa.array(texts)) for encoder in encoders)
    assert word_ids == full_text_ids


def test_word_encoding_matches_tokenizer_on_case_and_punctuation(encoders):
    fragments = [
        "",
        "J",
        "it",
        "É",
        "ÿ",
        "×",
        "İ",
        "\u030c",
        "7",
        "'",
        "'S",
        "...",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    words = ["".join(parts) for parts in product(fragments, repeat=3)]
    words += [
        f"{chr(code_point)}{mark}"
        for code_point in range(0x250)
        for mark in punctuation
    ]
    word_ids, full_text_ids = (encoder(pa.array(words)) for encoder in encoders)
    assert word_ids == full_text_ids


def test_word_encoding_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        Encoding(vocabulary_path("byte_bpe_50k.json"), 50256, by_word=True).encoders(
            spark
        )


@pytest.mark.parametrize(
    "name, end_id, by_word",
    [("word_bpe_49k.json", 2, True), ("byte_bpe_50k.json", 70_000, False)],
)
def test_store_round_trips_edge_case_rows_in_order(
    spark, tmp_path, name, end_id, by_word
):
    encoding = Encoding(vocabulary_path(name), end_id, by_word)
    store = write_token_store(
        documents(spark, EDGE_CASE_ROWS), str(tmp_path), encoding, block_bytes=64
    )
    rows = store.read().orderBy("start").collect()
    assert sort_rows((row.doc_id, row.ids) for row in rows) == sort_rows(
        encode_all(encoding, EDGE_CASE_ROWS)
    )
    assert [row.doc_id for row in rows] == [
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None),
        None,
    ]
    assert [row.start for row in rows] == np.cumsum(
        [0] + [len(row.ids) // 4 for row in rows[:-1]]
    ).tolist()
    assert collect_sorted_tuples(store.index().drop("stored_bytes")) == sort_rows(
        row[:3] for row in rows
    )


def test_dictionary_compresses_short_documents_and_allows_random_access(
    spark, tmp_path, encoding
):
    rows = [(3 * seed, generate_sentences(seed, 3)) for seed in range(600)]
    write_token_store(
        documents(spark, rows),
        str(tmp_path),
        encoding,
        dictionary_bytes=8192,
        block_bytes=2000,
    )
    store = TokenStore(spark, str(tmp_path))
    expected = dict(encode_all(encoding, rows))
    baseline_bytes = sum(
        len(zstandard.compress(np.frombuffer(ids, "<u4").astype("<u2").tobytes()))
        for ids in expected.values()
    )
    assert sum(column(store.index(), "stored_bytes")) < 0.8 * baseline_bytes
    assert collect_sorted_tuples(store.read([300, 301, 0]), "doc_id", "ids") == [
        (0, expected[0]),
        (300, expected[300]),
    ]
    assert store.read([]).isEmpty()

    block = pq.read_table(tmp_path / "blocks").to_pylist()[3]
    decompress = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(store.manifest.dictionary)
    ).decompress
    ids = np.frombuffer(
        decompress(block["frames"][slice(*block["byte_offsets"][1:3])]),
        store.manifest.id_type,
    )
    assert ids.astype("<u4").tobytes() == expected[block["doc_ids"][1]]


def test_read_rejects_blocks_with_mismatched_dictionary(spark, tmp_path, encoding):
    write_token_store(documents(spark, [(1, "text")]), str(tmp_path), encoding)
    mismatched_df = assign(
        spark.read.parquet(f"{tmp_path}/blocks"), {"dictionary_sha256": "'another'"}
    )
    mismatched_df.write.mode("append").parquet(f"{tmp_path}/blocks")
    with pytest.raises(Exception, match="another dictionary"):
        TokenStore(spark, str(tmp_path)).read().collect()


def test_empty_input_produces_empty_store_and_no_pieces(spark, tmp_path, encoding):
    assert (
        write_token_store(documents(spark, []), str(tmp_path), encoding)
        .read()
        .isEmpty()
    )
    assert pack_documents(documents(spark, []), encoding).isEmpty()


def test_store_query_returns_checksum_for_every_document(spark, small_market, encoding):
    table = pq.read_table(Path(small_market, "documents.parquet")).sort_by("doc_id")
    encoded = encode_all(
        encoding, list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    )
    starts = np.cumsum([0] + [len(ids) // 4 for _, ids in encoded]).tolist()
    expected = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for (doc_id, ids), start in zip(encoded, starts)
    ]
    assert (
        collect_sorted_tuples(queries.token_store_round_trip(spark, small_market))
        == expected
    )


def reference_pack_assignment(lengths: list[int], config: PackingConfig) -> list[tuple]:
    num_sequences = int(np.ceil(sum(lengths) * (1 + config.spare) / config.capacity))
    costs = [0.0] * num_sequences
    used = [0] * num_sequences
    assignments = []
    pending = [(-length, chunk, 0) for chunk, length in enumerate(lengths)]
    while pending:
        pending.sort()
        neg_length, chunk, start = pending.pop(0)
        candidates = [
            sequence
            for sequence in range(num_sequences)
            if used[sequence] - neg_length <= config.capacity
        ]
        sequence = (
            min(candidates, key=costs.__getitem__)
            if candidates
            else used.index(min(used))
        )
        length = min(-neg_length, config.capacity - used[sequence])
        if length < -neg_length:
            pending.append((neg_length + length, chunk, start + length))
        assignments.append((chunk, start, length, sequence, used[sequence]))
        costs[sequence] += config.cost(length)
        used[sequence] += length
    return assignments


@given(st.lists(st.integers(1, 16), max_size=30), st.sampled_from([0, 0.2]))
@settings(deadline=None, database=None)
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths, spare):
    config = PackingConfig(capacity=16, quadratic_from=4, spare=spare)
    assert list(assign_pieces(lengths, config)) == reference_pack_assignment(
        lengths, config
    )


def test_assignment_balances_cost_rather_than_length():
    # With 9 tokens, the second sequence costs 3 * (3 + 9) = 36. With 8, the first costs 8 + 64.
    assignments = list(
        assign_pieces([8, 3, 3, 3, 2], PackingConfig(capacity=12, quadratic_from=1))
    )
    assert [sequence for *_, sequence, _ in assignments] == [0, 1, 1, 1, 1]


def test_packs_every_token_once_into_contiguous_sequences(spark, encoding):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + seed, generate_sentences(seed, seed % 30)) for seed in range(200)),
    ]
    config = PackingConfig(256, pool_bytes=100_000)
    pieces_df = pack_documents(documents(spark, rows), encoding, config)
    pieces = pieces_df.orderBy("sequence_id", "offset").collect()

    def explode_tokens(doc_id, start: int, ids: bytes, doc_tokens: int) -> list[tuple]:
        return [
            (doc_id, doc_tokens, position, token)
            for position, token in enumerate(np.frombuffer(ids, "<u4").tolist(), start)
        ]

    packed_tokens = Counter(
        token
        for row in pieces
        for token in explode_tokens(row.doc_id, row.start, row.ids, row.doc_tokens)
    )
    encoded = encode_all(encoding, rows)
    assert packed_tokens == Counter(
        token
        for doc_id, ids in encoded
        for token in explode_tokens(doc_id, 0, ids, len(ids) // 4)
    )

    sequences = defaultdict(bytes)
    for row in pieces:
        assert (4 * row.offset, 4 * row.length) == (
            len(sequences[row.sequence_id]),
            len(row.ids),
        )
        sequences[row.sequence_id] += row.ids
    assert max(
        map(len, sequences.values())
    ) == 4 * 256 and packed_tokens.total() > 0.99 * 256 * len(sequences)
    assert dict(
        collect_sorted_tuples(
            assemble_sequences(pieces_df, 7, config), "sequence_id", "ids"
        )
    ) == {
        sequence_id: (
            ids
            if len(ids).bit_count() == 1
            else ids + b"\7\0\0\0" * (256 - len(ids) // 4)
        )
        for sequence_id, ids in sequences.items()
    }


def test_duplicate_rows_are_distributed_across_all_pools(spark, configure, encoding):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 4})
    docs_df = spark.range(2000, numPartitions=2).selectExpr(
        "1 AS doc_id", "'word' AS text"
    )
    num_pools = 20
    pieces_df = pack_documents(docs_df, encoding, PackingConfig(64, pool_bytes=2000))
    pool_sizes = Counter(
        sequence_id % num_pools for sequence_id in column(pieces_df, "sequence_id")
    )
    assert (
        pool_sizes.total() == 2000
        and len(pool_sizes) == num_pools
        and max(pool_sizes.values()) < 150
    )


def test_packing_is_independent_of_partitioning(spark, encoding):
    docs_df = documents(
        spark, [(seed, generate_sentences(seed, seed % 9)) for seed in range(100)]
    )
    config = PackingConfig(64, pool_bytes=5000)
    expected_df, actual_df = (
        pack_documents(df, encoding, config) for df in (docs_df, docs_df.repartition(2))
    )
    assert collect_sorted_tuples(expected_df) == collect_sorted_tuples(actual_df)


def test_packing_duplicates_is_independent_of_row_order_and_broadcast(
    spark, configure, encoding
):
    rows = [
        (seed % 40 or None, generate_sentences(seed % 60, 3)) for seed in range(300)
    ] + [(77, "alone"), (78, None)]
    config = PackingConfig(64, pool_bytes=5000)
    expected = Counter(
        map(tuple, pack_documents(documents(spark, rows), encoding, config).collect())
    )
    assert sum(
        count for (_, start, *_), count in expected.items() if start == 0
    ) == len(rows)
    for broadcast_limit in (1000, 3):
        configure({MAX_BROADCAST_ROWS: broadcast_limit})
        pieces_df = pack_documents(
            documents(spark, rows[::-1]).repartition(5), encoding, config
        )
        assert Counter(map(tuple, pieces_df.collect())) == expected


def test_packing_query_packs_every_token_once_into_contiguous_sequences(
    spark, tiny_market
):
    table = pq.read_table(f"{tiny_market}/documents.parquet")
    tokenizer = Tokenizer.from_file(queries.get_word_encoding().path)
    encoded = tokenizer.encode_batch(
        table["text"].to_pylist(), add_special_tokens=False
    )
    ids_by_doc = {
        doc_id: np.array([*tokens.ids, 2], "<u4")
        for doc_id, tokens in zip(table["doc_id"].to_pylist(), encoded)
    }
    pieces = queries.packed_pieces(spark, tiny_market).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == doc_lengths[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        doc_lengths == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
        and max(sequence_lengths.values()) <= 4096
    )
