"""Tests for token counts, checked against the Hugging Face and SentencePiece unigram encoders with the same pieces and scores."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer, models, normalizers

from factorloom.llm import queries
from factorloom.llm.encoding import vocabulary_path
from factorloom.llm.token_counts import TokenCounter, count_tokens
from tests.builders import collect_sorted_tuples
from tests.llm.texts import EDGE_CASE_ROWS, documents, sort_rows


@pytest.fixture(scope="module")
def unigram() -> Tokenizer:
    processor = SentencePieceProcessor(
        model_file=vocabulary_path(queries.PIECE_VOCABULARY)
    )
    pieces = [
        (processor.id_to_piece(piece_id), processor.get_score(piece_id))
        for piece_id in range(len(processor))
    ]
    tokenizer = Tokenizer(
        models.Unigram([pieces[0], *pieces[3:]], unk_id=0, byte_fallback=True)
    )
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")]
    )
    return tokenizer


def test_counts_match_reference_on_edge_cases(spark, unigram):
    # Only Hugging Face tokenizers matches byte piece names in literal text, so the SentencePiece test below covers that case.
    rows = [
        (doc_id, text and text.replace("<0x41>", "")) for doc_id, text in EDGE_CASE_ROWS
    ]
    path = vocabulary_path(queries.PIECE_VOCABULARY)
    expected = sort_rows(
        (doc_id, len(unigram.encode(text or "").ids)) for doc_id, text in rows
    )
    assert collect_sorted_tuples(count_tokens(documents(spark, rows), path)) == expected
    assert count_tokens(documents(spark, []), path).isEmpty()


def test_counts_match_reference_on_all_documents(spark, small_market, unigram):
    table = pq.read_table(Path(small_market, "documents.parquet"))
    expected = zip(
        table["doc_id"].to_pylist(),
        map(len, unigram.encode_batch(table["text"].to_pylist())),
    )
    assert collect_sorted_tuples(
        queries.unigram_token_counts(spark, small_market)
    ) == sorted(expected)


@pytest.mark.parametrize("seed", range(12))
def test_tie_breaking_and_unknown_characters_match_sentencepiece(seed):
    rng, model = random.Random(seed), ModelProto()
    model.trainer_spec.byte_fallback = seed % 2 == 0
    model.normalizer_spec.remove_extra_whitespaces = seed % 4 == 0
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for byte in range(256 * model.trainer_spec.byte_fallback):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=ModelProto.SentencePiece.BYTE)
    # Use few distinct scores so that ties are common. Every third vocabulary has pieces that span word boundaries.
    suffix_chars = "abc▁" if seed % 3 == 0 else "abc"
    multi_char_pieces = {
        rng.choice("abc▁") + "".join(rng.choices(suffix_chars, k=rng.randint(1, 3)))
        for _ in range(30)
    }
    for piece in sorted({"a", "b", "▁", *multi_char_pieces}):
        model.pieces.add(piece=piece, score=-rng.choice([len(piece), len(piece), 2]))

    texts = [
        "".join(rng.choices("aabbc  é🙂", k=rng.randint(0, 40))) for _ in range(300)
    ] + ["<0x41> <unk>"]
    expected = SentencePieceProcessor(model_proto=model.SerializeToString()).encode(
        texts
    )
    assert TokenCounter(model.SerializeToString())(pa.array(texts)).tolist() == list(
        map(len, expected)
    )
