"""Count the tokens a unigram tokenizer would produce, without materializing them.

The Viterbi search tracks only the best score and its token count, so it stores no backpointers and
builds no ids. It follows the same rules as the unigram encoders in SentencePiece and ``tokenizers``:

- When two paths have equal scores, the one whose last piece starts earlier wins.
- An out-of-vocabulary character scores 10 below the lowest-scoring piece.
- Such a character counts as one token per UTF-8 byte if the vocabulary has byte fallback pieces.
  Otherwise, consecutive unknown characters count as a single token.

Scores are summed in double precision, as in ``tokenizers``. This is exact for a model's single-precision
scores, so a word's count does not depend on the preceding text, and each distinct word is searched once.
"""

import heapq
import math
import re
from collections.abc import Iterable, Iterator
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factorloom.llm.batches import (
    WorkerSingleton,
    WordCache,
    TokenizedWords,
    to_byte_buffer,
    from_byte_buffer,
    slices,
)
from factorloom.llm.corpus import select_texts
from factorloom.llm.lattices import SPACE_MARK, PieceVocabulary

_UNKNOWN_PENALTY = 10.0


class TokenCounter:
    """Maps an array of texts to token counts, using a SentencePiece model's pieces and scores."""

    def __init__(self, model: bytes):
        self._pieces = vocab = PieceVocabulary(model)
        self._scores = np.append(
            vocab.scores, vocab.scores.min() - _UNKNOWN_PENALTY
        ).tolist()
        self._lengths = [*map(len, vocab.spellings), 1]
        self._characters = {piece for piece in vocab.spellings if len(piece) == 1}
        self._has_bytes = vocab.processor.is_byte(vocab.processor.piece_to_id("<0x00>"))
        self._words_are_apart = not any(
            re.search("[^ ] ", piece) for piece in vocab.spellings
        )
        self._words_are_apart &= self._has_bytes or " " in vocab.spellings
        self._memo = WordCache(
            lambda words: pa.array(map(self._search, words.to_pylist()), pa.int64())
        )

    def __call__(self, texts: pa.Array) -> np.ndarray:
        normalize = self._pieces.processor.normalize
        normalized = pa.array(
            [normalize(text).replace(SPACE_MARK, " ") for text in texts.to_pylist()],
            pa.string(),
        )
        words = self._split(normalized)
        return words.sum_per_text(self._memo(words.distinct).to_numpy())

    def _split(self, texts: pa.Array) -> TokenizedWords:
        """Split texts before each run of spaces, provided no token can span such a boundary."""
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._words_are_apart:
            is_space = data == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        words = from_byte_buffer(data, starts, pa.string()).dictionary_encode()
        return TokenizedWords(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(starts, offsets),
            starts[:-1],
        )

    def _search(self, word: str) -> int:
        scores = self._scores
        lengths = self._lengths
        unknown_id = self._pieces.unknown
        matches = self._pieces.matches(word)
        if not self._characters.issuperset(word):
            unknown_matches = (
                (pos, unknown_id)
                for pos, char in enumerate(word)
                if char not in self._characters
            )
            matches = heapq.merge(matches, unknown_matches, key=itemgetter(0))

        # Entry i describes the best path ending at character i; the extra last entry (index -1) is the empty path.
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        last_ids = [None] * (len(word) + 1)
        for pos, piece_id in matches:
            prev_pos = pos - lengths[piece_id]
            score = best_scores[prev_pos] + scores[piece_id]
            if score > best_scores[pos]:
                if piece_id != unknown_id:
                    n_tokens = 1
                else:
                    n_tokens = (
                        len(word[pos].encode())
                        if self._has_bytes
                        else last_ids[prev_pos] != unknown_id
                    )
                best_scores[pos], counts[pos], last_ids[pos] = (
                    score,
                    counts[prev_pos] + n_tokens,
                    piece_id,
                )
        return counts[len(word) - 1]


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for every row, including rows with duplicate or null ids.

    Null or empty text has zero tokens. The model's normalizer, pieces and scores are treated as a unigram
    model regardless of its declared type, so counts for a BPE model do not follow its merge rules.
    No shuffle is required.
    """
    counter = WorkerSingleton(
        docs.sparkSession, TokenCounter, Path(model_path).read_bytes()
    )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": counter.get()(batch["text"])}
            )

    return select_texts(docs).mapInArrow(count_partition, "doc_id long, n_tokens long")
