"""Encode texts as token ids using a vocabulary from the ``tokenizers`` library.

Ids are serialized as packed little-endian binary values, which ``numpy.frombuffer`` reads without a
copy. Results use 32 bits per id; shuffles and files use 16 bits when the vocabulary is small enough.
"""

import os
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from factorloom.llm.batches import (
    WHITESPACE,
    WorkerSingleton,
    WordCache,
    to_byte_buffer,
    from_byte_buffer,
    sizes_to_offsets,
    split_words,
    chunk_at_word_boundaries,
)

WIDE_ID_DTYPE = "<u4"
_NARROW_ID_DTYPE = "<u2"
_PROBE_TEXT = " It's a\tTest,\r\n\nof  1 2 . . SPACES?! Déjà unsplittably...\v\f"
_LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder, name))


@dataclass(frozen=True)
class Encoding:
    """A tokenizer's JSON file and its end-of-document token id. The file is only needed on the driver.

    Set ``by_word`` if the tokenizer is case-insensitive, discards whitespace, and splits on whitespace and where
    punctuation follows letters. Each distinct word is then encoded once, giving the same ids many times faster.
    """

    path: str
    end_id: int
    by_word: bool = False

    @cached_property
    def definition(self) -> str:
        return Path(self.path).read_text(encoding="utf-8")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @property
    def id_type(self) -> str:
        """The narrowest NumPy dtype that fits every token id."""
        return (
            _NARROW_ID_DTYPE
            if max(self.end_id, *self._tokenizer.get_vocab().values()) < 2**16
            else WIDE_ID_DTYPE
        )

    def encoders(self, spark: SparkSession) -> WorkerSingleton:
        """Return a singleton that provides one :class:`Encoder` per Python worker."""
        encoder_args = (self.definition, self.end_id, self.id_type)
        if self.by_word:
            by_word_ids, full_text_ids = (
                Encoder(*encoder_args, by_word)(pa.array([_PROBE_TEXT]))
                for by_word in (True, False)
            )
            if by_word_ids != full_text_ids:
                raise ValueError(
                    f"{self.path} gives meaning to white space or case, so it cannot encode by word"
                )
        return WorkerSingleton(spark, Encoder, *encoder_args, self.by_word)


class Encoder:
    """Encodes an array of texts as serialized token ids, appending the end id to each and never truncating."""

    def __init__(self, definition: str, end_id: int, id_type: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._type = np.dtype(id_type)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = np.array([end_id], id_type).tobytes()
        self._memo = WordCache(self._encode_parts) if by_word else None

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._memo is None:
            encodings = (
                self._tokenizer.encode(text, add_special_tokens=False)
                for text in texts.to_pylist()
            )
            ids = pa.array(
                [
                    np.array(encoding.ids, self._type).tobytes()
                    for encoding in encodings
                ],
                pa.binary(),
            )
        else:
            serialized = bytearray()
            sizes = np.zeros(len(texts), np.int64)
            for chunk, text_indices in chunk_at_word_boundaries(texts):
                words = split_words(chunk, WHITESPACE)
                data, offsets = to_byte_buffer(
                    self._encode_words(words.distinct).take(words.codes)
                )
                serialized += data.data
                np.add.at(sizes, text_indices, np.diff(offsets[words.offsets]))
            ids = from_byte_buffer(serialized, sizes_to_offsets(sizes), pa.binary())
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        parts = _split_trailing_punctuation(words).dictionary_encode()
        data, offsets = to_byte_buffer(self._memo(parts.dictionary).take(parts.indices))
        return from_byte_buffer(data, offsets[::2], pa.binary())

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        """Encode word parts. Pure a-z parts skip normalization and pre-tokenization, which dominate tokenizer time."""
        is_alpha = pc.ascii_is_alpha(parts).to_numpy(zero_copy_only=False)
        alpha_tokens = map(
            self._tokenizer.model.tokenize, parts.filter(is_alpha).to_pylist()
        )
        id_lists = [[token.id for token in tokens] for tokens in alpha_tokens]
        alpha_ids = self._serialize(
            list(chain.from_iterable(id_lists)),
            sizes_to_offsets(list(map(len, id_lists))),
        )

        other_parts = parts.filter(~is_alpha).to_pylist()
        encoded = self._tokenizer.encode(
            other_parts, is_pretokenized=True, add_special_tokens=False
        )
        other_ids = self._serialize(
            encoded.ids,
            np.searchsorted(encoded.word_ids, np.arange(len(other_parts) + 1)),
        )
        indices = (
            np.where(
                is_alpha, np.cumsum(is_alpha), len(alpha_ids) + np.cumsum(~is_alpha)
            )
            - 1
        )
        return pa.concat_arrays([alpha_ids, other_ids]).take(indices)

    def _serialize(self, ids: list[int], offsets: np.ndarray) -> pa.Array:
        return from_byte_buffer(
            np.array(ids, self._type), offsets * self._type.itemsize, pa.binary()
        )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two parts: its Latin letters, with A-Z lowercased, and its trailing punctuation.

    This lets 'Word,' and 'word.' share a cache entry. Any other word is left unchanged, with an empty second part.
    """
    letters = pc.ascii_rtrim(words, punctuation)
    is_latin = pc.match_substring_regex(letters, _LATIN_WORD)
    data, offsets = to_byte_buffer(pc.if_else(is_latin, pc.ascii_lower(words), words))
    part_offsets = np.repeat(offsets, 2)[:-1]
    part_offsets[1::2] += pc.if_else(
        is_latin, pc.binary_length(letters), pc.binary_length(words)
    ).to_numpy()
    return from_byte_buffer(data, part_offsets, pa.string())


def widen_ids(ids: pa.Array, id_type: str) -> pa.Array:
    """Convert serialized ids of any width to unsigned 32-bit ids."""
    data, offsets = to_byte_buffer(ids)
    return from_byte_buffer(
        data.view(id_type).astype(WIDE_ID_DTYPE),
        offsets * 4 // np.dtype(id_type).itemsize,
        pa.binary(),
    )
