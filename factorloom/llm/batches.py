"""Arrow batch helpers for use within a task: size-bounded slicing, vectorized tokenization and caching."""

import ctypes
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 4 << 20
WHITESPACE = b" \t\n\v\f\r"
_ANY_WHITESPACE = re.compile(b"[%s]" % WHITESPACE)
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
_MAX_CACHE_BYTES = 48 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated item, followed by the end offset of the last one."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each element of a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges whose total size exceeds ``limit`` by at most their last item."""
    return pairwise(
        [*find_run_starts(sizes_to_offsets(sizes)[:-1] // limit).tolist(), len(sizes)]
    )


def release_memory() -> None:
    """Return freed memory to the OS. Otherwise Arrow and NumPy each retain their peak usage for the worker's lifetime."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator:
    """Split batches at row boundaries into slices with about ``limit`` bytes in ``column``.

    Memory freed while processing a slice is released before the next one is yielded.
    """
    for batch in batches:
        for start, end in split_ranges_by_size(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch.slice(start, end - start)
            release_memory()


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a non-null string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray | bytes, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from a byte buffer and its offsets, without copying the data."""
    int32_offsets = pa.array(offsets).cast(pa.int32())
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, int32_offsets.buffers()[1], pa.py_buffer(data)],
    )


def chunk_at_word_boundaries(
    texts: pa.Array, limit: int = SLICE_BYTES * 5 // 4
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield non-null texts in chunks of about ``limit`` bytes, each with the indices of its source texts.

    Long texts are split just before ASCII whitespace, so word-level processing needs memory for only one chunk.
    """
    data, offsets = to_byte_buffer(texts)
    split_points = []
    for text_index in np.flatnonzero(np.diff(offsets) > limit):
        position = offsets[text_index]
        while match := _ANY_WHITESPACE.search(
            data, position + limit, offsets[text_index + 1]
        ):
            split_points.append(position := match.start())
    insert_indices = np.searchsorted(offsets, split_points)
    segment_offsets = np.insert(offsets, insert_indices, split_points)
    text_indices = np.insert(np.arange(len(texts)), insert_indices, insert_indices - 1)
    segments = from_byte_buffer(data, segment_offsets, pa.string())
    for start, end in split_ranges_by_size(np.diff(segment_offsets), limit):
        yield segments[start:end], text_indices[start:end]


class TokenizedWords(NamedTuple):
    """The flattened words of a batch of texts, dictionary-encoded as ``codes`` that index into ``distinct``.

    ``offsets`` delimits each text's words. ``starts`` holds each word's byte offset in the concatenated texts.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one entry per distinct word, over the words of each text."""
        totals = np.zeros(len(self.offsets) - 1, values.dtype)
        non_empty_indices = np.flatnonzero(np.diff(self.offsets))
        totals[non_empty_indices] = np.add.reduceat(
            values[self.codes], self.offsets[non_empty_indices]
        )
        return totals


def split_words(texts: pa.Array, separators: bytes) -> TokenizedWords:
    """Split non-null texts on runs of the given ASCII separators."""
    data, offsets = to_byte_buffer(texts)
    raw_bytes = data.tobytes()
    is_word_byte = np.frombuffer(
        raw_bytes.translate(bytes(code not in separators for code in range(256))), bool
    )
    continues_word = np.zeros(len(raw_bytes) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    words = from_byte_buffer(
        raw_bytes.translate(None, separators),
        sizes_to_offsets(inclusive_ends - starts + 1),
        pa.string(),
    ).dictionary_encode()
    return TokenizedWords(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        starts,
    )


class WordCache:
    """Memoizes ``compute`` per word, so that frequent words are computed only once.

    When the cache exceeds ``limit`` bytes, it evicts the most recently added half of its words, which tend to be rarer.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], limit: int = _MAX_CACHE_BYTES
    ):
        self._compute, self._limit = compute, limit
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._words) + np.arange(len(miss_indices))

        new_words = distinct_words.take(miss_indices)
        chunk_ranges = split_ranges_by_size(
            pc.binary_length(new_words).to_numpy(), SLICE_BYTES // 64
        )
        self._values = pa.concat_arrays(
            [
                self._values,
                *[self._compute(new_words[start:end]) for start, end in chunk_ranges],
            ]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        values = self._values.take(cache_indices)
        while self._words.nbytes + self._values.nbytes > self._limit and len(
            self._words
        ):
            num_retained = len(self._words) // 2
            self._words, self._values = (
                self._words[:num_retained],
                self._values[:num_retained],
            )
        return values


class WorkerSingleton:
    """An object that each Python worker builds lazily from broadcast arguments and reuses across tasks.

    Intended for vocabularies and caches. Losing a worker affects only performance, not results.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *arguments):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]
