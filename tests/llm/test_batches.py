"""Tests for the executor-side Arrow batch helpers, compared with pure Python equivalents."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm.batches import (
    WHITESPACE,
    WordCache,
    slices,
    split_words,
    chunk_at_word_boundaries,
)


@given(st.lists(st.text("ab é\n🙂", max_size=12), min_size=1, max_size=6))
@settings(deadline=None, database=None)
def test_split_words_respects_text_boundaries(texts):
    words = split_words(pa.array(["skipped", *texts])[1:], WHITESPACE)
    decoded = words.distinct.take(words.codes).to_pylist()
    expected = [re.findall("[^ \n]+", text) for text in texts]
    assert [
        decoded[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == expected
    assert words.sum_per_text(np.ones(len(words.distinct))).tolist() == list(
        map(len, expected)
    )


def test_word_cache_reuses_results_and_stays_correct_after_eviction():
    cache_misses = []

    def to_upper(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pc.utf8_upper(words)

    for limit, expected_misses in ((10_000, 4), (25, 6)):
        cache, cache_misses[:] = WordCache(to_upper, limit), []
        for words in (["a", "b", "c"], ["c", "d", "a"], [], ["d"]):
            assert cache(pa.array(words, pa.string())).to_pylist() == [
                word.upper() for word in words
            ]
        assert len(cache_misses) == expected_misses


def test_slices_never_split_a_row():
    batch = pa.record_batch({"text": ["", "aaa", "b" * 20, "", "cc", "dd"]})
    assert [
        batch_slice["text"].to_pylist()
        for batch_slice in slices([batch, batch[:0]], limit=5)
    ] == [
        ["", "aaa", "b" * 20],
        ["", "cc"],
        ["dd"],
    ]


@given(st.lists(st.text("ab é\n🙂", max_size=30), max_size=6), st.integers(1, 9))
@settings(deadline=None, database=None)
def test_long_texts_are_chunked_at_word_boundaries(texts, limit):
    words = [[] for _ in texts]
    for chunks, text_indices in chunk_at_word_boundaries(
        pa.array(["skipped", *texts])[1:], limit
    ):
        for chunk, text_index in zip(chunks.to_pylist(), text_indices, strict=True):
            assert b" " not in chunk.encode()[limit:]
            words[text_index] += chunk.split()
    assert words == [text.split() for text in texts]
