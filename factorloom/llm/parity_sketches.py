"""Parity sketches of shingle sets, and the bounds needed for an exact similarity join on them.

Each shingle flips the sketch bit indexed by its hash. Shingles common to two sets flip the same bits in
both, so the Hamming distance between two sketches never exceeds the size of the sets' symmetric difference.

Similar sets differ in at most k shingles, where k depends on the size of the smaller set. If both sketches
are split into the same segments, the pigeonhole principle guarantees that at most k segments differ. For
candidate generation, a sketch has one bit per 64-bit hash, and a segment is represented by the XOR of the
indices of its set bits. For comparing two candidates, the same sketch is folded to a few bits per shingle.

The number of segments is fixed within a size *band*, which covers set sizes in (2**(band - 1), 2**band]. A pair
is joined in the band of its smaller set, so each set also emits keys for the bands of smaller sets it could match.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from factorloom.llm.batches import (
    WHITESPACE,
    sizes_to_offsets,
    find_run_starts,
    slices,
    split_words,
    chunk_at_word_boundaries,
)
from factorloom.llm.corpus import TEXT_KEY, select_texts
from factorloom.operators.frames import require_positive

BANDS = 32
_FOLDED_BITS_PER_SHINGLE = 4
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SKETCH_SCHEMA = (
    "doc_id long, text_key long, n_shingles long, digest binary, sketch binary, "
    "lone_segments array<long>, repeated_segments array<long>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: documents match if their shingle sets have a Jaccard similarity of at least ``percent``.

    ``words`` is the shingle size. Texts are split on ASCII whitespace, and only A-Z is lowercased. A text
    shorter than the shingle size forms a single shingle.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        require_positive(words=self.words)
        if not 50 <= self.percent <= 100:
            raise ValueError(f"percent must be from 50 to 100, not {self.percent}")

    def allows(self, difference, total_size):
        """Return whether two sets with this symmetric difference and combined size meet the similarity threshold."""
        return difference * (100 + self.percent) <= total_size * (100 - self.percent)

    def max_difference(self, smaller_size: int) -> int:
        return smaller_size * (100 - self.percent) // self.percent

    def spare_segments(self, band: int) -> int:
        """Return how many keys a set emits beyond the required k + 1, so its most frequent can be dropped later."""
        return self.max_difference(2**band) // 4 + 1


def _get_size_band(size: int) -> int:
    return (size - 1).bit_length()


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _GOLDEN_RATIO
    return values ^ (values >> 32)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes = [np.zeros(0, np.uint64)]
    counts = np.zeros(len(texts), np.int64)
    for chunk, text_idx in chunk_at_word_boundaries(texts):
        words = split_words(pc.ascii_lower(chunk), WHITESPACE)
        word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes.append(
            np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
                words.codes
            ]
        )
        np.add.at(counts, text_idx, np.diff(words.offsets))
    return np.concatenate(hashes), counts


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text."""
    word_hashes, counts = _hash_words(texts)
    shingles = word_hashes
    offsets = sizes_to_offsets(counts)
    short_text_hashes = np.zeros(len(counts), np.uint64)
    for num_words in range(1, shingle_size):
        short_text_hashes[counts == num_words] = shingles[
            offsets[:-1][counts == num_words]
        ]
        shingles = _mix_hashes(shingles[:-1]) + word_hashes[num_words:]
    for text_idx, (start, end) in enumerate(pairwise(offsets.tolist())):
        if end - start < shingle_size:
            yield short_text_hashes[text_idx : text_idx + (end > start)]
        else:
            hashes = np.sort(shingles[start : end - shingle_size + 1])
            yield hashes[find_run_starts(hashes)]


def build_folded_sketch(shingles: np.ndarray) -> bytes:
    num_bits = max(_FOLDED_BITS_PER_SHINGLE << _get_size_band(len(shingles)), 256)
    flip_counts = np.bincount(
        (shingles & np.uint64(num_bits - 1)).view(np.int64), minlength=num_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


def stack_sketches(sketches: Sequence[bytes]) -> np.ndarray:
    """Stack sketches as the rows of a matrix, XOR-folding longer ones to the width of the shortest."""
    width = min(map(len, sketches)) // 8
    return np.array(
        [
            np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, width))
            for sketch in sketches
        ]
    )


def select_segment_keys(shingles: np.ndarray, config: SimilarityConfig) -> np.ndarray:
    """Return join keys for a set's densest segments in each band it can match in, with the band in the low bits.

    Equal segments contain the same number of shingles, so the ordering is consistent across sets. Two similar but
    non-identical sets therefore share more than ``config.spare_segments(band)`` keys in the band they are joined in.
    """
    size = len(shingles)
    keys = [np.zeros(0, np.uint64)]
    if not config.max_difference(size):
        return keys[0]
    prefix_xor = np.append(np.uint64(0), np.bitwise_xor.accumulate(shingles))
    for band in range(
        _get_size_band(-(-size * config.percent // 100)), _get_size_band(size) + 1
    ):
        num_spare = config.spare_segments(band)
        # Use slightly more segments than any set emits, to avoid selecting empty segments, which all sets share.
        num_segments = (config.max_difference(2**band) + 1 + num_spare) * 9 // 8 + 2
        min_hashes = np.arange(num_segments, dtype=np.uint64) * np.uint64(
            2**64 // num_segments
        )
        bounds = np.append(np.searchsorted(shingles, min_hashes), size)
        num_keys = config.max_difference(min(size, 2**band)) + 1 + num_spare
        densest = np.argsort(bounds[:-1] - bounds[1:], kind="stable")[:num_keys]
        checksums = _mix_hashes(
            _mix_hashes(prefix_xor[bounds[densest]] ^ prefix_xor[bounds[densest + 1]])
            + min_hashes[densest]
        )
        keys.append(checksums * np.uint64(BANDS) + np.uint64(band))
    return np.concatenate(keys)


def sketch_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's ``n_shingles``, shingle set ``digest``, folded ``sketch`` and segment keys.

    A key goes in ``repeated_segments`` if another row in the same batch slice (a few megabytes) also
    emits it, and in ``lone_segments`` otherwise.
    """

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingle_sets = list(iter_shingle_sets(batch["text"], config.words))
            keys_per_doc = [
                select_segment_keys(shingles, config) for shingles in shingle_sets
            ]
            keys, offsets = np.concatenate(keys_per_doc).view(
                np.int64
            ), sizes_to_offsets([len(k) for k in keys_per_doc])
            _, inverse, counts = np.unique(
                keys, return_inverse=True, return_counts=True
            )
            unique_keys, repeated_keys = (
                pa.ListArray.from_arrays(
                    np.searchsorted(indices, offsets), keys[indices]
                )
                for indices in (
                    np.flatnonzero(counts[inverse] == 1),
                    np.flatnonzero(counts[inverse] > 1),
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_key": batch["text_key"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "sketch": [
                        build_folded_sketch(shingles) for shingles in shingle_sets
                    ],
                    "lone_segments": unique_keys,
                    "repeated_segments": repeated_keys,
                }
            )

    return (
        select_texts(docs)
        .selectExpr("*", f"{TEXT_KEY} AS text_key")
        .mapInArrow(sketch_batches, _SKETCH_SCHEMA)
    )
