"""Tests for MinHash fingerprints, compared with a reference implementation and exact Jaccard similarities."""

import re

import numpy as np
import pytest
import xxhash

from factorloom.llm.fingerprints import MinHash, to_hex, fingerprint_documents
from factorloom.operators.frames import create_small_dataframe
from factorloom.llm.successors import compare_with_successors
from tests.builders import collect_sorted_tuples
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_words,
)


def spark_hash(*parts: bytes) -> int:
    hash_value = 42
    for part in parts:
        hash_value = xxhash.xxh64_intdigest(part, hash_value)
    return hash_value


def as_bytes(value: int, num_bytes: int) -> bytes:
    return (value % 256**num_bytes).to_bytes(num_bytes, "little")


def reference_fingerprint(text: str, minhash: MinHash) -> str:
    word_hashes = [
        as_bytes(spark_hash(word.encode()), 8) for word in text.lower().split()
    ]
    bins = {}
    for start in range(max(len(word_hashes) - minhash.words + 1, 1)):
        shingle_hash = spark_hash(*word_hashes[start : start + minhash.words]) >> 1
        bin_index = shingle_hash * minhash.bins >> 63
        bins[bin_index] = min(bins.get(bin_index, shingle_hash), shingle_hash)

    def densify_bin(bin_index: int) -> int:
        bin_key = as_bytes(bin_index, 4)
        probe_order = [
            spark_hash(bin_key, as_bytes(probe, 4)) % minhash.bins
            for probe in range(12)
        ]
        probe_order += sorted(
            range(minhash.bins),
            key=lambda other: spark_hash(bin_key, as_bytes(other, 4), b"\xff" * 4)
            ^ 2**63,
        )
        return spark_hash(
            as_bytes(next(bins[other] for other in probe_order if other in bins), 8),
            bin_key,
        )

    values = [
        (bins[bin_index] if bin_index in bins else densify_bin(bin_index))
        % 2**minhash.bits
        for bin_index in range(minhash.bins)
    ]
    bits = "".join(f"{value:0{minhash.bits}b}" for value in values)
    return f"{int(bits, 2):0{len(bits) // 4}x}"


@pytest.mark.parametrize("minhash", [MinHash(), MinHash(2, 64, 1), MinHash(3, 32, 32)])
def test_fingerprints_match_reference(spark, minhash):
    texts = [
        " ".join(generate_words(num_words, num_words)).title()
        for num_words in (0, 1, 4, 5, 6, 40, 300, 5000)
    ]
    fingerprints_df = fingerprint_documents(documents(spark, enumerate(texts)), minhash)
    assert collect_sorted_tuples(fingerprints_df, "doc_id", to_hex("fingerprint")) == [
        (doc_id, reference_fingerprint(text, minhash))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("bits", [1, 4])
def test_estimates_are_unbiased_for_short_and_long_texts(spark, bits):
    minhash, pairs = MinHash(bits=bits), []
    for num_words, num_shared in ((12, 10), (60, 32), (1500, 1400)):
        for seed in range(60):
            words = generate_words(seed, num_words)
            edited_words = words[:num_shared] + generate_words(
                1000 + seed, num_words - num_shared
            )
            pairs.append(
                (
                    (num_shared - 4) / (2 * num_words - num_shared - 4),
                    " ".join(words),
                    " ".join(edited_words),
                )
            )
    estimate_expr = minhash.similarity(
        minhash.fingerprint("a"), minhash.fingerprint("b")
    )
    estimates_df = create_small_dataframe(
        spark, pairs, "exact double, a string, b string"
    ).selectExpr("exact", f"{estimate_expr} AS estimate")
    for exact, group in estimates_df.toPandas().groupby("exact"):
        assert (
            abs(group.estimate.mean() - exact) < 0.025 and np.std(group.estimate) < 0.08
        )


def test_fingerprints_handle_edge_cases_and_do_not_truncate_long_texts(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (9, LONG_TEXT[:-20_000] + " ".join(generate_words(2, 3000))),
    ]
    fingerprints_df = fingerprint_documents(documents(spark, rows))
    by_id = dict(collect_sorted_tuples(fingerprints_df))
    assert fingerprints_df.count() == len(rows) and {
        len(fingerprint) for fingerprint in by_id.values()
    } == {16}
    assert by_id[1] == by_id[2] == by_id[3] != by_id[4] and by_id[9] != by_id[2**62 + 1]
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(fingerprints_df))
    assert fingerprint_documents(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "settings", [{"bins": 100}, {"bits": 3}, {"bins": 8}, {"words": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MinHash(**settings)


def test_compares_each_row_with_next_by_id_with_wraparound(spark):
    seeds = [(i + 1) // 2 % 20 for i in range(40)]
    rows = [
        (3 * i**2 if i < 39 else None, " ".join(generate_words(seed, 80)))
        for i, seed in enumerate(seeds)
    ]
    comparisons_df = compare_with_successors(
        documents(spark, reversed(rows)), "next_text"
    ).where("near_next = near_edited")
    is_near_duplicate = {
        row.doc_id: row.near_next == 1 for row in comparisons_df.collect()
    }
    assert is_near_duplicate == {
        doc_id: i % 2 == 1 for i, (doc_id, _) in enumerate(rows)
    }
