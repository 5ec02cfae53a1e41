"""One-permutation MinHash document fingerprints, implemented with built-in SQL expressions.

Each word shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum hash
(Li, Owen and Zhang, *One Permutation Hashing*, 2012). Empty bins are densified from the first non-empty bin
in a per-bin pseudo-random probe order (Shrivastava, *Optimal Densification for Fast and Accurate Minwise
Hashing*, 2017). Only the lowest bits of each bin are stored, and the similarity estimate is
corrected for random collisions (Li and König, *b-Bit Minwise Hashing*, 2010).

Everything is computed per row, with no shuffle and no Python UDFs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from factorloom.llm.corpus import select_texts
from factorloom.llm.expressions import let
from factorloom.operators.frames import require_positive

_DIRECT_PROBES = 12


@dataclass(frozen=True)
class MinHash:
    """Builds fingerprints with ``bins`` values of ``bits`` bits each, over shingles of ``words`` lowercased words.

    A shorter text forms a single shingle, so all null, empty and blank texts have the same fingerprint.
    """

    words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        require_positive(words=self.words, bins=self.bins)
        if self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError(f"bits must be a power of two up to 32, not {self.bits}")
        if self.bins.bit_count() != 1 or self.bins * self.bits < 64:
            raise ValueError(
                f"bins must be a power of two that fills at least 64 bits, not {self.bins}"
            )

    def fingerprint(self, text_expr: str) -> str:
        """Return SQL for the fingerprint of ``text_expr``: the low bits of each bin, packed into an array of longs."""
        bins_per_long = 64 // self.bits
        merge_lambda = f"(packed, value) -> shiftleft(packed, {self.bits}) | (value & {2**self.bits - 1})"
        pack_expr = (
            f"aggregate(slice(dense, head, {bins_per_long}), 0L, {merge_lambda})"
        )
        return let(
            f"transform(sequence(1, {self.bins}, {bins_per_long}), head -> {pack_expr})",
            hashes=f"sort_array({self._shingle_hashes(text_expr)})",
            minima=f"filter(hashes, (value, at) -> at = 0 OR {self._bin('value')} > {self._bin('hashes[at - 1]')})",
            sparse=self._placed_in_bins(),
            dense=f"transform(sequence(0, {self.bins - 1}), bin -> coalesce(get(sparse, bin), {self._borrowed()}))",
        )

    def similarity(self, left: str, right: str) -> str:
        """Return SQL that estimates the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        low_bit_mask = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )
        any_bit_differs = " | ".join(
            f"shiftrightunsigned(mine ^ theirs, {shift})" for shift in range(self.bits)
        )
        mismatches_per_long = f"zip_with({left}, {right}, (mine, theirs) -> bit_count(({any_bit_differs}) & {low_bit_mask}L))"
        mismatches = (
            f"aggregate({mismatches_per_long}, 0, (total, part) -> total + part)"
        )
        expected_random_mismatches = self.bins * (1 - 2**-self.bits)
        return let(
            "if(estimate < 0, 0D, estimate)",
            estimate=f"1 - {mismatches} / {expected_random_mismatches}D",
        )

    def _shingle_hashes(self, text_expr: str) -> str:
        shingle_starts = f"sequence(1, greatest(size(tokens) - {self.words - 1}, 1))"
        return let(
            f"transform({shingle_starts}, head -> shiftrightunsigned(xxhash64(slice(tokens, head, {self.words})), 1))",
            tokens=rf"transform(regexp_extract_all(lower(coalesce({text_expr}, '')), r'\S+', 0), word -> xxhash64(word))",
        )

    def _bin(self, hash_expr: str) -> str:
        return f"int(shiftright({hash_expr}, {64 - self.bins.bit_length()}))"

    def _placed_in_bins(self) -> str:
        """Return SQL for an array of the minimum hashes indexed by bin, with nulls for the empty bins between them."""
        gap_size = (
            f"{self._bin('value')} - if(at = 0, 0, {self._bin('minima[at - 1]')} + 1)"
        )
        return f"flatten(transform(minima, (value, at) -> concat(array_repeat(bigint(null), {gap_size}), array(value))))"

    def _borrowed(self) -> str:
        """Return SQL that densifies an empty bin: try independent probes, then fall back to ranking all bins by hash.

        The value is rehashed with the bin index. Otherwise, all bins that copy it would have correlated collisions.
        """
        probes = [
            f"get(sparse, int(xxhash64(bin, {probe}) & {self.bins - 1}))"
            for probe in range(_DIRECT_PROBES)
        ]
        rank_struct = (
            f"struct(xxhash64(bin, {self._bin('value')}, -1) AS place, value AS value)"
        )
        return f"xxhash64(coalesce({', '.join(probes)}, array_min(transform(minima, value -> {rank_struct})).value), bin)"


DEFAULT_MINHASH = MinHash()


def to_hex(fingerprint: str) -> str:
    """Return SQL that formats a fingerprint as a lowercase hex string."""
    return f"lower(array_join(transform({fingerprint}, packed -> lpad(hex(packed), 16, '0')), ''))"


def fingerprint_documents(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` per row, including duplicates and null ids. Null text counts as empty."""
    return select_texts(docs).selectExpr(
        "doc_id", f"{minhash.fingerprint('text')} AS fingerprint"
    )
