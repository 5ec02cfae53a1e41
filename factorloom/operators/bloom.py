"""A Bloom filter stored as a small table, used to rule out most non-matching rows of a join without shuffling them.

This is a *blocked* Bloom filter (Putze, Sanders and Singler, *Cache-, Hash- and Space-Efficient Bloom Filters*,
2007). A key hashes to one block and sets one bit in each of its words. Each block is a row, so the filter is built
with an ordinary ``bit_or`` aggregate and probed with one broadcast join, both in generated code. The filter uses
two bytes per key, compared with dozens for broadcasting the keys themselves.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.operators.frames import aggregate, common_hash_sql, require_positive
from factorloom.workspace import materialize

_WORD_MASKS = {
    f"_word_{word}": f"shiftleft(1L, int(shiftright(_hash, {6 * word}) & 63))"
    for word in range(6)
}
BLOCK_BYTES = 8 * (len(_WORD_MASKS) + 2)

# The false positive rate is about 1 in 500 at the target load, and about 2 in 5 at the maximum load.
_KEYS_PER_BLOCK, _MOST_KEYS_PER_BLOCK = 24, 128


class BloomSplit(NamedTuple):
    """Rows split into possible matches (``candidates``) and definite non-matches (``strangers``)."""

    candidates: DataFrame
    strangers: DataFrame


def estimate_num_blocks(num_keys: int, max_blocks: int) -> int | None:
    """Return the block count for ``num_keys`` keys, or None if even ``max_blocks`` would filter out too few rows."""
    num_blocks = min(max(math.ceil(num_keys / _KEYS_PER_BLOCK), 1), max_blocks)
    return (
        num_blocks
        if num_blocks > 0 and num_keys <= num_blocks * _MOST_KEYS_PER_BLOCK
        else None
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], num_blocks: int
) -> BloomSplit:
    """Split ``df`` using a Bloom filter built from ``keys_df``.

    The filter has at most ``num_blocks`` rows, and is materialized eagerly and broadcast. Each side of the split
    recomputes ``df``, so it must be deterministic.
    """
    require_positive(blocks=num_blocks)
    hash_expr = common_hash_sql(df, keys_df, on)

    def add_hash_columns(table: DataFrame) -> DataFrame:
        return table.selectExpr("*", f"{hash_expr} AS _hash").selectExpr(
            "*", f"pmod(xxhash64(_hash), {num_blocks}) _block"
        )

    bloom_filter = aggregate(
        add_hash_columns(keys_df),
        ["_block"],
        *(f"bit_or({mask}) AS {word}" for word, mask in _WORD_MASKS.items()),
    )
    probed = add_hash_columns(df).join(
        F.broadcast(materialize(bloom_filter, "bloom-filter")), "_block", "left"
    )
    might_contain = " AND ".join(
        f"({word} & {mask}) <> 0" for word, mask in _WORD_MASKS.items()
    )
    splits = (
        probed.where(condition)
        for condition in (might_contain, f"({might_contain}) IS NOT TRUE")
    )
    return BloomSplit(
        *(split.drop("_hash", "_block", *_WORD_MASKS) for split in splits)
    )
