"""Compare each document with the next one in id order, without an unpartitioned window."""

from pyspark.sql import DataFrame

from factorloom.llm.corpus import (
    ID_KEY,
    compute_id_boundaries,
    range_index_expr,
    select_texts,
)
from factorloom.llm.fingerprints import DEFAULT_MINHASH, MinHash, to_hex
from factorloom.operators.frames import aggregate, get_shuffle_partitions


def _assign_overlapping_ranges(texts: DataFrame) -> DataFrame:
    """Range-partition rows by id, copying each range's lowest-id rows to the previous range with ``guest = 1``.

    The first range wraps around to the last. Every row's successor is then in the same partition, and the texts
    are shuffled only once.
    """
    ranges_df = texts.selectExpr(
        "doc_id",
        f"{range_index_expr(compute_id_boundaries(texts, get_shuffle_partitions(texts)))} AS part",
    )
    min_ids = sorted(
        row[1] for row in aggregate(ranges_df, ["part"], f"min({ID_KEY})").collect()
    ) or [0]
    is_range_start = (
        f"array({', '.join(f'{min_id}L' for min_id in min_ids)})[home] = {ID_KEY}"
    )
    return (
        texts.selectExpr("*", f"{range_index_expr(min_ids[1:])} AS home")
        .selectExpr(
            "*", f"explode(if({is_range_start}, array(0, 1), array(0))) AS guest"
        )
        .selectExpr(
            "doc_id", "text", "guest", f"pmod(home - guest, {len(min_ids)}) AS part"
        )
        .repartitionById(len(min_ids), "part")
    )


def compare_with_successors(
    docs: DataFrame, edit_expr: str = "text", minhash: MinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Return each row's ``fingerprint`` and its similarity to the next row and to an edited copy of its text.

    The similarities are ``near_next`` and ``near_edited``. ``edit_expr`` is a SQL expression over ``text``,
    ``n_chars`` and ``next_text``, used to measure how much that edit changes a fingerprint. The last row wraps
    around to the first. Rows with equal ids are ordered by text, null ids sort last, and null text is treated as empty.
    """
    window_clause = "OVER (PARTITION BY part ORDER BY guest, doc_id NULLS LAST, text)"
    paired_df = (
        _assign_overlapping_ranges(select_texts(docs))
        .selectExpr(
            "*", "length(text) AS n_chars", f"{minhash.fingerprint('text')} AS own"
        )
        .selectExpr(
            "*",
            f"lead(text) {window_clause} AS next_text",
            f"lead(own) {window_clause} AS next",
        )
        .where("guest = 0")
    )
    return (
        paired_df.selectExpr("*", f"{edit_expr} AS edited_text")
        .selectExpr("*", f"{minhash.fingerprint('edited_text')} AS edited")
        .selectExpr(
            "doc_id",
            "bigint(n_chars) AS n_chars",
            "sha2(edited_text, 256) AS edited_sha256",
            f"{to_hex('own')} AS fingerprint",
            f"{to_hex('edited')} AS edited_fingerprint",
            f"{minhash.similarity('own', 'edited')} AS near_edited",
            f"{minhash.similarity('own', 'next')} AS near_next",
        )
    )
