"""A positional inverted index over a corpus, for exact and proximity (slop) phrase search.

The index is partitioned by document, as in a search engine. A *segment* covers a few megabytes of whole
documents and has one row per term, holding the term's posting list. The segment size therefore bounds every
posting list, however frequent the term, and building the index needs no shuffle. The row with a null term
is the segment's directory: its documents and their start positions.

Within a segment, the posting list of a phrase's rarest term gives the candidate start positions. These are
intersected with the other terms' lists, shortest first, after subtracting each term's offset in the phrase.
If the dictionary-encoded phrases are small enough, they are broadcast to all segments and each list is read
once. Otherwise they are hash-partitioned into blocks and shuffled only to the segments that contain their
rarest term, and each block receives only the posting lists of its own terms.

A term is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A-Z are lowercased.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from factorloom.llm.batches import (
    NON_ALPHANUMERIC,
    WorkerSingleton,
    to_byte_buffer,
    from_byte_buffer,
    sizes_to_offsets,
    offsets_to_parent_indices,
    slices,
    split_words,
    split_ranges_by_size,
)
from factorloom.llm.corpus import TEXT_KEY, select_texts
from factorloom.operators.frames import (
    aggregate,
    observe_metrics,
    require_columns,
    require_positive,
)
from factorloom.operators.joins import (
    fits_broadcast,
    salted_join,
    broadcast_or_salted_join,
)
from factorloom.workspace import materialize

SEGMENT_BYTES = 8 << 20
PHRASES_PER_TASK = 200_000
_CANDIDATE_BATCH_SIZE = 1 << 20
_PARQUET_OPTIONS = {
    "parquet.enable.dictionary#positions": False,
    "parquet.block.size": 32 << 20,
}
_POSTINGS_SCHEMA = "segment long, term string, frequency long, positions binary, doc_ids array<long>, text_keys array<long>"
_LIST_COLUMNS = ("segment", "term", "positions", "doc_ids")
_MATCH_SCHEMA = pa.schema(
    {"segment": pa.int64(), "place": pa.int32()}
    | dict.fromkeys(("doc_id", "phrase_id", "start", "end"), pa.int64())
)
_MATCH_SPARK_SCHEMA = from_arrow_schema(_MATCH_SCHEMA)


def extract_terms(text: str) -> str:
    """Build SQL that tokenizes a text expression the same way as the index. Null yields an empty array."""
    lowercased = f"translate(coalesce(string({text}), ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    return rf"regexp_extract_all({lowercased}, r'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+', 0)"


def _build_postings(
    docs: pa.RecordBatch, segment: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    words = split_words(pc.ascii_lower(docs["text"]), NON_ALPHANUMERIC)
    doc_starts = words.offsets.astype("<u4").tobytes()
    directory = (
        segment,
        None,
        len(words.codes),
        doc_starts,
        docs["doc_id"].to_pylist(),
        docs["text_key"].to_pylist(),
    )
    yield pa.record_batch([[value] for value in directory], schema=schema)

    sorted_postings = np.sort(
        words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
    )
    frequencies = np.bincount(words.codes)
    positions = from_byte_buffer(
        sorted_postings.astype("<u4"), 4 * sizes_to_offsets(frequencies), pa.binary()
    )
    nulls = pa.nulls(len(frequencies), schema.field("doc_ids").type)
    columns = [
        np.full(len(frequencies), segment),
        words.distinct,
        frequencies,
        positions,
        nulls,
        nulls,
    ]
    yield pa.record_batch(columns, schema=schema)


def build_index(
    docs: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES
) -> "PhraseIndex":
    """Index every row, including duplicates and null ids, into a new folder. A null text has no terms."""
    require_positive(segment_bytes=segment_bytes)
    schema = to_arrow_schema(StructType.fromDDL(_POSTINGS_SCHEMA))

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, batch in enumerate(
            slices(batches, limit=segment_bytes), TaskContext.get().partitionId() << 32
        ):
            yield from _build_postings(batch, segment, schema)

    postings = (
        select_texts(docs)
        .selectExpr("*", f"{TEXT_KEY} AS text_key")
        .mapInArrow(index_partition, _POSTINGS_SCHEMA)
    )
    postings.write.options(**_PARQUET_OPTIONS).parquet(folder)
    return PhraseIndex(docs.sparkSession, folder)


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted, reusable phrase index. ``segment`` and ``place`` together identify an indexed row."""

    spark: SparkSession
    folder: str

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(_POSTINGS_SCHEMA).parquet(self.folder)

    def documents(self) -> DataFrame:
        """Return ``segment``, ``place``, ``doc_id``, ``text_key`` and ``n_words`` for every indexed row."""

        def decode_start(doc_index: str) -> str:
            byte_exprs = ", ".join(
                f"substr(positions, 4 * ({doc_index}) + {byte}, 1)"
                for byte in (4, 3, 2, 1)
            )
            return f"bigint(conv(hex(concat({byte_exprs})), 16, 10))"

        docs = (
            self._rows()
            .where("term IS NULL")
            .selectExpr("*", "posexplode(doc_ids) AS (place, doc_id)")
        )
        n_words = f"{decode_start('place + 1')} - {decode_start('place')} AS n_words"
        return docs.selectExpr(
            "segment", "place", "doc_id", "text_keys[place] AS text_key", n_words
        )

    def search(
        self,
        phrases: DataFrame,
        slop: int = 0,
        phrases_per_task: int = PHRASES_PER_TASK,
    ) -> DataFrame:
        """Return each match of a ``phrase_id``'s ``terms``, with word offsets ``start`` and ``end`` (exclusive).

        The terms must appear in order, with at most ``slop`` other words between the first and the last. Each
        distinct pair of offsets is returned once. Phrases with no terms or with a null term never match.
        """
        require_columns(phrases, ("phrase_id", "terms"), "searching phrases")
        if slop < 0:
            raise ValueError(f"slop must not be negative, not {slop}")
        valid_phrases = phrases.where(
            "size(terms) > 0 AND forall(terms, term -> term IS NOT NULL)"
        )
        valid_phrases = valid_phrases.selectExpr(
            "bigint(phrase_id) AS phrase_id", "terms"
        )
        phrase_terms = valid_phrases.selectExpr(
            "*", "posexplode(terms) AS (offset, term)"
        )
        # Phrases are broadcast dictionary-encoded but collected as strings, which may take up to 3x the broadcast limit.
        encoded_size = "4 * uses + 12 * heads + octet_length(term)"
        raw_size = "uses * (4 + octet_length(term))"
        term_counts, observation = observe_metrics(
            aggregate(
                phrase_terms,
                ["term"],
                "count(*) AS uses",
                "count_if(offset = 0) AS heads",
            ),
            "coalesce(sum(heads), 0) AS rows",
            f"greatest(sum({encoded_size}), sum({raw_size}) DIV 3, 0) AS size",
        )
        terms = materialize(term_counts.select("term"), "terms")
        postings = broadcast_or_salted_join(
            self._rows(), terms, ["term"], "left_semi", spread_by=["segment"]
        )
        if fits_broadcast(valid_phrases, **observation.get):
            return self._search_everywhere(postings, valid_phrases, slop)
        return self._search_in_blocks(
            postings,
            phrase_terms,
            slop,
            max(math.ceil(observation.get["rows"] / phrases_per_task), 1),
        )

    def _search_everywhere(
        self, postings: DataFrame, phrases: DataFrame, slop: int
    ) -> DataFrame:
        broadcast_phrases = WorkerSingleton(
            self.spark, _Phrases, *_Phrases.of(phrases.toArrow())
        )
        index_rows = postings.unionByName(self._rows().where("term IS NULL")).select(
            *_LIST_COLUMNS
        )
        return index_rows.groupBy("segment").applyInArrow(
            lambda segment: _find_phrase_matches(
                segment, broadcast_phrases.get(), slop
            ),
            _MATCH_SPARK_SCHEMA,
        )

    def _search_in_blocks(
        self, postings: DataFrame, phrase_terms: DataFrame, slop: int, num_blocks: int
    ) -> DataFrame:
        phrase_terms = phrase_terms.selectExpr(
            "*", f"pmod(hash(phrase_id), {num_blocks}) AS block"
        )
        term_frequencies = aggregate(postings, ["term"], "sum(frequency) AS total")
        with_frequencies = salted_join(
            phrase_terms, term_frequencies, ["term"], "left", spread_by=["phrase_id"]
        )
        rarest_term = "min(struct(coalesce(total, 0) AS total, term)).term AS term"
        anchors = aggregate(
            with_frequencies, ["phrase_id", "block", "terms"], rarest_term
        )
        candidates = salted_join(
            postings.select("segment", "term"), anchors, ["term"], spread_by=["segment"]
        )
        routed_phrases = candidates.selectExpr(
            "segment AS visited", "block AS part", "phrase_id", "terms"
        )

        block_postings = salted_join(
            postings,
            phrase_terms.select("term", "block").distinct(),
            ["term"],
            spread_by=["segment"],
        )
        directories = (
            self._rows()
            .where("term IS NULL")
            .selectExpr("*", f"explode(sequence(0, {num_blocks - 1})) AS block")
        )
        index_rows = block_postings.unionByName(directories).select(
            "block", *_LIST_COLUMNS
        )
        cogrouped = index_rows.groupBy("segment", "block").cogroup(
            routed_phrases.groupBy("visited", "part")
        )
        return cogrouped.applyInArrow(
            lambda segment, phrases: _find_phrase_matches(
                segment, _Phrases.of(phrases), slop
            ),
            _MATCH_SPARK_SCHEMA,
        )


class _Phrases(NamedTuple):
    """Dictionary-encoded phrases: ``codes`` holds the flattened terms as indices into ``distinct``."""

    ids: pa.Array
    lengths: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, phrases: pa.Table) -> "_Phrases":
        ids, terms = (phrases[name].combine_chunks() for name in ("phrase_id", "terms"))
        encoded = terms.flatten().dictionary_encode()
        return cls(
            ids,
            terms.value_lengths().to_numpy(),
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )


def _find_phrase_matches(segment: pa.Table, phrases: _Phrases, slop: int) -> pa.Table:
    matches = _Segment(segment).search(phrases, slop)
    return pa.Table.from_batches(
        [pa.record_batch(columns, schema=_MATCH_SCHEMA) for columns in matches],
        _MATCH_SCHEMA,
    )


class _Segment:
    """A segment's posting lists, packed into one sorted array of ``term_id << 32 | position`` for binary search."""

    def __init__(self, rows: pa.Table):
        self._directory = rows.filter(rows["term"].is_null()).to_pylist()[0]
        self._doc_starts = np.frombuffer(self._directory["positions"], "<u4").astype(
            np.int64
        )
        posting_lists = rows.filter(rows["term"].is_valid())
        data, offsets = to_byte_buffer(posting_lists["positions"].combine_chunks())
        self._terms = posting_lists["term"].combine_chunks()
        self._offsets = offsets // 4
        self._postings = np.append(
            offsets_to_parent_indices(self._offsets) << 32 | data.view("<u4"),
            np.iinfo(np.int64).max,
        )

    def search(self, phrases: _Phrases, slop: int) -> Iterator[list]:
        list_sizes = np.diff(self._offsets)
        phrase_starts = sizes_to_offsets(phrases.lengths)[:-1]
        doc_ids = pa.array(self._directory["doc_ids"], pa.int64())
        term_ids = (
            pc.index_in(phrases.distinct, self._terms)
            .fill_null(-1)
            .to_numpy()[phrases.codes]
        )
        has_all_terms = np.minimum.reduceat(term_ids, phrase_starts) >= 0
        for length in np.unique(phrases.lengths[has_all_terms]):
            phrase_indices = np.flatnonzero(has_all_terms & (phrases.lengths == length))
            terms = term_ids[
                phrase_starts[phrase_indices, None] + np.arange(length)
            ].astype(np.int64)
            rarity_order = np.argsort(list_sizes[terms], axis=1, kind="stable")
            candidate_counts = list_sizes[terms].min(axis=1)
            for batch_start, batch_end in split_ranges_by_size(
                candidate_counts, _CANDIDATE_BATCH_SIZE
            ):
                batch = slice(batch_start, batch_end)
                phrase_idx, doc_idx, start, stop = self._match(
                    terms[batch], rarity_order[batch], candidate_counts[batch], slop
                )
                segment = np.full(len(doc_idx), self._directory["segment"])
                phrase_ids = phrases.ids.take(phrase_indices[batch_start + phrase_idx])
                yield [
                    segment,
                    doc_idx.astype(np.int32),
                    doc_ids.take(doc_idx),
                    phrase_ids,
                    start,
                    stop,
                ]

    def _match(
        self,
        terms: np.ndarray,
        rarity_order: np.ndarray,
        candidate_counts: np.ndarray,
        slop: int,
    ) -> tuple:
        offsets = sizes_to_offsets(candidate_counts)
        phrase_idx = offsets_to_parent_indices(offsets)
        anchor_list_starts = self._offsets[
            terms[phrase_idx, rarity_order[phrase_idx, 0]]
        ]
        anchor_pos = (
            self._postings[
                anchor_list_starts + np.arange(len(phrase_idx)) - offsets[phrase_idx]
            ]
            & 0xFFFFFFFF
        )
        for rank in range(1, terms.shape[1]):
            offset = rarity_order[phrase_idx, rank]
            expected_pos = anchor_pos + offset - rarity_order[phrase_idx, 0]
            within_slop = (
                self._at_or_after(terms[phrase_idx, offset], expected_pos - slop)
                <= expected_pos + slop
            )
            phrase_idx = phrase_idx[within_slop]
            anchor_pos = anchor_pos[within_slop]

        # From each occurrence of the first term in range of an anchor, greedily match the remaining terms in order.
        candidate_starts = (anchor_pos - rarity_order[phrase_idx, 0])[
            :, None
        ] - np.arange(slop + 1)
        phrase_idx, first_pos = np.divmod(
            np.unique(
                ((phrase_idx[:, None] << 32) + candidate_starts)[candidate_starts >= 0]
            ),
            2**32,
        )
        is_first_term = self._at_or_after(terms[phrase_idx, 0], first_pos) == first_pos
        phrase_idx, first_pos, last_pos = (
            phrase_idx[is_first_term],
            first_pos[is_first_term],
            first_pos[is_first_term],
        )
        for offset in range(1, terms.shape[1]):
            last_pos = self._at_or_after(terms[phrase_idx, offset], last_pos + 1)

        doc_idx = np.searchsorted(self._doc_starts, first_pos, side="right") - 1
        matches = []
        doc_start = self._doc_starts[doc_idx]
        limit = np.minimum(
            self._doc_starts[doc_idx + 1], first_pos + terms.shape[1] + slop
        )
        for _ in range(slop + 1 if terms.shape[1] > 1 else 1):
            matches.append(
                np.stack(
                    [
                        phrase_idx,
                        doc_idx,
                        first_pos - doc_start,
                        last_pos + 1 - doc_start,
                    ]
                )[:, last_pos < limit]
            )
            last_pos = self._at_or_after(terms[phrase_idx, -1], last_pos + 1)
        return tuple(np.ascontiguousarray(np.concatenate(matches, axis=1)))

    def _at_or_after(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a sentinel past the end of any segment."""
        next_postings = self._postings[
            np.searchsorted(self._postings, (terms << 32) + positions)
        ]
        return np.minimum(next_postings - (terms << 32), 2**31)
