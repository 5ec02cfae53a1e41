"""Audit and repair the structure of conversations stored as rows of ``conv_id``, ``turn``, ``role``, ``text``.

1. Each turn is reduced to its role and first fault before any shuffle, and each conversation to a signature.
2. The distinct signatures are reversed, range-partitioned and sorted, so those with a common suffix share one
   :class:`~factorloom.llm.repair_automaton.SuffixGraph`. Only the path at a partition boundary is solved twice.
3. The edit scripts are joined back to the turns, whose texts are shuffled once to apply the edits.

Conversations are processed in *parts*, each a range of turn numbers, so a very long conversation is distributed
across many tasks. Only a few bytes per turn are aggregated per conversation, about the size of its audit.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from factorloom.llm.expressions import let, cumulative_sum
from factorloom.llm.repair_automaton import (
    DEFAULT_COSTS,
    MUST_GO,
    OTHER_ROLE,
    PART_SEPARATOR,
    EditCosts,
    SuffixGraph,
)
from factorloom.operators.frames import aggregate, require_columns, require_positive
from factorloom.operators.joins import broadcast_or_salted_join
from factorloom.workspace import materialize

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")
TURNS_PER_PART = 1024
_PART_KEY = ["conv_id", "part"]
_TURN_WINDOW = "PARTITION BY conv_id, part ORDER BY turn, role, opening, digest"
_PREFIX_LENGTH = 32
_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_BATCH_ROWS = 10_000


def _placed(turns: DataFrame, part_turns: int) -> DataFrame:
    normalized_df = turns.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    return normalized_df.where("conv_id IS NOT NULL").selectExpr(
        "*",
        f"coalesce(turn DIV {part_turns}, {-(2**63)}L) AS part",
        f"left(text, {_PREFIX_LENGTH}) AS opening",
        "xxhash64(role, text) AS digest",
    )


def _flag_faults(turns: DataFrame) -> DataFrame:
    """Return each turn's first ``fault`` and its row number within its part (``place``), without the text."""
    multipart_ids = (
        aggregate(turns, ["conv_id"], "min(part) < max(part) AS several")
        .where("several")
        .select("conv_id")
    )
    multipart_turns = broadcast_or_salted_join(
        turns,
        materialize(multipart_ids, "long"),
        ["conv_id"],
        "left_semi",
        spread_by=["turn"],
    )
    digest_ranges = aggregate(
        multipart_turns,
        ["conv_id", "digest"],
        "min(part) AS first_part",
        "max(part) AS last_part",
    )
    cross_part_digests = materialize(
        digest_ranges.where("first_part < last_part").drop("last_part"), "recurring"
    )

    text_checks = (
        f"NOT text RLIKE r'[^{_WHITESPACE_CHARS}]' AS blank",
        rf"NOT text RLIKE r'[.!?][{_WHITESPACE_CHARS}]*+\z' AS truncated",
    )
    flagged_df = turns.selectExpr("* EXCEPT (text)", *text_checks)
    joined_df = broadcast_or_salted_join(
        flagged_df,
        cross_part_digests,
        ["conv_id", "digest"],
        "left",
        spread_by=["turn"],
    ).repartition(*_PART_KEY)
    duplicate_expr = "row_number() OVER (PARTITION BY conv_id, part, digest ORDER BY turn) > 1 OR (part > first_part) IS TRUE"
    return joined_df.selectExpr("*", f"{duplicate_expr} AS duplicate").selectExpr(
        *_PART_KEY,
        "turn",
        f"if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '{OTHER_ROLE}') AS initial",
        f"CASE {' '.join(f'WHEN {fault} THEN {fault!r}' for fault in FAULT_TYPES)} END AS fault",
        f"row_number() OVER ({_TURN_WINDOW}, duplicate) AS place",
        f"NOT turn <=> lag(turn) OVER ({_TURN_WINDOW}, duplicate) AS is_new_turn",
    )


def _build_signatures(flagged_turns: DataFrame) -> DataFrame:
    """Aggregate turns into one row per conversation with its fault counts, ``parts`` and ``signature``."""
    symbol_expr = f"CASE WHEN fault IS NULL THEN initial WHEN fault = 'truncated' THEN upper(initial) ELSE '{MUST_GO}' END"
    parts_df = aggregate(
        flagged_turns,
        _PART_KEY,
        f"sort_array(collect_list(struct(place, {symbol_expr} AS symbol, initial))) AS letters",
        *(
            "min(turn) AS first",
            "max(turn) AS last",
            "count_if(is_new_turn) AS numbered",
        ),
        *(f"count_if(fault = '{fault}') AS {fault}" for fault in FAULT_TYPES),
    )
    part_struct_expr = "struct(part, array_join(letters.symbol, '') AS symbols, array_join(letters.initial, '') AS initials)"
    conversations_df = aggregate(
        parts_df,
        ["conv_id"],
        f"sort_array(collect_list({part_struct_expr})) AS parts",
        "try_cast(coalesce(cast(max(last) AS decimal(20)) - min(first) + 1 - sum(numbered), 0) AS bigint) AS gaps",
        *(f"sum({fault}) AS {fault}" for fault in FAULT_TYPES),
    )
    illegal_count_expr = let(
        "length(roles) - 1L - regexp_count(roles, '(?=su|ua|au)')",
        roles="array_join(parts.initials, '')",
    )
    signature_expr = f"array_join(parts.symbols, '{PART_SEPARATOR}') AS signature"
    return conversations_df.selectExpr(
        "conv_id",
        "gaps",
        *FAULT_TYPES,
        f"{illegal_count_expr} AS illegal",
        "parts.part AS parts",
        signature_expr,
    )


def solve_signatures(
    signatures: DataFrame, costs: EditCosts = DEFAULT_COSTS
) -> DataFrame:
    """Return each distinct ``signature`` with the ``cost`` and ``edits`` of its minimum-cost repair."""

    def solve_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = SuffixGraph(costs)
        for batch in filter(len, batches):
            repair_costs, edits = zip(
                *map(graph.repair, batch["signature"].to_pylist()), strict=True
            )
            yield pa.record_batch(
                {"signature": batch["signature"], "cost": repair_costs, "edits": edits}
            )

    reversed_df = (
        signatures.select("signature")
        .distinct()
        .selectExpr("reverse(signature) AS backwards")
    )
    sorted_df = reversed_df.repartitionByRange("backwards").sortWithinPartitions(
        "backwards"
    )
    suffix_sorted_signatures = sorted_df.selectExpr("reverse(backwards) AS signature")
    return suffix_sorted_signatures.mapInArrow(
        solve_partition, "signature string, cost long, edits string"
    )


@dataclass(frozen=True)
class RepairResult:
    """The result of :func:`repair_conversations`. Audits are materialized; edits are applied lazily on read."""

    _placed: DataFrame
    _audits: DataFrame

    def report(self) -> DataFrame:
        """Return one row per conversation, with the :data:`COUNT_COLUMNS` and the ``audit``.

        ``gaps`` counts the missing turn numbers between the minimum and maximum, and is null on 64-bit overflow.
        ``illegal`` counts role transitions other than system to user, user to assistant, or assistant to user.
        ``audit`` is the edit script, with one initial per edit in order: Keep, Rerole, Delete or Insert.
        """
        return self._audits.selectExpr(
            "conv_id", *COUNT_COLUMNS, f"replace(edits, '{PART_SEPARATOR}') AS audit"
        )

    def turns(self) -> DataFrame:
        """Return the repaired rows: ``conv_id``, zero-based ``turn``, ``role``, ``text``, ``edit`` and ``source_turn``."""
        return self._edited().drop("part", "n_turns")

    def _edited(self) -> DataFrame:
        part_sizes_expr = "transform(scripts, script -> length(replace(script, 'D')))"
        scripts_df = self._audits.selectExpr(
            "conv_id", "parts", f"split(edits, '[{PART_SEPARATOR}]') AS scripts"
        )
        part_scripts_df = scripts_df.selectExpr(
            "*", f"{cumulative_sum(part_sizes_expr)} AS ends"
        ).selectExpr(
            "conv_id",
            "element_at(ends, -1) AS n_turns",
            "inline(arrays_zip(parts, scripts, ends)) AS (part, script, end)",
        )
        # A step lists an input turn's output rows: inserts before it, the turn unless deleted, and any trailing inserts.
        steps_expr = let(
            "transform(left_by, (edits, at) -> struct(edits AS edits, end - element_at(ends, -1) + ends[at] AS end))",
            left_by=r"transform(regexp_extract_all(script, r'I*[DKR](?:I+\z)?', 0), step -> replace(step, 'D'))",
            ends=cumulative_sum("transform(left_by, edits -> length(edits))"),
        )
        part_steps_df = part_scripts_df.selectExpr(
            *_PART_KEY, "n_turns", f"{steps_expr} AS steps"
        )
        numbered_df = self._placed.selectExpr(
            "*", f"row_number() OVER ({_TURN_WINDOW}) AS place"
        ).join(part_steps_df, _PART_KEY)
        turn_steps_df = numbered_df.selectExpr(
            "* EXCEPT (steps)", "element_at(steps, place) AS step"
        )
        exploded_df = turn_steps_df.selectExpr(
            "*", "posexplode(regexp_extract_all(step.edits, '.', 0)) AS (offset, edit)"
        )
        return exploded_df.selectExpr(
            "*", "bigint(step.end - length(step.edits) + offset) AS position"
        ).selectExpr(
            "conv_id",
            "position AS turn",
            "if(edit = 'K', role, if((n_turns - position) % 2 = 1, 'assistant', 'user')) AS role",
            "if(edit = 'I', '', text) AS text",
            "edit",
            "if(edit = 'I', NULL, turn) AS source_turn",
            "part",
            "n_turns",
        )

    def digests(self) -> DataFrame:
        """Return the ``repaired_sha256`` of the 'role:text' lines of each conversation that is non-empty after repair.

        Most conversations are hashed in the partition where they were edited. SHA-256 is sequential, so the
        pages of a long conversation are shuffled once more and hashed incrementally in order.
        """
        pages = aggregate(
            self._edited().selectExpr("*", f"turn DIV {TURNS_PER_PART} AS page"),
            [*_PART_KEY, "page"],
            r"array_join(sort_array(collect_list(struct(turn, concat(role, ':', text) AS line))).line, '\n') AS lines",
            "count(*) = max(n_turns) AS is_whole",
        )
        hashed_df = pages.selectExpr(
            *_PART_KEY,
            "page",
            "is_whole",
            "if(is_whole, sha2(lines, 256), lines) AS value",
        )
        schema = hashed_df.selectExpr(
            "conv_id", "value AS repaired_sha256"
        ).schema.toNullable()
        arrow_schema = to_arrow_schema(schema)

        def hash_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for row in zip(*batch.to_pydict().values(), strict=True)
            )
            digests = (
                (conv_id, _sha256(conv_pages))
                for conv_id, conv_pages in groupby(rows, itemgetter(0))
            )
            while chunk := list(islice(digests, _BATCH_ROWS)):
                yield pa.record_batch(
                    list(zip(*chunk, strict=True)), schema=arrow_schema
                )

        sorted_df = hashed_df.repartition("conv_id").sortWithinPartitions(
            *_PART_KEY, "page"
        )
        return sorted_df.selectExpr("conv_id", "is_whole", "binary(value)").mapInArrow(
            hash_pages, schema
        )

    def summary(self, conversations: DataFrame) -> DataFrame:
        """Return the :meth:`report` and digest per ``conv_id``. Conversations without turns count as valid and empty."""
        expected_ids = conversations.select("conv_id").dropna()
        combined_df = (
            self.report()
            .unionByName(self.digests(), True)
            .unionByName(expected_ids, True)
        )
        return aggregate(
            combined_df,
            ["conv_id"],
            *(
                f"if(count(audit) = 0, 0, max({name})) AS {name}"
                for name in COUNT_COLUMNS
            ),
            "coalesce(max(audit), '') AS audit",
            "coalesce(max(repaired_sha256), sha2('', 256)) AS repaired_sha256",
        )


def _sha256(pages: Iterator[tuple]) -> str:
    _, is_whole, value = next(pages)
    if is_whole:
        return value.decode()
    digest = hashlib.sha256(value)
    for *_, lines in pages:
        digest.update(b"\n" + lines)
    return digest.hexdigest()


def repair_conversations(
    turns: DataFrame, costs: EditCosts = DEFAULT_COSTS, part_turns: int = TURNS_PER_PART
) -> RepairResult:
    """Find each conversation's faults and the minimum-cost edits that make it valid. Ties go to the smallest audit string.

    Only a turn's first fault is counted. A turn is *blank* if it contains only ASCII whitespace, a *duplicate* if
    an earlier turn has the same role and text (compared by 64-bit hash), and *truncated* unless its last
    non-whitespace character is '.', '!' or '?'. Blank and duplicate turns must be deleted. Any other turn may be
    kept, deleted, or reassigned to the user or assistant, and empty turns may be inserted for those two roles.
    Roles are identified by their first letter.

    Turns are ordered by number, nulls first. Ties are broken by role, then by the first 32 characters of the
    text, then by the hash, so extra copies of a row are flagged as duplicates. A null role or text is treated as
    empty, texts are checked in full regardless of length, and rows with a null ``conv_id`` are dropped. Empty
    input produces empty results, and extra columns are ignored.
    """
    require_positive(part_turns=part_turns)
    require_columns(
        turns, ("conv_id", "turn", "role", "text"), "repairing conversations"
    )
    prepared_turns = _placed(turns, part_turns)
    signatures = materialize(
        _build_signatures(_flag_faults(prepared_turns)), "signatures"
    )
    repairs = materialize(solve_signatures(signatures, costs), "repairs")
    return RepairResult(
        prepared_turns,
        broadcast_or_salted_join(
            signatures, repairs, ["signature"], "left", spread_by=["conv_id"]
        ),
    )
