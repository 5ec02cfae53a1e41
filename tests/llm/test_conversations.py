"""Tests for conversation repair, compared with a reference search over audit strings. All chat turns are synthetic."""

import hashlib
import random
from itertools import product

import pytest

from factorloom.llm.conversations import repair_conversations
from factorloom.llm.repair_automaton import EditCosts, SuffixGraph
from factorloom.operators.frames import create_small_dataframe
from tests.builders import collect_sorted_tuples
from tests.llm.dialogues import min_cost_repair, reference_summary

# Column names that the operator uses internally, added to inputs to catch name collisions.
CLASHING_COLUMNS = (
    "part",
    "digest",
    "cost",
    "audit",
    "signature",
    "place",
    "edit",
    "blank",
)
SIGNATURES = [
    "".join(symbols)
    for length in range(5)
    for symbols in product("suaoxSUA", repeat=length)
]


def conversations(spark, rows):
    df = create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    return df.selectExpr("*", *[f"'other' AS {name}" for name in CLASHING_COLUMNS])


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(9, 7, 1, 2)]
)
def test_suffix_graph_finds_min_cost_audit_with_lexicographic_tie_break(costs):
    graph, rng = SuffixGraph(costs), random.Random(0)
    for signature in [
        *SIGNATURES,
        *("".join(rng.choices("uauauasoxUAO", k=12)) for _ in range(100)),
    ]:
        faults = [
            "blank" if symbol == "x" else "truncated" if symbol.isupper() else None
            for symbol in signature
        ]
        turns = [
            (symbol.lower(), "", fault)
            for symbol, fault in zip(signature, faults, strict=True)
        ]
        cost, audit = graph.repair("|".join(signature))
        assert (
            graph.repair(signature)
            == (cost, audit.replace("|", ""))
            == min_cost_repair(turns, costs)[:2]
        )


def test_each_distinct_suffix_is_solved_once():
    graph = SuffixGraph()
    signatures = random.Random(1).sample(SIGNATURES, 900)
    for signature in sorted(signatures, key=lambda signature: signature[::-1]):
        graph.repair(signature)
    assert graph.nodes == len(
        {
            signature[start:]
            for signature in signatures
            for start in range(len(signature) + 1)
        }
    )


def make_random_conversations(seed: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    roles = ["user", "assistant"] * 5 + [
        "system",
        "system",
        "tool",
        "User",
        "admin",
        "",
        None,
    ]
    texts = ["Hi.", "Why?", "So! \r\n", "cut of", "é🙂. ", "a\nb.", "", " \t\v", None]
    for conv_id in range(250):
        for i in range(rng.randint(1, 9)):
            turn = rng.choice([i] * 8 + [None, -7, 2, 40])
            rows.append(
                (
                    conv_id,
                    turn,
                    rng.choice(roles),
                    rng.choice([*texts, *[f"Turn {i}."] * 12]),
                )
            )
    return rows + rows[::17]


@pytest.mark.parametrize("part_turns", [2, 1024])
def test_edge_cases_match_reference_with_and_without_chunking(spark, part_turns):
    rows = [
        *make_random_conversations(part_turns),
        (None, 0, "user", "Nobody's."),
        (-1, 0, "user", "word " * 400_000 + "."),
    ]
    turns_df = conversations(spark, rows)
    repair = repair_conversations(turns_df, part_turns=part_turns)
    expected_summaries, expected_turns = reference_summary(rows, [9999])
    assert (
        collect_sorted_tuples(
            repair.summary(turns_df.select("conv_id").union(spark.range(9999, 10_000)))
        )
        == expected_summaries
    )
    assert (
        collect_sorted_tuples(repair.turns(), "conv_id", "turn", "role", "text")
        == expected_turns
    )


def test_repair_matches_hand_computed_edits(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "assistant", "Hello."),
        (3, "user", " "),
        (4, "user", "And then"),
    ]
    turns_df = create_small_dataframe(
        spark, turns, "turn int, role string, text string"
    )
    repair = repair_conversations(turns_df.selectExpr("*", "'c' AS conv_id"))
    assert collect_sorted_tuples(repair.report()) == [("c", 1, 1, 0, 1, 2, 11, "KIKDD")]
    assert collect_sorted_tuples(repair.turns()) == [
        ("c", 0, "system", "Be brief.", "K", 0),
        ("c", 1, "user", "", "I", None),
        ("c", 2, "assistant", "Hello.", "K", 1),
    ]


def test_long_conversation_is_distributed_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    role_expr = "if(id % 2 = 0, 'user', 'assistant')"
    text_expr = "concat(id % 39998, '.')"
    turns_df = spark.range(40_000).selectExpr(
        "1L AS conv_id", "id AS turn", f"{role_expr} AS role", f"{text_expr} AS text"
    )
    repair = repair_conversations(turns_df)
    lines = (f"{'assistant' if turn % 2 else 'user'}:{turn}." for turn in range(39_998))
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert collect_sorted_tuples(repair.summary(turns_df)) == [
        (1, 0, 0, 2, 0, 0, 8, "K" * 39_998 + "DD", digest)
    ]
    partition_counts_df = (
        repair.turns()
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert collect_sorted_tuples(
        partition_counts_df, "sum(count)", "max(count) < 15000"
    ) == [(39_998, True)]


def test_empty_input(spark):
    turns_df = conversations(spark, [])
    repair = repair_conversations(turns_df)
    assert repair.summary(turns_df).isEmpty() and repair.turns().isEmpty()
