"""Tests for PII detection and redaction, checked against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
from pytest import approx

from factorloom.llm import queries
from factorloom.llm.personal_data import (
    BootstrapConfig,
    discover_identifiers,
    find_mentions,
    find_personal_data,
    redact_personal_data,
)
from factorloom.operators.frames import create_small_dataframe
from tests.builders import column, collect_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    get_physical_plan,
    generate_words,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def plain(spans) -> list[tuple]:
    return [(span.kind, span.start, span.end) for span in spans]


def test_base_spans_match_reference_regexes(spark):
    fragments = [
        "a@b.c",
        "_d@e.f",
        "10.0.0.1",
        "256",
        "007",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
        *"+@.- 09é🙂\n",
    ]
    rng = random.Random(0)
    rows = [
        (100 + i, "".join(rng.choices(fragments, k=rng.randint(1, 14))))
        for i in range(1500)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (9, "1 " * 50_000),
        (10, "a@b" + ".c" * 50_000),
        (11, "🙂 x@y.example 1.2.3.4, " * 3000),
    ]
    result_df = find_personal_data(documents(spark, rows))
    result_rows = result_df.collect()
    expected = sort_rows((doc_id, reference_spans(text)) for doc_id, text in rows)
    assert (
        sort_rows((row.doc_id, plain(row.base_spans)) for row in result_rows)
        == expected
    )
    assert all(set(row.base_spans) <= set(row.spans) for row in result_rows)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_query_returns_counts_and_digest_of_base_spans(spark, small_market):
    expected = []
    for row in pq.read_table(Path(small_market, "documents.parquet")).to_pylist():
        spans = reference_spans(row["text"])
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                row["doc_id"],
                *[sum(span[0] == kind for span in spans) for kind in RULES],
                digest,
            )
        )
    assert collect_sorted_tuples(
        queries.personal_data_spans(spark, small_market).drop("spans")
    ) == sorted(expected)


def make_chained_context_docs() -> list[tuple]:
    """Build documents where confidence propagates from seed phone numbers to 'dial _', then via its other numbers to 'fax _'.

    The generic pattern 'the _' precedes values of any kind.
    """
    texts = [f"dial +1 555 010 00{i:02d}" for i in range(40)]
    texts += [f"{verb} 555-01{i:02d}" for i in range(12) for verb in ("dial", "fax")]
    texts += [
        f"the {value}"
        for i in range(9)
        for value in (f"10.0.0.{i}", f"u{i}@mail.example")
    ]
    texts += [
        "fax 555-0199",
        "it was 555-0199",
        "the 1999-2004",
        *["order 10.1.1.1"] * 30,
        "order 77-12345",
    ]
    return [
        (doc_id, f"{generate_words(doc_id, 1)[0]} {text}")
        for doc_id, text in enumerate(texts)
    ]


def test_confidence_propagates_through_graph_but_not_via_common_words_or_duplicates(
    spark,
):
    rows = make_chained_context_docs()
    docs_df = documents(spark, rows)
    config = BootstrapConfig()
    first_iteration = discover_identifiers(
        find_mentions(docs_df), settings=BootstrapConfig(iterations=1)
    )
    assert collect_sorted_tuples(first_iteration.patterns) == [
        ("dial _", "phone", round(40 / 53, 9), 40)
    ]
    assert collect_sorted_tuples(first_iteration.instances, "instance") == [
        (f"555-01{i:02d}",) for i in range(12)
    ]

    discovered = {
        rows[row.doc_id][1].partition(" ")[2]: (
            span.kind,
            rows[row.doc_id][1][span.start : span.end],
        )
        for row in find_personal_data(docs_df, settings=config).collect()
        for span in set(row.spans) - set(row.base_spans)
    }
    assert (
        discovered["fax 555-0199"]
        == discovered["it was 555-0199"]
        == ("phone", "555-0199")
        and len(discovered) == 26
    )


def test_context_with_mixed_pii_kinds_detects_generic_identifiers(spark):
    values = [
        value for i in range(15) for value in (f"10.0.0.{i}", f"u{i}@mail.example")
    ]
    texts = [
        *(f"sender {value}" for value in values),
        "sender jo_1987",
        "volume 1999-2004",
    ]
    result_rows = (
        find_personal_data(documents(spark, enumerate(texts)))
        .where("doc_id >= 30")
        .orderBy("doc_id")
        .collect()
    )
    assert [plain(row.spans) for row in result_rows] == [[("identifier", 7, 14)], []]


def test_custom_seeds_bootstrap_a_new_kind(spark):
    docs_df = documents(
        spark, [(i, f"Patient no. PX-{1000 + i} left") for i in range(8)]
    )
    seed_rows = [(f"PX-{1000 + i}", "patient") for i in range(6)]
    seeds_df = create_small_dataframe(spark, seed_rows, "instance string, kind string")
    assert {row.text for row in redact_personal_data(docs_df, seeds_df).collect()} == {
        "Patient no. <PATIENT> left"
    }


def test_detects_short_and_long_identifiers_and_secrets_by_context(spark):
    long_word = "schl" + "ü" * 200 + "ssel"
    keys = [hashlib.sha1(bytes([i])).hexdigest() for i in range(21)]
    redactions = {f"pin: {1990 + i}": "pin: <PIN>" for i in range(8)}
    redactions |= {
        f'{long_word} = "{key}"': f'{long_word} = "<SECRET>"'
        for key in [*keys[1:], "hunter2", "9" * 400]
    }
    unchanged = [f"commit {keys[0]}", "born in 1997", f'{long_word[1:]} = "hunter3"']
    expected_by_input = (
        redactions
        | {"so 1990 it is": "so <PIN> it is"}
        | dict(zip(unchanged, unchanged, strict=True))
    )
    seeds_df = create_small_dataframe(
        spark,
        [(str(1990 + i), "pin") for i in range(6)],
        "instance string, kind string",
    )
    redacted_df = redact_personal_data(
        documents(spark, enumerate(expected_by_input)), seeds_df
    )
    assert column(redacted_df, "text", "doc_id") == list(expected_by_input.values())


def test_confidence_scores_match_reference_implementation(spark):
    mentions_df = find_mentions(documents(spark, make_chained_context_docs()))
    config = BootstrapConfig(iterations=2)
    instances_by_pattern, seeds, discovered = defaultdict(set), {}, {}
    for mention in mentions_df.collect():
        seeds |= {mention.instance: (mention.seed_kind, 1)} if mention.seed_kind else {}
        for pattern in mention.patterns:
            instances_by_pattern[pattern].add(mention.instance)
    for _ in range(config.iterations):
        scored_instances, error_probs = discovered | seeds, defaultdict(lambda: 1)
        for instances, kind in product(instances_by_pattern.values(), RULES):
            support_scores = [
                score
                for name, (instance_kind, score) in scored_instances.items()
                if name in instances and instance_kind == kind
            ]
            confidence = sum(support_scores) / (len(instances) + 1)
            if (
                confidence >= config.min_confidence
                and len(support_scores) >= config.min_support
            ):
                for instance in instances - seeds.keys():
                    error_probs[instance, kind] *= 1 - confidence
        discovered = {
            instance: (kind, config.decay * (1 - error_prob))
            for (instance, kind), error_prob in error_probs.items()
        }
    expected = [
        (instance, kind, approx(score))
        for instance, (kind, score) in sorted(discovered.items())
    ]
    assert (
        collect_sorted_tuples(
            discover_identifiers(mentions_df, settings=config).instances
        )
        == expected
        and len(expected) == 13
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_rows(spark):
    gaps = ["é🙂\n" * count for count in (0, 166, 1, 171, 500, 2, 200_000, 3)]
    redactions = {
        "🙂 a@b.example and 10.0.0.1": "🙂 <EMAIL> and <IP>",
        "10.0.0.1@mail.example, +4111 1111 1117!": "<EMAIL>, <PHONE>!",
        "10.0.0.1 4111111111111111": "<IP> <CARD>",
        " a@b.example ".join(gaps): " <EMAIL> ".join(gaps),
    }
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, *((7, text) for text in redactions)]
    ).selectExpr("*", "-1L AS n_chars")
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        *((*row, -1) for row in EDGE_CASE_ROWS),
        *((7, text, len(text)) for text in redactions.values()),
    ]
    assert collect_sorted_tuples(redacted_df, "doc_id", "text", "n_chars") == sort_rows(
        expected
    )
    assert redact_personal_data(docs_df.limit(0)).isEmpty()
