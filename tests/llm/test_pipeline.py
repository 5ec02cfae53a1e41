"""End-to-end pipeline tests on a corpus with injected test cases. All texts, addresses and keys are synthetic."""

import hashlib
import re
from contextlib import ExitStack
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from factorloom.llm import corpus
from factorloom.llm.queries import get_word_encoding
from factorloom.operators.joins import MAX_BROADCAST_ROWS
from factorloom.workspace import materialize
from tests.builders import append_input_file, collect_sorted_tuples
from tests.comparison import count_shuffled_rows
from tests.llm.texts import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_sentences,
)


def write_corpus(
    corpus_dir,
    texts: dict[int, str | None],
    quality_labels: dict[int, int],
    benchmark_items: list[str],
) -> str:
    def build_table(
        key_column: str, value_column: str, values: dict, value_type: pa.DataType
    ) -> pa.Table:
        return pa.table(
            {
                key_column: pa.array(values, pa.int64()),
                value_column: pa.array(values.values(), value_type),
            }
        )

    docs_table = build_table("doc_id", "text", texts, pa.string())
    for name in ("n_chars", *CLASHING_COLUMNS):
        docs_table = docs_table.append_column(name, pa.nulls(len(texts), pa.int64()))
    append_input_file(corpus_dir, "documents", docs_table)
    append_input_file(
        corpus_dir,
        "labels",
        build_table("doc_id", "quality", quality_labels, pa.int32()),
    )
    append_input_file(
        corpus_dir,
        "benchmark",
        build_table("item_id", "text", dict(enumerate(benchmark_items)), pa.string()),
    )
    return str(corpus_dir)


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = {seed: generate_sentences(seed, 10 + seed) for seed in range(40)}
    benchmark_item = generate_sentences(999, 3)
    low_quality_docs = {
        100 + seed: generate_sentences(100 + seed, 10).upper().replace(" ", "!! ")
        for seed in range(20)
    }
    low_quality_docs |= dict.fromkeys(range(90, 100))
    injected_docs = {
        200: clean_docs[5],
        201: f"{clean_docs[30]} One more line.",
        202: f"{generate_sentences(202, 10)} {benchmark_item}",
        203: f"{generate_sentences(203, 20)} Write to jo@mail.example today.",
    }
    quality_labels = dict.fromkeys(range(30), 1) | dict.fromkeys(range(90, 115), 0)
    chunks_df = corpus_pipeline.run(
        spark,
        write_corpus(
            tmp_path,
            clean_docs | low_quality_docs | injected_docs,
            quality_labels,
            [benchmark_item],
        ),
    )

    token_ids_by_doc = {}
    for chunk in chunks_df.orderBy("start").collect():
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    expected = clean_docs | {
        203: injected_docs[203].replace("jo@mail.example", "<EMAIL>")
    }
    tokenizer = Tokenizer.from_file(get_word_encoding().path)
    assert token_ids_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 2] for doc_id, text in expected.items()
    }


def test_stages_handle_edge_cases_with_broadcast_disabled(spark, configure, tmp_path):
    configure({MAX_BROADCAST_ROWS: -1, "spark.sql.autoBroadcastJoinThreshold": -1})
    corpus_dir = write_corpus(tmp_path, {}, {}, ["With two texts"])
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (9, "a@b.example")])
    input_columns, (*cleaning_stages, (_, pack_stage)) = (
        docs_df.columns,
        corpus_pipeline.STAGES,
    )
    for name, stage in cleaning_stages:
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
    expected = sort_rows({*EDGE_CASE_ROWS, (9, "<EMAIL>")} - {(7, "with two texts")})
    assert (
        docs_df.columns == input_columns
        and collect_sorted_tuples(docs_df, "doc_id", "text") == expected
    )
    assert collect_sorted_tuples(
        pack_stage(spark, docs_df, corpus_dir).where("start = 0"), "doc_id"
    ) == [row[:1] for row in expected]


def test_clean_documents_are_not_shuffled_when_broadcast_limit_is_exceeded(
    spark, configure, tmp_path
):
    benchmark_item = generate_sentences(999, 3)
    clean_rows = [(seed, generate_sentences(seed, 4)) for seed in range(400)]
    duplicate_rows = [(1000 + seed, text) for seed, text in clean_rows[:12]]
    contaminated_rows = [
        (2000 + seed, f"{generate_sentences(2000 + seed, 9)} {benchmark_item}")
        for seed in range(12)
    ]
    secrets = {
        3000 + seed: hashlib.sha1(bytes([seed])).hexdigest() for seed in range(24)
    }
    secret_rows = [
        (doc_id, f'{generate_sentences(doc_id, 4)} key = "{secret}"')
        for doc_id, secret in secrets.items()
    ]
    corpus_dir = write_corpus(tmp_path, {}, {}, [benchmark_item])
    docs_df = documents(
        spark, clean_rows + duplicate_rows + contaminated_rows + secret_rows
    )
    configure({MAX_BROADCAST_ROWS: 10, "spark.sql.autoBroadcastJoinThreshold": -1})
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        configure({"spark.sql.adaptive.enabled": True})
        result_df = stage(spark, docs_df, corpus_dir)
        configure({"spark.sql.adaptive.enabled": False})
        assert (
            len(result_df.collect()) > 400
            and 12 <= count_shuffled_rows(result_df) < 100
        ), name
        docs_df = materialize(result_df, name)
    redacted_rows = [
        (doc_id, text.replace(secrets[doc_id], "<SECRET>"))
        for doc_id, text in secret_rows
    ]
    assert (
        collect_sorted_tuples(docs_df, "doc_id", "text") == clean_rows + redacted_rows
    )


def test_overlapping_contexts_restore_session_conf(spark):
    def get_conf_values() -> list[str]:
        return [spark.conf.get(key) for key in corpus.LOW_FOOTPRINT_CONF]

    original_values = get_conf_values()
    first_stack = ExitStack()
    second_stack = ExitStack()
    for stack in (first_stack, second_stack):
        stack.enter_context(corpus.lean_settings(spark))
    first_stack.close()
    assert get_conf_values() != original_values
    second_stack.close()
    assert get_conf_values() == original_values


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_handles_empty_corpus_and_empty_texts(spark, tmp_path, texts):
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path, texts, {}, [])
    ).count() == len(texts)


def test_readme_examples_run(spark, tiny_market):
    readme = (Path(__file__).parents[2] / "README.md").read_text(encoding="utf-8")
    namespace = {"spark": spark, "corpus": tiny_market}
    for example in re.findall(
        r"```python\n(.*?)```", readme.partition("## Text corpora")[2], re.DOTALL
    ):
        exec(example, namespace)
    assert namespace["sequences"].where("length(ids) = 4 * 4096").count() > 20
    assert not any(
        namespace[name].isEmpty() for name in ("neighbours", "triples", "faults")
    )
