"""Tests for the quality, toxicity and language classifiers, using held-out rows and reference implementations."""

import math
import re
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pytest import approx

from factorloom.llm import queries
from factorloom.llm.corpus import sample_per_class
from factorloom.llm.encoding import vocabulary_path
from factorloom.llm.languages import (
    LanguageModel,
    fit_languages,
    forward,
    forward_in_blocks,
    identify_languages,
)
from factorloom.llm.lattices import PieceVocabulary
from factorloom.llm.quality import (
    drop_low_quality,
    fit_quality,
    score_quality,
    text_statistics,
)
from factorloom.llm.rule_ensembles import fit_rule_ensemble
from factorloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from factorloom.operators.frames import create_small_dataframe
from tests.builders import column, collect_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_sentences,
)


def make_labels_df(spark, label_col: str, rows):
    return create_small_dataframe(spark, rows, f"doc_id long, {label_col} int")


def held_out_rows(
    predictions_df, input_dir: Path, label_table: str, num_folds: int, test_fold: int
) -> pd.DataFrame:
    pdf = predictions_df.toPandas()
    assert len(pdf) == len(
        pd.read_parquet(input_dir / "documents.parquet", columns=["doc_id"])
    )
    assert pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % num_folds == test_fold
        for doc_id in pdf.doc_id
    ]
    assert pdf.score.between(0, 1).all()
    return pdf[pdf.held_out].merge(
        pd.read_parquet(input_dir / f"{label_table}.parquet")
    )


def test_quality_on_held_out_documents(spark, data_dir):
    input_dir = data_dir / "sf0.1"
    pdf = held_out_rows(
        queries.quality_scores(spark, str(input_dir)), input_dir, "labels", 3, 1
    )
    assert (pdf.predicted == pdf.quality).groupby(pdf.quality).mean().min() > 0.97


def test_toxicity_on_held_out_documents(spark, data_dir):
    input_dir = data_dir / "sf0.1"
    pdf = held_out_rows(
        queries.toxicity_scores(spark, str(input_dir)), input_dir, "labels", 5, 0
    )
    assert (
        pdf.query("toxic == 1").predicted.mean() > 0.9
        and pdf.query("toxic == 0").predicted.mean() < 0.01
    )
    assert ((pdf.offending != "") == (pdf.predicted == 1)).all()


def test_language_on_held_out_documents(spark, data_dir):
    input_dir = data_dir / "sf0.01"
    pdf = held_out_rows(
        queries.language_predictions(spark, str(input_dir)),
        input_dir,
        "documents",
        4,
        2,
    )
    assert (pdf.lang == pdf.lang_pred).mean() > 0.98


def test_sampling_caps_each_class_and_ignores_invalid_labels(spark):
    docs_df = documents(spark, [(doc_id, "ten bytes!") for doc_id in range(300)])
    valid_labels = [(doc_id, int(doc_id < 5)) for doc_id in range(299)]
    labels_df = make_labels_df(
        spark, "toxic", [*valid_labels, (None, 1), (299, None), (0, 0)]
    )
    sample = sample_per_class(docs_df, labels_df, "toxic", 20)
    assert sample.class_sizes == {0: 294, 1: 5}
    assert collect_sorted_tuples(sample.rows.groupBy("label").count()) == [
        (0, 20),
        (1, 5),
    ]
    assert collect_sorted_tuples(sample.within_bytes(75).groupBy("label").count()) == [
        (0, 8),
        (1, 5),
    ]


def test_rule_ensemble_is_sparse_and_its_sql_recovers_known_conjunction(spark):
    features = pd.DataFrame(
        np.random.default_rng(1).random((3000, 4)), columns=list("abcd")
    )
    labels = ((features.a > 0.5) & (features.b <= 0.3)).to_numpy().astype(int)
    train_features = {name: features[name].to_numpy()[:2000] for name in features}
    model = fit_rule_ensemble(
        train_features, labels[:2000], np.ones(2000), trees=60, depth=3, penalty=1e-3
    )
    assert 1 <= len(model.weights) <= 15
    top_rule = max(model.weights, key=lambda rule: abs(model.weights[rule]))
    assert {condition.statistic for condition in top_rule} == {"a", "b"}
    test_df = spark.createDataFrame(features[2000:]).selectExpr("struct(*) AS measured")
    scores = (
        test_df.selectExpr(f"{model.probability('measured')} AS score").toPandas().score
    )
    assert ((scores >= 0.5) == labels[2000:]).mean() > 0.99
    rule_masks = [
        features[2000:].eval(
            " and ".join(" ".join(map(str, condition)) for condition in rule)
        )
        for rule in model.weights
    ]
    np.testing.assert_allclose(
        scores,
        1
        / (
            1 + np.exp(-model.intercept - np.dot([*model.weights.values()], rule_masks))
        ),
    )


def test_text_statistics_for_short_text(spark):
    docs_df = documents(spark, [(1, "Go go go!!\nGo go go!!\n5 $, ok.")])
    stats = docs_df.selectExpr(text_statistics("text")).first()[0]
    assert (stats.words, stats.distinct_pairs, stats.distinct_lines) == approx(
        (9, 7 / 9, 2 / 3)
    )
    assert (stats.capitals, stats.digits, stats.repeated_line_share) == approx(
        (2 / 30, 1 / 30, 11 / 30)
    )
    assert (
        stats.exclamations_per_word,
        stats.symbols_per_word,
        stats.stops_per_word,
    ) == approx((4 / 9, 1 / 9, 1 / 9))


def test_quality_filter_keeps_prose_preserves_columns_and_scores_edge_cases(spark):
    def make_text(seed: int) -> str:
        prose = generate_sentences(seed, 3 + seed % 20)
        return [prose, prose, prose.upper(), prose.replace(" ", " $$$ ")][seed % 4]

    docs_df = documents(spark, [(seed, make_text(seed)) for seed in range(200)])
    model = fit_quality(
        docs_df,
        make_labels_df(
            spark, "quality", [(seed, int(seed % 4 < 2)) for seed in range(120)]
        ),
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns and column(filtered_df, "doc_id") == [
        seed for seed in range(200) if seed % 4 < 2
    ]
    assert (
        drop_low_quality(
            documents(spark, [(0, generate_sentences(0, 500))]), model
        ).count()
        == 1
    )

    scored_df = score_quality(documents(spark, EDGE_CASE_ROWS), model)
    scores = collect_sorted_tuples(scored_df)
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2] and not re.search(
        "Exchange|Python|Arrow", get_physical_plan(scored_df)
    )
    assert score_quality(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_models_fitted_without_labels_keep_all_rows(spark, rows):
    docs_df = documents(spark, rows)
    assert drop_low_quality(
        docs_df, fit_quality(docs_df, make_labels_df(spark, "quality", []))
    ).count() == len(rows)
    scored_df = score_toxicity(
        docs_df,
        fit_toxicity(docs_df, make_labels_df(spark, "toxic", [(1, None), (4, 0)])),
    )
    assert scored_df.where("score < 1e-6").count() == len(rows)
    model = fit_languages(
        docs_df.selectExpr("*", "NULL AS lang"),
        vocabulary_path(queries.PIECE_VOCABULARY),
    )
    assert column(identify_languages(docs_df, model), "lang_pred") == ["und"] * len(
        rows
    )


@pytest.mark.parametrize("labelled", [[1, 2], [1, 2, 3, 4, 5, 6, 6, 7, 8]])
def test_models_can_be_fitted_on_edge_case_rows(spark, labelled):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    labels = [(doc_id, i % 2) for i, doc_id in enumerate(labelled)]
    lang_df = docs_df.selectExpr(
        "*", f"if(doc_id IN {tuple(labelled)}, string(doc_id % 2), NULL) AS lang"
    )
    for scored_df in (
        score_quality(
            docs_df, fit_quality(docs_df, make_labels_df(spark, "quality", labels))
        ),
        score_toxicity(
            docs_df, fit_toxicity(docs_df, make_labels_df(spark, "toxic", labels))
        ),
        identify_languages(
            docs_df, fit_languages(lang_df, vocabulary_path(queries.PIECE_VOCABULARY))
        ),
    ):
        assert scored_df.where("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_ROWS)


def test_sentence_scores_combine_by_noisy_or_and_spans_use_code_point_offsets(spark):
    # With a bias of 0 (even odds), a weight of log(w) gives a sentence the score 1 - 2 / (1 + w).
    model = ToxicityModel(0.0, {"grump$": math.log(19), "snar": math.log(7 / 3)})
    texts = [
        "Grüße 🙂. You “GRUMP”! Fine\nv1.2 ok",
        "A snarl. A snark.",
        "A snarl.",
        None,
        "?!",
    ]
    results = (
        score_toxicity(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in results] == approx([0.9, 1 - 0.6**2, 0.4, 0, 0])
    assert [
        [texts[row.doc_id][span.start : span.end] for span in row.offending]
        for row in results
    ] == [
        ["You “GRUMP”!"],
        ["A snarl.", "A snark."],
        [],
        [],
        [],
    ]


def test_locates_toxic_sentence_from_document_level_labels(spark):
    def make_toxic_sentence(seed: int) -> str:
        return f"{generate_sentences(seed + 1000, 1)[:-1]} {('zzwort', 'qqblat', 'xxgrok')[seed % 3]}."

    def make_text(seed: int, num_sentences: int) -> str:
        return f"{generate_sentences(seed, num_sentences)} {make_toxic_sentence(seed) * (seed % 4 == 0)} {generate_sentences(seed + 500, 3)}"

    rows = [
        (seed, make_text(seed, seed % 15 + 1 if seed < 300 else 3000))
        for seed in range(302)
    ]
    docs_df = documents(spark, rows)
    model = fit_toxicity(
        docs_df,
        make_labels_df(
            spark, "toxic", [(seed, int(seed % 4 == 0)) for seed in range(200)]
        ),
    )
    for row in score_toxicity(docs_df.where("doc_id >= 200"), model).collect():
        flagged = [rows[row.doc_id][1][span.start : span.end] for span in row.offending]
        assert (flagged, row.score >= 0.5) == (
            ([make_toxic_sentence(row.doc_id)], True)
            if row.doc_id % 4 == 0
            else ([], False)
        )


def test_forward_algorithm_sums_over_all_segmentations():
    pieces = PieceVocabulary(
        Path(vocabulary_path(queries.PIECE_VOCABULARY)).read_bytes()
    )
    log_probs = np.log(np.random.default_rng(0).random((pieces.count, 2)))
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces.spellings)} | {
        "\U000f0000": pieces.count - 1
    }

    def likelihood(word: str) -> np.ndarray:
        prefixes = [
            word[:end] for end in range(1, len(word) + 1) if word[:end] in piece_ids
        ]
        return (
            sum(
                np.exp(log_probs[piece_ids[prefix]]) * likelihood(word[len(prefix) :])
                for prefix in prefixes
            )
            if word
            else np.ones(2)
        )

    words = [" international", "", " straße", "a\U000f0000b", " 你好"]
    lattice = pieces.lattice(pa.array(words))
    for graph in (lattice, lattice.reversed()):
        np.testing.assert_allclose(
            np.exp(forward(graph, log_probs)[graph.last_nodes]),
            [likelihood(word) for word in words],
        )


def test_posteriors_sum_over_all_segmentations_of_long_words(spark):
    vocabulary = Path(vocabulary_path(queries.PIECE_VOCABULARY)).read_bytes()
    pieces = PieceVocabulary(vocabulary)
    rng = np.random.default_rng(0)
    log_probs = np.log(rng.random((pieces.count, 1))) + rng.normal(
        0, 0.01, (pieces.count, 2)
    )
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces.spellings)}

    def log_likelihood(word: str) -> np.ndarray:
        log_alpha = [np.zeros(2)]
        for end in range(1, len(word) + 1):
            starts = (
                start
                for start in range(max(end - 20, 0), end)
                if word[start:end] in piece_ids
            )
            log_alpha.append(
                np.logaddexp.reduce(
                    [
                        log_alpha[start] + log_probs[piece_ids[word[start:end]]]
                        for start in starts
                    ]
                )
            )
        return log_alpha[-1]

    long_word = "internationalization" * 50
    for block_size in (7, 333):
        np.testing.assert_allclose(
            forward_in_blocks(f" {long_word}", pieces, log_probs, block_size),
            log_likelihood(f" {long_word}"),
        )
    model = LanguageModel(vocabulary, ("a", "b"), np.log([0.3, 0.7]), log_probs)
    log_joint = (
        model.log_priors + log_likelihood(" so") + log_likelihood(f" {long_word}")
    )
    (prediction,) = identify_languages(
        documents(spark, [(1, f"So, 12 {long_word.upper()}!")]), model
    ).collect()
    assert (
        prediction.lang_pred == "ab"[log_joint.argmax()] and prediction.score < 0.9999
    )
    assert prediction.score == approx(
        np.exp(log_joint.max() - np.logaddexp.reduce(log_joint))
    )


def test_toxicity_model_weights_all_significant_words_in_large_vocabulary(spark):
    toxic_words = [f"{i}q" for i in range(25_000)]
    rows = [
        (
            n,
            (
                " ".join([*toxic_words, str(n)])
                if n < 4
                else f"fine {n} " + generate_sentences(n, 400)
            ),
        )
        for n in range(600)
    ]
    model = fit_toxicity(
        documents(spark, rows),
        make_labels_df(spark, "toxic", [(n, int(n < 4)) for n, _ in rows]),
        steps=1,
    )
    assert {f"{word}$" for word in toxic_words} <= model.weights.keys()


def test_identifies_language_of_unseen_texts_and_returns_und_without_letters(spark):
    alphabets = {"aa": "aeiklmnt", "bb": "aeiorsuz", "ru": "аеиклмнт"}
    languages = list(alphabets)
    rows = [
        (
            seed,
            generate_sentences(seed, 4, alphabets[languages[seed % 3]]),
            languages[seed % 3],
        )
        for seed in range(90)
    ]
    docs_df = create_small_dataframe(
        spark, rows, "doc_id long, text string, lang string"
    )
    model = fit_languages(
        docs_df.where("doc_id < 45"), vocabulary_path(queries.PIECE_VOCABULARY)
    )
    np.testing.assert_allclose(np.exp(model.log_probabilities).sum(axis=0), 1)
    assert collect_sorted_tuples(
        identify_languages(docs_df, model), "doc_id", "lang_pred"
    ) == collect_sorted_tuples(docs_df, "doc_id", "lang")

    mixed_text = generate_sentences(1, 300, alphabets["aa"]) + generate_sentences(
        2, 3000, alphabets["bb"]
    )
    predictions = identify_languages(
        documents(spark, [*EDGE_CASE_ROWS, (9, "12 + 3 = 🙂"), (10, mixed_text)]), model
    ).collect()
    assert {row.doc_id: row.score for row in predictions if row.lang_pred == "und"} == {
        1: 0,
        2: 0,
        3: 0,
        9: 0,
    }
    assert len(predictions) == len(EDGE_CASE_ROWS) + 2 and {
        row.lang_pred for row in predictions if row.doc_id == 10
    } == {"bb"}
