"""Sentence-level toxicity detection from document-level labels, using multiple-instance learning.

A logistic model scores each sentence from its words and their stems. A document is toxic if any of
its sentences is, so its probability is the noisy-or ``1 - prod(1 - p)`` (Viola, Platt and Zhang,
*Multiple Instance Boosting*, 2005). Training attributes each toxic label to the few sentences that
explain it. Weights are non-negative, so polite words cannot offset an insult. A sentence with no
weighted features scores exactly 0, so length alone does not make a document toxic.

Sentences are split at line breaks, and at '.', '!' or '?' followed by whitespace.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from factorloom.llm.batches import (
    NON_ALPHANUMERIC,
    TokenizedWords,
    to_byte_buffer,
    offsets_to_parent_indices,
    find_run_starts,
    slices,
    split_words,
)
from factorloom.llm.corpus import sample_per_class, select_texts
from factorloom.llm.rule_ensembles import sigmoid
from factorloom.operators.frames import require_positive

_STEM_LENGTHS = range(3, 10)
_BIAS = -9.0
_LABEL_NOISE_RATE = 0.01
_MIN_TEST_STATISTIC = 3.0
_LEARNING_RATE = 0.3
_SCORE_SCHEMA = "doc_id long, score double, offending array<struct<start:long,end:long,score:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence model whose log odds are ``bias`` plus the weights of stems and whole words (suffixed with '$')."""

    bias: float
    weights: dict[str, float]


def _compute_hazards(summed_weights: np.ndarray, bias: float) -> np.ndarray:
    """Return each sentence's additive noisy-or term ``-log(1 - p)``, minus the bias-only baseline."""
    return np.logaddexp(0, bias + summed_weights) - np.logaddexp(0, bias)


class _Sentences(NamedTuple):
    """Non-empty sentences: the sentence index of each word, and the text index and byte range of each sentence."""

    words: TokenizedWords
    of_word: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _split_sentences(texts: pa.Array) -> _Sentences:
    words, (data, offsets) = split_words(texts, NON_ALPHANUMERIC), to_byte_buffer(texts)
    is_boundary = np.append(data == ord("\n"), True)
    is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    is_boundary[1:-1] |= is_terminator[:-1] & (data[1:] <= ord(" "))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    next_boundary = np.searchsorted(boundaries, words.starts, side="right")
    first_words = find_run_starts(next_boundary)
    sentence_indices = offsets_to_parent_indices(
        np.append(first_words, len(next_boundary))
    )
    text_indices = np.searchsorted(words.offsets, first_words, side="right") - 1
    return _Sentences(
        words,
        sentence_indices,
        text_indices,
        words.starts[first_words],
        boundaries[next_boundary[first_words]],
    )


def _extract_features(words: pa.Array) -> pa.Array:
    """Return the whole-word features followed by the stems of each length, with null where a word is too short."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", "")
    lengths = pc.utf8_length(normalized)
    stems = [
        pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(normalized, 0, length),
            None,
        )
        for length in _STEM_LENGTHS
    ]
    return pa.concat_arrays([pc.binary_join_element_wise(normalized, "$", ""), *stems])


def _lookup_feature_indices(words: pa.Array, vocab: pa.Array) -> np.ndarray:
    """Return a matrix of ``vocab`` indices with one column per word. Unknown features map to ``len(vocab)``."""
    return (
        pc.index_in(_extract_features(words), vocab)
        .fill_null(len(vocab))
        .to_numpy()
        .reshape(len(_STEM_LENGTHS) + 1, -1)
    )


def _select_toxic_features(
    words: TokenizedWords, is_toxic: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Select the features that are significantly more frequent in toxic texts, using a likelihood-ratio test.

    A stem is dropped as redundant if a longer stem or a single whole word accounts for all its toxic occurrences.
    """
    pair_keys = np.sort(
        offsets_to_parent_indices(words.offsets) * len(words.distinct) + words.codes
    )
    text_ids, word_ids = np.divmod(
        pair_keys[find_run_starts(pair_keys)], max(len(words.distinct), 1)
    )
    features = _extract_features(words.distinct).dictionary_encode()
    feature_ids = features.indices.fill_null(len(features.dictionary)).to_numpy()
    num_features = len(features.dictionary)
    doc_freqs = (
        np.bincount(word_ids[mask], minlength=len(words.distinct))
        for mask in (is_toxic[text_ids], ~is_toxic[text_ids])
    )
    pos_counts, neg_counts = (
        np.bincount(feature_ids, np.tile(freqs, len(_STEM_LENGTHS) + 1), num_features)[
            :num_features
        ]
        for freqs in doc_freqs
    )

    base_rate = (is_toxic[text_ids].sum() + 1) / (len(text_ids) + 2)
    toxic_rate = np.clip(pos_counts / (pos_counts + neg_counts), 1e-9, 1 - 1e-9)
    llr = pos_counts * np.log(toxic_rate / base_rate) + neg_counts * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    word_features = feature_ids.reshape(len(_STEM_LENGTHS) + 1, -1)
    toxic_counts = np.append(pos_counts, -1)[word_features]
    is_redundant = (toxic_counts == toxic_counts[0]) | (
        toxic_counts == np.roll(toxic_counts, -1, axis=0)
    )
    candidates = np.flatnonzero(
        (toxic_rate > base_rate) & (llr >= _MIN_TEST_STATISTIC) & (pos_counts >= 2)
    )
    candidates = np.setdiff1d(candidates, word_features[1:][is_redundant[1:]])
    ranked = candidates[np.argsort(-llr[candidates], kind="stable")]
    return features.dictionary.take(ranked), llr[ranked]


def _fit_noisy_or(
    sentences: _Sentences,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
    steps: int,
) -> ToxicityModel:
    """Maximize the penalized likelihood of the labels with projected Adam, allowing for label noise.

    The penalty is L2, so insults that tend to co-occur all get a weight. It decreases with a feature's
    log-likelihood ratio, so a rare word is not overfitted to a text that no other feature explains.
    """
    vocab, llr = _select_toxic_features(sentences.words, is_toxic)
    feature_ids = _lookup_feature_indices(sentences.words.distinct, vocab)
    has_feature = (feature_ids < len(vocab)).any(axis=0)
    tokens = np.flatnonzero(has_feature[sentences.words.codes])
    feature_ids = feature_ids[:, has_feature]
    word_ids = (np.cumsum(has_feature) - 1)[sentences.words.codes[tokens]]
    active_sentences, sentence_ids = np.unique(
        sentences.of_word[tokens], return_inverse=True
    )
    text_ids = sentences.texts[active_sentences]

    weights, moment1, moment2 = np.zeros((3, len(vocab)))
    for step in range(1, steps + 1):
        summed_weights = np.bincount(
            sentence_ids,
            np.append(weights, 0)[feature_ids].sum(axis=0)[word_ids],
            len(active_sentences),
        )
        hazard = _LABEL_NOISE_RATE + np.bincount(
            text_ids, _compute_hazards(summed_weights, _BIAS), len(is_toxic)
        )
        hazard_grad = sample_weights * np.where(
            is_toxic, -1 / np.expm1(np.minimum(hazard, 50)), 1
        )
        word_grad = np.bincount(
            word_ids,
            (hazard_grad[text_ids] * sigmoid(_BIAS + summed_weights))[sentence_ids],
            feature_ids.shape[1],
        )
        feature_grad = np.bincount(
            feature_ids.ravel(), np.tile(word_grad, len(feature_ids)), len(vocab) + 1
        )[:-1]
        gradient = feature_grad + penalty * weights * (_MIN_TEST_STATISTIC / llr) ** 2

        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.95 * moment2 + 0.05 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-8)
        )
        weights = np.maximum(
            weights - _LEARNING_RATE * (1.05 - step / steps) * direction, 0
        )
    return ToxicityModel(
        _BIAS,
        {
            name: weight
            for name, weight in zip(vocab.to_pylist(), weights.tolist())
            if weight
        },
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    docs_per_class: int = 5000,
    bytes_per_class: int = 8 << 20,
    penalty: float = 0.5,
    steps: int = 200,
) -> ToxicityModel:
    """Fit a model of ``labels.toxic`` (0 or 1) on a sample of whole texts, capped per class by count and bytes.

    The sample is deduplicated and reweighted to the true class sizes. Other labels and nulls are ignored.
    If either class is missing, the model is empty and every text scores 0. Only the sample size limits
    the model size: every feature that is significant in the sample is fitted.
    """
    require_positive(steps=steps)
    sample = sample_per_class(
        docs, labels.where("toxic IN (0, 1)"), "toxic", docs_per_class
    )
    table = (
        sample.within_bytes(bytes_per_class)
        .select("label", "text")
        .distinct()
        .toArrow()
    )
    table = table.sort_by([("label", "ascending"), ("text", "ascending")])
    sample_labels = table["label"].to_numpy().astype(int)
    if len(set(sample_labels.tolist())) < 2:
        return ToxicityModel(_BIAS, {})

    class_weights = np.array(
        [sample.class_sizes[0], sample.class_sizes[1]]
    ) / np.bincount(sample_labels)
    sentences = _split_sentences(table["text"].combine_chunks())
    sample_weights = (class_weights / class_weights.min())[sample_labels]
    return _fit_noisy_or(sentences, sample_labels == 1, sample_weights, penalty, steps)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` and the ``offending`` sentences for every row, including duplicates and null ids.

    A sentence is flagged if it reaches ``threshold``, or has the highest score (including ties) in a document
    that does. Each span has a ``start`` and exclusive ``end`` in code points, and its own ``score``. Null texts
    and texts without words score 0. No shuffle is required.
    """
    bias = model.bias
    feature_names = list(model.weights)
    weights = np.array([*model.weights.values(), 0])

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = pa.array(feature_names, pa.string())
        for batch in slices(batches):
            sentences = _split_sentences(batch["text"])
            word_weights = weights[
                _lookup_feature_indices(sentences.words.distinct, vocab)
            ].sum(axis=0)
            hazards = _compute_hazards(
                np.bincount(sentences.of_word, word_weights[sentences.words.codes]),
                bias,
            )
            doc_scores = 1 - np.exp(-np.bincount(sentences.texts, hazards, len(batch)))

            sentence_scores = 1 - np.exp(-hazards)
            max_scores = np.zeros(len(batch))
            np.maximum.at(max_scores, sentences.texts, sentence_scores)
            cutoffs = np.where(
                doc_scores >= threshold, np.minimum(max_scores, threshold), np.inf
            )
            offending = _build_sentence_spans(
                batch["text"],
                sentences,
                sentence_scores,
                np.flatnonzero(sentence_scores >= cutoffs[sentences.texts]),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": doc_scores, "offending": offending}
            )

    return select_texts(docs).mapInArrow(score_batches, _SCORE_SCHEMA)


def _build_sentence_spans(
    texts: pa.Array, sentences: _Sentences, scores: np.ndarray, selected: np.ndarray
) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    continuation_bytes = np.flatnonzero(data >> 6 == 0b10)
    text_indices = sentences.texts[selected]
    text_start, start, end = (
        byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
        for byte_offsets in (
            offsets[text_indices],
            sentences.starts[selected],
            sentences.ends[selected],
        )
    )
    spans = pa.StructArray.from_arrays(
        [start - text_start, end - text_start, scores[selected]],
        ["start", "end", "score"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)), spans
    )
