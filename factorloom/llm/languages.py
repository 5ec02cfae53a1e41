"""Language identification with unigram models that share a fixed vocabulary.

Each language has its own probability for every piece. The forward algorithm computes a text's likelihood
by summing over all segmentations of its words, so no language is tied to another language's
segmentation. The probabilities are fitted by expectation-maximization with the forward-backward
algorithm, as in Kudo, *Subword Regularization* (2018), but the vocabulary itself never changes.

Text is lowercased and only letters are used, since digits and punctuation say little about the language.
A run of letters is treated as one word regardless of length, as in scripts without spaces.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from factorloom.llm.batches import (
    WorkerSingleton,
    WordCache,
    TokenizedWords,
    slices,
    split_words,
    split_ranges_by_size,
)
from factorloom.llm.corpus import sample_per_class, select_texts
from factorloom.llm.lattices import Lattice, PieceVocabulary
from factorloom.operators.frames import require_positive

UNDETERMINED = "und"
_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_SMOOTHING_WEIGHT = 0.01
_LATTICE_BYTES = 64 << 10


@dataclass(frozen=True)
class LanguageModel:
    """A serialized vocabulary, language log priors, and a (piece, language) matrix of log probabilities."""

    vocabulary: bytes
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def forward(
    lattice: Lattice,
    log_probabilities: np.ndarray,
    initial_alpha: np.ndarray | None = None,
) -> np.ndarray:
    """Return the forward log probability per node and language, summed over all paths from the word's first node.

    If the lattice continues a word from a previous block, ``initial_alpha`` holds the values of its leading nodes.
    """
    alpha = np.zeros((lattice.node_count, log_probabilities.shape[1]))
    num_initial = 1
    if initial_alpha is not None:
        alpha[: len(initial_alpha)], num_initial = initial_alpha, len(initial_alpha)
    for step in islice(lattice.steps(), num_initial - 1, None):
        scores = alpha[step.origins] + log_probabilities[step.pieces]
        max_scores = np.maximum.reduceat(scores, step.runs)
        alpha[step.nodes] = max_scores + np.log(
            np.add.reduceat(np.exp(scores - max_scores[step.owners]), step.runs)
        )
    return alpha


def forward_in_blocks(
    word: str, vocab: PieceVocabulary, log_probabilities: np.ndarray, block_size: int
) -> np.ndarray:
    """Compute a word's log likelihood per language in bounded memory.

    Blocks overlap by the longest piece, so no path is lost.
    """
    alpha = np.zeros((1, log_probabilities.shape[1]))
    for start in range(0, len(word), block_size):
        lattice = vocab.lattice(
            pa.array([word[start + 1 - len(alpha) : start + block_size]])
        )
        alpha = forward(lattice, log_probabilities, alpha)[-vocab.longest :]
    return alpha[-1]


def _words(texts: pa.Array) -> TokenizedWords:
    return split_words(pc.ascii_lower(texts), _NON_LETTERS)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase the words, drop non-letters, and prefix each run of letters with a space as the word-start marker."""
    letters = pc.utf8_trim(
        pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", " "), " "
    )
    return pc.if_else(
        pc.equal(letters, ""), "", pc.binary_join_element_wise(" ", letters, "")
    )


def _fit_language(
    texts: pa.Array, vocab: PieceVocabulary, iterations: int
) -> np.ndarray:
    words = _words(texts)
    normalized = _normalize_words(words.distinct)
    frequencies = np.bincount(words.codes)
    batches = [
        (vocab.lattice(normalized[start:end]), frequencies[start:end])
        for start, end in split_ranges_by_size(
            pc.binary_length(normalized).to_numpy(), _LATTICE_BYTES
        )
    ]
    log_probs = np.full(vocab.count, -np.log(vocab.count))
    for _ in range(iterations):
        counts = np.zeros(vocab.count)
        for lattice, weights in batches:
            alpha, beta = (
                forward(graph, log_probs[:, None])[:, 0]
                for graph in (lattice, lattice.reversed())
            )
            edge_log_probs = (
                alpha[lattice.origins]
                + log_probs[lattice.pieces]
                + beta[lattice.targets]
            )
            posteriors = np.exp(
                edge_log_probs - alpha[lattice.last_nodes[lattice.words]]
            )
            counts += np.bincount(
                lattice.pieces, posteriors * weights[lattice.words], vocab.count
            )
        # Reserve the same probability mass for unseen pieces in every language, so that languages with
        # small samples are not favored on out-of-distribution text.
        log_probs = np.log(
            (1 - _SMOOTHING_WEIGHT) * counts / max(counts.sum(), 1)
            + _SMOOTHING_WEIGHT / vocab.count
        )
    return log_probs


def fit_languages(
    docs: DataFrame,
    vocabulary_path: str,
    *,
    docs_per_language: int = 2000,
    bytes_per_language: int = 2 << 20,
    iterations: int = 4,
) -> LanguageModel:
    """Fit a unigram model for each language in the ``lang`` column, one task per language.

    Each language's sample is capped by ``docs_per_language`` and ``bytes_per_language``. Rows with a null
    id or language are ignored. If no rows remain, the model has no languages.
    """
    require_positive(iterations=iterations)
    vocab_bytes = Path(vocabulary_path).read_bytes()
    worker_vocab = WorkerSingleton(docs.sparkSession, PieceVocabulary, vocab_bytes)

    def fit_group(group: pa.Table) -> pa.Table:
        log_probs = _fit_language(
            group["text"].combine_chunks().sort(), worker_vocab.get(), iterations
        )
        return pa.table({"label": group["label"][:1], "logs": pa.array([log_probs])})

    sample = sample_per_class(
        docs,
        docs.selectExpr("doc_id", "string(lang) AS lang"),
        "lang",
        docs_per_language,
    )
    by_language = sample.within_bytes(bytes_per_language).groupBy("label")
    fitted = (
        by_language.applyInArrow(fit_group, "label string, logs array<double>")
        .toArrow()
        .sort_by("label")
    )
    languages = tuple(fitted["label"].to_pylist())
    sizes = np.array([sample.class_sizes[language] for language in languages], float)
    log_probs = np.array([row.values.to_numpy() for row in fitted["logs"]])
    return LanguageModel(
        vocab_bytes,
        languages,
        np.log(sizes / sizes.sum()),
        np.ascontiguousarray(log_probs.T),
    )


class _Scorer:
    """Computes log likelihoods for an array of texts, with one column per language."""

    def __init__(self, vocabulary: bytes, log_probabilities: np.ndarray):
        self._pieces = PieceVocabulary(vocabulary)
        self._logs = log_probabilities
        self._memo = WordCache(self._score_words)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        words = _words(texts)
        word_scores = (
            self._memo(words.distinct)
            .flatten()
            .to_numpy()
            .reshape(-1, self._logs.shape[1])
        )
        return np.column_stack(
            [
                words.sum_per_text(np.ascontiguousarray(column))
                for column in word_scores.T
            ]
        )

    def _score_words(self, words: pa.Array) -> pa.Array:
        normalized = _normalize_words(words)
        is_long = pc.binary_length(normalized).to_numpy() > _LATTICE_BYTES
        lattice = self._pieces.lattice(pc.if_else(is_long, "", normalized))
        log_likelihoods = forward(lattice, self._logs)[lattice.last_nodes]
        for i in np.flatnonzero(is_long):
            log_likelihoods[i] = forward_in_blocks(
                normalized[i].as_py(), self._pieces, self._logs, _LATTICE_BYTES
            )
        return pa.FixedSizeListArray.from_arrays(
            log_likelihoods.ravel(), self._logs.shape[1]
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, most likely language (``lang_pred``) and its posterior probability (``score``).

    Texts that are null or contain no letters are labeled ``und`` with score 0, as are all texts if the model
    has no languages. Ties go to the first language by name. Does not trigger a shuffle.
    """
    texts = select_texts(docs)
    languages = model.languages
    log_priors = model.log_priors
    if not languages:
        return texts.selectExpr(
            "doc_id", f"'{UNDETERMINED}' AS lang_pred", "0D AS score"
        )
    worker_scorer = WorkerSingleton(
        docs.sparkSession, _Scorer, model.vocabulary, model.log_probabilities
    )

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            log_joint = worker_scorer.get()(batch["text"]) + log_priors
            posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            has_letters = pc.match_substring_regex(batch["text"], r"\pL")
            language = pc.if_else(
                has_letters,
                pa.array(languages).take(log_joint.argmax(axis=1)),
                UNDETERMINED,
            )
            score = pc.if_else(has_letters, posterior, 0.0)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": language, "score": score}
            )

    return texts.mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )
