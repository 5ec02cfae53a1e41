"""A text quality classifier built from a few interpretable rules over structural text features.

The features are independent of language and topic. Repetition is measured on word bigrams, because
any long text repeats single words. The features and fitted rules compile to one SQL expression, so
scoring needs neither a Python UDF nor a shuffle.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.llm.corpus import sample_per_class, select_texts
from factorloom.llm.expressions import let
from factorloom.llm.rule_ensembles import RuleEnsemble, fit_rule_ensemble
from factorloom.operators.frames import require_columns, require_positive


def _count(char_class: str) -> str:
    return f"length(regexp_replace(marks, r'[^{char_class}]+', ''))"


STATISTICS = {
    "words": "size(words)",
    "word_length": "characters / word_count",
    "short_words": "size(filter(words, word -> octet_length(word) <= 3)) / word_count",
    "long_words": "size(filter(words, word -> octet_length(word) > 24)) / word_count",
    "distinct_pairs": "size(array_distinct(pairs)) / word_count",
    "line_length": "characters / greatest(size(lines), 1)",
    "distinct_lines": "size(array_distinct(lines)) / greatest(size(lines), 1)",
    "repeated_line_share": "1 - length(array_join(array_distinct(lines), ' ')) / characters",
    "capitals": _count(r"\p{Lu}") + " / characters",
    "digits": _count(r"\p{N}") + " / characters",
    "not_lower_case": "length(marks) / characters",
    "stops_per_word": _count(".") + " / word_count",
    "commas_per_word": _count(",;:") + " / word_count",
    "exclamations_per_word": _count("!?") + " / word_count",
    "symbols_per_word": _count(r"\p{S}#%&*@/_") + " / word_count",
}


def text_statistics(text_expr: str) -> str:
    """Return SQL for a struct of the :data:`STATISTICS` of ``text_expr``, as non-null doubles."""
    return let(
        f"struct({', '.join(f'double({sql}) AS {name}' for name, sql in STATISTICS.items())})",
        whole=f"coalesce({text_expr}, '')",
        characters="greatest(length(whole), 1)",
        words=r"regexp_extract_all(whole, r'\S+', 0)",
        word_count="greatest(size(words), 1)",
        pairs="transform(words, (word, at) -> xxhash64(word, get(words, at + 1)))",
        lines=r"array_remove(split(whole, '\n'), '')",
        marks=r"regexp_replace(whole, r'[\p{Ll} ]+', '')",
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    docs_per_class: int = 8000,
    trees: int = 60,
    depth: int = 3,
    penalty: float = 5e-4,
) -> RuleEnsemble:
    """Fit a classifier for ``labels.quality`` (1 is good, 0 is bad) on at most ``docs_per_class`` documents per class.

    Only the sample's features are collected to the driver, and they are reweighted to the true class sizes. Other
    label values and nulls are ignored. With no labels, every text scores 0.5 and so passes the default threshold.
    """
    require_positive(trees=trees, depth=depth)
    sample = sample_per_class(
        docs, labels.where("quality IN (0, 1)"), "quality", docs_per_class
    )
    features_df = sample.rows.selectExpr(
        "draw", "label", f"{text_statistics('text')} AS statistics"
    ).distinct()
    table = (
        features_df.orderBy(features_df.columns)
        .limit(2 * docs_per_class)
        .select("label", "statistics.*")
        .toArrow()
    )
    sample_labels = table["label"].to_numpy().astype(int)
    class_sizes = np.array([sample.class_sizes.get(label, 0) for label in (0, 1)])
    sample_weights = (
        class_sizes[sample_labels] / np.bincount(sample_labels)[sample_labels]
    )
    features = {name: table[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(
        features, sample_labels, sample_weights, trees, depth, penalty
    )


def quality_score_column(model: RuleEnsemble, text_expr: str = "text") -> Column:
    """Return a column with the probability that ``text_expr`` is high quality. Null text is scored as empty."""
    return F.expr(
        let(model.probability("statistics"), statistics=text_statistics(text_expr))
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, including rows with duplicate or null ids."""
    return select_texts(docs).select(
        "doc_id", quality_score_column(model).alias("score")
    )


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns."""
    require_columns(docs, ["text"], "filtering by quality")
    return docs.where(quality_score_column(model) >= threshold)
