"""Small test corpora. All text, including any addresses, numbers and insults, is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators.frames import create_small_dataframe

# Column and variable names that the operators use internally.
CLASHING_COLUMNS = (
    "score",
    "row",
    "node",
    "words",
    "spans",
    "start",
    "value",
    "label",
    "_salt",
    "text_key",
    "ids",
)


def generate_words(
    seed: int, count: int, alphabet: str = "abcdefghiklmnoprstuy"
) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def generate_sentences(
    seed: int, count: int, alphabet: str = "abcdefghiklmnoprstuy"
) -> str:
    """Generate random sentences from a small vocabulary that depends only on the alphabet."""
    rng = random.Random(seed)
    vocabulary = generate_words(0, 300, alphabet)
    sentences = (rng.choices(vocabulary, k=rng.randint(4, 12)) for _ in range(count))
    return " ".join(" ".join(words).capitalize() + "." for words in sentences)


LONG_TEXT = " ".join(generate_words(1, 30_000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "word"),
    (
        5,
        "It's 3 o'clock: ÉCOLE, Straße, İstanbul, ΟΔΟΣ é ́x 你好世界 🙂🙂 a b c\x00d\x1fe",
    ),
    (6, "the same row twice"),
    (6, "the same row twice"),
    (7, "one id"),
    (7, "with two texts"),
    (None, "a row without an id"),
    (-(2**62) - 1, "<|endoftext|> <s> <0x41>  two  spaces ▁ and\n\nlines "),
    (2**62 + 1, LONG_TEXT),
    (8, "x" * 20_000),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that collide with the operators' internal names."""
    docs_df = create_small_dataframe(spark, rows, "doc_id long, text string").coalesce(
        3
    )
    return docs_df.selectExpr(
        "*", *[f"'other' AS `{name}`" for name in CLASHING_COLUMNS]
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
