"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00 a\x00 a",
    "İstanbul ß Σίσυφος e\u0301 😀 日本語\u00a0text\u2028more",
    "w" * 30_000,
    "la " * 5_000,
)

# Names that the operators use for temporary columns, and one that needs quoting.
CLASHING_COLUMNS = (
    "row",
    "place",
    "blob",
    "name",
    "overlap",
    "read",
    "part",
    "_slice",
    "text_hash",
    "a.b",
)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs, in at most three partitions."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each of `CLASHING_COLUMNS`, with its own name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def assert_clashing_columns_survive(rows: Sequence) -> None:
    """Assert that every collected row preserves the columns added by `with_clashing_columns`."""
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def random_words(
    rng: random.Random, count: int, vocab_size: int = 100_000
) -> list[str]:
    """Generate random words of varying length, some of them non-ASCII."""
    word_ids = (rng.randrange(vocab_size) for _ in range(count))
    return [
        f"{'wé'[word_id % 5 == 0] * (1 + word_id % 13)}{word_id}"
        for word_id in word_ids
    ]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of the words with random substitutions, deletions and insertions."""
    result = list(words)
    for _ in range(num_edits):
        i = rng.randrange(len(result))
        result[i : i + 1] = random_words(rng, rng.choice((0, 1, 1, 2)))
    return result
