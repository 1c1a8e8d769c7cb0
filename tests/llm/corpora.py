"""Document builders and sample data for the corpus tests. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "a",
    "It's  they'RE\tdone,   isn't it?\r\n\r\n  12345 3.14  ",
    "Café Café ΟΔΟΣ İstanbul ß 支店 🛒🛒  x y\u0085z\x1c\x00࢏'s",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|>",
    "a" * 20_001,
    "=" * 3000 + " " * 3000 + "ab" * 3000,
    "word " * 30_000,
]

# Column names that the operators use internally, plus two that need quoting in Spark SQL.
INTERNAL_COLUMN_NAMES = (
    *(
        "source",
        "carried_0",
        "document",
        "original",
        "row",
        "hash",
        "slot",
        "bucket",
        "key",
        "place",
        "line",
    ),
    *(
        "node",
        "component",
        "keeper",
        "stays",
        "removed",
        "text_hash",
        "fingerprint_1",
        "grade",
        "a.b",
        "x y",
    ),
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_documents_df(spark, list(enumerate(texts)))


def create_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, "doc_id long, text string", rows).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a column with the literal ``"own"`` for each name in ``names`` and ``INTERNAL_COLUMN_NAMES``."""
    return df.withColumns(dict.fromkeys((*INTERNAL_COLUMN_NAMES, *names), lit("own")))


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 2000
) -> list[str]:
    """Generate synthetic words with a long-tailed frequency distribution."""
    syllables = ["ka", "lo", "mi", "ren", "tu", "sa", "é", "por", "ni", "th"]
    return [
        "".join(syllables[int(digit)] for digit in str(int(vocab_size ** rng.random())))
        for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2), 10**6
        )
    return words
