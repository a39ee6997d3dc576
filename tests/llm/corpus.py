"""Synthetic documents for tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from subtide.runtime import create_literal_df

Document = tuple[int | None, str | None]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "_made",
    "digest",
    "key",
    "row",
    "rank",
    "size",
    "node",
    "verdict",
    "redacted",
    "score",
    "kept",
)


def generate_text(
    seed: int, n_words: int, alphabet: str = "abcdefghilmnoprstué"
) -> str:
    """Generate random words. Texts from different seeds have no long substring in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "x") -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def make_edge_case_documents(long_doc_words: int = 3000) -> list[Document]:
    """Return documents covering nulls, empty and long texts, a duplicate row and a duplicate ID."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, "?"),
        (None, generate_text(900, 40)),
        (None, None),
        (904, generate_text(901, 50)),
        (904, generate_text(901, 50)),
        (905, generate_text(902, 50)),
        (905, generate_text(903, 50)),
        (906, generate_text(904, long_doc_words)),
        (-907, "\N{GRINNING FACE}\N{NULL} 日本語\N{NO-BREAK SPACE}ÀÉ Straße"),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame with up to three partitions and extra columns to test name collisions."""
    df = create_literal_df(spark, rows, "doc_id long, text string").coalesce(3)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def row_counter(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
