"""Small synthetic corpora for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.tables import literal_table

Document = tuple[int | None, str | None]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key _key KEY_ copy copies size unit member place fingerprint root cut cut_key cut_stretches text_key position "
    "rank piece score label kept n_words weight target draw a.b"
).split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate reproducible text from random synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    words = [
        f"{rng.choice('bdkmré')}a{rng.randrange(vocabulary):o}" for _ in range(n_words)
    ]
    separators = [
        ".\n" if i % 24 == 23 else ". " if i % 8 == 7 else " "
        for i in range(n_words - 1)
    ]
    return "".join(
        word + separator for word, separator in zip(words, [*separators, "."])
    )


def make_edge_case_documents() -> list[Document]:
    """Return documents with null ids and texts, empty and very long texts, duplicate rows and a duplicate id."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b"),
        (4, "one"),
        (5, generate_text(5, 120)),
        (5, generate_text(5, 120)),
        (6, generate_text(6, 90)),
        (6, generate_text(66, 70)),
        (None, generate_text(6, 90)),
        (None, None),
        (7, generate_text(7, 60_000) + " " + generate_text(5, 120)),
        (-8, "Ünï cödé \0 😀 İ " * 40),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with those used by the operators."""
    return add_conflicting_columns(
        literal_table(spark, rows, "doc_id long, text string")
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in ``CONFLICTING_COLUMNS`` that is not already present."""
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as a sorted list of tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
