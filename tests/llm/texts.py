"""Synthetic texts and document helpers for tests."""

import random

from pyspark.sql import DataFrame, SparkSession

from cardpulse.sources.scratch import create_small_dataframe

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa xe yo zu an".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "12345 !!! ...",
    "Ünïcödé İstanbul 漢字かな 😀\u00a0\u3000 e\u0301 \x00\x1c\x85 don't I'LL",
    "same line\nsame line\r\nsame line\n\n \n \nsame line",
    "a" * 5_000,
]


def make_prose(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_small_dataframe(spark, enumerate(texts), "doc_id long, text string")


def collect_column(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        row[column]
        for row in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row.doc_id
        )
    ]
