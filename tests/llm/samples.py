"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_df

SYLLABLES = ("ka", "lo", "mi", "ren", "tus", "é", "ßa", "vo", "shi", "ny", "od", "ul")

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "block words hash size count score label fingerprint component_id kept row copy part rank piece".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One two",
    "日本語の テキスト 😀",
    "nul\x00byte \x1c\x85\xa0 end",
    "x" * 3000,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate language-like random text. Texts from different seeds share no long passage."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def corpus(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of ``(doc_id, text)`` records with conflicting columns added."""
    return with_conflicting_columns(
        create_df(spark, records, "doc_id long, text string")
    ).repartition(3)


def generate_texts_with_duplicates(seed: int) -> list[tuple[int, str | None]]:
    """Generate exact and near duplicates, texts sharing a passage, periodic texts and edge cases, with random IDs."""
    rng = random.Random(seed)
    passage = generate_text(1, 70)
    base_words = generate_text(2, 200).split()
    near_duplicates = [
        " ".join(word if rng.random() > 0.01 else "edit" for word in base_words)
        for _ in range(12)
    ]
    with_passage = [
        f"{generate_text(10 + n, n)} {passage}\n{generate_text(50 + n % 5, 60)}"
        for n in range(30)
    ]
    low_entropy = [" ".join(rng.choices("ab", k=150)) for _ in range(6)]
    periodic = [
        "ha " * 400,
        "ha " * 70,
        "tic tac toe " * 60,
        f"{generate_text(3, 60)} | {generate_text(3, 60)}",
    ]
    reformatted = [passage.replace(" ", "\t \n"), passage.upper()]
    texts = [
        *[" ".join(base_words)] * 5,
        *near_duplicates,
        *with_passage,
        *low_entropy,
        *periodic,
        *reformatted,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return list(zip(rng.sample(range(-50, 10**12), len(texts)), texts))
