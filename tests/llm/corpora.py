"""Helpers for building small test corpora from synthetic words."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row record before after hash text_hash lines dropped position range size key shard slot group "
    "bucket block place label draw score kept starts n_lines n_words item_id coded p a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n",
    "one",
    "\x00",
    "É é  😀 𝒜\x85",
    "123 456",
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(
    rng: random.Random, count: int, syllables: str = "ka lo mi ne su ta vé ro pu din"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 5)))
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random deletions, substitutions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        index, [new_word] = rng.randrange(len(words)), generate_words(rng, 1)
        words[index : index + 1] = rng.choice(
            [[], [new_word], [new_word, words[index]]]
        )
    return words


def corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from (id, text) pairs, with extra columns to expose name collisions."""
    docs = create_df(spark, "doc_id long, text string", rows)
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
