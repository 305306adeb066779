"""Small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Iterable
from functools import cache

import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lotwise.runtime.literals import create_literal_df

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = "ka lo mi né ru sa ti vö za ße qu on".split()


def generate_text(n_words: int, seed: int | str) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def build_edge_case_rows(long_text_words: int = 30_000) -> Rows:
    """Return rows with nulls, empty and long texts, duplicate rows and ids, and boundary ids."""
    duplicate_row = (-5, generate_text(40, "twice"))
    return [
        (None, generate_text(40, "twice")),
        (None, None),
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (-4, generate_text(long_text_words, "long")),
        duplicate_row,
        duplicate_row,
        (-6, "a " + generate_text(30, "lesser")),
        (-6, "b " + generate_text(30, "greater")),
        (-6, None),
        (-7, "\x00 🙂 東京 x"),
        (2**63 - 1, generate_text(30, "lesser")),
        (-(2**63), "first"),
    ]


def deduplicate_texts_by_id(rows: Rows) -> dict[int, str]:
    """Return the lexicographically greatest text for each non-null id, in ascending id order."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def documents(
    spark: SparkSession, rows: Iterable, *conflicting_columns: str
) -> DataFrame:
    """Build a ``doc_id``/``text`` DataFrame with extra string columns to test name collisions."""
    df = create_literal_df(spark, rows, "doc_id long, text string").coalesce(2)
    return df.select("*", *[lit("mine").alias(name) for name in conflicting_columns])


@cache
def library_tokenizer(name: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")


def encode_with_reference_tokenizer(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
