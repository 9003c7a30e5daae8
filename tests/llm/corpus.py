"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "1234 !!! ...",
    "It's  a   test,\tisn't it?\r\n\n  We'll see.  ",
    "Ünïcödé ΣΊΣΥΦΟΣ İstanbul ß é ́a 我们的语言 😀  x   y\x1c z\x00",
    "<|endoftext|> a<|startoftext|>",
    "a" * 5001,
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka to mi ra ne so lu pe di go"
) -> str:
    """Generate sentences of random words built from the given syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def reference_tokenize(text: str | None) -> list[str]:
    """Split text into lowercase runs of letters and digits, treating each Han character as a separate word."""
    return regex.findall(
        r"[\p{L}\p{M}\p{Nd}]+", regex.sub(r"\p{Han}", r" \g<0> ", (text or "").lower())
    )


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    return spark.createDataFrame(
        list(zip(ids or range(len(texts)), texts)), "doc_id long, text string"
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns whose names collide with the columns an operator creates."""
    return df.withColumns(
        {name: lit("clutter") for name in ("_salt", "_fields", "a.b", *names)}
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
