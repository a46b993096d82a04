"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listpulse.frames import create_literal_df

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ru",
    "te",
    "sha",
    "vé",
    "ñu",
    "or",
    "bin",
    "stra",
    "quo",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "word",
    "naïve 漢字 🙂 x\x00y",
    "a " * 300,
    "x" * 5000,
    "\nlead and trail\n",
]

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "block bucket copy count digest group keep_id kept key_hash label node rank row score secrets seed shard share "
    "start text_key tile token_ids"
).split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: random.Random, num_sentences: int) -> str:
    separators = [". ", ". ", ", ", ".\n"]
    return "".join(
        " ".join(words(rng, rng.randint(4, 16))).capitalize() + rng.choice(separators)
        for _ in range(num_sentences)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Return a DataFrame of ``doc_id`` and ``text``, plus extra columns that expose column name collisions."""
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string").coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("other") for name in CONFLICTING_COLUMNS})
