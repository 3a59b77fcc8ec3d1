"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "Ünï cödé 😀 a\x00b İ ß",
    "x" * 70_000,
    "la " * 3000,
    "A b\r\nA b\r\na B\n\n \n",
]


def words_of(text: str | None, lower: bool = False) -> list[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return [word.encode().lower().decode() for word in words] if lower else words


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words, about a quarter of which are stop words."""
    stop_words = "the of and to in is that it with for".split()
    return [
        (
            rng.choice(stop_words)
            if rng.random() < 0.25
            else "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 11)))
        )
        for _ in range(n_words)
    ]


def make_documents_df(spark: SparkSession, texts, ids=None) -> DataFrame:
    texts = list(texts)
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with the operators' internal column names."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in ("row", "count", "size", "version", "a.b", *names)
        }
    )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.collect()}
