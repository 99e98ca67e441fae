"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    " padded  on both\x0bsides ",
    "ÄÖü ß İ 東京。🙂 “quoted”",
    "nul\x00byte ▁marker <s>",
    "x" * 20_000,
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(num_words: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 11)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int = 0) -> str:
    return " ".join(generate_words(num_words, seed))


def generate_long_text() -> str:
    """Generate a text that exceeds the processing block size used by tasks."""
    return " ".join(f"w{i}" for i in range(400_000))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_LOWER))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of the texts, with sequential IDs starting at 0."""
    return create_df(spark, enumerate(texts), "doc_id long, text string").repartition(3)


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[id_col] is None, row[id_col])
    )


def collect_column(df: DataFrame, col_name: str) -> list:
    return [row[col_name] for row in collect_sorted_by_id(df)]
