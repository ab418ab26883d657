"""Small test corpora and reference implementations for the operators. All texts are synthetic."""

import re
import string
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.inputs import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "?!... ---",
    "12 345",
    "\x00 nul\x00inside \x1f",
    "no\u00a0break\u2003here Ünï çödé İ 日本語 \U0001f600\U0001f600",
    "y" * 70_000,
]


def generate_words(seed: int, n_words: int, vocabulary: int = 100_000) -> list[str]:
    """Generate random words. Different seeds rarely share a word sequence unless the vocabulary is tiny."""
    rng = Random(seed)
    return [f"wörd{rng.randrange(vocabulary)}" for _ in range(n_words)]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df_with_ids(spark, enumerate(texts))


def make_documents_df_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows)


def add_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns, each with its own name as the value."""
    return df.withColumns({name: F.lit(name) for name in names})


def assert_extra_columns_preserved(df: DataFrame, *names: str) -> None:
    assert len(set(df.columns)) == len(df.columns)
    assert {tuple(row) for row in df.select(*names).collect()} == {names}


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[id_col] is None, row[id_col]))


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
