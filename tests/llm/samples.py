"""Synthetic texts and tables for the corpus operator tests."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import rows_of, table

# Synthetic edge cases: unusual whitespace, control characters, multiple scripts, and very long words and texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a  ",
    "b",
    "\n\n \t\r\n",
    "It's what they'll say: we've 12,345.6 of\u00a0 them\u2003  — DON'T   'stop'  \n",
    "a\u00a0  b \u00a0c \x85 d \x1c  e \u3000\u3000f  \x00 g",
    "İstanbul ǅ ß ẞ e\u0301 日本語のテキスト 🙂🙂 العربية",
    "before <|endoftext|> after  <|endoftext|>  x<|endoftext|>",
    "1234 5678 !!! ???",
    "a" * 3_001,
    "ab" * 700 + " " * 900 + "=" * 1_025,
    "the quick brown fox " * 20_000,
]
COLLIDING_COLUMN_NAMES = "_result _KEY _salt _tokens _blocks _document _removed _n_removed key lines a.b".split()


def documents(spark, texts, ids=None) -> DataFrame:
    return table(
        spark,
        "doc_id long, text string",
        zip(ids or range(len(texts)), texts, strict=True),
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal column names."""
    return df.withColumns({name: lit(name) for name in COLLIDING_COLUMN_NAMES})


def collect_checking_colliding_columns(result_df: DataFrame) -> list[dict]:
    rows = rows_of(result_df)
    assert all(row.pop(name) == name for row in rows for name in COLLIDING_COLUMN_NAMES)
    return sorted(
        rows, key=lambda row: (row.get("doc_id") is not None, row.get("doc_id"))
    )


def make_random_words(
    rng: random.Random, n_words: int, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)
    )
