"""Test data helpers for the corpus tests. All texts, addresses and pages here are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from coilyard.functions.records import create_local_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
COMMON_WORDS = "the of and to in a is that".split()

# Covers null and empty strings, whitespace variants, non-BMP characters and a NUL character.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words",
    "a\xa0b\u2003c\x1cd\x85e",
    "ÉCOLE école",
    "😀 𝒳 \0 12",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic text that mixes synthetic words with common English words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
        )
        for _ in range(n_words)
    )


def reference_split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential doc_id values starting at 0."""
    return create_local_df(spark, list(enumerate(texts)), "doc_id long, text string")


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[key] is not None, row[key]))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
