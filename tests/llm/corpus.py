"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from visitmill.llm.tables import TABLE_SCHEMAS
from visitmill.runtime import create_summary_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two Words",
    "no\N{NO-BREAK SPACE}break\N{EM SPACE}here\x1c\x85 at all",
    "ÉCOLE école İstanbul ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}",
    "😀 漢字かな 𝔘 \x00 \\ %s '\"",
    "  indented\r\n\r\n    code() <|endoftext|> it's 1234  ",
]
# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "row_key",
    "Size",
    "kept",
    "position",
    "block",
    "keys",
    "_right_serial",
    "split",
    "a.b`c",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random pseudo-words with occasional line breaks."""
    syllables = "ba de ki lo mu na pe ri so tu ve wa zi ché".split()
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        + rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        for _ in range(n_words)
    ).rstrip()


def create_corpus_df(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the given corpus table's schema, padding missing trailing columns with nulls."""
    schema = ", ".join(
        f"{column} {dtype}" for column, dtype in TABLE_SCHEMAS[table].items()
    )
    return create_summary_df(
        spark,
        [(*row, *[None] * (len(TABLE_SCHEMAS[table]) - len(row))) for row in rows],
        schema,
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_corpus_df(spark, "documents", list(enumerate(texts)))


def write_corpus(spark: SparkSession, data_dir: Path, **tables: list[tuple]) -> str:
    """Write the given tables to ``data_dir`` as Parquet and return its path."""
    for name, rows in tables.items():
        create_corpus_df(spark, name, rows).coalesce(3).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)
