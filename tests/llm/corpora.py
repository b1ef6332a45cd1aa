"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.operators.reshape import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sa", "vö", "qué", "der", "in", "ost", "ba")

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    " three  little\twords ",
    "ÄÖÜ İ ß 日本語 \U0001f600 no break line separator nul\x00byte",
    "<|endoftext|> # * $ % & | < >",
)

# Column names that the operators use internally or return.
CONFLICTING_COLUMNS = (
    "row",
    "row_hash",
    "row_number",
    "count",
    "copies",
    "node",
    "label",
    "bucket",
    "size",
    "position",
    "_range",
)


def generate_text(rng: Random, num_words: int) -> str:
    """Generate lines of random synthetic words in which trigrams rarely repeat."""
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        + rng.choice([" "] * 11 + ["\n"])
        for _ in range(num_words)
    )
    return "".join(words).strip()


def words_in(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (doc_id, text, "en", *(rest or ["web"]), len(text or ""))
        for doc_id, text, *rest in rows
    ]
    return create_small_df(spark, full_rows, DOCUMENTS_SCHEMA).repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with the operators' own, a dotted name, and a map column, which Spark cannot hash."""
    extra_columns = {
        name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, *extra_names, "a.b")
    }
    return df.withColumns(extra_columns | {"tags": F.create_map(F.lit("k"), F.lit(1))})
