"""Tokenization and word counts. This package splits words on ASCII whitespace, and a null text has no words."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.llm.arrays import from_list_array, slices
from feedscope.llm.rows import configure_arrow_batch_size

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BYTES_PER_CHUNK = 8 << 20
_COUNTS_PER_TASK = 1_000_000


def extract_words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(extract_words(text)).cast("long")


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded, ASCII-lowercased words. `codes` index into `distinct`, so each word is processed once."""

    distinct: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Iterator[EncodedWords]:
    """Tokenize texts within a task, yielding the encoded words in chunks of bounded size."""
    texts = texts.fill_null("")
    for chunk in slices(pc.binary_length(texts), _BYTES_PER_CHUNK):
        tokens, offsets = from_list_array(
            pc.ascii_split_whitespace(pc.ascii_lower(texts[chunk]))
        )
        encoded = tokens.dictionary_encode()
        distinct = encoded.dictionary
        codes = encoded.indices.to_numpy()
        # Arrow emits an empty token when a text is empty or has leading or trailing whitespace.
        if (empty_code := distinct.index("").as_py()) >= 0:
            empty_indices = np.flatnonzero(codes == empty_code)
            codes = np.delete(codes - (codes > empty_code), empty_indices)
            offsets = offsets - empty_indices.searchsorted(offsets)
            distinct = pa.concat_arrays(
                [distinct[:empty_code], distinct[empty_code + 1 :]]
            )
        yield EncodedWords(distinct, codes, offsets)


def word_counts(docs: DataFrame, pattern: str | None = None) -> DataFrame:
    """Return the `count` of each ASCII-lowercased `word` across all texts, optionally filtered by a regex `pattern`.

    Counts are pre-aggregated within each task before the shuffle.
    """

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        if pattern:
            sums = sums.filter(pc.match_substring_regex(sums["word"], pattern))
        return sums.rename_columns(["word", "count"]).to_batches()

    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.Table] = []
        for batch in batches:
            for words in split_words(batch["text"]):
                pending.append(
                    pa.table(
                        {"word": words.distinct, "count": np.bincount(words.codes)}
                    )
                )
            if sum(map(len, pending)) > _COUNTS_PER_TASK:
                yield from merge_counts(pending)
                pending = []
        if pending:
            yield from merge_counts(pending)

    configure_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        count_partition_words, "word string, count long"
    )
    # Repartition first to skip Spark's map-side aggregation, which is redundant for pre-aggregated counts.
    return (
        partial_counts.repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def collect_most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Collect the words above the lowest count threshold that keeps at most `limit` of them.

    The threshold comes from the histogram of counts, which is small: k distinct counts require k²/2 tokens.
    """
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    exceeds_limit = np.cumsum(histogram["words"].to_numpy()) > limit
    threshold = int(histogram["count"].to_numpy()[exceeds_limit].max(initial=0))
    return counts.filter(F.col("count") > threshold).toArrow().sort_by("word")
