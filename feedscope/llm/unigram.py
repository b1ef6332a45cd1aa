"""A smoothed word-unigram model over the full vocabulary, used as the baseline for a trained model's scores.

The most frequent words are looked up within each task from a bounded table. Only the remaining rare words are joined
to the counts, which covers every word without turning frequent ones into hot keys.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.llm.arrays import to_list_array, row_sums
from feedscope.llm.words import EncodedWords, collect_most_frequent_words, word_counts
from feedscope.session import stored

SMOOTHING = 0.1
WORD_LOOKUP_SCHEMA = (
    "n_words long, n_rare long, frequent_logs double, rare_words array<string>"
)


def look_up_word_counts(words: EncodedWords, counts: pa.Array) -> dict[str, pa.Array]:
    """Compute the `WORD_LOOKUP_SCHEMA` columns within a task from each distinct word's count (null for rare words)."""
    log_counts = (
        pc.log10(pc.add(counts.cast(pa.float64()), SMOOTHING))
        .fill_null(0.0)
        .to_numpy()[words.codes]
    )
    rare_indices = np.flatnonzero(log_counts == 0)
    rare_offsets = rare_indices.searchsorted(words.offsets)
    return {
        "n_words": pa.array(np.diff(words.offsets)),
        "n_rare": pa.array(np.diff(rare_offsets)),
        "frequent_logs": pa.array(row_sums(log_counts, words.offsets, np.float64)),
        "rare_words": to_list_array(
            words.distinct.take(words.codes[rare_indices]), rare_offsets
        ),
    }


@dataclass(frozen=True)
class UnigramModel:
    """Word counts of the training corpus. Each text also has one end token, included in `tokens` and `types`."""

    counts: DataFrame
    frequent: pa.Table
    texts: int
    tokens: int
    types: int

    @classmethod
    def fit(cls, docs: DataFrame, max_frequent_words: int) -> UnigramModel:
        counts = stored(word_counts(docs), "word-counts")
        n_texts = docs.count()
        n_words, vocab_size = counts.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        return cls(
            counts,
            collect_most_frequent_words(counts, max_frequent_words),
            n_texts,
            n_words + n_texts,
            vocab_size + (n_texts > 0),
        )

    def with_scores(self, df: DataFrame, key: str) -> DataFrame:
        """Add `n_tokens`, `n_known` and `base_score`. Requires a unique `key` and the `WORD_LOOKUP_SCHEMA` columns."""
        rare_counts = df.select(key, F.explode("rare_words").alias("word")).join(
            self.counts, "word"
        )
        rare_totals = rare_counts.groupBy(key).agg(
            F.count("*").alias("n_rare_known"),
            F.sum(F.log10(F.col("count") + SMOOTHING)).alias("rare_logs"),
        )
        n_tokens = F.col("n_words") + 1
        n_unknown = F.col("n_rare") - F.zeroifnull("n_rare_known")
        log_count_sum = (
            F.col("frequent_logs")
            + F.zeroifnull("rare_logs")
            + n_unknown * math.log10(SMOOTHING)
        )
        smoothed_total = self.tokens + SMOOTHING * (self.types + 1)
        return df.join(rare_totals, key, "left").withColumns(
            {
                "n_tokens": n_tokens,
                "n_known": F.col("n_words") - n_unknown + int(self.texts > 0),
                "base_score": log_count_sum
                + math.log10(self.texts + SMOOTHING)
                - n_tokens * math.log10(smoothed_total),
            }
        )
