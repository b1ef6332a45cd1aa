"""Rule-based quality filtering at the document and host level. All expressions run in the JVM.

A host is rejected entirely if most of its documents fail the rules, which also removes low-quality documents that the
rules miss. Failure rates are shrunk towards a beta prior fitted across all hosts, so a small host is not rejected
because of a few bad pages.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.llm.rows import apply_copy_counts, row_key
from feedscope.llm.words import WORD_PATTERN, ascii_lower, extract_words
from feedscope.operators.joins import skew_aware_join
from feedscope.session import materialize

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = "[#*$%&|<>]"
# Minimum and maximum effective sample size of the prior, in documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 10_000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document quality signals and the smoothed host failure rate."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 40
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        """Return a predicate for documents that are too short or have too many words in repeated trigrams."""
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_word_percent * n_words
        )

    def failed(self) -> Column:
        """Return a predicate for documents that fail the base rules or have too many symbols or duplicate lines."""
        too_many_symbols = 100 * F.col(
            "n_symbols"
        ) > self.max_symbols_per_100_words * F.col("n_words")
        too_many_dup_lines = 100 * F.col(
            "n_dup_lines"
        ) > self.max_dup_line_percent * F.col("n_lines")
        return self.base_failed() | too_many_symbols | too_many_dup_lines


def evaluate_document_quality(
    docs_df: DataFrame,
    host_column: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each document's row key, `SIGNALS`, `base_failed`, `failed`, host-level results and `kept`.

    A document is kept if it passes every rule and its host is not rejected. `host_column` contains hostnames or URLs.
    Null text has no words and fails. Documents with no host skip the host check. Duplicate rows are counted each time
    they occur, empty input returns no rows, and extra columns are ignored.
    """
    key_columns = [column.alias(name) for name, column in row_key().items()]
    metrics_df = docs_df.select(
        *key_columns,
        extract_domain(F.col(host_column)).alias("host"),
        compute_text_signals(F.col("text")).alias("own"),
    )
    signals_df = materialize(metrics_df).select("doc_id", "row_hash", "host", "own.*")
    signals_df = signals_df.withColumns(
        {"base_failed": thresholds.base_failed(), "failed": thresholds.failed()}
    )
    hosts_df = evaluate_host_quality(
        signals_df, thresholds.max_host_failure_rate
    ).select("host", "host_failure_rate", "host_rejected")
    evaluated_df = skew_aware_join(
        signals_df, hosts_df, ["host"], how="left", match_nulls=True
    ).fillna(False, ["host_rejected"])
    return evaluated_df.withColumn("kept", ~F.col("failed") & ~F.col("host_rejected"))


def filter_by_quality(
    docs_df: DataFrame,
    host_column: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the documents that `evaluate_document_quality` marks as `kept`, preserving all columns."""
    return apply_copy_counts(
        docs_df,
        evaluate_document_quality(docs_df, host_column, thresholds),
        F.col("kept"),
    )


def evaluate_host_quality(
    evaluated_df: DataFrame, max_failure_rate: float = 0.5
) -> DataFrame:
    """Return `documents`, `failures`, the posterior mean `host_failure_rate` and `host_rejected` for each `host`."""
    by_host = evaluated_df.filter(F.isnotnull("host")).groupBy("host")
    hosts_df = materialize(
        by_host.agg(
            F.count("*").alias("documents"), F.count_if("failed").alias("failures")
        )
    )
    alpha, beta = fit_beta_prior(hosts_df)
    posterior_rate = (F.col("failures") + alpha) / (F.col("documents") + (alpha + beta))
    # Check the observed rate too: in a low-quality corpus, the prior alone could reject a host with good documents.
    is_rejected = (
        F.least(posterior_rate, F.col("failures") / F.col("documents"))
        > max_failure_rate
    )
    return hosts_df.withColumns(
        {"host_failure_rate": posterior_rate, "host_rejected": is_rejected}
    )


def fit_beta_prior(hosts_df: DataFrame) -> tuple[float, float]:
    """Fit a beta prior (alpha, beta) to the hosts' true failure rates by the method of moments (Kleinman, 1973).

    The prior variance is the variance of the observed rates in excess of binomial noise. Hosts are weighted equally
    so that a single large host cannot dominate the prior.
    """
    observed_rate = F.col("failures") / F.col("documents")
    moments = hosts_df.agg(
        F.avg(observed_rate), F.var_samp(observed_rate), F.avg(1 / F.col("documents"))
    ).first()
    mean, variance, noise_factor = (value or 0.0 for value in moments)
    excess_var = variance - mean * (1 - mean) * noise_factor
    max_excess_var = mean * (1 - mean) * (1 - noise_factor)
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    strength = (
        min(max(max_excess_var / excess_var - 1, min_strength), max_strength)
        if excess_var > 0
        else max_strength
    )
    return mean * strength, (1 - mean) * strength


def extract_domain(url_or_host: Column) -> Column:
    """Extract the lowercase host from a URL or hostname, without user info, port or leading `www.`; null if absent."""
    host = F.regexp_extract(
        ascii_lower(F.trim(url_or_host)),
        r"^(?:[^/?#]*://)?(?:[^/?#]*@)?(?:www\.)?([^/?#:]*)",
        1,
    )
    return F.nullif(host, F.lit(""))


def compute_text_signals(text: Column) -> Column:
    """Return a struct of `SIGNALS` and `n_lines`, computed per row in O(n log n).

    `word_chars` counts the code points in words. `n_dup_lines` counts lines that contain a word and duplicate an
    earlier line. `n_repeat_words` counts the words covered by any trigram that occurs at least twice.
    """
    text = F.coalesce(text, F.lit(""))

    def build_signals_struct(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return F.zip_with(
        F.array(extract_words(text)), F.array(lines), build_signals_struct
    )[0]


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the word positions covered by repeated trigrams, sorting by hash to make duplicates adjacent."""

    def hash_trigram(start: Column) -> Column:
        return F.struct(
            F.xxhash64(*[words[start + i] for i in range(3)]).alias("hash"),
            start.alias("start"),
        )

    def count_repeated_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            return trigram["hash"].isin(
                F.get(trigrams, index - 1)["hash"], F.get(trigrams, index + 1)["hash"]
            )

        positions = F.transform(
            F.filter(trigrams, is_duplicate),
            lambda dup: F.sequence(dup["start"], dup["start"] + 2),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    trigrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), hash_trigram)
    )
    return F.when(
        F.size(words) > 3, _evaluate_once(trigrams, count_repeated_words)
    ).otherwise(0)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`.

    Spark would otherwise recompute it at every reference in `func`, even once per element in a higher-order function.
    """
    return F.transform(F.array(value), func)[0]
