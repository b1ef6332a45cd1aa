"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source with a sampling rate of 2.3 contributes two guaranteed copies of every document, plus a sample for the
remaining 0.3. The sample ranks documents by their random odds divided by their inclusion odds and takes a fixed
number from the top. Because targets are in words and document lengths vary widely, each source is split into strata
of documents within a factor of two in size, and the per-stratum sample sizes are chosen to meet the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.llm.rows import ROW_KEY, apply_copy_counts, row_key
from feedscope.llm.words import word_count
from feedscope.operators.joins import skew_aware_join
from feedscope.operators.ranking import with_row_number
from feedscope.session import materialize

_STRATUM_KEYS = ["source", "size_class"]


def plan_mix(
    docs_df: DataFrame,
    weights: DataFrame | Sequence[float],
    share: float = 1.0,
    max_copies: int = 3,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each document's row key, `source`, `size` in words, `source_size`, `target`, `inclusion` and `copies`.

    `weights` is a (source, weight) DataFrame, or a sequence cycled over the sources in code-point order, nulls last.
    The word budget, `share` of the corpus, is allocated to the sources by weight. Each target is capped at
    `max_copies` times the source's size, and the excess is redistributed to the other sources. Within a stratum, the
    `inclusion` probability increases with `priority` (e.g. a quality score), which defaults to the document size.

    Null is treated as a regular source, and a source with no weight gets a target of zero. Documents with no words are
    never selected. Sampling hashes the seed and the row, so it is reproducible, but ties between identical rows are
    broken arbitrarily. Empty input returns no rows, and extra columns are ignored.
    """
    if share < 0 or max_copies < 1:
        raise ValueError(
            "The share must not be negative, and max_copies must be at least 1."
        )
    size = word_count("text")
    metrics_df = docs_df.select(
        *[column.alias(name) for name, column in row_key().items()],
        "source",
        size.alias("size"),
        F.nanvl(
            F.zeroifnull((size if priority is None else priority).cast("double")),
            F.lit(0.0),
        ).alias("priority"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        F.monotonically_increasing_id().alias("row_number"),
    )
    stratified_df = materialize(metrics_df).withColumn(
        "size_class", F.when(F.col("size") > 0, F.length(F.bin("size")))
    )
    strata_df = materialize(_compute_stratum_stats(stratified_df))
    source_sizes_df = strata_df.groupBy("source").agg(
        F.sum("words").alias("source_size")
    )
    targets_df = compute_source_targets(
        _with_source_weights(source_sizes_df, weights), share, max_copies
    )
    allocated_df = skew_aware_join(
        stratified_df,
        _allocate_sample_sizes(strata_df, targets_df),
        _STRATUM_KEYS,
        match_nulls=True,
        key_counts=strata_df,
    )

    ranked_df = with_row_number(
        _with_pareto_rank(allocated_df),
        _STRATUM_KEYS,
        ["pareto", "row_hash", "row_number"],
    )
    copies = F.col("certain") + (F.col("position") <= F.col("sample_size")).cast("long")
    return ranked_df.select(
        *ROW_KEY,
        "source",
        "size",
        "source_size",
        "target",
        "inclusion",
        copies.alias("copies"),
    )


def mix_sources(
    docs_df: DataFrame, weights: DataFrame | Sequence[float], **plan_options
) -> DataFrame:
    """Return the mixed corpus, with each document repeated by its `plan_mix` copy count and all columns preserved."""
    return apply_copy_counts(
        docs_df, plan_mix(docs_df, weights, **plan_options), F.col("copies")
    )


def compute_source_targets(
    sources_df: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Add a `target` word count to (source, source_size, weight), proportional to weight and capped per source.

    Each iteration redistributes the excess from capped sources to the rest, until no more sources reach their cap.
    """
    sources_df = materialize(sources_df)
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= words_per_weight * weight
        total_words, n_capped, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources_df.withColumn(
                "target", F.least(cap, words_per_weight * weight)
            )
        words_per_weight = (share * total_words - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped


def _with_source_weights(
    sources_df: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        weight_totals_df = weights.groupBy("source").agg(
            F.sum("weight").alias("weight")
        )
        weighted_df = skew_aware_join(
            sources_df, weight_totals_df, ["source"], how="left", match_nulls=True
        )
    else:
        ordered_df = with_row_number(
            sources_df.withColumn("is_null", F.isnull("source")),
            [],
            ["is_null", "source"],
        )
        weight_idx = ((F.col("position") - 1) % len(weights)).cast("int")
        weighted_df = ordered_df.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[weight_idx]
        )
    return weighted_df.select(
        *sources_df.columns,
        F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"),
    )


def _compute_stratum_stats(df: DataFrame) -> DataFrame:
    """Aggregate per stratum: `count`, `words`, priority stats and `tilt`, the size bias from sampling by priority."""
    priority_range = F.max("priority") - F.min("priority")
    return df.groupBy(*_STRATUM_KEYS).agg(
        F.count("*").alias("count"),
        F.sum("size").alias("words"),
        F.avg("priority").alias("mean_priority"),
        priority_range.alias("priority_range"),
        F.zeroifnull(
            F.try_divide(F.covar_pop("priority", "size") * F.count("*"), priority_range)
        ).alias("tilt"),
    )


def _allocate_sample_sizes(strata_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Compute each stratum's `sample_size` and guaranteed copies per document (`certain`).

    Strata are processed in descending order of document length, carrying the rounding error forward to the next one.
    A source has at most 64 strata.
    """
    rate = F.zeroifnull(F.try_divide("target", "source_size"))
    guaranteed_copies = F.floor(rate)

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        n_docs = stratum["count"]
        n_words = stratum["words"]
        size_bias = stratum["tilt"]
        target_words = (rate - guaranteed_copies) * n_words + acc["owed"]
        raw_fraction = _clip_to_unit_interval(F.try_divide(target_words, n_words))
        sample_size = F.round(
            n_docs
            * _clip_to_unit_interval(
                F.try_divide(
                    target_words - raw_fraction * (1 - raw_fraction) * size_bias,
                    n_words,
                )
            )
        )
        fraction = sample_size / n_docs
        residual = (
            target_words - fraction * n_words - fraction * (1 - fraction) * size_bias
        )
        return F.struct(
            F.array_append(acc["sizes"], sample_size.cast("long")).alias("sizes"),
            residual.alias("owed"),
        )

    sorted_strata = F.sort_array(
        F.collect_list(F.struct(*strata_df.drop("source").columns)), asc=False
    )
    sources_df = skew_aware_join(
        strata_df.groupBy("source").agg(sorted_strata.alias("strata")),
        targets_df,
        ["source"],
        match_nulls=True,
    )
    initial_acc = F.struct(
        F.array().cast("array<long>").alias("sizes"), F.lit(0.0).alias("owed")
    )
    allocated_df = sources_df.select(
        "*",
        F.posexplode(
            F.aggregate("strata", initial_acc, allocate_stratum)["sizes"]
        ).alias("n", "sample_size"),
    )
    stratum = F.col("strata")[F.col("n")]
    return allocated_df.select(
        "source",
        "source_size",
        "target",
        "sample_size",
        F.when(stratum["words"] > 0, guaranteed_copies).otherwise(0).alias("certain"),
        *[
            stratum[name].alias(name)
            for name in ("size_class", "count", "mean_priority", "priority_range")
        ],
    )


def _with_pareto_rank(df: DataFrame) -> DataFrame:
    """Add `inclusion` probabilities, which sum to the stratum's sample size, and the `pareto` sort key."""
    fraction = F.col("sample_size") / F.col("count")
    normalized_priority = F.zeroifnull(
        F.try_divide(F.col("priority") - F.col("mean_priority"), "priority_range")
    )
    inclusion_prob = fraction + fraction * (1 - fraction) * normalized_priority
    uniform_hash = (F.shiftrightunsigned("draw", 12) + 0.5) / float(2**52)
    pareto_key = F.try_divide(
        uniform_hash * (1 - inclusion_prob), (1 - uniform_hash) * inclusion_prob
    )
    ranked_df = df.withColumns({"inclusion": inclusion_prob, "pareto": pareto_key})
    return ranked_df.drop(
        "count", "priority", "mean_priority", "priority_range", "draw"
    )


def _clip_to_unit_interval(value: Column) -> Column:
    return F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0))
