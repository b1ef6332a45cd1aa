from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedscope.llm.mixing import mix_sources, plan_mix
from feedscope.operators.reshape import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words_in,
)
from tests.support import collect_sorted_tuples


def make_sized_documents(spark, sizes_by_source: dict[str | None, list[int]]):
    rows = [
        ("word " * size, source)
        for source, doc_sizes in sizes_by_source.items()
        for size in doc_sizes
    ]
    return documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])


def test_redistributes_excess_from_capped_sources(spark):
    # In code-point order, Z, a, b, é, null have weights 5, 2, 1, 5, 2. Of 1,000 words, Z is capped at 30. The
    # remaining 970 would allocate 485 to é, above its cap of 450. That leaves 520 for weights 2, 1 and 2.
    docs_df = make_sized_documents(
        spark, {"Z": [10], "a": [100, 100], "b": [400], "é": [150], None: [240]}
    )
    targets = dict(
        collect_sorted_tuples(plan_mix(docs_df, (5, 2, 1)), "source", "target")
    )
    assert targets == pytest.approx({"Z": 30, "a": 208, "b": 104, "é": 450, None: 208})


def test_word_counts_approximate_targets_with_full_and_sampled_copies(
    spark, either_size
):
    rng = Random(1)
    doc_counts = {"hot": 1500, "b": 300, "c": 900, "d": 40, "e": 500, None: 400}
    docs_df = make_sized_documents(
        spark,
        {
            source: [int(rng.lognormvariate(4, 1)) for _ in range(n)]
            for source, n in doc_counts.items()
        },
    )
    rows_by_source = defaultdict(list)
    for row in plan_mix(docs_df, (5, 2, 1)).collect():
        rows_by_source[row.source].append(row)
    assert {source: len(rows) for source, rows in rows_by_source.items()} == doc_counts
    for rows in rows_by_source.values():
        target, full_copies = rows[0].target, int(rows[0].target / rows[0].source_size)
        assert sum(row.size for row in rows) == rows[0].source_size
        assert sum(row.size * row.copies for row in rows) == pytest.approx(
            target, rel=0.03
        )
        assert {row.copies for row in rows if row.size} <= {
            full_copies,
            min(full_copies + 1, 3),
        }
        sampled_copies = sum(row.copies - full_copies for row in rows if row.size)
        assert sampled_copies == pytest.approx(sum(row.inclusion for row in rows))


def test_sampling_rates_match_unequal_inclusion_probabilities(spark):
    docs_df = spark.range(30_000).select(
        F.col("id").alias("doc_id"),
        F.lit("a b").alias("text"),
        F.lit("s").alias("source"),
    )
    plan_df = plan_mix(docs_df, (1,), share=0.4, priority=F.col("doc_id") % 3)
    actual = collect_sorted_tuples(
        plan_df.groupBy(F.col("doc_id") % 3).agg(
            F.avg("inclusion"), F.avg("copies"), F.sum("copies")
        )
    )
    _, inclusion_probs, sampling_rates, copies = np.array(actual).T
    assert inclusion_probs == pytest.approx(
        [0.28, 0.4, 0.52]
    ) and sampling_rates == pytest.approx(inclusion_probs, abs=0.015)
    assert copies.sum() == 12_000


def test_plan_depends_on_seed_but_not_on_partitioning(spark):
    docs_df = make_sized_documents(
        spark, {source: list(range(1, 200)) for source in "abc"}
    )
    baseline, repartitioned, reseeded = (
        collect_sorted_tuples(plan_mix(df, (5, 2, 1), seed=seed), "doc_id", "copies")
        for df, seed in ((docs_df, 0), (docs_df.repartition(7), 0), (docs_df, 1))
    )
    assert baseline == repartitioned != reseeded


def test_mix_matches_plan_for_edge_case_and_duplicate_rows(spark, either_size):
    rows = [(n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (50, "same row", "twins")
    ] * 90
    rows += [(None, "no id", None), (60, "long " * 200_000, "unweighted")]
    docs_df = with_conflicting_columns(documents(spark, rows), "target", "priority")
    weights_df = create_small_df(
        spark,
        [("odd", 1.0), ("twins", 5.0), (None, 0.2)],
        "source string, weight double",
    )
    planned_copies = Counter()
    for doc_id, size, copies in collect_sorted_tuples(
        plan_mix(docs_df, weights_df, share=0.0015), "doc_id", "size", "copies"
    ):
        planned_copies[doc_id, size] += copies
    mixed_df = mix_sources(docs_df, weights_df, share=0.0015)
    assert mixed_df.dtypes == docs_df.dtypes
    assert (
        Counter(
            (doc_id, len(words_in(text)))
            for doc_id, text in collect_sorted_tuples(mixed_df, "doc_id", "text")
        )
        == +planned_copies
    )
    assert (
        planned_copies[50, 2],
        planned_copies[None, 2],
        planned_copies[60, 200_000],
        planned_copies[0, 0],
    ) == (123, 3, 0, 0)


def test_handles_empty_texts_and_empty_input(spark):
    assert (
        collect_sorted_tuples(
            plan_mix(documents(spark, [(1, None), (2, "")]), (5, 2, 1)),
            "target",
            "copies",
        )
        == [(0, 0)] * 2
    )
    assert mix_sources(documents(spark, []), (5, 2, 1)).collect() == []
