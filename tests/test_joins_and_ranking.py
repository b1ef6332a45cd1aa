"""Test skew-aware operators against plain Python, using data where one key or value accounts for a third of the rows."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedscope.operators.joins import fill_missing_keys, skew_aware_join
from feedscope.operators.ranking import (
    count_distribution,
    distribution,
    with_row_number,
    quantile,
    with_running_totals,
)
from feedscope.operators.reshape import create_small_df
from tests.support import collect_by_key, collect_sorted_tuples

GROUPS = ["large"] * 6 + ["small", None, None]


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request):
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    return [
        (rng.choice(GROUPS), 0 if rng.random() < 1 / 3 else rng.randrange(-40, 40), n)
        for n in range(900)
    ]


@pytest.fixture
def table(spark, rows):
    return create_small_df(
        spark, [*rows, ("alone", 5, 900)], "name string, value int, id int"
    ).repartition(5)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_skew_aware_join_matches_standard_join(
    spark, table, either_size, how, match_nulls
):
    labels_df = create_small_df(
        spark,
        [("large", 1), ("large", 2), (None, 3), ("absent", 4)],
        "name string, label int",
    )
    join_condition = (
        table["name"].eqNullSafe(labels_df["name"])
        if match_nulls
        else table["name"] == labels_df["name"]
    )
    actual_df = skew_aware_join(
        table, labels_df, ["name"], how=how, match_nulls=match_nulls
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        table.join(labels_df, join_condition, how).drop(labels_df["name"])
    )


def test_skew_aware_join_balances_hot_key_without_broadcast(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "12"})
    events_df = spark.range(60_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    joined_df = skew_aware_join(
        events_df, spark.range(60_000).select(F.col("id").alias("key")), ["key"]
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            joined_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 1.2 * 60_000 / 12


def test_skew_aware_join_distributes_identical_rows_across_partitions(
    spark, as_if_large
):
    events_df = spark.range(60_000, numPartitions=30).select(F.lit(7).alias("key"))
    joined_df = skew_aware_join(
        events_df, spark.range(10).select(F.col("id").alias("key")), ["key"]
    )
    assert (
        max(
            size
            for _, size in collect_sorted_tuples(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        )
        <= 30_000
    )


def test_fill_missing_keys_returns_a_row_per_requested_key(spark):
    metrics_df = create_small_df(
        spark, [(None, 4, 0.5), (9, 9, 9.0)], "key int, n bigint, rate double"
    )
    keys_df = create_small_df(spark, [(None,), (1,)], "key int")
    assert collect_sorted_tuples(
        fill_missing_keys(metrics_df, keys_df, zeros=["n"])
    ) == [(None, 4, 0.5), (1, 0, None)]


def test_row_numbers_within_groups(table, rows, either_size):
    actual = collect_by_key(with_row_number(table, ["name"], ["value", "id"]), "id")
    for name in set(GROUPS):
        sorted_rows = sorted(
            (value, row_id) for group, value, row_id in rows if group == name
        )
        assert [actual[row_id].position for _, row_id in sorted_rows] == list(
            range(1, len(sorted_rows) + 1)
        )
        assert {actual[row_id].group_size for _, row_id in sorted_rows} == {
            len(sorted_rows)
        }
    assert (actual[900].position, actual[900].group_size) == (1, 1)


def test_running_totals_without_grouping_keys(table, rows, either_size):
    expected_totals = list(accumulate([value for _, value, _ in rows] + [5]))
    actual_df = with_running_totals(table, [], ["id"], ["value"])
    assert collect_sorted_tuples(actual_df, "id", "value_so_far") == list(
        enumerate(expected_totals)
    )
    assert set(collect_sorted_tuples(actual_df, "value_total")) == {
        (expected_totals[-1],)
    }


def test_row_numbering_shuffles_once_and_distributes_ties_across_partitions(spark):
    tied_df = spark.range(40_000, numPartitions=5).select(
        "id", F.lit("all").alias("name"), F.lit(0.5).alias("value")
    )
    ranked_df = with_row_number(tied_df, ["name"], ["value", "id"])
    plan = ranked_df._jdf.queryExecution().executedPlan().toString()
    assert plan.partition("BroadcastExchange")[0].count("Exchange") == 1
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            ranked_df.groupBy(F.spark_partition_id()).agg(
                F.count_if(F.col("position") > 0)
            )
        )
    ]
    assert (
        len(partition_sizes) == 4
        and sum(partition_sizes) == 40_000
        and max(partition_sizes) < 16_000
    )


@pytest.mark.parametrize("summarize", [distribution, count_distribution])
def test_quantiles_interpolate_linearly(table, rows, as_if_large, summarize):
    probabilities = [0, 0.03, 0.25, 0.5, 0.9, 1]
    quantiles = F.array(*[quantile("value", p) for p in probabilities]).alias(
        "quantiles"
    )
    actual = collect_by_key(
        summarize(table, ["name"], "value").groupBy("name").agg(quantiles), "name"
    )
    for name in set(GROUPS):
        assert actual[name].quantiles == pytest.approx(
            np.quantile([v for group, v, _ in rows if group == name], probabilities)
        )
    assert actual["alone"].quantiles == [5] * len(probabilities)
