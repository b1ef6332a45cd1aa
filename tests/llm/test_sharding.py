import json
import math
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from feedscope.llm.sharding import ShardTree, assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import collect_sorted_tuples

NUM_KEYS = 40_000
UNEVEN_WEIGHTS = {
    ("east", "a", 0): 1.0,
    ("east", "a", 1): 3.0,
    ("east", "b", 2): 2.0,
    ("west", "a", 3): 1.5,
    ("west", "a", 4): 2.5,
}


def moves(
    spark, old_tree: ShardTree, new_tree: ShardTree
) -> dict[tuple[int, int], float]:
    """Return the fraction of keys reassigned for each (old shard, new shard) pair."""
    assignments_df = spark.range(NUM_KEYS).select(
        old_tree.shard_of(F.col("id")).alias("old"),
        new_tree.shard_of(F.col("id")).alias("new"),
    )
    return {
        (old, new): n / NUM_KEYS
        for old, new, n in collect_sorted_tuples(
            assignments_df.filter("old != new").groupBy("old", "new").count()
        )
    }


def test_shard_assignment_matches_python_reference(spark):
    tree = ShardTree.of(UNEVEN_WEIGHTS)

    def compute_rendezvous_score(key: int, path: tuple) -> float:
        seed = xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)
        return (
            -math.log(
                ((xxhash.xxh64_intdigest(json.dumps(path).encode(), seed) >> 11) + 1)
                / 2**53
            )
            / tree.weights[path]
        )

    def find_shard(key: int, path: tuple = ()) -> int:
        children = [child for child in tree.weights if child[:-1] == path]
        return (
            find_shard(
                key,
                min(children, key=lambda child: compute_rendezvous_score(key, child)),
            )
            if children
            else path[-1]
        )

    assignments_df = spark.range(-300, 300).select("id", tree.shard_of(F.col("id")))
    assert collect_sorted_tuples(assignments_df) == [
        (key, find_shard(key)) for key in range(-300, 300)
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = collect_sorted_tuples(
        spark.range(NUM_KEYS)
        .groupBy(ShardTree.of(UNEVEN_WEIGHTS).shard_of(F.col("id")))
        .count()
    )
    assert [n / NUM_KEYS for _, n in counts] == pytest.approx(
        [weight / 10 for weight in UNEVEN_WEIGHTS.values()], abs=0.01
    )


@pytest.mark.parametrize(
    ("region", "rack", "givers", "share"),
    [
        (2, 4, range(16), 1 / 17),
        (1, 4, range(8, 16), 1 / 18),
        (0, 1, range(4, 8), 1 / 20),
    ],
)
def test_adding_shard_moves_rows_only_to_new_shard(spark, region, rack, givers, share):
    tree = ShardTree.regular(16)
    moved_fractions = moves(spark, tree, tree.with_shard(region, rack))
    assert set(moved_fractions) == {
        (source_shard, 16) for source_shard in givers
    } and sum(moved_fractions.values()) == pytest.approx(share, abs=0.004)


def test_reweighting_moves_rows_only_within_subtree(spark):
    new_weights = UNEVEN_WEIGHTS | {("east", "a", 1): 1.0, ("east", "b", 2): 4.0}
    assert set(
        moves(spark, ShardTree.of(UNEVEN_WEIGHTS), ShardTree.of(new_weights))
    ) == {(1, 0), (0, 2), (1, 2)}


def test_slots_are_contiguous_with_edge_case_and_duplicate_rows(spark, either_size):
    rows = [(n, "text") for n in range(600)] + [(7, "same")] * 300
    rows += [(None, text) for text in (*EDGE_CASE_TEXTS, "x" * 10**6)]
    docs = with_conflicting_columns(documents(spark, rows), "Shard", "draw")
    sharded_df = assign_shards(docs, ShardTree.regular(5))
    assert sharded_df.columns == [
        *[name for name in docs.columns if name != "Shard"],
        "shard",
        "slot",
    ]
    slots_by_shard = defaultdict(list)
    actual = collect_sorted_tuples(sharded_df, "shard", "slot", "doc_id", "text")
    for shard, slot, *_ in actual:
        slots_by_shard[shard].append(slot)
    assert all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    ) and set(slots_by_shard) == set(range(5))
    assert Counter(row[2:] for row in actual) == Counter(rows)
    assert len({(shard, doc_id) for shard, _, doc_id, _ in actual}) == 601
    assert (
        collect_sorted_tuples(
            assign_shards(docs.repartition(7), ShardTree.regular(5)),
            "shard",
            "slot",
            "doc_id",
            "text",
        )
        == actual
    )


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs = documents(spark, [(n, f"text {n}") for n in range(200)])
    write_shards(docs, ShardTree.regular(4), str(tmp_path / "shards"))
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 4
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards")), *docs.columns
    ) == collect_sorted_tuples(docs)


def test_empty_input_and_invalid_trees(spark):
    assert assign_shards(documents(spark, []), ShardTree.regular(3)).collect() == []
    for weights in ({}, {(0, 0, 0): 0.0}, {(0, 0, 1): 1.0, (0, 1, 1): 1.0}):
        with pytest.raises(ValueError):
            ShardTree.of(weights)
