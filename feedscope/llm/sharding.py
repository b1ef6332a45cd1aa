"""Sharding by a weighted hash tree of regions, racks and shards (CRUSH; Weil, Brandt, Miller and Maltzahn, 2006).

Each level uses weighted rendezvous hashing: a child's score is an exponential variate derived from a hash of the key
and the child's name, divided by its weight, and the lowest score is selected. Scores are independent of siblings, so
when weights change, a row moves only into a subtree whose weight increased or out of one whose weight decreased.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.llm.rows import pack_rows, row_key, unpack_rows
from feedscope.operators.ranking import with_row_number

# (region,), (region, rack) or (region, rack, shard number)
Path = tuple

_LEVELS = 3


@dataclass(frozen=True)
class ShardTree:
    """Region, rack and shard weights, keyed by path. Each weight is relative to those of its siblings."""

    weights: Mapping[Path, float]

    def __post_init__(self) -> None:
        if not self.shards or len(set(self.shards)) < len(self.shards):
            raise ValueError("A tree needs shards, each with its own number.")
        if not all(0 < weight < math.inf for weight in self.weights.values()):
            raise ValueError("Weights must be positive and finite.")

    @classmethod
    def of(cls, shard_weights: Mapping[Path, float]) -> ShardTree:
        """Build a tree that fills shards in proportion to their weights by summing them per rack and region."""
        weights: Counter[Path] = Counter()
        for path, weight in shard_weights.items():
            weights.update(dict.fromkeys(_get_path_prefixes(path), weight))
        return cls(dict(weights))

    @classmethod
    def regular(
        cls, n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
    ) -> ShardTree:
        """Build a tree of equally weighted shards, numbered from 0 and assigned to racks and regions in order."""
        racks = [shard // shards_per_rack for shard in range(n_shards)]
        return cls.of(
            {
                (rack // racks_per_region, rack, shard): 1.0
                for shard, rack in enumerate(racks)
            }
        )

    @property
    def shards(self) -> list[int]:
        return [path[-1] for path in self.weights if len(path) == _LEVELS]

    def with_shard(
        self, region: int | str, rack: int | str, weight: float = 1.0
    ) -> ShardTree:
        """Return a tree with one more shard. Existing weights are unchanged, so rows move only to the new shard.

        Rows are rebalanced from its rack if that exists, else from its region if that exists, else from the whole tree.
        """
        return ShardTree(
            dict.fromkeys(
                _get_path_prefixes((region, rack, max(self.shards) + 1)), weight
            )
            | dict(self.weights)
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for `key` by traversing the tree. Null is treated like any other key."""
        schema = "struct<name: string, weight: double, shard: int>"
        for _ in range(_LEVELS):
            schema = f"struct<name: string, weight: double, children: array<{schema}>>"
        node = F.from_json(F.lit(json.dumps(self._subtree(()))), schema)

        def score_child(child: Column, index: Column) -> Column:
            uniform = (
                F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 1
            ) / float(2**53)
            return F.struct(
                -F.log(uniform) / child["weight"], index, child.alias("child")
            )

        for _ in range(_LEVELS):
            node = F.array_min(F.transform(node["children"], score_child))["child"]
        return node["shard"]

    def _subtree(self, path: Path) -> dict:
        node = {"name": json.dumps(path), "weight": self.weights.get(path)}
        if len(path) == _LEVELS:
            return node | {"shard": path[-1]}
        return node | {
            "children": [
                self._subtree(child) for child in self.weights if child[:-1] == path
            ]
        }


def assign_shards(docs: DataFrame, tree: ShardTree) -> DataFrame:
    """Add `shard`, determined only by `doc_id` and the tree, and `slot`, a gapless zero-based index within the shard.

    Slots are ordered by a hash of the id, so each shard is read in pseudorandom order. Rows with the same id, including
    null, share a shard and get distinct slots. Input columns are preserved unless they share a name with a new column.
    Empty input returns no rows.
    """
    rows = pack_rows(
        docs,
        shard=tree.shard_of(F.col("doc_id")),
        draw=F.xxhash64("doc_id"),
        **row_key(),
    )
    rows = rows.withColumn("row_number", F.monotonically_increasing_id())
    ranked = with_row_number(rows, ["shard"], ["draw", "row_hash", "row_number"])
    return unpack_rows(
        ranked.withColumn("slot", F.col("position") - 1), "shard", "slot"
    )


def write_shards(docs: DataFrame, tree: ShardTree, path: str) -> None:
    """Write a new Parquet table partitioned by shard. Each file holds a contiguous, sorted range of slots."""
    assign_shards(docs, tree).sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _get_path_prefixes(path: Path) -> list[Path]:
    return [path[:depth] for depth in range(1, len(path) + 1)]
