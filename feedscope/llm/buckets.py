"""Pairwise comparison within hash buckets of any size, and grouping of the matches into connected components.

An entry is either a home entry (it hashes to the bucket) or a visitor (it only probes the bucket). Home entries are
compared with every member of the bucket; visitors are not compared with each other. To handle skew, large buckets are
split into tiles that are distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.llm.arrays import from_list_array
from feedscope.operators.components import label_connected_components
from feedscope.operators.joins import skew_aware_join
from feedscope.operators.reshape import explode_range
from feedscope.session import materialize, get_shuffle_partitions

_PAIRS_PER_CHUNK = 1 << 20


def count_bucket_entries(entries_df: DataFrame) -> DataFrame:
    """Return the entry `count` of each `bucket` that has a home entry and at least one other entry."""
    counts_df = entries_df.groupBy("bucket").agg(
        F.count("*").alias("count"), F.max("is_home").alias("has_home")
    )
    return counts_df.filter("has_home and count > 1").drop("has_home")


@dataclass(frozen=True)
class ResolvedEntries:
    """Bucket entries that need no comparison with each other: their `count` and a membership predicate, `includes`."""

    count: Column
    includes: Column


def build_tiles(
    entries_df: DataFrame,
    member: Column,
    block_size: int,
    by: Sequence[str] = (),
    resolved: ResolvedEntries | None = None,
) -> DataFrame:
    """Return one row per tile, with its `members` (the `n_homes` home entries first) and a cross-block flag, `across`.

    `entries_df` has `bucket`, `node`, `is_home` and the bucket's `count`, which may be null if within `block_size`.
    Each bucket is hash-partitioned by node into blocks of about that size. Each block and each pair of blocks forms
    a tile; `sides` indicates which block of the pair a member belongs to. The `resolved` entries must not make up
    an entire bucket. They are assigned separate blocks, which are paired only with unresolved blocks.
    """
    resolved = resolved or ResolvedEntries(F.lit(0), F.lit(False))
    unresolved_blocks = F.coalesce(
        F.ceil((F.col("count") - resolved.count) / block_size), F.lit(1)
    ).cast("int")
    resolved_blocks = F.ceil(resolved.count / block_size).cast("int")
    node_hash = F.hash("node")
    other_block = F.col("other")
    block = F.when(
        resolved.includes, unresolved_blocks + F.pmod(node_hash, resolved_blocks)
    ).otherwise(F.pmod(node_hash, unresolved_blocks))
    n_blocks = F.when(resolved.includes, unresolved_blocks).otherwise(
        unresolved_blocks + resolved_blocks
    )
    tile_id = (
        F.shiftleft(F.least(block, other_block).cast("long"), 32)
        + F.greatest(block, other_block)
    ).alias("tile")
    exploded_df = entries_df.withColumn("other", explode_range(0, n_blocks - 1))
    exploded_df = exploded_df.select(
        "bucket",
        tile_id,
        *by,
        "is_home",
        (block > other_block).alias("side"),
        member.alias("member"),
    )
    entry = F.struct("side", "member")
    # Small partitions can be compute-heavy here, so set the partition count explicitly instead of relying on AQE.
    partitioned_df = exploded_df.repartition(
        get_shuffle_partitions(entries_df.sparkSession), "bucket", "tile"
    )
    tiles_df = partitioned_df.groupBy("bucket", "tile", *by).agg(
        F.collect_list(F.when(F.col("is_home"), entry)).alias("homes"),
        F.collect_list(F.when(~F.col("is_home"), entry)).alias("visitors"),
    )
    all_entries = F.concat("homes", "visitors")
    return tiles_df.filter(
        "size(homes) > 0 and size(homes) + size(visitors) > 1"
    ).select(
        *by,
        F.size("homes").alias("n_homes"),
        (F.shiftright("tile", 32) != F.col("tile") % 2**32).alias("across"),
        all_entries["side"].alias("sides"),
        all_entries["member"].alias("members"),
    )


def find_close_pairs(
    batch: pa.RecordBatch, are_close: Callable[[slice, slice], np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the close (home, other member) index pairs of a batch of tiles in bounded chunks. Runs within a task.

    Indices refer to the batch's flattened members. `are_close(homes, members)` returns one tile's Boolean match matrix.
    """
    sides, offsets = from_list_array(batch["sides"])
    sides = np.asarray(sides)
    is_cross_block = np.repeat(np.asarray(batch["across"]), np.diff(offsets))
    buffered_pairs, n_buffered = [], 0
    for start, end, n_homes in zip(
        offsets.tolist(), offsets[1:].tolist(), batch["n_homes"].to_pylist()
    ):
        buffered_pairs.append(
            np.argwhere(are_close(slice(start, start + n_homes), slice(start, end)))
            + start
        )
        n_buffered += len(buffered_pairs[-1])
        if n_buffered > _PAIRS_PER_CHUNK or end == len(sides):
            home_idx, other_idx = np.concatenate(buffered_pairs).T
            in_tile = (home_idx != other_idx) & (
                (sides[home_idx] != sides[other_idx]) == is_cross_block[home_idx]
            )
            yield home_idx[in_tile], other_idx[in_tile]
            buffered_pairs, n_buffered = [], 0


def with_component_id(df: DataFrame, edges_df: DataFrame, id_col: str) -> DataFrame:
    """Add `component_id`, the smallest id among the rows that share a `node` or are connected by edges (a, b).

    `label` is the component's representative node. A row with a null node forms its own component.
    """
    labelled_df = skew_aware_join(
        df, label_connected_components(edges_df), ["node"], how="left", match_nulls=True
    )
    labelled_df = materialize(
        labelled_df.withColumn("label", F.coalesce("label", "node"))
    )
    components_df = labelled_df.groupBy("label").agg(
        F.min(id_col).alias("first_id"), F.count("*").alias("count")
    )
    non_singletons_df = components_df.filter("label is not null and count > 1").drop(
        "count"
    )
    joined_df = skew_aware_join(
        labelled_df, non_singletons_df, ["label"], how="left", match_nulls=True
    )
    return joined_df.withColumn("component_id", F.coalesce("first_id", id_col)).drop(
        "first_id"
    )
