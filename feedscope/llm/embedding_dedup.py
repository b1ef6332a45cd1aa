"""Near-duplicate embedding detection: cross-polytope LSH finds candidates, and exact cosine similarity verifies them.

Identical vectors are deduplicated first, and vectors in the same dense cluster (a *ball*) are linked without pairwise
comparison. Bucket sizes are computed from ids alone, so a vector is shuffled only to buckets that still need
comparisons. Tasks reduce their pairs to link counts and star edges, so a large group's pairs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.llm.arrays import to_list_array, from_list_array
from feedscope.llm.buckets import (
    ResolvedEntries,
    count_bucket_entries,
    find_close_pairs,
    build_tiles,
    with_component_id,
)
from feedscope.llm.cross_polytope import CrossPolytopeHash
from feedscope.llm.rows import configure_arrow_batch_size
from feedscope.llm.vectors import (
    is_valid_vector,
    iter_normalized_matrices,
    normalize_vectors,
    with_ball,
)
from feedscope.operators.components import label_local_components
from feedscope.operators.joins import skew_aware_join
from feedscope.session import materialize


def cluster_embeddings(
    embeddings_df: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.9999,
    probes: int = 6,
    tile_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate (vec_id, embedding) rows, returning `vec_id`, `n_links`, `component_id` and `kept` for each.

    Pairs below `min_cosine` are never linked. A pair at the threshold is found with probability `recall`, and closer
    pairs with higher probability. `n_links` counts the other directly linked rows, `component_id` is the smallest id in
    the connected component, and `kept` is true if that is the row's own id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Neither are vectors
    of different lengths. Duplicate rows are linked to each other, a null id is never kept, empty input returns no rows,
    and other columns are ignored.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must be in (0, 1], and recall in (0, 1).")
    configure_arrow_batch_size(embeddings_df.sparkSession)
    df = embeddings_df.select(
        "vec_id", "embedding", _digest(F.col("embedding")).alias("digest")
    )
    distinct_df = (
        df.filter(F.isnotnull("digest"))
        .groupBy("digest", "embedding")
        .agg(F.count("*").alias("copies"))
    )
    nodes_df = materialize(
        distinct_df.withColumn("node", F.monotonically_increasing_id())
    )
    n_nodes = nodes_df.count()
    family = CrossPolytopeHash.tuned(n_nodes, min_cosine, recall, probes, seed)

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _verify_candidate_links(batch, min_cosine, family.tables)

    first_home_bucket = F.xxhash64(F.size("embedding"), F.col("probed")[0])
    hashed = with_ball(
        materialize(_with_probes(nodes_df.drop("digest"), family)),
        first_home_bucket,
        min_cosine,
    )
    verified_df = _tiles(hashed, family, tile_size).mapInArrow(
        verify_batches, "node long, centre long, links long"
    )
    matches_df = materialize(verified_df.union(_links_within_balls(hashed)))
    link_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links")
    degrees_df = nodes_df.join(link_counts_df, "node", "left").select(
        "digest", "node", n_links
    )
    joined_df = skew_aware_join(
        df.drop("embedding"),
        degrees_df,
        ["digest"],
        how="left",
        match_nulls=True,
        table_rows=n_nodes,
    )
    edges_df = (
        matches_df.filter("node != centre")
        .select(F.col("centre").alias("a"), F.col("node").alias("b"))
        .distinct()
    )
    return with_component_id(joined_df.drop("digest"), edges_df, "vec_id").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias(
            "kept"
        ),
    )


def _digest(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null if the vector is invalid."""
    halves = [F.xxhash64(F.lit(half), vector).alias(half) for half in ("high", "low")]
    return F.when(is_valid_vector(vector), F.struct(*halves))


def _with_probes(nodes_df: DataFrame, family: CrossPolytopeHash) -> DataFrame:
    """Add `probed`, an array of all the buckets the vector probes, ordered by hash table."""
    total_probes = family.tables * family.probes

    @F.arrow_udf("array<long>")
    def compute_probes(vectors: pa.Array) -> pa.Array:
        buckets = np.empty((len(vectors), total_probes), np.int64)
        for indices, matrix in iter_normalized_matrices(vectors):
            buckets[indices] = family.buckets(matrix).reshape(-1, total_probes)
        return to_list_array(
            buckets.ravel(), np.arange(len(vectors) + 1) * total_probes
        )

    return nodes_df.withColumn("probed", compute_probes("embedding"))


def _links_within_balls(hashed: DataFrame) -> DataFrame:
    members_df = hashed.filter(F.isnotnull("ball")).select("ball", "node", "copies")
    balls_df = members_df.groupBy("ball").agg(
        F.min("node").alias("centre"), F.sum("copies").alias("rows")
    )
    return skew_aware_join(members_df, balls_df, ["ball"]).select(
        "node", "centre", (F.col("rows") - F.col("copies")).alias("links")
    )


def _tiles(hashed: DataFrame, family: CrossPolytopeHash, tile_size: int) -> DataFrame:
    """Group vectors that share a bucket into tiles, skipping comparisons within each bucket's largest ball."""
    table = F.floor(F.col("pos") / family.probes).cast("int").alias("table")
    entries_df = hashed.select(
        "node", "ball", F.size("embedding").alias("dimensions"), F.posexplode("probed")
    ).select(
        F.xxhash64("dimensions", table, "col").alias("bucket"),
        "node",
        "ball",
        table,
        (F.col("pos") % family.probes == 0).alias("is_home"),
    )
    ball_counts_df = (
        entries_df.filter(F.isnotnull("ball")).groupBy("bucket", "ball").count()
    )
    largest_ball_df = ball_counts_df.groupBy("bucket").agg(
        F.max(F.struct("count", "ball")).alias("largest")
    )
    resolved = ResolvedEntries(
        F.zeroifnull("largest.count"), F.col("ball") == F.col("largest.ball")
    )
    sizes_df = materialize(
        count_bucket_entries(entries_df)
        .join(largest_ball_df, "bucket", "left")
        .filter(F.col("count") > resolved.count)
    )
    candidates_df = skew_aware_join(
        entries_df.drop("ball"),
        sizes_df,
        ["bucket"],
        table_rows=sizes_df.count(),
        key_counts=sizes_df,
    )
    vectors_df = candidates_df.join(hashed, "node").withColumn(
        "dimensions", F.size("embedding")
    )
    member = F.struct("node", "copies", "ball", "embedding", "probed")
    return build_tiles(vectors_df, member, tile_size, ["table", "dimensions"], resolved)


def _verify_candidate_links(
    batch: pa.RecordBatch, min_cosine: float, tables: int
) -> Iterator[pa.RecordBatch]:
    """Yield the linked row count and local component representative (`centre`) of each matched vector in the batch."""
    members, tile_offsets = from_list_array(batch["members"])
    nodes = members.field("node").to_numpy()
    copies = members.field("copies").to_numpy()
    probed = (
        members.field("probed").flatten().to_numpy().reshape(len(nodes), tables, -1)
    )
    table = np.repeat(batch["table"].to_numpy(), np.diff(tile_offsets))
    ball_ids = members.field("ball").fill_null(-1).to_numpy()
    values, offsets = normalize_vectors(members.field("embedding"))

    def get_matrix(rows: slice) -> np.ndarray:
        return values[offsets[rows.start] : offsets[rows.stop]].reshape(
            rows.stop - rows.start, -1
        )

    for home_idx, other_idx in find_close_pairs(
        batch, lambda a, b: get_matrix(a) @ get_matrix(b).T >= min_cosine
    ):
        not_same_ball = (ball_ids[home_idx] < 0) | (
            ball_ids[home_idx] != ball_ids[other_idx]
        )
        a, b = _deduplicate_candidate_pairs(
            home_idx[not_same_ball], other_idx[not_same_ball], nodes, table, probed
        )
        n_links = (
            np.bincount(a, copies[b], len(nodes))
            + np.bincount(b, copies[a], len(nodes))
        ).astype(np.int64)
        centres = nodes[label_local_components(len(nodes), a, b)]
        yield pa.record_batch(
            {"node": nodes, "centre": centres, "links": n_links}
        ).filter(pa.array(n_links > 0))


def _deduplicate_candidate_pairs(
    home_idx: np.ndarray,
    other_idx: np.ndarray,
    nodes: np.ndarray,
    table: np.ndarray,
    probed: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep each pair only at its first collision, so it is counted once without shuffling pairs.

    The lowest-numbered table comes first. If both vectors probe each other's home bucket in that table, the tie is
    broken in favour of the lower node id's home bucket.
    """
    for table_idx in range(probed.shape[1]):
        collides_at_home = (
            probed[home_idx, table_idx, :1] == probed[other_idx, table_idx]
        ).any(axis=1)
        collides_at_other = (
            probed[other_idx, table_idx, :1] == probed[home_idx, table_idx]
        ).any(axis=1)
        in_lower_table = (table_idx < table[home_idx]) & (
            collides_at_home | collides_at_other
        )
        at_lower_node = (
            (table_idx == table[home_idx])
            & collides_at_other
            & (nodes[other_idx] < nodes[home_idx])
        )
        is_first_collision = ~(in_lower_table | at_lower_node)
        home_idx = home_idx[is_first_collision]
        other_idx = other_idx[is_first_collision]
    return home_idx, other_idx
