"""Task-local vector normalization and detection of dense clusters of embeddings."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.llm.arrays import from_list_array, concat_ranges, slices
from feedscope.operators.joins import skew_aware_join
from feedscope.session import materialize

_COMPONENTS_PER_CHUNK = 1 << 16
_VECTORS_PER_CHUNK = 1024

# Balls (fixed-radius clusters) are only an optimization, so covering the densest buckets is enough.
_MAX_BALLS = 1024
_MIN_DENSE_BUCKET_SIZE = 16


def normalize_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized components and their offsets. Max-abs scaling first prevents overflow when squaring."""
    values, offsets = from_list_array(vectors)
    values = np.asarray(values, np.float64)
    starts = offsets[:-1]
    sizes = np.diff(offsets)
    values = values / np.repeat(np.maximum.reduceat(np.abs(values), starts), sizes)
    values /= np.repeat(np.sqrt(np.add.reduceat(np.square(values), starts)), sizes)
    return values, offsets


def iter_normalized_matrices(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, matrix) pairs of bounded size, each holding normalized vectors of the same dimension."""
    weights = np.maximum(
        pc.list_value_length(vectors), _COMPONENTS_PER_CHUNK // _VECTORS_PER_CHUNK
    )
    for chunk in slices(weights, _COMPONENTS_PER_CHUNK):
        values, offsets = normalize_vectors(vectors[chunk])
        sizes = np.diff(offsets)
        for size in np.unique(sizes).tolist():
            indices = np.flatnonzero(sizes == size)
            yield chunk.start + indices, values[
                concat_ranges(offsets[indices], sizes[indices])
            ].reshape(-1, size)


def with_ball(df: DataFrame, bucket: Column, min_cosine: float) -> DataFrame:
    """Add `ball` to valid vectors: the index of the first dense-bucket centroid within half the threshold angle, or null.

    By the triangle inequality, any two vectors in the same ball have a cosine similarity of at least `min_cosine`, so
    their pairwise comparison can be skipped.
    """
    centroids = _compute_dense_bucket_centroids(
        df.select(bucket.alias("place"), "embedding")
    )
    if not len(centroids):
        return df.withColumn("ball", F.lit(None).cast("int"))
    centroid_chunks = list(iter_normalized_matrices(centroids))
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-12

    @F.arrow_udf("int")
    def assign_ball(vectors: pa.Array) -> pa.Array:
        ball_ids = np.full(len(vectors), _MAX_BALLS, np.int32)
        for row_indices, matrix in iter_normalized_matrices(vectors):
            for centroid_ids, centroid_matrix in centroid_chunks:
                if centroid_matrix.shape[1] == matrix.shape[1]:
                    first_match = np.where(
                        matrix @ centroid_matrix.T >= half_angle_cosine,
                        centroid_ids,
                        _MAX_BALLS,
                    ).min(axis=1)
                    ball_ids[row_indices] = np.minimum(
                        ball_ids[row_indices], first_match
                    )
        return pa.array(ball_ids, mask=ball_ids == _MAX_BALLS)

    return materialize(df.withColumn("ball", assign_ball("embedding")))


def _compute_dense_bucket_centroids(bucketed_vectors: DataFrame) -> pa.ListArray:
    """Return the centroids of up to `_MAX_BALLS` dense buckets, largest bucket first."""
    by_size = [F.desc("count"), "place"]
    dense_buckets = (
        bucketed_vectors.groupBy("place")
        .count()
        .filter(F.col("count") >= _MIN_DENSE_BUCKET_SIZE)
        .orderBy(by_size)
        .limit(_MAX_BALLS)
    )
    return (
        skew_aware_join(
            bucketed_vectors,
            dense_buckets,
            ["place"],
            table_rows=_MAX_BALLS,
            key_counts=dense_buckets,
        )
        .select("place", "count", F.posexplode("embedding"))
        .groupBy("place", "count", "pos")
        .agg(F.avg("col").alias("mean"))
        .groupBy("place", "count")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"].alias(
                "centre"
            )
        )
        .filter(is_valid_vector(F.col("centre")))
        .orderBy(by_size)
        .toArrow()["centre"]
        .combine_chunks()
    )


def is_valid_vector(vector: Column) -> Column:
    """Check that the vector can be normalized: all components are finite and at least one is non-zero."""
    all_finite = F.forall(vector, lambda x: F.isnotnull(x) & (F.abs(x) < math.inf))
    return all_finite & F.exists(vector, lambda x: x != 0)
