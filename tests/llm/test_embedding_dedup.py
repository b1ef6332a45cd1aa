from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedscope.llm import embedding_dedup
from feedscope.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from feedscope.llm.embedding_dedup import cluster_embeddings
from feedscope.operators.reshape import create_small_df
from tests.llm.brute_force import find_min_reachable_ids
from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_sorted_tuples

SCHEMA = "vec_id long, embedding array<double>"


def make_vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit_vector = vector / np.linalg.norm(vector)
    noise = rng.normal(size=len(vector))
    orthogonal = noise - noise @ unit_vector * unit_vector
    return cosine * unit_vector + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def make_embeddings_df(spark, vectors):
    return create_small_df(
        spark,
        [(vec_id, vector.tolist()) for vec_id, vector in enumerate(vectors)],
        SCHEMA,
    ).repartition(3)


def test_fast_transform_matches_hadamard_matrix():
    matrix = (
        np.array([[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)])
        / 4
    )
    assert hadamard_transform(np.eye(16)) == pytest.approx(matrix)


def test_multi_probe_needs_fewer_hash_tables():
    single_probe, multi_probe = (
        CrossPolytopeHash.tuned(10**6, 0.95, 0.999, probes, seed=0) for probes in (1, 8)
    )
    assert (
        multi_probe.hashes == single_probe.hashes == 4
        and 3 * multi_probe.tables < single_probe.tables
    )
    assert (
        multi_probe.meeting_rate(0.95) > 0.995 and multi_probe.meeting_rate(0.0) < 0.001
    )


def test_links_and_clusters_match_brute_force_with_tiled_hot_cluster(
    spark, either_size
):
    rng = np.random.default_rng(1)
    vectors = list(rng.normal(size=(200, 48)))
    vectors += [
        make_vector_at_cosine(rng, vectors[0], rng.uniform(0.96, 0.999))
        for _ in range(150)
    ]
    vectors += [vectors[1]] * 30 + [vectors[1] * 7.0] + [vectors[205]] * 3
    vectors += [
        make_vector_at_cosine(rng, vectors[n], 0.9501 if n % 2 else 0.9499)
        for n in range(10, 50)
    ]
    for _ in range(25):
        vectors.append(make_vector_at_cosine(rng, vectors[-1], 0.96))
    unit_vectors = np.array([vector / np.linalg.norm(vector) for vector in vectors])
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    cluster_ids = find_min_reachable_ids(range(len(vectors)), adjacency)
    expected = [
        (n, adjacency[n].sum() - 1, cluster_ids[n], cluster_ids[n] == n)
        for n in range(len(vectors))
    ]
    assert (
        collect_sorted_tuples(
            cluster_embeddings(make_embeddings_df(spark, vectors), tile_size=32)
        )
        == expected
    )


def test_counts_links_in_large_dense_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    tile_stats = []
    original_tiles = embedding_dedup._tiles
    vectors = list(rng.normal(size=(4000, 64)))
    vectors += [
        make_vector_at_cosine(rng, vectors[0], 0.955 if n < 10 else 0.995)
        for n in range(2000)
    ]

    def spy_on_tiles(*args):
        tiles_df = original_tiles(*args)
        tile_stats.extend(
            tiles_df.agg(
                F.sum(F.col("n_homes") * F.size("members")), F.sum(F.size("members"))
            ).first()
        )
        return tiles_df

    monkeypatch.setattr(embedding_dedup, "_tiles", spy_on_tiles)
    result_df = cluster_embeddings(
        make_embeddings_df(spark, vectors), recall=1 - 1e-7, tile_size=16
    )
    unit_vectors = np.array([vector / np.linalg.norm(vector) for vector in vectors])
    assert collect_sorted_tuples(result_df, "vec_id", "n_links") == list(
        enumerate((unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1)
    )
    # Comparing all pairs in the cluster would take 4 million cosines and 250,000 vector copies per hash table.
    num_comparisons, num_copies = tile_stats
    assert num_comparisons < 2_000_000 and num_copies < 250_000


@pytest.mark.parametrize("dimensions", [64, 300])
def test_recall_just_above_threshold(spark, dimensions):
    rng = np.random.default_rng(2)
    originals = list(rng.normal(size=(1000, dimensions)))
    result_df = cluster_embeddings(
        make_embeddings_df(
            spark,
            originals
            + [make_vector_at_cosine(rng, vector, 0.9501) for vector in originals],
        )
    )
    link_counts = Counter(
        n_links for (n_links,) in collect_sorted_tuples(result_df, "n_links")
    )
    assert set(link_counts) <= {0, 1} and link_counts[1] >= 0.997 * 2000


def test_handles_edge_case_vectors_ids_and_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    valid_rows = [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (None, [3e200, 4e200]),
        (21, [3e-200, 4e-200]),
        (22, [3.0, 4.0, 0.0]),
    ]
    embeddings_df = with_conflicting_columns(
        create_small_df(spark, [*enumerate(invalid_vectors), *valid_rows], SCHEMA),
        "kept",
        "digest",
    )
    assert collect_sorted_tuples(cluster_embeddings(embeddings_df)) == [
        (None, 3, 20, False),
        *[(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))],
        *[(20, 3, 20, True), (20, 3, 20, True), (21, 3, 20, False), (22, 0, 22, True)],
    ]


def test_handles_empty_input(spark):
    assert cluster_embeddings(create_small_df(spark, [], SCHEMA)).collect() == []
