from collections import Counter
from random import Random

import numpy as np
import pytest
import xxhash

from feedscope.llm.buckets import with_component_id
from feedscope.llm.simhash import (
    CoveringCode,
    drop_near_duplicates,
    find_fingerprint_links,
    cluster_by_simhash,
)
from feedscope.operators.reshape import create_small_df
from tests.llm.brute_force import find_min_reachable_ids
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    generate_text,
    with_conflicting_columns,
    words_in,
)
from tests.support import collect_sorted_tuples


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = words_in(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def within_hamming_distance(fingerprints: list[int], max_distance: int) -> np.ndarray:
    return np.array(
        [
            [(a ^ b).bit_count() <= max_distance for b in fingerprints]
            for a in fingerprints
        ]
    )


def test_clusters_match_brute_force(spark, either_size):
    rng = Random(1)
    texts = [generate_text(rng, 400) for _ in range(30)]
    texts += [
        f"{rng.choice(texts[:3])} {generate_text(rng, rng.randint(1, 12))}"
        for _ in range(60)
    ]
    texts += [texts[5].title(), texts[6], generate_text(rng, 70_000), *EDGE_CASE_TEXTS]
    rows = [
        *enumerate(texts),
        (6, texts[6]),
        (None, texts[7]),
        (8, "another text with a repeated id"),
    ]
    doc_ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    component_ids = find_min_reachable_ids(
        doc_ids, within_hamming_distance(fingerprints, 4)
    )
    clusters_df = cluster_by_simhash(
        with_conflicting_columns(documents(spark, rows), "kept"), tile_size=8
    )
    assert Counter(
        collect_sorted_tuples(clusters_df, "doc_id", "fingerprint", "component_id")
    ) == Counter(zip(doc_ids, map(signed, fingerprints), component_ids))


@pytest.mark.parametrize(("blocks", "distance"), [(3, 4), (2, 4), (3, 1), (3, 6)])
def test_links_fingerprints_at_max_hamming_distance(spark, blocks, distance):
    rng = Random(2)

    def flip_bits(value: int, num_bits: int) -> int:
        start_bit = rng.randrange(64 - num_bits)
        return value ^ sum(
            1 << bit
            for bit in rng.sample(
                range(start_bit, rng.randint(start_bit + num_bits, 64)), num_bits
            )
        )

    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    fingerprints += [
        flip_bits(value, distance + (index % 5 == 0))
        for index, value in enumerate(fingerprints)
    ]
    fingerprints += [
        flip_bits(fingerprints[0], rng.randint(1, distance + 2)) for _ in range(300)
    ]
    nodes = create_small_df(
        spark, enumerate(map(signed, fingerprints)), "id long, node long"
    )
    components_df = with_component_id(
        nodes,
        find_fingerprint_links(nodes.select("node"), distance, blocks, tile_size=32),
        "id",
    )
    assert collect_sorted_tuples(components_df, "id", "component_id") == list(
        enumerate(
            find_min_reachable_ids(
                range(900), within_hamming_distance(fingerprints, distance)
            )
        )
    )


def test_covering_code_maps_words_to_codewords_within_radius_plus_threshold(spark):
    entries = collect_sorted_tuples(
        CoveringCode(first_bit=0, length=9, threshold=2).entries(
            spark.range(512).toDF("node")
        )
    )
    primary_entries = [
        (bucket >> 6, node) for bucket, node, is_primary in entries if is_primary
    ]
    codewords = {codeword for codeword, _ in primary_entries}
    assert (
        len(codewords) == 64
        and len(primary_entries) == 512
        and all(
            (codeword ^ node).bit_count() <= 1 for codeword, node in primary_entries
        )
    )
    expected = [
        (codeword, node)
        for codeword in sorted(codewords)
        for node in range(512)
        if (codeword ^ node).bit_count() <= 3
    ]
    assert [(bucket >> 6, node) for bucket, node, _ in entries] == expected


def test_deduplication_keeps_one_row_per_cluster(spark, either_size):
    text_a, text_b, text_c = (generate_text(Random(seed), 80) for seed in range(3))
    rows = [
        (5, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (None, text_c),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "kept")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, text_c),
        (3, text_a),
        (5, text_b),
        (8, None),
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
