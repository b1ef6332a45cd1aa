"""Near-duplicate detection with SimHash (Charikar, 2002) and an anchor-point similarity join (Afrati et al., 2012).

The anchors are the codewords of a covering code. Each fingerprint is replicated to every anchor within the covering
radius plus the threshold. By the triangle inequality, its nearest anchor then receives every fingerprint within the
threshold of it, so comparing per anchor finds all matching pairs.

A single Hamming code over all 64 bits would replicate each fingerprint to over 100,000 anchors. Instead, the bits are
split into blocks, each with its own code and threshold, so that any matching pair is within some block's threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, islice, repeat
from operator import add, xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.llm.buckets import (
    count_bucket_entries,
    find_close_pairs,
    build_tiles,
    with_component_id,
)
from feedscope.llm.rows import apply_copy_counts, row_key, configure_arrow_batch_size
from feedscope.operators.components import label_local_components
from feedscope.operators.joins import skew_aware_join
from feedscope.operators.reshape import union_by_name
from feedscope.session import materialize, get_shuffle_partitions

_HASH_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 16

# At Hamming distance 4, three blocks replicate each fingerprint 33 times and compare it with 1 in 7,000 of the others.
# Two blocks need 188 copies but compare only 1 in 700,000, which is cheaper above roughly this many fingerprints.
_LARGE_FINGERPRINT_COUNT = 1_000_000_000


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    n_blocks: int | None = None,
    tile_size: int = 1024,
) -> DataFrame:
    """Return one row per document with `doc_id`, `row_hash`, `fingerprint` (signed), `component_id` and `kept`.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the smallest id in the
    connected component. Exactly one row per component is marked `kept`: the one with the smallest id, even with
    duplicate rows or null ids. `n_blocks` and `tile_size` affect only performance. Null texts and texts without words
    have fingerprint 0 and are clustered normally. Empty input returns no rows, and other columns are ignored.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    configure_arrow_batch_size(docs.sparkSession)
    keys = [column.alias(name) for name, column in row_key().items()]
    rows = docs.select(
        *keys, compute_fingerprints(F.col("text").cast("binary")).alias("node")
    )
    rows = materialize(rows.withColumn("row_number", F.monotonically_increasing_id()))
    n_blocks = n_blocks or (3 if rows.count() < _LARGE_FINGERPRINT_COUNT else 2)
    edges = find_fingerprint_links(
        rows.select("node"), max_distance, n_blocks, tile_size
    )
    clustered = with_component_id(rows, edges, "doc_id")

    first_row = F.min_by(
        "row_number", F.struct(F.isnull("doc_id"), "doc_id", "row_hash", "row_number")
    )
    representatives = (
        clustered.groupBy("label")
        .agg(first_row.alias("keeper"), F.count("*").alias("count"))
        .filter("count > 1")
    )
    is_representative = F.coalesce(F.col("keeper") == F.col("row_number"), F.lit(True))
    return skew_aware_join(
        clustered, representatives.drop("count"), ["label"], how="left"
    ).select(
        "doc_id",
        "row_hash",
        F.col("node").alias("fingerprint"),
        "component_id",
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the representative document of each cluster from `cluster_by_simhash`, with all its columns."""
    return apply_copy_counts(
        docs, cluster_by_simhash(docs, shingle_words, max_distance), F.col("kept")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed SimHash: each bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Only ASCII letters are lower-cased. A text with fewer than `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


@dataclass(frozen=True)
class CoveringCode:
    """A Hamming code with covering radius 1, lengthened to span `length` bits starting at `first_bit`.

    Flipping bit i XORs the syndrome with `_syndrome_of(i)`, and these values cover every nonzero syndrome.
    """

    first_bit: int
    length: int
    threshold: int

    RADIUS = 1

    @classmethod
    def for_blocks(cls, n_blocks: int, max_distance: int) -> list[CoveringCode]:
        """Build per-block codes such that any pair within `max_distance` bits is within some block's threshold."""
        if n_blocks < 2 or not 0 <= max_distance < 4 * n_blocks:
            raise ValueError(
                "Use at least two blocks, and one for every four bits of distance."
            )
        blocks = zip(
            np.array_split(range(64), n_blocks),
            np.array_split(range(max_distance + 1), n_blocks),
        )
        return [
            cls(int(bits[0]), len(bits), len(distances) - 1)
            for bits, distances in blocks
            if len(distances)
        ]

    def steps_to_anchors(self) -> list[list[int]]:
        """Return, per syndrome, the XOR masks that reach each codeword within radius plus threshold, nearest first."""
        masks: list[list[int]] = [[] for _ in range(2**self._checks)]
        for weight in range(self.RADIUS + self.threshold + 1):
            for bits in combinations(range(self.length), weight):
                masks[reduce(xor, map(self._syndrome_of, bits), 0)].append(
                    sum(1 << bit for bit in bits)
                )
        return masks

    def entries(self, nodes: DataFrame) -> DataFrame:
        """Explode each fingerprint `node` into one row per anchor in range (`bucket`). `is_home` marks the nearest."""
        block = F.shiftrightunsigned("node", self.first_bit).bitwiseAND(
            2**self.length - 1
        )
        masks = F.from_json(F.lit(str(self.steps_to_anchors())), "array<array<long>>")
        exploded = nodes.select(
            "node", F.posexplode(masks[self._syndrome(block)]).alias("nearness", "step")
        )
        anchor = F.shiftleft(block.bitwiseXOR(F.col("step")), 6) + self.first_bit
        return exploded.select(
            anchor.alias("bucket"), "node", (F.col("nearness") == 0).alias("is_home")
        )

    @property
    def _checks(self) -> int:
        return (self.length + 1).bit_length() - 1

    def _syndrome_of(self, bit: int) -> int:
        return bit % (2**self._checks - 1) + 1

    def _syndrome(self, block: Column) -> Column:
        def compute_parity(check_index: int) -> Column:
            parity_mask = sum(
                1 << bit
                for bit in range(self.length)
                if self._syndrome_of(bit) >> check_index & 1
            )
            return F.bit_count(block.bitwiseAND(parity_mask)) % 2 * 2**check_index

        return reduce(add, map(compute_parity, range(self._checks)))


def find_fingerprint_links(
    nodes: DataFrame, max_distance: int, n_blocks: int = 3, tile_size: int = 1024
) -> DataFrame:
    """Return edges (a, b) that give the same connected components as all pairs within `max_distance` bits.

    Fingerprints are deduplicated and each task reduces its pairs to star graphs, to avoid emitting all pairs in a cluster.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten().to_numpy()
            bits = members.view(np.uint64)
            for pairs in find_close_pairs(
                batch,
                lambda a, b: np.bitwise_count(bits[a, None] ^ bits[b]) <= max_distance,
            ):
                roots = members[label_local_components(len(members), *pairs)]
                yield pa.record_batch(
                    {"a": roots[roots != members], "b": members[roots != members]}
                )

    distinct_nodes = materialize(
        nodes.distinct().repartition(get_shuffle_partitions(nodes.sparkSession), "node")
    )
    entries = union_by_name(
        code.entries(distinct_nodes)
        for code in CoveringCode.for_blocks(n_blocks, max_distance)
    )
    hot_buckets = materialize(
        count_bucket_entries(entries).filter(F.col("count") > tile_size)
    )
    with_counts = skew_aware_join(
        entries,
        hot_buckets,
        ["bucket"],
        how="left",
        table_rows=hot_buckets.count(),
        key_counts=hot_buckets,
    )
    return (
        build_tiles(with_counts, F.col("node"), tile_size)
        .mapInArrow(compare_tiles, "a long, b long")
        .distinct()
    )
