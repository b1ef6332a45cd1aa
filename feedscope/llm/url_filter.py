"""URL allowlists and blocklists, stored as sorted arrays of 64-bit digests that executors memory-map.

Spark sorts the rules by digest, and each task writes its range partition as one file. All workers of an executor
share the mapped memory, so many millions of rules need no heap space and no shuffle of the web pages. Every digest
match is verified against the stored rule text, so hash collisions never affect a verdict.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.llm.arrays import from_list_array, concat_ranges
from feedscope.llm.rows import pack_rows, unpack_rows
from feedscope.llm.words import ascii_lower
from feedscope.session import materialize, new_work_dir
from feedscope.sources import folders

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Storage overhead per rule on top of its text: a digest, an offset and a verdict.
_BYTES_PER_RULE = 13


@dataclass(frozen=True)
class RuleIndex:
    """The index files of a rule list and its distinct rule shapes, as (host label count, path length) pairs."""

    files: list[str]
    shapes: list[list[int]]
    digest: Callable[[Column], Column]

    def best_rule(self, host: Column, path: Column) -> Column:
        """Return the longest matching `rule` and its `blocks` flag, or null if none. Ties go to the longer host."""
        files = self.files

        @F.arrow_udf("rule string, blocks boolean")
        def find_longest_match(candidates: pa.Array) -> pa.Array:
            return _find_longest_matching_rule(
                candidates, [SparkFiles.get(name) for name in files]
            )

        return find_longest_match(self._probes(host, path))

    def _probes(self, host: Column, path: Column) -> Column:
        """Build the URL's candidate rule and digest for each applicable rule shape, shorter hosts first."""
        shapes = F.from_json(F.lit(str(self.shapes)), "array<array<int>>")

        def build_candidate(shape: Column) -> Column:
            rule = F.concat(
                F.call_function("substring_index", host, F.lit("."), -shape[0]),
                F.left(path, shape[1]),
            )
            return F.struct(self.digest(rule).alias("digest"), rule.alias("rule"))

        return F.transform(
            F.filter(shapes, lambda shape: shape[1] <= F.length(path)), build_candidate
        )


def build_index(
    rules: DataFrame,
    max_bytes: int = 16 << 30,
    bytes_per_file: int = 32 << 20,
    digest: Callable[[Column], Column] = F.xxhash64,
) -> RuleIndex:
    """Index rules (host, path, verdict) and distribute the files to all executors, including those that start later.

    A null path is treated as empty and matches every URL of the host. Rules without a host or a known verdict are
    ignored, and block takes precedence if a rule has both verdicts. `bytes_per_file` is roughly what one task holds in
    memory while writing. Every node stores the full index on disk, so exceeding `max_bytes` raises `ValueError`.
    """
    spark = rules.sparkSession
    host = ascii_lower("host")
    path = F.coalesce("path", F.lit(""))
    path = F.when(path.startswith("/") | (path == ""), path).otherwise(
        F.concat(F.lit("/"), path)
    )
    valid_rules = rules.filter(
        host.rlike("^[^/]+$") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    deduped_rules = valid_rules.groupBy(host.alias("host"), path.alias("path")).agg(
        F.max("verdict").alias("verdict")
    )
    deduped_rules = materialize(
        deduped_rules.withColumn("rule", F.concat("host", "path"))
    )
    shape = F.array(F.size(F.split("host", r"\.")), F.length("path"))
    rule_bytes = F.octet_length("rule") + _BYTES_PER_RULE
    index_bytes, shapes = deduped_rules.agg(
        F.zeroifnull(F.sum(rule_bytes)), F.collect_set(shape)
    ).first()
    if index_bytes > max_bytes:
        raise ValueError(
            f"The index would take {index_bytes} bytes on every machine. Raise max_bytes if they have room."
        )

    is_blocked = F.col("verdict") == BLOCK
    entries = deduped_rules.select(
        digest(F.col("rule")).alias("digest"), "rule", is_blocked.alias("blocks")
    )
    file_uris = (
        _write_index_files(entries, math.ceil(index_bytes / bytes_per_file))
        if index_bytes
        else []
    )
    for uri in file_uris:
        spark.sparkContext.addFile(uri)
    return RuleIndex(
        [uri.rpartition("/")[2] for uri in file_uris], sorted(shapes), digest
    )


def apply_url_rules(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Add each `url`'s `host`, `path`, longest matching `rule` and `verdict`, using `default` if no rule matches.

    A rule matches its host and all subdomains when its path is a prefix of the URL's. The host runs from the first
    `://` to `/`, `?`, `#` or the end, and is ASCII-lowercased. A URL that is null or has no `://` has an empty host
    and path. Rows are evaluated independently. Input columns are preserved unless one of the four new ones replaces them.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed = pack_rows(pages, host=ascii_lower(host), path=path)
    with_best_rule = parsed.withColumn(
        "best", index.best_rule(F.col("host"), F.col("path"))
    )
    verdict = (
        F.when(F.isnull("best"), default)
        .when(F.col("best.blocks"), BLOCK)
        .otherwise(ALLOW)
    )
    with_verdict = with_best_rule.withColumns(
        {"rule": F.col("best.rule"), "verdict": verdict}
    )
    return unpack_rows(with_verdict, "host", "path", "rule", "verdict")


def _write_index_files(entries: DataFrame, n_files: int) -> list[str]:
    """Write the entries to the shared work directory, sorted by `digest`, and return the file URIs.

    Each file is an uncompressed Arrow stream, allowing zero-copy reads when memory-mapped. Spark's text writer stores
    it byte for byte on any file system and commits only one attempt per task. Arrow ignores the trailing newline it adds.
    """

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch_list[0].schema) as writer:
                writer.write_batch(pa.concat_batches(batch_list))
            yield pa.record_batch({"content": [sink.getvalue().to_pybytes()]})

    spark = entries.sparkSession
    output_dir = new_work_dir(entries.sparkSession, "url-rules")
    sorted_entries = entries.repartitionByRange(n_files, "digest").sortWithinPartitions(
        "digest"
    )
    streams = sorted_entries.mapInArrow(serialize_partition, "content binary")
    streams.select(F.col("content").cast("string")).write.text(
        output_dir, compression="none"
    )
    return sorted(spark.read.text(output_dir).inputFiles())


def _find_longest_matching_rule(
    candidate_lists: pa.ListArray, paths: list[str]
) -> pa.StructArray:
    """Return each URL's longest candidate in the index, by binary search on the digest and then a text comparison."""
    candidates, offsets = from_list_array(candidate_lists)
    digests = candidates.field("digest").to_numpy()
    texts = candidates.field("rule")
    is_match, is_blocked = np.zeros((2, len(candidates)), bool)
    digest_order = np.argsort(digests)
    sorted_digests = digests[digest_order]
    for path in paths:
        with pa.memory_map(path) as mapped_file:
            shard = pa.ipc.open_stream(mapped_file).read_all()
            shard_digests = shard["digest"].to_numpy()
            min_digest, max_digest = shard_digests[[0, -1]]
            candidate_indices = digest_order[
                sorted_digests.searchsorted(min_digest) : sorted_digests.searchsorted(
                    max_digest, "right"
                )
            ]
            starts, ends = (
                np.searchsorted(shard_digests, digests[candidate_indices], side)
                for side in ("left", "right")
            )
            candidate_indices, hits = np.repeat(
                candidate_indices, ends - starts
            ), shard.take(concat_ranges(starts, ends - starts))
            is_exact = pc.equal(hits["rule"], texts.take(candidate_indices)).to_numpy()
            (
                is_match[candidate_indices[is_exact]],
                is_blocked[candidate_indices[is_exact]],
            ) = (True, hits["blocks"].to_numpy()[is_exact])
    match_indices = np.flatnonzero(is_match)
    match_indices = match_indices[
        np.argsort(pc.utf8_length(texts.take(match_indices)).to_numpy(), kind="stable")
    ]
    best_indices = np.full(len(candidate_lists), -1)
    np.maximum.at(
        best_indices,
        offsets.searchsorted(match_indices, "right") - 1,
        np.arange(len(match_indices)),
    )
    rules = pa.StructArray.from_arrays(
        [texts.take(match_indices), pa.array(is_blocked[match_indices])],
        ["rule", "blocks"],
    )
    return rules.take(pa.array(best_indices, mask=best_indices < 0))
