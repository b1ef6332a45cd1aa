"""Exact substring deduplication: remove long repeated byte sequences using a suffix array partitioned by Spark.

A *window* is the first `min_length` bytes of a suffix. Equal windows have the same minimizer (lowest q-gram hash),
which is used as the bucket key. Adjacent windows usually share a minimizer and are grouped into a *segment*.

1. Only segment metadata is shuffled at first. A segment that is alone in its bucket needs no further work,
   unless it is periodic and so might contain duplicate windows itself.
2. The bytes of the remaining segments are shuffled by bucket, where bucket-pointer refinement sorts their suffixes and
   finds duplicate windows. Only two copies of identical segments are sorted; the result applies to the rest.
3. A hot bucket with too many distinct segments, such as at the boundary of a widely quoted passage, is not sorted in a
   single task. Its segments repeat these steps with longer q-grams. Once the q-gram covers the whole window, the
   segments in a bucket no longer differ.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.llm.arrays import (
    to_list_array,
    from_list_array,
    from_binary_array,
    sizes_to_offsets,
    row_sums,
    slices,
)
from feedscope.llm.rows import pack_rows, unpack_rows, configure_arrow_batch_size
from feedscope.llm.suffix_array import compute_bucket_pointers
from feedscope.operators.joins import skew_aware_join
from feedscope.operators.reshape import union_by_name
from feedscope.session import materialize, get_shuffle_partitions, stored

# Texts use a composite key because ids may be null or duplicated. Copies with different ids are spread across tasks.
_TEXT_KEYS = ["id_hash", "text_hash"]

_SEGMENT = pa.struct(
    {
        "bucket": pa.int64(),
        "digest": pa.int64(),
        "offset": pa.int32(),
        "size": pa.int32(),
        "is_periodic": pa.bool_(),
    }
)

_WINDOWS_PER_CHUNK = 1 << 16
_WINDOWS_PER_SEGMENT = 1024
_BYTES_PER_SORT = 1 << 16
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 400, max_bucket_segments: int = 2048
) -> DataFrame:
    """Add `removed`, the maximal spans (start, end) of repeated bytes, and `kept_bytes`, the remaining bytes in order.

    A byte of UTF-8 text is removed if it is part of a `min_length`-byte substring that also occurs elsewhere, including
    at an overlapping position in the same text. All occurrences are removed, and substrings never cross document
    boundaries. Spans can split a multi-byte character; use `decode_kept_bytes` to get valid text.
    `max_bucket_segments` affects only performance.

    Null text is treated as empty, and duplicate rows count as repeated text. Empty input returns no rows. Input columns
    are preserved unless they share a name with a new column.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1.")
    configure_arrow_batch_size(docs.sparkSession)
    content = F.coalesce("text", F.lit("")).cast("binary")
    texts = pack_rows(
        docs,
        id_hash=F.xxhash64("doc_id"),
        text_hash=F.xxhash64(content),
        start=F.lit(0),
        bytes=content,
    )
    spans = _find_repeated_spans(texts.drop("row"), min_length, max_bucket_segments)
    bounds = spans.groupBy(*_TEXT_KEYS).agg(
        *[F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "end")]
    )
    merged_spans = stored(
        bounds.select(
            *_TEXT_KEYS, _merge_spans(F.col("start"), F.col("end")).alias("removed")
        ),
        "repeated-runs",
    )
    (n_spans,) = merged_spans.agg(F.zeroifnull(F.sum(F.size("removed")))).first()
    no_hot_keys = merged_spans.limit(0).select(*_TEXT_KEYS, F.lit(0).alias("count"))
    with_spans = skew_aware_join(
        texts,
        merged_spans,
        _TEXT_KEYS,
        how="left",
        table_rows=n_spans,
        key_counts=no_hot_keys,
    )
    with_spans = with_spans.withColumn("removed", F.coalesce("removed", F.array()))
    deduplicated = with_spans.withColumn(
        "kept_bytes", _remove_spans(F.col("bytes"), F.col("removed"))
    )
    return unpack_rows(deduplicated, "removed", "kept_bytes")


def decode_kept_bytes(kept_bytes: Column) -> Column:
    """Decode the remaining bytes as UTF-8, replacing partially removed characters with U+FFFD."""
    return F.make_valid_utf8(kept_bytes.cast("string"))


def _find_repeated_spans(
    texts: DataFrame, length: int, max_bucket_segments: int
) -> DataFrame:
    """Return possibly overlapping spans (text keys, start, end) that cover exactly the repeated windows."""
    spans = []
    for qgram_size in sorted({max(length // 6, 1), length - length // 12, length}):
        segments = stored(_split_into_segments(texts, length, qgram_size), "segments")
        distinct_segments = stored(_get_distinct_segments(segments), "segment-variants")
        hot_buckets = (
            distinct_segments.groupBy("bucket")
            .count()
            .filter((F.col("count") > max_bucket_segments) & (qgram_size < length))
        )
        flagged = skew_aware_join(
            distinct_segments,
            hot_buckets.select("bucket", F.lit(True).alias("is_crowded")),
            ["bucket"],
            how="left",
        )
        fetched = stored(
            _fetch_segment_bytes(texts, flagged.fillna(False)), "segment-bytes"
        )
        spans += [
            _find_extra_copy_spans(segments, distinct_segments),
            _sort_buckets(fetched.filter("not is_crowded"), length),
        ]
        texts = fetched.filter("is_crowded").select(*_TEXT_KEYS, "start", "bytes")
        if texts.isEmpty():
            break
    return union_by_name(spans).distinct()


def _split_into_segments(texts: DataFrame, length: int, qgram_size: int) -> DataFrame:
    """Split (text keys, start, bytes) rows into segments with `bucket`, `digest`, `size`, `is_periodic` and `place`."""

    @F.arrow_udf(
        "array<struct<bucket: long, digest: long, offset: int, size: int, is_periodic: boolean>>"
    )
    def segment_texts(contents: pa.Array) -> pa.Array:
        return _segment_batch(contents, length, qgram_size)

    segments = texts.select(
        *_TEXT_KEYS, "start", F.inline_outer(segment_texts("bytes"))
    ).filter(F.isnotnull("bucket"))
    location = F.struct(*_TEXT_KEYS, "start", "offset")
    return segments.select(
        "bucket", "digest", "size", "is_periodic", location.alias("place")
    )


def _get_distinct_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate segments in buckets that may contain repeats, keeping each one's `count` and up to two `places`."""
    bucket_stats = segments.groupBy("bucket").agg(
        F.count("*").alias("count"), F.max("is_periodic").alias("is_periodic")
    )
    candidate_buckets = materialize(bucket_stats.filter("count > 1 or is_periodic"))
    candidates = skew_aware_join(
        segments,
        candidate_buckets.select("bucket"),
        ["bucket"],
        table_rows=candidate_buckets.count(),
        key_counts=candidate_buckets,
    )
    locations = F.slice(
        F.array(F.min("place"), F.max("place")),
        1,
        F.least(F.count("*"), F.lit(2)).cast("int"),
    )
    return candidates.groupBy("bucket", "digest", "size").agg(
        F.count("*").alias("count"), locations.alias("places")
    )


def _find_extra_copy_spans(
    segments: DataFrame, distinct_segments: DataFrame
) -> DataFrame:
    """Return the spans of segments that occur more than twice, since only two copies are sorted."""
    frequent = distinct_segments.filter("count > 2").select("bucket", "digest", "count")
    copies = skew_aware_join(
        segments, frequent.drop("count"), ["bucket", "digest"], key_counts=frequent
    )
    locations = copies.select("place.*", "size")
    return locations.selectExpr(
        *_TEXT_KEYS, "start + offset as start", "start + offset + size as end"
    )


def _fetch_segment_bytes(texts: DataFrame, distinct_segments: DataFrame) -> DataFrame:
    """Fetch the `bytes` at each segment location. Byte ranges are grouped so each text is joined only once."""
    join_keys = [*_TEXT_KEYS, "start"]
    locations = distinct_segments.select(
        "*", F.posexplode("places").alias("copy", "place")
    ).select("*", "place.*")
    byte_ranges = F.collect_list(
        F.struct("bucket", "is_crowded", "copy", "offset", "size")
    ).alias("wanted")
    joined = texts.join(
        locations.groupBy(*join_keys).agg(byte_ranges).hint("shuffle_hash"), join_keys
    )
    return joined.select(*join_keys, "bytes", F.inline("wanted")).selectExpr(
        "bucket",
        "is_crowded",
        "copy",
        *_TEXT_KEYS,
        "start + offset as start",
        "substr(bytes, offset + 1, size) as bytes",
    )


def _sort_buckets(fetched: DataFrame, length: int) -> DataFrame:
    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segments, offsets = from_list_array(batch["segments"])
            sizes = row_sums(
                pc.binary_length(segments.field("bytes")).to_numpy(), offsets
            )
            for chunk in slices(sizes, _BYTES_PER_SORT):
                yield _find_duplicate_windows(
                    segments[offsets[chunk.start] : offsets[chunk.stop]], length
                )

    buckets = fetched.repartition(
        get_shuffle_partitions(fetched.sparkSession), "bucket"
    ).groupBy("bucket")
    segments_by_bucket = buckets.agg(
        F.collect_set(F.struct("copy", *_TEXT_KEYS, "start", "bytes")).alias("segments")
    )
    return segments_by_bucket.mapInArrow(
        find_duplicates, "id_hash long, text_hash long, start int, end int"
    )


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given independently sorted arrays of their starts and ends."""
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(content))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )
    return F.concat_ws("", gaps).cast("binary")


def _segment_batch(contents: pa.Array, length: int, qgram_size: int) -> pa.ListArray:
    """Group each text's consecutive windows by minimizer. Only periodic text reaches the segment size limit."""
    data, offsets = from_binary_array(contents)
    boundaries = [offsets[:0]]
    minimizers = [offsets[:0]]
    previous = None
    for chunk_start in range(0, len(data) - length + 1, _WINDOWS_PER_CHUNK):
        values = _compute_minimizers(
            data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + length - 1],
            length,
            qgram_size,
        )
        change_indices = np.flatnonzero(
            np.diff(values, prepend=previous if chunk_start else ~values[0])
        )
        boundaries.append(chunk_start + change_indices)
        minimizers.append(values[change_indices])
        previous = values[-1]
    boundaries = np.concatenate(boundaries).tolist()
    minimizers = np.concatenate(minimizers).tolist()

    segments, counts = [], []
    for text_start, text_end in zip(offsets.tolist(), offsets[1:].tolist()):
        start = text_start
        boundary_index = bisect_right(boundaries, text_start)
        previous_count = len(segments)
        while start <= text_end - length:
            next_boundary = (
                boundaries[boundary_index]
                if boundary_index < len(boundaries)
                else text_end
            )
            stop = min(
                next_boundary, start + _WINDOWS_PER_SEGMENT, text_end - length + 1
            )
            content = data[start : stop + length - 1].tobytes()
            n_windows = stop - start
            # If two windows in the segment are equal, the bytes common to all its windows recur at a later offset.
            is_periodic = content.find(content[n_windows - 1 : length], n_windows) >= 0
            digest = xxhash.xxh3_64_intdigest(content) - 2**63
            segments.append(
                (
                    minimizers[boundary_index - 1],
                    digest,
                    start - text_start,
                    len(content),
                    is_periodic,
                )
            )
            start = stop
            boundary_index = boundary_index + (stop == next_boundary)
        counts.append(len(segments) - previous_count)
    return to_list_array(pa.array(segments, _SEGMENT), sizes_to_offsets(counts))


def _compute_minimizers(data: np.ndarray, length: int, qgram_size: int) -> np.ndarray:
    """Return each window's minimum q-gram hash. Hashes and sliding minima are both computed by doubling the width."""
    values, width = data.astype(np.uint64), 1
    while width < length:
        step = (
            min(width, qgram_size - width)
            if width < qgram_size
            else min(width - qgram_size + 1, length - width)
        )
        if width < qgram_size:
            mixed = values[:-step] * _ODD_MULTIPLIER
            values = (
                (mixed ^ mixed >> np.uint64(29)) + values[step:]
            ) * _ODD_MULTIPLIER
        else:
            values = np.minimum(values[:-step], values[step:])
        width += step
    return values.view(np.int64)


def _find_duplicate_windows(segments: pa.StructArray, length: int) -> pa.RecordBatch:
    """Return spans of consecutive duplicate windows, identified by a shared bucket pointer in the suffix array."""
    data, offsets = from_binary_array(segments.field("bytes"))
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    pointers = compute_bucket_pointers(data, suffix_lengths, length)
    duplicates = np.flatnonzero(
        (np.bincount(pointers)[pointers] > 1) & (suffix_lengths >= length)
    )
    segment_ids = np.searchsorted(offsets, duplicates, "right") - 1
    # Adding the segment id creates a gap that prevents windows from different segments from merging.
    is_start = np.diff(duplicates + segment_ids, prepend=-2) > 1
    first_windows, last_windows, segment_ids = (
        duplicates[is_start],
        duplicates[np.roll(is_start, -1)],
        segment_ids[is_start],
    )
    shift = segments.field("start").to_numpy()[segment_ids] - offsets[segment_ids]
    spans = {
        "start": (first_windows + shift).astype(np.int32),
        "end": (last_windows + shift + length).astype(np.int32),
    }
    return pa.record_batch(
        {name: segments.field(name).take(segment_ids) for name in _TEXT_KEYS} | spans
    )
