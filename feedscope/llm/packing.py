"""Bucket sequences by length and batch them within a token budget.

Each sequence is padded to its bucket's upper boundary. Dynamic programming over the length histogram finds the
boundaries that minimize total padding across the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.llm.arrays import to_list_array, sizes_to_offsets, concat_ranges
from feedscope.llm.rows import pack_rows, unpack_rows, configure_arrow_batch_size
from feedscope.llm.subwords import Tokenizer, read_vocabulary
from feedscope.operators.joins import skew_aware_join
from feedscope.operators.ranking import with_row_number
from feedscope.operators.reshape import create_small_df
from feedscope.session import stored

PLACEMENT_COLUMNS = ("bucket", "padded_length", "batch_id", "slot")


def build_token_sequences(
    docs_df: DataFrame, max_length: int = 2048, vocabulary: str | None = None
) -> DataFrame:
    """Tokenize each text, including its end token, and split it into sequences of at most `max_length` tokens.

    Returns `doc_id`, `piece` (zero-based), `n_tokens` and `token_ids`. Texts are never truncated. Null or empty text
    produces one sequence containing only the end token. Duplicate rows produce duplicate sequences, empty input
    returns no rows, and extra columns are ignored.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1.")
    tokenizer = Tokenizer(read_vocabulary(vocabulary))

    def split_into_sequences(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        counts = -(-np.diff(offsets) // max_length)
        starts = (
            np.repeat(offsets[:-1], counts)
            + concat_ranges(np.zeros_like(counts), counts) * max_length
        )
        return to_list_array(
            to_list_array(ids.astype(np.int32), np.append(starts, offsets[-1])),
            sizes_to_offsets(counts),
        )

    @F.arrow_udf("array<array<int>>")
    def tokenize(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [split_into_sequences(*chunk) for chunk in tokenizer.encode_texts(texts)]
        )

    configure_arrow_batch_size(docs_df.sparkSession)
    sequences_df = docs_df.select(
        "doc_id",
        F.posexplode_outer(tokenize(F.make_valid_utf8("text"))).alias(
            "piece", "token_ids"
        ),
    )
    return sequences_df.select(
        "doc_id", "piece", F.size("token_ids").alias("n_tokens"), "token_ids"
    )


def assign_batches(
    sequences_df: DataFrame,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Add `PLACEMENT_COLUMNS` to each sequence (doc_id, piece, n_tokens, ...). Bucket, batch and slot are zero-based.

    Each batch holds as many padded sequences from one bucket as fit in `token_budget`; only a bucket's last batch may
    be partial. Sequences are assigned in a seeded pseudorandom order. Duplicate rows get distinct slots. A null length
    is treated as 0, and a length above the budget raises ValueError. Input columns are preserved, except that any
    named in `PLACEMENT_COLUMNS` are overwritten.
    """
    length = F.greatest(F.col("n_tokens").cast("int"), F.lit(0))
    packed_df = pack_rows(
        sequences_df,
        length=length,
        draw=F.xxhash64(F.lit(seed), "doc_id", "piece", length),
    )
    packed_df = stored(
        packed_df.withColumn("row_number", F.monotonically_increasing_id()), "sequences"
    )
    histogram = dict(
        packed_df.groupBy(F.least("length", F.lit(token_budget + 1))).count().collect()
    )
    if token_budget + 1 in histogram:
        raise ValueError(
            f"{histogram[token_budget + 1]} sequences are longer than the token budget."
        )

    layout = _plan_batch_layout(
        histogram, find_optimal_boundaries(histogram, buckets), token_budget
    )
    schema = (
        "length int, bucket int, padded_length int, batch_size int, first_batch long"
    )
    layout_df = create_small_df(sequences_df.sparkSession, layout, schema)
    bucketed_df = skew_aware_join(
        packed_df.drop("row"), layout_df, ["length"], table_rows=len(layout)
    )
    placements_df = with_row_number(
        bucketed_df, ["bucket"], ["draw", "row_number"]
    ).selectExpr(
        "row_number",
        "bucket",
        "padded_length",
        "first_batch + (position - 1) div batch_size as batch_id",
        "int((position - 1) % batch_size) as slot",
    )
    return unpack_rows(packed_df.join(placements_df, "row_number"), *PLACEMENT_COLUMNS)


def build_padded_batches(assigned_df: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per training batch with `doc_ids`, `lengths` and padded `input_ids`, each ordered by slot."""
    padding = F.array_repeat(F.lit(pad_id), F.col("padded_length") - F.col("n_tokens"))
    sequence = F.struct(
        "slot", "doc_id", "n_tokens", F.concat("token_ids", padding).alias("ids")
    )
    batches_df = assigned_df.groupBy("batch_id", "bucket").agg(
        F.sort_array(F.collect_list(sequence)).alias("rows")
    )
    return batches_df.selectExpr(
        "batch_id",
        "bucket",
        "rows.doc_id doc_ids",
        "rows.n_tokens lengths",
        "rows.ids input_ids",
    )


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return the upper boundaries of at most `buckets` buckets that minimize padding for a length histogram.

    `min_cost[j]` is the minimum padded token count for the j shortest lengths using the buckets added so far. The
    optimal start of the last bucket is non-decreasing in j, so divide and conquer adds each bucket in O(n log n).
    """
    if buckets < 1:
        raise ValueError("There must be at least one bucket.")
    lengths = np.array([0, *sorted(histogram)])
    cumulative_counts = sizes_to_offsets(
        [histogram[length] for length in sorted(histogram)]
    )
    min_cost = lengths * cumulative_counts
    backpointers = [np.zeros(len(lengths), int)]
    for _ in range(min(buckets, len(histogram)) - 1):
        prev_cost = min_cost
        min_cost = np.zeros_like(min_cost)
        best_start = np.zeros(len(lengths), int)
        stack = [(1, len(histogram), 0, len(histogram))]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                j = (low + high) // 2
                starts = np.arange(min_start, min(max_start + 1, j))
                costs = prev_cost[starts] + lengths[j] * (
                    cumulative_counts[j] - cumulative_counts[starts]
                )
                min_cost[j], best_start[j] = costs.min(), starts[costs.argmin()]
                stack += [
                    (low, j - 1, min_start, best_start[j]),
                    (j + 1, high, best_start[j], max_start),
                ]
        backpointers.append(best_start)

    boundaries, j = [], len(histogram)
    while j:
        boundaries.append(int(lengths[j]))
        j = backpointers.pop()[j]
    return boundaries[::-1]


def _plan_batch_layout(
    histogram: Mapping[int, int], boundaries: list[int], token_budget: int
) -> list[tuple]:
    """Return (length, bucket, padded length, batch size, bucket's first batch ID) for each distinct length."""
    layout, first_batch = [], 0
    for bucket, (lower, upper) in enumerate(zip([-1, *boundaries], boundaries)):
        lengths = [length for length in histogram if lower < length <= upper]
        batch_size = token_budget // max(upper, 1)
        layout += [
            (length, bucket, upper, batch_size, first_batch) for length in lengths
        ]
        first_batch += math.ceil(
            sum(histogram[length] for length in lengths) / batch_size
        )
    return layout
