from bisect import bisect_left
from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedscope.llm import substring_dedup
from feedscope.llm.substring_dedup import decode_kept_bytes, remove_repeated_substrings
from feedscope.llm.suffix_array import compute_bucket_pointers
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def reference_removal(rows: list[tuple], min_length: int) -> Counter:
    encoded_texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[start : start + min_length]
        for data in encoded_texts
        for start in range(len(data) - min_length + 1)
    )
    expected = Counter()
    for (doc_id, _), data in zip(rows, encoded_texts):
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if window_counts[data[start : start + min_length]] > 1:
                duplicate_mask[start : start + min_length] = True
        runs = [
            list(offsets)
            for is_duplicate, offsets in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        kept_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        expected[doc_id, tuple((run[0], run[-1] + 1) for run in runs), kept_bytes] += 1
    return expected


def collect_removal_results(docs, *args) -> Counter:
    rows = remove_repeated_substrings(docs, *args).collect()
    return Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in rows
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\0", max_size=70).map(str.encode), max_size=5),
    st.integers(1, 60),
)
def test_bucket_pointers_match_sorted_suffix_ranks(texts, depth):
    texts = [*texts, *[text * 3 for text in texts[:2]]]
    suffixes = [text[start:][:depth] for text in texts for start in range(len(text))]
    suffix_lengths = np.array(
        [len(text) - start for text in texts for start in range(len(text))], int
    )
    sorted_suffixes = sorted(suffixes)
    actual = compute_bucket_pointers(
        np.frombuffer(b"".join(texts), np.uint8), suffix_lengths, depth
    )
    assert actual.tolist() == [
        bisect_left(sorted_suffixes, suffix) for suffix in suffixes
    ]


def test_removal_matches_brute_force(spark, either_size):
    rng = Random(1)
    base_text = "".join(rng.choices("abcdefghij ", k=3000))
    texts = [generate_text(rng, rng.randint(20, 600)) for _ in range(30)]
    texts += [
        f"<{base_text[:399]}>",
        f"[{base_text[:399]}]",
        f"<{base_text[500:900]}>",
        f"[{base_text[500:900]}]",
    ]
    texts += [
        base_text[1000:1300],
        base_text[1300:1600],
        base_text[1000:1600],
        f"{base_text[2000:2450]} twice {base_text[2000:2450]}",
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "x" + "c" * 5000 + "y",
        "é" * 300,
        "period " * 70,
        *[texts[0]] * 12,
        *EDGE_CASE_TEXTS,
    ]
    texts += [text[:700] + "edit" + text[703:] for text in texts[:10]] + [
        generate_text(rng, 25_000) + texts[11]
    ]
    rows = [
        *enumerate(texts),
        *[(12, texts[12])] * 4,
        (13, texts[14] + "!"),
        (None, texts[15]),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "start", "bytes", "removed")
    assert collect_removal_results(docs) == reference_removal(rows, 400)


def test_frequent_passage_boundaries_are_exact_with_bounded_bucket_size(
    spark, monkeypatch
):
    rng, max_bucket_sizes = Random(2), []
    passage = generate_text(rng, 120)
    rows = [
        (n, f"{generate_text(rng, 70)} {passage} {generate_text(rng, 70)}")
        for n in range(150)
    ]
    sort_buckets = substring_dedup._sort_buckets

    def sort_buckets_spy(bucketed_df, length):
        max_bucket_sizes.append(
            bucketed_df.groupBy("bucket").count().agg(F.max("count")).first()[0] or 0
        )
        return sort_buckets(bucketed_df, length)

    monkeypatch.setattr(substring_dedup, "_sort_buckets", sort_buckets_spy)
    assert collect_removal_results(documents(spark, rows), 400, 8) == reference_removal(
        rows, 400
    )
    assert len(max_bucket_sizes) == 3 and max(max_bucket_sizes) <= 2 * 8


@pytest.mark.parametrize("length", [1, 9, 14])
def test_short_strings_over_binary_alphabet(spark, length):
    rng = Random(length)
    rows = [
        (n, "".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(3 * length)
    ]
    assert collect_removal_results(
        documents(spark, rows), length, 16
    ) == reference_removal(rows, length)


def test_split_multibyte_character_decodes_to_replacement_character(spark):
    deduplicated_df = remove_repeated_substrings(
        documents(spark, [(1, "0123456789é!"), (2, "0123456789è?")]), 8
    )
    assert collect_sorted_tuples(
        deduplicated_df.select("doc_id", decode_kept_bytes(F.col("kept_bytes")))
    ) == [(1, "�!"), (2, "�?")]


def test_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
