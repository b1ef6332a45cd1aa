from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedscope.llm.packing import (
    assign_batches,
    find_optimal_boundaries,
    build_padded_batches,
    build_token_sequences,
)
from feedscope.llm.subwords import Tokenizer, read_vocabulary
from feedscope.operators.reshape import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

SEQUENCES_SCHEMA = "doc_id long, piece int, n_tokens int"


def count_padded_tokens(histogram: dict[int, int], boundaries: list[int]) -> int:
    return sum(
        count * boundaries[bisect_left(boundaries, length)]
        for length, count in histogram.items()
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 50), min_size=1, max_size=11),
    st.integers(1, 6),
)
def test_optimal_boundaries_minimize_padding(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = [
        [*subset, max_length]
        for count in range(num_buckets)
        for subset in combinations(shorter_lengths, count)
    ]
    actual = find_optimal_boundaries(histogram, num_buckets)
    assert actual in candidates
    assert count_padded_tokens(histogram, actual) == min(
        count_padded_tokens(histogram, candidate) for candidate in candidates
    )


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(read_vocabulary())


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.text("ab1 's.  \n\té\x1c\x85\xa0\u2028\u3000", max_size=30),
        min_size=1,
        max_size=6,
    )
)
def test_batch_encoding_matches_per_text_encoding(tokenizer, texts):
    ((token_ids, offsets),) = tokenizer.encode_texts(pa.array(texts))
    expected = [
        [*tokenizer.encoding.encode_ordinary(text), tokenizer.end] for text in texts
    ]
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == expected


def test_token_sequences_decode_to_original_texts(spark, tokenizer):
    rng = Random(1)
    texts = [
        *[generate_text(rng, rng.randint(1, 300)) for _ in range(40)],
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        "x" + " " * 1_500_000,
    ]
    tokens_by_doc = defaultdict(list)
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    for doc_id, piece, n_tokens, token_ids in collect_sorted_tuples(
        build_token_sequences(docs, 64)
    ):
        assert (
            n_tokens == len(token_ids) <= 64
            and len(tokens_by_doc[doc_id]) == 64 * piece
        )
        tokens_by_doc[doc_id] += token_ids
    assert [
        tokenizer.encoding.decode(token_ids[:-1])
        for token_ids in tokens_by_doc.values()
    ] == [text or "" for text in texts]
    assert {token_ids[-1] for token_ids in tokens_by_doc.values()} == {tokenizer.end}


def test_batches_are_full_and_within_token_budget(spark, either_size):
    rng = Random(2)
    rows = [(n, 0, 100 if n % 3 == 0 else rng.randint(1, 100)) for n in range(3000)]
    rows += [(None, 0, 7)] * 50 + [(1, 1, None)]
    sequences = with_conflicting_columns(
        create_small_df(spark, rows, SEQUENCES_SCHEMA).repartition(3), "slot", "length"
    )
    assigned = assign_batches(sequences, buckets=5, token_budget=1000).collect()
    assert Counter(
        (row.doc_id, row.piece, row.n_tokens) for row in assigned
    ) == Counter(rows)
    boundaries = find_optimal_boundaries(
        Counter(n_tokens or 0 for *_, n_tokens in rows), 5
    )
    batches = defaultdict(list)
    for row in assigned:
        assert (
            row.bucket == bisect_left(boundaries, row.n_tokens or 0)
            and row.padded_length == boundaries[row.bucket]
        )
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 1000
        assert len(slots) == 1000 // length or (batch_id + 1, length) not in batches


def test_batch_assignment_is_independent_of_partitioning(spark):
    sequences = create_small_df(
        spark, [(n // 2, n % 2, n % 37 + 1) for n in range(500)], SEQUENCES_SCHEMA
    )
    assert collect_sorted_tuples(
        assign_batches(sequences, 4, 200)
    ) == collect_sorted_tuples(assign_batches(sequences.repartition(7), 4, 200))


def test_padded_batches_have_uniform_length_and_preserve_tokens(spark):
    sequences = build_token_sequences(
        documents(spark, [(n, generate_text(Random(n), n)) for n in range(60)]), 32
    )
    actual = Counter()
    for batch in build_padded_batches(
        assign_batches(sequences, 3, 128), pad_id=-1
    ).collect():
        assert len({len(ids) for ids in batch.input_ids}) == 1
        for doc_id, length, ids in zip(
            batch.doc_ids, batch.lengths, batch.input_ids, strict=True
        ):
            assert set(ids[length:]) <= {-1}
            actual[doc_id, tuple(ids[:length])] += 1
    assert actual == Counter(
        (doc_id, tuple(ids))
        for doc_id, ids in collect_sorted_tuples(sequences, "doc_id", "token_ids")
    )


def test_rejects_sequence_exceeding_token_budget(spark):
    with pytest.raises(ValueError, match="longer than the token budget"):
        assign_batches(
            create_small_df(spark, [(1, 0, 11)], SEQUENCES_SCHEMA), token_budget=10
        )


def test_empty_input(spark):
    assert assign_batches(build_token_sequences(documents(spark, []))).collect() == []
