import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedscope.llm import attention
from feedscope.llm.attention import AttentionModel, ModelShape
from feedscope.llm.lm_scoring import score_documents
from feedscope.llm.subwords import Tokenizer, read_vocabulary
from feedscope.llm.words import split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    generate_text,
    with_conflicting_columns,
    words_in,
)
from tests.support import collect_by_key, collect_sorted_tuples

SHAPE = ModelShape(context=6, stride=4, width=4, hidden=5)
COUNTS = np.array([9, 0, 30, 4, 4, 0, 1, 12, 2, 5])


@pytest.fixture
def model() -> AttentionModel:
    perturbed = AttentionModel(COUNTS, SHAPE)
    perturbed.parameters[get_trainable_indices(perturbed)] += np.random.default_rng(
        1
    ).normal(scale=0.3, size=len(get_trainable_indices(perturbed)))
    return perturbed


def get_trainable_indices(model: AttentionModel) -> np.ndarray:
    """Return the indices of all parameters except the constant last feature of the embeddings."""
    return np.flatnonzero(model.parameters != 1)


def log_probability(model: AttentionModel, token_ids: list[int]) -> float:
    return model.log10_probabilities(
        model.windows(np.array(token_ids), np.array([0, len(token_ids)]))[0]
    ).sum()


def test_overlapping_windows_predict_every_subword_once(model):
    token_ids = np.random.default_rng(0).integers(0, len(COUNTS), 23)
    windows, offsets = model.windows(token_ids, np.array([0, 1, 9, 23]))
    targets = windows[:, -SHAPE.stride :].ravel()
    assert (
        targets[targets != model.padding].tolist()
        == model.symbol_of[token_ids].tolist()
    )
    assert offsets.tolist() == [0, 1, 3, 7]
    assert (windows[4, :3] == windows[3, -3:]).all() and (
        windows[offsets[:-1], :3] == model.padding
    ).all()


@pytest.mark.parametrize("length", [1, 3, 4, 10])
def test_next_subword_distribution_is_normalized_and_causal(model, length):
    prefix = np.random.default_rng(length).integers(0, len(COUNTS), length).tolist()
    next_probabilities = [
        10 ** (log_probability(model, [*prefix, n]) - log_probability(model, prefix))
        for n in range(len(COUNTS))
    ]
    assert sum(next_probabilities) == pytest.approx(1, abs=1e-3)


def test_log_probabilities_stay_finite_with_large_weights(model):
    model.parameters[get_trainable_indices(model)] += np.random.default_rng(3).normal(
        scale=15, size=len(get_trainable_indices(model))
    )
    assert -math.inf < log_probability(model, list(range(len(COUNTS))) * 3) < 0


def test_gradient_matches_finite_differences(model, monkeypatch):
    monkeypatch.setattr(
        attention, "exp2", lambda logits, _: np.exp2(logits - attention.LOGIT_ZERO)
    )
    model.state = model.state.astype(np.float64)
    token_ids = np.random.default_rng(2).integers(0, len(COUNTS), 14).tolist()
    numerical_gradient = []
    for index in get_trainable_indices(model):
        base_log_prob = log_probability(model, token_ids)
        model.parameters[index] += 1e-6
        numerical_gradient.append(
            (base_log_prob - log_probability(model, token_ids))
            / math.log10(2)
            / len(token_ids)
            / 1e-6
        )
    windows, _ = model.windows(np.array(token_ids), np.array([0, len(token_ids)]))
    assert model.gradient(windows)[get_trainable_indices(model)] == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_batch_encoding_matches_per_text_encoding():
    tokenizer = Tokenizer(read_vocabulary())
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(1), 500), "it's   x 12ab"]
    (words,) = split_words(pa.array(texts))
    alternating_indices = [
        index if index % 2 else None for index in range(len(words.distinct))
    ]
    token_ids, offsets = tokenizer.encode_words(
        words, tokenizer.spell_words(words.distinct).take(alternating_indices)
    )
    for text, text_token_ids in zip(
        texts, np.split(token_ids, offsets[1:-1]), strict=True
    ):
        normalized_text = "".join(f" {word}" for word in words_in(ascii_lower(text)))
        assert text_token_ids.tolist() == [
            *tokenizer.encoding.encode_ordinary(normalized_text),
            tokenizer.end,
        ]


def test_baseline_matches_brute_force_on_frequent_and_rare_words(spark, either_size):
    rng = Random(3)
    texts = [
        *[generate_text(rng, rng.randint(1, 200)) for _ in range(40)],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(rng, 40_000),
        "z" * 200_000,
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, "without an id")]
    tokens_per_doc = [[*words_in(ascii_lower(text)), None] for _, text in rows]
    held_out_mask = [doc_id is None or doc_id % 3 == 0 for doc_id, _ in rows]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokens_per_doc, held_out_mask)
        if not is_held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for (doc_id, _), tokens, is_held_out in zip(rows, tokens_per_doc, held_out_mask):
        score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        expected.append(
            (
                doc_id,
                is_held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
                score,
            )
        )
    expected.sort(key=lambda row: -1 if row[0] is None else row[0])
    docs_df = with_conflicting_columns(documents(spark, rows), "score", "step", "ids")
    actual = collect_sorted_tuples(
        score_documents(docs_df, F.col("doc_id") % 3 == 0, frequent_words=50)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-11
    )
    assert all(-math.inf < row[6] < 0 for row in actual)


def test_attention_learns_non_adjacent_dependencies(spark):
    # Synthetic grammar in which each animal determines the verb three words later.
    verbs = {"dog": "runs", "cat": "sits", "bird": "flies", "fish": "eats"}
    rng = Random(4)

    def make_text(grammatical: bool) -> str:
        animals = rng.choices(list(verbs), k=60)
        return " ".join(
            f"{animal} that often {verbs[animal if grammatical else rng.choice(animals)]}"
            for animal in animals
        )

    rows = [(n, make_text(n >= 20)) for n in range(3000)]
    results_by_id = collect_by_key(
        score_documents(documents(spark, rows), F.col("doc_id") < 40, epochs=2),
        "doc_id",
    )
    ungrammatical_scores, grammatical_scores = (
        [results_by_id[n].score for n in doc_ids]
        for doc_ids in (range(20), range(20, 40))
    )
    best_without_attention = 120 * math.log10(1 / 4)
    assert (
        min(grammatical_scores)
        > 0.8 * best_without_attention
        > max(ungrammatical_scores)
    )
    assert all(
        results_by_id[n].score > results_by_id[n].base_score for n in range(20, 40)
    )


def test_held_out_documents_do_not_affect_training(spark):
    rows = [(n, generate_text(Random(n), 100)) for n in range(1, 30)]
    scores = [
        collect_by_key(
            score_documents(
                documents(spark, [*rows, (0, text)], 1), F.col("doc_id") == 0
            ),
            "doc_id",
        )[5].score
        for text in ("one thing", "quite another " * 500)
    ]
    assert scores[0] == pytest.approx(scores[1], rel=1e-5)


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = score_documents(
        documents(spark, [(1, "two words")]), F.lit(True)
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert row.base_score == pytest.approx(0) and -math.inf < row.score < 0
    assert score_documents(documents(spark, [])).collect() == []
