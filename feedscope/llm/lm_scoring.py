"""Score documents with a self-attention language model trained on the corpus itself.

Texts are tokenized once and persisted. Training uses local SGD with parameter averaging (McDonald, Hall and Mann,
2010): each task trains on its own partition, starting from the current weights, and Spark averages the updates.
An epoch covers every subword of every training text once, in a few steps of increasing size. The small initial steps
give all tasks a shared warm start, without which their weights could not be averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.llm import unigram
from feedscope.llm.arrays import to_binary_array, from_binary_array, row_sums, slices
from feedscope.llm.attention import AttentionModel, ModelShape
from feedscope.llm.subwords import Tokenizer, read_vocabulary
from feedscope.llm.words import EncodedWords, split_words
from feedscope.session import stored

# Cumulative fraction of the training texts processed by the end of each step in an epoch.
_STEP_ENDS = (1 / 64, 1 / 8, 1.0)
_WINDOWS_PER_BATCH = 2048
_INITIAL_BATCH_SIZE = 32
_BYTES_PER_CHUNK = 2 << 20
_LEARNING_RATE = 0.2


def score_documents(
    docs_df: DataFrame,
    held_out: Column | None = None,
    vocabulary: str | None = None,
    shape: ModelShape = ModelShape(),
    epochs: int = 1,
    frequent_words: int = 1_000_000,
    seed: int = 0,
) -> DataFrame:
    """Train on the documents that are not `held_out`, then score the full text of every document.

    Returns one row per document with `doc_id`, `held_out`, `n_subwords` and `score`, the model's log10 probability of
    the words (A-Z lowercased) and the end token. `base_score` is the same metric for a word-unigram baseline trained
    on `train_tokens` tokens; `n_known` of the text's `n_tokens` are in its vocabulary. `frequent_words` affects
    performance only.

    Null text is treated as empty and contains only the end token. A null `held_out` is treated as true. Duplicate rows
    are counted each time they occur. Scores are finite even with no training data. Empty input returns no rows, and
    extra columns are ignored. The trained weights depend slightly on the input partitioning.
    """
    held_out = F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(True))
    texts_df = docs_df.select(
        "doc_id", F.make_valid_utf8("text").alias("text"), held_out.alias("held_out")
    )
    baseline = unigram.UnigramModel.fit(texts_df.filter("not held_out"), frequent_words)
    tokenizer = Tokenizer(read_vocabulary(vocabulary))
    encoded_df = stored(
        _encode_texts(texts_df, tokenizer, baseline.frequent, seed),
        "encoded-texts",
        "step",
    )
    train_df = encoded_df.filter("not held_out")

    model = AttentionModel(
        _count_subwords(train_df, tokenizer.end + 1, tokenizer.id_type), shape, seed
    )
    for _ in range(epochs):
        for step in range(len(_STEP_ENDS)):
            run_training_step(
                model, train_df.filter(F.col("step") == step), tokenizer.id_type, seed
            )

    n_subwords = (F.length("ids") / tokenizer.id_type.itemsize).cast("long")
    scored_df = encoded_df.withColumns(
        {
            "score": _build_score_column(model, tokenizer.id_type),
            "n_subwords": n_subwords,
        }
    )
    train_tokens = F.lit(baseline.tokens).cast("long").alias("train_tokens")
    return baseline.with_scores(scored_df, "row_number").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "n_subwords",
    )


def run_training_step(
    model: AttentionModel, train_df: DataFrame, id_type: np.dtype, seed: int
) -> None:
    """Run AdaGrad on each partition's `ids` and update `model` in place by the mean delta, weighted by window count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = model.copy()
        rng = np.random.default_rng(seed)
        for batch in batches:
            for ids, offsets in _iter_id_chunks(batch["ids"], id_type):
                windows = rng.permutation(local_model.windows(ids, offsets)[0])
                while len(windows):
                    # Ramp up the batch size during training so that a small corpus still gets many gradient updates.
                    batch_size = min(
                        _INITIAL_BATCH_SIZE + local_model.windows_seen // 32,
                        _WINDOWS_PER_BATCH,
                    )
                    local_model.learn(windows[:batch_size], _LEARNING_RATE)
                    windows = windows[batch_size:]
        delta = local_model.state - model.state
        n_windows = local_model.windows_seen - model.windows_seen
        updated_idx = np.flatnonzero(delta[1])
        weighted = {
            "change": delta[0, updated_idx] * float(n_windows),
            "squares": delta[1, updated_idx] * float(n_windows),
        }
        yield pa.record_batch(
            {
                "place": updated_idx,
                "windows": np.full(len(updated_idx), n_windows),
                **weighted,
            }
        )

    deltas_df = train_df.select("ids").mapInArrow(
        train_partition, "place long, windows long, change float, squares float"
    )
    weighted_means = [
        (F.sum(name) / F.sum("windows")).alias(name) for name in ("change", "squares")
    ]
    # Collects at most one row per parameter, regardless of corpus size.
    averaged = (
        deltas_df.groupBy("place")
        .agg(*weighted_means, F.max("windows").alias("windows"))
        .toArrow()
    )
    model.windows_seen += int(averaged["windows"].to_numpy().max(initial=0))
    model.state[:, averaged["place"].to_numpy()] += [
        averaged["change"].to_numpy(),
        averaged["squares"].to_numpy(),
    ]


def _encode_texts(
    texts_df: DataFrame, tokenizer: Tokenizer, frequent_table: pa.Table, seed: int
) -> DataFrame:
    """Encode each text as subword `ids` plus the unigram model's inputs, and assign it to a training `step`."""
    frequent_words = frequent_table["word"].combine_chunks()
    counts = frequent_table["count"].combine_chunks()
    cached_subwords = tokenizer.spell_words(frequent_words)

    def encode_chunk(words: EncodedWords) -> pa.StructArray:
        # Arrow rehashes the value set on every call, so use the smaller side as the value set.
        indices = pc.inverse_permutation(
            pc.index_in(frequent_words, value_set=words.distinct), len(words.distinct)
        )[:-1]
        ids = to_binary_array(
            *tokenizer.encode_words(words, cached_subwords.take(indices))
        )
        return pa.record_batch(
            {"ids": ids, **unigram.look_up_word_counts(words, counts.take(indices))}
        ).to_struct_array()

    @F.arrow_udf(f"ids binary, {unigram.WORD_LOOKUP_SCHEMA}")
    def encode(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([encode_chunk(words) for words in split_words(batch)])

    uniform_hash = (
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", F.octet_length("text")), 2**20) / 2**20
    )
    step = sum((uniform_hash >= end).cast("int") for end in _STEP_ENDS)
    encoded_df = texts_df.select(
        "doc_id", "held_out", step.alias("step"), encode("text").alias("encoded")
    )
    return (
        encoded_df.select("*", "encoded.*")
        .drop("encoded")
        .withColumn("row_number", F.monotonically_increasing_id())
    )


def _count_subwords(
    encoded_df: DataFrame, vocabulary_size: int, id_type: np.dtype
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            for ids, _ in _iter_id_chunks(batch["ids"], id_type):
                counts += np.bincount(ids, minlength=vocabulary_size)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        encoded_df.select("ids")
        .mapInArrow(count_partition, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _build_score_column(model: AttentionModel, id_type: np.dtype) -> Column:
    @F.arrow_udf("double")
    def score(encoded_texts: pa.Array) -> pa.Array:
        scores = []
        for chunk in _iter_id_chunks(encoded_texts, id_type):
            windows, offsets = model.windows(*chunk)
            batches = np.split(
                windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
            )
            log_probs = np.concatenate(
                [model.log10_probabilities(batch) for batch in batches]
            )
            scores.append(row_sums(log_probs, offsets, np.float64))
        return pa.array(np.concatenate(scores))

    return score("ids")


def _iter_id_chunks(
    encoded: pa.Array, id_type: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        from_binary_array(encoded[chunk], id_type)
        for chunk in slices(pc.binary_length(encoded), _BYTES_PER_CHUNK)
    )
