"""A small causal self-attention language model in NumPy, for scoring and training on windows within a single task.

Each position attends to earlier positions in its window, with a learned relative position bias. A feed-forward layer
combines the result with the position's own embedding. A class-based softmax (Goodman, 2001) predicts the next subword's
frequency class and then the subword within it, so a prediction costs a few dozen logits instead of the full vocabulary.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from feedscope.llm.arrays import sizes_to_offsets, concat_ranges

# Softmax is shift-invariant, so the biases are initialized with the offset that `exp2` requires.
LOGIT_ZERO = 512.0 + 127.0

_MAX_LOGIT = 60.0
_DAMPING = 1e-8
_LOGITS_IN_CACHE = 60_000
_WINDOWS_IN_CACHE = 256


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions. Windows of `context` subwords advance by `stride`; only the last `stride` positions predict."""

    context: int = 24
    stride: int = 16
    width: int = 8
    hidden: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.context:
            raise ValueError("The stride must be between 1 and the context.")


class _Attention(NamedTuple):
    """Attention layer output (`features`, one column per target) and the activations saved for the backward pass."""

    features: np.ndarray
    inputs: np.ndarray
    keys: np.ndarray
    own: np.ndarray
    queries: np.ndarray
    odds: np.ndarray
    scale: np.ndarray


class _Prediction(NamedTuple):
    """Output layer activations for a contiguous slice (`run`) of targets in the same class.

    `odds` holds the unnormalized probabilities of all classes, followed by those of this class's `symbols`.
    `totals` (normalizing sums) and `chosen` (flat target indices into `odds`) have a row for each of the two softmaxes.
    """

    run: slice
    symbols: slice
    hidden: np.ndarray
    outputs: np.ndarray
    odds: np.ndarray
    totals: np.ndarray
    chosen: np.ndarray


class AttentionModel:
    """Language model initialized to the unigram distribution of `counts`, whose last id is the end-of-text token.

    Internally, subwords are mapped to *symbols*, numbered by descending frequency. Unseen subwords share one symbol
    and split its probability equally. The weights and the sums of their squared gradients are stored in a single
    array, `state`, which makes models easy to average.
    """

    def __init__(
        self, counts: np.ndarray, shape: ModelShape = ModelShape(), seed: int = 0
    ) -> None:
        self.shape, self.windows_seen = shape, 0
        counts = np.append(counts[:-1], max(counts[-1], 1))
        seen_ids = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        self.unseen = len(seen_ids)
        self.padding = len(seen_ids) + 1
        self.unseen_ids = max(len(counts) - len(seen_ids), 1)
        self.symbol_of = np.full(
            len(counts), self.unseen, np.min_scalar_type(self.padding)
        )
        self.symbol_of[seen_ids] = np.arange(len(seen_ids))

        frequency = np.append(counts[seen_ids], 1) / (counts.sum() + 1)
        # Binning classes by equal sums of sqrt(frequency) minimizes the expected number of logits.
        _, class_starts, class_ids = np.unique(
            np.cumsum(np.sqrt(frequency)).astype(int), True, True
        )
        self.class_bounds = np.append(class_starts, len(frequency))
        self._shapes = {
            "embedding": (self.padding + 1, shape.width),
            "query": (shape.width, shape.width),
            "distance": (shape.context,),
            "combine": (shape.hidden, 2 * shape.width),
            "classes": (len(class_starts), shape.hidden),
            "symbols": (len(frequency), shape.hidden),
        }
        self.state = np.zeros(
            (2, sum(map(math.prod, self._shapes.values()))), np.float32
        )
        weights = self._named(self.parameters)
        rng = np.random.default_rng(seed)
        for matrix in (weights.embedding, weights.query, weights.combine):
            matrix[:] = rng.normal(scale=shape.width**-0.5, size=matrix.shape)
        # The last feature and the last hidden unit are always 1, so their weights are the biases.
        weights.embedding[:, -1], weights.query[-1, -1] = 1, LOGIT_ZERO
        class_frequency = np.bincount(class_ids, frequency)
        weights.classes[:, -1] = LOGIT_ZERO + np.log2(class_frequency)
        weights.symbols[:, -1] = LOGIT_ZERO + np.log2(
            frequency / class_frequency[class_ids]
        )
        self._distance = np.arange(shape.context)[-shape.stride :, None] - np.arange(
            shape.context
        )

    @property
    def parameters(self) -> np.ndarray:
        return self.state[0]

    def copy(self) -> AttentionModel:
        return copy.deepcopy(self)

    def learn(self, windows: np.ndarray, learning_rate: float) -> None:
        """Apply one AdaGrad update."""
        gradient, (parameters, squared_grad_sums) = self.gradient(windows), self.state
        squared_grad_sums += np.square(gradient)
        parameters -= learning_rate * gradient / np.sqrt(squared_grad_sums + _DAMPING)
        self.windows_seen += len(windows)

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows over the texts, as rows of `context + 1` symbols, and each text's row offsets.

        Every id appears in the last `stride` symbols of exactly one row. Windows never cross text boundaries.
        """
        context = self.shape.context
        stride = self.shape.stride
        sizes = np.diff(offsets)
        n_windows = -(-sizes // stride)
        left_pad = context + 1 - stride
        starts = sizes_to_offsets(left_pad + n_windows * stride)
        padded = np.full(starts[-1], self.padding, self.symbol_of.dtype)
        segment_sizes = np.column_stack(
            [np.full(len(sizes), left_pad), sizes, n_windows * stride - sizes]
        )
        padded[
            np.repeat(np.tile([False, True, False], len(sizes)), segment_sizes.ravel())
        ] = self.symbol_of.take(ids)
        window_starts = (
            np.repeat(starts[:-1], n_windows)
            + concat_ranges(np.zeros_like(n_windows), n_windows) * stride
        )
        return sliding_window_view(padded, context + 1)[
            window_starts
        ], sizes_to_offsets(n_windows)

    def log10_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each window's last `stride` subwords, each given its preceding context."""
        weights = self._weights()
        positions, targets = self._targets(windows)
        log_probs = np.where(targets == self.unseen, -math.log2(self.unseen_ids), 0.0)
        for prediction in self._predict(
            weights, self._attend(weights, windows, positions).features, targets
        ):
            class_log_probs, symbol_log_probs = np.log2(
                prediction.odds.take(prediction.chosen) / prediction.totals
            )
            log_probs[prediction.run] += class_log_probs + symbol_log_probs
        return np.bincount(
            positions // self.shape.stride, log_probs, len(windows)
        ) * math.log10(2)

    def gradient(self, windows: np.ndarray) -> np.ndarray:
        """Return the gradient of the cross-entropy loss (bits per predicted subword), laid out like `parameters`."""
        flat_grads = np.zeros_like(self.parameters)
        weights = self._weights()
        grads = self._named(flat_grads)
        positions, targets = self._targets(windows)
        attention = self._attend(weights, windows, positions)
        n_classes = len(weights.classes)
        # The extra last column supplies a zero gradient for positions whose target is padding.
        d_features = np.empty(
            (len(attention.features), len(positions) + 1), flat_grads.dtype
        )
        d_features[:, -1] = 0
        for prediction in self._predict(weights, attention.features, targets):
            d_logits, (class_scale, symbol_scale) = (
                prediction.odds,
                1 / prediction.totals,
            )
            d_logits[:n_classes] *= class_scale
            d_logits[n_classes:] *= symbol_scale
            d_logits.ravel()[prediction.chosen] -= 1
            d_output_weights = d_logits @ prediction.hidden.T
            grads.classes += d_output_weights[:n_classes]
            grads.symbols[prediction.symbols] += d_output_weights[n_classes:]
            d_hidden = prediction.outputs.T @ d_logits
            d_hidden *= np.abs(prediction.hidden) < 1
            grads.combine += d_hidden @ attention.features[:, prediction.run].T
            np.matmul(weights.combine.T, d_hidden, out=d_features[:, prediction.run])
        self._attend_backward(weights, grads, attention, d_features, positions)
        return flat_grads / len(positions)

    def _named(self, flat: np.ndarray) -> SimpleNamespace:
        parts = np.split(
            flat, np.cumsum([math.prod(shape) for shape in self._shapes.values()])
        )
        return SimpleNamespace(
            **{
                name: part.reshape(self._shapes[name])
                for name, part in zip(self._shapes, parts)
            }
        )

    def _weights(self) -> SimpleNamespace:
        """Return the named parameters, each symbol's query, and bounds on the logits' deviation from `LOGIT_ZERO`."""
        weights = self._named(self.parameters)
        weights.queries = weights.embedding @ weights.query

        def get_logit_bound(rows: np.ndarray, max_abs_inputs: np.ndarray) -> float:
            return (
                np.abs(rows[:, :-1]) @ max_abs_inputs[:-1]
                + np.abs(rows[:, -1] - LOGIT_ZERO)
            ).max()

        ones = np.ones(self.shape.hidden, np.float32)
        weights.output_reach = max(
            get_logit_bound(weights.classes, ones),
            get_logit_bound(weights.symbols, ones),
        )
        weights.attention_reach = get_logit_bound(
            weights.queries, np.abs(weights.embedding).max(axis=0)
        )
        return weights

    def _targets(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and symbols of non-padding targets, sorted by symbol so each class is contiguous."""
        targets = windows[:, -self.shape.stride :].ravel()
        positions = np.argsort(targets, kind="stable")[
            : np.count_nonzero(targets != self.padding)
        ]
        return positions, targets[positions].astype(np.intp)

    def _attend(
        self, weights: SimpleNamespace, windows: np.ndarray, positions: np.ndarray
    ) -> _Attention:
        """Apply causal attention to all windows. A position's features are its context vector, then its embedding.

        With one head, the key projection folds into the query projection, and the value projection into the next layer.
        """
        stride = self.shape.stride
        width = self.shape.width
        inputs = windows[:, :-1].astype(np.intp)
        keys = weights.embedding.take(inputs, axis=0)
        query_ids = inputs[:, -stride:].copy()
        embeddings = weights.embedding.take(query_ids.ravel(), axis=0)
        queries = weights.queries.take(query_ids, axis=0)
        position_weights = np.exp2(weights.distance)[self._distance] * (
            self._distance >= 0
        )
        exp_scores = np.empty((len(keys), *position_weights.shape), embeddings.dtype)
        sums = np.empty_like(queries)
        for chunk in _iter_window_slices(len(keys)):
            scores = queries[chunk] @ keys[chunk].mT.copy()
            np.multiply(
                exp2(scores, weights.attention_reach),
                position_weights,
                out=exp_scores[chunk],
            )
            np.matmul(exp_scores[chunk], keys[chunk], out=sums[chunk])
        features = np.empty((2 * width, len(positions)), embeddings.dtype)
        features[:width] = sums.reshape(-1, width).take(positions, axis=0).T
        features[width:] = embeddings.take(positions, axis=0).T
        # The last feature of every key is 1, so its weighted sum is the softmax denominator.
        scale = 1 / features[width - 1]
        features[:width] *= scale
        return _Attention(
            features, inputs, keys, embeddings, queries, exp_scores, scale
        )

    def _predict(
        self, weights: SimpleNamespace, features: np.ndarray, targets: np.ndarray
    ) -> Iterator[_Prediction]:
        """Compute the hidden layer and both softmaxes for the sorted targets, in chunks that fit in the CPU cache."""
        bounds = self.class_bounds.tolist()
        n_classes = len(weights.classes)
        class_offsets = targets.searchsorted(bounds).tolist()
        for class_id in np.flatnonzero(np.diff(class_offsets)).tolist():
            symbols = slice(bounds[class_id], bounds[class_id + 1])
            output_weights = np.concatenate([weights.classes, weights.symbols[symbols]])
            softmax_masks = np.zeros((2, len(output_weights)), output_weights.dtype)
            softmax_masks[0, :n_classes] = softmax_masks[1, n_classes:] = 1
            chunk_size = max(_LOGITS_IN_CACHE // len(output_weights), 1)
            for start in range(
                class_offsets[class_id], class_offsets[class_id + 1], chunk_size
            ):
                chunk = slice(
                    start, min(start + chunk_size, class_offsets[class_id + 1])
                )
                hidden = weights.combine @ features[:, chunk]
                hidden.clip(-1, 1, out=hidden)
                hidden[-1] = 1
                exp_logits = exp2(output_weights @ hidden, weights.output_reach)
                size = chunk.stop - start
                rows = np.empty((2, size), np.intp)
                rows[0], rows[1] = class_id, targets[chunk] + (
                    n_classes - symbols.start
                )
                yield _Prediction(
                    chunk,
                    symbols,
                    hidden,
                    output_weights,
                    exp_logits,
                    softmax_masks @ exp_logits,
                    rows * size + np.arange(size),
                )

    def _attend_backward(
        self,
        weights: SimpleNamespace,
        grads: SimpleNamespace,
        attention: _Attention,
        d_features: np.ndarray,
        positions: np.ndarray,
    ) -> None:
        context = self.shape.context
        stride = self.shape.stride
        width = self.shape.width
        d_context_vectors = d_features[:width, :-1]
        d_context_vectors *= attention.scale
        d_context_vectors[-1] -= np.einsum(
            "ij,ij->j", d_context_vectors, attention.features[:width]
        )
        columns = np.full(len(attention.own), len(positions))
        columns[positions] = np.arange(len(positions))

        d_sums = d_features[:width].T.take(columns, axis=0).reshape(-1, stride, width)
        d_queries = np.empty_like(d_sums)
        d_distance = np.zeros(self._distance.size, d_sums.dtype)
        # A feature-major layout suits BLAS and lets each feature be summed by symbol without a copy.
        d_keys = np.empty((width, len(attention.keys), context), d_sums.dtype)
        for chunk in _iter_window_slices(len(attention.keys)):
            keys = attention.keys[chunk]
            exp_scores = attention.odds[chunk]
            d_scores = (d_sums[chunk] * math.log(2)) @ keys.mT.copy()
            d_scores *= exp_scores
            d_distance += np.ones(len(keys), keys.dtype) @ d_scores.reshape(
                len(keys), -1
            )
            np.matmul(d_scores, keys, out=d_queries[chunk])
            d_keys[:, chunk] = (
                attention.queries[chunk].mT @ d_scores + d_sums[chunk].mT @ exp_scores
            ).swapaxes(0, 1)
        grads.distance[:] = np.bincount(
            self._distance.ravel() % context, d_distance, context
        )
        grads.query[:] = attention.own.T @ d_queries.reshape(-1, width)
        d_embeddings = (
            d_features[width:].take(columns, axis=1)
            + weights.query @ d_queries.reshape(-1, width).T
        )
        d_keys[..., -stride:] += d_embeddings.reshape(width, -1, stride)
        for feature, values in enumerate(d_keys[:-1]):
            grads.embedding[:, feature] = np.bincount(
                attention.inputs.ravel(), values.ravel(), len(grads.embedding)
            )


def _iter_window_slices(windows: int) -> Iterator[slice]:
    return (
        slice(start, start + _WINDOWS_IN_CACHE)
        for start in range(0, windows, _WINDOWS_IN_CACHE)
    )


def exp2(logits: np.ndarray, logit_bound: float) -> np.ndarray:
    """Compute a piecewise linear approximation of `2 ** (logits - LOGIT_ZERO)` in place (Schraudolph, 1999).

    `logits` must be float32. At this offset, the low bits hold the value plus the exponent bias, and a shift moves them
    into the exponent field. This is many times faster than `np.exp2`. Callers normalize the results by their sum, so
    probabilities still add up to 1.
    """
    if logit_bound > _MAX_LOGIT:
        logits.clip(LOGIT_ZERO - _MAX_LOGIT, LOGIT_ZERO + _MAX_LOGIT, out=logits)
    bits = logits.view(np.uint32)
    bits <<= 9
    return logits
