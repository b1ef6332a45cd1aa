"""Subword tokenization with a public byte-level BPE vocabulary in tiktoken's rank format."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from feedscope.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_list_array,
    from_binary_array,
    merge_by_mask,
    sizes_to_offsets,
    slices,
)
from feedscope.llm.words import EncodedWords

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenization pattern used to train the vocabulary.
_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The pattern's lookahead overflows on very long whitespace runs, so they are encoded in chunks.
_MAX_WHITESPACE_RUN = 100_000
_WHITESPACE_RUN = re.compile(r"\s{64,}")

_BYTES_PER_CHUNK = 4 << 20


def read_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Read token ranks from a local file, defaulting to `DEFAULT_VOCABULARY` in the TOKENIZER_DIR directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a vocabulary file, or set TOKENIZER_DIR.")
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


class Tokenizer:
    """Encodes texts as token ids, appending the EOS id `end`. Serialized with tasks, so executors need no vocabulary file.

    No token crosses the boundary between a visible character and a following space. Texts are split there and each
    distinct part is encoded once, which gives the same ids as encoding each full text but takes a third of the time.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.encoding = tiktoken.Encoding(
            "corpus", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.end = self.encoding.n_vocab
        self.id_type = np.min_scalar_type(self.end)
        self._sizes = np.zeros(self.end, np.int32)
        self._sizes[list(ranks.values())] = list(map(len, ranks))

    def encode_texts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Losslessly encode valid UTF-8 texts, yielding token ids and offsets for each size-limited chunk of texts."""
        texts = texts.fill_null("")
        for chunk in slices(pc.binary_length(texts), _BYTES_PER_CHUNK):
            data, offsets = from_binary_array(texts[chunk])
            is_boundary = np.zeros(len(data) + 1, bool)
            is_boundary[1:-1] = (
                (data[1:] == ord(" "))
                & (data[:-1] >= ord("!"))
                & (data[:-1] <= ord("~"))
            )
            is_boundary[offsets] = True
            bounds = np.flatnonzero(is_boundary)
            parts = to_binary_array(data, bounds).view(pa.string()).dictionary_encode()
            yield self._in_order(
                self._spell(parts.dictionary),
                parts.indices.to_numpy(),
                bounds.searchsorted(offsets),
            )

    def encode_words(
        self, words: EncodedWords, cached_ids: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for word lists. `cached_ids` has `spell_words` output or null per distinct word."""
        is_cached = np.asarray(cached_ids.is_valid())
        token_ids = merge_by_mask(
            is_cached,
            cached_ids.drop_null(),
            self.spell_words(words.distinct.filter(~is_cached)),
        )
        return self._in_order(token_ids, words.codes, words.offsets)

    def spell_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoded with a leading space."""
        return self._spell(pc.binary_replace_slice(words, 0, 0, " "))

    def _spell(self, parts: pa.Array) -> pa.ListArray:
        sizes = pc.binary_length(parts).to_numpy()
        no_trailing_whitespace = (
            pc.binary_length(pc.utf8_rtrim_whitespace(parts)).to_numpy() == sizes
        )
        # No token can span two of these parts, so they can be concatenated and encoded in a single call.
        is_batchable = (
            np.asarray(pc.starts_with(parts, " "))
            & no_trailing_whitespace
            & (sizes <= _MAX_WHITESPACE_RUN)
        )
        flat_ids = self._encode(
            from_binary_array(parts.filter(is_batchable))[0].tobytes().decode()
        )
        bounds = sizes_to_offsets(self._sizes[flat_ids]).searchsorted(
            sizes_to_offsets(sizes[is_batchable])
        )
        batched_ids = to_list_array(flat_ids, bounds)
        unbatched_ids = pa.array(
            [
                self._encode_any(part)
                for part in parts.filter(~is_batchable).to_pylist()
            ],
            batched_ids.type,
        )
        return merge_by_mask(is_batchable, batched_ids, unbatched_ids)

    def _in_order(
        self, encoded_parts: pa.ListArray, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        with_eos = pa.concat_arrays(
            [encoded_parts, pa.array([[self.end]], encoded_parts.type)]
        )
        token_ids, part_offsets = from_list_array(
            with_eos.take(np.insert(codes, offsets[1:], len(encoded_parts)))
        )
        return token_ids.to_numpy(), part_offsets[offsets + np.arange(len(offsets))]

    def _encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype(
            self.id_type
        )

    def _encode_any(self, text: str) -> np.ndarray:
        whitespace_runs = (
            _WHITESPACE_RUN.finditer(text) if len(text) > _MAX_WHITESPACE_RUN else ()
        )
        bounds = [
            offset
            for run in whitespace_runs
            for offset in range(
                run.start() + _MAX_WHITESPACE_RUN, run.end(), _MAX_WHITESPACE_RUN
            )
        ]
        return np.concatenate(
            [
                self._encode(text[start:stop])
                for start, stop in zip([0, *bounds], [*bounds, None])
            ]
        )
