"""Task-local suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007).

Suffixes are first bucketed by their leading q bytes, and each stores a pointer to its bucket's position in the suffix
array. Suffixes in a bucket share a prefix of some depth, so they are sorted further by the pointers of the suffixes
that start that many bytes later. Pointers are updated in place, and each recursive step reuses them to double the depth.
"""

from __future__ import annotations

import numpy as np

# A 64-bit sort key holds seven bytes at nine bits each, with 0 reserved for end of text.
_QGRAM_LENGTH = 7


def compute_bucket_pointers(
    data: np.ndarray, suffix_lengths: np.ndarray, max_depth: int
) -> np.ndarray:
    """Return each suffix's rank: the number of suffixes that sort before it on their first `max_depth` bytes.

    Ties get the same pointer. `data` holds the concatenated bytes of several texts, and `suffix_lengths` the number of
    bytes from each position to the end of its text.
    """
    depth = min(_QGRAM_LENGTH, max_depth)
    suffixes = np.arange(len(data))
    symbols = np.append(data.astype(np.int64) + 1, np.zeros(depth, np.int64))
    qgrams = np.zeros(len(data), np.int64)
    for offset in range(depth):
        qgrams = qgrams << 9 | symbols[offset : offset + len(data)] * (
            suffix_lengths > offset
        )
    pointers = np.zeros(len(data), np.int64)
    _refine_buckets(
        _split_buckets(suffixes, qgrams, pointers),
        pointers,
        suffix_lengths,
        depth,
        max_depth,
    )
    return pointers


def _refine_buckets(
    suffixes: np.ndarray,
    pointers: np.ndarray,
    suffix_lengths: np.ndarray,
    depth: int,
    max_depth: int,
) -> None:
    """Recursively refine buckets whose `suffixes` share a `depth`-byte prefix, up to `max_depth` bytes."""
    suffixes = suffixes[suffix_lengths[suffixes] >= depth]
    if depth < max_depth and len(suffixes):
        offset = min(depth, max_depth - depth)
        secondary_keys = (pointers.take(suffixes + offset, mode="clip") + 1) * (
            suffix_lengths[suffixes] > offset
        )
        tied_suffixes = _split_buckets(
            suffixes, pointers[suffixes] << 32 | secondary_keys, pointers
        )
        _refine_buckets(
            tied_suffixes, pointers, suffix_lengths, depth + offset, max_depth
        )


def _split_buckets(
    suffixes: np.ndarray, keys: np.ndarray, pointers: np.ndarray
) -> np.ndarray:
    """Split complete buckets by `keys`, update `pointers` in place, and return the suffixes that are still tied."""
    order = np.argsort(keys, kind="stable")
    suffixes, keys = suffixes[order], keys[order]
    old_pointers = pointers[suffixes]
    positions = np.arange(len(suffixes))
    is_old_start = np.diff(old_pointers, prepend=-1) != 0
    is_new_start = np.diff(keys, prepend=-1) != 0
    pointers[suffixes] = (
        old_pointers
        + np.maximum.accumulate(positions * is_new_start)
        - np.maximum.accumulate(positions * is_old_start)
    )
    return suffixes[~(is_new_start & np.append(is_new_start[1:], True))]
