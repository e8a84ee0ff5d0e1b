"""Word shingle sets, MinHash signatures and pairwise comparisons within a bounded block."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

SKETCH_SIZE = 128
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASHED_AT_ONCE, _COLUMNS_AT_ONCE = 512, 2048


@dataclass(frozen=True)
class Shingler:
    """Converts a text to its set of shingles of `width` whitespace-separated words.

    A shorter text yields one shingle of all its words, and a text without words yields none.
    """

    width: int = 5
    ignore_case: bool = True

    def __call__(self, text: str) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes in ascending order."""
        words = (text.lower() if self.ignore_case else text).encode().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.width, len(words))
        shingles = np.zeros(len(words) - width + 1 if words else 0, np.uint64)
        for offset in range(width):
            shingles = (
                shingles ^ hashes[offset : offset + len(shingles)]
            ) * _HASH_MULTIPLIER
            shingles ^= shingles >> np.uint64(32)
        shingles.sort()
        return shingles[np.diff(shingles, prepend=~shingles[:1]) != 0]


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 128-bit hash for identifying equal shingle sets."""
    return xxh3_128_digest(shingles.tobytes())


def minhash_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the set's minimum hash under each random permutation, given as an odd multiplier.

    The probability that two sets match on a signature entry equals their Jaccard similarity.
    """
    batch_minima = [
        np.multiply.outer(shingles[offset : offset + _HASHED_AT_ONCE], multipliers).min(
            axis=0
        )
        for offset in range(0, len(shingles), _HASHED_AT_ONCE)
    ]
    return np.minimum.reduce(batch_minima)


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray] | None
) -> np.ndarray:
    """Return pairwise intersection sizes of `left` with `right`, or with itself if `right` is None.

    Only tokens that occur in multiple sets become columns of the two incidence matrices.
    """
    sets = [*left, *(right or ())]
    set_ids = np.repeat(
        np.arange(len(sets), dtype=np.int32), [len(tokens) for tokens in sets]
    )
    tokens = np.concatenate(sets)
    order = np.argsort(tokens)
    tokens, set_ids = tokens[order], set_ids[order]
    is_duplicate = np.append(False, tokens[1:] == tokens[:-1])
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    counts = np.zeros((len(left), len(right or left)), np.int32)
    for offset in range(0, columns[-1] + 1 if len(columns) else 0, _COLUMNS_AT_ONCE):
        start, end = np.searchsorted(columns, [offset, offset + _COLUMNS_AT_ONCE])
        incidence = np.zeros((len(sets), columns[end - 1] - offset + 1), np.float32)
        incidence[set_ids[start:end], columns[start:end] - offset] = 1
        counts += (incidence[: len(left)] @ incidence[-counts.shape[1] :].T).astype(
            np.int32
        )
    return counts


def label_bipartite_components(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of a boolean matrix with its connected component's lowest row index.

    Isolated columns are labelled with the number of rows.
    """
    sentinel = len(adjacency)
    row_labels = np.arange(sentinel, dtype=np.int32)
    while True:
        col_labels = np.where(adjacency, row_labels[:, None], sentinel).min(axis=0)
        new_labels = np.minimum(
            row_labels, np.where(adjacency, col_labels, sentinel).min(axis=1)
        )
        if np.array_equal(new_labels, row_labels):
            return row_labels, col_labels
        row_labels = new_labels[new_labels]
