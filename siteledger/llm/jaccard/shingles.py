"""Word shingling and shingle hashing."""

from __future__ import annotations

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str, width: int) -> np.ndarray:
    """Return the distinct ``width``-word shingles of a text as sorted 64-bit hashes.

    The text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = hashes
    for offset in range(1, min(width, len(words))):
        shingles = (shingles[:-1] ^ (shingles[:-1] >> 31)) * _HASH_MULTIPLIER + hashes[
            offset:
        ]
    sorted_shingles = np.sort(shingles.view(np.int64))
    return sorted_shingles[run_start_mask(sorted_shingles)]


def size_and_digest(text: str, width: int) -> tuple[int, bytes]:
    """Return the size and 128-bit digest of a text's shingle set."""
    shingles = shingle_set(text, width)
    return len(shingles), xxhash.xxh3_128_digest(shingles)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def singleton_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur exactly once."""
    order = np.argsort(values)
    is_run_start = run_start_mask(values[order])
    is_singleton = np.empty(len(values), bool)
    is_singleton[order] = is_run_start & np.roll(is_run_start, -1)
    return is_singleton
