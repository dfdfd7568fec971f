"""Hashed character n-grams of the words in a text."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np

_WORD_BOUNDARY = ord(" ")
# Below the CJK blocks, anything but a letter, mark or digit is a separator. Higher code points never are.
_IS_SEPARATOR = np.array(
    [
        unicodedata.category(chr(code_point))[0] not in "LMN"
        for code_point in range(0x3040)
    ]
    + [False]
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_CHARS = 1 << 16


def subword_buckets(
    text: str, min_n: int, max_n: int, bits: int
) -> Iterator[np.ndarray]:
    """Hash every character n-gram occurrence in the lowercased words into one of ``2 ** bits`` buckets.

    Both word boundaries count as characters, and n-grams never span words. The text is processed
    in blocks, yielding one array per block, so the working arrays do not grow with text length.
    """
    padded = f" {text.lower()} "
    for start in range(0, len(padded), _BLOCK_CHARS):
        block = padded[start : start + _BLOCK_CHARS + max_n - 1]
        code_points = np.frombuffer(block.encode("utf-32-le"), np.uint32)
        in_word = ~_IS_SEPARATOR.take(code_points, mode="clip")
        code_points = np.where(in_word, code_points, _WORD_BOUNDARY).astype(np.uint64)

        hashes = code_points * _HASH_MULTIPLIER
        is_valid = in_word
        ngram_hashes = []
        for n in range(1, max_n + 1):
            if n > 1:
                hashes = (
                    hashes[:-1] ^ (hashes[:-1] >> 29) ^ code_points[n - 1 :]
                ) * _HASH_MULTIPLIER
                is_valid = (
                    is_valid[:-1] | in_word[1:]
                    if n == 2
                    else is_valid[:-1] & in_word[n - 2 : -1]
                )
            if n >= min_n:
                ngram_hashes.append(
                    hashes[:_BLOCK_CHARS].compress(is_valid[:_BLOCK_CHARS])
                )
        yield (np.concatenate(ngram_hashes) >> (64 - bits)).view(np.int64)
