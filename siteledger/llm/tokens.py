"""Encode text as token ids using a tokenizer file in the ``tokenizers`` format."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKEN_DTYPE = np.dtype("<u4")

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The pre-tokenizer always splits before a space that follows a non-whitespace character.
_SAFE_SPLIT_PATTERN = re.compile(r"(?<=\S) ")
_SEGMENT_CHARS = 1 << 16
# Outside Latin, Greek, Cyrillic and punctuation, the two libraries' Unicode versions may disagree.
_UNSTABLE_CHAR_PATTERN = re.compile(r"[^\x00-\U0000052F\U00002000-\U0000206F]")


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TokenEncoder:
    """Encodes text to the same ids as ``tokenizers``, without adding special tokens.

    The tokenizer file is read at construction and serialized with the encoder, so executors need
    no local copy. Plain byte-level BPE is delegated to ``tiktoken``, which produces the same ids
    five times as fast.
    """

    def __init__(self, path: str) -> None:
        self.definition = Path(path).read_text(encoding="utf-8")

    def encode(self, text: str) -> np.ndarray:
        segments = _split_into_segments(text) if self._merger else [text]
        return np.concatenate(
            [np.array(self._ids(segment), TOKEN_DTYPE) for segment in segments]
        )

    def _ids(self, text: str) -> list[int]:
        use_tiktoken = (
            self._merger
            and len(text) <= 2 * _SEGMENT_CHARS
            and (text.isascii() or not _UNSTABLE_CHAR_PATTERN.search(text))
            and not any(token in text for token in self._added_tokens)
        )
        if use_tiktoken:
            return self._merger.encode_ordinary(text)
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _added_tokens(self) -> list[str]:
        return [
            token["content"] for token in json.loads(self.definition)["added_tokens"]
        ]

    @cached_property
    def _merger(self) -> tiktoken.Encoding | None:
        config = json.loads(self.definition)
        if not _is_plain_byte_level(config):
            return None
        # The vocabulary stores printable bytes as themselves and maps the rest to U+0100 onwards.
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - printable), start=0x100)
        )
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in self._added_tokens
        }
        return tiktoken.Encoding(
            "byte_level",
            pat_str=BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Check for byte-level BPE with only standard pre-tokenization and merges in token id order."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or "merges" not in model
        or any(map(model.get, unsupported_options))
        or any(
            " " in token["content"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))


def _split_into_segments(text: str) -> Iterator[str]:
    """Split a long text into segments at boundaries that do not affect its tokenization."""
    start = 0
    while boundary := _SAFE_SPLIT_PATTERN.search(text, start + _SEGMENT_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
