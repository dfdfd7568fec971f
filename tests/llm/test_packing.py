from __future__ import annotations

import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pytest
from tokenizers import Tokenizer

from siteledger.llm import queries, tokens
from siteledger.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_sizes,
)
from siteledger.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from siteledger.sources.tables import literal_table
from tests.comparing import assert_same_rows, collect_by_key
from tests.llm.building import EDGE_CASE_TEXTS, prose, read_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def min_bin_count(sizes, capacity):
    @cache
    def search(n_placed, free_spaces):
        if n_placed == len(sizes):
            return len(free_spaces)
        size = sizes[n_placed]
        other_spaces = [
            (*free_spaces[:i], *free_spaces[i + 1 :])
            for i in range(len(free_spaces) + 1)
        ]
        candidates = zip(other_spaces, (*free_spaces, capacity))
        return min(
            search(n_placed + 1, tuple(sorted((*rest, free_space - size))))
            for rest, free_space in candidates
            if free_space >= size
        )

    return search(0, ())


def assert_valid_packing(bins, sizes, capacity):
    assert sorted(chain(*bins)) == sorted(sizes)
    assert all(0 < sum(bin_items) <= capacity for bin_items in bins)


def test_search_finds_optimum_even_when_best_fit_does_not():
    rng, n_improved = random.Random(0), 0
    for _ in range(600):
        max_size = rng.choice([12, 12, 24])
        sizes = [
            rng.randint(rng.choice([1, 5]), max_size) for _ in range(rng.randint(0, 10))
        ]
        bins = pack_sizes(sizes, 24, max_steps=10**6)
        assert_valid_packing(bins, sizes, 24)
        assert (
            bin_count_lower_bound(sizes, 24)
            <= len(bins)
            == min_bin_count(sorted(sizes)[::-1], 24)
        )
        n_improved += len(bins) < len(best_fit_decreasing(sizes, 24))
    assert n_improved


@pytest.mark.parametrize("max_steps", [0, 1, 50, 2000, 100_000])
def test_step_limited_search_packs_all_items_no_worse_than_best_fit(max_steps):
    sizes = [51, 27, 26, 23, 23] * 60
    bins = pack_sizes(sizes, 100, max_steps)
    assert_valid_packing(bins, sizes, 100)
    assert len(bins) <= len(best_fit_decreasing(sizes, 100)) == 110
    assert len(bins) == 90 or max_steps < 100_000


def test_encoder_matches_tokenizer_regardless_of_segmentation(ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "_SEGMENT_CHARS", 9)
    rng = random.Random(0)
    fragments = [
        *"  \n\t\r\x1c\x85\xa0aZéжλ'7.",
        "'s",
        "'ll",
        "word",
        "<|endoftext|>",
        "🏭",
        "漢",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(2000)]
    code_points = [*range(0x530), *range(0x2000, 0x2070)]
    texts += [
        f"a{chr(code_point)} {chr(code_point)}{chr(code_point)}1"
        for code_point in code_points
    ]
    encoder = tokens.TokenEncoder(tokens.default_tokenizer_path())
    for text in texts:
        assert encoder.encode(text).tolist() == ids_of(text)


def test_encoder_delegates_to_other_tokenizer_types():
    path = tokens.default_tokenizer_path().replace("byte_bpe_50k", "word_bpe_49k")
    expected = (
        Tokenizer.from_file(path).encode("Two  Words", add_special_tokens=False).ids
    )
    assert tokens.TokenEncoder(path).encode("Two  Words").tolist() == expected


def test_sample_documents_are_split_correctly_and_packed_near_optimally(
    spark, sample_dir, ids_of
):
    expected = []
    for row in read_rows(sample_dir, "documents"):
        ids = np.array([*ids_of(row["text"]), 2], "<u4")
        starts = [0, *range(len(ids) % 1024 or 1024, len(ids), 1024)]
        for piece_index, (start, piece) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected.append(
                (row["doc_id"], piece_index, start, len(piece), zlib.crc32(piece))
            )
    rows = queries.packed_sequences(spark, sample_dir).collect()
    assert_same_rows([row[:5] for row in rows], expected)

    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= 1024
    assert len(sequences) <= 1.005 * bin_count_lower_bound(
        [row.length for row in rows], 1024
    )


def test_documents_round_trip_when_packed_in_multiple_pools(docs_of, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 15,
        " a" * 16,
        *(prose(seed, seed) for seed in range(40)),
    ]
    packed_df = pack_pieces(
        split_into_pieces(docs_of(texts), 16, end_token=2), 16, pool_size=20
    )
    sequences = collect_by_key(
        assemble_sequences(packed_df), "sequence_id", "token_ids"
    )
    assert max(map(len, sequences.values())) == 16 * 4
    restored = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        restored[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    assert restored == {doc_id: [*ids_of(text), 2] for doc_id, text in enumerate(texts)}


def test_pieces_with_invalid_length_get_null_offset(spark):
    pieces_df = literal_table(spark, [[None], [0], [4], [5]], {"length": "bigint"})
    offsets = collect_by_key(pack_pieces(pieces_df, 4), "length", "offset")
    assert offsets == {None: None, 0: None, 4: 0, 5: None}
