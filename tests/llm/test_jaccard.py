from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from siteledger.llm import definitions, frames, queries
from siteledger.llm.corpus import read_corpus
from siteledger.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    screening,
    verification,
)
from siteledger.llm.jaccard.signatures import HASH_BITS, compute_signatures
from tests.comparing import assert_same_rows, collect_by_key
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    fetch_rows,
    prose,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def cluster_by_brute_force(texts, width, threshold):
    """Return (ID, shingle count, component, equivalence class) rows and the similar class pairs."""
    sets = [shingles(text, width) for text in texts]
    classes = [
        sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(sets)
    ]
    pairs = [
        (left, right, len(sets[left] & sets[right]) / len(sets[left] | sets[right]))
        for left, right in combinations(sorted({i for i in classes if sets[i]}), 2)
        if len(sets[left] & sets[right]) >= threshold * len(sets[left] | sets[right])
    ]
    components = classes
    for left, right, _ in pairs:
        low, high = sorted((components[left], components[right]))
        components = [low if label == high else label for label in components]
    return list(zip(range(len(sets)), map(len, sets), components, classes)), pairs


def make_mixed_texts():
    rng, base_text = random.Random(0), prose(0, 120)
    edit_chain = [prose(1, 150)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], 2000 + step, 1))
    distinct_words = [f"w{i}" for i in range(12)]
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        # Enough near-duplicates to trigger three-shingle signatures; only some meet the threshold.
        *(
            replace_random_words(base_text, seed, rng.randint(0, 4))
            for seed in range(330)
        ),
        *(replace_random_words(prose(2, 60), 1000 + seed, 1) for seed in range(30)),
        *(
            f"{prose(3, 60)} {prose(seed, rng.randint(1, 40))}"
            for seed in range(10, 50)
        ),
        *(" ".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(40)),
        # With three-word shingles, these two texts have a Jaccard similarity of exactly 0.9.
        " ".join(distinct_words),
        " ".join(distinct_words[:-1]),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "block_size"), [(3, "0.9", 16), (5, "0.8", 512)]
)
def test_pairs_and_components_match_brute_force(
    shuffling_spark, corpus_of, monkeypatch, width, threshold, block_size
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(screening, "SHINGLES_PER_BATCH", 500)
    monkeypatch.setattr(screening, "SHINGLES_PER_SECTOR", 3000)
    texts = make_mixed_texts()
    docs = read_corpus(shuffling_spark, corpus_of(documents=documents(texts))).documents
    join = JaccardJoin(docs, width, float(threshold), block_size)
    expected_rows, expected_pairs = cluster_by_brute_force(
        texts, width, Fraction(threshold)
    )
    assert_same_rows(join.components().collect(), expected_rows)
    assert_same_rows(join.pairs().collect(), expected_pairs)
    assert_same_rows(
        join.classes().collect(), [(*row[:2], row[3]) for row in expected_rows]
    )


def test_sample_groups_match_reference_sql(spark, sample_dir):
    expected = fetch_rows(sample_dir, definitions.NEAR_DUPLICATE_GROUPS_SQL)
    assert any(doc_id != component for doc_id, _, component in expected)
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_dir).collect(), expected
    )


def test_screening_counts_shingles_unique_to_each_document(docs_of, monkeypatch):
    monkeypatch.setattr(screening, "SHINGLES_PER_BATCH", 1)
    monkeypatch.setattr(screening, "SHINGLES_PER_SECTOR", 1)
    texts_df = docs_of(["a b c d", "c d e", "e", None, "f"]).withColumnRenamed(
        "doc_id", "id"
    )
    assert collect_by_key(
        screening.count_unique_shingles(texts_df, 1, 9), "id", "n_unique"
    ) == {0: 2, 4: 1}


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), 1]
)
def test_sets_at_the_threshold_always_share_a_signature(threshold):
    rng = random.Random(0)
    for _ in range(1500):
        size = rng.randint(1, 200)
        levels = rng.sample([1, 4, 5, 8, 9, 20], rng.randint(1, 3))
        union = [
            rng.choice(levels) << HASH_BITS | rng.getrandbits(50) for _ in range(size)
        ]
        if rng.random() < 0.5:
            # Worst case: the sets differ in their rarest shingles.
            union.sort()
        n_differing = int((1 - threshold) * size)
        split_index = rng.choice([0, rng.randint(0, n_differing)])
        left_signatures, right_signatures = (
            set(compute_signatures(len(ranks), np.array(ranks), threshold))
            for ranks in (
                union[split_index:],
                union[:split_index] + union[n_differing:],
            )
        )
        assert left_signatures & right_signatures


def test_signature_count_is_bounded_for_long_text_with_frequent_shingles():
    ranks = (
        np.random.default_rng(0).integers(0, 1 << HASH_BITS, 100_000) | 12 << HASH_BITS
    )
    assert len(compute_signatures(len(ranks), ranks, Fraction(9, 10))) < len(ranks)


def test_tiling_skips_comparisons_within_a_connected_component(spark):
    members_df = spark.range(10_000).selectExpr(
        "0L AS leader", "id", "9 AS size", "id > 2 AS settled"
    )
    tiled_df = verification.assign_cross_block_tiles(members_df, block_size=100)
    tile_sizes = Counter(tile for row in tiled_df.collect() for tile in row.tiles)
    assert len(tile_sizes) == 100 and max(tile_sizes.values()) < 150


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark, corpus_of):
    rows = documents(
        [
            prose(0),
            replace_random_words(prose(0), 0, 1),
            prose(0).upper(),
            prose(1),
            None,
            "",
        ]
    )
    null_id_row = rows[0] | {"doc_id": None}
    duplicates = [
        rows[3],
        rows[3] | {"text": "a lesser text"},
        null_id_row,
        null_id_row,
    ]
    docs = read_corpus(spark, corpus_of(documents=rows + duplicates)).documents
    expected = [rows[0], *rows[3:], null_id_row, null_id_row]
    assert_same_rows(
        drop_near_duplicates(docs).collect(), [row.values() for row in expected]
    )
