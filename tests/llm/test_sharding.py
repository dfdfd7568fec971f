from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest

from siteledger.llm import queries
from siteledger.llm.sharding import (
    SlotMapStore,
    assign_slots_to_shards,
    shard_documents,
    write_shards,
)
from tests.comparing import assert_same_rows, executed_plan
from tests.llm.building import EDGE_CASE_TEXTS, documents, read_rows

SLOT_SIZES = [random.Random(slot).randint(0, 1000) for slot in range(512)]


def shard_sizes(sizes, shards):
    totals = Counter()
    for size, shard in zip(sizes, shards, strict=True):
        totals[shard] += size
    return totals


def test_shards_are_balanced_and_numbered_contiguously(spark, sample_dir):
    rows = queries.document_shards(spark, sample_dir).collect()
    assert len(rows) == len(read_rows(sample_dir, "documents"))
    totals = shard_sizes([row.size for row in rows], [row.shard for row in rows])
    assert sorted(totals) == list(range(8))
    assert max(totals.values()) <= 1.01 * min(totals.values())
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_sizes_and_checksums_use_utf8_bytes(spark, corpus_of):
    manifest_df = queries.document_shards(
        spark, corpus_of(documents=documents(EDGE_CASE_TEXTS))
    )
    encoded = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in enumerate(encoded)
    ]
    assert_same_rows(
        manifest_df.select("doc_id", "size", "text_crc32").collect(), expected
    )


def test_heavily_duplicated_text_is_distributed_across_all_shards(docs_of, tmp_path):
    docs = docs_of(["same" if i % 3 == 0 else f"t{i:03d}" for i in range(600)])
    duplicates = (
        shard_documents(docs, str(tmp_path), 4).filter("text = 'same'").collect()
    )
    assert (
        min(Counter(row.shard for row in duplicates)[shard] for shard in range(4)) > 25
    )


def test_manifest_does_not_shuffle_text_column(spark, sample_dir):
    plan = executed_plan(queries.document_shards(spark, sample_dir))
    above_shuffle, below_shuffle = plan.split("Exchange")
    assert "text#" not in above_shuffle and "crc32(" in below_shuffle


def test_adding_a_shard_rebalances_by_moving_slots_only_to_the_new_shard():
    before = assign_slots_to_shards(SLOT_SIZES, 8, None, 0.01)
    after = assign_slots_to_shards(SLOT_SIZES, 9, before, 0.05)
    moved_slots = [slot for slot in range(512) if before[slot] != after[slot]]
    assert {after[slot] for slot in moved_slots} == {8}
    totals = shard_sizes(SLOT_SIZES, after)
    assert max(totals.values()) - min(totals.values()) <= 0.05 * sum(SLOT_SIZES) / 9


def test_dropping_a_shard_moves_only_its_slots():
    before = assign_slots_to_shards(SLOT_SIZES, 8, None, 0.01)
    after = assign_slots_to_shards(SLOT_SIZES, 7, before, 0.01)
    assert [old == new for old, new in zip(before, after)] == [
        old != 7 for old in before
    ]


def test_oversized_slot_does_not_prevent_balancing_other_shards():
    sizes = [1000, *[10] * 30]
    assert sorted(
        shard_sizes(sizes, assign_slots_to_shards(sizes, 4, [0] * 31, 0)).values()
    ) == [100] * 3 + [1000]


def test_new_version_is_stored_only_when_slot_map_changes(spark, tmp_path):
    store = SlotMapStore(spark, str(tmp_path))
    first = store.rebalance(SLOT_SIZES, 4, 0.01)
    assert store.rebalance(SLOT_SIZES, 4, 0.01) == first

    skewed_sizes = [
        size * (2 if shard == 0 else 1)
        for size, shard in zip(SLOT_SIZES, first.shard_of_slot)
    ]
    second = SlotMapStore(spark, str(tmp_path)).rebalance(skewed_sizes, 4, 0.05)
    assert (first.version, second.version) == (1, 2)
    assert {old for old, _ in second.moves_since(first).values()} == {0}
    assert (store.load(1), store.latest()) == (first, second)
    with pytest.raises(ValueError, match="512 slots"):
        store.rebalance(SLOT_SIZES[:100], 4, 0.01)


def test_shards_round_trip_through_parquet(spark, docs_of, tmp_path):
    sharded_df = shard_documents(
        docs_of(EDGE_CASE_TEXTS), f"{tmp_path}/map", 2, n_slots=8
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    stored_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_same_rows(
        stored_df.select(sharded_df.columns).collect(), sharded_df.collect()
    )
