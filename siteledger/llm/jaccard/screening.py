"""Count the shingles in each document that occur nowhere else in the corpus.

This is the only step that shuffles every shingle, so shingles are packed into arrays of four-byte
keys instead of one row each. The hash range is partitioned into buckets (the ``sector`` column) of
bounded expected size. Shingles are deduplicated within each batch before the shuffle, so even a
passage that appears in a third of all documents does not cause skew.

Shingles whose keys collide in a bucket both appear shared, so the counts are lower bounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from siteledger.llm.frames import prepare_udf_text
from siteledger.llm.jaccard.shingles import singleton_mask, run_start_mask, shingle_set

SHINGLES_PER_BATCH = 1 << 19
SHINGLES_PER_SECTOR = 1 << 21


def count_unique_shingles(
    texts: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return ``n_unique`` for each ``id`` whose ``text`` has shingles found in no other text."""
    n_buckets = total_shingles // SHINGLES_PER_SECTOR + 1

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shingle_sets in _iter_bounded_batches(batches, width):
            yield _group_by_bucket(ids, shingle_sets, n_buckets)

    def compute_partial_counts(bucket: pa.Table) -> pa.Table:
        keys, ids, lengths = (
            _flatten_column(bucket, name) for name in ("keys", "ids", "lengths")
        )
        is_unique = singleton_mask(
            np.concatenate([keys, _flatten_column(bucket, "shared_keys")])
        )[: len(keys)]
        counts = np.add.reduceat(is_unique, lengths.cumsum() - lengths, dtype=np.int32)
        ids, counts = ids[counts > 0], counts[counts > 0]
        # Pack the partial counts into arrays for the next shuffle too, this time bucketed by id.
        id_buckets = _bucket_ids(ids * np.int64(0x2545F4914F6CDD1D), n_buckets)
        order = np.lexsort((ids, id_buckets))
        distinct_buckets, id_buckets = np.unique(id_buckets), id_buckets[order]
        lists = (
            _to_bucket_lists(values[order], id_buckets, distinct_buckets)
            for values in (ids, counts)
        )
        return pa.table([distinct_buckets, *lists], ["sector", "ids", "counts"])

    def sum_partial_counts(bucket: pa.Table) -> pa.Table:
        ids, inverse = np.unique(_flatten_column(bucket, "ids"), return_inverse=True)
        totals = np.bincount(inverse, _flatten_column(bucket, "counts")).astype(
            np.int64
        )
        return pa.table([ids, totals], ["id", "n_unique"])

    bucket_schema = (
        "sector bigint, keys array<int>, ids array<bigint>, lengths array<int>, "
        "shared_keys array<int>"
    )
    return (
        texts.select("id", prepare_udf_text(texts))
        .mapInArrow(bucket_shingles, bucket_schema)
        .groupBy("sector")
        .applyInArrow(
            compute_partial_counts,
            "sector bigint, ids array<bigint>, counts array<int>",
        )
        .groupBy("sector")
        .applyInArrow(sum_partial_counts, "id bigint, n_unique bigint")
    )


def _iter_bounded_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    ids, shingle_sets, buffer_size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
            ids.append(doc_id)
            shingle_sets.append(shingle_set(text.as_py(), width))
            buffer_size += len(shingle_sets[-1]) + 16
            if buffer_size >= SHINGLES_PER_BATCH:
                yield ids, shingle_sets
                ids, shingle_sets, buffer_size = [], [], 0
    if ids:
        yield ids, shingle_sets


def _group_by_bucket(
    ids: list[int], shingle_sets: list[np.ndarray], n_buckets: int
) -> pa.RecordBatch:
    """Build one row per bucket: batch-unique keys with run-length encoded ids, and shared keys."""
    shingles = np.concatenate(shingle_sets)
    doc_ids = np.repeat(
        np.array(ids, np.int64), [len(hashes) for hashes in shingle_sets]
    )
    is_unique = singleton_mask(shingles)

    shared = np.sort(shingles[~is_unique])
    shared, shared_buckets, _ = _sort_by_bucket(
        shared[run_start_mask(shared)], n_buckets
    )
    singletons, buckets, order = _sort_by_bucket(shingles[is_unique], n_buckets)
    doc_ids = doc_ids[is_unique][order]
    run_starts = np.flatnonzero(run_start_mask(doc_ids) | run_start_mask(buckets))
    lengths = np.diff(run_starts, append=len(singletons)).astype(np.int32)

    distinct_buckets = np.union1d(
        buckets[run_starts], shared_buckets[run_start_mask(shared_buckets)]
    )
    columns = {
        "sector": distinct_buckets,
        "keys": _to_bucket_lists(
            singletons.astype(np.int32), buckets, distinct_buckets
        ),
        "ids": _to_bucket_lists(
            doc_ids[run_starts], buckets[run_starts], distinct_buckets
        ),
        "lengths": _to_bucket_lists(lengths, buckets[run_starts], distinct_buckets),
        "shared_keys": _to_bucket_lists(
            shared.astype(np.int32), shared_buckets, distinct_buckets
        ),
    }
    return pa.record_batch(columns)


def _bucket_ids(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Bucket hashes by their high 32 bits. The low 32 bits serve as the key within a bucket."""
    return (hashes >> 32) % n_buckets


def _sort_by_bucket(hashes: np.ndarray, n_buckets: int) -> tuple[np.ndarray, ...]:
    buckets = _bucket_ids(hashes, n_buckets)
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    return hashes[order], buckets[order], order


def _to_bucket_lists(
    values: np.ndarray, buckets: np.ndarray, distinct_buckets: np.ndarray
) -> pa.ListArray:
    """Split values already sorted by bucket into one list per entry in ``distinct_buckets``."""
    offsets = np.append(np.searchsorted(buckets, distinct_buckets), len(values))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _flatten_column(table: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(table[column]).to_numpy()
