"""Verify candidate sets exactly, without materializing the candidate pairs.

Candidate groups are given as rows of ``leader``, ``id`` and ``size``. Each group is hash-partitioned
into blocks of bounded size, and a task processes one tile (one or two blocks) at a time. A matrix
product gives all intersection sizes in a tile, and only verified edges are emitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.llm.frames import index_range
from siteledger.llm.jaccard.shingles import run_start_mask
from siteledger.operators.relational import lookup

# When sizing blocks, a large set counts as one member per this many shingles.
SHINGLES_PER_MEMBER = 1024
_MATRIX_COLUMNS = 4096


def required_block_count(block_size: int, condition: Column | None = None) -> Column:
    """Return an aggregate for the blocks a group needs, optionally filtered by ``condition``."""
    weight = F.greatest(F.col("size"), F.lit(SHINGLES_PER_MEMBER))
    weight = F.least(weight, F.lit(block_size * SHINGLES_PER_MEMBER))
    total_weight = F.sum(
        weight if condition is None else F.when(condition, weight).otherwise(0)
    )
    return F.ceil(total_weight / (block_size * SHINGLES_PER_MEMBER)).cast("int")


def assign_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Assign one tile to each of a group's ``n_blocks``, replicating the leader to all of them."""
    member_block = F.array(_block_id("n_blocks"))
    blocks = F.when(
        F.col("id") == F.col("leader"), index_range(F.col("n_blocks"))
    ).otherwise(member_block)
    return members.select(
        "id", F.transform(blocks, lambda block: _tile_id(block, block)).alias("tiles")
    )


def assign_cross_block_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Assign tiles covering every pair in a multi-block group, unless both members are ``settled``.

    Unsettled members go in the first blocks, each of which is paired with every other block.
    """
    is_settled = F.col("settled")
    n_unsettled_blocks = F.col("n_open")
    block_counts = members.groupBy("leader").agg(
        required_block_count(block_size, ~is_settled).alias("n_open"),
        required_block_count(block_size, is_settled).alias("n_settled"),
    )
    member_block = F.when(
        is_settled, n_unsettled_blocks + _block_id("n_settled")
    ).otherwise(_block_id("n_open"))
    block_limit = F.when(is_settled, n_unsettled_blocks).otherwise(
        n_unsettled_blocks + F.col("n_settled")
    )
    paired_blocks = F.array_remove(index_range(block_limit), F.col("block"))
    return (
        lookup(members, block_counts.filter(n_unsettled_blocks > 0), "leader")
        .withColumn("block", member_block)
        .select(
            "id",
            F.transform(
                paired_blocks, lambda other: _tile_id(F.col("block"), other)
            ).alias("tiles"),
        )
    )


def _block_id(n_blocks_col: str) -> Column:
    return F.pmod(F.hash("leader", "id"), F.col(n_blocks_col))


def _tile_id(left_block: Column, right_block: Column) -> Column:
    # Hash collisions are harmless: colliding tiles are compared as a single tile.
    return F.xxhash64(
        "leader", F.least(left_block, right_block), F.greatest(left_block, right_block)
    )


def find_all_edges(
    tiled: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return every similar pair in each tile as ``high`` id, ``low`` id and ``similarity``."""

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, adjacency, similarity in _compare_tiles(batches, threshold):
            high, low = np.nonzero(np.tril(adjacency, -1))
            columns = [ids[high], ids[low], similarity[high, low]]
            yield pa.record_batch(columns, ["high", "low", "similarity"])

    return _partition_by_tile(tiled, shingle_sets).mapInArrow(
        emit_edges, "high bigint, low bigint, similarity double"
    )


def find_spanning_edges(
    tiled: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return per-tile edges from non-root ids (``high``) to their component's minimum (``low``)."""

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, adjacency, _ in _compare_tiles(batches, threshold):
            roots = ids[_label_components(adjacency)]
            yield pa.record_batch(
                [ids[roots < ids], roots[roots < ids]], ["high", "low"]
            )

    return _partition_by_tile(tiled, shingle_sets).mapInArrow(
        emit_edges, "high bigint, low bigint"
    )


def _partition_by_tile(tiled: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    return (
        lookup(tiled, shingle_sets.select("id", "shingles"), "id")
        .select(F.explode("tiles").alias("tile"), "id", "shingles")
        .repartition("tile")
        .sortWithinPartitions("tile", "id")
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the sorted ids, adjacency matrix and similarity matrix of each tile with an edge."""
    rows = (
        row
        for batch in batches
        for row in zip(
            batch["tile"].to_pylist(), batch["id"].to_pylist(), batch["shingles"]
        )
    )
    for _, tile in groupby(rows, itemgetter(0)):
        _, ids, shingle_sets = zip(*tile, strict=True)
        shingle_sets = [shingles.values.to_numpy() for shingles in shingle_sets]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        overlap = _intersection_sizes(shingle_sets, sizes)
        union = sizes[:, None] + sizes - overlap
        adjacency = overlap * threshold.denominator >= union * threshold.numerator
        np.fill_diagonal(adjacency, True)
        if adjacency.sum() > len(ids):
            yield np.array(ids), adjacency, overlap / union


def _intersection_sizes(
    shingle_sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles, kind="stable")
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[order][is_shared]
    columns = is_run_start[is_shared].cumsum() - 1

    overlap = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    chunk_starts = np.flatnonzero(run_start_mask(columns // _MATRIX_COLUMNS))
    for start, end in zip(chunk_starts, [*chunk_starts[1:], len(columns)]):
        chunk_columns = columns[start:end] % _MATRIX_COLUMNS
        incidence = np.zeros((len(shingle_sets), chunk_columns[-1] + 1), np.float32)
        incidence[rows[start:end], chunk_columns] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        next_labels = np.where(adjacency, labels, len(adjacency)).min(axis=1)
        if (next_labels == labels).all():
            return labels
        np.minimum.at(next_labels, labels, next_labels.copy())
        labels = next_labels[next_labels]
