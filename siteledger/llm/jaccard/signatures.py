"""Prefix filter signatures: any two similar sets are guaranteed to share at least one.

Follows Wang et al., "Local Similarity Search for Unstructured Text" (2016). Shingles are ordered
from rare to frequent and divided into frequency classes. A rare shingle is a signature by itself,
while frequent shingles form k-combinations, which unrelated documents are unlikely to share.

Shingles are combined only within a cell, a hash partition of a frequency class. Eliminating every
combination in a cell of n shingles requires removing n - k + 1 of them (the cell's coverage). The
prefix is extended until its total coverage exceeds the number of shingles a similar set can be
missing, so at least one combination is shared.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.operators.relational import lookup

# A shingle's level is ceil(log2(document frequency)). These are the maximum levels for
# single-shingle and pair signatures; higher levels use triples.
SINGLES_UP_TO, PAIRS_UP_TO = 4, 8
MAX_COMBINATION_SIZE = 3

# A shingle's rank in the global order is its level followed by this many bits of its hash.
HASH_BITS = 56


def build_prefix_signatures(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``id``, ``size`` and ``signatures`` for each ``shingles`` set overlapping another."""
    occurrences = shingle_sets.select("id", F.explode("shingles").alias("shingle"))
    levels = (
        occurrences.groupBy("shingle")
        .count()
        .filter("count > 1")
        .select("shingle", F.ceil(F.log2("count")).alias("level"))
    )
    rank = F.shiftleft("level", HASH_BITS) + F.shiftrightunsigned(
        "shingle", 64 - HASH_BITS
    )
    ranked = (
        lookup(occurrences, levels, "shingle")
        .groupBy("id")
        .agg(F.collect_list(rank).alias("ranks"))
        .join(shingle_sets.select("id", "size"), "id")
    )

    @F.arrow_udf("array<bigint>")
    def signatures_udf(sizes: pa.Array, ranks: pa.Array) -> pa.Array:
        rows = zip(sizes.to_pylist(), ranks, strict=True)
        signatures = [
            compute_signatures(size, shared_ranks.values.to_numpy(), threshold)
            for size, shared_ranks in rows
        ]
        return pa.array(signatures, pa.list_(pa.int64()))

    return ranked.select(
        "id", "size", signatures_udf("size", "ranks").alias("signatures")
    )


def compute_signatures(size: int, ranks: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Compute a set's signatures from the ranks of the shingles it shares with other sets.

    Shingles unique to the set sort first, so they occupy part of the prefix but never match. The
    cell count depends on the smaller set in a pair, so a set is indexed once for each power of two
    that the size of an equal or smaller matching set can round down to.
    """
    min_overlap = math.ceil(threshold * size)
    coverage = len(ranks) - min_overlap + 1
    sorted_ranks = np.sort(ranks).tolist() if coverage > 0 else []
    signatures = set()
    for bits in range(min_overlap.bit_length(), size.bit_length() + 1):
        signatures.update(
            _prefix_combinations(
                sorted_ranks, coverage, _n_cells(1 << (bits - 1), threshold)
            )
        )
    return np.fromiter(signatures, np.int64, len(signatures))


def _n_cells(size: int, threshold: Fraction) -> int:
    """Return the cells per class for sets of at least ``size``, or 0 if too small for combinations.

    Using about one cell per shingle of the standard prefix keeps the number of combinations linear
    in the set size. Each cell may hold k - 1 shingles that add no coverage, so the count is capped
    to keep the required coverage reachable.
    """
    overhead_per_cell = sum(range(MAX_COMBINATION_SIZE))
    max_cells = (math.ceil(threshold * size) - 1) // overhead_per_cell
    return min(math.ceil((1 - threshold) * size), max_cells)


def _prefix_combinations(
    sorted_ranks: list[int], coverage: int, n_cells: int
) -> Iterator[int]:
    cells = defaultdict(list)
    for rank in sorted_ranks:
        level = rank >> HASH_BITS
        if level <= SINGLES_UP_TO or not n_cells:
            yield rank
        else:
            k = 2 if level <= PAIRS_UP_TO else MAX_COMBINATION_SIZE
            cell = cells[k, rank % n_cells]
            yield from (
                (rank + sum(others)) % (1 << 63) for others in combinations(cell, k - 1)
            )
            cell.append(rank)
            if len(cell) < k:
                continue
        coverage -= 1
        if not coverage:
            return
