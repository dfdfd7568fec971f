"""Join and reshaping helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce, wraps
from math import ceil
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.columns import ColumnOrName

MAX_BROADCAST_ROWS = 100_000
NUM_SALT_BUCKETS = 4096
KEY_BITMAP_WORDS = 1 << 20

Report = Callable[..., DataFrame]


def lookup(
    facts: DataFrame, dimension: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join facts to a dimension table with one row per key, tolerating skewed join keys.

    Spark broadcasts the dimension if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions across tasks, but only if no adjacent operator, such as an aggregate
    on the same key, reuses the join's partitioning. The extra join column prevents that reuse.
    """
    key_hash = F.hash(*keys).alias("_key_hash")
    joined = facts.select("*", key_hash).join(
        dimension.select("*", key_hash), [*keys, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def salted_lookup(
    facts: DataFrame, dimension: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Run a ``lookup`` with the join key salted by ``spread_by``, without relying on AQE.

    AQE detects skew by size in bytes, so it misses a hot key whose rows compress well. Each
    dimension row is replicated only for the salts that occur with its key, so its copies never
    outnumber the matching facts. This costs one extra aggregation of the facts.
    """
    salted = facts.withColumn("_salt", F.pmod(F.xxhash64(spread_by), NUM_SALT_BUCKETS))
    replicated = salted.select(key, "_salt").distinct().join(dimension, key)
    return lookup(salted, replicated, key, "_salt", how=how).drop("_salt")


def known(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` exists in the dimension table (left semi join)."""
    return lookup(facts, dimension.select(key), key, how="left_semi")


def sorted_lookup(
    facts: DataFrame, order_by: Sequence[str], **dimensions: DataFrame
) -> DataFrame:
    """Join each dimension on the column its keyword names, and sort as in ``sorted_by``.

    Dimensions within the session's broadcast threshold are joined after the sort's shuffle, so
    only their join key is shuffled. Larger dimensions, and those that supply a sort column, are
    joined before it.
    """
    missing_sort_columns = {name.removeprefix("-") for name in order_by} - set(
        facts.columns
    )
    deferred = {}
    for key, dimension in dimensions.items():
        if missing_sort_columns.isdisjoint(dimension.columns) and _fits_broadcast(
            dimension
        ):
            deferred[key] = F.broadcast(dimension)
            # Drop unmatched ids now, or a range partition could end up writing an empty file.
            facts = known(facts, deferred[key], key)
        else:
            facts = lookup(facts, dimension, key)
    partitioned = facts.repartitionByRange(*_sort_keys(order_by))
    for key, dimension in deferred.items():
        partitioned = lookup(partitioned, dimension, key)
    return partitioned.sortWithinPartitions(*_sort_keys(order_by))


def broadcast_if_small(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Broadcast an aggregate with at most one row per ``dimension`` row if that count is small.

    Spark estimates an aggregate's size from its input, and would shuffle the other side of the
    join before the actual size is known.
    """
    return F.broadcast(df) if dimension.count() <= MAX_BROADCAST_ROWS else df


def split_by_keys(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` may be in ``keys`` and those whose key definitely is not.

    Only the first part needs shuffling for a join. The keys are broadcast as a bounded-size bitmap
    of their hashes (a single-hash Bloom filter), so more keys mean more false positives.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 6), KEY_BITMAP_WORDS).alias("_word")
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
    )
    bitmap = keys.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    joined = rows.select("*", word_index).join(F.broadcast(bitmap), "_word", "left")
    may_match = F.zeroifnull("_bits").bitwiseAND(mask) != 0
    return (
        joined.filter(may_match)[rows.columns],
        joined.filter(~may_match)[rows.columns],
    )


def compute_num_partitions(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return enough partitions to use every core and stay within ``rows_per_task``."""
    return max(spark.sparkContext.defaultParallelism, ceil(rows / rows_per_task))


def latest(rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Unlike a window, an aggregate reduces each input partition before the shuffle.
    """
    other_columns = [name for name in rows.columns if name not in (*keys, *order_by)]
    latest_df = rows.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_newest")
    )
    return latest_df.select(*keys, "_newest.*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def sorted_by(*order_by: str) -> Callable[[Report], Report]:
    """Decorate a report to sort its output; ``-name`` is descending, and nulls sort lowest.

    Downstream steps can call ``report.unsorted(...)`` to skip the global sort.
    """

    def decorator(report: Report) -> Report:
        @wraps(report)
        def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
            return report(*args, **kwargs).orderBy(*_sort_keys(order_by))

        wrapper.unsorted = report
        return wrapper

    return decorator


def _sort_keys(order_by: Sequence[str]) -> list[ColumnOrName]:
    return [F.desc(name[1:]) if name.startswith("-") else name for name in order_by]


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
