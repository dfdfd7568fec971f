"""A cached, pre-partitioned fact table that can be joined repeatedly without reshuffling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.operators.relational import compute_num_partitions
from siteledger.sources.scratch import drop_materialized, materialize

ROWS_PER_TASK = 2_000_000
ROWS_PER_SALT = 100_000


class CachedFactTable:
    """A fact table that is partitioned by ``key`` once and cached until the ``with`` block exits.

    Hot keys are salted by the ``spread_by`` column to spread their rows across tasks. ``facts`` is
    scanned three times, and again for any lost partition, so it should be a materialized table.
    """

    def __init__(self, facts: DataFrame, key: str, spread_by: str) -> None:
        self._key = key
        self._tasks = compute_num_partitions(
            facts.sparkSession, facts.count(), ROWS_PER_TASK
        )
        salt_counts = facts.groupBy(key).agg(
            F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts")
        )
        self._hot_keys = materialize(salt_counts.filter("_salts > 1"))
        salted = self._placed(facts, f"pmod(xxhash64({spread_by}), _salts)")
        self._cached = salted.sortWithinPartitions(key, "_salt").persist()
        self.rows = self._cached.drop("_salt")

    def __enter__(self) -> CachedFactTable:
        return self

    def __exit__(self, *_: object) -> None:
        self._cached.unpersist()
        drop_materialized(self._hot_keys)

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Join the facts to a lookup table with one row per key, shuffling only the lookup table."""
        replicated = self._placed(lookup_df, "explode(sequence(0, _salts - 1))")
        return self._cached.join(replicated.hint("merge"), [self._key, "_salt"]).drop(
            "_salt"
        )

    def _placed(self, rows: DataFrame, salt_expr: str) -> DataFrame:
        return (
            rows.join(F.broadcast(self._hot_keys), self._key, "left")
            .fillna({"_salts": 1})
            .selectExpr(*rows.columns, f"{salt_expr} AS _salt")
            .repartition(self._tasks, self._key, "_salt")
        )
