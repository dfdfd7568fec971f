"""Additive order aggregates (counts and sums) that can be rolled up to a coarser grain.

Rates and means are computed after the rollup, so one scan of the orders gives exact results for
many reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.functions import rules
from siteledger.functions.columns import (
    to_flag,
    is_set,
    month_start,
    alias_columns,
    sum_or_zero,
)

# The finest grain. Its cardinality scales with months and categories, not the number of orders.
GRAIN_COLUMNS = ("month", "cat_id", "status", "is_amended")

# On empty input these counts are 0, while the sums are null.
_COUNT_COLUMNS = ("total_pos", "valued_pos", "promised_pos", "lead_pos", "delay_pos")


def aggregate_orders(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate orders by any subset of ``GRAIN_COLUMNS``. Spark prunes unused measures.

    Each ``*_days`` sum has a matching ``*_pos`` count of orders where that duration is not null.
    """
    promised_days = F.datediff("promised_date", "order_date")
    lead_days = rules.lead_days()
    delay_days = rules.delay_days()
    measures = {
        "total_pos": F.count("*"),
        "on_time_pos": F.sum("on_time"),
        "matched_pos": F.sum(F.when(rules.match_passed(), 1)),
        "amended_pos": F.sum(to_flag(F.col("is_amended"))),
        "quantity": F.sum("quantity"),
        "value_inr": F.sum("total_value_inr"),
        "valued_pos": F.count("total_value_inr"),
        "promised_days": F.sum(promised_days),
        "promised_pos": F.count(promised_days),
        "lead_days": F.sum(lead_days),
        "lead_pos": F.count(lead_days),
        "delay_days": F.sum(delay_days),
        "delay_pos": F.count(delay_days),
    }
    derived_keys = {"month": month_start("order_date"), "is_amended": is_set("amended")}
    return orders.withColumns(derived_keys).groupBy(*keys).agg(*alias_columns(measures))


def roll_up_totals(base_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up ``aggregate_orders`` output from the full ``GRAIN_COLUMNS`` grain to ``keys``."""
    measures = {
        name: sum_or_zero(name) if name in _COUNT_COLUMNS else F.sum(name)
        for name in base_totals.columns
        if name not in GRAIN_COLUMNS
    }
    return base_totals.groupBy(*keys).agg(*alias_columns(measures))
