"""Stock replenishment: reorder proposals, reorder points and transfers between projects."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.functions import rules
from siteledger.functions.columns import TOTAL_TYPE, is_set, safe_divide
from siteledger.ledger import Ledger
from siteledger.operators.labels import with_category, with_project
from siteledger.operators.relational import lookup
from siteledger.operators.scans import running_max, running_sum, add_window_measures

PROJECT_CATEGORY_KEYS = ["project_id", "cat_id"]


def reorder_proposals(ledger: Ledger, benchmarks: DataFrame) -> DataFrame:
    """Propose orders that restore adequate cover for stock with alerts, net of open orders.

    Each proposal uses the category's top-scoring vendor and is costed at the buyer's target price.
    """
    policy = ledger.policy
    shortfall_qty = rules.daily_usage(policy) * policy.adequate_days - F.col(
        "balance_qty"
    )
    shortfalls = (
        ledger.stock.filter(is_set("replenish_alert"))
        .groupBy(*PROJECT_CATEGORY_KEYS)
        .agg(F.count("*").alias("alerts"), F.sum(shortfall_qty).alias("shortfall_qty"))
    )
    on_order = (
        ledger.orders.filter((F.col("status") == rules.OPEN) & (F.col("quantity") > 0))
        .groupBy(*PROJECT_CATEGORY_KEYS)
        .agg(F.sum("quantity").alias("on_order_qty"))
    )
    vendor_sort_key = F.struct(-F.col("composite_score"), "vendor_id")
    best_vendors = (
        ledger.vendor_scorecards.filter("composite_score IS NOT NULL")
        .groupBy("cat_id")
        .agg(F.min_by("vendor_id", vendor_sort_key).alias("vendor_id"))
    )
    sourcing = (
        ledger.material_categories.select("cat_id")
        .join(best_vendors, "cat_id", "left")
        .join(benchmarks.select("cat_id", "selected_price"), "cat_id", "left")
    )

    demand = shortfalls.join(on_order, PROJECT_CATEGORY_KEYS, "left").fillna(
        0, "on_order_qty"
    )
    reorder_qty = F.greatest(F.col("shortfall_qty") - F.col("on_order_qty"), F.lit(0))
    return lookup(with_project(demand, ledger), sourcing, "cat_id").select(
        *PROJECT_CATEGORY_KEYS,
        "alerts",
        "shortfall_qty",
        "on_order_qty",
        reorder_qty.alias("reorder_qty"),
        "vendor_id",
        (reorder_qty * F.col("selected_price"))
        .cast(TOTAL_TYPE)
        .alias("estimated_cost_inr"),
    )


def reorder_points(ledger: Ledger, service_level: float = 0.95) -> DataFrame:
    """Compute the reorder point per project and category, and flag stock at or below it.

    The fixed alert threshold ignores differences in lead time between materials. The reorder point
    is the usage over a normally distributed lead time, with enough safety stock to cover
    ``service_level`` of the category's deliveries. Usage and balance are summed over all counted
    receipts for the project and category, regardless of age. If the category has no observed lead
    time, ``reorder_point`` and ``reorder_now`` are null.
    """
    policy = ledger.policy
    safety_factor = NormalDist().inv_cdf(service_level)
    days = F.col("days")
    mean = safe_divide(F.sum(days), F.count("*"))
    variance = F.greatest(
        safe_divide(F.sum(days * days), F.count("*")) - mean * mean, F.lit(0)
    )
    lead_times = (
        ledger.orders.filter(
            (F.col("status") == rules.CLOSED) & (rules.lead_days() >= 0)
        )
        .withColumn("days", rules.lead_days().cast("bigint"))
        .groupBy("cat_id")
        .agg(F.ceil(mean + F.sqrt(variance) * safety_factor).alias("safe_lead_days"))
    )
    positions = (
        ledger.stock.filter(F.col("balance_qty").isNotNull())
        .groupBy(*PROJECT_CATEGORY_KEYS)
        .agg(
            F.sum(rules.daily_usage(policy)).alias("daily_usage"),
            F.sum("balance_qty").alias("balance_qty"),
        )
    )
    valid_positions = with_category(with_project(positions, ledger), ledger)
    return lookup(valid_positions, lead_times, "cat_id", how="left").selectExpr(
        *PROJECT_CATEGORY_KEYS,
        "daily_usage",
        "safe_lead_days",
        "daily_usage * safe_lead_days AS reorder_point",
        "balance_qty",
        "balance_qty <= daily_usage * safe_lead_days AS reorder_now",
    )


def stock_transfer_plan(ledger: Ledger) -> DataFrame:
    """Plan transfers from projects with a surplus to those with a shortfall, per state and category.

    The largest surplus is allocated to the largest shortfall first. To avoid iterating, cumulative
    sums turn each side into consecutive quantity intervals. Each overlap between a supply interval
    and a demand interval is one transfer.
    """
    pool_keys = ["state", "cat_id"]
    intervals = add_window_measures(
        _compute_net_positions(ledger).withColumns(
            {
                "gives": F.col("net") > 0,
                "size": F.abs("net"),
                "largest_first": -F.abs("net"),
            }
        ),
        [*pool_keys, "gives"],
        ["largest_first", "project_id"],
        ends_at=running_sum("size"),
    )
    interval_end = F.struct("ends_at", "project_id")
    matched_intervals = add_window_measures(
        intervals.select(
            *pool_keys,
            (F.col("ends_at") - F.col("size")).alias("starts_at"),
            "gives",
            F.when(F.col("gives"), interval_end).alias("giving"),
            F.when(~F.col("gives"), interval_end).alias("taking"),
        ),
        pool_keys,
        ["starts_at", "gives"],
        giver=running_max("giving"),
        taker=running_max("taking"),
    )
    return (
        matched_intervals.dropna(subset=["giver", "taker"])
        .selectExpr(
            *pool_keys,
            "giver.project_id AS from_project_id",
            "taker.project_id AS to_project_id",
            "least(giver.ends_at, taker.ends_at) - starts_at AS transfer_qty",
        )
        .filter("transfer_qty > 0")
    )


def _compute_net_positions(ledger: Ledger) -> DataFrame:
    """Compute the net stock position per project and category.

    This is the surplus above adequate cover minus the shortfall below the alert threshold.
    """
    policy = ledger.policy
    cover = F.col("days_of_cover")
    balance = F.col("balance_qty")
    usage = rules.daily_usage(policy)
    target_days = F.when(cover > policy.adequate_days, policy.adequate_days).when(
        cover < policy.alert_below_days, policy.alert_below_days
    )
    positions = (
        ledger.stock.groupBy(*PROJECT_CATEGORY_KEYS)
        .agg(F.sum(balance - usage * target_days).alias("net"))
        .filter("net != 0")
    )
    positions_with_state = with_project(positions, ledger, state="state").filter(
        "state IS NOT NULL"
    )
    return with_category(positions_with_state, ledger)
