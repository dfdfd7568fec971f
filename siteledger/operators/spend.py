"""Spend analysis: breakdowns, vendor concentration and split purchase detection."""

from __future__ import annotations

from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.functions.columns import (
    to_flag,
    month_label,
    month_start,
    alias_columns,
    safe_divide,
    sum_or_zero,
)
from siteledger.ledger import Ledger
from siteledger.operators.derive import aggregate_vendor_orders
from siteledger.operators.labels import with_category, with_project, with_vendor
from siteledger.operators.relational import lookup
from siteledger.operators.scans import (
    group_sum,
    running_count,
    running_sum,
    add_window_measures,
)

# Drill-down dimensions, mapped to their one-letter codes in the grain column.
DIMENSIONS = {"month": "M", "state": "S", "cat_id": "C"}


def spend_by_vendor_tier(ledger: Ledger) -> DataFrame:
    """Aggregate spend by category and vendor tier, with each tier's share and top vendor."""
    per_vendor = ledger.orders.groupBy("vendor_id", "cat_id").agg(
        F.count("*").alias("po_count"),
        sum_or_zero("total_value_inr").alias("spend_inr"),
    )
    tiers = ledger.vendor_scorecards.select("vendor_id", "status")
    vendor_sort_key = F.struct(-F.col("spend_inr"), "vendor_id")
    per_tier = (
        with_category(lookup(per_vendor, tiers, "vendor_id"), ledger)
        .groupBy("cat_id", "status")
        .agg(
            F.count("*").alias("vendor_count"),
            F.sum("po_count").alias("po_count"),
            F.sum("spend_inr").alias("spend_inr"),
            F.min_by("vendor_id", vendor_sort_key).alias("top_vendor_id"),
        )
    )
    category_spend = F.sum("spend_inr").over(Window.partitionBy("cat_id"))
    return per_tier.select(
        "cat_id",
        "status",
        "vendor_count",
        "po_count",
        "spend_inr",
        safe_divide(F.col("spend_inr") * 100, category_spend).alias("spend_share_pct"),
        "top_vendor_id",
    )


def vendor_spend_abc(
    ledger: Ledger, a_share_pct: int = 80, b_share_pct: int = 95
) -> DataFrame:
    """Rank vendors by spend and assign ABC classes by the total share of higher-ranked vendors."""
    vendor_spend = with_vendor(
        aggregate_vendor_orders(ledger.orders).filter("spend_inr > 0"), ledger
    )
    ranked = add_window_measures(
        vendor_spend.selectExpr(
            "vendor_id", "spend_inr", "-spend_inr AS biggest_first"
        ),
        [],
        ["biggest_first", "vendor_id"],
        spend_rank=running_count(),
        spend_so_far=running_sum("spend_inr"),
        total_spend=group_sum("spend_inr"),
    )
    preceding_spend_x100 = (F.col("spend_so_far") - F.col("spend_inr")) * 100
    total = F.col("total_spend")
    abc_class = (
        F.when(preceding_spend_x100 < total * a_share_pct, "A")
        .when(preceding_spend_x100 < total * b_share_pct, "B")
        .otherwise("C")
    )
    return ranked.select(
        "vendor_id",
        "spend_inr",
        "spend_rank",
        (safe_divide("spend_so_far", total) * 100).alias("cumulative_pct"),
        abc_class.alias("abc_class"),
    )


def spend_cube(ledger: Ledger) -> DataFrame:
    """Build a cube of spend, on-time orders and vendor counts over month, state and category.

    ``grain`` distinguishes a rolled-up dimension (``-``) from one whose value is null.

    A distinct count inside a cube would shuffle every row eight times. Instead, only a vendor's
    first cell in each group is counted, which makes the counts additive.
    """
    vendor_cells = (
        with_project(with_category(ledger.orders, ledger), ledger, state="state")
        .withColumn("month", month_start("order_date"))
        .groupBy("vendor_id", *DIMENSIONS)
        .agg(
            F.count("*").alias("po_count"),
            sum_or_zero("total_value_inr").alias("spend_inr"),
            F.sum("on_time").alias("on_time_pos"),
        )
    )
    flags = _distinct_vendor_flags_by_grain()
    totals = [
        F.sum(name).alias(name)
        for name in ("po_count", "spend_inr", "on_time_pos", *flags)
    ]
    grain_codes = [
        F.when(F.grouping(dim) == 0, code).otherwise("-")
        for dim, code in DIMENSIONS.items()
    ]
    vendor_count = F.coalesce(
        *(F.when(F.col("grain") == grain, F.col(grain)) for grain in flags)
    )
    return (
        vendor_cells.join(ledger.vendors, "vendor_id", "left_semi")
        .withColumns(flags)
        .groupBy(*DIMENSIONS)
        .agg(*totals)
        .cube(*DIMENSIONS)
        .agg(F.concat(*grain_codes).alias("grain"), *totals)
        .withColumns({"month": month_label("month"), "vendor_count": vendor_count})
        .select(
            "grain", *DIMENSIONS, "po_count", "vendor_count", "spend_inr", "on_time_pos"
        )
    )


def _distinct_vendor_flags_by_grain() -> dict[str, Column]:
    """Return a column per grain that flags each vendor's first cell in every group at that grain.

    Every subset of the three dimensions is a prefix of one of their three rotations, so three sorts
    suffice. A vendor has at most one cell per month, state and category, regardless of order count.
    """
    dims, flags = list(DIMENSIONS), {}
    for offset in range(len(dims)):
        rotation = dims[offset:] + dims[:offset]
        window = Window.partitionBy("vendor_id").orderBy(*rotation)
        changes = (~F.col(dim).eqNullSafe(F.lag(dim).over(window)) for dim in rotation)
        is_first_row = F.row_number().over(window) == 1
        for prefix_len, is_first in enumerate(
            accumulate(changes, or_, initial=is_first_row)
        ):
            group_dims = rotation[:prefix_len]
            grain = "".join(
                code if dim in group_dims else "-" for dim, code in DIMENSIONS.items()
            )
            flags[grain] = to_flag(is_first)
    return flags


def approx_active_vendors(ledger: Ledger, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct vendors and projects per category, by month, by year and for ``all`` time.

    Orders are scanned once to build monthly HyperLogLog sketches, which are merged for the longer
    periods. With 14 bits the standard error is 0.8%.
    """
    key_by_metric = {"active_vendors": "vendor_id", "active_projects": "project_id"}
    # Hash the IDs first, because the sketch ignores empty strings.
    sketches = {
        name: F.hll_sketch_agg(
            F.when(F.col(key).isNotNull(), F.xxhash64(key)), sketch_bits
        )
        for name, key in key_by_metric.items()
    }
    monthly = (
        ledger.orders.filter("order_date IS NOT NULL")
        .groupBy("cat_id", month_start("order_date").alias("month"))
        .agg(F.count("*").alias("po_count"), *alias_columns(sketches))
    )
    periods = F.array(
        month_label("month"), F.date_format("month", "yyyy"), F.lit("all")
    )
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union_agg(name)) for name in key_by_metric
    }
    return (
        with_category(monthly, ledger)
        .withColumn("period", F.explode(periods))
        .groupBy("cat_id", "period")
        .agg(F.sum("po_count").alias("po_count"), *alias_columns(estimates))
    )


def split_order_runs(ledger: Ledger, max_gap_days: int = 7) -> DataFrame:
    """Find runs of small orders to one vendor whose total reaches the high-value threshold.

    These may be purchases split to avoid review. Orders are pre-aggregated by day, so each
    (project, vendor, category) window partition has at most one row per date.
    """
    group_keys = ["project_id", "vendor_id", "cat_id"]
    threshold = ledger.policy.high_value_inr
    value = F.col("total_value_inr")
    daily = (
        ledger.orders.dropna(subset=[*group_keys, "order_date"])
        .filter((value > 0) & (value < threshold))
        .groupBy(*group_keys, "order_date")
        .agg(
            F.count("*").alias("po_count"),
            F.sum(value).alias("total_value_inr"),
            F.min("po_id").alias("first_po_id"),
        )
    )
    date_window = Window.partitionBy(*group_keys).orderBy("order_date")
    gap_days = F.datediff("order_date", F.lag("order_date").over(date_window))
    return (
        daily.withColumn("after_break", gap_days > max_gap_days)
        .withColumn("run", F.count_if("after_break").over(date_window))
        .groupBy(*group_keys, "run")
        .agg(
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            F.sum("po_count").alias("po_count"),
            F.sum(value).alias("total_value_inr"),
            F.min("first_po_id").alias("first_po_id"),
        )
        .filter(value >= threshold)
        .drop("run")
    )
