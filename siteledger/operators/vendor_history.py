"""Vendors over time: tiers by month, recent punctuality and the spread of their lead times.

One vendor may hold a large share of all orders. Orders are therefore counted per month, day or lead
time first, and windows run over those counts, whose number the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.functions import rules
from siteledger.functions.columns import month_label, month_start, safe_divide
from siteledger.ledger import Ledger
from siteledger.operators import derive
from siteledger.operators.labels import with_category, with_vendor
from siteledger.operators.relational import lookup


def vendor_tier_history(ledger: Ledger, ratings: DataFrame) -> DataFrame:
    """The scorecard each vendor had earned by every month it got an order in, and tier changes."""
    to_date = Window.partitionBy("vendor_id").orderBy("month")
    totals = (
        ledger.orders.filter("order_date IS NOT NULL")
        .groupBy("vendor_id", month_start("order_date").alias("month"))
        .agg(F.count("*").alias("po_count"), F.sum("on_time").alias("on_time_pos"))
        .withColumns(
            {name: F.sum(name).over(to_date) for name in ("po_count", "on_time_pos")}
        )
    )
    rated = derive.join_vendor_ratings(ledger.vendors, ratings)
    scores = derive.with_vendor_delivery_stats(rated, totals, how="inner")
    tiers = derive.with_vendor_tier(
        derive.with_composite_score(scores, ledger.policy), ledger.policy
    )
    return tiers.withColumn("previous_status", F.lag("status").over(to_date)).select(
        "vendor_id",
        month_label("month").alias("month"),
        "total_pos",
        "on_time_rate",
        "composite_score",
        "status",
        "previous_status",
        (F.col("status") != F.col("previous_status"))
        .eqNullSafe(True)
        .alias("tier_changed"),
    )


def vendor_rolling_on_time(ledger: Ledger, days: int = 90) -> DataFrame:
    """For every order, how its vendor did on what fell due in the ``days`` before it was placed."""
    orders = ledger.orders.dropna(subset=["vendor_id", "order_date"])
    diary = (
        orders.selectExpr(
            "vendor_id",
            """stack(2, order_date, true, 0, 0, promised_date, false, 1, on_time)
               AS (day, placed, due_pos, on_time_pos)""",
        )
        .filter("day IS NOT NULL")
        .groupBy("vendor_id", "day")
        .agg(
            F.bool_or("placed").alias("placed"),
            F.sum("due_pos").alias("due_pos"),
            F.sum("on_time_pos").alias("on_time_pos"),
        )
    )
    by_day = Window.partitionBy("vendor_id").orderBy(F.unix_date("day"))

    def total_until(name: str, days_ago: int) -> Column:
        frame = by_day.rangeBetween(Window.unboundedPreceding, -days_ago)
        return F.zeroifnull(F.sum(name).over(frame))

    # Two running totals are updated row by row, where a sliding frame would be summed afresh.
    recent = {
        name: total_until(name, 1) - total_until(name, days + 1)
        for name in ("due_pos", "on_time_pos")
    }
    records = (
        diary.withColumns(recent)
        .filter("placed")
        .withColumnRenamed("day", "order_date")
    )
    return lookup(orders, records, "vendor_id", "order_date").select(
        "po_id",
        "vendor_id",
        "order_date",
        *recent,
        safe_divide(F.col("on_time_pos") * 100, "due_pos").alias("on_time_pct"),
    )


def vendor_lead_time_percentiles(ledger: Ledger) -> DataFrame:
    """Each vendor's exact median, 90th percentile and longest lead time per category."""
    supply = ["vendor_id", "cat_id"]
    histogram = (
        ledger.orders.filter(
            (F.col("status") == rules.CLOSED) & (rules.lead_days() >= 0)
        )
        .groupBy(*supply, rules.lead_days().alias("days"))
        .agg(F.count("*").alias("here"))
    )
    whole = Window.partitionBy(*supply)
    counted = with_category(histogram, ledger, lead_max="lead_max").withColumns(
        {
            "upto": F.sum("here").over(whole.orderBy("days")),
            "total": F.sum("here").over(whole),
        }
    )

    def percentile(pct: int) -> Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("total") * pct, F.col("days")))

    unusual = (F.col("days") > F.col("lead_max")).cast("int")
    percentiles = counted.groupBy(*supply).agg(
        F.sum("here").alias("deliveries"),
        percentile(50).alias("p50_days"),
        percentile(90).alias("p90_days"),
        F.max("days").alias("max_days"),
        F.sum(unusual * F.col("here")).alias("beyond_usual"),
    )
    return with_vendor(percentiles, ledger)
