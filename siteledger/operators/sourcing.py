"""Sourcing analysis: supplier concentration and price indices per category."""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteledger.functions.columns import month_label, month_start, safe_divide
from siteledger.ledger import Ledger
from siteledger.operators.labels import with_category, with_vendor
from siteledger.operators.relational import lookup, sorted_by


def _get_valid_purchases(ledger: Ledger) -> DataFrame:
    """Return orders in a known category, excluding returns and free goods."""
    purchases = ledger.orders.filter("quantity > 0 AND unit_price_inr > 0")
    return with_category(purchases, ledger)


@sorted_by("cat_id")
def supplier_concentration(ledger: Ledger) -> DataFrame:
    """Compute each category's spend concentration across registered vendors.

    ``hhi`` is the Herfindahl-Hirschman index: the sum of squared percentage shares, or 10,000 for a
    sole supplier. ``effective_vendors`` is the number of equal-share vendors with the same HHI.
    """
    spend = F.col("spend_inr")
    per_vendor = (
        _get_valid_purchases(ledger)
        .groupBy("cat_id", "vendor_id")
        .agg(F.sum("total_value_inr").alias("spend_inr"))
    )
    concentration = F.sum(F.pow(spend, 2)) / F.pow(F.sum(spend), 2)
    return (
        with_vendor(per_vendor, ledger)
        .groupBy("cat_id")
        .agg(
            F.count("*").alias("vendor_count"),
            F.sum(spend).alias("spend_inr"),
            F.min_by("vendor_id", F.struct(-spend, "vendor_id")).alias("top_vendor_id"),
            (safe_divide(F.max(spend), F.sum(spend)) * 100).alias(
                "top_vendor_share_pct"
            ),
            (concentration * 10_000).alias("hhi"),
            (1 / concentration).alias("effective_vendors"),
        )
    )


@sorted_by("cat_id", "month")
def category_price_index(
    ledger: Ledger, max_price_factor: float = 5, max_monthly_factor: float = 2
) -> DataFrame:
    """Compute a monthly chained Fisher price index per category, with a base of 100.

    The mean price also reflects changes in vendor mix. This index isolates inflation by comparing
    each vendor's price only with its own in the previous month. The index is carried forward in
    months with no matched vendor.

    Chaining would make a data entry error permanent, so outliers are excluded and counted.
    ``screened_orders`` counts orders priced more than ``max_price_factor`` times above or below the
    category median. ``screened_vendors`` counts vendors whose price rose or fell by a factor of
    more than ``max_monthly_factor`` in a month.
    """
    is_inlier = F.abs(F.log("unit_price_inr") - F.col("usual_log_price")) <= log(
        max_price_factor
    )
    month_window = Window.partitionBy("cat_id", "vendor_id").orderBy("month")
    is_consecutive = F.expr("add_months(before.month, 1) = month")
    abs_log_change = F.when(
        is_consecutive, F.expr("abs(ln(spend / units / before.spend * before.units))")
    )
    vendor_months = (
        _with_median_log_price(
            _get_valid_purchases(ledger).dropna(subset=["vendor_id", "order_date"])
        )
        .groupBy("cat_id", "vendor_id", month_start("order_date").alias("month"))
        .agg(
            F.sum(F.when(is_inlier, F.col("quantity"))).alias("units"),
            F.sum(F.when(is_inlier, F.col("total_value_inr")))
            .cast("double")
            .alias("spend"),
            F.count_if(~is_inlier).alias("screened_orders"),
        )
        .withColumn(
            "before", F.lag(F.struct("month", "units", "spend")).over(month_window)
        )
        .withColumn("jumped", abs_log_change > log(max_monthly_factor))
        .withColumn("before", F.when(~F.col("jumped"), F.col("before")))
    )
    laspeyres = F.expr("sum(spend / units * before.units) / sum(before.spend)")
    paasche = F.expr(
        "sum(spend) FILTER (WHERE before IS NOT NULL) / sum(before.spend / before.units * units)"
    )
    monthly_ratios = vendor_months.groupBy("cat_id", "month").agg(
        F.count("before").alias("matched_vendors"),
        F.count_if("jumped").alias("screened_vendors"),
        F.sum("screened_orders").alias("screened_orders"),
        F.sqrt(laspeyres * paasche).alias("price_ratio"),
    )
    log_index = F.sum(F.log("price_ratio")).over(
        Window.partitionBy("cat_id").orderBy("month")
    )
    return monthly_ratios.withColumns(
        {
            "price_index": F.exp(F.zeroifnull(log_index)) * 100,
            "month": month_label("month"),
        }
    )


def _with_median_log_price(purchases: DataFrame) -> DataFrame:
    """Add the category's median log price, binning values to 0.1 to limit their cardinality."""
    median = F.median(F.floor(F.log("unit_price_inr") * 10)) / 10
    category_medians = purchases.groupBy("cat_id").agg(median.alias("usual_log_price"))
    return lookup(purchases, category_medians, "cat_id")
