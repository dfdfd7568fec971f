"""Valuation of stock on hand, including surplus stock and count discrepancies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.functions.columns import TOTAL_TYPE, safe_divide, sum_or_zero
from siteledger.ledger import Ledger
from siteledger.operators.labels import with_category, with_project


def stock_valuation(ledger: Ledger) -> DataFrame:
    """Value stock per project and category, using the order price of each receipt's balance.

    Receipts with no balance or no positive price are counted but not valued. Surplus is stock with
    more than adequate cover, and the average age is weighted by value.
    """
    policy = ledger.policy
    prices = ledger.orders.filter("unit_price_inr > 0").select(
        "po_id", "unit_price_inr"
    )
    price = F.when(F.col("balance_qty").isNotNull(), F.col("unit_price_inr"))
    value = F.col("balance_qty") * price
    surplus_value = F.when(F.col("days_of_cover") > policy.adequate_days, value)
    discrepancy_qty = F.abs(
        F.col("system_qty").cast("decimal(10,0)") - F.col("received_qty")
    )
    age_days = F.datediff(F.lit(policy.as_of), "grn_date")
    valuation = (
        ledger.stock.join(prices, "po_id", "left")
        .groupBy("project_id", "cat_id")
        .agg(
            F.count(value).alias("valued_receipts"),
            F.count_if(value.isNull()).alias("unvalued_receipts"),
            sum_or_zero(value).cast(TOTAL_TYPE).alias("stock_value_inr"),
            sum_or_zero(surplus_value).cast(TOTAL_TYPE).alias("surplus_value_inr"),
            sum_or_zero(discrepancy_qty * price)
            .cast(TOTAL_TYPE)
            .alias("miscount_value_inr"),
            safe_divide(F.sum(value * age_days), F.sum(value)).alias("avg_age_days"),
        )
    )
    return with_category(with_project(valuation, ledger), ledger).select(
        valuation.columns
    )
