"""Exact and approximate quartiles of quoted prices per category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.functions import rules
from siteledger.functions.columns import (
    PRICE_TYPE,
    month_label,
    month_start,
    alias_columns,
    safe_divide,
)
from siteledger.ledger import Ledger
from siteledger.operators.derive import deduplicate_quotes
from siteledger.operators.labels import with_category
from siteledger.operators.relational import known
from siteledger.operators.scans import group_sum, running_sum, add_window_measures

QUARTILES = {"q1_price": 0.25, "median_price": 0.5, "q3_price": 0.75}


def price_distribution(ledger: Ledger) -> DataFrame:
    """Compute exact price box-plot statistics per category, overall and by selection status.

    Spark's ``percentile`` would hold a whole category in one task's memory. Instead, a distributed
    cumulative count gives the range of ranks for each distinct quoted price.
    """
    histogram = (
        with_category(
            ledger.vendor_quotes.filter("quoted_price_inr IS NOT NULL"), ledger
        )
        .groupBy("cat_id", F.col("quoted_price_inr").alias("price"))
        .agg(F.count("*").alias("all_here"), F.sum("selected").alias("selected_here"))
    )
    cumulative_counts = add_window_measures(
        histogram,
        ["cat_id"],
        ["price"],
        all_upto=running_sum("all_here"),
        all_total=group_sum("all_here"),
        selected_upto=running_sum("selected_here"),
        selected_total=group_sum("selected_here"),
    )
    by_status = cumulative_counts.selectExpr(
        "cat_id",
        "price",
        f"""stack(3,
            'All', all_here, all_upto, all_total,
            '{rules.SELECTED}', selected_here, selected_upto, selected_total,
            '{rules.NOT_SELECTED}',
            all_here - selected_here, all_upto - selected_upto, all_total - selected_total
        ) AS (selection_status, here, upto, total)""",
    ).filter("here > 0")

    measures = {
        "quote_count": F.sum("here"),
        "min_price": F.min("price"),
        **{
            name: _interpolate_quantile(quantile)
            for name, quantile in QUARTILES.items()
        },
        "max_price": F.max("price"),
        "mean_price": safe_divide(F.sum(F.col("price") * F.col("here")), F.sum("here")),
    }
    stats = by_status.groupBy("cat_id", "selection_status").agg(
        *alias_columns(measures)
    )
    labelled = with_category(stats, ledger, material_category="name")
    return labelled.select("cat_id", "selection_status", "material_category", *measures)


def _interpolate_quantile(quantile: float) -> Column:
    """Build an aggregate that interpolates the price at position ``quantile * (total - 1)``."""
    position = (F.col("total") - 1) * quantile

    def price_at(index: Column) -> Column:
        return F.min(F.when(F.col("upto") > index, F.col("price")))

    lower = price_at(F.floor(position))
    upper = price_at(F.ceil(position))
    weight = F.max(position % 1).cast("decimal(3,2)")
    return (lower + (upper - lower) * weight).cast("double")


def approx_price_quartiles(
    raw_quotes: DataFrame,
    vendors: DataFrame,
    categories: DataFrame,
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate price quartiles per category, by month and overall (period ``all``).

    Each quartile is a quoted price with a normalized rank error of at most about ``rank_error``.
    The fixed-size KLL sketch stores integer paise, since a double cannot distinguish all prices.
    """
    priced_quotes = deduplicate_quotes(
        raw_quotes.filter("quoted_price_inr IS NOT NULL")
    )
    quotes = known(known(priced_quotes, vendors, "vendor_id"), categories, "cat_id")
    price = F.col("quoted_price_inr")
    # With k entries per level, the rank error is within 3 / k at 99% confidence.
    sketch = F.kll_sketch_agg_bigint(
        (price * 100).cast("bigint"), round(3 / rank_error)
    )
    paise = F.kll_sketch_get_quantile_bigint(sketch, F.lit(list(QUARTILES.values())))
    estimates = F.transform(
        paise, lambda x: (x.cast("decimal(18,0)") / 100).cast(PRICE_TYPE)
    )
    stats = (
        quotes.withColumn("month", month_start(F.to_date("quoted_at")))
        .groupingSets([["cat_id", "month"], ["cat_id"]], "cat_id", "month")
        .agg(
            F.count("*").alias("quote_count"),
            F.min(price).alias("min_price"),
            estimates.alias("quartiles"),
            F.max(price).alias("max_price"),
        )
    )
    return stats.select(
        "cat_id",
        F.coalesce(month_label("month"), F.lit("all")).alias("period"),
        "quote_count",
        "min_price",
        *(
            F.col("quartiles")[index].alias(name)
            for index, name in enumerate(QUARTILES)
        ),
        "max_price",
    )
