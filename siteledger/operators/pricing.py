"""Price benchmarking: vendor quote statistics and procurement savings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from siteledger.functions.columns import PRICE_TYPE, is_set, alias_columns
from siteledger.functions.rounding import (
    money_ratio,
    percent,
    rounded_ratio,
    rounded_mean,
)
from siteledger.ledger import Ledger
from siteledger.operators.labels import with_category
from siteledger.operators.relational import latest, lookup, sorted_by

# Preserves every printed digit of a score and leaves room for the scaling in ``rounded_ratio``.
DOUBLE_AS_DECIMAL_TYPE = "decimal(34,16)"


def _global_window() -> WindowSpec:
    """Return an unpartitioned window, which is safe here with only one row per category."""
    return Window.partitionBy()


def _price_aggregates() -> list[Column]:
    """Return the sum and count of quoted prices, kept separate so the mean stays exact."""
    return [
        F.sum("quoted_price_inr").alias("price_sum"),
        F.count("quoted_price_inr").alias("prices"),
    ]


@sorted_by("-saving_vs_avg_pct", "cat_id")
def price_spread(ledger: Ledger) -> DataFrame:
    """Compute each category's quote range and its lowest selected quote's saving on the mean."""
    price = F.col("quoted_price_inr")
    spread = ledger.vendor_quotations.groupBy("cat_id").agg(
        F.max(price).alias("highest_quote_inr"),
        F.min(price).alias("lowest_quote_inr"),
        F.min(F.when(is_set("selected"), price)).alias("selected_price_inr"),
        *_price_aggregates(),
    )
    scaled_saving = F.col("price_sum") - F.col("prices") * F.col("selected_price_inr")
    return with_category(spread, ledger, material_category="name", unit="unit").select(
        "cat_id",
        "material_category",
        "unit",
        "highest_quote_inr",
        "lowest_quote_inr",
        money_ratio("price_sum", "prices").cast(PRICE_TYPE).alias("avg_quote_inr"),
        "selected_price_inr",
        percent(scaled_saving, "price_sum").alias("saving_vs_avg_pct"),
    )


def saving_bands(ledger: Ledger, strong_threshold_pct: float = 15.0) -> DataFrame:
    """Flag categories whose saving meets the threshold. With no selected quote, the saving is 0."""
    savings = price_spread.unsorted(ledger).select(
        "cat_id",
        "material_category",
        F.zeroifnull("saving_vs_avg_pct").alias("saving_pct"),
    )
    total = F.sum(F.col("saving_pct").cast("decimal(20,1)")).over(_global_window())
    return savings.withColumns(
        {
            "strong": F.col("saving_pct") >= strong_threshold_pct,
            "mean_saving_pct": rounded_ratio(
                total, F.count("*").over(_global_window()), 1
            ),
        }
    )


def mean_category_saving(ledger: Ledger) -> DataFrame:
    """Return one row with the mean saving across categories; null if no category has quotes."""
    return saving_bands(ledger).agg(F.max("mean_saving_pct").alias("mean_saving_pct"))


@sorted_by("-times_selected", "avg_quoted_price", "vendor_id", "cat_id")
def vendor_quote_stats(ledger: Ledger) -> DataFrame:
    """Compute quote and selection counts, mean price and mean quality per vendor and category."""
    mean_price = money_ratio(F.sum("quoted_price_inr"), F.count("quoted_price_inr"))
    score_sum = F.sum(F.col("quality_score").cast(DOUBLE_AS_DECIMAL_TYPE)).cast(
        DOUBLE_AS_DECIMAL_TYPE
    )
    measures = {
        "total_quotes": F.count("*"),
        "times_selected": F.sum("selected"),
        "avg_quoted_price": mean_price.cast(PRICE_TYPE),
        "avg_quality_score": rounded_ratio(score_sum, F.count("quality_score"), 1),
    }
    stats = ledger.vendor_quotes.groupBy("vendor_id", "cat_id", "vendor_name").agg(
        *alias_columns(measures)
    )
    labelled = with_category(stats, ledger, category="name")
    return labelled.select("vendor_id", "cat_id", "vendor_name", "category", *measures)


def vendor_quote_saving(ledger: Ledger) -> DataFrame:
    """Compute each vendor's mean quote saving against the benchmark midpoint."""
    saving = F.col("saving_vs_avg_pct").cast("decimal(24,2)")
    return (
        with_category(ledger.vendor_quotes, ledger)
        .groupBy("vendor_id", "vendor_name")
        .agg(
            F.count("*").alias("quote_count"),
            rounded_mean(saving, 2).alias("avg_saving_pct"),
        )
    )


@sorted_by("-cost_saving_pct", "cat_id")
def benchmark_saving(ledger: Ledger) -> DataFrame:
    """Compare each category's spend with the cost of the same quantity at the mean quoted price.

    No join key links a quote to an order, so both are aggregated by category before the join.
    """
    spend = ledger.order_totals("cat_id").withColumnRenamed(
        "value_inr", "actual_spend_inr"
    )
    quote_totals = ledger.quotes.groupBy("cat_id").agg(*_price_aggregates())
    joined = with_category(
        spend.join(quote_totals, "cat_id"), ledger, material_category="name"
    )

    # Scale both amounts by the price count to defer division until the end.
    scaled_market_cost = F.col("quantity") * F.col("price_sum")
    scaled_spend = F.col("actual_spend_inr") * F.col("prices")
    savings = joined.select(
        "cat_id",
        "material_category",
        money_ratio("price_sum", "prices").cast(PRICE_TYPE).alias("avg_market_price"),
        "actual_spend_inr",
        money_ratio(scaled_market_cost, "prices").alias("would_have_spent_inr"),
        percent(scaled_market_cost - scaled_spend, scaled_market_cost).alias(
            "cost_saving_pct"
        ),
    )

    market_cost = F.col("would_have_spent_inr")
    saving = market_cost - F.col("actual_spend_inr")
    comparable_cost = F.sum(F.when(saving.isNotNull(), market_cost)).over(
        _global_window()
    )
    return savings.withColumn(
        "overall_saving_pct",
        percent(F.sum(saving).over(_global_window()), comparable_cost),
    )


def order_price_vs_last_quote(
    raw_orders: DataFrame, raw_quotes: DataFrame
) -> DataFrame:
    """Compare each order's price with its vendor's latest category quote as of the order date.

    The as-of join runs on a timeline deduplicated by vendor, category and day. Window size is
    therefore bounded by the date range, regardless of how many orders and quotes a vendor has.
    """
    partition_keys = ["vendor_id", "cat_id"]
    join_keys = [*partition_keys, "order_date"]
    candidates = (
        raw_quotes.filter(F.col("quoted_price_inr") > 0)
        .dropna(subset=partition_keys)
        .withColumn("order_date", F.to_date("quoted_at"))
        .select(*join_keys, "quoted_at", "quote_id", "quoted_price_inr")
    )
    quote = F.struct(
        "quote_id", "quoted_price_inr", F.col("order_date").alias("quoted_on")
    )
    quote_days = latest(candidates, join_keys, ["quoted_at", "quote_id"]).select(
        *join_keys, quote.alias("quote"), F.lit(False).alias("ordered")
    )
    order_days = (
        raw_orders.selectExpr(*join_keys, "true AS ordered").dropna().distinct()
    )

    as_of_window = Window.partitionBy(*partition_keys).orderBy("order_date", "ordered")
    as_of_quotes = (
        quote_days.unionByName(order_days, allowMissingColumns=True)
        .withColumn("quote", F.last("quote", ignorenulls=True).over(as_of_window))
        .filter("ordered AND quote IS NOT NULL")
        .select(*join_keys, "quote.*")
    )
    return lookup(raw_orders, as_of_quotes, *join_keys, how="left").selectExpr(
        "po_id",
        "vendor_id",
        "cat_id",
        "unit_price_inr",
        "quote_id",
        "quoted_price_inr",
        "datediff(order_date, quoted_on) AS quote_age_days",
        "CAST(quantity * (unit_price_inr - quoted_price_inr) AS decimal(38,2)) AS overpaid_inr",
    )
