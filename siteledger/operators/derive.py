"""Transformations that derive the procurement tables from raw fact tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.functions import rules
from siteledger.functions.columns import to_flag, is_set, safe_divide
from siteledger.functions.rounding import round_double
from siteledger.operators.relational import latest, lookup
from siteledger.operators.scans import add_row_numbers
from siteledger.policy import DEFAULT_POLICY, Policy


def with_po_delivery(
    raw_orders: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add each order's promised date, on-time flag and open or closed status."""
    status = F.when(rules.delivered_by(policy.as_of), rules.CLOSED).otherwise(
        rules.OPEN
    )
    return raw_orders.withColumns(
        {
            "promised_date": rules.promised_date(),
            "on_time": rules.on_time(),
            "status": status,
        }
    )


def with_po_value(raw_orders: DataFrame) -> DataFrame:
    """Add each order's exact total value."""
    return raw_orders.withColumn("total_value_inr", rules.order_value())


def with_unit(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the category's unit of measure, or null if the category is unknown."""
    return lookup(df, categories.select("cat_id", "unit"), "cat_id", how="left")


def deduplicate_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Drop duplicate quotes, keeping one row per quote.

    Duplicates are identical in every column, so adding the other ids to the key does not change
    the result. It leaves only numeric columns to aggregate unless the terms are selected, which
    lets Spark use a hash aggregate instead of a sort aggregate.
    """
    return raw_quotes.dropDuplicates(["quote_id", "cat_id", "vendor_id"])


def with_quote_compliance(
    quotes: DataFrame, vendors: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each quote's GST compliance flag, vendor name and vendor city."""
    vendor_details = vendors.selectExpr(
        "vendor_id", "name AS vendor_name", "city AS vendor_city", "certified"
    )
    enriched_quotes = lookup(quotes, vendor_details, "vendor_id", how=how)
    return enriched_quotes.withColumn("gst_compliant", rules.gst_compliant()).drop(
        "certified"
    )


def with_benchmark_saving(quotes: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Add each quote's percentage saving against the midpoint of its category's market range."""
    midpoint = (F.col("high").cast("double") + F.col("low").cast("double")) / 2
    midpoints = benchmarks.select("cat_id", midpoint.alias("midpoint"))
    saving = safe_divide(
        F.col("midpoint") - F.col("quoted_price_inr").cast("double"), "midpoint"
    )
    return (
        lookup(quotes, midpoints, "cat_id", how="left")
        .withColumn("saving_vs_avg_pct", round_double(saving * 100, 2))
        .drop("midpoint")
    )


def flag_selected_quotes(
    quotes: DataFrame, benchmarks: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Flag compliant quotes priced at or below the target price plus the selection tolerance.

    ``selected`` marks eligibility only: a category may have many selected quotes or none.
    """
    ceiling = F.col("selected_price") * F.lit(1 + policy.selection_tolerance)
    ceilings = benchmarks.select("cat_id", ceiling.alias("price_ceiling"))
    is_eligible = is_set("gst_compliant") & (
        F.col("quoted_price_inr") <= F.col("price_ceiling")
    )
    return (
        lookup(quotes, ceilings, "cat_id", how="left")
        .withColumn("selected", to_flag(is_eligible))
        .drop("price_ceiling")
    )


def derive_goods_receipts(
    orders: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one goods receipt note (GRN) per closed order."""
    return orders.filter(rules.delivered_by(policy.as_of)).selectExpr(
        "po_id",
        "cat_id",
        "project_id",
        "actual_date AS grn_date",
        "quantity AS received_qty",
    )


def get_latest_stock_counts(stock_counts: DataFrame) -> DataFrame:
    """Return each order's latest stock count by ``counted_at``, breaking ties on ``count_id``."""
    return latest(
        stock_counts.filter("po_id IS NOT NULL"), ["po_id"], ["counted_at", "count_id"]
    )


def reconcile_stock(receipts: DataFrame, stock_counts: DataFrame) -> DataFrame:
    """Join each receipt to its latest stock count and add the balance and accuracy flag.

    Receipts without a count get nulls. The counts are as large as the receipts and are already
    sorted by ``po_id`` after aggregation, so this uses a sort-merge join instead of a broadcast.
    """
    counts = get_latest_stock_counts(stock_counts).select(
        "po_id", "system_qty", "issued_qty"
    )
    return with_stock_position(receipts.join(counts.hint("merge"), "po_id", "left"))


def with_stock_position(receipts_with_counts: DataFrame) -> DataFrame:
    """Add the stock balance and a flag for whether the system and received quantities match."""
    is_accurate = F.col("received_qty") == F.col("system_qty")
    return receipts_with_counts.withColumns(
        {"balance_qty": rules.stock_balance(), "accuracy_flag": is_accurate.cast("int")}
    )


def days_of_cover(stock: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add days of cover, and a replenishment alert flag for cover below the policy threshold."""
    needs_replenishment = F.col("days_of_cover") < policy.alert_below_days
    stock_with_cover = stock.withColumn("days_of_cover", rules.stock_cover_days(policy))
    return stock_with_cover.withColumn(
        "replenish_alert", needs_replenishment.cast("int")
    )


def assign_ids(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[str],
    prefix: str,
    width: int = 4,
    start: int = 1,
) -> DataFrame:
    """Add gap-free business keys such as ``INV0001``. Numbers may exceed ``width`` digits."""
    digits = (F.col(id_col) + (start - 1)).cast("string")
    padding = F.repeat(F.lit("0"), width - F.length(digits))
    numbered = add_row_numbers(df, order_by, id_col)
    return numbered.withColumn(id_col, F.concat(F.lit(prefix), padding, digits))


def aggregate_vendor_orders(orders: DataFrame) -> DataFrame:
    """Return the order count, on-time order count and spend per vendor."""
    return orders.groupBy("vendor_id").agg(
        F.count("*").alias("po_count"),
        F.sum("on_time").alias("on_time_pos"),
        F.sum("total_value_inr").alias("spend_inr"),
    )


def join_vendor_ratings(vendors: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return every vendor with its GSTIN verification flag and buyer ratings (null if unrated)."""
    vendor_details = vendors.select(
        "vendor_id",
        F.col("name").alias("vendor_name"),
        "cat_id",
        "city",
        to_flag(is_set("certified")).alias("gstin_verified"),
    )
    return vendor_details.join(ratings, "vendor_id", "left")


def with_vendor_delivery_stats(
    ratings: DataFrame, totals: DataFrame, how: str = "left"
) -> DataFrame:
    """Add vendor delivery statistics. Vendors without orders fall back to their rating priors."""
    delivery_stats = totals.withColumn(
        "on_time_rate", round_double(safe_divide("on_time_pos", "po_count"), 3)
    ).withColumn("delivery_score", round_double(F.col("on_time_rate") * 10, 1))
    coalesced_columns = {
        "total_pos": F.zeroifnull("po_count"),
        "on_time_rate": F.coalesce("on_time_rate", "prior_on_time_rate"),
        "delivery_score": F.coalesce("delivery_score", "prior_delivery_score"),
    }
    return (
        ratings.join(delivery_stats, "vendor_id", how)
        .withColumns(coalesced_columns)
        .drop("prior_on_time_rate", "prior_delivery_score")
    )


def with_composite_score(
    scores: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    weights: Sequence[Column] | None = None,
) -> DataFrame:
    """Add the weighted composite score. Pass ``weights`` as columns to vary them by row."""
    raw_score = rules.weighted_score(weights or policy.weights, policy)
    scored = scores.withColumn("composite_score", raw_score)
    return scored.withColumn("composite_score", round_double("composite_score", 2))


def with_vendor_tier(scores: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the vendor tier, derived from the composite score, as ``status``."""
    return scores.withColumn("status", rules.score_tier(policy))
