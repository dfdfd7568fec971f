"""Pareto frontier of quotes by price, delivery time and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.functions.columns import is_set
from siteledger.operators.derive import with_quote_compliance
from siteledger.operators.relational import known, lookup
from siteledger.operators.scans import running_max, add_window_measures
from siteledger.sources.scratch import materialize

TERMS_COLUMNS = ("cat_id", "delivery_days", "quality_score")
OFFER_COLUMNS = (*TERMS_COLUMNS, "quoted_price_inr")


def quote_frontier(
    raw_quotes: DataFrame, vendors: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return each category's Pareto-optimal compliant quotes by price, delivery time and quality.

    To avoid pairwise comparison, quotes are first aggregated to the minimum price per delivery time
    and quality score. The resulting offers are filtered with distributed prefix scans, so a
    category can have any number of them, regardless of the cardinality of the scores.
    """

    def filter_compliant(quotes: DataFrame) -> DataFrame:
        return with_quote_compliance(quotes, vendors).filter(is_set("gst_compliant"))

    valid_quotes = raw_quotes.filter(F.col("quoted_price_inr") > 0).dropna(
        subset=TERMS_COLUMNS
    )
    offers = (
        filter_compliant(valid_quotes)
        .groupBy(*TERMS_COLUMNS)
        .agg(F.min("quoted_price_inr"))
        .toDF(*OFFER_COLUMNS)
    )
    frontier = _drop_dominated_by_faster(
        _drop_dominated_by_equally_fast(known(offers, categories, "cat_id"))
    )
    frontier_quotes = filter_compliant(
        lookup(valid_quotes, materialize(frontier), *OFFER_COLUMNS, how="left_semi")
    )
    return frontier_quotes.select(
        "quote_id",
        "cat_id",
        "vendor_id",
        "quoted_price_inr",
        "delivery_days",
        "quality_score",
    ).distinct()


def _drop_dominated_by_equally_fast(offers: DataFrame) -> DataFrame:
    """Keep offers that are cheaper than every higher-quality offer with the same delivery time."""
    ranking_key = F.struct(-F.col("quoted_price_inr"), "quality_score")
    scanned_offers = add_window_measures(
        _with_quality_sort_key(offers),
        ["cat_id", "delivery_days"],
        ["shortfall"],
        best=running_max(ranking_key),
    )
    return scanned_offers.filter("best.quality_score = quality_score").select(
        *OFFER_COLUMNS
    )


def _drop_dominated_by_faster(offers: DataFrame) -> DataFrame:
    """Drop offers dominated by a faster offer with equal or better quality and price.

    Uses divide and conquer on delivery time, processing all levels at once. Each delivery time is
    written as a binary offset from the category minimum. At the most significant bit where two
    offsets differ, the faster has a 0 and the slower a 1. So for each bit, offers are partitioned
    by their higher bits and scanned in descending quality, and those with a 1 are compared with
    the running minimum price of those with a 0.
    """
    offers = materialize(offers)
    delivery_ranges = offers.groupBy("cat_id").agg(
        F.min("delivery_days").cast("bigint").alias("fastest"),
        F.max("delivery_days").alias("slowest"),
    )
    offers_by_bit = (
        lookup(offers, delivery_ranges, "cat_id")
        .selectExpr(
            "*", "explode(sequence(0, length(bin(slowest - fastest)) - 1)) AS bit"
        )
        .selectExpr(
            *OFFER_COLUMNS,
            "bit",
            "shiftright(delivery_days - fastest, bit + 1) AS higher_bits",
            "getbit(delivery_days - fastest, bit) = 1 AS slower",
        )
    )
    negated_price = -F.col("quoted_price_inr")
    scanned_offers = add_window_measures(
        _with_quality_sort_key(offers_by_bit),
        ["cat_id", "bit", "higher_bits"],
        ["shortfall", "delivery_days"],
        rival=running_max(F.when(~F.col("slower"), negated_price)),
    )
    return (
        scanned_offers.groupBy(*OFFER_COLUMNS)
        .agg(
            F.count_if(F.col("slower") & (F.col("rival") >= negated_price)).alias(
                "defeats"
            )
        )
        .filter("defeats = 0")
        .select(*OFFER_COLUMNS)
    )


def _with_quality_sort_key(offers: DataFrame) -> DataFrame:
    """Add a sort key that orders offers by descending quality score."""
    return offers.withColumn("shortfall", -F.col("quality_score"))
