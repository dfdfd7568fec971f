"""Estimate each category's market price range from its quotes after removing outliers."""

from __future__ import annotations

from math import isqrt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.functions.columns import safe_divide, sum_or_zero
from siteledger.operators.derive import deduplicate_quotes
from siteledger.operators.relational import known, lookup
from siteledger.sources.scratch import materialize
from siteledger.sources.tables import literal_table

RANGE_SCHEMA = {
    "cat_id": "string",
    "rounds": "int",
    "floor": "bigint",
    "ceiling": "bigint",
}

# Prices in paise are split into two nine-digit halves so the sums of squares cannot overflow.
HALF = 10**9


class Moments(NamedTuple):
    """Exact count, sum and sum of squares of prices in paise."""

    size: int = 0
    total: int = 0
    squares: int = 0

    def without(self, other: Moments) -> Moments:
        return Moments(
            self.size - other.size,
            self.total - other.total,
            self.squares - other.squares,
        )

    def span(self, num_stddevs: int) -> tuple[int, int]:
        """Return the inclusive price bounds ``num_stddevs`` standard deviations from the mean."""
        margin = isqrt(num_stddevs**2 * (self.size * self.squares - self.total**2))
        return -((margin - self.total) // self.size), (self.total + margin) // self.size


class ClippingBounds(NamedTuple):
    """A category's number of clipping rounds so far and its inclusive price bounds in paise."""

    cuts: int
    floor: int
    ceiling: int

    def cut_to(self, floor: int, ceiling: int) -> ClippingBounds:
        return ClippingBounds(
            self.cuts + 1, max(self.floor, floor), min(self.ceiling, ceiling)
        )


def robust_price_benchmarks(
    raw_quotes: DataFrame,
    categories: DataFrame,
    benchmarks: DataFrame,
    num_stddevs: int = 3,
) -> DataFrame:
    """Compute sigma-clipped price ranges per category and count inliers outside the benchmark."""
    priced_quotes = deduplicate_quotes(raw_quotes.filter("quoted_price_inr > 0"))
    histogram = materialize(
        known(priced_quotes, categories, "cat_id")
        .groupBy("cat_id", F.col("quoted_price_inr").alias("price"))
        .agg(F.count("*").alias("quotes"))
        .withColumn("paise", (F.col("price") * 100).cast("bigint"))
    )
    flagged = _flag_within_bounds(
        histogram, _compute_clipping_bounds(histogram, num_stddevs)
    )

    market_ranges = benchmarks.dropna(subset=["low", "high"]).selectExpr(
        "cat_id", "low AS market_low", "high AS market_high"
    )
    is_inlier = F.col("kept")
    price = F.when(is_inlier, F.col("price"))
    quote_count = F.when(is_inlier, F.col("quotes"))
    outside_benchmark = ~price.between(F.col("market_low"), F.col("market_high"))
    return (
        lookup(flagged, market_ranges, "cat_id", how="left")
        .groupBy("cat_id", "rounds")
        .agg(
            F.sum(quote_count).alias("kept_quotes"),
            sum_or_zero(F.when(~is_inlier, F.col("quotes"))).alias("removed_quotes"),
            F.min(price).alias("low"),
            F.max(price).alias("high"),
            safe_divide(F.sum(price * quote_count), F.sum(quote_count)).alias(
                "mean_price"
            ),
            F.sum(outside_benchmark.cast("int") * quote_count).alias(
                "outside_benchmark"
            ),
        )
    )


def _compute_clipping_bounds(
    histogram: DataFrame, num_stddevs: int
) -> dict[str, ClippingBounds]:
    """Iterate sigma clipping until it converges and return each category's bounds.

    The remaining prices always form an interval, so the only state between iterations is a few
    numbers per category. Integer arithmetic ensures that a price exactly on a bound is retained.
    """
    totals = _compute_moments(histogram)
    bounds = {
        cat_id: ClippingBounds(0, *moments.span(num_stddevs))
        for cat_id, moments in totals.items()
    }
    previous_outliers: dict[str, Moments] = {}
    while True:
        outliers = _compute_moments(
            _flag_within_bounds(histogram, bounds).filter("NOT kept")
        )
        if outliers == previous_outliers:
            return bounds
        for cat_id, outlier_moments in outliers.items() - previous_outliers.items():
            inlier_moments = totals[cat_id].without(outlier_moments)
            bounds[cat_id] = bounds[cat_id].cut_to(*inlier_moments.span(num_stddevs))
        previous_outliers = outliers


def _flag_within_bounds(
    histogram: DataFrame, bounds: dict[str, ClippingBounds]
) -> DataFrame:
    rows = [(cat_id, *category_bounds) for cat_id, category_bounds in bounds.items()]
    joined = lookup(
        histogram, literal_table(histogram.sparkSession, rows, RANGE_SCHEMA), "cat_id"
    )
    return joined.withColumn("kept", F.expr("paise BETWEEN floor AND ceiling"))


def _compute_moments(histogram: DataFrame) -> dict[str, Moments]:
    """Compute each category's price moments in a single aggregation.

    Collecting is safe because there is one row per material category, a small fixed set.
    """
    upper = f"(paise div {HALF})"
    lower = f"pmod(paise, {HALF})"
    terms = (
        "1",
        "paise",
        f"{upper} * {upper}",
        f"{upper} * {lower}",
        f"{lower} * {lower}",
    )
    sums = histogram.groupBy("cat_id").agg(
        *(F.expr(f"sum(CAST(quotes AS decimal(19,0)) * ({term}))") for term in terms)
    )
    moments = {}
    for cat_id, *values in sums.collect():
        size, total, upper_sq, cross_term, lower_sq = map(int, values)
        moments[cat_id] = Moments(
            size, total, upper_sq * HALF**2 + 2 * cross_term * HALF + lower_sq
        )
    return moments
