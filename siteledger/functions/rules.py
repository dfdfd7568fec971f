"""Row-level procurement rules, shared by batch and streaming jobs to keep results consistent.

Each rule expects the standard table column names, such as ``quantity``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteledger.functions.columns import VALUE_TYPE, to_flag, is_set
from siteledger.policy import Policy

# Labels that appear in the tables and extracts.
CLOSED, OPEN = "Closed", "Open"
PASS, FAIL = "Pass", "Fail"
SELECTED = "Selected"
NOT_SELECTED = "Not Selected"
PREFERRED = "Preferred"
APPROVED = "Approved"
UNDER_REVIEW = "Under Review"
STOCK_HEALTH_BANDS = ("Critical", "Low", "Adequate", "Surplus")


def label_flag(flag_column: str, true_label: str, false_label: str) -> Column:
    return F.when(is_set(flag_column), true_label).otherwise(false_label)


def promised_date() -> Column:
    return F.date_add("order_date", F.col("promised_lead_days"))


def lead_days() -> Column:
    """Return the number of days from order to delivery."""
    return F.datediff("actual_date", "order_date")


def delay_days() -> Column:
    """Return the number of days from the promised date to delivery (negative if early)."""
    return F.datediff("actual_date", "promised_date")


def on_time() -> Column:
    """Return 1 if delivered within the promised lead time. Undelivered or undated orders get 0."""
    return to_flag(lead_days() <= F.col("promised_lead_days"))


def delivered_by(cutoff_date: date) -> Column:
    return F.col("actual_date") <= F.lit(cutoff_date)


def delivery_status() -> Column:
    return label_flag("on_time", "On Time", "Delayed")


def match_passed() -> Column:
    """Check whether the three-way match (order, receipt, invoice) status is exactly ``PASS``."""
    return F.col("three_way_match") == PASS


def order_value() -> Column:
    return (F.col("quantity") * F.col("unit_price_inr")).cast(VALUE_TYPE)


def value_band(policy: Policy) -> Column:
    value = F.col("total_value_inr")
    return (
        F.when(value >= policy.high_value_inr, "High Value")
        .when(value >= policy.medium_value_inr, "Medium Value")
        .otherwise("Low Value")
    )


def gst_compliant() -> Column:
    """Return a quote's GST compliance flag: 1 for certified vendors, otherwise ``gst_declared``."""
    return F.when(is_set("certified"), 1).otherwise(F.col("gst_declared"))


def _clamp_min(value: Column, min_value: int) -> Column:
    """Apply a lower bound. Unlike ``greatest``, preserves nulls so uncounted stock is not zero."""
    return F.when(value < min_value, min_value).otherwise(value)


def stock_balance() -> Column:
    """Return the system quantity minus the issued quantity, floored at zero."""
    return _clamp_min(
        F.col("system_qty").cast("bigint") - F.col("issued_qty"), 0
    ).try_cast("int")


def daily_usage(policy: Policy) -> Column:
    """Return units used per day, rounded half to even, with a minimum of 1."""
    return _clamp_min(F.rint(F.col("issued_qty") / policy.usage_days).cast("bigint"), 1)


def stock_cover_days(policy: Policy) -> Column:
    """Return the days of cover for the stock balance, rounded half to even."""
    return F.rint(F.col("balance_qty") / daily_usage(policy)).cast("int")


def stock_health(policy: Policy) -> Column:
    critical, low, adequate, surplus = STOCK_HEALTH_BANDS
    days_of_cover = F.col("days_of_cover")
    return (
        F.when(days_of_cover <= policy.critical_days, critical)
        .when(days_of_cover <= policy.low_days, low)
        .when(days_of_cover <= policy.adequate_days, adequate)
        .otherwise(surplus)
    )


def weighted_score(weights: Sequence[float | Column], policy: Policy) -> Column:
    """Return a vendor's unrounded composite score. Summation order can affect the last digit."""
    verified = policy.verified_tax_score
    unverified = policy.unverified_tax_score
    tax_score = F.when(is_set("gstin_verified"), verified).otherwise(unverified)
    columns = (
        "price_score",
        "delivery_score",
        "quality_score",
        "responsiveness",
        "delivery_score",
    )
    scores = [*map(F.col, columns), tax_score]
    return reduce(
        add, (score * weight for score, weight in zip(scores, weights, strict=True))
    )


def score_tier(policy: Policy) -> Column:
    """Map the rounded composite score to a vendor tier. Null scores map to Under Review."""
    score = F.col("composite_score")
    return (
        F.when(score >= policy.preferred_from, PREFERRED)
        .when(score >= policy.approved_from, APPROVED)
        .otherwise(UNDER_REVIEW)
    )
