"""Deterministic rounding that does not depend on partitioning.

Reported ratios are rounded exactly, half away from zero. The quotient is first truncated to one
extra decimal place, which is all this rounding mode needs. Scores are computed as doubles and
rounded with ``round_double``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteledger.functions.columns import TOTAL_TYPE, ColumnOrName, as_column

RUPEES_PER_LAKH = 100_000


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int
) -> Column:
    """Divide bigint or decimal columns, returning a rounded double or null on division by zero."""
    scale = 10 ** (places + 1)
    truncated = F.call_function(
        "div", as_column(numerator) * scale, F.nullifzero(denominator)
    )
    return F.round(truncated, -1) / scale


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to one decimal place."""
    return rounded_ratio(as_column(part) * 100, total, 1)


def rounded_mean(value: ColumnOrName, places: int) -> Column:
    """Aggregate an integer or decimal column to its rounded mean, ignoring nulls."""
    return rounded_ratio(F.sum(value), F.count(value), places)


def money_ratio(amount: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide an amount and round to two places. Uses decimals since totals can overflow bigint."""
    scaled = as_column(amount) * 1000
    divisor = F.nullifzero(divisor)
    truncated = (scaled - scaled % divisor) / divisor
    return F.round(truncated / 1000, 2).cast(TOTAL_TYPE)


def to_lakhs(amount: ColumnOrName) -> Column:
    """Convert a decimal rupee amount to lakhs, rounded to two decimal places."""
    return F.round(amount, -3).cast("double") / RUPEES_PER_LAKH


def rate_as_percent(rate: ColumnOrName) -> Column:
    """Convert a fraction to a percentage with one decimal place, rounding by its printed value."""
    return F.round(F.round(rate, 3) * 100, 1)


def round_double(value: ColumnOrName, places: int) -> Column:
    """Round a double half to even using its exact binary value, matching Python's ``round``.

    Spark's ``round`` and ``bround`` use the decimal representation, so they round 8.055 to 8.06
    even though the double is just below the midpoint. Scaling by a power of ten is only ambiguous
    when the product is an exact tie, in which case the product's rounding error breaks the tie.
    That error is computed exactly by subtracting ``value`` times each power of two in the scale,
    largest first. The operands are always within a factor of two of each other, so each subtraction
    is exact (Sterbenz's lemma).
    """
    value, scale = as_column(value), 10**places
    scaled = value * scale
    rounding_error = scaled
    for bit in reversed(range(scale.bit_length())):
        if scale >> bit & 1:
            rounding_error = rounding_error - value * (1 << bit)
    tie_correction = F.when(
        F.abs(scaled % 1) == 0.5, F.signum(rounding_error) * 0.5
    ).otherwise(0.0)
    # Adding zero normalizes -0.0 to 0.0.
    return F.rint(scaled - tie_correction) / scale + 0.0
