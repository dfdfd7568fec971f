"""Small column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Decimal types for unit prices, single-order values and totals across orders.
PRICE_TYPE = "decimal(18,2)"
VALUE_TYPE = "decimal(28,2)"
TOTAL_TYPE = "decimal(38,2)"


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def is_set(flag_column: str) -> Column:
    """Check whether the flag is exactly 1."""
    return F.col(flag_column) == 1


def sum_or_zero(amount: ColumnOrName) -> Column:
    return F.zeroifnull(F.sum(amount))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles without rounding, returning null if the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def position_in_partition() -> Column:
    """Return the 0-based row index in the partition (low 33 bits of Spark's monotonic ID)."""
    return F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def month_start(date_column: ColumnOrName) -> Column:
    """Truncate a date to its month. Formatting is slow, so group by this and format afterwards."""
    return F.trunc(date_column, "month")


def month_label(date_column: ColumnOrName) -> Column:
    return F.date_format(date_column, "yyyy-MM")
