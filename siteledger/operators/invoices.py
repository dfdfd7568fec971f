"""Vendor invoices: three-way matching, duplicate detection and accounts payable balances."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.functions.columns import (
    TOTAL_TYPE,
    month_label,
    month_start,
    safe_divide,
    sum_or_zero,
)
from siteledger.ledger import Ledger
from siteledger.operators.relational import known, lookup, compute_num_partitions
from siteledger.sources.scratch import materialize

MATCHED = "matched"

INVOICES_PER_TASK = 250_000

# Mismatch reasons and their SQL conditions, in order of precedence.
MISMATCH_RULES = {
    "open": "received IS NULL AND invoice_count IS NULL",
    "not_received": "received IS NULL",
    "not_invoiced": "invoice_count IS NULL",
    "incomplete": """has_gaps OR booked_qty IS NULL
                     OR vendor_id IS NULL OR quantity IS NULL OR unit_price_inr IS NULL""",
    "wrong_vendor": "first_biller != vendor_id OR last_biller != vendor_id",
    "quantity_mismatch": "booked_qty != quantity OR billed_qty != quantity",
    "price_mismatch": """highest_price - unit_price_inr > price_leeway
                         OR unit_price_inr - lowest_price > price_leeway""",
}


def deduplicate_invoices(vendor_invoices: DataFrame) -> DataFrame:
    """Drop duplicate rows, keeping one per ``invoice_id``.

    Partitions are sized by row count. Spark would size them by compressed bytes, which greatly
    underestimates the memory an invoice needs during sorting and aggregation.
    """
    num_partitions = compute_num_partitions(
        vendor_invoices.sparkSession, vendor_invoices.count(), INVOICES_PER_TASK
    )
    return vendor_invoices.repartition(num_partitions, "invoice_id").dropDuplicates(
        ["invoice_id"]
    )


def _billed_amount() -> Column:
    return (F.col("billed_qty") * F.col("billed_price_inr")).cast(TOTAL_TYPE)


def three_way_match(
    ledger: Ledger, invoices: DataFrame, price_tolerance: Decimal
) -> DataFrame:
    """Match each order against its goods receipt and its deduplicated ``invoices``.

    ``price_tolerance`` is the fraction by which a billed price may differ from the order price, in
    either direction. Invoices are aggregated to totals and min/max values before the join, so an
    order can have any number of them.
    """
    invoice_stats = invoices.groupBy("po_id").agg(
        F.count("*").alias("invoice_count"),
        F.sum("billed_qty").alias("billed_qty"),
        F.sum(_billed_amount()).alias("billed_inr"),
        F.bool_or(F.isnull("vendor_id") | F.isnull(_billed_amount())).alias("has_gaps"),
        F.min("vendor_id").alias("first_biller"),
        F.max("vendor_id").alias("last_biller"),
        F.min("billed_price_inr").alias("lowest_price"),
        F.max("billed_price_inr").alias("highest_price"),
    )
    receipts = ledger.stock.selectExpr(
        "po_id", "system_qty AS booked_qty", "true AS received"
    )
    outcomes = [
        F.when(F.expr(condition), outcome)
        for outcome, condition in MISMATCH_RULES.items()
    ]
    return (
        ledger.orders.join(receipts, "po_id", "left")
        .join(invoice_stats, "po_id", "left")
        .withColumn("price_leeway", F.abs("unit_price_inr") * F.lit(price_tolerance))
        .select(
            "po_id",
            "booked_qty",
            *(
                F.zeroifnull(name).alias(name)
                for name in ("invoice_count", "billed_qty")
            ),
            F.zeroifnull("billed_inr").alias("billed_inr"),
            F.coalesce(*outcomes, F.lit(MATCHED)).alias("outcome"),
            F.col("three_way_match").alias("recorded_label"),
        )
    )


def duplicate_invoices(invoices: DataFrame, max_days_apart: int) -> DataFrame:
    """Find invoices that duplicate an earlier one from the same vendor, with the earliest match.

    ``invoices`` must be unique by ``invoice_id``. Invoice numbers are compared ignoring case and
    non-alphanumeric characters. Equal numbers always match. Numbers at edit distance 1 match if the
    invoices have the same positive amount and are dated within ``max_days_apart`` days.
    """
    normalized_number = F.upper(F.regexp_replace("invoice_no", "[^A-Za-z0-9]", ""))
    normalized = materialize(
        invoices.select(
            "vendor_id",
            normalized_number.alias("number"),
            _billed_amount().alias("amount_inr"),
            F.unix_date("invoice_date").alias("day"),
            F.struct("invoice_id", F.isnotnull("paid_date").alias("paid")).alias(
                "bill"
            ),
        ).filter("vendor_id IS NOT NULL AND number != ''")
    )
    exact_matches = normalized.groupBy("vendor_id", "number").agg(
        F.min("bill").alias("same"), F.count("*").alias("holders")
    )
    near_matches = _find_earliest_near_duplicate(normalized, max_days_apart)
    return (
        lookup(
            normalized,
            exact_matches.filter("holders > 1"),
            "vendor_id",
            "number",
            how="left",
        )
        .join(near_matches, "bill", "left")
        .withColumn("original", F.least("same", "near"))
        .filter("original < bill")
        .selectExpr(
            "bill.invoice_id",
            "vendor_id",
            "original.invoice_id AS original_invoice_id",
            "if(original = same, 'same_number', 'near_number') AS reason",
            "amount_inr",
            "bill.paid AND original.paid AS paid_twice",
        )
    )


def _find_earliest_near_duplicate(
    invoices: DataFrame, max_days_apart: int
) -> DataFrame:
    """For each invoice, find the earliest invoice whose number is within edit distance 1.

    Candidates must have the same vendor and amount and be dated within ``max_days_apart`` days.
    Two numbers are within edit distance 1 if and only if they share a pattern: the number with a
    wildcard substituted or inserted at one position. This avoids pairwise comparison. Invoices are
    aggregated to one row per pattern and day, so the number of days bounds each window partition.
    """
    blocking_keys = ["vendor_id", "amount_inr"]
    candidates = invoices.filter("amount_inr > 0 AND day IS NOT NULL")
    blocks = (
        candidates.groupBy(*blocking_keys)
        .count()
        .filter("count > 1")
        .select(*blocking_keys)
    )
    patterns_sql = """
        transform(
            sequence(0, 2 * length(number)),
            step -> xxhash64(left(number, step div 2), substring(number, (step + 3) div 2))
        )"""
    invoice_patterns = lookup(
        candidates, blocks, *blocking_keys, how="left_semi"
    ).select(
        *blocking_keys, "day", "bill", F.explode(F.expr(patterns_sql)).alias("pattern")
    )
    pattern_window = Window.partitionBy(*blocking_keys, "pattern").orderBy("day")
    date_range_window = pattern_window.rangeBetween(-max_days_apart, max_days_apart)
    earliest_by_pattern = (
        invoice_patterns.groupBy(*blocking_keys, "pattern", "day")
        .agg(F.min("bill").alias("near"))
        .withColumn("near", F.min("near").over(date_range_window))
    )
    matches = lookup(
        invoice_patterns, earliest_by_pattern, *blocking_keys, "pattern", "day"
    )
    return matches.groupBy("bill").agg(F.min("near").alias("near"))


def payables(invoices: DataFrame, vendors: DataFrame, closing_month: date) -> DataFrame:
    """Return monthly billed, paid, outstanding and overdue amounts per registered vendor.

    An invoice changes the balances in at most three months: when it is issued, becomes overdue and
    is settled. Balances are running totals of those events, forward-filled to ``closing_month``.
    """
    end_month = month_start(F.lit(closing_month))
    invoice_date = F.col("invoice_date")
    due_date = F.col("due_date")
    paid_date = F.col("paid_date")
    settled_month = F.when(
        paid_date.isNotNull(), month_start(F.greatest(paid_date, invoice_date))
    )
    overdue_month = F.when(
        due_date.isNotNull(),
        month_start(F.greatest(F.date_add(due_date, 1), invoice_date)),
    )
    is_settled_by_overdue_month = (settled_month <= overdue_month).eqNullSafe(True)
    events = (
        invoices.filter(month_start(invoice_date) <= end_month)
        .select(
            "vendor_id",
            F.zeroifnull(_billed_amount()).alias("amount"),
            F.when(paid_date > due_date, F.datediff(paid_date, due_date)).alias(
                "days_late"
            ),
            month_start(invoice_date).alias("billed_in"),
            settled_month.alias("settled_in"),
            F.when(~is_settled_by_overdue_month, overdue_month).alias("overdue_in"),
        )
        .selectExpr(
            "*",
            "explode(array_distinct(array(billed_in, overdue_in, settled_in))) month",
        )
        .filter(F.col("month") <= end_month)
    )

    def when_in_month(month_col: str, value_sql: str) -> Column:
        return F.when(F.col("month") == F.col(month_col), F.expr(value_sql))

    overdue_amount_sql = "if(overdue_in IS NULL, 0, amount)"
    monthly_totals = events.groupBy("vendor_id", "month").agg(
        sum_or_zero(when_in_month("billed_in", "amount")).alias("billed_inr"),
        sum_or_zero(when_in_month("settled_in", "amount")).alias("paid_inr"),
        sum_or_zero(when_in_month("overdue_in", "amount")).alias("fell_overdue"),
        sum_or_zero(when_in_month("settled_in", overdue_amount_sql)).alias(
            "paid_overdue"
        ),
        F.count(when_in_month("settled_in", "amount")).alias("settled_invoices"),
        F.count(when_in_month("settled_in", "days_late")).alias("paid_late"),
        F.sum(when_in_month("settled_in", "days_late")).alias("days_late"),
    )

    vendor_window = Window.partitionBy("vendor_id").orderBy("month")
    fill_end_month = F.coalesce(
        F.add_months(F.lead("month").over(vendor_window), -1), end_month
    )
    balances = known(monthly_totals, vendors, "vendor_id").withColumns(
        {
            "owed_inr": F.sum(F.col("billed_inr") - F.col("paid_inr")).over(
                vendor_window
            ),
            "overdue_inr": F.sum(F.col("fell_overdue") - F.col("paid_overdue")).over(
                vendor_window
            ),
            "quiet_months": F.months_between(fill_end_month, "month").cast("int"),
        }
    )
    is_active_month = F.col("months_on") == 0

    def zero_if_inactive(name: str) -> Column:
        return F.zeroifnull(F.when(is_active_month, F.col(name))).alias(name)

    return balances.selectExpr(
        "*", "explode(sequence(0, quiet_months)) AS months_on"
    ).select(
        "vendor_id",
        month_label(F.add_months("month", "months_on")).alias("month"),
        zero_if_inactive("billed_inr"),
        zero_if_inactive("paid_inr"),
        "owed_inr",
        "overdue_inr",
        zero_if_inactive("settled_invoices"),
        zero_if_inactive("paid_late"),
        F.when(is_active_month, safe_divide("days_late", "paid_late")).alias(
            "avg_days_late"
        ),
    )
