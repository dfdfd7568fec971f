"""Open purchase order metrics: ageing, time to delivery and daily open commitments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.functions import rules
from siteledger.functions.columns import VALUE_TYPE, sum_or_zero
from siteledger.ledger import Ledger
from siteledger.operators.labels import with_category, with_vendor


def overdue_order_ageing(ledger: Ledger) -> DataFrame:
    """Aggregate open orders by vendor and overdue age band, for expediting."""
    days_overdue = F.datediff(F.lit(ledger.policy.as_of), "promised_date")
    age_band = (
        F.when(days_overdue.isNull(), "undated")
        .when(days_overdue <= 0, "not due")
        .when(days_overdue <= 30, "1-30")
        .when(days_overdue <= 90, "31-90")
        .otherwise("over 90")
    )
    band_totals = (
        ledger.orders.filter(F.col("status") == rules.OPEN)
        .groupBy("vendor_id", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("open_pos"),
            sum_or_zero("total_value_inr").alias("open_value_inr"),
            F.max(days_overdue).alias("max_days_overdue"),
        )
    )
    return with_vendor(band_totals, ledger)


def delivery_curve(ledger: Ledger) -> DataFrame:
    """Estimate the cumulative probability of delivery by days since ordering, per category.

    Using only delivered orders understates lead times, because the slowest are still open. This
    Kaplan-Meier estimate includes open orders as right-censored at the as-of date.
    """
    is_delivered = F.col("status") == rules.CLOSED
    end_date = F.when(is_delivered, F.col("actual_date")).otherwise(
        F.lit(ledger.policy.as_of)
    )
    histogram = (
        ledger.orders.withColumn("days", F.datediff(end_date, "order_date"))
        .filter("days >= 0")
        .groupBy("cat_id", "days")
        .agg(
            F.count("*").alias("leaving"),
            F.count_if(is_delivered).alias("delivered_pos"),
        )
    )
    category_window = Window.partitionBy("cat_id")
    survival_factor = 1 - F.col("delivered_pos") / F.col("waiting_pos")
    survival_probability = F.product(survival_factor).over(
        category_window.orderBy("days")
    )
    return (
        with_category(histogram, ledger)
        .withColumn(
            "waiting_pos",
            F.sum("leaving").over(category_window.orderBy(F.desc("days"))),
        )
        .filter("delivered_pos > 0")
        .withColumn("delivered_pct", (1 - survival_probability) * 100)
        .select("cat_id", "days", "waiting_pos", "delivered_pos", "delivered_pct")
    )


def daily_open_commitments(ledger: Ledger) -> DataFrame:
    """Return daily open count, open value and overdue count per category, up to the as-of date.

    Orders are never exploded into one row per day. Each emits at most three deltas, which are
    accumulated with a running sum over the calendar.
    """
    start_date = ledger.orders.agg(F.min("order_date")).scalar()
    end_date = F.lit(ledger.policy.as_of)
    calendar = (
        ledger.material_categories.select("cat_id", start_date.alias("first_day"))
        .filter(F.col("first_day") <= end_date)
        .select(
            "cat_id",
            F.explode(F.sequence("first_day", end_date)).alias("calendar_date"),
        )
    )
    measure_columns = ("open_pos", "open_value_inr", "overdue_pos")
    daily_deltas = (
        _commitment_deltas(ledger.orders)
        .groupBy("cat_id", "calendar_date")
        .agg(*(F.sum(name).alias(name) for name in measure_columns))
    )
    running_window = Window.partitionBy("cat_id").orderBy("calendar_date")
    return calendar.join(daily_deltas, ["cat_id", "calendar_date"], "left").withColumns(
        {
            name: F.zeroifnull(F.sum(name).over(running_window))
            for name in measure_columns
        }
    )


def _commitment_deltas(orders: DataFrame) -> DataFrame:
    """Emit deltas to the open totals when an order is placed, becomes overdue or is delivered."""
    order_date = F.col("order_date")
    delivery_date = F.col("actual_date")
    order_value = F.zeroifnull("total_value_inr")
    overdue_date = F.greatest(order_date, F.date_add("promised_date", 1))
    becomes_overdue = F.col("promised_date").isNotNull() & (
        delivery_date.isNull() | (delivery_date > overdue_date)
    )
    overdue_delta = becomes_overdue.cast("int")

    def build_delta(
        day: Column, open_pos: int, open_value: Column, overdue_pos: Column
    ) -> Column:
        return F.struct(
            day.alias("calendar_date"),
            F.lit(open_pos).alias("open_pos"),
            open_value.cast(VALUE_TYPE).alias("open_value_inr"),
            overdue_pos.alias("overdue_pos"),
        )

    deltas = F.array(
        build_delta(order_date, 1, order_value, F.lit(0)),
        build_delta(F.when(becomes_overdue, overdue_date), 0, F.lit(0), overdue_delta),
        build_delta(delivery_date, -1, -order_value, -overdue_delta),
    )
    was_ever_open = order_date.isNotNull() & (
        delivery_date.isNull() | (delivery_date > order_date)
    )
    return (
        orders.filter(was_ever_open)
        .select("cat_id", F.inline(deltas))
        .filter("calendar_date IS NOT NULL")
    )
