"""Procurement planning and order reports: on-time delivery, lead times, volume and amendments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.functions import rules
from siteledger.functions.columns import VALUE_TYPE, month_label
from siteledger.functions.rounding import to_lakhs, money_ratio, percent, rounded_ratio
from siteledger.ledger import Ledger
from siteledger.operators.labels import with_category, with_project, with_vendor
from siteledger.operators.relational import sorted_by


def _on_time_metrics() -> list[Column]:
    total = F.col("total_pos")
    on_time = F.col("on_time_pos")
    return [total, on_time, percent(on_time, total).alias("on_time_rate_pct")]


def on_time_overall(ledger: Ledger) -> DataFrame:
    """Return the on-time delivery rate across all orders, including open orders."""
    return ledger.order_totals().select(*_on_time_metrics())


@sorted_by("-on_time_rate_pct", "cat_id")
def on_time_by_category(ledger: Ledger) -> DataFrame:
    """Return the actual and target on-time delivery rates per material category."""
    totals = ledger.order_totals("cat_id")
    return with_category(
        totals, ledger, material_category="name", target="on_time_pct"
    ).select(
        "cat_id",
        "material_category",
        *_on_time_metrics(),
        (F.col("target") * 100).alias("paper_target_pct"),
    )


@sorted_by("-on_time_rate_pct", "project_id")
def on_time_by_project(ledger: Ledger) -> DataFrame:
    """Return the on-time delivery rate per project."""
    totals = ledger.orders.groupBy("project_id").agg(
        F.count("*").alias("total_pos"), F.sum("on_time").alias("on_time_pos")
    )
    # Both sides have one row per project, so a plain join can reuse the aggregate's partitioning.
    projects = ledger.projects.selectExpr("project_id", "name AS project_name", "state")
    return totals.join(projects, "project_id").select(
        "project_id", "project_name", "state", *_on_time_metrics()
    )


@sorted_by("-avg_delay_days", "cat_id")
def lead_time_by_category(ledger: Ledger) -> DataFrame:
    """Return mean promised lead time, actual lead time and delay per category, ignoring nulls."""
    return with_category(
        ledger.order_totals("cat_id"), ledger, material_category="name"
    ).select(
        "cat_id",
        "material_category",
        rounded_ratio("promised_days", "promised_pos", 1).alias(
            "avg_promised_lead_days"
        ),
        rounded_ratio("lead_days", "lead_pos", 1).alias("avg_actual_lead_days"),
        rounded_ratio("delay_days", "delay_pos", 1).alias("avg_delay_days"),
    )


@sorted_by("month")
def monthly_activity(ledger: Ledger) -> DataFrame:
    """Return order count and value per month. Undated orders are grouped under a null month."""
    return ledger.order_totals("month").select(
        month_label("month").alias("month"),
        F.col("total_pos").alias("pos_raised"),
        F.col("value_inr").alias("total_value_inr"),
        to_lakhs("value_inr").alias("value_lakhs"),
    )


def po_summary(ledger: Ledger) -> DataFrame:
    """Return a one-row order summary. Three-way match metrics are null, not 0, if none pass."""
    return ledger.order_totals().select(
        "total_pos",
        F.col("on_time_pos").alias("on_time_deliveries"),
        percent("on_time_pos", "total_pos").alias("on_time_pct"),
        F.col("matched_pos").alias("three_way_pass"),
        percent("matched_pos", "total_pos").alias("three_way_match_pct"),
        "amended_pos",
        percent("amended_pos", "total_pos").alias("amended_pct"),
        rounded_ratio("lead_days", "lead_pos", 1).alias("avg_lead_time_days"),
        F.col("value_inr").alias("total_spend_inr"),
        to_lakhs("value_inr").alias("total_value_lakhs"),
    )


def po_status_breakdown(ledger: Ledger) -> DataFrame:
    """Return order count and value by status (open or closed)."""
    return ledger.order_totals("status").selectExpr(
        "status", "total_pos AS count", "value_inr"
    )


def top_pos(ledger: Ledger, n: int = 10) -> DataFrame:
    """Return the ``n`` highest-value orders that have a known project, vendor and category."""
    enriched = with_project(ledger.orders, ledger, project="name")
    enriched = with_vendor(enriched, ledger, vendor="name")
    enriched = with_category(enriched, ledger, category="name", unit="unit")
    order_details = enriched.select(
        "po_id",
        "project",
        "vendor",
        "category",
        "quantity",
        "unit",
        "unit_price_inr",
        "total_value_inr",
        "on_time",
        "three_way_match",
        "status",
    )
    return order_details.orderBy(F.desc("total_value_inr"), "po_id").limit(n)


@sorted_by("-amended_count", "cat_id")
def amendments_by_category(ledger: Ledger) -> DataFrame:
    """Return the count and mean value of amended orders per category."""
    amended_totals = ledger.order_totals("cat_id", "is_amended").filter("is_amended")
    return with_category(amended_totals, ledger, category="name").select(
        "cat_id",
        "category",
        F.col("total_pos").alias("amended_count"),
        money_ratio("value_inr", "valued_pos").cast(VALUE_TYPE).alias("avg_value_inr"),
    )


def delay_timeline(ledger: Ledger) -> DataFrame:
    """Aggregate delivery delay by order date and delivery status.

    Includes only the orders shown on the dashboard: those with a known project, vendor and category.
    """
    valid_orders = with_category(
        with_vendor(with_project(ledger.orders, ledger), ledger), ledger
    )
    return valid_orders.groupBy(
        "order_date", rules.delivery_status().alias("delivery_status")
    ).agg(
        F.count("*").alias("po_count"),
        F.sum(rules.delay_days()).alias("total_delay_days"),
        F.avg(rules.delay_days()).alias("avg_delay_days"),
    )
