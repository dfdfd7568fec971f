"""Inventory control reports: record accuracy, stock flow, days of cover and replenishment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.functions import rules
from siteledger.functions.columns import to_flag, is_set, alias_columns
from siteledger.functions.rounding import percent, rounded_mean
from siteledger.ledger import Ledger
from siteledger.operators.labels import with_category, with_project
from siteledger.operators.relational import sorted_by


def _count_flagged_receipts(flag_column: str) -> Column:
    """Return an aggregate that counts receipts with the flag set. It is null only on empty input."""
    return F.sum(to_flag(is_set(flag_column)))


def inventory_accuracy(ledger: Ledger) -> DataFrame:
    """Report how often system and received quantities match. Uncounted receipts are mismatches."""
    total_count = F.count("*")
    accurate_count = _count_flagged_receipts("accuracy_flag")
    return ledger.stock.agg(
        total_count.alias("total_records"),
        accurate_count.alias("accurate_records"),
        percent(accurate_count, total_count).alias("inventory_accuracy_pct"),
        (total_count - accurate_count).alias("mismatch_count"),
        _count_flagged_receipts("replenish_alert").alias("replenish_alerts"),
    )


@sorted_by("accuracy_pct", "cat_id")
def inventory_accuracy_by_category(
    ledger: Ledger, green_from_pct: float = 96.0, yellow_from_pct: float = 90.0
) -> DataFrame:
    """Return inventory accuracy per category, with a green/yellow/red band and an alert count."""
    total_count = F.count("*")
    accurate_count = _count_flagged_receipts("accuracy_flag")
    measures = {
        "records": total_count,
        "accurate": accurate_count,
        "accuracy_pct": percent(accurate_count, total_count),
        "replenish_alerts": _count_flagged_receipts("replenish_alert"),
    }
    category_stats = ledger.stock.groupBy("cat_id").agg(*alias_columns(measures))
    band = (
        F.when(F.col("accuracy_pct") >= green_from_pct, "green")
        .when(F.col("accuracy_pct") >= yellow_from_pct, "yellow")
        .otherwise("red")
    )
    enriched = with_category(category_stats, ledger, material_category="name")
    return enriched.select("cat_id", "material_category", *measures, band.alias("band"))


@sorted_by("project", "avg_days_of_cover", "project_id", "cat_id")
def inventory_flow_summary(ledger: Ledger) -> DataFrame:
    """Sum received, issued and balance stock per project and category, with mean days of cover."""
    measures = {
        "total_received": F.sum("received_qty"),
        "total_issued": F.sum("issued_qty"),
        "balance_qty": F.sum("balance_qty"),
        "avg_days_of_cover": rounded_mean("days_of_cover", 1),
        "replenish_alerts": _count_flagged_receipts("replenish_alert"),
    }
    totals = ledger.stock.groupBy("project_id", "cat_id").agg(*alias_columns(measures))
    enriched = with_category(
        with_project(totals, ledger, project="name"), ledger, category="name"
    )
    return enriched.select("project_id", "cat_id", "project", "category", *measures)


@sorted_by("days_of_cover", "po_id")
def replenishment_alerts(ledger: Ledger) -> DataFrame:
    """Return the receipts flagged for replenishment, lowest days of cover first."""
    low_stock = with_project(
        ledger.stock.filter(is_set("replenish_alert")), ledger, project="name"
    )
    return with_category(
        low_stock, ledger, material_category="name", unit="unit"
    ).selectExpr(
        "po_id",
        "project",
        "material_category",
        "balance_qty",
        "unit",
        "days_of_cover",
        "grn_date AS last_receipt_date",
    )


def project_stock_flow(ledger: Ledger) -> DataFrame:
    """Sum received, issued and balance stock per project for a volume chart. Totals mix units."""
    totals = (
        with_category(ledger.stock, ledger)
        .groupBy("project_id")
        .agg(
            F.sum("received_qty").alias("total_received"),
            F.sum("issued_qty").alias("total_issued"),
            F.sum("balance_qty").alias("total_balance"),
        )
    )
    return with_project(totals, ledger, project_name="name").select(
        "project_id", "project_name", "total_received", "total_issued", "total_balance"
    )


def stock_health_matrix(ledger: Ledger) -> DataFrame:
    """Count the receipts in each stock health band, per project and category."""
    columns = {band.lower(): band for band in rules.STOCK_HEALTH_BANDS}
    matrix = (
        ledger.stock.withColumn("health", rules.stock_health(ledger.policy))
        .groupBy("project_id", "cat_id")
        .agg(
            *(
                F.count_if(F.col("health") == band).alias(name)
                for name, band in columns.items()
            )
        )
    )
    enriched = with_project(matrix, ledger, project_name="name")
    enriched = with_category(enriched, ledger, material_category="name")
    return enriched.select(
        "project_id", "cat_id", "project_name", "material_category", *columns
    )
