"""Order ingestion from site files and the change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.functions import rules
from siteledger.functions.columns import TOTAL_TYPE
from siteledger.operators.relational import latest
from siteledger.operators.scans import (
    lead_value,
    lag_value,
    running_count,
    add_window_measures,
)
from siteledger.sources.order_files import parse_order_lines
from siteledger.sources.schemas import ORDER_COLUMNS

LOADED, DUPLICATE = "loaded", "duplicate"

# Changes are applied in event-time order, regardless of arrival order.
CHANGE_SORT_COLUMNS = ("changed_at", "change_id")

VERSIONED_COLUMNS = ("quantity", "unit_price_inr", "promised_lead_days", "actual_date")


def _is_deleted() -> Column:
    return (F.col("change_type") == "delete").alias("deleted")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per order, with its order columns, sort columns and ``deleted``."""
    versions = changes.select(*ORDER_COLUMNS, *CHANGE_SORT_COLUMNS, _is_deleted())
    return latest(versions, ["po_id"], CHANGE_SORT_COLUMNS)


def merge_changes(orders: DataFrame, winners: DataFrame) -> DataFrame:
    """Apply the output of ``get_latest_changes`` to the orders as full-row upserts and deletes."""
    unchanged = orders.join(winners, "po_id", "left_anti").select(*ORDER_COLUMNS)
    return unchanged.unionByName(
        winners.filter(~F.col("deleted")).select(*ORDER_COLUMNS)
    )


def classify_order_lines(lines: DataFrame, existing_orders: DataFrame) -> DataFrame:
    """Parse order file lines and assign each an ``outcome``; ``is_new`` marks orders to insert.

    ``existing_orders`` has the ``po_id`` and ``source_line_id`` of orders already ingested. An
    existing order id keeps its original source line, so reloading the same files is idempotent.
    A new order id is assigned to its first valid line.
    """
    parsed = parse_order_lines(lines)
    source_lines = (
        parsed.filter("flaw IS NULL")
        .groupBy("po_id")
        .agg(F.min("line_id").alias("first_line_id"))
        .join(
            existing_orders.selectExpr("po_id", "source_line_id", "true AS held"),
            "po_id",
            "left",
        )
        .selectExpr(
            "po_id",
            "if(held, source_line_id, first_line_id) AS line_id",
            "held IS NULL AS is_new",
        )
    )
    outcome = F.coalesce(
        "flaw", F.when(F.col("is_new").isNull(), DUPLICATE).otherwise(LOADED)
    )
    return parsed.join(source_lines, ["line_id", "po_id"], "left").select(
        *lines.columns, outcome.alias("outcome"), "is_new", *ORDER_COLUMNS
    )


def build_version_history(raw_orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 order history, with each version's validity period and change in value.

    Only orders with changes are sorted, using a scan that lets one order's changes span tasks.
    """
    valid_from = F.col("changed_at").alias("valid_from")
    amendments = changes.select(
        "po_id", *CHANGE_SORT_COLUMNS, valid_from, _is_deleted(), *VERSIONED_COLUMNS
    ).distinct()
    originals = raw_orders.selectExpr(
        "po_id", "entered_at AS valid_from", "false AS deleted", *VERSIONED_COLUMNS
    )
    changed_ids = changes.select("po_id").distinct()
    value = F.zeroifnull(F.when(~F.col("deleted"), rules.order_value()))

    # Original versions have a null changed_at, so they sort before all changes.
    amended = add_window_measures(
        originals.join(changed_ids, "po_id", "left_semi")
        .unionByName(amendments, allowMissingColumns=True)
        .withColumn("value", value),
        ["po_id"],
        CHANGE_SORT_COLUMNS,
        version_no=running_count(),
        valid_to=lead_value("valid_from"),
        value_before=lag_value("value"),
    )
    unchanged = originals.join(changed_ids, "po_id", "left_anti").withColumns(
        {"value": value, "version_no": F.lit(1)}
    )
    return amended.unionByName(unchanged, allowMissingColumns=True).select(
        "po_id",
        F.col("version_no").cast("int").alias("version_no"),
        "change_id",
        "valid_from",
        "valid_to",
        "deleted",
        *VERSIONED_COLUMNS,
        (F.col("value") - F.zeroifnull("value_before"))
        .cast(TOTAL_TYPE)
        .alias("value_change_inr"),
    )
