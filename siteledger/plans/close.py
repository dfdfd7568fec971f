"""Period close: ingest all available inputs, rebuild the store and restate the KPIs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.ledger import Ledger, SharedTotalsLedger, derive_ledger, load_tables
from siteledger.operators.changes import (
    LOADED,
    classify_order_lines,
    merge_changes,
    get_latest_changes,
)
from siteledger.operators.derive import get_latest_stock_counts
from siteledger.operators.kpis import kpi_summary
from siteledger.operators.relational import split_by_keys
from siteledger.plans.order_book import QUARANTINE_SCHEMA
from siteledger.plans.store import rebuild_store
from siteledger.policy import CLOSING_DATE, REPORTING_DATE, Policy
from siteledger.sources.schemas import ORDER_COLUMNS
from siteledger.sources.scratch import new_scratch_path, materialize, reused
from siteledger.sources.tables import TableFolder, read_inputs, write_table


def month_end_close(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    closing_date: date = CLOSING_DATE,
    last_reported: date = REPORTING_DATE,
) -> DataFrame:
    """Close the period, and return each KPI as last reported and as restated.

    The job is idempotent: it depends only on the inputs, so it is safe to rerun after a failure.
    """
    store_dir = store_dir or new_scratch_path(spark, "closing-store")
    inputs = read_inputs(spark, input_dir)
    inputs.raw_orders = _build_closing_orders(
        inputs, f"{store_dir}/quarantined_lines.parquet"
    )

    # Both ledgers reconcile their receipts against the same stock counts.
    with reused(get_latest_stock_counts(inputs.stock_counts)):
        rebuild_store(inputs, store_dir, Policy(as_of=closing_date))

        before = derive_ledger(spark, input_dir, Policy(as_of=last_reported))
        after = load_tables(spark, store_dir)
        # Both ledgers have the same quotes, so reuse the deduplicated ones from the store.
        before.quotes = after.quotes
        return materialize(
            _compute_kpis(before, "before").join(
                _compute_kpis(after, "after"), "kpi_name"
            )
        )


def _build_closing_orders(inputs: TableFolder, quarantine_path: str) -> DataFrame:
    """Union raw and site file orders, quarantine rejected lines, and apply the change feed."""
    existing_orders = inputs.raw_orders.selectExpr(
        "po_id", "CAST(NULL AS bigint) AS source_line_id"
    )
    outcomes = materialize(
        classify_order_lines(inputs.order_file_lines, existing_orders)
    )
    is_loaded = F.col("outcome") == LOADED
    write_table(outcomes.filter(~is_loaded).select(*QUARANTINE_SCHEMA), quarantine_path)

    file_orders = outcomes.filter(is_loaded).select(*ORDER_COLUMNS)
    orders = inputs.raw_orders.select(*ORDER_COLUMNS).unionByName(file_orders)
    affected, unaffected = split_by_keys(orders, inputs.order_changes, "po_id")
    merged = merge_changes(affected, get_latest_changes(inputs.order_changes))
    return materialize(unaffected.unionByName(merged))


def _compute_kpis(ledger: Ledger, suffix: str) -> DataFrame:
    totals_ledger = SharedTotalsLedger(ledger)
    # Use the source ledger's views: on a derived ledger, they skip quote screening and
    # receipt numbering.
    totals_ledger.quotes, totals_ledger.stock = ledger.quotes, ledger.stock
    return kpi_summary(totals_ledger).selectExpr(
        "kpi_name", f"achieved AS achieved_{suffix}", f"status AS status_{suffix}"
    )
