"""The analysis script: 21 labelled statements in six sections, each written out in full."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.concurrency import map_concurrently
from siteledger.ledger import Ledger, open_ledger
from siteledger.operators import inventory, kpis, orders, pricing, vendors
from siteledger.sources.scratch import new_scratch_path
from siteledger.sources.tables import literal_table, observe_metrics, write_table

# Sections: 1 planning, 2 prices, 3 orders, 4 inventory, 5 vendors, 6 executive summary.
SECTIONS = (1, 2, 3, 4, 5, 6)
STATEMENTS = {
    "1A": orders.on_time_overall,
    "1B": orders.on_time_by_category,
    "1C": orders.on_time_by_project,
    "1D": orders.lead_time_by_category,
    "1E": orders.monthly_activity,
    "2A": pricing.price_spread,
    "2B": pricing.vendor_quote_stats,
    "2C": pricing.benchmark_saving,
    "3A": orders.po_summary,
    "3B": orders.po_status_breakdown,
    "3C": orders.top_pos,
    "3D": orders.amendments_by_category,
    "4A": inventory.inventory_accuracy,
    "4B": inventory.inventory_accuracy_by_category,
    "4C": inventory.inventory_flow_summary,
    "4D": inventory.replenishment_alerts,
    "5A": vendors.vendor_scorecard,
    "5B": vendors.vendors_under_review,
    "5C": vendors.best_vendor_per_category,
    "5D": vendors.vendor_score_vs_spend,
    "6A": kpis.executive_kpis,
}

MANIFEST_SCHEMA = {
    "statement": "string",
    "section": "int",
    "query_name": "string",
    "row_count": "bigint",
}


def run_analysis_script(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sections: Collection[int] = SECTIONS,
) -> DataFrame:
    """Run the chosen sections over raw inputs or a store, and return each statement's row count."""
    ledger = open_ledger(spark, input_dir).opened_now().for_reports()
    return write_analysis(
        ledger, output_dir or new_scratch_path(spark, "analysis"), sections
    )


def write_analysis(
    ledger: Ledger, output_dir: str, sections: Collection[int] = SECTIONS
) -> DataFrame:
    """Write each statement's result as ``<label>.parquet``, replacing an earlier one."""
    if unknown := set(sections) - set(SECTIONS):
        raise ValueError(f"no such sections: {sorted(unknown)}")
    spark = ledger.spark

    def deliver(label: str) -> tuple[str, int, str, int]:
        statement = STATEMENTS[label]
        result, seen = observe_metrics(statement(ledger), rows=F.count("*"))
        result.write.parquet(f"{output_dir}/{label}.parquet", mode="overwrite")
        return label, int(label[0]), statement.__name__, seen.get["rows"]

    chosen = [label for label in STATEMENTS if int(label[0]) in sections]
    manifest = literal_table(
        spark, map_concurrently(spark, deliver, chosen), MANIFEST_SCHEMA
    )
    return write_table(manifest, f"{output_dir}/manifest.parquet")
