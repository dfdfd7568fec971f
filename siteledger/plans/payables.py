"""Accounts payable jobs: vendor invoice audits and the vendor payables ledger."""

from __future__ import annotations

import logging
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.concurrency import run_concurrently
from siteledger.functions.columns import safe_divide
from siteledger.functions.rules import PASS
from siteledger.ledger import derive_ledger
from siteledger.operators import invoices
from siteledger.operators.relational import lookup
from siteledger.policy import REPORTING_DATE, Policy
from siteledger.sources.files import write_json
from siteledger.sources.scratch import new_scratch_path, materialize
from siteledger.sources.tables import observe_metrics, read_inputs, write_table

logger = logging.getLogger(__name__)


def three_way_match_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    price_tolerance: Decimal = Decimal("0.02"),
) -> DataFrame:
    """Reconcile each order with its receipt and invoices, regardless of the recorded match label.

    Writes the results to ``audit``, invoices with no matching order to ``quarantine``, and the
    computed match rate, recorded pass rate and target to ``summary.json``.
    """
    output_dir = output_dir or new_scratch_path(spark, "match-audit")
    ledger = derive_ledger(spark, input_dir, Policy(as_of=as_of))
    is_future_dated = (F.col("invoice_date") > as_of).eqNullSafe(True)
    invoices_df = materialize(
        invoices.deduplicate_invoices(
            ledger.tables.vendor_invoices.filter(~is_future_dated)
        )
    )
    unmatched_df = lookup(
        invoices_df, ledger.orders.select("po_id"), "po_id", how="left_anti"
    )

    def percent_where(condition: Column) -> Column:
        return safe_divide(F.count_if(condition) * 100, F.count("*"))

    audit_df, observation = observe_metrics(
        invoices.three_way_match(ledger, invoices_df, price_tolerance),
        matched_pct=percent_where(F.col("outcome") == invoices.MATCHED),
        labelled_pass_pct=percent_where(F.col("recorded_label") == PASS),
    )
    stored_df, _ = run_concurrently(
        spark,
        lambda: write_table(audit_df, f"{output_dir}/audit"),
        lambda: write_table(
            unmatched_df.select(invoices_df.columns), f"{output_dir}/quarantine"
        ),
    )
    summary = observation.get | {
        "target_pct": ledger.policy.targets.three_way_match_pct
    }
    logger.info("three-way match: %s", summary)
    write_json(spark, f"{output_dir}/summary.json", summary)
    return stored_df


def duplicate_invoice_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_days_apart: int = 45,
) -> DataFrame:
    """Find invoices entered more than once, including those with a mistyped invoice number."""
    invoices_df = invoices.deduplicate_invoices(
        read_inputs(spark, input_dir).vendor_invoices
    )
    duplicates_df = invoices.duplicate_invoices(invoices_df, max_days_apart)
    return write_table(
        duplicates_df, output_dir or new_scratch_path(spark, "duplicate-invoices")
    )


def vendor_payables_ledger(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    closing_month: date = REPORTING_DATE,
) -> DataFrame:
    """Roll each vendor's payables forward through the month containing ``closing_month``."""
    inputs = read_inputs(spark, input_dir)
    invoices_df = invoices.deduplicate_invoices(inputs.vendor_invoices)
    payables_df = invoices.payables(invoices_df, inputs.vendor_master, closing_month)
    return write_table(payables_df, output_dir or new_scratch_path(spark, "payables"))
