"""Query entry points that run each operator on an input directory with the default policy.

The directory contains raw inputs or a store. Queries that call ``read_inputs`` or ``derive_ledger``
need data that a store does not persist. To use other parameters or another policy, call the
operator directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteledger.ledger import RECEIPT_ID_PREFIX, derive_ledger, open_ledger
from siteledger.operators import (
    commitments,
    derive,
    frontier,
    identity,
    inventory,
    orders,
    outliers,
    price_ranges,
    pricing,
    projects,
    replenishment,
    sourcing,
    spend,
    valuation,
    vendor_history,
)
from siteledger.sources.tables import read_inputs

# Ledger tables


def build_purchase_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every order with its promised date, on-time flag, unit, value and status."""
    return open_ledger(spark, input_dir).purchase_orders


def build_vendor_quotations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return deduplicated quotes with tax compliance, benchmark saving and selection flag."""
    return open_ledger(spark, input_dir).vendor_quotations


def build_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return goods receipts reconciled with stock counts, with ids, days of cover and alerts."""
    return open_ledger(spark, input_dir).inventory


def build_vendor_scorecards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vendor's delivery statistics, weighted composite score and tier."""
    return open_ledger(spark, input_dir).vendor_scorecards


# Individual derivation steps, for tracing how a value was computed


def po_delivery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each order's promised date, on-time flag and status."""
    deliveries = derive.with_po_delivery(read_inputs(spark, input_dir).raw_orders)
    return deliveries.select("po_id", "promised_date", "on_time", "status")


def po_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each order's unit and exact value."""
    purchase_orders = open_ledger(spark, input_dir).purchase_orders
    return purchase_orders.select("po_id", "unit", "total_value_inr")


def quote_benchmark_saving(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each quote's saving against its category's benchmark midpoint."""
    inputs = read_inputs(spark, input_dir)
    quotes = derive.deduplicate_quotes(inputs.raw_quotes)
    savings = derive.with_benchmark_saving(quotes, inputs.price_benchmarks)
    return savings.select("quote_id", "cat_id", "quoted_price_inr", "saving_vs_avg_pct")


def quote_selection(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag quotes that are tax compliant, and close enough to the target price to be selected."""
    quotations = open_ledger(spark, input_dir).vendor_quotations
    return quotations.select("quote_id", "gst_compliant", "selected")


def goods_receipts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one goods receipt per closed order."""
    return derive.derive_goods_receipts(read_inputs(spark, input_dir).raw_orders)


def assign_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign gap-free sequential ids to the goods receipts."""
    receipts = goods_receipts(spark, input_dir)
    return derive.assign_ids(receipts, "inv_id", ["po_id"], RECEIPT_ID_PREFIX)


def stock_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each receipt with its latest stock count, balance and accuracy flag."""
    inputs = read_inputs(spark, input_dir)
    receipts = derive.derive_goods_receipts(inputs.raw_orders)
    return derive.reconcile_stock(receipts, inputs.stock_counts)


def days_of_cover(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each receipt's days of cover and replenishment alert flag."""
    return derive.days_of_cover(stock_reconciliation(spark, input_dir))


def vendor_delivery_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vendor's order count, on-time rate and delivery score."""
    scorecards = open_ledger(spark, input_dir).vendor_scorecards
    return scorecards.select("vendor_id", "total_pos", "on_time_rate", "delivery_score")


def vendor_composite_score(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vendor's composite score and its components."""
    components = (
        "price_score",
        "delivery_score",
        "quality_score",
        "responsiveness",
        "gstin_verified",
    )
    scorecards = open_ledger(spark, input_dir).vendor_scorecards
    return scorecards.select("vendor_id", *components, "composite_score")


def vendor_tier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vendor's composite score and resulting tier."""
    scorecards = open_ledger(spark, input_dir).vendor_scorecards
    return scorecards.select("vendor_id", "composite_score", "status")


# Orders


def on_time_overall(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the on-time delivery rate across all orders."""
    return orders.on_time_overall(open_ledger(spark, input_dir))


def on_time_by_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each material category's on-time rate and target."""
    return orders.on_time_by_category(open_ledger(spark, input_dir))


def on_time_by_project(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the on-time delivery rate per project."""
    return orders.on_time_by_project(open_ledger(spark, input_dir))


def lead_time_by_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare promised and actual lead times per material category."""
    return orders.lead_time_by_category(open_ledger(spark, input_dir))


def monthly_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return order count and value per month."""
    return orders.monthly_activity(open_ledger(spark, input_dir))


def monthly_activity_lakhs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return monthly activity for the management report, with values in lakhs only."""
    return monthly_activity(spark, input_dir).drop("total_value_inr")


def po_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return on-time, three-way match, amendment, lead time and spend metrics in one row."""
    return orders.po_summary(open_ledger(spark, input_dir))


def po_summary_lakhs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the order summary for the management report, in lakhs with short column names."""
    column_renames = {
        "on_time_deliveries": "on_time",
        "three_way_pass": "twm_pass",
        "three_way_match_pct": "twm_pct",
        "amended_pos": "amended",
    }
    summary = po_summary(spark, input_dir).drop("avg_lead_time_days", "total_spend_inr")
    return summary.withColumnsRenamed(column_renames)


def po_status_breakdown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return order count and value by status (open or closed)."""
    return orders.po_status_breakdown(open_ledger(spark, input_dir))


def top_pos(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top ten orders by value."""
    return orders.top_pos(open_ledger(spark, input_dir))


def amendments_by_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number and size of amended orders per category."""
    return orders.amendments_by_category(open_ledger(spark, input_dir))


def delay_timeline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return delivery delay by order date and delivery status."""
    return orders.delay_timeline(open_ledger(spark, input_dir))


def overdue_order_ageing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bucket each vendor's open orders by days overdue."""
    return commitments.overdue_order_ageing(open_ledger(spark, input_dir))


def delivery_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the cumulative delivery probability by days elapsed, accounting for open orders."""
    return commitments.delivery_curve(open_ledger(spark, input_dir))


def daily_open_commitments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return open and overdue orders per day and category."""
    return commitments.daily_open_commitments(open_ledger(spark, input_dir))


# Prices


def price_spread(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each category's quote range and the saving from its lowest selected quote."""
    return pricing.price_spread(open_ledger(spark, input_dir))


def saving_bands(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag categories with a strong saving and add the mean saving across categories."""
    return pricing.saving_bands(open_ledger(spark, input_dir))


def mean_category_saving(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row with the mean saving across categories."""
    return pricing.mean_category_saving(open_ledger(spark, input_dir))


def vendor_quote_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return quote and selection counts, mean price and mean quality per vendor and category."""
    return pricing.vendor_quote_stats(open_ledger(spark, input_dir))


def vendor_quote_saving(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vendor's mean quote saving against the benchmark midpoint."""
    return pricing.vendor_quote_saving(open_ledger(spark, input_dir))


def benchmark_saving(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each category's spend with the cost of the same quantity at the mean quoted price."""
    return pricing.benchmark_saving(open_ledger(spark, input_dir))


def order_price_vs_last_quote(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each order's price with its vendor's latest category quote as of the order date."""
    inputs = read_inputs(spark, input_dir)
    return pricing.order_price_vs_last_quote(inputs.raw_orders, inputs.raw_quotes)


def price_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return exact box-plot statistics of quoted prices per category and selection status."""
    return price_ranges.price_distribution(open_ledger(spark, input_dir))


def approx_price_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate price quartiles per category, by month and overall."""
    inputs = read_inputs(spark, input_dir)
    return price_ranges.approx_price_quartiles(
        inputs.raw_quotes, inputs.vendor_master, inputs.material_categories
    )


def robust_price_benchmarks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each category's market price range from its quotes after removing outliers."""
    inputs = read_inputs(spark, input_dir)
    return outliers.robust_price_benchmarks(
        inputs.raw_quotes, inputs.material_categories, inputs.price_benchmarks
    )


def quote_frontier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the Pareto frontier of compliant quotes on price, delivery time and quality."""
    inputs = read_inputs(spark, input_dir)
    return frontier.quote_frontier(
        inputs.raw_quotes, inputs.vendor_master, inputs.material_categories
    )


# Stock and projects


def inventory_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the match rate between booked and received stock, and the alert count."""
    return inventory.inventory_accuracy(open_ledger(spark, input_dir))


def inventory_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return inventory accuracy for the management report, with short column names."""
    column_names = (
        "records",
        "accurate",
        "accuracy_pct",
        "mismatches",
        "replenish_alerts",
    )
    return inventory_accuracy(spark, input_dir).toDF(*column_names)


def inventory_accuracy_by_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return stock accuracy and alerts per category."""
    return inventory.inventory_accuracy_by_category(open_ledger(spark, input_dir))


def accuracy_bands(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each category's stock accuracy band."""
    accuracy = inventory.inventory_accuracy_by_category.unsorted(
        open_ledger(spark, input_dir)
    )
    return accuracy.select("cat_id", "material_category", "accuracy_pct", "band")


def inventory_flow_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return received, issued and remaining stock per project and category."""
    return inventory.inventory_flow_summary(open_ledger(spark, input_dir))


def replenishment_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the receipts whose stock needs replenishing."""
    return inventory.replenishment_alerts(open_ledger(spark, input_dir))


def project_stock_flow(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return received, issued and balance totals per project."""
    return inventory.project_stock_flow(open_ledger(spark, input_dir))


def stock_health_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count receipts in each stock health band, per project and category."""
    return inventory.stock_health_matrix(open_ledger(spark, input_dir))


def stock_valuation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the value of stock on hand and its surplus, aged and miscounted portions."""
    return valuation.stock_valuation(open_ledger(spark, input_dir))


def reorder_proposals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Propose replenishment orders for low stock, with vendor and cost."""
    ledger = derive_ledger(spark, input_dir)
    return replenishment.reorder_proposals(ledger, ledger.tables.price_benchmarks)


def reorder_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each project's reorder points based on delivery lead times."""
    return replenishment.reorder_points(open_ledger(spark, input_dir))


def stock_transfer_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plan transfers from projects with a surplus to those with a shortage in the same state."""
    return replenishment.stock_transfer_plan(open_ledger(spark, input_dir))


def project_health_board(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each project's spend, on-time rate, stock metrics and number of missed targets."""
    return projects.project_health_board(open_ledger(spark, input_dir))


def stock_audit_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Draw a reproducible random sample of each project's receipts for a physical audit."""
    return projects.stock_audit_sample(open_ledger(spark, input_dir))


# Vendors


def vendor_tier_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vendor's score and tier by month."""
    ledger = derive_ledger(spark, input_dir)
    return vendor_history.vendor_tier_history(ledger, ledger.tables.vendor_ratings)


def vendor_rolling_on_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the vendor's on-time rate over the 90 days before each order."""
    return vendor_history.vendor_rolling_on_time(open_ledger(spark, input_dir))


def vendor_lead_time_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return lead time percentiles per vendor and category."""
    return vendor_history.vendor_lead_time_percentiles(open_ledger(spark, input_dir))


def vendor_identity_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group vendor registrations that belong to the same firm, with their combined spend."""
    return identity.vendor_identity_groups(open_ledger(spark, input_dir))


# Spend


def spend_by_vendor_tier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each category's spend by vendor tier."""
    return spend.spend_by_vendor_tier(open_ledger(spark, input_dir))


def vendor_spend_abc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank all vendors by spend and assign their ABC class."""
    return spend.vendor_spend_abc(open_ledger(spark, input_dir))


def supplier_concentration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the vendor concentration of each category's spend."""
    return sourcing.supplier_concentration(open_ledger(spark, input_dir))


def category_price_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a monthly index of prices paid per category, adjusted for vendor mix."""
    return sourcing.category_price_index(open_ledger(spark, input_dir))


def split_order_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find runs of small orders to one vendor that together reach the high-value threshold."""
    return spend.split_order_runs(open_ledger(spark, input_dir))


def approx_active_vendors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct counts of active vendors and projects per category and period."""
    return spend.approx_active_vendors(open_ledger(spark, input_dir))


# Executive KPIs
