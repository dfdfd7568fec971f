"""Streaming jobs for orders and the order change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions import rules
from siteledger.functions.columns import TOTAL_TYPE, to_flag, is_set, sum_or_zero
from siteledger.operators.changes import CHANGE_SORT_COLUMNS
from siteledger.operators.relational import known
from siteledger.plans.order_book import OrderBook
from siteledger.policy import DEFAULT_POLICY, Policy
from siteledger.sources.keyed_table import KeyedTable
from siteledger.sources.schemas import ORDER_COLUMNS
from siteledger.sources.scratch import new_scratch_path
from siteledger.sources.tables import read_inputs, write_table
from siteledger.streaming.feeds import BATCH_BYTES, read_feed, run_aggregate, run_feed

# An order entered more than this many days after its order date is a late entry.
ENTRY_GRACE_DAYS = 7

WEEKLY_SCHEMA = {
    "week_start": "date",
    "cat_id": "string",
    "pos_raised": "bigint",
    "value_inr": TOTAL_TYPE,
    "high_value_pos": "bigint",
    "late_entries": "bigint",
}
VENDOR_METRICS_SCHEMA = {
    "vendor_id": "string",
    "total_pos": "bigint",
    "undelivered_pos": "bigint",
    "on_time_pos": "bigint",
    "amended_pos": "bigint",
    "spend_inr": TOTAL_TYPE,
}


def stream_weekly_order_kpis(
    spark: SparkSession,
    input_dir: str,
    work_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    state_partitions: int = 4,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Aggregate order volume and value by week and category. Late entries update their order week."""
    work_dir = work_dir or new_scratch_path(spark, "weekly-orders")
    inputs = read_inputs(spark, input_dir)
    weekly_table = KeyedTable(
        spark, f"{work_dir}/weekly", WEEKLY_SCHEMA, ["week_start", "cat_id"]
    )

    week_start = F.date_sub("order_date", F.weekday("order_date")).alias("week_start")
    entry_lag_days = F.datediff(F.to_date("entered_at"), "order_date")
    columns = ("cat_id", "order_date", "quantity", "unit_price_inr", "entered_at")
    kpis_df = (
        read_feed(inputs, "raw_orders", columns, work_dir, batch_bytes)
        .filter("order_date IS NOT NULL")
        .groupBy(week_start, "cat_id")
        .agg(
            F.count("*").alias("pos_raised"),
            sum_or_zero(rules.order_value()).alias("value_inr"),
            F.count_if(rules.order_value() >= policy.high_value_inr).alias(
                "high_value_pos"
            ),
            F.count_if(entry_lag_days > ENTRY_GRACE_DAYS).alias("late_entries"),
        )
    )

    def process_batch(updates_df: DataFrame, _: int) -> None:
        weekly_table.upsert(known(updates_df, inputs.material_categories, "cat_id"))

    run_aggregate(kpis_df, work_dir, process_batch, state_partitions)
    return weekly_table.read()


def stream_order_book(
    spark: SparkSession,
    input_dir: str,
    work_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply the change feed to the order book and return delivery metrics per vendor.

    Metrics are fully recomputed only when ``raw_orders`` has changed. Each micro-batch updates them
    incrementally by retracting the stored version of each changed order and adding the new version.
    """
    work_dir = work_dir or new_scratch_path(spark, "order-stream")
    inputs = read_inputs(spark, input_dir)
    order_book = OrderBook(f"{work_dir}/book", inputs)
    metrics_table = KeyedTable(
        spark, f"{work_dir}/vendor_figures", VENDOR_METRICS_SCHEMA, ["vendor_id"]
    )
    if not metrics_table.reflects(order_book.source):
        # Reset the batch ID so that a batch not yet committed to the order book is reapplied.
        totals_df = _sum_by_vendor(_compute_vendor_deltas(order_book.orders(), 1))
        metrics_table.replace(totals_df, batch_id=-1, source=order_book.source)

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        pending_df = write_table(order_book.pending(changes_df), f"{work_dir}/pending")
        # Write the metrics first: once the order book is updated, a replay has no pending changes.
        if not metrics_table.has_batch(batch_id):
            additions_df = _compute_vendor_deltas(pending_df.filter("NOT deleted"), 1)
            retractions_df = _compute_vendor_deltas(
                pending_df.select("before.*").filter("NOT deleted"), -1
            )
            deltas_df = additions_df.unionByName(retractions_df)
            existing_df = metrics_table.read(
                keys_of=deltas_df.select("vendor_id").distinct()
            )
            updated_df = _sum_by_vendor(deltas_df.unionByName(existing_df))
            metrics_table.upsert(
                updated_df, remove_if=F.col("total_pos") == 0, batch_id=batch_id
            )
        order_book.table.upsert(pending_df)

    columns = (*CHANGE_SORT_COLUMNS, "change_type", *ORDER_COLUMNS)
    run_feed(
        read_feed(inputs, "order_changes", columns, work_dir, batch_bytes),
        work_dir,
        process_batch,
    )
    return metrics_table.read()


def _compute_vendor_deltas(orders_df: DataFrame, sign: int) -> DataFrame:
    metric_exprs = {
        "total_pos": F.lit(1),
        "undelivered_pos": to_flag(F.col("actual_date").isNull()),
        "on_time_pos": rules.on_time(),
        "amended_pos": to_flag(is_set("amended")),
        "spend_inr": F.zeroifnull(rules.order_value()),
    }
    delta_columns = [(expr * sign).alias(name) for name, expr in metric_exprs.items()]
    return orders_df.filter("vendor_id IS NOT NULL").select("vendor_id", *delta_columns)


def _sum_by_vendor(deltas_df: DataFrame) -> DataFrame:
    _, *metric_columns = VENDOR_METRICS_SCHEMA
    return deltas_df.groupBy("vendor_id").agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )
