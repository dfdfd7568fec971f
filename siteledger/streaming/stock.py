"""Streaming jobs for stock counts: replenishment alerts and uncounted receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.concurrency import run_concurrently
from siteledger.functions import rules
from siteledger.operators.derive import (
    days_of_cover,
    derive_goods_receipts,
    get_latest_stock_counts,
)
from siteledger.policy import DEFAULT_POLICY, Policy
from siteledger.sources.keyed_table import KeyedTable
from siteledger.sources.schemas import INPUT_SCHEMAS
from siteledger.sources.scratch import new_scratch_path
from siteledger.sources.tables import read_inputs, write_table
from siteledger.streaming.feeds import (
    BATCH_BYTES,
    read_feed,
    run_aggregate,
    run_feed,
    compute_state_partitions,
)

# A receipt must be counted within this many days of delivery.
COUNT_WITHIN_DAYS = 7

RECEIPT_SCHEMA = {"po_id": "string", "project_id": "string", "cat_id": "string"}
ALERT_SCHEMA = {
    **RECEIPT_SCHEMA,
    "count_id": "bigint",
    "counted_at": "timestamp_ntz",
    "balance_qty": "int",
    "days_of_cover": "int",
}
RECEIPT_STATE_SCHEMA = {
    "po_id": "string",
    "project_id": "string",
    "grn_date": "date",
    "count_times": "array<timestamp_ntz>",
}
UNCOUNTED_SCHEMA = {
    "po_id": "string",
    "project_id": "string",
    "grn_date": "date",
    "due_date": "date",
    "first_late_count_at": "timestamp_ntz",
}


def stream_replenishment_alerts(
    spark: SparkSession,
    input_dir: str,
    work_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    state_partitions: int | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Insert, update and delete replenishment alerts as stock counts arrive.

    The streaming state holds the latest count per order, so older, late-arriving counts are ignored.
    Receipts are keyed by order, so each micro-batch looks up its keys without scanning all orders.
    """
    work_dir = work_dir or new_scratch_path(spark, "stock-alerts")
    inputs = read_inputs(spark, input_dir)
    alerts_table = KeyedTable(spark, f"{work_dir}/alerts", ALERT_SCHEMA, ["po_id"])
    receipts_table = KeyedTable(
        spark, f"{work_dir}/receipts", RECEIPT_SCHEMA, ["po_id"]
    )
    source_version = f"{inputs.state_of('raw_orders')} as of {policy.as_of}"
    if not receipts_table.reflects(source_version):
        receipts_table.replace(
            derive_goods_receipts(inputs.raw_orders, policy), source=source_version
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        joined_df = batch_df.join(receipts_table.read(keys_of=batch_df), "po_id")
        stock_df = joined_df.withColumn("balance_qty", rules.stock_balance())
        no_alert = ~F.col("replenish_alert").eqNullSafe(1)
        alerts_table.upsert(days_of_cover(stock_df, policy), remove_if=no_alert)

    columns = list(INPUT_SCHEMAS["stock_counts"])
    counts_df = read_feed(inputs, "stock_counts", columns, work_dir, batch_bytes)
    num_partitions = state_partitions or compute_state_partitions(
        inputs, "stock_counts"
    )
    run_aggregate(
        get_latest_stock_counts(counts_df),
        work_dir,
        process_batch,
        num_partitions,
        large_state=True,
    )
    return alerts_table.read()


def stream_uncounted_receipts(
    spark: SparkSession,
    input_dir: str,
    work_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Match the delivery and stock count streams and return receipts not counted within a week.

    A stream-stream join would keep every count in state indefinitely and send all of an order's
    counts to one task. Instead, both streams are merged into a single state row per order,
    regardless of which event arrives first.
    """
    work_dir = work_dir or new_scratch_path(spark, "uncounted-receipts")
    inputs = read_inputs(spark, input_dir)
    state_table = KeyedTable(
        spark, f"{work_dir}/sightings", RECEIPT_STATE_SCHEMA, ["po_id"]
    )
    uncounted_table = KeyedTable(
        spark, f"{work_dir}/uncounted", UNCOUNTED_SCHEMA, ["po_id"]
    )

    def process_batch(events_df: DataFrame, _: int) -> None:
        existing_df = state_table.read(
            keys_of=events_df.select("po_id").distinct()
        ).selectExpr(
            "po_id",
            "project_id",
            "grn_date",
            "explode_outer(count_times) AS counted_at",
        )
        merged_df = write_table(
            _merge_receipt_events(events_df.unionByName(existing_df)),
            f"{work_dir}/folded",
        )
        receipt_status_df = merged_df.filter("grn_date IS NOT NULL").withColumns(
            {
                "due_date": F.date_add("grn_date", COUNT_WITHIN_DAYS),
                "first_late_count_at": F.array_min("count_times"),
            }
        )
        counted_in_time = F.to_date("first_late_count_at") <= F.col("due_date")
        run_concurrently(
            spark,
            lambda: uncounted_table.upsert(
                receipt_status_df, remove_if=counted_in_time
            ),
            lambda: state_table.upsert(merged_df),
        )

    def read_stream(table_name: str, *columns: str) -> DataFrame:
        return read_feed(inputs, table_name, columns, work_dir, batch_bytes)

    receipts_df = (
        read_stream("raw_orders", "po_id", "project_id", "actual_date")
        .filter(rules.delivered_by(policy.as_of))
        .withColumnRenamed("actual_date", "grn_date")
    )
    counts_df = read_stream("stock_counts", "po_id", "counted_at").dropna()
    run_feed(
        receipts_df.unionByName(counts_df, allowMissingColumns=True),
        work_dir,
        process_batch,
    )
    return uncounted_table.read()


def _merge_receipt_events(events_df: DataFrame) -> DataFrame:
    """Return one row per order with its receipt and the first count on or after delivery.

    Until the receipt arrives, the first count of each day is retained. The merge is idempotent, so
    replaying a batch is safe.
    """
    receipt_columns = ("project_id", "grn_date")
    delivery_date = F.col("grn_date")
    sorted_times = F.sort_array("count_times")
    first_since_delivery = F.slice(
        F.filter(sorted_times, lambda ts: F.to_date(ts) >= delivery_date), 1, 1
    )
    return (
        events_df.groupBy("po_id", *receipt_columns, F.to_date("counted_at"))
        .agg(F.min("counted_at").alias("counted_at"))
        .groupBy("po_id")
        .agg(
            *(F.max(name).alias(name) for name in receipt_columns),
            F.collect_list("counted_at").alias("count_times"),
        )
        .withColumn(
            "count_times",
            F.when(delivery_date.isNull(), sorted_times).otherwise(
                first_since_delivery
            ),
        )
    )
