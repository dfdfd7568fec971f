"""Streaming job for incoming quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.columns import (
    PRICE_TYPE,
    TOTAL_TYPE,
    is_set,
    month_label,
    month_start,
    safe_divide,
)
from siteledger.operators.derive import with_quote_compliance, flag_selected_quotes
from siteledger.operators.relational import known
from siteledger.policy import DEFAULT_POLICY, Policy
from siteledger.sources.keyed_table import KeyedTable
from siteledger.sources.scratch import new_scratch_path
from siteledger.sources.tables import read_inputs
from siteledger.streaming.feeds import (
    BATCH_BYTES,
    read_feed,
    run_aggregate,
    compute_state_partitions,
)

BOARD_TOTALS = {
    "quote_count": "bigint",
    "price_count": "bigint",
    "price_sum": TOTAL_TYPE,
    "selected_count": "bigint",
}
BOARD_SCHEMA = {
    "cat_id": "string",
    "month": "date",
    **BOARD_TOTALS,
    "best": f"struct<quoted_price_inr: {PRICE_TYPE}, quote_id: string>",
}


def stream_quote_board(
    spark: SparkSession,
    input_dir: str,
    work_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    state_partitions: int | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Check quotes against benchmarks and track the lowest selected quote per category and month."""
    work_dir = work_dir or new_scratch_path(spark, "quote-board")
    inputs = read_inputs(spark, input_dir)
    board_table = KeyedTable(
        spark, f"{work_dir}/board", BOARD_SCHEMA, ["cat_id", "month"]
    )

    def process_batch(quotes_df: DataFrame, batch_id: int) -> None:
        if board_table.has_batch(batch_id):
            return
        compliance_df = with_quote_compliance(
            known(quotes_df, inputs.material_categories, "cat_id"), inputs.vendor_master
        )
        new_rows_df = _to_board_rows(
            flag_selected_quotes(compliance_df, inputs.price_benchmarks, policy)
        )
        merged_df = (
            new_rows_df.unionByName(board_table.read())
            .groupBy(*board_table.key)
            .agg(
                *(F.sum(name).alias(name) for name in BOARD_TOTALS),
                F.min("best").alias("best"),
            )
        )
        board_table.upsert(merged_df, batch_id=batch_id)

    columns = (
        "quote_id",
        "cat_id",
        "vendor_id",
        "quoted_price_inr",
        "gst_declared",
        "quoted_at",
    )
    raw_quotes_df = read_feed(inputs, "raw_quotes", columns, work_dir, batch_bytes)
    num_partitions = state_partitions or compute_state_partitions(inputs, "raw_quotes")
    run_aggregate(
        deduplicate_stream(raw_quotes_df),
        work_dir,
        process_batch,
        num_partitions,
        large_state=True,
    )
    return board_table.read().select(
        "cat_id",
        month_label("month").alias("month"),
        "quote_count",
        safe_divide("price_sum", "price_count").alias("avg_price"),
        "selected_count",
        F.col("best.quote_id").alias("best_quote_id"),
        F.col("best.quoted_price_inr").alias("best_price_inr"),
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the micro-batch where it first arrives.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas partial
    aggregation combines them before the shuffle. In a stream, ``current_timestamp`` is the batch
    timestamp, even on replay, so a row is new exactly when its min and max timestamps are equal.
    """
    return (
        stream_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _to_board_rows(quotes_df: DataFrame) -> DataFrame:
    """Project each quote to the board schema so it can be aggregated with existing rows."""
    return quotes_df.select(
        "cat_id",
        month_start(F.to_date("quoted_at")).alias("month"),
        F.lit(1).alias("quote_count"),
        F.col("quoted_price_inr").isNotNull().cast("int").alias("price_count"),
        F.col("quoted_price_inr").alias("price_sum"),
        F.col("selected").alias("selected_count"),
        F.when(is_set("selected"), F.struct("quoted_price_inr", "quote_id")).alias(
            "best"
        ),
    )
