"""Precomputed aggregates, so that dashboards do not have to load individual orders."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.columns import month_label, month_start
from siteledger.ledger import DerivedLedger, open_ledger
from siteledger.operators.changes import merge_changes, get_latest_changes
from siteledger.operators.extracts import monthly_trend
from siteledger.operators.spend import spend_cube
from siteledger.sources.files import exists, read_status, write_status
from siteledger.sources.scratch import new_scratch_path, materialize
from siteledger.sources.tables import (
    TableFolder,
    observe_metrics,
    read_inputs,
    write_empty_output,
    write_table,
)

# Spark's directory name for a null partition value. Orders with no order date go here.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def spend_drilldown(
    spark: SparkSession, input_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Write a cube of spend and on-time delivery metrics by month, state and category."""
    cube_df = spend_cube(open_ledger(spark, input_dir))
    return write_table(cube_df, table_dir or new_scratch_path(spark, "drilldown"))


def refresh_monthly_trend(
    spark: SparkSession, input_dir: str, trend_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the monthly trend table from the change feed and return it.

    The table is partitioned by month and initially built from the raw orders. After that, only the
    old and new months of changed orders are overwritten; ``refreshed`` flags their rows.
    """
    trend_dir = trend_dir or new_scratch_path(spark, "trend")
    status_path = f"{trend_dir}/_status"
    inputs = read_inputs(spark, input_dir)
    baseline_df = _build_monthly_trend(inputs, refreshed=[])

    status = read_status(spark, status_path)
    if status is None:
        baseline_df.write.parquet(trend_dir, mode="overwrite", partitionBy="year_month")
        status = {"altered": []}

    latest_changes_df = materialize(get_latest_changes(inputs.order_changes))
    affected_months = _get_affected_months(inputs.raw_orders, latest_changes_df)
    # Also recompute months that an earlier run, with fewer changes, moved an order into.
    stale_months = sorted({*affected_months, *status["altered"]})
    write_status(spark, status_path, {"altered": stale_months})
    if stale_months:
        inputs.raw_orders = merge_changes(
            inputs.raw_orders.filter(_order_month_filter(stale_months)),
            latest_changes_df,
        )
        _overwrite_month_partitions(
            _build_monthly_trend(inputs, refreshed=affected_months),
            trend_dir,
            stale_months,
        )
    write_status(spark, status_path, {"altered": affected_months})
    return (
        spark.read.schema(baseline_df.schema)
        .parquet(trend_dir)
        .select(baseline_df.columns)
    )


def _build_monthly_trend(inputs: TableFolder, refreshed: Collection[str]) -> DataFrame:
    trend_df = monthly_trend(DerivedLedger(inputs), in_order=False)
    flagged_df = trend_df.withColumn(
        "refreshed", _folder(F.col("year_month")).isin(refreshed)
    )
    # Rebalance so that a small month is written as one file and a large one is split across tasks.
    return flagged_df.hint("rebalance", "year_month")


def _folder(year_month: Column) -> Column:
    return F.coalesce(year_month, F.lit(NULL_PARTITION))


def _get_affected_months(
    raw_orders: DataFrame, latest_changes_df: DataFrame
) -> list[str]:
    """Return the old and new months of changed orders. Collects only one row per month."""
    old_dates_df = raw_orders.join(latest_changes_df, "po_id", "left_semi").select(
        "order_date"
    )
    new_dates_df = latest_changes_df.filter("NOT deleted").select("order_date")
    months_df = (
        old_dates_df.union(new_dates_df)
        .select(month_start("order_date").alias("month"))
        .distinct()
    )
    return sorted(
        row[0] for row in months_df.select(_folder(month_label("month"))).collect()
    )


def _order_month_filter(months: Collection[str]) -> Column:
    """Build a filter on the order month, with a date range predicate to enable file skipping."""
    month_starts = sorted(f"{month}-01" for month in months if month != NULL_PARTITION)
    null_date_filter = F.col("order_date").isNull() & F.lit(NULL_PARTITION in months)
    if not month_starts:
        return null_date_filter
    in_range = F.col("order_date").between(
        month_starts[0], F.last_day(F.lit(month_starts[-1]))
    )
    return null_date_filter | (
        in_range & month_start("order_date").cast("string").isin(month_starts)
    )


def _overwrite_month_partitions(
    trend_df: DataFrame, trend_dir: str, months: Collection[str]
) -> None:
    """Overwrite only the given month partitions, clearing any that no longer have rows."""
    observed_df, observation = observe_metrics(
        trend_df, months=F.collect_set(_folder(F.col("year_month")))
    )
    writer = observed_df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(trend_dir, mode="overwrite", partitionBy="year_month")
    for month in set(months) - set(observation.get["months"]):
        partition_dir = f"{trend_dir}/year_month={month}"
        if exists(trend_df.sparkSession, partition_dir):
            write_empty_output(trend_df.sparkSession, partition_dir)
