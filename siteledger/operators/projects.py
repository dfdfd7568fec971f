"""Views for project managers and site auditors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.functions import rules
from siteledger.functions.columns import to_flag, is_set, safe_divide
from siteledger.ledger import Ledger
from siteledger.operators.derive import derive_goods_receipts
from siteledger.operators.labels import with_project
from siteledger.operators.relational import lookup
from siteledger.operators.scans import running_count, add_window_measures

HASH_BUCKET_BITS = 4


def project_health_board(ledger: Ledger) -> DataFrame:
    """Compute each project's spend, on-time rate, stock metrics and number of missed targets."""

    def percent_where(condition: Column) -> Column:
        return safe_divide(F.count_if(condition) * 100, F.count("*"))

    order_stats = ledger.orders.groupBy("project_id").agg(
        F.count("*").alias("po_count"),
        F.count_if(F.col("status") == rules.OPEN).alias("open_pos"),
        F.sum("total_value_inr").alias("spend_inr"),
        percent_where(is_set("on_time")).alias("on_time_pct"),
        percent_where(rules.match_passed()).alias("match_pct"),
    )
    stock_stats = ledger.stock.groupBy("project_id").agg(
        percent_where(is_set("accuracy_flag")).alias("accuracy_pct"),
        F.count_if(is_set("replenish_alert")).alias("replenish_alerts"),
    )
    zero_fill_columns = ("po_count", "open_pos", "spend_inr", "replenish_alerts")
    project_stats = (
        ledger.projects.join(order_stats, "project_id", "left")
        .join(stock_stats, "project_id", "left")
        .withColumns({name: F.zeroifnull(name) for name in zero_fill_columns})
    )
    targets = ledger.policy.targets
    targets_missed = (
        to_flag(F.col("on_time_pct") < targets.on_time_pct)
        + to_flag(F.col("match_pct") < targets.three_way_match_pct)
        + to_flag(F.col("accuracy_pct") < targets.inventory_accuracy_pct)
        + to_flag(F.col("replenish_alerts") >= targets.replenish_alerts)
    )
    spend_per_kw = F.when(
        F.col("capacity_kw") > 0, safe_divide("spend_inr", "capacity_kw")
    )
    return project_stats.select(
        "project_id",
        F.col("name").alias("project_name"),
        "po_count",
        "open_pos",
        "spend_inr",
        spend_per_kw.alias("spend_per_kw"),
        "on_time_pct",
        "match_pct",
        "accuracy_pct",
        "replenish_alerts",
        targets_missed.alias("targets_missed"),
    )


def stock_audit_sample(ledger: Ledger, one_in_n: int = 20, seed: int = 0) -> DataFrame:
    """Draw a stratified random sample of exactly ``ceil(count / one_in_n)`` receipts per project.

    The receipts with the lowest seeded hash of their order id are selected, so the sample is
    reproducible regardless of row order or file layout. Counting receipts per hash bucket first
    gives each project's cutoff bucket, so only buckets up to the cutoff need sorting.
    """
    sample_hash = F.xxhash64(F.lit(seed), "po_id")
    receipts = derive_goods_receipts(ledger.orders, ledger.policy).withColumns(
        {
            "ticket": sample_hash,
            "band": F.shiftright(sample_hash, 64 - HASH_BUCKET_BITS),
        }
    )
    project_window = Window.partitionBy("project_id")
    sample_size = F.ceil(F.col("project_receipts") / one_in_n)
    cutoffs = (
        receipts.groupBy("project_id", "band")
        .count()
        .withColumn(
            "tickets_so_far", F.sum("count").over(project_window.orderBy("band"))
        )
        .withColumn("project_receipts", F.sum("count").over(project_window))
        .filter(F.col("tickets_so_far") >= sample_size)
        .groupBy("project_id", "project_receipts")
        .agg(F.min("band").alias("last_band"))
    )
    receipts_with_cutoff = lookup(receipts, with_project(cutoffs, ledger), "project_id")
    candidates = receipts_with_cutoff.filter("band <= last_band")
    ranked = add_window_measures(
        candidates, ["project_id"], ["ticket", "po_id"], place=running_count()
    )
    return ranked.filter(F.col("place") <= sample_size).select(
        "po_id",
        "project_id",
        "cat_id",
        "grn_date",
        "received_qty",
        "project_receipts",
        safe_divide("project_receipts", sample_size).alias("weight"),
    )
