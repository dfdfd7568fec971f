"""Test the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from siteledger import derive_ledger
from siteledger.models import punctuality
from siteledger.operators import derive, invoices, queries, relational, resident
from siteledger.plans import analysis, close
from tests.building import (
    change,
    count,
    invoice,
    master_data,
    order,
    project,
    vendor,
    write_rows,
)
from tests.comparing import collect_by_key, executed_plan


@pytest.fixture(scope="module")
def planner(spark):
    """Return a session with auto-broadcast disabled and kilobyte-scale AQE skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "50")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


def test_skew_join_splits_hot_key_between_aggregations_on_same_key(planner):
    facts = planner.range(0, 90_000, 1, 6).selectExpr(
        "if(id % 3 = 0, -1, id % 3000) AS key", "id"
    )
    max_ids = facts.groupBy("key").max("id").toDF("key", "highest")
    below_max = relational.lookup(facts, max_ids, "key").filter("id < highest")
    counts = below_max.groupBy("key").count()
    assert dict(counts.collect())[-1] == 29_999
    assert "skew=true" in executed_plan(counts)


@pytest.fixture
def written_frames(monkeypatch):
    """Capture every DataFrame written during the test."""
    dfs, original_init = [], DataFrameWriter.__init__

    def record(writer, df):
        dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record)
    return dfs


def test_identity_groups_spread_skewed_group_across_partitions(planner, tmp_path):
    for part in range(8):
        numbers = range(part, 30_000, 8)
        rows = [vendor(f"V{i}", name=f"Firm {i if i % 3 else 0}") for i in numbers]
        write_rows(
            tmp_path / "vendor_master.parquet" / f"{part}.parquet",
            "vendor_master",
            rows,
        )
    write_rows(tmp_path / "raw_orders.parquet", "raw_orders", [])
    groups = queries.vendor_identity_groups(planner, str(tmp_path))
    rows = groups.selectExpr("group_size", "spark_partition_id() AS task").collect()
    assert Counter(row.group_size for row in rows) == {1: 20_000, 10_000: 10_000}
    assert max(Counter(row.task for row in rows).values()) < 3000


@pytest.mark.parametrize(("job", "scans"), [(analysis.run_analysis_script, 5)])
def test_reports_in_one_run_reuse_order_totals(
    planner, awkward_dir, written_frames, job, scans
):
    """Expect one scan each for totals, stock and vendors; the script adds projects and top POs."""
    job(planner, awkward_dir)
    assert (
        "".join(map(executed_plan, written_frames)).count("raw_orders.parquet") == scans
    )


def test_top_orders_use_single_lazy_plan(planner, sample_dir):
    top_orders = queries.top_pos(planner, sample_dir)
    assert executed_plan(top_orders).count("TakeOrderedAndProject") == 1
    assert "raw_orders.parquet" in {Path(path).name for path in top_orders.inputFiles()}


def test_aggregate_is_broadcast_only_within_row_limit(planner, monkeypatch):
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 10)
    for row_count, is_broadcast in [(10, True), (11, False)]:
        table = planner.range(row_count)
        joined = planner.range(99).join(
            relational.broadcast_if_small(table, table), "id"
        )
        assert ("Broadcast" in executed_plan(joined)) == is_broadcast


def test_scan_uses_predicate_pushdown_and_column_pruning(planner, sample_dir):
    plan = executed_plan(queries.amendments_by_category(planner, sample_dir))
    assert "EqualTo(amended,1)" in plan
    assert (
        "struct<cat_id:string,quantity:int,unit_price_inr:decimal(18,2),amended:int>"
        in plan
    )


@pytest.mark.parametrize(
    "query",
    [queries.price_spread, queries.benchmark_saving, queries.vendor_quote_stats],
)
def test_quote_reports_prune_payment_terms_and_avoid_sort_aggregate(
    planner, sample_dir, query
):
    assert not re.search(
        "payment_terms|SortAggregate", executed_plan(query(planner, sample_dir))
    )


def test_report_reads_only_required_inputs_and_stays_lazy(spark, tmp_path):
    write_rows(tmp_path / "raw_orders.parquet", "raw_orders", [order("A")])
    write_rows(tmp_path / "stock_counts.parquet", "stock_counts", [count(1, "A")])
    accuracy = queries.inventory_accuracy(spark, str(tmp_path))
    assert "scratch" not in " ".join(accuracy.inputFiles())
    assert collect_by_key(accuracy, "total_records", "inventory_accuracy_pct") == {
        1: 100.0
    }


def assert_columns_are_computed_after_the_sort(dfs):
    plans = [executed_plan(df) for df in dfs]
    for label in ("High Value", "Replenish Now", "Not Selected"):
        (plan,) = [plan for plan in plans if label in plan]
        _, sort_input = plan.split("Exchange rangepartitioning")
        assert label not in sort_input


@pytest.fixture(scope="module")
def broadcaster(spark):
    """Return a session that broadcasts small tables and does not coalesce small partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def get_sort_shuffle_columns(df):
    _, sort_input = executed_plan(df).split("Exchange rangepartitioning")
    return set(re.findall(r"(\w+)#\d+", sort_input.splitlines()[1]))


def test_cached_fact_table_salts_hot_key_and_avoids_reshuffle(planner, monkeypatch):
    monkeypatch.setattr(resident, "ROWS_PER_TASK", 3000)
    monkeypatch.setattr(resident, "ROWS_PER_SALT", 100)
    facts = planner.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "id"
    )
    lookup_df = planner.range(1000).selectExpr("id AS key", "id * 2 AS doubled")
    with resident.CachedFactTable(facts, "key", spread_by="id") as cached_facts:
        joined = cached_facts.lookup(lookup_df).selectExpr(
            "*", "spark_partition_id() AS task"
        )
        rows = joined.collect()
        plan = executed_plan(joined)
    assert sorted(row.id for row in rows) == list(range(30_000))
    assert all(row.doubled == row.key * 2 for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 6000
    assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]


def test_punctuality_fit_reuses_cached_pairs_in_every_iteration(
    spark, inputs_of, monkeypatch
):
    plans = []
    original_materialize = punctuality.materialize

    def record_plan_and_materialize(df):
        if "response" in df.columns:
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(punctuality, "materialize", record_plan_and_materialize)
    tables = master_data() | {"projects": [project("P1"), project("P2")]}
    orders = [order("A"), order("B", project_id="P2", actual_date=None)]
    rates = punctuality.adjusted_on_time_rates(
        spark, inputs_of(**tables, raw_orders=orders)
    )
    expected = {"V1": 50, "P1": 50 + 50 / 11, "P2": 50 - 50 / 11}
    assert collect_by_key(rates, "entity_id", "adjusted_on_time_pct") == pytest.approx(
        expected
    )
    assert len(plans) > 1
    assert all(plan.count("InMemoryRelation") == 2 for plan in plans)


@pytest.mark.parametrize("words", [1, 16, relational.KEY_BITMAP_WORDS])
def test_split_by_keys_preserves_rows_without_false_negatives(
    planner, monkeypatch, words
):
    monkeypatch.setattr(relational, "KEY_BITMAP_WORDS", words)
    df = planner.range(2000).selectExpr("string(nullif(id % 1000, 1)) AS key", "id")
    keys = planner.range(0, 1000, 5).selectExpr("string(id) AS key")
    parts = relational.split_by_keys(df, keys.union(keys), "key")
    candidate_ids, unmatched_ids = (
        [row.id for row in part.collect()] for part in parts
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(2000))
    assert set(candidate_ids) >= set(range(0, 2000, 5))


def test_month_end_close_merges_only_possibly_changed_orders(
    spark, inputs_of, monkeypatch
):
    merged_ids = []
    original_merge = close.merge_changes

    def record_and_merge(orders, latest_changes):
        merged_ids.extend(row.po_id for row in orders.collect())
        return original_merge(orders, latest_changes)

    monkeypatch.setattr(close, "merge_changes", record_and_merge)
    orders = [order(f"PO{i}") for i in range(500)]
    changes = [change(1, "PO1"), change(2, "PO2", "delete")]
    input_dir = inputs_of(**master_data(), raw_orders=orders, order_changes=changes)
    restated = collect_by_key(
        close.month_end_close(spark, input_dir), "kpi_name", "achieved_after"
    )
    assert restated["POs Processed"] == 499
    assert sorted(merged_ids) == ["PO1", "PO2"]


def count_table_scans(table, dfs):
    """Count file scans of a table across the DataFrames. Cached plans contribute no scans."""
    plans = [df._jdf.queryExecution().optimizedPlan().collectLeaves() for df in dfs]
    leaves = [plan.apply(i) for plan in plans for i in range(plan.size())]
    locations = [
        leaf.relation().location()
        for leaf in leaves
        if leaf.nodeName() == "LogicalRelation"
    ]
    return sum(
        f"/{table}.parquet" in location.rootPaths().mkString() for location in locations
    )


def test_month_end_close_reuses_order_and_stock_count_scans(
    planner, awkward_dir, written_frames, monkeypatch
):
    record = DataFrameWriter.__init__

    def plan_and_record(writer, df):
        executed_plan(df)
        record(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", plan_and_record)
    close.month_end_close(planner, awkward_dir).write.save(
        format="noop", mode="overwrite"
    )
    # Each stored table is scanned for its IDs, its orphan rows and the KPIs. Raw orders are scanned
    # three times to close the period, then once each for totals, vendors and receipts.
    expected = {
        "purchase_orders": 3,
        "inventory": 3,
        "raw_orders": 6,
        "stock_counts": 0,
    }
    assert {
        table: count_table_scans(table, written_frames) for table in expected
    } == expected

    counts = derive.get_latest_stock_counts(
        derive_ledger(planner, awkward_dir).tables.stock_counts
    )
    assert not counts.storageLevel.useDisk


def test_invoice_partition_size_stays_bounded_as_input_grows(
    spark, inputs_of, monkeypatch
):
    monkeypatch.setattr(invoices, "INVOICES_PER_TASK", 100)
    for size in (1000, 4000):
        input_dir = inputs_of(vendor_invoices=[invoice(i) for i in range(size)] * 2)
        deduplicated = invoices.deduplicate_invoices(
            derive_ledger(spark, input_dir).tables.vendor_invoices
        )
        rows = deduplicated.selectExpr(
            "invoice_id", "spark_partition_id() AS task"
        ).collect()
        assert sorted(row.invoice_id for row in rows) == list(range(size))
        assert max(Counter(row.task for row in rows).values()) <= 100
