"""Partitioned scans must match native window functions regardless of partition boundaries."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from siteledger.operators import scans
from tests.comparing import assert_same_rows, collect_by_key


@pytest.fixture(scope="module")
def rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "17")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.range(600).selectExpr(
        "if(id % 2 = 0, 'hot', CAST(id % 37 AS string)) AS team",
        "if(id % 11 = 0, NULL, id * 7 % 13) AS day",
        "id",
        "id * 31 % 17 - 8 AS amount",
        "if(id % 3 = 0, id * 17 % 101, NULL) AS sparse",
    )


@pytest.mark.parametrize("group", [["team"], []], ids=["grouped", "whole table"])
def test_scan_matches_native_window_functions(rows, group):
    result_df = scans.add_window_measures(
        rows,
        group,
        ["day", "id"],
        place=scans.running_count(),
        so_far=scans.running_sum("amount"),
        peak=scans.running_max("sparse"),
        total=scans.group_sum("amount"),
        before=scans.lag_value("sparse"),
        after=scans.lead_value("sparse"),
    )
    group_window = Window.partitionBy(*group)
    ordered_window = group_window.orderBy("day", "id")
    expected_df = rows.select(
        "*",
        F.row_number().over(ordered_window),
        F.sum("amount").over(ordered_window),
        F.max("sparse").over(ordered_window),
        F.sum("amount").over(group_window),
        F.lag("sparse").over(ordered_window),
        F.lead("sparse").over(ordered_window),
    )
    assert_same_rows(result_df.collect(), expected_df.collect())


def test_rows_are_numbered_in_code_point_order(rows):
    labels_df = rows.selectExpr(
        "elt(CAST(id % 4 + 1 AS int), 'a', 'B', '🏭', '￮') || id AS label"
    )
    row_numbers = collect_by_key(
        scans.add_row_numbers(labels_df, ["label"], "number"), "label", "number"
    )
    assert row_numbers == {label: i for i, label in enumerate(sorted(row_numbers), 1)}
    assert len(row_numbers) == 600


def test_scan_is_deterministic_after_shuffle_output_loss(rows):
    result_df = scans.add_window_measures(
        rows, ["team"], ["id"], place=scans.running_count()
    )
    initial_rows = result_df.collect()
    spark_env = rows.sparkSession._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df.collect(), initial_rows)
