"""Edge case tests for the reports, using inputs whose results can be calculated by hand."""

from __future__ import annotations

from datetime import date

import pytest

from siteledger import Policy, derive_ledger
from siteledger.operators import (
    commitments,
    inventory,
    orders,
    pricing,
    replenishment,
    sourcing,
    spend,
)
from tests.building import (
    benchmark,
    category,
    count,
    master_data,
    order,
    project,
    quote,
    rating,
    vendor,
)
from tests.comparing import assert_same_rows, collect_by_key


def test_spend_is_not_multiplied_by_quote_count(ledger_of):
    ledger = ledger_of(
        **master_data(),
        raw_quotes=[quote("Q1", 100), quote("Q2", 120), quote("Q2", 120)],
        raw_orders=[order("A", quantity=10, unit_price_inr=90), order("B", quantity=5)],
    )
    assert_same_rows(
        pricing.benchmark_saving(ledger).collect(),
        [("C1", "Cable", 110, 1400, 1650, 15.2, 15.2)],
    )


def test_category_without_selected_quote_lowers_mean_saving(ledger_of):
    ledger = ledger_of(
        material_categories=[category(), category("C2")],
        price_benchmarks=[benchmark()],
        raw_quotes=[quote("Q1", 85), quote("Q2", 115), quote("Q3", 50, cat_id="C2")],
    )
    bands_df = pricing.saving_bands(ledger)
    assert collect_by_key(
        bands_df, "cat_id", "saving_pct", "strong", "mean_saving_pct"
    ) == {
        "C1": (15.0, True, 7.5),
        "C2": (0.0, False, 7.5),
    }


def test_three_way_match_metrics_are_null_when_no_order_passes(ledger_of):
    ledger = ledger_of(raw_orders=[order("A", three_way_match="PASS")])
    summary = orders.po_summary(ledger).first()
    assert (summary.three_way_pass, summary.three_way_match_pct) == (None, None)
    assert summary.amended_pos == 0


def test_projects_with_same_name_are_aggregated_separately(ledger_of):
    ledger = ledger_of(
        projects=[project(), project("P2")],
        raw_orders=[order("A"), order("B", project_id="P2", actual_date=None)],
    )
    rates_df = orders.on_time_by_project(ledger)
    assert collect_by_key(rates_df, "project_id", "on_time_rate_pct") == {
        "P1": 100.0,
        "P2": 0.0,
    }


def test_top_orders_break_ties_by_id_and_exclude_orphans_before_limit(ledger_of):
    orphan_orders = [order(f"X{i}", vendor_id="V9", quantity=99) for i in range(50)]
    ledger = ledger_of(
        **master_data(), raw_orders=[*orphan_orders, order("C"), order("B"), order("A")]
    )
    assert [row.po_id for row in orders.top_pos(ledger, n=2).collect()] == ["A", "B"]


def test_order_is_open_through_day_before_delivery(spark, inputs_of):
    late_order = order("A", promised_lead_days=1, actual_date="2025-01-13")
    input_dir = inputs_of(**master_data(), raw_orders=[late_order])
    ledger = derive_ledger(spark, input_dir, Policy(as_of=date(2025, 1, 13)))
    daily_df = commitments.daily_open_commitments(ledger)
    assert collect_by_key(
        daily_df, "calendar_date", "open_pos", "open_value_inr", "overdue_pos"
    ) == {
        date(2025, 1, 10): (1, 1000, 0),
        date(2025, 1, 11): (1, 1000, 0),
        date(2025, 1, 12): (1, 1000, 1),
        date(2025, 1, 13): (0, 0, 0),
    }


def test_largest_surplus_covers_largest_shortfall_first(ledger_of):
    # Daily usage is 10 units, so stock above 140 is a surplus and stock below 70 is a shortfall.
    balances = {
        "big": 140 + 80,
        "small": 140 + 20,
        "bare": 70 - 60,
        "low": 70 - 50,
        "fine": 100,
    }
    ledger = ledger_of(
        material_categories=[category()],
        projects=[project(name) for name in balances],
        raw_orders=[order(name, project_id=name) for name in balances],
        stock_counts=[
            count(i, name, 300 + balance, 300)
            for i, (name, balance) in enumerate(balances.items())
        ],
    )
    assert_same_rows(
        replenishment.stock_transfer_plan(ledger).drop("state", "cat_id").collect(),
        [("big", "bare", 60), ("big", "low", 20), ("small", "low", 20)],
    )


def test_gap_over_one_week_ends_split_order_run(ledger_of):
    order_dates = {
        "A": "2025-01-01",
        "B": "2025-01-08",
        "C": "2025-01-16",
        "D": "2025-01-24",
    }
    rows = [
        order(po_id, order_date=day, quantity=2500)
        for po_id, day in order_dates.items()
    ]
    runs_df = spend.split_order_runs(ledger_of(raw_orders=rows))
    assert collect_by_key(runs_df, "first_po_id", "po_count", "total_value_inr") == {
        "A": (2, 500_000)
    }


def test_delivery_curve_treats_open_orders_as_right_censored(ledger_of):
    rows = [
        order("after 10 days"),
        order("after 20 days", actual_date="2025-01-30"),
        order("open for 15 days", order_date="2025-04-15", actual_date=None),
        order("open for 110 days", actual_date=None),
    ]
    curve_df = commitments.delivery_curve(ledger_of(**master_data(), raw_orders=rows))
    assert collect_by_key(curve_df, "days", "waiting_pos", "delivered_pct") == {
        10: (4, 25.0),
        20: (2, 62.5),
    }


def test_price_index_ignores_vendor_mix_shift(ledger_of):
    # (month, vendor, quantity, unit price). Prices rise only in March, by 10%.
    purchases = [
        (1, "V1", 90, 100),
        (1, "V2", 10, 200),
        (2, "V1", 10, 100),
        (2, "V2", 90, 200),
        (3, "V2", 50, 220),
        (3, "V3", 50, 900),
    ]
    rows = [
        order(
            f"{vendor_id}/{month}", order_date=f"2025-0{month}-05", vendor_id=vendor_id
        )
        | {"quantity": quantity, "unit_price_inr": price}
        for month, vendor_id, quantity, price in purchases
    ]
    index_df = sourcing.category_price_index(
        ledger_of(**master_data(), raw_orders=rows)
    )
    assert [row.price_index for row in index_df.collect()] == pytest.approx(
        [100, 100, 110]
    )


def test_data_entry_errors_are_counted_and_excluded_from_price_index(ledger_of):
    baseline = [
        (month, vendor_id, 10, 100) for month in (1, 2, 3) for vendor_id in ("V1", "V2")
    ]
    outliers = [(2, "V1", 5000, 1000), (2, "V3", 10, 100), (3, "V3", 900, 300)]
    rows = [
        order(f"PO{i}", order_date=f"2025-0{month}-05", vendor_id=vendor_id)
        | {"quantity": quantity, "unit_price_inr": price}
        for i, (month, vendor_id, quantity, price) in enumerate(baseline + outliers)
    ]
    index_df = sourcing.category_price_index(
        ledger_of(**master_data(), raw_orders=rows)
    )
    assert collect_by_key(
        index_df, "month", "price_index", "screened_orders", "screened_vendors"
    ) == {
        "2025-01": (100, 0, 0),
        "2025-02": (100, 1, 0),
        "2025-03": (100, 0, 1),
    }


def test_price_index_stays_in_plausible_range_on_large_sample(spark, data_dir):
    index_df = sourcing.category_price_index(
        derive_ledger(spark, str(data_dir / "sf0.1"))
    )
    assert all(90 < row.price_index < 115 for row in index_df.collect())


def test_reorder_points_include_all_stock_regardless_of_receipt_date(ledger_of):
    rows = [
        order("old", order_date="2025-03-21", actual_date="2025-03-31"),
        order("new", order_date="2025-04-10", actual_date="2025-04-20"),
        order("only old", project_id="P2"),
        order("no lead time", cat_id="C2", order_date=None),
    ]
    counts = [
        count(1, "old", 10_000),
        count(2, "new", 95, 90),
        count(3, "only old", 63, 60),
    ]
    ledger = ledger_of(
        projects=[project("P1"), project("P2")],
        material_categories=[category("C1"), category("C2")],
        raw_orders=rows,
        stock_counts=[*counts, count(4, "no lead time")],
    )
    assert sorted(replenishment.reorder_points(ledger).collect()) == [
        ("P1", "C1", 4, 10, 40, 10_005, False),
        ("P1", "C2", 1, None, None, 10, None),
        ("P2", "C1", 2, 10, 20, 3, True),
    ]


def test_reorder_point_balances_match_inventory_flow_summary(spark, sample_dir):
    ledger = derive_ledger(spark, sample_dir)
    balance_cols = ("project_id", "cat_id", "balance_qty")
    flows_df = inventory.inventory_flow_summary(ledger).select(*balance_cols).dropna()
    reorder_points_df = replenishment.reorder_points(ledger).select(*balance_cols)
    assert sorted(reorder_points_df.collect()) == sorted(flows_df.collect())
