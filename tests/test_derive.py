"""Tests for the ledger derivation rules, using small inputs that can be verified by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from siteledger import Policy, derive_ledger
from siteledger.operators.derive import assign_ids
from tests.building import benchmark, count, master_data, order, quote, rating, vendor
from tests.comparing import collect_by_key


def test_order_is_on_time_if_delivered_by_promised_date_and_closed_if_by_as_of_date(
    ledger_of,
):
    deliveries = {
        "early": "2025-04-29",
        "on the as-of date": "2025-04-30",
        "as promised": "2025-05-01",
        "late": "2025-05-02",
        "undelivered": None,
    }
    orders = [
        order(po_id, order_date="2025-04-21", actual_date=actual_date)
        for po_id, actual_date in deliveries.items()
    ]
    ledger = ledger_of(raw_orders=orders)
    assert collect_by_key(ledger.purchase_orders, "po_id", "on_time", "status") == {
        "early": (1, "Closed"),
        "on the as-of date": (1, "Closed"),
        "as promised": (1, "Open"),
        "late": (0, "Open"),
        "undelivered": (0, "Open"),
    }
    assert collect_by_key(ledger.inventory, "inv_id", "po_id") == {
        "INV0001": "early",
        "INV0002": "on the as-of date",
    }


def test_order_values_are_exact_up_to_data_type_limits(ledger_of):
    ledger = ledger_of(
        **master_data(),
        raw_orders=[
            order("A", quantity=95, unit_price_inr="341.72"),
            order(
                "B",
                quantity=2**31 - 1,
                unit_price_inr="9999999999999999.99",
                cat_id="c1",
            ),
            order("C", quantity=None),
        ],
    )
    assert collect_by_key(
        ledger.purchase_orders, "po_id", "total_value_inr", "unit"
    ) == {
        "A": (Decimal("32463.40"), "metre"),
        "B": (Decimal("21474836469999999978525163.53"), None),
        "C": (None, "metre"),
    }


def test_quote_is_selected_if_compliant_and_within_tolerance(ledger_of):
    boundary_quote = quote("at the limit", "102.00", gst_declared=0)
    ledger = ledger_of(
        vendor_master=[vendor(), vendor("V2", certified=0)],
        price_benchmarks=[benchmark()],
        raw_quotes=[
            boundary_quote,
            boundary_quote,
            quote("above it", "102.01"),
            quote("not compliant", 90, vendor_id="V2", gst_declared=0),
            quote("unknown vendor", 121, vendor_id="V9", gst_declared=None),
            quote("no benchmark", 1, cat_id="C9"),
        ],
    )
    columns = ("gst_compliant", "selected", "saving_vs_avg_pct")
    assert collect_by_key(ledger.vendor_quotations, "quote_id", *columns) == {
        "at the limit": (1, 1, 7.27),
        "above it": (1, 0, 7.26),
        "not compliant": (0, 0, 18.18),
        "unknown vendor": (None, 0, -10.0),
        "no benchmark": (1, 0, None),
    }


def test_stock_balance_days_of_cover_and_flags(ledger_of):
    # (received, system, issued quantity) -> (balance, days of cover, accuracy flag, alert).
    cases = {
        (145, 145, 145): (0, 0, 1, 1),
        (5, 5, 4): (1, 1, 1, 1),
        (164, 166, 155): (11, 2, 0, 1),
        (146, 146, 124): (22, 6, 1, 1),
        (64, 64, 50): (14, 7, 1, 0),
        (85, 85, 68): (17, 8, 1, 0),
        (179, 179, 113): (66, 16, 1, 0),
        (95, 95, 75): (20, 10, 1, 0),
        (10, 9, 10): (0, 0, 0, 1),
        (10, 10, None): (None, None, 1, None),
        (10, None, 5): (None, None, None, None),
    }
    ledger = ledger_of(
        raw_orders=[order(str(case), quantity=case[0]) for case in cases]
        + [order("uncounted")],
        stock_counts=[count(i, str(case), *case[1:]) for i, case in enumerate(cases)],
    )
    columns = ("balance_qty", "days_of_cover", "accuracy_flag", "replenish_alert")
    assert collect_by_key(ledger.stock, "po_id", *columns) == {
        **{str(case): expected for case, expected in cases.items()},
        "uncounted": (None, None, None, None),
    }


def test_uses_latest_stock_count_even_if_quantity_is_null(ledger_of):
    ledger = ledger_of(
        raw_orders=[order("A"), order("B")],
        stock_counts=[
            count(1, "A", 1, counted_at="2025-02-02"),
            count(2, "A", 2, counted_at="2025-02-02"),
            count(3, "A", 3, counted_at="2025-02-01"),
            count(4, "B", 4, counted_at="2025-02-01"),
            count(5, "B", None, counted_at="2025-02-02"),
        ],
    )
    assert collect_by_key(ledger.stock, "po_id", "system_qty") == {"A": 2, "B": None}


def test_composite_scores_and_tiers(ledger_of):
    # Certified flag and delivery, price, quality, responsiveness scores -> (composite score, tier).
    cases = {
        (0, 10.0, 9.2, 8.4, 7.9): (8.98, "Preferred"),
        (1, 6.9, 9.0, 9.4, 6.2): (8.12, "Preferred"),
        (1, 6.7, 9.1, 8.0, 8.8): (8.05, "Preferred"),
        (1, 8.0, 8.0, 8.0, 7.0): (8.0, "Preferred"),
        (1, 8.0, 8.0, 8.0, 6.9): (7.99, "Approved"),
        (1, 6.7, 7.5, 7.3, 9.0): (7.46, "Approved"),
        (1, 6.0, 6.0, 6.0, 9.0): (6.5, "Approved"),
        (1, 6.0, 6.0, 6.0, 8.9): (6.49, "Under Review"),
        (1, None, 9.0, 9.0, 9.0): (None, "Under Review"),
    }
    score_columns = (
        "prior_delivery_score",
        "price_score",
        "quality_score",
        "responsiveness",
    )
    ledger = ledger_of(
        vendor_master=[vendor(str(case), certified=case[0]) for case in cases],
        vendor_ratings=[
            rating(str(case), **dict(zip(score_columns, case[1:], strict=True)))
            for case in cases
        ],
    )
    assert collect_by_key(
        ledger.vendor_scorecards, "vendor_id", "composite_score", "status"
    ) == {str(case): expected for case, expected in cases.items()}


def test_delivery_history_overrides_priors(ledger_of):
    priors = {"prior_on_time_rate": 0.9, "prior_delivery_score": 8.5}
    ledger = ledger_of(
        vendor_master=[vendor(), vendor("idle"), vendor("unrated")],
        vendor_ratings=[rating(**priors), rating("idle", **priors)],
        raw_orders=[order("A"), order("B"), order("C", actual_date=None)],
    )
    columns = ("total_pos", "on_time_rate", "delivery_score")
    assert collect_by_key(ledger.vendor_scorecards, "vendor_id", *columns) == {
        "V1": (3, 0.667, 6.7),
        "idle": (0, 0.9, 8.5),
        "unrated": (0, None, None),
    }


def test_custom_policy_overrides_default_thresholds(spark, inputs_of):
    input_dir = inputs_of(
        **master_data(),
        raw_orders=[order("A"), order("B", actual_date="2025-01-21")],
        raw_quotes=[quote("Q", 105)],
        stock_counts=[count(1, "A", 10, 0)],
    )
    policy = Policy(
        as_of=date(2025, 1, 20),
        alert_below_days=11,
        selection_tolerance=Decimal("0.05"),
        preferred_from=7.0,
    )
    ledger = derive_ledger(spark, input_dir, policy)
    assert collect_by_key(ledger.stock, "po_id", "replenish_alert") == {"A": 1}
    assert ledger.vendor_quotations.first().selected == 1
    assert ledger.vendor_scorecards.first().status == "Preferred"


def test_ids_are_contiguous_and_not_truncated_to_padding_width(shuffling_spark):
    numbered_df = assign_ids(
        shuffling_spark.range(40), "code", ["id"], "PO", width=2, start=90
    )
    assert collect_by_key(numbered_df, "id", "code") == {
        i: f"PO{i + 90}" for i in range(40)
    }
