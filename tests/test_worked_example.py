"""Worked example for a small company. All expected rows are calculated by hand from this table.

    order  project vendor cat  placed  promised  delivered  value   match  count: booked, issued
    A      P1      V1     C1   Jan 10  Jan 20    Jan 18      6,000  Pass   60, 57  -> cover  2
    B      P1      V1     C1   Feb 10  Feb 20    Mar 05      3,300  Fail   28,  0  -> cover 28
    C      P2      V2     C1   Feb 10  Feb 20    Feb 20      1,000  Pass   10,  3  -> cover  7
    D      P1      V1     C1   Mar 01  Mar 11    open          500  -
    E      P2      V3     C2   Apr 25  May 05    open          200  -

V1 is on time for 1 of 3 orders and scores 6.455, which is stored as a slightly smaller double
and rounds to 6.45. V2 is always on time and scores 8.8. V3 has no rating, so it has no score.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from siteledger.cli import discover_commands
from tests.building import (
    benchmark,
    category,
    change,
    count,
    order,
    project,
    quote,
    rating,
    vendor,
    write_inputs,
)

FEBRUARY_ORDER_FIELDS = {"order_date": "2025-02-10"}
OPEN_ORDER_FIELDS = {"actual_date": None, "three_way_match": None}
REVIEW = "Under Review"
APPROVED = "Approved"
PREFERRED = "Preferred"

TABLES = {
    "material_categories": [
        category("C1"),
        category("C2", name="Steel", lead_max=None),
    ],
    "price_benchmarks": [benchmark("C1")],
    "projects": [
        project("P1"),
        project("P2", name="Yard", state="South", capacity_kw=0),
    ],
    "vendor_master": [
        vendor("V1"),
        vendor("V2"),
        vendor("V3", cat_id="C2", certified=0),
    ],
    "vendor_ratings": [rating("V1"), rating("V2")],
    "raw_orders": [
        order("A", actual_date="2025-01-18", quantity=60),
        order(
            "B",
            **FEBRUARY_ORDER_FIELDS,
            actual_date="2025-03-05",
            quantity=30,
            unit_price_inr=110,
        )
        | {"three_way_match": "Fail", "amended": 1},
        order(
            "C",
            **FEBRUARY_ORDER_FIELDS,
            project_id="P2",
            vendor_id="V2",
            actual_date="2025-02-20",
        ),
        order("D", **OPEN_ORDER_FIELDS, order_date="2025-03-01", quantity=5),
        order(
            "E",
            **OPEN_ORDER_FIELDS,
            project_id="P2",
            vendor_id="V3",
            cat_id="C2",
            order_date="2025-04-25",
        )
        | {"quantity": 2},
    ],
    "stock_counts": [count(1, "A", 60, 57), count(2, "B", 28, 0), count(3, "C", 10, 3)],
    "raw_quotes": [
        quote("Q1", 99),
        quote("Q1", 99),
        quote("Q2", 121, quoted_at="2025-02-10 23:00"),
        quote("Q3", 110, vendor_id="V2", delivery_days=5, quoted_at="2025-02-11"),
        quote("Q4", 88, vendor_id="V3", gst_declared=0),
    ],
    "order_changes": [
        change(2, "D", "delete", "2025-05-13"),
        change(1, "D", quantity=8),
    ],
}

JAN_10 = date(2025, 1, 10)
FEB_10 = date(2025, 2, 10)
MAR_01 = date(2025, 3, 1)
APR_25 = date(2025, 4, 25)
ENTERED_AT = datetime(2025, 1, 10, 9)
CHANGED = datetime(2025, 5, 12, 10)
DELETED = datetime(2025, 5, 13)


@pytest.fixture(scope="module")
def company(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("company"), **TABLES)


def cast_numbers_to_float(rows):
    """Cast int and Decimal values to float so expected values need not match the exact type."""
    return [
        [float(v) if isinstance(v, int | Decimal) else v for v in row] for row in rows
    ]


def test_spend_drilldown_sums_to_expected_total_at_every_grain(spark, company):
    rows = discover_commands()["spend_drilldown"](spark, company).collect()
    assert ("---", None, None, None, 5, 3, 11_000, 2) in rows
    assert ("M-C", "2025-02", None, "C1", 2, 2, 4300, 1) in rows
    assert ("-S-", None, "North", None, 3, 1, 9800, 1) in rows
    grains = {row.grain for row in rows}
    assert [sum(row.spend_inr for row in rows if row.grain == g) for g in grains] == [
        11_000
    ] * 8
