"""Test the invoice jobs on synthetic invoices."""

from __future__ import annotations

import json

from siteledger.plans import payables
from tests.building import count, invoice, master_data, order
from tests.comparing import collect_by_key


def test_each_order_gets_first_matching_outcome(spark, inputs_of, tmp_path):
    cases = {
        "open": [{"invoice_date": "2025-05-01"}],
        "not_received": [{"invoice_date": None}],
        "not_invoiced": [],
        "incomplete": [{"vendor_id": "V2", "billed_price_inr": None}],
        "wrong_vendor": [{"billed_qty": 1}, {"vendor_id": "v1"}],
        "quantity_mismatch": [{"billed_qty": 9, "billed_price_inr": 1}],
        "price_mismatch": [{"billed_price_inr": "97.99"}],
        "matched": [{"billed_qty": 12, "billed_price_inr": 102}, {"billed_qty": -2}],
    }
    specs = [{"po_id": name, **fields} for name in cases for fields in cases[name]]
    orphans = [invoice(98, None), invoice(99, "unknown")]
    input_dir = inputs_of(
        raw_orders=[order(name, actual_date=None) for name in list(cases)[:2]]
        + [order(name) for name in list(cases)[2:]],
        stock_counts=[count(i, name) for i, name in enumerate(cases)],
        vendor_invoices=[
            *(invoice(i, **spec) for i, spec in enumerate(specs)),
            *orphans,
        ]
        * 2,
    )
    audit = payables.three_way_match_audit(spark, input_dir, str(tmp_path))
    assert collect_by_key(audit, "po_id", "outcome") == {name: name for name in cases}
    assert ("matched", 10, 2, 10, 1024, "matched", "Pass") in audit.collect()
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine")
    assert collect_by_key(quarantined, "invoice_id", "po_id") == {
        98: None,
        99: "unknown",
    }
    assert json.loads((tmp_path / "summary.json").read_text()) == {
        "matched_pct": 12.5,
        "labelled_pass_pct": 100,
        "target_pct": 90,
    }


def test_detects_duplicates_by_exact_or_fuzzy_invoice_number(spark, inputs_of):
    invoices = [
        invoice(1, invoice_no="INV-1234", paid_date="2025-02-01"),
        invoice(
            2,
            invoice_no="inv 12/34",
            billed_qty=1,
            invoice_date=None,
            paid_date="2025-03-01",
        ),
        invoice(3, invoice_no="INV1284", invoice_date="2025-03-07"),
        invoice(4, invoice_no="NV1234"),
        invoice(5, invoice_no="INV12345"),
        # Not duplicates: too late, edit distance 2, different amount, different vendor, no number.
        invoice(6, invoice_no="INX1234", invoice_date="2025-03-08"),
        invoice(7, invoice_no="INV2134"),
        invoice(8, invoice_no="INV1235", billed_qty=11),
        invoice(9, invoice_no="INV1234", vendor_id="V2"),
        *(invoice(i, invoice_no="--") for i in (10, 11)),
    ]
    audit = payables.duplicate_invoice_audit(
        spark, inputs_of(vendor_invoices=invoices * 2)
    )
    assert collect_by_key(
        audit, "invoice_id", "original_invoice_id", "reason", "paid_twice"
    ) == {
        2: (1, "same_number", True),
        **dict.fromkeys([3, 4, 5], (1, "near_number", False)),
    }


def test_balances_carry_forward_through_inactive_months(spark, inputs_of):
    invoices = [
        invoice(
            1, invoice_date="2024-12-05", due_date="2024-12-31", paid_date="2025-03-02"
        ),
        invoice(2, invoice_date="2025-03-10", billed_qty=-2, paid_date="2025-02-01"),
        invoice(3, invoice_date="2025-03-20", billed_qty=3, due_date=None),
        invoice(4, invoice_date="2025-05-01"),
        invoice(5, vendor_id="unknown"),
    ]
    input_dir = inputs_of(**master_data(), vendor_invoices=invoices * 2)
    assert sorted(
        row[1:] for row in payables.vendor_payables_ledger(spark, input_dir).collect()
    ) == [
        ("2024-12", 1000, 0, 1000, 0, 0, 0, None),
        ("2025-01", 0, 0, 1000, 1000, 0, 0, None),
        ("2025-02", 0, 0, 1000, 1000, 0, 0, None),
        ("2025-03", 100, 800, 300, 0, 2, 1, 61),
        ("2025-04", 0, 0, 300, 0, 0, 0, None),
    ]
