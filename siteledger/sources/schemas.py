"""Explicit schemas for the raw inputs and stored tables. Schema inference is never used.

A schema maps column names to Spark types, in column order. The first column is the primary key.
"""

from __future__ import annotations

from collections.abc import Mapping

from siteledger.functions.columns import PRICE_TYPE, VALUE_TYPE

Schema = Mapping[str, str]

# Order columns shared by the order table, site files and the change feed.
ORDER_COLUMNS = {
    "po_id": "string",
    "project_id": "string",
    "vendor_id": "string",
    "cat_id": "string",
    "order_date": "date",
    "promised_lead_days": "int",
    "actual_date": "date",
    "quantity": "int",
    "unit_price_inr": PRICE_TYPE,
    "three_way_match": "string",
    "amended": "int",
}

INPUT_SCHEMAS: Mapping[str, Schema] = {
    "raw_orders": {**ORDER_COLUMNS, "entered_at": "timestamp_ntz"},
    "raw_quotes": {
        "quote_id": "string",
        "cat_id": "string",
        "vendor_id": "string",
        "quoted_price_inr": PRICE_TYPE,
        "delivery_days": "int",
        "payment_terms": "string",
        "quality_score": "double",
        "gst_declared": "int",
        "quoted_at": "timestamp_ntz",
    },
    "stock_counts": {
        "count_id": "bigint",
        "po_id": "string",
        "system_qty": "int",
        "issued_qty": "int",
        "counted_at": "timestamp_ntz",
    },
    "projects": {
        "project_id": "string",
        "name": "string",
        "state": "string",
        "capacity_kw": "int",
    },
    "vendor_master": {
        "vendor_id": "string",
        "name": "string",
        "cat_id": "string",
        "city": "string",
        "gstin": "string",
        "certified": "int",
    },
    "vendor_ratings": {
        "vendor_id": "string",
        "price_score": "double",
        "quality_score": "double",
        "responsiveness": "double",
        "prior_on_time_rate": "double",
        "prior_delivery_score": "double",
    },
    "material_categories": {
        "cat_id": "string",
        "name": "string",
        "unit": "string",
        "lead_min": "int",
        "lead_max": "int",
        "on_time_pct": "double",
    },
    "price_benchmarks": {
        "cat_id": "string",
        "high": PRICE_TYPE,
        "low": PRICE_TYPE,
        "selected_price": PRICE_TYPE,
    },
    "order_changes": {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "change_type": "string",
        **ORDER_COLUMNS,
        "reason": "string",
    },
    "order_file_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "vendor_invoices": {
        "invoice_id": "bigint",
        "po_id": "string",
        "vendor_id": "string",
        "invoice_no": "string",
        "invoice_date": "date",
        "due_date": "date",
        "billed_qty": "int",
        "billed_price_inr": PRICE_TYPE,
        "paid_date": "date",
    },
}

STORE_SCHEMAS: Mapping[str, Schema] = {
    "projects": INPUT_SCHEMAS["projects"],
    "material_categories": INPUT_SCHEMAS["material_categories"],
    "vendors": INPUT_SCHEMAS["vendor_master"],
    "purchase_orders": {
        "po_id": "string",
        "project_id": "string",
        "vendor_id": "string",
        "cat_id": "string",
        "order_date": "date",
        "promised_date": "date",
        "actual_date": "date",
        "on_time": "int",
        "quantity": "int",
        "unit": "string",
        "unit_price_inr": PRICE_TYPE,
        "total_value_inr": VALUE_TYPE,
        "three_way_match": "string",
        "amended": "int",
        "status": "string",
    },
    "vendor_quotations": {
        "quote_id": "string",
        "cat_id": "string",
        "vendor_id": "string",
        "quoted_price_inr": PRICE_TYPE,
        "delivery_days": "int",
        "payment_terms": "string",
        "quality_score": "double",
        "gst_compliant": "int",
        "saving_vs_avg_pct": "double",
        "selected": "int",
    },
    "inventory": {
        "inv_id": "string",
        "po_id": "string",
        "cat_id": "string",
        "project_id": "string",
        "grn_date": "date",
        "received_qty": "int",
        "system_qty": "int",
        "issued_qty": "int",
        "balance_qty": "int",
        "unit": "string",
        "days_of_cover": "int",
        "accuracy_flag": "int",
        "replenish_alert": "int",
    },
    "vendor_scorecards": {
        "vendor_id": "string",
        "vendor_name": "string",
        "cat_id": "string",
        "city": "string",
        "gstin_verified": "int",
        "total_pos": "bigint",
        "on_time_rate": "double",
        "delivery_score": "double",
        "price_score": "double",
        "quality_score": "double",
        "responsiveness": "double",
        "composite_score": "double",
        "status": "string",
    },
}


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def get_primary_key(schema: Schema) -> str:
    return next(iter(schema))
