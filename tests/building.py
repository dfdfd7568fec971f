"""Builders for small input tables. Row builders supply defaults that tests override as needed."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from siteledger.sources.schemas import INPUT_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}
STRING_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(18,2)": Decimal,
}


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to one Parquet file. Dates, timestamps and decimals may be passed as strings."""

    def build_column(name: str, dtype: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if dtype in STRING_PARSERS:
            values = [
                None if value is None else STRING_PARSERS[dtype](str(value))
                for value in values
            ]
        return pa.array(values, ARROW_TYPES[dtype])

    path.parent.mkdir(parents=True, exist_ok=True)
    columns = {
        name: build_column(name, dtype)
        for name, dtype in INPUT_SCHEMAS[table_name].items()
    }
    pq.write_table(pa.table(columns), path)


def write_inputs(input_dir: Path, **tables: list[dict]) -> str:
    for name in {**INPUT_SCHEMAS, **tables}:
        write_rows(input_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(input_dir)


def category(cat_id="C1", **overrides) -> dict:
    defaults = {
        "name": "Cable",
        "unit": "metre",
        "lead_min": 5,
        "lead_max": 20,
        "on_time_pct": 0.9,
    }
    return {"cat_id": cat_id, **defaults, **overrides}


def benchmark(cat_id="C1", **overrides) -> dict:
    return {
        "cat_id": cat_id,
        "high": 130,
        "low": 90,
        "selected_price": 100,
        **overrides,
    }


def project(project_id="P1", **overrides) -> dict:
    return {
        "project_id": project_id,
        "name": "Site",
        "state": "North",
        "capacity_kw": 50,
        **overrides,
    }


def vendor(vendor_id="V1", **overrides) -> dict:
    defaults = {
        "name": f"Firm {vendor_id}",
        "cat_id": "C1",
        "city": "Town",
        "certified": 1,
    }
    return {"vendor_id": vendor_id, **defaults, **overrides}


def rating(vendor_id="V1", **overrides) -> dict:
    defaults = {"price_score": 8.0, "quality_score": 8.0, "responsiveness": 8.0}
    return {"vendor_id": vendor_id, **defaults, **overrides}


def master_data() -> dict[str, list[dict]]:
    """Return master data for the category, project and vendor that the default rows reference."""
    return {
        "material_categories": [category()],
        "price_benchmarks": [benchmark()],
        "projects": [project()],
        "vendor_master": [vendor()],
        "vendor_ratings": [rating()],
    }


def order(po_id, **overrides) -> dict:
    defaults = {
        "project_id": "P1",
        "vendor_id": "V1",
        "cat_id": "C1",
        "order_date": "2025-01-10",
        "promised_lead_days": 10,
        "actual_date": "2025-01-20",
        "quantity": 10,
        "unit_price_inr": 100,
        "three_way_match": "Pass",
        "amended": 0,
        "entered_at": "2025-01-10 09:00",
    }
    return {"po_id": po_id, **defaults, **overrides}


def quote(quote_id, price=100, **overrides) -> dict:
    defaults = {
        "cat_id": "C1",
        "vendor_id": "V1",
        "delivery_days": 10,
        "payment_terms": "Net 30",
        "quality_score": 8.0,
        "gst_declared": 1,
        "quoted_at": "2025-01-05 12:00",
    }
    return {"quote_id": quote_id, "quoted_price_inr": price, **defaults, **overrides}


def count(
    count_id, po_id, system_qty=10, issued_qty=0, counted_at="2025-01-21 08:00"
) -> dict:
    quantities = {"system_qty": system_qty, "issued_qty": issued_qty}
    return {
        "count_id": count_id,
        "po_id": po_id,
        **quantities,
        "counted_at": counted_at,
    }


def change(
    change_id, po_id, change_type="update", changed_at="2025-05-12 10:00", **overrides
) -> dict:
    payload = {"po_id": po_id} if change_type == "delete" else order(po_id, **overrides)
    return {
        "change_id": change_id,
        "changed_at": changed_at,
        "change_type": change_type,
        **payload,
    }


def invoice(invoice_id, po_id="A", **overrides) -> dict:
    defaults = {
        "vendor_id": "V1",
        "invoice_date": "2025-01-21",
        "due_date": "2025-02-20",
        "billed_qty": 10,
        "billed_price_inr": 100,
    }
    return {"invoice_id": invoice_id, "po_id": po_id, **defaults, **overrides}


def file_lines(*texts: str | None, first_id: int = 1) -> list[dict]:
    return [
        {"line_id": line_id, "file_name": "site.csv", "line_text": text}
        for line_id, text in enumerate(texts, first_id)
    ]
