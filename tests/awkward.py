"""Small synthetic input tables covering the edge cases that the schemas allow.

Values are sampled from short lists, so ties, duplicates and boundary values are common. Nullable
columns are often null, and every fact table has a hot key with about a third of the rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from siteledger.sources.schemas import ORDER_COLUMNS
from tests.building import file_lines

NAMES = [
    "Alpha Works",
    "  alpha   WORKS ",
    "Alpha\tWorks",
    'Unit "B", Süd – Ost',
    "UNIT \\ Depot\\",
    "two\nlines",
    "ends in\r\n",
    "उद्योग 🏭",
    "￮",
    "#1",
    "",
    " ",
]
CATEGORIES = ["C1", "C2", "C3", "c1", ""]
PROJECTS = [*(f"P{number}" for number in range(1, 14)), "", "P1 "]
VENDORS = [*(f"V{number}" for number in range(1, 31)), "", "v1", "V￮", "V🏭"]
PRICES = [
    "0",
    "0.01",
    "-50",
    "100",
    "102",
    "102.01",
    "99.95",
    "250.50",
    "10000",
    "49999.99",
]
TAX_IDS = [
    "",
    "APPLIED FOR",
    "11aaaaa1111a1z1",
    " 11AAAAA1111A1Z1 ",
    "22BBBBB2222B2Z2",
    "22BBBBB",
]
ORDER_DATES = [
    date(2023, 12, 31),
    date(2024, 2, 29),
    date(2024, 10, 1),
    date(2025, 1, 1),
]
ORDER_DATES += [date(2025, 1, 30), date(2025, 3, 31), date(2025, 4, 20)]
MALFORMED_FIELDS = [
    "n/a",
    "+5",
    " 7",
    "1e3",
    "1.234",
    "2147483648",
    "2025-02-30",
    "01-02-2025",
    '"',
    "５",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    gen = _RowGenerator(seed)
    orders = [
        {**gen.order(f"PO{number}"), "entered_at": gen.moment(gen.choice(ORDER_DATES))}
        for number in range(900)
    ]
    orders += [{**gen.hot(orders), "po_id": f"Po{number}"} for number in range(60)]
    po_ids = [order["po_id"] for order in orders[:40]] + [
        f"N{number}" for number in range(40)
    ]
    lines = [
        gen.line(gen.order(gen.hot([*reversed(po_ids), None]))) for _ in range(200)
    ]
    return {
        "material_categories": [
            gen.category(cat_id) for cat_id in [*CATEGORIES, "unused"]
        ],
        "price_benchmarks": [
            gen.benchmark(cat_id) for cat_id in [*CATEGORIES[:-1], "unknown"]
        ],
        "projects": [gen.project(project_id) for project_id in [*PROJECTS, "idle"]],
        "vendor_master": [
            gen.vendor(vendor_id) for vendor_id in [*VENDORS, "idle1", "idle2"]
        ],
        "vendor_ratings": [
            gen.rating(vendor_id) for vendor_id in [*VENDORS[:-2], "idle1", "gone"]
        ],
        "raw_orders": orders,
        "raw_quotes": gen.with_copies(
            [gen.quote(f"Q{number}") for number in range(500)]
        ),
        "stock_counts": gen.with_copies(
            [gen.count(i, gen.hot(orders)) for i in range(1500)]
        ),
        "order_changes": gen.with_copies(
            [gen.change(i, gen.hot(po_ids)) for i in range(150)]
        ),
        "order_file_lines": file_lines(",".join(ORDER_COLUMNS), None, "", *lines),
        "vendor_invoices": gen.with_copies(
            [gen.bill(i, gen.hot(orders)) for i in range(900)]
        ),
    }


class _RowGenerator(random.Random):
    def maybe(self, values):
        return None if self.random() < 0.07 else self.choice(values)

    def hot(self, values):
        return values[0] if self.random() < 0.33 else self.choice(values)

    def link(self, ids):
        return self.maybe([self.hot([*ids, "unknown"])])

    def moment(self, base_date):
        offset = timedelta(
            days=self.choice([-1, 0, 0, 7, 8]), hours=self.choice([0, 0, 23])
        )
        return datetime(base_date.year, base_date.month, base_date.day) + offset

    def with_copies(self, rows):
        rows = rows + [self.hot(rows) for _ in rows]
        self.shuffle(rows)
        return rows

    def category(self, cat_id):
        return {
            "cat_id": cat_id,
            "name": self.maybe(NAMES[:4]),
            "unit": self.maybe(["kg", "piece"]),
            "lead_min": self.maybe([0, 5]),
            "lead_max": self.choice([10, 12, None]),
            "on_time_pct": self.choice([0.83, 0.9, None]),
        }

    def benchmark(self, cat_id):
        high, low = self.choice([(300, 100), (130, 90), (130, 90), (0, 0), (None, 90)])
        return {
            "cat_id": cat_id,
            "high": high,
            "low": low,
            "selected_price": self.maybe([100, 98]),
        }

    def project(self, project_id):
        return {
            "project_id": project_id,
            "name": self.maybe(NAMES),
            "state": self.maybe(["North", "North", "North", "north", ""]),
            "capacity_kw": self.maybe([0, -5, 70]),
        }

    def vendor(self, vendor_id):
        return {
            "vendor_id": vendor_id,
            "name": self.maybe(NAMES),
            "cat_id": self.link(CATEGORIES),
            "city": self.maybe(["Émery", " éMERY", "Ford", ""]),
            "gstin": self.maybe(TAX_IDS),
            "certified": self.maybe([0, 1, 1, 2]),
        }

    def rating(self, vendor_id):
        score_columns = (
            "price_score",
            "quality_score",
            "responsiveness",
            "prior_delivery_score",
        )
        return {
            "vendor_id": vendor_id,
            "prior_on_time_rate": self.maybe([0.8125, 0.9]),
            **{
                column: self.maybe([6.5, 8.0, 9.1, 10.0, 10.0])
                for column in score_columns
            },
        }

    def order(self, po_id):
        order_date = self.choice(ORDER_DATES) + timedelta(
            days=self.choice([0, 0, 7, 15])
        )
        return {
            "po_id": po_id,
            "project_id": self.link(PROJECTS),
            "vendor_id": self.link(VENDORS),
            "cat_id": self.link(CATEGORIES),
            "order_date": self.maybe([order_date]),
            "promised_lead_days": self.maybe([-2, 0, 10, 10, 11, 30]),
            "actual_date": self.maybe(
                [order_date + timedelta(n) for n in (-3, 0, 5, 10, 11, 40)]
            ),
            "quantity": self.maybe([-10, 0, 1, 10, 10, 16, 50, 400]),
            "unit_price_inr": self.maybe(PRICES),
            "three_way_match": self.maybe(
                ["Pass", "Pass", "Fail", "pass ", "", 'Fail, "short"']
            ),
            "amended": self.maybe([0, 0, 1, 2]),
        }

    def quote(self, quote_id):
        typical_prices = [f"{self.uniform(80, 130):.2f}" for _ in range(60)]
        return {
            "quote_id": quote_id,
            "cat_id": self.link(CATEGORIES),
            "vendor_id": self.link(VENDORS),
            "quoted_price_inr": self.maybe(PRICES + PRICES[3:7] * 8 + typical_prices),
            "delivery_days": self.maybe([-1, 0, 3, 4, 5, 9, 17, 400]),
            "payment_terms": self.maybe(NAMES),
            "quality_score": self.maybe([6.1, 6.2, 7.25, 8.3, 9.0]),
            "gst_declared": self.maybe([0, 1, 1, 2]),
            "quoted_at": self.moment(self.choice(ORDER_DATES)),
        }

    def count(self, count_id, order):
        return {
            "count_id": count_id,
            "po_id": self.maybe([order["po_id"]] * 20 + ["unknown", "N1"]),
            "system_qty": self.maybe(
                [order["quantity"], order["quantity"], 14, 62, 88]
            ),
            "issued_qty": self.maybe([-3, 0, 3, 7, 15, 45, 75]),
            "counted_at": self.moment(order["actual_date"] or ORDER_DATES[0]),
        }

    def change(self, change_id, po_id):
        change_type = self.choice(["insert", "update", "update", "delete", "DELETE"])
        payload = (
            {"po_id": po_id}
            if change_type == "delete" and change_id % 2
            else self.order(po_id)
        )
        changed_at = self.moment(self.choice([date(2024, 1, 1), date(2025, 5, 20)]))
        return {
            "change_id": change_id,
            "changed_at": changed_at,
            "change_type": change_type,
            **payload,
        }

    def bill(self, invoice_id, order):
        invoice_date = self.choice(ORDER_DATES) + timedelta(
            days=self.choice([0, 0, 11, 45, 46])
        )
        invoice_no = "".join(self.choices("a1A2é-3", k=self.choice([0, 2, 4, 5, 6])))
        return {
            "invoice_id": invoice_id,
            "po_id": self.maybe([order["po_id"]] * 20 + ["unknown"]),
            "vendor_id": self.maybe([order["vendor_id"]] * 9 + ["V2"]),
            "invoice_no": self.maybe([invoice_no]),
            "invoice_date": self.maybe([invoice_date]),
            "due_date": self.maybe(
                [invoice_date + timedelta(n) for n in (-40, 0, 1, 30)]
            ),
            "billed_qty": self.maybe([order["quantity"]] * 5 + [-10, 10]),
            "billed_price_inr": self.maybe([order["unit_price_inr"]] * 3 + PRICES[3:6]),
            "paid_date": self.maybe(
                [None, *(invoice_date + timedelta(n) for n in (-3, 0, 1, 31, 70))]
            ),
        }

    def line(self, order):
        fields = ["" if value is None else str(value) for value in order.values()]
        if self.random() < 0.4:
            fields = ['"' + field.replace('"', '""') + '"' for field in fields]
        if self.random() < 0.3:
            fields[self.randrange(len(fields))] = self.choice(MALFORMED_FIELDS)
        return ",".join(fields)
