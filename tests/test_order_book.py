"""Test loading site files and merging changes into the stored order table."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal

from siteledger import read_inputs
from siteledger.plans.order_book import OrderBook, load_order_files, merge_order_changes
from siteledger.sources.schemas import ORDER_COLUMNS
from tests.building import change, file_lines, order
from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    collect_by_key,
)


def line(po_id, **fields):
    values = order(po_id, **fields)
    return ",".join(str(values[name]) for name in ORDER_COLUMNS)


def test_each_line_gets_first_matching_outcome(spark, inputs_of):
    # The errors in these lines are synthetic.
    outcomes = {
        line("A"): "loaded",
        line("A", quantity=11): "duplicate",
        line("known"): "duplicate",
        line("a"): "loaded",
        line("B", quantity="ten"): "bad_value",
        line(
            "B", quantity="-007", unit_price_inr="-0.5", order_date="2024-02-29"
        ): "loaded",
        line(
            "C", quantity=2**31 - 1, promised_lead_days=-(2**31), amended='""'
        ): "loaded",
        line("D", three_way_match='"' + 'a ""long"", ' * 20_000 + '"'): "loaded",
        line(""): "no_key",
        line('""'): "no_key",
        line("", quantity="x"): "bad_value",
        line("X", quantity=2**31): "bad_value",
        line("X", quantity="+5"): "bad_value",
        line("X", quantity="5 "): "bad_value",
        line("X", quantity="५"): "bad_value",
        line("X", amended="1\n"): "bad_value",
        line("X", unit_price_inr="1.234"): "bad_value",
        line("X", unit_price_inr=".5"): "bad_value",
        line("X", unit_price_inr="1" * 17): "bad_value",
        line("X", unit_price_inr='"1,24,500.00"'): "bad_value",
        line("X", order_date="2025-02-29"): "bad_value",
        line("X", order_date="2025-1-5"): "bad_value",
        line("X", actual_date="20-01-2025"): "bad_value",
        line("X", three_way_match='"Pass'): "malformed",
        line("X", three_way_match='Pa"ss"'): "malformed",
        line("X", three_way_match='"Pass" '): "malformed",
        line("X", quantity="x") + ",": "malformed",
        "X,P1": "malformed",
        " ": "malformed",
    }
    lines = file_lines(*outcomes, None, "", ",".join(ORDER_COLUMNS))
    loaded = load_order_files(
        spark, inputs_of(raw_orders=[order("known")], order_file_lines=lines)
    )
    assert collect_by_key(loaded, "line_id", "outcome") == dict(
        enumerate(outcomes.values(), 1)
    )


def test_parsing_fuzzed_lines_matches_reference_sql(spark, inputs_of):
    # Simulate corruption by replacing a few fields with fragments of CSV syntax.
    rng = random.Random(0)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        "-",
        ".",
        "0",
        "7",
        "0" * 40,
        " ",
        "\n",
        "é",
        "2025-01-31",
    ]

    def fuzz_field():
        return rng.choice(["{}", '"{}"']).format(
            "".join(rng.sample(tokens, rng.randint(0, 3)))
        )

    def fuzz_line(number):
        fields = {
            name: fuzz_field()
            for name in rng.sample(list(ORDER_COLUMNS), rng.randint(1, 2))
        }
        return line(**{"po_id": f"PO{number}", **fields})

    input_dir = inputs_of(order_file_lines=file_lines(*map(fuzz_line, range(5000))))
    assert_matches_reference_sql(
        load_order_files(spark, input_dir), "load_order_files", input_dir
    )


def test_fields_are_typed_and_unquoted_but_not_trimmed(spark, inputs_of):
    text = ' A ,"",,"C,""1""",2025-01-10,"10",,-3,7.5,two\r\nlines,1'
    (row,) = load_order_files(
        spark, inputs_of(order_file_lines=file_lines(text))
    ).collect()
    dates = (date(2025, 1, 10), 10, None)
    assert row[3:] == (
        " A ",
        None,
        None,
        'C,"1"',
        *dates,
        -3,
        Decimal("7.50"),
        "two\r\nlines",
        1,
    )


def test_load_is_idempotent_and_appends_later_files(spark, inputs_of, tmp_path):
    first = inputs_of(
        raw_orders=[order("known")], order_file_lines=file_lines(line("A"), "cut")
    )
    later = inputs_of(
        order_file_lines=file_lines(line("A", quantity=99), line("B"), first_id=3)
    )

    def load(input_dir):
        return collect_by_key(
            load_order_files(spark, input_dir, str(tmp_path)), "line_id", "outcome"
        )

    assert load(first) == load(first) == {1: "loaded", 2: "malformed"}
    assert load(later) == {3: "duplicate", 4: "loaded"}
    book = OrderBook(str(tmp_path), read_inputs(spark, first))
    assert collect_by_key(book.orders(), "po_id", "quantity") == {
        "known": 10,
        "A": 10,
        "B": 10,
    }
    assert collect_by_key(
        book.quarantine.read(), "line_id", "file_name", "line_text", "outcome"
    ) == {
        2: ("site.csv", "cut", "malformed"),
        3: ("site.csv", line("A", quantity=99), "duplicate"),
    }


def test_merge_ignores_stale_changes_in_later_feed(spark, inputs_of, tmp_path):
    def merge(*changes):
        input_dir = inputs_of(
            raw_orders=[order(name) for name in "ABCD"], order_changes=list(changes)
        )
        merged = merge_order_changes(spark, input_dir, str(tmp_path))
        return collect_by_key(merged, "po_id", "quantity", "last_change_id")

    feed = (
        change(1, "A", quantity=1),
        change(2, "B", "delete"),
        change(3, "C", "delete"),
    )
    assert merge(*feed) == merge(*feed) == {"A": (1, 1), "D": (10, None)}
    assert merge(
        change(4, "A", changed_at="2025-05-11", quantity=4),
        change(5, "B", changed_at="2025-05-11", quantity=5),
        change(6, "C", quantity=6),
        change(7, "new", quantity=None),
    ) == {"A": (1, 1), "C": (6, 6), "D": (10, None), "new": (None, 7)}


def test_reused_order_book_matches_rebuild_after_raw_orders_change(
    spark, inputs_of, tmp_path
):
    feeds = {
        "order_file_lines": file_lines(
            line("filed"), line("amended"), line("only filed")
        ),
        "order_changes": [
            change(1, "amended", quantity=1),
            change(2, "cancelled", "delete"),
        ],
    }
    po_ids = ("A", "B", "filed", "amended", "cancelled")
    before = inputs_of(raw_orders=[order("A")], **feeds)
    after = inputs_of(
        raw_orders=[order(po_id, quantity=7) for po_id in po_ids], **feeds
    )

    def ingest(input_dir, book_name):
        jobs = (load_order_files, merge_order_changes)
        return [
            job(spark, input_dir, f"{tmp_path}/{book_name}").collect() for job in jobs
        ]

    ingest(before, "reused")
    (outcomes, merged), (fresh_outcomes, fresh) = ingest(after, "reused"), ingest(
        after, "fresh"
    )
    assert [row.outcome for row in sorted(outcomes)] == [
        "duplicate",
        "duplicate",
        "loaded",
    ]
    assert_same_rows(outcomes, fresh_outcomes)
    assert_same_rows(merged, fresh)
