"""Streams must end in the same state wherever they were stopped and however late rows arrive."""

from __future__ import annotations

from datetime import datetime
from itertools import count as counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from siteledger import read_inputs
from siteledger.sources.keyed_table import KeyedTable
from siteledger.sources.schemas import INPUT_SCHEMAS
from siteledger.streaming.feeds import read_feed, run_feed
from siteledger.streaming.orders import stream_order_book, stream_weekly_order_kpis
from siteledger.streaming.quotes import stream_quote_board
from siteledger.streaming.stock import (
    stream_replenishment_alerts,
    stream_uncounted_receipts,
)
from tests.building import change, count, master_data, order, quote, write_rows
from tests.comparing import assert_matches_reference_sql, collect_by_key


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stream_weekly_order_kpis, "weekly"),
        (stream_quote_board, "board"),
        (stream_replenishment_alerts, "alerts"),
        (stream_uncounted_receipts, "uncounted"),
        (stream_uncounted_receipts, "sightings"),
        (stream_order_book, "vendor_figures"),
        (stream_order_book, "orders"),
    ],
)
def test_a_stop_after_a_write_loses_and_doubles_nothing(
    spark, awkward_dir, tmp_path, monkeypatch, job, table
):
    original, writes = KeyedTable.upsert, counter(1)

    def write_then_stop(self, *args, **kwargs):
        original(self, *args, **kwargs)
        if self.path.endswith(table) and next(writes) == 2:
            raise RuntimeError("stopped")

    monkeypatch.setattr(KeyedTable, "upsert", write_then_stop)
    with pytest.raises(StreamingQueryException, match="stopped"):
        job(spark, awkward_dir, str(tmp_path))
    assert_matches_reference_sql(
        job(spark, awkward_dir, str(tmp_path)), job.__name__, awkward_dir
    )


def test_a_single_file_is_read_in_several_batches_and_must_not_change(
    spark, inputs_of, tmp_path
):
    folder = inputs_of(raw_orders=[order(f"PO{at}") for at in range(8)])
    sizes = []

    def run():
        feed = read_feed(
            read_inputs(spark, folder), "raw_orders", ["po_id"], str(tmp_path)
        )
        run_feed(feed, str(tmp_path), lambda batch, _: sizes.append(batch.count()))

    run()
    run()
    assert sorted(sizes) == [2, 3, 3]
    write_rows(Path(folder, "raw_orders.parquet"), "raw_orders", [order("other")])
    with pytest.raises(ValueError, match="has changed"):
        run()


def test_a_batch_takes_no_more_bytes_than_it_may(spark, tmp_path):
    feed_dir = tmp_path / "raw_orders.parquet"
    sizes = []
    for at in range(12):
        write_rows(feed_dir / f"{at}.parquet", "raw_orders", [order("A")])
    limit = int(2.5 * (feed_dir / "0.parquet").stat().st_size)
    inputs = read_inputs(spark, str(tmp_path))
    work_dir = f"{tmp_path}/work"
    feed = read_feed(inputs, "raw_orders", ["po_id"], work_dir, batch_bytes=limit)
    run_feed(feed, work_dir, lambda batch, _: sizes.append(batch.count()))
    assert sizes == [2] * 6


def test_state_has_the_partitions_asked_for_whatever_the_session_says(
    spark, inputs_of, tmp_path
):
    folder = inputs_of(**master_data(), raw_quotes=[quote("A")])
    stream_quote_board(spark, folder, str(tmp_path), state_partitions=3)
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.fixture
def arrivals(spark, tmp_path):
    """Set up a job with static tables. Each call of the result lands new files and runs the job."""

    def set_up(job, streamed, **static):
        folder, files = tmp_path / "inputs", counter()
        for name in INPUT_SCHEMAS.keys() - streamed:
            write_rows(folder / f"{name}.parquet", name, static.get(name, []))

        def arrive(**rows):
            for name in streamed:
                path = Path(folder, f"{name}.parquet", f"{next(files)}.parquet")
                write_rows(path, name, rows.get(name, []))
            return job(spark, str(folder), str(tmp_path / "work"))

        return arrive

    return set_up


def test_a_late_entry_corrects_its_own_week(arrivals):
    arrive = arrivals(stream_weekly_order_kpis, {"raw_orders"}, **master_data())
    arrive(raw_orders=[order("A")])
    weekly = arrive(
        raw_orders=[order("B", order_date="2025-01-12", entered_at="2025-04-01")]
    )
    (week,) = weekly.collect()
    assert (str(week.week_start), week.pos_raised, week.late_entries) == (
        "2025-01-06",
        2,
        1,
    )


def test_a_copy_of_a_quote_counts_once_however_late_it_comes(arrivals):
    arrive = arrivals(stream_quote_board, {"raw_quotes"}, **master_data())
    arrive(raw_quotes=[quote("B", 95), quote("B", 95)])
    board = arrive(raw_quotes=[quote("B", 95), quote("A", 95), quote("C", 200)])
    assert board.collect() == [("C1", "2025-01", 3, 130.0, 2, "A", 95)]


def test_a_recount_withdraws_an_alert_but_an_older_count_does_not(arrivals):
    orders = [order("A"), order("B")]
    arrive = arrivals(stream_replenishment_alerts, {"stock_counts"}, raw_orders=orders)
    alerts = arrive(stock_counts=[count(1, "A", 10, 9), count(2, "B", 10, 9)])
    assert collect_by_key(alerts, "po_id", "count_id") == {"A": 1, "B": 2}
    alerts = arrive(
        stock_counts=[count(3, "A", 10, 0), count(4, "B", 10, 0, "2025-01-20")]
    )
    assert collect_by_key(alerts, "po_id", "count_id") == {"B": 2}


def test_counts_are_matched_whether_they_arrive_before_or_after_their_order(arrivals):
    arrive = arrivals(stream_uncounted_receipts, {"raw_orders", "stock_counts"})
    early = "2025-01-19 23:59"
    last_moment = "2025-01-27 23:59"
    late = "2025-01-28 00:00"
    arrive(
        raw_orders=[order("count follows"), order("never")],
        stock_counts=[
            count(1, "order follows", counted_at=last_moment),
            count(2, "missed", counted_at=early),
            count(3, "missed", counted_at=late),
        ],
    )
    uncounted = arrive(
        raw_orders=[order("order follows"), order("missed")],
        stock_counts=[count(4, "count follows", None, None)],
    )
    assert collect_by_key(uncounted, "po_id", "first_late_count_at") == {
        "never": None,
        "missed": datetime.fromisoformat(late),
    }


def test_a_late_older_change_does_not_revive_a_deleted_order(arrivals):
    orders = [order("A"), order("B", vendor_id="V2")]
    arrive = arrivals(stream_order_book, {"order_changes"}, raw_orders=orders)
    arrive(order_changes=[change(1, "A", "delete")])
    figures = arrive(
        order_changes=[
            change(2, "A", changed_at="2025-05-11"),
            change(3, "B", vendor_id="V3"),
        ]
    )
    assert collect_by_key(figures, "vendor_id", "total_pos", "spend_inr") == {
        "V3": (1, 1000)
    }


def test_vendor_figures_take_in_orders_that_were_added_to_the_raw_table(arrivals):
    arrive = arrivals(stream_order_book, {"order_changes", "raw_orders"})
    arrive(raw_orders=[order("A")], order_changes=[change(1, "C", quantity=1)])
    figures = arrive(
        raw_orders=[order("B"), order("C")], order_changes=[change(2, "A", "delete")]
    )
    assert collect_by_key(figures, "vendor_id", "total_pos", "spend_inr") == {
        "V1": (2, 1100)
    }
