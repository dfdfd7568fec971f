"""The order book: a persistent order table updated from site files and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.concurrency import run_concurrently
from siteledger.operators.changes import (
    LOADED,
    classify_order_lines,
    build_version_history,
    get_latest_changes,
)
from siteledger.sources.keyed_table import KeyedTable
from siteledger.sources.schemas import INPUT_SCHEMAS, ORDER_COLUMNS
from siteledger.sources.scratch import new_scratch_path, materialize
from siteledger.sources.tables import TableFolder, read_inputs, write_table

BOOK_SCHEMA = {
    **ORDER_COLUMNS,
    "last_change_id": "bigint",
    "last_changed_at": "timestamp_ntz",
    "deleted": "boolean",
    "source_line_id": "bigint",
}
QUARANTINE_SCHEMA = {**INPUT_SCHEMAS["order_file_lines"], "outcome": "string"}


class OrderBook:
    """An order table stored in a directory and synchronized with ``raw_orders`` when opened.

    Each row records the last change applied to it, and deleted orders are kept as tombstones, so
    duplicate or stale changes are ignored no matter how late they arrive.
    """

    def __init__(self, book_dir: str, inputs: TableFolder) -> None:
        spark = inputs.spark
        self.table = KeyedTable(spark, f"{book_dir}/orders", BOOK_SCHEMA, ["po_id"])
        self.quarantine = KeyedTable(
            spark, f"{book_dir}/quarantine", QUARANTINE_SCHEMA, ["line_id"]
        )
        self.source = inputs.state_of("raw_orders")
        raw_orders = _build_initial_versions(inputs.raw_orders, source_line_id="NULL")
        if not self.table.exists():
            self.table.replace(raw_orders, source=self.source)
        elif not self.table.reflects(self.source):
            self.table.upsert(self._out_of_step(raw_orders), source=self.source)

    def _out_of_step(self, raw_orders: DataFrame) -> DataFrame:
        """Return the rows to upsert so that the book matches one initialized from ``raw_orders``.

        Changes take precedence over raw orders, which take precedence over site file lines. An
        order removed from ``raw_orders`` stays in the book until a change deletes it.
        """
        stored = self.table.read().select(
            "po_id", F.struct(*BOOK_SCHEMA).alias("stored")
        )
        amended_row = F.col("stored").withField(
            "source_line_id", F.lit(None).cast("bigint")
        )
        expected_row = F.when(F.col("stored.last_change_id").isNotNull(), amended_row)
        return (
            raw_orders.join(stored, "po_id", "left")
            .withColumn("due", expected_row.otherwise(F.struct(*BOOK_SCHEMA)))
            .filter("due IS DISTINCT FROM stored")
            .select("due.*")
        )

    def orders(self) -> DataFrame:
        return (
            self.table.read()
            .filter("NOT deleted")
            .select(*ORDER_COLUMNS, "last_change_id")
        )

    def pending(self, changes: DataFrame) -> DataFrame:
        """Return the rows that ``changes`` would upsert, each with the stored row as ``before``."""
        latest_changes = get_latest_changes(changes)
        keys = changes.select("po_id").distinct()
        stored = self.table.read(keys_of=keys).select(
            "po_id", F.struct("*").alias("before")
        )
        is_newer = """before.last_change_id IS NULL
            OR (changed_at, change_id) > (before.last_changed_at, before.last_change_id)"""
        return (
            latest_changes.join(stored, "po_id", "left")
            .filter(is_newer)
            .withColumnsRenamed(
                {"change_id": "last_change_id", "changed_at": "last_changed_at"}
            )
            .withColumn("source_line_id", F.col("before.source_line_id"))
        )

    def apply(self, changes: DataFrame) -> None:
        self.table.upsert(self.pending(changes))

    def load(self, lines: DataFrame) -> DataFrame:
        """Insert new orders from site files, quarantine rejected lines, and return the outcomes."""
        outcomes = materialize(classify_order_lines(lines, self.table.read()))
        run_concurrently(
            lines.sparkSession,
            lambda: self.table.upsert(
                _build_initial_versions(outcomes.filter("is_new"), "line_id")
            ),
            lambda: self.quarantine.upsert(outcomes.filter(F.col("outcome") != LOADED)),
        )
        return outcomes


def _build_initial_versions(orders: DataFrame, source_line_id: str) -> DataFrame:
    return orders.selectExpr(
        *ORDER_COLUMNS,
        "CAST(NULL AS bigint) AS last_change_id",
        "CAST(NULL AS timestamp_ntz) AS last_changed_at",
        "false AS deleted",
        f"CAST({source_line_id} AS bigint) AS source_line_id",
    )


def load_order_files(
    spark: SparkSession, input_dir: str, book_dir: str | None = None
) -> DataFrame:
    """Load site offices' order files into the order book, and return the outcome of each line."""
    inputs = read_inputs(spark, input_dir)
    book = OrderBook(book_dir or new_scratch_path(spark, "order-book"), inputs)
    order_exprs = [
        f"if(outcome = '{LOADED}', {name}, NULL) AS {name}" for name in ORDER_COLUMNS
    ]
    return book.load(inputs.order_file_lines).selectExpr(
        "line_id", "file_name", "outcome", *order_exprs
    )


def merge_order_changes(
    spark: SparkSession, input_dir: str, book_dir: str | None = None
) -> DataFrame:
    """Apply the change feed to the order book idempotently, and return the current orders."""
    inputs = read_inputs(spark, input_dir)
    book = OrderBook(book_dir or new_scratch_path(spark, "order-book"), inputs)
    book.apply(inputs.order_changes)
    return book.orders()


def order_version_history(
    spark: SparkSession, input_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Write and return the audit trail of order amendments, overwriting any existing output."""
    inputs = read_inputs(spark, input_dir)
    history = build_version_history(inputs.raw_orders, inputs.order_changes)
    return write_table(history, history_dir or new_scratch_path(spark, "order-history"))
