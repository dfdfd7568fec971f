"""The ledger: the seven procurement tables that reports and extracts are built on."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from siteledger.operators import derive
from siteledger.operators.order_totals import (
    GRAIN_COLUMNS,
    roll_up_totals,
    aggregate_orders,
)
from siteledger.operators.relational import lookup
from siteledger.policy import DEFAULT_POLICY, Policy
from siteledger.sources.schemas import STORE_SCHEMAS
from siteledger.sources.scratch import materialize
from siteledger.sources.store_folder import DoubleBufferedStore
from siteledger.sources.tables import TableFolder, read_inputs

LEDGER_INPUTS = (
    "raw_orders",
    "raw_quotes",
    "stock_counts",
    "projects",
    "vendor_master",
    "vendor_ratings",
    "material_categories",
    "price_benchmarks",
)

RECEIPT_ID_PREFIX = "INV"


class Ledger:
    """Exposes the seven tables, read from attributes of ``tables``, and six derived views.

    Reports should use the narrowest view they need. This makes no difference for stored tables,
    but lets a ``DerivedLedger`` skip computing unused columns.
    """

    def __init__(
        self, tables: TableFolder | Ledger, policy: Policy = DEFAULT_POLICY
    ) -> None:
        self.spark: SparkSession = tables.spark
        self.tables = tables
        self.policy = policy

    @cached_property
    def projects(self) -> DataFrame:
        return self.tables.projects

    @cached_property
    def material_categories(self) -> DataFrame:
        return self.tables.material_categories

    @cached_property
    def vendors(self) -> DataFrame:
        return self.tables.vendors

    @cached_property
    def purchase_orders(self) -> DataFrame:
        return self.tables.purchase_orders

    @cached_property
    def vendor_quotations(self) -> DataFrame:
        return self.tables.vendor_quotations

    @cached_property
    def inventory(self) -> DataFrame:
        return self.tables.inventory

    @cached_property
    def vendor_scorecards(self) -> DataFrame:
        return self.tables.vendor_scorecards

    @cached_property
    def orders(self) -> DataFrame:
        """Purchase orders without the ``unit`` column."""
        return self.purchase_orders.drop("unit")

    @cached_property
    def quotes(self) -> DataFrame:
        """Deduplicated quotations as submitted, without compliance, saving or selection columns."""
        return self.vendor_quotations.drop(
            "gst_compliant", "saving_vs_avg_pct", "selected"
        )

    @cached_property
    def vendor_quotes(self) -> DataFrame:
        """Quotations from registered vendors, enriched with ``vendor_name`` and ``vendor_city``."""
        vendors = self.vendors.selectExpr(
            "vendor_id", "name AS vendor_name", "city AS vendor_city"
        )
        return lookup(self.vendor_quotations, vendors, "vendor_id")

    @cached_property
    def stock(self) -> DataFrame:
        """Inventory without ``unit`` or ``inv_id``. Generating ``inv_id`` needs a global sort."""
        return self.inventory.drop("inv_id", "unit")

    @cached_property
    def receipts(self) -> DataFrame:
        """Goods receipts as delivered, without the stock count columns."""
        return self.stock.select(
            "po_id", "cat_id", "project_id", "grn_date", "received_qty"
        )

    @cached_property
    def vendor_business(self) -> DataFrame:
        """Scorecards with ``po_count``, ``on_time_pos`` and ``spend_inr`` (null if no orders)."""
        totals = derive.aggregate_vendor_orders(self.orders)
        return self.vendor_scorecards.join(totals, "vendor_id", "left")

    def arranged_orders(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply a join or sort to ``orders``, then add any remaining derived columns."""
        return transform(self.orders)

    def arranged_inventory(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Like ``arranged_orders``, for inventory. ``transform`` must add ``unit`` if missing."""
        return transform(self.inventory)

    def order_totals(self, *keys: str) -> DataFrame:
        """Return order counts and sums, overall or by any of ``order_totals.GRAIN_COLUMNS``."""
        return aggregate_orders(self.orders, keys)

    def opened_now(self) -> Ledger:
        """Return this ledger with a consistent snapshot of the input files for all its queries."""
        return self

    def for_reports(self) -> Ledger:
        """Return a ledger optimized for running multiple reports."""
        return SharedTotalsLedger(self)

    def for_extracts(self) -> Ledger:
        """Return a ledger optimized for extracts, which read all columns and some rows twice."""
        return self


class DerivedLedger(Ledger):
    """A ledger computed lazily from the raw fact tables and master data in ``tables``."""

    @cached_property
    def vendors(self) -> DataFrame:
        return self.tables.vendor_master

    @cached_property
    def orders(self) -> DataFrame:
        return self._delivered_and_valued(self.tables.raw_orders)

    @cached_property
    def purchase_orders(self) -> DataFrame:
        orders = derive.with_unit(self.orders, self.material_categories)
        return orders.select(*STORE_SCHEMAS["purchase_orders"])

    @cached_property
    def quotes(self) -> DataFrame:
        return derive.deduplicate_quotes(self.tables.raw_quotes)

    @cached_property
    def vendor_quotations(self) -> DataFrame:
        return self._screened_quotes("left").select(*STORE_SCHEMAS["vendor_quotations"])

    @cached_property
    def vendor_quotes(self) -> DataFrame:
        return self._screened_quotes("inner")

    @cached_property
    def receipts(self) -> DataFrame:
        return derive.derive_goods_receipts(self.tables.raw_orders, self.policy)

    @cached_property
    def stock(self) -> DataFrame:
        return self._counted(self.receipts)

    @cached_property
    def inventory(self) -> DataFrame:
        """The only table that triggers a job on first access: assigning IDs sorts the receipts."""
        receipts_with_ids = derive.assign_ids(
            self.receipts, "inv_id", ["po_id"], RECEIPT_ID_PREFIX
        )
        stock = derive.with_unit(
            self._counted(receipts_with_ids), self.material_categories
        )
        return stock.select(*STORE_SCHEMAS["inventory"])

    @cached_property
    def vendor_business(self) -> DataFrame:
        ratings = derive.join_vendor_ratings(self.vendors, self.tables.vendor_ratings)
        scores = derive.with_vendor_delivery_stats(
            ratings, derive.aggregate_vendor_orders(self.orders)
        )
        return derive.with_vendor_tier(
            derive.with_composite_score(scores, self.policy), self.policy
        )

    @cached_property
    def vendor_scorecards(self) -> DataFrame:
        return self.vendor_business.select(*STORE_SCHEMAS["vendor_scorecards"])

    def arranged_orders(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return self._delivered_and_valued(transform(self.tables.raw_orders))

    def arranged_inventory(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        pruned = self.inventory.drop(
            "unit", "balance_qty", "accuracy_flag", "replenish_alert"
        )
        return derive.days_of_cover(
            derive.with_stock_position(transform(pruned)), self.policy
        )

    def opened_now(self) -> Ledger:
        self.tables.open_now(LEDGER_INPUTS)
        return self

    def for_reports(self) -> Ledger:
        return MaterializedLedger(self, whole_rows=False)

    def for_extracts(self) -> Ledger:
        return MaterializedLedger(self, whole_rows=True)

    def _delivered_and_valued(self, raw_orders: DataFrame) -> DataFrame:
        return derive.with_po_value(derive.with_po_delivery(raw_orders, self.policy))

    def _screened_quotes(self, vendor_join_type: str) -> DataFrame:
        benchmarks = self.tables.price_benchmarks
        quotes = derive.with_quote_compliance(
            self.quotes, self.vendors, vendor_join_type
        )
        quotes = derive.with_benchmark_saving(quotes, benchmarks)
        return derive.flag_selected_quotes(quotes, benchmarks, self.policy)

    def _counted(self, receipts: DataFrame) -> DataFrame:
        reconciled = derive.reconcile_stock(receipts, self.tables.stock_counts)
        return derive.days_of_cover(reconciled, self.policy)


class SharedTotalsLedger(Ledger):
    """A ledger wrapper that computes all order totals from a single scan of the orders.

    Shared results are materialized to scratch storage on first use, so reports can be built from
    multiple threads.
    """

    def __init__(self, ledger: Ledger) -> None:
        super().__init__(ledger, ledger.policy)
        self._pinned: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}

    @cached_property
    def orders(self) -> DataFrame:
        return self.tables.orders

    def arranged_orders(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return self.tables.arranged_orders(transform)

    def order_totals(self, *keys: str) -> DataFrame:
        return roll_up_totals(
            self._pin("totals", lambda: self.tables.order_totals(*GRAIN_COLUMNS)), keys
        )

    def _pin(self, name: str, build_view: Callable[[], DataFrame]) -> DataFrame:
        with self._locks.setdefault(name, Lock()):
            if name not in self._pinned:
                self._pinned[name] = materialize(build_view())
            return self._pinned[name]


class MaterializedLedger(SharedTotalsLedger):
    """A derived ledger wrapper that materializes views needing a shuffle, so each runs only once.

    If ``whole_rows`` is false, it skips columns only extracts use: payment terms and receipt IDs.
    """

    def __init__(self, ledger: Ledger, whole_rows: bool) -> None:
        super().__init__(ledger)
        self.whole_rows = whole_rows

    @cached_property
    def vendor_quotations(self) -> DataFrame:
        unused_columns = [] if self.whole_rows else ["payment_terms"]
        return self._pin(
            "quotations", lambda: self.tables.vendor_quotations.drop(*unused_columns)
        )

    @cached_property
    def inventory(self) -> DataFrame:
        return self._pin("inventory", lambda: self.tables.inventory)

    @cached_property
    def stock(self) -> DataFrame:
        return (
            super().stock
            if self.whole_rows
            else self._pin("stock", lambda: self.tables.stock)
        )

    @cached_property
    def vendor_business(self) -> DataFrame:
        return self._pin("business", lambda: self.tables.vendor_business)

    @cached_property
    def vendor_scorecards(self) -> DataFrame:
        return self.vendor_business.select(*STORE_SCHEMAS["vendor_scorecards"])


def derive_ledger(
    spark: SparkSession, input_dir: str, policy: Policy = DEFAULT_POLICY
) -> DerivedLedger:
    """Build a ledger from a directory of raw Parquet inputs, reading only those a report needs."""
    return DerivedLedger(read_inputs(spark, input_dir), policy)


def load_tables(
    spark: SparkSession, store_dir: str, policy: Policy = DEFAULT_POLICY
) -> Ledger:
    """Load a ledger from a complete store, using the store's as-of date."""
    tables, as_of = DoubleBufferedStore(spark, store_dir).published()
    return Ledger(tables, replace(policy, as_of=as_of))


def open_ledger(
    spark: SparkSession, path: str, policy: Policy = DEFAULT_POLICY
) -> Ledger:
    """Open a ledger from a directory containing either a store or raw inputs."""
    loader = load_tables if DoubleBufferedStore(spark, path).exists() else derive_ledger
    return loader(spark, path, policy)
