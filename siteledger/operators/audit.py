"""Data quality audits of the raw inputs, including key constraints Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.functions import rules
from siteledger.functions.columns import alias_columns, sum_or_zero
from siteledger.operators.relational import known, lookup, union_all
from siteledger.sources.schemas import ORDER_COLUMNS
from siteledger.sources.scratch import materialize
from siteledger.sources.tables import TableFolder, literal_table

# Each table's primary key, followed by two business keys that should also be unique.
AUDITED_KEYS = (
    ("raw_orders", "po_id"),
    ("raw_quotes", "quote_id"),
    ("stock_counts", "count_id"),
    ("projects", "project_id"),
    ("vendor_master", "vendor_id"),
    ("vendor_ratings", "vendor_id"),
    ("material_categories", "cat_id"),
    ("price_benchmarks", "cat_id"),
    ("order_changes", "change_id"),
    ("stock_counts", "po_id"),
    ("vendor_master", "gstin"),
)

# The parent table of each key, and the foreign keys of each child table.
PARENT_TABLES = {
    "project_id": "projects",
    "vendor_id": "vendor_master",
    "cat_id": "material_categories",
    "po_id": "raw_orders",
}
FOREIGN_KEYS = {
    "raw_orders": ("project_id", "vendor_id", "cat_id"),
    "raw_quotes": ("vendor_id", "cat_id"),
    "stock_counts": ("po_id",),
    "vendor_master": ("cat_id",),
    "vendor_ratings": ("vendor_id",),
    "price_benchmarks": ("cat_id",),
}

# Order validation rules, each mapped to the SQL predicate that identifies a violation.
ORDER_RULES = {
    "missing_value": """order_date IS NULL OR promised_lead_days IS NULL
                        OR quantity IS NULL OR unit_price_inr IS NULL""",
    "not_positive": "quantity <= 0 OR unit_price_inr <= 0",
    "delivered_before_order": "actual_date < order_date",
    "lead_out_of_range": "promised_lead_days < lead_min OR promised_lead_days > lead_max",
    "outside_vendor_category": "cat_id != vendor_cat_id",
    "bad_match_label": f"three_way_match NOT IN ('{rules.PASS}', '{rules.FAIL}')",
    "double_entry": "first_po_id IS NOT NULL",
}

KEY_CHECK_COLUMNS = ("table_name", "key_column")
FOREIGN_KEY_CHECK_COLUMNS = ("child_table", "child_column", "parent_table")


def audit_duplicate_keys(inputs: TableFolder) -> DataFrame:
    """Return counts per duplicate key, with all other rows grouped under a null ``repeated_key``.

    All tables share one shuffle, which carries a 64-bit fingerprint instead of the full row.
    """
    keyed = union_all(
        getattr(inputs, table).select(
            F.lit(check_id).alias("audit"),
            F.col(column).cast("string").alias("key"),
            _fingerprint(inputs.schemas[table]).alias("fingerprint"),
        )
        for check_id, (table, column) in enumerate(AUDITED_KEYS)
    )
    key_counts = keyed.groupBy("audit", "key").agg(
        F.count("*").alias("rows"),
        (F.min("fingerprint") != F.max("fingerprint")).alias("differ"),
    )

    key, row_count = F.col("key"), F.col("rows")
    is_duplicate = key.isNotNull() & (row_count > 1)
    counts = {
        "row_count": F.sum(row_count),
        "null_keys": F.sum(F.when(key.isNull(), row_count)),
        "repeated_keys": F.count_if(is_duplicate),
        "surplus_rows": F.sum(F.when(is_duplicate, row_count - 1)),
        "conflicting_keys": F.count_if(is_duplicate & F.col("differ")),
    }
    findings = key_counts.groupBy(
        "audit", F.when(is_duplicate, key).alias("repeated_key")
    ).agg(*alias_columns(counts))
    checks = literal_table(
        inputs.spark,
        [(check_id, *names) for check_id, names in enumerate(AUDITED_KEYS)],
        {"audit": "int", **dict.fromkeys(KEY_CHECK_COLUMNS, "string")},
    )
    report = _with_all_checks(findings, checks, ["audit"])
    return report.select(*KEY_CHECK_COLUMNS, "repeated_key", *counts)


def audit_foreign_keys(inputs: TableFolder) -> DataFrame:
    """Return counts per orphaned foreign key, with all other rows under a null ``orphan_key``.

    Parent and child rows are counted per key in one aggregation to avoid a skewed join on hot keys.
    """

    def select_keys(table: str, column: str) -> DataFrame:
        return getattr(inputs, table).selectExpr(
            f"'{column}' AS child_column", f"{column} AS key", f"'{table}' AS source"
        )

    relationships = [
        (table, column, PARENT_TABLES[column])
        for table, columns in FOREIGN_KEYS.items()
        for column in columns
    ]
    parent_keys = union_all(
        select_keys(table, column) for column, table in PARENT_TABLES.items()
    )
    child_keys = union_all(
        select_keys(table, column) for table, column, _ in relationships
    )
    source_counts = {
        name: F.count_if(F.col("source") == name) for name in ("parent", *FOREIGN_KEYS)
    }
    key_counts = (
        child_keys.unionByName(parent_keys.withColumn("source", F.lit("parent")))
        .groupBy("child_column", "key")
        .agg(*alias_columns(source_counts))
        .unpivot(
            ["child_column", "key", "parent"], list(FOREIGN_KEYS), "child_table", "rows"
        )
        .filter("rows > 0")
    )

    key, row_count = F.col("key"), F.col("rows")
    is_orphan = key.isNotNull() & (F.col("parent") == 0)
    counts = {
        "child_rows": F.sum(row_count),
        "null_rows": F.sum(F.when(key.isNull(), row_count)),
        "orphan_rows": F.sum(F.when(is_orphan, row_count)),
        "orphan_keys": F.count_if(is_orphan),
    }
    check_cols = ["child_table", "child_column"]
    findings = key_counts.groupBy(
        *check_cols, F.when(is_orphan, key).alias("orphan_key")
    ).agg(*alias_columns(counts))
    checks = literal_table(
        inputs.spark, relationships, dict.fromkeys(FOREIGN_KEY_CHECK_COLUMNS, "string")
    )
    return _with_all_checks(findings, checks, check_cols).select(
        *FOREIGN_KEY_CHECK_COLUMNS, "orphan_key", *counts
    )


def summarize_findings(findings: DataFrame, check_cols: tuple[str, ...]) -> DataFrame:
    """Sum the count columns into one row per check."""
    count_cols = [name for name, dtype in findings.dtypes if dtype == "bigint"]
    return findings.groupBy(*check_cols).agg(
        *(sum_or_zero(name).alias(name) for name in count_cols)
    )


def _with_all_checks(
    findings: DataFrame, checks: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join findings to checks and add a placeholder row per check so empty tables still appear."""
    return findings.join(checks, join_keys).unionByName(
        checks, allowMissingColumns=True
    )


def _fingerprint(columns: Iterable[str]) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return F.expr(
        f"xxhash64({', '.join(f'{name} IS NULL, {name}' for name in columns)})"
    )


def flag_order_rule_violations(
    raw_orders: DataFrame, vendors: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add ``broken_rules`` to each order, listing the rule violations that would distort KPIs.

    A comparison with a null, or with an unknown vendor or category, is not a violation.
    """
    vendor_categories = vendors.selectExpr("vendor_id", "cat_id AS vendor_cat_id")
    lead_ranges = categories.select("cat_id", "lead_min", "lead_max")
    orders = raw_orders.join(find_duplicate_orders(raw_orders), "po_id", "left")
    orders = lookup(orders, vendor_categories, "vendor_id", how="left")
    orders = lookup(orders, lead_ranges, "cat_id", how="left")

    rule_exprs = [
        F.expr(f"if({condition}, '{rule}', '')")
        for rule, condition in ORDER_RULES.items()
    ]
    violations = F.array_remove(F.array(*rule_exprs), "")
    return orders.select(*raw_orders.columns, violations.alias("broken_rules"))


def find_duplicate_orders(raw_orders: DataFrame) -> DataFrame:
    """Find orders duplicated under a different id, with the original's id as ``first_po_id``.

    Only fingerprints are shuffled for the full dataset. The few orders with matching fingerprints
    are then compared in full.
    """
    _, *content_cols = ORDER_COLUMNS
    orders = raw_orders.select(
        "po_id",
        F.struct(*content_cols).alias("content"),
        _fingerprint(content_cols).alias("fingerprint"),
    )
    duplicate_fingerprints = materialize(
        orders.groupBy("fingerprint").count().filter("count > 1")
    )
    candidates = known(orders, duplicate_fingerprints, "fingerprint")
    originals = candidates.groupBy("content").agg(F.min("po_id").alias("first_po_id"))
    duplicates = lookup(candidates, originals, "content").filter("po_id > first_po_id")
    return materialize(duplicates.select("po_id", "first_po_id"))
