"""Enrich DataFrames with dimension attributes. Rows with a null or unknown id are dropped.

Rows are always joined and grouped by id, so projects, vendors and categories with the same name
remain distinct. Keyword arguments select and alias columns:
``with_project(df, ledger, site="name")``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from siteledger.ledger import Ledger
from siteledger.operators.relational import lookup


def with_category(df: DataFrame, ledger: Ledger, **columns: str) -> DataFrame:
    return _join_dimension(df, ledger.material_categories, "cat_id", columns)


def with_project(df: DataFrame, ledger: Ledger, **columns: str) -> DataFrame:
    return _join_dimension(df, ledger.projects, "project_id", columns)


def with_vendor(df: DataFrame, ledger: Ledger, **columns: str) -> DataFrame:
    return _join_dimension(df, ledger.vendors, "vendor_id", columns)


def _join_dimension(
    df: DataFrame, dimension: DataFrame, join_key: str, columns: dict[str, str]
) -> DataFrame:
    select_exprs = [f"{source} AS {alias}" for alias, source in columns.items()]
    return lookup(df, dimension.selectExpr(join_key, *select_exprs), join_key)
