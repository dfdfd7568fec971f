"""Vendor entity resolution: group the vendor records that belong to the same company."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.functions.columns import sum_or_zero
from siteledger.ledger import Ledger
from siteledger.operators.derive import aggregate_vendor_orders
from siteledger.operators.graphs import connected_components
from siteledger.operators.relational import salted_lookup

# Matches a usable tax id after lower-casing. Placeholders such as "APPLIED FOR" don't match.
TAX_ID_PATTERN = r"\A[a-z0-9]{15}\z"


def vendor_identity_groups(ledger: Ledger) -> DataFrame:
    """Return each vendor's identity group, with the group's size and total spend.

    Vendors match on tax id or on name and city, and matches are transitive. The group id is the
    group's minimum vendor id. To avoid pairwise edges, vendors that share a match key are each
    linked only to the minimum vendor id for that key.
    """
    tax_id, name, city = map(_normalize_text, ("gstin", "name", "city"))
    match_keys = F.array(
        F.when(tax_id.rlike(TAX_ID_PATTERN), F.array(tax_id)),
        F.when((name != "") & (city != ""), F.array(name, city)),
    )
    vendor_keys = ledger.vendors.select(
        "vendor_id", F.explode(match_keys).alias("trait")
    ).dropna()
    shared_keys = (
        vendor_keys.groupBy("trait")
        .agg(F.min("vendor_id").alias("low"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    matches = salted_lookup(vendor_keys, shared_keys, "trait", spread_by="vendor_id")
    edges = matches.selectExpr("vendor_id AS high", "low")
    components = connected_components(edges.filter("high > low")).toDF(
        "vendor_id", "group_id"
    )

    group_members = (
        ledger.vendors.select("vendor_id")
        .join(components, "vendor_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "vendor_id"))
    )
    group_totals = (
        group_members.join(aggregate_vendor_orders(ledger.orders), "vendor_id", "left")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("group_size"),
            sum_or_zero("spend_inr").alias("group_spend_inr"),
        )
    )
    return salted_lookup(
        group_members, group_totals, "group_id", spread_by="vendor_id"
    ).select("vendor_id", "group_id", "group_size", "group_spend_inr")


def _normalize_text(column: str) -> Column:
    return F.regexp_replace(F.trim(F.lower(column)), " +", " ")
