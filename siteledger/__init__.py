"""Procurement, vendor and inventory analytics on Apache Spark."""

from siteledger.ledger import (
    DerivedLedger,
    Ledger,
    derive_ledger,
    load_tables,
    open_ledger,
)
from siteledger.policy import Policy, Targets, Weights
from siteledger.session import build_session
from siteledger.sources.schemas import STORE_SCHEMAS
from siteledger.sources.tables import TableFolder, read_inputs

__all__ = [
    "STORE_SCHEMAS",
    "DerivedLedger",
    "Ledger",
    "Policy",
    "TableFolder",
    "Targets",
    "Weights",
    "build_session",
    "derive_ledger",
    "load_tables",
    "open_ledger",
    "read_inputs",
]
