from __future__ import annotations

import random
from itertools import pairwise

from siteledger.operators.graphs import connected_components
from siteledger.operators.identity import vendor_identity_groups
from siteledger.sources.tables import literal_table
from tests.building import order, vendor
from tests.comparing import collect_by_key


def test_connected_components_map_chains_stars_and_cycles_to_min_node(spark):
    chain = range(70)
    star = range(100, 140)
    cycle = range(200, 260)
    shuffled = random.Random(0).sample(cycle, len(cycle))
    edges = [
        *pairwise(chain),
        *((star[-1], leaf) for leaf in star[:-1]),
        *pairwise([*shuffled, shuffled[0]]),
    ]
    edges_df = literal_table(
        spark, [(max(e), min(e)) for e in edges], {"high": "int", "low": "int"}
    )
    assert collect_by_key(connected_components(edges_df), "high", "low") == {
        node: nodes[0] for nodes in (chain, star, cycle) for node in nodes[1:]
    }


def test_vendors_are_linked_by_tax_id_or_by_name_and_city(ledger_of):
    # The tax IDs are synthetic.
    ledger = ledger_of(
        vendor_master=[
            vendor("V1", gstin="11AAAAA1111A1Z1"),
            vendor("V2", gstin=" 11aaaaa1111a1z1", name="ΟΔΟΣ  Works "),
            vendor("V3", name="οδος works"),
            vendor("tab in name", name="οδος\tworks"),
            vendor("other city", name="οδος works", city="Elsewhere"),
            vendor("placeholder 1", gstin="APPLIED FOR", name=" "),
            vendor("placeholder 2", gstin="APPLIED FOR", name=" "),
        ],
        raw_orders=[order("A", vendor_id="V2"), order("B", vendor_id="V3")],
    )
    groups = vendor_identity_groups(ledger)
    unmatched_ids = ("tab in name", "other city", "placeholder 1", "placeholder 2")
    assert collect_by_key(
        groups, "vendor_id", "group_id", "group_size", "group_spend_inr"
    ) == {
        **dict.fromkeys(("V1", "V2", "V3"), ("V1", 3, 2000)),
        **{vendor_id: (vendor_id, 1, 0) for vendor_id in unmatched_ids},
    }
