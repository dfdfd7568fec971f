"""Test sketches, sampling and outlier removal against exact results computed in Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from siteledger import derive_ledger
from siteledger.operators import projects, queries
from tests.building import benchmark, category, master_data, quote
from tests.comparing import assert_same_rows, collect_by_key, fetch_rows

INPUT_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]


@pytest.fixture(params=INPUT_FIXTURES)
def input_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quartiles_are_quoted_prices_within_rank_tolerance(
    shuffling_spark, input_dir
):
    groups = fetch_rows(
        input_dir,
        """SELECT cat_id, coalesce(strftime(quoted_at, '%Y-%m'), 'all'), list(quoted_price_inr)
           FROM (SELECT DISTINCT * FROM raw_quotes WHERE quoted_price_inr IS NOT NULL)
           SEMI JOIN vendor_master USING (vendor_id) SEMI JOIN material_categories USING (cat_id)
           GROUP BY cat_id, ROLLUP (strftime(quoted_at, '%Y-%m'))""",
    )
    expected = {(cat_id, period): prices for cat_id, period, prices in groups}
    rows = queries.approx_price_quartiles(shuffling_spark, input_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for row in rows:
        prices, size = expected[row[:2]], row.quote_count
        assert (size, row.min_price, row.max_price) == (
            len(prices),
            min(prices),
            max(prices),
        )
        assert list(row[3:]) == sorted(row[3:])
        for quantile, estimate in zip((0.25, 0.5, 0.75), row[4:7], strict=True):
            assert estimate in prices
            assert sum(price < estimate for price in prices) <= (quantile + 0.01) * size
            assert (
                sum(price <= estimate for price in prices) >= (quantile - 0.01) * size
            )


@pytest.mark.parametrize("price", ["99999999999999.99", "9999999999999999.99", "-0.01"])
def test_quartiles_of_single_extreme_price_are_exact(spark, inputs_of, price):
    input_path = inputs_of(**master_data(), raw_quotes=[quote("Q", price)])
    rows = queries.approx_price_quartiles(spark, input_path).collect()
    assert {value for row in rows for value in row[3:]} == {Decimal(price)}


def test_approx_active_vendors_are_within_tolerance(spark, input_dir):
    exact_rows = fetch_rows(
        input_dir,
        """SELECT cat_id, period, count(*), count(DISTINCT vendor_id), count(DISTINCT project_id)
           FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'),
                                   'all']) AS period
                 FROM raw_orders SEMI JOIN material_categories USING (cat_id)
                 WHERE order_date IS NOT NULL)
           GROUP BY ALL""",
    )
    rows = queries.approx_active_vendors(spark, input_dir).collect()
    for estimated, exact in zip(sorted(rows), sorted(exact_rows), strict=True):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.05)


def test_audit_sample_is_five_percent_stratified_by_project(shuffling_spark, input_dir):
    receipts = fetch_rows(
        input_dir,
        """SELECT po_id, project_id, cat_id, actual_date, quantity
           FROM raw_orders SEMI JOIN projects USING (project_id)
           WHERE actual_date <= DATE '2025-04-30'""",
    )
    stratum_sizes = Counter(receipt[1] for receipt in receipts)
    sample_sizes = {
        project_id: math.ceil(size / 20) for project_id, size in stratum_sizes.items()
    }
    sample = queries.stock_audit_sample(shuffling_spark, input_dir).collect()

    assert len({row[:5] for row in sample} & set(receipts)) == len(sample)
    assert Counter(row.project_id for row in sample) == sample_sizes
    for row in sample:
        size = stratum_sizes[row.project_id]
        assert (row.project_receipts, row.weight) == (
            size,
            size / sample_sizes[row.project_id],
        )

    observed = Counter(f"{row.grn_date:%Y-%m}" for row in sample)
    expected = defaultdict(float)
    for _, project_id, _, delivery_date, _ in receipts:
        expected[f"{delivery_date:%Y-%m}"] += (
            sample_sizes[project_id] / stratum_sizes[project_id]
        )
    for month, mean in expected.items():
        assert abs(observed[month] - mean) <= 5 * math.sqrt(mean) + 2


def test_audit_sample_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    def sample_ids(ledger, seed):
        return {
            row.po_id
            for row in projects.stock_audit_sample(ledger, seed=seed).collect()
        }

    ledger = derive_ledger(spark, awkward_dir)
    repartitioned = derive_ledger(spark, awkward_dir)
    repartitioned.tables.raw_orders = repartitioned.tables.raw_orders.repartition(5)
    assert (
        sample_ids(ledger, 1) == sample_ids(repartitioned, 1) != sample_ids(ledger, 2)
    )


def compute_clipped_benchmarks(input_dir):
    groups = fetch_rows(
        input_dir,
        """SELECT cat_id, low, high, list(quoted_price_inr)
           FROM (SELECT DISTINCT * FROM raw_quotes WHERE quoted_price_inr > 0)
           SEMI JOIN material_categories USING (cat_id) LEFT JOIN price_benchmarks USING (cat_id)
           GROUP BY ALL""",
    )
    for cat_id, low, high, prices in groups:
        retained, rounds = prices, 0
        while True:
            mean = sum(map(Fraction, retained)) / len(retained)
            variance = sum((Fraction(price) - mean) ** 2 for price in retained) / len(
                retained
            )
            inliers = [
                price
                for price in retained
                if (Fraction(price) - mean) ** 2 <= 9 * variance
            ]
            if inliers == retained:
                break
            retained, rounds = inliers, rounds + 1
        out_of_range = (
            None if None in (low, high) else sum(not low <= p <= high for p in retained)
        )
        counts = (rounds, len(retained), len(prices) - len(retained))
        yield cat_id, *counts, min(retained), max(retained), float(mean), out_of_range


def test_robust_benchmarks_match_reference_sigma_clipping(spark, input_dir):
    result = queries.robust_price_benchmarks(spark, input_dir)
    assert_same_rows(result.collect(), compute_clipped_benchmarks(input_dir))


def test_sigma_clipping_runs_to_convergence_and_keeps_boundary_price(spark, inputs_of):
    prices = {
        "cascade": [100, 101] * 20 + [10**power for power in range(3, 16)],
        "on the limit": [100] * 9 + [200],
        "single": ["9999999999999999.99"],
    }
    input_path = inputs_of(
        material_categories=[category(name) for name in prices],
        price_benchmarks=[benchmark("on the limit"), benchmark("single", low=None)],
        raw_quotes=[
            quote(f"{name} {i}", price, cat_id=name)
            for name, category_prices in prices.items()
            for i, price in enumerate(category_prices)
        ],
    )
    result = queries.robust_price_benchmarks(spark, input_path)
    assert_same_rows(result.collect(), compute_clipped_benchmarks(input_path))
    assert collect_by_key(result, "cat_id", "rounds") == {
        "cascade": 13,
        "on the limit": 0,
        "single": 0,
    }
