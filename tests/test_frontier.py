"""Test the Pareto frontier of quotes against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from operator import le

import pytest

from siteledger.operators import queries
from tests.building import master_data, quote


def drawbacks(row):
    return row["quoted_price_inr"], row["delivery_days"], -row["quality_score"]


def dominates(left, right):
    return left != right and all(map(le, left, right))


@pytest.mark.parametrize(
    "decimals", [0, 9], ids=["tied marks", "marks that all differ"]
)
def test_frontier_matches_brute_force_when_category_spans_partitions(
    shuffling_spark, inputs_of, decimals
):
    rng = random.Random(decimals)
    delivery_times = [-(2**31), *range(9), 40, 2**31 - 1]

    def make_quote(number):
        """Build a quote whose price rises with quality and speed, so many are non-dominated."""
        score = round(rng.uniform(0, 10), decimals)
        days_index = rng.randrange(len(delivery_times))
        price = 20 + round(score) - days_index + rng.randrange(3)
        days = delivery_times[days_index]
        return quote(f"Q{number}", price, delivery_days=days, quality_score=score)

    quotes = [make_quote(number) for number in range(600)]
    cost_vectors = set(map(drawbacks, quotes))
    non_dominated_ids = [
        row["quote_id"]
        for row in quotes
        if not any(dominates(costs, drawbacks(row)) for costs in cost_vectors)
    ]
    assert 50 < len(non_dominated_ids) < 300
    result = queries.quote_frontier(
        shuffling_spark, inputs_of(**master_data(), raw_quotes=quotes)
    )
    assert sorted(row.quote_id for row in result.collect()) == sorted(non_dominated_ids)
