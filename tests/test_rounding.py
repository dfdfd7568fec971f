from __future__ import annotations

import math
import random
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest

from siteledger.functions.rounding import (
    to_lakhs,
    money_ratio,
    percent,
    rate_as_percent,
    rounded_ratio,
    round_double,
)


def evaluate(spark, expression, **columns):
    return [
        row[0]
        for row in spark.createDataFrame(pa.table(columns)).select(expression).collect()
    ]


def round_half_away_from_zero(value: Fraction, places: int) -> Fraction:
    magnitude = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(magnitude if value >= 0 else -magnitude, 10**places)


@pytest.mark.parametrize("places", [0, 1, 2, 3])
def test_round_double_matches_python_round(spark, places):
    rng = random.Random(places)
    midpoints = [(number + 0.5) / 10**places for number in range(-1200, 1200)]
    values = [
        *midpoints,
        *(
            math.nextafter(midpoint, rng.choice([-math.inf, math.inf]))
            for midpoint in midpoints
        ),
        *(rng.uniform(-1, 1) * 10 ** rng.randint(-5, 12) for _ in range(2000)),
    ]
    expected = [round(value, places) for value in values]
    assert evaluate(spark, round_double("x", places), x=values) == expected


def test_round_double_preserves_nulls_and_normalizes_negative_zero(spark):
    assert str(evaluate(spark, round_double("x", 2), x=[None, -0.001])) == "[None, 0.0]"


@pytest.mark.parametrize("places", [1, 2])
def test_rounded_ratio_rounds_half_away_from_zero(spark, places):
    pairs = [
        (num, denom)
        for num in range(-60, 61)
        for denom in (-200, -8, 3, 4, 7, 20, 40, 200)
    ]
    numerators, denominators = zip(*pairs, strict=True)
    expected = [
        float(round_half_away_from_zero(Fraction(*pair), places)) for pair in pairs
    ]
    assert (
        evaluate(spark, rounded_ratio("a", "b", places), a=numerators, b=denominators)
        == expected
    )


def test_percent_is_null_for_zero_or_null_denominator(spark):
    assert evaluate(spark, percent("a", "b"), a=[1, 44, 1, 1], b=[16, 49, 0, None]) == [
        6.3,
        89.8,
        None,
        None,
    ]


def test_money_ratio_is_exact_beyond_bigint_range_and_just_below_midpoint(spark):
    pairs = [
        ("123456789012345678901234567.89", 7),
        ("49999999999.99", 10**13),
        ("-0.05", 2),
    ]
    amounts = pa.array([Decimal(amount) for amount, _ in pairs], pa.decimal128(38, 2))
    ratios = evaluate(
        spark, money_ratio("a", "b"), a=amounts, b=[denom for _, denom in pairs]
    )
    assert ratios == [
        round_half_away_from_zero(Fraction(amount) / denom, 2)
        for amount, denom in pairs
    ]


def test_to_lakhs_converts_and_rounds_amounts(spark):
    amounts = [
        Decimal(text) for text in ("63487057.56", "500.00", "499.99", "-14500.00")
    ]
    assert evaluate(spark, to_lakhs("a"), a=amounts) == [634.87, 0.01, 0.0, -0.15]


def test_rate_as_percent_rounds_decimal_representation(spark):
    assert evaluate(spark, rate_as_percent("a"), a=[0.667, 0.5005, 0.29]) == [
        66.7,
        50.1,
        29.0,
    ]
