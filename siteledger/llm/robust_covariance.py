"""Minimum covariance determinant (MCD) estimation for any number of groups at once, in Spark SQL.

Uses the concentration steps (C-steps) from Rousseeuw and Van Driessen, "A Fast Algorithm for the
Minimum Covariance Determinant Estimator" (1999). Each step refits a group to its nearest points.
These are selected from a distance histogram that stores moment sums per bin, so a step is a single
aggregation over the points and no group is ever sorted or held in one task.

Every covariance matrix is regularized by adding the identity matrix, which makes constant features
safe. Points must therefore be scaled so that a difference of 1 is negligible.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, product
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.functions.columns import clamp
from siteledger.llm.frames import (
    broadcast_if_small,
    materialize_and_count,
    prepare_join_table,
)
from siteledger.operators.relational import lookup
from siteledger.sources.scratch import drop_materialized, materialize
from siteledger.sources.tables import observe_metrics

# Adjacent histogram bins differ by 3% in squared distance.
BINS_PER_LOG_UNIT = 32
# Fraction of a normal population that the final, reweighted estimate is fitted to.
REWEIGHTING_QUANTILE = 0.975


def minimum_covariance_determinant(
    points: DataFrame,
    dims: int,
    support_fraction: float = 0.6,
    tolerance: float = 0.02,
    max_steps: int = 20,
) -> DataFrame:
    """Estimate a robust ``center`` and ``precision`` matrix from the ``n`` points ``x`` of each ``key``.

    The estimate is based on the ``support_fraction`` of a group's points with the smallest covariance
    determinant. The search runs from both the medians and the means and keeps the better result.
    It converges when no group's log determinant changes by more than ``tolerance``.
    """
    row_bytes = 8 * (dims * dims + dims) + 96
    current, n_estimates = materialize_and_count(_initial_estimates(points, dims))
    for _ in range(max_steps):
        estimates = broadcast_if_small(current, n_estimates * row_bytes)
        updated, observation = observe_metrics(
            _concentration_step(
                lookup(points, estimates, "key"), dims, support_fraction
            ),
            change=F.max(F.abs(F.col("earlier") - F.col("log_det"))),
        )
        previous = current
        current = materialize(updated.drop("earlier"))
        drop_materialized(previous)
        if (observation.get["change"] or 0) <= tolerance:
            break

    candidate = F.struct("log_det", "start", "n", "center", "precision")
    best = (
        current.groupBy("key")
        .agg(F.min(candidate).alias("best"))
        .select("key", "best.*")
    )
    # Consistency correction: the central points of a normal population understate covariance by this factor.
    shrinkage = (
        _chi_square_cdf(chi_square_quantile(support_fraction, dims), dims + 2)
        / support_fraction
    )
    is_inlier = squared_mahalanobis_distance(dims) * shrinkage <= chi_square_quantile(
        REWEIGHTING_QUANTILE, dims
    )
    inliers = lookup(points, prepare_join_table(best, row_bytes), "key").filter(
        is_inlier
    )
    reweighted = _fit_from_moments(
        inliers.groupBy("key", "n").agg(*_moment_sums(dims)), dims
    )
    return prepare_join_table(
        reweighted.select("key", "n", "center", "precision"), row_bytes
    )


def squared_mahalanobis_distance(
    dims: int, x: str = "x", estimate_col: str | None = None
) -> Column:
    """Return the squared Mahalanobis distance of ``x``, using top-level columns or an estimate struct."""
    center, precision = (
        f"{estimate_col}.{n}" if estimate_col else n for n in ("center", "precision")
    )
    deltas = [f"({x}[{i}] - {center}[{i}])" for i in range(dims)]
    terms = (
        f"{1 if i == j else 2} * {precision}[{i * dims + j}] * {deltas[i]} * {deltas[j]}"
        for i, j in combinations_with_replacement(range(dims), 2)
    )
    return F.expr(" + ".join(terms))


def chi_square_quantile(probability: float, dims: int) -> float:
    """Approximate a chi-square quantile with the Wilson-Hilferty cube-root transformation."""
    return dims * _wilson_hilferty_distribution(dims).inv_cdf(probability) ** 3


def _chi_square_cdf(value: float, dims: int) -> float:
    return _wilson_hilferty_distribution(dims).cdf((value / dims) ** (1 / 3))


def _wilson_hilferty_distribution(dims: int) -> NormalDist:
    variance = 2 / (9 * dims)
    return NormalDist(1 - variance, variance**0.5)


def _moment_expressions(dims: int) -> dict[str, str]:
    pairs = combinations_with_replacement(range(dims), 2)
    first_moments = {f"sum_{i}": f"x[{i}]" for i in range(dims)}
    return (
        {"mass": "1D"}
        | first_moments
        | {f"sum_{i}_{j}": f"x[{i}] * x[{j}]" for i, j in pairs}
    )


def _moment_sums(dims: int) -> list[Column]:
    return [
        F.expr(f"sum({term}) AS {name}")
        for name, term in _moment_expressions(dims).items()
    ]


def _initial_estimates(points: DataFrame, dims: int) -> DataFrame:
    """Build two initial estimates per group: a classical one and one from medians and quartiles."""
    # Rounding bounds the number of distinct values that an exact percentile has to keep.
    quartiles = [
        f"percentile(rint(x[{i}] * 8) / 8, array(.25, .5, .75))" for i in range(dims)
    ]
    diagonal = [
        f"pow((q[{i}][2] - q[{i}][0]) / 1.349, 2)" if i == j else "0D"
        for i, j in product(range(dims), repeat=2)
    ]
    groups = points.groupBy("key")
    robust = groups.agg(
        F.count("*").alias("n"), F.expr(f"{_array_sql(quartiles)} AS q")
    ).selectExpr(
        "key",
        "n",
        "transform(q, each -> each[1]) AS center",
        f"{_array_sql(diagonal)} AS covariance",
    )
    classical = _fit_from_moments(
        groups.agg(F.count("*").alias("n"), *_moment_sums(dims)), dims
    )
    return (
        _invert_covariance(robust, dims)
        .withColumn("start", F.lit(0))
        .unionByName(classical.withColumn("start", F.lit(1)))
    )


def _concentration_step(
    points: DataFrame, dims: int, support_fraction: float
) -> DataFrame:
    """Refit each estimate to its nearest points, giving the cutoff bin a fractional weight."""
    group_cols = ["key", "start", "n", "earlier"]
    distance_bin = F.floor(
        F.log1p(squared_mahalanobis_distance(dims)) * BINS_PER_LOG_UNIT
    )
    bins = points.withColumnRenamed("log_det", "earlier").groupBy(
        *group_cols, distance_bin.alias("ring")
    )

    distance_window = Window.partitionBy("key", "start").orderBy("ring")
    bin_weight = clamp(
        (F.ceil(F.col("n") * support_fraction) - F.col("nearer")) / F.col("mass"), 0, 1
    )
    moments = (
        bins.agg(*_moment_sums(dims))
        .withColumn("nearer", F.sum("mass").over(distance_window) - F.col("mass"))
        .withColumn("share", bin_weight)
        .groupBy(*group_cols)
        .agg(
            *(
                F.expr(f"sum(share * {name}) AS {name}")
                for name in _moment_expressions(dims)
            )
        )
    )
    return _fit_from_moments(moments, dims)


def _fit_from_moments(moments: DataFrame, dims: int) -> DataFrame:
    means = [f"(sum_{i} / mass)" for i in range(dims)]
    covariances = [
        f"sum_{min(i, j)}_{max(i, j)} / mass - {means[i]} * {means[j]}"
        for i, j in product(range(dims), repeat=2)
    ]
    fitted = moments.selectExpr(
        "*",
        f"{_array_sql(means)} AS center",
        f"{_array_sql(covariances)} AS covariance",
    )
    return _invert_covariance(fitted.drop(*_moment_expressions(dims)), dims)


def _invert_covariance(estimates: DataFrame, dims: int) -> DataFrame:
    """Replace ``covariance`` with ``precision`` and ``log_det`` using Gauss-Jordan elimination."""
    row = f"int(cell div {dims})"
    column = f"cell % {dims}"
    pivot = f"state.m[k * {dims + 1}]"
    elimination_sql = f"""
        aggregate(
            sequence(0, {dims - 1}),
            struct(
                transform(covariance, (v, cell) -> v + int({row} = {column})) AS m, 0D AS log_det
            ),
            (state, k) -> struct(
                transform(state.m, (v, cell) -> CASE
                    WHEN {row} = k AND {column} = k THEN 1 / {pivot}
                    WHEN {row} = k THEN v / {pivot}
                    WHEN {column} = k THEN -v / {pivot}
                    ELSE v - state.m[{row} * {dims} + k] * state.m[k * {dims} + {column}] / {pivot}
                END) AS m,
                state.log_det + ln({pivot}) AS log_det
            )
        )"""
    return (
        estimates.withColumn("eliminated", F.expr(elimination_sql))
        .selectExpr("*", "eliminated.m AS precision", "eliminated.log_det")
        .drop("covariance", "eliminated")
    )


def _array_sql(elements: list[str]) -> str:
    return f"array({', '.join(elements)})"
