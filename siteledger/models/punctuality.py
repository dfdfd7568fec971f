"""Adjusted on-time rates that separate vendor performance from project site difficulty.

An order's outcome (100 if on time, otherwise 0) is modelled by ridge regression as the global mean
plus a vendor effect plus a project effect. The effects may not fit in one machine's memory, so they
are kept in tables. Given the project effects, each vendor effect is a regularized mean.
Substituting that leaves a linear system in the project effects, solved by conjugate gradients.

The vendor-project pairs are partitioned once by vendor and once by project, so each iteration
shuffles only the effects and each task's partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.columns import safe_divide
from siteledger.ledger import Ledger, open_ledger
from siteledger.operators.labels import with_project, with_vendor
from siteledger.operators.resident import CachedFactTable
from siteledger.sources.scratch import drop_materialized, materialize
from siteledger.sources.tables import observe_metrics


def adjusted_on_time_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return raw and counterparty-adjusted on-time rates for each vendor and project."""
    return adjust_on_time_rates(open_ledger(spark, input_dir))


def adjust_on_time_rates(
    ledger: Ledger, penalty: float = 10.0, tolerance: float = 1e-6
) -> DataFrame:
    """Fit the model. Every adjusted rate is within ``tolerance`` points of the exact solution."""
    pairs = ledger.orders.groupBy("vendor_id", "project_id").agg(
        F.count("*").alias("orders"), (F.sum("on_time") * 100).alias("outcome")
    )
    pairs, observation = observe_metrics(
        with_project(with_vendor(pairs, ledger), ledger),
        mean=F.zeroifnull(safe_divide(F.sum("outcome"), F.sum("orders"))),
    )
    materialized = materialize(pairs)
    mean = observation.get["mean"]
    pairs = materialized.withColumn(
        "surplus", F.col("outcome") - F.col("orders") * mean
    )
    with (
        CachedFactTable(pairs, "project_id", spread_by="vendor_id") as by_project,
        CachedFactTable(
            materialized.drop("outcome"), "vendor_id", spread_by="project_id"
        ) as by_vendor,
    ):
        effects = _solve_project_effects(by_project, by_vendor, penalty, tolerance)
        rates = materialize(
            _compute_adjusted_rates(by_project.lookup(effects), mean, penalty)
        )
    drop_materialized(materialized)
    return rates


def _compute_adjusted_rates(
    fitted_pairs: DataFrame, mean: float, penalty: float
) -> DataFrame:
    """Compute rates per vendor and per project from pairs joined to their project ``effect``."""
    residual = F.col("surplus") - F.col("orders") * F.col("effect")

    def aggregate_rates(entity_type: str, effect: Column) -> DataFrame:
        entity_id = F.col(f"{entity_type}_id").alias("entity_id")
        return fitted_pairs.groupBy(F.lit(entity_type).alias("kind"), entity_id).agg(
            F.sum("orders").alias("po_count"),
            safe_divide(F.sum("outcome"), F.sum("orders")).alias("raw_on_time_pct"),
            (effect + mean).alias("adjusted_on_time_pct"),
        )

    vendor_rates = aggregate_rates("vendor", _regularized_mean(residual, penalty))
    return vendor_rates.union(aggregate_rates("project", F.max("effect")))


def _regularized_mean(value: Column, penalty: float) -> Column:
    return F.sum(value) / (F.sum("orders") + penalty)


def _absorbed_by_vendor_effects(
    by_vendor: CachedFactTable, pairs: DataFrame, value: Column, penalty: float
) -> DataFrame:
    """Sum, per project, the part of each pair's ``value`` that is explained by vendor effects."""
    vendor_effects = pairs.groupBy("vendor_id").agg(
        _regularized_mean(value, penalty).alias("share")
    )
    return (
        by_vendor.lookup(vendor_effects)
        .groupBy("project_id")
        .agg(F.sum(F.col("orders") * F.col("share")).alias("absorbed"))
    )


def _solve_project_effects(
    by_project: CachedFactTable,
    by_vendor: CachedFactTable,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Solve for the project effects by conjugate gradients, preconditioned by project weight.

    Each iteration writes one row per project and collects its dot products as observed metrics on
    that write. The system is diagonally dominant by a margin of at least ``penalty``, so the error
    in any effect is bounded by the largest absolute residual divided by ``penalty``.
    """
    state = (
        by_project.rows.groupBy("project_id")
        .agg(
            (F.sum("orders") + penalty).alias("weight"),
            F.sum("surplus").alias("surplus"),
        )
        .join(
            _absorbed_by_vendor_effects(
                by_vendor, by_project.rows, F.col("surplus"), penalty
            ),
            "project_id",
        )
        .selectExpr(
            "project_id", "weight", "0D AS effect", "surplus - absorbed AS residual"
        )
    )
    checkpoint = materialize(state)
    state = checkpoint.withColumn("direction", F.expr("residual / weight"))
    metric_exprs = {
        "largest_residual": F.expr("coalesce(max(abs(residual)), 0)"),
        "residual_norm": F.expr("sum(residual * residual / weight)"),
        "curvature": F.expr("sum(direction * response)"),
        "overlap": F.expr("sum(residual * response / weight)"),
        "response_norm": F.expr("sum(response * response / weight)"),
    }
    while True:
        pairs = by_project.lookup(state.select("project_id", "direction"))
        absorbed = _absorbed_by_vendor_effects(
            by_vendor, pairs, F.expr("orders * direction"), penalty
        )
        state_with_response = state.join(absorbed, "project_id").selectExpr(
            *state.columns, "weight * direction - absorbed AS response"
        )
        state_with_response, observation = observe_metrics(
            state_with_response, **metric_exprs
        )
        state = materialize(state_with_response)
        metrics = observation.get
        drop_materialized(checkpoint)
        checkpoint = state
        if metrics["largest_residual"] <= tolerance * penalty:
            return state.select("project_id", "effect")

        norm = metrics["residual_norm"]
        alpha = norm / metrics["curvature"]
        next_norm = (
            norm - 2 * alpha * metrics["overlap"] + alpha**2 * metrics["response_norm"]
        )
        residual = F.col("residual") - alpha * F.col("response")
        state = state.withColumns(
            {
                "effect": F.col("effect") + alpha * F.col("direction"),
                "residual": residual,
                "direction": residual / F.col("weight")
                + next_norm / norm * F.col("direction"),
            }
        ).drop("response")
