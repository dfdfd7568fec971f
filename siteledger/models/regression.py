"""A generalised linear model with target encoding for high-cardinality categorical features.

A coefficient for every vendor and project would not fit in one machine's memory. Each id is instead
encoded as its smoothed label mean, joined from a lookup table, and MLlib fits one coefficient per
feature. Training rows use out-of-fold encodings to prevent target leakage.
"""

from __future__ import annotations

import logging
from typing import Any, NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.concurrency import map_concurrently
from siteledger.functions.columns import sum_or_zero
from siteledger.operators.relational import lookup
from siteledger.sources.files import write_json
from siteledger.sources.scratch import materialize
from siteledger.sources.tables import (
    literal_table,
    observe_metrics,
    read_table,
    write_table,
)

logger = logging.getLogger(__name__)

BINARY, CONTINUOUS = "binomial", "gaussian"

N_FOLDS = 5


class ModelSpec(NamedTuple):
    """A model's columns and settings. Null numeric features and unseen levels are encoded as 0."""

    key: str
    label: str
    family: str
    numbers: tuple[str, ...]
    factors: tuple[str, ...]
    # Row count at which a level's own mean and the global mean are weighted equally.
    shrinkage: float


def train_model(examples: DataFrame, spec: ModelSpec, model_dir: str) -> None:
    """Fit a model to the labelled examples and save it to ``model_dir``."""
    labelled, observation = observe_metrics(
        examples.dropna(subset=[spec.label]).select(
            F.pmod(F.hash(spec.key), N_FOLDS).alias("fold"),
            F.col(spec.label).cast("double").alias("label"),
            *spec.numbers,
            *spec.factors,
        ),
        rows=F.count("*"),
        total=sum_or_zero("label"),
    )
    labelled = materialize(labelled)
    # Two pseudo-observations keep the fit defined when the data is empty or the label is constant.
    prior_labels = (0.0, 1.0) if spec.family == BINARY else (-0.001, 0.001)
    mean = (observation.get["total"] + sum(prior_labels)) / (
        observation.get["rows"] + len(prior_labels)
    )
    encoding_expr = _target_encoding(spec, mean)

    def save_encodings(factor: str) -> None:
        encodings = labelled.dropna(subset=[factor]).groupBy(factor).agg(encoding_expr)
        write_table(encodings, _effects_path(model_dir, factor))

    map_concurrently(examples.sparkSession, save_encodings, spec.factors)

    n_features = len(spec.numbers) + len(spec.factors)
    prior_rows = literal_table(
        examples.sparkSession,
        [(label, [0.0] * n_features) for label in prior_labels],
        {"label": "double", "features": "array<double>"},
    )
    encoded = _encode_features(labelled, spec, model_dir, "effects[fold]").select(
        "label", "features"
    )
    training = (
        encoded.union(prior_rows).withColumn("features", _feature_vector()).persist()
    )
    try:
        estimator = GeneralizedLinearRegression(
            family=spec.family, regParam=1e-6, tol=1e-2
        )
        model = estimator.fit(training)
    finally:
        training.unpersist()
    model.write().overwrite().save(f"{model_dir}/coefficients")


def predict(df: DataFrame, spec: ModelSpec, model_dir: str) -> DataFrame:
    """Add the saved model's ``prediction`` to every row."""
    model = GeneralizedLinearRegressionModel.load(f"{model_dir}/coefficients")
    encoded = _encode_features(df, spec, model_dir, f"effects[{N_FOLDS}]")
    return model.transform(encoded.withColumn("features", _feature_vector())).drop(
        "features"
    )


def area_under_roc(scores: DataFrame, label_col: str, score_col: str) -> float | None:
    """Return the ROC AUC over the labelled rows, or None if either class is missing."""
    labelled = scores.dropna(subset=[label_col])
    if labelled.select(label_col).distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col
    ).evaluate(labelled)


def report_metrics(
    spark: SparkSession, output_dir: str, metrics: dict[str, Any]
) -> None:
    """Log a model's held-out figures and keep them in ``metrics.json`` beside its results."""
    logger.info("held-out figures for %s: %s", output_dir, metrics)
    write_json(spark, f"{output_dir}/metrics.json", metrics)


def _effects_path(model_dir: str, factor: str) -> str:
    return f"{model_dir}/effects/{factor}"


def _target_encoding(spec: ModelSpec, global_mean: float) -> Column:
    """Build an aggregate expression for a level's smoothed offset from the global mean.

    The result is an array with one out-of-fold offset per fold, followed by the offset computed
    from all rows. Offsets are in log odds for a binary label.
    """

    def link(value: Column) -> Column:
        return F.log(value / (1 - value)) if spec.family == BINARY else value

    def out_of_fold_effect(fold: int) -> Column:
        label = F.when(F.col("fold") != fold, F.col("label"))
        smoothed_sum = sum_or_zero(label) + spec.shrinkage * global_mean
        return link(smoothed_sum / (F.count(label) + spec.shrinkage)) - link(
            F.lit(global_mean)
        )

    return F.array(*map(out_of_fold_effect, range(N_FOLDS + 1))).alias("effects")


def _encode_features(
    df: DataFrame, spec: ModelSpec, model_dir: str, effect_expr: str
) -> DataFrame:
    """Add a ``features`` array: numeric features, then target-encoded categorical features."""
    encoded, dtypes = df, dict(df.dtypes)
    for factor in spec.factors:
        schema = {factor: dtypes[factor], "effects": "array<double>"}
        encodings = read_table(
            df.sparkSession, _effects_path(model_dir, factor), schema
        )
        encoded = lookup(encoded, encodings, factor, how="left").selectExpr(
            "* EXCEPT (effects)", f"{effect_expr} AS {factor}_effect"
        )
    feature_cols = [*spec.numbers, *(f"{factor}_effect" for factor in spec.factors)]
    features_sql = ", ".join(
        f"coalesce(CAST({column} AS double), 0)" for column in feature_cols
    )
    return encoded.selectExpr(*df.columns, f"array({features_sql}) AS features")


def _feature_vector() -> Column:
    return array_to_vector(F.col("features"))
