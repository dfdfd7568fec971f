"""Order outcome models: late delivery, lead time and three-way match failure.

Each job trains on outcomes known before ``cutoff``, saves its model, scores later orders with the
saved model, and reports holdout metrics for the orders whose outcome is now known.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions import rules
from siteledger.functions.columns import clamp, to_flag, is_set, safe_divide
from siteledger.models.regression import (
    BINARY,
    CONTINUOUS,
    ModelSpec,
    area_under_roc,
    predict,
    report_metrics,
    train_model,
)
from siteledger.operators.derive import with_po_delivery, with_po_value
from siteledger.operators.relational import lookup
from siteledger.policy import REPORTING_DATE, TRAINING_CUTOFF
from siteledger.sources.scratch import new_scratch_path
from siteledger.sources.tables import (
    TableFolder,
    observe_metrics,
    read_inputs,
    write_table,
)

# Features available at the time an order is placed.
_NUMERIC_FEATURES = ("lead_slack", "log_value", "log_quantity", "uncertified")
_CATEGORICAL_FEATURES = ("vendor_id", "project_id", "cat_id", "state", "order_month")

LATENESS_SPEC = ModelSpec(
    "po_id", "late", BINARY, _NUMERIC_FEATURES, _CATEGORICAL_FEATURES, shrinkage=15
)
DELAY_SPEC = ModelSpec(
    "po_id", "delay", CONTINUOUS, _NUMERIC_FEATURES, _CATEGORICAL_FEATURES, shrinkage=15
)
MATCH_FAILURE_SPEC = ModelSpec(
    "po_id",
    "failed",
    BINARY,
    (
        "delivered_late",
        "was_amended",
        "uncertified",
        "log_value",
        "premium",
        "above_target",
    ),
    ("vendor_id", "cat_id"),
    shrinkage=40,
)


def late_delivery_risk(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Predict the probability, at order time, that an order will miss its promised date."""
    model_dir = model_dir or new_scratch_path(spark, "late-delivery-model")
    inputs = read_inputs(spark, input_dir)
    order_date = F.col("order_date")
    promised_date = F.col("promised_date")
    orders = _with_site_features(_build_order_features(inputs), inputs).withColumn(
        "late", F.when(promised_date <= as_of, 1 - F.col("on_time"))
    )
    train_model(
        orders.filter((order_date < cutoff) & (promised_date < cutoff)),
        LATENESS_SPEC,
        model_dir,
    )
    return _score_risk(orders.filter(order_date >= cutoff), LATENESS_SPEC, model_dir)


def lead_time_prediction(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    max_learned_delay_days: int = 90,
) -> DataFrame:
    """Predict each new order's lead time as the promised lead time plus the expected delay.

    Training labels are clipped to +/- ``max_learned_delay_days`` so that one mistyped year does
    not outweigh thousands of ordinary delays.
    """
    model_dir = model_dir or new_scratch_path(spark, "lead-time-model")
    inputs = read_inputs(spark, input_dir)
    promised_days = F.col("promised_lead_days")
    actual_days = F.col("actual_lead_days")
    delay = actual_days.cast("double") - promised_days
    orders = (
        _with_site_features(_build_order_features(inputs), inputs)
        .filter(promised_days.isNotNull())
        .withColumn(
            "actual_lead_days", F.when(rules.lead_days() >= 0, rules.lead_days())
        )
        .withColumn(
            "delay", clamp(delay, -max_learned_delay_days, max_learned_delay_days)
        )
    )
    train_model(orders.filter(F.col("actual_date") < cutoff), DELAY_SPEC, model_dir)

    predicted_days = F.greatest(promised_days + F.col("prediction"), F.lit(0.0))
    predictions = predict(
        orders.filter(F.col("order_date") >= cutoff), DELAY_SPEC, model_dir
    ).select(
        "po_id", promised_days, actual_days, predicted_days.alias("predicted_lead_days")
    )

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(
            F.avg(F.pow(F.col(prediction_col).cast("double") - actual_days, 2))
        )

    predictions, observation = observe_metrics(
        predictions,
        model_rmse_days=rmse("predicted_lead_days"),
        promise_rmse_days=rmse("promised_lead_days"),
    )
    saved_scores = write_table(predictions, f"{model_dir}/scores")
    report_metrics(spark, model_dir, observation.get)
    return saved_scores


def match_failure_risk(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict each delivered order's three-way match failure probability to guide manual review."""
    model_dir = model_dir or new_scratch_path(spark, "match-failure-model")
    inputs = read_inputs(spark, input_dir)
    benchmarks = inputs.price_benchmarks.select("cat_id", "selected_price")
    premium = safe_divide("unit_price_inr", "selected_price") - 1
    match_status = F.col("three_way_match")
    delivery_date = F.col("actual_date")
    orders = lookup(
        _build_order_features(inputs), benchmarks, "cat_id", how="left"
    ).withColumns(
        {
            "failed": F.when(match_status == rules.FAIL, 1).when(
                match_status == rules.PASS, 0
            ),
            "delivered_late": to_flag(rules.delay_days() > 0),
            "was_amended": to_flag(is_set("amended")),
            "premium": clamp(premium, -0.2, 0.2),
            "above_target": to_flag(premium > 0),
        }
    )
    train_model(orders.filter(delivery_date < cutoff), MATCH_FAILURE_SPEC, model_dir)
    return _score_risk(
        orders.filter(delivery_date >= cutoff), MATCH_FAILURE_SPEC, model_dir
    )


def _build_order_features(inputs: TableFolder) -> DataFrame:
    """Return orders with features for order size, vendor certification and lead time slack."""
    orders = with_po_value(with_po_delivery(inputs.raw_orders))
    certifications = inputs.vendor_master.select("vendor_id", "certified")
    lead_ranges = inputs.material_categories.select("cat_id", "lead_min", "lead_max")
    orders = lookup(orders, certifications, "vendor_id", how="left")
    orders = lookup(orders, lead_ranges, "cat_id", how="left")

    lead_min = F.col("lead_min").cast("double")
    scaled_lead = safe_divide(
        F.col("promised_lead_days") - lead_min, F.col("lead_max") - lead_min
    )
    return orders.withColumns(
        {
            "lead_slack": clamp(scaled_lead - 0.5, -1.5, 1.0),
            "log_value": clamp(
                F.log(safe_divide("total_value_inr", F.lit(100_000))), -4.0, 4.0
            ),
            "log_quantity": F.log(safe_divide("quantity", F.lit(50))),
            "uncertified": to_flag(F.col("certified") != 1),
        }
    )


def _with_site_features(orders: DataFrame, inputs: TableFolder) -> DataFrame:
    """Add the project's state and the order month as location and seasonality features."""
    sites = inputs.projects.select("project_id", "state")
    orders_with_state = lookup(orders, sites, "project_id", how="left")
    return orders_with_state.withColumn("order_month", F.month("order_date"))


def _score_risk(orders: DataFrame, spec: ModelSpec, model_dir: str) -> DataFrame:
    predictions = predict(orders, spec, model_dir)
    scores = predictions.selectExpr("po_id", spec.label, "prediction AS risk")
    saved_scores = write_table(scores, f"{model_dir}/scores")
    metrics = {"area_under_roc": area_under_roc(saved_scores, spec.label, "risk")}
    report_metrics(orders.sparkSession, model_dir, metrics)
    return saved_scores
