"""Fair price model for quotes, based on vendor, quality, delivery time and payment terms."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.columns import clamp, to_flag, is_set, safe_divide
from siteledger.models.regression import (
    CONTINUOUS,
    ModelSpec,
    predict,
    report_metrics,
    train_model,
)
from siteledger.operators.derive import deduplicate_quotes
from siteledger.operators.relational import known, lookup
from siteledger.policy import TRAINING_CUTOFF
from siteledger.sources.scratch import new_scratch_path, materialize
from siteledger.sources.tables import TableFolder, read_inputs, write_table

# The label is log(price / category median), so effects are multiplicative.
MARKUP_SPEC = ModelSpec(
    "quote_id",
    "markup",
    CONTINUOUS,
    ("extra_quality", "extra_days", "relative_days", "is_certified", "years_on"),
    ("vendor_id", "cat_id", "terms"),
    shrinkage=2,
)


def fair_quote_price(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    overpriced_above: float = 1.25,
    max_learned_markup: float = 0.35,
    max_expected_markup: float = 1.0,
) -> DataFrame:
    """Train a price model on quotes before ``cutoff`` and flag later quotes that are overpriced.

    Markup is log(price / category median). Training labels are clipped to
    +/- ``max_learned_markup`` to limit the influence of outliers, and predictions are clipped to
    +/- ``max_expected_markup``.
    """
    model_dir = model_dir or new_scratch_path(spark, "fair-price-model")
    inputs = read_inputs(spark, input_dir)
    price = F.col("quoted_price_inr")
    is_training = F.col("quoted_on") < cutoff

    quotes = materialize(_select_priced_quotes(inputs))
    baselines = write_table(
        _compute_category_baselines(quotes, is_training), f"{model_dir}/category_norms"
    )
    extra_days = F.col("delivery_days") - F.col("usual_days")
    features = lookup(quotes, baselines, "cat_id").withColumns(
        {
            "extra_quality": clamp(
                F.col("quality_score") - F.col("usual_quality"), -5.0, 5.0
            ),
            "extra_days": clamp(extra_days, -30.0, 30.0),
            "relative_days": clamp(safe_divide(extra_days, "days_spread"), -4.0, 4.0),
            "years_on": clamp(
                F.datediff("quoted_on", F.lit(cutoff)) / 365, -10.0, 10.0
            ),
        }
    )
    markup = clamp(
        F.log(safe_divide(price, "usual_price")),
        -max_learned_markup,
        max_learned_markup,
    )
    train_model(
        features.filter(is_training).withColumn("markup", markup),
        MARKUP_SPEC,
        model_dir,
    )

    expected_markup = clamp(
        F.col("prediction"), -max_expected_markup, max_expected_markup
    )
    expected_price = F.col("usual_price") * F.exp(expected_markup)
    scores = predict(features.filter(~is_training), MARKUP_SPEC, model_dir).select(
        "quote_id",
        "cat_id",
        price,
        expected_price.alias("expected_price"),
        (price > expected_price * overpriced_above).alias("overpriced"),
        "usual_price",
    )
    saved_scores = write_table(scores, f"{model_dir}/scores")
    errors = saved_scores.agg(
        _median_relative_error("expected_price").alias("model_median_error"),
        _median_relative_error("usual_price").alias("baseline_median_error"),
    )
    report_metrics(spark, model_dir, errors.first().asDict())
    return saved_scores.drop("usual_price")


def _select_priced_quotes(inputs: TableFolder) -> DataFrame:
    # Hash the payment terms because some values are thousands of characters long.
    terms_hash = F.xxhash64(F.lower(F.trim("payment_terms")))
    priced_quotes = inputs.raw_quotes.filter("quoted_price_inr > 0").withColumn(
        "terms", terms_hash
    )
    quotes = known(
        deduplicate_quotes(priced_quotes), inputs.material_categories, "cat_id"
    )
    certifications = inputs.vendor_master.select("vendor_id", "certified")
    return lookup(quotes, certifications, "vendor_id", how="left").select(
        "quote_id",
        "cat_id",
        "vendor_id",
        "quoted_price_inr",
        "delivery_days",
        "quality_score",
        "terms",
        to_flag(is_set("certified")).alias("is_certified"),
        F.to_date("quoted_at").alias("quoted_on"),
    )


def _compute_category_baselines(quotes: DataFrame, is_training: Column) -> DataFrame:
    """Compute price, quality and delivery baselines per category from the training quotes.

    For an unseen category, the price falls back to the geometric mean of the other medians.
    """

    def training_value(name: str) -> Column:
        return F.when(is_training, F.col(name).cast("double"))

    baselines = quotes.groupBy("cat_id").agg(
        F.percentile_approx(training_value("quoted_price_inr"), 0.5).alias(
            "usual_price"
        ),
        F.avg(training_value("quality_score")).alias("usual_quality"),
        F.avg(training_value("delivery_days")).alias("usual_days"),
        F.stddev_pop(training_value("delivery_days")).alias("days_spread"),
    )
    # The input to this unpartitioned window is only one row per category.
    global_price = F.expr("exp(avg(ln(usual_price)) OVER ())")
    return baselines.withColumn(
        "usual_price", F.coalesce("usual_price", global_price, F.lit(1.0))
    )


def _median_relative_error(prediction_col: str) -> Column:
    return F.percentile_approx(
        F.abs(safe_divide(prediction_col, "quoted_price_inr") - 1), 0.5
    )
