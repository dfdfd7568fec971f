"""Flag documents whose text statistics are outliers for their language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.functions.columns import safe_divide
from siteledger.llm.frames import join_on_expression, temp_column_name
from siteledger.llm.robust_covariance import (
    chi_square_quantile,
    minimum_covariance_determinant,
    squared_mahalanobis_distance,
)
from siteledger.sources.scratch import materialize


def apply_quality_rules(
    statistics: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    significance: float = 1e-6,
    min_group_rows: int = 60,
) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to the output of ``with_text_statistics``.

    A text fails the base rules, and gets a null distance, if it has fewer than ``min_words`` words
    (including null and empty text) or more than ``max_repeat_percent`` repeated words. The remaining
    texts are used to fit a robust center and covariance per ``lang`` and ``source``. Each is kept
    unless the p-value of its Mahalanobis ``distance``, assuming normality, is below ``significance``.

    A source with fewer than ``min_group_rows`` eligible texts in a language is too small for a
    reliable estimate and falls back to the language-level one. A null language or source forms its
    own group. Duplicate rows are each counted and get identical results, and empty input returns no
    rows. Other columns are preserved unless they share a name with an output column.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    features = _scaled_features()
    dims = len(features)
    features_col, source_fit_col, lang_fit_col, fit_col = (
        temp_column_name() for _ in range(4)
    )
    featurized = statistics.withColumns(
        {
            "base_failed": (F.col("n_words") < max(min_words, 1)) | too_repetitive,
            features_col: F.array(*features),
        }
    )

    group_keys = {
        source_fit_col: _group_key("lang", "source"),
        lang_fit_col: _group_key("lang"),
    }
    eligible = featurized.filter(~F.col("base_failed"))
    points = eligible.select(
        F.explode(F.array(*group_keys.values())).alias("key"),
        F.col(features_col).alias("x"),
    )
    estimates = minimum_covariance_determinant(materialize(points), dims)

    for name, key in group_keys.items():
        group_fits = estimates.select(
            "key", F.struct("n", "center", "precision").alias(name)
        )
        featurized = join_on_expression(featurized, key, group_fits, "left")
    fit = F.when(
        F.col(source_fit_col)["n"] >= min_group_rows, F.col(source_fit_col)
    ).otherwise(F.col(lang_fit_col))
    distance = F.round(
        F.sqrt(
            F.greatest(
                squared_mahalanobis_distance(dims, features_col, fit_col), F.lit(0.0)
            )
        ),
        4,
    )
    max_distance = chi_square_quantile(1 - significance, dims) ** 0.5
    return (
        featurized.withColumn(fit_col, fit)
        .withColumn("distance", F.when(~F.col("base_failed"), distance))
        .withColumn("kept", F.coalesce(F.col("distance") <= max_distance, F.lit(False)))
        .drop(features_col, source_fit_col, lang_fit_col, fit_col)
    )


def _scaled_features() -> list[Column]:
    """Transform the statistics towards normality, scaled so one unit is a negligible difference."""

    def arcsine_sqrt(numerator: str, denominator: str) -> Column:
        return F.asin(F.sqrt(safe_divide(numerator, denominator)))

    return [
        F.log("n_words") / 2,
        F.log(safe_divide("word_chars", "n_words")) / 0.05,
        arcsine_sqrt("n_symbols", "word_chars") / 0.04,
        arcsine_sqrt("n_capitals", "word_chars") / 0.05,
        arcsine_sqrt("n_dup_lines", "n_lines") / 0.2,
        arcsine_sqrt("n_repeat_words", "n_words") / 0.15,
    ]


def _group_key(*columns: str) -> Column:
    """Hash the columns into a fixed-width grouping key.

    The key distinguishes null from empty, and a language from each of its (language, source) pairs.
    """
    return F.xxhash64(
        F.to_json(F.array(*(F.col(name).cast("string") for name in columns)))
    )
