"""Vendor segmentation by clustering on scores, as a complement to the fixed tiers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.concurrency import map_concurrently
from siteledger.ledger import open_ledger
from siteledger.sources.scratch import new_scratch_path, materialize
from siteledger.sources.tables import write_table

SCORE_COLUMNS = ("price_score", "delivery_score", "quality_score", "responsiveness")

# K-means can converge to a poor local optimum, so keep the best of several initializations.
N_INITIALIZATIONS = 3


def vendor_segments(
    spark: SparkSession,
    input_dir: str,
    centres_dir: str | None = None,
    segments: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Assign each fully scored vendor to a segment, and write each segment's centroid and size."""
    scorecards = open_ledger(spark, input_dir).vendor_scorecards
    segmented = segment_vendors(scorecards, segments, seed)
    centroids = segmented.groupBy("segment").agg(
        *(F.avg(score).alias(score) for score in SCORE_COLUMNS),
        F.count("*").alias("vendors"),
    )
    write_table(centroids, centres_dir or new_scratch_path(spark, "segment-centres"))
    return segmented


def segment_vendors(
    scorecards: DataFrame, segments: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster vendors by k-means on their four scores.

    Scores have one decimal place, so vendors share feature vectors. Fitting on the distinct
    points, weighted by vendor count, gives the same centroids at much lower cost.
    """
    scored = materialize(scorecards.select("vendor_id", *SCORE_COLUMNS).dropna())
    points = materialize(scored.groupBy(*SCORE_COLUMNS).count())
    if points.count() <= 1:
        # MLlib needs at least two points to fit.
        return scored.withColumn("segment", F.lit(0))

    features = array_to_vector(F.array(*SCORE_COLUMNS))
    points = points.withColumn("features", features)

    def fit(run: int) -> KMeansModel:
        # One initialization step per segment yields enough initial centroids even with few points.
        kmeans = KMeans(
            k=segments, initSteps=segments, seed=seed + run, maxIter=200, tol=1e-3
        )
        return kmeans.setWeightCol("count").setPredictionCol("segment").fit(points)

    def score_model(model: KMeansModel) -> tuple[int, float]:
        return (
            sum(size > 0 for size in model.summary.clusterSizes),
            -model.summary.trainingCost,
        )

    best_model = max(
        map_concurrently(scored.sparkSession, fit, range(N_INITIALIZATIONS)),
        key=score_model,
    )
    return best_model.transform(scored.withColumn("features", features)).drop(
        "features"
    )
