"""Skew tests: per-task load must not grow with the corpus, even if one key has a third of all rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from siteledger.llm import frames, robust_covariance, training
from siteledger.sources.scratch import materialize
from tests.comparing import executed_plan


@pytest.fixture
def planner(spark, monkeypatch):
    """Return a session with broadcast joins disabled and skew thresholds lowered to kilobytes."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "50")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "30k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "30k"
    )
    return session


def test_covariance_steps_use_skew_join_when_groups_cannot_be_broadcast(
    planner, monkeypatch
):
    plans = []

    def materialize_and_record_plan(df):
        df.collect()
        plans.append(executed_plan(df))
        return materialize(df)

    for module in (frames, robust_covariance):
        monkeypatch.setattr(module, "materialize", materialize_and_record_plan)
    points_df = planner.range(0, 30_000, 1, 6).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS key",
        "array(5 * sin(id), 5 * cos(id * id)) AS x",
    )
    estimates_df = robust_covariance.minimum_covariance_determinant(
        points_df, dims=2, max_steps=1
    )
    assert estimates_df.filter("key = -1").first().n == 10_000
    assert ["skew=true" in plan for plan in plans if "Join" in plan] == [True, True]


@pytest.mark.parametrize("n_labelled", [5_000, 500_000])
def test_sample_candidate_count_stays_bounded_as_labels_grow(spark, n_labelled):
    labels_df = spark.range(n_labelled).selectExpr(
        "id AS doc_id", "int(id < 30) AS label"
    )
    counts = dict(
        training.select_sample_candidates(labels_df, max_rows=200)
        .groupBy("label")
        .count()
        .collect()
    )
    assert counts[1] == 30
    assert 200 < counts[0] < 600


def test_sample_matches_full_ranking_of_labelled_documents(spark):
    docs_df = spark.range(5_000).selectExpr(
        "id AS doc_id", "'' AS text", "int(id < 30) AS label"
    )
    hashed_rows = docs_df.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
    ).collect()
    ranked_rows = sorted(
        hashed_rows, key=lambda row: row.draw * (30 if row.label else 4_970)
    )
    sample = training.sample_labelled_documents(
        docs_df, docs_df, max_rows=200
    ).collect()
    assert {row.doc_id for row in sample} == {row.doc_id for row in ranked_rows[:200]}
