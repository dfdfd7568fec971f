"""Test that models beat their baselines on held-out rows, avoid leakage and handle edge cases."""

from __future__ import annotations

import json
import math
from datetime import date, datetime
from statistics import median

import numpy as np
import pytest

from siteledger.models.demand import category_demand_forecast
from siteledger.models.fair_price import fair_quote_price
from siteledger.models.order_outcomes import (
    late_delivery_risk,
    lead_time_prediction,
    match_failure_risk,
)
from siteledger.models.punctuality import adjusted_on_time_rates
from siteledger.models.segments import SCORE_COLUMNS, vendor_segments
from tests.awkward import generate_edge_case_tables
from tests.building import master_data, order, quote, rating, vendor
from tests.comparing import collect_by_key, fetch_rows

CUTOFF = date(2025, 1, 1)


@pytest.fixture(scope="module")
def large_dir(data_dir):
    return str(data_dir / "sf0.1")


def read_metrics(output_dir):
    return json.loads((output_dir / "metrics.json").read_text())


def compute_pairwise_auc(rows):
    positives = np.array([risk for _, label, risk in rows if label == 1])
    negatives = np.sort([risk for _, label, risk in rows if label == 0])
    doubled_ranks = np.searchsorted(negatives, positives) + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


@pytest.mark.parametrize("inputs", ["sample_dir", "large_dir"])
@pytest.mark.parametrize(
    ("job", "dated_by", "least_area"),
    [
        (late_delivery_risk, "order_date", 0.68),
        (match_failure_risk, "actual_date", 0.67),
    ],
)
def test_risk_models_meet_min_auc(
    request, spark, tmp_path, inputs, job, dated_by, least_area
):
    input_dir = request.getfixturevalue(inputs)
    rows = job(spark, input_dir, str(tmp_path)).collect()
    held_out = fetch_rows(
        input_dir, f"SELECT po_id FROM raw_orders WHERE {dated_by} >= '{CUTOFF}'"
    )
    assert sorted(row[:1] for row in rows) == sorted(held_out)
    assert all(0 <= row.risk <= 1 for row in rows)
    auc = compute_pairwise_auc(rows)
    assert auc >= least_area
    assert read_metrics(tmp_path)["area_under_roc"] == pytest.approx(auc, abs=0.002)


@pytest.mark.parametrize(
    ("inputs", "factor"), [("sample_dir", 1.0), ("large_dir", 0.96)]
)
def test_lead_time_model_beats_promised_days_baseline(
    request, spark, tmp_path, inputs, factor
):
    rows = lead_time_prediction(
        spark, request.getfixturevalue(inputs), str(tmp_path)
    ).collect()
    delivered = [row[1:] for row in rows if row.actual_lead_days is not None]
    promised, actual, predicted = np.array(delivered).T
    errors = {
        "model_rmse_days": math.sqrt(np.mean((predicted - actual) ** 2)),
        "promise_rmse_days": math.sqrt(np.mean((promised - actual) ** 2)),
    }
    assert errors["model_rmse_days"] < factor * errors["promise_rmse_days"]
    assert read_metrics(tmp_path) == pytest.approx(errors)


def test_fair_price_model_beats_category_median(spark, sample_dir, tmp_path):
    medians = dict(
        fetch_rows(
            sample_dir,
            f"""SELECT cat_id, median(quoted_price_inr::DOUBLE)
                FROM (SELECT DISTINCT * FROM raw_quotes)
                WHERE quoted_price_inr > 0 AND quoted_at < '{CUTOFF}' GROUP BY ALL""",
        )
    )
    rows = fair_quote_price(spark, sample_dir, str(tmp_path)).collect()
    error = median(
        abs(row.expected_price / float(row.quoted_price_inr) - 1) for row in rows
    )
    baseline = median(
        abs(medians[row.cat_id] / float(row.quoted_price_inr) - 1) for row in rows
    )
    assert error <= 0.8 * baseline
    assert all(
        row.overpriced == (row.quoted_price_inr > 1.25 * row.expected_price)
        for row in rows
    )
    assert read_metrics(tmp_path) == pytest.approx(
        {"model_median_error": error, "baseline_median_error": baseline}, rel=0.02
    )


def test_demand_forecast_beats_flat_baseline(spark, large_dir, tmp_path):
    rows = category_demand_forecast(spark, large_dir, str(tmp_path)).collect()
    monthly = fetch_rows(
        large_dir,
        """SELECT cat_id, strftime(order_date, '%Y-%m'), sum(quantity) FROM raw_orders
           WHERE quantity > 0 AND order_date >= '2024-02-01' GROUP BY ALL""",
    )
    assert len(rows) == 3 * len(fetch_rows(large_dir, "FROM material_categories"))
    for row in rows:
        demand = {
            month: units for cat_id, month, units in monthly if cat_id == row.cat_id
        }
        assert row.actual_qty == demand.get(row.month, 0)
        assert (
            row.baseline_qty
            == sum(demand[month] for month in demand if month < "2025-02") / 12
        )
    errors = {
        "forecast_absolute_error": sum(
            abs(row.forecast_qty - row.actual_qty) for row in rows
        ),
        "baseline_absolute_error": sum(
            abs(row.baseline_qty - row.actual_qty) for row in rows
        ),
    }
    assert errors["forecast_absolute_error"] <= 0.75 * errors["baseline_absolute_error"]
    assert read_metrics(tmp_path) == pytest.approx(errors)


def test_forecast_seasonality_uses_all_prior_years(spark, inputs_of):
    uniform_dates = [
        f"{2021 + month // 12}-{month % 12 + 1:02d}-10" for month in range(1, 49)
    ] * 5
    order_dates = uniform_dates + ["2021-03-10"] * 40
    rows = [order(f"PO{i}", order_date=day) for i, day in enumerate(order_dates)]
    forecast = category_demand_forecast(
        spark, inputs_of(**master_data(), raw_orders=rows)
    )
    by_month = collect_by_key(forecast, "month", "forecast_qty")
    assert (
        by_month["2025-03"]
        > 2 * by_month["2025-02"]
        == pytest.approx(2 * by_month["2025-04"])
    )


def placed_later(row):
    return (row["order_date"] or date.min) >= CUTOFF


ALTERNATE_OUTCOME = {
    "actual_date": "2024-06-01",
    "three_way_match": "Fail",
    "amended": 1,
}


@pytest.mark.parametrize(
    ("job", "estimate", "table", "is_held_out", "altered"),
    [
        (late_delivery_risk, "risk", "raw_orders", placed_later, ALTERNATE_OUTCOME),
        (
            lead_time_prediction,
            "predicted_lead_days",
            "raw_orders",
            placed_later,
            ALTERNATE_OUTCOME,
        ),
        (
            match_failure_risk,
            "risk",
            "raw_orders",
            lambda row: (row["actual_date"] or date.min) >= CUTOFF,
            {"three_way_match": "Fail"},
        ),
        (
            fair_quote_price,
            "expected_price",
            "raw_quotes",
            lambda row: row["quoted_at"] >= datetime(2025, 1, 1)
            and float(row["quoted_price_inr"] or 0) > 0,
            {"quoted_price_inr": 7},
        ),
        (
            category_demand_forecast,
            "forecast_qty",
            "raw_orders",
            lambda row: (row["order_date"] or date.min) >= date(2025, 2, 1),
            {"quantity": 5000},
        ),
    ],
    ids=["late", "lead time", "match", "price", "demand"],
)
def test_held_out_outcomes_do_not_leak(
    spark, awkward_dir, inputs_of, job, estimate, table, is_held_out, altered
):
    def collect_predictions(input_dir):
        result = job(spark, input_dir)
        return [row[estimate] for row in result.orderBy(*result.columns[:2]).collect()]

    tables = generate_edge_case_tables()
    tables[table] = [
        row | altered if is_held_out(row) else row for row in tables[table]
    ]
    original = collect_predictions(awkward_dir)
    assert original and all(0 <= value < math.inf for value in original)
    assert collect_predictions(inputs_of(**tables)) == pytest.approx(original, rel=1e-9)


@pytest.mark.parametrize(
    ("job", "estimate", "neutral"),
    [
        (late_delivery_risk, "risk", 0.5),
        (match_failure_risk, "risk", 0.5),
        (lead_time_prediction, "predicted_lead_days", 10),
        (fair_quote_price, "expected_price", 1),
        (category_demand_forecast, "forecast_qty", 0),
    ],
)
def test_model_without_training_data_predicts_default(
    spark, inputs_of, job, estimate, neutral
):
    orders = [order("A", order_date="2025-02-01", actual_date="2025-02-11")]
    input_dir = inputs_of(**master_data(), raw_orders=orders, raw_quotes=[quote("Q")])
    assert job(spark, input_dir).first()[estimate] == pytest.approx(neutral)


@pytest.mark.parametrize(
    "job",
    [
        late_delivery_risk,
        lead_time_prediction,
        fair_quote_price,
        category_demand_forecast,
        vendor_segments,
        adjusted_on_time_rates,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_segments_are_compact_and_assign_vendors_to_nearest_centroid(
    spark, sample_dir, tmp_path
):
    rows = vendor_segments(spark, sample_dir, str(tmp_path)).collect()
    points = np.array([row[1:5] for row in rows])
    labels = np.array([row.segment for row in rows])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.98
    assert assigned_distances.sum() <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()

    written = collect_by_key(
        spark.read.parquet(str(tmp_path)), "segment", *SCORE_COLUMNS, "vendors"
    )
    for label, centroid in enumerate(centroids):
        assert written[label] == pytest.approx((*centroid, np.sum(labels == label)))


@pytest.mark.parametrize(
    "marks", [[8.0], [1.0, 9.8, 9.9, 10.0], [1.0, 9.7, 9.8, 9.9, 10.0]]
)
def test_few_distinct_points_use_max_possible_segments(spark, inputs_of, marks):
    scores = {f"V{i}": score for i, score in enumerate(marks + marks[-1:] * 50)}
    input_dir = inputs_of(
        vendor_master=[vendor(name) for name in [*scores, "unrated"]],
        vendor_ratings=[
            rating(name, prior_delivery_score=score) for name, score in scores.items()
        ],
    )
    rows = vendor_segments(spark, input_dir).collect()
    assert len(rows) == len(scores)
    assert len({row[1:] for row in rows}) == len(marks)
    assert {row.segment for row in rows} == set(range(min(len(marks), 4)))


@pytest.mark.parametrize("inputs", ["sample_dir", "awkward_dir"])
def test_adjusted_rates_match_closed_form_ridge_regression(request, spark, inputs):
    input_dir = request.getfixturevalue(inputs)
    orders = fetch_rows(
        input_dir,
        """SELECT ('vendor', vendor_id), ('project', project_id),
                  if(actual_date <= order_date + promised_lead_days, 100, 0)
           FROM raw_orders SEMI JOIN vendor_master USING (vendor_id)
           SEMI JOIN projects USING (project_id)""",
    )
    entity_index = {
        entity: i for i, entity in enumerate({e for row in orders for e in row[:2]})
    }
    mean = np.mean([outcome for *_, outcome in orders])
    gram = np.zeros((len(entity_index), len(entity_index)))
    totals = np.zeros(len(entity_index))
    for *entities, outcome in orders:
        indices = [entity_index[entity] for entity in entities]
        gram[np.ix_(indices, indices)] += 1
        totals[indices] += outcome
    counts = gram.diagonal()
    effects = np.linalg.solve(
        gram + 10 * np.eye(len(entity_index)), totals - mean * counts
    )

    rows = adjusted_on_time_rates(spark, input_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(entity_index)
    for row in rows:
        i = entity_index[row[:2]]
        expected = (counts[i], totals[i] / counts[i], mean + effects[i])
        assert row[2:] == pytest.approx(expected, abs=1e-6)
