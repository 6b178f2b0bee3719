"""Risk-profile reports from per-patient parts equal the same reports over the formed profile."""

from __future__ import annotations

import pytest

from screenlake.jobs.layers import Layers
from screenlake.plans import reports, risk_parts
from tests.compare import spark_rows


@pytest.fixture(params=["small", "odd"])
def layers(request, spark, small, odd):
    return Layers(spark, {"small": small, "odd": odd}[request.param])


@pytest.mark.parametrize("name", ["recall_status_by_patient", "recall_counts", "risk_segmentation", "cancer_likelihood_distribution"])
def test_parts_equal_profile(layers, name):
    direct = getattr(reports, name)(layers.gold_risk_profile)
    parts = getattr(risk_parts, name)(layers.silver_risk_factors, layers.silver_risk_scores)
    assert parts.columns == direct.columns
    assert spark_rows(parts) == spark_rows(direct)


def test_hot_patient_does_not_multiply(spark):
    # Made-up rows: one patient with 300 factor rows and 300 score rows.
    factors = spark.createDataFrame([(1,)] * 300 + [(2,), (None,)], "id int")
    scores = spark.createDataFrame(
        [(1, 0.5, 10, "High", "Low")] * 300, "id int, max_cancer_probability double, total_risk_score int, "
        "cancer_risk_group string, risk_group string",
    )
    counts = {r.recall_status: r.patient_count for r in risk_parts.recall_counts(factors, scores).collect()}
    assert counts == {"Urgent": 1, "Unknown": 1}
    segments = {(r[0], r[1]): r[2] for r in risk_parts.risk_segmentation(factors, scores).collect()}
    assert segments == {("High", "Low"): 1, (None, None): 1}
