"""Joins of two tables that grow with the patients never collect one of them on the driver."""

from __future__ import annotations

from screenlake.jobs.layers import Layers
from screenlake.plans import gold


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_detection_means_are_joined_by_shuffling(spark):
    factors = spark.createDataFrame([(1, 3)], "id int, risk_factor_count int")
    detections = spark.createDataFrame([(1, "0.5")], "patient_id int, cancer_probability string")
    found = gold.gold_risk_vs_detection(factors, detections)
    assert "SortMergeJoin" in _plan(found) and "BroadcastExchange" not in _plan(found)


def test_stored_profiles_and_rates_are_joined_by_shuffling(spark, small):
    layers = Layers(spark, small)
    rate = gold.gold_age_group_detection_rate(layers.silver_details, layers.silver_risk_factors, layers.silver_detections)
    for found in (rate, layers.gold_patient_profile, layers.gold_risk_profile):
        assert "SortMergeJoin" in _plan(found) and "BroadcastExchange" not in _plan(found)
