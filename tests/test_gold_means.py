"""The mean detection probability on hand-written values: one rounding, and any finite size."""

from __future__ import annotations

import pytest

from screenlake.plans.gold import gold_risk_vs_detection


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("texts", "mean"),
    [(["0.4249999"], 0.42), (["0.425"], 0.43), (["1e19"], 1e19), (["1e25", "1e25"], 1e25), (["0.1", None, "n/a", "1.2"], 0.65), ([None], None)],
)
def test_mean_is_rounded_once(spark, ansi, texts, mean):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        factors = spark.createDataFrame([(1, 3)], "id int, risk_factor_count int")
        detections = spark.createDataFrame([(1, t) for t in texts], "patient_id int, cancer_probability string")
        rows = gold_risk_vs_detection(factors, detections).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert [(r.risk_factor_count, r.avg_detection_probability, r.patient_count) for r in rows] == [(3, mean, len(texts))]
