"""Drift of coded columns and the recall backtest against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from screenlake.jobs import batch
from screenlake.jobs.layers import Layers
from screenlake.plans import drift, reports
from screenlake.sources.feed_tables import read_feed_table


def expected_drift(spark, folder, feed, columns):
    files, arrived = defaultdict(list), {}
    for r in read_feed_table(spark, folder, feed).collect():
        files[r.landing_file].append(r)
        times = [t for t in (arrived.get(r.landing_file), r.arrived_at) if t is not None]
        arrived[r.landing_file] = min(times, default=None)
    for column in columns:
        before = Counter()
        for file in sorted(files, key=lambda f: (arrived[f] is not None, arrived[f] or dt.datetime.min, f is not None, f or "")):
            here, total = Counter(r[column] for r in files[file]), before.total()
            if not total:
                yield (feed, file, column), (None, None, None)
            else:
                new = sorted(v for v in here if v is not None and v not in before)
                shift = sum(abs(Fraction(here[v], here.total()) - Fraction(before[v], total)) for v in here | before) / 2
                yield (feed, file, column), (new, sum(here[v] for v in new), float(shift))
            before += here


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_drift_equals_shares_of_all_values(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = dict(pair for feed, columns in drift.CODED_COLUMNS.items() for pair in expected_drift(spark, folder, feed, columns))
    found = {tuple(r[:3]): tuple(r[3:]) for r in batch.feed_drift(spark, folder).collect()}
    assert found.keys() == expected.keys()
    for key, (new, rows, shift) in expected.items():
        assert found[key][:2] == (new, rows), key
        assert found[key][2] == (None if shift is None else pytest.approx(shift, abs=6e-7)), key


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_backtest_counts_patients_once(spark, request, folder):
    folder = request.getfixturevalue(folder)
    cutoff = dt.datetime(2025, 2, 1)
    days = defaultdict(set)
    for r in Layers(spark, folder).silver_detections.where("detection_date IS NOT NULL").select("patient_id", "detection_date").collect():
        days[r.patient_id].add(r.detection_date)
    # With a cutoff after every arrival the status is that of all rows.
    late = dt.datetime(2100, 1, 1)
    everyone = Counter(r.recall_status for r in Layers(spark, folder).recall_status_by_patient.collect() if not days[r.patient_id])
    assert {r.recall_status: r.patients for r in batch.recall_backtest(spark, folder, late).collect()} == dict(everyone)
    status = Layers(spark, folder).recall_status_by_patient
    counts = defaultdict(lambda: [0, 0])
    for r in status.collect():
        if not any(d < cutoff.date() for d in days[r.patient_id]):
            counts[r.recall_status][0] += 1
            counts[r.recall_status][1] += bool(days[r.patient_id])
    found = reports.recall_backtest(status, Layers(spark, folder).silver_detections, cutoff.date()).collect()
    assert {r.recall_status: [r.patients, r.detected_later] for r in found} == dict(counts)
    assert all(r.detection_rate_percent == pytest.approx(100 * r.detected_later / r.patients, abs=0.0051) for r in found)


def test_backtest_ignores_what_arrived_later(spark, small, tmp_path):
    cutoff = dt.datetime(2025, 2, 1)
    for feed in ("patient_cancer_risk", "patient_risk_scores", "patient_cancer_detection"):
        rows = read_feed_table(spark, small, feed)
        early = rows if feed == "patient_cancer_detection" else rows.where(F.col("arrived_at") < F.lit(cutoff).cast("timestamp_ntz"))
        early.write.parquet(f"{tmp_path}/{feed}.parquet")
    assert sorted(batch.recall_backtest(spark, str(tmp_path), cutoff).collect()) == sorted(batch.recall_backtest(spark, small, cutoff).collect())
