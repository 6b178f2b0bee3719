"""Matched controls keep their promise to every pair, whatever pairing was chosen."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from screenlake.jobs import batch
from screenlake.jobs.layers import Layers
from screenlake.operators.numbering import number_within
from screenlake.plans import matching
from screenlake.sources.feeds import FACTORS


def check_pairs(found, people, cases):
    """``people`` maps ids to (cell without factors, set of factors), ``cases`` types to ids."""
    assert sorted((r.cancer_type, r.case_id) for r in found) == sorted((t, c) for t, ids in cases.items() for c in ids)
    by_type = defaultdict(list)
    for r in found:
        by_type[r.cancer_type].append(r)
    for kind, rows in by_type.items():
        worst = {}
        for r in rows:
            assert (r.age_group, r.gender) == people[r.case_id][0]
            if r.control_id is None:
                assert r.differing_factors is None
                worst[r.case_id] = 99
                continue
            assert r.control_id not in cases[kind] and r.control_id not in worst
            assert people[r.control_id][0] == people[r.case_id][0]
            assert r.differing_factors == len(people[r.case_id][1] ^ people[r.control_id][1])
            worst[r.case_id] = worst[r.control_id] = r.differing_factors
        controls = defaultdict(Counter)
        for i, (cell, factors) in people.items():
            if i not in cases[kind]:
                controls[cell][factors, worst.get(i, 99)] += 1
        for case in cases[kind]:
            cell, factors = people[case]
            assert not any(len(factors ^ other) < min(worst[case], own) for other, own in controls[cell])


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_no_case_and_control_would_rather_have_each_other(spark, request, folder):
    folder = request.getfixturevalue(folder)
    layers = Layers(spark, folder)
    flags = defaultdict(set)
    for r in layers.silver_risk_factors.where("id IS NOT NULL").collect():
        flags[r.id] |= {f for f in FACTORS if r[f]}
    gender = {r.patient_id: (r.gender or "").strip(" ")[:1].upper() or None for r in layers.latest_demographics.collect()}
    ages = {r.patient_id: r.age_group for r in batch.patient_summary(spark, folder).collect()}
    people = {i: ((ages[i], gender.get(i)), frozenset(flags[i])) for i in ages if i in flags}
    cases = defaultdict(set)
    for r in layers.silver_detections.where("cancer_type IS NOT NULL").select("patient_id", "cancer_type").collect():
        if r.patient_id in people and r.cancer_type.strip(" "):
            cases[r.cancer_type.strip(" ").lower()].add(r.patient_id)
    check_pairs(batch.matched_controls(spark, folder).collect(), people, cases)


def test_crowded_cells_and_too_few_controls(spark, monkeypatch):
    monkeypatch.setattr(matching, "_BLOCK", 7)
    rows = [(i, "<20", "F", 3 if i % 3 else 0) for i in range(300)] + [(i, "80+", "", i % 8) for i in range(300, 340)]
    patients = spark.createDataFrame(rows, "patient_id int, age_group string, sex string, factors int")
    cases = patients.where("patient_id % 5 < 3").withColumn("cancer_type", F.lit("a")).unionByName(patients.where("patient_id < 20").withColumn("cancer_type", F.lit("b")))
    found = matching.matched_controls(patients, cases, matching.plan_pairs(patients, cases)).collect()
    people = {i: ((age, sex or None), frozenset(b for b in range(15) if f >> b & 1)) for i, age, sex, f in rows}
    check_pairs(found, people, {"a": {i for i in people if i % 5 < 3}, "b": set(range(20))})
    assert sum(r.control_id is None for r in found) == 60 + 8


def test_numbers_have_no_gaps(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") < 900, "hot").otherwise((F.col("id") % 3).cast("string")).alias("kind"))
    numbers = defaultdict(list)
    for r in number_within(rows, ["kind"], "id").collect():
        numbers[r.kind].append(r.number)
    assert {k: sorted(v) == list(range(len(v))) for k, v in numbers.items()} == dict.fromkeys(["hot", "0", "1", "2"], True)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pairs_and_patients_are_joined_by_shuffling(spark):
    people = spark.createDataFrame([(1, "40-49", "F", 3), (2, "40-49", "F", 3)], "patient_id int, age_group string, sex string, factors int")
    cases = matching.cases_of(people, spark.createDataFrame([(1, "Lung")], "patient_id int, cancer_type string"))
    plan = spark.createDataFrame(
        [("lung", "40-49", "F", 3, 3, 0, 0, 1)],
        "cancer_type string, age_group string, sex string, case_factors int, control_factors int, case_from long, control_from long, pairs long",
    )
    assert "BroadcastExchange" not in _plan(cases)
    found = matching.matched_controls(people, cases, plan)
    # Only the limits of cells, whose number is bounded, may be sent to every worker.
    assert _plan(found).count("BroadcastHashJoin") <= 2
    assert [(r.case_id, r.control_id) for r in found.collect()] == [(1, 2)]
