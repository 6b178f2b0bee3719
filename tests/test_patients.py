"""Patient history, master records, research extract and recall trend against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from screenlake.jobs import batch
from screenlake.jobs.layers import Layers
from screenlake.functions.rules import to_int
from screenlake.plans import patients, risk_parts, trend
from screenlake.plans.loads import load_mode_dispatch
from screenlake.sources.feed_tables import read_feed_table, read_table


def key_order(values):
    """Sort key with NULL lowest and text by code point."""
    return tuple((v is not None, v or "") for v in values)


def feed_rows(spark, folder, feed, key, columns):
    rows = read_feed_table(spark, folder, feed).select(to_int(key).alias("_id"), "arrived_at", "landing_file", *columns)
    return [tuple(r) for r in rows.where("_id IS NOT NULL").collect()]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_history_equals_the_state_at_every_arrival(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = defaultdict(lambda: ([], []))
    for side, (feed, columns) in enumerate((("patient_details", patients.DETAIL_COLUMNS), ("patient_demographics", patients.DEMOGRAPHIC_COLUMNS))):
        for i, at, file, *texts in feed_rows(spark, folder, feed, "id", columns):
            rows[i][side].append((at, file, key_order(texts), tuple(texts)))
    expected = set()
    for i, sides in rows.items():
        periods = []
        for at in sorted({r[0] for side in sides for r in side}):
            state = ()
            for side in sides:
                state += max((r for r in side if r[0] <= at), default=(None, None, None, (None,) * 8))[3]
            if not periods or periods[-1][1] != state:
                periods.append((at, state))
        ends = [at for at, _ in periods[1:]] + [None]
        expected |= {(i, at, end, *state) for (at, state), end in zip(periods, ends, strict=True)}
    found = [tuple(r) for r in batch.patient_history(spark, folder).collect()]
    assert len(found) == len(expected)
    assert set(found) == expected


def test_history_of_returning_and_repeated_texts(spark):
    # All names are made up for the test.
    day = lambda n: dt.datetime(2025, 1, n)
    detail = lambda n, name, file="a": ("1", name, None, None, None, None, None, None, None, file, day(n))
    schema = "id string, " + ", ".join(f"{c} string" for c in patients.DETAIL_COLUMNS) + ", landing_file string, arrived_at timestamp_ntz"
    details = spark.createDataFrame([detail(2, "Ann"), detail(3, "Ann", "b"), detail(4, "Bea"), detail(4, "Ann", "A"), detail(5, "Ann"), detail(5, "Ann")], schema)
    other = "id string, " + ", ".join(f"{c} string" for c in patients.DEMOGRAPHIC_COLUMNS) + ", landing_file string, arrived_at timestamp_ntz"
    demographics = spark.createDataFrame([("1.0", *[None] * 8, "d", day(1)), ("x", *["y"] * 8, "d", day(1))], other)
    found = patients.patient_history(details, demographics).orderBy("valid_from").collect()
    assert [(r.patient_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.first_name) for r in found] == [(1, 1, 2, None), (1, 2, 4, "Ann"), (1, 4, 5, "Bea"), (1, 5, None, "Ann")]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_master_records_merge_clusters(spark, request, folder):
    folder = request.getfixturevalue(folder)
    person = {r.patient_id: r.cluster_id for r in batch.patient_identity_clusters(spark, folder).collect()}
    best = defaultdict(lambda: [None] * 8)
    for i, at, file, *texts in feed_rows(spark, folder, "patient_details", "id", patients.DETAIL_COLUMNS):
        for k, text in enumerate(texts):
            if text is not None and text.strip(" "):
                best[person[i]][k] = max(best[person[i]][k] or (at, file, text), (at, file, text))
    severity = {"Urgent": 0, "Unknown": 1, "Routine": 2}
    status, events, ids = {}, defaultdict(set), defaultdict(list)
    for r in Layers(spark, folder).recall_status_by_patient.collect():
        if r.patient_id in person:
            p = person[r.patient_id]
            status[p] = min(status.get(p, r.recall_status), r.recall_status, key=severity.get)
    columns = ["detection_date", "detection_method", "stage_at_detection", "cancer_type", "cancer_probability"]
    for i, _, _, *event in feed_rows(spark, folder, "patient_cancer_detection", "patient_id", columns):
        if i in person:
            events[person[i]].add(tuple(event))
    for i, p in sorted(person.items()):
        ids[p].append(i)
    expected = {p: (members, [b and b[2] for b in best[p]], status.get(p), len(events[p])) for p, members in ids.items()}
    found = batch.person_master(spark, folder).collect()
    assert len(found) == len(expected)
    assert {r.person_id: (r.patient_ids, list(r[2:10]), r.recall_status, r.detection_events) for r in found} == expected


def test_research_extract_releases_no_rare_combination(spark, medium):
    key = b"made up for the test"
    summary = batch.patient_summary(spark, medium)
    found = patients.research_extract(summary, key).collect()
    traits = lambda r: (r.age_group, r.suburb, r.income_group, r.primary_language)
    rows = summary.collect()
    expected = Counter()
    for hidden in ([], ["suburb"], ["suburb", "primary_language"]):
        shown = lambda r: tuple(None if c in hidden else r[c] for c in ("age_group", "suburb", "income_group", "primary_language"))
        sizes = Counter(map(shown, rows))
        expected.update({cell: n for cell, n in sizes.items() if n >= 10})
        rows = [r for r in rows if sizes[shown(r)] < 10]
    assert Counter(map(traits, found)) == expected
    assert 0 < len(found) == len({r.research_id for r in found})
    again = {r.research_id for r in patients.research_extract(summary, key).collect()}
    assert again == {r.research_id for r in found}
    assert not again & {r.research_id for r in patients.research_extract(summary).collect()}
    with pytest.raises(ValueError, match="secret key"):
        patients.research_extract(summary, b"short")


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_recall_trend_equals_a_recount_of_each_run(spark, request, folder):
    folder = request.getfixturevalue(folder)
    found = {(r.run_id, r.recall_status): r.patient_count for r in batch.recall_status_trend(spark, folder).collect()}
    runs = load_mode_dispatch(read_table(spark, folder, "load_requests")).orderBy("requested_at", "run_id").collect()
    assert len(found) == 3 * len(runs)
    silver = Layers(spark, folder)
    counts = {}
    for run in runs[:: max(1, len(runs) // 6)]:
        there = F.col("landing_file").startswith("prime_")
        if run.mode == "incremental":
            there |= F.col("arrived_at") <= F.lit(run.requested_at).cast("timestamp_ntz")
        layers = Layers(spark, folder)
        layers.rows = lambda feed, there=there: silver.rows(feed).where(there)
        counts[run.run_id] = dict(risk_parts.recall_counts(layers.silver_risk_factors, layers.silver_risk_scores).collect())
    for run_id, expected in counts.items():
        assert {s: found[run_id, s] for s in ("Urgent", "Unknown", "Routine")} == {s: expected.get(s, 0) for s in ("Urgent", "Unknown", "Routine")}


def test_status_changes_of_single_patients(spark):
    factors = spark.createDataFrame([(1, 5), (1, 9), (2, 3), (3, 4), (None, 1)], "id int, since int")
    scores = spark.createDataFrame([(1, 2, "Routine"), (1, 7, "Urgent"), (2, 6, "Unknown"), (2, 8, "Routine"), (4, 1, "Urgent")], "id int, since int, recall_status string")
    found = {tuple(r) for r in trend.status_changes(factors, scores).where("change != 0").collect()}
    assert found == {(5, "Routine", 1), (7, "Urgent", 1), (3, "Unknown", 1), (8, "Routine", 1), (4, "Unknown", 1)}
