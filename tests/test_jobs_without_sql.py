"""Jobs without reference SQL, checked against brute-force versions or their stated bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from screenlake.jobs import batch
from screenlake.jobs.layers import Layers
from screenlake.operators.dedup import upsert_by_key
from screenlake.plans import gold, reports
from screenlake.sources.feeds import DEMOGRAPHICS, FULL_LOAD_PREFIX


@pytest.fixture(params=["small", "odd"])
def tables(request, small, odd):
    return {"small": small, "odd": odd}[request.param]


def _union_find_clusters(details_rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = defaultdict(list)
    for r in details_rows:
        pid = r["Patient_ID"]
        if pid is None:
            continue
        parent.setdefault(pid, pid)
        digits = "".join(ch for ch in (r["Mobile_Phone"] or "") if ch.isdigit())
        if len(digits) >= 9:
            by_key[("m", digits[-9:])].append(pid)
        first = (r["Patient_Name"]["First_Name"] or "").strip().lower()
        last = (r["Patient_Name"]["Surname"] or "").strip().lower()
        if first and last and r["DOB"] is not None:
            by_key[("p", first, last, r["DOB"])].append(pid)
    for members in by_key.values():
        for m in members[1:]:
            union(members[0], m)
    roots = {pid: find(pid) for pid in parent}
    sizes = Counter(roots.values())
    return {pid: (root, sizes[root]) for pid, root in roots.items()}


def test_identity_clusters_match_union_find(spark, tables):
    details = Layers(spark, tables).silver_details
    expected = _union_find_clusters(details.collect())
    got = {r.patient_id: (r.cluster_id, r.cluster_size) for r in batch.patient_identity_clusters(spark, tables).collect()}
    assert got == expected


def test_approx_patients_by_suburb_within_five_percent(spark, tables):
    details = Layers(spark, tables).silver_details
    exact = {
        r.Suburb: r.n
        for r in details.where(F.col("Patient_Address.Suburb").isNotNull())
        .groupBy(F.col("Patient_Address.Suburb").alias("Suburb"))
        .agg(F.count_distinct("Patient_ID").alias("n"))
        .collect()
    }
    got = {r.Suburb: r.approx_patients for r in batch.approx_patients_by_suburb(spark, tables).collect()}
    assert set(got) == set(exact)
    for suburb, n in exact.items():
        assert math.floor(n * 0.95) <= got[suburb] <= math.ceil(n * 1.05), (suburb, n, got[suburb])


def test_approx_quantiles_within_rank_bounds(spark, tables):
    from screenlake.functions.rules import to_num

    det = Layers(spark, tables).silver_detections
    values = defaultdict(list)
    for r in det.select("cancer_type", to_num("cancer_probability").alias("p")).collect():
        if r.cancer_type is not None and r.p is not None:
            values[r.cancer_type].append(r.p)

    def exact(vs, q):
        vs = sorted(vs)
        q = min(max(q, 0.0), 1.0)
        need = max(1, math.ceil(q * len(vs) - 1e-12))
        return vs[need - 1]

    got = {r.cancer_type: r for r in batch.approx_probability_quantiles(spark, tables).collect()}
    assert set(got) == set(values)
    for ct, vs in values.items():
        assert got[ct].n == len(vs)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo, hi = exact(vs, q - 0.01), exact(vs, q + 0.01)
            assert lo <= got[ct][col] <= hi, (ct, q, lo, got[ct][col], hi)


def test_recall_audit_sample_is_reproducible_subset(spark, tables):
    recall = batch.patient_recall_list(spark, tables)
    full = {tuple(r) for r in recall.collect()}
    first = {tuple(r) for r in batch.recall_audit_sample(spark, tables).collect()}
    again = {tuple(r) for r in batch.recall_audit_sample(spark, tables).collect()}
    assert first == again and first <= full
    n = len(full)
    assert abs(len(first) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1


def test_sample_fraction_on_many_ids(spark):
    ids = spark.range(200000).select(F.col("id").cast("int").alias("patient_id"))
    n = reports.recall_audit_sample(ids).count()
    assert abs(n - 2000) <= 3 * math.sqrt(2000) + 1


def _auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_propensity_model_held_out_auc(spark, medium):
    layers = Layers(spark, medium)
    scored = batch.detection_propensity_model(spark, medium)
    detected = {r.patient_id for r in layers.silver_detections.select("patient_id").distinct().collect()}
    rows = scored.collect()
    assert all(0.0 <= r.detection_score <= 1.0 for r in rows)
    profiled = {r.patient_id for r in layers.gold_risk_profile.where("patient_id IS NOT NULL").select("patient_id").distinct().collect()}
    assert {r.patient_id for r in rows} == profiled
    held = [(r.detection_score, int(r.patient_id in detected)) for r in rows if r.patient_id % 5 == 0]
    assert _auc(held) >= 0.65


def test_upsert_equals_file_by_file_fold(spark, small):
    rows = Layers(spark, small).rows(DEMOGRAPHICS.name)
    pdf = rows.toPandas()
    from screenlake.functions.rules import INT_PATTERN
    import re

    def key(text):
        if text is None:
            return None
        m = re.match(INT_PATTERN, text.strip())
        if not m:
            return None
        v = int(m.group(1))
        return v if -(2**31) <= v < 2**31 else None

    pdf["patient_id"] = pdf["id"].map(key)
    pdf = pdf[pdf["patient_id"].notna()]
    payload = [c for c in DEMOGRAPHICS.columns if c != "id"]
    files = pdf[["landing_file", "arrived_at"]].drop_duplicates()
    files["inc"] = ~files["landing_file"].str.startswith(FULL_LOAD_PREFIX)
    files = files.sort_values(["inc", "arrived_at", "landing_file"])
    stored = {}
    for name in files["landing_file"]:
        part = pdf[pdf["landing_file"] == name]
        for pid, grp in part.groupby("patient_id"):
            stored[pid] = [tuple(r) for r in grp[payload + ["landing_file", "arrived_at"]].itertuples(index=False)]
    expected = {(int(pid), *row) for pid, rs in stored.items() for row in rs}
    got = {tuple(r) for r in batch.upsert_demographics(spark, small).collect()}
    norm = lambda s: {tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in t) for t in s}
    got = {(r[0], *r[1:-1], r[-1].to_pydatetime() if hasattr(r[-1], "to_pydatetime") else r[-1]) for r in got}
    expected = {(r[0], *r[1:-1], r[-1].to_pydatetime() if hasattr(r[-1], "to_pydatetime") else r[-1]) for r in expected}
    assert norm(got) == norm(expected)


def test_upsert_by_key_replaces_all_rows_of_a_key(spark):
    current = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k int, v string")
    incoming = spark.createDataFrame([(1, "z"), (3, "y")], "k int, v string")
    got = sorted(tuple(r) for r in upsert_by_key(current, incoming, ["k"]).collect())
    assert got == [(1, "z"), (2, "c"), (3, "y")]


def test_age_group_rate_counts_joined_rows(spark):
    # Two made-up patients in one band: one with two detections, one with none.
    details = spark.createDataFrame([(1, "20–40"), (2, "20–40"), (None, "<20")], "Patient_ID int, Age_Group string")
    factors = spark.createDataFrame([(1,), (2,), (None,)], "id int")
    detections = spark.createDataFrame([(1,), (1,), (None,)], "patient_id int")
    got = [tuple(r) for r in gold.gold_age_group_detection_rate(details, factors, detections).collect()]
    assert got == [("20–40", 2, 3, 66.67)]


def test_profile_summaries_count_rows_and_distinct_patients(spark):
    # One made-up patient with two identical demographics rows.
    profile = spark.createDataFrame(
        [
            (7, ("1 A St, Carlton, VIC 3053", "Carlton"), ("52000", "Middle", "Private")),
            (7, ("1 A St, Carlton, VIC 3053", "Carlton"), ("52000", "Middle", "Private")),
        ],
        "Patient_ID int, Patient_Address struct<Address:string,Suburb:string>, "
        "Income_Profile struct<income:string,income_group:string,insurance:string>",
    )
    suburb = [tuple(r)[:2] for r in gold.gold_suburb_summary(profile).collect()]
    insurance = [tuple(r)[:3] for r in gold.gold_insurance_income_summary(profile).collect()]
    assert suburb == [("Carlton", 2)] and insurance == [("Private", "Middle", 1)]


def test_components_of_a_long_chain_settle_quickly(spark):
    from screenlake.operators.clusters import connected_components

    # Made-up links: ids 0..999 in one chain, each sharing a key with the next, plus a separate pair.
    n = 1000
    links = spark.createDataFrame(
        [(i, f"k{i}") for i in range(n - 1)] + [(i + 1, f"k{i}") for i in range(n - 1)] + [(5000, "x"), (5001, "x")],
        "id int, link string",
    )
    nodes = spark.createDataFrame([(i,) for i in range(n)] + [(5000,), (5001,), (7000,)], "id int")
    got = {r.id: r.component for r in connected_components(spark, links, nodes).collect()}
    assert all(got[i] == 0 for i in range(n))
    assert got[5000] == got[5001] == 5000 and got[7000] == 7000


def test_bronze_preview_is_a_sub_multiset(spark, tables):
    preview = Counter(tuple(r) for r in batch.bronze_preview(spark, tables).collect())
    full = Counter(tuple(r) for r in batch.bronze_details(spark, tables).collect())
    assert sum(preview.values()) == min(10, sum(full.values()))
    assert not preview - full
