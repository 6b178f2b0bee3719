"""The CSV landing reader on small hand-written files, including odd fields."""

from __future__ import annotations

import os

from screenlake.plans import loads
from screenlake.sources.feeds import DEMOGRAPHICS, DETECTIONS, FEEDS
from screenlake.sources.landing import check_landed_headers, read_landed
from screenlake.sources.store import LakeStore


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_odd_fields_keep_their_text(spark, tmp_path):
    # Made-up detection rows: an empty quoted field, an empty field, padding, quotes and commas inside quotes.
    path = str(tmp_path / "landing" / DETECTIONS.name / "patient_cancer_detection_20250110_001.csv")
    _write(path, [
        ",".join(DETECTIONS.header),
        '17,2024-01-05,"screening, program",I,Lung,""',
        ' 18 ,,"said ""routine""", II ,,0.42',
    ])
    rows = [tuple(r)[:6] for r in read_landed(spark, path, DETECTIONS).collect()]
    assert rows == [
        ("17", "2024-01-05", "screening, program", "I", "Lung", ""),
        (" 18 ", None, 'said "routine"', " II ", None, "0.42"),
    ]
    meta = read_landed(spark, path, DETECTIONS).select("landing_file", "arrived_at").first()
    assert meta.landing_file == "patient_cancer_detection_20250110_001.csv" and meta.arrived_at is not None


def test_header_guard_reports_a_swapped_file(spark, tmp_path):
    landing = str(tmp_path / "landing")
    for feed in FEEDS.values():
        _write(os.path.join(landing, feed.name, feed.full_load_file), [",".join(feed.header), ",".join(["1"] * len(feed.header))])
    swapped = list(DEMOGRAPHICS.header)
    swapped[1], swapped[2] = swapped[2], swapped[1]
    _write(os.path.join(landing, DEMOGRAPHICS.name, "patient_demographics_20250110_001.csv"),
           [",".join(swapped), ",".join(["2"] * len(swapped))])
    report = {r.landing_file: r for r in check_landed_headers(spark, landing).collect()}
    rejected = report.pop("patient_demographics_20250110_001.csv")
    assert not rejected.accepted and rejected.header == swapped
    assert len(report) == len(FEEDS) and all(r.accepted for r in report.values())


def test_loads_quarantine_malformed_records(spark, tmp_path):
    # Made-up detection records: sound ones, one field too many and one too few, in both kinds of file.
    landing = str(tmp_path / "landing")
    for feed in FEEDS.values():
        for file in (feed.full_load_file, f"{feed.name}_20250110_001.csv"):
            lines = [",".join(["1"] * len(feed.header))]
            if feed is DETECTIONS:
                lines += ['2,2024-01-05,"GP, late",I,Lung,0.4,surplus', "3,2024-01-05,,I,Lung"]
            _write(os.path.join(landing, feed.name, file), [",".join(feed.header), *lines])
    store = LakeStore(spark, str(tmp_path / "lake"))
    loads.load_bronze_full(spark, landing, store)
    loads.await_streams(loads.start_increment_streams(spark, landing, store))
    assert loads.bronze_counts(store) == dict.fromkeys(FEEDS, 2)
    assert {(r.files, r.rows) for r in loads.batch_stats(store).collect()} == {(1, 1)}
    quarantine = store.read_bronze(loads.quarantine_name(DETECTIONS)).collect()
    assert sorted((r.landing_file, r.first_field, r.record) for r in quarantine) == sorted(
        (file, line[0], line)
        for file in (DETECTIONS.full_load_file, f"{DETECTIONS.name}_20250110_001.csv")
        for line in ('2,2024-01-05,"GP, late",I,Lung,0.4,surplus', "3,2024-01-05,,I,Lung")
    )
    assert not store.exists("bronze", loads.quarantine_name(DEMOGRAPHICS))


def test_malformed_records_go_whole_to_quarantine(spark, tmp_path):
    # Made-up detection records: a line break inside quotes, one field too many, one too few.
    name = "patient_cancer_detection_20250110_001.csv"
    _write(str(tmp_path / "landing" / DETECTIONS.name / name), [
        ",".join(DETECTIONS.header),
        '17,2024-01-05,"line\nbreak, \\ and ""quote""",I,,0.4',
        ',2024-01-05,"GP, ""late""\n",I,Lung,0.4,surplus',
        "19,2024-01-05,,I,Lung",
    ])
    records = loads.load_records(spark, str(tmp_path / "landing"), str(tmp_path / "lake"), DETECTIONS).collect()
    assert sorted((r.landing_file, r.quarantined, r.fields) for r in records if r.fields[0]) == [
        (name, False, ["17", "2024-01-05", 'line\nbreak, \\ and "quote"', "I", None, "0.4"]),
        (name, True, ["19", "2024-01-05", None, "I", "Lung"]),
    ]
    assert [r.fields for r in records if not r.fields[0]] == [[None, "2024-01-05", 'GP, "late"\n', "I", "Lung", "0.4", "surplus"]]
