"""Landed records with line breaks in fields, read by many tasks, against Python's CSV reader."""

from __future__ import annotations

import csv
import os
import random

import pytest

from screenlake.plans import loads
from screenlake.sources.feeds import DETECTIONS, FEEDS
from screenlake.sources.store import LakeStore


def write_csv(path, header, rows, end="\n", quoting=csv.QUOTE_MINIMAL):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        csv.writer(f, lineterminator=end, quoting=quoting).writerows([header, *rows])


def made_up_rows(seed, count, breaks=True):
    rng = random.Random(seed)
    text = lambda: "".join(rng.choice(["a", "é", ",", '"', " ", "x\n" if breaks else "x", "\n\n" if breaks else "", "\\"]) for _ in range(rng.randrange(1, 9)))
    rows = [[str(i), *(text() for _ in DETECTIONS.columns[1:])] for i in range(count)]
    rows[3][2] = "long\n" * 200 if breaks else "long" * 200
    return rows


@pytest.fixture(params=[40, 1000, 1 << 27])
def part_bytes(request, spark):
    keys = {"spark.sql.files.maxPartitionBytes": request.param, "spark.sql.files.openCostInBytes": 1, "spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    before = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, str(v))
    yield request.param
    for k, v in before.items():
        spark.conf.set(k, v)


def test_wrong_headers_are_set_aside_and_loaded_once_corrected(spark, tmp_path):
    landing, store = str(tmp_path / "landing"), LakeStore(spark, str(tmp_path / "lake"))
    right = lambda feed: list(feed.header)
    swapped = lambda feed: [feed.header[1], feed.header[0], *feed.header[2:]]
    file = lambda feed, n: f"{landing}/{feed.name}/{feed.name}_20250110_00{n}.csv"
    for feed in FEEDS.values():
        row = ["1\n", *["x"] * (len(feed.header) - 1)]
        write_csv(f"{landing}/{feed.name}/{feed.full_load_file}", right(feed), [row])
        for n, header in ((1, right), (3, swapped), (7, swapped)):
            write_csv(file(feed, n), header(feed), [row] * n)
    loads.load_bronze(spark, "full", landing, store)
    loads.load_bronze(spark, "incremental", landing, store)
    status = lambda: {(r.feed, r.landing_file[-7:-4]): (r.status, r.bronze_rows) for r in loads.landing_report(spark, store).collect()}
    before = {"10k": ("loaded", 1), "001": ("loaded", 1), "003": ("set aside", 0), "007": ("set aside", 0)}
    assert status() == {(feed, name): s for feed in FEEDS for name, s in before.items()}
    for feed in FEEDS.values():
        write_csv(file(feed, 7), right(feed), [["7\n", *["y"] * (len(feed.header) - 1)]] * 7)
    for _ in range(2):
        loads.load_bronze(spark, "incremental", landing, store)
        after = before | {"007": ("corrected", 7)}
        assert status() == {(feed, name): s for feed in FEEDS for name, s in after.items()}
    assert loads.bronze_counts(store) == dict.fromkeys(FEEDS, 9)
    # The next full load starts afresh, also with what was set aside.
    loads.load_bronze(spark, "full", landing, store)
    assert set(status().values()) == {("loaded", 1)}
