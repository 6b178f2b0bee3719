"""The command line runs a full and then an incremental load over a small landing folder."""

from __future__ import annotations

import os
import time

import pytest

from screenlake.__main__ import load_mode_of, run
from screenlake.sources.feeds import CANCERS, FEEDS


@pytest.mark.parametrize(
    "job_type,mode",
    [("prime", "full"), ("PRIME", "full"), ("Prime", "full"), (" prime", "incremental"),
     ("delta", "incremental"), ("", "incremental"), (None, "incremental")],
)
def test_load_mode(job_type, mode):
    assert load_mode_of(job_type) == mode


def _write_csv(path, header, rows):
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join(r) + "\n")


def _rows(feed, ids):
    # Made-up feed rows: every field is simple text, ids as given.
    out = []
    for i in ids:
        row = []
        for col in feed.columns:
            if col == feed.key:
                row.append(str(i))
            elif col in CANCERS:
                row.append("0.05")
            elif col == "detection_date":
                row.append("2024-01-05")
            elif col == "date_of_birth":
                row.append("01/02/1990")
            else:
                row.append("1")
        out.append(row)
    return out


def test_full_then_incremental_load(spark, tmp_path):
    landing, lake = str(tmp_path / "landing"), str(tmp_path / "lake")
    for feed in FEEDS.values():
        folder = os.path.join(landing, feed.name)
        os.makedirs(folder)
        _write_csv(os.path.join(folder, feed.full_load_file), feed.header, _rows(feed, [1, 2, 3]))
    full = {r.dataset: r.row_count for r in run(spark, ["load", "--job-type", "PRIME", "--landing", landing, "--lake", lake]).collect()}
    assert full["bronze_details"] == 3 and full["silver_detections"] == 3 and len(full) == 17
    for feed in FEEDS.values():
        path = os.path.join(landing, feed.name, f"{feed.name}_20250110_001.csv")
        _write_csv(path, feed.header, _rows(feed, [4, 5]))
        os.utime(path, (time.time() + 60, time.time() + 60))
    after = {r.dataset: r.row_count for r in run(spark, ["load", "--landing", landing, "--lake", lake]).collect()}
    assert after["bronze_details"] == 5 and after["gold_patient_profile"] == 5
    again = {r.dataset: r.row_count for r in run(spark, ["load", "--job-type", "delta", "--landing", landing, "--lake", lake]).collect()}
    assert again == after
    refreshed = {r.dataset: r.row_count for r in run(spark, ["refresh", "--lake", lake]).collect()}
    assert refreshed == {k: v for k, v in after.items() if not k.startswith("bronze")}
