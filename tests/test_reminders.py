"""Reminders against a plain loop over the runs, and runs that are stopped or repeated."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from screenlake.functions.rules import parse_detection_date, to_int
from screenlake.jobs import batch
from screenlake.plans import bronze, reminders, risk_parts, silver
from screenlake.plans.loads import load_mode_dispatch
from screenlake.sources.feed_tables import read_feed_table, read_table
from screenlake.sources.feeds import RISK_FACTORS, RISK_SCORES
from screenlake.sources.store import LakeStore, new_work_root


def urgent_after(spark, folder, initial, until):
    """Urgent patients, judged by the whole report over the rows in bronze."""
    held = F.col("landing_file").startswith("prime_") & F.lit(initial)
    if until is not None:
        held = held | (~F.col("landing_file").startswith("prime_") & (F.col("arrived_at") <= F.lit(until).cast("timestamp_ntz")))
    part = lambda feed: bronze.to_bronze(read_feed_table(spark, folder, feed).where(held), feed)
    status = risk_parts.recall_status_by_patient(silver.silver_risk_factors(part(RISK_FACTORS)), silver.silver_risk_scores(part(RISK_SCORES)))
    return {r.patient_id for r in status.where("recall_status = 'Urgent'").collect()}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_reminders_equal_a_loop_over_the_runs(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = read_feed_table(spark, folder, "patient_cancer_detection").select(
        to_int("patient_id").alias("id"), parse_detection_date("detection_date").alias("day"), F.col("landing_file").startswith("prime_").alias("initial"), "arrived_at"
    ).where("id IS NOT NULL AND day IS NOT NULL").collect()
    detections = defaultdict(list)
    for r in rows:
        detections[r.id].append(r)
    given, seen, filled, expected, judged = defaultdict(list), set(), False, set(), {}
    for run in load_mode_dispatch(read_table(spark, folder, "load_requests")).orderBy("requested_at", "run_id").collect():
        filled |= run.mode == "full"
        until = None if run.mode == "full" else run.requested_at
        for patient, times in given.items():
            held = [r.day for r in detections[patient] if (filled if r.initial else until is not None and r.arrived_at <= until)]
            if any(day > times[0].date() for day in held):
                seen.add(patient)
        if (filled, until) not in judged:
            judged[filled, until] = urgent_after(spark, folder, filled, until)
        for patient in judged[filled, until] - seen:
            times = given[patient]
            if not times or run.requested_at - times[-1] >= dt.timedelta(days=30):
                times.append(run.requested_at)
                expected.add((patient, len(times), run.run_id, run.requested_at))
    found = [tuple(r) for r in batch.recall_reminders(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert any(number > 1 for _, number, _, _ in expected)


def test_a_run_that_died_or_is_repeated_reminds_nobody_twice(spark):
    store = LakeStore(spark, new_work_root(spark, "reminders-test"))
    urgent = spark.createDataFrame([(1,), (2,)], "patient_id int")
    nobody = spark.createDataFrame([], "patient_id int, detection_date date")
    day = lambda n: dt.datetime(2025, 1, 1, 12) + dt.timedelta(days=n)
    reminders.remind(store, 1, day(0), urgent, nobody)
    # A run that died has left rows, but no sign that they are complete.
    partial = store.path("_state", f"{reminders.LOG}/2")
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        spark.createDataFrame([(1, 2, 2, day(30), False)], reminders._EVENTS).write.parquet(partial)
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert reminders.reminder_log(store).count() == 2
    seen = spark.createDataFrame([(1, dt.date(2025, 1, 1)), (2, dt.date(2025, 1, 2))], "patient_id int, detection_date date")
    for _ in range(2):
        reminders.remind(store, 2, day(30), urgent, seen)
    reminders.remind(store, 3, day(59), urgent, nobody)
    reminders.remind(store, 4, day(60), urgent, nobody)
    log = {(r.patient_id, r.reminder_no, r.run_id) for r in reminders.reminder_log(store).collect()}
    assert log == {(1, 1, 1), (2, 1, 1), (1, 2, 2), (2, None, 2), (1, 3, 4)}
