"""Recall reminders: after each load run, remind urgent patients until they have been seen.

What a run decides is appended to a log, which outlives full loads.  A run counts when
its part of the log is complete: one that died is decided again from the
same earlier parts, and one that finished is not decided twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlake.functions.rules import parse_detection_date, to_int
from screenlake.plans.bronze import to_bronze
from screenlake.plans.loads import load_mode_dispatch
from screenlake.plans.reports import recall_status
from screenlake.plans.silver import silver_risk_scores
from screenlake.sources.feeds import ARRIVED_AT, DETECTIONS, FULL_LOAD_PREFIX, LANDING_FILE, RISK_FACTORS, RISK_SCORES
from screenlake.sources.store import LakeStore

LOG = "reminders"
#: Days before a patient is reminded again.
REPEAT_DAYS = 30
_EVENTS = "patient_id int, reminder_no int, run_id bigint, reminded_at timestamp_ntz, seen boolean"


def reminder_log(store: LakeStore) -> DataFrame:
    """Every reminder, and one row with ``seen`` for each patient who needs no more of them."""
    runs = [run for run in store.folders(f"_state/{LOG}") if store.exists("_state", f"{LOG}/{run}/_SUCCESS")]
    paths = [store.path("_state", f"{LOG}/{run}") for run in runs]
    return store.spark.read.schema(_EVENTS).parquet(*paths) if paths else store.spark.createDataFrame([], _EVENTS)


def remind(store: LakeStore, run_id: int, at: dt.datetime, urgent: DataFrame, detections: DataFrame, repeat_days: int = REPEAT_DAYS) -> None:
    """Decide and record the reminders of one run.

    ``urgent`` has the ``patient_id`` of urgent patients, ``detections`` the ``patient_id`` and newest
    ``detection_date`` of patients, both as of this run.  Patients with a detection after the
    day of their first reminder count as seen from then on.
    """
    if store.exists("_state", f"{LOG}/{run_id}/_SUCCESS"):
        return
    known = reminder_log(store).groupBy("patient_id").agg(
        F.max("reminder_no").alias("reminders"), F.min("reminded_at").alias("first"), F.max("reminded_at").alias("last"), F.bool_or("seen").alias("was_seen")
    )
    patients = urgent.select("patient_id", F.lit(True).alias("urgent")).join(known.where("NOT was_seen"), "patient_id", "full")
    patients = patients.join(known.where("was_seen").select("patient_id"), "patient_id", "left_anti").join(detections, "patient_id", "left")
    seen = F.coalesce(F.col("detection_date") > F.to_date("first"), F.lit(False))
    now = F.lit(at).cast("timestamp_ntz")
    due = F.col("urgent") & (F.col("last").isNull() | (F.col("last") + F.make_dt_interval(F.lit(repeat_days)) <= now))
    number = F.when(~seen, F.coalesce("reminders", F.lit(0)) + 1).cast("int")
    events = patients.where(seen | due).select("patient_id", number.alias("reminder_no"), F.lit(run_id).cast("long").alias("run_id"), F.when(~seen, now).alias("reminded_at"), seen.alias("seen"))
    events.write.mode("overwrite").parquet(store.path("_state", f"{LOG}/{run_id}"))


def _first_arrivals(rows: DataFrame, name: str, counts: Column | None = None) -> DataFrame:
    """Whether a patient has such a row in the full-load file, and when the first one came in an increment."""
    some = rows if counts is None else rows.where(counts)
    return some.where("patient_id IS NOT NULL").groupBy("patient_id").agg(
        F.bool_or("initial").alias(f"{name}_initially"), F.min(F.when(~F.col("initial"), F.col(ARRIVED_AT))).alias(f"{name}_from")
    )


def recall_reminders(store: LakeStore, requests: DataFrame, factor_rows: DataFrame, score_rows: DataFrame, detection_rows: DataFrame, repeat_days: int = REPEAT_DAYS) -> DataFrame:
    """Send the reminders of every requested run, one run after the other; all reminders in the log.

    Landed rows are reduced once to what can change a patient's state and when it arrived.  Each run then
    reads off what bronze holds after it: the full-load file since the first full run, and, unless
    it is a full run itself, all increments that have arrived.
    """
    initial = F.col(LANDING_FILE).startswith(FULL_LOAD_PREFIX).alias("initial")
    listed = _first_arrivals(factor_rows.select(to_int(RISK_FACTORS.key).alias("patient_id"), initial, ARRIVED_AT), "listed")
    scores = silver_risk_scores(to_bronze(score_rows, RISK_SCORES, [initial, F.col(ARRIVED_AT)]), keep=["initial", ARRIVED_AT])
    urgent = _first_arrivals(scores.withColumnRenamed("id", "patient_id"), "urgent", recall_status() == "Urgent")
    candidates = store.write(listed.join(urgent, "patient_id"), "_state", "reminder_candidates")
    events = detection_rows.select(to_int(DETECTIONS.key).alias("patient_id"), initial, ARRIVED_AT, parse_detection_date("detection_date").alias("detection_date"))
    newest = events.where("patient_id IS NOT NULL AND detection_date IS NOT NULL").groupBy("patient_id", "initial", ARRIVED_AT).agg(F.max("detection_date").alias("detection_date"))
    newest = store.write(newest.join(candidates, "patient_id", "left_semi"), "_state", "reminder_detections")
    filled = False
    for run in load_mode_dispatch(requests).orderBy("requested_at", "run_id").collect():
        filled = filled or run.mode == "full"
        arrived = lambda at: (F.col(at) <= F.lit(run.requested_at).cast("timestamp_ntz")) & F.lit(run.mode != "full")
        there = lambda name: F.coalesce(F.col(f"{name}_initially") & F.lit(filled), F.lit(False)) | F.coalesce(arrived(f"{name}_from"), F.lit(False))
        in_bronze = F.when(F.col("initial"), F.lit(filled)).otherwise(arrived(ARRIVED_AT))
        detected = newest.where(in_bronze).groupBy("patient_id").agg(F.max("detection_date").alias("detection_date"))
        remind(store, run.run_id, run.requested_at, candidates.where(there("listed") & there("urgent")), detected, repeat_days)
    return reminder_log(store).where("NOT seen").drop("seen")
