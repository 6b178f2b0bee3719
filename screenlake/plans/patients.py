"""Tables about patients as people: their history on file, one record per person, and an extract for researchers."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenlake.functions.rules import to_int
from screenlake.plans.reports import RECALL_STATUSES
from screenlake.sources.feeds import ARRIVED_AT, DEMOGRAPHICS, DETAILS, DETECTIONS, LANDING_FILE, Feed

DETAIL_COLUMNS = [c for c in DETAILS.columns if c != DETAILS.key]
DEMOGRAPHIC_COLUMNS = [c for c in DEMOGRAPHICS.columns if c != DEMOGRAPHICS.key]

#: Patients that must share a combination of traits before it is released.
SMALLEST_CELL = 10


# --------------------------------------------------------------- history


def _changes(rows: DataFrame, feed: Feed, columns: list[str], name: str) -> DataFrame:
    """What each arrival leaves as a patient's newest row of one feed.

    Rows of one arrival collapse before the shuffle, so a patient has at most
    one row for each time that files landed.
    """
    newest = F.max(F.struct(LANDING_FILE, *columns)).alias(name)
    known = rows.select(to_int(feed.key).alias("patient_id"), ARRIVED_AT, LANDING_FILE, *columns).where("patient_id IS NOT NULL")
    return known.groupBy("patient_id", F.col(ARRIVED_AT).alias("valid_from")).agg(newest)


def patient_history(detail_rows: DataFrame, demographic_rows: DataFrame) -> DataFrame:
    """One row per patient and unbroken period in which the texts on file stayed the same.

    ``valid_to`` is the start of the next period, NULL for the current one.  A
    re-sent row that changes nothing starts no period; texts that return later do.
    """
    details = _changes(detail_rows, DETAILS, DETAIL_COLUMNS, "details")
    demographics = _changes(demographic_rows, DEMOGRAPHICS, DEMOGRAPHIC_COLUMNS, "demographics")
    moments = details.unionByName(demographics, allowMissingColumns=True).groupBy("patient_id", "valid_from").agg(F.max("details").alias("details"), F.max("demographics").alias("demographics"))
    order = Window.partitionBy("patient_id").orderBy("valid_from")
    on_file = lambda feed: F.last(feed, ignorenulls=True).over(order)
    texts = [on_file("details")[c].alias(c) for c in DETAIL_COLUMNS] + [on_file("demographics")[c].alias(c) for c in DEMOGRAPHIC_COLUMNS]
    states = moments.select("patient_id", "valid_from", F.struct(*texts).alias("state"), F.row_number().over(order).alias("place"))
    changed = states.withColumn("before", F.lag("state").over(order)).where(~F.col("state").eqNullSafe(F.col("before")) | (F.col("place") == 1))
    return changed.select("patient_id", "valid_from", F.lead("valid_from").over(order).alias("valid_to"), "state.*")


# --------------------------------------------------------- master records


def person_master(clusters: DataFrame, detail_rows: DataFrame, status_by_patient: DataFrame, detection_rows: DataFrame) -> DataFrame:
    """One row per identity cluster, each text taken from the newest row that has it.

    Rows are reduced per patient id before they meet the clusters, so an id with very
    many rows weighs no more than others.
    """
    person = clusters.select("patient_id", F.col("cluster_id").alias("person_id"))
    filled = lambda c: F.when(F.trim(c) != "", F.struct(ARRIVED_AT, LANDING_FILE, F.col(c).alias("text")))
    own_texts = detail_rows.groupBy(to_int(DETAILS.key).alias("patient_id")).agg(*(F.max(filled(c)).alias(c) for c in DETAIL_COLUMNS))
    own = person.join(own_texts, "patient_id", "left").join(status_by_patient.select("patient_id", "recall_status"), "patient_id", "left")
    people = own.groupBy("person_id").agg(
        F.sort_array(F.collect_set("patient_id")).alias("patient_ids"),
        *(F.max(c)["text"].alias(c) for c in DETAIL_COLUMNS),
        F.coalesce(*(F.max(F.when(F.col("recall_status") == s, s)) for s in RECALL_STATUSES)).alias("recall_status"),
    )
    event = [c for c in DETECTIONS.columns if c != DETECTIONS.key]
    own_events = detection_rows.select(to_int(DETECTIONS.key).alias("patient_id"), *event).distinct()
    events = own_events.join(person, "patient_id").select("person_id", *event).distinct().groupBy("person_id").agg(F.count(F.lit(1)).alias("events"))
    joined = people.join(events, "person_id", "left")
    return joined.select(*people.columns, F.coalesce("events", F.lit(0).cast("long")).alias("detection_events"))


# ------------------------------------------------------- research extract


def released_cells(patients: DataFrame, traits: list[str], suppressed: list[str], smallest: int) -> DataFrame:
    """For each combination of ``traits``, under which form its patients may be released.

    Combinations with too few patients lose the first trait of ``suppressed`` and are
    counted anew among themselves, then the next one too.  What stays too small
    is left out.  Only combinations are handled here, not patients.
    """
    cells = patients.groupBy(*traits).agg(F.count(F.lit(1)).alias("patients")).withColumn("lost", F.when(F.col("patients") >= smallest, 0))
    for step in range(1, len(suppressed) + 1):
        shared = Window.partitionBy(F.col("lost").isNull(), *(t for t in traits if t not in suppressed[:step]))
        cells = cells.withColumn("lost", F.coalesce("lost", F.when(F.sum("patients").over(shared) >= smallest, step)))
    return cells.where("lost IS NOT NULL").drop("patients")


def keyed_id(patient_id: Column | str, key: bytes) -> Column:
    """HMAC-SHA256 of an id.  The key travels inside the function, so no query plan or log shows it."""

    @F.arrow_udf("string")
    def sign(ids: pa.Array) -> pa.Array:
        return pa.array([None if i is None else hmac.digest(key, str(i).encode(), hashlib.sha256).hex() for i in ids.to_pylist()], pa.string())

    return sign(patient_id)


def research_extract(summary: DataFrame, key: bytes | None = None, smallest: int = SMALLEST_CELL) -> DataFrame:
    """Patients without their ids, in which no combination of four traits occurs fewer than ``smallest`` times.

    The suburb is given up first, then the language.  With the same secret ``key``
    a patient keeps their ``research_id`` from extract to extract; without a key a new
    one is drawn and forgotten.
    """
    if key is not None and len(key) < 16:
        raise ValueError("the secret key needs at least 16 bytes")
    traits, suppressed = ["age_group", "suburb", "income_group", "primary_language"], ["suburb", "primary_language"]
    cells = released_cells(summary, traits, suppressed, smallest).select("lost", *(F.col(t).alias(f"_{t}") for t in traits))
    same = [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in traits]
    released = summary.join(cells, same)
    shown = [F.when(F.col("lost") <= suppressed.index(t), F.col(t)).alias(t) if t in suppressed else F.col(t) for t in traits]
    return released.select(
        keyed_id("patient_id", key or secrets.token_bytes(32)).alias("research_id"),
        *shown,
        "risk_factor_count",
        "recall_status",
        (F.col("detection_rows") > 0).alias("has_detection"),
    )
