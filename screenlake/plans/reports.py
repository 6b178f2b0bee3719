"""Recall, detection and data-quality reports built on the silver and gold tables.

Joins between per-patient tables first reduce each side to one row per
patient (or per patient and group) with partial aggregates, so the join
never multiplies a patient's rows and a very frequent patient id is
collapsed before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenlake.functions.rules import (
    DEFAULT_AS_OF,
    age_band,
    age_years,
    extract_suburb,
    flag_readable,
    income_band,
    insurance_class,
    parse_birth_date,
    parse_detection_date,
    percent,
    recode_language,
    to_int,
    to_num,
    validate_phone,
)
from screenlake.operators.dedup import distinct_events, last_file_rows, latest_per_key
from screenlake.operators.quality import rule_counts
from screenlake.sources.feeds import (
    ARRIVED_AT,
    CANCERS,
    DEMOGRAPHICS,
    DETAILS,
    DETECTIONS,
    FACTORS,
    FEEDS,
    FULL_LOAD_PREFIX,
    LANDING_FILE,
    RISK_FACTORS,
    RISK_SCORES,
)

# Recall status labels, most severe first.
RECALL_STATUSES = ["Urgent", "Unknown", "Routine"]
# Default recall thresholds: likelihood (scaled) and total risk score.
URGENT_PROBABILITY = 0.40
URGENT_SCORE = 50


# ---------------------------------------------------------------- recall


def recall_status(
    max_probability: Column | str = "max_cancer_probability",
    total_score: Column | str = "total_risk_score",
    probability_threshold: float = URGENT_PROBABILITY,
    score_threshold: int = URGENT_SCORE,
) -> Column:
    """'Urgent' if either value reaches its threshold, 'Unknown' if either is NULL, else 'Routine'."""
    p = F.col(max_probability) if isinstance(max_probability, str) else max_probability
    t = F.col(total_score) if isinstance(total_score, str) else total_score
    urgent = F.coalesce(p >= probability_threshold, F.lit(False)) | F.coalesce(
        t >= score_threshold, F.lit(False)
    )
    return (
        F.when(urgent, F.lit("Urgent"))
        .when(p.isNull() | t.isNull(), F.lit("Unknown"))
        .otherwise(F.lit("Routine"))
    )


def recall_counts(
    risk_profile: DataFrame,
    probability_threshold: float = URGENT_PROBABILITY,
    score_threshold: int = URGENT_SCORE,
) -> DataFrame:
    """Distinct patients per recall status; a patient counts under each status of their rows."""
    status = recall_status(probability_threshold=probability_threshold, score_threshold=score_threshold)
    return (
        risk_profile.select("patient_id", status.alias("recall_status"))
        .groupBy("recall_status")
        .agg(F.count_distinct("patient_id").alias("patient_count"))
    )


def recall_status_by_patient(
    risk_profile: DataFrame,
    probability_threshold: float = URGENT_PROBABILITY,
    score_threshold: int = URGENT_SCORE,
) -> DataFrame:
    """The most severe recall status over each patient's rows, with the largest inputs."""
    status = recall_status(probability_threshold=probability_threshold, score_threshold=score_threshold)
    severity = F.when(status == "Urgent", 0).when(status == "Unknown", 1).otherwise(2)
    per_patient = (
        risk_profile.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.min(severity).alias("_severity"),
            F.max("max_cancer_probability").alias("max_cancer_probability"),
            F.max("total_risk_score").alias("total_risk_score"),
        )
    )
    label = F.element_at(F.array(*[F.lit(s) for s in RECALL_STATUSES]), F.col("_severity") + 1)
    return per_patient.select(
        "patient_id",
        label.alias("recall_status"),
        F.col("max_cancer_probability").cast("double").alias("max_cancer_probability"),
        F.col("total_risk_score").cast("int").alias("total_risk_score"),
    )


def risk_segmentation(risk_profile: DataFrame) -> DataFrame:
    """Distinct patients for each (likelihood tier, score tier) pair."""
    return risk_profile.groupBy("cancer_risk_group", "score_based_risk_group").agg(
        F.count_distinct("patient_id").alias("patient_count")
    )


def cancer_likelihood_distribution(risk_profile: DataFrame) -> DataFrame:
    """Count, mean, minimum and maximum of each of the eight likelihoods, one row each.

    One aggregation pass over the table, then an unpivot to eight rows.
    """
    aggs = []
    for c in CANCERS:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.avg(v).alias(f"{c}__mean"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    one_row = risk_profile.agg(*aggs)
    parts = ", ".join(f"'{c}', `{c}__n`, `{c}__mean`, `{c}__min`, `{c}__max`" for c in CANCERS)
    return one_row.select(
        F.expr(
            f"stack({len(CANCERS)}, {parts}) as (cancer, value_count, mean_likelihood, min_likelihood, max_likelihood)"
        )
    )


def insurance_recall_counts(status_by_patient: DataFrame, latest_demographics: DataFrame) -> DataFrame:
    """Patients per (insurance class, recall status); NULL insurance without demographics."""
    demo = latest_demographics.select(
        F.col("patient_id").alias("_pid"), insurance_class("insurance_type").alias("insurance")
    )
    joined = status_by_patient.join(demo, F.col("patient_id") == F.col("_pid"), "left")
    return joined.groupBy("insurance", "recall_status").agg(F.count(F.lit(1)).alias("patient_count"))


def recall_by_language(status_by_patient: DataFrame, demographics: DataFrame) -> DataFrame:
    """Distinct patients per (primary language, recall status)."""
    languages = (
        demographics.where(F.col("Patient_ID").isNotNull())
        .select(F.col("Patient_ID").alias("_pid"), "primary_language")
        .distinct()
    )
    joined = status_by_patient.join(languages, F.col("patient_id") == F.col("_pid"), "left")
    return joined.groupBy("primary_language", "recall_status").agg(
        F.count_distinct("patient_id").alias("patient_count")
    )


CONTACT_COLUMNS = [
    "title", "first_name", "surname", "mobile_phone", "home_phone", "work_phone", "suburb",
]


def patient_recall_list(status_by_patient: DataFrame, latest_details: DataFrame) -> DataFrame:
    """Urgent patients with their newest contact details; missing details give NULL contacts."""
    contacts = latest_details.select(
        F.col("patient_id").alias("_pid"),
        "title",
        "first_name",
        "surname",
        F.col("mobile").alias("mobile_phone"),
        validate_phone("home_phone").alias("home_phone"),
        validate_phone("work_phone").alias("work_phone"),
        extract_suburb("address").alias("suburb"),
    )
    urgent = status_by_patient.where(F.col("recall_status") == "Urgent").select("patient_id")
    joined = urgent.join(contacts, F.col("patient_id") == F.col("_pid"), "left")
    has_phone = (
        F.col("mobile_phone").isNotNull() | F.col("home_phone").isNotNull() | F.col("work_phone").isNotNull()
    )
    return joined.select("patient_id", *CONTACT_COLUMNS, has_phone.alias("has_phone"))


def recall_audit_sample(recall_list: DataFrame, fraction: float = 0.01, seed: int = 20250601) -> DataFrame:
    """A reproducible sample: each patient is kept by a seeded hash of their id alone."""
    buckets = 1_000_000
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("patient_id")), F.lit(buckets))
    return recall_list.where(bucket < F.lit(int(round(fraction * buckets))))


def patient_summary(
    latest_details: DataFrame,
    latest_demographics: DataFrame,
    factors: DataFrame,
    status_by_patient: DataFrame,
    detections: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """One current row per known patient, every side reduced to one row per patient first."""
    dob = parse_birth_date("date_of_birth")
    base = latest_details.select(
        "patient_id",
        age_band(age_years(dob, as_of)).alias("age_group"),
        extract_suburb("address").alias("suburb"),
    )
    demo = latest_demographics.select(
        F.col("patient_id").alias("_d"),
        income_band("annual_income_aud").alias("income_group"),
        recode_language("primary_language").alias("primary_language"),
    )
    risk = (
        factors.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("_r"))
        .agg(F.max("risk_factor_count").alias("risk_factor_count"))
    )
    status = status_by_patient.select(F.col("patient_id").alias("_s"), "recall_status")
    det = (
        detections.where(F.col("patient_id").isNotNull())
        .groupBy(F.col("patient_id").alias("_k"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    pid = F.col("patient_id")
    joined = (
        base.join(demo, pid == F.col("_d"), "left")
        .join(risk, pid == F.col("_r"), "left")
        .join(status, pid == F.col("_s"), "left")
        .join(det, pid == F.col("_k"), "left")
    )
    return joined.select(
        "patient_id",
        "age_group",
        "suburb",
        "income_group",
        "primary_language",
        F.col("risk_factor_count").cast("int").alias("risk_factor_count"),
        "recall_status",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("detection_rows"),
    )


def urgent_without_detection(status_by_patient: DataFrame, detections: DataFrame, latest_details: DataFrame) -> DataFrame:
    """Urgent recall patients with no detection on record: the outreach list for first screening.

    An anti-join against the distinct detected ids, then the newest contact
    details; a patient without a details row keeps NULL contacts.
    """
    detected = (
        detections.where(F.col("patient_id").isNotNull()).select(F.col("patient_id").alias("_did")).distinct()
    )
    urgent = status_by_patient.where(F.col("recall_status") == "Urgent").join(
        detected, F.col("patient_id") == F.col("_did"), "left_anti"
    )
    contacts = latest_details.select(
        F.col("patient_id").alias("_pid"),
        extract_suburb("address").alias("suburb"),
        F.col("mobile").alias("mobile_phone"),
    )
    return urgent.join(contacts, F.col("patient_id") == F.col("_pid"), "left").select(
        "patient_id", "max_cancer_probability", "total_risk_score", "suburb", "mobile_phone"
    )


def recall_backtest(status_before: DataFrame, detections: DataFrame, cutoff: dt.date) -> DataFrame:
    """How many patients of each recall status were detected from the cutoff's day on.

    ``status_before`` is what was known before the cutoff.  Patients detected before it are left out.
    """
    dates = detections.groupBy("patient_id").agg(F.min("detection_date").alias("_first"))
    joined = status_before.select("patient_id", "recall_status").join(dates, "patient_id", "left")
    undetected = joined.where(F.col("_first").isNull() | (F.col("_first") >= F.lit(cutoff)))
    counts = undetected.groupBy("recall_status").agg(F.count(F.lit(1)).alias("patients"), F.count("_first").alias("detected_later"))
    return counts.withColumn("detection_rate_percent", percent("detected_later", "patients"))


def detection_rate_by_likelihood_tier(risk_profile: DataFrame, detections: DataFrame) -> DataFrame:
    """Per likelihood tier: distinct patients, how many have a detection, and the percentage.

    Shows whether the modelled likelihood tiers separate patients who go on
    to have a detection.  A patient counts in every tier of their rows.
    """
    tiers = (
        risk_profile.where(F.col("patient_id").isNotNull())
        .select("patient_id", "cancer_risk_group")
        .distinct()
    )
    detected = (
        detections.where(F.col("patient_id").isNotNull())
        .select(F.col("patient_id").alias("_did"))
        .distinct()
        .withColumn("_hit", F.lit(1))
    )
    counts = (
        tiers.join(detected, F.col("patient_id") == F.col("_did"), "left")
        .groupBy("cancer_risk_group")
        .agg(F.count(F.lit(1)).alias("patients"), F.count("_hit").alias("detected_patients"))
    )
    return counts.select(
        "cancer_risk_group", "patients", "detected_patients",
        percent("detected_patients", "patients").alias("detection_rate_percent"),
    )


# ------------------------------------------------------------ detections


def detection_mix_by_type(detections: DataFrame) -> DataFrame:
    """Rows and distinct patients per (raw cancer type, detection type)."""
    return detections.groupBy(
        "cancer_type", F.col("detection_details.detection_type").alias("detection_type")
    ).agg(
        F.count(F.lit(1)).alias("detection_rows"),
        F.count_distinct("patient_id").alias("distinct_patients"),
    )


def detection_type_counts(detections: DataFrame) -> DataFrame:
    """Rows per (raw cancer type, detection type), the running figure kept by the stream."""
    return detections.groupBy(
        "cancer_type", F.col("detection_details.detection_type").alias("detection_type")
    ).agg(F.count(F.lit(1)).alias("detection_rows"))


def stage_by_detection_type(detections: DataFrame) -> DataFrame:
    """Stage mix per detection type: rows, staged rows, mean stage and share found early."""
    stage = F.col("detection_details.stage_int")
    counts = detections.groupBy(F.col("detection_details.detection_type").alias("detection_type")).agg(
        F.count(F.lit(1)).alias("detections"),
        F.count(stage).alias("staged"),
        F.avg(stage).alias("mean_stage"),
        F.count_if(stage.isin(1, 2)).alias("_early"),
    )
    return counts.select(
        "detection_type",
        "detections",
        "staged",
        F.col("mean_stage").cast("double").alias("mean_stage"),
        percent("_early", "staged").alias("early_percent"),
    )


def detection_stage_trend(detection_metrics: DataFrame) -> DataFrame:
    """Detections per calendar month and stage number."""
    return detection_metrics.groupBy(
        F.trunc("detection_date", "month").alias("detection_month"),
        F.col("detection_details.stage_int").alias("stage_int"),
    ).agg(F.count(F.lit(1)).alias("detection_count"))


def first_detection_per_patient(detections: DataFrame) -> DataFrame:
    """Each patient's earliest dated detection, its type and stage, and the row count.

    Ties on the first date go to the least (cancer type, stage), NULL last,
    chosen with a partial ``min`` over a struct rather than a per-patient sort.
    """
    ct = F.col("cancer_type")
    st = F.col("detection_details.stage_int")
    date = F.col("detection_date")
    first = F.min(F.when(date.isNotNull(), F.struct(date, ct.isNull(), ct, st.isNull(), st)))
    per_patient = (
        detections.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("detection_rows"), first.alias("_first"))
    )
    return per_patient.select(
        "patient_id",
        "detection_rows",
        F.col("_first.detection_date").alias("first_detection_date"),
        F.col("_first.cancer_type").alias("first_cancer_type"),
        F.col("_first.stage_int").alias("first_stage_int"),
    )


def top_detection_patients(detections: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` patients with the most detection rows, ties to the smaller id.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of k rows per partition; only the final k rows are ranked.
    """
    counts = (
        detections.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("detection_rows"))
    )
    top = counts.orderBy(F.desc("detection_rows"), F.asc("patient_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("detection_rows"), F.asc("patient_id")))
    return top.select(rank.cast("int").alias("rank"), "patient_id", "detection_rows")


def orphan_detections(detections: DataFrame, details: DataFrame) -> DataFrame:
    """Detections naming a patient with no details record, per patient."""
    per_patient = (
        detections.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("detection_rows"),
            F.min("detection_date").alias("first_detection_date"),
            F.max("detection_date").alias("last_detection_date"),
        )
    )
    known = details.where(F.col("Patient_ID").isNotNull()).select(F.col("Patient_ID").alias("_pid")).distinct()
    return per_patient.join(known, F.col("patient_id") == F.col("_pid"), "left_anti")


def detection_reporting_lag(detection_rows: DataFrame, late_days: int = 30) -> DataFrame:
    """Days from detection date to file arrival, per raw cancer type."""
    date = parse_detection_date("detection_date")
    lag = F.datediff(F.to_date(F.col(ARRIVED_AT)), date)
    dated = detection_rows.select("cancer_type", lag.alias("lag_days")).where(F.col("lag_days").isNotNull())
    return dated.groupBy("cancer_type").agg(
        F.count(F.lit(1)).alias("dated_rows"),
        F.avg("lag_days").cast("double").alias("mean_lag_days"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
        F.count_if(F.col("lag_days") > late_days).alias("late_rows"),
    )


def approx_probability_quantiles(detections: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of readable probabilities per cancer type."""
    value = to_num("cancer_probability")
    readable = detections.select("cancer_type", value.alias("p")).where(
        F.col("cancer_type").isNotNull() & F.col("p").isNotNull()
    )
    return readable.groupBy("cancer_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("p", 0.5, accuracy).alias("p50"),
        F.percentile_approx("p", 0.9, accuracy).alias("p90"),
    )


# ------------------------------------------------------- patients, places


def approx_patients_by_suburb(details: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients per known suburb (HyperLogLog++ sketch per group)."""
    return (
        details.where(F.col("Patient_Address.Suburb").isNotNull())
        .groupBy(F.col("Patient_Address.Suburb").alias("Suburb"))
        .agg(F.approx_count_distinct("Patient_ID", rsd).alias("approx_patients"))
    )


def age_band_risk_matrix(details: DataFrame, scores: DataFrame) -> DataFrame:
    """Distinct patients per (age band, likelihood tier), details joined with scores."""
    bands = details.where(F.col("Patient_ID").isNotNull()).select("Patient_ID", "Age_Group").distinct()
    tiers = (
        scores.where(F.col("id").isNotNull())
        .select(F.col("id").alias("_sid"), "cancer_risk_group")
        .distinct()
    )
    pairs = bands.join(tiers, F.col("Patient_ID") == F.col("_sid"), "inner")
    return pairs.groupBy("Age_Group", "cancer_risk_group").agg(
        F.count_distinct("Patient_ID").alias("patient_count")
    )


def demographics_summary(details: DataFrame, demographics: DataFrame) -> DataFrame:
    """Distinct patients per (suburb, income band, language), details left-joined with demographics."""
    places = details.select("Patient_ID", F.col("Patient_Address.Suburb").alias("Suburb")).distinct()
    profiles = (
        demographics.where(F.col("Patient_ID").isNotNull())
        .select(
            F.col("Patient_ID").alias("_did"),
            F.col("income_profile.income_group").alias("income_group"),
            "primary_language",
        )
        .distinct()
    )
    joined = places.join(profiles, F.col("Patient_ID") == F.col("_did"), "left")
    return joined.groupBy("Suburb", "income_group", "primary_language").agg(
        F.count_distinct("Patient_ID").alias("patient_count")
    )


def suburb_detection_rate(details: DataFrame, detections: DataFrame) -> DataFrame:
    """Per suburb: distinct patients, how many have a detection, and the percentage."""
    residents = (
        details.where(F.col("Patient_ID").isNotNull() & F.col("Patient_Address.Suburb").isNotNull())
        .select(F.col("Patient_Address.Suburb").alias("Suburb"), "Patient_ID")
        .distinct()
    )
    detected = (
        detections.where(F.col("patient_id").isNotNull())
        .select(F.col("patient_id").alias("_did"))
        .distinct()
        .withColumn("_hit", F.lit(1))
    )
    joined = residents.join(detected, F.col("Patient_ID") == F.col("_did"), "left")
    counts = joined.groupBy("Suburb").agg(
        F.count(F.lit(1)).alias("patients"),
        F.count("_hit").alias("detected_patients"),
    )
    return counts.select(
        "Suburb", "patients", "detected_patients",
        percent("detected_patients", "patients").alias("detection_rate_percent"),
    )


def risk_factor_prevalence(factors: DataFrame) -> DataFrame:
    """Share of risk-factor rows with each factor present: always fifteen rows."""
    one_row = factors.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.coalesce(F.sum(f), F.lit(0)).cast("long").alias(f) for f in FACTORS],
    )
    parts = ", ".join(f"'{f}', `{f}`" for f in FACTORS)
    long = one_row.select("_total", F.expr(f"stack({len(FACTORS)}, {parts}) as (factor, flagged_rows)"))
    return long.select(
        "factor",
        F.col("flagged_rows").cast("long").alias("flagged_rows"),
        F.col("_total").alias("total_rows"),
        percent("flagged_rows", "_total").alias("prevalence_percent"),
    )


# ------------------------------------------------------- feeds, landing


def feed_key(feed_name: str) -> str:
    return FEEDS[feed_name].key


def latest_rows(feed_rows: DataFrame, feed_name: str) -> DataFrame:
    """Each patient's newest landed row: latest arrival, then file name, then row text."""
    feed = FEEDS[feed_name]
    payload = [c for c in feed.columns if c != feed.key]
    latest = latest_per_key(feed_rows, to_int(feed.key), [ARRIVED_AT, LANDING_FILE], payload)
    return latest.select(
        F.col("_key").alias("patient_id"), *payload, LANDING_FILE, ARRIVED_AT
    )


def latest_patient_details(detail_rows: DataFrame) -> DataFrame:
    return latest_rows(detail_rows, DETAILS.name)


def latest_demographics(demographic_rows: DataFrame) -> DataFrame:
    return latest_rows(demographic_rows, DEMOGRAPHICS.name)


def distinct_detection_events(detection_rows: DataFrame) -> DataFrame:
    """Collapse re-sent and repeated detection rows into distinct events with copy counts."""
    events = [c for c in DETECTIONS.columns if c != DETECTIONS.key]
    out = distinct_events(detection_rows, to_int(DETECTIONS.key), events, ARRIVED_AT, LANDING_FILE)
    return out.select(F.col("_key").alias("patient_id"), *events, "copies", "first_arrived_at", "first_landing_file")


def upsert_demographics(demographic_rows: DataFrame) -> DataFrame:
    """Demographics after upserting increment files in arrival order over the full load.

    The full-load rows come first; each increment file, in order of arrival
    time then name, replaces the stored rows of its keys.  The end state is
    every key's rows from its last file, with exact repeats collapsed.
    """
    payload = [c for c in DEMOGRAPHICS.columns if c != DEMOGRAPHICS.key]
    is_increment = ~F.col(LANDING_FILE).startswith(FULL_LOAD_PREFIX)
    rows = last_file_rows(
        demographic_rows,
        to_int(DEMOGRAPHICS.key),
        [is_increment, F.col(ARRIVED_AT), F.col(LANDING_FILE)],
    )
    return rows.select(F.col("_key").alias("patient_id"), *payload, LANDING_FILE, ARRIVED_AT).distinct()


def quarantine_counts(feed_rows: dict[str, DataFrame]) -> DataFrame:
    """Quarantined and clean rows per feed and landing file (keys that are not integers)."""
    parts = []
    for name, rows in feed_rows.items():
        bad = to_int(feed_key(name)).isNull()
        parts.append(
            rows.groupBy(LANDING_FILE)
            .agg(F.count_if(bad).alias("quarantined_rows"), F.count_if(~bad).alias("clean_rows"))
            .select(F.lit(name).alias("feed"), LANDING_FILE, "quarantined_rows", "clean_rows")
        )
    return _union(parts)


def quarantined_rows(feed_rows: dict[str, DataFrame]) -> DataFrame:
    """Every row with an unusable key: feed, raw key, landing file and arrival time."""
    parts = [
        rows.where(to_int(feed_key(name)).isNull()).select(
            F.lit(name).alias("feed"), F.col(feed_key(name)).alias("raw_key"), LANDING_FILE, ARRIVED_AT
        )
        for name, rows in feed_rows.items()
    ]
    return _union(parts)


def landing_file_audit(feed_rows: dict[str, DataFrame]) -> DataFrame:
    """Per feed and landed file: arrival, rows, distinct patients, bad keys and exact repeats.

    Rows are first collapsed to distinct rows with a copy count, so the
    repeat count and every other figure come from one two-level aggregate.
    """
    parts = []
    for name, rows in feed_rows.items():
        key = to_int(feed_key(name))
        distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_file = distinct_rows.groupBy(LANDING_FILE).agg(
            F.min(ARRIVED_AT).alias(ARRIVED_AT),
            F.sum("_copies").alias("row_count"),
            F.count_distinct(key).alias("distinct_patients"),
            F.sum(F.when(key.isNull(), F.col("_copies")).otherwise(0)).alias("bad_key_rows"),
            F.count(F.lit(1)).alias("_distinct"),
        )
        parts.append(
            per_file.select(
                F.lit(name).alias("feed"),
                LANDING_FILE,
                ARRIVED_AT,
                F.col("row_count").cast("long").alias("row_count"),
                "distinct_patients",
                F.col("bad_key_rows").cast("long").alias("bad_key_rows"),
                (F.col("row_count") - F.col("_distinct")).cast("long").alias("repeated_rows"),
            )
        )
    return _union(parts)


def quality_rules(feed_name: str) -> dict[str, Column]:
    """Named data-quality rules of a feed, as boolean Columns over its bronze text."""
    key = F.col(feed_key(feed_name))
    rules: dict[str, Column] = {
        "key_present": key.isNotNull() & (F.length(F.trim(key)) > 0),
        "key_integer": to_int(key).isNotNull(),
    }
    if feed_name == DETAILS.name:
        rules["birth_date_valid"] = parse_birth_date("date_of_birth").isNotNull()
        rules["suburb_present"] = extract_suburb("address").isNotNull()
    elif feed_name == DEMOGRAPHICS.name:
        rules["income_integer"] = to_int("annual_income_aud").isNotNull()
    elif feed_name == RISK_FACTORS.name:
        readable = F.lit(True)
        for f in FACTORS:
            readable = readable & flag_readable(f)
        rules["flags_readable"] = readable
    elif feed_name == DETECTIONS.name:
        rules["date_valid"] = parse_detection_date("detection_date").isNotNull()
        rules["probability_in_range"] = to_num("cancer_probability").between(0, 1)
    elif feed_name == RISK_SCORES.name:
        present = F.lit(True)
        for c in CANCERS:
            present = present & to_num(c).isNotNull()
        rules["likelihoods_present"] = present
        rules["total_integer"] = to_int("total_risk_score").isNotNull()
    return rules


def quality_expectations(feed_rows: dict[str, DataFrame]) -> DataFrame:
    """Pass and fail counts per named rule for each feed, one scan per feed."""
    return _union([rule_counts(rows, quality_rules(name), name) for name, rows in feed_rows.items()])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
