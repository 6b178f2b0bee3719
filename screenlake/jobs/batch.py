"""Batch jobs over a folder of feed tables: each takes ``(spark, tables_dir)``.

Jobs whose result is a table of the lake write it to a fresh folder under
the session's checkpoint folder and return the stored table read back, so
what the caller sees is what was stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.jobs.layers import Layers
from screenlake.functions.rules import to_int
from screenlake.operators import propensity
from screenlake.operators.quality import split_by_key
from screenlake.plans import bronze, drift, gold, identity, loads, matching, patients, reminders, reports, risk_parts, silver, trend
from screenlake.plans.loads import in_parallel
from screenlake.sources.feed_tables import read_feed_table, read_table
from screenlake.sources.feeds import ARRIVED_AT, DEMOGRAPHICS, DETAILS, DETECTIONS, FEEDS, RISK_FACTORS, RISK_SCORES
from screenlake.sources.store import LakeStore, new_work_root


def _store(spark: SparkSession, label: str) -> LakeStore:
    return LakeStore(spark, new_work_root(spark, label))


def _stored(spark: SparkSession, layer: str, name: str, df: DataFrame) -> DataFrame:
    return _store(spark, name).write(df, layer, name)


# ---------------------------------------------------------------- bronze


def _bronze_job(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    feed, build = bronze.BRONZE_BUILDERS[name]
    store = _store(spark, name)
    store.write_bronze_full(build(read_feed_table(spark, tables_dir, feed)), feed.name)
    return store.read_bronze(feed.name)


def bronze_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze identity feed: landed detail rows under snake_case names, as text."""
    return _bronze_job(spark, tables_dir, "bronze_details")


def bronze_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze demographics feed, as text."""
    return _bronze_job(spark, tables_dir, "bronze_demographics")


def bronze_risk_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze risk-factor feed: the fifteen raw flags, age and gender, as text."""
    return _bronze_job(spark, tables_dir, "bronze_risk_factors")


def bronze_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze detection feed, as text."""
    return _bronze_job(spark, tables_dir, "bronze_detections")


def bronze_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze score feed with the eight likelihoods read as numbers and scaled by ten."""
    return _bronze_job(spark, tables_dir, "bronze_risk_scores")


def bronze_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten rows of the bronze details table, for inspection."""
    return bronze.preview(Layers(spark, tables_dir).bronze("patient_details"), 10)


# ---------------------------------------------------------------- silver


def silver_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver patient details, stored: typed id, name and address structs, birth date, checked phones, age band."""
    return _stored(spark, "silver", "patient_details", Layers(spark, tables_dir).silver_details)


def silver_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver demographics, stored: recoded language, income band and insurance class in two profile structs."""
    return _stored(spark, "silver", "patient_demographics", Layers(spark, tables_dir).silver_demographics)


def silver_risk_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver risk factors, stored: fifteen 0/1 flags, their count and a profile struct."""
    return _stored(spark, "silver", "patient_risk_factors", Layers(spark, tables_dir).silver_risk_factors)


def silver_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver detections, stored: typed id and date, stage number and detection type."""
    return _stored(spark, "silver", "patient_cancer_detection", Layers(spark, tables_dir).silver_detections)


def silver_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver risk scores, stored: typed scores, rounded likelihoods, mean, maximum and both tiers."""
    return _stored(spark, "silver", "patient_risk_scores", Layers(spark, tables_dir).silver_risk_scores)


# ------------------------------------------------------------------ gold


def gold_patient_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold patient profile, stored: silver details left-joined with silver demographics."""
    return _stored(spark, "gold", "patient_details_agg", Layers(spark, tables_dir).gold_patient_profile)


def gold_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold risk profile, stored: silver risk factors left-joined with silver risk scores."""
    return _stored(spark, "gold", "patient_risk_profile_agg", Layers(spark, tables_dir).gold_risk_profile)


def gold_detection_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold detection table, stored: silver detections re-stamped for the gold layer."""
    return _stored(
        spark, "gold", "patient_cancer_detection_metrics", Layers(spark, tables_dir).gold_detection_metrics
    )


def _stored_profile(spark: SparkSession, tables_dir: str) -> tuple[LakeStore, DataFrame, Layers]:
    layers = Layers(spark, tables_dir)
    store = _store(spark, "profile")
    profile = store.write(layers.gold_patient_profile, "gold", "patient_details_agg")
    return store, profile, layers


def gold_suburb_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile rows per known suburb, computed from the stored patient profile."""
    store, profile, layers = _stored_profile(spark, tables_dir)
    return store.write(gold.gold_suburb_summary(profile, layers.as_of), "gold", "suburb_patient_summary")


def gold_insurance_income_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patients per insurance class and income band, from the stored profile."""
    store, profile, layers = _stored_profile(spark, tables_dir)
    return store.write(
        gold.gold_insurance_income_summary(profile, layers.as_of), "gold", "insurance_income_summary"
    )


def gold_risk_vs_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean detection probability and joined-row count per risk-factor count, stored."""
    layers = Layers(spark, tables_dir)
    return _stored(
        spark, "gold", "risk_vs_detection_probability",
        gold.gold_risk_vs_detection(layers.silver_risk_factors, layers.silver_detections),
    ).orderBy("risk_factor_count")


def gold_age_group_detection_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detected rows, all rows and detection rate per age band, stored."""
    layers = Layers(spark, tables_dir)
    return _stored(
        spark, "gold", "age_group_detection_rate",
        gold.gold_age_group_detection_rate(
            layers.silver_details, layers.silver_risk_factors, layers.silver_detections
        ),
    )


# --------------------------------------------------------------- reports


def recall_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patients per recall status over the risk profile."""
    layers = Layers(spark, tables_dir)
    return risk_parts.recall_counts(layers.silver_risk_factors, layers.silver_risk_scores)


def recall_status_by_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most severe recall status per patient, with the largest likelihood and total score."""
    return Layers(spark, tables_dir).recall_status_by_patient


def risk_segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patients per likelihood tier and score tier over the risk profile."""
    layers = Layers(spark, tables_dir)
    return risk_parts.risk_segmentation(layers.silver_risk_factors, layers.silver_risk_scores)


def cancer_likelihood_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, minimum and maximum of each likelihood over the risk profile's rows."""
    layers = Layers(spark, tables_dir)
    return risk_parts.cancer_likelihood_distribution(layers.silver_risk_factors, layers.silver_risk_scores)


def detection_stage_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections per calendar month and stage number."""
    return reports.detection_stage_trend(Layers(spark, tables_dir).gold_detection_metrics)


def demographics_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patients per suburb, income band and primary language."""
    layers = Layers(spark, tables_dir)
    return reports.demographics_summary(layers.silver_details, layers.silver_demographics)


def insurance_recall_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients per insurance class and recall status."""
    layers = Layers(spark, tables_dir)
    return reports.insurance_recall_counts(layers.recall_status_by_patient, layers.latest_demographics)


def recall_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patients per primary language and recall status."""
    layers = Layers(spark, tables_dir)
    return reports.recall_by_language(layers.recall_status_by_patient, layers.silver_demographics)


def patient_recall_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Urgent recall contact list, written as a gold table."""
    return _stored(spark, "gold", "patient_recall_list", Layers(spark, tables_dir).patient_recall_list)


def recall_audit_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible one-percent sample of the urgent recall list, chosen by patient id."""
    return reports.recall_audit_sample(Layers(spark, tables_dir).patient_recall_list)


def patient_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per known patient, stored as a gold table."""
    layers = Layers(spark, tables_dir)
    return _stored(
        spark, "gold", "patient_summary",
        reports.patient_summary(
            layers.latest_patient_details,
            layers.latest_demographics,
            layers.silver_risk_factors,
            layers.recall_status_by_patient,
            layers.silver_detections,
            layers.as_of,
        ),
    )


def urgent_without_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Urgent recall patients with no detection on record, with suburb and mobile."""
    layers = Layers(spark, tables_dir)
    return reports.urgent_without_detection(
        layers.recall_status_by_patient, layers.silver_detections, layers.latest_patient_details
    )


def detection_rate_by_likelihood_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patients, detected patients and rate per modelled likelihood tier."""
    layers = Layers(spark, tables_dir)
    return reports.detection_rate_by_likelihood_tier(layers.gold_risk_profile, layers.silver_detections)


def detection_mix_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection rows and distinct patients per cancer type and detection type."""
    return reports.detection_mix_by_type(Layers(spark, tables_dir).silver_detections)


def stage_by_detection_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage mix per detection type: rows, staged rows, mean stage, early-stage share."""
    return reports.stage_by_detection_type(Layers(spark, tables_dir).silver_detections)


def first_detection_per_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's earliest dated detection with its type and stage, and their row count."""
    return reports.first_detection_per_patient(Layers(spark, tables_dir).silver_detections)


def top_detection_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten patients with the most detection rows."""
    return reports.top_detection_patients(Layers(spark, tables_dir).silver_detections, 10)


def orphan_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections naming a patient with no details record, per patient."""
    layers = Layers(spark, tables_dir)
    return reports.orphan_detections(layers.silver_detections, layers.silver_details)


def detection_reporting_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from detection date to file arrival, per cancer type."""
    return reports.detection_reporting_lag(Layers(spark, tables_dir).rows(DETECTIONS.name))


def approx_probability_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of detection probability per cancer type."""
    return reports.approx_probability_quantiles(Layers(spark, tables_dir).silver_detections)


def approx_patients_by_suburb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct patients per suburb."""
    return reports.approx_patients_by_suburb(Layers(spark, tables_dir).silver_details)


def age_band_risk_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patients per age band and likelihood tier."""
    layers = Layers(spark, tables_dir)
    return reports.age_band_risk_matrix(layers.silver_details, layers.silver_risk_scores)


def suburb_detection_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per suburb: distinct patients, those with a detection, and the percentage."""
    layers = Layers(spark, tables_dir)
    return reports.suburb_detection_rate(layers.silver_details, layers.silver_detections)


def risk_factor_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of risk-factor rows with each factor present."""
    return reports.risk_factor_prevalence(Layers(spark, tables_dir).silver_risk_factors)


def latest_patient_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's newest details row across all landed files."""
    return Layers(spark, tables_dir).latest_patient_details


def latest_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's newest demographics row across all landed files."""
    return Layers(spark, tables_dir).latest_demographics


def distinct_detection_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct detection events with copy counts and first arrival."""
    return reports.distinct_detection_events(Layers(spark, tables_dir).rows(DETECTIONS.name))


def upsert_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demographics after upserting every increment file in arrival order, written as a table."""
    rows = Layers(spark, tables_dir).rows("patient_demographics")
    return _stored(spark, "silver", "demographics_upserted", reports.upsert_demographics(rows))


def quarantine_invalid_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and landed file, quarantined and clean rows.

    Each feed's quarantined rows are written unchanged, with their landing
    file and arrival time, to ``bronze/quarantine_<feed>``; only clean rows
    go on to the feed's bronze table.
    """
    layers = Layers(spark, tables_dir)
    rows = layers.all_rows()
    store = _store(spark, "quarantine")

    def split(name: str) -> None:
        clean, quarantined = split_by_key(rows[name], to_int(FEEDS[name].key))
        store.write(quarantined, "bronze", f"quarantine_{name}")
        store.write_bronze_full(bronze.to_bronze(clean, name), name)

    in_parallel([lambda name=name: split(name) for name in rows])
    return reports.quarantine_counts(rows)


def landing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and landed file: arrival, rows, distinct patients, bad keys and exact repeats."""
    return reports.landing_file_audit(Layers(spark, tables_dir).all_rows())


def quality_expectations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass and fail counts per data-quality rule for each feed."""
    layers = Layers(spark, tables_dir)
    return reports.quality_expectations({name: layers.rows(name) for name in FEEDS})


def patient_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of patient ids linked by shared mobiles or identical name and birth date."""
    return identity.patient_identity_clusters(spark, Layers(spark, tables_dir).silver_details)


def patient_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was on file about each patient at any time, stored with validity periods."""
    layers = Layers(spark, tables_dir)
    history = patients.patient_history(layers.rows(DETAILS.name), layers.rows(DEMOGRAPHICS.name))
    return _stored(spark, "gold", "patient_history", history)


def person_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored master record per person, merging ids that are probably the same one."""
    layers = Layers(spark, tables_dir)
    clusters = identity.patient_identity_clusters(spark, layers.silver_details)
    people = patients.person_master(clusters, layers.rows(DETAILS.name), layers.recall_status_by_patient, layers.rows(DETECTIONS.name))
    return _stored(spark, "gold", "person_master", people)


def research_extract(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """A stored extract for researchers without ids or rare combinations of traits."""
    return _stored(spark, "gold", "research_extract", patients.research_extract(patient_summary(spark, tables_dir), key))


def recall_status_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients under each recall status after every requested load run."""
    requests = read_table(spark, tables_dir, "load_requests")
    rows = Layers(spark, tables_dir).rows
    return trend.recall_status_trend(requests, rows(RISK_FACTORS.name), rows(RISK_SCORES.name))


def recall_reminders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reminders to urgent patients after every requested load run, repeated until they are seen."""
    rows = Layers(spark, tables_dir).rows
    requests = read_table(spark, tables_dir, "load_requests")
    return reminders.recall_reminders(_store(spark, "reminders"), requests, rows(RISK_FACTORS.name), rows(RISK_SCORES.name), rows(DETECTIONS.name))


def recall_backtest(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = dt.datetime(2025, 2, 1)) -> DataFrame:
    """Detections from a cutoff on, per recall status as it was known before the cutoff."""
    layers = Layers(spark, tables_dir)
    known = lambda feed: bronze.to_bronze(layers.rows(feed.name).where(F.col(ARRIVED_AT) < F.lit(cutoff).cast("timestamp_ntz")), feed)
    status = risk_parts.recall_status_by_patient(silver.silver_risk_factors(known(RISK_FACTORS)), silver.silver_risk_scores(known(RISK_SCORES)))
    return reports.recall_backtest(status, layers.silver_detections, cutoff.date())


def matched_controls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every cancer type, each patient who has it paired with a similar one who doesn't; stored."""
    layers, store = Layers(spark, tables_dir), _store(spark, "matching")
    people = store.write(matching.patients_in_cells(layers.latest_patient_details, layers.latest_demographics, layers.silver_risk_factors, layers.as_of), "gold", "patient_cells")
    cases = store.write(matching.cases_of(people, layers.silver_detections), "gold", "cases")
    plan = store.write(matching.plan_pairs(people, cases), "gold", "pairing_plan")
    return store.write(matching.matched_controls(people, cases, plan), "gold", "matched_controls")


def feed_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New codes and shifted shares in each coded column of each landed file, against the files before it."""
    return drift.feed_drift(Layers(spark, tables_dir).all_rows())


def detection_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on patients with id % 5 != 0, store the model, and score every profiled patient."""
    layers = Layers(spark, tables_dir)
    examples = propensity.patient_features(
        layers.silver_risk_factors, layers.silver_risk_scores, layers.silver_detections
    )
    store = _store(spark, "propensity")
    stored = store.write(examples, "gold", "propensity_examples")
    training, _ = propensity.holdout(stored)
    model_path = store.path("gold", "propensity_model")
    propensity.fit_propensity(training).write().overwrite().save(model_path)
    model = propensity.load_propensity(model_path)
    return store.write(propensity.score_patients(model, stored), "gold", "detection_propensity")


# ----------------------------------------------------------------- loads


def load_mode_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load mode (full or incremental) chosen for each requested run."""
    return loads.load_mode_dispatch(read_table(spark, tables_dir, "load_requests"))


def silver_gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store bronze from every landed row, then rebuild silver and gold from it: 12 dataset counts.

    The stored tables are registered under ``refreshed_silver`` and ``refreshed_gold``, tagged with their layer.
    """
    store = _store(spark, "refresh")
    in_parallel([
        lambda feed=feed: store.write_bronze_full(
            bronze.to_bronze(read_feed_table(spark, tables_dir, feed), feed), feed.name
        )
        for feed in FEEDS.values()
    ])
    return loads.refresh(spark, store, catalog="refreshed")
