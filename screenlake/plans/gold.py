"""Gold datasets: patient-level joins and grouped summaries built from silver.

The two wide profiles (patient profile, risk profile) are row-level joins and
keep every matching pair, as downstream tools expect.  The grouped summaries
that only need per-patient multiplicities aggregate each side by patient
first (a map-side partial aggregate), then join one row per patient.  That
keeps a patient with a very large number of rows from multiplying out
through the join or landing in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlake.functions.rules import (
    DEFAULT_AS_OF,
    DEFAULT_ENV,
    as_decimal,
    exact_mean,
    percent,
    snapshot,
    to_num,
)
from screenlake.operators.joins import left_join_keyed, shuffled
from screenlake.sources.feeds import CANCERS, FACTORS, SCORES

# The silver-details columns that lead the patient profile.
PROFILE_DETAIL_COLUMNS = [
    "Patient_ID", "Patient_Name", "Patient_Address", "DOB", "Mobile_Phone",
    "Home_Phone", "Work_Phone", "Age", "Age_Group",
]

# Demographic columns of the profile and their silver sources.
PROFILE_DEMOGRAPHIC_COLUMNS = [
    ("Gender", "gender"),
    ("Marital_Status", "marital_status"),
    ("Employment_Status", "employment_status"),
    ("Education_Level", "education_level"),
    ("Ethnicity", "ethnicity"),
]

# Decimal type used for order-independent sums of likelihood values.
SUM_DECIMAL = "decimal(28,10)"
# Values from here on do not fit that type and are summed as doubles.
LARGE_VALUE = 1e9


def _stamp(as_of: dt.date | None, env: str) -> list:
    return snapshot(as_of or DEFAULT_AS_OF, env, env_name="current_environment")


def gold_patient_profile(
    details: DataFrame, demographics: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Silver details left-joined with silver demographics, with income as a number.

    Income text becomes FLOAT; text that is not a plain number ('52,000')
    gives NULL.  Both profile structs are NULL for details without a match.
    The environment label is carried over from the details row.
    """
    d = details.alias("d")
    g = demographics.alias("g")
    income = to_num(F.col("g.income_profile.income")).cast("float")
    matched = F.col("g.income_profile").isNotNull()
    joined = left_join_keyed(
        d, g, F.col("d.Patient_ID"), F.col("g.Patient_ID"), [F.col(f"d.{c}") for c in PROFILE_DETAIL_COLUMNS]
    )
    return joined.select(
        *[F.col(f"d.{c}").alias(c) for c in PROFILE_DETAIL_COLUMNS],
        *[F.col(f"g.{src}").alias(name) for name, src in PROFILE_DEMOGRAPHIC_COLUMNS],
        F.when(
            matched,
            F.struct(
                income.alias("income"),
                F.col("g.income_profile.income_group").alias("income_group"),
                F.col("g.income_profile.insurance").alias("insurance"),
            ),
        ).alias("Income_Profile"),
        F.when(
            F.col("g.socioeconomic_info").isNotNull(),
            F.struct(
                F.col("g.socioeconomic_info.education").alias("education"),
                F.col("g.socioeconomic_info.employment").alias("employment"),
                to_num(F.col("g.socioeconomic_info.income")).cast("float").alias("income"),
                F.col("g.socioeconomic_info.income_group").alias("income_group"),
            ),
        ).alias("Socioeconomic_Info"),
        F.lit(as_of).alias("dataset_snapshot_date"),
        F.col("d.Current_Environment").alias("Current_Environment"),
    )


def gold_risk_profile(
    factors: DataFrame, scores: DataFrame, as_of: dt.date = DEFAULT_AS_OF, env: str = DEFAULT_ENV
) -> DataFrame:
    """Risk factors left-joined with scores; patients without scores get NULL tiers."""
    f = factors.alias("f")
    s = scores.alias("s")
    joined = left_join_keyed(
        f, s, F.col("f.id"), F.col("s.id"), [F.col(f"f.{c}") for c in ["Age", "gender", *FACTORS]]
    )
    return joined.select(
        F.col("f.id").alias("patient_id"),
        F.col("f.Age").alias("age"),
        F.col("f.gender").alias("gender"),
        *[F.col(f"f.{c}").alias(c) for c in FACTORS],
        F.col("f.risk_factor_count").alias("risk_factor_count"),
        F.col("f.risk_profile").alias("risk_profile"),
        *[F.col(f"s.{c}").alias(c) for c in SCORES],
        F.col("s.total_risk_score").alias("total_risk_score"),
        *[F.col(f"s.{c}").alias(c) for c in CANCERS],
        F.col("s.avg_cancer_probability").alias("avg_cancer_probability"),
        F.col("s.max_cancer_probability").alias("max_cancer_probability"),
        F.col("s.cancer_risk_group").alias("cancer_risk_group"),
        F.col("s.risk_group").alias("score_based_risk_group"),
        *_stamp(as_of, env),
    )


def gold_detection_metrics(
    detections: DataFrame, as_of: dt.date = DEFAULT_AS_OF, env: str = DEFAULT_ENV
) -> DataFrame:
    """Silver detections re-stamped for the gold layer; nothing is aggregated."""
    return detections.select(
        "patient_id",
        "detection_date",
        "detection_method",
        "cancer_type",
        "cancer_probability",
        "detection_details",
        *_stamp(as_of, env),
    )


def gold_suburb_summary(
    profile: DataFrame, as_of: dt.date = DEFAULT_AS_OF, env: str = DEFAULT_ENV
) -> DataFrame:
    """Profile rows with a non-NULL id per known suburb; repeated rows count each time."""
    return (
        profile.where(F.col("Patient_Address.Suburb").isNotNull())
        .groupBy(F.col("Patient_Address.Suburb").alias("Suburb"))
        .agg(F.count("Patient_ID").alias("Total_Patients"))
        .select("Suburb", "Total_Patients", *_stamp(as_of, env))
    )


def gold_insurance_income_summary(
    profile: DataFrame, as_of: dt.date = DEFAULT_AS_OF, env: str = DEFAULT_ENV
) -> DataFrame:
    """Distinct patients per (insurance, income band); unmatched profiles form (NULL, NULL)."""
    return (
        profile.groupBy(
            F.col("Income_Profile.insurance").alias("insurance"),
            F.col("Income_Profile.income_group").alias("income_group"),
        )
        .agg(F.count_distinct("Patient_ID").alias("patient_count"))
        .select("insurance", "income_group", "patient_count", *_stamp(as_of, env))
    )


def gold_risk_vs_detection(factors: DataFrame, detections: DataFrame) -> DataFrame:
    """Mean detection probability and joined-row count per number of risk factors.

    Equivalent to grouping the inner join of factor rows and detection rows,
    but each side is first reduced to one row per patient: a patient with a
    factor rows and b detections contributes a x b joined rows.
    """
    value = to_num("cancer_probability")
    usual = F.abs(value) < LARGE_VALUE
    prob, large = F.when(usual, as_decimal(value).cast(SUM_DECIMAL)), F.when(~usual, value)
    per_factor = (
        factors.where(F.col("id").isNotNull())
        .groupBy("id", "risk_factor_count")
        .agg(F.count(F.lit(1)).alias("factor_rows"))
    )
    per_patient = (
        detections.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("detection_rows"),
            F.sum(prob).alias("prob_sum"),
            F.sum(large).alias("large_sum"),
            F.count(value).alias("prob_count"),
        )
    )
    joined = per_factor.join(shuffled(per_patient), F.col("id") == F.col("patient_id"), "inner")
    summary = joined.groupBy(
        F.coalesce(F.col("risk_factor_count"), F.lit(0)).alias("risk_factor_count")
    ).agg(
        # These types give a product that keeps all ten decimals.
        F.sum(F.col("factor_rows").cast("decimal(9,0)") * F.col("prob_sum").cast(SUM_DECIMAL)).alias("prob_sum"),
        F.sum(F.col("factor_rows") * F.col("large_sum")).alias("large_sum"),
        F.sum(F.col("factor_rows") * F.col("prob_count")).alias("prob_count"),
        F.sum(F.col("factor_rows") * F.col("detection_rows")).alias("patient_count"),
    )
    return summary.select(
        F.col("risk_factor_count").cast("int").alias("risk_factor_count"),
        exact_mean("prob_sum", "prob_count", "large_sum").alias("avg_detection_probability"),
        F.col("patient_count").cast("long").alias("patient_count"),
    ).orderBy("risk_factor_count")


def gold_age_group_detection_rate(
    details: DataFrame, factors: DataFrame, detections: DataFrame
) -> DataFrame:
    """Per age band: joined rows with a detection, all joined rows, and the percentage.

    The rows counted are those of details INNER JOIN factors LEFT JOIN
    detections on the patient id.  With c details rows in a band, r factor
    rows and k detections for one patient, that patient adds c*r*k detected
    rows and c*r*max(k, 1) rows in all, so each side is reduced per patient
    before joining.
    """
    per_band = (
        details.where(F.col("Patient_ID").isNotNull())
        .groupBy("Patient_ID", "Age_Group")
        .agg(F.count(F.lit(1)).alias("detail_rows"))
    )
    per_factor = (
        factors.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("factor_id"))
        .agg(F.count(F.lit(1)).alias("factor_rows"))
    )
    per_detection = (
        detections.where(F.col("patient_id").isNotNull())
        .groupBy(F.col("patient_id").alias("detection_id"))
        .agg(F.count(F.lit(1)).alias("detections"))
    )
    joined = per_band.join(shuffled(per_factor), F.col("Patient_ID") == F.col("factor_id"), "inner").join(
        shuffled(per_detection), F.col("Patient_ID") == F.col("detection_id"), "left"
    )
    k = F.coalesce(F.col("detections"), F.lit(0))
    weight = F.col("detail_rows") * F.col("factor_rows")
    counts = joined.groupBy(F.col("Age_Group").alias("age_group")).agg(
        F.sum(weight * k).cast("long").alias("detected_patients"),
        F.sum(weight * F.greatest(k, F.lit(1))).cast("long").alias("total_patients"),
    )
    return counts.select(
        "age_group",
        "detected_patients",
        "total_patients",
        percent("detected_patients", "total_patients").alias("detection_rate_percent"),
    )


def sample_trips(trips: DataFrame) -> DataFrame:
    """Template view: pickup zip and fare of each trip."""
    return trips.select("pickup_zip", "fare_amount")


def sample_zone_fares(trips_view: DataFrame) -> DataFrame:
    """Template view: total fare per pickup zip, summed exactly so row order cannot change it."""
    return trips_view.groupBy("pickup_zip").agg(
        F.sum(as_decimal(F.col("fare_amount").cast("double"))).cast("double").alias("total_fare")
    )
