"""Silver datasets: one typed, enriched table per feed.

Every builder is a single scan-filter-project over its bronze table: no join,
no aggregate and therefore no shuffle.  Rows whose raw key is NULL are
dropped before the key is converted, so a junk key such as 'abc' keeps its
row with a NULL typed key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlake.functions.rules import (
    DEFAULT_AS_OF,
    DEFAULT_ENV,
    age_band,
    age_years,
    detection_type,
    extract_suburb,
    flag_to_int,
    income_band,
    insurance_class,
    parse_birth_date,
    parse_detection_date,
    recode_language,
    round_float,
    score_tier,
    snapshot,
    stage_ordinal,
    sum_columns,
    tier_of_percent,
    to_int,
    validate_phone,
)
from screenlake.sources.feeds import CANCERS, FACTORS, SCORES


def silver_details(bronze: DataFrame, as_of: dt.date = DEFAULT_AS_OF, env: str = DEFAULT_ENV) -> DataFrame:
    """Typed id, name and address structs, suburb, birth date, checked phones, age and band."""
    typed = bronze.where(F.col("id").isNotNull()).select(
        to_int("id").alias("Patient_ID"),
        F.struct(
            F.col("title").alias("Title"),
            F.col("first_name").alias("First_Name"),
            F.col("surname").alias("Surname"),
        ).alias("Patient_Name"),
        F.struct(
            F.col("address").alias("Address"),
            extract_suburb("address").alias("Suburb"),
        ).alias("Patient_Address"),
        parse_birth_date("date_of_birth").alias("DOB"),
        F.col("mobile").alias("Mobile_Phone"),
        validate_phone("home_phone").alias("Home_Phone"),
        validate_phone("work_phone").alias("Work_Phone"),
    )
    age = age_years("DOB", as_of)
    return typed.select(
        "*",
        age.alias("Age"),
        age_band(age).alias("Age_Group"),
        *snapshot(as_of, env),
    )


def silver_demographics(bronze: DataFrame, as_of: dt.date = DEFAULT_AS_OF, env: str = DEFAULT_ENV) -> DataFrame:
    """Typed id, recoded language, and income and socio-economic profile structs."""
    group = income_band("annual_income_aud")
    return bronze.where(F.col("id").isNotNull()).select(
        to_int("id").alias("Patient_ID"),
        "gender",
        "marital_status",
        "employment_status",
        "education_level",
        "ethnicity",
        recode_language("primary_language").alias("primary_language"),
        F.struct(
            F.col("annual_income_aud").alias("income"),
            group.alias("income_group"),
            insurance_class("insurance_type").alias("insurance"),
        ).alias("income_profile"),
        F.struct(
            F.col("education_level").alias("education"),
            F.col("employment_status").alias("employment"),
            F.col("annual_income_aud").alias("income"),
            group.alias("income_group"),
        ).alias("socioeconomic_info"),
        *snapshot(as_of, env),
    )


def silver_risk_factors(bronze: DataFrame, as_of: dt.date = DEFAULT_AS_OF, env: str = DEFAULT_ENV) -> DataFrame:
    """0/1 flags for the fifteen factors, their count and a profile struct.

    Age stays as landed text.
    """
    flags = bronze.where(F.col("id").isNotNull()).select(
        to_int("id").alias("id"),
        F.col("age").alias("Age"),
        "gender",
        *[flag_to_int(f).alias(f) for f in FACTORS],
    )
    return flags.select(
        "id",
        "Age",
        "gender",
        *FACTORS,
        sum_columns([F.col(f) for f in FACTORS]).cast("int").alias("risk_factor_count"),
        F.struct(*[F.col(f) for f in FACTORS]).alias("risk_profile"),
        *snapshot(as_of, env),
    )


def silver_detections(bronze: DataFrame, as_of: dt.date = DEFAULT_AS_OF, env: str = DEFAULT_ENV) -> DataFrame:
    """Typed patient id and date, stage number and detection type."""
    return bronze.where(F.col("patient_id").isNotNull()).select(
        to_int("patient_id").alias("patient_id"),
        parse_detection_date("detection_date").alias("detection_date"),
        "detection_method",
        "cancer_type",
        "cancer_probability",
        F.struct(
            F.col("stage_at_detection"),
            stage_ordinal("stage_at_detection").alias("stage_int"),
            detection_type("detection_method").alias("detection_type"),
        ).alias("detection_details"),
        *snapshot(as_of, env),
    )


def silver_risk_scores(
    bronze: DataFrame, as_of: dt.date = DEFAULT_AS_OF, env: str = DEFAULT_ENV, keep: list[str] | None = None
) -> DataFrame:
    """Typed scores, rounded likelihoods, their mean and maximum and both tiers.

    Mean, maximum and likelihood tier read the unrounded bronze values, never
    the rounded outputs.  The row sum, maximum and tier input are computed
    once in an inner projection and reused, which keeps the generated code
    small enough to be compiled.  Columns named in ``keep`` are passed
    through at the end.
    """
    keep = keep or []
    total = to_int("total_risk_score")
    typed = bronze.where(F.col("id").isNotNull()).select(
        to_int("id").alias("id"),
        to_int("age").alias("age"),
        "gender",
        *[to_int(s).alias(s) for s in SCORES],
        total.alias("total_risk_score"),
        *CANCERS,
        sum_columns([F.col(c) for c in CANCERS]).alias("_sum"),
        F.greatest(*[F.col(c) for c in CANCERS]).alias("_max"),
        F.greatest(*[F.col(c) * F.lit(100.0) for c in CANCERS]).alias("_p"),
        *keep,
    )
    return typed.select(
        "id",
        "age",
        "gender",
        *SCORES,
        "total_risk_score",
        *[round_float(c).alias(c) for c in CANCERS],
        F.round(F.col("_sum") / F.lit(float(len(CANCERS))), 2).alias("avg_cancer_probability"),
        F.round(F.col("_max"), 2).alias("max_cancer_probability"),
        tier_of_percent(F.col("_p")).alias("cancer_risk_group"),
        score_tier("total_risk_score").alias("risk_group"),
        *snapshot(as_of, env, env_name="current_environment"),
        *keep,
    )


SILVER_BUILDERS = {
    "silver_details": silver_details,
    "silver_demographics": silver_demographics,
    "silver_risk_factors": silver_risk_factors,
    "silver_detections": silver_detections,
    "silver_risk_scores": silver_risk_scores,
}
