"""Output schemas of the main datasets, and the shape of their physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from screenlake.jobs import batch
from screenlake.jobs.layers import Layers
from screenlake.sources.feeds import CANCERS, FACTORS, SCORES

SCHEMAS = {
    "silver_details": "struct<Patient_ID:int,Patient_Name:struct<Title:string,First_Name:string,Surname:string>,"
    "Patient_Address:struct<Address:string,Suburb:string>,DOB:date,Mobile_Phone:string,Home_Phone:string,"
    "Work_Phone:string,Age:int,Age_Group:string,dataset_snapshot_date:date,Current_Environment:string>",
    "silver_demographics": "struct<Patient_ID:int,gender:string,marital_status:string,employment_status:string,"
    "education_level:string,ethnicity:string,primary_language:string,"
    "income_profile:struct<income:string,income_group:string,insurance:string>,"
    "socioeconomic_info:struct<education:string,employment:string,income:string,income_group:string>,"
    "dataset_snapshot_date:date,Current_Environment:string>",
    "silver_detections": "struct<patient_id:int,detection_date:date,detection_method:string,cancer_type:string,"
    "cancer_probability:string,detection_details:struct<stage_at_detection:string,stage_int:int,detection_type:string>,"
    "dataset_snapshot_date:date,Current_Environment:string>",
    "silver_risk_scores": "struct<id:int,age:int,gender:string,"
    + ",".join(f"{s}:int" for s in SCORES)
    + ",total_risk_score:int,"
    + ",".join(f"{c}:float" for c in CANCERS)
    + ",avg_cancer_probability:double,max_cancer_probability:double,cancer_risk_group:string,risk_group:string,"
    "dataset_snapshot_date:date,current_environment:string>",
    "silver_risk_factors": "struct<id:int,Age:string,gender:string,"
    + ",".join(f"{f}:int" for f in FACTORS)
    + ",risk_factor_count:int,risk_profile:struct<"
    + ",".join(f"{f}:int" for f in FACTORS)
    + ">,dataset_snapshot_date:date,Current_Environment:string>",
    "gold_patient_profile": "struct<Patient_ID:int,Patient_Name:struct<Title:string,First_Name:string,Surname:string>,"
    "Patient_Address:struct<Address:string,Suburb:string>,DOB:date,Mobile_Phone:string,Home_Phone:string,"
    "Work_Phone:string,Age:int,Age_Group:string,Gender:string,Marital_Status:string,Employment_Status:string,"
    "Education_Level:string,Ethnicity:string,Income_Profile:struct<income:float,income_group:string,insurance:string>,"
    "Socioeconomic_Info:struct<education:string,employment:string,income:float,income_group:string>,"
    "dataset_snapshot_date:date,Current_Environment:string>",
    "gold_age_group_detection_rate": "struct<age_group:string,detected_patients:bigint,total_patients:bigint,"
    "detection_rate_percent:double>",
    "gold_risk_vs_detection": "struct<risk_factor_count:int,avg_detection_probability:double,patient_count:bigint>",
    "recall_status_by_patient": "struct<patient_id:int,recall_status:string,max_cancer_probability:double,total_risk_score:int>",
    "patient_summary": "struct<patient_id:int,age_group:string,suburb:string,income_group:string,primary_language:string,"
    "risk_factor_count:int,recall_status:string,detection_rows:bigint>",
    "top_detection_patients": "struct<rank:int,patient_id:int,detection_rows:bigint>",
    "patient_identity_clusters": "struct<patient_id:int,cluster_id:int,cluster_size:bigint>",
    "quality_expectations": "struct<feed:string,rule:string,passed:bigint,failed:bigint>",
}


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_schema(spark, small, name):
    assert getattr(batch, name)(spark, small).schema.simpleString() == SCHEMAS[name]


def test_gold_risk_profile_columns(spark, small):
    cols = Layers(spark, small).gold_risk_profile.columns
    assert cols == [
        "patient_id", "age", "gender", *FACTORS, "risk_factor_count", "risk_profile", *SCORES, "total_risk_score",
        *CANCERS, "avg_cancer_probability", "max_cancer_probability", "cancer_risk_group", "score_based_risk_group",
        "dataset_snapshot_date", "current_environment",
    ]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["silver_details", "silver_demographics", "silver_risk_factors", "silver_detections", "silver_risk_scores"])
def test_silver_is_scan_filter_project(spark, small, name):
    plan = _plan(getattr(Layers(spark, small), name))
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(" in plan


@pytest.mark.parametrize(
    "name",
    ["gold_patient_profile", "gold_risk_profile", "recall_status_by_patient", "latest_patient_details", "patient_recall_list"],
)
def test_no_python_in_plans(spark, small, name):
    plan = _plan(getattr(Layers(spark, small), name))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(batch.detection_mix_by_type(spark, small))
    assert "ReadSchema: struct<patient_id:string,detection_method:string,cancer_type:string>" in plan


def test_risk_factor_count_is_sum_of_profile(spark, odd):
    factors = Layers(spark, odd).silver_risk_factors
    total = sum(F.col(f"risk_profile.{f}") for f in FACTORS)
    assert factors.where(F.col("risk_factor_count") != total).count() == 0


def test_rates_are_percentages(spark, odd):
    for df, col in [
        (batch.gold_age_group_detection_rate(spark, odd), "detection_rate_percent"),
        (batch.suburb_detection_rate(spark, odd), "detection_rate_percent"),
        (batch.risk_factor_prevalence(spark, odd), "prevalence_percent"),
    ]:
        assert df.where((F.col(col) < 0) | (F.col(col) > 100)).count() == 0


def test_insurance_summary_adds_up_for_unique_ids(spark, odd):
    profile = Layers(spark, odd).gold_patient_profile
    unique = profile.groupBy("Patient_ID").count().where("count = 1").select("Patient_ID")
    one_each = profile.join(unique, "Patient_ID")
    from screenlake.plans import gold

    summary = gold.gold_insurance_income_summary(one_each)
    total = summary.agg(F.sum("patient_count")).first()[0]
    assert total == one_each.where(F.col("Patient_ID").isNotNull()).select("Patient_ID").distinct().count()


def test_null_keys_skip_the_profile_join(spark, odd):
    profile = Layers(spark, odd).gold_patient_profile
    plan = _plan(profile)
    assert "xxhash64" in plan
    unkeyed = profile.where(F.col("Patient_ID").isNull())
    assert unkeyed.where(F.col("Income_Profile").isNotNull()).count() == 0
    details = Layers(spark, odd).silver_details
    assert unkeyed.count() == details.where(F.col("Patient_ID").isNull()).count()


def test_rename_by_position(spark):
    from screenlake.plans.bronze import rename_by_position
    from screenlake.sources.feeds import DETECTIONS

    df = spark.createDataFrame([tuple(str(i) for i in range(6))], ", ".join(f"c{i} string" for i in range(6)))
    assert rename_by_position(df, DETECTIONS).columns == list(DETECTIONS.columns)
