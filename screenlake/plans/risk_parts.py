"""Risk-profile reports computed from the factor and score tables without forming the profile.

The risk profile pairs every factor row of a patient with every score row
of that patient (or with no score when there is none).  A patient with a
factor rows and b score rows therefore has a x max(b, 1) profile rows, and a
patient holding a large share of both feeds would multiply out in the join.
The reports below only need, per patient, the set of score-row values and
the number of factor rows, so each side is reduced per patient first and
the results equal those computed over the profile itself:

* the statuses and maxima over a patient's profile rows are those of their
  score rows, or a single all-NULL row when they have none;
* every score row appears once per factor row, so sums over the profile
  are sums over score rows weighted by the factor-row count;
* factor rows with a NULL id give profile rows with NULL id and no scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlake.plans.reports import (
    RECALL_STATUSES,
    URGENT_PROBABILITY,
    URGENT_SCORE,
    recall_status,
)
from screenlake.sources.feeds import CANCERS

UNKNOWN = "Unknown"


def _factor_ids(factors: DataFrame) -> DataFrame:
    return factors.where(F.col("id").isNotNull()).select(F.col("id").alias("patient_id")).distinct()


def recall_status_by_patient(
    factors: DataFrame,
    scores: DataFrame,
    probability_threshold: float = URGENT_PROBABILITY,
    score_threshold: int = URGENT_SCORE,
) -> DataFrame:
    """The most severe recall status per patient, with the largest likelihood and total score."""
    status = recall_status(probability_threshold=probability_threshold, score_threshold=score_threshold)
    severity = F.when(status == "Urgent", 0).when(status == UNKNOWN, 1).otherwise(2)
    per_patient = (
        scores.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("_sid"))
        .agg(
            F.min(severity).alias("_severity"),
            F.max("max_cancer_probability").alias("max_cancer_probability"),
            F.max("total_risk_score").alias("total_risk_score"),
        )
    )
    joined = _factor_ids(factors).join(per_patient, F.col("patient_id") == F.col("_sid"), "left")
    label = F.element_at(
        F.array(*[F.lit(s) for s in RECALL_STATUSES]), F.coalesce(F.col("_severity"), F.lit(1)) + 1
    )
    return joined.select(
        "patient_id",
        label.alias("recall_status"),
        F.col("max_cancer_probability").cast("double").alias("max_cancer_probability"),
        F.col("total_risk_score").cast("int").alias("total_risk_score"),
    )


def _patient_groups(factors: DataFrame, scores: DataFrame, group_cols: dict, unmatched: dict) -> DataFrame:
    """Distinct (patient, group) pairs of the profile, from each side reduced per patient.

    A NULL id matches no score, so its profile rows get the ``unmatched`` groups too.
    """
    ids = factors.select(F.col("id").alias("patient_id")).distinct()
    pairs = (
        scores.where(F.col("id").isNotNull())
        .select(F.col("id").alias("_sid"), *[expr.alias(name) for name, expr in group_cols.items()])
        .distinct()
    )
    joined = ids.join(pairs, F.col("patient_id") == F.col("_sid"), "left")
    return joined.select(
        "patient_id",
        *[F.when(F.col("_sid").isNull(), F.lit(v)).otherwise(F.col(k)).alias(k) for k, v in unmatched.items()],
    )


def recall_counts(
    factors: DataFrame,
    scores: DataFrame,
    probability_threshold: float = URGENT_PROBABILITY,
    score_threshold: int = URGENT_SCORE,
) -> DataFrame:
    """Distinct patients per recall status over the risk profile."""
    status = recall_status(probability_threshold=probability_threshold, score_threshold=score_threshold)
    groups = _patient_groups(factors, scores, {"recall_status": status}, {"recall_status": UNKNOWN})
    return groups.groupBy("recall_status").agg(F.count_distinct("patient_id").alias("patient_count"))


def risk_segmentation(factors: DataFrame, scores: DataFrame) -> DataFrame:
    """Distinct patients per (likelihood tier, score tier) over the risk profile."""
    groups = _patient_groups(
        factors,
        scores,
        {"cancer_risk_group": F.col("cancer_risk_group"), "score_based_risk_group": F.col("risk_group")},
        {"cancer_risk_group": None, "score_based_risk_group": None},
    )
    groups = groups.select(
        "patient_id",
        F.col("cancer_risk_group").cast("string").alias("cancer_risk_group"),
        F.col("score_based_risk_group").cast("string").alias("score_based_risk_group"),
    )
    return groups.groupBy("cancer_risk_group", "score_based_risk_group").agg(
        F.count_distinct("patient_id").alias("patient_count")
    )


def cancer_likelihood_distribution(factors: DataFrame, scores: DataFrame) -> DataFrame:
    """Count, mean, minimum and maximum of each likelihood over the risk profile's rows.

    Each score row is weighted by its patient's number of factor rows.
    """
    weights = (
        factors.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("_fid"))
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    weighted = scores.where(F.col("id").isNotNull()).join(weights, F.col("id") == F.col("_fid"), "inner")
    aggs = []
    for c in CANCERS:
        v = F.col(c).cast("double")
        aggs += [
            F.sum(F.when(v.isNotNull(), F.col("_w")).otherwise(0)).alias(f"{c}__n"),
            F.sum(v * F.col("_w")).alias(f"{c}__sum"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    one_row = weighted.agg(*aggs)
    parts = ", ".join(
        f"'{c}', CAST(coalesce(`{c}__n`, 0) AS BIGINT), `{c}__sum` / nullif(`{c}__n`, 0), `{c}__min`, `{c}__max`"
        for c in CANCERS
    )
    return one_row.select(
        F.expr(
            f"stack({len(CANCERS)}, {parts}) as (cancer, value_count, mean_likelihood, min_likelihood, max_likelihood)"
        )
    )
