"""Detection propensity: a logistic model of "has a detection" from risk factors and scores.

Features are built per patient with grouped aggregates over the factor and
score tables, the label with a join against the distinct detected ids, and
the model is fitted with Spark ML so training is distributed like any other
stage.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlake.sources.feeds import FACTORS, SCORES

NUMERIC_FEATURES = [*FACTORS, *SCORES, "total_risk_score", "risk_factor_count"]


def patient_features(factors: DataFrame, scores: DataFrame, detections: DataFrame) -> DataFrame:
    """One example per patient with a factor row: feature means, gaps as 0, and a label.

    The means equal those over the patient's risk-profile rows (every factor
    row pairs with every score row), but each side is averaged per patient
    on its own, so a patient with many rows on both sides never multiplies.
    ``scores_missing`` marks patients with no total score at all.
    """
    factor_cols = [*FACTORS, "risk_factor_count"]
    score_cols = [*SCORES, "total_risk_score"]
    per_factor = (
        factors.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("patient_id"))
        .agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in factor_cols])
    )
    per_score = (
        scores.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("_sid"))
        .agg(
            *[F.avg(F.col(c).cast("double")).alias(c) for c in score_cols],
            F.count("total_risk_score").alias("_scored"),
        )
    )
    detected = (
        detections.where(F.col("patient_id").isNotNull())
        .select(F.col("patient_id").alias("_did"))
        .distinct()
    )
    labelled = per_factor.join(per_score, F.col("patient_id") == F.col("_sid"), "left").join(
        detected, F.col("patient_id") == F.col("_did"), "left"
    )
    return labelled.select(
        "patient_id",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES],
        (F.coalesce(F.col("_scored"), F.lit(0)) == 0).cast("double").alias("scores_missing"),
        F.col("_did").isNotNull().cast("double").alias("label"),
    )


def fit_propensity(examples: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit assembler, scaler and logistic regression on the given examples."""
    inputs = [*NUMERIC_FEATURES, "scores_missing"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_features", labelCol="label", regParam=reg_param, maxIter=50),
        ]
    )
    return pipeline.fit(examples)


def load_propensity(path: str) -> PipelineModel:
    """A stored propensity model.

    Scoring uses the stored model rather than the one just fitted: a fitted
    model keeps its training summary, which refers back to the session and
    cannot be shipped to executors once the session has recorded observed
    metrics.
    """
    return PipelineModel.load(path)


def score_patients(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """detection_score in [0, 1] for every example."""
    scored = model.transform(examples)
    return scored.select(
        F.col("patient_id").cast("int").alias("patient_id"),
        vector_to_array("probability")[1].cast("double").alias("detection_score"),
    )


def holdout(examples: DataFrame, folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """(training, held-out) split by patient id: ids divisible by ``folds`` are held out."""
    held = F.pmod(F.col("patient_id"), F.lit(folds)) == 0
    return examples.where(~held), examples.where(held)
