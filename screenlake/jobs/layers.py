"""Lazy bronze, silver and gold views over a folder of feed tables.

``Layers`` wires the builders together for one folder of feed tables and
one snapshot date.  Nothing is computed until a returned DataFrame is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from screenlake.functions.rules import DEFAULT_AS_OF
from screenlake.plans import bronze, gold, reports, risk_parts, silver
from screenlake.sources.feed_tables import read_feed_table
from screenlake.sources.feeds import DEMOGRAPHICS, DETAILS, DETECTIONS, FEEDS, RISK_FACTORS, RISK_SCORES


class Layers:
    def __init__(self, spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF):
        self.spark = spark
        self.tables_dir = tables_dir
        self.as_of = as_of

    # Landed rows with landing metadata.
    def rows(self, feed: str) -> DataFrame:
        return read_feed_table(self.spark, self.tables_dir, feed)

    def all_rows(self) -> dict[str, DataFrame]:
        return {name: self.rows(name) for name in FEEDS}

    # Bronze.
    def bronze(self, feed: str) -> DataFrame:
        return bronze.to_bronze(self.rows(feed), feed)

    # Silver.
    @property
    def silver_details(self) -> DataFrame:
        return silver.silver_details(self.bronze(DETAILS.name), self.as_of)

    @property
    def silver_demographics(self) -> DataFrame:
        return silver.silver_demographics(self.bronze(DEMOGRAPHICS.name), self.as_of)

    @property
    def silver_risk_factors(self) -> DataFrame:
        return silver.silver_risk_factors(self.bronze(RISK_FACTORS.name), self.as_of)

    @property
    def silver_detections(self) -> DataFrame:
        return silver.silver_detections(self.bronze(DETECTIONS.name), self.as_of)

    @property
    def silver_risk_scores(self) -> DataFrame:
        return silver.silver_risk_scores(self.bronze(RISK_SCORES.name), self.as_of)

    # Gold.
    @property
    def gold_patient_profile(self) -> DataFrame:
        return gold.gold_patient_profile(self.silver_details, self.silver_demographics, self.as_of)

    @property
    def gold_risk_profile(self) -> DataFrame:
        return gold.gold_risk_profile(self.silver_risk_factors, self.silver_risk_scores, self.as_of)

    @property
    def gold_detection_metrics(self) -> DataFrame:
        return gold.gold_detection_metrics(self.silver_detections, self.as_of)

    # Shared report inputs.
    @property
    def recall_status_by_patient(self) -> DataFrame:
        return risk_parts.recall_status_by_patient(self.silver_risk_factors, self.silver_risk_scores)

    @property
    def latest_patient_details(self) -> DataFrame:
        return reports.latest_patient_details(self.rows(DETAILS.name))

    @property
    def latest_demographics(self) -> DataFrame:
        return reports.latest_demographics(self.rows(DEMOGRAPHICS.name))

    @property
    def patient_recall_list(self) -> DataFrame:
        return reports.patient_recall_list(self.recall_status_by_patient, self.latest_patient_details)
