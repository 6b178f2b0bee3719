"""The scheduled screening process for one request: load, rebuild silver and gold, publish the dashboard.

Every step records its datasets when it is done.  A run that stops and is started again
skips the recorded steps and repeats the one it was in, which replaces whatever
that step had written, so it ends with the same tables.  A request that has
finished is not run again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.plans import loads, reports, risk_parts
from screenlake.sources.store import LakeStore

DATASETS = "dataset string, layer string, row_count bigint, snapshot_date date"


def refresh_dashboard(store: LakeStore) -> DataFrame:
    """Store the five dashboard tables from stored silver and gold; dataset, layer and row_count of each."""
    silver = {name: store.read("silver", name) for name, _, _ in loads.SILVER_DATASETS}
    risk = silver["silver_risk_factors"], silver["silver_risk_scores"]
    tables = {
        "recall_counts": risk_parts.recall_counts(*risk),
        "risk_segmentation": risk_parts.risk_segmentation(*risk),
        "cancer_likelihood_distribution": risk_parts.cancer_likelihood_distribution(*risk),
        "detection_stage_trend": reports.detection_stage_trend(store.read("gold", "gold_detection_metrics")),
        "demographics_summary": reports.demographics_summary(silver["silver_details"], silver["silver_demographics"]),
    }
    counts = loads.in_parallel([lambda name=name, rows=rows: store.write(rows, "dashboard", name).count() for name, rows in tables.items()])
    rows = [(name, "dashboard", n) for name, n in zip(tables, counts, strict=True)]
    return store.spark.createDataFrame(rows, "dataset string, layer string, row_count bigint")


def run_request(
    spark: SparkSession, run_id: int, mode: str, as_of: dt.date, landing_dir: str, root: str, catalog: str | None = None
) -> DataFrame:
    """Run the whole process for one request; 22 datasets with their layer, rows and snapshot date."""
    store = LakeStore(spark, root)

    def load() -> DataFrame:
        loads.load_bronze(spark, mode, landing_dir, store, str(run_id))
        return loads.bronze_datasets(spark, store, catalog)

    steps = {"load": load, "refresh": lambda: loads.refresh(spark, store, as_of, catalog), "dashboard": lambda: refresh_dashboard(store)}
    done = [store.recorded(f"runs/{run_id}/{name}", step) for name, step in steps.items()]
    return reduce(DataFrame.unionByName, done).withColumn("snapshot_date", F.lit(as_of))


def screening_process(
    spark: SparkSession, requests: DataFrame, landing_dir: str, root: str, run_id: int | None = None, catalog: str | None = None
) -> DataFrame:
    """Run the process for the request ``run_id``, by default the latest one; no rows without requests."""
    asked = requests if run_id is None else requests.where(F.col("run_id") == run_id)
    latest = asked.select("run_id", loads.load_mode("job_type").alias("mode"), "run_date", "requested_at").orderBy(F.desc("requested_at"), F.desc("run_id")).first()
    if latest is None:
        return spark.createDataFrame([], DATASETS)
    return run_request(spark, latest.run_id, latest.mode, latest.run_date, landing_dir, root, catalog)
