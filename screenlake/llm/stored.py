"""Intermediate tables in the cluster's shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from screenlake.sources.store import new_work_root


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` as Parquet under the session's checkpoint folder and read them back."""
    path = new_work_root(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
