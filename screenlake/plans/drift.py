"""Drift of coded columns: does a landed file spell or spread its codes differently from the files before it?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenlake.sources.feeds import ARRIVED_AT, DEMOGRAPHICS, DETAILS, DETECTIONS, FACTORS, LANDING_FILE, RISK_FACTORS, RISK_SCORES

#: Columns of each feed whose texts come from a list of codes.
CODED_COLUMNS = {
    DETAILS.name: ["title"],
    DEMOGRAPHICS.name: [c for c in DEMOGRAPHICS.columns if c not in (DEMOGRAPHICS.key, "annual_income_aud")],
    RISK_FACTORS.name: [*FACTORS, "gender"],
    DETECTIONS.name: ["detection_method", "stage_at_detection", "cancer_type"],
    RISK_SCORES.name: ["gender"],
}


def column_drift(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per file and column: new values, their rows, and the shift of shares against all earlier files.

    The shift is half the sum of the differences between a value's share of the file and of all
    earlier rows.  Values that the file lacks need no row of their own: the earlier shares
    add up to one, so what the file's own values leave of it is theirs.  All sums are whole numbers,
    so the result does not depend on their order.
    """
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    order = Window.orderBy("_at", LANDING_FILE)  # one row per landed file
    files = rows.groupBy(LANDING_FILE).agg(F.min(ARRIVED_AT).alias("_at"), F.count(F.lit(1)).alias("_rows"))
    files = files.select(F.col(LANDING_FILE).alias("_file"), F.row_number().over(order).alias("_place"), "_rows", F.sum("_rows").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("_rows_before"))
    values = rows.unpivot([LANDING_FILE], columns, "column_name", "value").groupBy(LANDING_FILE, "column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    placed = values.join(files, F.col(LANDING_FILE).eqNullSafe(F.col("_file")))
    earlier = Window.partitionBy("column_name", "value").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    counted = placed.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    here, before = whole("_n") * whole("_rows_before"), whole("_before") * whole("_rows")
    unseen = (F.col("_before") == 0) & F.col("value").isNotNull()
    found = counted.groupBy("_place", LANDING_FILE, "column_name", "_rows", "_rows_before").agg(
        F.array_sort(F.collect_list(F.when(unseen, F.col("value")))).alias("unseen_values"),
        F.sum(F.when(unseen, F.col("_n")).otherwise(0)).alias("unseen_rows"),
        F.sum(F.abs(here - before) - before).alias("_difference"),
    )
    both = whole("_rows") * whole("_rows_before")
    shift = F.round((both + F.col("_difference")).cast("double") / (both.cast("double") * 2), 6)
    later = F.col("_rows_before").isNotNull()
    return found.select(LANDING_FILE, "column_name", *(F.when(later, c).alias(name) for name, c in (("unseen_values", F.col("unseen_values")), ("unseen_rows", F.col("unseen_rows")), ("shift", shift))))


def feed_drift(feed_rows: dict[str, DataFrame]) -> DataFrame:
    """The drift of every coded column of every landed file; a feed's first file has nothing to compare with."""
    parts = [column_drift(feed_rows[feed], columns).select(F.lit(feed).alias("feed"), "*") for feed, columns in CODED_COLUMNS.items()]
    return reduce(DataFrame.union, parts)
