"""Bronze datasets: landed rows under snake_case names, kept as text.

The one exception is the score feed, whose eight cancer likelihoods are read
as numbers and scaled by ten on every load path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from screenlake.functions.rules import scale_probability
from screenlake.sources.feeds import (
    CANCERS,
    DEMOGRAPHICS,
    DETAILS,
    DETECTIONS,
    FEEDS,
    RISK_FACTORS,
    RISK_SCORES,
    Feed,
    check_columns,
)

# Factor applied to the raw likelihood fractions when they enter bronze.
LIKELIHOOD_SCALE = 10


def rename_by_name(df: DataFrame, feed: Feed) -> DataFrame:
    """Bind landed header names to bronze names, raising on a mismatched header."""
    check_columns(df, feed, names=feed.header)
    return df.select(*[F.col(f"`{h}`").alias(c) for h, c in zip(feed.header, feed.columns)])


def rename_by_position(df: DataFrame, feed: Feed) -> DataFrame:
    """Give every column its bronze name by position (no header check)."""
    return df.toDF(*feed.columns, *df.columns[len(feed.columns):])


def bronze_columns(feed: Feed | str) -> list:
    """Bronze column expressions of ``feed`` over rows with bronze names."""
    spec = FEEDS[feed] if isinstance(feed, str) else feed
    if spec is RISK_SCORES:
        return [
            F.col(c) if c not in CANCERS else scale_probability(c, LIKELIHOOD_SCALE).alias(c)
            for c in spec.columns
        ]
    return [F.col(c) for c in spec.columns]


def to_bronze(feed_rows: DataFrame, feed: Feed | str, extra: list | None = None) -> DataFrame:
    """Project feed rows onto the bronze columns of ``feed`` (with scaling for scores).

    Other columns, such as landing metadata, are dropped unless listed in ``extra``.
    """
    return feed_rows.select(*bronze_columns(feed), *(extra or []))


def bronze_schema(spark: SparkSession, feed: Feed | str) -> StructType:
    """The declared columns and types of a feed's bronze table."""
    spec = FEEDS[feed] if isinstance(feed, str) else feed
    return to_bronze(spark.createDataFrame([], spec.bronze_schema), spec).schema


def bronze_details(rows: DataFrame) -> DataFrame:
    return to_bronze(rows, DETAILS)


def bronze_demographics(rows: DataFrame) -> DataFrame:
    return to_bronze(rows, DEMOGRAPHICS)


def bronze_risk_factors(rows: DataFrame) -> DataFrame:
    return to_bronze(rows, RISK_FACTORS)


def bronze_detections(rows: DataFrame) -> DataFrame:
    return to_bronze(rows, DETECTIONS)


def bronze_risk_scores(rows: DataFrame) -> DataFrame:
    return to_bronze(rows, RISK_SCORES)


BRONZE_BUILDERS = {
    "bronze_details": (DETAILS, bronze_details),
    "bronze_demographics": (DEMOGRAPHICS, bronze_demographics),
    "bronze_risk_factors": (RISK_FACTORS, bronze_risk_factors),
    "bronze_detections": (DETECTIONS, bronze_detections),
    "bronze_risk_scores": (RISK_SCORES, bronze_risk_scores),
}


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` rows of a table, for inspection."""
    return df.limit(n)
