"""Read feed tables: every landed row with its landing metadata.

A feed table holds the raw text of every landed file, one row per landed
row, plus ``landing_file`` and ``arrived_at``.  It is the archive that the
audit, deduplication and replay jobs work from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screenlake.sources.feeds import ARRIVED_AT, FEEDS, LANDING_FILE, Feed, check_columns


def feed_path(tables_dir: str, feed: Feed | str) -> str:
    name = feed.name if isinstance(feed, Feed) else feed
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_feed_table(spark: SparkSession, tables_dir: str, feed: Feed | str) -> DataFrame:
    """All landed rows of a feed, columns bound by name, plus landing metadata."""
    spec = FEEDS[feed] if isinstance(feed, str) else feed
    df = spark.read.parquet(feed_path(tables_dir, spec))
    check_columns(df, spec)
    return df.select(*spec.columns, LANDING_FILE, ARRIVED_AT)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Any other table of the folder, such as ``load_requests``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
