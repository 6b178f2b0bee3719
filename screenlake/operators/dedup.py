"""Keep the newest row per key, collapse repeated events, and upsert by key.

All three are expressed as grouped aggregates or anti-joins, never as a
per-key sort: ``max`` over a struct is a partial aggregate, so a key that
holds a large share of the rows is reduced on the map side before the
shuffle instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Column | str, order: list[str], payload: list[str]) -> DataFrame:
    """One row per non-NULL key: the row that is greatest under ``order`` then ``payload``.

    Columns are compared left to right, NULL lowest and text by code point.
    The output has the key (named as given) followed by ``payload`` and
    ``order`` columns as listed in ``payload + order`` de-duplicated.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    ranked = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload]).alias("_best")
    best = (
        df.select(key_col.alias("_key"), ranked)
        .where(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(F.max("_best").alias("_best"))
    )
    return best.select(F.col("_key"), *[F.col(f"_best.{c}").alias(c) for c in payload + order])


def distinct_events(
    df: DataFrame, key: Column, event_columns: list[str], time_col: str, file_col: str
) -> DataFrame:
    """One row per distinct (key, event columns), NULLs equal, with copies and first arrival.

    ``first_<time>`` is the earliest arrival among the copies and
    ``first_<file>`` the least file name among the copies with that time.
    """
    first = F.min(F.struct(F.col(time_col), F.col(file_col))).alias("_first")
    grouped = (
        df.select(key.alias("_key"), *event_columns, time_col, file_col)
        .where(F.col("_key").isNotNull())
        .groupBy("_key", *event_columns)
        .agg(F.count(F.lit(1)).alias("copies"), first)
    )
    return grouped.select(
        "_key",
        *event_columns,
        "copies",
        F.col(f"_first.{time_col}").alias(f"first_{time_col}"),
        F.col(f"_first.{file_col}").alias(f"first_{file_col}"),
    )


def upsert_by_key(current: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Incoming rows replace every current row that shares their key; new keys are added.

    A left-anti join drops the replaced rows, then the incoming rows are
    appended by name.
    """
    incoming_keys = incoming.select(*keys).distinct()
    kept = current.join(incoming_keys, on=keys, how="left_anti")
    return kept.unionByName(incoming)


def last_file_rows(df: DataFrame, key: Column, file_order: list[Column]) -> DataFrame:
    """Rows of each key's last file under ``file_order``: the result of upserting file by file.

    Folding :func:`upsert_by_key` over files in order leaves, for every key,
    exactly the rows of the last file that carried it.  This computes that
    fixed point directly with one aggregate and one join.
    """
    order = F.struct(*file_order)
    tagged = df.select("*", key.alias("_key"), order.alias("_file_order")).where(
        F.col("_key").isNotNull()
    )
    last = tagged.groupBy("_key").agg(F.max("_file_order").alias("_last_order"))
    return (
        tagged.join(last, on="_key", how="inner")
        .where(F.col("_file_order") == F.col("_last_order"))
        .drop("_file_order", "_last_order")
    )
