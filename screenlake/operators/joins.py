"""Joins of tables that both grow with the number of patients.

Stored tables are compressed, and a few narrow columns of one look small enough to be
sent whole to every worker, which gathers millions of rows on the driver first.
:func:`shuffled` marks such a side, so that it is always joined by shuffling.

Rows with a NULL key are spread instead of piling up in one partition.

A NULL key never matches, but in an outer join every such row is still
shuffled, and all of them hash to the same partition.  When junk keys are a
large share of a feed that partition becomes one very hot task.  Here the
left key of a NULL-key row is replaced by a salt: a value outside the INT
range, taken from a hash of the row, so those rows spread over all
partitions and still match nothing.  The input is scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Salted keys lie below every INT key: -2^40 minus a hash bucket in [0, 2^30).
SALT_BASE = -(1 << 40)
SALT_BUCKETS = 1 << 30


def salted_key(key: Column, row: list[Column]) -> Column:
    """``key`` as BIGINT, or for a NULL key a deterministic out-of-range value spread by ``row``."""
    salt = F.lit(SALT_BASE) - F.pmod(F.xxhash64(*row), F.lit(SALT_BUCKETS))
    return F.coalesce(key.cast("long"), salt)


def shuffled(rows: DataFrame) -> DataFrame:
    """``rows`` for a join that must not collect either side on the driver, whatever size is estimated."""
    return rows.hint("merge")


def left_join_keyed(
    left: DataFrame, right: DataFrame, left_key: Column, right_key: Column, row: list[Column]
) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key`` for INT keys, with NULL left keys salted."""
    return left.join(shuffled(right), salted_key(left_key, row) == right_key.cast("long"), "left")
