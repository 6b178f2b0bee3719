"""Shard placement by a permutation-filled lookup table.

Each shard prefers the slots of a prime-sized table in an order of its own.
The shards take turns, each claiming the first free slot it prefers, until the
table is full.  A key hashes to a slot and the slot names the shard, so
placement takes constant time, shards get equal shares to within a slot, and
removing a shard moves few of the other shards' keys.

Defined results: a NULL key hashes like any other value and has a fixed place.
Repeated keys share a place.  The order of ``shards`` does not matter beyond
ties in turns; repeated names are an error, as is an empty list.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SLOTS = 65_537
CORPUS_SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def lookup_table(shards: Sequence[str], slots: int = TABLE_SLOTS) -> list[int]:
    """For each slot, the number of its shard in sorted order; ``slots`` must be a prime."""
    names = sorted(shards)
    if not names or len(set(names)) < len(names):
        raise ValueError("shards must be a list of distinct names with at least one entry")
    if slots < len(names) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime no smaller than the number of shards")
    digests = [hashlib.sha256(name.encode()).digest() for name in names]
    place = [int.from_bytes(d[:8], "big") % slots for d in digests]
    skip = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    table, free = [-1] * slots, slots
    while free:
        for shard in range(min(len(names), free)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + skip[shard]) % slots
            table[place[shard]] = shard
            free -= 1
    return table


def slot_of(key: Column | str, slots: int = TABLE_SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def assign_shards(rows: DataFrame, key: str, shards: Sequence[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """Add ``shard`` and its table ``slot`` to each row.

    The table has a fixed number of slots, which bounds what is broadcast.
    """
    names = sorted(shards)
    table = rows.sparkSession.createDataFrame([(slot, names[n]) for slot, n in enumerate(lookup_table(shards, slots))], "slot int, shard string")
    return rows.drop("slot", "shard").withColumn("slot", slot_of(key, slots)).join(F.broadcast(table), "slot")


def document_shards(spark: SparkSession, tables: str, shards: Sequence[str] = CORPUS_SHARDS) -> DataFrame:
    """The shard of every document, placed by its id."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return assign_shards(documents.select("doc_id", "n_chars"), "doc_id", shards).select("doc_id", "n_chars", "slot", "shard")
