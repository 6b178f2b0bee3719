"""Connected components of ids, from direct links or from shared linking keys.

Ids that share a key are first tied to the smallest id that has the key: one
edge per member, never a pair of members.  Edges are then rewired in two
alternating steps until every id points straight at the smallest id of its
component: each id ties its larger neighbours to its smallest one, then each
id ties its smaller neighbours to the smallest of them.  The number of rounds
grows with the logarithm of the longest chain, whatever the order of the ids,
and the number of edges never grows.

Each round only takes grouped minimums, which combine before the shuffle, and
joins that adaptive execution may split, so an id with very many neighbours
does not load one task.  Rounds are checkpointed: the lineage stays short and
a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.sources.store import ensure_checkpoint_dir


def _tie_larger(edges: DataFrame) -> DataFrame:
    """Tie each id's larger neighbours to the smallest of the id and its neighbours."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("id", "near")
    smallest = both.groupBy("id").agg(F.min("near").alias("least")).select("id", F.least("id", "least").alias("least"))
    return both.where("near > id").join(smallest, "id").select(F.col("near").alias("high"), F.col("least").alias("low")).distinct()


def _tie_smaller(edges: DataFrame) -> DataFrame:
    """Tie each id and its smaller neighbours to the smallest of those."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(smallest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(smallest.select("high", F.col("least").alias("low"))).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``edges`` (two columns of ids); a component is named by its smallest id."""
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    edges = edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    state = lambda: edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    before = None
    while (now := state()) != before:
        before = now
        edges = _tie_smaller(_tie_larger(edges)).checkpoint()
    roots = edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(roots)


def connected_components(spark: SparkSession, memberships: DataFrame, nodes: DataFrame) -> DataFrame:
    """Component label (the smallest id) of every node.

    ``memberships`` has columns ``id`` and ``link`` (any type, NULL-free);
    ``nodes`` has column ``id`` and lists every node, linked or not.
    Returns ``id, component``.
    """
    smallest = memberships.groupBy("link").agg(F.min("id").alias("least"), F.max("id").alias("greatest"))
    shared = smallest.where("least < greatest").select("link", "least")
    labels = component_labels(memberships.join(shared, "link").select("id", "least"))
    return nodes.select("id").distinct().join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
