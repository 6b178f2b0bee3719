"""A prefix trie of conversations, built with SQL ``ROLLUP`` over columns of turns.

Each turn (its role and text) gets a 128-bit id.  ``BLOCK_TURNS`` turns stand side
by side as the columns of one row, and a roll-up over these columns aggregates
the conversations of every prefix at once; ``grouping_id`` tells a prefix's
length.  Longer conversations go on in further rows, keyed by the node that the
row before led to, so the same roll-up covers all depths in one pass.

Conversations are handled in parts of ``PART_ROWS`` turns or rows, whose totals are
then carried over.  One that holds a large share of all turns is thus spread over
many tasks, and a prefix that many conversations share is aggregated before it is
shuffled.

Defined results: turns are ordered by number, NULL first; turns with one number
follow in the order of their ids, which is arbitrary but always the same.  A NULL
role or text counts as empty.  Turns without a ``conv_id`` are left out.  Exact
repeats of a turn are turns of their own.  Conversations without any turn belong
to the root if they are listed.  Without conversations there are no nodes.  Other
columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from screenlake.llm.stored import stored

BLOCK_TURNS = 8
PART_ROWS = 1024
#: Ids of one range of this width are joined into one text before they are hashed.
ENDS_RANGE = 4096
TURNS = [f"turn_{i}" for i in range(1, BLOCK_TURNS + 1)]
WORD = "[^\\x20\\x09-\\x0D]+"
_FOLDS = {"sum": (F.sum, lambda a, b: a + b), "xor": (F.bit_xor, lambda a, b: a.bitwiseXOR(b))}


def _with_earlier(rows: DataFrame, part: str, order: list[Column], folds: dict[str, tuple[str, Column]]) -> DataFrame:
    """Add the fold of a value over all earlier rows of the same conversation, for each entry of ``folds``."""
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    inside = earlier(Window.partitionBy("conv_id", part).orderBy(*order))
    across = earlier(Window.partitionBy("conv_id").orderBy(part))
    totals = rows.groupBy("conv_id", part).agg(F.count(F.lit(1)).alias("_rows"), *(_FOLDS[kind][0](value).alias(name) for name, (kind, value) in folds.items()))
    carried = totals.select("conv_id", part, F.sum("_rows").over(across).alias("_rows"), *(_FOLDS[kind][0](name).over(across).alias(f"_{name}") for name, (kind, _) in folds.items()))
    near = rows.withColumns({name: _FOLDS[kind][0](value).over(inside) for name, (kind, value) in folds.items()})
    joined = near.join(carried.where("_rows IS NOT NULL").drop("_rows"), ["conv_id", part], "left")
    nothing = F.lit(0).cast("long")
    both = {name: _FOLDS[kind][1](F.coalesce(name, nothing), F.coalesce(f"_{name}", nothing)) for name, (kind, _) in folds.items()}
    return joined.withColumns(both).drop(*(f"_{name}" for name in folds))


def _path_hash(salt: int) -> Column:
    return F.xxhash64(F.lit(salt), "block", "path")


def turn_blocks(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each ``BLOCK_TURNS`` turns of a conversation.

    ``start`` is the node that the block continues, ``words_before`` counts the
    words up to there.  ``reach`` is the number of turns, and one more if
    another block follows.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    part = F.coalesce(F.floor(F.col("turn") / PART_ROWS).cast("long"), F.lit(-(1 << 63)))
    known = stored(turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", turn.alias("said"), part.alias("part")), "turns")
    placed = _with_earlier(known, "part", [F.asc_nulls_first("turn"), F.col("said")], {"place": ("sum", F.lit(1))})
    block, column = F.floor(F.col("place") / BLOCK_TURNS), F.pmod("place", F.lit(BLOCK_TURNS)).cast("int")
    here = F.struct(block.alias("block"), column.alias("column"), "said")
    # The first turn of a block also tells the block before that the conversation goes on.
    follows = F.struct((block - 1).alias("block"), F.lit(BLOCK_TURNS).alias("column"), "said")
    spread = placed.select("conv_id", F.explode(F.when((column == 0) & (block > 0), F.array(here, follows)).otherwise(F.array(here))).alias("at")).select("conv_id", "at.*")
    if conversations is not None:
        listed = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.lit(0).cast("long"), F.lit(-1), F.lit(None).cast(known.schema["said"].dataType))
        spread = spread.union(listed)
    sides = [F.max(F.when(F.col("column") == i, F.col("said"))).alias(name) for i, name in enumerate(TURNS)]
    blocks = spread.groupBy("conv_id", "block").agg(*sides, (F.max("column") + 1).alias("reach"))
    blocks = blocks.withColumns({"path": F.array_compact(F.array(*TURNS)), "part": F.floor(F.col("block") / PART_ROWS)})
    blocks = stored(blocks.withColumn("words", F.aggregate("path", F.lit(0).cast("long"), lambda n, t: n + t["words"])), "blocks")
    folds = {"start_a": ("xor", _path_hash(1)), "start_b": ("xor", _path_hash(2)), "words_before": ("sum", F.col("words"))}
    keyed = _with_earlier(blocks, "part", [F.col("block")], folds)
    return stored(keyed.withColumn("start", F.struct(F.col("start_a").alias("a"), F.col("start_b").alias("b"))).drop("start_a", "start_b", "part"), "keyed")


def _node(path: Column) -> Column:
    """The id of the node that a path leads to from the start of its block."""
    step = lambda side, salt: F.when(F.size(path) > 0, F.col("start")[side].bitwiseXOR(F.xxhash64(F.lit(salt), "block", path))).otherwise(F.col("start")[side]).alias(side)
    return F.struct(step("a", 1), step("b", 2))


def roll_up(blocks: DataFrame, aggregates: str) -> DataFrame:
    """Aggregate the conversations of every prefix: ``node, parent, depth, words_above`` and ``aggregates``.

    ``words_above`` counts the words before the prefix's last turn.
    """
    turns = ", ".join(TURNS)
    groups = blocks.sparkSession.sql(
        f"""SELECT block, start, min(words_before) AS words_before, array_compact(array({turns})) AS path,
                   {BLOCK_TURNS} - bit_count(grouping_id()) AS level, {aggregates}
            FROM {{blocks}} GROUP BY block, start, ROLLUP ({turns})""",
        blocks=blocks,
    )
    # Missing turns make groups of their own, and a later block starts at a node of the block before.
    prefixes = groups.where("size(path) = level AND (level > 0 OR block = 0)")
    above = F.slice("path", F.lit(1), F.greatest(F.col("level") - 1, F.lit(0)))
    return prefixes.select(
        _node(F.col("path")).alias("node"),
        F.when(F.col("level") > 0, _node(above)).alias("parent"),
        (F.col("block") * BLOCK_TURNS + F.col("level")).alias("depth"),
        (F.col("words_before") + F.aggregate(above, F.lit(0).cast("long"), lambda n, t: n + t["words"])).alias("words_above"),
        "level",
        *groups.columns[5:],
    )


def _digests(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 digest for each run of rows with one node; texts are hashed one by one, never held together."""
    node, digest = None, None
    for batch in rows:
        done = []
        for at, text in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if at != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = at, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], batch.schema.field("node").type), pa.array([d for _, d in done])], ["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node], batch.schema.field("node").type), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def ending_conversations(blocks: DataFrame) -> DataFrame:
    """For each node where conversations end, the digest of their ids, ascending and joined by commas.

    Ids are first joined within ranges, so a node where very many end costs few rows.
    """
    last = blocks.where(F.col("reach") <= BLOCK_TURNS).select(_node(F.col("path")).alias("node"), "conv_id", F.floor(F.col("conv_id") / ENDS_RANGE).alias("range"))
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    ranges = last.groupBy("node", "range").agg(ids.alias("ids"))
    ordered = ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
    return ordered.mapInArrow(_digests, "node struct<a: long, b: long>, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie over ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` may list ids (``conv_id``) of conversations that have no turn.
    Each node is named by its depth and ``conv_id``, the smallest conversation that
    starts with it.  ``saved_tokens`` counts the words that storing the subtree's
    turns once saves.

    A first roll-up finds how far each conversation follows one with a smaller
    id; a second one adds these lengths up over the members of every node.
    """
    blocks = turn_blocks(turns, conversations)
    owned = roll_up(blocks, "min(conv_id) AS conv_id, max(reach) AS reach").select("conv_id", F.col("words_above").alias("shared_words"), (F.col("reach") <= F.col("level")).cast("int").alias("leaf"))
    whole = blocks.select("conv_id", F.col("words_before") + F.col("words"), F.lit(0)).groupBy("conv_id").agg(F.max("(words_before + words)"), F.lit(0))
    shared = owned.union(whole).groupBy("conv_id").agg(F.min("shared_words").alias("shared_words"), F.max("leaf").alias("leaf"))
    sums = "min(conv_id) AS conv_id, count(*) AS n_convs, sum(leaf) AS n_leaves, sum(shared_words) - min(shared_words) AS shared_words"
    nodes = stored(roll_up(blocks.join(shared, "conv_id"), sums), "nodes")
    saved = F.col("shared_words") - (F.col("n_convs") - 1) * F.col("words_above")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    joined = nodes.join(children, "node", "left").join(ending_conversations(blocks), "node", "left").join(parents, "parent", "left")
    return joined.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        "n_leaves",
        saved.alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
