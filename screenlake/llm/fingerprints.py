"""Document fingerprints: bottom-k sketches of word shingle hashes.

A sketch is the sorted array of the ``SKETCH_SIZE`` smallest distinct hashes of
a text's five-word shingles.  Sketches of parts merge into the sketch of the
whole, and two sketches give estimates of resemblance, of containment and of
the number of distinct shingles.  Everything is built from SQL functions.

Defined results: words are separated by white space.  A text with fewer than
five words has its whole word sequence as its one shingle; a NULL text or one
without words has an empty sketch.  Two empty sketches resemble each other
fully, and an empty one is contained in any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
_RANGE = float(1 << 63)
#: Documents in one block of the id order when neighbours are looked up.
BLOCK_ROWS = 2000
MOST_BLOCKS = 20_000


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once."""
    return F.transform(F.array(value), then)[0]


def sketch(text: Column | str, words: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> Column:
    """The ``size`` smallest distinct shingle hashes of a text, ascending."""
    text = F.col(text) if isinstance(text, str) else text
    positive = F.lit((1 << 63) - 1)

    def shingles(hashes: Column) -> Column:
        last = F.size(hashes) - words + 1
        rest = lambda i: [F.get(hashes, i + k) for k in range(1, words)]
        full = F.transform(F.slice(hashes, 1, last), lambda h, i: F.xxhash64(h, *rest(i)).bitwiseAND(positive))
        return F.when(last >= 1, full).when(F.size(hashes) > 0, F.array(F.xxhash64(hashes).bitwiseAND(positive))).otherwise(F.array().cast("array<bigint>"))

    split = F.split(F.coalesce(text, F.lit("")), "[\\x09-\\x0D\\x20]+")
    hashes = F.transform(F.filter(split, lambda w: w != ""), lambda w: F.xxhash64(w))
    return F.slice(F.sort_array(F.array_distinct(_let(hashes, shingles))), 1, size)


def merge(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two texts' shingles taken together."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, size)


def distinct_shingles(sketched: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch is not full."""
    return F.when(F.size(sketched) < size, F.size(sketched).cast("double")).otherwise((size - 1) * _RANGE / F.element_at(sketched, -1))


def resemblance(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity of the shingle sets."""
    joint = lambda both: F.size(F.array_intersect(F.array_intersect(both, left), right)) / F.size(both)
    return F.when(F.size(left) + F.size(right) == 0, F.lit(1.0)).otherwise(_let(merge(left, right, size), joint))


def containment(part: Column, whole: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has."""
    shared = resemblance(part, whole, size) * distinct_shingles(merge(part, whole, size), size)
    return F.when(F.size(part) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(part, size)))


def digest(sketched: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, 16 digits each."""
    return F.array_join(F.transform(sketched, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def _block_of(key: Column, cuts: list) -> Column:
    """The number of ascending ``cuts`` that are at most ``key``, by halving; -1 for NULL."""
    steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
    if not steps:
        return F.when(key.isNull(), -1).otherwise(0)
    further = lambda at, step: F.when(F.get(F.lit(cuts), at + step - 1) <= key, at + step).otherwise(at)
    return F.when(key.isNull(), -1).otherwise(F.aggregate(F.lit(steps), F.lit(0), further))


def with_next(rows: DataFrame, key: str, columns: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``next_<column>`` from the row with the next smaller ``key``; the smallest takes from the largest.

    The ids are cut into blocks at approximate quantiles, at most ``MOST_BLOCKS``,
    so that no task has to order them all.  The driver sees the largest id of
    each block, no more.  NULL keys come last; rows with the same key follow in
    the order of their ``columns``.
    """
    ids = rows.select(key)
    blocks = min(MOST_BLOCKS, ids.count() // block_rows)
    shares = [i / blocks for i in range(1, blocks)]
    cuts = sorted(set(ids.agg(F.percentile_approx(key, shares, 10 * blocks)).first()[0] or [])) if shares else []
    block, taken = _block_of(F.col(key), cuts), F.struct(*columns)
    tops = sorted(ids.groupBy(block.alias("block")).agg(F.max(key).alias("top")).collect(), reverse=True)
    beyond = [(tops[i].block, tops[(i + 1) % len(tops)].top) for i in range(len(tops))]
    beyond = rows.sparkSession.createDataFrame(beyond, f"_block int, _top {dict(rows.dtypes)[key]}")
    heads = rows.join(F.broadcast(beyond), F.col(key).eqNullSafe(F.col("_top"))).groupBy("_block").agg(F.min(taken).alias("_beyond"))
    inside = Window.partitionBy("_block").orderBy(F.col(key).desc_nulls_last(), *columns)
    linked = rows.withColumn("_block", block).withColumn("_next", F.lead(taken).over(inside)).join(heads, "_block")
    following = F.coalesce("_next", "_beyond")
    return linked.select(*rows.columns, *(following[c].alias(f"next_{c}") for c in columns))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it that ends like the next document begins."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(documents.withColumn("sketch", sketch("text")), "doc_id", ["text", "sketch"])
    cut = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring("next_text", F.lit(1), cut))
    changed = paired.select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "sketch", "next_sketch")
    changed = changed.withColumn("edited_sketch", sketch("edited"))
    return changed.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        digest(F.col("sketch")).alias("fingerprint"),
        digest(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )
