"""Removal of long repeated byte strings by bucket-pointer refinement of suffixes.

Suffixes start out in buckets by their first bytes.  A bucket is refined by the
bucket identifiers of later offsets: equal identifiers for the strings at ``i`` and
at ``i + m`` mean equal longer strings at ``i``, and the longer identifiers serve the
next step in the same way.  Identifiers are hashes instead of ranks, so every task
can work them out on its own and only sorting into buckets needs a shuffle.

A string of ``length`` bytes is looked up at one place only: where the smallest
identifier of a shorter string begins inside it.  Equal strings have that place at
the same offset, so it is enough to keep one suffix for about a hundred bytes, with
the range of strings that are looked up there.  Three outcomes are possible:

* the bucket holds no other suffix: no string of the range is repeated;
* another suffix has the same identifiers at both ends of its range: the whole
  range is repeated;
* otherwise the range is split, and the parts go through the same steps, down to
  single strings.

Only one member of each refined bucket goes on, so a passage that a third of all
documents share is refined once.

Defined results: texts are compared as UTF-8 bytes, and strings never cross from one
document into the next.  A NULL text counts as empty.  Every occurrence is removed,
also in one document, in overlapping strings and in repeated rows.  Rows without an
id are treated like others.  What is left is binary, since a cut can fall inside
a character.  Columns called like the results are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.llm.stored import stored
from screenlake.llm.words import mix, slices, text_bytes

LENGTH = 400
#: Ranges that stay open are split into parts of this share.
SPLIT = 16
#: Bytes that are worked through at once.
PIECE = 1 << 20
RESULTS = ("n_bytes", "n_removed", "n_spans", "kept")
_FACTORS = np.random.default_rng(20250611).integers(1, 1 << 63, 300, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CELLS = "origin int, at int, low int, high int, known boolean, bucket long, core long, context long"


class Identifiers:
    """Identifiers of the strings of some lengths at every offset, each made from two shorter ones."""

    def __init__(self, data: np.ndarray, lengths: set[int]) -> None:
        wanted = {n.bit_length() - 1 for n in lengths}
        ids, self.powers = _FACTORS[:256][data], {}
        for k in range(max(wanted) + 1):
            if k:
                half = 1 << (k - 1)
                longer = ids[: max(0, len(ids) - half)] * _FACTORS[256 + k]
                longer += ids[half:]
                longer ^= longer >> np.uint64(31)
                ids = longer
            if k in wanted:
                self.powers[k] = ids

    def at(self, places: np.ndarray | slice, length: int) -> np.ndarray:
        """Identifiers of the strings of ``length`` bytes at ``places``."""
        k = length.bit_length() - 1
        ids, later = self.powers[k], length - (1 << k)
        if isinstance(places, slice):
            return ids[: max(0, len(ids) - later)] * _FACTORS[298] + ids[later:]
        return mix(ids[places] * _FACTORS[299] + ids[places + later])


def first_span(length: int) -> int:
    """How many strings are looked up at one place at most; the rest of ``length`` tells the first buckets apart."""
    return max(1, 3 * length // 4)


def lookup_ranges(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Place, first and last string start, and bucket, core and context of every range of strings in ``data``.

    ``ends`` has the end of the text around each byte.
    """
    span = first_span(length)
    short = length - span + 1
    ids = Identifiers(data, {short, length})
    buckets = ids.at(slice(None), short)
    bits = np.uint64(max(1, len(data)).bit_length())
    smallest = buckets >> bits << bits | np.arange(len(buckets), dtype=np.uint64)
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        smallest = np.minimum(smallest[: max(0, len(smallest) - step)], smallest[step:])
        covered += step
    count = len(smallest)
    at = (smallest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    inside = ends[:count] - np.arange(count) >= length
    edge = np.concatenate([[True], (at[1:] != at[:-1]) | (inside[1:] != inside[:-1])]) if count else np.zeros(0, bool)
    low = np.flatnonzero(edge)
    high = np.append(low[1:], count)[: len(low)] - 1
    low, high = low[inside[low]], high[inside[low]]
    at = at[low]
    bucket = buckets[at].view(np.int64)
    return at, low, high, bucket, bucket, _context(ids, at, low, high, length)


def _context(ids: Identifiers, at: np.ndarray, low: np.ndarray, high: np.ndarray, length: int) -> np.ndarray:
    """Identifier of all bytes of a range, from the strings at its two ends."""
    ends = ids.at(low, length) * _FACTORS[296] + ids.at(high, length)
    return mix(ends ^ mix(((high - low) << 32 | (at - low)).astype(np.uint64))).view(np.int64)


def _batch(doc: pa.Array, rows: np.ndarray, origin: np.ndarray, known: np.ndarray, columns: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    at, low, high, *hashes = columns
    places = [pa.array(x.astype(np.int32)) for x in (origin, at, low, high)]
    return pa.RecordBatch.from_arrays([doc.take(pa.array(rows)), *places, pa.array(known), *map(pa.array, hashes)], ["doc", *(c.split()[0] for c in _CELLS.split(", "))])


def _first_ranges(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=PIECE):
            data, offsets = text_bytes(batch.column("text"))
            for start in range(0, len(data), PIECE):
                piece = data[start : start + PIECE + length - 1]
                bounds = np.clip(offsets - start, 0, len(piece))
                ends = np.repeat(np.where(offsets[1:] - start > len(piece), len(piece), bounds[1:]), np.diff(bounds))
                found = lookup_ranges(piece, ends, length)
                rows = np.searchsorted(offsets, found[1] + start, "right") - 1
                shift = start - offsets[rows]
                if len(rows):
                    yield _batch(batch.column("doc"), rows, np.zeros(len(rows)), np.zeros(len(rows), bool), (*(x + shift for x in found[:3]), *found[3:]))

    return ranges


def _split_ranges(length: int, span: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "content", PIECE):
            data, offsets = text_bytes(batch.column("content"))
            at, low, high, bucket = (batch.column(c).to_numpy() for c in ("at", "low", "high", "bucket"))
            first, last = (at - high) // span, (at - low) // span
            rows = np.repeat(np.arange(len(at)), last - first + 1)
            part = np.arange(len(rows)) - np.repeat(np.cumsum(last - first + 1) - last - 1, last - first + 1)
            nearest = at[rows] - part * span
            starts, stops = np.maximum(low[rows], nearest - span + 1), np.minimum(high[rows], nearest)
            shift = offsets[rows] - low[rows]
            ids = Identifiers(data, {length - span + 1, length})
            core = ids.at(nearest + shift, length - span + 1).view(np.int64)
            context = _context(ids, at[rows] + shift, starts + shift, stops + shift, length)
            known = batch.column("known").to_numpy(zero_copy_only=False)[rows]
            yield _batch(batch.column("doc"), rows, low[rows], known, (at[rows], starts, stops, bucket[rows], core, context))

    return ranges


def _settle(cells: DataFrame, last: bool) -> tuple[list[DataFrame], DataFrame | None]:
    """Ranges that are repeated as a whole, and one of each kind where ranges of several kinds may share a part."""
    kind = ["bucket", "core", "context"]
    several = (F.min("context") != F.max("context")).alias("several")
    buckets = cells.groupBy("bucket", "core").agg(F.count(F.lit(1)).alias("members"), several).where("members > 1").drop("members")
    shared = stored(cells.join(stored(buckets, "buckets"), ["bucket", "core"]), "shared")
    repeated = [shared.where("NOT several AND NOT known").select("doc", "low", "high")]
    if last:
        return repeated, None
    mixed = shared.where("several")
    member = F.min(F.struct("doc", "origin", "at", "low", "high")).alias("member")
    kinds = stored(mixed.groupBy(*kind).agg(F.count(F.lit(1)).alias("members"), F.max("known").alias("known"), member), "kinds")
    repeated.append(mixed.where("NOT known").join(kinds.where("members > 1").select(*kind), kind).select("doc", "low", "high"))
    return repeated, kinds.select("member.*", "bucket", (F.col("known") | (F.col("members") > 1)).alias("known"))


def _with_content(ranges: DataFrame, source: DataFrame, length: int) -> DataFrame:
    """Cut the bytes of each range out of ``source`` (``doc, origin, content``)."""
    lists = ranges.groupBy("doc", "origin").agg(F.collect_list(F.struct("at", "low", "high", "known", "bucket")).alias("ranges"))
    cut = lambda r: r.withField("content", F.substring("content", r["low"] - F.col("origin") + 1, r["high"] - r["low"] + length))
    return lists.join(source, ["doc", "origin"]).select("doc", F.explode(F.transform("ranges", cut)).alias("range")).select("doc", "range.*")


def repeated_ranges(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc, low, high``: the strings of ``length`` bytes that start from ``low`` to ``high`` are repeated.

    ``texts`` has ``doc``, any value that tells the texts apart, and ``text``.
    """
    schema = f"doc {texts.schema['doc'].dataType.simpleString()}, {_CELLS}"
    span = first_span(length)
    source = texts.select("doc", F.lit(0).alias("origin"), F.col("text").cast("binary").alias("content"))
    cells, found = texts.select("doc", "text").mapInArrow(_first_ranges(length), schema), []
    while True:
        repeated, still_open = _settle(stored(cells, "ranges"), span == 1)
        found += repeated
        if still_open is None:
            return reduce(DataFrame.union, found)
        span = max(1, span // SPLIT)
        parts = stored(_with_content(still_open, source, length), "open")
        source = parts.select("doc", F.col("low").alias("origin"), "content").dropDuplicates(["doc", "origin"])
        cells = parts.mapInArrow(_split_ranges(length, span), schema)


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and the bytes ``kept`` to ``documents`` (``doc_id, text``)."""
    doc = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"))
    spans = repeated_ranges(documents.select(doc.alias("doc"), "text"), length)
    spans = spans.groupBy("doc").agg(F.collect_list("low").alias("_low"), F.collect_list("high").alias("_high"))

    @F.arrow_udf("struct<n_bytes long, n_removed long, n_spans long, kept binary>")
    def cut(texts: pa.Array, low: pa.Array, high: pa.Array) -> pa.Array:
        rows = []
        for text, starts, stops in zip(texts.cast(pa.binary()), low, high, strict=True):
            data = np.frombuffer((text.as_buffer() if text.is_valid else None) or b"", np.uint8)
            if not starts.is_valid:
                rows.append((len(data), 0, 0, data.tobytes()))
                continue
            edges = np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, starts.values.to_numpy(), 1)
            np.add.at(edges, stops.values.to_numpy() + length, -1)
            gone = np.cumsum(edges)[:-1] > 0
            rows.append((len(data), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), data[~gone].tobytes()))
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 4, [pa.int64()] * 3 + [pa.binary()], strict=True)], list(RESULTS))

    others = [c for c in documents.columns if c.lower() not in RESULTS]
    joined = documents.select(*others, doc.alias("_doc")).join(spans.withColumnRenamed("doc", "_doc"), "_doc", "left")
    return joined.select(*others, cut("text", "_low", "_high").alias("_cut")).select(*others, "_cut.*")


def documents_without_long_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document consists of repeated strings, and a digest of the rest."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return remove_repeats(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
