"""Exact removal of repeated passages, with suffixes split by prefix into groups.

Every word starts a suffix.  Variable-length prefixes split the suffixes of all
documents into groups that fit one task's memory: a prefix that starts too many
suffixes is extended by further words.  Within a group, suffixes are sorted by
the fingerprint of their first ``WINDOW_WORDS`` words; no suffix tree is built.
Runs of equal fingerprints are the passages of that length that occur more than
once, and longer repeats consist of them.  The occurrence in the document with
the smallest id stays, the words of all others go.

Only fingerprints travel, seven bytes for each distinct passage of a slice of
documents, and positions come back only for repeats, so a passage that a third
of all documents share costs one entry per slice.

Defined results: words are separated by white space and compared unchanged.  A
NULL or empty text has no words.  Documents with fewer than ``WINDOW_WORDS``
words keep everything, as do rows without an id.  Repeats inside one document
stay unless a smaller id has them too; of rows with one id, none gives way to
another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.llm.words import Words, WordHasher, mix, slices, split_words

WINDOW_WORDS = 13
#: Suffixes that one group should hold at most.
GROUP_SUFFIXES = 3_000_000
#: Prefix lengths, in words, tried one after another; the last is the whole window.
PREFIX_WORDS = (1, 2, 4, WINDOW_WORDS)
PREFIX_BINS = 1 << 14
#: Groups of suffixes for which there is one block of documents.
BLOCK_GROUPS = 2
_HASH_BYTES = 7


def suffixes(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, prefix bins (a row for each prefix length) and window fingerprint of each full window."""
    n = len(words.hashes) - WINDOW_WORDS + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros((len(PREFIX_WORDS), 0), np.int64), np.zeros(0, np.uint64)
    last = np.repeat(words.first[1:], words.counts)[:n]
    inside = np.flatnonzero(np.arange(n) + WINDOW_WORDS <= last)
    total, bins = np.zeros(n, np.uint64), []
    for k in range(WINDOW_WORDS):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += words.hashes[k : n + k]
        if k + 1 in PREFIX_WORDS:
            # The whole window is dealt to any number of groups, shorter prefixes to the bins that are counted.
            bins.append((mix(total[inside]) >> np.uint64(50 if k + 1 < WINDOW_WORDS else 20)).astype(np.int64))
    return inside, np.stack(bins), mix(total[inside] ^ np.uint64(0x5851F42D4C957F2D))


def _count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher, counts = WordHasher(), np.zeros((len(PREFIX_WORDS), PREFIX_BINS), np.int64)
    for batch in slices(batches):
        for row, bins in zip(counts, suffixes(split_words(batch.column("text"), hasher))[1], strict=True):
            row += np.bincount(bins % PREFIX_BINS, minlength=PREFIX_BINS)
    parts = counts.reshape(-1, 1024)
    yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], ["part", "counts"])


def _sum_counts(rows: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c, np.int64) for c in rows.column("counts").to_pylist())
    return pa.table({"part": pa.array([rows.column("part")[0].as_py()], pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})


@dataclass(frozen=True)
class Groups:
    """How suffixes are dealt to groups: by bin for short prefixes, and evenly for those that only whole windows decide."""

    #: For each shorter prefix length, the group of each bin, or -1 where the next longer prefix decides.
    table: np.ndarray
    #: First group of suffixes that no shorter prefix decides, and the number of such groups.
    first: int = 0
    even: int = 1

    @property
    def count(self) -> int:
        return self.first + self.even

    def of(self, bins: np.ndarray) -> np.ndarray:
        found = np.full(bins.shape[1], -1, np.int64)
        for depth, groups in enumerate(self.table):
            found = np.where(found < 0, groups[bins[depth]], found)
        return np.where(found < 0, self.first + bins[-1] % self.even, found)


def prefix_groups(texts: DataFrame, group_suffixes: int = GROUP_SUFFIXES) -> Groups:
    """Groups of about ``group_suffixes`` suffixes at most, however many there are.

    Prefixes are counted over all texts.  The table has a fixed size.
    """
    schema = "part int, counts binary"
    parts = texts.select("text").mapInArrow(_count_prefixes, schema).groupBy("part").applyInArrow(_sum_counts, schema).collect()
    table = np.full((len(PREFIX_WORDS) - 1, PREFIX_BINS), -1, np.int64)
    if not parts:
        return Groups(table)
    counts = np.stack([np.frombuffer(p.counts, np.int64) for p in sorted(parts)]).reshape(len(PREFIX_WORDS), PREFIX_BINS)
    first, undecided, total = 0, 1.0, max(1, counts[0].sum())
    for depth, row in enumerate(counts[:-1]):
        stays = row <= group_suffixes
        filled = np.cumsum(np.where(stays, row * undecided, 0))
        table[depth] = np.where(stays, first + filled // group_suffixes, -1)
        first = max(first, int(table[depth].max()) + 1)
        undecided *= row[~stays].sum() / total
    return Groups(table, first, 1 + int(undecided * total) // group_suffixes)


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys start."""
    if not len(keys[0]):
        return np.zeros(0, np.int64)
    return np.concatenate([[0], np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1])


def repeated_windows(documents: DataFrame, groups: Groups) -> DataFrame:
    """``doc_id, version, marks``: the windows of each document that also start in one with a smaller id.

    ``documents`` has ``doc_id, version, text``.  A mark has the window's group
    in its high half and its number within document and group in its low half.
    Marks travel in packed blocks of documents.
    """
    shared = documents.sparkSession.sparkContext.broadcast(groups)
    blocks = 1 + groups.count // BLOCK_GROUPS

    def ship(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in slices(batches):
            batch = batch.take(pa.array(np.argsort(batch.column("doc_id").to_numpy(), kind="stable")))
            ids, versions = batch.column("doc_id").to_numpy(), batch.column("version").to_numpy()
            words = split_words(batch.column("text"), hasher)
            first, bins, prints = suffixes(words)
            if not len(first):
                continue
            document, group = words.document[first], shared.value.of(bins)
            order = np.argsort(prints, kind="stable")
            starts = _runs(prints[order])
            smallest = np.repeat(ids[document[order[starts]]], np.diff(starts, append=len(order)))
            sent = np.empty(len(order), bool)
            sent[order] = ids[document[order]] == smallest
            order = np.argsort(group, kind="stable")
            group, document, sent, prints = group[order], document[order], sent[order], prints[order]
            cuts = _runs(group)
            columns: list[list] = [[], [], [], [], [], []]
            for low, high in zip(cuts, [*cuts[1:], len(group)], strict=True):
                members = _runs(document[low:high])
                inside = document[low:high][members]
                row = (
                    int(group[low]),
                    ids[inside].tobytes(),
                    versions[inside].tobytes(),
                    np.diff(members, append=high - low).astype(np.int32).tobytes(),
                    np.packbits(sent[low:high]).tobytes(),
                    prints[low:high][sent[low:high]].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES].tobytes(),
                )
                for column, value in zip(columns, row, strict=True):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], ["group", "ids", "versions", "counts", "sent", "prints"])

    def match(rows: pa.Table) -> pa.Table:
        read = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in rows.column(name).to_pylist()])
        ids, versions, counts = read("ids", np.int64), read("versions", np.int32), read("counts", np.int32)
        sizes = [int(np.frombuffer(c, np.int32).sum()) for c in rows.column("counts").to_pylist()]
        sent = np.concatenate([np.unpackbits(np.frombuffer(s, np.uint8), count=n) for s, n in zip(rows.column("sent").to_pylist(), sizes, strict=True)]).astype(bool)
        packed = read("prints", np.uint8).reshape(-1, _HASH_BYTES)
        prints = np.zeros((len(packed), 8), np.uint8)
        prints[:, :_HASH_BYTES] = packed
        prints = prints.view("<u8").ravel()
        owner = np.repeat(np.arange(len(ids), dtype=np.int32), counts)
        own = ids[owner[sent]]
        order = np.argsort(prints)
        starts = _runs(prints[order])
        repeated = np.ones(len(sent), bool)
        found = np.empty(len(order), bool)
        if len(order):
            found[order] = own[order] > np.repeat(np.minimum.reduceat(own[order], starts), np.diff(starts, append=len(order)))
        repeated[sent] = found
        hits = np.flatnonzero(repeated)
        number = hits - (np.cumsum(counts) - counts)[owner[hits]]
        marks = rows.column("group")[0].as_py() << 32 | number
        per = np.bincount(owner[hits], minlength=len(ids))
        block = mix(ids.astype(np.uint64)) % np.uint64(blocks)
        packed = []
        for k in range(blocks):
            some = (per > 0) & (block == k)
            if some.any():
                packed.append((k, ids[some].tobytes(), versions[some].tobytes(), per[some].astype(np.int32).tobytes(), marks[some[owner[hits]]].astype(np.int64).tobytes()))
        columns = list(zip(*packed, strict=True)) or [[]] * 5
        return pa.table([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], ["block", "ids", "versions", "counts", "marks"])

    def unpack(rows: pa.Table) -> pa.Table:
        read = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in rows.column(name).to_pylist()])
        ids, versions, counts, marks = read("ids", np.int64), read("versions", np.int32), read("counts", np.int32), read("marks", np.int64)
        order = np.lexsort((versions, ids))
        starts = _runs(ids[order], versions[order])
        document = np.empty(len(ids), np.int64)
        document[order] = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(order)))
        document = np.repeat(document, counts)
        offsets = np.concatenate([[0], np.cumsum(np.bincount(document, minlength=len(starts)))]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(marks[np.argsort(document, kind="stable")]))
        return pa.table({"doc_id": pa.array(ids[order[starts]]), "version": pa.array(versions[order[starts]]), "marks": lists})

    shipped = documents.mapInArrow(ship, "group int, ids binary, versions binary, counts binary, sent binary, prints binary")
    packed = shipped.groupBy("group").applyInArrow(match, "block int, ids binary, versions binary, counts binary, marks binary")
    return packed.groupBy("block").applyInArrow(unpack, "doc_id long, version int, marks array<long>")


def remove_repeats(documents: DataFrame, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` to ``documents``, which needs ``doc_id`` and ``text``.

    ``kept_text`` has the words that are left, joined by single spaces.
    """
    groups = prefix_groups(documents.where("doc_id IS NOT NULL"), group_suffixes)
    shared = documents.sparkSession.sparkContext.broadcast(groups)
    version = F.hash("text")
    known = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), version.alias("version"), "text")
    marks = repeated_windows(known, groups).toDF("_id", "_version", "_marks")

    @F.arrow_udf("struct<n_words long, n_removed long, kept_text string>")
    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for text, marked in columns:
            parts = [_without(batch, hasher, shared.value) for batch in slices([pa.RecordBatch.from_arrays([text, marked], ["text", "marks"])])]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())]))

    rows = documents.drop("n_words", "n_removed", "kept_text").withColumn("_row", version)
    joined = rows.join(marks, (F.col("doc_id").cast("long") == F.col("_id")) & (F.col("_row") == F.col("_version")), "left")
    return joined.withColumn("_cut", cut("text", "_marks")).select(*(c for c in rows.columns if c != "_row"), "_cut.*")


def _without(batch: pa.RecordBatch, hasher: WordHasher, groups: Groups) -> pa.Array:
    """Word counts and texts of a slice without its marked windows."""
    words = split_words(batch.column("text"), hasher)
    first, bins, _ = suffixes(words)
    gone = np.zeros(len(words.hashes) + WINDOW_WORDS + 1, np.int32)
    marks = batch.column("marks")
    if len(first) and len(entries := marks.flatten()):
        many = groups.count
        key = words.document[first] * many + groups.of(bins)
        order = np.argsort(key, kind="stable")
        entries = entries.to_numpy()
        wanted = np.repeat(np.arange(len(marks)), marks.value_lengths().fill_null(0).to_numpy()) * many + (entries >> 32)
        at = np.searchsorted(key[order], wanted) + (entries & 0xFFFFFFFF)
        hits = first[order[at]]
        np.add.at(gone, hits, 1)
        np.add.at(gone, hits + WINDOW_WORDS, -1)
    kept = np.cumsum(gone)[: len(words.hashes)] == 0
    document = words.document[kept]
    starts, ends = words.starts[kept], words.ends[kept]
    joint = np.append(document[1:] == document[:-1], False) if len(document) else np.zeros(0, bool)
    size = len(words.data)
    inside = np.bincount(starts, minlength=size + 2)[: size + 2] - np.bincount(ends + joint, minlength=size + 2)[: size + 2]
    chosen = np.cumsum(inside)[:size] > 0
    bare = words.data.copy()
    bare[ends[joint]] = 0x20
    lengths = np.bincount(document, ends - starts + joint, len(batch)).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    text = pa.Array.from_buffers(pa.large_string(), len(batch), [None, pa.py_buffer(offsets), pa.py_buffer(bare[chosen])]).cast(pa.string())
    counts = words.counts
    return pa.StructArray.from_arrays([pa.array(counts), pa.array(counts - np.bincount(document, minlength=len(counts))), text], ["n_words", "n_removed", "kept_text"])


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones, and a digest of what is left."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    kept = F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    return remove_repeats(documents).select("doc_id", "n_words", "n_removed", kept)
