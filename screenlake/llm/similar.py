"""Similarity join of documents on word shingles, with token-combination prefixes.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  The join is exact:

1. Shingle hashes travel in packed groups to be counted over the whole corpus.
   Only shingles that several texts share come back, so unique ones, the large
   majority, are never looked at again.
2. Each set is ordered from rare to frequent.  If two sets are similar enough,
   the prefixes of that order must meet.  A rare shingle is indexed by itself.
   Frequent ones are dealt into classes, the prefix is extended by one shingle
   for each class, and pairs within a class are indexed instead, so that one
   common passage does not bring unrelated documents together.
3. In every index entry all sets are first compared with the most central one.
   After that only sets that are still in different components are compared,
   so a large group of copies costs about one comparison per copy.

Equal sets count as one set throughout; copies only join at the end.

Defined results: A-Z is folded to lower case and words are separated by white
space.  A text with fewer words than a shingle has its whole word sequence as
its one shingle; a NULL text or one without words has an empty set and links
with nothing.  Rows without an id get the smallest id of their component, or
NULL when it has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.llm.stored import stored
from screenlake.llm.words import Words, WordHasher, mix, slices, split_words
from screenlake.operators.clusters import component_labels

#: Shingles that one counting group should hold at most.
GROUP_SHINGLES = 3_000_000
#: Texts that may share a shingle before it counts as frequent.
RARE_TEXTS = 100
#: Sets up to this size index single shingles only.
SMALL_SET = 40
#: Frequent shingles in a class, on average.
CLASS_SHINGLES = 4
_ROWS = 4096
_FREQUENCY = np.uint64(52)
#: 64-bit words of the parity bitmap of a set's shared shingles.
_BITMAP = [f"bits{i}" for i in range(8)]


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and 52-bit hash of each shingle; short texts have one for all their words."""
    n, counts = len(words.hashes), words.counts
    total = words.hashes.copy()
    for k in range(1, size):
        total[: max(0, n - k)] = total[: max(0, n - k)] * np.uint64(0xD6E8FEB86659FD93) + words.hashes[k:]
    document = words.document
    inside = np.arange(n) + size <= words.first[1:][document]
    short = np.flatnonzero((counts > 0) & (counts < size))
    alone = np.zeros(len(short), np.uint64)
    for k in range(1, size):
        more = counts[short] >= k
        alone[more] = mix(alone[more] + words.hashes[words.first[short[more]] + k - 1] + np.uint64(size))
    return np.concatenate([document[inside], short]), np.concatenate([mix(total[inside]), alone]) >> np.uint64(12)


def _sets(batch: pa.RecordBatch, hasher: WordHasher, size: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted entries ``group | document | rest of the hash``, and each document's set size and identity."""
    document, hashes = shingle_hashes(split_words(batch.column("text"), hasher), size)
    rest = np.uint64(52 - bits)
    entries = np.sort(hashes >> rest << (rest + np.uint64(12)) | document.astype(np.uint64) << rest | hashes & (np.uint64(1) << rest) - np.uint64(1))
    entries = entries[np.append(True, entries[1:] != entries[:-1])] if len(entries) else entries
    document = (entries >> rest & np.uint64(_ROWS - 1)).astype(np.int64)
    counts = np.bincount(document, minlength=batch.num_rows)
    whole = entries >> (rest + np.uint64(12)) << rest | entries & (np.uint64(1) << rest) - np.uint64(1)
    identity = np.zeros(batch.num_rows, np.uint64)
    np.add.at(identity, document, mix(whole + np.uint64(1)))
    return entries, counts, mix(identity + counts.astype(np.uint64)).view(np.int64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        for low in range(0, batch.num_rows, _ROWS):
            yield batch.slice(low, _ROWS)


def identify(documents: DataFrame, size: int) -> DataFrame:
    """``doc_id, set_id, n_shingles`` of every row; equal sets have equal ids."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True)
        for batch in _slices(batches):
            _, counts, identity = _sets(batch, hasher, size, 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(identity), pa.array(counts, pa.int64())], ["doc_id", "set_id", "n_shingles"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(measure, "doc_id long, set_id long, n_shingles long")


def _joined(rows: pa.Table, column: str, kind: type) -> np.ndarray:
    """The packed numbers of all rows, one after the other."""
    return np.concatenate([np.frombuffer(x, kind) for x in rows.column(column).to_pylist()])


def shared_shingles(documents: DataFrame, size: int, bits: int) -> DataFrame:
    """Shingles of each set that other sets have too, with how many do.

    The corpus is counted in ``2 ** bits`` groups.  A packed value has the
    frequency (up to 4095) above the 52 bits of the hash.  Each group deals its
    sets into as many bins, one row for each, so that a set does not take a row
    in every group.
    """
    width = -(-(52 - bits) // 8)

    def ship(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, rest = WordHasher(fold_case=True), np.uint64(52 - bits)
        for batch in _slices(batches):
            entries, counts, identity = _sets(batch, hasher, size, bits)
            first = np.zeros(batch.num_rows, bool)
            first[np.unique(identity, return_index=True)[1]] = True
            entries = entries[first[(entries >> rest & np.uint64(_ROWS - 1)).astype(np.int64)]]
            if not len(entries):
                continue
            owners = entries >> rest
            starts = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
            owner, group = (owners[starts] & np.uint64(_ROWS - 1)).astype(np.int64), (owners[starts] >> np.uint64(12)).astype(np.int64)
            per = np.diff(starts, append=len(entries)).astype(np.int32)
            packed = (entries & (np.uint64(1) << rest) - np.uint64(1)).view(np.uint8).reshape(-1, 8)[:, :width]
            cuts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            rows = []
            for low, high in zip(cuts, [*cuts[1:], len(group)], strict=True):
                values = packed[starts[low] : starts[high] if high < len(group) else len(entries)]
                rows.append((int(group[low]), identity[owner[low:high]].tobytes(), counts[owner[low:high]].astype(np.int32).tobytes(), per[low:high].tobytes(), values.tobytes()))
            columns = list(zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], ["group", "sets", "sizes", "counts", "hashes"])

    def count(rows: pa.Table) -> pa.Table:
        sets, sizes, counts = _joined(rows, "sets", np.int64), _joined(rows, "sizes", np.int32), _joined(rows, "counts", np.int32)
        hashes = np.zeros((int(counts.sum()), 8), np.uint8)
        hashes[:, :width] = _joined(rows, "hashes", np.uint8).reshape(-1, width)
        hashes = hashes.view("<u8").ravel()
        _, index = np.unique(sets, return_index=True)
        new = np.zeros(len(sets), bool)
        new[index] = True
        hashes = hashes[np.repeat(new, counts)]
        sets, sizes, counts = sets[new], sizes[new], counts[new]
        order = np.argsort(hashes)
        starts = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1]))
        frequency = np.empty(len(hashes), np.uint64)
        runs = np.diff(starts, append=len(order))
        frequency[order] = np.repeat(np.minimum(runs, 4095), runs)
        group = np.uint64(rows.column("group")[0].as_py())
        common = frequency > 1
        values = (frequency << _FREQUENCY | group << np.uint64(52 - bits) | hashes)[common]
        per = np.bincount(np.repeat(np.arange(len(sets)), counts)[common], minlength=len(sets))
        full = np.flatnonzero(per)
        sets, sizes, per = sets[full], sizes[full], per[full].astype(np.int32)
        bins = (sets.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int32)
        order = np.argsort(bins, kind="stable")
        values = values[np.argsort(np.repeat(bins, per), kind="stable")]
        bins, sets, sizes, per = bins[order], sets[order], sizes[order], per[order]
        cuts = np.flatnonzero(np.append(True, bins[1:] != bins[:-1])) if len(bins) else np.zeros(0, np.int64)
        packed = lambda column, at: pa.array([part.tobytes() for part in np.split(column, at[1:])] if len(at) else [], pa.binary())
        starts = (np.cumsum(per) - per)[cuts]
        return pa.table({"bin": pa.array(bins[cuts]), "sets": packed(sets, cuts), "sizes": packed(sizes, cuts), "counts": packed(per, cuts), "shared": packed(values, starts)})

    texts = documents.select("text").where("text IS NOT NULL")
    shipped = texts.mapInArrow(ship, "group int, sets binary, sizes binary, counts binary, hashes binary")
    return shipped.groupBy("group").applyInArrow(count, "bin int, sets binary, sizes binary, counts binary, shared binary")


def _spare(n: int, percent: int) -> int:
    """How many shingles of a set of ``n`` a similar set may lack."""
    return n - -(-percent * n // 100)


def _class_bits(n: float, percent: int) -> int:
    return max(0, int(n * (100 - percent) / 100 / CLASS_SHINGLES)).bit_length()


def index_keys(n: int, shared: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Index entries of a set: the key, and the place in the order before which nothing can match.

    ``shared`` is sorted from rare to frequent; the unique shingles come before it.
    """
    unique, needed = n - len(shared), _spare(n, percent) + 1
    if unique >= needed:
        return []
    keys = []
    rare = int(np.searchsorted(shared, np.uint64(RARE_TEXTS + 1) << _FREQUENCY))
    if n <= SMALL_SET * 100 / percent:
        keys += [(int(h), unique + i) for i, h in enumerate(shared[: needed - unique])]
    if n < SMALL_SET:
        return keys
    if n > SMALL_SET * 100 / percent:
        keys += [(int(h), unique + i) for i, h in enumerate(shared[: min(rare, needed - unique)])]
    if unique + rare >= needed:
        return keys
    frequent = [int(h) & (1 << 52) - 1 for h in shared[rare:]]
    for bits in range(_class_bits(n * percent / 100, percent), _class_bits(n * 100 / percent, percent) + 1):
        classes: dict[int, list[int]] = {}
        left = needed - unique - rare
        for h in frequent:
            if left <= 0:
                break
            mates = classes.setdefault((h >> 7) & ((1 << bits) - 1), [])
            keys += [(hash((bits, other, h)), -1) for other in mates]
            left -= bool(mates)
            mates.append(h)
    return keys


def _index(sets: DataFrame, percent: int) -> DataFrame:
    """``key, set_id, n, place, unique`` and a parity bitmap of the shared shingles for every index entry."""
    columns = {"key": "long", "set_id": "long", "n": "int", "place": "int", "unique": "int"} | dict.fromkeys(_BITMAP, "long")

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                rows = []
                for set_id, n, shared in zip(*(part.column(c).to_pylist() for c in ("set_id", "n", "shared")), strict=True):
                    values = np.frombuffer(shared, np.uint64)
                    odd = np.bincount((values & np.uint64(64 * len(_BITMAP) - 1)).astype(np.int64), minlength=64 * len(_BITMAP)) & 1
                    bitmap = np.packbits(odd.astype(bool)).view(np.int64).tolist()
                    keys = dict(reversed(index_keys(n, values, percent)))
                    rows += [(key, set_id, n, place, n - len(values), *bitmap) for key, place in keys.items()]
                if rows:
                    key, set_id, n, place, unique, *bitmap = zip(*rows, strict=True)
                    key = np.array([k & (1 << 64) - 1 for k in key], np.uint64).view(np.int64)
                    longs = [pa.array(c, pa.int64()) for c in (key, set_id, *bitmap)]
                    yield pa.RecordBatch.from_arrays([*longs[:2], *(pa.array(c, pa.int32()) for c in (n, place, unique)), *longs[2:]], list(columns))

    return sets.mapInArrow(entries, ", ".join(f"{name} {kind}" for name, kind in columns.items()))


def _candidates(binned: DataFrame, percent: int) -> DataFrame:
    """``set_id, n, shared`` with the shared shingles in order, without sets whose unique ones rule out any partner."""

    def gather(rows: pa.Table) -> pa.Table:
        values, counts = _joined(rows, "shared", np.uint64), _joined(rows, "counts", np.int32)
        sets, first, owner = np.unique(_joined(rows, "sets", np.int64), return_index=True, return_inverse=True)
        n, owner = _joined(rows, "sizes", np.int32)[first], np.repeat(owner, counts)
        common = np.bincount(owner, minlength=len(sets))
        kept = n - common <= n.astype(np.int64) * (100 - percent) // 100
        values, owner = values[kept[owner]], owner[kept[owner]]
        values = values[np.lexsort((values, owner))]
        offsets = np.concatenate([[0], np.cumsum(common[kept] * 8)]).astype(np.int32)
        shared = pa.Array.from_buffers(pa.binary(), int(kept.sum()), [None, pa.py_buffer(offsets), pa.py_buffer(values)])
        return pa.table({"set_id": pa.array(sets[kept]), "n": pa.array(n[kept]), "shared": shared})

    return binned.groupBy("bin").applyInArrow(gather, "set_id long, n int, shared binary")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough."""

    @F.arrow_udf("boolean")
    def linked(n_a: pa.Array, n_b: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for n, m, x, y in zip(n_a.to_pylist(), n_b.to_pylist(), a.to_pylist(), b.to_pylist(), strict=True):
            both = np.sort(np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)]))
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            out.append(100 * common >= percent * (n + m - common))
        return pa.array(out, pa.bool_())

    left, right = (sets.select(F.col("set_id").alias(k), F.col("n").alias(f"n_{k}"), F.col("shared").alias(f"shared_{k}")) for k in "ab")
    return pairs.join(left, "a").join(right, "b").where(linked("n_a", "n_b", "shared_a", "shared_b")).select("a", "b")


def _may_match(x: str, y: str, percent: int) -> Column:
    """Whether two entries with one key may still have enough common shingles.

    Sizes and places bound the common shingles from above.  Every shingle that
    only one set has flips at most one bit of the bitmaps' difference, so the
    set bits bound the different ones from below.
    """
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    most = lambda s: F.col(f"{s}.n") - F.greatest(F.col(f"{s}.place"), F.col(f"{s}.unique"))
    needed = F.ceil((n + m) * percent / (100 + percent) - 1e-9)
    different = sum((F.bit_count(F.col(f"{x}.{b}").bitwiseXOR(F.col(f"{y}.{b}"))) for b in _BITMAP), F.col(f"{x}.unique") + F.col(f"{y}.unique"))
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (F.least(most(x), most(y)) >= needed) & (different <= n + m - 2 * needed)


def similar_links(documents: DataFrame, size: int, percent: int, shingles: int) -> DataFrame:
    """Links ``a, b`` between set ids that hold each group of similar sets together."""
    bits = max(4, (shingles // GROUP_SHINGLES).bit_length())
    sets = stored(_candidates(shared_shingles(documents, size, bits), percent), "sets")
    index = _index(sets, percent)
    several = index.groupBy("key").agg(F.count("*").alias("_n"), F.min(F.struct("unique", "set_id")).alias("_first"))
    several = several.where("_n > 1").select("key", F.col("_first.set_id").alias("centre"))
    index = stored(index.join(several, "key"), "index")
    spokes = index.where("set_id != centre").select(F.col("set_id").alias("a"), F.col("centre").alias("b")).distinct()
    links = stored(_similar(spokes, sets, percent), "links")
    labels = component_labels(links).select(F.col("id").alias("set_id"), "component")
    named = index.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    centres = labels.select(F.col("set_id").alias("centre"), F.col("component").alias("_main"))
    named = stored(named.join(centres, "centre", "left").withColumn("_main", F.coalesce("_main", "centre")), "named")
    apart = named.where("component != _main").alias("x").join(named.alias("y"), F.expr("x.key = y.key AND x.component != y.component") & _may_match("x", "y", percent))
    pairs = apart.select(F.greatest("x.set_id", "y.set_id").alias("a"), F.least("x.set_id", "y.set_id").alias("b")).distinct()
    return links.union(_similar(pairs, sets, percent))


def similar_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``doc_id, text``."""
    found = stored(identify(documents, size), "identified")
    shingles = found.agg(F.sum("n_shingles")).first()[0] or 0
    labels = component_labels(similar_links(documents, size, percent, shingles)).select(F.col("id").alias("set_id"), "component")
    firsts = found.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("_first")).join(labels, "set_id", "left")
    firsts = firsts.withColumn("component", F.coalesce("component", "set_id"))
    smallest = firsts.groupBy("component").agg(F.min("_first").alias("component_id"))
    named = firsts.join(smallest, "component").select("set_id", "component_id")
    full = found.where("n_shingles > 0").join(named, "set_id").select("doc_id", "n_shingles", "component_id")
    return full.union(found.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents connected by at least 85 % similarity of their four-word shingles."""
    return similar_groups(spark.read.parquet(f"{tables}/documents.parquet"), 4, 85)
