"""Find benchmark passages in training documents with spaced-seed hashes.

A seed hashes some positions of a run of words and ignores the others, so a
passage with substituted words still shares seeds with its source.  Seeds of the
benchmark are looked up at every word of every document.  Around each hit the
two texts are laid side by side.  Of all stretches in which at least 80 % of the
words agree, the one with the most agreeing words counts as an overlap when
these are 13, or 80 % of a shorter item.

The seeds miss no overlap.  If 13 words agree and at most a quarter as many
differ, four agreeing words stand in a row somewhere.  The same holds for 12
words or fewer, except when three differing words part 12 into threes, which
the second seed finds.

The benchmark is held in blocks of a fixed number of words, one pass over the
documents for each block; usual benchmarks fit one block.

Defined results: letter case and punctuation are ignored.  Items with fewer
than ``FEWEST_CHANGED`` words must occur whole and unchanged.  Those with fewer than ``FEWEST_WORDS``
words occur in passing everywhere, so they count where they are the whole text.  NULL and empty texts
have no overlaps.  Of several overlaps of a document with one item, the one
with the most agreeing words is reported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.llm.stored import stored
from screenlake.llm.words import PUNCTUATION, WordHasher, Words, mix, slices, split_words

#: 1 marks the words a seed looks at.
SEEDS = ("1111", "1110111")
#: Words of an item from which on it counts inside other text.
FEWEST_WORDS = 5
#: Words of an item from which on some may differ.
FEWEST_CHANGED = 12
#: Agreeing words that make an overlap, for items long enough.
OVERLAP_WORDS = 13
#: Agreeing words that make up for one differing word: 80 % agree.
AGREEING_EACH = 4
BLOCK_WORDS = 1_000_000
#: Words to compare side by side at a time.
COMPARED_WORDS = 4_000_000
_FILTER = np.uint64((1 << 22) - 1)
_OVERLAP = "struct<item_id: bigint, first_word: int, last_word: int, agreeing_words: int>"


def _seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """The seed that starts at each word."""
    n = max(0, len(hashes) - len(mask) + 1)
    total = np.full(n, len(mask), np.uint64)
    for k, used in enumerate(mask):
        if used == "1":
            total *= np.uint64(0xD6E8FEB86659FD93)
            total += hashes[k : n + k]
    return mix(total)


class _Benchmark:
    """Word hashes of some items and an index of their seeds."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        words = split_words(pa.array([text for _, text in items], pa.string()), WordHasher(PUNCTUATION, fold_case=True))
        self.ids = [item for item, _ in items]
        self.hashes, self.first = words.hashes, words.first
        self.lengths = np.diff(self.first)
        most = self.lengths - self.lengths // (AGREEING_EACH + 1)
        self.needed = np.where(self.lengths < FEWEST_CHANGED, self.lengths, np.minimum(OVERLAP_WORDS, most))
        whole = {int(n) for n in self.lengths if 0 < n < FEWEST_CHANGED}
        self.masks = [*SEEDS, *("1" * n for n in sorted(whole))]
        self.tables = []
        for number, mask in enumerate(self.masks):
            fits = np.flatnonzero(self.lengths >= FEWEST_CHANGED if number < len(SEEDS) else self.lengths == len(mask))
            seeds = [_seeds(self.hashes[self.first[k] : self.first[k + 1]], mask) for k in fits]
            keys = np.concatenate([*seeds, np.zeros(0, np.uint64)])
            owner = np.repeat(fits, [len(s) for s in seeds])
            place = np.concatenate([*(np.arange(len(s)) for s in seeds), np.zeros(0, np.int64)])
            order = np.argsort(keys, kind="stable")
            quick = np.zeros(int(_FILTER) + 1, bool)
            quick[keys & _FILTER] = True
            work = np.concatenate([[0], np.cumsum(self.lengths[owner[order]])])
            self.tables.append((quick, keys[order], owner[order], place[order], work))

    def overlaps(self, texts: pa.Array, hasher: WordHasher) -> list[list[dict]]:
        words = split_words(texts, hasher)
        document = words.document
        lines = set()
        for number, (mask, (quick, keys, owner, place, work)) in enumerate(zip(self.masks, self.tables, strict=True)):
            seeds = _seeds(words.hashes, mask)
            near = np.flatnonzero(quick[seeds & _FILTER])
            if number >= len(SEEDS) and len(mask) < FEWEST_WORDS:
                near = near[words.counts[document[near]] == len(mask)]
            low, high = np.searchsorted(keys, seeds[near]), np.searchsorted(keys, seeds[near], "right")
            near, low, high = (x[high > low] for x in (near, low, high))
            pieces = np.flatnonzero(np.diff(np.cumsum(work[high] - work[low]) // COMPARED_WORDS)) + 1
            for at, a, b in zip(*(np.split(x, pieces) for x in (near, low, high)), strict=True):
                many = b - a
                entry = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(a, many)
                lines.update(self._lines(words, document[np.repeat(at, many)], np.repeat(at, many), owner[entry], place[entry]))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for d, k, line in lines:
            start, first, last = int(self.first[k]), int(words.first[d]), int(words.first[d + 1])
            low, high = max(line, first), min(line + int(self.lengths[k]), last)
            same = words.hashes[low:high] == self.hashes[start + low - line : start + high - line]
            begin, end, agreeing = _best_stretch(same)
            if agreeing >= self.needed[k]:
                found = (agreeing, low - first + begin, low - first + end)
                best[d, k] = max(best.get((d, k), found), found)
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for (d, k), (agreeing, low, high) in sorted(best.items()):
            out[d].append({"item_id": self.ids[k], "first_word": low, "last_word": high, "agreeing_words": agreeing})
        return out

    def _lines(self, words: Words, document: np.ndarray, at: np.ndarray, item: np.ndarray, place: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Document, item and the item's first word in the texts, for hits with enough agreeing words side by side."""
        first = words.first
        # A hit whose word before agrees too lies in a run of four or more, which the run's first hit stands for.
        inside = (place > 0) & (at > first[document])
        starts = ~(inside & (words.hashes[at - 1] == self.hashes[self.first[item] + place - 1]))
        document, item, line = document[starts], item[starts], (at - place)[starts]
        if not len(line):
            return iter(())
        low, high = np.maximum(line, first[document]), np.minimum(line + self.lengths[item], first[document + 1])
        offset = np.cumsum(high - low) - (high - low)
        word = np.arange((high - low).sum()) + np.repeat(low - offset, high - low)
        same = words.hashes[word] == self.hashes[word + np.repeat(self.first[item] - line, high - low)]
        enough = np.add.reduceat(same, offset, dtype=np.int64) >= self.needed[item]
        return zip(document[enough].tolist(), item[enough].tolist(), line[enough].tolist(), strict=True)


def _best_stretch(same: np.ndarray) -> tuple[int, int, int]:
    """First word, last word and agreeing words of the stretch with the most agreeing words, of those in which 80 % agree.

    ``same`` has at least one agreeing word.
    """
    gain = np.concatenate([[0], np.cumsum(np.where(same, 1, -AGREEING_EACH))])
    agreeing = np.concatenate([[0], np.cumsum(same)])
    # The earliest start from which the gain up to each end is not negative.
    start = np.searchsorted(-np.minimum.accumulate(gain), -gain)
    end = int(np.argmax(agreeing - agreeing[start]))
    begin = int(start[end]) + int(np.argmax(same[start[end] : end]))
    return begin, end - 1, int(agreeing[end] - agreeing[begin])


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, words = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").toLocalIterator():
        block.append(tuple(row))
        words += row.text.count(" ") + 1
        if words >= BLOCK_WORDS:
            yield block
            block, words = [], 0
    if block:
        yield block


def _find(shared: Broadcast) -> Callable[[str], Column]:
    @F.arrow_udf(f"array<{_OVERLAP}>")
    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(PUNCTUATION, fold_case=True)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), *((n, pa.int32()) for n in ("first_word", "last_word", "agreeing_words"))]))
        for column in columns:
            parts = [shared.value.overlaps(b.column("text"), hasher) for b in slices([pa.RecordBatch.from_arrays([column], ["text"])])]
            yield pa.array([row for part in parts for row in part], kind)

    return find


def with_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``overlaps``, an array of the benchmark items found in each ``text`` and where."""
    marked = documents.drop("overlaps")
    for number, block in enumerate(_blocks(benchmark)):
        find = _find(documents.sparkSession.sparkContext.broadcast(_Benchmark(block)))
        marked = stored(marked, "overlaps").withColumn("overlaps", F.concat("overlaps", find("text"))) if number else marked.withColumn("overlaps", find("text"))
    return marked if "overlaps" in marked.columns else marked.withColumn("overlaps", F.array().cast(f"array<{_OVERLAP}>"))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in a document: which one, where, and how many words agree."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    marked = with_overlaps(documents, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return marked.select("doc_id", F.explode("overlaps").alias("overlap")).select("doc_id", "overlap.*")
