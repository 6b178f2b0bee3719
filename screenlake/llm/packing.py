"""Packing of tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut; all pieces are then packed by length.
Patterns of up to three lengths that fill a sequence are enumerated, their
repeat counts are fitted to the length histogram by non-negative least squares
and rounded, and what is left over is packed by best fit.  The driver only sees
the histogram, which has one entry per length.  Pieces find their place by
their rank among the pieces of the same length.

Defined results: a NULL or empty text is a document of the end token alone.
Repeated rows are packed as often as they occur.  An empty table gives an
empty result.  Strings of special tokens inside a text give the ids of these
tokens, as in the tokenizer itself.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from screenlake.llm.stored import stored
from screenlake.llm.words import slices

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_TOKEN = 2
#: Pieces of one length that are ranked in one group.
RANKED_ROWS = 100_000
_FIT_ROUNDS = 400
#: Chunks after which only those that come up again are kept.
_REMEMBERED = 250_000
_CHUNKS = re.compile(r"[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+")
_LATIN = re.compile("[\x00-\u024f]*")
_RARE_SPACES = r"[\x0b\x0c\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: How byte-level vocabularies split text before they merge bytes.
_SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else the next from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _ranked(definition: dict) -> tiktoken.Encoding | None:
    """The same vocabulary for a faster library; None unless its merges come in the order of their ids."""
    model, splitter = definition["model"], definition.get("pre_tokenizer") or {}
    merged = [model["vocab"].get("".join(m if isinstance(m, list) else m.split(" "))) for m in model.get("merges", [])]
    plain = not definition.get("normalizer") and splitter.get("type") == "ByteLevel" and not splitter.get("add_prefix_space") and splitter.get("use_regex", True)
    if model.get("type") != "BPE" or not plain or None in merged or merged != sorted(merged):
        return None
    special, byte = {t["content"] for t in definition.get("added_tokens", [])}, _byte_characters()
    ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("chunks", pat_str=_SPLITS, mergeable_ranks=ranks, special_tokens={})


class ChunkTokenizer:
    """Token ids of texts as little-endian 32-bit integers.

    The vocabulary never joins a space to the word before it, so a text can be
    cut there and the ids of chunks seen before can be reused, also by later
    tasks of the same Python process.  Texts with special tokens, or with white space
    other than blanks, tabs and line ends, are tokenised in one go.  New chunks of
    Latin text go through a faster library with the same vocabulary.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "known": {}, "before": {}}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return Tokenizer.from_str(self.definition)

    @cached_property
    def ranked(self) -> tiktoken.Encoding | None:
        return _ranked(json.loads(self.definition))

    @cached_property
    def undivided(self) -> re.Pattern:
        """What makes a text be tokenised in one go."""
        special = [re.escape(t["content"]) for t in json.loads(self.definition).get("added_tokens", [])]
        return re.compile("|".join([_RARE_SPACES, *special]))

    def _encode(self, texts: set[str], undivided: set[str]) -> dict[str, bytes]:
        latin = [t for t in texts - undivided if t.isascii() or _LATIN.fullmatch(t)] if self.ranked else []
        found = {t: array("I", self.ranked.encode_ordinary(t)).tobytes() for t in latin}
        others = [t for t in texts if t not in found]
        return found | {t: array("I", e.ids).tobytes() for t, e in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True)}

    def encode(self, texts: list[str]) -> list[bytes]:
        undivided = {t for t in texts if self.undivided.search(t)}
        chunks = [[t] if t in undivided else _CHUNKS.findall(t) for t in texts]
        if len(self.known) > _REMEMBERED:
            self.before, self.known = self.known, {}
        new = set().union(*chunks).difference(self.known)
        self.known.update({c: self.before[c] for c in new.intersection(self.before)})
        self.known.update(self._encode(new.difference(self.known), undivided))
        out = [b"".join(map(self.known.__getitem__, c)) for c in chunks]
        for chunk in new:
            if len(chunk) > 64:
                del self.known[chunk]
        return out


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """Cut each document's ids into pieces of at most ``capacity``; only the first piece may be shorter."""
    with open(tokenizer, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(ChunkTokenizer(file.read()))
    end = np.array([end_token], "<u4").tobytes()
    schema = T.StructType([documents.schema["doc_id"], *(T.StructField(n, t) for n, t in (("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()), ("ids_crc32", T.LongType())))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in slices(batches):
            rows = []
            for k, ids in enumerate(encoder.encode([t or "" for t in batch.column("text").to_pylist()])):
                ids += end
                total = len(ids) // 4
                first = (total - 1) % capacity + 1
                for piece, start in enumerate([0, *range(first, total, capacity)]):
                    stop = first if piece == 0 else start + capacity
                    rows.append((k, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
            k, piece, start, length, crc = (np.array(c) for c in zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(k)), pa.array(piece, pa.int32()), *(pa.array(c, pa.int64()) for c in (start, length, crc))], schema.names)

    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def length_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of up to three of the given ``lengths`` that fill a sequence exactly; 0 fills the columns."""
    present = np.zeros(capacity + 1, bool)
    present[lengths] = True
    first, second = np.meshgrid(lengths, np.concatenate([[0], lengths]), indexing="ij")
    third = capacity - first - second
    fits = (first >= second) & (third >= 0) & (third <= second) & (present[np.maximum(third, 0)] | (third == 0))
    return np.stack([first[fits], second[fits], third[fits]], 1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = _FIT_ROUNDS) -> np.ndarray:
    """Non-negative repeat counts whose piece counts come closest to the histogram, by least squares.

    Multiplicative updates keep the counts non-negative and never raise the error.
    """
    size = len(histogram)
    target = histogram.astype(float)
    target[0] = 0
    forth = lambda values: values[patterns].sum(1)
    back = lambda repeats: sum(np.bincount(patterns[:, k], repeats, size) for k in range(3)) * (np.arange(size) > 0)
    pull = forth(target)
    repeats = np.full(len(patterns), target.sum() / max(1, 3 * len(patterns)))
    for _ in range(rounds):
        repeats *= pull / np.maximum(forth(back(repeats)), 1e-12)
    return repeats


def plan_sequences(histogram: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how often each is used, which together use up the histogram."""
    left = histogram.astype(np.int64).copy()
    plan: list[tuple[list[int], int]] = []

    def use(pattern: list[int], most: int) -> None:
        times = min([most, *(left[p] // pattern.count(p) for p in pattern)])
        if times > 0:
            for p in pattern:
                left[p] -= times
            plan.append((pattern, int(times)))

    lengths = np.flatnonzero(left)
    patterns = length_patterns(lengths, capacity)
    repeats = fit_repeats(patterns, left)
    for k in np.argsort(-repeats, kind="stable"):
        if repeats[k] < 0.5:
            break
        use([int(p) for p in patterns[k] if p], int(round(repeats[k])))
    while left.any():
        pattern, room = [], capacity
        spare = left.copy()
        while len(fitting := np.flatnonzero(spare[: room + 1])):
            longest = int(fitting[-1])
            if pattern:
                pairs = fitting[(spare[np.maximum(room - fitting, 0)] > (2 * fitting == room)) & (room - fitting > 0)]
                if longest < room and len(pairs):
                    longest = int(pairs[-1])
            pattern.append(longest)
            spare[longest] -= 1
            room -= longest
        use(pattern, int(left.max()))
    return plan


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id, piece, length, ids_crc32``."""
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        histogram[length] = n
    places, sequence, used = [], 0, np.zeros(capacity + 1, np.int64)
    for pattern, times in plan_sequences(histogram, capacity):
        offset = 0
        for length in pattern:
            places.append((length << 44 | int(used[length]), sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(places), np.int64).reshape(-1, 3)
    shared = pieces.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("struct<sequence_id long, offset long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        key, table = length.to_numpy() << 44 | rank.to_numpy(), shared.value
        row = np.searchsorted(table[:, 0], key, "right") - 1
        return pa.StructArray.from_arrays([pa.array(table[row, 1] + key - table[row, 0]), pa.array(table[row, 2])], ["sequence_id", "offset"])

    groups = max(1, int(histogram.max()) // RANKED_ROWS)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32")
    ranked = grouped.withColumn("_rank", F.row_number().over(order)).join(sizes, ["length", "_group"])
    placed = ranked.withColumn("_place", place(F.col("length"), F.col("_before") + F.col("_rank") - 1))
    return placed.select(*pieces.columns, "_place.*")


def pack_texts(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """Tokenise ``doc_id, text`` and pack the pieces; one row per piece."""
    return pack(stored(token_pieces(documents, tokenizer, capacity, end_token), "pieces"), capacity)


def packed_documents(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into training sequences."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_texts(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer)
