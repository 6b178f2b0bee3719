"""Fast word hashing over Arrow text columns, shared by the operators on word sequences.

A whole slice of documents is hashed with a few NumPy passes over its bytes,
so the cost per word stays in the tens of nanoseconds and memory follows the
slice, not the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Split bytes at ``delimiters`` and hash each word; optionally fold ASCII capitals."""

    def __init__(self, delimiters: bytes = WHITE_SPACE, fold_case: bool = False) -> None:
        self.space = np.zeros(256, bool)
        self.space[list(delimiters)] = True
        self.codes = _CODES.copy()
        if fold_case:
            self.codes[65:91] = self.codes[97:123]
        self.powers = np.ones(1, np.uint64)
        self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n + 1:
            for name, base in (("powers", _BASE), ("inverses", _INVERSE)):
                factors = np.full(n + 1, base & ((1 << 64) - 1), np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors, dtype=np.uint64))

    def _piece(self, data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        solid = ~self.space[data]
        at_start = np.empty(len(data), bool)
        at_start[0], at_start[1:] = True, ~solid[:-1]
        at_start[breaks[breaks < len(data)]] = True
        starts = np.flatnonzero(solid & at_start)
        at_end = np.empty(len(data), bool)
        at_end[-1], at_end[:-1] = True, ~solid[1:]
        at_end[breaks[breaks > 0] - 1] = True
        ends = np.flatnonzero(solid & at_end) + 1
        self._grow(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[: len(data)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self.inverses[starts])
        return starts, ends, hashes

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and hashes of all words; a word never crosses one of ``offsets``.

        Long inputs are worked through in pieces cut at a delimiter or an offset.
        """
        found, low = [], 0
        while low < len(data):
            high = min(len(data), low + SLICE_BYTES)
            while high < len(data) and not self.space[data[high]]:
                high += 1
            breaks = offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high, "right")] - low
            starts, ends, hashes = self._piece(data[low:high], breaks)
            found.append((starts + low, ends + low, hashes))
            low = high
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


@dataclass
class Words:
    """The words of some documents: ``first[d]:first[d + 1]`` are those of document ``d``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def document(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text; NULL counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, hasher: WordHasher) -> Words:
    data, offsets = text_bytes(texts)
    starts, ends, hashes = hasher.words(data, offsets)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each run of ``size`` consecutive words inside one document."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = words.hashes[:n].copy()
    for k in range(1, size):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += words.hashes[k : n + k]
    last = np.repeat(words.first[1:], words.counts)[:n]
    inside = np.flatnonzero(np.arange(n) + size <= last)
    return inside, mix(total[inside])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or a single longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(np.diff(text_bytes(batch.column(column))[1]))
        low = 0
        while low < batch.num_rows:
            before = sizes[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(sizes, before + limit, "right")))
            yield batch.slice(low, high - low)
            low = high
