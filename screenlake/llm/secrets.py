"""Secret scanning: fixed patterns plus a conditional random field.

Patterns find assigned secrets, access keys and long hexadecimal strings.  A
linear-chain conditional random field then tags tokens as the beginning of a
secret, inside one, or outside, from their shape, the neighbouring words and
features of the whole text, and Viterbi decoding picks the best tags.  It is
trained on what the patterns find and adds secrets that no pattern describes.

Tokens may be part of a secret when they have eight or more characters with a
digit, or mixed case, or closely follow a word such as password.  Everything
between them is outside, so each run of such tokens is decoded by itself, with
the same result as decoding the whole text.

Defined results: a NULL or empty text has no secrets.  Positions count code
points; ends are exclusive.  Found spans that touch a pattern's span are
dropped in its favour.  Without training text nothing is added to the patterns.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.llm.words import slices

Span = tuple[int, int, int]
KINDS = ("assign", "access", "hex", "model")
REPLACEMENT = "[secret]"
#: Texts that the tagger is trained on, on average.
TRAINING_TEXTS = 6000
FEATURES = 1 << 14
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_HEX_BYTES = bytes(120 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
_MIXED = re.compile(r"[a-z][A-Z]|[A-Z]{2}[a-z]")
_SIGN = re.compile(rf"[0-9]|{_MIXED.pattern}")
_CUE = re.compile(r"(?<![a-z])(?:password|passwd|secret|token|(?:api)?key)(?![a-z])", re.IGNORECASE | re.ASCII)
_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")
_REST = re.compile(r"[A-Za-z0-9+/_.=-]*")
_TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]+")
_SHORTEST = 8
#: Tokens after a word such as password that may be secrets; features look as far back.
_AFTER_CUE = 2
BEGIN, INSIDE, OUTSIDE = range(3)


def pattern_spans(text: str) -> list[Span]:
    """``start, kind, end`` of each pattern match."""
    spans, folded = [], text.lower()
    if any(word in folded for word in ("passw", "secret", "token", "api")):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    if b"x" * 24 in text.encode("utf-8", "replace").translate(_HEX_BYTES):
        spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def _candidates(text: str) -> set[tuple[int, int]]:
    """Start and end of each token that may be part of a secret."""
    tokens = set()
    found, at = _SIGN.search(text), 0
    while found:
        start = found.start()
        while start > at and text[start - 1] in _PART:
            start -= 1
        at = _REST.match(text, found.start()).end()
        if at - start >= _SHORTEST or _MIXED.search(text, start, at):
            tokens.add((start, at))
        found = _SIGN.search(text, at)
    for cue in _CUE.finditer(text):
        left = _AFTER_CUE
        for token in _TOKEN.finditer(text, _REST.match(text, cue.end()).end()):
            if token[0].strip("+/_.=-"):
                tokens.add(token.span())
                left -= 1
            if not left:
                break
    return tokens


def token_runs(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring tokens that may be secrets, as start and end."""
    runs: list[list[tuple[int, int]]] = []
    for start, end in sorted(_candidates(text)):
        if runs and not text[runs[-1][-1][1] : start].strip():
            runs[-1].append((start, end))
        else:
            runs.append([(start, end)])
    return runs


def _shape(token: str) -> str:
    kinds = ["a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else c for c in token[:40]]
    return "".join(k for i, k in enumerate(kinds) if i == 0 or k != kinds[i - 1])[:12]


def run_features(text: str, run: list[tuple[int, int]], runs: int) -> list[list[int]]:
    """Feature numbers of each token of a run."""
    out = []
    for start, end in run:
        token = text[start:end]
        before, after = text[max(0, start - 40) : start].lower().split(), text[end : end + 20].lower().split()
        counts = Counter(token)
        spread = -sum(n / len(token) * log2(n / len(token)) for n in counts.values())
        digits = sum(c.isdigit() for c in token) * 5 // len(token)
        hexadecimal = not set(token.lower()) - set("0123456789abcdef")
        names = (
            f"shape {_shape(token)}", f"length {min(len(token) // 4, 12)}", f"spread {int(spread * 2)}", f"digits {digits} {hexadecimal}",
            f"case {any(c.islower() for c in token)} {any(c.isupper() for c in token)} {digits == 5}", f"first {token[:4]}",
            f"last word {before[-1] if before else ''}", f"word before {before[-2] if len(before) > 1 else ''}", f"next word {after[0] if after else ''}",
            f"text size {min(len(text), 1 << 20).bit_length()}", f"text runs {min(runs, 64).bit_length()}", "any",
        )
        out.append([_number(n) for n in names])
    return out


@lru_cache(1 << 16)
def _number(name: str) -> int:
    value = 0
    for byte in name.encode("utf-8", "replace"):
        value = (value * 1000003 ^ byte) & 0xFFFFFFFF
    return (value ^ value >> 15) % FEATURES


class Tagger:
    """Linear-chain conditional random field over the tags begin, inside and outside."""

    def __init__(self) -> None:
        self.weights = np.zeros((FEATURES, 3))
        self.moves = np.zeros((3, 3))
        self.moves[OUTSIDE, INSIDE] = -1e3

    def _scores(self, features: list[list[int]]) -> np.ndarray:
        scores = np.array([self.weights[f].sum(0) for f in features])
        scores[0, INSIDE] -= 1e3
        return scores

    def decode(self, features: list[list[int]]) -> list[int]:
        """The best tags, by Viterbi; ties go to outside."""
        scores = self._scores(features)
        best, links = scores[0] + (0, 0, 1e-9), []
        for row in scores[1:]:
            total = best[:, None] + self.moves + row + (0, 0, 1e-9)
            links.append(total.argmax(0))
            best = total.max(0)
        tags = [int(best.argmax())]
        for link in reversed(links):
            tags.append(int(link[tags[-1]]))
        return tags[::-1]

    def learn(self, runs: list[tuple[list[list[int]], list[int]]], rounds: int = 8, rate: float = 0.3) -> None:
        """Raise the likelihood of the given tags by adaptive gradient steps."""
        seen, seen_moves = np.full_like(self.weights, 1e-3), np.full((3, 3), 1e-3)
        rng = np.random.default_rng(5)
        for _ in range(rounds):
            for k in rng.permutation(len(runs)):
                features, tags = runs[k]
                single, pairs = self._expected(self._scores(features))
                for f, expected, tag in zip(features, single, tags, strict=True):
                    slope = -expected
                    slope[tag] += 1
                    seen[f] += slope**2
                    self.weights[f] += rate * (slope / np.sqrt(seen[f]) - 1e-4 * self.weights[f])
                if len(tags) > 1:
                    slope = -pairs
                    np.add.at(slope, (tags[:-1], tags[1:]), 1)
                    seen_moves += slope**2
                    self.moves += rate * slope / np.sqrt(seen_moves)

    def _expected(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each tag at each token, and expected moves, by forward and backward sums."""
        n = len(scores)
        forth, back = scores.copy(), np.zeros_like(scores)
        for i in range(1, n):
            forth[i] += np.logaddexp.reduce(forth[i - 1][:, None] + self.moves, axis=0)
        for i in range(n - 2, -1, -1):
            back[i] = np.logaddexp.reduce(self.moves + scores[i + 1] + back[i + 1], axis=1)
        total = np.logaddexp.reduce(forth[-1])
        pairs = sum((np.exp(forth[i][:, None] + self.moves + scores[i + 1] + back[i + 1] - total) for i in range(n - 1)), np.zeros((3, 3)))
        return np.exp(forth + back - total), pairs


class Reach:
    """How far the spans that start before a place reach, looked up without going through all spans."""

    def __init__(self, spans: list[Span]) -> None:
        self.starts = [start for start, _, _ in spans]
        self.ends = list(accumulate((end for _, _, end in spans), max))

    def before(self, place: int) -> int:
        earlier = bisect_left(self.starts, place)
        return self.ends[earlier - 1] if earlier else -1


def _tags(run: list[tuple[int, int]], reach: Reach) -> list[int]:
    tags: list[int] = []
    for start, end in run:
        inside = reach.before(end) > start
        joined = inside and tags and tags[-1] != OUTSIDE and reach.before(start) >= end
        tags.append(INSIDE if joined else BEGIN if inside else OUTSIDE)
    return tags


def fit(texts: DataFrame, most: int = TRAINING_TEXTS) -> Tagger:
    """Train on a hash sample of about ``most`` texts, tagged by the patterns."""
    share = min(1.0, most / max(1, texts.count()))
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)).select("text").distinct()

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                runs, reach = token_runs(text or ""), Reach(pattern_spans(text or ""))
                rows += [(run_features(text, run, len(runs)), _tags(run, reach)) for run in runs]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.list_(pa.list_(pa.int32()))), pa.array([r[1] for r in rows], pa.list_(pa.int32()))], ["features", "tags"])

    tagger = Tagger()
    found = sample.mapInArrow(collect, "features array<array<int>>, tags array<int>").collect()
    tagger.learn(sorted((r.features, r.tags) for r in found))
    return tagger


def all_spans(text: str, tagger: Tagger) -> list[Span]:
    """Pattern spans, and the tagger's spans that touch none of them."""
    spans = pattern_spans(text)
    runs, reach = token_runs(text), Reach(spans)
    added: list[Span] = []
    for run in runs:
        for (start, end), tag in zip(run, tagger.decode(run_features(text, run, len(runs))), strict=True):
            if tag == OUTSIDE or reach.before(end) > start:
                continue
            if tag == INSIDE and added and not text[added[-1][2] : start].strip():
                added[-1] = (added[-1][0], 3, end)
            else:
                added.append((start, 3, end))
    return sorted(spans + added)


def without_secrets(text: str, spans: list[Span]) -> str:
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], REPLACEMENT]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def with_secrets(texts: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``secrets``, an array of ``start, kind, end``, and ``clean_text`` where there are any."""
    shared = texts.sparkSession.sparkContext.broadcast(tagger)
    span = "struct<start: int, kind: string, end: int>"

    @F.arrow_udf(f"struct<secrets: array<{span}>, clean_text: string>")
    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("secrets", pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))), ("clean_text", pa.string())])
        for column in columns:
            rows = []
            for batch in slices([pa.RecordBatch.from_arrays([column], ["text"])]):
                for text in batch.column("text").to_pylist():
                    spans = all_spans(text, shared.value) if text else []
                    rows.append({"secrets": [{"start": s, "kind": KINDS[k], "end": e} for s, k, e in spans], "clean_text": without_secrets(text, spans) if spans else None})
            yield pa.array(rows, kind)

    found = texts.drop("secrets", "clean_text").withColumn("_found", scan("text"))
    return found.select("*", "_found.*").drop("_found")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = with_secrets(documents, fit(documents.select("text")))
    fixed = F.filter("secrets", lambda s: s["kind"] != "model")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
