"""Language identification with segmentation-marginalised unigram models.

Every language has a probability for each piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces,
computed with the forward algorithm; a text's score is the product over its
words.  Piece probabilities are learned by expectation maximisation from
labelled texts.

Defined results: a text that is NULL or has no letter gets ``und`` and score 0,
as does every text when there was nothing to learn from.  Letters outside the
vocabulary count as one unknown piece.  Runs of more than 32 letters are scored
in parts of 32.  Digits and signs for numbers are not letters.  Equal scores go
to the language that sorts first.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.llm.words import slices

UNDETERMINED = "und"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
#: Labelled texts per language that a model is fitted on, on average.
TEXTS_PER_LANGUAGE = 3000
ROUNDS = 3
LONGEST_PART = 32
_TINY = np.finfo(float).tiny
_BATCH = 8192
_REMEMBERED = 800_000
_LETTERS = re.compile(rf"[^\W\d_]{{1,{LONGEST_PART}}}")


def words_of(text: str | None) -> list[str]:
    """Lower-case runs of letters, cut into parts of at most 32."""
    text = (text or "").lower()
    words = _LETTERS.findall(text)
    if not words or "".join(words).isalpha():
        return words
    # Regular expressions take fractions and circled digits for word characters.
    return _LETTERS.findall("".join(c if c.isalpha() else " " for c in text))


def read_vocabulary(path: str) -> list[str]:
    """Lower-case letter pieces of a ranked vocabulary file, some with the space that starts a word."""
    pieces = set()
    with open(path, "rb") as lines:
        for line in lines:
            try:
                piece = base64.b64decode(line.split()[0]).decode().lower()
            except (UnicodeDecodeError, IndexError):
                continue
            if piece == " " or (piece.removeprefix(" ").isalpha() and len(piece) <= LONGEST_PART + 1):
                pieces.add(piece)
    return sorted(pieces | {" "})


@dataclass
class PieceModel:
    """Piece probabilities, one column per language; the last row is the unknown letter."""

    pieces: dict[str, int]
    languages: list[str]
    probabilities: np.ndarray = field(repr=False)

    @cached_property
    def _finder(self) -> ahocorasick.Automaton:
        """Finds every piece at every place in one pass; a found piece is its length and its number."""
        finder = ahocorasick.Automaton()
        for piece, number in self.pieces.items():
            finder.add_word(piece, len(piece) << 20 | number)
        finder.make_automaton()
        return finder

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_finder", "scorer")}

    @cached_property
    def scorer(self) -> _Scorer:
        """Keeps its words for later tasks of the same Python process."""
        return _Scorer(self)

    def lattice(self, words: list[str]) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """All segmentations as steps ``(end, length, words, pieces)``, ordered by end.

        A letter that is no piece by itself gets an edge of the unknown piece.
        """
        joined = " " + " ".join(words)
        edges = np.array([last << 26 | found for last, found in self._finder.iter(joined)], np.int64)
        last, length, piece = edges >> 26, edges >> 20 & 63, edges & 0xFFFFF
        alone = np.zeros(len(joined), bool)
        alone[last[length == 1]] = True
        unknown = np.flatnonzero(~alone)
        last = np.concatenate([last, unknown])
        length = np.concatenate([length, np.ones_like(unknown)])
        piece = np.concatenate([piece, np.full_like(unknown, len(self.pieces))])
        sizes = np.array([len(w) + 1 for w in words])
        word = np.repeat(np.arange(len(words)), sizes)[last]
        end = last + 1 - (np.cumsum(sizes) - sizes)[word]
        step = end << 6 | length
        order = np.argsort(step, kind="stable")
        cuts = np.flatnonzero(np.diff(step[order])) + 1
        return [(int(end[e[0]]), int(length[e[0]]), word[e], piece[e]) for e in np.split(order, cuts) if len(e)]

    def forward(self, words: list[str], steps: list, language: np.ndarray | None = None) -> np.ndarray:
        """Summed probability of all segmentations up to each position of each word.

        One value for each language, or only that of each word's own ``language``.
        """
        sums = np.zeros((len(words), LONGEST_PART + 2, len(self.languages) if language is None else 1))
        sums[:, 0] = 1
        for end, length, word, piece in steps:
            p = self.probabilities[piece] if language is None else self.probabilities[piece, language[word]][:, None]
            sums[word, end] += sums[word, end - length] * p
        return sums

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """One row per word, one column per language."""
        out = []
        for i in range(0, len(words), _BATCH):
            part = words[i : i + _BATCH]
            sums = self.forward(part, self.lattice(part))
            out.append(np.log(np.maximum(sums[np.arange(len(part)), [len(w) + 1 for w in part]], _TINY)))
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)))

    def expected_counts(self, words: list[str], language: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Expected uses of each piece by language over all segmentations of the words."""
        counts = np.zeros_like(self.probabilities)
        steps = self.lattice(words)
        sums = self.forward(words, steps, language)
        last = np.array([len(w) + 1 for w in words])
        back = np.zeros(sums.shape[:2])
        back[np.arange(len(words)), last] = 1
        total = np.maximum(sums[np.arange(len(words)), last, 0], _TINY)
        for end, length, word, piece in reversed(steps):
            share = back[word, end] * self.probabilities[piece, language[word]]
            np.add.at(counts, (piece, language[word]), weight[word] * sums[word, end - length, 0] * share / total[word])
            back[word, end - length] += share
        return counts


def _smoothed(counts: np.ndarray) -> np.ndarray:
    """Probabilities by language, drawn a little towards the mean of all languages."""
    mean = (counts / np.maximum(counts.sum(0), 1)).mean(1, keepdims=True)
    smoothed = counts + 100 * mean + 0.01
    return smoothed / smoothed.sum(0)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        counts: Counter = Counter()
        for text, language in zip(batch.column("text").to_pylist(), batch.column("language").to_pylist(), strict=True):
            counts.update((language, w) for w in words_of(text))
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in counts], pa.int32()), pa.array([k[1] for k in counts], pa.string()), pa.array(list(counts.values()), pa.int64())],
            ["language", "word", "n"],
        )


def fit(labelled: DataFrame, vocabulary: str, texts_per_language: int = TEXTS_PER_LANGUAGE, rounds: int = ROUNDS) -> PieceModel:
    """Learn piece probabilities from ``doc_id, text, lang``.

    A language with more than ``texts_per_language`` texts is fitted on a hash
    sample of about that many, so the work does not grow with the corpus.
    """
    spark = labelled.sparkSession
    labelled = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    pieces = {p: i for i, p in enumerate(read_vocabulary(vocabulary))}
    model = PieceModel(pieces, languages, np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1)))
    if not languages:
        return model
    known = spark.createDataFrame([(k, i, min(1.0, texts_per_language / sizes[k])) for i, k in enumerate(languages)], "lang string, language int, share double")
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    counted = (
        labelled.join(F.broadcast(known), "lang")
        .where(draw < F.col("share"))
        .select("text", "language")
        .mapInArrow(_word_counts, "language int, word string, n long")
        .groupBy("language", "word")
        .agg(F.sum("n").alias("n"))
        .persist()
    )
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def expect(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            counts = np.zeros_like(shared.value.probabilities)
            for frame in frames:
                for i in range(0, len(frame), _BATCH):
                    part = frame.iloc[i : i + _BATCH]
                    counts += shared.value.expected_counts(part["word"].tolist(), part["language"].to_numpy(), part["n"].to_numpy(float))
            piece, language = np.nonzero(counts)
            yield pd.DataFrame({"piece": piece.astype("int32"), "language": language.astype("int32"), "n": counts[piece, language]})

        found = counted.mapInPandas(expect, "piece int, language int, n double").groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros_like(model.probabilities)
        counts[found["piece"], found["language"]] = found["n"]
        model = PieceModel(pieces, languages, _smoothed(counts))
        shared.unpersist()
    counted.unpersist()
    return model


class _Scorer:
    """Scores texts and remembers the words seen so far, up to a fixed number."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((_BATCH, len(self.model.languages)))

    def _learn(self, words: list[str]) -> None:
        new = list(set(words).difference(self.rows))
        if len(self.rows) + len(new) > _REMEMBERED and self.rows:
            self._forget()
            new = list(set(words))
        used = len(self.rows)
        while used + len(new) > len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        self.scores[used : used + len(new)] = self.model.log_probabilities(new)
        self.rows.update(zip(new, range(used, used + len(new)), strict=True))

    def posteriors(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Words in each text, and the probability of each language given the text."""
        by_text = [words_of(t) for t in texts]
        counts = np.array([len(w) for w in by_text])
        words = [w for each in by_text for w in each]
        self._learn(words)
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        sums = np.zeros((len(texts), len(self.model.languages)))
        full = np.flatnonzero(counts)
        if len(full):
            sums[full] = np.add.reduceat(self.scores[rows], np.concatenate([[0], np.cumsum(counts[full])[:-1]]))
        sums = np.exp(sums - sums.max(1, keepdims=True))
        return counts, sums / sums.sum(1, keepdims=True)


def predict(texts: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row of ``texts``, which needs a ``text`` column."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred string, score double>")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        scorer, names = model.scorer, np.array([*model.languages, UNDETERMINED], object)
        for column in columns:
            labels, certain = [pa.array([], pa.string())], [pa.array([], pa.float64())]
            for batch in slices([pa.RecordBatch.from_arrays([column], ["text"])]):
                best, most = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
                if model.languages:
                    counts, posteriors = scorer.posteriors(batch.column("text").to_pylist())
                    best = np.where(counts > 0, posteriors.argmax(1), best)
                    most = np.where(counts > 0, posteriors.max(1), most)
                labels.append(pa.array(names[best], pa.string()))
                certain.append(pa.array(most, pa.float64()))
            yield pa.StructArray.from_arrays([pa.concat_arrays(labels), pa.concat_arrays(certain)], ["lang_pred", "score"])

    scored = texts.drop("lang_pred", "score").withColumn("_language", score("text"))
    return scored.select("*", "_language.*").drop("_language")


def held_out() -> Column:
    """Whether a document is kept out of learning: one id in three, by checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    model = fit(documents.where(~held_out()), vocabulary)
    return predict(documents.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
