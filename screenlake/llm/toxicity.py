"""Toxicity scores from a classifier chain over labelled categories.

Categories are predicted one after another by linear models on the words of a
text.  Each model also gets the probabilities of the categories before it.  For
training, those probabilities come from models that did not see the document,
so that later models do not trust them more than they deserve.

Models are fitted on a bounded sample of labelled documents; every document is
scored, over its whole text.

Defined results: a NULL or empty text is scored on having no words.  Without any
usable label the probability is 0.  Documents with a missing label are left out
of training; repeated labels of one document all count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.llm.words import PUNCTUATION, WordHasher, slices, split_words

WORD_FEATURES = 1 << 17
#: Standard errors by which a word's share of labels must differ from the rest for the word to be learned.
TELLING = 4.0
FOLDS = 3
#: Labelled documents that the chain is fitted on, on average.
LABELLED_DOCUMENTS = 20_000
_STEPS = 150
_RATE = 0.1
_SPARSITY = 3e-5


def word_features(texts: pa.Array, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature number of each distinct word of each text."""
    words = split_words(texts, hasher)
    pairs = np.unique(words.document * WORD_FEATURES + (words.hashes % np.uint64(WORD_FEATURES)).astype(np.int64))
    return pairs // WORD_FEATURES, pairs % WORD_FEATURES


@dataclass
class LinearModel:
    """Logistic model on word features and on the probabilities of earlier categories."""

    words: np.ndarray
    earlier: np.ndarray
    bias: float

    def probabilities(self, row: np.ndarray, feature: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        total = np.bincount(row, self.words[feature], len(earlier)) + earlier @ self.earlier + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_linear(row: np.ndarray, feature: np.ndarray, earlier: np.ndarray, label: np.ndarray) -> LinearModel:
    """Logistic regression by adaptive gradient steps on the words that tell the labels apart.

    Most words are rare and would only fit the noise of the sample.
    """
    mean = label.mean() if len(label) else 0.0
    seen = np.bincount(feature, minlength=WORD_FEATURES)
    surplus = np.bincount(feature, label[row], WORD_FEATURES) - seen * mean
    known = np.abs(surplus) >= TELLING * np.sqrt(np.maximum(seen, 1) * max(mean * (1 - mean), 1e-9))
    row, feature = row[known[feature]], feature[known[feature]]
    width = earlier.shape[1]
    weights = np.zeros(WORD_FEATURES + width + 1)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        model = LinearModel(weights[:WORD_FEATURES], weights[WORD_FEATURES:-1], weights[-1])
        error = (model.probabilities(row, feature, earlier) - label) / max(1, len(label))
        slope = np.concatenate([np.bincount(feature, error[row], WORD_FEATURES), error @ earlier, [error.sum()]])
        slope[:WORD_FEATURES] += _SPARSITY * np.sign(weights[:WORD_FEATURES])
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        weights -= _RATE / step**0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    return LinearModel(weights[:WORD_FEATURES], weights[WORD_FEATURES:-1], float(weights[-1]))


@dataclass
class Chain:
    """One model for each category, in order; none when nothing could be learned."""

    categories: list[str]
    models: list[LinearModel]

    def probabilities(self, texts: pa.Array, hasher: WordHasher) -> np.ndarray:
        row, feature = word_features(texts, hasher)
        known = np.zeros((len(texts), 0))
        for model in self.models:
            known = np.column_stack([known, model.probabilities(row, feature, known)])
        return known if self.models else np.zeros((len(texts), len(self.categories)))


def fit_chain(documents: DataFrame, labels: DataFrame, categories: list[str], most: int = LABELLED_DOCUMENTS) -> Chain:
    """Learn from ``doc_id, text`` and ``doc_id`` with a 0/1 column for each category.

    With more than ``most`` labelled documents, a hash sample of about that many is used.
    """
    labels = labels.select("doc_id", *(F.col(c).cast("double") for c in categories)).dropna()
    share = min(1.0, most / max(1, labels.count()))
    sample = labels.where(F.pmod(F.xxhash64("doc_id", *categories), F.lit(1 << 30)) < share * (1 << 30))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(PUNCTUATION, fold_case=True)
        for batch in slices(batches):
            row, feature = word_features(batch.column("text"), hasher)
            parts = np.split(feature.astype(np.int32), np.searchsorted(row, np.arange(1, batch.num_rows)))
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in parts], pa.binary()), *(batch.column(c) for c in ("doc_id", *categories))], ["features", "doc_id", *categories])

    rows = documents.select("text", "doc_id").join(F.broadcast(sample), "doc_id")
    schema = f"features binary, doc_id {dict(documents.dtypes)['doc_id']}, " + ", ".join(f"`{c}` double" for c in categories)
    learned = rows.mapInArrow(collect, schema).withColumn("_fold", F.pmod(F.hash("doc_id"), F.lit(FOLDS))).toPandas()
    if not len(learned):
        return Chain(categories, [])
    features = [np.frombuffer(f, np.int32) for f in learned["features"]]
    row, feature = np.repeat(np.arange(len(features)), [len(f) for f in features]), np.concatenate(features)
    fold, earlier, models = learned["_fold"].to_numpy(), np.zeros((len(features), 0)), []
    for number, category in enumerate(categories):
        label = learned[category].to_numpy()
        models.append(fit_linear(row, feature, earlier, label))
        if number < len(categories) - 1:
            unseen = np.zeros(len(features))
            for k in range(FOLDS):
                inside = fold != k
                place, used = np.cumsum(inside) - 1, inside[row]
                model = fit_linear(place[row[used]], feature[used], earlier[inside], label[inside])
                unseen[~inside] = model.probabilities(row, feature, earlier)[~inside]
            earlier = np.column_stack([earlier, unseen])
    return Chain(categories, models)


def predict(texts: DataFrame, chain: Chain) -> DataFrame:
    """Add ``<category>_probability`` for each category of the chain."""
    shared = texts.sparkSession.sparkContext.broadcast(chain)

    @F.arrow_udf("array<double>")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(PUNCTUATION, fold_case=True)
        for column in columns:
            parts = [shared.value.probabilities(b.column("text"), hasher) for b in slices([pa.RecordBatch.from_arrays([column], ["text"])])]
            yield pa.array([row for part in parts for row in part.tolist()], pa.list_(pa.float64()))

    names = [f"{c}_probability" for c in chain.categories]
    scored = texts.drop(*names).withColumn("_scores", score("text"))
    return scored.select("*", *(F.col("_scores")[i].alias(n) for i, n in enumerate(names))).drop("_scores")


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality and toxicity probability of every document, and whether it counts as toxic."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    chain = fit_chain(documents, spark.read.parquet(f"{tables}/labels.parquet"), ["quality", "toxic"])
    return predict(documents, chain).drop("text").withColumn("is_toxic", F.col("toxic_probability") >= 0.5)
