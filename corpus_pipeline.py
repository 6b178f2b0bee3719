"""From raw documents to packed training sequences, in stages that can each be rerun.

Every stage is written as Parquet and read again as the next one's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.llm import contamination, language, packing, secrets, similar
from screenlake.llm.stored import stored

SURE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no recognisable language: no letters at all, or no language more likely than the rest.

    Without a labelled document there is nothing to judge by, and every document stays.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], language.VOCABULARY_FILE)
    model = language.fit(docs.where(~language.held_out()), vocabulary)
    if not model.languages:
        return docs
    judged = language.predict(docs.select(F.struct(*docs.columns).alias("_row"), "text"), model)
    return judged.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= SURE)).select("_row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word shingles.

    A row that is repeated as a whole is kept once; rows without an id all stay.
    """
    kept = similar.similar_groups(docs, size=5, percent=80).where("doc_id = component_id").select("doc_id").distinct()
    once = docs.join(kept, "doc_id", "left_semi").withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"])
    return once.select(*docs.columns).union(docs.where("doc_id IS NULL"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    marked = contamination.with_overlaps(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return marked.where(F.size("overlaps") <= 0).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets inside texts; every document stays."""
    found = secrets.with_secrets(docs, secrets.fit(docs.select("text")))
    clean = F.coalesce("clean_text", "text")
    changed = {"text": clean, "n_chars": F.when(F.col("clean_text").isNull(), F.col("n_chars")).otherwise(F.length(clean))}
    return found.select(*(changed[c].cast(docs.schema[c].dataType).alias(c) if c in changed else F.col(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences; one row per piece."""
    return packing.pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("language", keep_known_languages),
    ("similar", keep_one_of_similar),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
