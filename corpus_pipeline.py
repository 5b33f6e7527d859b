"""From raw documents to token ids, in stages: each works on what the one before has kept.

Quality filter, near-duplicate removal, benchmark decontamination, redaction of personal data,
encoding. All stages but the last return the columns of ``documents``. A null or empty text does
not pass the quality filter; empty tables give empty tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import decontamination, near_duplicates, personal_data, quality, tokenizing
from orderlens.llm.common import read_documents, small
from orderlens.session import materialize


def _less(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without those whose id is in ``dropped``."""
    return docs.join(small(dropped.select("doc_id").distinct()), "doc_id", "left_anti").select(*docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts; it learns from the labels table."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    return quality.score_quality(docs, quality.train(docs, labels)).where("accepted").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (similarity 0.8), the one with the least id."""
    return _less(docs, materialize(near_duplicates.group_near_duplicates(docs).where("not kept"), "duplicates"))


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    items = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return _less(docs, materialize(decontamination.find_items(docs, items), "contaminated"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data in its place; ``n_chars`` follows the new text."""
    found = personal_data.find_personal_data(docs)
    redacted = found.withColumn("text", personal_data.redact(F.col("text"), F.col("spans")))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts with the vocabulary in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return tokenizing.encode_texts(docs, model).select(
        "doc_id", "source", "lang", "token_ids", F.expr("octet_length(token_ids) div 4").cast("long").alias("n_tokens"), "decoded"
    )


STAGES = [
    ("quality filter", good_documents),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", clean_of_benchmark),
    ("personal data", without_personal_data),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored and read again."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
