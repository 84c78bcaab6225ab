"""Prepare a corpus for training: a chain of stages over a table of documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import language, lines, mixing, pieces, simhash
from ledgerloom.llm.corpus import fresh, read
from ledgerloom.session import new_run_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose language can be told; all of them if none has a label to learn from."""
    model = language.learn(docs.where(~language.held_out()))
    if not model.languages:
        return docs
    found = language.identify(docs, model, into="found language")
    return found.where(F.col("found language.lang") != language.UNKNOWN).drop("found language")


def fresh_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove the lines that an earlier document holds; a document that had no others stays, empty."""
    kept = lines.drop_seen_lines(docs, into="line counts").drop("line counts")
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.keep_first(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents until every source has its share of words."""
    into = fresh(docs, "mix")
    return mixing.emit_copies(mixing.mix(docs, into=into), into)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of every document."""
    return pieces.encode(docs, pieces.default_model())


STAGES: list[tuple[str, Stage]] = [
    ("known_language", known_language),
    ("fresh_lines", fresh_lines),
    ("distinct_documents", distinct_documents),
    ("mixed_sources", mixed_sources),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is a table that the next one reads."""
    docs = read(spark, data_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
