"""From raw documents to token ids: five filters and encoders in a row.

Each stage takes the documents that the one before it kept.  ``run`` writes
every stage's result to the shared checkpoint folder and reads it again, so
a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from placeweave.llm import benchmark_leaks, byte_pairs, exact_copies, shingle_join, toxicity
from placeweave.session import save_table
from placeweave.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labels of ``root``, does not reject."""
    return toxicity.drop_toxic_documents(docs, read_table(spark, root, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of texts that differ in white space only."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every class alike in four fifths of its five-word shingles."""
    return shingle_join.drop_similar_documents(docs, n=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark of ``root``."""
    return benchmark_leaks.drop_leaking_documents(docs, read_table(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document that is left."""
    return byte_pairs.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``; returns ``doc_id, ids``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
