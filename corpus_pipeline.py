"""Prepare a corpus for training: from raw documents to packed token sequences.

Each stage takes (session, documents so far, folder of the tables) and returns the documents it
keeps, columns unchanged; the last one returns the pieces of the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.llm import decision_lists, packing, secret_spans, simhash, winnowing
from subscriber_analytics.llm.jobs import rank_file, read_table
from subscriber_analytics.sources.shared import written


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the base rule or the learned decision list rejects."""
    return decision_lists.keep_good(docs, decision_lists.fit_on_labels(docs, read_table(spark, sf_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, lambda df: written(df, "near-duplicates"))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    found = winnowing.contamination(docs, read_table(spark, sf_dir, "benchmark"),
                                    lambda df: written(df, "contamination"))
    leaked = written(found.where(F.col("n_hit") > 0).select("doc_id", "text_key").distinct(), "leaked")
    return winnowing.without_leaked(docs, leaked)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and random-looking tokens in the texts by a mark."""
    return secret_spans.redact(docs, lambda df: written(df, "secrets"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the texts into training sequences of 1024 tokens."""
    return packing.pack(docs, rank_file(), lambda df: written(df, "tokens"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is stored before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
