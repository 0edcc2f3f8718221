"""Text preparation jobs over whole tables.

Every function takes the session and the folder with the tables (``documents``, ``labels``,
``benchmark``, ``pages``, ``conversations``, one Parquet dataset each) and returns the result
for all their rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.llm import (decision_lists, html_blocks, packing, passage_attention, perspectives,
                                      secret_spans, simhash, string_kernel, substring_dedup, winnowing)
from subscriber_analytics.sources.shared import written


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _stored(name: str):
    return lambda df: written(df, name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest document id of its group of near
    duplicates, to keep one document per group."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), _stored("near-duplicates"))


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered from each participant's point of view, with loss masks."""
    return perspectives.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and a digest of the items it repeats."""
    found = winnowing.contamination(read_table(spark, data_dir, "documents"),
                                    read_table(spark, data_dir, "benchmark"), _stored("contamination"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, without menus, adverts and other boilerplate."""
    return (read_table(spark, data_dir, "pages")
            .select("page_id", "url", html_blocks.extract_main_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in long passages found elsewhere too, and a digest of the rest."""
    rest = substring_dedup.remove_repeats(read_table(spark, data_dir, "documents"), _stored("passages"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and random-looking tokens in each document, by kind and position."""
    docs = read_table(spark, data_dir, "documents")
    scanned = written(secret_spans.scan(docs), "secrets")
    model = secret_spans.fit_markov(secret_spans.labelled_samples(scanned, docs))
    of_kind = lambda rank: F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")
    return scanned.select("doc_id", of_kind(0).alias("n_assign"), of_kind(1).alias("n_access"),
                          of_kind(2).alias("n_hex"),
                          F.sha2(secret_spans.listed(F.col("base")), 256).alias("base_sha256"),
                          secret_spans.listed(secret_spans.with_random(F.col("base"), F.col("tokens"), model))
                          .alias("spans"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic; a fifth of the labels is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = string_kernel.fit(docs, labels, _stored("toxicity"))
    return (string_kernel.score(docs, model, "score")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and whether the learned quality rules keep it."""
    docs = read_table(spark, data_dir, "documents")
    rules = decision_lists.fit_on_labels(docs, read_table(spark, data_dir, "labels"))
    return decision_lists.judged(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def rank_file(tokenizer_dir: str | None = None) -> str:
    """The vocabulary's rank file in ``tokenizer_dir`` (default: the environment's ``TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), rank_file(tokenizer_dir), _stored("tokens"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def passage_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality, by attention over its passages; a third
    of the labels is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = passage_attention.fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), passage_attention.score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
