"""What subscribers order together and one after another."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics.functions.parsing import parse_number, parse_timestamp
from subscriber_analytics.rules import LabelRules


def paid_offers(clean_orders: DataFrame, rules: LabelRules = LabelRules()) -> DataFrame:
    """Clean orders of known subscribers that are paid and named."""
    return clean_orders.where((parse_number("cost") > 0) & (F.col("offername") != rules.empty_package)
                              & F.col("phone_no").isNotNull())


def offer_baskets(clean_orders: DataFrame, rules: LabelRules = LabelRules()) -> DataFrame:
    """The distinct paid, named offers each subscriber ever ordered: ``held``, and its digest ``basket``.

    A basket is at most as long as the catalogue of offers.
    """
    held = paid_offers(clean_orders, rules)
    baskets = held.groupBy("phone_no").agg(F.array_sort(F.collect_set("offername")).alias("held"))
    return baskets.withColumn("basket", F.unhex(F.sha2(F.to_json("held"), 256)))


def next_best_offers(baskets: DataFrame, most: int = 5, store: Callable[[DataFrame], DataFrame] = lambda df: df,
                     shard_baskets: int = 200_000, block_pairs: int = 4_000_000) -> DataFrame:
    """Up to ``most`` offers per subscriber that they do not hold, by how many people hold them
    together with each of the subscriber's own.

    ``baskets`` are rows of :func:`offer_baskets`. Subscribers with equal baskets get equal
    suggestions, so all the work is done once per distinct basket. Every shard of baskets meets
    every block of offer pairs in one task, which adds up scores in memory and passes on only the
    best offers: the scores themselves, many per basket, are never shuffled. ``store`` keeps frames
    that are read several times.
    """
    names = baskets.select(F.explode("held").alias("offername")).distinct()
    catalogue = store(names.withColumn("offer", F.row_number().over(Window.orderBy("offername"))))
    kinds = baskets.groupBy("basket", "held").agg(F.count(F.lit(1)).alias("subscribers"))
    numbered = store(kinds.select("basket", "subscribers", F.explode("held").alias("offername")).join(catalogue, "offername")
                     .groupBy("basket", "subscribers").agg(F.collect_list("offer").alias("own")))
    pairs = store(numbered.select("subscribers", "own", F.explode("own").alias("holding"))
                  .select("subscribers", "holding", F.explode("own").alias("offer")).where("holding != offer")
                  .groupBy("holding", "offer").agg(F.sum("subscribers").alias("together")))
    shards, blocks = max(16, numbered.count() // shard_baskets), 1 + pairs.count() // block_pairs
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = numbered.select("basket", "own", F.pmod(F.xxhash64("basket"), F.lit(shards)).cast("int").alias("shard"),
                            each(blocks).alias("block"))
    copies = (pairs.groupBy("holding", F.pmod("offer", F.lit(blocks)).cast("int").alias("block"))
              .agg(F.collect_list("offer").alias("offers"), F.collect_list("together").alias("together"))
              .select("*", each(shards).alias("shard")))
    found = (dealt.groupBy("shard", "block").cogroup(copies.groupBy("shard", "block"))
             .applyInArrow(partial(_best_of_block, most=most), "basket binary, offer int, score bigint"))
    best = Window.partitionBy("basket").orderBy(F.desc("score"), "offer")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).join(catalogue, "offer")
    lists = ranked.groupBy("basket").agg(F.collect_list(F.struct("rank", "offername", "score")).alias("offers"))
    return baskets.select("phone_no", "basket").join(lists, "basket").select("phone_no", F.inline("offers"))


def _best_of_block(baskets: pa.Table, pairs: pa.Table, most: int) -> pa.Table:
    """The ``most`` best offers of each basket among those in ``pairs``; equal scores in order of number."""
    pairs = pairs.take(pc.sort_indices(pairs["holding"]))
    holding = np.repeat(pairs["holding"].to_numpy(), pc.list_value_length(pairs["offers"]).to_numpy())
    together = pc.list_flatten(pairs["together"]).to_numpy()
    offers, column = np.unique(pc.list_flatten(pairs["offers"]).to_numpy(), return_inverse=True)
    own = pc.list_flatten(baskets["own"]).to_numpy()
    ends = np.cumsum(pc.list_value_length(baskets["own"]).to_numpy())
    first, last = np.searchsorted(holding, own), np.searchsorted(holding, own, "right")
    place, known = np.searchsorted(offers, own), np.isin(own, offers)
    rows, chosen, scores = [], [], []
    begin = 0
    for row, end in enumerate(ends if len(offers) else []):
        total = np.zeros(len(offers), np.int64)
        for i in range(begin, end):
            total[column[first[i]:last[i]]] += together[first[i]:last[i]]
        total[place[begin:end][known[begin:end]]] = 0
        top = np.flatnonzero(total)
        if len(top) > most:
            top = top[total[top] >= np.partition(total[top], -most)[-most]]
        top = top[np.argsort(-total[top], kind="stable")][:most]
        rows.append(np.full(len(top), row))
        chosen.append(offers[top])
        scores.append(total[top])
        begin = end
    joined = lambda parts, kind: np.concatenate([np.empty(0, kind), *parts]).astype(kind)
    return pa.table({"basket": baskets["basket"].take(pa.array(joined(rows, np.int64))),
                     "offer": joined(chosen, np.int32), "score": joined(scores, np.int64)})


def order_histories(clean_orders: DataFrame) -> DataFrame:
    """Each subscriber's paid, named offers as ``steps``: the distinct offers of every order time, in time."""
    times = (paid_offers(clean_orders).withColumn("at", parse_timestamp("optdate")).where(F.col("at").isNotNull())
             .groupBy("phone_no", "at").agg(F.array_sort(F.collect_set("offername")).alias("offers")))
    in_time = F.array_sort(F.collect_list(F.struct("at", "offers")))
    return times.groupBy("phone_no").agg(F.transform(in_time, lambda t: t["offers"]).alias("steps"))


def offer_sequences(histories: DataFrame, min_subscribers: int = 2) -> DataFrame:
    """Sequences of offers that at least ``min_subscribers`` ordered one strictly after another, and
    the share of those who came that far among the followers of all but the last offer.

    ``histories`` are rows of :func:`order_histories`. Patterns are mined by PrefixSpan, which
    grows frequent sequences only. Sequences may be as long as the longest history.
    """
    size = histories.agg(F.count(F.lit(1)).alias("subscribers"), F.max(F.size("steps")).alias("longest")).first()
    miner = PrefixSpan(sequenceCol="steps", minSupport=min(1.0, (min_subscribers - 0.5) / max(size["subscribers"], 1)),
                       maxPatternLength=max(size["longest"] or 1, 1))
    found = miner.findFrequentSequentialPatterns(histories).where(F.col("freq") >= min_subscribers)
    one_by_one = found.where(~F.exists("sequence", lambda step: F.size(step) > 1)).select(
        F.flatten("sequence").alias("offers"), F.col("freq").alias("subscribers"))
    shorter = one_by_one.select(F.col("offers").alias("begun"), F.col("subscribers").alias("begun_by"))
    before = F.slice("offers", 1, F.size("offers") - 1)
    return one_by_one.join(shorter, before == F.col("begun"), "left").select(
        "offers", "subscribers", (F.col("subscribers") / F.col("begun_by")).alias("follow_share"))
