"""Subscriber segments found by k-means on how subscribers rank in spend, tenure and viewing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ("tenure", "avg_spend", "avg_daily_hours")


def standings(rows: DataFrame, store: Callable[[DataFrame], DataFrame], key: str = "phone_no",
              measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Replace each measure by its standing from 0 to 1: the share of rows with a smaller value
    plus half the share with an equal one.

    Distinct values are counted, spread over tasks in order and summed up within each task; the
    tasks' totals then give every task its starting rank. ``store`` writes a frame and reads it
    back, which fixes the spread.
    """
    values = rows.select(key, *measures).unpivot(key, list(measures), "measure", "value")
    counts = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    parts = store(counts.repartitionByRange("measure", "value").withColumn("part", F.spark_partition_id()))
    whole = Window.partitionBy("measure")
    starts = parts.groupBy("measure", "part").agg(F.sum("n").alias("size")).select(
        "measure", "part", F.sum("size").over(whole).alias("all"),
        (F.sum("size").over(whole.orderBy("part")) - F.col("size")).alias("start"))
    so_far = F.sum("n").over(Window.partitionBy("measure", "part").orderBy("value"))
    ranks = parts.withColumn("so_far", so_far).join(starts, ["measure", "part"]).select(
        "measure", "value", ((F.col("start") + F.col("so_far") - F.col("n") / 2) / F.col("all")).alias("standing"))
    return values.join(ranks, ["measure", "value"]).groupBy(key).agg(
        *[F.max(F.when(F.col("measure") == m, F.col("standing"))).alias(m) for m in measures])


def subscriber_segments(features: DataFrame, store: Callable[[DataFrame], DataFrame], k: int = 5,
                        starts: int = 8) -> DataFrame:
    """``segment`` of each subscriber, 1 being the largest.

    k-means only finds a local optimum, so the best of several ``starts`` is kept. There are
    fewer than ``k`` segments only if there are fewer different rows.
    """
    ranked = store(standings(features.where(F.col("phone_no").isNotNull()), store))
    if ranked.isEmpty():
        return ranked.select("phone_no", F.lit(1).alias("segment"))
    points = VectorAssembler(inputCols=list(MEASURES), outputCol="features").transform(ranked)
    models = [KMeans(k=k, seed=seed, maxIter=100, tol=1e-4).fit(points) for seed in range(1, starts + 1)]
    filled = lambda m: sum(size > 0 for size in m.summary.clusterSizes)
    best = min(models, key=lambda m: (-filled(m), m.summary.trainingCost))
    sizes = best.summary.clusterSizes
    by_size = sorted(range(len(sizes)), key=lambda c: -sizes[c])
    names = F.array(*[F.lit(by_size.index(c) + 1) for c in range(len(sizes))])
    return best.transform(points).select("phone_no", F.get(names, F.col("prediction")).alias("segment"))


def segment_report(segments: DataFrame, features: DataFrame) -> DataFrame:
    """Subscribers and mean spend, tenure and viewing hours of each segment."""
    return segments.join(features, "phone_no").groupBy("segment").agg(
        F.count(F.lit(1)).alias("subscribers"), *[F.avg(m).alias(f"mean_{m}") for m in MEASURES])
