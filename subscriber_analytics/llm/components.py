"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())


def _relink(links: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to the smallest node it knows."""
    both = links.unionByName(links.select(F.col("high").alias("low"), F.col("low").alias("high")))
    least = (both.groupBy("low").agg(F.min("high").alias("least"))
             .select(F.col("low").alias("node"), F.least("low", "least").alias("least")))
    return (both.where(F.col("high") > F.col("low")).join(least, F.col("low") == F.col("node"))
            .select(F.col("least").alias("low"), "high").distinct())


def _shorten(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least")).withColumnRenamed("high", "node")
    moved = (links.join(least, F.col("high") == F.col("node"))
             .where(F.col("low") != F.col("least")).select(F.col("least").alias("low"), F.col("low").alias("high")))
    return moved.unionByName(least.select(F.col("least").alias("low"), F.col("node").alias("high"))).distinct()


def connected_components(links: DataFrame, write: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (two integer columns) but the
    smallest node of each component, which names it.

    Alternates two kinds of relinking until nothing changes, a number of rounds that grows with
    the logarithm of the largest component. Minima are aggregated before each join, and
    ``write`` stores every round on shared storage and reads it back.
    """
    a, b = links.columns
    now = write(links.where(F.col(a) != F.col(b))
                .select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).distinct())
    before, state = None, _state(now)
    while state != before:
        now = write(_shorten(_relink(now)))
        before, state = state, _state(now)
    return now.select(F.col("high").alias("node"), F.col("low").alias("component"))
