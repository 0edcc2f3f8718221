"""How many different subscribers watched in any span of months, from stored monthly summaries.

A summary counts sessions exactly and holds a mergeable HyperLogLog sketch of the viewers, a few
kilobytes whatever their number. Any span is answered by merging its months' summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.operators.reports import view_date

#: Binary logarithm of a sketch's buckets; the relative error is about 1 / sqrt(2 ** 14), 0.8 %.
BUCKETS_LOG = 14


def monthly_reach(clean_views: DataFrame) -> DataFrame:
    """One summary (``views``, ``viewers``) per ``month`` and ``res_type``."""
    return (clean_views.withColumn("month", F.date_format(view_date(), "yyyy-MM")).where(F.col("month").isNotNull())
            .groupBy("month", "res_type")
            .agg(F.count(F.lit(1)).alias("views"), F.hll_sketch_agg("phone_no", F.lit(BUCKETS_LOG)).alias("viewers")))


def with_late_views(summaries: DataFrame, late: DataFrame) -> DataFrame:
    """``summaries`` updated with clean records that arrived since; other months stay as they are."""
    return _merged(summaries.unionByName(monthly_reach(late)), "month", "res_type")


def _merged(summaries: DataFrame, *by: str) -> DataFrame:
    return summaries.groupBy(*by).agg(F.sum("views").alias("views"), F.hll_union_agg("viewers").alias("viewers"))


def span_reach(summaries: DataFrame, first: str = "2023-01", last: str = "2024-01") -> DataFrame:
    """Sessions and approximate viewers of every span of months from ``first`` to ``last``."""
    month = lambda text: F.to_date(F.concat(text, F.lit("-01")))
    months = F.sequence(month(F.lit(first)), month(F.lit(last)), F.expr("INTERVAL 1 MONTH"))
    name = lambda date: F.date_format(date, "yyyy-MM")
    within = summaries.where(F.col("month").between(first, last))
    begins = within.withColumn("first_month", F.explode(F.filter(months, lambda m: name(m) <= F.col("month"))))
    spans = begins.withColumn("last_month", F.explode(F.filter(months, lambda m: name(m) >= F.col("month"))))
    spans = spans.withColumns({c: name(c) for c in ("first_month", "last_month")})
    return _merged(spans, "res_type", "first_month", "last_month").select(
        "res_type", "first_month", "last_month", "views", F.hll_sketch_estimate("viewers").alias("approx_viewers"))
