"""How main products are used, and what follows them when they end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics.operators.cleaning import of_subscribers
from subscriber_analytics.operators.features import MS_PER_HOUR
from subscriber_analytics.operators.labels import paid_main_orders
from subscriber_analytics.rules import DEFAULT_AS_OF


def products_held(clean_orders: DataFrame) -> DataFrame:
    """Periods (``begins``, included, to ``ends``, excluded) in which each subscriber held one main
    product: of the orders in force, the one ordered last.

    Orders of equal offer and validity count once, so a subscriber has at most as many periods as
    there are different bounds among them.
    """
    orders = (paid_main_orders(clean_orders).where("phone_no IS NOT NULL AND effdate_ts <= expdate_ts")
              .groupBy("phone_no", "offername", "effdate_ts", "expdate_ts")
              .agg(F.max(F.struct("optdate_ts", "record_id")).alias("recency")))
    past_end = F.timestamp_add("MICROSECOND", F.lit(1), F.col("expdate_ts"))
    bounds = orders.select("phone_no", F.explode(F.array("effdate_ts", past_end)).alias("begins")).distinct()
    in_time = Window.partitionBy("phone_no").orderBy("begins")
    periods = bounds.withColumn("ends", F.lead("begins").over(in_time)).where(F.col("ends").isNotNull())
    in_force = periods.join(orders, "phone_no").where("effdate_ts <= begins AND begins <= expdate_ts")
    return in_force.groupBy("phone_no", "begins", "ends").agg(F.max_by("offername", "recency").alias("offername"))


def viewing_by_product_held(view_starts: DataFrame, subscribers: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Sessions, viewers and hours per product held when a session began; NULL where none was.

    ``view_starts`` are viewing totals per ``phone_no`` and ``start`` of viewing rows that pass the
    cleaning filters. Products are first matched to the days on which a subscriber watched, and
    sessions then meet them by subscriber and day, so an account with a large share of all
    sessions is spread over its days.
    """
    starts = view_starts.where("phone_no IS NOT NULL AND start IS NOT NULL").withColumn("day", F.to_date("start"))
    days = of_subscribers(starts.select("phone_no", "day").distinct(), subscribers)
    held = products_held(clean_orders).withColumnRenamed("phone_no", "holder")
    midnight = F.col("day").cast("timestamp_ntz")
    overlap = (F.col("phone_no") == F.col("holder")) & (F.col("begins") < midnight + F.expr("INTERVAL '1' DAY")) & (
        F.col("ends") > midnight)
    per_day = (days.join(held, overlap, "left").groupBy("phone_no", "day")
               .agg(F.collect_list(F.when(F.col("holder").isNotNull(), F.struct("begins", "ends", "offername"))).alias("held")))
    at_start = F.get(F.filter("held", lambda p: (p["begins"] <= F.col("start")) & (F.col("start") < p["ends"])), F.lit(0))
    per_viewer = (starts.join(per_day, ["phone_no", "day"])
                  .groupBy(at_start["offername"].alias("offername"), "phone_no")
                  .agg(F.sum("views").alias("views"), F.sum("duration_ms").alias("duration_ms")))
    return per_viewer.groupBy("offername").agg(
        F.sum("views").alias("views"), F.count(F.lit(1)).alias("viewers"),
        (F.sum("duration_ms") / F.lit(MS_PER_HOUR)).alias("hours"))


def renewal_outcomes(clean_orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF, grace_days: int = 30) -> DataFrame:
    """Ended main products per month and brand: renewed, followed by another product or lapsed.

    An order is followed up by one that ends later and begins within ``grace_days`` of its end.
    The earliest begin among all later-ending orders tells that, so no two orders are paired.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("expdate_ts"))
    orders = (paid_main_orders(clean_orders).where("phone_no IS NOT NULL AND effdate_ts <= expdate_ts")
              .withColumn("nearness", -micros))
    ends_later = lambda *by: Window.partitionBy(*by).orderBy("nearness").rangeBetween(Window.unboundedPreceding, -1)
    until = F.timestamp_add("DAY", F.lit(grace_days), F.col("expdate_ts"))
    followed = lambda *by: F.coalesce(F.min("effdate_ts").over(ends_later(*by)) <= until, F.lit(False))
    ended = (orders.withColumn("same", followed("phone_no", "offername")).withColumn("any", followed("phone_no"))
             .where(until < F.lit(as_of).cast("timestamp_ntz")))
    counted = ended.groupBy(F.date_format("expdate_ts", "yyyy-MM").alias("month"), "sm_name").agg(
        F.count(F.lit(1)).alias("ended"), F.count_if("same").alias("renewed"),
        F.count_if(F.col("any") & ~F.col("same")).alias("moved"), F.count_if(~F.col("any")).alias("lapsed"))
    return counted.withColumn("renewed_share", F.col("renewed") / F.col("ended"))
