"""How long subscribers stay: Kaplan-Meier curves per brand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics.functions.parsing import parse_timestamp
from subscriber_analytics.operators.history import subscriber_history
from subscriber_analytics.rules import DEFAULT_AS_OF, ModelRules


def time_with_operator(versions: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                       rules: ModelRules = ModelRules()) -> DataFrame:
    """``brand``, ``days`` since opening and whether the subscriber ``left``, from raw versions.

    Who paused or closed the account has left when the final unbroken run of such periods began.
    All others, arrears included, are observed until ``as_of``.
    """
    history = subscriber_history(versions.where(parse_timestamp("run_time") < F.lit(as_of).cast("timestamp_ntz")))
    gone = F.col("run_name").isin(list(rules.negative_statuses))
    from_last = Window.partitionBy("phone_no").orderBy(F.desc("valid_from"))
    final_run = F.count_if(~gone).over(from_last) == 0
    ended = (history.withColumn("final_run", final_run).groupBy("phone_no")
             .agg(F.max_by(F.struct("sm_name", "open_time"), "valid_from").alias("last"),
                  F.min(F.when(F.col("final_run"), F.col("valid_from"))).alias("left_at")))
    until = F.coalesce(F.to_date("left_at"), F.lit(as_of))
    days = F.datediff(until, F.to_date(parse_timestamp(F.col("last.open_time"))))
    return (ended.select(F.col("last.sm_name").alias("brand"), days.alias("days"), F.col("left_at").isNotNull().alias("left"))
            .where(F.col("days") >= 0))


def survival_by_brand(stays: DataFrame) -> DataFrame:
    """Share of each brand's subscribers still there after each year since opening.

    ``stays`` are rows of :func:`time_with_operator`. Subscribers are counted per brand and day
    first, so what is then ordered grows with the age of the oldest account, not with their number.
    A year has 365.25 days; four of them are whole days, which keeps the limits exact.
    """
    per_day = stays.groupBy("brand", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("left").alias("l"))
    still = Window.partitionBy("brand").orderBy(F.desc("days"))
    per_day = per_day.withColumn("r", F.sum("n").over(still))
    # A day on which all who are left leave ends the curve at 0, whose logarithm is not finite.
    log_kept = F.when(F.col("l") < F.col("r"), F.log1p(-F.col("l") / F.col("r"))).otherwise(F.lit(float("-inf")))
    by_year = (per_day.groupBy("brand", F.greatest(F.ceil(4 * F.col("days") / 1461), F.lit(1)).cast("int").alias("year"))
               .agg(F.sum("l").alias("l"), F.sum(F.when(F.col("l") > 0, log_kept).otherwise(0.0)).alias("log_kept")))
    reached = (per_day.groupBy("brand", F.floor(4 * F.col("days") / 1461).cast("int").alias("year"))
               .agg(F.sum("n").alias("n")))
    years = (reached.groupBy("brand").agg(F.max("year").alias("most")).where("most >= 1")
             .select("brand", F.explode(F.sequence(F.lit(1), "most")).alias("year")))
    upto = Window.partitionBy("brand").orderBy("year")
    onwards = Window.partitionBy("brand").orderBy(F.desc("year"))
    return (years.join(by_year, ["brand", "year"], "left").join(reached, ["brand", "year"], "left")
            .select("brand", "year", F.sum(F.coalesce("n", F.lit(0))).over(onwards).alias("at_risk"),
                    F.sum(F.coalesce("l", F.lit(0))).over(upto).alias("departures"),
                    F.exp(F.sum(F.coalesce("log_kept", F.lit(0.0))).over(upto)).alias("survival")))
