"""Daily viewing hours of the coming weeks, from weekday levels and a steady change per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.operators.features import MS_PER_HOUR

WEEKDAYS = 7


def daily_series(day_totals: DataFrame, as_of: dt.date, history_days: int) -> DataFrame:
    """Hours of each ``res_type`` on every one of the ``history_days`` before ``as_of``, 0 on days
    without viewing, with the day's number ``t`` counted from ``as_of``.

    ``day_totals`` holds viewing totals per ``phone_no``, ``res_type`` and ``view_date``.
    """
    t = F.datediff("view_date", F.lit(as_of))
    hours = (day_totals.select("res_type", t.alias("t"), "duration_ms").where(F.col("t").between(-history_days, -1))
             .groupBy("res_type", "t").agg((F.sum("duration_ms") / F.lit(MS_PER_HOUR)).alias("hours")))
    per_type = hours.groupBy("res_type").agg(F.map_from_entries(F.collect_list(F.struct("t", "hours"))).alias("known"))
    days = F.explode(F.sequence(F.lit(-history_days), F.lit(-1))).alias("t")
    return (per_type.select("res_type", "known", days)
            .select("res_type", "t", F.coalesce(F.try_element_at("known", F.col("t")), F.lit(0.0)).alias("hours")))


def forecast(series: DataFrame, horizon_days: int) -> DataFrame:
    """Least-squares forecast of ``horizon_days`` days after the end of ``series``, with the error
    band's half ``width``.

    The change per day follows from deviations within weekdays, and each weekday's level from its
    means. Days are numbered on from the series' last one.
    """
    weekday = F.pmod("t", F.lit(WEEKDAYS)).alias("weekday")
    levels = series.groupBy("res_type", weekday).agg(
        F.count(F.lit(1)).alias("n"), F.avg("t").alias("mid"), F.avg("hours").alias("level"),
        F.covar_pop("t", "hours").alias("joint"), F.var_pop("t").alias("spread"), F.var_pop("hours").alias("noise"),
        F.max("t").alias("last"))
    whole = levels.groupBy("res_type").agg(
        *[F.sum(F.col("n") * F.col(c)).alias(c) for c in ("joint", "spread", "noise")], F.sum("n").alias("n"),
        F.max("last").alias("last"), F.collect_list(F.struct("weekday", "mid", "level")).alias("levels"))
    slope = F.col("joint") / F.col("spread")
    error = F.greatest(F.col("noise") - slope * F.col("joint"), F.lit(0.0))
    ahead = F.explode(F.sequence(F.col("last") + 1, F.col("last") + horizon_days)).alias("t")
    fitted = whole.select(
        "res_type", slope.alias("slope"), F.sqrt(error / (F.col("n") - WEEKDAYS - 1)).alias("s"), "levels", ahead)
    of_day = F.get(F.filter("levels", lambda w: w["weekday"] == F.pmod("t", F.lit(WEEKDAYS))), F.lit(0))
    return fitted.select("res_type", "t", (of_day["level"] + F.col("slope") * (F.col("t") - of_day["mid"])).alias("expected_hours"),
                         (1.96 * F.col("s")).alias("width"))


def viewing_outlook(series: DataFrame, as_of: dt.date, horizon_days: int = 28) -> DataFrame:
    """Expected daily hours per resource type from ``as_of`` on, with low and high bounds."""
    hours = F.col("expected_hours")
    return forecast(series, horizon_days).select(
        "res_type", F.date_add(F.lit(as_of), F.col("t")).alias("view_date"), "expected_hours",
        (hours - F.col("width")).alias("low_hours"), (hours + F.col("width")).alias("high_hours"))


def outlook_report(series: DataFrame, held_out_days: int = 28) -> DataFrame:
    """Mean absolute error per resource type over the last ``held_out_days``, forecast from the days
    before them, beside that of repeating the last week before them."""
    known = series.where(F.col("t") < -held_out_days)
    tried = forecast(known, held_out_days).select(F.col("res_type").alias("type"), F.col("t").alias("day"), "expected_hours")
    week = (known.where(F.col("t") >= -held_out_days - WEEKDAYS)
            .select(F.col("res_type").alias("week_type"), F.pmod("t", F.lit(WEEKDAYS)).alias("weekday"), F.col("hours").alias("repeated")))
    both = (series.join(tried, F.col("res_type").eqNullSafe(F.col("type")) & (F.col("t") == F.col("day")))
            .join(week, F.col("res_type").eqNullSafe(F.col("week_type")) & (F.pmod("t", F.lit(WEEKDAYS)) == F.col("weekday"))))
    error = lambda c: F.avg(F.abs(F.col("hours") - F.col(c)))
    return both.groupBy("res_type").agg(error("expected_hours").alias("forecast_error"), error("repeated").alias("last_week_error"))
