"""When subscribers watch: habits, sittings, and the busiest moment of each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics.functions.parsing import parse_number, parse_timestamp

LIVE = "0"
MINUTE, DAY = 60_000_000, 86_400_000_000  # microseconds


def habit_groups() -> tuple[Column, Column, Column]:
    """What viewing totals are split by for :func:`viewing_habits`: start date, hour and live TV."""
    start = parse_timestamp("origin_time")
    return (F.to_date(start).alias("day"), F.hour(start).alias("hour"),
            F.coalesce(F.col("res_type") == LIVE, F.lit(False)).alias("live"))


def viewing_habits(totals: DataFrame) -> DataFrame:
    """Active days, last day, favourite hour, live and weekend share of each subscriber.

    ``totals`` are viewing totals per subscriber and :func:`habit_groups`. Sessions whose start
    does not parse are left out. The favourite hour has the greatest total duration, the
    earliest one if several are equal. Days are counted by their first row, so that the many
    sums are kept once per subscriber and not once per subscriber and day.
    """
    spent = F.col("duration_ms")
    hours = F.array(*[F.coalesce(F.sum(F.when(F.col("hour") == h, spent)), F.lit(0.0)) for h in range(24)])
    share = lambda part: F.try_divide(F.coalesce(F.sum(F.when(part, spent)), F.lit(0.0)), F.sum(spent))
    first = F.row_number().over(Window.partitionBy("phone_no", "day").orderBy("hour", "live")) == 1
    per_sub = totals.where(F.col("day").isNotNull()).withColumn("new_day", first).groupBy("phone_no").agg(
        F.count_if("new_day").alias("active_days"), F.max("day").alias("last_view"), hours.alias("hours"),
        share(F.col("live")).alias("live_share"), share(F.dayofweek("day").isin(1, 7)).alias("weekend_share"))
    favourite = F.array_position("hours", F.array_max("hours")) - 1
    return per_sub.select("phone_no", "active_days", "last_view", favourite.cast("int").alias("favourite_hour"),
                          "live_share", "weekend_share")


def peak_concurrent_views(clean_views: DataFrame) -> DataFrame:
    """Most sessions running at once per calendar date and resource type, and when first.

    A session runs from its start, included, for its duration; one that crosses midnight counts
    on every date it runs. Starts and ends are summed per instant, then per minute. The number
    running as each minute begins comes from the minutes' sums alone, so a busy day is spread
    over as many tasks as it has minutes.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    sessions = (clean_views.select("res_type", F.timestamp_diff("MICROSECOND", epoch, parse_timestamp("origin_time"))
                                   .alias("start"), F.round(parse_number("duration") * 1000).cast("long").alias("length"))
                .where(F.col("start").isNotNull() & (F.col("length") > 0))
                .withColumn("end", F.col("start") + F.col("length")))
    number = lambda at: F.floor(at / DAY).cast("long")
    pieces = sessions.select("res_type", "start", "end", F.explode(
        F.sequence(number(F.col("start")), number(F.col("end") - 1))).alias("day"))
    begin = F.greatest(F.col("start") - F.col("day") * DAY, F.lit(0))
    finish = F.least(F.col("end") - F.col("day") * DAY, F.lit(DAY))
    moves = (pieces.select("day", "res_type", F.explode(F.array(
        F.struct(begin.alias("at"), F.lit(1).alias("change")),
        F.struct(finish.alias("at"), F.lit(-1).alias("change")))).alias("m"))
        .groupBy("day", "res_type", F.col("m.at").alias("at")).agg(F.sum("m.change").alias("change"))
        .where(F.col("at") < DAY).withColumn("minute", F.floor(F.col("at") / MINUTE)))
    earlier = Window.partitionBy("day", "res_type").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (moves.groupBy("day", "res_type", "minute").agg(F.sum("change").alias("net"))
               .select(F.col("day").alias("_day"), F.col("res_type").alias("_res"), F.col("minute").alias("_minute"),
                       F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("running_before")))
    within = Window.partitionBy("day", "res_type", "minute").orderBy("at")
    running = (moves.join(minutes, (F.col("day") == F.col("_day")) & F.col("res_type").eqNullSafe(F.col("_res"))
                          & (F.col("minute") == F.col("_minute")))
               .withColumn("running", F.col("running_before") + F.sum("change").over(within)))
    best = running.groupBy("day", "res_type").agg(
        F.max(F.struct("running", (-F.col("at")).alias("before"))).alias("best"))
    date = F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int"))
    return best.select(date.alias("view_date"), "res_type", F.col("best.running").alias("peak_views"),
                       F.timestamp_add("MICROSECOND", -F.col("best.before"), date.cast("timestamp_ntz")).alias("peak_at"))


def viewing_sessions(clean_views: DataFrame) -> DataFrame:
    """Every record with a readable start as a sitting of one session."""
    start, length = parse_timestamp("origin_time"), parse_number("duration")
    return clean_views.where(start.isNotNull()).select(
        "phone_no", start.alias("started_at"),
        F.timestamp_add("MICROSECOND", F.round(length * 1000).cast("long"), start).alias("ended_at"),
        F.lit(1).cast("bigint").alias("sessions"), length.alias("duration_ms"))


def join_sittings(parts: DataFrame, gap_minutes: int = 30, by: tuple[str, ...] = ("phone_no",)) -> DataFrame:
    """Sittings of each subscriber: parts that start at most ``gap_minutes`` after the latest end
    before them belong together.

    Parts may be sessions or sittings found earlier, in any mix, as joining is associative.
    """
    in_time = Window.partitionBy(*by).orderBy("started_at")
    latest_end = F.max("ended_at").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.col("started_at") > F.timestamp_add("MINUTE", F.lit(gap_minutes), latest_end)
    numbered = parts.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
    return (numbered.withColumn("sitting", F.sum("apart").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*by, "sitting").agg(
                F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                F.sum("sessions").alias("sessions"), F.sum("duration_ms").alias("duration_ms")).drop("sitting"))


def sittings_within_days(sessions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions joined within each day of start only, so an account with very many of them spreads
    over its days. :func:`join_sittings` joins the result across days."""
    by_day = sessions.withColumn("day", F.to_date("started_at"))
    return join_sittings(by_day, gap_minutes, ("phone_no", "day")).drop("day")
